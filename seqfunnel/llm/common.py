"""Shared pieces of the corpus operators: reading tables, shared-folder tables, row keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqfunnel.session import scratch_path

# The white space that separates words: space and the characters tab to carriage return.
SPACE = r"[\x20\x09-\x0D]"
# Removes an execution's shuffle files when it ends, instead of whenever the driver collects garbage.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Workspace:
    """One run's tables in the cluster's shared checkpoint folder.

    A written table cuts the lineage: executors lost later cost a re-read, not a re-run,
    and values such as row numbers stay as they were first drawn. The shuffle files behind it are
    no longer needed then, and go at once, so that long chains of steps don't fill the disks.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark, self.folder, self.n = spark, scratch_path(spark, label), 0

    def save(self, df: DataFrame) -> DataFrame:
        self.n += 1
        path = f"{self.folder}/{self.n}"
        before = self.spark.conf.get(_FREE_SHUFFLES)
        self.spark.conf.set(_FREE_SHUFFLES, "true")
        try:
            df.write.option("compression", "zstd").parquet(path)
        finally:
            self.spark.conf.set(_FREE_SHUFFLES, before)
        return self.spark.read.schema(df.schema).parquet(path)


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def bucket_of(doc_id: Column, n: int) -> Column:
    """crc32 of the id written as text, modulo ``n``: the split into training and held-out rows.
    A NULL id counts as the empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % n


def keep_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose (doc_id, text hash) is in ``kept`` (columns ``doc_id`` and
    ``text_hash``), one of each; NULL ids match each other. All columns of ``docs`` stay,
    whatever their names."""
    columns = docs.columns
    keys = kept.select(F.struct("doc_id", "text_hash").alias("__kept")).distinct()
    keyed = docs.withColumn("__key", F.struct(F.col("doc_id"), text_hash().alias("text_hash")))
    found = keyed.join(keys, keyed["__key"] == keys["__kept"], "left_semi")
    order = Window.partitionBy("__key").orderBy("__key")
    return (found.withColumn("__nth", F.row_number().over(order)).where(F.col("__nth") == 1)
            .select(*columns))


def text_hash() -> Column:
    """Tells apart rows that share a doc_id."""
    return F.xxhash64(text_or_empty())



def labelled_sample(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """(text, label) of at most ``most`` labelled documents, taken by a hash of their id.
    ``labels`` has a doc_id and a label of 0 or 1; NULLs are left out, of several labels of one
    document the largest counts."""
    chosen = (labels.dropna(subset=["doc_id", "label"]).groupBy("doc_id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64(F.col("doc_id").cast("string")), "doc_id").limit(most))
    return docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(chosen), "doc_id").select("text", "label")


def deal_pairs(members: DataFrame, keys: list[str], part_size: int) -> DataFrame:
    """Spreads the comparison of all nodes that share ``keys`` over many tasks.

    Each group is dealt into parts of about ``part_size`` nodes. A node gets one row for every
    two parts that its own belongs to: its ``part``, and ``low`` and ``high`` for the two.
    """
    parts = members.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / part_size).cast("int").alias("parts"))
    return (members.join(parts, keys).withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
            .drop("parts", "other"))
