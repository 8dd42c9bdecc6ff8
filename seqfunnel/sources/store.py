"""The clean event store: ingest of raw shards and merge of re-delivered shards.

Both write a table partitioned by ``event_date`` with dynamic partition overwrite: a write
replaces exactly the shards it carries and leaves the others alone. Output is staged by
Spark's commit protocol and only published when the job commits, so running a job again,
or after a stop part way, leaves the same table with no duplicates or gaps.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqfunnel.schema import EVENT_COLUMNS, SHOP_EVENTS_SCHEMA

SHARD = "event_date"
# Shards merged at the same time: one alone has too few tasks to keep a cluster busy.
SHARDS_AT_ONCE = 16


def quarantine_reason() -> F.Column:
    """Why a row cannot be used by any analysis, or NULL for a good row."""
    return (F.when(F.col("user_pseudo_id").isNull(), F.lit("missing user_pseudo_id"))
            .when(F.col("event_timestamp").isNull(), F.lit("missing event_timestamp"))
            .when(F.col("event_name").isNull(), F.lit("missing event_name"))
            .when(F.col("event_name") == "", F.lit("empty event_name")))


def files_per_shard(spark: SparkSession) -> int:
    """Files written per shard: an eighth of the shuffle partitions, at least one, so
    the layout grows with the cluster's configured parallelism."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // 8)


def distinct_by_shard(df: DataFrame, n_files: int) -> DataFrame:
    """Each distinct row once, hash-partitioned by (shard, row hash mod ``n_files``).

    One shuffle serves both the deduplication and the file layout: equal rows share a
    hash, so they meet in one task, and each task then writes few shard folders. A very
    large shard is spread over ``n_files`` tasks instead of one.
    """
    cols = df.columns
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*cols), F.lit(n_files)))
    return (salted.repartition(SHARD, "_salt")
            .dropDuplicates([*cols, "_salt"]).drop("_salt"))


def split_bad_rows(raw: DataFrame, n_files: int = 1) -> tuple[DataFrame, DataFrame]:
    """(good rows, each distinct row once; bad rows with a ``reason`` column)."""
    flagged = raw.withColumn("reason", quarantine_reason())
    good = distinct_by_shard(flagged.where(F.col("reason").isNull()).drop("reason"), n_files)
    bad = flagged.where(F.col("reason").isNotNull())
    return good, bad


def write_shards(df: DataFrame, path: str) -> None:
    """Replace the shards present in ``df`` at ``path``, partitioned by shard."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(SHARD).parquet(path))


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The store read back with the export's declared schema and column order."""
    return spark.read.schema(SHOP_EVENTS_SCHEMA).parquet(path).select(*EVENT_COLUMNS)


def ingest_shards(spark: SparkSession, source: str, clean_path: str,
                  quarantine_path: str) -> DataFrame:
    """Load raw export shards from ``source`` into a clean, deduplicated table partitioned
    by shard, sending unusable rows with a reason to a quarantine table."""
    return ingest_events(spark.read.schema(SHOP_EVENTS_SCHEMA).parquet(source), clean_path, quarantine_path)


def ingest_events(events: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """:func:`ingest_shards` for export rows that are already at hand."""
    spark, raw = events.sparkSession, events.select(*EVENT_COLUMNS)
    good, bad = split_bad_rows(raw, files_per_shard(spark))
    write_shards(good, clean_path)
    write_shards(bad, quarantine_path)
    return read_store(spark, clean_path)


def merge_delivery(delivery: DataFrame, store_path: str) -> None:
    """Merge one delivery: every stored row of each delivered shard is replaced by the
    delivered rows, exact repeats collapsed. Merging the same delivery again changes
    nothing."""
    spark = delivery.sparkSession
    write_shards(distinct_by_shard(delivery.select(*EVENT_COLUMNS), files_per_shard(spark)),
                 store_path)


def merge_deliveries(deliveries: Iterable[tuple[str, DataFrame]], store_path: str) -> None:
    """Merge (shard, its delivered rows) in order of arrival. Shards don't touch each other's
    rows, so several are merged at once; the deliveries of one shard follow each other."""
    by_shard: dict[str, list[DataFrame]] = {}
    for shard, delivery in deliveries:
        by_shard.setdefault(shard, []).append(delivery)

    def merge_all(found: list[DataFrame]) -> None:
        for delivery in found:
            merge_delivery(delivery, store_path)

    with ThreadPoolExecutor(SHARDS_AT_ONCE) as pool:
        running = [pool.submit(inheritable_thread_target(merge_all), found) for found in by_shard.values()]
        for merge in running:
            merge.result()
