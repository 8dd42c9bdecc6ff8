"""Product-name audits and clean-up.

Raw names in the export may be HTML-escaped (``&quot;``, ``&amp;``, ``&#39;``) or carry
stray spaces. The clean-up decodes character references and normalises white space; it
runs in Python on the distinct names only and is joined back to the events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqfunnel.functions.names import clean_item_name
from seqfunnel.operators.lookup import broadcast_if_small
from seqfunnel.session import scratch_path

NOT_SET = "(not set)"


def item_entries(events: DataFrame) -> DataFrame:
    """One row per items entry of every event, with its fields flattened."""
    return (events.select(F.explode("items").alias("it"))
            .select("it.item_id", "it.item_name", "it.price", "it.quantity"))


def name_cleanup(events: DataFrame) -> DataFrame:
    """Every raw item name with its clean name and number of items entries."""
    counts = (item_entries(events).where(F.col("item_name").isNotNull())
              .groupBy(F.col("item_name").alias("raw_name"))
              .agg(F.count(F.lit(1)).alias("n_entries")))
    return counts.select("raw_name", clean_item_name(F.col("raw_name")).alias("clean_name"),
                         "n_entries")


def clean_name_map(rows: DataFrame, col: str) -> DataFrame:
    """Distinct non-NULL values of ``col`` mapped to their clean names.

    The map is written to the shared checkpoint folder, so that it is built in one pass over
    ``rows`` however often it is counted, shipped and joined afterwards.
    """
    spark = rows.sparkSession
    names = rows.where(F.col(col).isNotNull()).select(F.col(col).alias("__raw")).distinct()
    mapping = names.select("__raw", clean_item_name(F.col("__raw")).alias("__clean"))
    path = scratch_path(spark, "clean-names")
    mapping.write.parquet(path)
    return spark.read.schema(mapping.schema).parquet(path)


def apply_clean_names(rows: DataFrame, col: str, mapping: DataFrame | None = None) -> DataFrame:
    """Replace every value of ``col`` by its clean name; NULL stays NULL. ``mapping`` may be a
    :func:`clean_name_map` that covers the values, to share it between several tables."""
    mapping = broadcast_if_small(clean_name_map(rows, col) if mapping is None else mapping)
    joined = rows.join(mapping, rows[col] == mapping["__raw"], "left")
    return (joined.withColumn(col, F.col("__clean")).drop("__raw", "__clean")
            .select(*rows.columns))


def name_id_conflicts(events: DataFrame) -> DataFrame:
    """Names used with several item ids (kind 'name') and ids used with several names
    (kind 'id'), ignoring NULL and '(not set)' on either side."""
    pairs = (item_entries(events)
             .where(F.col("item_id").isNotNull() & F.col("item_name").isNotNull()
                    & (F.col("item_id") != NOT_SET) & (F.col("item_name") != NOT_SET))
             .select("item_id", "item_name").distinct())

    def side(kind: str, value: str, other: str) -> DataFrame:
        return (pairs.groupBy(F.col(value).alias("value"))
                .agg(F.sort_array(F.collect_list(other)).alias("others"))
                .where(F.size("others") > 1)
                .select(F.lit(kind).alias("kind"), "value",
                        F.size("others").cast("bigint").alias("n_others"), "others"))

    return side("name", "item_name", "item_id").unionByName(side("id", "item_id", "item_name"))
