"""Joins against lookup tables and group values, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup that is shipped whole to every task. The zone table has one row per
# country, a few hundred at most, so it always fits; a larger table is joined by shuffle.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows, else as is.

    The count runs on the lookup table only, which is tiny next to the events.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def with_country_zone(events: DataFrame, zones: DataFrame, default_zone: str = "UTC",
                      max_rows: int = BROADCAST_MAX_ROWS, region: bool = False) -> DataFrame:
    """Add ``time_zone``: the zone of the event's ``geo.country`` (exact name match),
    else ``default_zone``. With ``region`` also add ``region_group``, NULL for countries
    the lookup lacks."""
    cols = [F.col("country").alias("__country"), F.col("time_zone").alias("__zone")]
    if region:
        cols.append(F.col("region_group"))
    lookup = broadcast_if_small(zones.select(*cols), max_rows)
    joined = (events.withColumn("__country", F.col("geo.country"))
              .join(lookup, "__country", "left"))
    return (joined.withColumn("time_zone", F.coalesce(F.col("__zone"), F.lit(default_zone)))
            .drop("__country", "__zone"))


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str) -> DataFrame:
    """Adds to every row the values of its group: one row of ``groups`` for each value of ``keys``,
    with its number of rows in ``size``, which isn't added. NULL keys match each other.

    Groups with over a ten-thousandth of all rows, so fewer than ten thousand groups, are shipped to
    every task; their rows stay where they are. Only the rest are shuffled by their key.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    values = [c for c in groups.columns if c not in (*keys, size)]
    keyed = groups.select(F.struct(*keys).alias("__group"), F.struct(*values).alias("__values"),
                          (F.col(size) * 10_000 > total).alias("__large"))
    large, small = keyed.where("__large").drop("__large"), keyed.where("NOT __large").drop("__large")
    marked = (rows.withColumn("__group", F.struct(*keys))
              .join(F.broadcast(large), "__group", "left"))
    rest = marked.where("__values IS NULL").drop("__values").join(small, "__group")
    return (marked.where("__values IS NOT NULL").unionByName(rest)
            .select(*rows.columns, *[F.col("__values")[v].alias(v) for v in values]))
