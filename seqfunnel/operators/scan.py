"""Ordered scans over event sequences that stay parallel when one sequence is huge.

A sequence is the time-ordered rows of one key, such as (user, item, day). Labelling runs,
numbering rows or finding the next row only needs each row's neighbour, but a plain window
partitioned by the key sorts a whole sequence in one task, and one busy client can hold a
large share of all rows. So every scan here works in two levels:

1. Rows are windowed within (key, time bucket), a fixed-width slice of time. Ties never
   straddle slices, because slices are cut on the event time itself.
2. One summary row per (key, bucket) carries what a neighbouring slice needs (its first and
   last value, its count of breaks). A window over these summaries, which are at most one
   per slice, links each slice to the previous or next non-empty one and gives its offset.
   The summaries are joined back on (key, bucket).

The result equals the single-window answer for any bucket width; the width only decides
how finely a busy key is spread over tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BreakRule = Callable[[Column, Column], Column]


def join_null_safe(left: DataFrame, right: DataFrame, on: Sequence[str],
                   how: str = "inner", exact: Sequence[str] = ()) -> DataFrame:
    """Equi-join on columns that may hold NULL, treating NULL as equal to NULL.

    Columns in ``exact`` hold no NULL and are compared with plain equality, so they stay
    bare join keys: a left side already hash-partitioned on them (the rows of an ordered
    scan, partitioned by user and time slice) is joined without another shuffle, as the
    session allows co-partitioning on a subset of the join keys
    (``spark.sql.requireAllClusterKeysForCoPartition=false``).
    """
    renamed = right.select(
        *[F.col(c).alias(f"__r_{c}") for c in on],
        *[F.col(c) for c in right.columns if c not in on],
    )
    cond = [left[c] == renamed[f"__r_{c}"] if c in exact
            else left[c].eqNullSafe(renamed[f"__r_{c}"]) for c in on]
    return left.join(renamed, cond, how).drop(*[f"__r_{c}" for c in on])


def name_changes(prev: Column, cur: Column) -> Column:
    """Break rule for runs: a row starts a new run when its name differs from a
    non-NULL previous name. The first row of a sequence is run 0."""
    return prev.isNotNull() & (cur != prev)


def idle_gap(max_gap_micros: int) -> BreakRule:
    """Break rule for inactivity sessions: the first row, or a row more than
    ``max_gap_micros`` after the previous one, starts a new session."""
    def rule(prev: Column, cur: Column) -> Column:
        return prev.isNull() | ((cur - prev) > F.lit(max_gap_micros))
    return rule


def segment_sequence(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                     bucket: str, value: str, breaks: BreakRule,
                     prev_col: str, segment_col: str,
                     range_by: str | None = None,
                     not_null: Sequence[str] = ()) -> DataFrame:
    """Add the previous row's ``value`` and a running count of breaks per sequence.

    ``breaks(prev_value, value)`` says whether a row starts a new segment; the segment
    number of a row counts the breaks at or before it. With ``range_by`` set, rows that
    share that column's value (an instant) count every break among them, so tied rows
    share one segment number; otherwise the count runs row by row in ``order``.

    ``bucket`` must hold no NULL; ``not_null`` names the keys known to hold none (such
    as the user), which lets the summaries be joined back without reshuffling the rows.
    """
    keys = list(keys)
    local = Window.partitionBy(*keys, bucket).orderBy(*[F.col(c) for c in order])
    if range_by is None:
        running = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    else:
        running = (Window.partitionBy(*keys, bucket).orderBy(F.col(range_by))
                   .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    rows = (df
            .withColumn("__lp", F.lag(F.col(value)).over(local))
            .withColumn("__first", F.lag(F.lit(1)).over(local).isNull()))
    rows = rows.withColumn(
        "__brk",
        F.when(F.col("__first"), F.lit(0))
        .otherwise(F.coalesce(breaks(F.col("__lp"), F.col(value)), F.lit(False)).cast("long")))
    rows = rows.withColumn("__lc", F.sum("__brk").over(running))

    order_key = F.struct(*[F.col(c) for c in order])
    summary = rows.groupBy(*keys, bucket).agg(
        F.min_by(F.col(value), order_key).alias("__fv"),
        F.max_by(F.col(value), order_key).alias("__lv"),
        F.sum("__brk").alias("__n"),
    )
    across = Window.partitionBy(*keys).orderBy(bucket)
    summary = summary.withColumn("__pl", F.lag("__lv").over(across))
    summary = summary.withColumn(
        "__bc", F.coalesce(breaks(F.col("__pl"), F.col("__fv")), F.lit(False)).cast("long"))
    summary = summary.withColumn(
        "__base",
        F.coalesce(F.sum(F.col("__n") + F.col("__bc"))
                   .over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        + F.col("__bc"))
    joined = join_null_safe(rows, summary.select(*keys, bucket, "__pl", "__base"),
                            keys + [bucket], exact=[*not_null, bucket])
    return (joined
            .withColumn(prev_col, F.when(F.col("__first"), F.col("__pl"))
                        .otherwise(F.col("__lp")))
            .withColumn(segment_col, (F.col("__base") + F.col("__lc")).cast("bigint"))
            .drop("__lp", "__first", "__brk", "__lc", "__pl", "__base"))


def number_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: str,
                out: str, not_null: Sequence[str] = ()) -> DataFrame:
    """Number the rows of each sequence 1, 2, ... in ``order`` (a distributed
    ``row_number``). ``bucket`` and ``not_null`` as in :func:`segment_sequence`."""
    keys = list(keys)
    local = Window.partitionBy(*keys, bucket).orderBy(*[F.col(c) for c in order])
    rows = df.withColumn("__rn", F.row_number().over(local))
    summary = rows.groupBy(*keys, bucket).agg(F.count(F.lit(1)).alias("__n"))
    across = Window.partitionBy(*keys).orderBy(bucket)
    summary = summary.withColumn(
        "__base", F.coalesce(F.sum("__n").over(
            across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    joined = join_null_safe(rows, summary.select(*keys, bucket, "__base"), keys + [bucket],
                            exact=[*not_null, bucket])
    return (joined.withColumn(out, (F.col("__base") + F.col("__rn")).cast("bigint"))
            .drop("__rn", "__base"))


def next_values(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: str,
                cols: Sequence[str], prefix: str = "next_",
                not_null: Sequence[str] = ()) -> DataFrame:
    """Add the next row's value of each column in ``cols`` (NULL on a sequence's last
    row), as ``prefix + name`` (a distributed ``lead``). ``bucket`` and ``not_null`` as
    in :func:`segment_sequence`."""
    keys = list(keys)
    local = Window.partitionBy(*keys, bucket).orderBy(*[F.col(c) for c in order])
    rows = df.withColumn("__last", F.lead(F.lit(1)).over(local).isNull())
    for c in cols:
        rows = rows.withColumn(f"__ln_{c}", F.lead(F.col(c)).over(local))
    order_key = F.struct(*[F.col(c) for c in order])
    summary = rows.groupBy(*keys, bucket).agg(
        F.min_by(F.struct(*[F.col(c).alias(c) for c in cols]), order_key).alias("__fv"))
    across = Window.partitionBy(*keys).orderBy(bucket)
    summary = summary.withColumn("__nf", F.lead("__fv").over(across))
    joined = join_null_safe(rows, summary.select(*keys, bucket, "__nf"), keys + [bucket],
                            exact=[*not_null, bucket])
    for c in cols:
        joined = joined.withColumn(
            f"{prefix}{c}",
            F.when(F.col("__last"), F.col("__nf")[c]).otherwise(F.col(f"__ln_{c}")))
    return joined.drop("__last", "__nf", *[f"__ln_{c}" for c in cols])
