"""As-of lookups: what was last known about a key at a given time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqfunnel.functions.time import time_bucket

SLICE_SECONDS = 6 * 3600


def latest_known(asked: DataFrame, known: DataFrame, keys: Sequence[str], time: str, value: str,
                 slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """For every distinct (keys, time) in ``asked``, the ``value`` of the latest row of ``known``
    with the same keys at or before that time: the smallest if several share the time, NULL if
    there is none. ``time`` is in microseconds; no key or time may be NULL.

    Rows of both sides meet in time slices of a key, so a very busy key is spread over many tasks.
    A window over one summary row per slice finds what earlier slices leave behind.
    """
    keys, cut = list(keys), "__slice"
    facts = known.where(F.col(value).isNotNull()).groupBy(*keys, time).agg(F.min(value).alias(value))
    questions = asked.select(*keys, time).distinct().withColumn("__asked", F.lit(True))
    rows = (facts.withColumn("__asked", F.lit(False))
            .unionByName(questions, allowMissingColumns=True)
            .withColumn(cut, time_bucket(time, slice_seconds)).repartition(*keys, cut))

    so_far = Window.partitionBy(*keys, cut).orderBy(time).rangeBetween(Window.unboundedPreceding, 0)
    answers = rows.withColumn("__here", F.last(value, ignorenulls=True).over(so_far)).where("__asked")

    left = rows.groupBy(*keys, cut).agg(
        F.max_by(value, F.when(~F.col("__asked"), F.col(time))).alias("__left"))
    before = Window.partitionBy(*keys).orderBy(cut).rowsBetween(Window.unboundedPreceding, -1)
    earlier = left.select(*keys, cut, F.last("__left", ignorenulls=True).over(before).alias("__earlier"))
    return (answers.join(earlier, [*keys, cut])
            .select(*keys, time, F.coalesce("__here", "__earlier").alias(value)))
