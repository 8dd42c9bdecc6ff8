"""Time spent on and between events.

Durations are whole elapsed seconds (the microsecond difference divided by one million,
rounded down). Runs here are keyed by (user, UTC day) over all event names: rows are
ordered by time then name, and rows sharing an instant share a run number. Gaps use only
each name's first occurrence per user-day, which bounds every gap window to the number of
distinct event names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqfunnel.functions.names import STEPS
from seqfunnel.functions.time import micros_to_ts, seconds_between, time_bucket, utc_day
from seqfunnel.operators.funnel import BUCKET, DEFAULT_BUCKET_SECONDS, NAME, TS, USER
from seqfunnel.operators.scan import name_changes, next_values, segment_sequence
from seqfunnel.sources.export import read_events

DAY = "event_day"


def distinct_user_events(events: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Distinct (user, time, name, day) with a user and a time, hash-partitioned by
    (user, bucket)."""
    return (events.where(F.col(USER).isNotNull() & F.col(TS).isNotNull())
            .select(USER, TS, NAME, utc_day(TS).alias(DAY))
            .withColumn(BUCKET, time_bucket(TS, bucket_seconds))
            .repartition(USER, BUCKET)
            .dropDuplicates([USER, BUCKET, TS, NAME, DAY]))


def run_table(events: DataFrame) -> DataFrame:
    """One row per run (user, day, name, run_id) with start, end and duration."""
    rows = distinct_user_events(events)
    labelled = segment_sequence(rows, [USER, DAY], [TS, NAME], BUCKET, NAME, name_changes,
                                "_prev", "run_id", range_by=TS, not_null=[USER, DAY])
    runs = labelled.groupBy(USER, DAY, NAME, "run_id").agg(
        F.min(TS).alias("_start"), F.max(TS).alias("_end"))
    return runs.withColumn("duration_seconds", seconds_between("_start", "_end"))


def run_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run of one event name within a user's day, with its duration."""
    runs = run_table(read_events(spark, data_dir))
    return runs.select(USER, DAY, NAME, "run_id", micros_to_ts("_start").alias("start_ts"),
                       micros_to_ts("_end").alias("end_ts"), "duration_seconds")


def with_day_mean(per_name: DataFrame, total: str, count: str, out: str) -> DataFrame:
    """Attach the day's mean over all names from per-(day, name) sums and counts.

    The window holds one row per event name of a day, never the events themselves.
    """
    day = Window.partitionBy(DAY)
    mean = F.sum(total).over(day) / F.sum(count).over(day)
    return per_name.withColumn(out, F.when(F.sum(count).over(day) > 0, mean))


def daily_run_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and name: mean run duration, and the day's mean over all runs."""
    runs = run_table(read_events(spark, data_dir))
    per_name = runs.groupBy(DAY, NAME).agg(
        F.avg("duration_seconds").alias("mean_duration"),
        F.sum("duration_seconds").alias("_s"), F.count("duration_seconds").alias("_n"))
    return with_day_mean(per_name, "_s", "_n", "day_mean").select(
        DAY, NAME, "day_mean", "mean_duration")


def run_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each exact run duration, the distinct users having a run that long."""
    runs = run_table(read_events(spark, data_dir))
    return runs.groupBy("duration_seconds").agg(F.count_distinct(USER).alias("n_users"))


def approx_run_duration_quantiles(spark: SparkSession, data_dir: str,
                                  accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile run durations per event name; the
    rank error is at most 1/``accuracy`` of the runs, in bounded memory per name."""
    runs = run_table(read_events(spark, data_dir))
    q = F.percentile_approx("duration_seconds", [0.5, 0.9, 0.99], accuracy)
    return (runs.groupBy(NAME).agg(q.alias("_q"))
            .select(NAME, *[F.col("_q")[i].cast("bigint").alias(n)
                            for i, n in enumerate(["p50", "p90", "p99"])]))


def event_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event: time of and whole seconds to the user's next event that day."""
    rows = distinct_user_events(read_events(spark, data_dir))
    nxt = next_values(rows, [USER, DAY], [TS, NAME], BUCKET, [TS], not_null=[USER, DAY])
    return nxt.select(USER, micros_to_ts(TS).alias("event_ts"), NAME, DAY,
                      micros_to_ts("next_event_timestamp").alias("next_ts"),
                      seconds_between(TS, "next_event_timestamp").alias("gap_seconds"))


def first_occurrence_gaps(events: DataFrame) -> DataFrame:
    """Each name's first occurrence per (user, day) with the gap to the user's next
    first occurrence that day (ordered by time, then name)."""
    firsts = (events.where(F.col(USER).isNotNull())
              .select(USER, TS, NAME, utc_day(TS).alias(DAY))
              .groupBy(USER, DAY, NAME).agg(F.min(TS).alias(TS)))
    w = Window.partitionBy(USER, DAY).orderBy(TS, NAME)
    return firsts.withColumn("gap_seconds", seconds_between(TS, F.lead(TS).over(w)))


def gap_stats(events: DataFrame) -> DataFrame:
    gaps = first_occurrence_gaps(events)
    per_name = gaps.groupBy(DAY, NAME).agg(
        F.avg("gap_seconds").alias("mean_gap"),
        F.count_distinct(USER).alias("n_users"),
        F.sum("gap_seconds").alias("_s"), F.count("gap_seconds").alias("_n"))
    return with_day_mean(per_name, "_s", "_n", "day_mean").select(
        DAY, NAME, "day_mean", "mean_gap", "n_users")


def event_gap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and name: mean gap from a first daily occurrence to the user's next first
    occurrence, the day's mean over all names, and distinct users."""
    return gap_stats(read_events(spark, data_dir))


def funnel_step_gap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`event_gap_stats` rows of the funnel steps. The filter comes last, so other
    events still end gaps and feed the day's mean."""
    return gap_stats(read_events(spark, data_dir)).where(F.col(NAME).isin(list(STEPS)))


def median_step_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and name, the exact median first-occurrence gap (mean of the two middle
    values when their number is even)."""
    gaps = first_occurrence_gaps(read_events(spark, data_dir))
    return gaps.groupBy(DAY, NAME).agg(F.median("gap_seconds").cast("double").alias("median_gap"))


def occurrence_ordinals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct repeat numbers of a name within a user's day: 1 up to the largest
    number of distinct times any (user, day, name) has."""
    ev = (read_events(spark, data_dir).where(F.col(USER).isNotNull())
          .select(USER, TS, NAME, utc_day(TS).alias(DAY)))
    per_group = ev.groupBy(USER, DAY, NAME).agg(F.count_distinct(TS).alias("_k"))
    top = per_group.agg(F.max("_k").alias("_max"))
    return top.select(F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_max").cast("bigint")))
                      .alias("n"))
