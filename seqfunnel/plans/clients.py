"""Client jobs: the journey of one client through the item funnel, and weekly retention."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqfunnel.functions.names import STEPS, step_index
from seqfunnel.functions.time import micros_to_ts, time_bucket, utc_day
from seqfunnel.operators.funnel import (
    BUCKET,
    DAY,
    DEFAULT_BUCKET_SECONDS,
    ITEM,
    NAME,
    TS,
    USER,
    ambiguity_flags,
    item_events,
    keep_best,
    match_attempts,
    prepare_runs,
)
from seqfunnel.operators.scan import join_null_safe
from seqfunnel.plans.sessions import DEFAULT_USER
from seqfunnel.sources.export import read_events

SEQ = [USER, ITEM, DAY]


def trace_item_events(events: DataFrame, steps: Sequence[str] = STEPS) -> DataFrame:
    """Every distinct item event with what the item funnel makes of it.

    ``dropped`` events share their instant with another step name. The others belong to run ``run_id``
    and, if an attempt reached that run, to the attempt that began at ``attempt_ts``; ``counted`` says
    whether this attempt is its sequence's best, the one that the funnel counts.
    """
    rows = item_events(events, steps)
    labelled = prepare_runs(rows, SEQ, [USER, ITEM], steps, wildcard=ITEM, dedupe_on=[USER, TS, NAME, DAY, ITEM])
    # An attempt is known by the run id of its entry step; each further step is one run on.
    attempts = match_attempts(labelled, SEQ, steps, gate=[ITEM], carry=["run_id"])
    best = keep_best(attempts, SEQ, len(steps), carry=["run_id"]).select(*SEQ, F.col("run_id").alias("_best"))
    reached = join_null_safe(attempts, best, SEQ, exact=[USER, DAY]).select(
        *SEQ, F.col("run_id").alias("_entry"), F.col("_t0").alias("_began"), F.col("depth").alias("_depth"),
        (F.col("run_id") == F.col("_best")).alias("_is_best"))
    traced = join_null_safe(
        labelled.select(*SEQ, TS, NAME, "run_id", step_index(NAME, steps).alias("_step"))
        .withColumn("_entry", F.col("run_id") - F.col("_step")),
        reached, [*SEQ, "_entry"], "left", exact=[USER, DAY, "_entry"])
    part = F.coalesce(F.col("_step") < F.col("_depth"), F.lit(False))
    kept = traced.select(*SEQ, TS, NAME, F.lit(False).alias("dropped"), "run_id",
                         F.when(part, micros_to_ts("_began")).alias("attempt_ts"),
                         (part & F.coalesce("_is_best", F.lit(False))).alias("counted"))

    instants = (rows.select(*SEQ, TS, NAME).distinct()
                .withColumn(BUCKET, time_bucket(TS, DEFAULT_BUCKET_SECONDS)))
    dropped = ambiguity_flags(instants, [USER, ITEM], ITEM).where("_drop").select(
        *SEQ, TS, NAME, F.lit(True).alias("dropped"), F.lit(False).alias("counted"))
    return kept.unionByName(dropped, allowMissingColumns=True)


def user_item_journey(spark: SparkSession, data_dir: str, user: str = DEFAULT_USER,
                      item: str | None = None) -> DataFrame:
    """One client's funnel events, on all items or one, with why each did or didn't count.

    The item is chosen last: whether an event is dropped depends on the client's other items too.
    """
    traced = trace_item_events(read_events(spark, data_dir).where(F.col(USER) == user))
    if item is not None:
        traced = traced.where(F.col(ITEM) == item)
    return traced.select(ITEM, micros_to_ts(TS).alias("event_ts"), NAME, DAY, "dropped", "run_id",
                         "attempt_ts", "counted")


def weekly_client_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the clients first seen in a week, how many have an event in each later week.

    Weeks begin on Monday, in UTC. One shuffle brings together the distinct weeks of a client.
    """
    day = utc_day(TS)
    weeks = (read_events(spark, data_dir).where(F.col(USER).isNotNull() & F.col(TS).isNotNull())
             .select(USER, F.date_sub(day, F.weekday(day)).alias("week"))
             .groupBy(USER).agg(F.collect_set("week").alias("weeks")))
    seen = weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    counts = seen.groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")).agg(
        F.count(F.lit(1)).alias("clients"))
    # Every client of a cohort has an event in its first week. One row per pair of weeks.
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("clients"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("cohort_size", size).withColumn("retention", F.col("clients") / F.col("cohort_size"))
