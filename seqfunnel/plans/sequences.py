"""Run and path jobs over funnel item events.

A run is a stretch of equal step names in a (user, item, day) sequence; a path is the
comma-joined names of a sequence's runs. These jobs expose the intermediate tables of the
item funnel (runs, traces, ambiguous instants) and the path analyses built on them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqfunnel.functions.names import STEPS, step_rank
from seqfunnel.functions.params import session_id
from seqfunnel.functions.time import micros_to_ts, time_bucket, utc_day
from seqfunnel.operators.asof import latest_known
from seqfunnel.operators.funnel import (
    BUCKET,
    DAY,
    DEFAULT_BUCKET_SECONDS,
    ITEM,
    NAME,
    TS,
    USER,
    item_events,
    keep_best,
    match_attempts,
    prepare_runs,
    run_starts,
    step_events,
)
from seqfunnel.operators.paths import (
    adjacent_pair,
    first_whole_name,
    path_frequency_counts,
    run_path,
)
from seqfunnel.operators.scan import join_null_safe, number_rows
from seqfunnel.sources.export import read_events

ITEM_SEQ = [USER, ITEM, DAY]


def labelled_item_runs(events: DataFrame, ties: str = "drop", per_day: bool = True,
                       steps: Sequence[str] = STEPS) -> DataFrame:
    """Item events with ``prev_event_name`` and ``run_id`` per sequence."""
    seq = ITEM_SEQ if per_day else [USER, ITEM]
    return prepare_runs(item_events(events, steps), seq, [USER, ITEM], steps, ties, wildcard=ITEM,
                        dedupe_on=[USER, TS, NAME, DAY, ITEM])


def item_runs(events: DataFrame) -> DataFrame:
    """One row per run: its name, first time and number of item events."""
    labelled = labelled_item_runs(events)
    return (labelled.groupBy(*ITEM_SEQ, "run_id")
            .agg(F.min_by(NAME, TS).alias(NAME), F.min(TS).alias("_run_ts"),
                 F.count(F.lit(1)).alias("n_events")))


def item_event_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapsed runs of funnel item events per user, item and UTC day."""
    runs = item_runs(read_events(spark, data_dir))
    return runs.select(*ITEM_SEQ, "run_id", NAME, micros_to_ts("_run_ts").alias("run_ts"),
                       "n_events")


def _trace(events: DataFrame, per_day: bool) -> DataFrame:
    labelled = labelled_item_runs(events, ties="priority", per_day=per_day)
    return labelled.select(USER, micros_to_ts(TS).alias("event_ts"), NAME, ITEM, DAY,
                           F.col("_rank").alias("step_rank"), "prev_event_name", "run_id")


def daily_run_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every funnel item event with its previous name and run id per (user, item, day);
    simultaneous events are kept and ordered by step position."""
    return _trace(read_events(spark, data_dir), per_day=True)


def cross_day_run_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`daily_run_trace`, with one sequence per (user, item) across days."""
    return _trace(read_events(spark, data_dir), per_day=False)


def ambiguous_instants(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user, item, instant) keys whose item events carry two or more step names."""
    rows = item_events(read_events(spark, data_dir))
    return (rows.groupBy(USER, ITEM, TS)
            .agg(F.count_distinct(NAME).alias("n_names"))
            .where(F.col("n_names") > 1)
            .select(USER, ITEM, micros_to_ts(TS).alias("event_ts"), "n_names"))


def sequence_path_table(events: DataFrame, steps: Sequence[str] = STEPS) -> DataFrame:
    """Per sequence: its path, distinct run times, and its last run's name and time."""
    runs = run_starts(labelled_item_runs(events, steps=steps))
    return runs.groupBy(*ITEM_SEQ).agg(
        run_path("run_id", NAME).alias("event_seq"),
        F.count_distinct(TS).alias("n_times"),
        F.max_by(NAME, "run_id").alias("_last_name"),
        F.max(TS).alias("_last_ts"))


def sequence_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, item and UTC day: the run path and its number of distinct run times."""
    return sequence_path_table(read_events(spark, data_dir)).select(
        *ITEM_SEQ, "event_seq", "n_times")


def last_run_per_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final run of each sequence with the path leading to it."""
    return sequence_path_table(read_events(spark, data_dir)).select(
        *ITEM_SEQ, F.col("_last_name").alias(NAME), micros_to_ts("_last_ts").alias("run_ts"),
        "event_seq")


def path_frequency(spark: SparkSession, data_dir: str, steps: Sequence[str] = STEPS) -> DataFrame:
    """Per whole-day path, distinct (user, start of the path's last run)."""
    return path_frequency_counts(sequence_path_table(read_events(spark, data_dir), steps))


SID = "ga_session_id"


def session_step_runs(events: DataFrame) -> DataFrame:
    """Funnel step events (any item) per (user, reported session id), duplicates
    collapsed, instants carrying two or more step names dropped, runs labelled.

    Sessions cross midnight freely; events without a session id are left out.
    """
    rows = (step_events(events, STEPS, extra=[session_id().alias(SID)])
            .where(F.col(SID).isNotNull()))
    seq = [USER, SID]
    return prepare_runs(rows, seq, seq, STEPS, "drop", dedupe_on=[USER, SID, TS, NAME])


def session_path_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per path of funnel-step runs within a reported session: the number of sessions
    (user, session id) following it and of distinct users among them.

    Unlike :func:`path_frequency`, a path follows the visit across items and midnight.
    """
    runs = run_starts(session_step_runs(read_events(spark, data_dir)))
    paths = runs.groupBy(USER, SID).agg(run_path("run_id", NAME).alias("event_seq"))
    return paths.groupBy("event_seq").agg(F.count(F.lit(1)).alias("n_sessions"),
                                          F.count_distinct(USER).alias("n_users"))


def top_paths(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent whole-day paths with their rank (a top-k report)."""
    freq = path_frequency(spark, data_dir)
    order = [F.col("n").desc(), F.col("event_seq").asc()]
    top = freq.orderBy(*order).limit(k)
    # At most k rows reach this window.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("path_rank"),
                      "event_seq", "n")


def running_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """On every run, the path of run names so far within its sequence.

    The output grows with the square of a sequence's run count by definition; the window
    runs over collapsed runs, not events.
    """
    runs = item_runs(read_events(spark, data_dir))
    w = (Window.partitionBy(*ITEM_SEQ).orderBy("run_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return runs.select(*ITEM_SEQ, "run_id",
                       F.array_join(F.collect_list(NAME).over(w), ",").alias("path_so_far"))


def step_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each distinct path, raw 1-based offsets of 'view_item' and 'select_item'."""
    paths = sequence_paths(spark, data_dir).select("event_seq").distinct()
    view = F.instr(F.col("event_seq"), "view_item")
    select = F.instr(F.col("event_seq"), "select_item")
    return paths.select("event_seq", view.alias("view_pos"), select.alias("select_pos"),
                        (view - select).alias("diff"))


def which_step_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paths where whole-name select and view runs are adjacent: total run times and
    which of the two names comes first, sorted by total descending."""
    paths = sequence_paths(spark, data_dir)
    adjacent = paths.where(adjacent_pair("event_seq", "select_item", "view_item"))
    grouped = adjacent.groupBy("event_seq").agg(F.sum("n_times").alias("n_times"))
    first = F.when(first_whole_name("event_seq", "view_item")
                   < first_whole_name("event_seq", "select_item"), F.lit("view first")) \
        .otherwise(F.lit("select first"))
    return (grouped.select("event_seq", F.col("n_times").cast("bigint"),
                           first.alias("which_event_first"))
            .orderBy(F.col("n_times").desc(), F.col("which_event_first").desc()))


def events_by_priority(spark: SparkSession, data_dir: str,
                       bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Number each user's distinct funnel events by time, ties by step position.

    A distributed row number, so a busy client's events are numbered by many tasks.
    """
    rows = (step_events(read_events(spark, data_dir))
            .select(USER, TS, NAME).withColumn(BUCKET, time_bucket(TS, bucket_seconds))
            .repartition(USER, BUCKET)
            .dropDuplicates([USER, BUCKET, TS, NAME])
            .withColumn("_rank", step_rank(NAME)))
    numbered = number_rows(rows, [USER], [TS, "_rank"], BUCKET, "n", not_null=[USER])
    return numbered.select(USER, micros_to_ts(TS).alias("event_ts"), NAME, "n")


def nest_item_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nested row per (user, instant, step) with its sorted distinct item names."""
    rows = item_events(read_events(spark, data_dir))
    names = F.array_sort(F.collect_set(ITEM))
    return (rows.groupBy(USER, TS, NAME).agg(names.alias("_names"))
            .select(USER, micros_to_ts(TS).alias("event_ts"), NAME,
                    F.transform("_names", lambda n: F.struct(n.alias("item_name")))
                    .alias("items")))


def funnel_exit_actions(spark: SparkSession, data_dir: str, steps: Sequence[str] = STEPS) -> DataFrame:
    """What clients do right after they leave the item funnel, by the last step they reached.

    A client leaves at the last event of that step's run. The next event of the day counts, whatever
    its name or items; ``share`` is its part of all attempts that ended at the step.
    """
    events = read_events(spark, data_dir)
    labelled = labelled_item_runs(events, steps=steps)
    times = [f"_t{k}" for k in range(len(steps))]
    unfinished = (keep_best(match_attempts(labelled, ITEM_SEQ, steps, gate=[ITEM]), ITEM_SEQ, len(steps))
                  .where(F.col("depth") < len(steps)).withColumn("_run_ts", F.greatest(*times)))
    ends = labelled.groupBy(*ITEM_SEQ, "run_id").agg(F.min(TS).alias("_run_ts"), F.max(TS).alias("_left"))
    # Times count backwards here, so that the next event is the latest one known.
    left = (join_null_safe(unfinished, ends, [*ITEM_SEQ, "_run_ts"], exact=[USER, DAY, "_run_ts"])
            .select(USER, DAY, F.element_at(F.array(*map(F.lit, steps)), F.col("depth")).alias("last_step"),
                    (-F.col("_left") - 1).alias("_back")))
    seen = events.where(F.col(USER).isNotNull()).select(
        USER, (-F.col(TS)).alias("_back"), F.struct(TS, NAME).alias("next"))
    actions = (left.join(latest_known(left, seen, [USER], "_back", "next"), [USER, "_back"])
               .withColumn("next_event", F.when(utc_day(F.col("next")[TS]) == F.col(DAY), F.col("next")[NAME]))
               .groupBy("last_step", "next_event")
               .agg(F.count(F.lit(1)).alias("attempts"), F.count_distinct(USER).alias("clients")))
    # One row per step and event name reaches this window.
    return actions.withColumn("share", F.col("attempts") / F.sum("attempts").over(Window.partitionBy("last_step")))
