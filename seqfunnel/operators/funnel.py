"""Closed funnels: strictly consecutive runs of the steps, per sequence.

Pipeline (item funnel): keep step events, explode items, deduplicate, drop ambiguous
instants, label runs, match attempts, keep the best attempt per sequence, count per item.

Plan shape, chosen for very large and skewed exports:

* one hash shuffle on (user, time bucket) serves deduplication, the tie check (windows on
  one instant) and the run windows, because every key used below includes both;
* runs are labelled with the two-level scan of :mod:`seqfunnel.operators.scan`, so one busy
  client's day is sorted by many tasks;
* an attempt is matched with one aggregation keyed on (sequence, run_id - step index):
  the run holding step k of the attempt that starts at run s has run_id s + k, so each run
  feeds exactly one group. This replaces the self-joins on run ids and needs no window
  over a whole sequence;
* the best attempt and the report are partial (map-side) aggregations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqfunnel.functions.names import STEPS, check_steps, step_index, step_rank
from seqfunnel.functions.time import micros_to_ts, time_bucket, utc_day
from seqfunnel.operators.scan import name_changes, segment_sequence

USER = "user_pseudo_id"
TS = "event_timestamp"
NAME = "event_name"
DAY = "event_day"
ITEM = "item_name"
BUCKET = "_bucket"
RANK = "_rank"

# Default width of the time slices ordered scans are split into.
DEFAULT_BUCKET_SECONDS = 900

# Output names of the step times of the standard funnel.
STEP_TIME_NAMES = {
    "select_item": "select_ts",
    "view_item": "view_ts",
    "add_to_cart": "cart_ts",
    "purchase": "purchase_ts",
}


def step_time_name(step: str) -> str:
    return STEP_TIME_NAMES.get(step, f"{step}_ts")


def step_events(events: DataFrame, steps: Sequence[str] = STEPS,
                day: Column | None = None, extra: Sequence[Column] = ()) -> DataFrame:
    """Step events with a user: (user, time in microseconds, name, day, *extra)."""
    steps = check_steps(steps)
    day = utc_day(TS) if day is None else day
    return (events
            .where(F.col(NAME).isin(list(steps)) & F.col(USER).isNotNull()
                   & F.col(TS).isNotNull())
            .select(F.col(USER), F.col(TS), F.col(NAME), day.alias(DAY), *extra))


def item_events(events: DataFrame, steps: Sequence[str] = STEPS,
                day: Column | None = None, extra: Sequence[Column] = ()) -> DataFrame:
    """One row per step event and items entry; an empty item list gives one row with a
    NULL item. Only ``items.item_name`` is read from the nested list."""
    return step_events(events, steps, day,
                       [*extra, F.explode_outer(F.col("items.item_name")).alias(ITEM)])


def prepare_runs(rows: DataFrame, seq_keys: Sequence[str], tie_keys: Sequence[str],
                 steps: Sequence[str] = STEPS, ties: str = "drop",
                 wildcard: str | None = None,
                 bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                 dedupe_on: Sequence[str] | None = None,
                 keep_min: Sequence[str] = ()) -> DataFrame:
    """Deduplicate, resolve ties and label runs.

    ``seq_keys`` is the sequence key (e.g. user, item, day). ``tie_keys`` with the event
    time names an instant; with ``ties='drop'`` every row at an instant carrying two or
    more names is removed. ``wildcard`` names a key column whose NULL stands for any
    value (the NULL item): such a row is dropped when any key at its instant is
    ambiguous, and an ambiguous NULL key drops every row at its instant. With
    ``ties='priority'`` nothing is dropped and tied rows are ordered by step position.

    Rows equal on ``dedupe_on`` collapse to one; columns in ``keep_min`` keep their
    smallest value among the collapsed rows.

    Rows without a user or a time belong to no sequence and are left out. Adds
    ``prev_event_name`` and ``run_id`` (0 for a sequence's first run).
    """
    if ties not in ("drop", "priority"):
        raise ValueError("ties must be 'drop' or 'priority'")
    seq_keys, tie_keys = list(seq_keys), list(tie_keys)
    dedupe_on = list(dedupe_on) if dedupe_on is not None else list(
        dict.fromkeys([*seq_keys, *tie_keys, TS, NAME]))
    x = (rows.where(F.col(USER).isNotNull() & F.col(TS).isNotNull())
         .withColumn(BUCKET, time_bucket(TS, bucket_seconds))
         .repartition(USER, BUCKET))
    if keep_min:
        x = x.groupBy(*dedupe_on, BUCKET).agg(*[F.min(c).alias(c) for c in keep_min])
    else:
        x = x.dropDuplicates([*dedupe_on, BUCKET])
    x = x.withColumn(RANK, step_rank(NAME, steps))
    if ties == "drop":
        x = drop_ambiguous(x, tie_keys, wildcard)
    # The ``keep_min`` columns end the sort order. They never decide it (they only break
    # ties between rows that are equal on every other order key), but naming them keeps
    # them in the scan's summary branch, so both branches read one shuffle instead of
    # two that differ by a pruned column.
    return segment_sequence(x, seq_keys, [TS, RANK, *keep_min], BUCKET, NAME, name_changes,
                            "prev_event_name", "run_id", not_null=[USER])


def ambiguity_flags(rows: DataFrame, tie_keys: Sequence[str],
                    wildcard: str | None = None) -> DataFrame:
    """Flag rows at an instant where a (tie key, time) carries two or more names.

    Windows are partitioned by (user, bucket, ...) plus the instant, so they reuse the
    (user, bucket) shuffle; each window holds only the rows of one instant.
    """
    tie_keys = list(tie_keys)
    base = [k for k in tie_keys if k != wildcard]
    inst_keys = list(dict.fromkeys([USER, BUCKET, *base, TS]))
    per_key = Window.partitionBy(*inst_keys, *([wildcard] if wildcard else []))
    x = rows.withColumn("_amb", F.size(F.collect_set(NAME).over(per_key)) > 1)
    if wildcard is None:
        return x.withColumn("_drop", F.col("_amb"))
    per_instant = Window.partitionBy(*inst_keys)
    x = (x.withColumn("_any_amb", F.max(F.col("_amb")).over(per_instant))
         .withColumn("_null_amb", F.max(F.when(F.col(wildcard).isNull(), F.col("_amb")))
                     .over(per_instant)))
    drop = (F.col("_amb")
            | (F.col(wildcard).isNull() & F.col("_any_amb"))
            | F.coalesce(F.col("_null_amb"), F.lit(False)))
    return x.withColumn("_drop", drop).drop("_any_amb", "_null_amb")


def drop_ambiguous(rows: DataFrame, tie_keys: Sequence[str],
                   wildcard: str | None = None) -> DataFrame:
    """Remove every row at an ambiguous instant (see :func:`ambiguity_flags`)."""
    return ambiguity_flags(rows, tie_keys, wildcard).where(~F.col("_drop")).drop("_amb", "_drop")


def run_starts(labelled: DataFrame) -> DataFrame:
    """One row per run: its first row, which carries the run's time and name."""
    return labelled.where(F.col("prev_event_name").isNull()
                          | (F.col(NAME) != F.col("prev_event_name")))


def match_attempts(labelled: DataFrame, seq_keys: Sequence[str],
                   steps: Sequence[str] = STEPS,
                   gate: Sequence[str] = (), carry: Sequence[str] = ()) -> DataFrame:
    """Every attempt: an entry-step run and the times of the runs that follow it
    directly, step by step. After a missed step all later steps are NULL; a NULL in
    any ``gate`` column stops the attempt at the entry step.

    Output: seq_keys, ``_t0`` .. ``_t{n-1}`` (microseconds, NULL when not reached),
    ``depth`` and the ``carry`` columns of the entry run.
    """
    steps = check_steps(steps)
    seq_keys = list(seq_keys)
    idx = step_index(NAME, steps)
    runs = (run_starts(labelled)
            .withColumn("_idx", idx)
            .where(F.col("_idx").isNotNull())
            .withColumn("_start", F.col("run_id") - F.col("_idx")))
    grouped = (runs.groupBy(*seq_keys, "_start")
               .agg(*[F.min(F.when(F.col("_idx") == k, F.col(TS))).alias(f"_r{k}")
                      for k in range(len(steps))],
                    *[F.min(F.when(F.col("_idx") == 0, F.col(c))).alias(c) for c in carry])
               .where(F.col("_r0").isNotNull()))
    gate_ok = F.lit(True)
    for g in gate:
        gate_ok = gate_ok & F.col(g).isNotNull()
    reached = [F.col("_r0")]
    for k in range(1, len(steps)):
        cond = reached[-1].isNotNull() & F.col(f"_r{k}").isNotNull()
        if k == 1:
            cond = cond & gate_ok
        reached.append(F.when(cond, F.col(f"_r{k}")))
    out = grouped.select(*seq_keys, *[r.alias(f"_t{k}") for k, r in enumerate(reached)],
                         *carry)
    depth = sum((F.col(f"_t{k}").isNotNull().cast("int") for k in range(len(steps))),
                F.lit(0))
    return out.withColumn("depth", depth.cast("int"))


# Entry times are packed below the depth in one long so that the best attempt is a
# max over fixed-width values, which Spark runs as a hash aggregation. Valid for event
# times from 1970 up to 2112 (below 2**52 microseconds).
_DEPTH_SHIFT = 1 << 52


def keep_best(attempts: DataFrame, seq_keys: Sequence[str], n_steps: int = 4,
              carry: Sequence[str] = ()) -> DataFrame:
    """The deepest attempt per sequence; among equally deep ones the latest entry.

    A partial aggregation, so a sequence with very many attempts is reduced map-side.
    """
    seq_keys = list(seq_keys)
    rank = (F.col("depth").cast("long") * F.lit(_DEPTH_SHIFT) + F.col("_t0")).alias("_key")
    best = (attempts.select(*seq_keys, rank, *[F.col(f"_t{k}") for k in range(n_steps)], *carry)
            .groupBy(*seq_keys)
            .agg(F.max("_key").alias("_key"),
                 *[F.max_by(F.col(f"_t{k}"), F.col("_key")).alias(f"_t{k}")
                   for k in range(1, n_steps)],
                 *[F.max_by(F.col(c), F.col("_key")).alias(c) for c in carry]))
    return best.select(
        *seq_keys,
        (F.col("_key") % F.lit(_DEPTH_SHIFT)).alias("_t0"),
        *[F.col(f"_t{k}") for k in range(1, n_steps)],
        *carry,
        F.shiftright(F.col("_key"), 52).cast("int").alias("depth"))


def step_times(attempts: DataFrame, steps: Sequence[str] = STEPS) -> DataFrame:
    """Replace internal step times by named TIMESTAMP columns (select_ts, ...)."""
    cols = [c for c in attempts.columns if not c.startswith("_t")]
    depth_last = [c for c in cols if c != "depth"]
    return attempts.select(
        *depth_last,
        *[micros_to_ts(f"_t{k}").alias(step_time_name(s)) for k, s in enumerate(steps)],
        *(["depth"] if "depth" in cols else []))


def count_steps(attempts: DataFrame, by: Sequence[str],
                steps: Sequence[str] = STEPS) -> DataFrame:
    """Per group, how many attempts reached each step (one column per step name)."""
    return attempts.groupBy(*by).agg(
        *[F.count(F.col(f"_t{k}")).alias(s) for k, s in enumerate(steps)])


def report_order(steps: Sequence[str] = STEPS, label: str = ITEM) -> list[Column]:
    """Report order: last step, first step, then the middle steps, all descending,
    then the label ascending."""
    steps = list(steps)
    order = [steps[-1], steps[0], *steps[1:-1]]
    return [*(F.col(s).desc() for s in order), F.col(label).asc()]


def sort_report(report: DataFrame, steps: Sequence[str] = STEPS,
                label: str = ITEM) -> DataFrame:
    return report.orderBy(*report_order(steps, label))


def item_attempts(events: DataFrame, steps: Sequence[str] = STEPS, ties: str = "drop",
                  per_day: bool = True, day: Column | None = None,
                  items: DataFrame | None = None,
                  bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """All attempts of the item funnel from raw events.

    ``items`` may replace the exploded item events (for cleaned names); ``per_day=False``
    lets sequences cross midnight.
    """
    rows = items if items is not None else item_events(events, steps, day)
    seq = [USER, ITEM, DAY] if per_day else [USER, ITEM]
    labelled = prepare_runs(rows, seq, [USER, ITEM], steps, ties, wildcard=ITEM,
                            bucket_seconds=bucket_seconds,
                            dedupe_on=[USER, TS, NAME, DAY, ITEM])
    return match_attempts(labelled, seq, steps, gate=[ITEM])
