"""Models fitted to funnel step sequences.

Sequences here are a user's step events of one UTC day (or one reported session),
whatever the item, with simultaneous different names dropped and repeats collapsed into
runs, exactly as in the cross-item funnel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqfunnel.functions.names import STEPS
from seqfunnel.operators.chains import (
    START,
    absorption_probability,
    converting_transitions,
    sequence_transitions,
    transition_probabilities,
)
from seqfunnel.operators.funnel import (
    DAY,
    ITEM,
    NAME,
    TS,
    USER,
    count_steps,
    item_attempts,
    keep_best,
    prepare_runs,
    run_starts,
    step_events,
)
from seqfunnel.plans.funnels import cross_item_attempts
from seqfunnel.plans.sequences import session_step_runs
from seqfunnel.session import scratch_path
from seqfunnel.sources.export import read_events

DAY_SEQ = [USER, DAY]
# How far ahead a purchase is predicted.
HORIZON_DAYS = 14
# Stands for the days since the last activity on a user's first day.
NEVER = 90


def daily_step_runs(events: DataFrame) -> DataFrame:
    """Step events labelled with runs per (user, UTC day), items ignored."""
    rows = step_events(events)
    return prepare_runs(rows, DAY_SEQ, [USER], STEPS, "drop",
                        dedupe_on=[USER, TS, NAME, DAY])


def step_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-order transition counts and probabilities between consecutive step runs
    of a user's day, with 'start' and 'end' states."""
    labelled = daily_step_runs(read_events(spark, data_dir))
    return transition_probabilities(sequence_transitions(labelled, DAY_SEQ))


def markov_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of conversions lost if each of select, view and cart were removed from an
    absorbing chain fitted to step paths cut at their first purchase."""
    labelled = daily_step_runs(read_events(spark, data_dir))
    counts_df = (converting_transitions(labelled, DAY_SEQ)
                 .groupBy("from_step", "to_step").agg(F.count(F.lit(1)).alias("n")))
    # At most (steps + 1) x (steps + 2) aggregated rows.
    counts = {(r["from_step"], r["to_step"]): r["n"] for r in counts_df.collect()}
    base = absorption_probability(counts)
    rows = []
    for step in STEPS[:-1]:
        p_s = absorption_probability(counts, removed=step)
        rows.append((step, None if base == 0 else 1.0 - p_s / base))
    return spark.createDataFrame(rows, "step string, removal_effect double")


def next_step_examples(events: DataFrame) -> DataFrame:
    """One example per run of a (user, session): the previous and current run names
    (context) and the next run name, or 'end' (target)."""
    seq = [USER, "ga_session_id"]
    runs = run_starts(session_step_runs(events)).select(
        *seq, "run_id", F.coalesce("prev_event_name", F.lit(START)).alias("prev_step"),
        F.col(NAME).alias("last_step"))
    nxt = runs.select(*seq, (F.col("run_id") - 1).alias("run_id"),
                      F.col("last_step").alias("next_step"))
    return (runs.join(nxt, [*seq, "run_id"], "left")
            .withColumn("next_step", F.coalesce("next_step", F.lit("end"))))


def fit_next_step(examples: DataFrame) -> DataFrame:
    """Most frequent next step per (prev_step, last_step) context, with its share of
    the context's examples (ties broken by name)."""
    counts = examples.groupBy("prev_step", "last_step", "next_step").agg(
        F.count(F.lit(1)).alias("n"))
    # One row per context and candidate: at most (steps + 1)^2 x (steps + 1) rows.
    ctx = Window.partitionBy("prev_step", "last_step")
    ranked = (counts.withColumn("support", F.sum("n").over(ctx))
              .withColumn("_r", F.row_number().over(ctx.orderBy(F.col("n").desc(),
                                                                F.col("next_step")))))
    return ranked.where(F.col("_r") == 1).select(
        "prev_step", "last_step", F.col("next_step").alias("predicted_step"),
        (F.col("n") / F.col("support")).alias("probability"), "support")


def next_step_accuracy(model: DataFrame, examples: DataFrame) -> DataFrame:
    """Share of examples whose next step the model predicts (unknown contexts miss)."""
    joined = examples.join(model, ["prev_step", "last_step"], "left")
    return joined.agg(F.avg((F.col("predicted_step") == F.col("next_step")).cast("double"))
                      .alias("accuracy"), F.count(F.lit(1)).alias("n_examples"))


def next_step_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-step model for on-site prompts: per context of the last two step runs in a
    session, the most likely next step and its probability."""
    return fit_next_step(next_step_examples(read_events(spark, data_dir)))


def daily_step_features(events: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Per (user, UTC day), what was known at the end of the day: its step event counts and funnel
    depth, earlier active and purchase days, and the days since the last one with step events.

    ``label`` says whether the user purchases within the next ``horizon`` days. It is NULL where the
    events end before that. History windows run over one row per user and day, so a group is at most
    the number of days observed.
    """
    ev = step_events(events).select(USER, DAY, NAME)
    counts = ev.groupBy(USER, DAY).agg(
        *[F.count(F.when(F.col(NAME) == s, 1)).cast("double").alias(f"n_{s}") for s in STEPS])
    best = keep_best(cross_item_attempts(events), DAY_SEQ).select(
        *DAY_SEQ, F.col("depth").cast("double").alias("depth"))
    # One scalar: the last day with step events.
    last_day = ev.agg(F.max(DAY)).first()[0]
    history = Window.partitionBy(USER).orderBy(F.unix_date(DAY))
    earlier = history.rowsBetween(Window.unboundedPreceding, -1)
    bought = (F.col("n_purchase") > 0).cast("double")
    later = F.coalesce(F.max(bought).over(history.rangeBetween(1, horizon)), F.lit(0.0))
    known = F.date_add(DAY, horizon) <= F.lit(last_day)
    return (counts.join(best, DAY_SEQ, "left")
            .withColumn("depth", F.coalesce("depth", F.lit(0.0)))
            .withColumn("prior_days", (F.row_number().over(history) - 1).cast("double"))
            .withColumn("prior_purchase_days", F.coalesce(F.sum(bought).over(earlier), F.lit(0.0)))
            .withColumn("days_since", F.coalesce(F.datediff(DAY, F.lag(DAY).over(history)), F.lit(NEVER)).cast("double"))
            .withColumn("label", F.when(known, later)))


FEATURES = [f"n_{s}" for s in STEPS] + ["depth", "prior_days", "prior_purchase_days", "days_since"]


def fit_propensity(features: DataFrame, split: str | None = None, horizon: int = HORIZON_DAYS,
                   columns: Sequence[str] = FEATURES):
    """Logistic regression of the label on daily step activity.

    With a day ``split`` it learns what could be known by then: only from days whose whole horizon
    lies before the end of the split day.
    """
    known = features.where(F.col("label").isNotNull())
    if split is not None:
        known = known.where(F.date_add(DAY, horizon) <= F.lit(split).cast("date"))
    assembler = VectorAssembler(inputCols=list(columns), outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[assembler, lr]).fit(known)


def score_propensity(model, features: DataFrame) -> DataFrame:
    """Add ``purchase_probability``, the modelled chance of a purchase within the horizon."""
    scored = model.transform(features)
    positive = vector_to_array(F.col("probability"))[1]
    return scored.select(USER, DAY, *FEATURES, "label", positive.alias("purchase_probability"))


def purchase_propensity_model(spark: SparkSession, data_dir: str, split: str | None = None) -> DataFrame:
    """Score each (user, day) with the chance of a purchase in the next two weeks, by a model of all
    days whose outcome is known (by the day ``split``, if given)."""
    path = scratch_path(spark, "step-features")
    daily_step_features(read_events(spark, data_dir)).write.parquet(path)
    features = spark.read.parquet(path)
    return score_propensity(fit_propensity(features, split), features)


def daily_conversion(events: DataFrame) -> DataFrame:
    """Per UTC day: user-days (summed over items) reaching select and purchase in the
    item funnel, and their ratio."""
    best = keep_best(item_attempts(events), [USER, ITEM, DAY])
    return with_conversion(count_steps(best, [DAY]))


def with_conversion(per_day: DataFrame) -> DataFrame:
    """Add ``conversion``: purchases over selects, NULL on a day without selects."""
    return per_day.withColumn(
        "conversion", F.when(F.col("select_item") > 0,
                             F.col("purchase") / F.col("select_item")))


def funnel_anomalies(per_day: DataFrame, window_days: int = 7, drop_ratio: float = 0.5,
                     deviations: float = 2.0) -> DataFrame:
    """Flag days whose conversion falls below ``drop_ratio`` times that of the previous
    ``window_days`` calendar days taken together, by more than chance explains.

    A day with few selects may lack purchases by chance: the purchases missing from the
    expected number must exceed ``deviations`` times its square root. Days without rows are
    days without selects. The window runs over one row per day.
    """
    ordered = Window.orderBy(F.datediff(DAY, F.lit("1970-01-01"))).rangeBetween(-window_days, -1)
    selects, purchases = (F.sum(c).over(ordered) for c in ("select_item", "purchase"))
    out = per_day.withColumn("baseline", F.when(selects > 0, purchases / selects))
    expected = F.col("baseline") * F.col("select_item")
    alert = ((F.col("purchase") < expected * drop_ratio)
             & (expected - F.col("purchase") > deviations * F.sqrt(expected)))
    return out.withColumn("is_alert", F.coalesce(alert, F.lit(False))).select(
        DAY, "select_item", "purchase", "conversion", "baseline", "is_alert")


def funnel_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day, item-funnel conversion against the previous week's, with an alert
    flag for sharp drops."""
    return funnel_anomalies(daily_conversion(read_events(spark, data_dir)))
