"""Funnel jobs: each reads the export tables from ``data_dir`` and returns one report.

The item funnel follows users per (user, item, UTC day) through strictly consecutive
select → view → cart → purchase runs and keeps the deepest (then latest) attempt of each
sequence. The other jobs change one thing at a time: the breakdown, the tie policy, the
sequence key, the day boundary or the item names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqfunnel.functions.names import STEPS
from seqfunnel.functions.params import session_id
from seqfunnel.functions.time import local_day, micros_to_ts
from seqfunnel.operators.funnel import (
    DAY,
    ITEM,
    TS,
    USER,
    count_steps,
    item_attempts,
    item_events,
    keep_best,
    match_attempts,
    prepare_runs,
    report_order,
    run_starts,
    sort_report,
    step_events,
    step_times,
)
from seqfunnel.operators.lookup import broadcast_if_small, with_country_zone
from seqfunnel.operators.names import apply_clean_names
from seqfunnel.sources.export import (
    read_country_zones,
    read_events,
    read_item_catalog,
    scan_shard_range,
    union_batches,
)
from seqfunnel.sources.report_io import write_report_tsv

ITEM_SEQ = [USER, ITEM, DAY]


def item_funnel(spark: SparkSession, data_dir: str, lo: str | None = None,
                hi: str | None = None, report_path: str | None = None,
                steps: Sequence[str] = STEPS) -> DataFrame:
    """Per item, user-days whose best closed attempt reached each step, sorted by
    purchase, select, view and cart counts (descending) then item name.

    ``lo``/``hi`` limit the export shards read (inclusive, default all); with
    ``report_path`` the report is also written there as tab-separated text.
    """
    events = scan_shard_range(read_events(spark, data_dir), lo, hi)
    attempts = item_attempts(events, steps)
    report = sort_report(count_steps(keep_best(attempts, ITEM_SEQ, len(steps)), [ITEM], steps),
                         steps)
    if report_path is not None:
        write_report_tsv(report, report_path, report_order(steps))
    return report


def funnel_entry_comparison(spark: SparkSession, data_dir: str, steps: Sequence[str] = STEPS) -> DataFrame:
    """The item funnel for attempts that start at each step but the last, to judge the entry step.

    Each funnel only knows its own steps, so earlier ones neither break a run nor make an instant
    ambiguous. Their counts are NULL.
    """
    events = read_events(spark, data_dir)

    def entered_at(first: int) -> DataFrame:
        own = steps[first:]
        counts = count_steps(keep_best(item_attempts(events, own), ITEM_SEQ, len(own)), [ITEM], own)
        return counts.select(F.lit(steps[first]).alias("entry_step"), ITEM,
                             *[F.col(s) if s in own else F.lit(None).cast("bigint").alias(s) for s in steps])

    return union_batches(*[entered_at(i) for i in range(len(steps) - 1)])


def best_attempt_table(events: DataFrame, steps: Sequence[str] = STEPS) -> DataFrame:
    """The kept attempt per (user, item, day) with named step times and depth."""
    return step_times(keep_best(item_attempts(events, steps), ITEM_SEQ, len(steps)), steps)


def best_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The kept (deepest, then latest) attempt per user, item and UTC day."""
    return best_attempt_table(read_events(spark, data_dir))


def funnel_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every attempt before the best-attempt choice, with ``fanout``: the number of
    attempts, over all items and days, sharing its user and select time.

    The fanout window holds the attempts of one user at one instant, a group bounded by
    the items of one event.
    """
    attempts = item_attempts(read_events(spark, data_dir))
    fanout = F.count(F.lit(1)).over(Window.partitionBy(USER, "_t0"))
    return step_times(attempts.withColumn("fanout", fanout)).select(
        USER, ITEM, DAY, "select_ts", "view_ts", "cart_ts", "purchase_ts", "depth",
        F.col("fanout").cast("bigint"))


def all_attempts_item_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item, every attempt counted (no best-attempt choice)."""
    return count_steps(item_attempts(read_events(spark, data_dir)), [ITEM])


def daily_item_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The item funnel per UTC day and item."""
    best = keep_best(item_attempts(read_events(spark, data_dir)), ITEM_SEQ)
    return count_steps(best, [DAY, ITEM])


def item_funnel_priority_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item funnel that keeps simultaneous events, ordering them by step position."""
    best = keep_best(item_attempts(read_events(spark, data_dir), ties="priority"), ITEM_SEQ)
    return count_steps(best, [ITEM])


def cross_day_item_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item funnel with one sequence per (user, item) over the whole period."""
    best = keep_best(item_attempts(read_events(spark, data_dir), per_day=False), [USER, ITEM])
    return count_steps(best, [ITEM])


def local_day_item_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item funnel with days cut at local midnight of each event's country zone."""
    events = with_country_zone(read_events(spark, data_dir), read_country_zones(spark, data_dir))
    best = keep_best(item_attempts(events, day=local_day(TS, F.col("time_zone"))), ITEM_SEQ)
    return count_steps(best, [ITEM])


def region_daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item funnel per region group, local day and item.

    Sequences are those of :func:`local_day_item_funnel` (user, item, local day); each
    kept attempt is counted under the region group of its entry (select) event, NULL
    when the country is missing from the zone lookup. Summed over regions and days the
    counts equal the local-day item funnel.
    """
    events = with_country_zone(read_events(spark, data_dir), read_country_zones(spark, data_dir),
                               region=True)
    rows = item_events(events, day=local_day(TS, F.col("time_zone")),
                       extra=[F.col("region_group")])
    labelled = prepare_runs(rows, ITEM_SEQ, [USER, ITEM], STEPS, "drop", wildcard=ITEM,
                            dedupe_on=[USER, TS, "event_name", DAY, ITEM],
                            keep_min=["region_group"])
    attempts = match_attempts(labelled, ITEM_SEQ, STEPS, gate=[ITEM], carry=["region_group"])
    best = keep_best(attempts, ITEM_SEQ, len(STEPS), carry=["region_group"])
    return count_steps(best.withColumnRenamed(DAY, "local_day"),
                       ["region_group", "local_day", ITEM])


def clean_name_report(events: DataFrame) -> DataFrame:
    """Per clean product name, the item funnel's step counts."""
    rows = apply_clean_names(item_events(events), ITEM)
    best = keep_best(item_attempts(None, items=rows), ITEM_SEQ)
    return count_steps(best, [ITEM])


def clean_name_item_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item funnel after merging escaped and spaced variants of product names."""
    return clean_name_report(read_events(spark, data_dir))


def catalog_categories(catalog: DataFrame) -> DataFrame:
    """Per clean product name in the feed, one category.

    A name listed under several ids takes the category of its most recently updated
    listing (ties: the larger id). Categories are trimmed and spelled with initial
    capitals, so ``apparel`` and ``Apparel`` are one category. One aggregation, no
    window, so a name with many listings is reduced map-side.
    """
    listings = apply_clean_names(
        catalog.where(F.col(ITEM).isNotNull())
        .select(ITEM, F.initcap(F.trim("item_category")).alias("item_category"),
                F.struct(F.col("updated_at"), F.col("item_id")).alias("_order")),
        ITEM)
    return listings.groupBy(ITEM).agg(F.max_by("item_category", "_order").alias("item_category"))


def category_item_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean-name item funnel rolled up by catalog category.

    Names join the feed by clean name because purchase events mostly lack item ids.
    Per category: sequences (user, item, day) whose kept attempt reached each step and
    the number of names counted; names missing from the feed and empty item lists fall
    under a NULL category. Both sides of the join hold one row per name.
    """
    per_name = clean_name_report(read_events(spark, data_dir))
    categories = broadcast_if_small(catalog_categories(read_item_catalog(spark, data_dir)))
    joined = per_name.join(categories, ITEM, "left")
    report = joined.groupBy("item_category").agg(
        *[F.sum(s).cast("bigint").alias(s) for s in STEPS],
        F.count(ITEM).alias("n_names"))
    return sort_report(report, label="item_category")


def cross_item_attempts(events: DataFrame, steps: Sequence[str] = STEPS) -> DataFrame:
    """Attempts per (user, UTC day) over step events of any item."""
    rows = step_events(events, steps)
    labelled = prepare_runs(rows, [USER, DAY], [USER], steps, "drop",
                            dedupe_on=[USER, TS, "event_name", DAY])
    return match_attempts(labelled, [USER, DAY], steps)


def cross_item_daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day, users whose best attempt over all their step events, whatever the
    item, reached each step."""
    best = keep_best(cross_item_attempts(read_events(spark, data_dir)), [USER, DAY])
    return count_steps(best, [DAY])


def open_funnel_counts(labelled: DataFrame, seq_keys: Sequence[str], by: Sequence[str],
                       steps: Sequence[str] = STEPS) -> DataFrame:
    """Per group and step: sequences with a run of the step (``reached``) and those where
    such a run is directly followed by a run of the next step (``continued``). NULL items
    never move on."""
    steps = list(steps)
    runs = run_starts(labelled)
    nxt = F.create_map(*[F.lit(x) for pair in zip(steps[1:], steps[:-1]) for x in pair])
    reach = runs.select(*seq_keys, F.col("event_name").alias("step"),
                        F.lit(1).alias("_reach"), F.lit(0).alias("_cont"))
    cont = (runs.where((F.col("prev_event_name") == nxt[F.col("event_name")])
                       & F.col(ITEM).isNotNull())
            .select(*seq_keys, F.col("prev_event_name").alias("step"),
                    F.lit(0).alias("_reach"), F.lit(1).alias("_cont")))
    per_seq = (reach.unionByName(cont).groupBy(*seq_keys, "step")
               .agg(F.max("_reach").alias("_reach"), F.max("_cont").alias("_cont")))
    return (per_seq.groupBy(*by, "step")
            .agg(F.sum("_reach").cast("bigint").alias("reached"),
                 F.sum("_cont").cast("bigint").alias("continued"))
            .where(F.col("reached") > 0))


def open_item_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open funnel per item: per step, user-days reaching it and moving straight on."""
    rows = item_events(read_events(spark, data_dir))
    labelled = prepare_runs(rows, ITEM_SEQ, [USER, ITEM], STEPS, "drop", wildcard=ITEM,
                            dedupe_on=[USER, TS, "event_name", DAY, ITEM])
    return open_funnel_counts(labelled, ITEM_SEQ, [ITEM])


def purchase_values(events: DataFrame) -> DataFrame:
    """Per (user, purchase time, item name): the value of the distinct purchased item
    entries, price times quantity with NULL quantity as 1 and NULL price as 0."""
    entries = (events.where((F.col("event_name") == "purchase") & F.col(USER).isNotNull())
               .select(USER, TS, F.explode("items").alias("it"))
               .select(USER, TS, F.col("it.item_id").alias("item_id"),
                       F.col("it.item_name").alias(ITEM), F.col("it.price").alias("price"),
                       F.col("it.quantity").alias("quantity"))
               .where(F.col(ITEM).isNotNull())
               .dropDuplicates([USER, TS, "item_id", ITEM, "price", "quantity"]))
    value = F.coalesce(F.col("price"), F.lit(0.0)) * F.coalesce(F.col("quantity"), F.lit(1))
    return entries.groupBy(USER, TS, ITEM).agg(F.sum(value).alias("value"))


def revenue_per_item_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item, the number and value of kept attempts that reached the purchase step."""
    events = read_events(spark, data_dir)
    best = keep_best(item_attempts(events), ITEM_SEQ).where(F.col("_t3").isNotNull())
    values = purchase_values(events).withColumnRenamed(TS, "_t3")
    joined = best.join(values, [USER, ITEM, "_t3"], "left")
    return joined.groupBy(ITEM).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum(F.coalesce(F.col("value"), F.lit(0.0))).alias("purchase_value"))


def funnel_rates(report: DataFrame) -> DataFrame:
    """Step-to-step and overall conversion of an item report; NULL on a zero base."""
    def rate(num: str, den: str):
        return F.when(F.col(den) > 0, F.col(num).cast("double") / F.col(den))
    return report.select(
        ITEM,
        rate("view_item", "select_item").alias("view_rate"),
        rate("add_to_cart", "view_item").alias("cart_rate"),
        rate("purchase", "add_to_cart").alias("purchase_rate"),
        rate("purchase", "select_item").alias("overall_rate"))


def item_funnel_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item, step-to-step and overall conversion rates of the item funnel."""
    return funnel_rates(item_funnel(spark, data_dir))


def step_counts_per_user(events: DataFrame) -> DataFrame:
    best = keep_best(item_attempts(events), ITEM_SEQ)
    return count_steps(best, [ITEM, USER])


def user_item_step_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item and user, days whose best attempt reached each step."""
    return step_counts_per_user(read_events(spark, data_dir))


def step_count_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item-user pairs (non-NULL items) per combination of per-step day counts."""
    counts = step_counts_per_user(read_events(spark, data_dir))
    return counts.groupBy(*STEPS).agg(
        F.count(F.when(F.col(ITEM).isNotNull(), F.lit(1))).alias("n_pairs"))


def multi_cart_user_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smallest user whose kept attempts all fall on one day and hold several
    distinct cart times, with that user's kept attempts that reached the cart."""
    best = best_attempt_table(read_events(spark, data_dir))
    chosen = (best.groupBy(USER)
              .agg(F.count_distinct(DAY).alias("_days"),
                   F.count_distinct("cart_ts").alias("_carts"))
              .where((F.col("_days") == 1) & (F.col("_carts") > 1))
              .agg(F.min(USER).alias(USER))
              .where(F.col(USER).isNotNull()))
    # ``chosen`` holds at most one row.
    return (best.join(F.broadcast(chosen), USER, "left_semi")
            .where(F.col("cart_ts").isNotNull()))


def ordered_session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed funnel per (user, reported session): per device category of the kept
    attempt's entry instant, sessions whose kept attempt reached each step."""
    events = read_events(spark, data_dir)
    rows = (step_events(events, STEPS, extra=[session_id().alias("ga_session_id"),
                                              F.col("device.category").alias("category")])
            .where(F.col("ga_session_id").isNotNull()))
    seq = [USER, "ga_session_id"]
    labelled = prepare_runs(rows, seq, seq, STEPS, "drop",
                            dedupe_on=[USER, "ga_session_id", TS, "event_name"],
                            keep_min=["category"])
    attempts = match_attempts(labelled, seq, STEPS, carry=["category"])
    best = keep_best(attempts, seq, len(STEPS), carry=["category"])
    return count_steps(best, ["category"])


__all__ = [
    "item_funnel",
    "best_attempts",
    "funnel_attempts",
    "all_attempts_item_funnel",
    "daily_item_funnel",
    "item_funnel_priority_ties",
    "cross_day_item_funnel",
    "local_day_item_funnel",
    "region_daily_funnel",
    "clean_name_item_funnel",
    "category_item_funnel",
    "cross_item_daily_funnel",
    "open_item_funnel",
    "revenue_per_item_funnel",
    "item_funnel_rates",
    "user_item_step_counts",
    "step_count_profiles",
    "multi_cart_user_lookup",
    "ordered_session_funnel",
    "micros_to_ts",
]


REPORT_SCHEMA = "item_name string, select_item bigint, view_item bigint, add_to_cart bigint, purchase bigint"


def export_report_tsv(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the item funnel report as tab-separated text with a header and return the
    folder read back. Without ``out_path`` a fresh folder under the shared checkpoint
    folder is used."""
    from seqfunnel.session import scratch_path
    from seqfunnel.sources.report_io import read_report_tsv

    path = out_path or scratch_path(spark, "item-funnel-report")
    item_funnel(spark, data_dir, report_path=path)
    return read_report_tsv(spark, path, REPORT_SCHEMA)
