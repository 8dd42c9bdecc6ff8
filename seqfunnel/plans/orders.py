"""Order jobs: the table of orders, the campaigns that brought them, sales, and checkouts given up."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqfunnel.functions.params import event_param
from seqfunnel.functions.time import micros_to_ts
from seqfunnel.operators.asof import latest_known
from seqfunnel.operators.funnel import DAY, NAME, TS, USER, match_attempts, prepare_runs, step_events
from seqfunnel.operators.lookup import broadcast_if_small
from seqfunnel.operators.names import NOT_SET
from seqfunnel.sources.export import read_country_zones, read_events

CHECKOUT_STEPS = ("begin_checkout", "add_shipping_info", "add_payment_info", "purchase")
# The first parameter of a page address that is named utm_campaign, with its value.
CAMPAIGN = r"^[^?#]*\?(?:(?!utm_campaign(?:[=&#]|$))[^&#]*&)*utm_campaign=([^&#]*)"


def purchases(events: DataFrame) -> DataFrame:
    """The purchase events with the ``order`` that each belongs to.

    Purchases with the same transaction id are one order, those without an id one per client and time.
    """
    tid = F.col("ecommerce.transaction_id")
    has_id = F.coalesce(tid.isNotNull() & ~tid.isin("", NOT_SET), F.lit(False))
    own = F.when(~has_id, F.struct(USER, TS))
    return events.where(F.col(NAME) == "purchase").withColumn(
        "order", F.struct(F.when(has_id, tid).alias("transaction_id"), own.alias("own")))


def orders(events: DataFrame) -> DataFrame:
    """One row per order with ``order_ts`` in microseconds, however often its purchase was sent.

    Client, country and revenue are those first sent. One aggregation finds them all: the time leads
    in every value that is compared.
    """
    bought = purchases(events).select(
        "order", USER, TS, F.col("geo.country").alias("country"), F.col("ecommerce.purchase_revenue").alias("revenue"))

    def first_least(column: str):
        return F.min(F.struct(F.col(TS), F.col(column).isNull(), F.col(column).alias("v")))["v"].alias(column)

    return bought.groupBy("order").agg(
        first_least(USER), F.min(TS).alias("order_ts"), first_least("country"),
        F.max(F.struct(-F.col(TS), F.col("revenue").alias("v")))["v"].alias("revenue"),
        F.count_distinct(TS).alias("times_sent"))


def order_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shop's orders, each once although purchases are sent repeatedly."""
    return orders(read_events(spark, data_dir)).select(
        "order.transaction_id", USER, micros_to_ts("order_ts").alias("order_ts"), "country", "revenue", "times_sent")


def campaign_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue of each campaign that was the last to bring the client to the shop, and
    the clients it brought. Orders without a campaign stand under NULL."""
    events = read_events(spark, data_dir)
    page = event_param("page_location", "string_value")
    visits = (events.where(F.col(USER).isNotNull()).select(USER, TS, F.regexp_extract(page, CAMPAIGN, 1).alias("campaign"))
              .where(F.col("campaign") != ""))
    placed = orders(events).select(USER, F.col("order_ts").alias(TS), "revenue")
    last = latest_known(placed.where(F.col(USER).isNotNull()), visits, [USER], TS, "campaign")
    credited = (placed.join(last, [USER, TS], "left").groupBy("campaign")
                .agg(F.count(F.lit(1)).alias("orders"), F.sum(F.coalesce("revenue", F.lit(0.0))).alias("revenue")))
    brought = visits.groupBy("campaign").agg(F.count_distinct(USER).alias("clients"))
    both = credited.join(brought.withColumnRenamed("campaign", "_c"), F.col("campaign") == F.col("_c"), "full")
    return both.select(F.coalesce("campaign", "_c").alias("campaign"), F.coalesce("clients", F.lit(0)).alias("clients"),
                       F.coalesce("orders", F.lit(0)).alias("orders"), F.coalesce("revenue", F.lit(0.0)).alias("revenue"))


def sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, units and sales by month, region and product category, with all subtotals.

    A column that a subtotal sums up is NULL; what has no region or category is 'unknown'. An order
    counts once in every row that it has a line in. Lines are those first sent with the order.
    """
    events = read_events(spark, data_dir)
    fields = ("item_id", "item_name", "item_category", "price", "quantity")
    lines = (purchases(events).select("order", F.col(TS).alias("order_ts"), F.explode("items").alias("it"))
             .select("order", "order_ts", F.struct(*[F.col(f"it.{c}") for c in fields]).alias("line")).distinct())
    zones = broadcast_if_small(read_country_zones(spark, data_dir).select("country", F.col("region_group").alias("region")))
    placed = orders(events).select("order", "order_ts", "country").join(zones, "country", "left")
    category = F.lower(F.trim("line.item_category"))
    pieces = F.when(F.col("line").isNull(), 0).otherwise(F.coalesce("line.quantity", F.lit(1)))
    sold = [F.sum("units").alias("units"), F.sum("sales").alias("sales")]
    by_category = (
        placed.join(lines, ["order", "order_ts"], "left")
        .select("order", F.date_format(micros_to_ts("order_ts"), "yyyy-MM").alias("month"),
                F.coalesce("region", F.lit("unknown")).alias("region"),
                F.when(category != "", category).otherwise("unknown").alias("category"),
                pieces.cast("bigint").alias("units"), (pieces * F.coalesce("line.price", F.lit(0.0))).alias("sales"))
        .groupBy("order", "month", "region", "category").agg(*sold))
    # One row per order and category, then one per order: no subtotal has to tell orders apart.
    counted = [F.count(F.lit(1)).alias("orders"), *sold]
    whole = by_category.groupBy("order", "month", "region").agg(*sold).cube("month", "region").agg(*counted)
    month, region, kind = (F.col(c) for c in ("month", "region", "category"))
    split = by_category.groupingSets([[month, region, kind], [month, kind], [region, kind], [kind]],
                                     month, region, kind).agg(*counted)
    columns = ["month", "region", "category", "orders", "units", "sales"]
    return split.select(*columns).unionByName(whole.withColumn("category", F.lit(None).cast("string")).select(*columns))


def checkout_dropoff(spark: SparkSession, data_dir: str, steps: Sequence[str] = CHECKOUT_STEPS) -> DataFrame:
    """Checkouts by device category and the last step they reached, with the value of their goods.

    A checkout starts with a run of the first step and goes on while the client's next run of that
    day is the next step. Events at one instant stand in the order of the steps.
    """
    events = read_events(spark, data_dir)
    labelled = prepare_runs(step_events(events, steps), [USER, DAY], [USER], steps, "priority",
                            dedupe_on=[USER, TS, NAME, DAY])
    started = match_attempts(labelled, [USER, DAY], steps).select(
        USER, F.col("_t0").alias(TS), F.element_at(F.array(*map(F.lit, steps)), F.col("depth")).alias("last_step"))
    entry = F.struct("it.item_id", "it.item_name", "it.price", "it.quantity")
    value = F.aggregate(F.sort_array(F.collect_set("entry")), F.lit(0.0), lambda total, x: total
                        + F.coalesce(x["price"], F.lit(0.0)) * F.coalesce(x["quantity"], F.lit(1)))
    goods = (events.where((F.col(NAME) == steps[0]) & F.col(USER).isNotNull())
             .select(USER, TS, F.col("device.category").alias("category"), F.explode_outer("items").alias("it"))
             .withColumn("entry", F.when(F.col("it").isNotNull(), entry))
             .groupBy(USER, TS).agg(F.min("category").alias("category"), value.alias("value")))
    return (started.join(goods, [USER, TS]).groupBy("category", "last_step")
            .agg(F.count(F.lit(1)).alias("checkouts"), F.sum("value").alias("checkout_value")))
