"""Product jobs: missing ids of purchased products, products viewed together, abandoned carts,
clicks in product lists.

Products go by their clean names throughout, since the export spells one name in several ways
and mostly lacks the ids of purchased products.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqfunnel.functions.params import session_id
from seqfunnel.functions.time import micros_to_ts
from seqfunnel.operators.asof import latest_known
from seqfunnel.operators.funnel import ITEM, NAME, TS, USER
from seqfunnel.operators.lookup import broadcast_if_small, join_groups
from seqfunnel.operators.names import NOT_SET, apply_clean_names, clean_name_map
from seqfunnel.schema import EVENT_COLUMNS
from seqfunnel.sources.export import read_events, read_item_catalog

SID = "ga_session_id"
# Items of one session that a task pairs with the session's others at a time.
PAIRED_AT_ONCE = 200


def _given(value: str) -> Column:
    """Whether a name or id is there: neither NULL nor '(not set)'."""
    return F.col(value).isNotNull() & (F.col(value) != NOT_SET)


def repair_item_ids(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every items entry of the purchase events with the product id it most likely stands for.

    ``id_source`` tells where ``resolved_id`` comes from: the entry itself (reported), the client's
    latest event up to the purchase that has an id for the same product (history), or the only
    listing of that name (catalog). Names with several listings are ambiguous, others unknown.
    """
    entries = (events.select(NAME, USER, TS, F.explode("items").alias("it"))
               .select(NAME, USER, TS, "it.item_name", "it.item_id", F.col("it.item_name").alias("product")))
    names = clean_name_map(entries, "product")
    bought = apply_clean_names(entries.where(F.col(NAME) == "purchase"), "product", names)
    with_id = entries.where(F.col(USER).isNotNull() & _given("item_id") & F.col("product").isNotNull())
    known = apply_clean_names(with_id, "product", names).where(_given("product"))
    asked = bought.where(F.col(USER).isNotNull() & ~F.coalesce(_given("item_id"), F.lit(False)) & _given("product"))
    history = latest_known(asked, known, [USER, "product"], TS, "item_id").withColumnRenamed("item_id", "_past_id")

    listings = apply_clean_names(catalog.select("item_id", F.col(ITEM).alias("product")), "product")
    listed = broadcast_if_small(listings.where(_given("product")).groupBy("product").agg(
        F.count(F.lit(1)).alias("_listings"), F.min("item_id").alias("_listed_id")))
    source = (F.when(_given("item_id"), "reported").when(F.col("_past_id").isNotNull(), "history")
              .when(F.col("_listings") == 1, "catalog").when(F.col("_listings") > 1, "ambiguous").otherwise("unknown"))
    found = (F.when(F.col("id_source") == "reported", F.col("item_id"))
             .when(F.col("id_source") == "history", F.col("_past_id"))
             .when(F.col("id_source") == "catalog", F.col("_listed_id")))
    return (bought.join(history, [USER, "product", TS], "left").join(listed, "product", "left")
            .withColumn("id_source", source)
            .select(USER, micros_to_ts(TS).alias("event_ts"), ITEM, "item_id", found.alias("resolved_id"), "id_source"))


def purchase_item_id_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchased products with their ids, repaired where missing, so that purchases can be joined
    to other events and to the product feed by id."""
    return repair_item_ids(read_events(spark, data_dir), read_item_catalog(spark, data_dir))


def pairs_per_session(sessions: DataFrame, at_once: int = PAIRED_AT_ONCE) -> DataFrame:
    """(item_a, item_b) for every two of a session's ``items``, an ascending array.

    Sessions with more than ``at_once`` items are dealt out: each task pairs some of the items with
    those that follow, so that no task makes all pairs of a very long session.
    """
    def paired(rows: DataFrame) -> DataFrame:
        firsts = rows.select("items", "start", F.posexplode(F.slice("items", F.col("start") + 1, F.lit(at_once)))
                             .alias("place", "item_a"))
        rest = F.slice("items", F.col("start") + F.col("place") + 2, F.size("items"))
        return firsts.select("item_a", F.explode(rest).alias("item_b"))

    short = sessions.where(F.size("items").between(2, at_once)).select("items", F.lit(0).alias("start"))
    starts = F.sequence(F.lit(0), F.size("items") - 1, F.lit(at_once))
    long = (sessions.where(F.size("items") > at_once).select("items", F.explode(starts).alias("start"))
            .repartition("items", "start"))
    return paired(short).unionByName(paired(long))


def items_viewed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every two products viewed in one session, the sessions that viewed both and each.

    A session is a client's reported session id; how often and in which order it viewed a product
    doesn't matter. Counts per pair are combined before they are shuffled.
    """
    views = (read_events(spark, data_dir).where((F.col(NAME) == "view_item") & F.col(USER).isNotNull())
             .select(USER, session_id().alias(SID), F.explode("items.item_name").alias("item"))
             .where(F.col(SID).isNotNull()))
    viewed = apply_clean_names(views, "item").where(_given("item"))
    sessions = viewed.groupBy(USER, SID).agg(F.sort_array(F.collect_set("item")).alias("items"))
    pairs = pairs_per_session(sessions).groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("sessions_both"))
    per_item = broadcast_if_small(sessions.select(F.explode("items").alias("item")).groupBy("item")
                                  .agg(F.count(F.lit(1)).alias("n")))
    return (pairs.join(per_item.select(F.col("item").alias("item_a"), F.col("n").alias("sessions_a")), "item_a")
            .join(per_item.select(F.col("item").alias("item_b"), F.col("n").alias("sessions_b")), "item_b")
            .select("item_a", "item_b", "sessions_both", "sessions_a", "sessions_b"))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each client put in the cart and neither removed nor bought since.

    A purchase empties the cart, so only later events count; resent rows count once. An entry without a
    quantity is one piece. The value takes the price at which the product was last added, the highest
    if several were given then.
    """
    events = read_events(spark, data_dir).where(F.col(USER).isNotNull())
    changes = events.where(F.col(NAME).isin("add_to_cart", "remove_from_cart"))
    per_user = events.where(F.col(NAME).isin("add_to_cart", "remove_from_cart", "purchase")).groupBy(USER).agg(
        F.max(F.when(F.col(NAME) == "purchase", F.col(TS))).alias("_bought"), F.count(F.lit(1)).alias("_rows"))
    since = (join_groups(changes, per_user, [USER], "_rows")
             .where(F.col("_bought").isNull() | (F.col(TS) > F.col("_bought"))).dropDuplicates(EVENT_COLUMNS))
    entries = (since.select(USER, TS, (F.col(NAME) == "add_to_cart").alias("added"), F.explode("items").alias("it"))
               .select(USER, TS, "added", F.col("it.item_name").alias(ITEM), "it.price",
                       F.coalesce("it.quantity", F.lit(1)).alias("pieces"))
               .where(F.col(ITEM).isNotNull()))
    last = F.max(F.when(F.col("added"), F.struct(TS, "price"))).alias("last")
    carts = apply_clean_names(entries, ITEM).groupBy(USER, ITEM).agg(
        F.sum(F.when(F.col("added"), F.col("pieces")).otherwise(-F.col("pieces"))).alias("quantity"), last)
    return (carts.where(F.col("last").isNotNull() & (F.col("quantity") > 0))
            .select(USER, ITEM, "quantity", micros_to_ts(F.col(f"last.{TS}")).alias("last_added_ts"),
                    (F.col("quantity") * F.col("last.price")).alias("cart_value")))


def list_click_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each product is shown in product lists, and how often it is then selected.

    The lists that a client sees at one time are one showing. It lasts until the client's next one,
    whatever the session or day; several selections in it count once.
    """
    events = read_events(spark, data_dir).where(F.col(USER).isNotNull())
    lists = events.where(F.col(NAME) == "view_item_list")
    entries = (events.where(F.col(NAME).isin("view_item_list", "select_item"))
               .select(USER, TS, (F.col(NAME) == "select_item").alias("selected"), F.explode("items.item_name").alias(ITEM)))
    named = apply_clean_names(entries, ITEM).where(_given(ITEM))
    clicks = named.where("selected").distinct()
    last_shown = latest_known(clicks, lists.select(USER, TS, F.col(TS).alias("showing")), [USER], TS, "showing")
    seen = named.where("NOT selected").withColumnRenamed(TS, "showing")
    clicked = clicks.join(last_shown.where("showing IS NOT NULL"), [USER, TS]).drop(TS)
    per_showing = (seen.unionByName(clicked).groupBy(USER, "showing", ITEM)
                   .agg(F.min("selected").alias("_unseen"), F.max("selected").alias("selected")).where("NOT _unseen"))
    return (per_showing.groupBy(ITEM).agg(F.count(F.lit(1)).alias("shown"), F.count_if("selected").alias("selected"))
            .withColumn("click_rate", F.col("selected") / F.col("shown")))
