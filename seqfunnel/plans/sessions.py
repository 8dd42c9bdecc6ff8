"""Session analyses: co-occurrence funnels, shared session ids and rebuilt sessions.

Reported session ids are not unique across clients, may be missing and may move between
devices. The co-occurrence funnels deliberately merge every client using one id (they ask
whether the session as reported holds each step); the audits find where that happens, and
:func:`sessionize_by_inactivity` rebuilds sessions from time gaps instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqfunnel.functions.params import event_param, session_id, session_number
from seqfunnel.functions.time import micros_to_ts, time_bucket, utc_day
from seqfunnel.operators.funnel import BUCKET, DEFAULT_BUCKET_SECONDS, NAME, TS, USER
from seqfunnel.operators.graph import connected_components
from seqfunnel.operators.rows import row_digest
from seqfunnel.operators.scan import idle_gap, segment_sequence
from seqfunnel.sources.export import read_events

SID = "ga_session_id"
DEFAULT_USER = "2000000007.1690000000"
# A longer session counts as engaged.
TEN_SECONDS_MICROS = 10 * 1_000_000
THIRTY_MINUTES_MICROS = 30 * 60 * 1_000_000


def session_cooccurrence(events: DataFrame, entry: str, others: Sequence[str]) -> DataFrame:
    """Per device category of the entry events: distinct session ids holding the entry
    step, and how many of those ids also appear on each other step anywhere.

    One aggregation per session id turns the step events into flags and the set of
    entry categories, so the events are read and shuffled once and the many-to-many join
    of steps on the id is never built. The set holds at most one entry per device
    category (wrapped in a struct so a NULL category is kept). Events without an id land
    in one group whose rows count for nothing, as ``count`` skips the NULL id.
    """
    others = list(others)
    ev = (events.where(F.col(NAME).isin([entry, *others]))
          .select(F.col(NAME), session_id().alias(SID),
                  F.col("device.category").alias("category")))
    per_sid = ev.groupBy(SID).agg(
        F.collect_set(F.when(F.col(NAME) == entry, F.struct(F.col("category").alias("c"))))
        .alias("_cats"),
        *[F.max((F.col(NAME) == o).cast("int")).alias(f"_has_{o}") for o in others])
    joined = (per_sid.select(SID, F.explode("_cats").alias("_cat"),
                             *[f"_has_{o}" for o in others])
              .withColumn("category", F.col("_cat.c")))
    return joined.groupBy("category").agg(
        F.count(SID).alias(f"{entry}_events"),
        *[F.count(F.when(F.col(f"_has_{o}") == 1, F.col(SID))).alias(f"{o}_events")
          for o in others])


def session_funnel_four_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, sessions with a select and how many also hold a view, a cart and a
    purchase, over all users and in any order."""
    return session_cooccurrence(read_events(spark, data_dir), "select_item",
                                ["view_item", "add_to_cart", "purchase"])


def session_funnel_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, sessions with a product view and how many also hold a checkout and
    a purchase, in any order."""
    return session_cooccurrence(read_events(spark, data_dir), "view_item",
                                ["begin_checkout", "purchase"])


def user_session_funnel(spark: SparkSession, data_dir: str,
                        user: str = DEFAULT_USER) -> DataFrame:
    """The four-step co-occurrence funnel for one user's events."""
    events = read_events(spark, data_dir).where(F.col(USER) == user)
    return session_cooccurrence(events, "select_item",
                                ["view_item", "add_to_cart", "purchase"])


def user_session_pairs(events: DataFrame) -> DataFrame:
    """Distinct (user, session id) with a session id, and the number of distinct
    non-NULL users sharing that id."""
    pairs = (events.select(USER, session_id().alias(SID))
             .where(F.col(SID).isNotNull()).distinct())
    per_sid = pairs.groupBy(SID).agg(F.count(USER).alias("n_users"))
    return pairs.join(per_sid, SID).select(USER, SID, "n_users")


def users_per_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (user, session id) pair with the number of users sharing the id."""
    return user_session_pairs(read_events(spark, data_dir))


def shared_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs whose session id has more than one user, most shared first."""
    pairs = user_session_pairs(read_events(spark, data_dir)).where(F.col("n_users") > 1)
    return pairs.orderBy(F.col("n_users").desc(), F.col(SID).asc(), F.col(USER).asc())


def event_session_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event: session id, session number and device category."""
    return read_events(spark, data_dir).select(
        USER, micros_to_ts(TS).alias("event_ts"), NAME, session_id().alias(SID),
        session_number().alias("ga_session_number"),
        F.col("device.category").alias("category"))


def session_device_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """User sessions whose events report two or more device categories."""
    ev = (read_events(spark, data_dir)
          .select(USER, session_id().alias(SID), F.col("device.category").alias("c"))
          .where(F.col(USER).isNotNull() & F.col(SID).isNotNull()))
    return (ev.groupBy(USER, SID).agg(F.array_sort(F.collect_set("c")).alias("categories"))
            .where(F.size("categories") > 1))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per client and reported session: its span, landing and exit page, page views,
    engagement and purchase. Resent rows count once; pages are addresses without parameters.

    Only the fields in use are shuffled, with a digest of the event by which repeats are found.
    Rows are dealt by session and time slice: most sessions are summed up where their repeats
    are dropped, after a single sort, while a very long one is split over many tasks.
    """
    events = read_events(spark, data_dir)
    address = event_param("page_location", "string_value")
    page = F.substring_index(F.substring_index(address, "?", 1), "#", 1)
    digest_a, digest_b = row_digest(events)
    same_row = Window.partitionBy(USER, SID, BUCKET, "digest_a", "digest_b").orderBy(TS)
    rows = (events.select(USER, session_id().alias(SID), time_bucket(TS, DEFAULT_BUCKET_SECONDS).alias(BUCKET),
                          TS, NAME, F.when(F.col(NAME) == "page_view", page).alias("page"),
                          event_param("engagement_time_msec").alias("engagement"),
                          digest_a.alias("digest_a"), digest_b.alias("digest_b"))
            .where(F.col(USER).isNotNull() & F.col(SID).isNotNull())
            .repartition(USER, SID, BUCKET)
            .withColumn("_nth", F.row_number().over(same_row)).where("_nth = 1"))
    viewed = F.col("page").isNotNull()
    summary = rows.groupBy(USER, SID).agg(
        F.min(TS).alias("_start"), F.max(TS).alias("_end"),
        F.min(F.when(viewed, F.struct(TS, "page")))["page"].alias("landing_page"),
        F.min(F.when(viewed, F.struct(-F.col(TS), F.col("page"))))["page"].alias("exit_page"),
        F.count(F.when(F.col(NAME) == "page_view", 1)).alias("page_views"),
        F.sum(F.coalesce("engagement", F.lit(0))).alias("engagement_msec"),
        F.max(F.col(NAME) == "purchase").alias("purchased"))
    engaged = F.col("purchased") | (F.col("page_views") >= 2) | (F.col("_end") - F.col("_start") > TEN_SECONDS_MICROS)
    return summary.select(USER, SID, micros_to_ts("_start").alias("start_ts"), micros_to_ts("_end").alias("end_ts"),
                          "landing_page", "exit_page", "page_views", "engagement_msec", "purchased", engaged.alias("engaged"))


def daily_active_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: distinct clients, distinct reported session ids and rows."""
    ev = read_events(spark, data_dir).select(utc_day(TS).alias("event_day"), USER,
                                             session_id().alias(SID))
    return ev.groupBy("event_day").agg(
        F.count_distinct(USER).alias("n_clients"),
        F.count_distinct(SID).alias("n_sessions"),
        F.count(F.lit(1)).alias("n_rows"))


def approx_daily_active_clients(spark: SparkSession, data_dir: str,
                                rsd: float = 0.01) -> DataFrame:
    """Per UTC day, a HyperLogLog++ estimate of distinct clients (relative standard
    deviation ``rsd``); constant memory per day however many clients there are."""
    ev = read_events(spark, data_dir).select(utc_day(TS).alias("event_day"), USER)
    return ev.groupBy("event_day").agg(
        F.approx_count_distinct(USER, rsd).cast("double").alias("n_clients_est"))


def sessionize(events: DataFrame, max_gap_micros: int = THIRTY_MINUTES_MICROS,
               bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Label each user's events with ``session_index``: a new session starts at the
    user's first event and after more than ``max_gap_micros`` of inactivity. ``first_id`` marks
    one row of each (time, name), as an event may be reported with several session ids.

    Uses the two-level scan, so one very busy client is split over many tasks. Repeats are found
    in the scan's own order: a task sorts its rows once and holds no other copy of them.
    """
    in_order = Window.partitionBy(USER, BUCKET).orderBy(TS, NAME, SID)
    rows = (events.where(F.col(USER).isNotNull() & F.col(TS).isNotNull())
            .select(USER, TS, NAME, session_id().alias(SID))
            .withColumn(BUCKET, time_bucket(TS, bucket_seconds))
            .repartition(USER, BUCKET)
            .withColumn("_before", F.lag(F.struct(TS, NAME, SID)).over(in_order)))
    same_event = F.col("_before")[TS].eqNullSafe(F.col(TS)) & F.col("_before")[NAME].eqNullSafe(F.col(NAME))
    rows = (rows.where(~(same_event & F.col("_before")[SID].eqNullSafe(F.col(SID))) | F.col("_before").isNull())
            .withColumn("first_id", ~same_event).drop("_before"))
    return segment_sequence(rows, [USER], [TS], BUCKET, TS, idle_gap(max_gap_micros),
                            "_prev_ts", "session_index", not_null=[USER]).drop("_prev_ts")


def sessionize_by_inactivity(spark: SparkSession, data_dir: str,
                             max_gap_micros: int = THIRTY_MINUTES_MICROS) -> DataFrame:
    """Sessions rebuilt from 30-minute inactivity gaps, with their span, distinct
    (time, name) events and distinct reported session ids."""
    labelled = sessionize(read_events(spark, data_dir), max_gap_micros)
    by_id = labelled.groupBy(USER, "session_index", SID).agg(
        F.min(TS).alias("_start"), F.max(TS).alias("_end"),
        F.count_if(F.col("first_id") & F.col(NAME).isNotNull()).alias("_events"))
    return by_id.groupBy(USER, "session_index").agg(
        micros_to_ts(F.min("_start")).alias("start_ts"),
        micros_to_ts(F.max("_end")).alias("end_ts"),
        F.sum("_events").alias("n_events"),
        F.count(SID).alias("n_session_ids"))


def client_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients linked, directly or through others, by shared session ids.

    Each session id links its clients to the smallest of them (a star, never all
    pairs); connected components of these links are the clusters.
    """
    pairs = (read_events(spark, data_dir).select(USER, session_id().alias(SID))
             .where(F.col(USER).isNotNull() & F.col(SID).isNotNull()).distinct())
    hub = pairs.groupBy(SID).agg(F.min(USER).alias("_hub"))
    edges = (pairs.join(hub, SID).select(F.col(USER).alias("src"), F.col("_hub").alias("dst"))
             .distinct())
    labels = connected_components(spark, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (labels.join(sizes, "component")
            .select(F.col("node").alias(USER), F.col("component").alias("cluster_id"),
                    "cluster_size"))
