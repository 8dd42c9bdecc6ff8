"""Streaming jobs that keep result tables current as export shards arrive.

Each job reads the export folder as a file stream and handles every micro-batch with
``foreachBatch`` in three idempotent steps:

1. the batch's rows (reduced to what the result needs) are written to a staging table,
   partitioned by the result's partition key and the batch id, so a retried batch
   overwrites exactly its own staging files;
2. the result partitions touched by the batch are listed (a handful of days or shards,
   never the rows);
3. those partitions are recomputed from all staged rows with the batch library and
   replaced in the result table with dynamic partition overwrite.

Shared sessions need no recomputing: the stream itself remembers what it has seen.

Progress lives in the stream checkpoint, so a stopped job resumes at the first
unfinished batch, and the staged writes make re-running that batch harmless. Rows that
arrive late simply touch an older partition again, so a day's funnel keeps changing for
as long as its rows can still arrive (three days by the export's rules).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from seqfunnel.operators.funnel import DAY, ITEM, USER, count_steps, item_attempts, item_events, keep_best
from seqfunnel.functions.params import session_id
from seqfunnel.plans.models import funnel_anomalies, with_conversion
from seqfunnel.plans.quality import quality_report, quality_rows
from seqfunnel.schema import EVENT_COLUMNS, SHOP_EVENTS_SCHEMA

BATCH = "_batch"

# Result schemas, declared so that partition values read back with their own types
# (a shard name such as 20231002 stays text).
QUALITY_SCHEMA = ("event_date string, n_rows bigint, n_repeats bigint, n_null_user bigint, "
                  "n_no_session bigint, n_text_session bigint, n_repeated_key bigint, "
                  "n_late bigint, n_tied bigint")
DAILY_FUNNEL_SCHEMA = ("event_day date, item_name string, select_item bigint, "
                       "view_item bigint, add_to_cart bigint, purchase bigint")
STAGED_ITEMS_SCHEMA = ("user_pseudo_id string, event_timestamp bigint, event_name string, "
                       "item_name string, event_day date")
STAGED_QUALITY_SCHEMA = ("user_pseudo_id string, event_timestamp bigint, event_name string, no_session boolean, "
                         "text_session boolean, repeated_key boolean, late boolean, digest_a bigint, "
                         "digest_b bigint, event_date string")
PAIRS_SCHEMA = "user_pseudo_id string, ga_session_id bigint, _batch int"
ALERTS_SCHEMA = ("event_day date, select_item bigint, purchase bigint, conversion double, "
                 "baseline double, is_alert boolean")


def _overwrite(df: DataFrame, path: str, *partitions: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions).parquet(path))


def _touched(df: DataFrame, col: str) -> list:
    # Distinct partition keys of one micro-batch: a few days, shards or buckets.
    return [r[0] for r in df.select(col).distinct().collect()]


def run_stream(spark: SparkSession, source: str, state_dir: str,
               handle: Callable[[DataFrame, int], None], files_per_batch: int = 16,
               prepare: Callable[[DataFrame], DataFrame] = lambda events: events) -> None:
    """Stream the export folder ``source`` through ``prepare``, which may keep state, and then
    batch by batch through ``handle`` until no file is left.

    ``state_dir`` holds the stream checkpoint; starting again with the same folder
    resumes from the saved progress.
    """
    stream = (spark.readStream.schema(SHOP_EVENTS_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch).parquet(source)
              .select(*EVENT_COLUMNS))
    query = (prepare(stream).writeStream.foreachBatch(handle)
             .option("checkpointLocation", f"{state_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_daily_funnel(spark: SparkSession, path: str) -> DataFrame:
    """The table kept by :func:`incremental_daily_item_funnel`."""
    return (spark.read.schema(DAILY_FUNNEL_SCHEMA).parquet(path).where(F.col("select_item").isNotNull())
            .select(DAY, ITEM, "select_item", "view_item", "add_to_cart", "purchase"))


def incremental_daily_item_funnel(spark: SparkSession, source: str, state_dir: str,
                                  result_path: str, files_per_batch: int = 16,
                                  after_batch: Callable[[], None] | None = None) -> DataFrame:
    """Keep the per-day, per-item funnel table at ``result_path`` current while the
    export streams in; returns the result table. ``after_batch`` runs once the table
    holds a micro-batch's changes, to refresh results derived from it."""
    staged_path = f"{state_dir}/item_events"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = item_events(batch).withColumn(BATCH, F.lit(batch_id))
        _overwrite(rows, staged_path, DAY, BATCH)
        days = _touched(rows, DAY)
        if not days:
            return
        staged = (spark.read.schema(STAGED_ITEMS_SCHEMA).parquet(staged_path)
                  .where(F.col(DAY).isin(days))
                  .select(USER, "event_timestamp", "event_name", DAY, ITEM))
        best = keep_best(item_attempts(None, items=staged), [USER, ITEM, DAY])
        # A late row can end a day's only attempts. A row without counts for every touched day makes
        # sure that the day is replaced even if nothing is left of it.
        emptied = spark.createDataFrame([(d,) for d in days], f"{DAY} date")
        _overwrite(count_steps(best, [DAY, ITEM]).unionByName(emptied, allowMissingColumns=True), result_path, DAY)
        if after_batch is not None:
            after_batch()

    run_stream(spark, source, state_dir, handle, files_per_batch)
    return read_daily_funnel(spark, result_path)


def streaming_funnel_anomaly_alerts(spark: SparkSession, source: str, state_dir: str,
                                    result_path: str, files_per_batch: int = 16) -> DataFrame:
    """Keep the daily conversion alerts at ``result_path`` current while the export
    streams in; returns the alert table.

    The per-day, per-item funnel is kept under ``state_dir`` by
    :func:`incremental_daily_item_funnel`. After every micro-batch the alerts are
    recomputed from that table summed over items: it holds one row per (day, item), so
    the refresh costs a read of days times items, not of the events. A late row changes
    its day's conversion and so the baselines of the week after it, which the full
    refresh covers.
    """
    daily_path = f"{state_dir}/daily_item_funnel"

    def refresh() -> None:
        daily = read_daily_funnel(spark, daily_path)
        per_day = daily.groupBy(DAY).agg(F.sum("select_item").alias("select_item"),
                                         F.sum("purchase").alias("purchase"))
        alerts = funnel_anomalies(with_conversion(per_day))
        alerts.write.mode("overwrite").parquet(result_path)

    incremental_daily_item_funnel(spark, source, f"{state_dir}/daily", daily_path,
                                  files_per_batch, after_batch=refresh)
    return spark.read.schema(ALERTS_SCHEMA).parquet(result_path)


def streaming_shared_sessions(spark: SparkSession, source: str, state_dir: str,
                              result_path: str, files_per_batch: int = 16) -> DataFrame:
    """Flag the (user, session id) pairs whose id has several users while the export streams in.

    The stream's own state remembers every pair seen, so a micro-batch only writes the pairs that are
    new: its cost doesn't grow with history. ``result_path`` is the table of all pairs, and what is
    returned reads the shared ones from it, at any time. Keep the state in RocksDB, as
    ``build_session`` does; it may outgrow an executor's memory.
    """
    sid = "ga_session_id"

    def new_pairs(events: DataFrame) -> DataFrame:
        return (events.select(USER, session_id().alias(sid)).where(F.col(sid).isNotNull())
                .dropDuplicates([USER, sid]))

    def handle(batch: DataFrame, batch_id: int) -> None:
        _overwrite(batch.withColumn(BATCH, F.lit(batch_id)), result_path, BATCH)

    run_stream(spark, source, state_dir, handle, files_per_batch, new_pairs)
    pairs = spark.read.schema(PAIRS_SCHEMA).parquet(result_path).drop(BATCH)
    shared = pairs.groupBy(sid).agg(F.count(USER).alias("n_users")).where(F.col("n_users") > 1)
    return pairs.join(shared, sid).select(USER, sid, "n_users")


def streaming_event_quality(spark: SparkSession, source: str, state_dir: str,
                            result_path: str, files_per_batch: int = 16) -> DataFrame:
    """Keep the per-shard quality report at ``result_path`` current while the export
    streams in; repeats and ties are judged over all pieces of a shard."""
    staged_path = f"{state_dir}/quality_rows"

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The shards are noted while the rows are staged, as any further use of the batch reads its files again.
        seen = Observation()
        rows = quality_rows(batch).withColumn(BATCH, F.lit(batch_id))
        _overwrite(rows.observe(seen, F.collect_set("event_date").alias("shards")), staged_path, "event_date", BATCH)
        staged = (spark.read.schema(STAGED_QUALITY_SCHEMA).parquet(staged_path)
                  .where(F.col("event_date").isin(seen.get["shards"])))
        _overwrite(quality_report(staged), result_path, "event_date")

    run_stream(spark, source, state_dir, handle, files_per_batch)
    return spark.read.schema(QUALITY_SCHEMA).parquet(result_path).select(
        "event_date", "n_rows", "n_repeats", "n_null_user", "n_no_session", "n_text_session",
        "n_repeated_key", "n_late", "n_tied")
