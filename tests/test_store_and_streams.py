"""Event store ingest and merge, and the streaming jobs, against their batch results."""

import os
import threading
import uuid

import pytest
from pyspark.sql import functions as F

from seqfunnel.plans import  sessions
from seqfunnel.sources import store as event_store
from seqfunnel.sources.export import read_events, table_path
from seqfunnel.sources.store import ingest_shards, merge_deliveries, merge_delivery, read_store
from seqfunnel.streaming import incremental
from tests.builders import at, event, write_events


def same_rows(a, b):
    return sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))


def test_ingest_quarantines_bad_rows_and_is_rerunnable(spark, tmp_path):
    good = event("u", 10, "view_item", ["a"])
    rows = [good, good, event(None, 11, "view_item"), event("u", 12, ""),
            event("u", 13, None), event("u", 14, "purchase", ["b"])]
    src = write_events(spark, rows, str(tmp_path))
    out = str(tmp_path / "store")
    first = sorted(map(repr, ingest_shards(spark, table_path(src, "shop_events"),
                                           f"{out}/clean", f"{out}/bad").collect()))
    assert len(first) == 2
    bad = spark.read.parquet(f"{out}/bad")
    assert sorted(r["reason"] for r in bad.collect()) == [
        "empty event_name", "missing event_name", "missing user_pseudo_id"]
    again = ingest_shards(spark, table_path(src, "shop_events"), f"{out}/clean", f"{out}/bad")
    assert sorted(map(repr, again.collect())) == first


def test_merging_deliveries_replaces_shards_and_is_idempotent(spark, small_dir, tmp_path):
    events = read_events(spark, small_dir)
    store = str(tmp_path / "store")
    shards = sorted(r[0] for r in events.select("event_date").distinct().collect())[:4]
    for shard in shards + shards[:2]:
        merge_delivery(events.where(F.col("event_date") == shard), store)
    want = events.where(F.col("event_date").isin(shards)).distinct()
    assert same_rows(read_store(spark, store), want)
    merge_delivery(events.where(F.col("event_date") == shards[0]), store)
    assert same_rows(read_store(spark, store), want)


def test_the_last_delivery_of_each_shard_stays(spark, tmp_path):
    def delivery(shard, *users):
        src = write_events(spark, [event(u, 10, "view_item", ["a"], shard=shard) for u in users], str(tmp_path))
        return shard, read_events(spark, src)

    store = str(tmp_path / "store")
    merge_deliveries([delivery("20231101", "old", "gone"), delivery("20231102", "b", "b"),
                      delivery("20231101", "new"), delivery("20231103", "c")], store)
    found = read_store(spark, store).select("event_date", "user_pseudo_id").collect()
    assert sorted(map(tuple, found)) == [("20231101", "new"), ("20231102", "b"), ("20231103", "c")]


def test_shards_are_merged_at_once_and_their_deliveries_in_turn(spark, monkeypatch):
    both, merged = threading.Barrier(2, timeout=20), []

    def merge(delivery, _):
        both.wait()
        merged.append(delivery)

    monkeypatch.setattr(event_store, "merge_delivery", merge)
    merge_deliveries([("a", "a1"), ("b", "b1"), ("a", "a2"), ("b", "b2")], "store")
    assert [d for d in merged if d[0] == "a"] == ["a1", "a2"]
    assert [d for d in merged if d[0] == "b"] == ["b1", "b2"]


def shard_folder(spark, data_dir, root):
    path = os.path.join(root, uuid.uuid4().hex[:8])
    (read_events(spark, data_dir).repartition("event_date")
     .write.option("maxRecordsPerFile", 20).partitionBy("event_date").parquet(path))
    return path


def test_quality_stream_keeps_what_the_report_needs(spark, tmp_path):
    row = event("u", at(1), "view_item", ["a"])
    src = shard_folder(spark, write_events(spark, [row, row, event("u", at(1), "purchase")], str(tmp_path)), str(tmp_path))
    got = incremental.streaming_event_quality(spark, src, str(tmp_path / "state"), str(tmp_path / "out")).collect()
    assert [(r.n_rows, r.n_repeats, r.n_tied) for r in got] == [(3, 1, 3)]
    staged = spark.read.parquet(str(tmp_path / "state" / "quality_rows"))
    assert staged.count() == 3 and not {"items", "event_params"} & set(staged.columns)


def test_late_row_can_empty_a_day(spark, tmp_path):
    source = str(tmp_path / "shards")

    def deliver(shard, *rows):
        part = read_events(spark, write_events(spark, rows, str(tmp_path)))
        part.withColumn("event_date", F.lit(shard)).coalesce(1).write.mode("append").partitionBy("event_date").parquet(source)

    deliver("20231105", event("u", at(1), "select_item", ["a"]))
    deliver("20231106", event("u", at(1), "view_item", ["a"]))  # the same instant: neither counts
    got = incremental.incremental_daily_item_funnel(spark, source, str(tmp_path / "state"), str(tmp_path / "out"), files_per_batch=1)
    assert got.collect() == []


def test_stopped_stream_goes_on_where_it_was(spark, small_dir, tmp_path, monkeypatch):
    src = shard_folder(spark, small_dir, str(tmp_path))
    write, left = incremental._overwrite, [2]

    def failing(df, path, *partitions):
        write(df, path, *partitions)
        left[0] -= 1
        if left[0] == 0:
            raise RuntimeError("stopped")  # after the second batch was written, before it was done

    args = (spark, src, str(tmp_path / "state"), str(tmp_path / "out"))
    monkeypatch.setattr(incremental, "_overwrite", failing)
    with pytest.raises(Exception, match="stopped"):
        incremental.streaming_shared_sessions(*args, files_per_batch=40)
    monkeypatch.setattr(incremental, "_overwrite", write)
    incremental.streaming_shared_sessions(*args, files_per_batch=40)
    pairs = spark.read.parquet(args[3])
    assert pairs.groupBy("_batch").count().count() > 2
    want = sessions.users_per_session(spark, small_dir).select("user_pseudo_id", "ga_session_id")
    assert same_rows(pairs.drop("_batch"), want)
