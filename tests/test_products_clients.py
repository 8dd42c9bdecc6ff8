"""Hand-worked cases for products, carts, journeys, retention and the report pack."""

import csv
import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from seqfunnel.functions.names import clean_name_text
from seqfunnel.operators.asof import latest_known
from seqfunnel.plans import clients, durations, funnels, products, reports, sequences, sessions
from seqfunnel.schema import ITEM_CATALOG_SCHEMA
from seqfunnel.sources.export import Period
from tests.builders import C, DAY0, P, S, V, at, collect, event, write_events

U = "1.1"
R = "remove_from_cart"


def entry(name, item_id=None, price=None, quantity=None):
    return (item_id, name, None, None, price, quantity)


def utc(ts):
    return dt.datetime.fromtimestamp(ts / 1e6, dt.timezone.utc).replace(tzinfo=None)


@pytest.fixture()
def folder(spark, tmp_path):
    def make(rows, catalog=()):
        path = write_events(spark, rows, str(tmp_path))
        spark.createDataFrame([(i, n, None, None, None, dt.datetime(2023, 1, 1), dt.datetime(2023, 1, 1))
                               for i, n in catalog], ITEM_CATALOG_SCHEMA).write.parquet(f"{path}/item_catalog.parquet")
        return path
    return make


def test_purchased_ids_come_from_the_first_source_that_has_one(spark, folder):
    catalog = [("c1", "Mug & Co"), ("c2", "Hat"), ("c3", "Hat"), ("c4", "Pen"), ("c5", "Bag"), ("c6", "(not set)")]
    rows = [
        event(U, at(10), V, item_rows=[entry("Mug &amp;amp; Co", "old")]),
        event(U, at(20), "view_item_list", item_rows=[entry(" Mug  &amp; Co", "z9"), entry("Mug & Co", "b7")]),
        event(U, at(40), V, item_rows=[entry("Mug & Co", "later")]),
        event(U, at(5), V, item_rows=[entry("Bag", "(not set)")]),
        event("2.2", at(1), V, item_rows=[entry("Pen", "other client")]),
        event(None, at(1), V, item_rows=[entry("Pen", "no client")]),
        event(U, at(30), P, item_rows=[entry("Mug & Co", "(not set)"), entry("Mug & Co", "own"), entry("Hat"), entry("Pen"),
                                       entry("mug & co"), entry(None), entry("(not set)"), entry("(not set)", "x")]),
        event(U, at(30), P, item_rows=[entry("Pen")]),
        event(None, at(30), P, item_rows=[entry("Pen", "(not set)")]),
        event(U, at(20), P, item_rows=[entry("Mug & Co")]),
        event(U, at(5), P, item_rows=[entry("Bag")]),
    ]
    got = products.purchase_item_id_repair(spark, folder(rows, catalog)).collect()
    found = sorted((r.event_ts, str(r.item_name), str(r.item_id), str(r.resolved_id), r.id_source) for r in got)
    t5, t20, t30 = utc(at(5)), utc(at(20)), utc(at(30))
    assert found == sorted([
        (t5, "Bag", "None", "c5", "catalog"), (t20, "Mug & Co", "None", "b7", "history"),
        (t30, "Mug & Co", "(not set)", "own", "history"), (t30, "Mug & Co", "own", "own", "reported"),
        (t30, "Hat", "None", "None", "ambiguous"), (t30, "Pen", "None", "c4", "catalog"),
        (t30, "Pen", "None", "c4", "catalog"), (t30, "Pen", "(not set)", "c4", "catalog"),
        (t30, "mug & co", "None", "None", "unknown"), (t30, "None", "None", "None", "unknown"),
        (t30, "(not set)", "None", "None", "unknown"), (t30, "(not set)", "x", "x", "reported")])


@pytest.mark.parametrize("slice_seconds", [1, 7, 10_000])
def test_latest_known_equals_a_plain_lookup(spark, slice_seconds):
    rng = random.Random(slice_seconds)
    known = [(rng.choice("ab"), rng.randrange(60) * 1_000_000, str(rng.randrange(9))) for _ in range(40)]
    asked = [(k, t * 1_000_000) for k in "abc" for t in range(0, 60, 3)]
    got = latest_known(spark.createDataFrame(asked, "k string, t long"),
                       spark.createDataFrame(known + [("a", 0, None)], "k string, t long, v string"), ["k"], "t", "v", slice_seconds)
    want = set()
    for k, t in asked:
        before = [(-u, v) for key, u, v in known if key == k and u <= t]
        want.add((k, t, min(before)[1] if before else None))
    assert {tuple(r) for r in got.collect()} == want


def test_a_busy_key_is_looked_up_by_many_tasks(spark):
    known = spark.range(4000).select(F.lit("busy").alias("k"), (F.col("id") * 60_000_000).alias("t"), F.lit("v").alias("v"))
    plan = latest_known(known, known, ["k"], "t", "v")._jdf.queryExecution().toString()
    assert "REPARTITION_BY_COL" in plan and "hashpartitioning(k#" in plan and "__slice#" in plan


def test_items_viewed_together(spark, folder):
    rows = [
        event(U, at(1), V, ["Mug", "Hat"], sid=1), event(U, at(2), V, ["Hat"], sid=1), event(U, at(2), V, ["Hat"], sid=1),
        event(U, at(3), V, ["Pen &amp; Ink"], sid=1), event(U, at(4), V, ["Mug"], sid=2), event("2.2", at(4), V, ["Hat"], sid=2),
        event("2.2", at(5), V, ["Mug", None, "(not set)"], sid=2), event(U, at(6), V, ["mug", "Hat"], sid=None),
        event(None, at(6), V, ["mug", "Hat"], sid=3), event(U, at(7), S, ["Cap"], sid=1), event(U, at(8), V, ["Épée", "Zip"], sid=4),
    ]
    assert collect(products.items_viewed_together(spark, folder(rows))) == [
        ("Hat", "Mug", 2, 2, 3), ("Hat", "Pen & Ink", 1, 2, 1), ("Mug", "Pen & Ink", 1, 3, 1), ("Zip", "Épée", 1, 1, 1)]


def test_long_sessions_make_every_pair_in_parts(spark):
    items = [f"{i:03}" for i in range(23)]
    df = spark.createDataFrame([(items,), (items[:4],), (items[:1],)], "items array<string>")
    got = sorted(tuple(r) for r in products.pairs_per_session(df, at_once=5).collect())
    assert got == sorted([*itertools.combinations(items, 2), *itertools.combinations(items[:4], 2)])


def test_abandoned_carts(spark, folder):
    add, drop = (lambda u, t, *rows: event(u, at(t), C, item_rows=rows)), (lambda u, t, *rows: event(u, at(t), R, item_rows=rows))
    rows = [
        add(U, 10, entry("Mug", price=5.0, quantity=2)), add(U, 10, entry("Mug", price=5.0, quantity=2)),  # resent
        event(U, at(20), P, item_rows=[entry("Hat")]),
        add(U, 20, entry("Hat", price=1.0)),  # bought at the same instant
        add(U, 30, entry("Pen", price=2.0)), add(U, 30, entry("Pen", price=2.0)),  # resent, without a quantity
        add(U, 31, entry("Pen ", price=3.0, quantity=3), entry("Pen", price=4.0), entry("Pen")), drop(U, 32, entry("Pen")),
        add(U, 33, entry("Cap", price=9.0, quantity=1)), drop(U, 34, entry("Cap", quantity=1)),
        add(U, 35, entry("(not set)", quantity=4), entry(None, price=1.0)),
        drop("2.2", 1, entry("Mug")), add("2.2", 2, entry("Mug", price=7.0, quantity=3)), drop("3.3", 2, entry("Bag", quantity=-1)),
        add(None, 2, entry("Mug")), event("3.3", at(9), P), event("2.2", at(9), V, item_rows=[entry("Mug")]),
    ]
    assert sorted(map(str, products.abandoned_carts(spark, folder(rows)).collect())) == sorted(map(str, [
        f"Row(user_pseudo_id='1.1', item_name='(not set)', quantity=4, last_added_ts={utc(at(35))!r}, cart_value=None)",
        f"Row(user_pseudo_id='1.1', item_name='Pen', quantity=5, last_added_ts={utc(at(31))!r}, cart_value=20.0)",
        f"Row(user_pseudo_id='2.2', item_name='Mug', quantity=2, last_added_ts={utc(at(2))!r}, cart_value=14.0)"]))


def test_journey_tells_why_events_count(spark, folder):
    rows = [event(U, at(t), n, [i]) for t, n, i in [
        (1, S, "a"), (2, V, "a"), (3, V, "a"), (3, V, "a"),  # depth 2
        (4, S, "a"), (5, V, "a"), (6, C, "a"), (7, V, "a"),  # depth 3, then a step too many
        (8, S, "a"), (8, V, "a"),  # ambiguous
        (9, P, "b"), (10, S, "b")]]
    rows += [event(U, at(8), C), event(U, at(20), S), event(U, at(21), V), event("2.2", at(1), S, ["a"])]
    path = folder(rows)
    got = clients.user_item_journey(spark, path, user=U)
    second = {utc(at(t)): t for t in range(30)}
    seen = {(r.item_name, second[r.event_ts], r.event_name): (r.dropped, r.run_id, second.get(r.attempt_ts), r.counted)
            for r in got.collect()}
    gone = (True, None, None, False)
    assert seen == {
        ("a", 1, S): (False, 0, 1, False), ("a", 2, V): (False, 1, 1, False), ("a", 3, V): (False, 1, 1, False),
        ("a", 4, S): (False, 2, 4, True), ("a", 5, V): (False, 3, 4, True), ("a", 6, C): (False, 4, 4, True),
        ("a", 7, V): (False, 5, None, False), ("a", 8, S): gone, ("a", 8, V): gone, (None, 8, C): gone,
        ("b", 9, P): (False, 0, None, False), ("b", 10, S): (False, 1, 10, True),
        (None, 20, S): (False, 0, 20, True), (None, 21, V): (False, 1, None, False)}
    one = clients.user_item_journey(spark, path, user=U, item="a")
    assert sorted(map(str, one.collect())) == sorted(map(str, got.where("item_name = 'a'").collect()))


def test_weekly_retention(spark, folder):
    monday = dt.datetime(2023, 11, 6, tzinfo=dt.timezone.utc)
    def day(n):
        return monday + dt.timedelta(days=n)
    rows = [event(u, at(s, day(d)), V) for u, s, d in [
        ("1.1", 0, 0), ("1.1", 86399.999999, 6), ("1.1", 0, 7), ("1.1", 5, 7), ("1.1", 0, 21), ("2.2", 86399, -1), ("2.2", 0, 0),
        ("3.3", 9, 3), ("3.3", 9, 3), (None, 0, 0)]]
    got = {(str(r.cohort_week), r.weeks_later): tuple(r)[2:] for r in clients.weekly_client_retention(spark, folder(rows)).collect()}
    assert got == {("2023-10-30", 0): (1, 1, 1.0), ("2023-10-30", 1): (1, 1, 1.0), ("2023-11-06", 0): (2, 2, 1.0),
                   ("2023-11-06", 1): (1, 2, 0.5), ("2023-11-06", 3): (1, 2, 0.5)}


def test_report_pack_equals_the_reports_of_its_period(spark, small_dir, tmp_path):
    out, period = str(tmp_path / "pack"), Period(small_dir, "20231101", "20231130")
    got = {(r.report, r.label, r.measure): r.value
           for r in reports.period_report_pack(spark, small_dir, period.lo, period.hi, out_dir=out).collect()}
    want = {}
    for job in (funnels.item_funnel, sequences.path_frequency, sessions.session_funnel_by_device,
                durations.run_duration_histogram, sessions.daily_active_clients):
        for row in job(spark, period).collect():
            label, *values = row
            name = job.__name__
            want |= {(name, None if label is None else str(label), m): v for m, v in zip(row.__fields__[1:], values)}
    assert got == want
    lines = [r.value for r in spark.read.text(f"{out}/item_funnel").collect()]
    names = [r.item_name or "" for r in funnels.item_funnel(spark, period).collect()]
    assert [fields[0] for fields in csv.reader(lines, delimiter="\t")] == ["item_name", *names]


def test_report_pack_reads_only_the_shards_in_range(spark, tmp_path):
    good = [event(U, at(i, DAY0 + dt.timedelta(days=d)), n, ["a"], sid=1) for d in range(3) for i, n in enumerate([S, V, C, P])]
    path = write_events(spark, good, str(tmp_path))
    store = tmp_path / "store"
    spark.read.parquet(f"{path}/shop_events.parquet").write.partitionBy("event_date").parquet(str(store / "shop_events.parquet"))
    broken = store / "shop_events.parquet" / "event_date=20231107"
    for file in broken.glob("*.parquet"):
        file.write_bytes(b"not a table")
    got = reports.period_report_pack(spark, str(store), "20231105", "20231106")
    assert {r.value for r in got.where("report = 'item_funnel'").collect()} == {2}


def test_clean_names_decode_until_nothing_changes():
    assert clean_name_text("&amp;amp;quot;Hi&amp;#39;") == "\"Hi'"
