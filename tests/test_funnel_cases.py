"""Hand-worked cases for the funnels, runs, paths and durations."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from seqfunnel.plans import durations, funnels, sequences, sessions
from tests.builders import C, DAY0, P, S, V, at, collect, event, micros, write_events

U = "1.1"


def us(t: int) -> int:
    """Microsecond ``t`` of the test day."""
    return micros(DAY0) + t


@pytest.fixture()
def folder(spark, tmp_path):
    def make(rows):
        return write_events(spark, rows, str(tmp_path))
    return make


def funnel_rows(spark, data_dir, ties="drop"):
    job = funnels.item_funnel if ties == "drop" else funnels.item_funnel_priority_ties
    return {r[0]: tuple(r[1:]) for r in job(spark, data_dir).collect()}


ITEM2 = [event(U, us(3), S, ["i2"]), event(U, us(4), V, ["i2"]), event(U, us(7), C, ["i2"]),
         event(U, us(8), P, ["i2"])]


def item1(*pairs):
    return [event(U, us(t), n, ["i1"]) for t, n in pairs]


SCENARIOS = {
    "X1": item1((1, S), (2, V), (5, C), (6, P)),
    "X2": item1((1, S), (2, V), (2, V), (5, C), (6, P)),
    "X3": item1((1, S), (2, V), (3, V), (5, C), (6, P)),
    "X4": item1((6, P), (2, V), (1, S), (5, C), (3, V), (1, V)),
}


@pytest.mark.parametrize("case", ["X1", "X2", "X3"])
def test_ordinal_scenarios_reach_purchase(spark, folder, case):
    d = folder(SCENARIOS[case] + ITEM2)
    for ties in ("drop", "priority"):
        assert funnel_rows(spark, d, ties) == {"i1": (1, 1, 1, 1), "i2": (1, 1, 1, 1)}


def test_tie_at_entry_drops_the_attempt_but_priority_keeps_it(spark, folder):
    d = folder(SCENARIOS["X4"] + ITEM2)
    assert funnel_rows(spark, d, "drop") == {"i2": (1, 1, 1, 1)}
    assert funnel_rows(spark, d, "priority") == {"i1": (1, 1, 1, 1), "i2": (1, 1, 1, 1)}
    trace = sequences.daily_run_trace(spark, d).where(F.col("item_name") == "i1")
    ids = [r["run_id"] for r in trace.orderBy("event_ts", "step_rank").collect()]
    assert ids == [0, 1, 1, 1, 2, 3]


def test_nested_events_over_two_days(spark, folder):
    d1 = dt.datetime(2020, 11, 5, tzinfo=dt.timezone.utc)
    d2 = dt.datetime(2020, 11, 6, tzinfo=dt.timezone.utc)
    rows = [event(U, at(8 * 3600, d1), S, ["a"]), event(U, at(8 * 3600, d1), V, ["a"]),
            event(U, at(8 * 3600 + 300, d1), C, ["a"]), event(U, at(8 * 3600 + 600, d1), P, ["a"]),
            event(U, at(9 * 3600, d2), S, ["a"]), event(U, at(9 * 3600, d2), V, ["a"])]
    d = folder(rows)
    assert funnel_rows(spark, d, "drop") == {}
    assert collect(sequences.path_frequency(spark, d)) == [("add_to_cart,purchase", 1)]
    assert funnel_rows(spark, d, "priority") == {"a": (2, 2, 1, 1)}


TRACE_DAY = dt.datetime(2020, 12, 17, tzinfo=dt.timezone.utc)


def _t(h, m, s, frac, day=TRACE_DAY):
    return micros(day) + ((h * 60 + m) * 60 + s) * 1_000_000 + frac


FLAT_TRACE = [
    (_t(4, 28, 8, 49080), [S, V]), (_t(4, 38, 36, 881569), [V]), (_t(4, 38, 43, 972254), [V]),
    (_t(4, 42, 25, 473803), [S, V]), (_t(10, 43, 57, 858017), [V]), (_t(10, 44, 3, 11708), [C]),
    (_t(11, 51, 30, 499570), [P]), (_t(23, 11, 25, 40744), [P]), (_t(23, 31, 48, 402142), [P]),
    (_t(23, 35, 32, 864993), [P]), (_t(23, 52, 55, 369926), [P]),
    (_t(0, 29, 27, 27164, dt.datetime(2020, 12, 19, tzinfo=dt.timezone.utc)), [P]),
]


@pytest.fixture()
def flat_trace(folder):
    return folder([event(U, ts, n, ["journal"]) for ts, names in FLAT_TRACE for n in names])


def test_flat_trace_runs_and_funnels(spark, flat_trace):
    trace = sequences.daily_run_trace(spark, flat_trace).orderBy("event_ts", "step_rank")
    assert [r["run_id"] for r in trace.collect()] == [0, 1, 1, 1, 2, 3, 3, 4, 5, 5, 5, 5, 5, 0]
    assert funnel_rows(spark, flat_trace, "drop") == {}
    assert funnel_rows(spark, flat_trace, "priority") == {"journal": (1, 1, 1, 1)}
    assert collect(sequences.path_frequency(spark, flat_trace)) == [
        ("purchase", 1), ("view_item,add_to_cart,purchase", 1)]


def test_flat_trace_gaps_ordinals_and_durations(spark, flat_trace):
    gaps = {(str(r["event_day"]), r["event_name"]): (r["mean_gap"], r["day_mean"])
            for r in durations.event_gap_stats(spark, flat_trace).collect()}
    assert gaps[("2020-12-17", S)] == (0.0, 8867.0)
    assert gaps[("2020-12-17", V)][0] == 22554.0
    assert gaps[("2020-12-17", C)][0] == 4047.0
    assert gaps[("2020-12-17", P)][0] is None
    assert gaps[("2020-12-19", P)] == (None, None)
    assert [r["n"] for r in durations.occurrence_ordinals(spark, flat_trace).orderBy("n").collect()] == [1, 2, 3, 4, 5]
    runs = durations.run_durations(spark, flat_trace).where(F.col("event_day") == "2020-12-17")
    got = sorted((r["event_name"], r["duration_seconds"]) for r in runs.collect())
    assert got == sorted([(S, 0), (S, 0), (V, 635), (V, 21692), (C, 0), (P, 43284)])
    daily = durations.daily_run_duration(spark, flat_trace).where(F.col("event_day") == "2020-12-17")
    means = [r["day_mean"] for r in daily.collect()]
    assert means and all(m == pytest.approx(65611 / 6) for m in means)


def test_null_item_wildcard_in_tie_drop(spark, folder):
    rows = [event(U, us(1), S, ["a", "b"]), event(U, us(1), V, ["a"]), event(U, us(1), S, [])]
    runs = sequences.item_event_runs(spark, folder(rows))
    assert [(r["item_name"], r["event_name"]) for r in runs.collect()] == [("b", S)]
    rows = [event(U, us(1), S, []), event(U, us(1), V, []), event(U, us(1), S, ["a"])]
    assert sequences.item_event_runs(spark, folder(rows)).count() == 0


@pytest.mark.parametrize("names,expected", [
    ([S, V, C, V, P], (1, 1, 1, 0)),
    ([S, "page_view", V], (1, 1, 0, 0)),
])
def test_closed_means_adjacent_runs(spark, folder, names, expected):
    d = folder([event(U, us(10 * (i + 1)), n, ["a"]) for i, n in enumerate(names)])
    assert funnel_rows(spark, d) == {"a": expected}


def test_attempts_do_not_cross_midnight(spark, folder):
    d = folder([event(U, at(86400 - 60), S, ["a"]), event(U, at(86400 + 60), V, ["a"])])
    assert funnel_rows(spark, d) == {"a": (1, 0, 0, 0)}
    assert funnels.cross_day_item_funnel(spark, d).collect()[0][1:] == (1, 1, 0, 0)


def test_null_item_stops_at_entry_step_but_has_a_full_path(spark, folder):
    d = folder([event(U, us(10 * (i + 1)), n, []) for i, n in enumerate([S, V, C, P])])
    assert funnel_rows(spark, d) == {None: (1, 0, 0, 0)}
    assert collect(sequences.path_frequency(spark, d)) == [
        ("select_item,view_item,add_to_cart,purchase", 1)]


def test_latest_of_equally_deep_attempts_is_kept(spark, folder):
    d = folder([event(U, us(t), n, ["a"]) for t, n in [(1, S), (2, V), (3, S), (4, V)]])
    best = funnels.best_attempts(spark, d).collect()
    assert len(best) == 1 and best[0]["depth"] == 2
    assert best[0]["select_ts"] == dt.datetime.fromtimestamp(us(3) / 1e6, dt.timezone.utc).replace(tzinfo=None)


def test_paths_count_users_not_items(spark, folder):
    d = folder([event(U, us(1), S, ["a", "b"]), event(U, us(2), V, ["a", "b"])])
    assert collect(sequences.path_frequency(spark, d)) == [("select_item,view_item", 1)]
    assert funnel_rows(spark, d) == {"a": (1, 1, 0, 0), "b": (1, 1, 0, 0)}


def test_session_funnels_ignore_order_and_merge_users(spark, folder):
    d = folder([event(U, us(1), P, sid=5), event(U, us(2), S, sid=5)])
    assert [tuple(r) for r in sessions.session_funnel_four_steps(spark, d).collect()] == [
        ("desktop", 1, 0, 0, 1)]
    d = folder([event("1", us(1), V, sid=9), event("2", us(2), P, sid=9),
                event("3", us(3), V, sid=None, category="tablet")])
    got = {r[0]: tuple(r[1:]) for r in sessions.session_funnel_by_device(spark, d).collect()}
    assert got == {"desktop": (1, 0, 1), "tablet": (0, 0, 0)}
    assert collect(sessions.shared_sessions(spark, d)) == [("1", 9, 2), ("2", 9, 2)]
    # One id entered from two devices counts under both; a NULL category is its own group.
    d = folder([event("1", us(1), V, sid=4, category="mobile"), event("2", us(2), V, sid=4),
                event("2", us(3), P, sid=4), event("3", us(4), V, sid=6, category=None),
                event("3", us(5), "begin_checkout", sid=6)])
    got = {r[0]: tuple(r[1:]) for r in sessions.session_funnel_by_device(spark, d).collect()}
    assert got == {"desktop": (1, 0, 1), "mobile": (1, 0, 1), None: (1, 1, 0)}


def test_durations_are_whole_elapsed_seconds(spark, folder):
    d = folder([event(U, at(0.9), "scroll"), event(U, at(2.1), "scroll")])
    assert [r["duration_seconds"] for r in durations.run_durations(spark, d).collect()] == [1]


def test_tied_rows_share_a_run(spark, folder):
    d = folder([event(U, at(1), "A"), event(U, at(2), "A"), event(U, at(2), "B"),
                event(U, at(3), "B")])
    got = sorted((r["event_name"], r["run_id"], r["duration_seconds"])
                 for r in durations.run_durations(spark, d).collect())
    assert got == [("A", 0, 0), ("A", 1, 0), ("B", 1, 1)]


def test_repeated_session_key_takes_the_first(spark, folder):
    params = [("ga_session_id", (None, 7, None, None)), ("ga_session_id", (None, 8, None, None))]
    d = folder([event(U, us(1), V, params=params)])
    assert [r["ga_session_id"] for r in sessions.event_session_fields(spark, d).collect()] == [7]


def test_session_paths_cross_items_and_midnight(spark, folder):
    next_day = DAY0 + dt.timedelta(days=1)
    text_sid = [("ga_session_id", ("10", None, None, None))]
    d = folder([
        event(U, at(1), S, ["i1"], sid=10), event(U, at(2), V, ["i1"], sid=10),
        event(U, at(2), V, ["i1"], sid=10), event(U, at(3), V, ["i2"], sid=10),
        event(U, at(5), C, ["i2"], sid=10),
        event(U, at(6), P, ["i2"], sid=10), event(U, at(6), S, ["i3"], sid=10),
        event(U, at(7), P, ["i2"], sid=10),
        event(U, at(86_399), S, ["i1"], sid=11), event(U, at(1, next_day), V, ["i1"], sid=11),
        event("2.2", at(1), S, ["i1"], sid=10), event("2.2", at(4), V, ["i1"], sid=10),
        event("2.2", at(9), C, ["i1"]), event("2.2", at(9), C, ["i1"], params=text_sid),
        event(None, at(1), S, ["i1"], sid=12),
    ])
    got = {r["event_seq"]: (r["n_sessions"], r["n_users"])
           for r in sequences.session_path_frequency(spark, d).collect()}
    assert got == {"select_item,view_item,add_to_cart,purchase": (1, 1),
                   "select_item,view_item": (2, 2)}


def test_region_funnel_counts_under_the_entry_region_on_local_days(spark, folder):
    # Made-up zone rows for the test; "(not set)" is deliberately missing.
    zones = [("Japan", "Asia/Tokyo", "Asia"), ("Germany", "Europe/Berlin", "Europe")]
    d = folder([
        *[event(U, at(16 * 3600 + k), n, ["i1"], country="Japan")
          for k, n in enumerate([S, V, C, P])],
        event("2.2", at(23.5 * 3600), S, ["i1"]),
        event("2.2", at(24.2 * 3600), V, ["i1"]),
        event("3.3", at(10 * 3600), S, ["i1"], country="Germany"),
        event("3.3", at(10 * 3600 + 300), V, ["i1"], country="Japan"),
    ])
    spark.createDataFrame(zones, "country string, time_zone string, region_group string") \
        .write.parquet(f"{d}/country_zones.parquet")
    got = {r["region_group"]: tuple(r)[1:]
           for r in funnels.region_daily_funnel(spark, d).collect()}
    assert got == {"Asia": (dt.date(2023, 11, 6), "i1", 1, 1, 1, 1),
                   "Europe": (dt.date(2023, 11, 5), "i1", 1, 1, 0, 0),
                   None: (dt.date(2023, 11, 5), "i1", 1, 0, 0, 0)}
    by_item = collect(funnels.local_day_item_funnel(spark, d))
    assert by_item == [("i1", 3, 2, 1, 1)]


def test_category_funnel_takes_the_latest_listing_and_merges_spellings(spark, folder):
    from seqfunnel.schema import ITEM_CATALOG_SCHEMA

    def listing(item_id, name, category, updated_day):
        when = dt.datetime(2023, 1, updated_day)
        return (item_id, name, None, category, None, when, when)

    d = folder([
        *[event(U, us(t), n, ["Tee"]) for t, n in [(1, S), (2, V), (3, C), (4, P)]],
        event(U, us(10), S, ["Cap"]), event(U, us(11), V, ["Cap"]),
        event(U, us(20), S, ["Mug&amp;Co"]),
        event(U, us(30), S, ["Unknown"]),
        event(U, us(40), S, []),
    ])
    catalog = [listing("1", "Tee", "Apparel", 1), listing("2", "Tee", "lifestyle", 2),
               listing("3", " Mug&Co ", "drinkware ", 1), listing("4", "Cap", "Lifestyle", 1)]
    spark.createDataFrame(catalog, ITEM_CATALOG_SCHEMA).write.parquet(f"{d}/item_catalog.parquet")
    got = {r["item_category"]: tuple(r)[1:]
           for r in funnels.category_item_funnel(spark, d).collect()}
    assert got == {"Lifestyle": (2, 2, 1, 1, 2), "Drinkware": (1, 0, 0, 0, 1),
                   None: (2, 0, 0, 0, 1)}
