"""Jobs on small exports whose results are worked out by hand."""

import datetime as dt

import pytest

from seqfunnel.plans import durations, funnels, sequences, sessions
from seqfunnel.sources.export import union_batches
from tests.builders import C, DAY0, P, S, V, at, event, write_events

U = "1.1"
NEXT = 86_400


def second(when):
    """Seconds since the start of the test day."""
    return None if when is None else (when - DAY0.replace(tzinfo=None)).total_seconds()


def plain(df):
    """Rows as tuples, with times as seconds of the test day and days by number."""
    def value(v):
        if isinstance(v, dt.datetime):
            return second(v)
        return (v - DAY0.date()).days if isinstance(v, dt.date) else v
    return [tuple(value(v) for v in r) for r in df.collect()]


def path(*names):
    return ",".join(names)


@pytest.fixture(scope="module")
def visits(spark, tmp_path_factory):
    """Three clients: one over two days, one with two carts on one day, one without products."""
    steps = [(U, 1, S, ["a", "b"]), (U, 2, V, ["a"]), (U, 3, V, ["a"]), (U, 4, V, ["b"]), (U, 5, C, ["a"]),
             (U, NEXT + 1, V, ["a"]), (U, NEXT + 2, S, ["a"]),
             ("2.2", 1, V, ["a"]), ("2.2", 2, S, ["a"]),
             ("2.2", 10, S, ["c"]), ("2.2", 11, V, ["c"]), ("2.2", 12, C, ["c"]), ("2.2", 13, P, ["c"]),
             ("2.2", 20, S, ["d"]), ("2.2", 21, V, ["d"]), ("2.2", 22, C, ["d"]),
             ("3.3", 1, S, []), ("3.3", NEXT + 1, S, [])]
    return write_events(spark, [event(u, at(t), n, items) for u, t, n, items in steps], str(tmp_path_factory.mktemp("visits")))


def test_attempts_count_those_with_the_same_select(spark, visits):
    assert set(plain(funnels.funnel_attempts(spark, visits))) == {
        (U, "a", 0, 1, 2, 5, None, 3, 2), (U, "b", 0, 1, 4, None, None, 2, 2), (U, "a", 1, NEXT + 2, None, None, None, 1, 1),
        ("2.2", "a", 0, 2, None, None, None, 1, 1), ("2.2", "c", 0, 10, 11, 12, 13, 4, 1), ("2.2", "d", 0, 20, 21, 22, None, 3, 1),
        ("3.3", None, 0, 1, None, None, None, 1, 1), ("3.3", None, 1, NEXT + 1, None, None, None, 1, 1)}


def test_days_per_step_and_their_profiles(spark, visits):
    assert set(plain(funnels.user_item_step_counts(spark, visits))) == {
        ("a", U, 2, 1, 1, 0), ("b", U, 1, 1, 0, 0), ("a", "2.2", 1, 0, 0, 0), ("c", "2.2", 1, 1, 1, 1),
        ("d", "2.2", 1, 1, 1, 0), (None, "3.3", 2, 0, 0, 0)}
    assert set(plain(funnels.step_count_profiles(spark, visits))) == {
        (2, 1, 1, 0, 1), (1, 1, 0, 0, 1), (1, 0, 0, 0, 1), (1, 1, 1, 1, 1), (1, 1, 1, 0, 1), (2, 0, 0, 0, 0)}


def test_the_client_with_several_carts_on_one_day(spark, visits):
    assert set(plain(funnels.multi_cart_user_lookup(spark, visits))) == {
        ("2.2", "c", 0, 10, 11, 12, 13, 4), ("2.2", "d", 0, 20, 21, 22, None, 3)}


def test_paths_tell_which_step_comes_first(spark, visits):
    assert plain(sequences.which_step_first(spark, visits)) == [
        (path(S, V, C), 6, "select first"), (path(V, S), 4, "view first"), (path(S, V, C, P), 4, "select first"),
        (path(S, V), 2, "select first")]
    assert set(plain(sequences.step_positions(spark, visits))) == {
        (path(S, V, C), 13, 1, 12), (path(V, S), 1, 11, -10), (path(S, V, C, P), 13, 1, 12), (path(S, V), 13, 1, 12), (S, 0, 1, -1)}


def test_last_runs(spark, visits):
    assert set(plain(sequences.last_run_per_sequence(spark, visits))) == {
        (U, "a", 0, C, 5, path(S, V, C)), (U, "b", 0, V, 4, path(S, V)), (U, "a", 1, S, NEXT + 2, path(V, S)),
        ("2.2", "a", 0, S, 2, path(V, S)), ("2.2", "c", 0, P, 13, path(S, V, C, P)), ("2.2", "d", 0, C, 22, path(S, V, C)),
        ("3.3", None, 0, S, 1, S), ("3.3", None, 1, S, NEXT + 1, S)}


def test_runs_go_on_after_midnight(spark, visits):
    trace = sequences.cross_day_run_trace(spark, visits).where(f"user_pseudo_id = '{U}' AND item_name = 'a'")
    assert sorted(r[1:] for r in plain(trace)) == [
        (1, S, "a", 0, 1, None, 0), (2, V, "a", 0, 2, S, 1), (3, V, "a", 0, 2, V, 1), (5, C, "a", 0, 3, V, 2),
        (NEXT + 1, V, "a", 1, 2, C, 3), (NEXT + 2, S, "a", 1, 1, V, 4)]


def test_events_that_share_an_instant(spark, tmp_path):
    rows = [event(U, at(t), n, items) for t, n, items in [
        (1, C, []), (1, V, []), (1, V, []), (1, V, ["a"]), (1, S, ["b", "a"]), (1, S, ["a", None]), (0.5, S, ["b"])]]
    folder = write_events(spark, [*rows, event(None, at(1), S, ["a"])], str(tmp_path))
    assert set(plain(sequences.events_by_priority(spark, folder))) == {(U, 0.5, S, 1), (U, 1, S, 2), (U, 1, V, 3), (U, 1, C, 4)}
    # The NULL name inside a list is a key of its own, as an empty list is.
    assert set(plain(sequences.ambiguous_instants(spark, folder))) == {(U, "a", 1, 2), (U, None, 1, 3)}
    nested = {(second(r.event_ts), r.event_name): [i.item_name for i in r["items"]]
              for r in sequences.nest_item_names(spark, folder).collect()}
    assert nested == {(0.5, S): ["b"], (1, S): ["a", "b"], (1, V): ["a"], (1, C): []}


def test_gaps_and_run_lengths(spark, tmp_path):
    steps = [(U, 0, "page_view"), (U, 10, S), (U, 12, S), (U, 40, V), ("2.2", 5, S), ("2.2", 8, "scroll"), ("3.3", 0, S), ("3.3", 100, V)]
    folder = write_events(spark, [event(u, at(t), n) for u, t, n in steps], str(tmp_path))
    assert set(plain(durations.median_step_gap(spark, folder))) == {(0, "page_view", 10), (0, S, 30), (0, V, None), (0, "scroll", None)}
    # Gaps of 10, 30, 3 and 100 seconds on that day; those of page views count in its mean only.
    assert {r[1]: r[2:] for r in plain(durations.funnel_step_gap_stats(spark, folder))} == {
        S: (35.75, pytest.approx(133 / 3), 3), V: (35.75, None, 2)}
    assert set(plain(durations.run_duration_histogram(spark, folder))) == {(0, 3), (2, 1)}


def test_one_clients_sessions(spark, tmp_path):
    rows = [event(U, at(1), S, sid=1, category="mobile"), event(U, at(0), P, sid=1), event(U, at(2), S, sid=2, category="mobile"),
            event(U, at(3), V, sid=2), event(U, at(4), S, category=None), event("2.2", at(5), C, sid=1), event(U, at(6), C, sid=3)]
    folder = write_events(spark, rows, str(tmp_path))
    assert set(plain(sessions.user_session_funnel(spark, folder, U))) == {("mobile", 2, 1, 0, 1), (None, 0, 0, 0, 0)}


def test_shared_sessions_are_sorted(spark, tmp_path):
    users = {9: "12", 3: "12", 7: "123", 5: "1"}
    rows = [event(u, at(1), V, sid=sid) for sid, shared in users.items() for u in shared]
    found = plain(sessions.shared_sessions(spark, write_events(spark, rows, str(tmp_path))))
    assert [r[1:] for r in found] == [(7, 3)] * 3 + [(3, 2)] * 2 + [(9, 2)] * 2


def test_batches_keep_rows_that_repeat(spark):
    one, two = spark.createDataFrame([(1, "a"), (2, "b")], "n int, t string"), spark.createDataFrame([("b", 2)], "t string, n int")
    assert sorted(plain(union_batches(one, two, one))) == [(1, "a"), (1, "a"), (2, "b"), (2, "b"), (2, "b")]
