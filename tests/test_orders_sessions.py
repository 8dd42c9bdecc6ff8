"""Hand-worked cases for orders, campaigns, session summaries and funnel entries."""

import pytest

from seqfunnel.plans import funnels, orders, products, sequences, sessions
from seqfunnel.schema import COUNTRY_ZONES_SCHEMA
from tests.builders import C, P, S, V, at, event, write_events

U = "1.1"


def page(address):
    return ("page_location", (address, None, None, None))


def bought(user, t, tid, revenue, country="France"):
    return event(user, at(t), P, ecommerce=(tid, revenue, 1, 1), country=country)


@pytest.fixture()
def folder(spark, tmp_path):
    return lambda rows: write_events(spark, rows, str(tmp_path))


ORDERS = [
    bought("2.2", 10, "T1", None, "Spain"), bought(U, 10, "T1", 5.0, None), bought(U, 10, "T1", 4.0), bought(U, 20, "T1", 99.0, "Chile"),
    bought(U, 30, "(not set)", 7.0), bought(U, 30, None, 8.0), bought(U, 31, "", None), bought(None, 30, None, 1.0), bought(None, 30, None, 1.0)]


def test_orders_are_counted_once(spark, folder):
    got = {tuple(r)[:2] + ((r.order_ts.second,) + tuple(r)[3:]) for r in orders.order_ledger(spark, folder(ORDERS)).collect()}
    assert got == {("T1", U, 10, "France", 5.0, 2), (None, U, 30, "France", 8.0, 1), (None, U, 31, "France", None, 1),
                   (None, None, 30, "France", 1.0, 1)}


def test_orders_go_to_the_last_campaign(spark, folder):
    visits = [(U, 1, "https://shop/?utm_campaign=fall&x=1"), (U, 10, "https://shop/?a=b&utm_campaign=sale&utm_campaign=no#utm_campaign=no"),
              (U, 10, "https://shop/?utm_campaign=zeal"), (U, 12, "https://shop/?xutm_campaign=no&utm_campaign=&utm_campaign=no"),
              (U, 13, "https://shop/#?utm_campaign=no"), ("2.2", 1, "https://shop/?utm_campaign=fall"), (None, 1, "https://shop/?utm_campaign=no"),
              (U, 40, "https://shop/?utm_campaign=late"), (U, 14, "https://shop/?utm_campaign&utm_campaign=no")]
    rows = ORDERS + [event(u, at(t), "page_view", params=[page(a)]) for u, t, a in visits]
    got = {tuple(r) for r in orders.campaign_attribution(spark, folder(rows)).collect()}
    assert got == {("fall", 2, 0, 0.0), ("sale", 1, 3, 13.0), ("zeal", 1, 0, 0.0), ("late", 1, 0, 0.0), (None, 0, 1, 1.0)}


def test_session_summary(spark, folder):
    def seen(t, name, sid, *more):
        return event(U, at(t), name, params=[("ga_session_id", (None, sid, None, None)), *more])
    spent = ("engagement_time_msec", (None, 700, None, None))
    rows = [seen(1, "scroll", 1, spent), seen(1, "scroll", 1, spent), seen(2, "page_view", 1, page("/b?x#y")), seen(2, "page_view", 1, page("/a#z")),
            seen(3, "page_view", 1), seen(1, "page_view", 2, page("/c")), seen(11, "scroll", 2, spent, spent),
            seen(1, "scroll", 3), seen(11.000001, "scroll", 3), seen(5, P, 4), seen(5, "page_view", None, page("/d"))]
    got = {r.ga_session_id: tuple(r)[4:] for r in sessions.session_summary(spark, folder(rows)).collect()}
    assert got == {1: ("/a", "/a", 3, 700, False, True), 2: ("/c", "/c", 1, 700, False, False), 3: (None, None, 0, 0, False, True),
                   4: (None, None, 0, 0, True, True)}


def test_session_summary_of_odd_and_long_sessions(spark, folder):
    def seen(t, name, sid, *more, user=U):
        return event(user, at(t), name, params=[("ga_session_id", (None, sid, None, None)), *more])
    shard, _, *rest = seen(1, "page_view", 2, page("/never"))
    untimed = (shard, None, *rest)
    rows = [seen(t, "page_view", 1, page(f"/{t}")) for t in (0, 0, 5_000, 5_000, 90_000)]  # resent rows far apart
    rows += [untimed, untimed, seen(1, None, 3), seen(1, None, 3), seen(1, "scroll", 4, user=None)]
    got = {r.ga_session_id: tuple(r)[4:] for r in sessions.session_summary(spark, folder(rows)).collect()}
    assert got == {1: ("/0", "/90000", 3, 0, False, True), 2: ("/never", "/never", 1, 0, False, None),
                   3: (None, None, 0, 0, None, None)}


def test_session_summary_shuffles_no_whole_events(spark, folder):
    found = sessions.session_summary(spark, folder([event(U, at(1), P, sid=1)]))
    plan = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    dealt = next(i for i, line in enumerate(plan) if "RepartitionByExpression" in line)
    assert not any("items#" in line or "event_params#" in line for line in plan[:dealt + 1])
    assert not any("Aggregate" in line for line in plan[dealt:])


def test_each_entry_step_has_its_own_funnel(spark, folder):
    rows = [event(U, at(t), n, [i]) for t, n, i in [
        (1, V, "a"), (2, S, "a"), (3, C, "a"), (4, P, "a"),  # a select between view and cart breaks only the first funnel
        (1, S, "b"), (1, V, "b"), (2, C, "b")]]  # one instant, two names: ambiguous where both count
    rows += [event(U, at(9), V), event(U, at(10), C)]
    got = {tuple(r) for r in funnels.funnel_entry_comparison(spark, folder(rows)).collect()}
    assert got == {(S, "a", 1, 0, 0, 0), (V, "a", None, 1, 1, 1), (C, "a", None, None, 1, 1), (V, "b", None, 1, 1, 0),
                   (C, "b", None, None, 1, 0), (V, None, None, 1, 0, 0), (C, None, None, None, 1, 0)}


def goods(*entries):
    """Items entries of (id, category, price, quantity)."""
    return [(i, f"Item {i}", None, category, price, n) for i, category, price, n in entries]


def test_sales_report_has_all_subtotals(spark, folder):
    def sold(t, tid, country, *entries):
        return event(U, at(t), P, country=country, ecommerce=(tid, 1.0, 1, 1), item_rows=goods(*entries))
    shirt, mug = ("1", " Apparel", 10.0, 2), ("2", "drinkware ", None, None)
    path = folder([sold(1, "T1", "France", shirt, mug), sold(1, "T1", "France", shirt), sold(9, "T1", "Chile", ("3", "late", 9.0, 9)),
                   sold(2, "T2", "Atlantis", ("4", "APPAREL", 5.0, 1)), sold(3, None, "France")])
    spark.createDataFrame([("France", "Europe/Paris", "Europe")], COUNTRY_ZONES_SCHEMA).write.parquet(f"{path}/country_zones.parquet")
    got = {tuple(r) for r in orders.sales_report(spark, path).collect()}
    parts = {("Europe", "apparel", 1, 2, 20.0), ("Europe", "drinkware", 1, 1, 0.0), ("Europe", "unknown", 1, 0, 0.0),
             ("unknown", "apparel", 1, 1, 5.0), ("Europe", None, 2, 3, 20.0), ("unknown", None, 1, 1, 5.0),
             (None, "apparel", 2, 3, 25.0), (None, "drinkware", 1, 1, 0.0), (None, "unknown", 1, 0, 0.0), (None, None, 3, 4, 25.0)}
    assert got == {(month, *part) for month in ("2023-11", None) for part in parts}


def test_checkouts_end_at_their_last_step_in_turn(spark, folder):
    begin, ship, pay = orders.CHECKOUT_STEPS[:3]
    shirt = goods(("1", None, 10.0, 2))
    rows = [event(U, at(1), begin, category="mobile", item_rows=shirt), event(U, at(1), begin, category=None, item_rows=shirt),
            event(U, at(1), ship), event(U, at(2), pay), event(U, at(3), P),  # the first two share an instant
            event(U, at(4), begin, category=None), event(U, at(5), begin, item_rows=shirt), event(U, at(6), pay),  # shipping is skipped
            event(U, at(7), begin, category="mobile", item_rows=goods(("1", None, None, 1), ("2", None, 3.0, None))),
            event(U, at(8), ship), event(U, at(9), begin, category="mobile"), event(None, at(1), begin)]
    got = {tuple(r) for r in orders.checkout_dropoff(spark, folder(rows)).collect()}
    assert got == {("mobile", P, 1, 20.0), (None, begin, 1, 0.0), ("mobile", ship, 1, 3.0), ("mobile", begin, 1, 0.0)}


def test_actions_after_the_funnel(spark, folder):
    rows = [event(U, at(1), S, ["a"]), event(U, at(2), V, ["a"]), event(U, at(4), V, ["a"]),  # leaves at 4, not at 2
            event(U, at(3), "search"), event(U, at(5), "scroll"), event(U, at(5), "page_view"), event(U, at(6), S),
            event(U, at(90_000), "search"),  # the day after
            event("2.2", at(1), S, ["a"]), event("2.2", at(2), "scroll"),
            event("3.3", at(1), S, ["a"]), event("3.3", at(2), V, ["a"]), event("3.3", at(3), C, ["a"]), event("3.3", at(4), P, ["a"])]
    got = {tuple(r) for r in sequences.funnel_exit_actions(spark, folder(rows)).collect()}
    assert got == {(V, "page_view", 1, 1, 1.0), (S, None, 1, 1, 0.5), (S, "scroll", 1, 1, 0.5)}


def test_clicks_belong_to_the_last_list_shown(spark, folder):
    seen = "view_item_list"
    rows = [event(U, at(1), S, ["a"]),  # before any list
            event(U, at(2), seen, ["a", "b &amp; c", "(not set)", None]), event(U, at(2), seen, ["a"]), event(U, at(2), S, ["a"]),
            event(U, at(3), S, ["a"]), event(U, at(4), S, ["b & c"]), event(U, at(5), seen), event(U, at(6), S, ["a"]),
            event(U, at(100_000), seen, ["a"]), event(U, at(200_000), S, ["d"]), event("2.2", at(3), seen, ["b  & c"])]
    got = {tuple(r) for r in products.list_click_through(spark, folder(rows)).collect()}
    assert got == {("a", 2, 1, 0.5), ("b & c", 2, 1, 0.5)}


def test_rebuilt_sessions_count_events_and_ids_apart(spark, tmp_path):
    rows = [event("u", at(0), "view_item", sid=1), event("u", at(0), "view_item", sid=1), event("u", at(0), "view_item", sid=2),
            event("u", at(0), "view_item"), event("u", at(5), None, sid=3), event("u", at(5), "purchase", sid=1),
            event("u", at(4000), "view_item"), event(None, at(1), "view_item", sid=1)]
    found = sessions.sessionize_by_inactivity(spark, write_events(spark, rows, str(tmp_path)))
    assert sorted((r.session_index, r.n_events, r.n_session_ids) for r in found.collect()) == [(1, 2, 3), (2, 1, 0)]
    # Counting both at once would hold every row three times in each task.
    assert "Expand" not in found._jdf.queryExecution().optimizedPlan().toString()
