"""Laws, round trips and brute-force checks for jobs without reference SQL."""

import csv
import datetime as dt
import io
import os
from datetime import date

import pytest
from pyspark.sql import functions as F
from seqfunnel.operators.chains import absorption_probability
from seqfunnel.operators.scan import join_null_safe
from seqfunnel.plans import durations, funnels, models, sequences, sessions
from seqfunnel.sources.export import read_events, union_batches
from seqfunnel.sources.report_io import read_report_tsv, write_report_tsv
from tests.builders import DAY0, at, event, write_events


def test_clean_name_funnel_merges_variants(spark, tmp_path):
    rows = [event("u", 10, "select_item", ["Pen 4&quot;"]), event("u", 20, "view_item", ['Pen 4"']),
            event("v", 10, "select_item", [" Pen  4\" "])]
    d = write_events(spark, rows, str(tmp_path))
    got = {r[0]: tuple(r[1:]) for r in funnels.clean_name_item_funnel(spark, d).collect()}
    assert got == {'Pen 4"': (2, 1, 0, 0)}


def test_tsv_round_trip_keeps_odd_names(spark, tmp_path):
    schema = "item_name string, select_item bigint, view_item bigint, add_to_cart bigint, purchase bigint"
    # Made-up names covering tabs, quotes, line breaks, entities, NULL and empty text.
    data = [("tab\there", 5, 4, 3, 2), ('quote "q"', 4, 3, 2, 1), ("line\nbreak", 3, 2, 1, 0),
            ("Decal 4&quot; #2 $5 'x' a/b", 2, 1, 0, 0), (None, 1, 0, 0, 0), ("", 1, 1, 1, 1),
            ("  spaced  ", 1, 0, 0, 0)]
    report = spark.createDataFrame(data, schema)
    path = str(tmp_path / "report")
    write_report_tsv(report, path)
    back = read_report_tsv(spark, path, schema).collect()
    assert [tuple(r) for r in back] == data
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    text = open(os.path.join(path, files[0]), encoding="utf-8").read()
    assert text.splitlines()[0] == "item_name\tselect_item\tview_item\tadd_to_cart\tpurchase"
    parsed = list(csv.reader(io.StringIO(text), delimiter="\t"))
    assert parsed[1][0] == "tab\there" and parsed[2][0] == 'quote "q"'


def test_item_funnel_writes_sorted_report(spark, small_dir, tmp_path):
    path = str(tmp_path / "funnel")
    report = funnels.item_funnel(spark, small_dir, report_path=path).collect()
    schema = "item_name string, select_item bigint, view_item bigint, add_to_cart bigint, purchase bigint"
    assert [tuple(r) for r in read_report_tsv(spark, path, schema).collect()] == [tuple(r) for r in report]
    keys = [(-r[4], -r[1], -r[2], -r[3]) for r in report]
    assert keys == sorted(keys)
    for r in report:
        assert r[1] >= r[2] >= r[3] >= r[4]


def test_shard_range_limits_the_report(spark, small_dir):
    full = {r[0]: r[1] for r in funnels.item_funnel(spark, small_dir).collect()}
    part = {r[0]: r[1] for r in funnels.item_funnel(spark, small_dir, "20231101", "20231130").collect()}
    assert part and all(part[k] <= full[k] for k in part)


def test_union_keeps_overlapping_rows(spark, small_dir):
    ev = read_events(spark, small_dir)
    a, b = ev.where("event_date <= '20231115'"), ev.where("event_date >= '20231101'")
    assert union_batches(a, b).count() == a.count() + b.count()


def brute_components(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    by_sid = {}
    for u, s in pairs:
        by_sid.setdefault(s, []).append(u)
        find(u)
    for users in by_sid.values():
        for u in users[1:]:
            ra, rb = find(users[0]), find(u)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for u in parent:
        groups.setdefault(find(u), []).append(u)
    return {u: (min(g), len(g)) for g in groups.values() for u in g}


def test_identity_clusters_match_union_find(spark, tmp_path):
    # A long chain u0-u1-...-u12 through shared ids, a star and a lone client.
    rows = [event(f"u{i:02d}", 10 + i, "page_view", sid=100 + i) for i in range(13)]
    rows += [event(f"u{i + 1:02d}", 50 + i, "page_view", sid=100 + i) for i in range(12)]
    rows += [event(f"s{i}", 200 + i, "page_view", sid=900) for i in range(4)]
    rows += [event("lone", 300, "page_view", sid=77), event(None, 301, "page_view", sid=77)]
    d = write_events(spark, rows, str(tmp_path))
    got = {r[0]: (r[1], r[2]) for r in sessions.client_identity_clusters(spark, d).collect()}
    pairs = [(r[5], r[3][0][1][1]) for r in rows if r[5] is not None]
    assert got == brute_components(pairs)


def test_markov_chain_matches_hand_solution():
    # start -> a (2); a -> conv (1); a -> b (1); b -> end (1)
    counts = {("start", "a"): 2, ("a", "conv"): 1, ("a", "b"): 1, ("b", "end"): 1}
    assert absorption_probability(counts) == pytest.approx(0.5)
    assert absorption_probability(counts, removed="a") == pytest.approx(0.0)
    loop = {("start", "a"): 1, ("a", "b"): 1, ("b", "a"): 1, ("b", "conv"): 1}
    assert absorption_probability(loop) == pytest.approx(1.0)


def test_markov_removal_effect_is_a_share(spark, small_dir):
    rows = models.markov_removal_effect(spark, small_dir).collect()
    assert [r["step"] for r in rows] == ["select_item", "view_item", "add_to_cart"]
    for r in rows:
        assert r["removal_effect"] is None or 0.0 <= r["removal_effect"] <= 1.0 + 1e-9


def test_transition_probabilities_sum_to_one(spark, small_dir):
    rows = models.step_transition_matrix(spark, small_dir).collect()
    total = {}
    for r in rows:
        assert r["from_step"] != r["to_step"]
        total[r["from_step"]] = total.get(r["from_step"], 0) + r["probability"]
    assert all(v == pytest.approx(1.0) for v in total.values())


def test_next_step_model_beats_the_constant_guess_on_held_out_sessions(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    ex = models.next_step_examples(read_events(spark, data))
    bucket = F.pmod(F.xxhash64("user_pseudo_id", "ga_session_id"), F.lit(5))
    train, test = ex.where(bucket != 0), ex.where(bucket == 0)
    model = models.fit_next_step(train)
    acc = models.next_step_accuracy(model, test).first()["accuracy"]
    top = train.groupBy("next_step").count().orderBy(F.desc("count")).first()["next_step"]
    constant = test.agg(F.avg((F.col("next_step") == top).cast("double"))).first()[0]
    assert acc >= constant


def test_propensity_model_beats_the_calendar_after_the_split(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    data, split = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), "2023-11-30"
    feats = models.daily_step_features(read_events(spark, data)).withColumn("date", F.unix_date("event_day").cast("double")).cache()
    later = feats.where(F.col("label").isNotNull() & (F.col("event_day") > split))
    judge = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction")
    auc = judge.evaluate(models.fit_propensity(feats, split).transform(later))
    by_date = judge.evaluate(models.fit_propensity(feats, split, columns=["date"]).transform(later))
    feats.unpersist()
    assert auc > by_date


def test_propensity_labels_look_a_fixed_time_ahead(spark, tmp_path):
    def on(day, name, user="1.1"):
        return event(user, at(0, DAY0 + dt.timedelta(days=day)), name, ["a"])
    rows = [on(0, "view_item"), on(13, "view_item"), on(14, "purchase"), on(16, "view_item"), on(30, "view_item", "2.2")]
    feats = models.daily_step_features(read_events(spark, write_events(spark, rows, str(tmp_path))))
    got = {((r.event_day - DAY0.date()).days, r.user_pseudo_id): (r.prior_days, r.days_since, r.label) for r in feats.collect()}
    assert got == {(0, "1.1"): (0, 90, 1), (13, "1.1"): (1, 13, 1), (14, "1.1"): (2, 1, 0), (16, "1.1"): (3, 2, 0), (30, "2.2"): (0, 90, None)}
    # The outcome of day 13 is settled on day 27: by day 26, only day 0 can be learned from.
    used = []
    class Seen(Exception): ...
    def fit(self, known):
        used.extend((r.event_day - DAY0.date()).days for r in known.collect())
        raise Seen
    with pytest.MonkeyPatch.context() as patch, pytest.raises(Seen):
        patch.setattr(models.Pipeline, "fit", fit)
        models.fit_propensity(feats, str(DAY0.date() + dt.timedelta(days=26)))
    assert used == [0]


def test_approximate_counts_are_within_their_bounds(spark, small_dir):
    est = {r[0]: r[1] for r in sessions.approx_daily_active_clients(spark, small_dir).collect()}
    exact = {r[0]: r[1] for r in sessions.daily_active_clients(spark, small_dir).collect()}
    assert est.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n
    runs = durations.run_table(read_events(spark, small_dir))
    q = {r[0]: r for r in durations.approx_run_duration_quantiles(spark, small_dir).collect()}
    for name, values in runs.groupBy("event_name").agg(F.collect_list("duration_seconds")).collect():
        values = sorted(values)
        for share, v in zip((0.5, 0.9, 0.99), q[name][1:]):
            below = sum(1 for x in values if x <= v) / len(values)
            assert below >= share - 0.01
        assert q[name][1] <= q[name][2] <= q[name][3]


def test_anomaly_alerts_cover_every_day(spark, small_dir):
    rows = models.funnel_anomaly_alerts(spark, small_dir).collect()
    assert rows and all(r["is_alert"] in (True, False) for r in rows)
    days = funnels.daily_item_funnel(spark, small_dir).select("event_day").distinct().count()
    assert len(rows) == days


def test_anomaly_alerts_on_hand_made_days(spark):
    """3 January is missing, so 10 January looks back to the 4th only."""
    days = [(1, 100, 90), (2, 100, 10), (4, 100, 10), (5, 100, 10), (6, 4, 0), (9, 100, 1), (10, 100, 10)]
    rows = [(date(2024, 1, d), selects, bought) for d, selects, bought in days]
    per_day = spark.createDataFrame(rows, "event_day date, select_item long, purchase long")
    found = {r.event_day.day: r for r in models.funnel_anomalies(models.with_conversion(per_day)).collect()}
    assert [d for d, r in found.items() if r.is_alert] == [2, 4, 5, 9]
    assert found[1].baseline is None and found[2].baseline == 0.9
    assert found[10].baseline == pytest.approx(21 / 304)


def test_running_path_ends_with_the_sequence_path(spark, small_dir):
    last = (sequences.running_paths(spark, small_dir)
            .groupBy("user_pseudo_id", "item_name", "event_day")
            .agg(F.max_by("path_so_far", "run_id").alias("p")))
    paths = sequences.sequence_paths(spark, small_dir)
    joined = join_null_safe(last, paths, ["user_pseudo_id", "item_name", "event_day"], "full")
    assert joined.where(~F.col("p").eqNullSafe(F.col("event_seq"))).count() == 0
