"""The two-level ordered scans against a plain Python model, for any bucket width."""

from itertools import groupby

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seqfunnel.operators.scan import (
    idle_gap,
    name_changes,
    next_values,
    number_rows,
    segment_sequence,
)

ROWS = st.lists(
    st.tuples(st.sampled_from(["k1", "k2", None]), st.integers(0, 40), st.sampled_from("ABC")),
    min_size=1, max_size=40, unique=True)
WIDTH = st.integers(1, 12)
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, rows, width):
    df = spark.createDataFrame(rows, "k string, ts long, name string")
    return df.withColumn("b", F.floor(F.col("ts") / width)).repartition(3)


def by_key(rows):
    def key(r):
        return (r[0] is None, r[0] or "")
    for _, group in groupby(sorted(rows, key=lambda r: (key(r), r[1], r[2])), key):
        yield list(group)


def model_runs(rows, ranged):
    out = {}
    for seq in by_key(rows):
        prev, changes = None, []
        for k, ts, name in seq:
            changes.append(int(prev is not None and name != prev))
            out[(k, ts, name)] = [prev, None]
            prev = name
        for i, (k, ts, name) in enumerate(seq):
            upto = [j for j, r in enumerate(seq) if (r[1] <= ts if ranged else j <= i)]
            out[(k, ts, name)][1] = sum(changes[j] for j in upto)
    return {key: tuple(v) for key, v in out.items()}


@SETTINGS
@given(rows=ROWS, width=WIDTH, ranged=st.booleans())
def test_segment_sequence_matches_single_window(spark, rows, width, ranged):
    got = segment_sequence(frame(spark, rows, width), ["k"], ["ts", "name"], "b", "name",
                           name_changes, "prev", "run", range_by="ts" if ranged else None)
    result = {(r["k"], r["ts"], r["name"]): (r["prev"], r["run"]) for r in got.collect()}
    assert result == model_runs(rows, ranged)


@SETTINGS
@given(rows=ROWS, width=WIDTH)
def test_number_rows_and_next_values(spark, rows, width):
    df = frame(spark, rows, width)
    numbered = {(r["k"], r["ts"], r["name"]): r["n"]
                for r in number_rows(df, ["k"], ["ts", "name"], "b", "n").collect()}
    nxt = {(r["k"], r["ts"], r["name"]): r["next_ts"]
           for r in next_values(df, ["k"], ["ts", "name"], "b", ["ts"]).collect()}
    for seq in by_key(rows):
        for i, row in enumerate(seq):
            assert numbered[row] == i + 1
            assert nxt[row] == (seq[i + 1][1] if i + 1 < len(seq) else None)


@SETTINGS
@given(rows=ROWS, width=WIDTH, gap=st.integers(0, 6))
def test_idle_gap_sessions(spark, rows, width, gap):
    got = segment_sequence(frame(spark, rows, width), ["k"], ["ts"], "b", "ts", idle_gap(gap),
                           "prev_ts", "session", range_by="ts")
    result = {(r["k"], r["ts"], r["name"]): r["session"] for r in got.collect()}
    for seq in by_key(rows):
        session, prev = 0, None
        for k, ts, name in seq:
            if prev is None or ts - prev > gap:
                session += 1
            prev = ts
            assert result[(k, ts, name)] == session
