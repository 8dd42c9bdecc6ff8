"""Step sequences as Markov chains.

Transitions are counted with Spark aggregations over collapsed runs. The fitted chain has
one state per funnel step plus 'start', 'end' and 'conv', so solving it is a few-by-few
linear system; only those aggregated counts ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqfunnel.operators.funnel import NAME, TS, run_starts

START, END, CONV = "start", "end", "conv"


def sequence_transitions(labelled: DataFrame, seq_keys: Sequence[str]) -> DataFrame:
    """(from_step, to_step) for every run: 'start' into the first run, each run into the
    next, and the last run into 'end'."""
    seq_keys = list(seq_keys)
    runs = run_starts(labelled)
    inner = runs.select(F.coalesce(F.col("prev_event_name"), F.lit(START)).alias("from_step"),
                        F.col(NAME).alias("to_step"))
    last = (runs.groupBy(*seq_keys).agg(F.max_by(NAME, "run_id").alias("from_step"))
            .select("from_step", F.lit(END).alias("to_step")))
    return inner.unionByName(last)


def converting_transitions(labelled: DataFrame, seq_keys: Sequence[str],
                           goal: str = "purchase") -> DataFrame:
    """Transitions of sequences cut after their first ``goal`` run, whose next state is
    'conv'; sequences without the goal end in 'end'."""
    seq_keys = list(seq_keys)
    runs = run_starts(labelled)
    per_seq = runs.groupBy(*seq_keys).agg(
        F.min(F.when(F.col(NAME) == goal, F.col("run_id"))).alias("_goal_run"),
        F.max_by(NAME, "run_id").alias("_last"))
    kept = (runs.join(per_seq, seq_keys)
            .where(F.col("_goal_run").isNull() | (F.col("run_id") <= F.col("_goal_run"))))
    inner = kept.select(F.coalesce(F.col("prev_event_name"), F.lit(START)).alias("from_step"),
                        F.col(NAME).alias("to_step"))
    tail = per_seq.select(
        F.when(F.col("_goal_run").isNotNull(), F.lit(goal)).otherwise(F.col("_last"))
        .alias("from_step"),
        F.when(F.col("_goal_run").isNotNull(), F.lit(CONV)).otherwise(F.lit(END))
        .alias("to_step"))
    return inner.unionByName(tail)


def transition_probabilities(transitions: DataFrame) -> DataFrame:
    """Counts per (from, to) and their share of all transitions leaving ``from``."""
    counts = transitions.groupBy("from_step", "to_step").agg(F.count(F.lit(1)).alias("n"))
    # The counts hold one row per state pair, so a window over them is tiny and the
    # transitions are computed once instead of once per side of a join.
    total = F.sum("n").over(Window.partitionBy("from_step"))
    return counts.select("from_step", "to_step", "n", (F.col("n") / total).alias("probability"))


def absorption_probability(counts: dict[tuple[str, str], int], target: str = CONV,
                           removed: str | None = None) -> float:
    """Probability of reaching ``target`` from 'start' in the chain given by transition
    counts; with ``removed`` every transition into that state goes to 'end' instead."""
    moved: dict[tuple[str, str], float] = {}
    for (a, b), n in counts.items():
        b = END if b == removed else b
        moved[(a, b)] = moved.get((a, b), 0.0) + n
    absorbing = {CONV, END}
    states = sorted({a for a, _ in moved} | {b for _, b in moved if b not in absorbing})
    if START not in states:
        return 0.0
    index = {s: i for i, s in enumerate(states)}
    q = np.zeros((len(states), len(states)))
    r = np.zeros(len(states))
    for (a, b), n in moved.items():
        out = sum(v for (x, _), v in moved.items() if x == a)
        if b in index:
            q[index[a], index[b]] += n / out
        elif b == target:
            r[index[a]] += n / out
    reach = np.linalg.lstsq(np.eye(len(states)) - q, r, rcond=None)[0]
    return float(reach[index[START]])
