"""Vector codes against plain whole-number arithmetic."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from seqfunnel.llm import vector_codes as vc


def plain_codes(rows, parts, entries, rounds):
    """(codebooks, {id: (codes, error)}) without transform, early stops or Spark."""
    kept = sorted((i, [math.floor(4096 * x) for x in v]) for i, v in rows)
    size = len(kept[0][1]) // parts
    cut = [[v[p * size:(p + 1) * size] for _, v in kept] for p in range(parts)]
    books = [column[:entries] for column in cut]

    def near(x, book):
        far = [sum((a - b) ** 2 for a, b in zip(x, e)) for e in book]
        return far.index(min(far)), min(far)

    for _ in range(rounds):
        for p, column in enumerate(cut):
            groups = {}
            for x in column:
                groups.setdefault(near(x, books[p])[0], []).append(x)
            books[p] = [[sum(c) // len(groups[e]) for c in zip(*groups[e])] if e in groups else old
                        for e, old in enumerate(books[p])]
    found = {}
    for n, (i, _) in enumerate(kept):
        pairs = [near(cut[p][n], books[p]) for p in range(parts)]
        found[i] = ([e for e, _ in pairs], sum(d for _, d in pairs))
    return books, found


@pytest.mark.parametrize("scale", [1.0, 1e30])
def test_codes_equal_plain_arithmetic(spark, scale):
    rng = random.Random(5)
    rows = [(i, [rng.gauss(0, scale) for _ in range(12)]) for i in range(300)]
    rows += [(300 + i, rows[i][1]) for i in range(20)]
    df = spark.createDataFrame([(i, v, i % 3) for i, v in rows], "vec_id long, embedding array<double>, label int")
    ready, length = vc.prepare(df, parts=4)
    books = vc.fit_codebooks(ready.repartition(5), length, parts=4, entries=7, rounds=3)
    want_books, want = plain_codes(rows, 4, 7, 3)
    assert books == want_books
    for r in vc.encode_vectors(ready, length, books, parts=4).collect():
        codes, error = want[r.vec_id]
        assert r.codes == codes and r.error == (error if error < 1 << 63 else None)


def test_nearest_keeps_ties_and_unused_widths():
    rng = np.random.default_rng(1)
    for width in (1, 3, 8, 13):
        rows, entries = rng.integers(-3, 4, (200, width)), rng.integers(-3, 4, (9, width))
        far = ((rows[:, None] - entries) ** 2).sum(axis=2)
        index, distance = vc.nearest(rows, entries)
        assert (index == far.argmin(axis=1)).all() and (distance == far.min(axis=1)).all()


def test_odd_vectors(spark, tmp_path):
    bad = [(1, None, 0), (2, [None, 1.0], 0), (3, [float("nan"), 1.0], 0), (4, [float("inf"), 1.0], 0)]
    good = [(5, [0.5, 1.0], None), (5, [0.5, 1.0], None), (None, [0.25], 1), (6, [], 1)]
    schema = "vec_id long, embedding array<double>, label int"
    for rows, n in ((bad + good, 4), (bad, 0)):
        folder = tmp_path / str(n)
        spark.createDataFrame(rows, schema).withColumn("vector", F.lit("x")).write.parquet(str(folder / "embeddings.parquet"))
        got = vc.vector_codes(spark, str(folder)).collect()
        assert len(got) == n and all(len(r.code) == 16 and r.label_error == 0 for r in got)
