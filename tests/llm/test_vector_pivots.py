"""Pivots of the vector index on tables with a very frequent vector."""

import numpy as np

from seqfunnel.llm.vector_links import draw_pivots


def test_a_frequent_vector_leaves_room_for_other_pivots(spark):
    rng = np.random.default_rng(7)
    rows = rng.normal(size=(1500, 16)).tolist()
    one = rng.normal(size=16).tolist()
    few = spark.createDataFrame([(r,) for r in rows], "vector array<double>")
    many = few.unionByName(spark.createDataFrame([(one,)] * 1500, "vector array<double>"))
    assert len(draw_pivots(spark, few, 16, 3000)) <= len(draw_pivots(spark, many, 16, 3000)) + 5
    assert len(draw_pivots(spark, many, 16, 3000)) > 100
