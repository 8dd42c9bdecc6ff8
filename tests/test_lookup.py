"""Joins with values of groups."""

from pyspark.sql import functions as F

from seqfunnel.operators.lookup import join_groups


def test_groups_of_any_size_get_their_values(spark):
    rows = spark.range(30_000).select(F.when(F.col("id") % 3 == 0, None).when(F.col("id") % 3 == 1, -1)
                                      .otherwise(F.col("id")).alias("k"), "id")
    groups = rows.groupBy("k").agg(F.count("*").alias("n"), F.min("id").alias("least"))
    got = join_groups(rows, groups, ["k"], "n")
    assert got.columns == ["k", "id", "least"] and got.count() == 30_000
    assert got.where("least != CASE WHEN k IS NULL THEN 0 WHEN k = -1 THEN 1 ELSE id END").count() == 0
