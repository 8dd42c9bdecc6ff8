"""Connected components of an edge list, as alternating star contractions.

Two steps alternate. *Large star*: every node links its larger neighbours to the smallest
node it sees. *Small star*: every node links itself and its smaller neighbours to the
smallest of them. Both keep the components intact and pull every edge towards the smallest
node, so a chain of n links, in whatever order its ids come, collapses in about log n rounds.
Rounds stop when the edges no longer change; each component is then one star around its
smallest node.

A hub shared by a large part of all edges costs no more than its edges: minima are combined
before the shuffle, and the join back to the edges has one row per node on its other side,
so adaptive execution can split the hub's partition. Each round's edges are written to the
shared checkpoint folder: lineage stays short and a lost executor repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqfunnel.session import scratch_path


def _link_to_smallest(directed: DataFrame) -> DataFrame:
    """(a, b, m) for each directed edge: m is the smallest of a and all its b."""
    smallest = directed.groupBy("a").agg(F.min("b").alias("_b"))
    return (directed.join(smallest, "a")
            .select("a", "b", F.least("a", "_b").alias("m")))


def large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node it sees."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (_link_to_smallest(both).where(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them (edges run from the
    larger node ``a`` to the smaller node ``b``)."""
    linked = _link_to_smallest(edges)
    pairs = F.array(F.struct(F.col("a").alias("a"), F.col("m").alias("b")),
                    F.struct(F.col("b").alias("a"), F.col("m").alias("b")))
    return (linked.select(F.explode(pairs).alias("e")).select("e.a", "e.b")
            .where(F.col("a") != F.col("b")).distinct())


def connected_components(spark: SparkSession, edges: DataFrame, src: str = "src",
                         dst: str = "dst") -> DataFrame:
    """(node, component) for every node of ``edges``; component is the smallest node id
    of its connected component. Edges with a NULL end are ignored; a node linked only to
    itself is its own component."""
    folder = scratch_path(spark, "components")
    ends = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).dropna()
    ends.write.parquet(f"{folder}/input")
    ends = spark.read.parquet(f"{folder}/input")
    current = (ends.where(F.col("a") != F.col("b"))
               .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen, n = None, 0
    while True:
        current.write.parquet(f"{folder}/round-{n}")
        current = spark.read.parquet(f"{folder}/round-{n}")
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")),
                            F.bit_xor(F.xxhash64("b", "a"))).first()
        if state == seen or state[0] == 0:
            break
        seen, n = state, n + 1
        current = small_star(large_star(current))
    nodes = ends.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return (nodes.join(current.withColumnRenamed("a", "node"), "node", "left")
            .select("node", F.coalesce("b", "node").alias("component")))
