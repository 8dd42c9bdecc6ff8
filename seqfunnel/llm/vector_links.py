"""Near duplicates among embeddings, found with a pivot-permutation index.

Every vector is described by its nearest reference points (pivots), in order of nearness. An
inverted list per label and pivot holds the vectors that name it. Near duplicates name mostly
the same pivots, so only vectors that share ``SHARED`` pivots or more are candidates, and these
are verified by their exact cosine. Where all vectors are close to the only pivot, it is enough.

A pair meets in every list that it shares and counts in the one with the smallest pivot. Long
lists are dealt into parts, and every two parts are compared in a task of their own, so no task
holds more than two parts. Equal vectors are one node with a count. Tasks return a number of
links per node and one link to the smallest node reached, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqfunnel.llm.common import Workspace, deal_pairs, read_table
from seqfunnel.operators.graph import connected_components

NEAREST = 12
SHARED = 2
PART_NODES = 1024
# The number of pivots follows the root of the number of vectors, so lists grow as slowly.
PIVOTS_PER_ROOT, MOST_PIVOTS = 4, 8192
# Pivots are drawn from this many times as many vectors, and no two are closer than this.
DRAWN, APART = 4, 0.9


def unit_rows(vectors: list, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Vectors scaled to length 1 in double precision and whether each has a direction: NULL,
    zero, and vectors with NULL or non-finite components have none. Short ones end in zeros."""
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors, strict=True):
        if vector is not None and None not in vector:
            row[:len(vector)] = vector
    rows[~np.isfinite(rows).all(1)] = 0
    largest = np.abs(rows).max(1, initial=0)
    usable = largest > 0
    rows[usable] /= largest[usable, None]
    rows[usable] /= np.linalg.norm(rows[usable], axis=1)[:, None]
    return rows, usable


def draw_pivots(spark: SparkSession, vectors: DataFrame, width: int, n_rows: int) -> np.ndarray:
    """Reference points: distinct vectors taken by a hash, without those close to an earlier one. A
    vector that fills half of the table is drawn once, like any other."""
    wanted = min(MOST_PIVOTS, max(64, int(PIVOTS_PER_ROOT * n_rows ** 0.5)))
    drawn = (vectors.select("vector").distinct().withColumn("h", F.xxhash64("vector")).orderBy("h")
             .limit(DRAWN * wanted).select("vector").toArrow())
    rows, usable = unit_rows(drawn["vector"].to_pylist(), width)
    chosen = np.empty((0, width))
    for row in rows[usable]:
        if len(chosen) == wanted:
            break
        if (chosen @ row < APART).all():
            chosen = np.concatenate([chosen, row[None]])
    return chosen


def _describe(pivots, width: int):
    """Adds each vector's node (NULL if it has no direction) and its nearest pivots."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, usable = unit_rows(batch.column("vector").to_pylist(), width)
            near = np.argsort(-(rows @ pivots.value.T), axis=1, kind="stable")[:, :NEAREST]
            nodes = [xxhash.xxh3_64_intdigest(f"{label} ".encode() + (row + 0.0).tobytes()) - 2**63
                     if ok and label is not None else None
                     for row, ok, label in zip(rows, usable, batch.column("label").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(nodes, pa.int64()), pa.array(near.tolist(), pa.list_(pa.int32()))],
                names=[*batch.schema.names, "node", "near"])
    return run


def local_links(linked: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """The smallest node that each node reaches over the links of one task."""
    smallest = nodes.copy()
    while True:
        reached = np.where(linked, smallest[None, :], np.iinfo(np.int64).max).min(1, initial=np.iinfo(np.int64).max)
        found = np.minimum(smallest, reached)
        if (found == smallest).all():
            return smallest
        smallest = found


def _compare(width: int, cosine: float):
    """(node, links, smallest) of the nodes with links among two parts of one pivot's list."""
    def run(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        pivot, low, high = (k.as_py() for k in key[1:])
        nodes, copies, part = (group[c].to_numpy() for c in ("node", "copies", "part"))
        rows, _ = unit_rows(group["vector"].to_pylist(), width)
        near = np.array(group["near"].to_pylist())
        named, places = np.unique(near, return_inverse=True)
        names = np.zeros((len(nodes), len(named)), np.float32)
        names[np.arange(len(nodes))[:, None], places.reshape(near.shape)] = 1
        earlier = names[:, named < pivot]
        linked = (names @ names.T >= min(SHARED, near.shape[1])) & (earlier @ earlier.T == 0) & (rows @ rows.T >= cosine)
        np.fill_diagonal(linked, False)
        if low != high:
            linked &= part[:, None] != part[None, :]
        some = linked.any(1)
        return pa.Table.from_arrays(
            [pa.array(nodes[some]), pa.array((linked @ copies)[some].astype(np.int64)),
             pa.array(local_links(linked, nodes)[some])], names=["node", "links", "smallest"])
    return run


def link_vectors(spark: SparkSession, table: DataFrame, cosine: float = 0.98) -> DataFrame:
    """One row per row of ``table`` (vec_id, embedding, label): vec_id, n_links (other vectors
    of the same label at ``cosine`` or more), component_id (the smallest vec_id that links
    reach) and kept (whether that is its own).

    Vectors without a direction or a label have no links. Rows that repeat count as vectors of
    their own; rows without a vec_id take part, but are not kept.
    """
    work = Workspace(spark, "vectors")
    vectors = table.select("vec_id", F.col("label").cast("string").alias("label"), F.col("embedding").alias("vector"))
    n_rows, width = vectors.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    width = max(width or 0, 1)
    pivots = spark.sparkContext.broadcast(draw_pivots(spark, vectors, width, n_rows))
    kind = vectors.schema["vector"].dataType.simpleString()
    ids = vectors.schema["vec_id"].dataType.simpleString()
    rows = work.save(vectors.mapInArrow(
        _describe(pivots, width), f"vec_id {ids}, label string, vector {kind}, node long, near array<int>"))
    nodes = work.save(rows.where("node is not null").groupBy("node").agg(
        F.count(F.lit(1)).alias("copies"), *(F.first(c).alias(c) for c in ("label", "vector", "near"))))

    postings = nodes.select("node", "label", F.explode("near").alias("pivot"))
    dealt = deal_pairs(postings, ["label", "pivot"], PART_NODES)
    found = work.save(dealt.join(nodes.drop("label"), "node").groupBy("label", "pivot", "low", "high")
                      .applyInArrow(_compare(width, cosine), "node long, links long, smallest long"))

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(spark, found, "node", "smallest")
    placed = (rows.select("vec_id", "node").join(nodes.select("node", "copies"), "node", "left")
              .join(links, "node", "left").join(components, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    first = placed.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("first"))
    component_id = F.when(F.col("component").isNull(), F.col("vec_id")).otherwise(F.col("first"))
    return placed.join(first, "component", "left").select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        component_id.alias("component_id"), F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"))


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings table with each vector's links and component."""
    return link_vectors(spark, read_table(spark, data_dir, "embeddings"))
