"""Documents linked by the Jaccard similarity of their word shingles, through parity sketches.

Every shingle flips one bit of a document's sketch, so two sketches differ in at most as many
bits as the sets differ in shingles. Two sets as similar as the threshold differ in at most D
shingles, D following from their sizes. A sketch is therefore dealt into more than D parts, and
similar documents agree in one part at least: joining on parts loses no link.

* Documents meet only within a size band, as similar sets have similar sizes. A document near
  a band's lower end also enters the band below.
* A part is 2^32 bits wide and nearly empty. It is kept as the XOR of one random word per set
  bit, which is again zero for bits flipped twice.
* In each group that shares a part, documents are compared with one of them only (a star),
  the one that shares most parts with others: the original among its copies.
  Groups whose members then still fall into different components are compared across those
  components, large groups in blocks that return only pairs whose 1024-bit sketches are close
  enough. Whole sets are compared for these pairs alone.

Equal sets are one node of the graph, named by a 64-bit hash, however many copies it has.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqfunnel.llm.common import Workspace, keep_rows, read_table, text_hash
from seqfunnel.llm.shingles import mix, shingle_set
from seqfunnel.operators.graph import connected_components
from seqfunnel.operators.lookup import broadcast_if_small

BAND_RATIO = 1.5
SKETCH_BITS = 1024
SPARE_PARTS = 4
# Passes over the texts, each for its share of the part keys.
KEY_PASSES = 2
# Groups up to this size are compared by a join, larger ones in blocks of two parts.
SMALL_GROUP = 16
PART_NODES = 1024
# Node ids (8 bytes each) shipped to every task to pick the texts to compare.
BROADCAST_MAX_NODES = 2_000_000


def band_starts(largest: int) -> list[int]:
    """Smallest set size of each band, up to one band past ``largest``."""
    starts = [1]
    while starts[-1] <= largest:
        starts.append(max(starts[-1] + 1, int(starts[-1] * BAND_RATIO)))
    return starts


def bands_of(size: int, percent: int, starts: list[int]) -> list[tuple[int, int]]:
    """(band, D) of each band that a set of ``size`` enters: two similar sets that meet in it
    differ by D shingles at most."""
    own = int(np.searchsorted(starts, size, side="right")) - 1
    found, band = [], own
    while band >= 0 and (band == own or (starts[band + 1] - 1) * 100 >= size * percent):
        small = starts[band + 1] - 1
        both = small + small * 100 // percent
        found.append((band, both * (100 - percent) // (100 + percent)))
        band -= 1
    return found


def part_keys(shingles: np.ndarray, percent: int, starts: list[int]) -> np.ndarray:
    """Keys of a set's sketch parts in each band; equal parts have equal keys.

    A band has more than D parts, so similar sets agree in ``spare`` parts or more. Parts with few
    shingles bring together sets that have no more than a common phrase, so up to ``spare`` - 1
    of them go without a key: all of one size or none, the smallest first. Of two similar sets,
    the one that leaves out more still keeps a part that both agree in.
    """
    keys = []
    for band, differ in bands_of(len(shingles), percent, starts):
        spare = SPARE_PARTS + differ // 4
        n_parts = differ + spare
        part = mix(shingles ^ np.uint64(band)) % np.uint64(n_parts)
        order = np.argsort(part, kind="stable")
        bits = mix(shingles[order] & np.uint64(0xFFFFFFFF))
        ids, first = np.unique(part[order], return_index=True)
        value = np.zeros(n_parts, np.uint64)
        value[ids.astype(np.int64)] = np.bitwise_xor.reduceat(bits, first)
        sizes = np.bincount(part.astype(np.int64), minlength=n_parts)
        left_out = np.searchsorted(np.cumsum(np.bincount(sizes)), spare)
        ids = np.flatnonzero(sizes >= left_out).astype(np.uint64)
        value = value[ids.astype(np.int64)]
        keys.append(mix(value + mix(ids + np.uint64(band << 40))))
    return np.concatenate(keys)


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    flips = np.bincount((shingles >> np.uint64(40)).astype(np.int64) % SKETCH_BITS,
                        minlength=SKETCH_BITS)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.int64)


def _node(shingles: np.ndarray) -> int:
    return int(np.int64(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes()))))


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)])
    flat = np.concatenate([np.empty(0, np.int64), *(a.view(np.int64) for a in arrays)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.int64()))


def _sketcher(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), k) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(map(len, sets), pa.int64()),
                 pa.array(map(_node, sets), pa.int64()), _lists([parity_sketch(s) if len(s) else s for s in sets])],
                names=["doc_id", "text_hash", "n", "node", "sketch"])
    return run


def _part_maker(k: int, percent: int, turn: int):
    """(node, keys) of the sets in each batch, copies once, with the keys whose turn it is."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = band_starts(1000)
        for batch in batches:
            keys: dict[int, np.ndarray] = {}
            for text in batch.column("text"):
                found = shingle_set(text.as_py(), k)
                if len(found) >= starts[-1]:
                    starts = band_starts(len(found))
                if len(found) and (node := _node(found)) not in keys:
                    made = part_keys(found, percent, starts)
                    keys[node] = made[made % np.uint64(KEY_PASSES) == turn]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), _lists([*keys.values()])],
                                             names=["node", "keys"])
    return run


def _shared_parts(work: Workspace, texts: DataFrame, k: int, percent: int) -> DataFrame:
    """(key, node, size) of the parts that different nodes share.

    All keys together take more room than the texts, and few are shared. So each pass makes and
    shuffles some of them, once, and only what is shared stays when the next one starts.
    """
    found, same = [], Window.partitionBy("key")
    for turn in range(KEY_PASSES):
        parts = (texts.select("text").mapInArrow(_part_maker(k, percent, turn), "node long, keys array<long>")
                 .select(F.explode("keys").alias("key"), "node"))
        found.append(work.save(
            parts.select("key", "node", F.min("node").over(same).alias("_first"), F.max("node").over(same).alias("_last"),
                         F.count(F.lit(1)).over(same).alias("size"))
            .where("_first != _last").select("key", "node", "size").distinct()))
    return reduce(DataFrame.unionByName, found)


def _set_maker(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py(), k) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [pa.array([_node(s) for s in sets], pa.int64()), _lists(sets)],
                names=["node", "shingles"])
    return run


def _similar(common: Column, size_a: Column, size_b: Column, percent: int) -> Column:
    return common * 100 >= (size_a + size_b - common) * percent


def _may_link(percent: int) -> Column:
    """The sketches of a and b differ in no more bits than similar sets can."""
    differ = F.aggregate(F.zip_with("a.sketch", "b.sketch", lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                         F.lit(0), lambda s, x: s + x)
    return differ * (100 + percent) <= (F.col("a.n") + F.col("b.n")) * (100 - percent)


class _Comparer:
    """Confirms candidate pairs of nodes on their whole shingle sets."""

    def __init__(self, work: Workspace, docs: DataFrame, rows: DataFrame, k: int, percent: int):
        self.work, self.docs, self.k, self.percent = work, docs, k, percent
        self.rows = rows.where("n > 0")
        self.info = self.rows.select("node", "n", "sketch")

    def links(self, pairs: DataFrame) -> DataFrame:
        """(src, dst) of the pairs (a node, b node) that are similar enough."""
        info = self.work.save(self.info.join(
            pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "node", "left_semi")
            .dropDuplicates(["node"]))
        a = info.select(F.col("node").alias("a"), F.struct("n", "sketch").alias("_a"))
        b = info.select(F.col("node").alias("b"), F.struct("n", "sketch").alias("_b"))
        near = (pairs.join(a, "a").join(b, "b")
                .select(F.struct(F.col("a").alias("node"), "_a.*").alias("a"),
                        F.struct(F.col("b").alias("node"), "_b.*").alias("b"))
                .where(_may_link(self.percent))
                .select(F.col("a.node").alias("a"), F.col("b.node").alias("b")))
        near = self.work.save(near)
        wanted = near.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        one_each = self.work.save(self.rows.join(wanted, "node", "left_semi").groupBy("node")
                                  .agg(F.min("text_hash").alias("text_hash")).select("text_hash"))
        texts = (self.docs.join(broadcast_if_small(one_each, BROADCAST_MAX_NODES), "text_hash", "left_semi")
                 .select("text"))
        # Both sides of the pairs read one shuffle of the sets, which are large.
        sets = texts.mapInArrow(_set_maker(self.k), "node long, shingles array<long>").dropDuplicates(["node"])
        left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("_a"))
        right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("_b"))
        common = F.size(F.array_intersect("_a", "_b"))
        return self.work.save(
            near.join(left, "a").join(right, "b")
            .where(_similar(common, F.size("_a"), F.size("_b"), self.percent))
            .select(F.col("a").alias("src"), F.col("b").alias("dst")))


def _compare_sketches(percent: int):
    """(a, b): nodes of different components in two parts of a group whose sketches may link."""
    def run(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        _, low, high = (k.as_py() for k in key)
        nodes, components, sizes, part = (group[c].to_numpy() for c in ("node", "component", "n", "part"))
        sketches = group["sketch"].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
        bits = np.unpackbits(sketches.view(np.uint8), axis=1).astype(np.float32)
        ones = bits.sum(1)
        differ = ones[:, None] + ones[None, :] - 2 * (bits @ bits.T)
        near = differ * (100 + percent) <= (sizes[:, None] + sizes[None, :]) * (100 - percent)
        near &= (components[:, None] != components[None, :]) & (nodes[:, None] < nodes[None, :])
        if low != high:
            near &= part[:, None] != part[None, :]
        a, b = np.nonzero(near)
        return pa.table({"a": nodes[a], "b": nodes[b]})
    return run


def _deal_blocks(members: DataFrame) -> DataFrame:
    """Spreads the comparison of each group's components over blocks of two parts.

    Most large groups are one component of copies and a few strangers. Nodes of the largest component
    (``main``, with ``main_size`` of the group's ``size`` nodes) are linked already, so they only meet
    the parts that the other nodes are dealt into: a copy has one row for each of those, mostly one.
    """
    def parts(nodes: Column) -> Column:
        return F.ceil(nodes / PART_NODES).cast("int")

    others, mains = parts(F.col("size") - F.col("main_size")), parts(F.col("main_size"))
    is_main, spread = F.col("component") == F.col("main"), F.xxhash64("node")
    part = F.when(is_main, others + F.pmod(spread, mains)).otherwise(F.pmod(spread, others)).cast("int")
    met = F.sequence(F.lit(0), F.when(is_main, others).otherwise(others + mains) - 1)
    return (members.withColumn("part", part).withColumn("_met", F.explode(met))
            .withColumn("low", F.least("part", "_met")).withColumn("high", F.greatest("part", "_met"))
            .select("key", "node", "component", "part", "low", "high"))


def _pairs_across(placed: DataFrame, info: DataFrame, percent: int) -> DataFrame:
    """(a, b), a < b: nodes that share a part but not a component, and may link. Small groups are
    joined; large ones are compared in blocks, which return only pairs with close sketches."""
    largest = F.max(F.struct(F.col("count").alias("main_size"), F.col("component").alias("main")))
    split = (placed.groupBy("key", "component").count()
             .groupBy("key").agg(F.sum("count").alias("size"), largest.alias("_main"))
             .select("key", "size", "_main.*").where("main_size < size and size > 2"))
    open_groups = placed.join(split, "key")
    small = open_groups.where(F.col("size") <= SMALL_GROUP).select("key", "node", "component")
    other = small.select("key", F.col("node").alias("b"), F.col("component").alias("_other"))
    pairs = (small.join(other, "key").where((F.col("node") < F.col("b")) & (F.col("component") != F.col("_other")))
             .select(F.col("node").alias("a"), "b"))
    large = _deal_blocks(open_groups.where(F.col("size") > SMALL_GROUP))
    blocks = (large.join(info.dropDuplicates(["node"]), "node").groupBy("key", "low", "high")
              .applyInArrow(_compare_sketches(percent), "a long, b long"))
    return pairs.unionByName(blocks).distinct()


def jaccard_components(spark: SparkSession, docs: DataFrame, shingle_words: int = 5,
                       percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: doc_id, text_hash, n_shingles, component_id.

    Two documents link when their shingle sets share at least ``percent`` hundredths of their
    union; component_id is the smallest doc_id that links reach. A text without words (NULL
    included) links with nothing and keeps its own id. Rows may repeat; a row without a doc_id
    takes part and gets the smallest id of its component, or NULL if there is none.
    """
    work = Workspace(spark, "jaccard")
    texts = docs.select("doc_id", text_hash().alias("text_hash"), F.col("text").cast("string").alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    rows = work.save(texts.mapInArrow(
        _sketcher(shingle_words), f"doc_id {id_type}, text_hash long, n long, node long, sketch array<long>"))

    sized = _shared_parts(work, texts, shingle_words, percent)
    fame = sized.groupBy("node").agg(F.sum("size").alias("fame"))
    members = work.save(sized.join(fame, "node").select("key", "node", "fame"))
    hubs = members.groupBy("key").agg(F.max(F.struct("fame", "node"))["node"].alias("hub"))
    compare = _Comparer(work, texts, rows, shingle_words, percent)
    stars = work.save(members.join(hubs, "key").where("node != hub")
                      .select(F.least("hub", "node").alias("a"), F.greatest("hub", "node").alias("b")).distinct())
    links = compare.links(stars)
    labels = connected_components(spark, links)

    placed = work.save(members.select("key", "node").join(labels, "node", "left")
                       .select("key", "node", F.coalesce("component", "node").alias("component")))
    across = _pairs_across(placed, compare.info, percent).join(stars, ["a", "b"], "left_anti")
    labels = work.save(connected_components(spark, links.unionByName(compare.links(work.save(across)))))

    placed_rows = (rows.select("doc_id", "text_hash", "n", "node").join(labels, "node", "left")
                   .withColumn("component", F.coalesce("component", "node")))
    smallest = (placed_rows.where("n > 0").groupBy("component").agg(F.min("doc_id").alias("_first")))
    return placed_rows.join(smallest, "component", "left").select(
        "doc_id", "text_hash", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("_first")).otherwise(F.col("doc_id")).alias("component_id"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, shingle_words: int = 5,
                         percent: int = 80) -> DataFrame:
    """``docs`` with the smallest doc_id of each group of linked documents; rows without a
    doc_id stay, unless they link to one that has it."""
    found = jaccard_components(spark, docs, shingle_words, percent)
    return keep_rows(docs, found.where(F.col("component_id").eqNullSafe(F.col("doc_id"))))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked by nine tenths of their three-word shingles."""
    found = jaccard_components(spark, read_table(spark, data_dir, "documents"), 3, 90)
    return found.drop("text_hash")
