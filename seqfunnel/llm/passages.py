"""Passages that repeat across documents, found by MinHash banding of short paragraphs.

Line breaks rarely fall where a copied passage starts and ends. Texts are therefore cut into
paragraphs by their own words: a cut stands where the hash of the next five words is smaller
than those around it. Wherever a passage is pasted, the cuts inside it stay the same.

Each distinct paragraph gets MinHash keys of its five-word shingles. Paragraphs that share a key
are compared by the exact Jaccard similarity of their shingle sets, first with one of them, a hub,
then with those that are still in other clusters. Clusters are the connected components of these
links.

A paragraph of a passage may also stand alone in other documents, as a frequent phrase does. What
repeats is therefore looked up by stretches of neighbouring paragraphs: the copy of a stretch in
the document with the smallest id stays. Stretches that overlap or touch make one passage, which
is then extended word by word into the partly foreign paragraphs at its ends. Passages with enough
words are reported for removal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqfunnel.llm.common import Workspace, deal_pairs, read_table, text_hash, text_or_empty
from seqfunnel.llm.shingles import mix, word_hashes, word_runs
from seqfunnel.llm.vector_links import local_links
from seqfunnel.operators.graph import connected_components
from seqfunnel.operators.lookup import broadcast_if_small

SHINGLE_WORDS = 5
# A cut's hash is the smallest among this many on both sides: paragraphs of some 11 words.
REACH = 5
# At a similarity of 0.8, one key in two agrees for 96 of 100 pairs. A passage holds several
# paragraphs, so hardly any goes unseen.
BANDS = 2
LEAST_WORDS = 20
# Stretches have this many words and no paragraph to spare. Cuts are more than REACH words apart,
# except at the ends of a text, so five paragraphs do.
STRETCH_WORDS, STRETCH_PARAGRAPHS = 20, 5
# Groups up to this size are compared by a join, larger ones in blocks of two parts.
SMALL_GROUP = 16
PART_NODES = 512
# Cuts to look around are sent to every task up to this many texts.
BROADCAST_MAX_TEXTS = 500_000
# Texts are worked through together up to this many bytes, which fit a core's cache.
TOGETHER_BYTES = 1 << 18
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_SEEDS = (0x243F6A8885A308D3, 0x13198A2E03707344)


def cuts(runs: np.ndarray, reach: int = REACH) -> np.ndarray:
    """Positions whose hash is below the ``reach`` hashes before and not above those after."""
    if len(runs) <= reach:
        return np.empty(0, np.int64)
    edge = np.full(reach, np.iinfo(np.uint64).max)
    padded = np.concatenate([edge, runs, edge])
    lowest = np.minimum.reduce([padded[i:i + len(runs) + reach + 1] for i in range(reach)])
    return np.flatnonzero((runs < lowest[:len(runs)]) & (runs <= lowest[reach + 1:]))


def _within(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each size, one after the other."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values))


class Paragraphs:
    """The paragraphs of some texts: positions in words and characters, identities and shingles.
    Words and paragraphs are numbered through all texts, characters within each."""

    def __init__(self, *texts: str):
        parts = [text.encode("utf-8", "surrogatepass").lower() for text in texts]
        raw = b" ".join(parts)
        self.words = hashes = word_hashes(raw.split())
        n = len(hashes)
        code = np.frombuffer(raw, np.uint8)
        word = np.concatenate([[False], (code != 32) & ((code < 9) | (code > 13)), [False]])
        begins, ends = np.flatnonzero(word[1:] & ~word[:-1]), np.flatnonzero(word[:-1] & ~word[1:])
        chars = np.append(0, np.cumsum(((code & 0xC0) != 0x80).view(np.int8), dtype=np.int64))
        offsets = np.cumsum([0, *(len(part) + 1 for part in parts)])
        # The first word of each text, and the end of the last one.
        self.begin = np.searchsorted(begins, offsets)
        n_words = np.diff(self.begin)
        origin = np.repeat(np.arange(len(texts)), n_words)
        self.word_start, self.word_end = (chars[at] - chars[offsets[:-1]][origin] for at in (begins, ends))
        self.runs = word_runs(hashes, SHINGLE_WORDS) if n >= SHINGLE_WORDS else hashes[:0]

        # Texts are held so far apart that none has a say in the cuts of the next.
        place = np.arange(n) + REACH * origin
        spaced = np.full(n + REACH * len(texts), np.iinfo(np.uint64).max)
        whole = np.flatnonzero(np.arange(n) + SHINGLE_WORDS <= self.begin[1:][origin])
        spaced[place[whole]] = self.runs[whole]
        starts = np.zeros(len(spaced), bool)
        starts[cuts(spaced)] = True
        starts = starts[place] & (n_words >= SHINGLE_WORDS + REACH)[origin]
        starts[self.begin[:-1][n_words > 0]] = True
        self.first = np.flatnonzero(starts)
        self.size = np.diff(np.append(self.first, n))
        # The text of each paragraph.
        self.text = origin[self.first]
        self.start, self.end = self.word_start[self.first], self.word_end[self.first + self.size - 1]
        self.node = (np.add.reduceat(mix(hashes + _within(self.size).astype(np.uint64) * _GOLDEN), self.first)
                     if n else hashes)

    def shingles(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distinct shingles of each chosen paragraph, one after the other, and their numbers. A
        short paragraph is a shingle of its own."""
        sizes = np.maximum(self.size[chosen] - SHINGLE_WORDS + 1, 1)
        owner = np.repeat(np.arange(len(chosen)), sizes)
        short = (self.size[chosen] < SHINGLE_WORDS)[owner]
        found = self.node[chosen][owner]
        found[~short] = self.runs[(self.first[chosen][owner] + _within(sizes))[~short]]
        order = np.lexsort((found, owner))
        found, owner = found[order], owner[order]
        new = np.append(True, (found[1:] != found[:-1]) | (owner[1:] != owner[:-1]))[:len(found)]
        return found[new], np.bincount(owner[new], minlength=len(chosen))

    def keys(self) -> np.ndarray:
        """MinHash keys by paragraph and band."""
        long = self.size >= SHINGLE_WORDS
        spans = np.stack([self.first[long], (self.first + self.size - SHINGLE_WORDS + 1)[long]], 1).ravel()
        found = np.repeat(self.node[:, None], BANDS, 1)
        for band in range(BANDS if len(spans) else 0):
            ranks = np.append(mix(self.runs ^ np.uint64(_SEEDS[band])), np.uint64(0))
            found[long, band] = np.minimum.reduceat(ranks, spans)[::2]
        return found

    def around(self, text: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where the words around the cuts ``at`` of the texts begin, the cuts, and where the words
        end. They reach through the next paragraph and as far beyond as the foreign words next to a
        passage can move its cuts."""
        begin, stop, more = self.begin[text], self.begin[text + 1], REACH + SHINGLE_WORDS
        cut = begin + at
        i = np.searchsorted(self.first, cut)
        ahead = np.where(cut < stop, np.append(self.size, 0)[i], 0)
        return np.maximum(begin, self.first[np.maximum(i - 1, 0)] - more), cut, np.minimum(stop, cut + more + ahead)


def _together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts of about ``TOGETHER_BYTES`` of text."""
    for batch in batches:
        sizes = np.append(0, np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False)))
        start = 0
        while start < len(batch):
            stop = max(start + 1, int(np.searchsorted(sizes, sizes[start] + TOGETHER_BYTES, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


_PIECE = "row long, text_hash long, first int, size int, start int, end int, node long, keys array<long>"


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    row = TaskContext.get().partitionId() << 33
    for batch in _together(batches):
        p = Paragraphs(*batch.column("text").to_pylist())
        if len(p.first):
            numbers = (p.first - p.begin[p.text], p.size, p.start, p.end)
            origin = pa.array(p.text)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(origin), pa.array(p.text + row), batch.column("text_hash").take(origin),
                 *(pa.array(c.astype(np.int32)) for c in numbers), pa.array(p.node.view(np.int64)),
                 _lists(p.keys().view(np.int64).ravel(), np.full(len(p.first), BANDS))],
                names=["doc_id", "row", "text_hash", "first", "size", "start", "end", "node", "keys"])
        row += len(batch)


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, shingles) of the wanted paragraphs of each text."""
    for batch in _together(batches):
        p = Paragraphs(*batch.column("text").to_pylist())
        nodes, places = np.unique(p.node.view(np.int64), return_index=True)
        wanted = np.isin(nodes, batch.column("wanted").flatten().to_numpy())
        found, sizes = p.shingles(places[wanted])
        yield pa.RecordBatch.from_arrays([pa.array(nodes[wanted]), _lists(found.view(np.int64), sizes)],
                                         names=["node", "shingles"])


def _compare(percent: int):
    """(src, dst): similar paragraphs in two parts of a key's group, each with the smallest reached."""
    def run(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        nodes, lists = group["node"].to_numpy(), group["shingles"].combine_chunks()
        sizes = np.diff(lists.offsets.to_numpy())
        _, column, times = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
        shared = times[column] > 1
        _, column = np.unique(column[shared], return_inverse=True)
        has = np.zeros((len(nodes), column.max(initial=0) + 1), np.float32)
        has[np.repeat(np.arange(len(nodes)), sizes)[shared], column] = 1
        common = (has @ has.T).astype(np.int64)
        linked = common * 100 >= (sizes[:, None] + sizes[None, :] - common) * percent
        np.fill_diagonal(linked, False)
        some = linked.any(1)
        return pa.table({"src": nodes[some], "dst": local_links(linked, nodes)[some]})
    return run


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(src, dst) of the pairs (node, hub) that are similar enough."""
    a, b = (sets.select(F.col("node").alias(n), F.col("shingles").alias(s)) for n, s in (("node", "a"), ("hub", "b")))
    common = F.size(F.array_intersect("a", "b"))
    return (pairs.join(a, "node").join(b, "hub")
            .where(common * 100 >= (F.size("a") + F.size("b") - common) * percent)
            .select(F.col("node").alias("src"), F.col("hub").alias("dst")))


def _components(spark: SparkSession, work: Workspace, texts: DataFrame, pieces: DataFrame, percent: int) -> DataFrame:
    """(node, component) of the paragraphs that are similar to others with the same key."""
    keyed = pieces.select("node", F.posexplode("keys").alias("band", "key"))
    hubs = (keyed.groupBy("band", "key").agg(F.min("node").alias("hub"), F.max("node").alias("last"))
            .where("hub != last").select("band", "key", "hub"))
    members = work.save(keyed.join(hubs, ["band", "key"]).distinct())
    wanted = members.select("node").distinct()
    sources = (pieces.select("node", "text_hash").join(wanted, "node", "left_semi")
               .groupBy("node").agg(F.min("text_hash").alias("text_hash"))
               .groupBy("text_hash").agg(F.collect_list("node").alias("wanted")))
    sets = work.save(texts.join(sources, "text_hash").select("text", "wanted")
                     .mapInArrow(_shingles, "node long, shingles array<long>").dropDuplicates(["node"]))
    links = work.save(_similar(members.where("node != hub").select("node", "hub").distinct(), sets, percent))

    # Members that differ from their hub may still be similar to each other.
    placed = (members.drop("hub").join(connected_components(spark, links), "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    split = (placed.groupBy("band", "key")
             .agg(F.count(F.lit(1)).alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low != high and n > 2").select("band", "key", "n"))
    apart = work.save(placed.join(split, ["band", "key"]))
    small = apart.where(F.col("n") <= SMALL_GROUP)
    other = small.select("band", "key", F.col("node").alias("hub"), F.col("component").alias("other"))
    pairs = (small.join(other, ["band", "key"]).where("node < hub and component != other")
             .select("node", "hub").distinct())
    large = deal_pairs(apart.where(F.col("n") > SMALL_GROUP).select("band", "key", "node"), ["band", "key"], PART_NODES)
    blocks = (large.join(sets, "node").groupBy("band", "key", "low", "high")
              .applyInArrow(_compare(percent), "src long, dst long"))
    return connected_components(spark, links.unionByName(_similar(pairs, sets, percent)).unionByName(blocks))


_AROUND = "text_hash long, at int, before array<long>, starts array<int>, after array<long>, ends array<int>"


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words before the wanted cuts of each text, last one first, with their starts, and those
    after them with their ends."""
    for batch in _together(batches):
        p = Paragraphs(*batch.column("text").to_pylist())
        wanted = batch.column("wanted")
        text = np.repeat(np.arange(len(batch)), pc.list_value_length(wanted).to_numpy(zero_copy_only=False))
        at = wanted.flatten().to_numpy()
        low, cut, high = p.around(text, at)
        before = np.repeat(cut - 1, cut - low) - _within(cut - low)
        after = np.repeat(cut, high - cut) + _within(high - cut)
        yield pa.RecordBatch.from_arrays(
            [batch.column("text_hash").take(pa.array(text)), pa.array(at, pa.int32()),
             _lists(p.words[before].view(np.int64), cut - low), _lists(p.word_start[before].astype(np.int32), cut - low),
             _lists(p.words[after].view(np.int64), high - cut), _lists(p.word_end[after].astype(np.int32), high - cut)],
            names=["text_hash", "at", "before", "starts", "after", "ends"])


def _stretches(placed: DataFrame) -> DataFrame:
    """Stretches of neighbouring repeated paragraphs with the hash of their components. They have
    ``STRETCH_WORDS`` words, and too few without their first or without their last paragraph.
    Neighbours with fewer words make one stretch as a whole."""
    repeated = (placed.groupBy("component")
                .agg(F.min("row").alias("one"), F.max("row").alias("other"), F.min("size").alias("least"))
                .where("one != other").select("component", "least"))
    ordered = Window.partitionBy("row").orderBy("first")
    begins = F.coalesce(F.lag("stop").over(ordered) != F.col("first"), F.lit(True))
    ahead = F.collect_list(F.struct("component", "least", "first", "stop", "end")).over(
        Window.partitionBy("row", "run").orderBy("first").rowsBetween(0, STRETCH_PARAGRAPHS - 1))

    def fits(n):
        least = F.slice("ahead.least", F.lit(1), n)
        words = F.aggregate(least, F.lit(0), lambda total, x: total + x)
        spare = words - F.least(F.greatest(F.get(least, F.lit(0)), F.get(least, n - 1)), words)
        return F.when(words >= STRETCH_WORDS, spare < STRETCH_WORDS).otherwise(F.col("begins") & (n == F.size("ahead")))

    last = F.element_at("ahead", -1)
    return (placed.withColumn("stop", F.col("first") + F.col("size")).join(repeated, "component")
            .withColumn("begins", begins).withColumn("run", F.sum(F.col("begins").cast("int")).over(ordered))
            .withColumn("ahead", ahead)
            .withColumn("n", F.explode(F.filter(F.sequence(F.lit(1), F.size("ahead")), fits)))
            .withColumn("ahead", F.slice("ahead", F.lit(1), F.col("n")))
            .select("doc_id", "row", "start", last["end"].alias("end"), F.xxhash64("ahead.component").alias("key"),
                    F.struct("row", "first", F.col("stop").alias("second"), last["first"].alias("last"),
                             last["stop"].alias("stop")).alias("place")))


def _join_stretches(stretches: DataFrame) -> DataFrame:
    """Passages of whole paragraphs: ``left`` and ``right`` are the places of their first and last
    stretch, ``other_left`` and ``other_right`` those in another text."""
    groups = (stretches.groupBy("key")
              .agg(F.min("doc_id").alias("keep_id"), F.min("place").alias("one"), F.max("place").alias("other"),
                   F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "place"))["place"].alias("kept"))
              .where("one.row != other.row"))
    removed = F.col("kept.row") != F.col("row")
    partner = F.when(removed, F.col("kept")).when(F.col("other.row") != F.col("row"), F.col("other")).otherwise(F.col("one"))
    ordered = Window.partitionBy("row", "removed").orderBy("place")
    reached = F.max("place.stop").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    ends = F.struct("place.stop", -F.col("place.first"))
    begins = F.struct(-F.col("place.first"), "place.stop")
    return (stretches.join(groups, "key").withColumn("removed", removed).withColumn("partner", partner)
            .withColumn("begins", F.coalesce(F.col("place.first") > reached, F.lit(True)).cast("int"))
            .withColumn("passage", F.sum("begins").over(ordered))
            .groupBy("row", "removed", "passage", "doc_id")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.mode("keep_id", True).alias("keep_id"),
                 F.max_by("place", begins).alias("left"), F.max_by("partner", begins).alias("other_left"),
                 F.max_by("place", ends).alias("right"), F.max_by("partner", ends).alias("other_right")))


def _agreeing(a: Column, b: Column) -> Column:
    """How many words two lists have in common at their beginnings."""
    differ = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False)
    return F.when(differ > 0, differ - 1).otherwise(F.size(a)).cast("int")


def _reach(inner: str, outer: str, size: Column) -> Column:
    """How many words from the inner cut of a passage's outermost paragraph on belong to it. Where
    the two paragraphs end alike, the passage goes on behind them."""
    found = _agreeing(F.col(f"{inner}_cut.words"), F.col(f"other_{inner}.words"))
    beyond = _agreeing(F.col(f"{outer}_cut.words"), F.col(f"other_{outer}.words"))
    return (F.when(F.col(f"{outer}_cut.back") == F.col(f"other_{outer}.back"), F.greatest(found, size + beyond))
            .when(found > 0, found).otherwise(size))


def _place(inner: str, outer: str, reach: Column, size: Column) -> Column:
    """The character at which the last of ``reach`` words from the inner cut on ends the passage."""
    return (F.when(reach <= size, F.get(F.col(f"{inner}_cut.places"), reach - 1))
            .otherwise(F.get(F.col(f"{outer}_cut.places"), reach - size - 1)))


def _extend(work: Workspace, texts: DataFrame, pieces: DataFrame, found: DataFrame) -> DataFrame:
    """Moves both ends of the passages to where the words stop to agree with the other text."""
    cuts_of = {"first_cut": ("left", "first"), "second_cut": ("left", "second"),
               "last_cut": ("right", "last"), "stop_cut": ("right", "stop"),
               "other_first": ("other_left", "first"), "other_second": ("other_left", "second"),
               "other_last": ("other_right", "last"), "other_stop": ("other_right", "stop")}
    spots = found.select(F.explode(F.array(*(
        F.struct(F.col(f"{place}.row").alias("row"), F.col(f"{place}.{at}").alias("at"))
        for place, at in cuts_of.values()))).alias("spot")).select("spot.*").distinct()
    spots = work.save(spots.join(pieces.where("first = 0").select("row", "text_hash"), "row"))
    wanted = work.save(spots.groupBy("text_hash").agg(F.collect_set("at").alias("wanted")))
    around = (texts.select("text_hash", "text").join(broadcast_if_small(wanted, BROADCAST_MAX_TEXTS), "text_hash")
              .mapInArrow(_surroundings, _AROUND).dropDuplicates(["text_hash", "at"]))
    around = work.save(spots.join(around, ["text_hash", "at"])
                       .select("row", "at", F.struct("before", "starts", "after", "ends").alias("words")))
    passage = ["row", "removed", "passage"]
    leftward = ["first_cut", "second_cut", "other_first", "other_second"]

    def towards(side: str, places: str, back: str) -> Column:
        """The words on one side of a cut with their places, which only the passage's own text needs,
        and the next word on the other side."""
        return F.struct(F.col(f"words.{side}").alias("words"), F.get(f"words.{back}", F.lit(0)).alias("back"),
                        F.when(~F.col("name").startswith("other_"), F.col(f"words.{places}")).alias("places"))

    sides = (found.select(*passage, F.explode(F.array(*(
        F.struct(F.lit(name).alias("name"), F.col(f"{place}.row").alias("_row"), F.col(f"{place}.{at}").alias("at"))
        for name, (place, at) in cuts_of.items()))).alias("cut")).select(*passage, "cut.*")
        .join(around.withColumnRenamed("row", "_row"), ["_row", "at"])
        .select(*passage, "name", F.when(F.col("name").isin(leftward), towards("before", "starts", "after"))
                .otherwise(towards("after", "ends", "before")).alias("words"))
        .groupBy(*passage).agg(*(F.first(F.when(F.col("name") == name, F.col("words")), True).alias(name) for name in cuts_of)))
    begin, end = F.expr("left.second - left.first"), F.expr("right.stop - right.last")
    left, right = F.col("to_left"), F.col("to_right")
    return (found.join(sides, passage)
            .withColumn("to_left", _reach("second", "first", begin)).withColumn("to_right", _reach("last", "stop", end))
            .select("doc_id", "row", _place("second", "first", left, begin).alias("start"),
                    _place("last", "stop", right, end).alias("end"),
                    (F.col("right.last") + right - F.col("left.second") + left).cast("long").alias("n_words"),
                    "keep_id", "removed"))


def repeated_passages(spark: SparkSession, docs: DataFrame, percent: int = 80,
                      least_words: int = LEAST_WORDS) -> DataFrame:
    """One row per passage of ``docs`` that other documents repeat: doc_id, start and end (in
    characters), n_words, keep_id (the smallest doc_id with it, or with most of its stretches) and
    removed.

    A passage has ``least_words`` words or more. Texts without repeats, NULL and empty ones have no
    rows. Rows without a doc_id are searched, and keep a passage only if no row with an id has it;
    repeated rows repeat each other.
    """
    work = Workspace(spark, "passages")
    texts = docs.select("doc_id", text_hash().alias("text_hash"), text_or_empty().alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    pieces = work.save(texts.mapInArrow(_cut, f"doc_id {id_type}, {_PIECE}"))
    labels = _components(spark, work, texts, pieces, percent)
    placed = (pieces.drop("text_hash", "keys").join(labels, "node", "left")
              .withColumn("component", F.coalesce("component", "node")).drop("node"))
    found = work.save(_join_stretches(work.save(_stretches(placed))))
    outer_first = Window.partitionBy("row").orderBy("start", F.desc("end"), F.desc("removed"))
    covered = F.max(F.when(F.col("removed"), F.col("end"))).over(outer_first.rowsBetween(Window.unboundedPreceding, -1))
    return (_extend(work, texts, pieces, found).where(F.col("n_words") >= least_words)
            .withColumn("covered", covered).where("covered is null or covered < end")
            .select("doc_id", "start", "end", "n_words", "keep_id", "removed"))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The passages that documents of the documents table share."""
    return repeated_passages(spark, read_table(spark, data_dir, "documents"))
