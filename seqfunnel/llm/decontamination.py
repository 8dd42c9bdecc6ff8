"""Finds benchmark texts inside documents by winnowing.

Every run of ``WINDOW`` words is a window (a shorter benchmark text is one window by itself).
A window is represented by its fingerprint, the smallest hash among its runs of ``GRAM``
words. Equal windows have equal fingerprints, so no shared window can be missed, and
neighbouring windows mostly have the same one, so a document has far fewer fingerprints than
words. Three steps, all of DataFrame expressions:

1. the documents' distinct fingerprints meet those of the benchmark, which leaves the few
   documents that may share a window;
2. only in these documents, windows with a matching fingerprint are compared word by word;
3. each match is extended over all of its words, and the words are counted once.

Words are runs of digits, letters and any characters beyond ASCII; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqfunnel.llm.common import read_table, text_hash, text_or_empty
from seqfunnel.operators.lookup import broadcast_if_small

WINDOW = 10
GRAM = 4
# Fingerprints are single longs, so a million of them are a few dozen megabytes in a task.
BROADCAST_PRINTS = 1_000_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    # Splitting is several times as fast as extracting every word by a pattern.
    return F.array_remove(F.split(text, BETWEEN_WORDS), "")


def _slide(texts: DataFrame, values: str, width: int, combine: Callable[[Column, Column], Column],
           out: str) -> DataFrame:
    """Adds the array ``out``: ``combine`` over every ``width`` neighbours in ``values``, by the
    first one's place. Twice as wide runs are put together from two shorter ones each time. Every
    step is a column of its own, so Spark computes it once although it is used twice."""
    made, texts = 1, texts.withColumn(out, F.col(values))
    while made < width:
        step = min(made, width - made)
        ahead = F.slice(out, F.lit(step + 1), F.size(out))
        made, texts = made + step, texts.withColumn(out, F.zip_with(out, ahead, combine))
    return texts.withColumn(out, F.slice(out, F.lit(1), F.greatest(F.size(out) - (width - 1), F.lit(0))))


def _with_prints(texts: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Adds ``prints<n>`` for each of ``lengths``: the fingerprint of every window of n words.

    Words are hashed in lower case, beyond A-Z too. That may only add candidates, as the
    windows themselves are compared exactly.
    """
    out = texts.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(F.lower(w))))
    for gram in sorted({min(GRAM, n) for n in lengths}):
        out = _slide(out, "hashes", gram, lambda a, b: F.xxhash64(a, b), f"grams{gram}")
    for n in lengths:
        gram = min(GRAM, n)
        out = _slide(out, f"grams{gram}", n - gram + 1, lambda a, b: F.least(a, b), f"prints{n}")
    return out


def _windows(texts: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """One row per window: the other columns of ``texts``, its start (from 0), length, print
    and words, joined by spaces."""
    carried = [c for c in texts.columns if c != "words"]

    def of_length(n: int) -> Column:
        return F.transform(f"prints{n}", lambda p, i: F.struct(
            i.alias("start"), F.lit(n).alias("length"), p.alias("print"),
            F.array_join(F.slice("words", i + 1, F.lit(n)), " ").alias("window")))

    found = F.concat(*[of_length(n) for n in lengths])
    return (_with_prints(texts, lengths).select(*carried, F.explode(found).alias("w"))
            .select(*carried, "w.*"))


def benchmark_windows(items: DataFrame, lengths: Sequence[int], window: int = WINDOW) -> DataFrame:
    """(item_id as text, print, window): the distinct windows of each benchmark text."""
    texts = items.select(F.col("item_id").cast("string").alias("item_id"),
                         _words(F.translate(text_or_empty(), UPPER, LOWER)).alias("words"))
    texts = texts.withColumn("own", F.least(F.size("words"), F.lit(window)))
    return (_windows(texts, lengths).where(F.col("length") == F.col("own"))
            .select("item_id", "print", "window").distinct())


def shared_words(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Documents that share a window with a benchmark text.

    ``docs`` has doc_id and text, ``items`` has item_id and text; other columns are not looked
    at. One row per distinct (doc_id, text) with a match: doc_id, text_hash, ``hit_words`` (places
    of the shared words, from 0, ascending) and ``item_ids`` (as text, ascending). NULL texts
    have no words. A benchmark text without an id marks words, but isn't listed.
    """
    sizes = items.select(F.least(F.size(_words(text_or_empty())), F.lit(window)).alias("n"))
    lengths = sorted(r.n for r in sizes.where("n > 0").distinct().collect())  # at most ``window``
    if not lengths:
        return docs.select("doc_id", text_hash().alias("text_hash"), F.array().cast("array<int>").alias("hit_words"),
                           F.array().cast("array<string>").alias("item_ids")).limit(0)
    wanted = benchmark_windows(items, lengths, window)
    prints = broadcast_if_small(wanted.select("print").distinct(), BROADCAST_PRINTS)

    texts = docs.select(F.struct("doc_id", text_hash().alias("text_hash")).alias("doc"),
                        text_or_empty().alias("text"))
    marked = _with_prints(texts.select("doc", _words(F.col("text")).alias("words")), lengths)
    own_prints = F.array_distinct(F.concat(*[F.col(f"prints{n}") for n in lengths]))
    suspects = (marked.select("doc", F.explode(own_prints).alias("print"))
                .join(prints, "print", "left_semi").select("doc").distinct())

    suspected = (texts.join(suspects, "doc", "left_semi").dropDuplicates(["doc"])
                 .select("doc", _words(F.translate("text", UPPER, LOWER)).alias("words")))
    hits = (_windows(suspected, lengths).join(prints, "print", "left_semi")
            .join(wanted.drop("print"), "window"))
    spans = F.collect_set(F.struct("start", "length"))
    places = F.flatten(F.transform(spans, lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1)))
    return (hits.groupBy("doc").agg(F.sort_array(F.array_distinct(places)).alias("hit_words"),
                                    F.sort_array(F.collect_set("item_id")).alias("item_ids"))
            .select("doc.*", "hit_words", "item_ids"))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its number of words, those shared with the benchmark, and a digest of
    the benchmark texts concerned."""
    docs = read_table(spark, data_dir, "documents")
    found = shared_words(docs, read_table(spark, data_dir, "benchmark")).select(
        F.struct("doc_id", "text_hash").alias("doc"), "hit_words", "item_ids")
    rows = docs.select(F.struct("doc_id", text_hash().alias("text_hash")).alias("doc"),
                       F.size(_words(text_or_empty())).cast("long").alias("n_words"))
    n_hit = F.coalesce(F.size("hit_words"), F.lit(0)).cast("long")
    ids = F.coalesce("item_ids", F.array().cast("array<string>"))
    return rows.join(found, "doc", "left").select(
        "doc.doc_id", "n_words", n_hit.alias("n_hit"), F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"))
