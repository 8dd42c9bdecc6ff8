"""Exact deduplication by block naming.

A text, without its white space, is cut into blocks of a fixed size. The distinct blocks are
sorted and numbered, which turns every document into a short list of integers. Adjacent
pairs of integers are then numbered in the same way, again and again, until one integer is
left: equal texts end with equal integers and different texts never share one. Only DataFrame
expressions are used.

Block texts cross the network once, after each task has dropped its own repeats. Documents
find their numbers through a 128-bit key per block; distinct blocks are checked to have
distinct keys, and new keys are drawn if two ever meet, so no decision rests on a hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqfunnel.llm.common import SPACE, Workspace, keep_rows, read_table, text_or_empty

BLOCK_CHARS = 4096


def _blocks(text: Column, size: int) -> Column:
    """Consecutive blocks of ``size`` characters; one empty block for an empty text."""
    cut = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{size}}}"), F.lit(0))
    return F.when(text == "", F.array(F.lit(""))).otherwise(cut)


def _key(value: Column, seed: int) -> Column:
    return F.struct(F.xxhash64(F.lit(2 * seed), value).alias("k1"),
                    F.xxhash64(F.lit(2 * seed + 1), value).alias("k2"))


def _name_blocks(work: Workspace, texts: DataFrame, size: int, seed: int) -> DataFrame | None:
    """(key, name): an integer for each distinct block, in sorted order within each partition.
    None if two different blocks have the same key."""
    blocks = (texts.select(F.explode(_blocks(F.col("text"), size)).alias("block"))
              .select(_key(F.col("block"), seed).alias("key"), "block").distinct())
    names = work.save(blocks.sortWithinPartitions("block")
                      .select("key", F.monotonically_increasing_id().alias("name")))
    clash = names.groupBy("key").count().where("count > 1").limit(1).count()
    return None if clash else names


def identities(spark: SparkSession, docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per row of ``docs``: row_id, doc_id, text_hash, n_chars, text_sha256 (of the text
    without white space) and the identity (level, name), equal exactly for equal texts.

    A NULL text counts as empty; NULL or repeated ids are ordinary rows. Other columns are
    not looked at.
    """
    work = Workspace(spark, "block-names")
    bare = docs.select(F.col("doc_id"), text_or_empty().alias("whole")).select(
        "doc_id", "whole", F.regexp_replace("whole", SPACE + "+", "").alias("text"))
    seed, names = 0, None
    while names is None:
        names = _name_blocks(work, bare, block_chars, seed)
        seed += 1
    rows = work.save(bare.select(
        F.monotonically_increasing_id().alias("row_id"), "doc_id",
        F.xxhash64("whole").alias("text_hash"), F.length("whole").alias("n_chars"),
        F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"),
        F.transform(_blocks(F.col("text"), block_chars), lambda b: _key(b, seed - 1)).alias("keys")))
    named = (rows.select("row_id", F.size("keys").alias("n"), F.posexplode("keys").alias("pos", "key"))
             .join(names, "key").select("row_id", "n", "pos", "name"))
    level, done = 0, []
    while True:
        named = work.save(named)
        done.append(named.where("n = 1").select("row_id", F.lit(level).alias("level"), "name"))
        longer = named.where("n > 1")
        if longer.limit(1).count() == 0:
            break
        even = F.col("pos") % 2 == 0
        pairs = work.save(
            longer.groupBy("row_id", F.floor(F.col("pos") / 2).cast("int").alias("pos"))
            .agg(F.first("n").alias("n"), F.max(F.when(even, F.col("name"))).alias("left"),
                 F.coalesce(F.max(F.when(~even, F.col("name"))), F.lit(-1)).alias("right")))
        pair_names = work.save(pairs.select("left", "right").distinct()
                               .sortWithinPartitions("left", "right")
                               .withColumn("name", F.monotonically_increasing_id()))
        named = (pairs.join(pair_names, ["left", "right"])
                 .select("row_id", F.ceil(F.col("n") / 2).cast("int").alias("n"), "pos", "name"))
        level += 1
    found = done[0]
    for more in done[1:]:
        found = found.unionByName(more)
    return work.save(rows.drop("keys").join(found, "row_id"))


def exact_duplicates(spark: SparkSession, docs: DataFrame,
                     block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256, text_hash.

    Texts are equal when they agree after white space is deleted. Of equal texts the longest
    original stays, then the smallest doc_id (NULL last), then the first row read.
    """
    rows = identities(spark, docs, block_chars)
    best = F.min(F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), F.col("doc_id").alias("id"),
                          F.col("row_id").alias("row")))
    groups = (rows.groupBy("level", "name")
              .agg(best.alias("best"), F.count(F.lit(1)).alias("group_size")))
    return rows.join(groups, ["level", "name"]).select(
        "doc_id", F.col("best.id").alias("keep_id"), "group_size",
        (F.col("best.row") == F.col("row_id")).alias("kept"), "text_sha256", "text_hash")


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns kept."""
    return keep_rows(docs, exact_duplicates(spark, docs).where("kept"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    found = exact_duplicates(spark, read_table(spark, data_dir, "documents"))
    return found.drop("text_hash")
