"""Byte-level BPE encoding and decoding of whole texts, long ones in overlapping chunks.

The tokeniser first splits a text into pre-tokens (words, numbers, signs, white space) and then
encodes each alone. The split runs from left to right and looks ahead only, so two splits that
share one boundary agree from there on. A long text is cut into chunks that overlap; chunks are
split in parallel, neighbours are stitched at the first boundary that both find in the overlap,
and the pieces between the stitches are encoded in parallel. Decoding joins the tokens' bytes.

A text whose chunks don't all meet in a boundary (a word longer than the overlap) is encoded in
one piece, so results never depend on the chunk size.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqfunnel.llm.common import read_table, text_or_empty

RANKS_FILE = "byte_bpe_50k.tiktoken"
# How the rank files' vocabulary splits a text into pre-tokens.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
CHUNK_CHARS = 32_768
OVERLAP_CHARS = 512
# The end of a chunk may hide the rest of a contraction such as 're or 'll.
_HIDDEN = 3


@lru_cache(maxsize=2)
def load_encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokeniser of a rank file: lines of a base64 token and its id."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(t): int(i) for t, i in pairs})


def read_ranks(folder: str | None = None, name: str = RANKS_FILE) -> bytes:
    """A rank file; its folder defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def _encoder(ranks, column: str, digest: bool):
    """Encodes and decodes ``column``. With ``digest`` the ids and bytes are returned as hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks.value)
        names = [str(i) for i in range(encoding.n_vocab)]
        for batch in batches:
            counts, ids, decoded = [], [], []
            for value in batch.column(column):
                tokens = encoding.encode_ordinary(value.as_py())
                listed = " ".join([names[t] for t in tokens])
                raw = encoding.decode_bytes(tokens)
                counts.append(len(tokens))
                ids.append(hashlib.sha256(listed.encode()).hexdigest() if digest else listed)
                decoded.append(hashlib.sha256(raw).hexdigest() if digest else raw)
            others = [n for n in batch.schema.names if n != column]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in others), pa.array(counts, pa.int64()),
                 pa.array(ids, pa.string()), pa.array(decoded, pa.string() if digest else pa.binary())],
                names=[*others, "n_tokens", "ids", "decoded"])
    return run


def _find_boundaries(overlap: int):
    """Pre-token starts in the overlaps: ``head`` counts from the chunk's own start, ``tail``
    from the start of the next chunk."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = regex.compile(SPLIT_PATTERN)
        for batch in batches:
            heads, tails = [], []
            for block, after in zip(batch.column("block"), batch.column("after"), strict=True):
                block, after = block.as_py(), after.as_py()
                starts = [m.start() for m in split.finditer(block + after)]
                seen = len(after) - _HIDDEN
                heads.append([s for s in starts if s < min(overlap, len(block))])
                tails.append([s - len(block) for s in starts if 0 <= s - len(block) < seen])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(heads, pa.list_(pa.int32())), pa.array(tails, pa.list_(pa.int32()))],
                names=[*batch.schema.names, "head", "tail"])
    return run


def _pieces(long: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """(row, doc_id, k, piece): long texts cut at pre-token boundaries, in order of k."""
    blocks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{chunk}}}"), F.lit(0))
    chunks = (long.withColumn("blocks", blocks)
              .select("row", "doc_id", "blocks", F.posexplode("blocks").alias("k", "block"))
              .select("row", "doc_id", "k", "block",
                      F.substring(F.coalesce(F.get("blocks", F.col("k") + 1), F.lit("")), 1, overlap)
                      .alias("after"))
              .repartition("row", "k"))
    starts = T.ArrayType(T.IntegerType())
    found = chunks.mapInArrow(_find_boundaries(overlap), T.StructType(
        [*chunks.schema.fields, T.StructField("head", starts), T.StructField("tail", starts)]))
    ordered = Window.partitionBy("row").orderBy("k")
    cut = F.when(F.col("k") == 0, F.lit(0)).otherwise(
        F.array_min(F.array_intersect("head", F.lag("tail").over(ordered))))
    cuts = (found.withColumn("cut", cut)
            .withColumn("next", F.lead("cut").over(ordered))
            .withColumn("whole", F.max(F.col("cut").isNull()).over(Window.partitionBy("row"))))
    piece = F.concat(F.expr("substring(block, cut + 1)"),
                     F.coalesce(F.expr("substring(after, 1, next)"), F.lit("")))
    stitched = cuts.where("not whole").select("row", "doc_id", "k", piece.alias("piece"))
    unsplit = (cuts.where("whole").groupBy("row", "doc_id")
               .agg(F.array_sort(F.collect_list(F.struct("k", "block"))).alias("b"))
               .select("row", "doc_id", F.lit(0).alias("k"), F.array_join("b.block", "").alias("piece")))
    return stitched.unionByName(unsplit)


def encode_documents(spark: SparkSession, docs: DataFrame, ranks: bytes,
                     chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS,
                     digest: bool = False) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_tokens, ids (decimal, joined by one space) and
    decoded (the bytes that the ids stand for); with ``digest`` the last two as SHA-256 in hex.

    NULL texts count as empty and have no tokens. Ids may be NULL or repeat.
    """
    shared = spark.sparkContext.broadcast(ranks)
    rows = docs.select("doc_id", text_or_empty().alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    value = "string" if digest else "binary"
    short = (rows.where(F.length("text") <= chunk_chars)
             .mapInArrow(_encoder(shared, "text", digest),
                         f"doc_id {id_type}, n_tokens long, ids string, decoded {value}"))
    long = rows.where(F.length("text") > chunk_chars).withColumn("row", F.monotonically_increasing_id())
    parts = (_pieces(long, chunk_chars, overlap_chars)
             .mapInArrow(_encoder(shared, "piece", False),
                         f"row long, doc_id {id_type}, k int, n_tokens long, ids string, decoded binary")
             .groupBy("row", "doc_id")
             .agg(F.sum("n_tokens").alias("n_tokens"),
                  F.array_sort(F.collect_list(F.struct("k", "ids", "decoded"))).alias("p")))
    ids = F.array_join(F.filter("p.ids", lambda x: x != ""), " ")
    raw = F.aggregate("p.decoded", F.lit(b""), lambda s, x: F.concat(s, x))
    if digest:
        ids, raw = F.sha2(ids.cast("binary"), 256), F.sha2(F.unhex(F.array_join(
            F.transform("p.decoded", F.hex), "")), 256)
    return short.unionByName(parts.select("doc_id", "n_tokens", ids.alias("ids"), raw.alias("decoded")))


def token_digests(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Token counts of ``docs`` with hashes of their ids and of the bytes they decode to."""
    found = encode_documents(spark, docs, read_ranks(), digest=True)
    return found.withColumnsRenamed({"ids": "ids_sha256", "decoded": "decoded_sha256"})


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table encoded with the 50k byte-level vocabulary."""
    return token_digests(spark, read_table(spark, data_dir, "documents"))
