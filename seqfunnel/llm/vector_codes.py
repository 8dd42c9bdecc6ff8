"""Short integer codes for vectors: each part of a vector is named by its nearest codebook entry.

Components become whole numbers, a vector is cut into equal parts, and every part position has
a codebook of a few entries that some rounds of averaging fit to the vectors.

Nearest entries are found with a Walsh-Hadamard transform of the parts and entries, padded with
zeros to a power of two. It only adds and subtracts, and it multiplies squared distances by the
padded width. Coefficients are compared in order of their sign changes, which puts the coarse
shape of a part first, so most entries exceed a known distance after a few coefficients and are
given up. Everything is computed in whole numbers: codes don't depend on how the rows are spread
over tasks. Only codebooks and their sums, whose size depends on the vectors' length alone,
reach the driver.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqfunnel.llm.common import Workspace, read_table
from seqfunnel.operators.lookup import join_groups

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096

Codebooks = list[list[list[int]]]  # by part, entry and place in the part

# Sums travel to the driver as digits of this base, so that they can't overflow.
BASE = 1 << 40


def _hadamard(rows: np.ndarray) -> np.ndarray:
    n, width = rows.shape
    half = 1
    while half < width:
        pairs = rows.reshape(n, -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([low + high, low - high], axis=2).reshape(n, width)
        half *= 2
    return rows


@lru_cache
def _by_sign_changes(width: int) -> np.ndarray:
    waves = _hadamard(np.eye(width, dtype=np.int64))
    return np.argsort((np.diff(waves, axis=1) != 0).sum(axis=1))


def transform(rows: np.ndarray) -> np.ndarray:
    """The coefficients of each row, padded with zeros, in order of their sign changes."""
    n, size = rows.shape
    width = 1 << max(size - 1, 0).bit_length()
    padded = np.concatenate([rows, np.zeros((n, width - size), rows.dtype)], axis=1)
    return _hadamard(padded)[:, _by_sign_changes(width)]


def nearest(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index of the nearest entry, squared distance) for each row; the lower index wins a tie."""
    a, b = transform(rows), transform(entries)
    width = a.shape[1]
    first = (a[:, :1] - b[:, 0]) ** 2
    # The distance of a likely entry: whatever exceeds it after some coefficients is out.
    bound = ((a - b[first.argmin(axis=1)]) ** 2).sum(axis=1)
    row, entry = np.nonzero(first <= bound[:, None])
    total, done = first[row, entry], 1
    while done < width:
        to = 2 * done
        total = total + ((a[row, done:to] - b[entry, done:to]) ** 2).sum(axis=1)
        left = total <= bound[row]
        row, entry, total, done = row[left], entry[left], total[left], to
    starts = np.flatnonzero(np.diff(row, prepend=-1))
    best = np.minimum.reduceat(total, starts)
    hits = np.flatnonzero(total == best[row])
    hits = hits[np.diff(row[hits], prepend=-1) != 0]
    return entry[hits], best // width


def whole_numbers(vectors: np.ndarray, scale: int) -> np.ndarray:
    """floor(scale * x) of each component. Components too large for exact 64-bit distances turn
    the batch into Python's unbounded integers."""
    scaled = np.floor(vectors * float(scale))
    if np.abs(scaled).max(initial=0) * vectors.shape[1] < 1 << 29:
        return scaled.astype(np.int64)
    exact = [[math.floor(x * scale) if abs(x) < 1 << 53 else int(x) * scale for x in row]
             for row in vectors.tolist()]
    return np.array(exact, dtype=object)


def _parts(batch: pa.RecordBatch, length: int, scale: int, parts: int) -> np.ndarray:
    """The vectors of a batch by row, part and place in the part."""
    flat = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
    return whole_numbers(flat.reshape(-1, length), scale).reshape(batch.num_rows, parts, -1)


def _assign(vectors: np.ndarray, books: Codebooks) -> tuple[np.ndarray, np.ndarray]:
    """Codes and squared distances of each row and part."""
    kind = vectors.dtype
    if kind != object and max(abs(x) for book in books for entry in book for x in entry) >= 1 << 29:
        kind = object
    found = [nearest(vectors[:, p].astype(kind), np.array(book, dtype=kind))
             for p, book in enumerate(books)]
    return np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def _digits(value: int) -> list[int]:
    out = []
    while not -BASE < value < BASE:
        value, digit = divmod(value, BASE)
        out.append(digit)
    return [*out, value]


def prepare(vectors: DataFrame, parts: int = PARTS) -> tuple[DataFrame, int]:
    """(vec_id, label, vector) of the usable vectors, and their common length.

    Vectors that are NULL or hold NULL or non-finite components are left out. If lengths differ, or
    can't be cut into equal parts, zeros are added at the end.
    """
    value = F.col("embedding").cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = vectors.where(F.col("embedding").isNotNull()).where(finite)
    longest = usable.agg(F.max(F.size("embedding"))).first()[0] or 0
    length = max(1, -(-longest // parts)) * parts
    padded = F.concat(value, F.array_repeat(F.lit(0.0), F.lit(length) - F.size("embedding")))
    return usable.select("vec_id", "label", padded.alias("vector")), length


def fit_codebooks(ready: DataFrame, length: int, parts: int = PARTS, entries: int = ENTRIES,
                  rounds: int = ROUNDS, scale: int = SCALE) -> Codebooks:
    """Codebooks for the vectors of :func:`prepare`.

    They start as the parts of the vectors with the smallest ids (fewer vectors give fewer
    entries; equal ids are ordered by their components, NULL ids come last). Each round replaces an
    entry by the average, rounded down, of the parts that are nearest to it.
    """
    first = ready.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).collect()
    if not first:
        return []
    start = whole_numbers(np.array([r.vector for r in first]), scale).reshape(len(first), parts, -1)
    books = start.transpose(1, 0, 2).tolist()

    def sums(batches: Iterator[pa.RecordBatch], books: Codebooks) -> Iterator[pa.RecordBatch]:
        total: dict[tuple[int, int], list[int]] = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _parts(batch, length, scale, parts)
            codes, _ = _assign(vectors, books)
            for part in range(parts):
                for entry in np.unique(codes[:, part]).tolist():
                    own = vectors[codes[:, part] == entry, part]
                    new = [len(own), *own.sum(axis=0).tolist()]
                    old = total.get((part, entry), [0] * len(new))
                    total[part, entry] = [a + b for a, b in zip(old, new)]
        rows = [(part, entry, place, order, digit) for (part, entry), values in total.items()
                for place, value in enumerate(values) for order, digit in enumerate(_digits(value))]
        names = ["part", "entry", "place", "digit", "value"]
        yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows],
                                         pa.schema([(n, pa.int64()) for n in names]))

    schema = "part long, entry long, place long, digit long, value long"
    for _ in range(rounds):
        now = books
        found = (ready.select("vector").mapInArrow(lambda batches: sums(batches, now), schema)
                 .groupBy("part", "entry", "place", "digit").agg(F.sum("value").alias("value")).collect())
        total: dict[tuple[int, int], list[int]] = {}
        for r in found:
            values = total.setdefault((r.part, r.entry), [0] * (length // parts + 1))
            values[r.place] += r.value * BASE ** r.digit
        books = [[[v // total[p, e][0] for v in total[p, e][1:]] if (p, e) in total else entry
                  for e, entry in enumerate(book)] for p, book in enumerate(books)]
    return books


def encode_vectors(ready: DataFrame, length: int, books: Codebooks, parts: int = PARTS,
                   scale: int = SCALE) -> DataFrame:
    """(vec_id, label, codes, error): the nearest entry for each part, and the squared distances
    summed over the parts (NULL if a long can't hold the sum)."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                codes, far = _assign(_parts(batch, length, scale, parts), books)
                errors = [e if e < 1 << 63 else None for e in map(sum, far.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("label"), pa.array(codes.tolist(), pa.list_(pa.int32())),
                     pa.array(errors, pa.int64())], ["vec_id", "label", "codes", "error"])

    schema = T.StructType([ready.schema["vec_id"], ready.schema["label"],
                           T.StructField("codes", T.ArrayType(T.IntegerType())), T.StructField("error", T.LongType())])
    return ready.mapInArrow(encode, schema)


def codebook_digest(books: Codebooks) -> str:
    numbers = (str(x) for book in books for entry in book for x in entry)
    return hashlib.sha256(",".join(numbers).encode()).hexdigest()


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding with its code, its error and that of all vectors with its label.
    Repeated ids are ordinary rows."""
    work = Workspace(spark, "vector-codes")
    ready, length = prepare(read_table(spark, data_dir, "embeddings"))
    ready = work.save(ready)
    books = fit_codebooks(ready, length)
    coded = work.save(encode_vectors(ready, length, books))
    # A sum that a long can't hold is NULL, like that of a label with such an error.
    whole = F.count("error") == F.count(F.lit(1))
    by_label = coded.groupBy("label").agg(F.when(whole, F.try_sum("error")).alias("label_error"),
                                          F.count(F.lit(1)).alias("size"))
    digits = F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0"))
    return join_groups(coded, by_label, ["label"], "size").select(
        "vec_id", F.array_join(digits, "").alias("code"), "error", "label_error",
        F.lit(codebook_digest(books)).alias("codebooks_sha256"))
