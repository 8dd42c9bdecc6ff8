"""Quality of texts, scored from measures of their form by an additive model.

The measures describe letters, signs, repetition and line structure of the whole text; they
know neither words nor languages. The model (``additive_model``) learns from at most
``LEARN_DOCS`` labelled documents, taken by a hash of their id. Scoring reads every text once
and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqfunnel.llm import additive_model
from seqfunnel.llm.common import Workspace, bucket_of, labelled_sample, read_table, text_or_empty

LEARN_DOCS = 40_000
THRESHOLD = 0.3

_GROUPS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b".,;:", b"!?",
           b"|", b"#$%&*+<=>@\\^_`{}~/", b"'\"()[]-", b" \t\n\r\v\f"]
_IN_GROUP = np.array([[b in g for g in _GROUPS] for b in range(256)], np.float64)


def measure(text: str) -> list[float]:
    """The form of a text as numbers; all 0 for an empty text."""
    raw = text.encode("utf-8", "surrogatepass")
    words = text.split()
    if not words:
        return [0.0] * (len(_GROUPS) + 9)
    n = len(words)
    shares = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ _IN_GROUP / len(raw)
    lines = [line for line in text.split("\n") if line]
    distinct = len(set(words))
    again = sum(map(str.__eq__, words, words[1:]))
    sentences = [s for s in text.replace("\n", ".").split(".") if s.strip()]
    return [*shares.tolist(), float(np.log1p(n)), len(raw) / n, distinct / n,
            float(np.log(distinct + 1) / np.log(n + 1)), again / n, len(set(lines)) / max(len(lines), 1),
            n / max(len(lines), 1), len(set(sentences)) / max(len(sentences), 1), n / max(len(sentences), 1)]


def _measure_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [measure(t.as_py()) for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(found, pa.list_(pa.float64()))],
                                         names=["label", "features"])


def learn(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> additive_model.AdditiveModel:
    """The model learned from ``labels`` (doc_id, label 0 or 1)."""
    sample = Workspace(spark, "quality").save(
        labelled_sample(docs, labels, LEARN_DOCS).mapInArrow(_measure_all, "label int, features array<double>"))
    found = sample.toArrow()
    features = np.array(found["features"].to_pylist(), np.float64).reshape(-1, len(measure("")))
    return additive_model.fit(features, found["label"].to_numpy())


def _score(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = np.array([measure(t.as_py()) for t in batch.column("text")])
            scores = model.value.scores(features) if len(features) else []
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())],
                                             names=["doc_id", "score"])
    return run


def score_quality(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id and score, the chance (0 to 1) of good quality.

    The model learns from ``labels`` (doc_id, label); NULL labels are left out, and without any
    all texts score 0.5. NULL texts count as empty. Ids may be NULL or repeat.
    """
    model = spark.sparkContext.broadcast(learn(spark, docs, labels))
    rows = docs.select("doc_id", text_or_empty().alias("text"))
    return rows.mapInArrow(_score(model), f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table scored by a model that learns from four of five documents."""
    held_out = bucket_of(F.col("doc_id"), 5) == 0
    labels = (read_table(spark, data_dir, "labels").where(~held_out)
              .select("doc_id", F.col("quality").cast("int").alias("label")))
    scored = score_quality(spark, read_table(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
