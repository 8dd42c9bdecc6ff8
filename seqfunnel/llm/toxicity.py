"""Toxicity of texts, scored by a grammar of insults, threats, targets, negation and reports.

The grammar's insult stems are learned from labelled documents: stems are chosen one by one,
each for the toxic documents that it explains and the earlier ones don't, so words that merely
come along with an insult stay out. How much each kind of clause counts is fitted to the labels
as well. Learning reads at most ``LEARN_DOCS`` labelled documents, taken by a hash of their id;
scoring reads every text whole and needs no shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqfunnel.llm.clause_grammar import KINDS, Grammar, text_stems
from seqfunnel.llm.common import Workspace, bucket_of, labelled_sample, read_table, text_or_empty

LEARN_DOCS = 20_000
THRESHOLD = 0.3
LONGEST_STEM = 8
MAX_CANDIDATES = 20_000
# A document with a chosen stem keeps this much of its pull on the next choice.
EXPLAINED = 0.35
# A stem must explain this many toxic documents more than clean ones that it would accuse.
LEAST_GAIN = 1.5
CLEAN_COST = 5.0


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(stem, toxic, clean): documents of either label that hold a stem."""
    counts = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch.column("text"), batch.column("label").to_pylist(), strict=True):
            counts[label].update(text_stems(text.as_py(), LONGEST_STEM))
    clean, toxic = counts
    stems = list(clean | toxic)
    yield pa.RecordBatch.from_arrays(
        [pa.array(stems, pa.string()), pa.array([toxic[s] for s in stems], pa.int64()),
         pa.array([clean[s] for s in stems], pa.int64())], names=["stem", "toxic", "clean"])


def _find_stems(candidates):
    """The candidate stems that each text holds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[candidates.value[s] for s in text_stems(t.as_py(), LONGEST_STEM) if s in candidates.value]
                     for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32()))], names=["stems"])
    return run


def choose_stems(stems: list[str], clean: np.ndarray, held: list[np.ndarray]) -> list[str]:
    """Stems that together explain the toxic documents, each of which holds the stems ``held``.
    Of stems in the same documents the longest is taken, and of a word's stems only one."""
    holds = np.zeros((len(held), len(stems)), np.float32)
    for row, found in zip(holds, held, strict=True):
        row[found] = 1
    pull, chosen = np.ones(len(held), np.float32), []
    sizes = np.fromiter(map(len, stems), np.float64, len(stems))
    while len(chosen) < len(stems):
        gain = pull @ holds - CLEAN_COST * clean + 1e-4 * sizes
        best = int(gain.argmax())
        if gain[best] < LEAST_GAIN:
            break
        chosen.append(stems[best])
        pull *= 1 - (1 - EXPLAINED) * holds[:, best]
        word = stems[best].strip()
        holds[:, [s.startswith(word) or word.startswith(s.strip()) for s in stems]] = 0
    return chosen


def fit_weights(amounts: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic weights of the clause kinds and a constant. Without evidence, aimed and plain
    insults and threats speak for toxicity, negated and reported ones hardly."""
    prior = np.array([2.0, 2.5, 0.2, 0.2, 2.5, -3.0])
    x = np.concatenate([amounts, np.ones((len(amounts), 1))], 1)
    weights = prior.copy()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = (x * (p * (1 - p))[:, None]).T @ x + 0.5 * np.eye(len(prior))
        step = np.linalg.solve(slope, x.T @ (labels - p) - 0.5 * (weights - prior))
        weights += np.clip(step, -1, 1)
    weights[:-1] = np.maximum(weights[:-1], 0)
    return weights


def learn(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> tuple[dict[str, float], np.ndarray]:
    """(insult stems, weights of clause kinds) learned from ``labels`` (doc_id, label 0 or 1)."""
    sample = Workspace(spark, "toxicity").save(labelled_sample(docs, labels, LEARN_DOCS))
    ranked = (sample.mapInArrow(_count_stems, "stem string, toxic long, clean long")
              .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
              .where(F.col("toxic") - CLEAN_COST * F.col("clean") >= LEAST_GAIN)
              .orderBy(F.desc("toxic"), "stem").limit(MAX_CANDIDATES).toArrow())
    stems = ranked["stem"].to_pylist()
    numbers = spark.sparkContext.broadcast({s: i for i, s in enumerate(stems)})
    held = (sample.where("label = 1").select("text").mapInArrow(_find_stems(numbers), "stems array<int>")
            .toArrow()["stems"].to_pylist())
    chosen = choose_stems(stems, ranked["clean"].to_numpy(), [np.array(h, np.int64) for h in held])
    grammar = dict.fromkeys(chosen, 1.0)
    found = sample.select("label", "text").mapInArrow(
        _measure(spark.sparkContext.broadcast(grammar)), "label int, amounts array<double>").toArrow()
    amounts = np.array(found["amounts"].to_pylist()).reshape(-1, len(KINDS))
    return grammar, fit_weights(amounts, found["label"].to_numpy())


def _measure(stems):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = Grammar(stems.value)
        for batch in batches:
            amounts = [grammar.text(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(amounts, pa.list_(pa.float64()))],
                                             names=["label", "amounts"])
    return run


def _score(model, text: str):
    """Adds the score as a last column; ``text`` names the column to read, which is dropped."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stems, weights = model.value
        grammar = Grammar(stems)
        for batch in batches:
            amounts = np.array([grammar.text(t.as_py()) for t in batch.column(text)]).reshape(-1, len(KINDS))
            scores = 1 / (1 + np.exp(-(amounts @ weights[:-1] + weights[-1])))
            kept = [i for i, name in enumerate(batch.schema.names) if name != text]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), pa.array(scores)],
                                             names=[*(batch.schema.names[i] for i in kept), "__score"])
    return run


def score_toxicity(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with a last column ``__score``, the chance (0 to 1) that a text is toxic.

    The model learns from ``labels`` (doc_id, label); NULL labels are left out, and without any
    the score follows built-in weights. NULL texts count as empty, and empty texts get the score
    of texts without matches. All rows and columns stay, repeated rows and NULL ids included.
    """
    model = spark.sparkContext.broadcast(learn(spark, docs, labels))
    rows = docs.withColumn("__text", text_or_empty())
    schema = docs.withColumn("__score", F.lit(0.0)).schema
    return rows.mapInArrow(_score(model, "__text"), schema)


def toxic_labels(spark: SparkSession, data_dir: str, used: Column) -> DataFrame:
    return (read_table(spark, data_dir, "labels").where(used)
            .select("doc_id", F.col("toxic").cast("int").alias("label")))


def _training() -> Column:
    return bucket_of(F.col("doc_id"), 4) != 2


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` without texts that are toxic with a chance of ``THRESHOLD`` or more."""
    scored = score_toxicity(spark, docs, toxic_labels(spark, data_dir, _training()))
    return scored.where(F.col("__score") < THRESHOLD).drop("__score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table scored by a model that learns from three of four documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(spark, docs, toxic_labels(spark, data_dir, _training()))
    return scored.select("doc_id", (~_training()).alias("held_out"), F.col("__score").alias("score"),
                         (F.col("__score") >= THRESHOLD).cast("int").alias("predicted"))
