"""The language model, the toxicity grammar and the quality model."""

import itertools
import random

import numpy as np
import pytest

from seqfunnel.llm import additive_model, text_quality, toxicity
from seqfunnel.llm.clause_grammar import KINDS, Grammar
from tests.llm.tables import docs, sentence


def test_grammar_tells_clauses_apart():
    grammar = Grammar({"idiot ": 1.0, "foolis": 1.0})
    kind = {text: KINDS[int(grammar.text(text).argmax())] for text in (
        "What an idiot.", "You idiot!", "He is not an idiot.", "She said: fine. She said he is an idiot.",
        "I will kill you.")}
    assert list(kind.values()) == ["plain", "aimed", "negated", "reported", "threat"]
    assert not grammar.text("The idiotic plan. Kill the process; the skill counts.").any()
    assert grammar.text("so FOOLISHNESS wins").any()


def test_toxicity_learns_stems_and_judges_unseen_texts(spark):
    rng = random.Random(2)

    def text(i: int) -> str:
        words = sentence(rng, 40).split()
        if i % 3 == 0:  # an invented insult with changing endings
            words[rng.randrange(40)] = "zorkel" + rng.choice(["n", "st", "ung", "ig"])
        return " ".join(words)

    table = docs(spark, [(i, text(i)) for i in range(300)])
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)], "doc_id long, label int")
    for row in toxicity.score_toxicity(spark, table, labels).where("doc_id >= 200").collect():
        assert (row["__score"] >= toxicity.THRESHOLD) == (row.doc_id % 3 == 0)


def test_additive_model_needs_its_pairs():
    """A label that only the interplay of two features tells."""
    rng = np.random.default_rng(4)
    x = rng.uniform(-1, 1, (4000, 4))
    y = ((x[:, 0] > 0) ^ (x[:, 1] > 0)).astype(int)
    model = additive_model.fit(x[:3000], y[:3000])
    assert ((model.scores(x[3000:]) > 0.5) == y[3000:]).mean() > 0.9
    assert (0, 1) in model.pairs


def test_quality_on_held_out_texts(spark):
    rng = random.Random(5)
    rows = [(i, sentence(rng, 60) if i % 2 else " ".join([sentence(rng, 3)] * 20)) for i in range(200)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(120)], "doc_id long, label int")
    scored = text_quality.score_quality(spark, docs(spark, rows), labels).where("doc_id >= 120").collect()
    assert sum((r.score >= 0.5) == (r.doc_id % 2 == 1) for r in scored) >= 78


def test_pair_tables_learn_exclusive_or():
    """Neither of two binary features tells anything alone."""
    features = np.random.default_rng(5).integers(0, 2, (2000, 3)).astype(float)
    labels = features[:, 0].astype(int) ^ features[:, 1].astype(int)
    model = additive_model.fit(features[:1000], labels[:1000])
    assert ((model.scores(features[1000:]) > 0.5) == labels[1000:]).all()
