"""Exact copies, near copies, repeated passages and close vectors, against brute force."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from seqfunnel.llm import exact_dedup, jaccard_join, passages, vector_links
from seqfunnel.llm.common import Workspace
from tests.llm.tables import docs, odd_rows, sentence


def components(links: list[tuple[int, int]], nodes: range) -> dict[int, int]:
    smallest = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    return smallest


def test_exact_copies(spark):
    rng = random.Random(1)
    texts = [sentence(rng, n) for n in (1, 5, 40, 41, 300)]
    rows = [(i, re.sub(" ", lambda _: rng.choice([" ", "\n ", ""]), rng.choice(texts))) for i in range(80)]
    found = {r.doc_id: r for r in exact_dedup.exact_duplicates(spark, docs(spark, rows), block_chars=7).collect()}
    for i, text in rows:
        group = [(-len(t), j) for j, t in rows if re.sub(r"\s", "", t) == re.sub(r"\s", "", text)]
        assert (found[i].keep_id, found[i].group_size, found[i].kept) == (min(group)[1], len(group), min(group)[1] == i)


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_near_copies(spark, words, percent):
    rng = random.Random(2)
    rows = []
    for n in (4, 12, 30, 60, 150, 400):
        original = sentence(rng, n).split()
        for _ in range(14):
            changed = list(original)
            for _ in range(rng.randrange(1 + n // 25)):
                changed[rng.randrange(n)] = sentence(rng, 1)
            rows.append((len(rows), " ".join(changed)))

    def shingles(text: str) -> set:
        w = text.split()
        return {tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))}

    sets = [shingles(t) for _, t in rows]
    links = [(i, j) for i in range(len(rows)) for j in range(i)
             if 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    expected = components(links, range(len(rows)))
    found = jaccard_join.jaccard_components(spark, docs(spark, rows), words, percent).collect()
    assert {r.doc_id: r.component_id for r in found} == expected
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in enumerate(sets)}


def test_each_pass_makes_its_share_of_the_part_keys():
    rng = random.Random(4)
    text = sentence(rng, 500)
    batch = pa.RecordBatch.from_pydict({"text": [text, sentence(rng, 300), text]})
    shares = [next(jaccard_join._part_maker(3, 90, turn)(iter([batch]))) for turn in range(jaccard_join.KEY_PASSES)]
    keys = [set(share["keys"][0].as_py()) for share in shares]
    sets = jaccard_join.shingle_set(text, 3)
    made = jaccard_join.part_keys(sets, 90, jaccard_join.band_starts(1000)).view(np.int64)
    assert all(len(share) == 2 for share in shares)  # the copy adds nothing
    assert sum(map(len, keys)) == len(made) and set().union(*keys) == set(made.tolist())
    assert max(map(len, keys)) < 0.75 * len(made)


def test_large_groups_compared_in_blocks_find_the_same(spark, monkeypatch):
    rng = random.Random(8)
    original = sentence(rng, 60).split()
    rows = []
    for i in range(40):
        changed = list(original)
        changed[i] = changed[(i * 7) % 60] = sentence(rng, 1)
        rows.append((i, " ".join(changed)))
    def groups() -> dict:
        found = jaccard_join.jaccard_components(spark, docs(spark, rows), 3, 85).collect()
        return {r.doc_id: r.component_id for r in found}

    in_blocks = groups()
    monkeypatch.setattr(jaccard_join, "PART_NODES", 3)
    assert in_blocks == groups()
    monkeypatch.setattr(jaccard_join, "SMALL_GROUP", 10_000)
    assert in_blocks == groups()


def test_blocks_meet_all_but_the_main_component_itself(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "PART_NODES", 4)
    rows = [(1, n, 0 if n < 50 else n, 0, 50, 57) for n in range(57)]
    members = spark.createDataFrame(rows, "key long, node long, component long, main long, main_size long, size long")
    dealt = jaccard_join._deal_blocks(members).collect()
    assert len(dealt) == 50 * 2 + 7 * (2 + 13)
    blocks = {}
    for r in dealt:
        blocks.setdefault((r.low, r.high), set()).add(r.node)
    met = {(a, b) for nodes in blocks.values() for a in nodes for b in nodes if a < b}
    assert met >= {(a, b) for b in range(50, 57) for a in range(b)}


def test_passages_found_wherever_they_are_pasted(spark):
    rng = random.Random(3)
    passage, rows = sentence(rng, 80), []
    for i in range(40):
        words = sentence(rng, 200).split()
        at = rng.randrange(200)
        rows.append((i, " ".join([*words[:at], *([passage] if i % 4 == 1 else []), *words[at:]])))
    found = passages.repeated_passages(spark, docs(spark, rows)).collect()
    assert {r.doc_id for r in found} == set(range(1, 40, 4))
    text = dict(rows)
    for r in found:
        assert text[r.doc_id][r.start:r.end] in passage and r.keep_id == 1 and r.removed == (r.doc_id != 1)


def test_passages_stay_whole_around_phrases_of_other_documents(spark):
    """Every second short paragraph of a passage also stands alone in an earlier document."""
    rng = random.Random(5)
    rows, passages_of = [], {}
    for i in range(60):
        passage = sentence(rng, 60)
        p = passages.Paragraphs(passage)
        words = passage.split()
        for at, size in list(zip(p.first, p.size, strict=True))[1:-1:2]:
            if size >= passages.LEAST_WORDS:
                continue
            rows.append((len(rows), " ".join([sentence(rng, 30), *words[at:at + size], sentence(rng, 30)])))
        for copy in range(2):
            passages_of[1000 + 2 * i + copy] = passage
    rows += [(i, " ".join([sentence(rng, 40), passage, sentence(rng, 40)])) for i, passage in passages_of.items()]
    text = dict(rows)
    found = [r for r in passages.repeated_passages(spark, docs(spark, rows)).collect() if r.doc_id >= 1000]
    whole = {r.doc_id for r in found if text[r.doc_id][r.start:r.end] == passages_of[r.doc_id]}
    assert whole == set(passages_of)
    assert all(r.n_words == 60 and r.keep_id == r.doc_id // 2 * 2 and r.removed == (r.doc_id % 2 == 1) for r in found)


def test_texts_worked_through_together_keep_their_own_paragraphs():
    rng = random.Random(8)
    texts = ["", "é one", sentence(rng, 90), " \t", f"É {sentence(rng, 9)}\n", sentence(rng, 8), sentence(rng, 60)]
    together = passages.Paragraphs(*texts)
    keys = together.keys()
    for i, text in enumerate(texts):
        alone, own = passages.Paragraphs(text), together.text == i
        assert (together.first[own] - together.begin[i]).tolist() == alone.first.tolist()
        for name in ("size", "start", "end", "node"):
            assert getattr(together, name)[own].tolist() == getattr(alone, name).tolist()
        assert keys[own].tolist() == alone.keys().tolist()
        assert [text[a:b].split() for a, b in zip(alone.start, alone.end, strict=True)] == [
            text.split()[a:a + n] for a, n in zip(alone.first, alone.size, strict=True)]


@pytest.mark.parametrize("small_group", [16, 2])
def test_near_copies_of_a_paragraph_link_past_a_foreign_hub(spark, monkeypatch, small_group):
    """All paragraphs share one key, and the one with the smallest node is unlike the others."""
    monkeypatch.setattr(passages, "SMALL_GROUP", small_group)
    rows = [(1, [1, 2, 3, 4, 5]), (5, [10, 11, 12, 13, 14]), (6, [10, 11, 12, 13, 14, 15]), (7, [1, 20, 21, 22, 23])]
    sets = dict(rows)
    pieces = spark.createDataFrame([(n, n, [99, n]) for n in sets], "node long, text_hash long, keys array<long>")

    def given(batches):
        for batch in batches:
            nodes = [n for wanted in batch.column("wanted").to_pylist() for n in wanted]
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes, pa.int64()), pa.array([sets[n] for n in nodes], pa.list_(pa.int64()))], names=["node", "shingles"])

    monkeypatch.setattr(passages, "_shingles", given)
    texts = spark.createDataFrame([(n, "") for n in sets], "text_hash long, text string")
    found = passages._components(spark, Workspace(spark, "test"), texts, pieces, 80).collect()
    assert {r.node: r.component for r in found if r.node != r.component} == {6: 5}


def test_close_vectors(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(60, 16))
    vectors = np.concatenate([base + rng.normal(size=base.shape) * s for s in (0, 0, 0.1, 0.15, 0.2)])
    labels = [int(i) % 3 if i % 10 else None for i in range(len(vectors))]
    rows = [(i, v.tolist(), k) for i, (v, k) in enumerate(zip(vectors, labels, strict=True))]
    rows += [(1000, None, 1), (1001, [0.0] * 16, 1), (1002, [None] * 16, 1), (1003, [float("nan")] * 16, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    close = unit @ unit.T >= 0.98
    links = [(i, j) for i in range(300) for j in range(300)
             if i != j and close[i, j] and labels[i] is not None and labels[i] == labels[j]]
    expected = components(links, range(300))
    found = {r.vec_id: r for r in vector_links.link_vectors(spark, table).collect()}
    assert len(links) > 100
    for i in range(300):
        assert (found[i].n_links, found[i].component_id) == (sum(a == i for a, _ in links), expected[i])
        assert found[i].kept == (expected[i] == i)
    assert all(found[i].n_links == 0 and found[i].kept for i in range(1000, 1004))


def test_near_copies_of_a_single_vector_link(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=16) + rng.normal(size=(30, 16)) * 0.01
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = vector_links.link_vectors(spark, table).collect()
    assert {(r.n_links, r.component_id) for r in found} == {(29, 0)}


@pytest.mark.parametrize("rows", [[], odd_rows()])
def test_duplicate_operators_bear_odd_rows(spark, rows):
    table = docs(spark, rows)
    exact = exact_dedup.exact_duplicates(spark, table)
    near = jaccard_join.jaccard_components(spark, table)
    assert exact.count() == near.count() == len(rows)
    passages.repeated_passages(spark, table).collect()
    for kept in (exact_dedup.drop_exact_duplicates(spark, table), jaccard_join.drop_near_duplicates(spark, table)):
        assert kept.columns == table.columns and kept.count() <= len(rows)
    if rows:
        assert exact_dedup.drop_exact_duplicates(spark, table).count() == 5
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vector_links.link_vectors(spark, empty).count() == 0
