"""Shared benchmark passages against a plain search for every window."""

import random
import re

from seqfunnel.llm.decontamination import shared_words
from tests.llm.tables import docs, odd_rows, sentence

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(texts, items, window=10):
    found = {}
    for item_id, item in items:
        own = words(item)
        n = min(window, len(own))
        wanted = {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if n else set()
        for doc_id, text in texts:
            there = words(text)
            for i in range(len(there) - n + 1):
                if tuple(there[i:i + n]) in wanted:
                    hits, ids = found.setdefault((doc_id, text or ""), (set(), set()))
                    hits.update(range(i, i + n))
                    ids.update([str(item_id)] if item_id is not None else [])
    return {(k, *v) for k, v in ((doc, (tuple(sorted(h)), tuple(sorted(i)))) for (doc, _), (h, i) in found.items())}


def search(spark, rows, items):
    found = shared_words(docs(spark, rows), spark.createDataFrame(items, "item_id long, text string"))
    return {(r.doc_id, tuple(r.hit_words), tuple(r.item_ids)) for r in found.collect()}


def test_finds_every_shared_window(spark):
    rng = random.Random(2)
    items = [(i, sentence(rng, rng.choice([3, 7, 10, 11, 60]))) for i in range(30)]
    items += [(30, "na " * 40), (31, items[4][1]), (32, None), (33, "..."), (None, items[5][1]), (34, "Σας É K")]
    rows = []
    for i in range(200):
        source = words(items[rng.randrange(30)][1])
        start = rng.randrange(len(source))
        piece = source[start:start + rng.choice([5, 9, 10, 14, 60])]
        rows.append((i, f"{sentence(rng, rng.randrange(30))} {', '.join(piece).upper()} {sentence(rng, rng.randrange(30))}"))
    rows += [(200, "na " * 300), (201, "σας É k"), (202, "ΣΑΣ é k"), (203, "x Σας-É.k y"), *odd_rows()]
    got = search(spark, rows, items)
    assert got == plain_search(rows, items)
    assert {200, 203} <= {r[0] for r in got} and 202 not in {r[0] for r in got}


def test_no_benchmark_no_hits(spark):
    assert search(spark, [(1, "a b c")], []) == set()
    assert search(spark, [(1, "a b c")], [(1, None), (2, "?!")]) == set()
    assert search(spark, [], [(1, "a b")]) == set()
