"""Conversation repair against a plain search over all edits. All turns are made up."""

import hashlib
import random
from functools import lru_cache

import pytest

from seqfunnel.llm import conversation_repair as cr

BLANK = " \t\n\v\f\r"
MAY_FOLLOW = {"": "su", "s": "u", "u": "a", "a": "u"}


def faults_of(turns):
    seen, out = set(), []
    for _, role, text in turns:
        bare = text.strip(BLANK)
        out.append("b" if not bare else "d" if (role, text) in seen else "-" if bare[-1] in ".!?" else "t")
        seen.add((role, text))
    return out


def plain_repair(turns):
    """(cost, audit, lines) with the least cost, then the first audit."""
    faults = faults_of(turns)

    @lru_cache(None)
    def best(i, last, inserted):
        ways = [(0, "", ())] if i == len(turns) and last in ("", "a") else []
        may = [r for r in ("user", "assistant") if r[0] in MAY_FOLLOW[last]]
        if inserted < 3:
            ways += [(3 + c, "I" + a, (r + ":", *lines)) for r in may for c, a, lines in best(i, r[0], inserted + 1)]
        if i < len(turns):
            _, role, text = turns[i]
            ways += [(4 + c, "D" + a, lines) for c, a, lines in best(i + 1, last, 0)]
            if faults[i] in "t-":
                extra = 3 * (faults[i] == "t")
                ways += [(3 + extra + c, "R" + a, (f"{r}:{text}", *lines)) for r in may
                         for c, a, lines in best(i + 1, r[0], 0)]
                if role and role[0] in MAY_FOLLOW[last]:
                    ways += [(extra + c, "K" + a, (f"{role}:{text}", *lines)) for c, a, lines in best(i + 1, role[0], 0)]
        return [min(ways)] if ways else []

    return best(0, "", 0)[0]


def expected(conv, turns):
    turns = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in turns),
                   key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    faults = faults_of(turns)
    numbers = [t[0] for t in turns if t[0] is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit, lines = plain_repair(turns)
    return (conv, gaps, faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.mark.parametrize("stretch_bits", [1, 8])
def test_repairs_equal_a_plain_search(spark, monkeypatch, stretch_bits):
    monkeypatch.setattr(cr, "STRETCH_BITS", stretch_bits)
    rng = random.Random(4)
    roles = ["user"] * 5 + ["assistant"] * 5 + ["system", "tool", "", None]
    texts = ["Yes.", "No!", "Why?", "and then", "", " \n", None, "Fine. \t", "Good", "é."]
    conversations = {c: [(rng.choice([None, *range(12)]), rng.choice(roles), rng.choice(texts) if rng.random() < .5 else f"{i}.")
                         for i in range(rng.randrange(1, 14))] for c in range(80)}
    conversations[None] = [(1, "user", "Hello.")]
    rows = [(c, *t) for c, turns in conversations.items() for t in turns]
    rng.shuffle(rows)
    schema = "conv_id long, turn long, role string, text string"
    turns = spark.createDataFrame(rows, schema)
    ids = spark.createDataFrame([(c, "x") for c in [*conversations, 500, 500]], "conv_id long, place string")
    got = {tuple(r) for r in cr.repair_conversations(spark, turns, ids).collect()}
    nothing = (500, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert got == {expected(c, t) for c, t in conversations.items()} | {nothing}


def test_long_conversation_and_empty_table(spark):
    turns = [(i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(3000) if i % 700 != 5]
    schema = "conv_id long, turn long, role string, text string"
    df = spark.createDataFrame([(1, *t) for t in turns], schema)
    (got,) = cr.repair_conversations(spark, df, df).collect()
    assert (got.gaps, got.illegal, got.cost) == (5, 5, 15) and got.audit.count("I") == 5
    empty = spark.createDataFrame([], schema)
    assert cr.repair_conversations(spark, empty, empty).count() == 0
