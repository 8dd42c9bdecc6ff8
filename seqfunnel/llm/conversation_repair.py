"""Repairs the order of speakers in conversations with the cheapest edits.

A sound conversation is empty, or has a possible system turn and then pairs of a user's and an
assistant's turn. Turns can be kept, given another role, deleted or inserted, each at a cost;
blank and repeated turns must go. Among the cheapest ways the one whose audit, the edits' letters
in order, comes first in the alphabet is taken.

Both choices are one: a way's weight is a single large integer. Its high digits are the cost, its
low digits a number of fixed width that spells the audit from the left and ends in zeros. The
smallest integer is the cheapest way with the first audit, so the search is an ordinary shortest
path through the states of a conversation, from its end to its start.

Long conversations are cut into stretches of up to ``STRETCH`` turns. For each, tasks find the
best way from every state to every other, and a conversation only joins those. Turns are sorted
and numbered over all tasks, and reach one task per conversation only as a stream that is hashed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqfunnel.llm.common import Workspace

STRETCH_BITS = 8
STRETCH = 1 << STRETCH_BITS

# States: nothing yet, after a system turn, after a user's turn, after an assistant's turn.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
SOUND = (START, ASSISTANT)
AFTER = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
# The role that may come next, apart from a system turn at the start.
NEXT_ROLE = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
# The letters of the audit by their digit, in alphabetical order; 0 is the padding.
LETTERS = " DIKR"
BITS = 3

BLANK = " \t\n\v\f\r"

Way = int | None
Best = list[Way]


def _before(letter: str, cost: int, way: Way, width: int) -> Way:
    """The weight of a way with one more edit in front of it."""
    if way is None:
        return None
    low = BITS * width
    spelled = (LETTERS.index(letter) << (low - BITS)) | ((way & ((1 << low) - 1)) >> BITS)
    return ((way >> low) + cost << low) | spelled


def _least(*ways: Way) -> Way:
    return min((w for w in ways if w is not None), default=None)


def _with_inserts(best: Best, width: int) -> Best:
    """``best`` by state, if up to two turns may be inserted first. More never pay."""
    for _ in range(2):
        best = [_least(best[s], _before("I", INSERT, best[AFTER[s, NEXT_ROLE[s][0]]], width)) for s in STATES]
    return best


def _with_turn(best: Best, role: str, fault: str, width: int) -> Best:
    """``best`` by state before a turn, from ``best`` after it."""
    out = [_before("D", DELETE, way, width) for way in best]
    if fault in "bd":
        return out
    extra = TRUNCATED if fault == "t" else 0
    for s in STATES:
        kept = _before("K", KEEP + extra, best[AFTER[s, role]], width) if (s, role) in AFTER else None
        out[s] = _least(out[s], kept, _before("R", REROLE + extra, best[AFTER[s, NEXT_ROLE[s][0]]], width))
    return out


def _spell(way: int, width: int) -> tuple[int, str]:
    low = BITS * width
    digits = (way >> shift & 7 for shift in range(low - BITS, -1, -BITS))
    return way >> low, "".join(LETTERS[d] for d in digits if d)


def _weigh(cost: int, audit: str, width: int) -> int:
    spelled = 0
    for letter in audit:
        spelled = spelled << BITS | LETTERS.index(letter)
    return cost << BITS * width | spelled << BITS * (width - len(audit))


@lru_cache(maxsize=1 << 14)
def stretch_ways(roles: str, faults: str) -> list[tuple[int, int, int, str]]:
    """(state before, state after, cost, audit) of the best ways through some turns.

    ``roles`` has each turn's initial and ``faults`` its fault: b(lank), d(uplicate), t(runcated) or
    a hyphen. Short conversations are much alike, so answers are remembered.
    """
    width, found = 3 * len(roles), []
    for end in STATES:
        best: Best = [0 if s == end else None for s in STATES]
        for role, fault in zip(reversed(roles), reversed(faults)):
            best = _with_inserts(_with_turn(best, role, fault, width), width)
        found += [(s, end, *_spell(way, width)) for s, way in enumerate(best) if way is not None]
    return found


def join_ways(stretches: list[list[tuple[int, int, int, str]]]) -> tuple[int, list[tuple[int, str]]]:
    """The cost of the best way through a whole conversation, and for each stretch the state before
    it and its edits; turns inserted at the end belong to the last one."""
    width = 2 + sum(max(len(audit) for _, _, _, audit in ways) for ways in stretches)
    best = _with_inserts([0 if s in SOUND else None for s in STATES], width)
    choices = []
    for ways in reversed(stretches):
        options: list[list[tuple[int, int, str]]] = [[] for _ in STATES]
        for s, end, cost, audit in ways:
            if best[end] is not None:
                low = BITS * width
                rest = (best[end] & ((1 << low) - 1)) >> BITS * len(audit)
                options[s].append((_weigh(cost, audit, width) + (best[end] >> low << low) + rest, end, audit))
        picked = [min(o, default=(None, 0, "")) for o in options]
        best = [p[0] for p in picked]
        choices.append(picked)
    cost, audit = _spell(best[START], width)
    state, edits = START, []
    for picked in reversed(choices):
        edits.append((state, picked[state][2]))
        state = picked[state][1]
    ending = audit[sum(len(e) for _, e in edits):]
    edits[-1] = (edits[-1][0], edits[-1][1] + ending)
    return cost, edits


WAYS = "array<struct<before:int,after:int,cost:bigint,audit:string>>"
CHOICE = "struct<cost:bigint,audit:string,illegal:bigint,edits:array<struct<first:bigint,roles:string,state:int,audit:string>>>"
EDITED = "array<struct<place:bigint,nth:int,edit:string,role:string>>"


def _choose(stretches):
    cost, edits = join_ways([[tuple(w) for w in s["ways"]] for s in stretches])
    roles = "".join(s["roles"] for s in stretches)
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    return (cost, "".join(audit for _, audit in edits), illegal,
            [(s["first"], s["roles"], state, audit) for s, (state, audit) in zip(stretches, edits)])


def _edited_turns(first, roles, state, audit):
    """What becomes of each turn of a stretch; ``nth`` orders inserted turns beside theirs."""
    out, turn, nth = [], 0, 0
    for edit in audit:
        role = NEXT_ROLE[state] if edit in "IR" else None
        # Turns inserted after the last one stay with it.
        at = min(turn, len(roles) - 1)
        if edit != "D":
            out.append((first + at, nth, edit, role))
            state = AFTER[state, role[0] if role else roles[turn]]
        nth += 1
        if edit != "I":
            turn += 1
            nth = 0 if turn < len(roles) else nth
    return out


def sort_turns(work: Workspace, turns: DataFrame) -> DataFrame:
    """(conv, turn, role, text, place): turns numbered in order over all conversations.

    They are ordered by turn (NULL first), then role and text. NULL roles and texts become one
    space. Tasks get ranges of this order, so a long conversation is spread over many.
    """
    rows = turns.select(F.struct("conv_id").alias("conv"), F.col("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text"))
    # The start of a text is enough to deal rows out; whole ones would be sampled by the driver.
    dealt = rows.repartitionByRange("conv", "turn", "role", F.substring("text", 1, 50))
    return work.save(dealt.sortWithinPartitions("conv", "turn", "role", "text")
                     .withColumn("place", F.monotonically_increasing_id()))


def find_faults(ordered: DataFrame) -> DataFrame:
    """(conv, place, initial, fault) of each turn, by its first fault."""
    first = ordered.groupBy("conv", "role", F.sha2("text", 256)).agg(F.min("place").alias("place"))
    last = F.right(F.rtrim("text", F.lit(BLANK)), F.lit(1))
    initial = F.substring("role", 1, 1)
    return (ordered.select("conv", "place", F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("initial"),
                           last.alias("last"))
            .join(first.select("place", F.lit(True).alias("is_first")), "place", "left")
            .select("conv", "place", "initial",
                    F.when(F.col("last") == "", "b").when(F.col("is_first").isNull(), "d")
                    .when(~F.col("last").isin(".", "!", "?"), "t").otherwise("-").alias("fault")))


def choose_edits(faults: DataFrame) -> DataFrame:
    """(conv, blank, duplicate, truncated, choice): the best edits of each conversation."""
    turn = F.struct("place", "initial", "fault")
    stretches = (faults.groupBy("conv", F.shiftright("place", STRETCH_BITS))
                 .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
                 .select("conv", F.col("turns")[0]["place"].alias("first"),
                         F.array_join("turns.initial", "").alias("roles"), F.array_join("turns.fault", "").alias("faults")))
    solved = stretches.withColumn("ways", F.udf(stretch_ways, WAYS, useArrow=True)("roles", "faults"))

    def number(fault: str):
        return F.sum(F.length("faults") - F.length(F.replace("faults", F.lit(fault), F.lit("")))).cast("long")

    return (solved.groupBy("conv").agg(
        number("b").alias("blank"), number("d").alias("duplicate"), number("t").alias("truncated"),
        F.sort_array(F.collect_list(F.struct("first", "roles", "ways"))).alias("stretches"))
        .withColumn("choice", F.udf(_choose, CHOICE, useArrow=True)("stretches")).drop("stretches"))


def repaired_turns(ordered: DataFrame, chosen: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv, place and nth (their order), role, text."""
    edited = F.udf(_edited_turns, EDITED, useArrow=True)("e.first", "e.roles", "e.state", "e.audit")
    edits = (chosen.select("conv", F.explode("choice.edits").alias("e"))
             .select("conv", F.explode(edited).alias("t")).select("conv", "t.*"))
    inserted = edits.where("edit = 'I'").select("conv", "place", "nth", "role", F.lit("").alias("text"))
    stay = (edits.where("edit != 'I'").select("place", "nth", F.col("role").alias("new_role"))
            .join(ordered, "place")
            .select("conv", "place", "nth", F.coalesce("new_role", "role").alias("role"), "text"))
    return stay.unionByName(inserted)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """(conv, repaired_sha256): the hash of each conversation's ``role:text`` lines. A hash needs its
    text in order, so a conversation passes through one task, as a stream of single turns."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, state = None, None
        for batch in batches:
            done = []
            for new, line in zip(batch.column("conv").to_pylist(), batch.column("line").to_pylist()):
                if state is not None and new == conv:
                    state.update(b"\n")
                else:
                    if state is not None:
                        done.append({"conv": conv, "repaired_sha256": state.hexdigest()})
                    conv, state = new, hashlib.sha256()
                state.update(line)
            yield pa.RecordBatch.from_pylist(done, out_schema(batch))
        if state is not None:
            yield pa.RecordBatch.from_pylist([{"conv": conv, "repaired_sha256": state.hexdigest()}], out_schema(batch))

    def out_schema(batch: pa.RecordBatch) -> pa.Schema:
        return pa.schema([batch.schema.field("conv"), ("repaired_sha256", pa.string())])

    lines = (turns.select("conv", "place", "nth", F.concat("role", F.lit(":"), "text").cast("binary").alias("line"))
             .repartition("conv").sortWithinPartitions("conv", "place", "nth").select("conv", "line"))
    return lines.mapInArrow(digest, T.StructType([turns.schema["conv"], T.StructField("repaired_sha256", T.StringType())]))


def repair_conversations(spark: SparkSession, turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conv_id in ``conversations``: what was wrong with its ``turns`` (conv_id, turn,
    role, text), the cost and audit of the repair, and a hash of the repaired turns.

    ``gaps`` are missing turn numbers, NULLs aside; ``illegal`` counts neighbours that may not follow each
    other. Conversations without turns have zeros and an empty audit. A NULL conv_id is a conversation.
    """
    work = Workspace(spark, "conversation-repair")
    ordered = sort_turns(work, turns)
    chosen = work.save(choose_edits(find_faults(ordered)))
    digests = conversation_digests(repaired_turns(ordered, chosen))
    numbers = ordered.groupBy("conv").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    counts = ["blank", "duplicate", "truncated"]
    found = chosen.select("conv", *counts, "choice.illegal", "choice.cost", "choice.audit")
    every = conversations.select(F.struct("conv_id").alias("conv")).distinct()
    whole = every.join(numbers, "conv", "left").join(found, "conv", "left").join(digests, "conv", "left")
    return whole.select("conv.conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in
                                          ("gaps", *counts, "illegal", "cost")],
                        F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
