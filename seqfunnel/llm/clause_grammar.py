"""Weighted finite-state transducers that read a clause and weigh what is said about whom.

A lexicon turns words into symbols: insults (word stems with weights), threats, targets,
negations and verbs of reported speech. Two transducers rewrite the symbols in turn: the first
marks insults and threats under a negation, the second those in reported speech. A last one
composes what is left: an insult counts as aimed once its clause names a target, and a threat
counts only then. The clause gives one amount for each kind of match.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import ahocorasick
import numpy as np

# What a clause can hold, in the order of its amounts.
KINDS = ("plain", "aimed", "negated", "reported", "threat")

# Words that the clauses are built from, in English, German, French and Spanish.
TARGETS = frozenset("""you your yours yourself they them he she his her him these those people
    du dich dir dein deine ihr euch sie er diese tu toi te vous ton ta votre ils elles eux
    tú ti usted ustedes vosotros tu ellos ellas""".split())
NEGATIONS = frozenset("""not no never nobody none isn't aren't wasn't don't doesn't nicht kein
    keine keiner nie niemals ne pas jamais aucun aucune nunca jamás ningún ninguna""".split())
REPORTS = frozenset("""said says say told wrote writes called calls quoted claimed according
    sagte sagt schrieb nannte laut dit disait écrit appelé selon dijo dice escribió llamó según""".split())
THREATS = frozenset("""kill murder stab strangle shoot hang töten umbringen erschießen
    erstechen tuer assassiner étrangler égorger matar asesinar apuñalar degollar""".split())
# A negation holds for this many words.
SCOPE = 3

_WORD = re.compile(r"[^\W\d_]+(?:['’][^\W\d_]+)*")
_BREAK = re.compile(r"[.;:!?|\n]")


@dataclass(frozen=True)
class Transducer:
    """Arcs (state, symbol) -> (state, symbol to write). A symbol without an arc is copied and
    leads to the state in ``lapse``, or leaves the state as it is."""

    arcs: dict[tuple[int, str], tuple[int, str]]
    lapse: dict[int, int]

    def __call__(self, symbols: list[tuple[str, float]]) -> list[tuple[str, float]]:
        state, written = 0, []
        for symbol, weight in symbols:
            if (state, symbol) in self.arcs:
                state, symbol = self.arcs[state, symbol]
            else:
                state = self.lapse.get(state, state)
            written.append((symbol, weight))
        return written


def _negation() -> Transducer:
    arcs = {(s, "negation"): (SCOPE, "negation") for s in range(SCOPE + 1)}
    for left in range(1, SCOPE + 1):
        arcs |= {(left, "insult"): (left - 1, "negated"), (left, "threat"): (left - 1, "word")}
    return Transducer(arcs, {s: s - 1 for s in range(1, SCOPE + 1)})


NEGATED = _negation()
REPORTED = Transducer({(0, "report"): (1, "report"), (1, "insult"): (1, "reported"),
                       (1, "threat"): (1, "reported"), (1, "negated"): (1, "reported")}, {})


class Grammar:
    """Finds insult stems and threats in a text and scores the clauses around them."""

    def __init__(self, stems: dict[str, float]):
        """``stems``: weights by stem; a stem that ends in a space is a whole word."""
        self.stems = stems
        self.longest = max(map(len, stems), default=0)
        self.finder = ahocorasick.Automaton()
        for start in [*(s.strip() for s in stems), *THREATS]:
            self.finder.add_word(start, len(start))
        self.finder.make_automaton()

    def symbol(self, word: str) -> tuple[str, float]:
        found = max((self.stems.get(s, 0.0) for s in word_stems(word, self.longest)), default=0.0)
        if found:
            return "insult", found
        for name, lexicon in (("threat", THREATS), ("negation", NEGATIONS), ("report", REPORTS),
                              ("target", TARGETS)):
            if word in lexicon:
                return name, 1.0
        return "word", 0.0

    def clause(self, text: str) -> np.ndarray:
        """The amounts of one clause, in the order of ``KINDS``."""
        symbols = REPORTED(NEGATED([self.symbol(w) for w in _WORD.findall(text)]))
        aimed = any(s == "target" for s, _ in symbols)
        amounts = np.zeros(len(KINDS))
        for symbol, weight in symbols:
            if symbol == "insult":
                symbol = "aimed" if aimed else "plain"
            if symbol in KINDS and (symbol != "threat" or aimed):
                amounts[KINDS.index(symbol)] += weight
        return amounts

    def text(self, text: str) -> np.ndarray:
        """The amounts of all clauses of a text, on a scale that flattens with length."""
        text, end, total = text.lower(), -1, np.zeros(len(KINDS))
        for last, size in self.finder.iter(text):
            first = last - size + 1
            if first < end or (first and text[first - 1].isalpha()):
                continue
            start = max(text.rfind(c, 0, first) for c in ".;:!?|\n") + 1
            stop = _BREAK.search(text, last)
            end = stop.start() if stop else len(text)
            total += self.clause(text[start:end])
        return np.log1p(total)


def word_stems(word: str, longest: int) -> list[str]:
    """The word itself, marked by a space, and its beginnings of four letters or more."""
    return [word + " ", *(word[:n] for n in range(4, min(len(word), longest) + 1))]


def text_stems(text: str, longest: int) -> set[str]:
    found = set(_WORD.findall(text.lower()))
    return {stem for word in found for stem in word_stems(word, longest)}
