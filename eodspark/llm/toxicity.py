"""Toxicity by a learned lexicon that also catches misspelled terms.

The lexicon holds words and word stems that labelled toxic texts use and other
texts do not. It is kept as a trie, and a Levenshtein automaton for every
entry runs over it at once: a state is the set of trie nodes that can still be
reached with the edits spent so far. States are computed when first needed, so
most words are dismissed after two or three letters. A word one edit away from
a lexicon word counts as a misspelling of it, unless clean texts use it. Each
term found is judged in its context: inside quotation marks or next to a
reporting word it counts as quoted, otherwise as abuse. A text's score follows
from how many terms of each kind it holds.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

# A lexicon entry is in at least this share of toxic texts, and this many
# times as common there as in others; stems have at least STEM letters.
LEAST_SHARE, LEAST_TEXTS, LEAST_LIFT, STEM = 0.004, 3, 30, 5
# Letters from which a word may be misspelled by one edit.
FUZZY_LETTERS = 5
# Words on either side that decide whether a term is quoted.
WINDOW = 6
REPORTING = {"said", "says", "called", "wrote", "quoted", "word", "term", "sagte", "nannte", "wort",
             "dijo", "llamó", "palabra", "dit", "appelé", "mot"}
QUOTES = "\"“”„«»‘‹›"
# Doublings of one word up to an ordinary text's length.
ORDINARY_LENGTH = 8
# A misspelled term counts as this part of a plain one. Labelled texts hold too
# few to learn it from.
MISSPELLED = 0.7
_WORD = re.compile(r"[^\W\d_]+")


class Lexicon:
    """Trie of stems, which match the beginning of a word, and of whole
    ``words``, which match with up to one edit. ``ordinary`` words never count
    as misspelled."""

    def __init__(self, stems: Iterable[str], words: Iterable[str] = (), ordinary: Iterable[str] = ()):
        self.children: list[dict[str, int]] = [{}]
        self.stems, self.ends = {self._node(stem) for stem in stems}, {self._node(word) for word in words}
        self.ordinary = frozenset(ordinary)
        self.start = self._closed({(0, 0)})
        self.moves: dict[frozenset, dict] = {}

    def _node(self, term: str) -> int:
        node = 0
        for letter in term:
            if letter not in self.children[node]:
                self.children[node][letter] = len(self.children)
                self.children.append({})
            node = self.children[node][letter]
        return node

    def _closed(self, state: set) -> frozenset:
        """With the nodes reached by leaving out a letter of the term."""
        return frozenset(state | {(child, 1) for node, edits in state if not edits
                                  for child in self.children[node].values()})

    def _step(self, state: frozenset, letter: str) -> frozenset:
        after = set()
        for node, edits in state:
            if letter in self.children[node]:
                after.add((self.children[node][letter], edits))
            if not edits:
                after.add((node, 1))
                after.update((child, 1) for child in self.children[node].values())
        return self._closed(after)

    def match(self, word: str) -> int:
        """2 if ``word`` begins with a stem, 1 if it is a misspelled word."""
        state = self.start
        for letter in word:
            moves = self.moves.setdefault(state, {})
            if letter not in moves:
                after = self._step(state, letter)
                moves[letter] = after, any(not edits and node in self.stems for node, edits in after)
            state, found = moves[letter]
            if found:
                return 2
            if not state:
                return 0
        return int(any(node in self.ends for node, _ in state) and word not in self.ordinary)

    def evidence(self, text: str | None) -> tuple[int, int, int, int]:
        """Numbers of plain, misspelled and quoted terms and, if there are
        any, how often the number of words doubles."""
        text = text or ""
        lower = text.lower()
        hits = {word: found for word in set(_WORD.findall(lower)) if (found := self.match(word))}
        if not hits:
            return 0, 0, 0, 0
        words = list(_WORD.finditer(lower))
        counts = [0, 0, 0]
        for at, word in enumerate(words):
            if word[0] in hits:
                near = words[max(0, at - WINDOW):at + WINDOW + 1]
                before, after = lower[near[0].start():word.start()], lower[word.end():near[-1].end() + 1]
                quoted = (any(mark in before for mark in QUOTES) and any(mark in after for mark in QUOTES)
                          or not REPORTING.isdisjoint(x[0] for x in near))
                counts[2 if quoted else 2 - hits[word[0]]] += 1
        return *counts, len(words).bit_length()


@lru_cache(4)
def _lexicon(*terms: tuple[str, ...]) -> Lexicon:
    """Built once per worker, so that later batches find its states computed."""
    return Lexicon(*terms)


def learn_lexicon(sample: DataFrame) -> list[str]:
    """Words and stems that toxic texts use and others do not.

    Counts texts, not uses. Only terms above a fixed share of toxic texts are
    looked up in the rest, so the list stays short at any input size.
    """
    sizes = dict(sample.groupBy("label").count().collect())
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    word = F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1))))
    words = sample.select("label", F.monotonically_increasing_id().alias("row"), word.alias("word")).filter(
        F.length("word") >= 4)
    stems = F.array_distinct(F.array("word", *(F.substring("word", 1, n) for n in range(STEM, 9))))
    terms = words.select("label", "row", F.explode(stems).alias("term")).distinct()
    common = (terms.filter("label = 1").groupBy("term").agg(F.count("*").alias("texts"))
              .filter(F.col("texts") >= max(LEAST_TEXTS, LEAST_SHARE * toxic)))
    elsewhere = (terms.filter("label = 0").join(F.broadcast(common.select("term")), "term")
                 .groupBy("term").agg(F.count("*").alias("others")))
    limit = LEAST_LIFT * (F.coalesce("others", F.lit(0)) + 0.5) / max(1, clean)
    found = dict(common.join(elsewhere, "term", "left").filter(F.col("texts") / max(1, toxic) >= limit)
                 .select("term", "texts").collect())
    return sorted(set(shortest_terms(found)))


def shortest_terms(found: dict[str, int]) -> list[str]:
    """Drop terms that a shorter one covers, after letting each stem grow
    for as long as it stays in nearly the same number of texts."""
    by_stem: dict[str, list[str]] = defaultdict(list)
    for term in found:
        by_stem[term[:-1]].append(term)
    kept: list[str] = []
    for term in sorted(found, key=len):
        if any(term.startswith(stem) for stem in kept):
            continue
        while longer := [x for x in by_stem[term] if found[x] >= 0.97 * found[term]]:
            term = max(longer, key=lambda x: (found[x], x))
        kept.append(term)
    return kept


def learn_misspellings(sample: DataFrame, stems: list[str]) -> tuple[list[str], list[str]]:
    """Whole words that misspelled ones are compared with, and those words of
    clean texts that are one edit away from them.

    The first are the words of toxic texts that begin with a stem, in at least
    LEAST_TEXTS texts. Both lists are small: the one follows from the stems,
    the other holds their few neighbours.
    """
    word = F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1))))
    words = sample.select("label", word.alias("word")).groupBy("word").agg(
        F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("clean")).checkpoint()

    def matched(found: int, *terms: tuple[str, ...]) -> Column:
        @pandas_udf("boolean")
        def of(listed: pd.Series) -> pd.Series:
            lexicon = _lexicon(*terms)
            return pd.Series([lexicon.match(word) == found for word in listed], dtype=bool)
        return of("word")

    known = words.filter((F.col("toxic") >= LEAST_TEXTS) & (F.length("word") >= FUZZY_LETTERS))
    whole = sorted(row.word for row in known.filter(matched(2, tuple(stems))).collect())
    return whole, sorted(row.word for row in words.filter("clean > 0").filter(matched(1, (), tuple(whole))).collect())


def _features(plain: float, quoted: float, length: int) -> list[float]:
    """A constant; if there are plain terms, how often the length of an
    ordinary text doubles, as long texts hold some by chance; then for each
    kind whether there is a term, and how often their number doubles."""
    return [1.0, float(max(0, length - ORDINARY_LENGTH) if plain else 0), *(
        value for count in (plain, quoted) for value in (min(1.0, count), math.log2(max(1.0, count))))]


class ToxicityModel:
    """Scores by log odds that rise with the number of terms of each kind."""

    def __init__(self, terms: tuple[tuple[str, ...], ...], weights: list[float]):
        self.terms, self.weights = terms, weights

    def probability(self, evidence: tuple[int, int, int, int]) -> float:
        plain, misspelled, quoted, length = evidence
        odds = math.sumprod(self.weights, _features(plain + MISSPELLED * misspelled, quoted, length))
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, odds))))

    def score(self, text: Column) -> Column:
        """Probability that a text is toxic; nulls score as empty texts."""
        @pandas_udf("double")
        def of(texts: pd.Series) -> pd.Series:
            lexicon = _lexicon(*self.terms)
            return pd.Series([self.probability(lexicon.evidence(text)) for text in texts], dtype="float64")
        return of(text)


def _regression(table: dict[tuple, list[int]], rounds: int = 60) -> list[float]:
    """Logistic regression over counts of toxic and other texts per evidence,
    by Newton steps with a small ridge. More terms never lower a
    score, and more words never raise it."""
    rows = np.array([_features(*evidence) for evidence in table], float)
    others, toxic = np.array(list(table.values()), float).T
    weights, ridge = np.zeros(rows.shape[1]), np.diag([1e-3] + [0.05] * (rows.shape[1] - 1))
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (toxic - (others + toxic) * chance) - ridge @ weights
        bend = (rows * ((others + toxic) * chance * (1 - chance))[:, None]).T @ rows + ridge
        weights = weights + np.clip(np.linalg.solve(bend, slope), -2, 2)
        weights[1], weights[2:] = min(0.0, weights[1]), np.maximum(weights[2:], 0.0)
    return weights.tolist()


def fit(sample: DataFrame) -> ToxicityModel:
    """Learn lexicon and weights from ``text`` and ``label``. Evidence takes
    few values, so its table of counts is small at any input size. Without
    toxic examples nothing is toxic."""
    stems = learn_lexicon(sample)
    terms = tuple(map(tuple, (stems, *learn_misspellings(sample, stems))))

    @pandas_udf("array<int>")
    def evidence(texts: pd.Series) -> pd.Series:
        lexicon = _lexicon(*terms)
        return pd.Series([list(lexicon.evidence(text)) for text in texts], dtype=object)

    table: dict[tuple, list[int]] = {(0, 0, 0): [1, 0]}
    for (plain, _, quoted, length), label, n in (sample.select(evidence("text").alias("e"), "label")
                                         .groupBy("e", "label").count().collect()):
        table.setdefault((plain, quoted, length), [0, 0])[label] += n
    return ToxicityModel(terms, _regression(table))
