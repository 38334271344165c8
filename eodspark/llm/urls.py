"""URL filters: rules first, then a classifier of host and path words.

Host names are often several words run together. They are split by the most
probable segmentation under word frequencies (a Viterbi search), and a
multinomial naive Bayes model scores the words of host and path. It learns
from bundled names of unwanted and ordinary sites. The URLs that rules decide
would only teach it the domains and languages that the rules name.

Word frequencies come from the vocabulary of a public tokenizer, whose tokens
are ordered by how common they are. So the verdict on a URL depends on that URL
alone, whatever else is judged with it.
"""

from __future__ import annotations

import base64
import math
import re
from collections import Counter
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from eodspark.llm.url_names import ORDINARY, UNWANTED

BLOCK, ALLOW = "block", "allow"
LONGEST_WORD = 24
# Words of the bundled names count as this frequent at least when host names
# are split.
NAMED_SHARE = 1e-4
_WORD = re.compile(r"[^\W\d_]+")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?``, ``#`` or the
    end, ASCII letters lower-cased; empty for nulls and URLs without it."""
    return F.translate(_part(url, 1), _UPPER, _LOWER)


def path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end."""
    return _part(url, 2)


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null. A rule is a host and the start of
    a path; it fits the host, its subdomains and longer paths."""
    tests = []
    for rule in sorted(rules, key=lambda rule: (-len(rule), rule)):
        domain, slash, start = rule.partition("/")
        tests.append(F.when(((host == domain) | F.endswith(host, F.lit("." + domain)))
                            & F.startswith(path, F.lit(slash + start)), rule))
    return F.coalesce(*tests, F.lit(None).cast("string"))


class WordModel:
    """Word frequencies (shares of all text), and word counts of blocked and
    allowed names."""

    def __init__(self, shares: dict[str, float], blocked: dict[str, int], allowed: dict[str, int], urls: tuple[int, int]):
        self.costs = {word: -math.log(share) for word, share in shares.items()}
        self.unknown = max(self.costs.values(), default=0.0)
        vocabulary = len(blocked.keys() | allowed.keys()) + 1
        sizes = [sum(counts.values()) + vocabulary for counts in (blocked, allowed)]
        self.weights = {word: math.log((blocked.get(word, 0) + 1) / sizes[0]) - math.log((allowed.get(word, 0) + 1) / sizes[1])
                        for word in blocked.keys() | allowed.keys()}
        self.prior = math.log((urls[0] + 1) / (urls[1] + 1))
        self.segment = lru_cache(100_000)(self._segment)

    def __reduce__(self):
        return _rebuilt, ({k: v for k, v in self.__dict__.items() if k != "segment"},)

    def _cost(self, word: str) -> float:
        """Unknown words are dearer the longer they are, so that they are
        split where known words fit."""
        return self.costs.get(word) or self.unknown + 3.0 * len(word)

    def _segment(self, name: str) -> tuple[str, ...]:
        """The most probable words that make up ``name``."""
        best: list[tuple[float, int]] = [(0.0, 0)]
        for end in range(1, len(name) + 1):
            best.append(min((best[start][0] + self._cost(name[start:end]), start)
                            for start in range(max(0, end - LONGEST_WORD), end)))
        words, end = [], len(name)
        while end:
            start = best[end][1]
            words.append(name[start:end])
            end = start
        return tuple(reversed(words))

    def words(self, host: str, path: str) -> list[str]:
        return [word for name in _WORD.findall(f"{host} {path.lower()}") for word in self.segment(name)]

    def score(self, host: str, path: str) -> float:
        """Log odds that a URL is to be blocked."""
        return self.prior + sum(self.weights.get(word, 0.0) for word in self.words(host, path))


def _rebuilt(state: dict) -> WordModel:
    model = WordModel.__new__(WordModel)
    model.__dict__.update(state)
    model.segment = lru_cache(100_000)(model._segment)
    return model


def _name_words(names: str) -> tuple[Counter, int]:
    """Word counts of a bundled list, and its number of names."""
    return Counter(_WORD.findall(names)), len(re.findall(r"[^;\n]+", names))


def word_shares(ranks: bytes) -> dict[str, float]:
    """Frequencies of the whole words among a vocabulary's tokens: those that
    begin with a space. By Zipf's law a word's share falls with its rank."""
    tokens = (line.split() for line in ranks.splitlines() if line.strip())
    words = ((base64.b64decode(token).decode("utf-8", "replace"), int(rank)) for token, rank in tokens)
    found: dict[str, int] = {}
    for word, rank in words:
        if word[:1] == " " and _WORD.fullmatch(word[1:]):
            found[word[1:].lower()] = min(rank + 1, found.get(word[1:].lower(), rank + 1))
    whole = sum(1 / rank for rank in found.values())
    return {word: 1 / rank / whole for word, rank in found.items()}


def fit(ranks: bytes) -> WordModel:
    """Word frequencies from a vocabulary file's content (see
    ``bpe.read_ranks``), classes from the bundled names."""
    shares = word_shares(ranks)
    (blocked, n_blocked), (allowed, n_allowed) = _name_words(UNWANTED), _name_words(ORDINARY)
    shares |= {word: max(NAMED_SHARE, shares.get(word, 0)) for word in blocked | allowed}
    return WordModel(shares, blocked, allowed, (n_blocked, n_allowed))


def judge(pages: DataFrame, rules: dict[str, str], model: WordModel) -> DataFrame:
    """(page_id, host, path, rule, verdict, score) for every page.

    ``rules`` maps rules such as ``example.net/en/`` to ``block`` or
    ``allow``. URLs that no rule fits are blocked if the model finds that more
    likely; null and odd URLs have an empty host and path. Repeated rows are
    judged alike; columns other than ``page_id`` and ``url`` are not read.
    """
    parts = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    verdicts = F.coalesce(*(F.when(F.col("rule") == rule, verdict) for rule, verdict in rules.items()),
                          F.lit(None).cast("string"))
    ruled = (parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
             .withColumn("verdict", verdicts))

    @pandas_udf("double")
    def score(hosts: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series(list(map(model.score, hosts, paths)), dtype="float64")

    learned = F.when(F.col("score") > 0, BLOCK).otherwise(ALLOW)
    return ruled.withColumn("score", score("host", "path")).withColumn("verdict", F.coalesce("verdict", learned))
