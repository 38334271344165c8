"""Byte-level BPE encoding and decoding with public vocabularies.

Texts are cut into pieces as the vocabulary's split pattern would cut them,
but without a regular expression: every code point is mapped to a symbol
(letter, digit, white space, ...) and an automaton over symbols marks where
pieces begin. Its transitions are functions from state to state, and composing
functions is associative, so a text is scanned in many short rows at once: one
pass composes each row's function, a second starts every row in its true
state. Pieces are then merged into tokens, with a cache of pieces seen.
"""

from __future__ import annotations

import base64
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# White space as the Unicode standard lists it.
WHITE_SPACE = [9, 10, 11, 12, 13, 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
# Endings that form a piece of their own after an apostrophe.
SHORT_ENDINGS, LONG_ENDINGS = "stmd", ["re", "ve", "ll"]
# Stands between texts; no valid text holds a lone surrogate.
BREAK = "\ud800"

# Symbols. GLUE is a space that joins the next piece, LONE another white space
# before text, RUN white space before more of it or before the end; QUOTE1 and
# QUOTE2 are apostrophes before an ending of one or two letters.
LETTER, DIGIT, OTHER, GLUE, LONE, RUN, QUOTE1, QUOTE2, END = range(9)
# States: a new piece begins next; within letters, digits, others; after a
# glued space; within white space; one or two letters of an ending to come.
NEW, LETTERS, DIGITS, OTHERS, GLUED, SPACES, ENDING1, ENDING2 = range(8)
_JOINS = {
    LETTER: {LETTERS: LETTERS, GLUED: LETTERS, ENDING1: NEW, ENDING2: ENDING1},
    DIGIT: {DIGITS: DIGITS, GLUED: DIGITS}, OTHER: {OTHERS: OTHERS, GLUED: OTHERS},
    QUOTE1: {OTHERS: OTHERS, GLUED: OTHERS}, QUOTE2: {OTHERS: OTHERS, GLUED: OTHERS},
    RUN: {SPACES: SPACES}, GLUE: {}, LONE: {}, END: {},
}
_BEGINS = {LETTER: LETTERS, DIGIT: DIGITS, OTHER: OTHERS, GLUE: GLUED, LONE: NEW, RUN: SPACES,
           QUOTE1: ENDING1, QUOTE2: ENDING2, END: NEW}
_NEXT = np.array([_JOINS[symbol].get(state, _BEGINS[symbol]) for symbol in range(9) for state in range(8)], np.uint8)
_CUTS = np.array([state not in _JOINS[symbol] for symbol in range(9) for state in range(8)])

_ROW = 128
# Characters scanned at once, unless one text is longer, and pieces remembered.
SCAN_CHARS, CACHED_PIECES = 1 << 20, 300_000


@lru_cache(1)
def _kinds() -> np.ndarray:
    """Symbol of every code point before its neighbours are looked at."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    for code in range(0x110000):
        group = unicodedata.category(chr(code))[0]
        if group in "LN":
            kinds[code] = LETTER if group == "L" else DIGIT
    kinds[WHITE_SPACE] = RUN
    kinds[ord(BREAK)] = END
    return kinds


def symbols(text: str) -> np.ndarray:
    """One symbol per code point; ``text`` ends with a break."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    found = _kinds()[codes]
    spaces = np.flatnonzero(found == RUN)
    last = spaces[(found[spaces + 1] != RUN) & (found[spaces + 1] != END)]
    found[last] = np.where(codes[last] == 32, GLUE, LONE)
    for at in np.flatnonzero(codes == ord("'")).tolist():
        if text[at + 1] in SHORT_ENDINGS:
            found[at] = QUOTE1
        elif text[at + 1:at + 3] in LONG_ENDINGS:
            found[at] = QUOTE2
    return found


def piece_starts(found: np.ndarray) -> np.ndarray:
    """Positions at which pieces begin, by a scan of transition functions."""
    rows = -(-len(found) // _ROW)
    columns = np.full(rows * _ROW, END, np.uint8)
    columns[:len(found)] = found
    columns = columns.reshape(rows, _ROW).T * np.uint8(8)
    functions = np.tile(np.arange(8, dtype=np.uint8), (rows, 1))
    for column in columns:
        functions = _NEXT.take(functions + column[:, None])
    state, entry = NEW, np.empty(rows, np.uint8)
    for row, function in enumerate(functions.tolist()):
        entry[row] = state
        state = function[state]
    cuts = np.empty((_ROW, rows), bool)
    for place, column in enumerate(columns):
        step = entry + column
        cuts[place] = _CUTS.take(step)
        entry = _NEXT.take(step)
    return np.flatnonzero(cuts.T.reshape(-1)[:len(found)])


class Vocabulary(dict):
    """Token ids of pieces, as packed 32-bit integers, merged on first use."""

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.tokens = {int(rank): base64.b64decode(token) for token, rank in pairs}
        # The pattern takes each piece whole: only pair merging is left to do.
        self.merger = tiktoken.Encoding("pieces", pat_str=r"[\s\S]+", special_tokens={},
                                        mergeable_ranks={token: rank for rank, token in self.tokens.items()})
        self.lengths = np.zeros(max(self.tokens, default=0) + 1, np.int32)
        for rank, token in self.tokens.items():
            self.lengths[rank] = len(token)

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= CACHED_PIECES:
            self.clear()
        self[piece] = ids = np.array(self.merger.encode_ordinary(piece), np.int32).tobytes()
        return ids

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Token ids of each text."""
        joined = BREAK.join(texts) + BREAK
        starts = piece_starts(symbols(joined)).tolist()
        pieces = map(joined.__getitem__, map(slice, starts, chain(starts[1:], [len(joined)])))
        ids: list[bytes] = []
        for piece in pieces:
            if piece == BREAK:
                yield np.frombuffer(b"".join(ids), np.int32)
                ids = []
            else:
                ids.append(self[piece])

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(2)
def vocabulary(ranks: bytes) -> Vocabulary:
    """One vocabulary per Python worker, kept between tasks."""
    return Vocabulary(ranks)


def read_ranks(path: str) -> bytes:
    """A public rank file: one token in base64 and its rank a line."""
    with open(path, "rb") as file:
        return file.read()


def default_ranks() -> bytes:
    """The English 50k vocabulary in the folder ``TOKENIZER_DIR`` names."""
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def _portions(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Runs of texts of about SCAN_CHARS, with the place of the first."""
    portion, size, start = [], 0, 0
    for at, text in enumerate(texts):
        portion.append(text.as_py() or "")
        size += len(portion[-1])
        if size >= SCAN_CHARS or at + 1 == len(texts):
            yield start, portion
            portion, size, start = [], 0, at + 1


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate(arrays))


def encode(documents: DataFrame, ranks: bytes, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keys`` columns of every document with the ``ids`` of its tokens
    and ``ends``, the byte offset at which each ends in the text's UTF-8, so
    that any token can be traced to its place. Null and empty texts have no
    tokens; repeated rows stay repeated. Results leave the Python task after
    every ``SCAN_CHARS`` characters, so its memory follows the longest text."""
    numbers = T.ArrayType(T.IntegerType())
    schema = T.StructType([documents.schema[key] for key in keys]
                          + [T.StructField("ids", numbers), T.StructField("ends", numbers)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(ranks)
        for batch in batches:
            for start, texts in _portions(batch.column(0)):
                ids = list(words.encode(texts))
                ends = [np.cumsum(words.lengths[x], dtype=np.int32) for x in ids]
                kept = batch.slice(start, len(texts)).columns[1:]
                yield pa.RecordBatch.from_arrays([*kept, _lists(ids), _lists(ends)], [*keys, "ids", "ends"])

    return documents.select("text", *keys).mapInArrow(run, schema)


def decode(ids: Column, ranks: bytes) -> Column:
    """Bytes that a list of token ids stands for."""
    @pandas_udf("binary")
    def of(lists: pd.Series) -> pd.Series:
        words = vocabulary(ranks)
        return pd.Series([words.decode(np.asarray(x)) for x in lists], dtype=object)
    return of(F.coalesce(ids, F.array().cast("array<int>")))
