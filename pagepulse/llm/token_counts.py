"""Exact token counts for a BPE vocabulary with word ends.

Most words of a text are single vocabulary entries.  Which entries the
tokenizer really returns as one token is proved once, by encoding each of them
alone.  Texts are then split at white space; words made of proven pieces are
counted directly, and only the rest go through the tokenizer's merges.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pagepulse.llm.shared import Memo

WORD_END = "</w>"
# How the tokenizer splits lower-case text into pieces that it merges alone.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
# Below this code point, letters are classed alike by every Unicode version
# and normal form C changes nothing.
SETTLED = "ɐ"
# The vocabulary writes bytes as letters: visible Latin-1 characters stand for
# themselves, the other bytes, in order, for the characters from U+0100 on.
VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_LETTERS = {byte: 256 + k for k, byte in enumerate(sorted(set(range(256)) - set(VISIBLE)))}
RESULT = "n_bytes long, n_tokens long"


def whole_tokens(definition: str) -> frozenset[str]:
    """The vocabulary strings that encode, each on its own, as one token."""
    tokenizer = Tokenizer.from_str(definition)
    words = [w.removesuffix(WORD_END) for w in tokenizer.get_vocab(with_added_tokens=False)
             if w.endswith(WORD_END)]
    words = [w for w in words if w.isascii() and PIECES.fullmatch(w)]
    encoded = tokenizer.encode_batch(words, add_special_tokens=False)
    return frozenset(w for w, e in zip(words, encoded) if len(e.ids) == 1)


class Counter:
    """Counts tokens of white-space separated words, remembering results."""

    def __init__(self, definition: str, whole: frozenset[str], limit: int = 500_000):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = whole
        self.pieces = Memo(self.merge, limit)
        self.words = Memo(self.count_word, limit)

    def merge(self, piece: str) -> int:
        """Tokens of one piece: the vocabulary's merges over its bytes."""
        return len(self.tokenizer.model.tokenize(piece.encode("utf-8").decode("latin-1").translate(BYTE_LETTERS)))

    def count_word(self, raw: bytes) -> int:
        word = raw.decode("utf-8")
        lower = word.lower()
        if lower in self.whole:
            return 1
        if max(lower) >= SETTLED or any(s in word for s in self.special):
            return len(self.tokenizer.encode(word, add_special_tokens=False).ids)
        pieces = [lower] if lower.isalpha() else PIECES.findall(lower)
        return sum(1 if piece in self.whole else self.pieces[piece] for piece in pieces)

    def count(self, text: str | None) -> tuple[int, int]:
        """UTF-8 length and tokens of a text; null counts as empty."""
        raw = (text or "").encode("utf-8")
        # bytes.split() cuts at ASCII white space, which no token contains.
        return len(raw), sum(map(self.words.__getitem__, raw.split()))


def count_tokens(docs: DataFrame, definition: str, column: str = "tokens") -> DataFrame:
    """``docs`` with a struct of the text's UTF-8 bytes and token count.

    ``definition`` is the JSON text of a tokenizer that lower-cases, splits at
    white space and marks word ends.  Counts equal those of the tokenizer
    library without added special tokens; special strings that occur in a text
    count as the library reads them.  Needs a string column ``text``.
    """
    shared = docs.sparkSession.sparkContext.broadcast((definition, whole_tokens(definition)))

    @F.pandas_udf(RESULT)
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = Counter(*shared.value)
        for texts in batches:
            yield pd.DataFrame([counter.count(t) for t in texts], columns=["n_bytes", "n_tokens"], dtype="int64")

    return docs.withColumn(column, count("text"))
