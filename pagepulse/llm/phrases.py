"""Collocations: phrases whose words occur together more than apart.

Tasks count the phrases of one block of text after another, and the counts of
all blocks are summed into streams, one for each phrase length.  A stream is
then merged with that of phrases one word shorter, twice: in prefix order, where
a phrase meets its first words, and in suffix order, where it meets its last
words.  Both are merge joins of sorted rows.  They give a phrase the counts to
the left and right of each cut, and tell the shorter phrase how often one word
extends it.

A part of a phrase occurs at least as often as the phrase.  So phrases of three
words are only counted where both their pairs are frequent enough, and rare
phrases are dropped before the merges.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagepulse.llm.shared import stored

BREAK = b"."
BREAKS = bytes.maketrans(b",;:!?\n\v\f\r", BREAK * 9)
BLANK = re.compile(rb"[\x20\t]")
# Bytes of a text split at once, and words counted at once.
SLICE, BLOCK = 1 << 20, 1 << 20
# Bits of a word's number in a block: a block has fewer words than that.
NUMBER_BITS = 21
LONGEST = 63 // NUMBER_BITS
# Size of the filter of frequent pairs; a full one only lets more through.
FILTER_BITS = 25
# Parts in which the candidates of one language are first ranked.
PARTS = 64


def words_of(text: str | None) -> Iterator[list[bytes]]:
    """The words of a text with ``BREAK`` between its pieces, a part of the
    text at a time.  Only letters A-Z are lower-cased."""
    data = (text or "").encode("utf-8").lower()
    first = 0
    while first < len(data):
        cut = BLANK.search(data, first + SLICE)
        end = cut.start() if cut else len(data)
        yield data[first:end].translate(BREAKS).replace(BREAK, b" . ").split()
        first = end


class Block:
    """Words as numbers, by language; breaks are 0."""

    def __init__(self) -> None:
        self.numbers: defaultdict[bytes, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.parts: dict[str, list[tuple[np.ndarray, int]]] = {}
        self.size = self.numbers[BREAK]

    def add(self, lang: str, before: list[bytes], words: list[bytes]) -> None:
        """``before`` are words counted earlier, which phrases may start with."""
        numbers = np.fromiter(map(self.numbers.__getitem__, chain((BREAK,), before, words)), np.int64)
        self.parts.setdefault(lang, []).append((numbers, len(before)))
        self.size += len(words)

    def phrases(self, lang: str, length: int, frequent: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """All phrases of ``length`` words (phrase x word) and their counts."""
        numbers = np.concatenate([part for part, _ in self.parts[lang]])
        if len(numbers) < length:
            return np.empty((0, length), np.int64), np.empty(0, np.int64)
        counts = np.concatenate([np.arange(len(part)) > old for part, old in self.parts[lang]])[length - 1:]
        places = len(numbers) - length + 1
        words = [numbers[k:k + places] for k in range(length)]
        packed = np.zeros(places, np.int64)
        for word in words:
            counts &= word > 0
            packed = packed << NUMBER_BITS | word
        if frequent is not None:
            hashes = np.fromiter((xxhash.xxh64_intdigest(w, 42) for w in self.numbers), np.uint64, len(self.numbers))
            place = pair_place(hashes[numbers[:-1]], hashes[numbers[1:]])
            known = frequent[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1) > 0
            for k in range(length - 1):
                counts &= known[k:k + places]
        found, times = np.unique(packed[counts], return_counts=True)
        shifts = np.arange(length - 1, -1, -1) * NUMBER_BITS
        return found[:, None] >> shifts & (1 << NUMBER_BITS) - 1, times

    def rows(self, lengths: Sequence[int], frequent: np.ndarray | None) -> Iterator[pa.RecordBatch]:
        """Phrases with counts; the empty phrase stands for all words."""
        names = pa.array(list(self.numbers), pa.binary()).cast(pa.string())
        for lang in self.parts:
            for length in lengths:
                found, times = self.phrases(lang, length, frequent)
                phrases = names.take(found[:, 0])
                for k in range(1, length):
                    phrases = pc.binary_join_element_wise(phrases, names.take(found[:, k]), " ")
                yield _batch(lang, phrases, times)
                if length == 1:
                    yield _batch(lang, pa.array([""]), times.sum(keepdims=True))


def _batch(lang: str, phrases: pa.Array, times: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([lang] * len(times), pa.string()), phrases, pa.array(times, pa.int64())],
                                      ["lang", "phrase", "n"])


def pair_place(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Place of a pair of words in the filter, from the words' hashes."""
    return first >> np.uint64(64 - FILTER_BITS) ^ second >> np.uint64(20) & np.uint64((1 << FILTER_BITS) - 1)


def pair_filter(pairs: DataFrame) -> np.ndarray:
    """A bit filter of fixed size over the places of all ``pairs``."""
    first, second = (F.xxhash64(F.substring_index("phrase", " ", k)) for k in (1, -1))
    place = F.shiftrightunsigned(first, 64 - FILTER_BITS).bitwiseXOR(
        F.shiftrightunsigned(second, 20).bitwiseAND((1 << FILTER_BITS) - 1))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("place").bitwiseAND(63).cast("int"))
    rows = (pairs.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("at"))
            .agg(F.bit_or(bit).alias("bits")).toArrow())
    bits = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    bits[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return bits


def phrase_counts(texts: DataFrame, lengths: Sequence[int], least: int, frequent: np.ndarray | None = None) -> DataFrame:
    """Phrases of the given lengths that occur at least ``least`` times in
    ``texts`` (lang, text): lang, phrase, n.  If single words are counted, the
    empty phrase has the number of all words."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent)
    context = max(lengths) - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = Block()
        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1)):
                before: list[bytes] = []
                for words in words_of(text.as_py()):
                    block.add(lang.as_py(), before, words)
                    before = (before + words[-context:])[-context:] if context else []
                    if block.size >= BLOCK:
                        yield from block.rows(lengths, shared.value)
                        block = Block()
        yield from block.rows(lengths, shared.value)

    # Blocks are counted already, so rows are summed after the shuffle only.
    blocks = texts.select("lang", "text").mapInArrow(run, "lang string, phrase string, n long").repartition("lang", "phrase")
    return (blocks.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= least) | (F.col("phrase") == "")))


def extended(phrases: DataFrame, shorter: DataFrame, length: int) -> DataFrame:
    """``phrases`` of ``length`` words, merged with those one word ``shorter``.

    Adds ``left`` and ``right``, the counts of the first and last 1, 2, ...
    words, and the two shorter phrases with their counts.
    """
    for side, words in (("left", length - 1), ("right", 1 - length)):
        part = shorter.select("lang", F.col("phrase").alias(f"{side}_part"), F.col("n").alias(f"{side}_n"),
                              F.concat(side, F.array("n")).alias(side))
        phrases = (phrases.withColumn(f"{side}_part", F.substring_index("phrase", " ", words))
                   .join(part.hint("merge"), ["lang", f"{side}_part"]))
    return phrases


def cohesion(a: Column, left: Column, right: Column) -> Column:
    """floor(1000000 a² / (left right)), exact to 38 digits."""
    a, left, right = (c.cast("decimal(19,0)") for c in (a, left, right))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), left * right)


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = 10, covered: float = 0.5,
                 top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by cohesion: lang, rank, phrase, a
    (its count), l and r (counts of its parts), n (words of the language), score.

    ``docs`` has strings ``lang`` and ``text``.  Phrases have 2 to ``longest``
    (at most 3) words, don't cross punctuation or line ends, and occur ``least``
    times or more.  A phrase is cut where its parts give the lowest score.  It is left
    out if one word extends it in a share of ``covered`` or more of its places.
    Ties go to the more frequent phrase, then to byte order.

    A null language counts as ``und``; null and empty texts have no words;
    repeated rows count each time.  A very long text is read in parts.  Without
    frequent phrases the result is empty.
    """
    if not 2 <= longest <= LONGEST:
        raise ValueError(f"phrases have 2 to {LONGEST} words")
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text is not null")
    counted = stored(phrase_counts(texts, (1, 2), least))
    empty = F.array().cast("array<long>")
    is_pair = F.contains("phrase", F.lit(" "))
    level = counted.where(~is_pair & (F.col("phrase") != "")).select("*", empty.alias("left"), empty.alias("right"))
    pairs = counted.where(is_pair)
    found = []
    for length in range(2, longest + 1):
        phrases = pairs if length == 2 else phrase_counts(texts, (length,), least, pair_filter(pairs))
        longer = stored(extended(phrases, level, length))
        if found:
            parts = F.explode(F.array(*[F.struct(F.col(f"{s}_part").alias("phrase"), F.col(f"{s}_n").alias("part_n"))
                                        for s in ("left", "right")]))
            hidden = longer.select("lang", "n", parts.alias("part")).where(F.col("n") >= covered * F.col("part.part_n"))
            found[-1] = found[-1].join(hidden.select("lang", "part.phrase").distinct(), ["lang", "phrase"], "left_anti")
        cuts = [F.struct(cohesion(F.col("n"), F.col("left")[k - 1], F.col("right")[length - k - 1]).alias("score"),
                         F.lit(k).alias("cut"), F.col("left")[k - 1].alias("l"), F.col("right")[length - k - 1].alias("r"))
                for k in range(1, length)]
        weakest = F.array_min(F.array(*cuts)) if len(cuts) > 1 else cuts[0]
        found.append(longer.select("lang", "phrase", F.col("n").alias("a"), weakest.alias("cut")))
        level = longer.select("lang", "phrase", "n", "left", "right")
    scored = found[0]
    for more in found[1:]:
        scored = scored.unionByName(more)
    scored = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # A language may hold most phrases: its parts are cut down before they meet.
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(PARTS))).orderBy(*order)
    best = scored.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    totals = counted.where("phrase = ''").select("lang", F.col("n").alias("total"))
    return (best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
            .where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score"))
