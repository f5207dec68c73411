"""Benchmark passages in training texts, found with spaced seeds.

A spaced seed hashes the words at fixed offsets and ignores the ones between,
so a passage with changed words still shares hashes with its original.  The
masks below meet every run of ``WINDOW`` words in which at most two words were
changed.  Hashes of both sides are joined, and each hit is verified: some run of
``WINDOW`` aligned words around it must agree in at least four words of five.

Shorter benchmark items have seeds of their own length, which leave out every
choice of words that the agreement allows to differ.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepulse.llm.shared import stored

WINDOW = 13
AGREEMENT = 0.8
MASKS = ((0, 1, 2, 4, 6, 7), (0, 1, 4, 5, 6, 7))
SPAN = 8
FILTER_BITS = 22
SEEDS = "id long, seed long, position int, total int, around array<int>"


@functools.cache
def word_letters() -> np.ndarray:
    """For each code point its lower-case form, or 0 outside words."""
    return np.fromiter((ord(c.lower()[0]) if (c := chr(k)).isalnum() else 0 for k in range(0x110000)), np.uint32, 0x110000)


@functools.cache
def unspaced() -> np.ndarray:
    """Whether a code point belongs to a script that puts no spaces between
    words: Thai to Lao, Burmese, Khmer, kana and Chinese characters."""
    found = np.zeros(0x110000, bool)
    for low, high in ((0x0E00, 0x0F00), (0x1000, 0x10A0), (0x1780, 0x1800), (0x3005, 0x3008), (0x3040, 0x3100),
                      (0x31F0, 0x3200), (0x3400, 0x4DC0), (0x4E00, 0xA000), (0xF900, 0xFB00), (0x20000, 0x32400)):
        found[low:high] = True
    return found


@functools.cache
def factors(count: int) -> np.ndarray:
    """Fixed odd 64-bit factors."""
    return np.random.default_rng(13).integers(1, 1 << 63, count, np.uint64) * np.uint64(2) + np.uint64(1)


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash for each word: runs of letters and digits, in lower case.
    In scripts without spaces between words each character is a word."""
    codes = np.frombuffer((text or "").encode("utf-32-le", "replace"), "<u4")
    letters = word_letters()[codes]
    inside, alone = letters != 0, unspaced()[codes]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | alone[1:] | alone[:-1]
    first = np.flatnonzero(starts[inside])
    letters = letters[inside].astype(np.uint64)
    lengths = np.diff(first, append=len(letters))
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    total = np.add.reduceat(letters * factors(64)[place & 63], first) if len(first) else letters
    total ^= total >> np.uint64(29)
    return total * np.uint64(0x9E3779B97F4A7C15)


def changes(length: int) -> int:
    """How many words of a passage may differ."""
    return length - math.ceil(AGREEMENT * length)


@functools.cache
def omissions(length: int) -> list[list[int]]:
    """Offsets to leave out of a short item's seeds: each choice of words that
    may differ is part of one of them."""
    parts = length if changes(length) < 2 else 5
    return [[k for k in range(length) if k * parts // length in left_out]
            for left_out in itertools.combinations(range(parts), changes(length))]


def short_seeds(words: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """For each of the omissions, the seed at each run of ``length`` words."""
    places = len(words) - length + 1
    if places < 1:
        return
    terms = [words[k:k + places] * factors(64)[k] for k in range(length)]
    total = np.sum(terms, axis=0, dtype=np.uint64)
    for number, left_out in enumerate(omissions(length)):
        seed = total + np.uint64(length << 8 | number)
        for k in left_out:
            seed -= terms[k]
        yield seed ^ (seed >> np.uint64(31))


def long_seeds(words: np.ndarray) -> Iterator[np.ndarray]:
    """For each mask, the seed at each position where it fits."""
    places = len(words) - SPAN + 1
    if places < 1:
        return
    for number, mask in enumerate(MASKS, 1):
        total = np.full(places, number, np.uint64)
        for k in mask:
            total += words[k:k + places] * factors(64)[k]
        yield total ^ (total >> np.uint64(31))


def item_seeds(words: np.ndarray) -> Iterator[tuple[int, np.ndarray, bool]]:
    """The seeds of a benchmark item, as in ``text_seeds``."""
    for found in short_seeds(words, len(words)) if 0 < len(words) < WINDOW else long_seeds(words):
        yield 0, found, False


def text_seeds(words: np.ndarray, lengths: Sequence[int]) -> Iterator[tuple[int, np.ndarray, bool]]:
    """The seeds of a text that items of ``WINDOW`` words or more and items of
    the given smaller ``lengths`` may share: the position of the first, the
    seeds, and whether sharing one is proof, so that a repeat adds nothing."""
    for found in long_seeds(words):
        yield 0, found, False
    for length in lengths:
        # Words beyond the text's ends count as changed.
        edge = changes(length)
        for found in short_seeds(np.pad(words, edge), length):
            yield -edge, found, edge < 2


def surroundings(words: np.ndarray, position: int) -> np.ndarray:
    """The short hashes of the ``WINDOW`` words before ``position`` and the
    ``WINDOW`` + ``SPAN`` from it on; 0 beyond the text's ends."""
    around = np.zeros(2 * WINDOW + SPAN, np.int32)
    low, high = max(0, position - WINDOW), min(len(words), position + WINDOW + SPAN)
    around[low - position + WINDOW:high - position + WINDOW] = (words[low:high] >> np.uint64(32)).astype(np.uint32).view(np.int32)
    return around


def agree(left: np.ndarray, right: np.ndarray, needed: int) -> bool:
    """Whether some run of ``needed`` aligned words agrees in four of five."""
    same = np.concatenate([[0], np.cumsum((left == right) & (left != 0))])
    return bool((same[needed:] - same[:-needed]).max(initial=0) >= AGREEMENT * needed)


def seeds(texts: DataFrame, key: str, wanted: bytes | None = None, lengths: Sequence[int] = ()) -> DataFrame:
    """Seed rows of every benchmark item or, with ``wanted``, of every text.
    ``wanted`` is a bit filter: seeds whose bit is off are left out.
    ``lengths`` are those of the items below ``WINDOW`` words."""
    shared = texts.sparkSession.sparkContext.broadcast(wanted) if wanted else None

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = np.unpackbits(np.frombuffer(shared.value, np.uint8), bitorder="little") if shared else None
        for batch in batches:
            rows = []
            for key_value, text in zip(batch["id"], batch["text"]):
                words = word_hashes(text)
                for first, found, certain in item_seeds(words) if bits is None else text_seeds(words, lengths):
                    places = np.arange(len(found)) if bits is None else np.flatnonzero(
                        bits[(found & np.uint64((1 << FILTER_BITS) - 1)).view(np.int64)])
                    if certain:
                        places = places[np.unique(found[places], return_index=True)[1]]
                    rows += [(key_value, int(found[p].view(np.int64)), first + p, len(words), surroundings(words, first + p))
                             for p in places]
                if len(rows) >= 10_000:
                    yield pd.DataFrame(rows, columns=["id", "seed", "position", "total", "around"])
                    rows = []
            yield pd.DataFrame(rows, columns=["id", "seed", "position", "total", "around"])

    return texts.select(F.col(key).cast("long").alias("id"), "text").mapInPandas(run, SEEDS)


def seed_filter(benchmark_seeds: DataFrame) -> bytes:
    """A filter of fixed size (half a megabyte) of the seeds that occur.  A
    benchmark that fills it only makes it let more seeds through."""
    low = F.col("seed").bitwiseAND((1 << FILTER_BITS) - 1)
    parts = (benchmark_seeds
             .select((low / 8).cast("int").alias("byte"), F.call_function("shiftleft", F.lit(1), (low % 8).cast("int")).alias("bit"))
             .groupBy("byte").agg(F.bit_or("bit").alias("bits")).toPandas())
    filled = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    filled[parts["byte"]] = parts["bits"]
    return filled.tobytes()


def contaminated(docs: DataFrame, benchmark: DataFrame, doc_key: str = "doc_id", item_key: str = "item_id",
                 least_words: int = 1) -> DataFrame:
    """The benchmark items that each text repeats: one row (doc_key, item_key)
    for each such pair, none for clean texts.

    Keys are integers and both sides have a string ``text``.  An item of fewer
    than ``WINDOW`` words must agree over its whole length, in four words of five
    too, so one of up to four words is found wherever its words occur in a row.
    Items of fewer than ``least_words`` words are left out.
    Items and texts that are null or have no words match nothing.
    """
    # Items that share a passage also share its seeds: each passage is verified once.
    passage = ["seed", "around", "total"]
    items = stored(seeds(benchmark.where(F.col(item_key).isNotNull()), item_key).where(F.col("total") >= least_words)
                   .select("id", *passage, F.xxhash64(*passage).alias("passage")))
    passages = items.dropDuplicates(["passage"]).select("passage", "seed", "total", F.col("around").alias("right"))
    lengths = [row.total for row in items.where(F.col("total") < WINDOW).select("total").distinct().collect()]
    # Stored, so that the verification runs in the Python workers that made the seeds.
    hits = stored(seeds(docs, doc_key, seed_filter(items), lengths)
                  .select(F.col("id").alias("doc"), "seed", F.col("around").alias("left")).join(passages, "seed"))

    @F.pandas_udf("boolean")
    def verified(left: pd.Series, right: pd.Series, total: pd.Series) -> pd.Series:
        return pd.Series([agree(a, b, min(WINDOW, n)) for a, b, n in zip(left, right, total)], dtype=bool)

    return (hits.where(verified("left", "right", "total")).select("doc", "passage").distinct()
            .join(items.select("passage", "id"), "passage")
            .select(F.col("doc").alias(doc_key), F.col("id").alias(item_key)).distinct())


def without_contaminated(docs: DataFrame, benchmark: DataFrame, doc_key: str = "doc_id", item_key: str = "item_id") -> DataFrame:
    """``docs`` without the texts that repeat a benchmark item."""
    found = contaminated(docs, benchmark, doc_key, item_key).select(doc_key).distinct()
    return docs.join(found, doc_key, "left_anti").select(docs.columns)
