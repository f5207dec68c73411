"""Removal of passages that occur more than once, within or across texts.

A passage is any string of ``LENGTH`` bytes.  Ranking every position of every
text by prefix doubling would shuffle about a hundred times the size of the
texts.  Here Spark compares one position for each passage: that of the smallest
rank among its prefixes of ``PREFIX`` bytes.  These ranks are hashes, made by
doubling inside each text.  Copies of a passage always get the same prefix.

Neighbouring passages mostly share that position, and are handled as one block.
If a whole block occurs elsewhere, all its passages are repeated.  Where blocks
share a prefix but differ, one of each kind is cut into smaller blocks, whose
passages share a longer prefix, and these are compared in the same way, down to
single passages.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagepulse.llm.shared import stored

LENGTH = 200
PREFIX = 32
# Long texts are read in pieces of this many bytes.
PIECE = 1 << 20
# Most passages in a block, round by round after the first.
ROUNDS = (16, 4, 1)
# The passages from ``first`` to ``last``; ``home`` names the block of the first
# round that they belong to, ``position`` that of their smallest rank.
BLOCKS = "id long, home int, first int, last int, position int, prefix long, block long"
BLOCK_COLUMNS = [column.split()[0] for column in BLOCKS.split(", ")]


@functools.cache
def byte_ranks() -> np.ndarray:
    return np.random.default_rng(29).integers(0, 1 << 63, 256, np.uint64)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The ranks of strings from those of their first and second parts."""
    value = left * np.uint64(0x9E3779B97F4A7C15) + right
    return value ^ (value >> np.uint64(32))


def prefix_ranks(raw: np.ndarray) -> np.ndarray:
    """A rank for the ``PREFIX`` bytes at each position, by doubling."""
    rank = {1: byte_ranks()[raw]}
    size = 1
    while 2 * size <= PREFIX:
        rank[2 * size] = _joined(rank[size][:-size], rank[size][size:])
        size *= 2
    whole, done = rank[size], size
    while done < PREFIX:
        size = max(s for s in rank if s <= PREFIX - done)
        whole = _joined(whole[:len(whole) - size], rank[size][done:done + len(whole) - size])
        done += size
    return whole


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def blocks(raw: bytes) -> Iterator[tuple]:
    """The passages of a text in blocks (home, first, last, position, prefix,
    block): those of one block have the same position of smallest rank, whose
    prefix has the rank ``prefix``; ``block`` is a hash of all their bytes.  Of
    several positions with the smallest rank, the first one counts."""
    passages = len(raw) - LENGTH + 1
    codes = np.frombuffer(raw, np.uint8)
    for low in range(0, passages, PIECE):
        rank = prefix_ranks(codes[low:min(low + PIECE, passages) + LENGTH - 1])
        least = rank >> np.uint64(32) << np.uint64(32) | np.arange(len(rank), dtype=np.uint64)
        width, span = LENGTH - PREFIX + 1, 1
        while 2 * span <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        least = np.minimum(least[:len(least) - width + span], least[width - span:])
        starts = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
        positions = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        ends = np.r_[starts[1:], len(least)] - 1
        for first, last, position, prefix in zip((starts + low).tolist(), (ends + low).tolist(), (positions + low).tolist(),
                                                 rank[positions].view(np.int64).tolist()):
            yield first, first, last, position, prefix, signed(xxhash.xxh3_64_intdigest(raw[first:last + LENGTH]))


def smaller_blocks(raw: bytes, home: int, first: int, last: int, position: int, size: int) -> Iterator[tuple]:
    """The passages from ``first`` to ``last`` in blocks of at most ``size``.
    They are cut by their distance from ``position``, so copies are cut alike.
    ``raw`` holds the bytes from ``home`` on; ``prefix`` is now a hash of the
    bytes that all passages of a full block have in common."""
    for number in range((position - last) // size, (position - first) // size + 1):
        nearest = position - number * size
        common = raw[nearest - home:nearest - size + 1 + LENGTH - home]
        low, high = max(first, nearest - size + 1), min(last, nearest)
        yield (home, low, high, position, signed(xxhash.xxh3_64_intdigest(common, 1)),
               signed(xxhash.xxh3_64_intdigest(raw[low - home:high + LENGTH - home])))


def _rows(cut: Callable[..., Iterator[tuple]], *columns: str):
    """A function for ``mapInPandas``: the blocks that ``cut`` makes of each row."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, *values in zip(batch["id"], *(batch[c] for c in columns)):
                rows += [(key, *block) for block in cut(*values)]
                if len(rows) > 50_000:
                    yield pd.DataFrame(rows, columns=BLOCK_COLUMNS)
                    rows = []
            yield pd.DataFrame(rows, columns=BLOCK_COLUMNS)
    return run


def _compare(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Of blocks, the repeated ones, and one of each kind of those that share
    a prefix with a different block."""
    shared = found.groupBy("prefix").count().where("count > 1").select("prefix")
    found = stored(found.join(shared, "prefix"))
    kinds = stored(found.groupBy("prefix", "block").agg(
        F.count("*").alias("n"), F.min(F.struct("id", "home", "first", "last", "position")).alias("one")))
    repeated = found.join(kinds.where("n > 1").select("prefix", "block"), ["prefix", "block"])
    differing = kinds.groupBy("prefix").count().where("count > 1").select("prefix")
    return repeated.select("id", "first", "last"), kinds.join(differing, "prefix").select("one.*")


def _pressed(texts: pd.Series) -> pd.Series:
    """Texts in UTF-8 and compressed, to be moved between machines."""
    compress = zstandard.ZstdCompressor(level=1).compress
    return texts.map(lambda text: compress((text or "").encode("utf-8")))


def pressed(text: str) -> Column:
    return F.pandas_udf(_pressed, "binary")(text)


def unpressed(data: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(data)


def _with_bytes(texts: pd.Series, ranges: pd.Series) -> pd.Series:
    def one(text: bytes, found: list) -> list:
        raw = unpressed(text)
        return [{**r, "raw": raw[r["home"]:r["last"] + LENGTH]} for r in found]
    return pd.Series([one(t, r) for t, r in zip(texts, ranges)])


PIECES = "array<struct<home: int, first: int, last: int, position: int, raw: binary>>"


def repeated_ranges(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Where repeated passages start: id, first, last (byte offsets, both
    included).  Ranges of a text may touch or overlap."""
    texts = docs.where("text is not null").select(F.col(key).cast("long").alias("id"), "text")
    ranges, differing = _compare(texts.mapInPandas(_rows(lambda text: blocks(text.encode("utf-8")), "text"), BLOCKS))
    listed = differing.groupBy("id").agg(F.collect_list(F.struct("home", "first", "last", "position")).alias("ranges"))
    with_bytes = F.pandas_udf(_with_bytes, PIECES)
    pieces = stored(texts.select("id", pressed("text").alias("text")).join(listed, "id")
                    .select("id", F.inline(with_bytes("text", "ranges"))))
    still_open = pieces
    for size in ROUNDS:
        smaller = still_open.mapInPandas(
            _rows(functools.partial(smaller_blocks, size=size), "raw", "home", "first", "last", "position"), BLOCKS)
        repeated, differing = _compare(smaller)
        ranges = ranges.unionByName(repeated)
        still_open = differing.join(pieces.select("id", "home", "raw"), ["id", "home"])
    return ranges


def cut(raw: bytes, ranges: list) -> tuple[bytes, int]:
    """The bytes outside all passages that start in ``ranges``, and how many
    runs were cut."""
    kept, done, runs = [], 0, 0
    for r in sorted(ranges, key=lambda r: r["first"]):
        if r["first"] > done or not runs:
            kept.append(raw[done:r["first"]])
            runs += 1
        done = max(done, r["last"] + LENGTH)
    return b"".join(kept) + raw[done:], runs


def without_repeats(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """What is left of each text: ``key``, n_bytes (of the text in UTF-8),
    n_removed and n_spans (bytes and runs that repeated passages cover), and
    kept, the other bytes joined.

    Every copy of a passage is removed, also the first.  ``key`` is an integer
    and unique; a null text counts as empty.
    """
    ranges = (repeated_ranges(docs, key).groupBy("id")
              .agg(F.collect_list(F.struct("first", "last")).alias("ranges")))

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def remove(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        out = []
        for text, ranges in zip(texts, found):
            raw = unpressed(text)
            kept, runs = (raw, 0) if ranges is None else cut(raw, ranges)
            out.append((len(raw), len(raw) - len(kept), runs, kept))
        return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    texts = docs.select(F.col(key).cast("long").alias("id"), pressed("text").alias("text"))
    return (texts.join(ranges, "id", "left").select("id", remove("text", "ranges").alias("left"))
            .select(F.col("id").alias(key), "left.*"))
