"""Near-duplicate groups by SimHash fingerprints.

A 64-bit fingerprint sums up a text's word shingles.  Texts whose fingerprints
differ in few bits are linked, and linked texts form a group.  The search uses
a hash table for each half of the fingerprint: if two fingerprints differ in at
most four bits, one half differs in at most two, so the two Hamming balls of
radius one around those half values meet.  Every fingerprint is entered under
all values of its two balls, and only fingerprints that share an entry are
compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepulse.llm.components import connected_components
from pagepulse.llm.shared import stored

SEED = 42
MOST_BITS = 4
HALF = 32
# Entries of one table value that a task compares at once.
BLOCK = 1024
LINKS = "a long, b long, value long, block int"


def fingerprint(text: str | None, words_each: int) -> int:
    """The SimHash of a text as a signed 64-bit integer; 0 without words.

    Letters A-Z are lower-cased, words end at ASCII white space, and a text of
    fewer than ``words_each`` words is one shingle.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    starts = [0] + [e + 1 for e in ends[:-1]]
    hashes = [xxhash.xxh64_intdigest(joined[s:e], SEED)
              for s, e in zip(starts, ends[min(words_each, len(words)) - 1:])]
    total = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[k:k + (1 << 16)], "<u8")
        total += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(total * 2 > len(hashes), bitorder="little").view("<i8")[0])


def roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` items the smallest item that links lead to."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def links_within(values: np.ndarray, prints: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect, for every run of equal ``values``, the fingerprints
    within ``most`` bits of each other: one link for each that isn't the root
    of its group, never all pairs."""
    left, right = [], []
    rows = np.arange(len(values))
    step = 1
    while True:
        rows = rows[rows + step < len(values)]
        rows = rows[values[rows] == values[rows + step]]
        if not len(rows):
            break
        near = rows[np.bitwise_count(prints[rows] ^ prints[rows + step]) <= most]
        left.append(near)
        right.append(near + step)
        step += 1
    if not left:
        return prints[:0], prints[:0]
    root = roots(len(values), np.concatenate(left), np.concatenate(right))
    linked = np.flatnonzero(root != np.arange(len(values)))
    return prints[linked], prints[root[linked]]


def link_sorted(most: int):
    """A function for ``mapInPandas`` over rows sorted by table value.  Values
    with more than ``BLOCK`` entries are passed on in numbered blocks."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        values, prints = np.empty(0, np.int64), np.empty(0, np.uint64)
        block, open_value = 0, None

        def frame(a, b=None, value=None, number=None):
            return pd.DataFrame({"a": a.view(np.int64), "b": pd.array([None] * len(a), "Int64") if b is None else b.view(np.int64),
                                 "value": pd.array([value] * len(a), "Int64"), "block": pd.array([number] * len(a), "Int32")})

        for batch in _with_end(batches):
            if batch is not None:
                values = np.concatenate([values, batch["value"].to_numpy()])
                prints = np.concatenate([prints, batch["print"].to_numpy().view(np.uint64)])
            while len(values):
                # The last run may go on in the next batch.
                last = int(np.searchsorted(values, values[-1])) if batch is not None else len(values)
                starts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
                sizes = np.diff(np.r_[starts, len(values)])
                large = starts[(sizes > BLOCK) | (values[starts] == open_value)]
                if not len(large) or large[0] > 0:
                    end = min(last, int(large[0])) if len(large) else last
                    if not end:
                        break
                    a, b = links_within(values[:end], prints[:end], most)
                    if len(a):
                        yield frame(a, b)
                    open_value, block = None, 0
                else:
                    value, size = values[0], int(sizes[0])
                    end = min(size, BLOCK)
                    if end < BLOCK and batch is not None and size == len(values):
                        break
                    yield frame(prints[:end], None, int(value), block)
                    open_value, block = value, block + 1
                values, prints = values[end:], prints[end:]
    return run


def _with_end(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    yield from batches
    yield None


def fingerprint_links(prints: DataFrame, most: int = MOST_BITS) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``most`` bits.

    ``prints`` has one row for each distinct fingerprint, column ``print``.
    """
    if most > MOST_BITS:
        raise ValueError(f"the tables find pairs of at most {MOST_BITS} different bits")
    half = F.explode(F.array(
        F.shiftrightunsigned("print", HALF),
        F.col("print").bitwiseAND((1 << HALF) - 1).bitwiseOR(F.lit(1 << HALF))))
    balls = F.array(F.lit(0), *[F.lit(1 << bit) for bit in range(HALF)])
    entries = (prints.select("print", half.alias("half"))
               .select("print", "half", F.explode(balls).alias("flip"))
               .select("print", F.col("half").bitwiseXOR(F.col("flip")).alias("value")))
    found = stored(entries.repartition("value").sortWithinPartitions("value")
                   .mapInPandas(link_sorted(most), LINKS))
    crowded = found.where("value is not null")
    blocks = crowded.groupBy("value").agg(F.max("block").alias("last"))
    pairs = (crowded.join(blocks, "value")
             .select("value", F.col("a").alias("print"), "block",
                     F.explode(F.sequence(F.lit(0), F.col("last"))).alias("other"))
             .select("value", "print", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = links_within(np.zeros(len(rows), np.int64), rows["print"].to_numpy().view(np.uint64), most)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return (found.where("value is null").select("a", "b")
            .unionByName(pairs.groupBy("value", "i", "j").applyInPandas(compare, "a long, b long")))


def near_duplicates(docs: DataFrame, key: str = "doc_id", words_each: int = 4, most: int = MOST_BITS) -> DataFrame:
    """Each document's fingerprint (long) and group: ``key``, print, component.

    ``docs`` needs the integer ``key`` and a string ``text``; a null text has
    no words, like an empty one, and such texts form one group.  The component
    is the smallest key of the group, so a document without near-duplicates is
    its own.  Rows that repeat a key are kept.
    """
    @F.pandas_udf("long")
    def printed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, words_each) for t in texts], dtype="int64")

    hashed = stored(docs.select(F.col(key).alias("key"), printed("text").alias("print")))
    firsts = hashed.groupBy("print").agg(F.min("key").alias("first"))
    groups = connected_components(fingerprint_links(firsts.select("print"), most))
    named = firsts.join(groups, F.col("print") == F.col("node"), "left").select(
        "print", "first", F.coalesce("component", "print").alias("group"))
    smallest = named.groupBy("group").agg(F.min("first").alias("component"))
    # Most groups hold one fingerprint; the others take their group's smallest key.
    return (hashed.join(named.join(smallest, "group").select("print", "component"), "print")
            .select(F.col("key").alias(key), "print", "component"))
