"""Mixing text sources to target weights.

Every source gets a target number of words.  Documents are ordered by a hash
of their key; a histogram of words over hash ranges shows in which range a
source reaches its target, and only that range is then looked at in detail.
The resulting hash thresholds select documents by a plain filter: nothing is
sorted, and the selection for a smaller target is part of that for a larger one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagepulse.llm.shared import stored, unused_name

HASH_BITS = 48
# Bits by which each look at the boundary narrows it: at most 65,536 sums a source.
STEP_BITS = 16
MOST_REPEATS = 3


def words_in(text: Column) -> Column:
    """Words of a text, which end at ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def key_hash(key: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.col(key)), 64 - HASH_BITS)


def share_targets(sizes: list[int], weights: list[float], most: float = MOST_REPEATS) -> list[float]:
    """Split the total of ``sizes`` by weight.  No share exceeds ``most``
    times its source's size; what is cut off goes to the others by weight."""
    targets = [0.0] * len(sizes)
    open_sources = [k for k in range(len(sizes)) if sizes[k] > 0]
    left = float(sum(sizes))
    while open_sources:
        per_weight = left / sum(weights[k] for k in open_sources)
        full = [k for k in open_sources if per_weight * weights[k] > most * sizes[k]]
        if not full:
            for k in open_sources:
                targets[k] = per_weight * weights[k]
            break
        for k in full:
            targets[k] = float(most * sizes[k])
            left -= targets[k]
            open_sources.remove(k)
    return targets


def _thresholds(measured: DataFrame, budgets: list[tuple[str | None, float]]) -> list[int]:
    """For each source the hash threshold below which its documents hold about
    ``budget`` words, to within half of the document at the boundary."""
    spark = measured.sparkSession
    state = [(source, 0, float(budget)) for source, budget in budgets]
    for shift in range(HASH_BITS - STEP_BITS, -1, -STEP_BITS):
        ranges = spark.createDataFrame(state, "name string, low long, budget double")
        # Of each source, only documents in the range of the boundary are counted.
        words = (measured.join(F.broadcast(ranges), F.col("source").eqNullSafe(F.col("name")))
                 .where(F.shiftright("hash", shift + STEP_BITS) == F.shiftright("low", shift + STEP_BITS))
                 .groupBy("source", "budget", F.shiftright("hash", shift).alias("bucket"))
                 .agg(F.sum("size").alias("words")))
        running = words.withColumn("reached", F.sum("words").over(Window.partitionBy("source").orderBy("bucket")))
        boundary = {row.source: row for row in (
            running.where("reached > budget").groupBy("source")
            .agg(F.min(F.struct("bucket", "words", "reached")).alias("first"))
            .select("source", "first.*").collect())}
        state = [(source, boundary[source].bucket << shift, budget - boundary[source].reached + boundary[source].words)
                 if source in boundary else (source, low if low else 1 << HASH_BITS, budget)
                 for source, low, budget in state]
    # The last step's boundary is one hash: take it if that comes closer.
    return [low + (source in boundary and budget > boundary[source].words / 2) for source, low, budget in state]


def mix(docs: DataFrame, key: str = "doc_id", weights: tuple[float, ...] = (1.0, 2.0, 3.0),
        most: int = MOST_REPEATS, column: str = "mix") -> DataFrame:
    """``docs`` with a struct ``column``: size (words), source_size, target (words
    wanted from the source) and repeats (how often the mix takes the document).
    A column of that name is replaced.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    as many words as there are; none gives more than ``most`` times its size.
    Documents are taken whole, 0 to ``most`` times.  A source without words has
    target 0 and its documents are not taken.  The driver holds one row for
    each source.  Runs over the same keys agree; rows that repeat a key are
    taken or left together.
    """
    measured = stored(docs.select("source", words_in(F.col("text")).alias("size"), key_hash(key).alias("hash")))
    sizes = {row.source: row.size for row in measured.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    sources = sorted(sizes, key=lambda name: (name is None, name or ""))
    targets = share_targets([sizes[s] for s in sources], [weights[k % len(weights)] for k in range(len(sources))], most)
    whole = [min(most, int(target // sizes[s])) if sizes[s] else 0 for s, target in zip(sources, targets)]
    rest = [max(0.0, target - times * sizes[s]) for s, target, times in zip(sources, targets, whole)]
    limits = _thresholds(measured, list(zip(sources, rest))) if sources else []
    limits = [limit if left > 0 else 0 for limit, left in zip(limits, rest)]
    plan = docs.sparkSession.createDataFrame(
        [(s, sizes[s], float(t), w, limit) for s, t, w, limit in zip(sources, targets, whole, limits)],
        "name string, source_size long, target double, whole int, threshold long")
    packed = docs.select(F.struct(*[c for c in docs.columns if c.lower() != column.lower()]).alias("row"), "source", words_in(F.col("text")).alias("size"),
                         key_hash(key).alias("hash"))
    repeats = F.least(F.lit(most), F.col("whole") + (F.col("hash") < F.col("threshold")).cast("int"))
    return (packed.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("name")))
            .select("row.*", F.struct("size", "source_size", "target", repeats.alias("repeats")).alias(column)))


def mixed_documents(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """The mix itself: every taken document with all its columns, as many
    times as it is taken."""
    plan = unused_name(docs, "mix")
    return (mix(docs, key, column=plan).where(F.col(plan).repeats > 0)
            .withColumn(plan, F.explode(F.sequence(F.lit(1), F.col(plan).repeats))).select(docs.columns))
