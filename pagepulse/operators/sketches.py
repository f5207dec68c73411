"""Approximate answers for dashboards.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``): each task
builds one sketch per group and only sketches are shuffled, at most
2^(lg_k - 1) bytes each however many rows a group holds.  Small groups stay
in the sketch's exact list mode, so a domain with 20 pages is not off by
one; large ones have a relative standard error of about 1.04 / sqrt(2^lg_k),
0.8% at the default, far inside the 5% the dashboards accept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagepulse.functions.time import MICROS_PER_HOUR

# Log2 of the number of sketch buckets.
SKETCH_LG_K = 14
DEFAULT_SHARE = 0.01


def _estimate(col: str, lg_k: int):
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def approx_domain_page_counts(events: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    return events.groupBy("domain").agg(_estimate("page_id", lg_k).alias("est_articles"))


def approx_active_users_per_hour(events: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    return events.groupBy("hour_start").agg(_estimate("user_id", lg_k).alias("est_users"))


def heavy_hitter_users(events: DataFrame, share: float = DEFAULT_SHARE) -> DataFrame:
    """Users with at least ``share`` of all events.

    Per-user counts are combined map-side, so even a user holding a third of
    all rows costs one partial count per partition.  The threshold comes
    from a one-row total joined as a broadcast; the counts reported are
    exact, inside any error bound a sketch would allow.
    """
    per_user = events.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    total = per_user.agg(F.sum("n").alias("total")).withColumn("_k", F.lit(1))
    flagged = (per_user.withColumn("_k", F.lit(1))
               .join(F.broadcast(total), "_k")
               .where(F.col("n") >= F.lit(share) * F.col("total")))
    return flagged.select("user_id", F.col("n").cast("double").alias("est_events"))


def hourly_user_summaries(events: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """A sketch of the active users of each hour: hour_start, users."""
    return events.groupBy("hour_start").agg(F.hll_sketch_agg("user_id", lg_k).alias("users"))


def active_users_in_ranges(summaries: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Distinct users of the last ``lengths`` hours at the end of every hour in
    ``summaries``, from the hours' sketches alone: range_start, range_end, est_users.

    Users counted twice in merged sketches count once.  So a range is the union of
    two overlapping blocks whose hours are a power of two, and blocks of each size
    are unions of two of half that size: each hour costs a few unions for each
    length, not one for every hour in it.  One task merges the blocks; it reads one
    sketch of bounded size for each hour of the history.
    """
    def union(a, b):
        return F.coalesce(F.hll_union(a, b), a, b)

    number = F.floor(F.unix_micros("hour_start") / MICROS_PER_HOUR)
    span = summaries.agg(F.min(number).alias("low"), F.max(number).alias("high"))
    # Hours without events have no sketch, but blocks start there too.
    hours = span.select(F.explode(F.sequence(F.col("low") - max(lengths) + 1, "high")).alias("number")).where("low is not null")
    blocks = hours.join(summaries.select(number.alias("number"), "users"), "number", "left").withColumn("block_0", F.col("users"))
    order = Window.orderBy("number")
    for level in range(1, max(lengths).bit_length()):
        half = F.col(f"block_{level - 1}")
        blocks = blocks.withColumn(f"block_{level}", union(half, F.lead(half, 1 << (level - 1)).over(order)))
    ranges = []
    for length in lengths:
        level = length.bit_length() - 1
        block = F.col(f"block_{level}")
        first, second = (F.lag(block, back).over(order) for back in (length - 1, (1 << level) - 1))
        ranges.append(F.struct(F.lit(length).alias("length"), union(first, second).alias("users")))
    end = (F.col("number") + 1) * MICROS_PER_HOUR
    return (blocks.select("number", F.col("users").isNotNull().alias("present"), F.array(*ranges).alias("ranges")).where("present")
            .select("number", F.explode("ranges").alias("range"))
            .select(F.timestamp_micros(end - F.col("range.length") * MICROS_PER_HOUR).alias("range_start"),
                    F.timestamp_micros(end).alias("range_end"),
                    F.hll_sketch_estimate("range.users").cast("double").alias("est_users")))
