"""Runs in ordered rows: sessions of user activity and gaps in a feed.

A user or a feed partition can hold a large share of all rows.  Each is
therefore cut into chunks (hours, or ranges of offsets) that tasks order on
their own; only one row for each end of a chunk is then ordered as a whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagepulse.session import materialize

SESSION_GAP = dt.timedelta(minutes=30)
CHUNK_OFFSETS = 1_000_000


def user_creation_sessions(events: DataFrame, gap: dt.timedelta = SESSION_GAP) -> DataFrame:
    """One row per session: a user's events with no pause longer than ``gap``,
    with the number of events, pages (domain and page id) and domains."""
    longest = gap // dt.timedelta(microseconds=1)
    in_hour = Window.partitionBy("user_id", "hour_start").orderBy("event_ts")
    pause = F.unix_micros("event_ts") - F.unix_micros(F.lag("event_ts").over(in_hour))
    # Pieces: runs without a long pause inside one hour.
    pieces = materialize(
        events.select("user_id", "hour_start", "event_ts", "domain", "page_id",
                      (pause > longest).cast("int").alias("breaks"))
        .withColumn("piece", F.coalesce(F.sum("breaks").over(in_hour), F.lit(0))))
    ends = pieces.groupBy("user_id", "hour_start", "piece").agg(
        F.min("event_ts").alias("first"), F.max("event_ts").alias("last"))
    of_user = Window.partitionBy("user_id").orderBy("first")
    before = F.lag("last").over(of_user)
    begins = before.isNull() | (F.unix_micros("first") - F.unix_micros(before) > longest)
    started = (ends.withColumn("begin", F.when(begins, F.col("first")))
               .withColumn("session_start", F.last("begin", ignorenulls=True).over(of_user))
               .select("user_id", "hour_start", "piece", "session_start"))
    return (pieces.join(started, ["user_id", "hour_start", "piece"])
            .groupBy("user_id", "session_start").agg(
                F.max("event_ts").alias("session_end"),
                F.count(F.lit(1)).alias("events"),
                F.countDistinct("domain", "page_id").alias("pages"),
                F.countDistinct("domain").alias("domains")))


def feed_gap_audit(captures: DataFrame, chunk: int = CHUNK_OFFSETS) -> DataFrame:
    """Every unbroken run of offsets that no capture session received, between
    the least and greatest received offset of its topic and partition.

    An offset received more than once counts by its earliest copy.  A gap
    between two sessions was caused by a reconnect.
    """
    feed = ["topic", "partition_no"]
    received = (captures.dropna(subset=[*feed, "topic_offset"])
                .groupBy(*feed, "topic_offset").agg(F.min(F.struct("received_at", "session_id")).alias("copy"))
                .select(*feed, F.floor(F.col("topic_offset") / chunk).alias("chunk"),
                        F.struct("topic_offset", "copy.*").alias("after")))
    inside = received.withColumn("before", F.lag("after").over(Window.partitionBy(*feed, "chunk").orderBy("after")))
    across = (received.groupBy(*feed, "chunk").agg(F.min("after").alias("after"), F.max("after").alias("last"))
              .withColumn("before", F.lag("last").over(Window.partitionBy(*feed).orderBy("chunk"))).drop("last"))
    lost = F.col("after.topic_offset") - F.col("before.topic_offset") - 1
    return inside.unionByName(across).where(lost > 0).select(
        *feed, (F.col("before.topic_offset") + 1).alias("first_lost"),
        (F.col("after.topic_offset") - 1).alias("last_lost"), lost.alias("lost"),
        F.col("before.received_at").alias("gap_start"), F.col("after.received_at").alias("gap_end"),
        (F.col("before.session_id") != F.col("after.session_id")).alias("reconnect"))
