"""Low-latency hourly domain counts with an event-time watermark.

This view trades completeness for latency: an hour is emitted once the
watermark (the greatest event time seen, minus one hour) passes its end,
and records arriving later than that are dropped.  The complete counts are
those of the hourly report job and of ``counts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagepulse import schema as S
from pagepulse.functions import time as TF
from pagepulse.operators.cleaning import passing_rows
from pagepulse.session import dataset_root, stream_checkpoint
from pagepulse.sinks.store import BATCH_COL, read_batches, write_batch
from pagepulse.sources.tables import table_glob
from pagepulse.streaming.runner import read_stream

DEFAULT_DELAY = "1 hour"


def watermarked_counts(records: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Windowed counts of a record stream; redeliveries within the delay
    are dropped by key, and each window is emitted once, when it closes."""
    rows = (passing_rows(records)
            .withColumn("hour_start", TF.hour_start("event_ts"))
            .withWatermark("event_ts", delay)
            .dropDuplicatesWithinWatermark(["hour_start", "message_id"]))
    counts = rows.groupBy(F.window("event_ts", "1 hour"), "domain").agg(
        F.count(F.lit(1)).alias("num_messages"))
    return counts.select(F.col("window.start").alias("window_start"),
                         F.col("window.end").alias("window_end"), "domain", "num_messages")


def start_watermarked_counts(spark: SparkSession, records_path: str, out: str,
                             checkpoint: str, delay: str = DEFAULT_DELAY,
                             until_done: bool = True,
                             max_files_per_trigger: int | None = None):
    """Append closed windows to a Parquet folder; the file sink's log makes
    the output exactly-once across restarts."""
    records = read_stream(spark, records_path, S.PAGE_CREATIONS, max_files_per_trigger)
    writer = (watermarked_counts(records, delay).writeStream
              .queryName("watermarked_counts")
              .outputMode("append").format("parquet")
              .option("path", out).option("checkpointLocation", checkpoint))
    if until_done:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if until_done:
        query.awaitTermination()
    return query


CORRECTION_DELAY = "6 hours"
WINDOW_COUNTS = "window_start timestamp, window_end timestamp, domain string, num_messages long"


def start_corrected_counts(spark: SparkSession, records_path: str, out: str, checkpoint: str,
                           delay: str = CORRECTION_DELAY, until_done: bool = True,
                           max_files_per_trigger: int | None = None):
    """Hourly counts in update mode: a window's count is re-emitted each
    time late records change it, until the watermark passes it ``delay``
    after its end, mirroring how the hourly reports keep correcting an hour
    for six hours.  Each micro-batch stores the counts it changed under its
    own id, so a replayed one writes the same counts again."""
    records = read_stream(spark, records_path, S.PAGE_CREATIONS, max_files_per_trigger)
    writer = (watermarked_counts(records, delay).writeStream
              .queryName("corrected_counts").outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: write_batch(df, out, batch_id)))
    if until_done:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if until_done:
        query.awaitTermination()
    return query


def read_corrected_counts(spark: SparkSession, out: str) -> DataFrame:
    """The newest stored count of every window and domain."""
    updates = read_batches(spark, out, T.StructType.fromDDL(WINDOW_COUNTS))
    return updates.groupBy("window_start", "window_end", "domain").agg(
        F.max_by("num_messages", BATCH_COL).alias("num_messages"))


def watermarked_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Run the one-hour watermarked view over ``root``'s page creations and return it."""
    out = dataset_root(spark, root) + "/watermarked_counts"
    start_watermarked_counts(spark, table_glob(root, "page_creations"), out,
                             stream_checkpoint(spark, root, "watermarked_counts"))
    return spark.read.parquet(out)
