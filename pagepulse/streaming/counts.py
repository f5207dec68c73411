"""Hourly counts kept current from a stream of page creations.

Each micro-batch (1) adds its records to an event store keyed like the
fact table, then (2) recounts only the hour buckets the batch touched,
reading those hours' dates alone, and (3) overwrites those hours in the
result table.  Redeliveries count once, no event is dropped for lateness
(a record 40 hours late just recounts its old hour), and a replayed batch
rewrites the same partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagepulse import schema as S
from pagepulse.functions import time as TF
from pagepulse.plans.events import CLEAN_EVENTS_CTE_SQL
from pagepulse.session import dataset_root, stream_checkpoint
from pagepulse.sinks import tables as ST
from pagepulse.sources.tables import table_glob
from pagepulse.streaming.runner import read_stream, run_foreach_batch

WINDOW_KEY = "window_hour"

COUNTS_STORED = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("domain", T.StringType()),
    T.StructField("num_messages", T.LongType()),
    T.StructField("created_by_bots", T.LongType()),
])


def recount_batch(batch: DataFrame, out: str, batch_id: int) -> None:
    """Fold one micro-batch of records into the stored hourly counts."""
    spark = batch.sparkSession
    ST.write_facts(batch, out, batch_id)
    # The hour buckets a batch touches span its event times: at most 24
    # per calendar day, a short list that becomes scan filters.  They are read
    # from the sorted files just written, so no copy of the batch is held.
    written = ST.read_facts(spark, out, batches=(batch_id, batch_id))
    hours = [r[0] for r in written.select("hour_start").distinct().collect()]
    if not hours:
        return
    facts = ST.read_facts_on_hours(spark, out, hours)
    counts = facts.groupBy("hour_start", "domain").agg(
        F.count(F.lit(1)).alias("num_messages"),
        F.count_if(F.col("user_is_bot")).alias("created_by_bots"))
    result = counts.select(
        F.col("hour_start").alias("window_start"),
        (F.col("hour_start") + F.make_dt_interval(F.lit(0), F.lit(1))).alias("window_end"),
        "domain", "num_messages", "created_by_bots",
        F.floor(F.unix_micros("hour_start") / TF.MICROS_PER_HOUR).cast("long").alias(WINDOW_KEY))
    (result.write.mode("overwrite")
           .option("partitionOverwriteMode", "dynamic")
           .partitionBy(WINDOW_KEY)
           .parquet(out + "/hourly_counts"))


def read_counts(spark: SparkSession, out: str) -> DataFrame:
    """The stored hourly counts (empty before the first batch)."""
    full = T.StructType(COUNTS_STORED.fields + [T.StructField(WINDOW_KEY, T.LongType())])
    try:
        return spark.read.schema(full).parquet(out + "/hourly_counts").select(
            *COUNTS_STORED.fieldNames())
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], COUNTS_STORED)
        raise


def start_hourly_counts(spark: SparkSession, records_path: str, out: str, checkpoint: str,
                        until_done: bool = True, max_files_per_trigger: int | None = None):
    """Run the hourly-count stream over the record files under ``records_path``."""
    records = read_stream(spark, records_path, S.PAGE_CREATIONS, max_files_per_trigger)
    return run_foreach_batch(records, lambda df, batch_id: recount_batch(df, out, batch_id),
                             checkpoint, "hourly_counts", until_done)


def _run(spark: SparkSession, root: str) -> str:
    out = dataset_root(spark, root) + "/stream_counts"
    start_hourly_counts(spark, table_glob(root, "page_creations"), out,
                        stream_checkpoint(spark, root, "hourly_counts"))
    return out


def stream_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Events per one-hour event-time window and domain, kept by a stream."""
    out = _run(spark, root)
    return read_counts(spark, out).select("window_start", "window_end", "domain", "num_messages")


def stream_bot_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bot events per one-hour window and domain, kept by the same stream."""
    out = _run(spark, root)
    return (read_counts(spark, out).where(F.col("created_by_bots") > 0)
            .select("window_start", "window_end", "domain", "created_by_bots"))


# Reference SQL (DuckDB): the final counts equal the hourly history.
STREAM_HOURLY_COUNTS_SQL = CLEAN_EVENTS_CTE_SQL + """
SELECT hour_start AS window_start, hour_start + INTERVAL 1 HOUR AS window_end, domain,
       count(*) AS num_messages
FROM clean GROUP BY hour_start, domain"""

STREAM_BOT_HOURLY_COUNTS_SQL = CLEAN_EVENTS_CTE_SQL + """
SELECT hour_start AS window_start, hour_start + INTERVAL 1 HOUR AS window_end, domain,
       count(*) AS created_by_bots
FROM clean WHERE user_is_bot GROUP BY hour_start, domain"""
