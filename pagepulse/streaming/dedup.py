"""Streaming de-duplication: each message is emitted once per hour
bucket, as soon as its first valid copy arrives.

The keys already emitted are the emitted rows themselves, stored by event
date and batch.  A micro-batch keeps its earliest copy of each key, drops
keys emitted by earlier batches (reading only the dates the batch touches,
so even a copy days late is recognised) and writes the rest as its own
batch.  A replayed batch sees the same earlier batches and rewrites the
same rows, so nothing is emitted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagepulse import schema as S
from pagepulse.functions import time as TF
from pagepulse.operators.cleaning import passing_rows, with_event_parts
from pagepulse.plans.events import PASSING_ROWS_SQL, UTC_DATE_SQL, UTC_HOUR_SQL
from pagepulse.session import dataset_root, stream_checkpoint
from pagepulse.sinks import store
from pagepulse.sources.tables import table_glob
from pagepulse.streaming.runner import read_stream, run_foreach_batch

# The earliest-arriving copy wins; ties go to the least field values.
FIRST_ORDER = ["received_at", "page_title", "user_name", "domain", "page_id", "user_id",
               "user_is_bot", "event_ts"]

# Emitted rows as stored: the page event without its date, which is the
# leading partition column.
_STORED = T.StructType([f for f in S.PAGE_EVENTS.fields if f.name != "event_date"])
_DATE = [f for f in S.PAGE_EVENTS.fields if f.name == "event_date"]


def first_copies(records: DataFrame) -> DataFrame:
    """The earliest-arriving passing copy of each (hour_start, message_id)."""
    rows = passing_rows(records).withColumn("hour_start", TF.hour_start("event_ts"))
    first = rows.groupBy("hour_start", "message_id").agg(F.min(F.struct(*FIRST_ORDER)).alias("_f"))
    flat = first.select("message_id", "hour_start",
                        *[F.col("_f")[c].alias(c) for c in FIRST_ORDER if c != "received_at"])
    return with_event_parts(flat.drop("hour_start")).select(*S.PAGE_EVENT_COLUMNS)


def emit_new(batch: DataFrame, out: str, batch_id: int) -> None:
    """Write this micro-batch's first copies of keys no earlier batch emitted."""
    spark = batch.sparkSession
    candidates = first_copies(batch).persist()
    try:
        # Only the hour buckets of this batch can hold its keys: their dates
        # prune folders and the hours are pushed into the scan.
        hours = [r[0] for r in candidates.select("hour_start").distinct().collect()]
        if not hours:
            return
        dates = sorted({TF.to_utc(h).date() for h in hours})
        seen = store.read_batches(spark, out, _STORED, _DATE)
        seen = seen.where(F.col("event_date").isin(*[F.lit(d) for d in dates])
                          & F.col("hour_start").isin(*[TF.ts_lit(h) for h in hours])
                          & (F.col(store.BATCH_COL) < F.lit(batch_id)))
        fresh = candidates.join(seen.select("hour_start", "message_id"),
                                ["hour_start", "message_id"], "left_anti")
        store.write_batch(fresh.select(*S.PAGE_EVENT_COLUMNS), out, batch_id, ["event_date"],
                          sort_by=["hour_start", "message_id"])
    finally:
        candidates.unpersist()


def read_emitted(spark: SparkSession, out: str) -> DataFrame:
    """Every row the de-duplicating stream has emitted."""
    return store.read_batches(spark, out, _STORED, _DATE).select(*S.PAGE_EVENT_COLUMNS)


def start_dedup(spark: SparkSession, records_path: str, out: str, checkpoint: str,
                until_done: bool = True, max_files_per_trigger: int | None = None):
    """Run the de-duplicating stream over the record files under ``records_path``."""
    records = read_stream(spark, records_path, S.PAGE_CREATIONS, max_files_per_trigger)
    return run_foreach_batch(records, lambda df, batch_id: emit_new(df, out, batch_id),
                             checkpoint, "dedup", until_done)


def stream_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Run the de-duplicating stream over ``root``'s page creations and return its output."""
    out = dataset_root(spark, root) + "/stream_dedup"
    start_dedup(spark, table_glob(root, "page_creations"), out,
                stream_checkpoint(spark, root, "dedup"))
    return read_emitted(spark, out)


# Reference SQL (DuckDB): the earliest-arriving passing copy of each key.
STREAM_DEDUP_SQL = f"""
WITH passing AS ({PASSING_ROWS_SQL}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY hour_start, message_id
                     ORDER BY received_at, page_title, user_name, domain, page_id, user_id,
                              user_is_bot, event_ts) AS r FROM passing)
SELECT message_id, event_ts, hour_start, {UTC_DATE_SQL} AS event_date,
       CAST(day({UTC_DATE_SQL}) AS INTEGER) AS day, {UTC_HOUR_SQL} AS hour, domain, user_id,
       user_name, user_is_bot, page_id, page_title
FROM ranked WHERE r = 1"""
