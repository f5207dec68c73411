"""Sessions of user activity, reported as they end.

A session is over when the watermark (the greatest event time seen, less a
delay) has passed its last event by more than the allowed pause.  Spark keeps
only the open sessions, each as a few numbers and a sketch of fixed size, so a
bot that creates pages for days needs no more memory than anyone else.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse import schema as S
from pagepulse.functions import time as TF
from pagepulse.operators.cleaning import passing_rows
from pagepulse.operators.sessions import SESSION_GAP
from pagepulse.session import dataset_root, stream_checkpoint
from pagepulse.sources.tables import table_glob
from pagepulse.streaming.runner import append_to_folder, read_stream

DEFAULT_DELAY = "1 hour"
PAGES_ERROR = 0.02


def ended_sessions(records: DataFrame, gap: dt.timedelta = SESSION_GAP, delay: str = DEFAULT_DELAY) -> DataFrame:
    """One row for each ended session of a record stream: events of a user with
    no pause longer than ``gap``.

    Redeliveries within the delay are dropped by key, and records later than the
    delay are left out.  ``pages`` is a sketch's estimate with a relative error of
    about ``PAGES_ERROR``, exact in practice for sessions of a few pages.
    """
    # Spark's session windows end before their gap is over; a pause of exactly ``gap`` belongs to the session.
    longest = gap // dt.timedelta(microseconds=1)
    events = (passing_rows(records)
              .withColumn("hour_start", TF.hour_start("event_ts"))
              .withWatermark("event_ts", delay)
              .dropDuplicatesWithinWatermark(["hour_start", "message_id"]))
    return (events.groupBy("user_id", F.session_window("event_ts", f"{longest + 1} microseconds"))
            .agg(F.min("event_ts").alias("session_start"), F.max("event_ts").alias("session_end"),
                 F.count(F.lit(1)).alias("events"),
                 F.approx_count_distinct(F.struct("domain", "page_id"), PAGES_ERROR).alias("pages"))
            .drop("session_window"))


def start_live_sessions(spark: SparkSession, records_path: str, out: str, checkpoint: str,
                        gap: dt.timedelta = SESSION_GAP, delay: str = DEFAULT_DELAY, until_done: bool = True,
                        max_files_per_trigger: int | None = None):
    """Append each session to a Parquet folder when it ends, once, also across restarts."""
    records = read_stream(spark, records_path, S.PAGE_CREATIONS, max_files_per_trigger)
    return append_to_folder(ended_sessions(records, gap, delay), out, checkpoint, "live_sessions", until_done)


def live_user_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Run the session stream over ``root``'s page creations and return the
    sessions that have ended: user_id, session_start, session_end, events, pages."""
    out = dataset_root(spark, root) + "/live_user_sessions"
    start_live_sessions(spark, table_glob(root, "page_creations"), out, stream_checkpoint(spark, root, "live_user_sessions"))
    return spark.read.parquet(out)
