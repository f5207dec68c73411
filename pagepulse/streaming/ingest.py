"""Continuous feed ingest: captured frames in, six tables and the
quarantine out, one idempotent write per micro-batch."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pagepulse import schema as S
from pagepulse.plans.feed import INGEST_FEED_BATCH_SQL, ingest_frames
from pagepulse.plans.refresh import refresh_from_store
from pagepulse.session import dataset_root, stream_checkpoint
from pagepulse.sinks import tables as ST
from pagepulse.sources.feed import read_feed_text, with_frame_sequence
from pagepulse.sources.tables import table_glob
from pagepulse.streaming.runner import read_stream, run_foreach_batch


def _batch_handler(out: str, reports_out: str | None = None,
                   clock: Callable[[], dt.datetime] | None = None, merge_every: int | None = None):
    def handle(df: DataFrame, batch_id: int) -> None:
        ingest_frames(df, out, batch_id)
        # A batch that is run again after its merge has the same rows, so the
        # merged ones stay right.
        if merge_every and (batch_id + 1) % merge_every == 0:
            ST.merge_batches(df.sparkSession, out, batch_id)
        if reports_out is not None:
            as_of = clock() if clock else dt.datetime.now(dt.timezone.utc)
            refresh_from_store(df.sparkSession, out, as_of, reports_out)
    return handle


def start_feed_ingest(spark: SparkSession, frames_path: str, out: str, checkpoint: str,
                      until_done: bool = True, max_files_per_trigger: int | None = None,
                      reports_out: str | None = None,
                      clock: Callable[[], dt.datetime] | None = None,
                      merge_every: int | None = None):
    """Stream the frames under ``frames_path`` into the tables under ``out``.

    Every micro-batch decodes its frames once and writes the fact table,
    the five lookup tables and the quarantine as batch ``batch_id``.  No
    watermark is used: a frame is ingested however late its event time.
    A new checkpoint must come with a new ``out``, since batch ids restart.

    With ``reports_out`` the hourly reports are refreshed from the stored
    facts after each micro-batch, for the run time ``clock()`` (default: the
    wall clock).  The refresh overwrites whole windows, so running it more
    often than hourly only makes the reports fresher.

    With ``merge_every`` the stored batches are merged after every so many, which
    bounds the folders a reader opens.  Without it, run
    ``sinks.tables.merge_batches`` from time to time; the stream can stay up.
    """
    frames = read_stream(spark, frames_path, S.FEED_FRAMES, max_files_per_trigger)
    return run_foreach_batch(frames, _batch_handler(out, reports_out, clock, merge_every),
                             checkpoint, "feed_ingest", until_done)


def start_feed_text_ingest(spark: SparkSession, capture_path: str, out: str, checkpoint: str,
                           until_done: bool = True, max_files_per_trigger: int | None = None,
                           merge_every: int | None = None):
    """Stream captured feed text files (frames separated by blank lines)
    into the same tables as ``start_feed_ingest``."""
    frames = with_frame_sequence(
        read_feed_text(spark, capture_path, streaming=True,
                       max_files_per_trigger=max_files_per_trigger))
    return run_foreach_batch(frames, _batch_handler(out, merge_every=merge_every),
                             checkpoint, "feed_text_ingest", until_done)


def ingest_feed_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run the ingest stream over all captured frames of ``root`` and
    return the resulting fact table."""
    out = dataset_root(spark, root) + "/feed_stream"
    checkpoint = stream_checkpoint(spark, root, "feed_ingest")
    start_feed_ingest(spark, table_glob(root, "feed_frames"), out, checkpoint)
    return ST.read_facts(spark, out)


# Reference SQL (DuckDB): once all input is processed the stream's fact
# table equals the batch ingest's.
INGEST_FEED_STREAM_SQL = INGEST_FEED_BATCH_SQL
