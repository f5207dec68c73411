"""Readers for captured feed text and for flat records in other formats.

A captured feed file holds the server-sent-event text as received: frames
of LF-separated lines, each frame ended by a blank line.  Splitting the
files at blank lines gives one row per frame, in batch or as a stream of
new files, so the frame decoder works on files as it does on the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagepulse import schema as S

FRAME_SEPARATOR = "\n\n"


def _frames(df: DataFrame) -> DataFrame:
    """Drop the empty pieces left by runs of blank lines and label each
    frame with its file and its arrival time (the file's modification time)."""
    frames = df.where(F.length(F.regexp_replace("value", "\n", "")) > 0)
    return frames.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.regexp_replace("value", "^\n+", "").alias("frame"))


def read_feed_text(spark: SparkSession, path: str, streaming: bool = False,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """One row per frame of the captured feed files under ``path``."""
    if streaming:
        reader = spark.readStream.option("lineSep", FRAME_SEPARATOR)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return _frames(reader.text(path))
    return _frames(spark.read.option("lineSep", FRAME_SEPARATOR).text(path))


def with_frame_sequence(frames: DataFrame) -> DataFrame:
    """Give each frame a ``frame_seq`` derived from its file and text.

    The id is a hash, so a replayed file or micro-batch reproduces it, and
    two byte-identical frames of one file share it, as exact copies should.
    It orders redeliveries that arrive with the same time arbitrarily but
    always the same way.
    """
    return frames.withColumn("frame_seq", F.xxhash64("source_file", "frame")).select(
        "frame_seq", "received_at", "frame", "source_file")


# Formats flat page-creation records may arrive in; all read with the
# declared schema, never inferred.
RECORD_FORMATS = ("parquet", "json", "csv", "orc")


def load_records(spark: SparkSession, path: str, fmt: str = "parquet",
                 struct: T.StructType = S.PAGE_CREATIONS) -> DataFrame:
    """Flat page-creation records in any of ``RECORD_FORMATS``."""
    if fmt not in RECORD_FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; use one of {RECORD_FORMATS}")
    reader = spark.read.schema(struct).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    if fmt == "json":
        reader = reader.option("mode", "PERMISSIVE")
    return reader.load(path)
