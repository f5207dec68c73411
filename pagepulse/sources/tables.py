"""Readers for the input tables, each with its declared schema.

``root`` is a folder holding one Parquet dataset per table, named
``<table>.parquet``; a dataset may be a single file or a folder of parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagepulse import schema as S


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def table_glob(root: str, name: str) -> str:
    """A glob naming exactly one dataset.  A file stream accepts it whether
    the dataset is a single Parquet file or a folder of parts, while a
    plain file path is refused as a stream source."""
    path = table_path(root, name)
    return f"{path[:-1]}[{path[-1]}]"


def _read(spark: SparkSession, root: str, name: str, struct) -> DataFrame:
    return spark.read.schema(struct).parquet(table_path(root, name))


def read_page_creations(spark: SparkSession, root: str) -> DataFrame:
    """Flat page-creation deliveries (redeliveries and dirty rows included)."""
    return _read(spark, root, "page_creations", S.PAGE_CREATIONS)


def read_feed_frames(spark: SparkSession, root: str) -> DataFrame:
    """Raw captured feed frames, one row per capture (copies included)."""
    return _read(spark, root, "feed_frames", S.FEED_FRAMES)


def read_lookup_requests(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, root, "lookup_requests", S.LOOKUP_REQUESTS)


def read_known_pages(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, root, "known_pages", S.KNOWN_PAGES)


def read_stored_reports(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, root, "stored_reports", S.STORED_REPORTS)


def read_feed_captures(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, root, "feed_captures", S.FEED_CAPTURES)
