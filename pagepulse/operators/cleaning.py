"""Cleaning and de-duplication of page-creation records.

A record is kept when all eight event fields are present and its domain
does not start with an excluded prefix.  Redeliveries and repeated rows
collapse to one event per (hour bucket, message id); the copy that arrived
last wins, so a replay of the same input always yields the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagepulse.functions import time as TF
from pagepulse.schema import EVENT_FIELDS, PAGE_EVENT_COLUMNS

# Domains starting with any of these are dropped at ingestion.  The match is
# a plain, case-sensitive character prefix: "rue..." goes, "RU..." stays.
DEFAULT_EXCLUDED_PREFIXES = ("ru",)

# Order that picks the surviving copy of a redelivered event: the latest
# arrival, then the greatest value of each field in turn.
ARRIVAL_ORDER = ["received_at", "page_title", "user_name", "domain", "page_id",
                 "user_id", "user_is_bot", "event_ts"]


def domain_allowed(prefixes: Sequence[str] = DEFAULT_EXCLUDED_PREFIXES) -> Column:
    cond = F.col("domain").isNotNull()
    for prefix in prefixes:
        cond = cond & ~F.col("domain").startswith(prefix)
    return cond


def exclude_domain_prefix(df: DataFrame,
                          prefixes: Sequence[str] = DEFAULT_EXCLUDED_PREFIXES) -> DataFrame:
    """Rows whose domain is present and starts with none of ``prefixes``.

    Multiplicity is kept: exact repeats stay repeated.
    """
    return df.where(domain_allowed(prefixes))


def complete(fields: Sequence[str] = EVENT_FIELDS) -> Column:
    cond = F.lit(True)
    for name in fields:
        cond = cond & F.col(name).isNotNull()
    return cond


def drop_incomplete_events(df: DataFrame, fields: Sequence[str] = EVENT_FIELDS) -> DataFrame:
    """Rows carrying every required field; empty strings count as present."""
    return df.where(complete(fields))


def passing_rows(records: DataFrame,
                 prefixes: Sequence[str] = DEFAULT_EXCLUDED_PREFIXES) -> DataFrame:
    """Deliveries that pass both filters, duplicates still included."""
    return records.where(complete() & domain_allowed(prefixes))


def with_event_parts(df: DataFrame) -> DataFrame:
    """Add the UTC hour bucket, date, day of month and hour of day."""
    return (df.withColumn("hour_start", TF.hour_start("event_ts"))
              .withColumn("event_date", TF.utc_date("event_ts"))
              .withColumn("day", TF.utc_day_of_month("event_ts"))
              .withColumn("hour", TF.utc_hour("event_ts")))


def within(df: DataFrame, lo, hi, column: str = "event_ts") -> DataFrame:
    """Rows with ``lo <= column < hi``; a plain range Parquet can skip on."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(column) >= TF.ts_lit(lo))
    if hi is not None:
        cond = cond & (F.col(column) < TF.ts_lit(hi))
    return df.where(cond)


def load_page_events(records: DataFrame,
                     prefixes: Sequence[str] = DEFAULT_EXCLUDED_PREFIXES,
                     lo=None, hi=None, keep_arrival: bool = False) -> DataFrame:
    """Clean, typed, de-duplicated page events: one row per
    (hour_start, message_id).

    ``lo``/``hi`` (whole UTC hours) restrict the events before the
    de-duplication; because a group never spans two hour buckets this equals
    filtering the result on ``hour_start``, but it reaches the Parquet scan.
    ``keep_arrival`` adds ``arrived_at``, the earliest arrival of the event.
    """
    rows = passing_rows(records, prefixes)
    if lo is not None or hi is not None:
        rows = within(rows, lo, hi)
    rows = rows.withColumn("hour_start", TF.hour_start("event_ts"))
    aggs = [F.max(F.struct(*ARRIVAL_ORDER)).alias("w")]
    if keep_arrival:
        aggs.append(F.min("received_at").alias("arrived_at"))
    grouped = rows.groupBy("hour_start", "message_id").agg(*aggs)
    out = grouped.select(
        "message_id", "hour_start",
        *[F.col("w")[c].alias(c) for c in ARRIVAL_ORDER if c != "received_at"],
        *(["arrived_at"] if keep_arrival else []),
    )
    out = (out.withColumn("event_date", TF.utc_date("event_ts"))
              .withColumn("day", TF.utc_day_of_month("event_ts"))
              .withColumn("hour", TF.utc_hour("event_ts")))
    return out.select(*PAGE_EVENT_COLUMNS, *(["arrived_at"] if keep_arrival else []))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   values: Sequence[str]) -> DataFrame:
    """Last write wins: for each key, the values of the row greatest in
    ``order`` (compared field by field).  Runs as a partial aggregate on each
    partition before the shuffle, so a hot key is combined map-side."""
    struct_fields = list(order) + [v for v in values if v not in order]
    agg = df.groupBy(*keys).agg(F.max(F.struct(*struct_fields)).alias("_w"))
    return agg.select(*keys, *[F.col("_w")[v].alias(v) for v in values])
