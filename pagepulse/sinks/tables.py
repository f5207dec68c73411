"""The event fact table and its five lookup tables on storage.

All six are batch-partitioned (see ``store``): every batch writes its own
partitions, and reading applies the table's key rule across batches.  So
one batch run and any number of streaming micro-batches, replays included,
read back as the same table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagepulse import schema as S
from pagepulse.functions import time as TF
from pagepulse.operators import tables as LT
from pagepulse.operators.cleaning import latest_per_key, passing_rows
from pagepulse.sinks import store

FACTS = "event_fact_table"
DOMAINS = "domains"
USER_PAGES = "user_pages"
DOMAIN_PAGES = "domain_pages"
PAGE_TITLES = "page_titles"
USER_HOUR = "user_hour"
USER_PAGES_BY_DOMAIN = "user_pages_by_domain"
QUARANTINE = "quarantine"

# Order deciding which copy of an event is kept: the latest arrival, then
# the latest frame (null for flat records), then the greatest field values.
FACT_ORDER = ["received_at", "frame_seq", "page_title", "user_name", "domain", "page_id",
              "user_id", "user_is_bot", "event_ts"]


FACT_STORED = T.StructType(
    [f for f in S.PAGE_EVENTS.fields if f.name != "event_date"]
    + [T.StructField("received_at", T.TimestampType()), T.StructField("frame_seq", T.LongType())])
DATE_PART = T.StructField("event_date", T.DateType())

LOOKUP_STORED = {
    DOMAINS: T.StructType([T.StructField("domain", T.StringType())]),
    DOMAIN_PAGES: T.StructType([T.StructField("domain", T.StringType()),
                                T.StructField("page_id", T.LongType())]),
    USER_PAGES: T.StructType([T.StructField("user_id", T.LongType()),
                              T.StructField("page_id", T.LongType()),
                              T.StructField("page_title", T.StringType()),
                              T.StructField("event_ts", T.TimestampType()),
                              T.StructField("message_id", T.StringType()),
                              T.StructField("received_at", T.TimestampType())]),
    PAGE_TITLES: T.StructType([T.StructField("page_id", T.LongType()),
                               T.StructField("page_title", T.StringType()),
                               T.StructField("event_ts", T.TimestampType()),
                               T.StructField("message_id", T.StringType()),
                               T.StructField("received_at", T.TimestampType())]),
    USER_HOUR: T.StructType([T.StructField("hour", T.IntegerType()),
                             T.StructField("user_id", T.LongType()),
                             T.StructField("message_id", T.StringType()),
                             T.StructField("user_name", T.StringType()),
                             T.StructField("event_ts", T.TimestampType()),
                             T.StructField("received_at", T.TimestampType())]),
}

LOOKUP_STORED[USER_PAGES_BY_DOMAIN] = T.StructType(
    [T.StructField("domain", T.StringType()), *LOOKUP_STORED[USER_PAGES].fields])

QUARANTINE_STORED = T.StructType([
    T.StructField("frame_seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("reason", T.StringType()),
    T.StructField("frame", T.StringType()),
])


def table_dir(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def stored_rows(spark: SparkSession, root: str, name: str, struct: T.StructType,
                parts: Sequence[T.StructField] = (), batches: tuple[int, int] | None = None) -> DataFrame:
    """The rows of a table as stored: of all current batches, or of those in
    ``batches`` (first and last).  Both are partition filters."""
    rows = store.read_batches(spark, table_dir(root, name), struct, parts)
    if batches:
        return rows.where(F.col(store.BATCH_COL).between(*batches))
    return rows.where(store.current_batches(store.merged_upto(spark, root)))


def _merge(rows: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str],
           only: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """The last write of each key of the stored ``rows`` that ``only`` keeps.  A
    batch has each key once, so a table of one batch is read as it is.  ``only``
    can read other tables, whose files are no batches."""
    if store.one_batch(rows):
        return only(rows).select(*keys, *values)
    return latest_per_key(only(rows), keys, order, values)


# ---------------------------------------------------------------- facts

def fact_rows(records: DataFrame) -> DataFrame:
    """One stored fact row per (hour_start, message_id) of a batch of clean
    records, keeping the ordering columns for merging with other batches."""
    rows = passing_rows(records)
    if "frame_seq" not in rows.columns:
        rows = rows.withColumn("frame_seq", F.lit(None).cast("long"))
    if "hour_start" not in rows.columns:
        rows = rows.withColumn("hour_start", TF.hour_start("event_ts"))
    # The hour gives the date.  With the date first, the rows leave the aggregate in
    # the order of the files and are not sorted again to be written.
    reduced = latest_per_key(rows.withColumn("event_date", TF.utc_date("hour_start")),
                             ["event_date", "hour_start", "message_id"], FACT_ORDER, FACT_ORDER)
    return (reduced.withColumn("day", TF.utc_day_of_month("event_ts"))
                   .withColumn("hour", TF.utc_hour("event_ts")))


def facts_in_ranges(records: DataFrame) -> DataFrame:
    """The stored fact rows, with a range of the key in each partition.  A range
    holds all copies of its keys, so one shuffle serves both the choice of the
    copy to keep and the order of the files."""
    rows = (passing_rows(records).withColumn("hour_start", TF.hour_start("event_ts"))
            .repartitionByRange("hour_start", "message_id"))
    return fact_rows(rows).select(*FACT_STORED.fieldNames(), "event_date")


def write_facts(records: DataFrame, root: str, batch_id: int, replace_all: bool = False) -> None:
    store.write_batch(facts_in_ranges(records), table_dir(root, FACTS), batch_id, ["event_date"],
                      sort_by=["hour_start", "message_id"], replace_all=replace_all, in_ranges=True)


def read_facts(spark: SparkSession, root: str, lo=None, hi=None,
               keep_order: bool = False, batches: tuple[int, int] | None = None) -> DataFrame:
    """The fact table as page events, optionally limited to hour buckets in
    ``[lo, hi)``.  The bounds are stated on the date partition (pruning the
    scan to those dates' folders) and on ``hour_start`` (a grouping key, so
    the filter runs before the merge of batches)."""
    df = stored_rows(spark, root, FACTS, FACT_STORED, [DATE_PART], batches)
    if lo is not None:
        lo_ts = TF.to_utc(lo)
        df = df.where((F.col("event_date") >= F.lit(lo_ts.date()))
                      & (F.col("hour_start") >= TF.ts_lit(lo_ts)))
    if hi is not None:
        hi_ts = TF.to_utc(hi)
        last_day = (hi_ts - dt.timedelta(microseconds=1)).date()
        df = df.where((F.col("event_date") <= F.lit(last_day))
                      & (F.col("hour_start") < TF.ts_lit(hi_ts)))
    values = [c for c in FACT_ORDER] + ["day", "hour", "event_date"]
    merged = _merge(df, ["hour_start", "message_id"], FACT_ORDER, values)
    cols = S.PAGE_EVENT_COLUMNS + (["received_at", "frame_seq"] if keep_order else [])
    return merged.select(*cols)


def read_facts_on_hours(spark: SparkSession, root: str, hours) -> DataFrame:
    """The fact table restricted to the given hour buckets.  Their dates
    become a partition filter and the hours an ``IN`` filter pushed into
    the Parquet scan, where files sorted by hour let row groups of other
    hours be skipped."""
    hours = sorted({TF.to_utc(h) for h in hours})
    dates = sorted({h.date() for h in hours})
    df = stored_rows(spark, root, FACTS, FACT_STORED, [DATE_PART])
    df = df.where(F.col("event_date").isin(*[F.lit(d) for d in dates])
                  & F.col("hour_start").isin(*[TF.ts_lit(h) for h in hours]))
    values = [c for c in FACT_ORDER] + ["day", "hour", "event_date"]
    merged = _merge(df, ["hour_start", "message_id"], FACT_ORDER, values)
    return merged.select(*S.PAGE_EVENT_COLUMNS)


def scan_stored_hour(spark: SparkSession, root: str, hour_start) -> DataFrame:
    """The stored events of one hour bucket; reads one date's folders."""
    start = TF.floor_hour(hour_start)
    return read_facts(spark, root, start, start + TF.HOUR)


# --------------------------------------------------------------- lookups

def lookup_rows(records: DataFrame, name: str) -> DataFrame:
    """The rows batch ``records`` contributes to lookup table ``name``."""
    builders = {
        DOMAINS: lambda r: LT.domains_table(r),
        DOMAIN_PAGES: lambda r: LT.domain_pages_table(r),
        USER_PAGES: lambda r: LT.user_pages_table(r, with_order=True),
        PAGE_TITLES: lambda r: LT.page_titles_table(r, with_order=True),
        USER_HOUR: lambda r: LT.user_hour_table(r, with_order=True),
        USER_PAGES_BY_DOMAIN: lambda r: LT.user_pages_by_domain(r, with_order=True),
    }
    return builders[name](records).select(*LOOKUP_STORED[name].fieldNames())


# Columns each lookup table is searched by, used to order its files.
LOOKUP_KEYS = {
    DOMAINS: ["domain"],
    DOMAIN_PAGES: ["domain", "page_id"],
    USER_PAGES: ["user_id", "page_id"],
    PAGE_TITLES: ["page_id"],
    USER_HOUR: ["hour", "user_id"],
    USER_PAGES_BY_DOMAIN: ["domain", "user_id", "page_id"],
}


def write_lookup(records: DataFrame, root: str, name: str, batch_id: int, replace_all: bool = False) -> None:
    rows = passing_rows(records)
    if name == USER_HOUR:
        rows = rows.withColumn("hour", TF.utc_hour("event_ts"))
    # The few domains are reduced before they are shuffled.  Other tables have
    # almost a row for each record, so these are brought into the files' ranges at once.
    in_ranges = name != DOMAINS
    if in_ranges:
        rows = rows.repartitionByRange(*LOOKUP_KEYS[name])
    store.write_batch(lookup_rows(rows, name), table_dir(root, name), batch_id,
                      sort_by=LOOKUP_KEYS[name], replace_all=replace_all, in_ranges=in_ranges)


# Keys of the tables that keep the last write of each key, and the order of writes.
LAST_WRITES = {
    USER_PAGES: (["user_id", "page_id"], LT.TITLE_ORDER),
    USER_PAGES_BY_DOMAIN: (["domain", "user_id", "page_id"], LT.TITLE_ORDER),
    PAGE_TITLES: (["page_id"], LT.TITLE_ORDER),
    USER_HOUR: (["hour", "user_id", "message_id"], ["received_at", "user_name"]),
}


def read_lookup(spark: SparkSession, root: str, name: str,
                only: Callable[[DataFrame], DataFrame] = lambda rows: rows,
                keep_order: bool = False, batches: tuple[int, int] | None = None) -> DataFrame:
    """A lookup table with its key rule applied across batches.  ``only`` can
    limit the stored rows by their key before the batches are merged."""
    columns = LOOKUP_STORED[name].fieldNames()
    df = stored_rows(spark, root, name, LOOKUP_STORED[name], batches=batches)
    if name not in LAST_WRITES:
        return only(df).select(*columns).distinct()
    keys, order = LAST_WRITES[name]
    values = [c for c in columns if c not in keys and (keep_order or c != "received_at")]
    return _merge(df, keys, order, values, only)


LOOKUPS = (DOMAINS, USER_PAGES, DOMAIN_PAGES, PAGE_TITLES, USER_HOUR)


def write_quarantine(rejected: DataFrame, root: str, batch_id: int) -> None:
    store.write_batch(rejected.select(*QUARANTINE_STORED.fieldNames()),
                      table_dir(root, QUARANTINE), batch_id)


def read_quarantine(spark: SparkSession, root: str, batches: tuple[int, int] | None = None) -> DataFrame:
    df = stored_rows(spark, root, QUARANTINE, QUARANTINE_STORED, batches=batches)
    return df.select(*QUARANTINE_STORED.fieldNames()).distinct()


def _copy_merged(spark: SparkSession, source: str, target: str, batch_id: int,
                 batches: tuple[int, int] | None = None) -> None:
    """Write the rows of every table of ``source``, one for each key, as one batch."""
    facts = read_facts(spark, source, keep_order=True, batches=batches)
    store.write_batch(facts.select(*FACT_STORED.fieldNames(), "event_date"),
                      table_dir(target, FACTS), batch_id, ["event_date"],
                      sort_by=["hour_start", "message_id"])
    for name in LOOKUPS:
        merged = read_lookup(spark, source, name, keep_order=True, batches=batches)
        store.write_batch(merged, table_dir(target, name), batch_id, sort_by=LOOKUP_KEYS[name])
    store.write_batch(read_quarantine(spark, source, batches), table_dir(target, QUARANTINE), batch_id)


def merge_batches(spark: SparkSession, root: str, upto: int) -> bool:
    """Merge the batches of every table after the last merge, up to batch
    ``upto``, into one.  Returns whether there was anything to merge.

    Each micro-batch adds a folder to every table (for the facts, to every date
    it touches), and readers merge them all.  After a merge they read one folder
    in place of the merged ones; each row is rewritten once.  A stream can go
    on writing later batches meanwhile.  Readers see the merge when all tables
    are written, so one that fails half-way changes nothing and can be repeated.
    Batches up to ``upto`` must be complete; they are kept, for readers that
    started earlier, and can be removed once none of those runs.
    """
    merges = store.merged_upto(spark, root)
    first = merges[-1] + 1 if merges else 0
    if upto < first:
        return False
    _copy_merged(spark, root, root, store.merged_id(upto), (first, upto))
    store.record_merge(spark, root, upto)
    return True


def compact_store(spark: SparkSession, source: str, target: str) -> None:
    """Write the merged state of every table under ``source`` to the new root
    ``target`` as a single batch.  ``source`` is left as it is."""
    _copy_merged(spark, source, target, 0)
