"""The five lookup tables maintained next to the event fact table.

Each is keyed the way its lookup asks: a write to an existing key replaces
the stored value, so every builder resolves keys with "last write wins"
(the latest ``received_at``, then fixed tie-breaks).  Stored copies keep
the ordering columns so that later batches can be merged on read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepulse.functions import time as TF
from pagepulse.operators.cleaning import latest_per_key, passing_rows

# Write order of title updates: latest arrival, then greatest message id,
# then greatest title.
TITLE_ORDER = ["received_at", "message_id", "page_title"]


def domains_table(records: DataFrame) -> DataFrame:
    """Every domain with at least one clean event."""
    return passing_rows(records).select("domain").distinct()


def domain_pages_table(records: DataFrame) -> DataFrame:
    """Distinct (domain, page_id) pairs of clean events."""
    return passing_rows(records).select("domain", "page_id").distinct()


def user_pages_table(records: DataFrame, with_order: bool = False) -> DataFrame:
    """One title per (user_id, page_id), the last one written.  The domain
    is not part of the key, so equal page ids on two domains share a row."""
    values = ["page_title", "event_ts", "message_id"] + (["received_at"] if with_order else [])
    return latest_per_key(passing_rows(records), ["user_id", "page_id"], TITLE_ORDER, values)


def user_pages_by_domain(records: DataFrame, with_order: bool = False) -> DataFrame:
    """One title per (domain, user_id, page_id), the last one written, so equal
    page ids on two domains stay apart."""
    values = ["page_title", "event_ts", "message_id"] + (["received_at"] if with_order else [])
    return latest_per_key(passing_rows(records), ["domain", "user_id", "page_id"], TITLE_ORDER, values)


def page_titles_table(records: DataFrame, with_order: bool = False) -> DataFrame:
    """The last-written title of each page id across all domains."""
    values = ["page_title", "event_ts", "message_id"] + (["received_at"] if with_order else [])
    return latest_per_key(passing_rows(records), ["page_id"], TITLE_ORDER, values)


def user_hour_table(records: DataFrame, with_order: bool = False) -> DataFrame:
    """Per UTC hour of day (pooled over dates), user and message: the name
    and event time of the latest-arriving copy."""
    rows = passing_rows(records)
    if "hour" not in rows.columns:
        rows = rows.withColumn("hour", TF.utc_hour("event_ts"))
    values = ["user_name", "event_ts"] + (["received_at"] if with_order else [])
    return latest_per_key(rows, ["hour", "user_id", "message_id"],
                          ["received_at", "user_name"], values)


def merge_page_titles(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored page titles with a batch of new writes applied.

    A page id in the batch takes the batch's row even when the stored event
    is later, because the batch is written after the stored rows.  Both
    sides are keyed by page_id, so one shuffle joins them.
    """
    cols = ["page_title", "event_ts", "message_id"]
    s = stored.select("page_id", *[F.col(c).alias("s_" + c) for c in cols])
    b = batch.select("page_id", *[F.col(c).alias("b_" + c) for c in cols],
                     F.lit(True).alias("_in_batch"))
    merged = s.join(b, "page_id", "full_outer")
    return merged.select(
        "page_id",
        *[F.when(F.col("_in_batch"), F.col("b_" + c)).otherwise(F.col("s_" + c)).alias(c)
          for c in cols])


def merge_title_batch(kept: DataFrame, batch: DataFrame, date: dt.date) -> DataFrame:
    """``kept`` titles with the batch of ``date`` applied, as in
    ``merge_page_titles``.  Pages whose last batch is that one already keep their
    number of batches.  One join on the page finds it all."""
    cols = ["page_title", "event_ts", "message_id"]
    written = batch.select("page_id", F.struct(*cols).alias("_new"))
    again = F.col("last_batch").eqNullSafe(F.lit(date))
    new = F.col("_new").isNotNull()
    return kept.join(written, "page_id", "full_outer").select(
        "page_id", *[F.when(new, F.col("_new")[c]).otherwise(F.col(c)).alias(c) for c in cols],
        F.when(new, F.lit(date)).otherwise(F.col("last_batch")).alias("last_batch"),
        (F.coalesce("batches", F.lit(0)) + (new & ~again).cast("int")).cast("long").alias("batches"))
