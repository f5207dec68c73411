"""Erasing users from the stored tables."""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.functions import time as TF
from pagepulse.operators import cleaning
from pagepulse.plans import tables
from pagepulse.session import dataset_root
from pagepulse.sinks import tables as ST
from pagepulse.sources.tables import read_page_creations

DEFAULT_USERS = (1001, 1004)
# The name in the report, the stored table and its key.
ERASED_TABLES = {
    "event_fact_table": (ST.FACTS, ["hour_start", "message_id"]),
    "domains_table": (ST.DOMAINS, ["domain"]),
    "user_pages_table": (ST.USER_PAGES, ["user_id", "page_id"]),
    "domain_pages_table": (ST.DOMAIN_PAGES, ["domain", "page_id"]),
    "page_titles_table": (ST.PAGE_TITLES, ["page_id"]),
    "user_hour_table": (ST.USER_HOUR, ["hour", "user_id", "message_id"]),
}


def _write_tables(records: DataFrame, out: str) -> None:
    ST.write_facts(records, out, tables.RECORDS_BATCH, replace_all=True)
    for name in ST.LOOKUPS:
        ST.write_lookup(records, out, name, tables.RECORDS_BATCH, replace_all=True)


def _written_by(stored: DataFrame, label: str, user_ids: Sequence[int], changed: DataFrame) -> DataFrame:
    """The effect on a table whose rows name their user: all rows of ``user_ids``
    go, but for the number in ``changed``."""
    erased = stored.agg(F.count("*").alias("rows_before"), F.count_if(F.col("user_id").isin(*user_ids)).alias("erased"))
    return erased.crossJoin(changed).select(F.lit(label).alias("table_name"), "rows_before",
                                            (F.col("erased") - F.col("rows_changed")).alias("rows_removed"), "rows_changed")


def _effect(spark: SparkSession, out: str, label: str, kept: DataFrame, user_ids: Sequence[int]) -> DataFrame:
    """One row: how the stored table ``label`` differs from one built of
    ``kept``, the records without ``user_ids``."""
    name, keys = ERASED_TABLES[label]
    if name == ST.FACTS:
        stored = ST.read_facts(spark, out)
        # An event stays, changed, if another user's copy of its message does.
        copies = (cleaning.passing_rows(kept).withColumn("hour_start", TF.hour_start("event_ts")).select(*keys)
                  .join(stored.where(F.col("user_id").isin(*user_ids)).select(*keys), keys, "left_semi").distinct())
        return _written_by(stored, label, user_ids, copies.agg(F.count("*").alias("rows_changed")))
    stored = ST.read_lookup(spark, out, name)
    if "user_id" in keys:
        return _written_by(stored, label, user_ids, spark.range(1).select(F.lit(0).cast("long").alias("rows_changed")))
    after = ST.lookup_rows(kept, name)
    values = F.struct(*stored.columns)
    both = (stored.select(*keys, values.alias("old"))
            .join(after.select(*keys, values.alias("new")), keys, "left"))
    return both.agg(F.lit(label).alias("table_name"), F.count("*").alias("rows_before"),
                    F.count_if(F.col("new").isNull()).alias("rows_removed"),
                    F.count_if(F.col("new").isNotNull() & (F.col("new") != F.col("old"))).alias("rows_changed"))


def erase_users(spark: SparkSession, out: str, records: DataFrame, user_ids: Sequence[int]) -> DataFrame:
    """Rewrite the six tables under ``out`` without the given users.

    ``records`` are all page creations the tables were built from.  They are
    needed, as a table keeps the last write alone: where an erased user wrote it,
    the write before comes back.  All stored files are replaced, so the rows are
    gone from storage.  Returns what changed, one row for each table.
    """
    kept = records.where(F.col("user_id").isNull() | ~F.col("user_id").isin(*user_ids))
    effects = functools.reduce(DataFrame.unionByName, [_effect(spark, out, label, kept, user_ids) for label in ERASED_TABLES])
    # Six rows, computed before the old files go.
    found = spark.createDataFrame(effects.collect(), effects.schema)
    _write_tables(kept, out)
    return found


def forget_users(spark: SparkSession, root: str, user_ids: Sequence[int] = DEFAULT_USERS,
                 out: str | None = None) -> DataFrame:
    """Write the six tables from the page creations, then erase ``user_ids``
    from them, as if the feed had never delivered their pages."""
    out = out or dataset_root(spark, root) + "/erased_users"
    records = read_page_creations(spark, root)
    _write_tables(records, out)
    return erase_users(spark, out, records, user_ids)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): each table's statement over all page creations,
# compared with the same statement over those that stay.

def _effect_sql(label: str, sql: str) -> str:
    users = ", ".join(map(str, DEFAULT_USERS))
    kept = sql.replace("FROM page_creations", "FROM (SELECT * FROM page_creations"
                       f" WHERE user_id IS NULL OR user_id NOT IN ({users}))")
    key = ERASED_TABLES[label][1]
    return (f"SELECT '{label}' AS table_name, count(*) AS rows_before,"
            f" count(*) FILTER (WHERE a.{key[0]} IS NULL) AS rows_removed,"
            f" count(*) FILTER (WHERE a.{key[0]} IS NOT NULL AND a <> b) AS rows_changed"
            f" FROM ({sql}) b LEFT JOIN ({kept}) a ON " + " AND ".join(f"a.{k} = b.{k}" for k in key))


FORGET_USERS_SQL = "\nUNION ALL\n".join([
    _effect_sql("event_fact_table", tables.EVENT_FACT_TABLE_SQL),
    _effect_sql("domains_table", tables.DOMAINS_TABLE_SQL),
    _effect_sql("user_pages_table", tables.USER_PAGES_TABLE_SQL),
    _effect_sql("domain_pages_table", tables.DOMAIN_PAGES_TABLE_SQL),
    _effect_sql("page_titles_table", tables.PAGE_TITLES_TABLE_SQL),
    _effect_sql("user_hour_table", tables.USER_HOUR_TABLE_SQL)])
