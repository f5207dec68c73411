"""Jobs over stored report rows in their text form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagepulse.functions import time as TF
from pagepulse.operators import reports, stored_reports
from pagepulse.plans.events import CLEAN_EVENTS_CTE_SQL, clean_events
from pagepulse.session import dataset_root
from pagepulse.sinks import store
from pagepulse.sources.tables import read_stored_reports

DEFAULT_REPORT = "first_request"


def read_report(spark: SparkSession, root: str, report: str = DEFAULT_REPORT) -> DataFrame:
    """Newest stored run per window of one report."""
    return stored_reports.read_report(read_stored_reports(spark, root), report)


def latest_report_per_label(spark: SparkSession, root: str,
                            report: str = DEFAULT_REPORT) -> DataFrame:
    """Newest stored row per hour label of one report (at most 24 rows)."""
    return stored_reports.latest_report_per_label(read_stored_reports(spark, root), report)


def parse_stored_domain_counts(spark: SparkSession, root: str) -> DataFrame:
    """Typed (domain, count) entries of the stored domain and bot reports."""
    return stored_reports.parse_stored_domain_counts(read_stored_reports(spark, root))


def parse_stored_top_users(spark: SparkSession, root: str) -> DataFrame:
    """Typed entries of the stored top-users report."""
    return stored_reports.parse_stored_top_users(read_stored_reports(spark, root))


def reconcile_stored_domain_report(spark: SparkSession, root: str) -> DataFrame:
    """Stored domain report against counts recomputed from the events."""
    return stored_reports.reconcile_stored_domain_report(
        read_stored_reports(spark, root), reports.domain_hourly_history(clean_events(spark, root)))


def hourly_report_freshness(spark: SparkSession, root: str) -> DataFrame:
    """First publication and later changes of every stored report hour."""
    return stored_reports.hourly_report_freshness(read_stored_reports(spark, root))


REPORT_ENTRIES = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("domain", T.StringType()), T.StructField("value", T.LongType()),
    T.StructField("statistics", T.StringType()), T.StructField("run_id", T.LongType())])
REPORT_PARTS = [T.StructField("report", T.StringType()), T.StructField("window_date", T.DateType())]


def migrate_stored_reports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Move the text reports into a typed table, partitioned by report and date,
    and return it.  Rows without a known report or window go to a quarantine
    table beside it, with the reason.  A rerun replaces both."""
    out = out or dataset_root(spark, root) + "/migrated_reports"
    dated = stored_reports.dated_reports(read_stored_reports(spark, root))
    store.write_batch(dated.where("reason is not null"), out + "/quarantine", 0, replace_all=True)
    entries = stored_reports.migrated_reports(dated).withColumn("window_date", TF.utc_date("window_start"))
    store.write_batch(entries, out + "/entries", 0, ["report", "window_date"], sort_by=["window_start", "domain"], replace_all=True)
    return (store.read_batches(spark, out + "/entries", REPORT_ENTRIES, REPORT_PARTS)
            .select("report", "window_start", "window_end", "domain", "value", "statistics", "run_id"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

READ_REPORT_SQL = """
SELECT run_id, run_at, time_start, time_end, window_start, window_end, statistics FROM (
  SELECT *, row_number() OVER (
           PARTITION BY window_start, CASE WHEN window_start IS NULL THEN time_start END
           ORDER BY run_at DESC, run_id DESC) AS r
  FROM stored_reports WHERE report = 'first_request') WHERE r = 1"""

LATEST_REPORT_PER_LABEL_SQL = """
SELECT time_start, run_id, run_at, time_end, window_start, window_end, statistics FROM (
  SELECT *, row_number() OVER (PARTITION BY time_start ORDER BY run_at DESC, run_id DESC) AS r
  FROM stored_reports WHERE report = 'first_request') WHERE r = 1"""


def _parsed_counts_sql(source: str) -> str:
    return rf"""
bodies AS (SELECT run_id, report, regexp_extract(statistics, '(?s)^\[(.*)\]$', 1) AS body
           FROM {source} WHERE report IN ('first_request', 'second_request')),
entries AS (SELECT run_id, report,
                   unnest(string_split(replace(body, '}}, {{', '}}' || chr(1) || '{{'), chr(1))) AS e
            FROM bodies WHERE body <> ''),
matched AS (
  SELECT run_id, report,
         CASE WHEN report = 'first_request'
              THEN regexp_extract(e, '(?s)^\{{(.*): ([0-9]+)\}}$', 1)
              ELSE regexp_extract(e, '(?s)^\{{domain: (.*), created_by_bots: ([0-9]+)\}}$', 1)
         END AS domain,
         CASE WHEN report = 'first_request'
              THEN regexp_extract(e, '(?s)^\{{(.*): ([0-9]+)\}}$', 2)
              ELSE regexp_extract(e, '(?s)^\{{domain: (.*), created_by_bots: ([0-9]+)\}}$', 2)
         END AS n,
         CASE WHEN report = 'first_request'
              THEN regexp_full_match(e, '(?s)\{{(.*): ([0-9]+)\}}')
              ELSE regexp_full_match(e, '(?s)\{{domain: (.*), created_by_bots: ([0-9]+)\}}')
         END AS ok
  FROM entries),
parsed AS (
  SELECT run_id, report, domain, TRY_CAST(n AS BIGINT) AS num FROM matched
  WHERE ok AND NOT contains(domain, ', ') AND NOT contains(domain, ': ')
        AND NOT contains(domain, '{{') AND NOT contains(domain, '}}')
        AND TRY_CAST(n AS BIGINT) IS NOT NULL)
"""


PARSE_STORED_DOMAIN_COUNTS_SQL = "WITH " + _parsed_counts_sql("stored_reports") + (
    "SELECT run_id, report, domain, num FROM parsed")

def reconcile_stored_bot_report(spark: SparkSession, root: str) -> DataFrame:
    """Stored per-domain hourly bot counts against flagged-bot events
    recounted from the page creations, for every stored window."""
    events = clean_events(spark, root)
    bots = (events.where(F.col("user_is_bot")).groupBy("hour_start", "domain")
            .agg(F.count(F.lit(1)).alias("created_by_bots")))
    return stored_reports.reconcile_stored_domain_report(
        read_stored_reports(spark, root), bots, "second_request", "created_by_bots")


RECONCILE_STORED_DOMAIN_REPORT_SQL = CLEAN_EVENTS_CTE_SQL + f""",
newest AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY run_at DESC, run_id DESC) AS r
  FROM stored_reports WHERE report = 'first_request' AND window_start IS NOT NULL) WHERE r = 1),
{_parsed_counts_sql("newest")},
stored AS (SELECT n.window_start, p.domain, CAST(sum(p.num) AS BIGINT) AS stored
           FROM parsed p JOIN newest n USING (run_id) GROUP BY n.window_start, p.domain),
hist AS (SELECT hour_start AS window_start, domain, count(*) AS recomputed FROM clean
         WHERE hour_start IN (SELECT window_start FROM newest) GROUP BY hour_start, domain)
SELECT coalesce(s.window_start, h.window_start) AS window_start,
       coalesce(s.domain, h.domain) AS domain, s.stored, h.recomputed,
       coalesce(h.recomputed, 0) - coalesce(s.stored, 0) AS diff
FROM stored s FULL OUTER JOIN hist h
  ON s.window_start = h.window_start AND s.domain = h.domain"""

RECONCILE_STORED_BOT_REPORT_SQL = CLEAN_EVENTS_CTE_SQL + f""",
newest AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY run_at DESC, run_id DESC) AS r
  FROM stored_reports WHERE report = 'second_request' AND window_start IS NOT NULL) WHERE r = 1),
{_parsed_counts_sql("newest")},
stored AS (SELECT n.window_start, p.domain, CAST(sum(p.num) AS BIGINT) AS stored
           FROM parsed p JOIN newest n USING (run_id) GROUP BY n.window_start, p.domain),
hist AS (SELECT hour_start AS window_start, domain, count(*) AS recomputed FROM clean
         WHERE user_is_bot AND hour_start IN (SELECT window_start FROM newest)
         GROUP BY hour_start, domain)
SELECT coalesce(s.window_start, h.window_start) AS window_start,
       coalesce(s.domain, h.domain) AS domain, s.stored, h.recomputed,
       coalesce(h.recomputed, 0) - coalesce(s.stored, 0) AS diff
FROM stored s FULL OUTER JOIN hist h
  ON s.window_start = h.window_start AND s.domain = h.domain"""

HOURLY_REPORT_FRESHNESS_SQL = f"""
WITH {_parsed_counts_sql("stored_reports")},
sums AS (SELECT run_id, domain, sum(num) AS num FROM parsed GROUP BY ALL),
figures AS (SELECT run_id, string_agg(domain || '=' || num, '|' ORDER BY domain) AS f FROM sums GROUP BY run_id),
runs AS (SELECT report, window_start, run_id, run_at, coalesce(f, '') AS f,
                first_value(coalesce(f, '')) OVER w AS first_f, lag(coalesce(f, '')) OVER w AS last_f
         FROM stored_reports LEFT JOIN figures USING (run_id)
         WHERE report IN ('first_request', 'second_request') AND window_start IS NOT NULL
         WINDOW w AS (PARTITION BY report, window_start ORDER BY run_at, run_id))
SELECT report, window_start, arg_min(run_id, (run_at, run_id)) AS first_run_id, min(run_at) AS first_run_at,
       count(*) AS runs, bool_or(f <> first_f) AS changed, max(run_at) FILTER (WHERE f <> last_f) AS last_changed_at
FROM runs GROUP BY report, window_start"""

MIGRATE_STORED_REPORTS_SQL = """
WITH runs AS (SELECT *, to_timestamp((epoch_us(run_at) // 3600000000) * 3600) AS run_hour FROM stored_reports
              WHERE report IN ('first_request', 'second_request', 'third_request')),
lagged AS (SELECT run_id, max(run_hour - to_hours(lag)) AS found
           FROM runs, (SELECT unnest([2, 3, 4, 5, 6, 7]) AS lag)
           WHERE (lag = 7 OR report <> 'third_request')
                 AND time_start = concat((epoch_us(run_hour - to_hours(lag)) // 3600000000) % 24, ':00')
           GROUP BY run_id),
newest AS (
  SELECT * FROM (
    SELECT run_id, report, statistics, coalesce(window_start, found) AS start,
           row_number() OVER (PARTITION BY report, coalesce(window_start, found) ORDER BY run_at DESC, run_id DESC) AS r
    FROM runs LEFT JOIN lagged USING (run_id) WHERE coalesce(window_start, found) IS NOT NULL) WHERE r = 1),""" + _parsed_counts_sql("newest") + """
SELECT n.report, start AS window_start, start + INTERVAL 1 HOUR AS window_end, domain, CAST(sum(num) AS BIGINT) AS value,
       NULL AS statistics, run_id
FROM newest n JOIN parsed p USING (run_id) GROUP BY ALL
UNION ALL
SELECT report, start, start + INTERVAL 6 HOUR, NULL, NULL, statistics, run_id FROM newest WHERE report = 'third_request'"""
