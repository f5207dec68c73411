"""On-demand lookup jobs.  Each builds the lookup table it needs from the
page creations and answers from it, as the stored tables would."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagepulse.functions import time as TF
from pagepulse.operators import lookups, tables
from pagepulse.operators.cleaning import passing_rows
from pagepulse.plans.events import (CLEAN_EVENTS_CTE_SQL, PASSING_ROWS_SQL, UTC_HOUR_SQL,
                                    clean_events)
from pagepulse.sources.tables import read_lookup_requests, read_page_creations

DEFAULT_USER_ID = 1001
DEFAULT_DOMAIN = "en.wiki.example.org"
DEFAULT_BETWEEN = ("2026-03-09 05:00:00", "2026-03-09 11:00:00")


def list_domains(spark: SparkSession, root: str) -> DataFrame:
    """Every domain with a clean event."""
    return lookups.list_domains(clean_events(spark, root))


def pages_by_user(spark: SparkSession, root: str, user_id: int = DEFAULT_USER_ID) -> DataFrame:
    """Pages a user created with their kept titles, in text order of the page id."""
    user_pages = tables.user_pages_table(read_page_creations(spark, root))
    return lookups.pages_by_user(user_pages, user_id)


def domain_page_count(spark: SparkSession, root: str, domain: str = DEFAULT_DOMAIN) -> DataFrame:
    """One row: distinct pages created on a domain (0 when unknown)."""
    return lookups.domain_page_count(clean_events(spark, root), domain)


def all_domain_page_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct pages created on every domain."""
    return lookups.all_domain_page_counts(clean_events(spark, root))


def page_by_id(spark: SparkSession, root: str, page_id: int | None = None) -> DataFrame:
    """Kept title of ``page_id``; by default the least stored page id."""
    page_titles = tables.page_titles_table(read_page_creations(spark, root))
    return lookups.page_by_id(page_titles, page_id)


def _user_hour(spark: SparkSession, root: str) -> DataFrame:
    return tables.user_hour_table(read_page_creations(spark, root))


def active_users_in_hour(spark: SparkSession, root: str,
                         hour: int = lookups.DEFAULT_HOUR) -> DataFrame:
    """Users active in one UTC hour of the day over all dates, with their event counts."""
    return lookups.active_users_in_hour(_user_hour(spark, root), hour)


def active_users_all_hours(spark: SparkSession, root: str) -> DataFrame:
    """The users-in-an-hour answer for all 24 hours."""
    return lookups.active_users_all_hours(_user_hour(spark, root))


def active_users_lifetime_pages(spark: SparkSession, root: str,
                                hour: int = lookups.DEFAULT_HOUR) -> DataFrame:
    """Users active in an hour of the day with their all-time distinct pages."""
    records = read_page_creations(spark, root)
    return lookups.active_users_lifetime_pages(
        tables.user_hour_table(records), tables.user_pages_table(records), hour)


def active_users_presence(spark: SparkSession, root: str,
                          hour: int = lookups.DEFAULT_HOUR) -> DataFrame:
    """Users active in an hour of the day, each with the count 1."""
    return lookups.active_users_presence(_user_hour(spark, root), hour)


def active_users_between(spark: SparkSession, root: str, start=DEFAULT_BETWEEN[0],
                         end=DEFAULT_BETWEEN[1]) -> DataFrame:
    """Users with events in ``[start, end)`` and their event counts."""
    # Whole hours reach the scan; the exact range is applied to the clean events.
    hours = clean_events(spark, root, TF.floor_hour(start), TF.floor_hour(end) + TF.HOUR)
    return lookups.active_users_between(hours, start, end)


def parse_lookup_requests(spark: SparkSession, root: str) -> DataFrame:
    """Logged lookup requests with validated, typed parameters."""
    return lookups.parse_lookup_requests(read_lookup_requests(spark, root))


def answer_lookup_requests(spark: SparkSession, root: str) -> DataFrame:
    """Answer every logged lookup question against all events."""
    return answer_requests(spark, root, read_lookup_requests(spark, root))


def answer_requests(spark: SparkSession, root: str, requests: DataFrame) -> DataFrame:
    """Answer ``requests`` against all events of ``root``."""
    records = read_page_creations(spark, root)
    parsed = lookups.parse_lookup_requests(requests)
    by_hour = records.withColumn("hour", TF.utc_hour("event_ts"))
    return lookups.answer_lookup_requests(
        parsed, clean_events(spark, root),
        tables.user_pages_table(lookups.requested(records, parsed, "user_id")),
        tables.page_titles_table(lookups.requested(records, parsed, "page_id")),
        tables.user_hour_table(lookups.requested(by_hour, parsed, "hour")))


def page_lookup_timing(spark: SparkSession, root: str) -> DataFrame:
    """How old the pages were that users looked up, and whether they had arrived."""
    return lookups.page_lookup_timing(read_lookup_requests(spark, root), passing_rows(read_page_creations(spark, root)))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the default parameters.

PASSING_CTE_SQL = f"WITH passing AS ({PASSING_ROWS_SQL})\n"

USER_PAGES_CTE_SQL = PASSING_CTE_SQL + """,
user_pages AS (SELECT user_id, page_id, page_title, event_ts, message_id FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, page_id
                                 ORDER BY received_at DESC, message_id DESC, page_title DESC,
                                          event_ts DESC) AS r FROM passing) WHERE r = 1)
"""

PAGE_TITLES_CTE_SQL = PASSING_CTE_SQL + """,
page_titles AS (SELECT page_id, page_title, event_ts, message_id FROM (
    SELECT *, row_number() OVER (PARTITION BY page_id
                                 ORDER BY received_at DESC, message_id DESC, page_title DESC,
                                          event_ts DESC) AS r FROM passing) WHERE r = 1)
"""

USER_HOUR_CTE_SQL = PASSING_CTE_SQL + f""",
user_hour AS (SELECT hour, user_id, message_id, user_name, event_ts FROM (
    SELECT *, {UTC_HOUR_SQL} AS hour,
           row_number() OVER (PARTITION BY {UTC_HOUR_SQL}, user_id, message_id
                              ORDER BY received_at DESC, user_name DESC, event_ts DESC) AS r
    FROM passing) WHERE r = 1)
"""

LIST_DOMAINS_SQL = CLEAN_EVENTS_CTE_SQL + "SELECT DISTINCT domain FROM clean"

PAGES_BY_USER_SQL = USER_PAGES_CTE_SQL + """
SELECT page_id, page_title FROM user_pages WHERE user_id = 1001
ORDER BY CAST(page_id AS VARCHAR)"""

DOMAIN_PAGE_COUNT_SQL = CLEAN_EVENTS_CTE_SQL + """
SELECT count(DISTINCT page_id) AS num_articles FROM clean WHERE domain = 'en.wiki.example.org'"""

ALL_DOMAIN_PAGE_COUNTS_SQL = CLEAN_EVENTS_CTE_SQL + """
SELECT domain, count(DISTINCT page_id) AS num_articles FROM clean GROUP BY domain"""

PAGE_BY_ID_SQL = PAGE_TITLES_CTE_SQL + """
SELECT page_title FROM page_titles WHERE page_id = (SELECT min(page_id) FROM page_titles)"""

ACTIVE_USERS_ALL_HOURS_SQL = USER_HOUR_CTE_SQL + """
SELECT hour, user_id, arg_min(user_name, message_id) AS user_name, count(*) AS num_pages_created
FROM user_hour GROUP BY hour, user_id"""

ACTIVE_USERS_IN_HOUR_SQL = USER_HOUR_CTE_SQL + """
SELECT user_id, arg_min(user_name, message_id) AS user_name, count(*) AS num_pages_created
FROM user_hour WHERE hour = 14 GROUP BY user_id ORDER BY CAST(user_id AS VARCHAR)"""

ACTIVE_USERS_LIFETIME_PAGES_SQL = USER_HOUR_CTE_SQL + """,
user_pages AS (SELECT DISTINCT user_id, page_id FROM passing),
active AS (SELECT user_id, arg_min(user_name, message_id) AS user_name FROM user_hour
           WHERE hour = 14 GROUP BY user_id),
lifetime AS (SELECT user_id, count(*) AS n FROM user_pages GROUP BY user_id)
SELECT a.user_id, a.user_name, coalesce(l.n, 0) AS num_pages_created
FROM active a LEFT JOIN lifetime l USING (user_id) ORDER BY CAST(a.user_id AS VARCHAR)"""

ACTIVE_USERS_PRESENCE_SQL = USER_HOUR_CTE_SQL + """
SELECT user_id, arg_min(user_name, message_id) AS user_name, CAST(1 AS BIGINT) AS num_pages_created
FROM user_hour WHERE hour = 14 GROUP BY user_id ORDER BY CAST(user_id AS VARCHAR)"""

ACTIVE_USERS_BETWEEN_SQL = CLEAN_EVENTS_CTE_SQL + """,
r AS (SELECT * FROM clean WHERE event_ts >= TIMESTAMPTZ '2026-03-09 05:00:00+00'
                            AND event_ts < TIMESTAMPTZ '2026-03-09 11:00:00+00'),
named AS (SELECT user_id, user_name FROM (
            SELECT user_id, user_name, row_number() OVER (PARTITION BY user_id
                   ORDER BY message_id, user_name) AS k FROM r) WHERE k = 1)
SELECT r.user_id, any_value(n.user_name) AS user_name, count(*) AS num_pages_created
FROM r JOIN named n USING (user_id) GROUP BY r.user_id"""

# Whitespace around a typed hour label: the same character set as the job.
_WS_RE2 = (r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}"
           r"\x{205F}\x{3000}\x{1C}-\x{1F}]")

PARSED_REQUESTS_BODY_SQL = f"""
heads AS (
  SELECT *, regexp_replace(regexp_replace(split_part(parameter, ':', 1), '^{_WS_RE2}+', ''),
                           '{_WS_RE2}+$', '') AS head
  FROM lookup_requests),
checks AS (
  SELECT *,
    CASE WHEN question IN ('category_b_1', 'category_a_1', 'category_a_2', 'category_a_3')
           THEN true
         WHEN question IN ('category_b_2', 'category_b_4')
           THEN coalesce(regexp_full_match(parameter, '[0-9]{{1,18}}'), false)
         WHEN question = 'category_b_3' THEN parameter IS NOT NULL
         WHEN question = 'category_b_5'
           THEN coalesce(regexp_full_match(head, '[0-9]{{1,2}}')
                         AND TRY_CAST(head AS INTEGER) <= 23, false)
         ELSE false END AS valid
  FROM heads),
parsed AS (
  SELECT request_id, question, valid,
         CASE WHEN valid AND question = 'category_b_2' THEN CAST(parameter AS BIGINT) END
           AS user_id,
         CASE WHEN valid AND question = 'category_b_3' THEN parameter END AS domain,
         CASE WHEN valid AND question = 'category_b_4' THEN CAST(parameter AS BIGINT) END
           AS page_id,
         CASE WHEN valid AND question = 'category_b_5' THEN CAST(head AS INTEGER) END AS hour
  FROM checks)
"""

PARSE_LOOKUP_REQUESTS_SQL = "WITH " + PARSED_REQUESTS_BODY_SQL + "SELECT * FROM parsed"

ANSWER_LOOKUP_REQUESTS_SQL = CLEAN_EVENTS_CTE_SQL + "," + PARSED_REQUESTS_BODY_SQL + f""",
user_pages AS (SELECT user_id, page_id, page_title FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, page_id
                                 ORDER BY received_at DESC, message_id DESC, page_title DESC) AS r
    FROM passing) WHERE r = 1),
page_titles AS (SELECT page_id, page_title FROM (
    SELECT *, row_number() OVER (PARTITION BY page_id
                                 ORDER BY received_at DESC, message_id DESC, page_title DESC) AS r
    FROM passing) WHERE r = 1),
user_hour AS (SELECT hour, user_id, message_id, user_name FROM (
    SELECT *, {UTC_HOUR_SQL} AS hour,
           row_number() OVER (PARTITION BY {UTC_HOUR_SQL}, user_id, message_id
                              ORDER BY received_at DESC, user_name DESC) AS r
    FROM passing) WHERE r = 1),
hour_users AS (SELECT hour, user_id, arg_min(user_name, message_id) AS user_name, count(*) AS n
               FROM user_hour GROUP BY hour, user_id),
domain_counts AS (SELECT domain, count(DISTINCT page_id) AS n FROM clean GROUP BY domain),
req AS (SELECT * FROM parsed WHERE starts_with(question, 'category_b_')),
ok AS (SELECT * FROM req WHERE valid)
SELECT r.request_id, r.question, d.domain IS NULL AS empty, d.domain, CAST(NULL AS BIGINT) AS page_id,
       CAST(NULL AS VARCHAR) AS page_title, CAST(NULL AS BIGINT) AS user_id,
       CAST(NULL AS VARCHAR) AS user_name, CAST(NULL AS BIGINT) AS num
FROM ok r LEFT JOIN (SELECT DISTINCT domain FROM clean) d ON true
WHERE r.question = 'category_b_1'
UNION ALL
SELECT r.request_id, r.question, u.page_id IS NULL, NULL, u.page_id, u.page_title, NULL, NULL, NULL
FROM ok r LEFT JOIN user_pages u ON u.user_id = r.user_id WHERE r.question = 'category_b_2'
UNION ALL
SELECT r.request_id, r.question, false, NULL, NULL, NULL, NULL, NULL, coalesce(c.n, 0)
FROM ok r LEFT JOIN domain_counts c ON c.domain = r.domain WHERE r.question = 'category_b_3'
UNION ALL
SELECT r.request_id, r.question, t.page_id IS NULL, NULL, NULL, t.page_title, NULL, NULL, NULL
FROM ok r LEFT JOIN page_titles t ON t.page_id = r.page_id WHERE r.question = 'category_b_4'
UNION ALL
SELECT r.request_id, r.question, h.user_id IS NULL, NULL, NULL, NULL, h.user_id, h.user_name, h.n
FROM ok r LEFT JOIN hour_users h ON h.hour = r.hour WHERE r.question = 'category_b_5'
UNION ALL
SELECT request_id, question, true, NULL, NULL, NULL, NULL, NULL, NULL FROM req
WHERE NOT valid OR question NOT IN ('category_b_1', 'category_b_2', 'category_b_3',
                                    'category_b_4', 'category_b_5')"""

PAGE_LOOKUP_TIMING_SQL = PASSING_CTE_SQL + "," + PARSED_REQUESTS_BODY_SQL + """,
pages AS (SELECT page_id, min(event_ts) AS created_at, min(received_at) AS arrived_at FROM passing GROUP BY page_id)
SELECT request_id, p.page_id, r.asked_at, created_at, arrived_at,
       (epoch_us(asked_at) - epoch_us(created_at)) / 1e6 AS age_seconds, coalesce(arrived_at <= asked_at, false) AS found
FROM parsed p JOIN lookup_requests r USING (request_id) LEFT JOIN pages USING (page_id)
WHERE p.question = 'category_b_4' AND valid"""
