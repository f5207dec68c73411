"""Jobs over the flat page-creation records: cleaning, history, profiles,
audits and approximate dashboards.

Every job takes the session and the folder holding the input tables and
returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagepulse.functions import time as TF
from pagepulse.operators import cleaning, profiles, reports, sessions, shifts, sketches
from pagepulse.operators.cleaning import DEFAULT_EXCLUDED_PREFIXES
from pagepulse.sources.tables import read_feed_captures, read_page_creations

DEFAULT_HOUR_START = "2026-03-09 05:00:00"


def clean_events(spark: SparkSession, root: str, lo=None, hi=None,
                 keep_arrival: bool = False) -> DataFrame:
    """The de-duplicated page events of ``root``'s page creations."""
    return cleaning.load_page_events(read_page_creations(spark, root), lo=lo, hi=hi,
                                     keep_arrival=keep_arrival)


def load_page_events(spark: SparkSession, root: str) -> DataFrame:
    """Clean, typed, de-duplicated page events: one per (hour, message)."""
    return clean_events(spark, root)


def exclude_domain_prefix(spark: SparkSession, root: str,
                          prefixes=DEFAULT_EXCLUDED_PREFIXES) -> DataFrame:
    """Page creations whose domain is present and has no excluded prefix (repeats kept)."""
    return cleaning.exclude_domain_prefix(read_page_creations(spark, root), prefixes)


def drop_incomplete_events(spark: SparkSession, root: str) -> DataFrame:
    """Page creations carrying all eight event fields (repeats kept)."""
    return cleaning.drop_incomplete_events(read_page_creations(spark, root))


def scan_hour(spark: SparkSession, root: str, hour_start=DEFAULT_HOUR_START) -> DataFrame:
    """All clean events of one hour bucket; the bound reaches the scan."""
    start = TF.floor_hour(hour_start)
    return clean_events(spark, root, start, start + TF.HOUR)


def domain_hourly_history(spark: SparkSession, root: str) -> DataFrame:
    """Events per hour bucket and domain over the whole history."""
    return reports.domain_hourly_history(clean_events(spark, root))


def bot_human_hourly_split(spark: SparkSession, root: str) -> DataFrame:
    """Per hour and domain: flagged-bot events, other events, total and bot share."""
    return reports.bot_human_hourly_split(clean_events(spark, root))


def sliding_top_users(spark: SparkSession, root: str, k: int = reports.TOP_K) -> DataFrame:
    """Top-k (user, name) ranking of every six-hour window sliding by one hour."""
    return reports.sliding_top_users(clean_events(spark, root), k)


def activity_by_hour_of_day(spark: SparkSession, root: str) -> DataFrame:
    """Events, distinct users and distinct domains per UTC hour of day."""
    return profiles.activity_by_hour_of_day(clean_events(spark, root))


def user_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """One profile row per user: volumes, first and last activity, latest name."""
    return profiles.user_activity_summary(clean_events(spark, root))


def user_lifetime_page_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct pages and events per user over the whole history."""
    return profiles.user_lifetime_page_counts(clean_events(spark, root))


def user_renames(spark: SparkSession, root: str) -> DataFrame:
    """Users seen under several names, the names in order of first use."""
    return profiles.user_renames(clean_events(spark, root))


def page_id_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Page ids created on more than one domain, with those domains."""
    return profiles.page_id_collisions(clean_events(spark, root))


def redelivery_audit(spark: SparkSession, root: str) -> DataFrame:
    """Messages delivered more than once and how many versions their copies show."""
    return profiles.redelivery_audit(read_page_creations(spark, root))


def late_arrival_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per hour bucket: events arriving after first publication or after the last correction."""
    return profiles.late_arrival_audit(clean_events(spark, root, keep_arrival=True))


def late_data_final_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per hour and domain: counts seen at first publication, at the last correction and in total."""
    return profiles.late_data_final_counts(clean_events(spark, root, keep_arrival=True))


def approx_domain_page_counts(spark: SparkSession, root: str) -> DataFrame:
    """Sketch estimate of distinct pages per domain."""
    return sketches.approx_domain_page_counts(clean_events(spark, root))


def approx_active_users_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Sketch estimate of distinct active users per hour bucket."""
    return sketches.approx_active_users_per_hour(clean_events(spark, root))


def heavy_hitter_users(spark: SparkSession, root: str,
                       share: float = sketches.DEFAULT_SHARE) -> DataFrame:
    """Users holding at least ``share`` of all events, with their event counts."""
    return sketches.heavy_hitter_users(clean_events(spark, root), share)


def bot_account_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Bot score of every user, trained on the users' own bot flags."""
    from pagepulse.operators.classifier import bot_account_classifier as score
    return score(clean_events(spark, root))


def domain_hour_deviations(spark: SparkSession, root: str) -> DataFrame:
    """Every domain and hour against what is usual at that hour of day."""
    return profiles.domain_hour_deviations(clean_events(spark, root))


def user_creation_sessions(spark: SparkSession, root: str, gap=sessions.SESSION_GAP) -> DataFrame:
    """Sessions of uninterrupted page creation of every user."""
    return sessions.user_creation_sessions(clean_events(spark, root), gap)


def feed_gap_audit(spark: SparkSession, root: str) -> DataFrame:
    """Runs of feed messages that no capture session received."""
    return sessions.feed_gap_audit(read_feed_captures(spark, root))


def arrival_delay_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """How long the events of each domain and date took to arrive."""
    return profiles.arrival_delay_percentiles(clean_events(spark, root, keep_arrival=True))


def domains_created_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of domains with users who created pages on both."""
    return profiles.domains_created_together(clean_events(spark, root))


def domain_activity_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Dates from which a domain got more or fewer pages a day for good."""
    return shifts.domain_activity_shifts(clean_events(spark, root))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the input tables registered as views under
# their names.  Hour buckets, dates and hours are computed from epoch
# microseconds so the SQL, like the jobs, does not depend on a time zone.

HOUR_BUCKET_SQL = "to_timestamp((epoch_us(event_ts) // 3600000000) * 3600)"
UTC_DATE_SQL = "(DATE '1970-01-01' + CAST(epoch_us(event_ts) // 86400000000 AS INTEGER))"
UTC_HOUR_SQL = "CAST((epoch_us(event_ts) // 3600000000) % 24 AS INTEGER)"
EVENT_FIELDS_PRESENT_SQL = (
    "message_id IS NOT NULL AND event_ts IS NOT NULL AND domain IS NOT NULL"
    " AND user_id IS NOT NULL AND user_name IS NOT NULL AND user_is_bot IS NOT NULL"
    " AND page_id IS NOT NULL AND page_title IS NOT NULL")
PASSING_ROWS_SQL = (
    f"SELECT *, {HOUR_BUCKET_SQL} AS hour_start FROM page_creations"
    f" WHERE {EVENT_FIELDS_PRESENT_SQL} AND NOT starts_with(domain, 'ru')")

# The clean events as a CTE named ``clean``, with ``arrived_at``.
CLEAN_EVENTS_CTE_SQL = f"""
WITH passing AS ({PASSING_ROWS_SQL}),
ranked AS (
  SELECT *,
         min(received_at) OVER (PARTITION BY hour_start, message_id) AS arrived_at,
         row_number() OVER (PARTITION BY hour_start, message_id
                            ORDER BY received_at DESC, page_title DESC, user_name DESC,
                                     domain DESC, page_id DESC, user_id DESC,
                                     user_is_bot DESC, event_ts DESC) AS rn
  FROM passing),
clean AS (
  SELECT message_id, event_ts, hour_start,
         {UTC_DATE_SQL} AS event_date,
         CAST(day({UTC_DATE_SQL}) AS INTEGER) AS day,
         {UTC_HOUR_SQL} AS hour,
         domain, user_id, user_name, user_is_bot, page_id, page_title, arrived_at
  FROM ranked WHERE rn = 1)
"""

PAGE_EVENT_COLUMNS_SQL = ("message_id, event_ts, hour_start, event_date, day, hour, domain,"
                          " user_id, user_name, user_is_bot, page_id, page_title")

LOAD_PAGE_EVENTS_SQL = CLEAN_EVENTS_CTE_SQL + f"SELECT {PAGE_EVENT_COLUMNS_SQL} FROM clean"

EXCLUDE_DOMAIN_PREFIX_SQL = """
SELECT message_id, event_ts, received_at, domain, user_id, user_name, user_is_bot, page_id,
       page_title
FROM page_creations WHERE domain IS NOT NULL AND NOT starts_with(domain, 'ru')"""

DROP_INCOMPLETE_EVENTS_SQL = f"""
SELECT message_id, event_ts, received_at, domain, user_id, user_name, user_is_bot, page_id,
       page_title
FROM page_creations WHERE {EVENT_FIELDS_PRESENT_SQL}"""

SCAN_HOUR_SQL = CLEAN_EVENTS_CTE_SQL + f"""
SELECT {PAGE_EVENT_COLUMNS_SQL} FROM clean
WHERE hour_start = TIMESTAMPTZ '2026-03-09 05:00:00+00'"""

DOMAIN_HOURLY_HISTORY_SQL = CLEAN_EVENTS_CTE_SQL + """
SELECT hour_start, hour_start + INTERVAL 1 HOUR AS window_end, domain, count(*) AS num_messages
FROM clean GROUP BY hour_start, domain"""

BOT_HUMAN_HOURLY_SPLIT_SQL = CLEAN_EVENTS_CTE_SQL + """
SELECT hour_start, domain,
       count(*) FILTER (WHERE user_is_bot) AS bots,
       count(*) FILTER (WHERE NOT user_is_bot) AS humans,
       count(*) AS total,
       CAST(count(*) FILTER (WHERE user_is_bot) AS DOUBLE) / count(*) AS bot_share
FROM clean GROUP BY hour_start, domain"""

SLIDING_TOP_USERS_SQL = CLEAN_EVENTS_CTE_SQL + """,
hourly AS (SELECT hour_start, user_id, user_name, count(*) AS n FROM clean
           GROUP BY hour_start, user_id, user_name),
fanned AS (SELECT hour_start - to_hours(CAST(b AS BIGINT)) AS window_start, user_id, user_name, n
           FROM hourly, range(0, 6) AS t(b)),
per_window AS (SELECT window_start, user_id, user_name, sum(n) AS num_pages_created
               FROM fanned GROUP BY window_start, user_id, user_name),
window_ranks AS (SELECT *, row_number() OVER (PARTITION BY window_start
                 ORDER BY num_pages_created DESC, user_id, user_name) AS rank FROM per_window)
SELECT window_start, window_start + INTERVAL 6 HOUR AS window_end, CAST(rank AS INTEGER) AS rank,
       user_id, user_name, CAST(num_pages_created AS BIGINT) AS num_pages_created
FROM window_ranks WHERE rank <= 20"""

ACTIVITY_BY_HOUR_OF_DAY_SQL = CLEAN_EVENTS_CTE_SQL + """
SELECT hour, count(*) AS events, count(DISTINCT user_id) AS users,
       count(DISTINCT domain) AS domains
FROM clean GROUP BY hour"""

USER_ACTIVITY_SUMMARY_SQL = CLEAN_EVENTS_CTE_SQL + """,
latest AS (SELECT user_id, user_name AS last_name FROM (
             SELECT user_id, user_name, row_number() OVER (PARTITION BY user_id
                    ORDER BY event_ts DESC, message_id DESC, user_name DESC) AS r FROM clean)
           WHERE r = 1)
SELECT c.user_id, count(*) AS events, count(DISTINCT page_id) AS pages,
       count(DISTINCT domain) AS domains, min(event_ts) AS first_event_ts,
       max(event_ts) AS last_event_ts, count(*) FILTER (WHERE user_is_bot) AS bot_events,
       any_value(l.last_name) AS last_name
FROM clean c JOIN latest l USING (user_id) GROUP BY c.user_id"""

USER_LIFETIME_PAGE_COUNTS_SQL = CLEAN_EVENTS_CTE_SQL + """
SELECT user_id, count(DISTINCT page_id) AS num_pages, count(*) AS num_events
FROM clean GROUP BY user_id"""

USER_RENAMES_SQL = CLEAN_EVENTS_CTE_SQL + """,
per_name AS (SELECT user_id, user_name, min(event_ts) AS first_ts FROM clean
             GROUP BY user_id, user_name),
ordered AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY first_ts, user_name) AS k
            FROM per_name)
SELECT user_id, count(*) AS name_count, list(user_name ORDER BY k) AS names,
       max(CASE WHEN k = 2 THEN first_ts END) AS first_switch_ts
FROM ordered GROUP BY user_id HAVING count(*) >= 2"""

PAGE_ID_COLLISIONS_SQL = CLEAN_EVENTS_CTE_SQL + """,
d AS (SELECT DISTINCT page_id, domain FROM clean),
dl AS (SELECT page_id, list(domain ORDER BY domain) AS domains, count(*) AS domain_count
       FROM d GROUP BY page_id HAVING count(*) >= 2),
t AS (SELECT page_id, count(DISTINCT page_title) AS title_count FROM clean GROUP BY page_id)
SELECT dl.page_id, domain_count, domains, title_count FROM dl JOIN t USING (page_id)"""

REDELIVERY_AUDIT_SQL = """
WITH v AS (SELECT DISTINCT message_id, event_ts, domain, user_id, user_name, user_is_bot,
                  page_id, page_title FROM page_creations),
vc AS (SELECT message_id, count(*) AS versions FROM v GROUP BY message_id)
SELECT p.message_id, count(*) AS deliveries, min(received_at) AS first_received_at,
       max(received_at) AS last_received_at, any_value(vc.versions) AS versions
FROM page_creations p JOIN vc USING (message_id)
GROUP BY p.message_id HAVING count(*) >= 2"""

LATE_ARRIVAL_AUDIT_SQL = CLEAN_EVENTS_CTE_SQL + """
SELECT hour_start, count(*) AS events,
       count(*) FILTER (WHERE arrived_at >= hour_start + INTERVAL 2 HOUR) AS after_first_publish,
       count(*) FILTER (WHERE arrived_at >= hour_start + INTERVAL 7 HOUR) AS after_last_correction,
       max((epoch_us(arrived_at) - epoch_us(event_ts)) / 1e6) AS max_delay_seconds
FROM clean GROUP BY hour_start"""

LATE_DATA_FINAL_COUNTS_SQL = CLEAN_EVENTS_CTE_SQL + """
SELECT hour_start, domain,
       count(*) FILTER (WHERE arrived_at < hour_start + INTERVAL 2 HOUR) AS published_count,
       count(*) FILTER (WHERE arrived_at < hour_start + INTERVAL 7 HOUR) AS final_count,
       count(*) AS all_count
FROM clean GROUP BY hour_start, domain"""

HEAVY_HITTER_USERS_SQL = CLEAN_EVENTS_CTE_SQL + """
SELECT user_id, CAST(count(*) AS DOUBLE) AS est_events FROM clean GROUP BY user_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM clean)"""

DOMAIN_HOUR_DEVIATIONS_SQL = CLEAN_EVENTS_CTE_SQL + """,
grid AS (SELECT h.hour_start, h.hour, d.domain,
                (SELECT count(*) FROM clean c WHERE c.hour_start = h.hour_start AND c.domain = d.domain) AS n
         FROM (SELECT DISTINCT hour_start, hour FROM clean) h, (SELECT DISTINCT domain FROM clean) d),
means AS (SELECT hour_start, domain, n,
                 (sum(n) OVER w - n) / nullif(count(*) OVER w - 1, 0)::DOUBLE AS expected
          FROM grid WINDOW w AS (PARTITION BY domain, hour))
SELECT hour_start, domain, n, expected, n / nullif(expected, 0) FROM means"""

USER_CREATION_SESSIONS_SQL = CLEAN_EVENTS_CTE_SQL + """,
steps AS (SELECT *, event_ts - lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts, message_id)
                    > INTERVAL 30 MINUTE AS breaks FROM clean),
numbered AS (SELECT *, count(*) FILTER (WHERE breaks) OVER (
                           PARTITION BY user_id ORDER BY event_ts, message_id) AS s FROM steps)
SELECT user_id, min(event_ts), max(event_ts), count(*), count(DISTINCT (domain, page_id)), count(DISTINCT domain)
FROM numbered GROUP BY user_id, s"""

FEED_GAP_AUDIT_SQL = """
WITH received AS (
  SELECT topic, partition_no, topic_offset AS o, min((received_at, session_id)) AS copy FROM feed_captures
  WHERE topic IS NOT NULL AND partition_no IS NOT NULL AND topic_offset IS NOT NULL GROUP BY ALL),
steps AS (SELECT *, lag(o) OVER w AS prev, lag(copy) OVER w AS prev_copy FROM received
          WINDOW w AS (PARTITION BY topic, partition_no ORDER BY o))
SELECT topic, partition_no, prev + 1, o - 1, o - prev - 1, prev_copy[1], copy[1], prev_copy[2] <> copy[2]
FROM steps WHERE o - prev > 1"""

DOMAINS_CREATED_TOGETHER_SQL = CLEAN_EVENTS_CTE_SQL + """,
pairs AS (SELECT DISTINCT domain, user_id FROM clean),
users AS (SELECT domain, count(*) AS n FROM pairs GROUP BY domain),
shared AS (SELECT a.domain AS domain_a, b.domain AS domain_b, count(*) AS n
           FROM pairs a JOIN pairs b ON a.user_id = b.user_id AND a.domain < b.domain GROUP BY ALL)
SELECT domain_a, domain_b, a.n AS users_a, b.n AS users_b, s.n AS shared_users, s.n / (a.n + b.n - s.n) AS similarity
FROM shared s JOIN users a ON a.domain = domain_a JOIN users b ON b.domain = domain_b"""
