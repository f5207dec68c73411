"""The hourly reports over clean page events.

A run at time ``as_of`` reports the six hour buckets ``[H - 7h, H - 1h)``
where ``H`` is ``as_of`` floored to the hour: an hour is first published one
hour after it ends and corrected by the five runs that follow.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagepulse.functions import time as TF

REPORT_HOURS = 6
REPORT_LAG_HOURS = 1
TOP_K = 20


def window_bounds(as_of, hours: int = REPORT_HOURS,
                  lag_hours: int = REPORT_LAG_HOURS) -> tuple[dt.datetime, dt.datetime]:
    """``[H - (hours + lag) h, H - lag h)`` for ``H = floor_hour(as_of)``."""
    h = TF.floor_hour(as_of)
    return h - dt.timedelta(hours=hours + lag_hours), h - dt.timedelta(hours=lag_hours)


def report_window(events: DataFrame, as_of, hours: int = REPORT_HOURS,
                  lag_hours: int = REPORT_LAG_HOURS) -> DataFrame:
    """Events whose hour bucket lies in the run's report window."""
    lo, hi = window_bounds(as_of, hours, lag_hours)
    return events.where((F.col("hour_start") >= TF.ts_lit(lo)) & (F.col("hour_start") < TF.ts_lit(hi)))


def _plus_hours(col, hours: int):
    return col + F.make_dt_interval(F.lit(0), F.lit(hours))


def _hour_columns(start_col: str = "hour_start"):
    start = F.col(start_col)
    end = _plus_hours(start, 1)
    return [start.alias("window_start"), end.alias("window_end"),
            TF.hour_label(start).alias("time_start"), TF.hour_label(end).alias("time_end")]


def _window_columns(as_of, hours: int = REPORT_HOURS, lag_hours: int = REPORT_LAG_HOURS):
    lo, hi = window_bounds(as_of, hours, lag_hours)
    return [TF.ts_lit(lo).alias("window_start"), TF.ts_lit(hi).alias("window_end"),
            F.lit(f"{lo.hour}:00").alias("time_start"), F.lit(f"{hi.hour}:00").alias("time_end")]


def domain_hourly_history(events: DataFrame) -> DataFrame:
    """Events per (hour bucket, domain) over all of ``events``; no gap filling."""
    counts = events.groupBy("hour_start", "domain").agg(F.count(F.lit(1)).alias("num_messages"))
    return counts.select("hour_start", _plus_hours(F.col("hour_start"), 1).alias("window_end"),
                         "domain", "num_messages")


def hourly_domain_counts(events: DataFrame, as_of) -> DataFrame:
    """Per hour and domain in the report window: the number of events."""
    counts = (report_window(events, as_of)
              .groupBy("hour_start", "domain").agg(F.count(F.lit(1)).alias("num_messages")))
    return counts.select(*_hour_columns(), "domain", "num_messages")


def flag_domain_counts(events: DataFrame, as_of, is_bot: bool = True,
                       per_hour: bool = True) -> DataFrame:
    """Events of flagged bots (``is_bot=True``) or of everyone else, per
    hour and domain, or per domain over the whole window (``per_hour=False``).

    The flag is read from each event, so a user flagged differently on two
    events is counted per event.
    """
    name = "created_by_bots" if is_bot else "created_by_humans"
    rows = report_window(events, as_of).where(F.col("user_is_bot") == F.lit(is_bot))
    if per_hour:
        counts = rows.groupBy("hour_start", "domain").agg(F.count(F.lit(1)).alias(name))
        return counts.select(*_hour_columns(), "domain", name)
    counts = rows.groupBy("domain").agg(F.count(F.lit(1)).alias(name))
    return counts.select(*_window_columns(as_of), "domain", name)


def bot_domain_counts(events: DataFrame, as_of) -> DataFrame:
    return flag_domain_counts(events, as_of, is_bot=True)


def human_domain_counts(events: DataFrame, as_of) -> DataFrame:
    return flag_domain_counts(events, as_of, is_bot=False)


def bot_domain_totals(events: DataFrame, as_of) -> DataFrame:
    return flag_domain_counts(events, as_of, is_bot=True, per_hour=False)


def _rank_order():
    return [F.col("num_pages_created").desc(), F.col("user_id").asc(), F.col("user_name").asc()]


def top_users(window_events: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` largest (user_id, user_name) groups with their rank.

    ``limit`` after ``orderBy`` plans a per-partition top-k followed by a
    merge of at most ``k`` rows per partition, so no shuffle of the events.
    """
    counts = (window_events.groupBy("user_id", "user_name")
              .agg(F.count(F.lit(1)).alias("num_pages_created")))
    top = counts.orderBy(*_rank_order()).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*_rank_order())))


def titles_of_ranked(window_events: DataFrame, top: DataFrame) -> DataFrame:
    """Each ranked entry of ``top`` (at most ``k`` rows, so broadcast) with
    the titles of all window events of its user id, in (event_ts,
    message_id) order.  Joining on the user id alone gives a renamed user's
    events to each of that user's ranks, and the top list is computed once."""
    events = window_events.select("user_id", "event_ts", "message_id", "page_title")
    own = events.join(F.broadcast(top), "user_id")
    lists = own.groupBy("rank", "user_id", "user_name", "num_pages_created").agg(
        F.sort_array(F.collect_list(F.struct("event_ts", "message_id", "page_title"))).alias("_t"))
    return lists.select("rank", "user_id", "user_name", "num_pages_created",
                        F.col("_t.page_title").alias("page_titles"))


def top_users_with_titles(events: DataFrame, as_of, k: int = TOP_K) -> DataFrame:
    """The ``k`` most active (user_id, user_name) pairs of the report window.

    Ties break on user_id, then user_name.  A user's title list holds every
    window event of that user id, whatever the name, so a renamed user can
    hold two ranks, each with all titles.
    """
    window_events = report_window(events, as_of)
    ranked = titles_of_ranked(window_events, top_users(window_events, k))
    return ranked.select("rank", "user_id", "user_name", "num_pages_created", "page_titles",
                         *_window_columns(as_of)[:2])


def sliding_top_users(events: DataFrame, k: int = TOP_K, hours: int = REPORT_HOURS) -> DataFrame:
    """The top-``k`` ranking of every ``hours``-long window sliding by one hour.

    Counts are first reduced per (hour, user) so the fan-out to the windows an
    hour belongs to multiplies small partial counts, not events.  The
    per-window rank keeps ``k`` rows per window (a window group limit).
    """
    hourly = (events.groupBy("hour_start", "user_id", "user_name")
              .agg(F.count(F.lit(1)).alias("n")))
    fanned = hourly.select(
        "user_id", "user_name", "n",
        F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("back"),
        "hour_start")
    fanned = fanned.select(
        "user_id", "user_name", "n",
        (F.col("hour_start") - F.make_dt_interval(F.lit(0), F.col("back"))).alias("window_start"))
    per_window = (fanned.groupBy("window_start", "user_id", "user_name")
                  .agg(F.sum("n").alias("num_pages_created")))
    return rank_in_windows(per_window, k, hours)


def rank_in_windows(per_window: DataFrame, k: int = TOP_K, hours: int = REPORT_HOURS) -> DataFrame:
    """The ``k`` most active (user_id, user_name) pairs of every window."""
    ranked = per_window.withColumn(
        "rank", F.row_number().over(Window.partitionBy("window_start").orderBy(*_rank_order())))
    return ranked.where(F.col("rank") <= k).select(
        "window_start", _plus_hours(F.col("window_start"), hours).alias("window_end"),
        "rank", "user_id", "user_name", "num_pages_created")


def bot_human_hourly_split(events: DataFrame) -> DataFrame:
    """Per hour bucket and domain: events of flagged bots, of everyone else,
    the total and the bots' share."""
    counts = events.groupBy("hour_start", "domain").agg(
        F.count_if(F.col("user_is_bot")).alias("bots"),
        F.count_if(~F.col("user_is_bot")).alias("humans"),
        F.count(F.lit(1)).alias("total"))
    return counts.select("hour_start", "domain", "bots", "humans", "total",
                         (F.col("bots") / F.col("total")).cast("double").alias("bot_share"))
