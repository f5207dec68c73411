"""Profiles and audits over the clean events and the raw deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagepulse.operators.reports import REPORT_HOURS, REPORT_LAG_HOURS

# An hour bucket is first published by the run one hour after it ends and
# last corrected by the run five hours after that.
FIRST_PUBLISH_HOURS = REPORT_LAG_HOURS + 1
LAST_CORRECTION_HOURS = REPORT_HOURS + REPORT_LAG_HOURS


def _plus_hours(col, hours: int):
    return col + F.make_dt_interval(F.lit(0), F.lit(hours))


def user_lifetime_page_counts(events: DataFrame) -> DataFrame:
    return events.groupBy("user_id").agg(
        F.countDistinct("page_id").alias("num_pages"),
        F.count(F.lit(1)).alias("num_events"))


def user_activity_summary(events: DataFrame) -> DataFrame:
    """One profile row per user id."""
    return events.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("page_id").alias("pages"),
        F.countDistinct("domain").alias("domains"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
        F.count_if(F.col("user_is_bot")).alias("bot_events"),
        F.max(F.struct("event_ts", "message_id", "user_name"))["user_name"].alias("last_name"))


def user_renames(events: DataFrame) -> DataFrame:
    """User ids seen under two or more names, names in order of first use.

    Events are first reduced to one row per (user, name), so the per-user
    list is bounded by the user's number of names, not events.
    """
    per_name = events.groupBy("user_id", "user_name").agg(F.min("event_ts").alias("first_ts"))
    per_user = per_name.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("first_ts", "user_name"))).alias("_n"))
    return (per_user.where(F.size("_n") >= 2)
            .select("user_id",
                    F.size("_n").cast("bigint").alias("name_count"),
                    F.col("_n.user_name").alias("names"),
                    F.element_at("_n", 2)["first_ts"].alias("first_switch_ts")))


def page_id_collisions(events: DataFrame) -> DataFrame:
    """Page ids whose events span two or more domains.  One pass over the
    events; a page's domain set is bounded by the number of domains."""
    per_page = events.groupBy("page_id").agg(
        F.array_sort(F.collect_set("domain")).alias("domains"),
        F.countDistinct("page_title").alias("title_count"))
    return (per_page.where(F.size("domains") >= 2)
            .select("page_id", F.size("domains").cast("bigint").alias("domain_count"),
                    "domains", "title_count"))


def activity_by_hour_of_day(events: DataFrame) -> DataFrame:
    return events.groupBy("hour").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("user_id").alias("users"),
        F.countDistinct("domain").alias("domains"))


def redelivery_audit(records: DataFrame) -> DataFrame:
    """Messages delivered more than once, and whether their copies agree.

    Reads every delivery, dirty ones included.  ``versions`` counts distinct
    contents with null equal to null.
    """
    content = F.struct("event_ts", "domain", "user_id", "user_name", "user_is_bot",
                       "page_id", "page_title")
    per_msg = records.groupBy("message_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.countDistinct(content).alias("versions"))
    return per_msg.where(F.col("deliveries") >= 2)


def late_arrival_audit(events_with_arrival: DataFrame) -> DataFrame:
    """Per hour bucket: events, those too late for first publication or for
    any correction, and the worst delay in seconds.  The input carries
    ``arrived_at``, each event's earliest arrival."""
    hs = F.col("hour_start")
    arrived = F.col("arrived_at")
    delay = (F.unix_micros(arrived) - F.unix_micros(F.col("event_ts"))) / F.lit(1e6)
    return events_with_arrival.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(arrived >= _plus_hours(hs, FIRST_PUBLISH_HOURS)).alias("after_first_publish"),
        F.count_if(arrived >= _plus_hours(hs, LAST_CORRECTION_HOURS)).alias("after_last_correction"),
        F.max(delay).cast("double").alias("max_delay_seconds"))


def late_data_final_counts(events_with_arrival: DataFrame) -> DataFrame:
    """Per hour and domain: events seen by the first publishing run, by the
    last correcting run, and in total."""
    hs = F.col("hour_start")
    arrived = F.col("arrived_at")
    return events_with_arrival.groupBy("hour_start", "domain").agg(
        F.count_if(arrived < _plus_hours(hs, FIRST_PUBLISH_HOURS)).alias("published_count"),
        F.count_if(arrived < _plus_hours(hs, LAST_CORRECTION_HOURS)).alias("final_count"),
        F.count(F.lit(1)).alias("all_count"))


def domain_hour_deviations(events: DataFrame) -> DataFrame:
    """Every domain's events in every hour with events, against the mean of the
    domain's other hours at the same hour of day (hours without its events
    count as zero)."""
    counts = events.groupBy("domain", "hour_start").agg(F.count(F.lit(1)).alias("n"))
    # At most 24 rows, each with one hour per day of history.
    hours = (events.select("hour", "hour_start").distinct().groupBy("hour")
             .agg(F.collect_list("hour_start").alias("hours")))
    grid = (counts.select("domain").distinct().crossJoin(F.broadcast(hours))
            .select("domain", "hour", F.size("hours").alias("days"), F.explode("hours").alias("hour_start")))
    num = F.coalesce("n", F.lit(0).cast("bigint"))
    total = F.sum("num_messages").over(Window.partitionBy("domain", "hour"))
    others = F.when(F.col("days") > 1, (total - F.col("num_messages")) / (F.col("days") - 1))
    return (grid.join(counts, ["domain", "hour_start"], "left").withColumn("num_messages", num)
            .withColumn("expected", others)
            .select("hour_start", "domain", "num_messages", "expected",
                    F.when(F.col("expected") > 0, F.col("num_messages") / F.col("expected")).alias("ratio")))


def arrival_delay_percentiles(events: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Median and 99th percentile of the seconds from an event to its first
    arrival, by date and domain.

    ``events`` carry ``arrived_at``.  Tasks summarise the delays of a group in
    sketches of bounded size, so a large domain needs no more memory than a small
    one.  Each figure is a delay of the group whose rank is off by at most a share
    of 1 / ``accuracy``.
    """
    delay = (F.unix_micros("arrived_at") - F.unix_micros("event_ts")) / 1e6
    found = events.groupBy("event_date", "domain").agg(
        F.count("*").alias("events"), F.percentile_approx(delay, [0.5, 0.99], accuracy).alias("p"))
    return found.select("event_date", "domain", "events", F.col("p")[0].alias("p50_seconds"), F.col("p")[1].alias("p99_seconds"))


def domains_created_together(events: DataFrame) -> DataFrame:
    """For every two domains, how many users created pages on both, and what
    share that is of the users of either.

    Users with the same set of domains are counted first, and each different set
    gives its pairs once, whatever the number of its users.
    """
    sets = events.groupBy("user_id").agg(F.sort_array(F.collect_set("domain")).alias("domains"))
    sets = sets.groupBy("domains").agg(F.count("*").alias("users"))
    users = (sets.select(F.explode("domains").alias("domain"), "users")
             .groupBy("domain").agg(F.sum("users").alias("users")))
    pairs = (sets.select("domains", "users", F.posexplode("domains").alias("place", "domain_a"))
             .select("domain_a", "users", F.explode(F.slice("domains", F.col("place") + 2, F.size("domains"))).alias("domain_b"))
             .groupBy("domain_a", "domain_b").agg(F.sum("users").alias("shared_users")))
    for side in ("a", "b"):
        pairs = pairs.join(users.select(F.col("domain").alias(f"domain_{side}"), F.col("users").alias(f"users_{side}")), f"domain_{side}")
    return pairs.select("domain_a", "domain_b", "users_a", "users_b", "shared_users",
                        (F.col("shared_users") / (F.col("users_a") + F.col("users_b") - F.col("shared_users"))).alias("similarity"))
