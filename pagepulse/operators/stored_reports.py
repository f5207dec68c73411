"""Stored reports in their text form: reading the newest run per window,
rendering reports as text, parsing the text back and reconciling it with
counts recomputed from the events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagepulse.functions import time as TF

STORED_COLUMNS = ["run_id", "run_at", "time_start", "time_end", "window_start",
                  "window_end", "statistics"]

# Plain-text entry forms of the stored statistics.
DOMAIN_ENTRY = r"(?s)^\{(.*): ([0-9]+)\}\z"
BOT_ENTRY = r"(?s)^\{domain: (.*), created_by_bots: ([0-9]+)\}\z"
# What a domain can't hold; a lone ',' or ':' is allowed.
NOT_IN_DOMAIN = ("{", "}", ", ", ": ")
# The entry list inside the outer brackets; (?s) lets names and titles
# hold any line separator.
LIST_BODY = r"(?s)^\[(.*)\]$"
# Entries are separated by ", " between "}" and "{" (or around text that
# is not an entry, which is then skipped).
ENTRY_SPLIT = r", (?=\{)|(?<=\}), "
USER_ENTRY = (r"(?s)^\{user_id: ([0-9]+), user_name: (.*), num_pages_created: ([0-9]+), "
              r"page_titles: \[(.*)\]\}$")


def _newest(df: DataFrame, keys, more=()) -> DataFrame:
    """The row greatest in (run_at, run_id) per key; ``more`` names further
    columns to keep."""
    order = F.struct("run_at", "run_id", *[c for c in STORED_COLUMNS if c not in ("run_at", "run_id")], *more)
    best = df.groupBy(*keys).agg(F.max(order).alias("_b"))
    return best.select(*[F.col("_b")[c].alias(c) for c in [*STORED_COLUMNS, *more]])


def read_report(stored: DataFrame, report: str = "first_request") -> DataFrame:
    """Newest run per window of one report.  Legacy rows (no window) are
    grouped by their hour label among themselves."""
    rows = stored.where(F.col("report") == F.lit(report))
    legacy_label = F.when(F.col("window_start").isNull(), F.col("time_start"))
    rows = rows.withColumn("_legacy", legacy_label)
    return _newest(rows, ["window_start", "_legacy"])


def latest_report_per_label(stored: DataFrame, report: str = "first_request") -> DataFrame:
    """The label view of a stored report: the newest row per hour label
    whatever the date, so at most 24 rows, as a store keyed by the label
    alone would hold them."""
    rows = stored.where(F.col("report") == F.lit(report))
    return _newest(rows, ["time_start"]).select(
        "time_start", "run_id", "run_at", "time_end", "window_start", "window_end", "statistics")


def _entries(statistics) -> F.Column:
    inner = F.regexp_extract(statistics, LIST_BODY, 1)
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, ENTRY_SPLIT))


def parse_stored_domain_counts(stored: DataFrame) -> DataFrame:
    """One (domain, count) row per well-formed entry of the domain and bot
    reports; malformed entries are skipped."""
    rows = stored.where(F.col("report").isin("first_request", "second_request"))
    exploded = rows.select("run_id", "report", F.explode(_entries(F.col("statistics"))).alias("e"))
    first = exploded.where(F.col("report") == "first_request").select(
        "run_id", "report",
        F.regexp_extract("e", DOMAIN_ENTRY, 1).alias("domain"),
        F.regexp_extract("e", DOMAIN_ENTRY, 2).alias("n"),
        F.col("e").rlike(DOMAIN_ENTRY).alias("ok"))
    second = exploded.where(F.col("report") == "second_request").select(
        "run_id", "report",
        F.regexp_extract("e", BOT_ENTRY, 1).alias("domain"),
        F.regexp_extract("e", BOT_ENTRY, 2).alias("n"),
        F.col("e").rlike(BOT_ENTRY).alias("ok"))
    both = first.unionByName(second).where(F.col("ok"))
    for part in NOT_IN_DOMAIN:
        both = both.where(~F.col("domain").contains(part))
    return both.select("run_id", "report", "domain",
                       F.expr("try_cast(n AS BIGINT)").alias("num")).where(F.col("num").isNotNull())


def parse_stored_top_users(stored: DataFrame) -> DataFrame:
    """Typed entries of the top-users report: rank (position), user id,
    name, count and title list.  The text is unescaped, so names or titles
    holding ``", "`` or brackets are split as written."""
    rows = stored.where(F.col("report") == "third_request")
    inner = F.regexp_extract("statistics", LIST_BODY, 1)
    parts = F.when(inner == "", F.array().cast("array<string>")).otherwise(
        F.split(inner, r"(?<=\]\}), (?=\{user_id: )"))
    exploded = rows.select("run_id", "window_start", "window_end",
                           F.posexplode(parts).alias("pos", "e"))
    ok = exploded.where(F.col("e").rlike(USER_ENTRY))
    titles = F.regexp_extract("e", USER_ENTRY, 4)
    return ok.select(
        "run_id", "window_start", "window_end",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.expr(f"try_cast(regexp_extract(e, '{_sql(USER_ENTRY)}', 1) AS BIGINT)").alias("user_id"),
        F.regexp_extract("e", USER_ENTRY, 2).alias("user_name"),
        F.expr(f"try_cast(regexp_extract(e, '{_sql(USER_ENTRY)}', 3) AS BIGINT)").alias("num_pages_created"),
        F.when(titles == "", F.array().cast("array<string>")).otherwise(F.split(titles, ", ")).alias("page_titles"))


def _sql(pattern: str) -> str:
    return pattern.replace("\\", "\\\\").replace("'", "\\'")


def reconcile_stored_domain_report(stored: DataFrame, history: DataFrame,
                                   report: str = "first_request",
                                   value: str = "num_messages") -> DataFrame:
    """Stored per-domain hourly counts against counts recomputed from the
    events, for every stored window (newest run per window; legacy rows
    without a window are left out).  ``history`` holds ``hour_start``,
    ``domain`` and the recomputed ``value``; for the bot report it is the
    per-hour count of flagged-bot events."""
    newest = read_report(stored, report).where(F.col("window_start").isNotNull())
    parsed = parse_stored_domain_counts(newest.withColumn("report", F.lit(report)))
    stored_counts = (parsed.join(newest.select("run_id", "window_start"), "run_id")
                     .groupBy("window_start", "domain").agg(F.sum("num").alias("stored")))
    windows = newest.select("window_start").distinct()
    recomputed = (history.select(F.col("hour_start").alias("window_start"), "domain",
                                 F.col(value).alias("recomputed"))
                  .join(windows, "window_start", "left_semi"))
    both = stored_counts.join(recomputed, ["window_start", "domain"], "full_outer")
    return both.select("window_start", "domain", "stored", "recomputed",
                       (F.coalesce("recomputed", F.lit(0)) - F.coalesce("stored", F.lit(0)))
                       .cast("bigint").alias("diff"))


def hourly_report_freshness(stored: DataFrame) -> DataFrame:
    """Per hour of the stored domain and bot reports: the run that published it
    first, how many runs did, and whether a later one changed its figures."""
    runs = stored.where(F.col("report").isin("first_request", "second_request") & F.col("window_start").isNotNull())
    # A run's figures are bounded by the number of domains.
    figures = (parse_stored_domain_counts(runs).groupBy("run_id", "domain").agg(F.sum("num").alias("num"))
               .groupBy("run_id").agg(F.sort_array(F.collect_list(F.struct("domain", "num"))).alias("figures")))
    none = F.array().cast("array<struct<domain: string, num: bigint>>")
    in_order = Window.partitionBy("report", "window_start").orderBy("run_at", "run_id")
    compared = (runs.join(figures, "run_id", "left").withColumn("figures", F.coalesce("figures", none))
                .select("report", "window_start", "run_id", "run_at",
                        (F.col("figures") != F.first("figures").over(in_order)).alias("differs"),
                        (F.col("figures") != F.lag("figures").over(in_order)).alias("changes")))
    first = F.min(F.struct("run_at", "run_id"))
    return compared.groupBy("report", "window_start").agg(
        first["run_id"].alias("first_run_id"), first["run_at"].alias("first_run_at"),
        F.count(F.lit(1)).alias("runs"), F.max("differs").alias("changed"),
        F.max(F.when(F.col("changes"), F.col("run_at"))).alias("last_changed_at"))


HOUR_KEYS = ["window_start", "window_end", "time_start", "time_end"]


def nest_domain_report(counts: DataFrame, value: str) -> DataFrame:
    """One row per report window holding its entries as a typed array of
    (domain, value) structs in domain order.  A window's list is bounded by
    the number of domains, not by its events."""
    return counts.groupBy(*HOUR_KEYS).agg(
        F.sort_array(F.collect_list(F.struct("domain", value))).alias("statistics"))


def nest_top_users(top: DataFrame) -> DataFrame:
    """One row per window with its ranked users (at most k) as structs."""
    with_labels = top
    for name, src in (("time_start", "window_start"), ("time_end", "window_end")):
        if name not in top.columns:
            with_labels = with_labels.withColumn(name, F.concat(
                F.pmod(F.floor(F.unix_micros(src) / 3_600_000_000), F.lit(24)).cast("string"),
                F.lit(":00")))
    nested = with_labels.groupBy(*HOUR_KEYS).agg(F.sort_array(F.collect_list(F.struct(
        "rank", "user_id", "user_name", "num_pages_created", "page_titles"))).alias("_s"))
    return nested.select(*HOUR_KEYS,
                         F.transform("_s", lambda e: e.dropFields("rank")).alias("statistics"))


def domain_count_maps(statistics, value: str = "num_messages") -> F.Column:
    """Domain-report entries as one-entry maps ``{domain: count}``."""
    col = F.col(statistics) if isinstance(statistics, str) else statistics
    return F.transform(col, lambda e: F.create_map(e.getField("domain"), e.getField(value)))


def statistics_json(statistics) -> F.Column:
    """Entries as JSON text."""
    col = F.col(statistics) if isinstance(statistics, str) else statistics
    return F.to_json(col)


def _plain(c) -> F.Column:
    return c.cast("string")


def _bracketed(entries, render) -> F.Column:
    return F.concat(F.lit("["), F.array_join(F.transform(entries, render), ", "), F.lit("]"))


def plain_domain_counts(statistics, value: str = "num_messages") -> F.Column:
    """``[{D: N}, ...]``, the plain style of the domain report."""
    return _bracketed(statistics, lambda e: F.concat(
        F.lit("{"), e.getField("domain"), F.lit(": "), _plain(e.getField(value)), F.lit("}")))


def plain_bot_counts(statistics) -> F.Column:
    """``[{domain: D, created_by_bots: N}, ...]``."""
    return _bracketed(statistics, lambda e: F.concat(
        F.lit("{domain: "), e.getField("domain"), F.lit(", created_by_bots: "),
        _plain(e.getField("created_by_bots")), F.lit("}")))


def plain_top_users(statistics) -> F.Column:
    """``[{user_id: U, user_name: S, num_pages_created: C, page_titles: [..]}, ...]``."""
    return _bracketed(statistics, lambda e: F.concat(
        F.lit("{user_id: "), _plain(e.getField("user_id")),
        F.lit(", user_name: "), e.getField("user_name"),
        F.lit(", num_pages_created: "), _plain(e.getField("num_pages_created")),
        F.lit(", page_titles: ["), F.array_join(e.getField("page_titles"), ", "),
        F.lit("]}")))


def render_report_text(domain_counts: DataFrame, bot_counts: DataFrame,
                       top_users: DataFrame) -> DataFrame:
    """The three reports as stored text rows in the plain quote-free style.

    Entries of the two domain reports are ordered by domain; top users by
    rank.  Every apostrophe is removed from the text, as the stored text
    style requires (it has no quoting).
    """
    first = nest_domain_report(domain_counts, "num_messages").select(
        F.lit("first_request").alias("report"), *HOUR_KEYS,
        plain_domain_counts("statistics").alias("statistics"))
    second = nest_domain_report(bot_counts, "created_by_bots").select(
        F.lit("second_request").alias("report"), *HOUR_KEYS,
        plain_bot_counts("statistics").alias("statistics"))
    third = nest_top_users(top_users).select(
        F.lit("third_request").alias("report"), *HOUR_KEYS,
        plain_top_users("statistics").alias("statistics"))
    out = first.unionByName(second).unionByName(third)
    return out.select("report", *HOUR_KEYS,
                      F.regexp_replace("statistics", "'", "").alias("statistics"))


# Hours between a run and the windows it may have written, by report.
WINDOW_LAGS = {"first_request": (2, 7), "second_request": (2, 7), "third_request": (7, 7)}
WINDOW_HOURS = {"first_request": 1, "second_request": 1, "third_request": 6}


def dated_reports(stored: DataFrame) -> DataFrame:
    """Stored rows with the window each one covers, and ``reason`` where none
    can be told.

    Old rows carry hour labels only.  Their window is the hour before the run
    that has the label and that a run on time would have written.
    """
    run_hour = TF.hour_start("run_at")
    report, lags = F.col("report"), F.create_map(*[x for name, (low, high) in WINDOW_LAGS.items() for x in (
        F.lit(name), F.sequence(F.lit(low), F.lit(high)))])
    hours = F.transform(lags[report], lambda lag: run_hour - F.make_dt_interval(F.lit(0), lag))
    dated = F.filter(hours, lambda hour: TF.hour_label(hour) == F.col("time_start"))
    length = F.create_map(*[F.lit(x) for pair in WINDOW_HOURS.items() for x in pair])[report]
    start = F.coalesce("window_start", F.get(dated, F.lit(0)))
    reason = F.when(~report.isin(*WINDOW_LAGS), F.lit("unknown_report")).when(start.isNull(), F.lit("no_matching_hour"))
    return (stored.withColumn("reason", reason).withColumn("window_start", F.when(F.col("reason").isNull(), start).otherwise(F.col("window_start")))
            .withColumn("window_end", F.when(F.col("reason").isNull(), F.col("window_start") + F.make_dt_interval(F.lit(0), length))
                        .otherwise(F.col("window_end"))))


def migrated_reports(dated: DataFrame) -> DataFrame:
    """Typed entries of the newest run for each report and window: one row for
    each domain, and one with the text for the top-users report, whose names and
    titles can't be told apart safely."""
    newest = _newest(dated.where(F.col("reason").isNull()), ["report", "window_start"], ["report"])
    counts = (parse_stored_domain_counts(newest).groupBy("run_id", "report", "domain").agg(F.sum("num").alias("value"))
              .join(newest.select("run_id", "report", "window_start", "window_end"), ["run_id", "report"])
              .withColumn("statistics", F.lit(None).cast("string")))
    users = newest.where(F.col("report") == "third_request").select(
        "*", F.lit(None).cast("string").alias("domain"), F.lit(None).cast("long").alias("value"))
    columns = ["report", "window_start", "window_end", "domain", "value", "statistics", "run_id"]
    return counts.select(columns).unionByName(users.select(columns))
