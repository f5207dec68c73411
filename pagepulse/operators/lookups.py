"""On-demand lookups: domains, pages by user, page counts, titles and the
users active in an hour.  Values enter as literals, never as SQL text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepulse.functions.text import trim_whitespace
from pagepulse.operators.cleaning import within
from pagepulse.session import materialize

DEFAULT_HOUR = 14


def list_domains(events: DataFrame) -> DataFrame:
    return events.select("domain").distinct()


def pages_by_user(user_pages: DataFrame, user_id: int) -> DataFrame:
    """Pages a user created with their kept titles, in the text order of
    the page id (``10`` before ``9``), as the key-ordered store returns them."""
    return (user_pages.where(F.col("user_id") == F.lit(user_id).cast("bigint"))
            .select("page_id", "page_title")
            .orderBy(F.col("page_id").cast("string")))


def domain_page_count(events: DataFrame, domain: str) -> DataFrame:
    """Exactly one row: distinct page ids created on ``domain`` (0 if none)."""
    return (events.where(F.col("domain") == F.lit(domain))
            .agg(F.countDistinct("page_id").alias("num_articles")))


def all_domain_page_counts(events: DataFrame) -> DataFrame:
    return events.groupBy("domain").agg(F.countDistinct("page_id").alias("num_articles"))


def page_by_id(page_titles: DataFrame, page_id: int | None = None) -> DataFrame:
    """The kept title of ``page_id``; the least stored id when not given."""
    if page_id is not None:
        return page_titles.where(F.col("page_id") == F.lit(page_id).cast("bigint")).select("page_title")
    return page_titles.orderBy("page_id").limit(1).select("page_title")


def _users_in_hour(user_hour: DataFrame) -> DataFrame:
    return user_hour.groupBy("hour", "user_id").agg(
        F.min(F.struct("message_id", "user_name"))["user_name"].alias("user_name"),
        F.count(F.lit(1)).alias("num_pages_created"))


def active_users_in_hour(user_hour: DataFrame, hour: int = DEFAULT_HOUR) -> DataFrame:
    """Users with events in one UTC hour of the day, pooled over all dates.

    The count is the user's distinct messages in that hour; the name is the
    one on the user's least message id.  Ordered by user id as text.
    """
    rows = user_hour.where(F.col("hour") == F.lit(hour))
    return (_users_in_hour(rows).select("user_id", "user_name", "num_pages_created")
            .orderBy(F.col("user_id").cast("string")))


def active_users_all_hours(user_hour: DataFrame) -> DataFrame:
    """The users-in-an-hour answer for all 24 hours at once."""
    return _users_in_hour(user_hour).select("hour", "user_id", "user_name", "num_pages_created")


def active_users_lifetime_pages(user_hour: DataFrame, user_pages: DataFrame,
                                hour: int = DEFAULT_HOUR) -> DataFrame:
    """Users active in an hour of the day, each with their all-time count of
    distinct page ids (rows of the user-pages table)."""
    active = active_users_in_hour(user_hour, hour).select("user_id", "user_name")
    lifetime = user_pages.groupBy("user_id").agg(F.count(F.lit(1)).alias("num_pages_created"))
    return (active.join(lifetime, "user_id", "left")
            .select("user_id", "user_name",
                    F.coalesce("num_pages_created", F.lit(0).cast("bigint")).alias("num_pages_created"))
            .orderBy(F.col("user_id").cast("string")))


def active_users_presence(user_hour: DataFrame, hour: int = DEFAULT_HOUR) -> DataFrame:
    """Users active in an hour, each with the constant count 1: the
    presence view, whose figure is the length of a one-row result."""
    return (active_users_in_hour(user_hour, hour)
            .select("user_id", "user_name", F.lit(1).cast("bigint").alias("num_pages_created")))


def active_users_between(events: DataFrame, start, end) -> DataFrame:
    """Users with events in ``[start, end)``, with the name on their least
    message id and their number of events in the range."""
    rows = within(events, start, end)
    return rows.groupBy("user_id").agg(
        F.min(F.struct("message_id", "user_name"))["user_name"].alias("user_name"),
        F.count(F.lit(1)).alias("num_pages_created"))


# Questions a user can ask.  ``category_b_*`` are the on-demand lookups,
# ``category_a_*`` read a stored report.
LOOKUP_QUESTIONS = ("category_b_1", "category_b_2", "category_b_3", "category_b_4", "category_b_5")
REPORT_QUESTIONS = ("category_a_1", "category_a_2", "category_a_3")


def parse_lookup_requests(requests: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Validate and type the raw parameter of each request.  ``keep`` names
    further columns to return.

    Ids must be 1 to 18 ASCII digits, nothing else; a domain is taken as
    typed; an hour label is valid when the text before its first ``:``,
    trimmed of whitespace, is a one- or two-digit hour 0-23.
    """
    q = F.col("question")
    p = F.col("parameter")
    id_ok = p.isNotNull() & p.rlike(r"^[0-9]{1,18}\z")
    head = trim_whitespace(F.substring_index(p, ":", 1))
    hour_val = F.when(head.rlike(r"^[0-9]{1,2}\z"), head.cast("int"))
    hour_ok = p.isNotNull() & hour_val.isNotNull() & (hour_val <= 23)
    valid = (F.when(q.isin("category_b_1", *REPORT_QUESTIONS), F.lit(True))
             .when(q.isin("category_b_2", "category_b_4"), id_ok)
             .when(q == "category_b_3", p.isNotNull())
             .when(q == "category_b_5", hour_ok)
             .otherwise(F.lit(False)))
    return requests.select(
        "request_id", "question", valid.alias("valid"),
        F.when(valid & (q == "category_b_2"), p.cast("bigint")).alias("user_id"),
        F.when(valid & (q == "category_b_3"), p).alias("domain"),
        F.when(valid & (q == "category_b_4"), p.cast("bigint")).alias("page_id"),
        F.when(valid & (q == "category_b_5"), hour_val).alias("hour"),
        *keep,
    )


ANSWER_COLUMNS = ["request_id", "question", "empty", "domain", "page_id", "page_title",
                  "user_id", "user_name", "num"]


def _answer(df: DataFrame, **cols) -> DataFrame:
    exprs = []
    for name in ANSWER_COLUMNS:
        if name in cols:
            exprs.append(cols[name].alias(name))
        elif name in ("request_id", "question"):
            exprs.append(F.col(name))
        else:
            kind = {"domain": "string", "page_title": "string", "user_name": "string",
                    "page_id": "bigint", "user_id": "bigint", "num": "bigint",
                    "empty": "boolean"}[name]
            exprs.append(F.lit(None).cast(kind).alias(name))
    return df.select(*exprs)


# Parts into which the answers of one key are split.
ANSWER_PARTS = 64
# Groups in which the requests of one key are gathered, and the most requests of a list.
REQUEST_GROUPS = 8
REQUESTS_IN_LIST = 512


def requested(records: DataFrame, parsed: DataFrame, key: str) -> DataFrame:
    """The records whose ``key`` some valid request asks for.  ``key`` is a
    grouping key of the lookup table built from them, so the answers stay the
    same and only the pages or users asked for are aggregated."""
    wanted = parsed.where(F.col("valid") & F.col(key).isNotNull()).select(key).distinct()
    return records.join(wanted, key, "left_semi")


def _join_lists(requests: DataFrame, answers: DataFrame, key: str, split_by: str) -> DataFrame:
    """Requests with all answers of their ``key``.  Requests without an answer
    keep one row.

    Many requests can share a key with many answers.  So the answers of a key are
    split by a hash of ``split_by``, and each part meets the key's requests as
    lists of their ids.  No task holds a whole key.  An answer is written for all
    requests of a list, one after the other, and the next answer for the same list:
    Parquet stores such repeats in little space if the lists are neither short nor long.
    """
    def part(column: str, parts: int) -> F.Column:
        return F.pmod(F.xxhash64(column), F.lit(parts)).cast("int")

    starts = F.sequence(F.lit(1), F.size("_all"), F.lit(REQUESTS_IN_LIST))
    asked = (requests.groupBy(*sorted({"question", key}), part("request_id", REQUEST_GROUPS).alias("_group"))
             .agg(F.collect_list(F.struct("request_id")).alias("_all"))
             .withColumn("_requests", F.explode(F.transform(starts, lambda i: F.slice("_all", i, REQUESTS_IN_LIST))))
             .drop("_group", "_all")
             .withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(ANSWER_PARTS - 1)))))
    # Spark's size estimate leaves out the copies for each part, so without the
    # hint it would gather and broadcast them all.
    found = asked.hint("merge").join(answers.withColumn("_part", part(split_by, ANSWER_PARTS)), [key, "_part"])
    found = found.select("*", F.inline("_requests")).drop("_requests", "_part")
    return found.unionByName(requests.join(answers.select(key).distinct(), key, "left_anti"), allowMissingColumns=True)


def answer_lookup_requests(parsed: DataFrame, events: DataFrame, user_pages: DataFrame,
                           page_titles: DataFrame, user_hour: DataFrame) -> DataFrame:
    """Answer every logged lookup in one batch.

    Each question joins its requests to the matching lookup table on the
    parameter, so all requests of a kind share one join.  A request that is
    invalid, or whose answer is empty, yields one row with ``empty`` true.
    Report questions (``category_a_*``) yield no rows.
    """
    req = parsed.where(F.col("question").startswith("category_b_"))
    ok = req.where(F.col("valid"))

    # One row per domain, computed once: the domain list of category_b_1 and
    # the page counts of category_b_3 both come from it.
    counts = materialize(all_domain_page_counts(events))

    b1 = ok.where(F.col("question") == "category_b_1").select("request_id", "question")
    domains = counts.select("domain").withColumn("question", F.lit("category_b_1"))
    a1 = _answer(_join_lists(b1, domains, "question", "domain"),
                 empty=F.col("domain").isNull(), domain=F.col("domain"))

    b2 = ok.where(F.col("question") == "category_b_2").select("request_id", "question", "user_id")
    up = user_pages.select("user_id", F.col("page_id").alias("_page_id"),
                           F.col("page_title").alias("_page_title"))
    a2 = _answer(_join_lists(b2, up, "user_id", "_page_id"),
                 empty=F.col("_page_id").isNull(),
                 page_id=F.col("_page_id"), page_title=F.col("_page_title"))

    b3 = ok.where(F.col("question") == "category_b_3").select("request_id", "question", "domain")
    a3 = _answer(b3.join(counts, "domain", "left"),
                 empty=F.lit(False),
                 num=F.coalesce("num_articles", F.lit(0).cast("bigint")))

    b4 = ok.where(F.col("question") == "category_b_4").select("request_id", "question", "page_id")
    pt = page_titles.select("page_id", F.col("page_title").alias("_page_title"),
                            F.lit(True).alias("_hit"))
    a4 = _answer(b4.join(pt, "page_id", "left"),
                 empty=F.col("_hit").isNull(),
                 page_title=F.col("_page_title"))

    b5 = ok.where(F.col("question") == "category_b_5").select("request_id", "question", "hour")
    users = materialize(active_users_all_hours(user_hour))
    a5 = _answer(_join_lists(b5, users, "hour", "user_id"),
                 empty=F.col("user_id").isNull(),
                 user_id=F.col("user_id"), user_name=F.col("user_name"),
                 num=F.col("num_pages_created"))

    bad = req.where(~F.col("valid") | ~F.col("question").isin(*LOOKUP_QUESTIONS))
    a_bad = _answer(bad, empty=F.lit(True))
    return a1.unionByName(a2).unionByName(a3).unionByName(a4).unionByName(a5).unionByName(a_bad)


def page_lookup_timing(requests: DataFrame, records: DataFrame) -> DataFrame:
    """For each valid page lookup, when the page was created and first arrived,
    its age in seconds, and whether it had arrived when it was asked for.

    ``records`` are the passing page-creation records.  Only those of requested
    pages are aggregated, to one row a page before the join.
    """
    asked = (parse_lookup_requests(requests).where((F.col("question") == "category_b_4") & F.col("valid"))
             .select("request_id", "page_id"))
    pages = (records.join(asked.select("page_id").distinct(), "page_id", "left_semi").groupBy("page_id")
             .agg(F.min("event_ts").alias("created_at"), F.min("received_at").alias("arrived_at")))
    age = (F.unix_micros("asked_at") - F.unix_micros("created_at")) / 1e6
    return (asked.join(requests.select("request_id", "asked_at"), "request_id").join(pages, "page_id", "left")
            .select("request_id", "page_id", "asked_at", "created_at", "arrived_at", age.alias("age_seconds"),
                    F.coalesce(F.col("arrived_at") <= F.col("asked_at"), F.lit(False)).alias("found")))
