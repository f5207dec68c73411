"""Hand-derived answers on a 13-event fixture covering both window edges,
midnight, a redelivery, a rename, an id collision and excluded domains.

All rows are made up for the test.  The run time 2024-01-02 03:00 gives the
report window [2024-01-01 20:00, 2024-01-02 02:00).
"""

import datetime as dt

import pytest

from pagepulse import schema as S
from pagepulse.operators import cleaning, lookups, reports, tables

AS_OF = "2024-01-02 03:00:00"

# (message_id, event_ts, domain, user_id, user_name, user_is_bot, page_id, page_title)
FIXTURE = [
    ("m01", "2024-01-01 19:59:59.999", "en", 1, "Ann", False, 9, "Early"),
    ("m02", "2024-01-01 20:00:00.000", "en", 1, "Ann", False, 10, "Alpha"),
    ("m02", "2024-01-01 20:00:00.000", "en", 1, "Ann", False, 10, "Alpha"),
    ("m03", "2024-01-01 20:30:00.000", "de", 2, "Bot", True, 10, "Beta"),
    ("m04", "2024-01-01 21:00:00.000", "ru", 1, "Ann", False, 20, "Skip1"),
    ("m05", "2024-01-01 21:10:00.000", "rue", 1, "Ann", False, 21, "Skip2"),
    ("m06", "2024-01-01 22:00:00.000", "en", None, "Anon", False, 22, "Skip3"),
    ("m07", "2024-01-01 23:15:00.000", "en", 2, "Bot", True, 11, "Gamma"),
    ("m08", "2024-01-02 00:05:00.000", "en", 1, "Anna", False, 12, "Delta"),
    ("m09", "2024-01-02 01:00:00.000", "fr", 3, "Jo Lee", False, 13, "L'eau"),
    ("m10", "2024-01-02 01:59:59.999", "en", 2, "Bot", True, 14, "Last"),
    ("m11", "2024-01-02 02:00:00.000", "en", 3, "Jo Lee", False, 15, "Late"),
    ("m12", "2024-01-02 20:10:00.000", "en", 1, "Anna", False, 16, "Next"),
]


def _ts(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def records(spark):
    base = _ts("2024-01-03 00:00:00")
    rows = [(m, _ts(t), base + dt.timedelta(seconds=i), d, u, n, b, p, title)
            for i, (m, t, d, u, n, b, p, title) in enumerate(FIXTURE)]
    return spark.createDataFrame(rows, S.PAGE_CREATIONS)


@pytest.fixture(scope="module")
def events(records):
    return cleaning.load_page_events(records)


def _hours(df, value):
    return sorted((r["time_start"], r["domain"], r[value]) for r in df.collect())


def test_clean_events(events):
    assert events.count() == 9


def test_hourly_domain_counts(events):
    got = _hours(reports.hourly_domain_counts(events, AS_OF), "num_messages")
    assert got == sorted([("20:00", "de", 1), ("20:00", "en", 1), ("23:00", "en", 1),
                          ("0:00", "en", 1), ("1:00", "en", 1), ("1:00", "fr", 1)])


def test_time_labels_wrap_at_midnight(events):
    rows = reports.hourly_domain_counts(events, AS_OF).collect()
    labels = {(r["time_start"], r["time_end"]) for r in rows}
    assert ("23:00", "0:00") in labels and ("0:00", "1:00") in labels


def test_bot_counts(events):
    got = _hours(reports.bot_domain_counts(events, AS_OF), "created_by_bots")
    assert got == sorted([("20:00", "de", 1), ("23:00", "en", 1), ("1:00", "en", 1)])


def test_bot_totals(events):
    got = sorted((r["domain"], r["created_by_bots"])
                 for r in reports.bot_domain_totals(events, AS_OF).collect())
    assert got == [("de", 1), ("en", 2)]


def test_human_counts(events):
    got = _hours(reports.human_domain_counts(events, AS_OF), "created_by_humans")
    assert got == sorted([("20:00", "en", 1), ("0:00", "en", 1), ("1:00", "fr", 1)])


def test_top_users(events):
    rows = reports.top_users_with_titles(events, AS_OF).orderBy("rank").collect()
    got = [(r["user_id"], r["user_name"], r["num_pages_created"], r["page_titles"]) for r in rows]
    assert got == [(2, "Bot", 3, ["Beta", "Gamma", "Last"]),
                   (1, "Ann", 1, ["Alpha", "Delta"]),
                   (1, "Anna", 1, ["Alpha", "Delta"]),
                   (3, "Jo Lee", 1, ["L'eau"])]


def test_empty_window_gives_no_top_users(events):
    assert reports.top_users_with_titles(events, "2030-01-01 00:00:00").count() == 0


def test_list_domains(events):
    assert sorted(r[0] for r in lookups.list_domains(events).collect()) == ["de", "en", "fr"]


def test_pages_by_user_in_text_order(records):
    rows = lookups.pages_by_user(tables.user_pages_table(records), 1).collect()
    assert [(r[0], r[1]) for r in rows] == [(10, "Alpha"), (12, "Delta"), (16, "Next"),
                                             (9, "Early")]


def test_domain_page_count(events):
    assert lookups.domain_page_count(events, "en").collect()[0][0] == 7
    assert lookups.domain_page_count(events, "xx").collect()[0][0] == 0


def test_page_by_id(records):
    titles = tables.page_titles_table(records)
    assert [r[0] for r in lookups.page_by_id(titles, 10).collect()] == ["Beta"]
    assert lookups.page_by_id(titles, 999).count() == 0


def test_active_users_in_hour(records):
    user_hour = tables.user_hour_table(records)
    got = [tuple(r) for r in lookups.active_users_in_hour(user_hour, 20).collect()]
    assert got == [(1, "Ann", 2), (2, "Bot", 1)]
    got = [tuple(r) for r in lookups.active_users_lifetime_pages(
        user_hour, tables.user_pages_table(records), 20).collect()]
    assert got == [(1, "Ann", 4), (2, "Bot", 3)]
    got = [tuple(r) for r in lookups.active_users_presence(user_hour, 20).collect()]
    assert got == [(1, "Ann", 1), (2, "Bot", 1)]
