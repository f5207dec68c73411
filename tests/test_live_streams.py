"""Streams that report sessions as they end and lookups of new pages give what
the batch jobs give, across a stop and restart."""

import datetime as dt

import pytest

from compare import assert_same_rows
from pagepulse import schema as S
from pagepulse.operators.cleaning import load_page_events
from pagepulse.operators.sessions import user_creation_sessions
from pagepulse.streaming import requests, sessions

START = dt.datetime(2024, 5, 1, 9, 0)
COLUMNS = ["user_id", "session_start", "session_end", "events", "pages"]


def creation(minute, user, page, domain="a.org", message=None):
    """A page creation made up for the test."""
    at = START + dt.timedelta(minutes=minute)
    return (message or f"m{minute}-{user}-{page}", at, at, domain, user, f"user {user}", False, page, f"page {page}")


# Pauses of exactly 30 minutes stay inside a session, longer ones end it.
CREATIONS = [
    [creation(0, 1, 10), creation(30, 1, 10, "b.org"), creation(61, 1, 11), creation(5, 2, 12), creation(5, 2, 12),
     creation(20, 3, 13), creation(40, 3, 13, message="again")],
    [creation(60, 3, 14), creation(89, 3, 15), creation(200, 1, 16), creation(61, 1, 11), creation(201, 2, None)],
    [creation(215, 1, 17), creation(400, 2, 18)],
    [creation(5000, 9, 19)],
]


def write_part(spark, folder, name, rows, struct):
    spark.createDataFrame(rows, struct).coalesce(1).write.parquet(f"{folder}/{name}")


def test_sessions_are_reported_when_they_end(spark, tmp_path):
    out, checkpoint, found = f"{tmp_path}/out", f"{tmp_path}/checkpoint", []
    for number, rows in enumerate(CREATIONS):
        write_part(spark, f"{tmp_path}/in", f"part={number}", rows, S.PAGE_CREATIONS)
        sessions.start_live_sessions(spark, f"{tmp_path}/in/*", out, checkpoint)
        found.append(spark.read.parquet(out).count())
    everything = spark.createDataFrame(sum(CREATIONS, []), S.PAGE_CREATIONS)
    expected = user_creation_sessions(load_page_events(everything)).where("user_id <> 9").select(COLUMNS).collect()
    assert sorted(map(tuple, spark.read.parquet(out).select(COLUMNS).collect())) == sorted(map(tuple, expected))
    assert found == sorted(found) and 0 < found[1] < found[3] == len(expected)


def test_lookups_of_new_pages_meet_their_creation_in_either_order(spark, tmp_path):
    def ask(number, minute, parameter, question="category_b_4"):
        return number, START + dt.timedelta(minutes=minute), question, parameter

    asked = [[ask(1, 10, "10"), ask(2, 60, "10"), ask(3, 61, "10"), ask(4, 70, "14"), ask(5, 30, "x"), ask(6, 30, None)],
             [ask(7, 59, "14"), ask(8, 100, "14"), ask(9, 62, "11", "category_b_2")]]
    for number, rows in enumerate(asked):
        write_part(spark, f"{tmp_path}/asked", f"part={number}", rows, S.LOOKUP_REQUESTS)
        write_part(spark, f"{tmp_path}/created", f"part={number}", CREATIONS[number], S.PAGE_CREATIONS)
        requests.start_new_page_lookups(spark, f"{tmp_path}/asked/*", f"{tmp_path}/created/*", f"{tmp_path}/out",
                                        f"{tmp_path}/checkpoint", soon="1 hour")
    tables = [spark.createDataFrame(sum(parts, []), kind) for parts, kind in ((asked, S.LOOKUP_REQUESTS), (CREATIONS[:2], S.PAGE_CREATIONS))]
    batch = requests.new_page_lookups(*tables, soon="1 hour")
    streamed = spark.read.parquet(f"{tmp_path}/out").select(batch.columns)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))
    assert sorted((r.request_id, r.domain, r.seconds_after) for r in streamed.collect()) == [
        (1, "a.org", 600), (2, "a.org", 3600), (2, "b.org", 1800), (3, "b.org", 1860), (4, "a.org", 600), (8, "a.org", 2400)]


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_new_page_requests_match_sql(spark, data_dir, scale):
    assert_same_rows(requests.new_page_requests(spark, f"{data_dir}/{scale}"), f"{data_dir}/{scale}", requests.NEW_PAGE_REQUESTS_SQL)


def test_live_user_sessions_run_over_stored_tables(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    found = sessions.live_user_sessions(spark, root)
    events = load_page_events(spark.read.parquet(f"{root}/page_creations.parquet"))
    expected = user_creation_sessions(events).select(COLUMNS)
    assert found.count() > 0.9 * expected.count()
    assert found.select(COLUMNS[:3]).exceptAll(expected.select(COLUMNS[:3])).count() <= 0.01 * expected.count()
