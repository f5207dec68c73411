"""Jobs over page creations against their SQL on random records built to
stress the tie-break rules: few message ids, copies that disagree, equal
arrival times, nulls and excluded domains.  All records are made up."""

import datetime as dt
import os
import random
import tempfile

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from compare import _plain
from pagepulse import schema as S
from pagepulse.operators import cleaning, profiles, tables
from pagepulse.plans import events as EV
from pagepulse.plans import lookups as LK
from pagepulse.streaming import dedup

UTC = dt.timezone.utc
DAY = dt.datetime(2026, 3, 9, tzinfo=UTC)


def _records(seed: int, n: int = 700):
    rng = random.Random(seed)
    arrivals = [DAY + dt.timedelta(hours=rng.randint(0, 40), minutes=rng.randint(0, 59))
                for _ in range(25)]

    def pick(pool, none_share=0.03):
        return None if rng.random() < none_share else rng.choice(pool)

    rows = []
    for _ in range(n):
        minute = rng.choice([0, 0, 59, rng.randint(0, 59)])
        event_ts = DAY + dt.timedelta(hours=rng.randint(0, 23), minutes=minute,
                                      milliseconds=rng.choice([0, 999, rng.randint(0, 999)]))
        rows.append((
            f"m{rng.randint(0, 80):03d}",
            event_ts,
            rng.choice(arrivals),
            pick(["en.wiki", "de.wiki", "ru.wiki", "rue.wiki", "RU.wiki", "peru.wiki", "en.wiki "]),
            pick([1001, 1002, 5, 10, 20, 30]),
            pick(["Ann", "Ann ", "Bot", "Jo Lee", "L'eau"]),
            pick([True, False]),
            pick([1, 2, 3, 10, 11]),
            pick(["A", "B", "", "C'd", "Zz"]),
        ))
    return rows


@pytest.fixture(scope="module", params=[3, 17])
def case(request, spark):
    rows = _records(request.param)
    folder = tempfile.mkdtemp(prefix="random-records-")
    cols = list(zip(*rows))
    table = pa.table({
        f.name: pa.array(list(values), type={
            "string": pa.string(), "timestamp": pa.timestamp("us", tz="UTC"),
            "bigint": pa.int64(), "boolean": pa.bool_()}[f.dataType.simpleString()])
        for f, values in zip(S.PAGE_CREATIONS.fields, cols)})
    path = os.path.join(folder, "page_creations.parquet")
    pq.write_table(table, path)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW page_creations AS SELECT * FROM read_parquet('{path}')")
    return spark.read.schema(S.PAGE_CREATIONS).parquet(path), con


def _same(df, con, sql):
    got = sorted((tuple(_plain(v) for v in r) for r in df.collect()), key=repr)
    want = sorted((tuple(_plain(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)
    assert got == want


AS_OF = "2026-03-09 12:30:00"


def test_clean_events(case):
    records, con = case
    _same(cleaning.load_page_events(records), con, EV.LOAD_PAGE_EVENTS_SQL)


def test_profiles_and_audits(case):
    records, con = case
    events = cleaning.load_page_events(records)
    _same(profiles.user_renames(events), con, EV.USER_RENAMES_SQL)
    _same(profiles.page_id_collisions(events), con, EV.PAGE_ID_COLLISIONS_SQL)
    _same(profiles.user_activity_summary(events), con, EV.USER_ACTIVITY_SUMMARY_SQL)
    _same(profiles.redelivery_audit(records), con, EV.REDELIVERY_AUDIT_SQL)
    arrival = cleaning.load_page_events(records, keep_arrival=True)
    _same(profiles.late_arrival_audit(arrival), con, EV.LATE_ARRIVAL_AUDIT_SQL)


def test_lookups_and_first_copies(case):
    from pagepulse.operators import lookups
    records, con = case
    user_hour = tables.user_hour_table(records)
    _same(lookups.active_users_in_hour(user_hour, 14), con, LK.ACTIVE_USERS_IN_HOUR_SQL)
    _same(lookups.active_users_lifetime_pages(user_hour, tables.user_pages_table(records), 14),
          con, LK.ACTIVE_USERS_LIFETIME_PAGES_SQL)
    _same(dedup.first_copies(records), con, dedup.STREAM_DEDUP_SQL)
