"""Later runs replace everything they cover, and odd text can't break the
parsers.  All rows are made up for the tests."""

import datetime as dt
import tempfile

from pagepulse import schema as S
from pagepulse.operators import lookups, stored_reports

HOUR = dt.datetime(2024, 1, 1, 10, tzinfo=dt.timezone.utc)


def _records(spark, bot):
    root = tempfile.mkdtemp(prefix="fix-")
    row = ("m", HOUR, HOUR, "en", 1, "Ann", bot, 1, "T")
    spark.createDataFrame([row], S.PAGE_CREATIONS).write.parquet(root + "/page_creations.parquet")
    return root


def test_ids_end_where_the_digits_end(spark):
    rows = [(1, HOUR, "category_b_2", "123\n"), (2, HOUR, "category_b_2", "123")]
    parsed = lookups.parse_lookup_requests(spark.createDataFrame(rows, S.LOOKUP_REQUESTS)).orderBy("request_id")
    assert [r["valid"] for r in parsed.collect()] == [False, True]


def test_long_and_ambiguous_statistics(spark):
    long = "x" * 200_000
    rows = [(1, "first_request", f"[{{{long}: 7}}, {{a: b: 1}}, {{c,d: 2}}]")]
    stored = spark.createDataFrame(rows, "run_id long, report string, statistics string")
    found = {(r["domain"], r["num"]) for r in stored_reports.parse_stored_domain_counts(stored).collect()}
    assert found == {(long, 7), ("c,d", 2)}
