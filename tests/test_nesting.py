"""Typed report nesting, its map and JSON forms, the answer display table
and the captured-text feed reader.  Rows are made up for the test."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F
from pagepulse.operators import stored_reports as SR
from pagepulse.operators.answers import answer_table
from pagepulse.sources.feed import load_records

H = dt.datetime(2024, 1, 1, 20, tzinfo=dt.timezone.utc)


def _counts(spark):
    return spark.createDataFrame(
        [(H, H + dt.timedelta(hours=1), "20:00", "21:00", "en", 2),
         (H, H + dt.timedelta(hours=1), "20:00", "21:00", "de", 1)],
        "window_start timestamp, window_end timestamp, time_start string, time_end string, "
        "domain string, num_messages long")


def test_nested_maps_and_json(spark):
    nested = SR.nest_domain_report(_counts(spark), "num_messages")
    row = nested.select(SR.domain_count_maps("statistics").alias("m"),
                        SR.statistics_json("statistics").alias("j"),
                        SR.plain_domain_counts("statistics").alias("p")).first()
    assert row["m"] == [{"de": 1}, {"en": 2}]
    assert json.loads(row["j"]) == [{"domain": "de", "num_messages": 1},
                                    {"domain": "en", "num_messages": 2}]
    assert row["p"] == "[{de: 1}, {en: 2}]"


def test_answer_table_labels_and_placeholder(spark):
    rows = spark.createDataFrame([(10, "Alpha")], "page_id long, page_title string")
    shown = answer_table(rows, {"page_id": "Page ID", "page_title": "Page Title"})
    assert shown.columns == ["Page ID", "Page Title"]
    assert [tuple(r) for r in shown.collect()] == [("10", "Alpha")]
    empty = answer_table(rows.where("false"), {"page_id": "Page ID", "page_title": "Page Title"})
    assert [tuple(r) for r in empty.collect()] == [("empty", "empty")]


def test_records_load_from_json(spark):
    folder = tempfile.mkdtemp(prefix="records-")
    with open(os.path.join(folder, "r.json"), "w", encoding="utf-8") as fh:
        fh.write(json.dumps({"message_id": "m1", "event_ts": "2024-01-01T20:00:00Z",
                             "received_at": "2024-01-01T20:00:01Z", "domain": "en",
                             "user_id": 1, "user_name": "Ann", "user_is_bot": False,
                             "page_id": 10, "page_title": "Alpha"}) + "\n")
    df = load_records(spark, folder, "json")
    assert df.where(F.col("page_id") == 10).count() == 1
