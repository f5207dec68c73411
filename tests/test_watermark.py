"""The low-latency stream closes an hour once event time is an hour past
its end and drops records that arrive later.  Records are made up."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from pagepulse.streaming.watermark import start_watermarked_counts

UTC = dt.timezone.utc


def _write(folder, name, rows):
    cols = ["message_id", "event_ts", "received_at", "domain", "user_id", "user_name",
            "user_is_bot", "page_id", "page_title"]
    table = pa.table({c: [r[i] for r in rows] for i, c in enumerate(cols)},
                     schema=pa.schema([
                         ("message_id", pa.string()), ("event_ts", pa.timestamp("us", tz="UTC")),
                         ("received_at", pa.timestamp("us", tz="UTC")), ("domain", pa.string()),
                         ("user_id", pa.int64()), ("user_name", pa.string()),
                         ("user_is_bot", pa.bool_()), ("page_id", pa.int64()),
                         ("page_title", pa.string())]))
    pq.write_table(table, os.path.join(folder, name))


def _row(mid, hour, minute, domain="en"):
    ts = dt.datetime(2024, 1, 1, hour, minute, tzinfo=UTC)
    return (mid, ts, ts, domain, 1, "Ann", False, 1, "T")


def test_late_records_are_dropped_and_hours_close_once(spark):
    src = tempfile.mkdtemp(prefix="wm-src-")
    out = tempfile.mkdtemp(prefix="wm-out-")
    _write(src, "a.parquet", [_row("a", 10, 5), _row("b", 10, 40), _row("c", 12, 30)])
    start_watermarked_counts(spark, src, out + "/counts", out + "/cp", max_files_per_trigger=1)
    # The watermark is now 11:30: a 09:10 record is too late, a 12:40 one is not.
    _write(src, "b.parquet", [_row("d", 9, 10), _row("e", 12, 40), _row("f", 14, 0)])
    start_watermarked_counts(spark, src, out + "/counts", out + "/cp", max_files_per_trigger=1)
    rows = {(r["window_start"].hour, r["num_messages"])
            for r in spark.read.parquet(out + "/counts").collect()}
    assert (9, 1) not in rows
    assert (10, 2) in rows
    assert (12, 2) in rows
    assert all(hour != 14 for hour, _ in rows)


def test_update_mode_corrects_windows_until_the_delay(spark):
    from pagepulse.streaming.watermark import read_corrected_counts, start_corrected_counts
    src = tempfile.mkdtemp(prefix="upd-src-")
    out = tempfile.mkdtemp(prefix="upd-out-")
    _write(src, "a.parquet", [_row("a", 10, 5), _row("b", 12, 30), _row("d", 16, 0)])
    start_corrected_counts(spark, src, out + "/counts", out + "/cp", max_files_per_trigger=1)
    # The first batch moved the watermark to 10:00: a 10:20 record still
    # corrects the 10:00 hour, but an 08:00 record is past the six-hour delay.
    _write(src, "b.parquet", [_row("c", 10, 20), _row("e", 8, 0)])
    start_corrected_counts(spark, src, out + "/counts", out + "/cp", max_files_per_trigger=1)
    rows = {(r["window_start"].hour, r["num_messages"])
            for r in read_corrected_counts(spark, out + "/counts").collect()}
    assert (10, 2) in rows and (12, 1) in rows and (16, 1) in rows
    assert all(hour != 8 for hour, _ in rows)


def test_a_late_record_keeps_the_other_domains_of_its_hour(spark):
    from pagepulse.streaming.watermark import read_corrected_counts, start_corrected_counts
    src = tempfile.mkdtemp(prefix="dom-src-")
    out = tempfile.mkdtemp(prefix="dom-out-")
    _write(src, "a.parquet", [_row("a", 10, 5), _row("b", 10, 6, "de")])
    start_corrected_counts(spark, src, out + "/counts", out + "/cp")
    _write(src, "b.parquet", [_row("c", 10, 20)])
    start_corrected_counts(spark, src, out + "/counts", out + "/cp")
    rows = {(r["domain"], r["num_messages"]) for r in read_corrected_counts(spark, out + "/counts").collect()}
    assert rows == {("en", 2), ("de", 1)}
