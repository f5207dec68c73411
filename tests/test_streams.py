"""Streams give the batch answer whatever the micro-batch split, across a
stop and restart, and when a micro-batch is processed twice."""

import datetime as dt
import os
import tempfile

import duckdb
import pytest

from compare import assert_same_rows, rows_of
from pagepulse.sinks import tables as ST
from pagepulse.streaming import counts, dedup

PARTS = 4


def _split(source: str, order: str, parts: int) -> str:
    """Write the rows of ``source`` as ``parts`` files in arrival order.  Streams
    don't see them yet, as their names start with an underscore."""
    folder = tempfile.mkdtemp(prefix="stream-input-")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW t AS SELECT *, ntile({parts}) OVER (ORDER BY {order}) AS _part "
                f"FROM read_parquet('{source}')")
    for part in range(1, parts + 1):
        con.execute(f"COPY (SELECT * EXCLUDE (_part) FROM t WHERE _part = {part}) "
                    f"TO '{folder}/_part-{part}.parquet' (FORMAT PARQUET)")
    return folder


def _release(folder: str, upto: int) -> None:
    """Make the first ``upto`` staged files visible to the stream."""
    for part in range(1, upto + 1):
        staged = f"{folder}/_part-{part}.parquet"
        if os.path.exists(staged):
            os.rename(staged, f"{folder}/part-{part}.parquet")


def _replay_last_batch(checkpoint: str) -> None:
    """Forget that the last micro-batch committed, so a restart runs it again."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="stream-work-")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_hourly_counts_restart_and_replay(spark, data_dir, work, scale):
    root = f"{data_dir}/{scale}"
    folder = _split(f"{root}/page_creations.parquet", "received_at", PARTS)
    out, checkpoint = f"{work}/out", f"{work}/cp"
    _release(folder, 2)
    counts.start_hourly_counts(spark, folder, out, checkpoint, max_files_per_trigger=1)
    _release(folder, PARTS)
    counts.start_hourly_counts(spark, folder, out, checkpoint, max_files_per_trigger=1)
    _replay_last_batch(checkpoint)
    counts.start_hourly_counts(spark, folder, out, checkpoint, max_files_per_trigger=1)
    got = counts.read_counts(spark, out).select("window_start", "window_end", "domain",
                                                "num_messages")
    assert_same_rows(got, root, counts.STREAM_HOURLY_COUNTS_SQL)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_dedup_restart_and_replay(spark, data_dir, work, scale):
    root = f"{data_dir}/{scale}"
    folder = _split(f"{root}/page_creations.parquet", "received_at", PARTS)
    out, checkpoint = f"{work}/out", f"{work}/cp"
    _release(folder, 1)
    dedup.start_dedup(spark, folder, out, checkpoint, max_files_per_trigger=1)
    _release(folder, PARTS)
    dedup.start_dedup(spark, folder, out, checkpoint, max_files_per_trigger=1)
    _replay_last_batch(checkpoint)
    dedup.start_dedup(spark, folder, out, checkpoint, max_files_per_trigger=1)
    assert_same_rows(dedup.read_emitted(spark, out), root, dedup.STREAM_DEDUP_SQL)


def _tables(spark, out):
    return ([sorted(rows_of(ST.read_facts(spark, out)), key=repr), sorted(rows_of(ST.read_quarantine(spark, out)), key=repr)]
            + [sorted(rows_of(ST.read_lookup(spark, out, name)), key=repr) for name in ST.LOOKUPS])
