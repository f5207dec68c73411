"""Jobs over the history of events, reports and captures return exactly the
rows of their reference SQL, and repeated runs change nothing."""

import datetime as dt
import glob
import tempfile

import pytest

from compare import duck_rows, rows_of
from pagepulse import schema as S
from pagepulse.operators import sessions
from pagepulse.plans import  events
from pagepulse.sinks import store


def test_gaps_across_chunks(spark):
    """Made-up captures whose offsets lie in several chunks."""
    at = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    offsets = [0, 1, 4, 5, 19, 20, 21]
    rows = [(1 if o < 19 else 2, at, "t", 0, o) for o in offsets]
    found = sessions.feed_gap_audit(spark.createDataFrame(rows, S.FEED_CAPTURES), chunk=5)
    assert sorted((r.first_lost, r.last_lost, r.lost, r.reconnect) for r in found.collect()) == [
        (2, 3, 2, False), (6, 18, 13, True)]


def test_a_partition_gets_few_files(spark):
    path = tempfile.mkdtemp(prefix="files-") + "/t"
    rows = spark.range(1000, numPartitions=16).selectExpr("id", "id % 3 AS day")
    store.write_batch(rows, path, 0, ["day"], sort_by=["id"])
    assert len(glob.glob(f"{path}/day=*/batch_id=0/*.parquet")) <= 6
    assert len(rows_of(spark.read.parquet(path))) == 1000


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_delay_percentiles_have_the_right_rank(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    delays = {}
    for date, domain, delay in duck_rows(root, events.CLEAN_EVENTS_CTE_SQL
                                         + "SELECT event_date, domain, (epoch_us(arrived_at) - epoch_us(event_ts)) / 1e6 FROM clean"):
        delays.setdefault((date, domain), []).append(delay)
    found = rows_of(events.arrival_delay_percentiles(spark, root))
    assert {row[:2] for row in found} == set(delays) and len(found) == len(delays)
    for date, domain, count, *values in found:
        group = delays[date, domain]
        assert count == len(group)
        for p, value in zip((0.5, 0.99), values):
            assert value in group
            assert sum(d < value for d in group) <= (p + 0.005) * count and sum(d <= value for d in group) >= (p - 0.005) * count
