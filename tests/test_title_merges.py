"""Merging a day of arrivals into the kept page titles."""

import datetime as dt
import tempfile

from pyspark.sql import types as T

from pagepulse.operators import tables as LT
from pagepulse.sinks import store


def test_a_merge_of_titles_joins_the_table_once(spark):
    kept = spark.sql("""SELECT 1L AS page_id, 'a' AS page_title, now() AS event_ts, 'm' AS message_id,
                        CAST(NULL AS DATE) AS last_batch, 0L AS batches""")
    batch = spark.sql("SELECT id AS page_id, 'b' AS page_title, now() AS event_ts, 'n' AS message_id FROM range(1, 3)")
    day = dt.date(2026, 3, 2)
    once = LT.merge_title_batch(kept, batch, day)
    assert once._jdf.queryExecution().executedPlan().toString().count("Join") == 1
    for merged in (once, LT.merge_title_batch(once, batch, day)):
        assert sorted(map(tuple, merged.select("page_id", "page_title", "last_batch", "batches").collect())) == [(1, "b", day, 1), (2, "b", day, 1)]


def test_the_current_version_is_found_without_reading_rows(spark):
    path = tempfile.mkdtemp(prefix="versions-") + "/titles"
    struct = T.StructType([T.StructField("id", T.LongType())])
    assert store.current_version(spark, path, struct) is None
    # A version without rows leaves no folder, so the next one takes its number.
    published = [store.publish_version(spark.range(rows), path, struct) for rows in [0, *[2] * 11, 0]]
    assert published == [0, *range(12)]
    spark.sparkContext.setJobGroup("versions", "find the current version")
    try:
        assert store.current_version(spark, path, struct) == 10
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("versions")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
