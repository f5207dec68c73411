"""Maintained tables: reruns change nothing, later batches merge by the
key rule, late events correct their hour, and hour scans prune dates."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from compare import rows_of
from pagepulse.sinks import tables as ST
from pagepulse.sources.tables import read_page_creations


def _sorted(df):
    return sorted(rows_of(df), key=repr)


def test_compacted_store_reads_the_same(spark, data_dir):
    root = f"{data_dir}/odd"
    source = tempfile.mkdtemp(prefix="store-")
    target = tempfile.mkdtemp(prefix="compacted-")
    records = read_page_creations(spark, root)
    cut = records.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    for batch_id, part in enumerate([records.where(F.col("received_at") < F.lit(cut)),
                                     records.where(F.col("received_at") >= F.lit(cut))]):
        ST.write_facts(part, source, batch_id)
        for name in ST.LOOKUPS:
            ST.write_lookup(part, source, name, batch_id)
    ST.compact_store(spark, source, target)
    assert _sorted(ST.read_facts(spark, target)) == _sorted(ST.read_facts(spark, source))
    for name in ST.LOOKUPS:
        assert _sorted(ST.read_lookup(spark, target, name)) == \
            _sorted(ST.read_lookup(spark, source, name))
    batches = {r[0] for r in spark.read.parquet(f"{target}/{ST.USER_PAGES}")
               .select("batch_id").distinct().collect()}
    assert batches == {0}
