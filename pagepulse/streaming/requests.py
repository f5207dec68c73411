"""Pages that users look up soon after their creation.

Two streams meet: page creations and lookup requests.  Each has a watermark, and
a match must lie within a fixed time after the creation, so Spark forgets both
sides' rows once no partner can arrive any more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse import schema as S
from pagepulse.operators.cleaning import passing_rows
from pagepulse.operators.lookups import parse_lookup_requests
from pagepulse.plans.events import PASSING_ROWS_SQL
from pagepulse.session import dataset_root, stream_checkpoint
from pagepulse.sources.tables import table_glob
from pagepulse.streaming.runner import append_to_folder, read_stream

DEFAULT_DELAY = "1 hour"
SOON = "24 hours"


def new_page_lookups(requests: DataFrame, records: DataFrame, soon: str = SOON, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Each valid page lookup made at most ``soon`` after a creation of that page,
    with the creation.  Equal copies of a creation count once.

    Works on streams, where rows later than ``delay`` may be left out, and on
    plain tables.
    """
    asked = (parse_lookup_requests(requests, keep=["asked_at"])
             .where((F.col("question") == "category_b_4") & F.col("valid"))
             .select("request_id", F.col("page_id").alias("asked_page"), "asked_at")
             .withWatermark("asked_at", delay))
    creation = ["page_id", "domain", "message_id", "created_at"]
    created = (passing_rows(records).withColumnRenamed("event_ts", "created_at").select(*creation)
               .withWatermark("created_at", delay))
    created = created.dropDuplicatesWithinWatermark(creation) if created.isStreaming else created.distinct()
    in_time = F.col("asked_at").between(F.col("created_at"), F.col("created_at") + F.expr(f"INTERVAL {soon}"))
    wait = (F.unix_micros("asked_at") - F.unix_micros("created_at")) / 1e6
    return (asked.join(created, (F.col("asked_page") == F.col("page_id")) & in_time)
            .select("request_id", *creation, "asked_at", wait.alias("seconds_after")))


def start_new_page_lookups(spark: SparkSession, requests_path: str, records_path: str, out: str, checkpoint: str,
                           soon: str = SOON, until_done: bool = True, max_files_per_trigger: int | None = None):
    """Append each such lookup to a Parquet folder, once, also across restarts."""
    requests = read_stream(spark, requests_path, S.LOOKUP_REQUESTS, max_files_per_trigger)
    records = read_stream(spark, records_path, S.PAGE_CREATIONS, max_files_per_trigger)
    return append_to_folder(new_page_lookups(requests, records, soon), out, checkpoint, "new_page_requests", until_done)


def new_page_requests(spark: SparkSession, root: str) -> DataFrame:
    """Run both streams over ``root``'s tables and return the lookups of new pages:
    request_id, page_id, domain, message_id, created_at, asked_at, seconds_after."""
    out = dataset_root(spark, root) + "/new_page_requests"
    start_new_page_lookups(spark, table_glob(root, "lookup_requests"), table_glob(root, "page_creations"), out,
                           stream_checkpoint(spark, root, "new_page_requests"))
    return spark.read.parquet(out)


# Reference SQL (DuckDB): every creation is on time, as each table is read at once.
NEW_PAGE_REQUESTS_SQL = f"""
WITH created AS (SELECT DISTINCT page_id, domain, message_id, event_ts FROM ({PASSING_ROWS_SQL}))
SELECT request_id, page_id, domain, message_id, event_ts AS created_at, asked_at,
       (epoch_us(asked_at) - epoch_us(event_ts)) / 1e6 AS seconds_after
FROM lookup_requests JOIN created
  ON question = 'category_b_4' AND regexp_full_match(parameter, '[0-9]{{1,18}}') AND page_id = TRY_CAST(parameter AS BIGINT)
 AND asked_at BETWEEN event_ts AND event_ts + INTERVAL 24 HOUR"""
