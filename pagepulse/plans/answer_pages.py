"""The pages that show users the answers to their questions, as text cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagepulse.operators import stored_reports
from pagepulse.operators.answers import EMPTY
from pagepulse.plans.asked_reports import REPORT_OF_QUESTION
from pagepulse.plans.lookups import ANSWER_LOOKUP_REQUESTS_SQL, answer_requests
from pagepulse.sources.tables import read_lookup_requests, read_stored_reports

REPORT_PAGE = {"time_start": "time_start", "time_end": "time_end", "statistics": "statistics"}
# For each question the titles of its page's columns, and the answer's column under each.
PAGES = {
    **{question: REPORT_PAGE for question in REPORT_OF_QUESTION},
    "category_b_1": {"Domains": "domain"},
    "category_b_2": {"Page ID": "page_id", "Page Title": "page_title"},
    "category_b_3": {"Number of articles": "num"},
    "category_b_4": {"Page Title": "page_title"},
    "category_b_5": {"User ID": "user_id", "User Name": "user_name", "Number of created pages": "num"},
}


def render_answer_pages(spark: SparkSession, root: str) -> DataFrame:
    """One row per line of the page of every distinct question and parameter:
    question, parameter, line, headers, cells.

    Lines are ordered by their first cell.  A page without an answer has one
    line that says so under every header.
    """
    # One request stands for all that ask the same.
    asked = (read_lookup_requests(spark, root).where(F.col("question").isin(*PAGES))
             .groupBy("question", "parameter").agg(F.min("request_id").alias("request_id")))
    answers = answer_requests(spark, root, asked).where(~F.col("empty"))
    shown = []
    for question, page in PAGES.items():
        if question in REPORT_OF_QUESTION:
            # At most 24 rows, one per hour label.
            report = stored_reports.latest_report_per_label(read_stored_reports(spark, root), REPORT_OF_QUESTION[question])
            rows = asked.where(F.col("question") == question).crossJoin(F.broadcast(report))
        else:
            rows = answers.where(F.col("question") == question)
        shown.append(rows.select("request_id", F.array(*[F.col(c).cast("string") for c in page.values()]).alias("cells")))
    lines = shown[0]
    for more in shown[1:]:
        lines = lines.unionByName(more)
    headers = F.create_map(*[x for question, page in PAGES.items()
                             for x in (F.lit(question), F.array(*map(F.lit, page)))])[F.col("question")]
    return (asked.join(lines, "request_id", "left").withColumn("headers", headers)
            .withColumn("cells", F.coalesce("cells", F.transform("headers", lambda _: F.lit(EMPTY))))
            .withColumn("line", F.row_number().over(Window.partitionBy("request_id").orderBy(F.col("cells")[0])))
            .select("question", "parameter", "line", "headers", "cells"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

RENDER_ANSWER_PAGES_SQL = f"""
WITH answers AS ({ANSWER_LOOKUP_REQUESTS_SQL}),
asked AS (SELECT question, parameter, min(request_id) AS request_id,
                 CASE question WHEN 'category_b_1' THEN ['Domains']
                               WHEN 'category_b_2' THEN ['Page ID', 'Page Title']
                               WHEN 'category_b_3' THEN ['Number of articles']
                               WHEN 'category_b_4' THEN ['Page Title']
                               WHEN 'category_b_5' THEN ['User ID', 'User Name', 'Number of created pages']
                               ELSE ['time_start', 'time_end', 'statistics'] END AS headers
          FROM lookup_requests
          WHERE regexp_full_match(question, 'category_(a_[1-3]|b_[1-5])') GROUP BY question, parameter),
newest AS (SELECT * FROM stored_reports
           QUALIFY row_number() OVER (PARTITION BY report, time_start ORDER BY run_at DESC, run_id DESC) = 1),
lines AS (
  SELECT request_id, CASE question WHEN 'category_b_1' THEN [domain]
                                   WHEN 'category_b_2' THEN [page_id::VARCHAR, page_title]
                                   WHEN 'category_b_3' THEN [num::VARCHAR]
                                   WHEN 'category_b_4' THEN [page_title]
                                   ELSE [user_id::VARCHAR, user_name, num::VARCHAR] END AS cells
  FROM answers WHERE NOT empty
  UNION ALL
  SELECT request_id, [time_start, time_end, statistics] FROM asked JOIN newest
  ON (question, report) IN (('category_a_1', 'first_request'), ('category_a_2', 'second_request'),
                            ('category_a_3', 'third_request')))
SELECT question, parameter, row_number() OVER (PARTITION BY request_id ORDER BY cells[1]) AS line, headers,
       coalesce(cells, list_transform(headers, lambda h: 'empty')) AS cells
FROM asked LEFT JOIN lines USING (request_id)"""
