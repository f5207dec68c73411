"""Which stored report rows a question showed when it was asked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagepulse.functions.time import MICROS_PER_HOUR


def _hour_number(ts: str) -> Column:
    return F.floor(F.unix_micros(ts) / MICROS_PER_HOUR)


def answers_as_shown(requests: DataFrame, stored: DataFrame, report_of_question: dict[str, str]) -> DataFrame:
    """For each question about a report, the newest row of every hour label
    that was stored when it was asked; one row of nulls if there was none.

    A stored row is shown from its run until the next run for its label.  These
    spans are cut at whole hours, so a question meets only the rows shown in its
    own hour, about one for each label, and hours are joined apart.
    """
    names = F.create_map(*[F.lit(x) for pair in report_of_question.items() for x in pair])
    asked = (requests.where(F.col("question").isin(*report_of_question))
             .select("request_id", "question", "asked_at", names[F.col("question")].alias("report"),
                     _hour_number("asked_at").alias("hour")))
    # Rows that no newer run replaced are shown up to the last question.
    last = asked.agg(F.max("hour").alias("last_hour"))
    runs = Window.partitionBy("report", "time_start").orderBy("run_at", "run_id")
    shown = (stored.where(F.col("report").isin(*report_of_question.values()))
             .select("report", "time_start", "time_end", "run_id", "run_at", "window_start")
             .withColumn("until", F.lead("run_at").over(runs))
             .where(F.col("until").isNull() | (F.col("until") > F.col("run_at")))
             .join(F.broadcast(last), F.col("last_hour") >= _hour_number("run_at"))
             .withColumn("hour", F.explode(F.sequence(
                 _hour_number("run_at"), F.least("last_hour", F.coalesce(_hour_number("until"), "last_hour"))))))
    a, s = asked.alias("a"), shown.alias("s")
    in_time = ((F.col("s.run_at") <= F.col("a.asked_at"))
               & (F.col("s.until").isNull() | (F.col("a.asked_at") < F.col("s.until"))))
    return (a.join(s, (F.col("a.report") == F.col("s.report")) & (F.col("a.hour") == F.col("s.hour")) & in_time, "left")
            .select("request_id", "question", "asked_at", "time_start", "time_end", "run_id", "run_at", "window_start"))
