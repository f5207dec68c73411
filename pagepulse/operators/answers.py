"""Answers as display tables: labelled text columns, and a single row of
``empty`` when there is nothing to show."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EMPTY = "empty"


def answer_table(df: DataFrame, labels: dict[str, str]) -> DataFrame:
    """Select ``labels``' columns as text under their display names; an
    empty answer becomes one row holding ``empty`` in every column.

    The placeholder comes from a global count joined on itself, so nothing
    is collected to decide whether the answer is empty.
    """
    shown = df.select(*[F.col(c).cast("string").alias(h) for c, h in labels.items()])
    none = (df.agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == 0)
            .select(*[F.lit(EMPTY).alias(h) for h in labels.values()]))
    return shown.unionByName(none)
