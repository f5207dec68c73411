"""Prepares a document collection for language-model training.

Five stages run in order, each over everything the stage before it kept:
toxic documents go, one document of each group of near-duplicates stays,
documents that repeat benchmark passages go, personal data is replaced by
marks, and the sources are mixed to their target weights.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.llm import decontamination, mixing, personal_data, simhash
from pagepulse.llm.queries import TOXIC_FROM, fit_personal_data_tagger, fit_toxicity_model
from pagepulse.llm.shared import read_table, remove_table, stored, temporary_tables, unused_name, with_row_key

# Rows sent to a Python worker at once.  Texts are long, and each of an
# executor's workers holds such a batch several times over.
BATCH_ROWS = 2000
# Words of the shortest benchmark item whose repeat costs a document its place.
# Answers such as "yes" or a name occur in countless clean texts.
LEAST_LEAK_WORDS = 5


def with_small_batches(stage: Callable) -> Callable:
    """``stage``, with ``BATCH_ROWS`` set for the session.  The setting stays, as
    a stage's result is computed when it is written."""
    @functools.wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
        return stage(spark, docs, sf_dir)
    return run_stage


def without_rows(keyed: DataFrame, dropped: DataFrame, key: str) -> DataFrame:
    """``keyed`` without the rows whose keys ``dropped`` holds.  These are stored
    first: their size is then known, and if it is small, no text is shuffled."""
    return keyed.join(stored(dropped.select(key)), key, "left_anti").drop(key)


@with_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below the threshold."""
    score = unused_name(docs, "toxicity")
    return fit_toxicity_model(spark, sf_dir).score(docs, score).where(F.col(score) < TOXIC_FROM).drop(score)


@with_small_batches
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each near-duplicate group: the one with the smallest id.

    Rows with a null id count like all others and come last in their group;
    of rows that repeat an id and a text, one stays.
    """
    row = unused_name(docs, "row")
    keyed = with_row_key(docs, row)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row)
    grouped = stored(simhash.near_duplicates(keyed, row).select(row, "component").join(keyed.select(row, "doc_id"), row))
    first = grouped.groupBy("component").agg(F.min(order).alias("first")).select(f"first.{row}")
    return without_rows(keyed, grouped.join(first, row, "left_anti"), row)


@with_small_batches
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no benchmark passage of ``LEAST_LEAK_WORDS`` words or
    more, with or without an id."""
    row = unused_name(docs, "row")
    keyed = with_row_key(docs, row)
    found = decontamination.contaminated(keyed, read_table(spark, sf_dir, "benchmark"), row,
                                         least_words=LEAST_LEAK_WORDS)
    return without_rows(keyed, found.select(row).distinct(), row)


@with_small_batches
def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced and lengths brought up to date."""
    cleaned = personal_data.redact(docs, fit_personal_data_tagger(docs))
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: documents repeated as often as their source's target asks."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``.  Each stage's result is
    written as Parquet and read back by the next; what no later stage reads is
    removed."""
    docs, written = read_table(spark, sf_dir, "documents"), None
    for _, stage in STAGES:
        with temporary_tables(spark) as tables:
            docs = stored(stage(spark, docs, sf_dir))
            before, written = written, tables.pop()
        if before:
            remove_table(spark, before)
    return docs
