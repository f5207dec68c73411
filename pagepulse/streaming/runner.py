"""Running a stream over input files until they are all processed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_stream(spark: SparkSession, path: str, struct: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of Parquet parts under ``path`` (a file or a folder)."""
    reader = spark.readStream.schema(struct)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def run_foreach_batch(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                      checkpoint: str, name: str, until_done: bool = True):
    """Run ``handler(batch, batch_id)`` for each micro-batch.

    The checkpoint records which input each batch id covered, so after a
    stop the stream resumes with the next batch, and a batch that failed
    part-way is replayed with the same id and the same input.  With
    ``until_done`` the stream processes all available input and stops.
    """
    writer = (stream.writeStream.queryName(name)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: handler(df, int(batch_id))))
    if until_done:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if until_done:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def append_to_folder(rows: DataFrame, out: str, checkpoint: str, name: str, until_done: bool = True):
    """Append the final rows of a stream to a Parquet folder.  Its log makes the
    output exactly-once across restarts."""
    writer = (rows.writeStream.queryName(name).outputMode("append").format("parquet")
              .option("path", out).option("checkpointLocation", checkpoint))
    if until_done:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if until_done:
        query.awaitTermination()
    return query
