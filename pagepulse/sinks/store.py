"""Parquet tables that can be re-written safely.

Plain Parquet has no upsert, so the maintained tables use two layouts:

* **Batch-partitioned** tables (``.../batch_id=N/``).  Each batch, whether a
  batch run or a streaming micro-batch, overwrites only its own partitions
  (dynamic partition overwrite).  Replaying a batch rewrites the same files,
  so a retry neither loses nor doubles rows.  Readers merge the batches with
  the table's key rule (distinct, or last write wins).  Extra partition
  columns such as ``event_date`` come before ``batch_id`` so that a date
  filter prunes the scan to that date's folders.

  Batches can be merged: the merged rows of batches up to N are one more batch,
  numbered -(N + 1).  The tables of a store share a list of finished merges;
  readers take those and the batches after the last one.

* **Versioned** tables (``.../version=N/``).  A merge writes the complete
  new state as the next version; readers take the greatest version.  The
  new partition folder is moved into place when the write commits, so a
  reader sees the old state or the new one, never a half-merged table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COL = "batch_id"
VERSION_COL = "version"


def _with_partition_fields(struct: T.StructType, extra: Sequence[T.StructField]) -> T.StructType:
    names = {f.name for f in struct.fields}
    fields = list(struct.fields) + [f for f in extra if f.name not in names]
    return T.StructType(fields)


def write_batch(df: DataFrame, path: str, batch_id: int,
                partition_cols: Sequence[str] = (), sort_by: Sequence[str] = (),
                replace_all: bool = False, in_ranges: bool = False) -> None:
    """Write ``df`` as batch ``batch_id``, replacing only that batch's
    partitions or, with ``replace_all``, all that the table holds.

    Rows are brought together by partition value, so a date gets few files;
    adaptive execution splits a date that holds a large share of the data.
    Without partition columns, files hold ranges of ``sort_by``.  Rows are
    sorted by it inside each file too, so a point lookup on those columns
    skips most files and row groups by their min/max statistics.  With
    ``in_ranges`` the partitions of ``df`` are such ranges already and stay."""
    out = df.withColumn(BATCH_COL, F.lit(int(batch_id)).cast("long"))
    if in_ranges:
        pass
    elif partition_cols:
        out = out.hint("rebalance", *partition_cols)
    elif sort_by:
        out = out.repartitionByRange(*sort_by)
    if sort_by:
        out = out.sortWithinPartitions(*partition_cols, BATCH_COL, *sort_by)
    (out.write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if replace_all else "dynamic")
        .option("compression", "zstd")
        .partitionBy(*partition_cols, BATCH_COL)
        .parquet(path))


def read_batches(spark: SparkSession, path: str, struct: T.StructType,
                 partition_fields: Sequence[T.StructField] = ()) -> DataFrame:
    """All batches of a batch-partitioned table (empty if none yet)."""
    full = _with_partition_fields(
        struct, list(partition_fields) + [T.StructField(BATCH_COL, T.LongType())])
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], full)
        raise


def one_batch(rows: DataFrame) -> bool:
    """Whether the files of ``rows`` belong to one batch at most."""
    return len({name.split(f"/{BATCH_COL}=")[-1].split("/")[0] for name in rows.inputFiles()}) < 2


def publish_version(df: DataFrame, path: str, struct: T.StructType) -> int:
    """Write ``df`` as the next version of a versioned table; return it."""
    spark = df.sparkSession
    current = current_version(spark, path, struct)
    nxt = 0 if current is None else current + 1
    (df.withColumn(VERSION_COL, F.lit(nxt).cast("long"))
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .option("compression", "zstd")
       .partitionBy(VERSION_COL)
       .parquet(path))
    return nxt


def current_version(spark: SparkSession, path: str, struct: T.StructType) -> int | None:
    """Greatest committed version, found from the folder names alone."""
    full = _with_partition_fields(struct, [T.StructField(VERSION_COL, T.LongType())])
    try:
        files = spark.read.schema(full).parquet(path).inputFiles()
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise
    return max((int(name.split(f"/{VERSION_COL}=")[-1].split("/")[0]) for name in files), default=None)


def read_version(spark: SparkSession, path: str, struct: T.StructType,
                 version: int | None = None) -> DataFrame:
    """One version (default: the current one) of a versioned table."""
    if version is None:
        version = current_version(spark, path, struct)
    if version is None:
        return spark.createDataFrame([], struct)
    full = _with_partition_fields(struct, [T.StructField(VERSION_COL, T.LongType())])
    return (spark.read.schema(full).parquet(path)
            .where(F.col(VERSION_COL) == F.lit(version))
            .select(*struct.fieldNames()))


MERGES = "merged_batches"


def merged_upto(spark: SparkSession, root: str) -> list[int]:
    """The last batch of each finished merge of the store ``root``, ascending."""
    found = read_batches(spark, f"{root.rstrip('/')}/{MERGES}", T.StructType([]))
    return sorted(row[0] for row in found.select(BATCH_COL).distinct().collect()) if found.inputFiles() else []


def record_merge(spark: SparkSession, root: str, upto: int) -> None:
    """From now on readers take the merged rows of batches up to ``upto``."""
    write_batch(spark.range(1, numPartitions=1), f"{root.rstrip('/')}/{MERGES}", upto)


def merged_id(upto: int) -> int:
    return -(upto + 1)


def current_batches(merges: Sequence[int]) -> Column:
    """The batches a reader takes, given the finished merges."""
    batch = F.col(BATCH_COL)
    if not merges:
        return batch >= 0
    return batch.isin([merged_id(upto) for upto in merges]) | (batch > max(merges))
