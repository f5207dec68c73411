"""Helpers shared by the text operators."""

from __future__ import annotations

import bisect
import contextlib
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.session import warehouse_root
from pagepulse.sources.tables import table_path

SPANS = ("rules array<struct<kind: string, start: int, end: int>>, "
         "spans array<struct<kind: string, start: int, end: int>>")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def fold(key: str, folds: int) -> Column:
    """The fold of a row: CRC-32 of its key written as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


# Folders written inside each open ``temporary_tables`` block, innermost last.
_written: list[list[str]] = []


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    Several consumers then share one computation, and a lost executor costs a
    re-read instead of a new run from the raw texts.
    """
    spark = df.sparkSession
    path = f"{warehouse_root(spark)}/text-operators/{uuid.uuid4().hex}"
    for paths in _written[-1:]:
        paths.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def remove_table(spark: SparkSession, path: str) -> None:
    """Remove a folder that ``stored`` wrote in this run."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


@contextlib.contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[list[str]]:
    """Removes, at the end of the block, the tables ``stored`` wrote inside it.
    Yields their folders; one taken off the list stays."""
    _written.append(paths := [])
    try:
        yield paths
    finally:
        _written.pop()
        for path in paths:
            remove_table(spark, path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` has such a column."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_row_key(df: DataFrame, name: str) -> DataFrame:
    """``df`` with a long column ``name`` that differs in every row and is the
    same whenever the row is read.

    Rows of Parquet files are known by their file and their place in it.  Other
    rows are numbered and stored, as a second run could number them otherwise.
    """
    try:
        source = df.metadataColumn("_metadata")
        placed = df.withColumns({"_file": source["file_path"], name: source["row_index"]})
        files = [row[0] for row in df.select(source["file_path"]).distinct().collect()]
    except AnalysisException:
        return stored(df.withColumn(name, F.monotonically_increasing_id()))
    # One row for each file.
    numbers = df.sparkSession.createDataFrame(list(enumerate(sorted(files))), "_number long, _file string")
    return (placed.join(F.broadcast(numbers), "_file")
            .select(*df.columns, F.shiftleft("_number", 40).bitwiseOR(F.col(name)).alias(name)))


def sampled_each(df: DataFrame, key: str, group: str, most: int) -> DataFrame:
    """About ``most`` rows for each value of ``group``, or all if it has fewer,
    picked by a hash of ``key``: the same rows on every run.  Rows whose ``group``
    is null are left out."""
    named = unused_name(df, "value_"), unused_name(df, "limit_")
    # Stored, so that Spark knows the size and need not shuffle the texts.
    limits = stored(df.groupBy(group).count().select(F.col(group).alias(named[0]), hash_limit(F.col("count"), most).alias(named[1])))
    picked = F.shiftrightunsigned(F.xxhash64(key), 1) <= F.col(named[1])
    return df.join(limits, (F.col(group) == F.col(named[0])) & picked).select(df.columns)


def hash_limit(count: Column, most: int) -> Column:
    """The 63-bit hash (a double) below which about ``most`` of ``count`` rows lie."""
    return F.least(F.lit(1.0), F.lit(float(most)) / count) * F.lit(2.0 ** 63)


def span_frame(found: Iterable[tuple[list, list]], kinds: Sequence[str]) -> pd.DataFrame:
    """Spans (start, kind number, end) of each text in the layout of ``SPANS``,
    by start, then kind."""
    return pd.DataFrame([[[{"kind": kinds[k], "start": s, "end": e} for s, k, e in sorted(part)] for part in parts]
                         for parts in found], columns=["rules", "spans"])


def outside(spans: Iterable[tuple[int, int, int]]) -> Callable[[int, int], bool]:
    """Tells whether a part of a text touches none of ``spans`` (start, kind,
    end), which are sorted by start."""
    starts: list[int] = []
    ends: list[int] = []
    for start, _, end in spans:
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)

    def check(start: int, end: int) -> bool:
        after = bisect.bisect_right(ends, start)
        return after == len(ends) or end <= starts[after]
    return check


def span_text(spans: str) -> Column:
    """An array of spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


class Memo(dict):
    """Remembers a function's results for keys it has seen, and forgets them
    all when it holds ``limit`` keys, so a worker's memory stays bounded."""

    def __init__(self, function: Callable, limit: int = 400_000):
        super().__init__()
        self.function = function
        self.limit = limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.function(key)
        return value
