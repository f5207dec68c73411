"""Session construction and the shared locations jobs write to."""

from __future__ import annotations

import hashlib
import os
import re

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings every session of this library should run with.  The time zone
# matters only for display: all hour and date arithmetic is done on epoch
# values, so results do not depend on it.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
    # Remove checkpoint files of datasets that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "pagepulse",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or fetch) a session with the library's defaults.

    ``conf`` overrides the defaults, e.g. shuffle partitions sized to the
    cluster or ``spark.checkpoint.dir`` on a shared file system.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def warehouse_root(spark: SparkSession) -> str:
    """Shared root under which the library's derived tables live.

    ``spark.pagepulse.warehouse.dir`` wins; otherwise the shared folder the
    cluster names in ``spark.checkpoint.dir``.  Only a local session may do
    without both: its tables go to ``spark.sql.warehouse.dir``.
    """
    root = _conf(spark, "spark.pagepulse.warehouse.dir") or _conf(spark, "spark.checkpoint.dir")
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("spark.checkpoint.dir must name a folder that all machines share")
        root = _conf(spark, "spark.sql.warehouse.dir") or os.path.abspath("spark-warehouse")
    return root.rstrip("/")


# Part of every default output folder.  Raise it when stored tables or stream
# states can no longer be read by the jobs.
LAYOUT_VERSION = 1


def _input_key(input_root: str) -> str:
    norm = input_root.rstrip("/")
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    base = os.path.basename(norm) or "root"
    return f"{base}-{digest}-v{LAYOUT_VERSION}"


def dataset_root(spark: SparkSession, input_root: str) -> str:
    """Default folder for the tables derived from one input folder.

    Tables built from different inputs must not merge, so each input folder
    gets its own stable sub-folder: its base name plus a short digest of the
    full path.  Production jobs pass explicit
    table paths instead.
    """
    return f"{warehouse_root(spark)}/pagepulse/{_input_key(input_root)}"


def stream_checkpoint(spark: SparkSession, input_root: str, name: str) -> str:
    """Default checkpoint folder of one named stream over one input folder.

    It sits beside the stream's outputs, so the two are kept or removed
    together: a checkpoint that outlived its outputs would make a restarted
    stream skip input it never wrote anywhere.
    """
    return f"{dataset_root(spark, input_root)}/_checkpoints/{name}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for several consumers.

    When the cluster names a shared ``spark.checkpoint.dir`` the rows are
    written there and the lineage is cut, so a lost executor costs a re-read
    rather than a recomputation from the raw input.  Otherwise the rows are
    cached in memory and on local disk.
    """
    spark = df.sparkSession
    if _conf(spark, "spark.checkpoint.dir"):
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
