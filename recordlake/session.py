"""Where the library keeps the tables it writes.

Layers, quarantines, manifests and stream checkpoints live under one lake
folder.  It is read from the session: ``spark.recordlake.lake.dir`` if set, else the
shared folder named by ``spark.checkpoint.dir``.  Only a local session with
neither setting gets a folder of its own, under the system temp directory.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import SparkSession

LAKE_CONF = "spark.recordlake.lake.dir"


def _checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a fresh folder."""
    value = _checkpoint_dir(spark)
    if value:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(value)
        return value
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    value = tempfile.mkdtemp(prefix="recordlake-checkpoints-")
    spark.sparkContext.setCheckpointDir(value)
    return value


def lake_dir(spark: SparkSession) -> str:
    """Root folder of the tables the library writes."""
    value = spark.conf.get(LAKE_CONF, None)
    if value:
        return value.rstrip("/")
    return ensure_checkpoint_dir(spark).rstrip("/") + "/recordlake"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the lake for one run of a job."""
    return f"{lake_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batches(spark: SparkSession) -> None:
    """Hand Python functions at most 4 MB of rows at a time, unless the session has a limit of its own.

    Otherwise they get up to 10,000 rows together, and of long texts those fill the memory
    of executors and of their Python workers.  The limit stays set, as tables are computed
    when they are used.
    """
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, "4m")


SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def free_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark drop the shuffle files of each table as soon as it is computed.

    Otherwise they stay until the driver collects its garbage, and a job of many steps
    holds those of all its steps.  Meant for steps that end in a checkpoint, which later
    ones read instead.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, None)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP_CONF)
        else:
            spark.conf.set(SHUFFLE_CLEANUP_CONF, before)


def as_date(value: date | str) -> date:
    return value if isinstance(value, date) else date.fromisoformat(str(value))


DECODE_PARTITIONS_CONF = "spark.recordlake.decode.partitions"


def spread_for_cpu(df, key: str = "response_id"):
    """Deal rows to as many tasks as ``spark.recordlake.decode.partitions`` says, before bodies are decoded.

    Unset, rows stay in the splits of the scan, which suits any table of many files or
    row groups.  Set it where a table is one large row group.
    """
    wanted = df.sparkSession.conf.get(DECODE_PARTITIONS_CONF, None)
    return df.repartition(int(wanted), key) if wanted else df
