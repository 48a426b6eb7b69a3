"""Table and layer readers.

Tables are Parquet datasets addressed as ``<folder>/<name>.parquet``; layers
are folders written by :mod:`recordlake.plans.layers`, Parquet by default and
Delta where the session has it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

KEY_LINES = "key_lines"
FETCH_RUNS = "fetch_runs"
API_RESPONSES = "api_responses"
FILING_RECORDS = "filing_records"
SERVING_FILINGS = "serving_filings"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether the file or folder exists, on any file system that Spark reads."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One published table of the folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_layer(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The current snapshot of a layer table."""
    return spark.read.format(fmt).load(path)


def read_key_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Key-list text files read as lines, one row per line.

    Columns match the ``key_lines`` table: ``line_id`` (unique, not contiguous),
    ``list_name`` (a ``list_name=`` folder when the files are laid out that
    way, else the file name without extension), ``line_no`` (1-based position
    within the file) and ``line`` (the raw text).  Positions come from
    per-split line counts, as ``zipWithIndex`` does, so no file is funnelled
    through one task.  Spark's text reader splits on LF, CR LF and CR.
    """
    text = spark.read.text(paths)
    name = F.col("list_name") if "list_name" in text.columns else F.regexp_extract(
        F.input_file_name(), r"([^/]+?)(?:\.[^./]*)?$", 1
    )
    raw = text.select(
        F.col("value").alias("line"),
        name.alias("list_name"),
        F.input_file_name().alias("file"),
        F.spark_partition_id().alias("split"),
        F.monotonically_increasing_id().alias("line_id"),
    )
    splits = raw.groupBy("file", "list_name", "split").agg(
        F.min("line_id").alias("first_id"), F.count("*").alias("n")
    )
    w = Window.partitionBy("file").orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file", "split", "first_id", F.coalesce(F.sum("n").over(w), F.lit(0)).alias("offset")
    )
    return raw.join(offsets, ["file", "split"]).select(
        "line_id",
        "list_name",
        (F.col("offset") + F.col("line_id") - F.col("first_id") + 1).cast("int").alias("line_no"),
        "line",
    )
