"""Named streaming queries over a folder of published tables.

The ``api_responses`` table of the folder is read as a file stream, processed
to completion with an available-now trigger under a fresh checkpoint, and the
final state of the output tables is returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordlake.session import new_run_dir
from recordlake.sources.tables import API_RESPONSES
from recordlake.streaming import replies as sr


def _stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The replies table as a file stream, whether it is one Parquet file or a folder of them."""
    path = f"{tables_dir.rstrip('/')}/{API_RESPONSES}.parquet"
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return sr.reply_stream(spark, path, pattern="*.parquet")
    return sr.reply_stream(spark, tables_dir.rstrip("/"), pattern=f"{API_RESPONSES}.parquet")


def _classified(spark: SparkSession, tables_dir: str, name: str, outputs: tuple[str, ...]) -> sr.StreamOutput:
    out = sr.StreamOutput(new_run_dir(spark, name))
    sr.classify_stream(spark, _stream(spark, tables_dir), out, outputs=outputs)
    return out


def _bronze(spark: SparkSession, tables_dir: str, name: str, output: str) -> sr.StreamOutput:
    out = sr.StreamOutput(new_run_dir(spark, name))
    sr.bronze_stream(spark, _stream(spark, tables_dir), out, (output,))
    return out


def stream_response_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing replies classified once each, surviving restarts."""
    out = _classified(spark, tables_dir, "stream_response_classify", ("classified",))
    return out.read(spark, "classified", sr.CLASSIFIED)


def stream_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Side table of replies landing more than an hour late, while all replies are classified."""
    out = _classified(spark, tables_dir, "stream_late_arrivals", ("classified", "late"))
    return out.read(spark, "late", sr.LATE)


def stream_outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running counts of landing replies per run and outcome."""
    return sr.current_counts(spark, _classified(spark, tables_dir, "stream_outcome_counts", ("counts",)))


def stream_hourly_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of landing replies per request hour and outcome, late landings included."""
    return sr.current_hourly(spark, _classified(spark, tables_dir, "stream_hourly_outcomes", ("hourly",)))


def stream_bronze_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows of landing replies, exactly once per reply, surviving restarts."""
    out = _bronze(spark, tables_dir, "stream_bronze_ingest", "bronze")
    return out.read(spark, "bronze", ", ".join(f"{c} string" for c in sr.BRONZE_COLUMNS)).select(*sr.BRONZE_COLUMNS)


def stream_latest_document_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest known status per document number, maintained from landing replies."""
    return sr.current_latest(spark, _bronze(spark, tables_dir, "stream_latest_document_status", "latest"))
