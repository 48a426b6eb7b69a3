"""Replies processed continuously as they land.

Replies arrive as a file stream, in any order.  A landing can be delivered twice (an
exact copy), so the stream remembers the id of every reply and drops copies.  No reply
is ever too late.  The ids are the job's only state, a few bytes for each reply; keep
them in the RocksDB state store once they outgrow an executor's memory.

Outputs are written with ``foreachBatch`` into one folder per batch id,
overwritten if a batch is replayed after a restart, so each batch lands exactly
once.  Counts are kept as per-batch partial results and summed when read.  The
latest status of every document is merged into a table keyed by document number;
merging a reply twice changes nothing, so that job needs no memory of past replies.
A restart resumes from the checkpoint without losing or repeating rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlake.functions.casts import micros_between, wall_clock_floor
from recordlake.operators.documents import latest_first, latest_status
from recordlake.operators.replies import with_outcome
from recordlake.plans.jobs import bronze_from_replies
from recordlake.operators.records import FILING_TEXT_COLUMNS
from recordlake.sources.switched import KeyedTable
from recordlake.sources.tables import path_exists

BRONZE_COLUMNS = ("response_id", "record_index", "key", *FILING_TEXT_COLUMNS)


def reply_stream(spark: SparkSession, folder: str, pattern: str = "*", max_files_per_trigger: int = 64) -> DataFrame:
    """Replies landing as Parquet files in ``folder`` (files matching ``pattern``).

    Files are taken in arrival order, at most ``max_files_per_trigger`` per
    micro-batch, which bounds each batch while keeping per-batch overhead low.
    """
    sample = spark.read.option("pathGlobFilter", pattern).parquet(folder)
    return (
        spark.readStream.schema(sample.schema)
        .option("pathGlobFilter", pattern)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(folder)
    )


def distinct_landings(stream: DataFrame) -> DataFrame:
    """Drop re-delivered copies of a reply, however late either of them comes."""
    return stream.dropDuplicates(["response_id"])


@dataclass
class StreamOutput:
    """Folders of one streaming job: checkpoint and per-batch outputs."""

    root: str

    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write_batch(self, df: DataFrame, name: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.table(name)}/batch={batch_id}")

    def read(self, spark: SparkSession, name: str, schema: str) -> DataFrame:
        if not path_exists(spark, self.table(name)):
            return spark.createDataFrame([], schema)
        return spark.read.parquet(self.table(name)).drop("batch")


def run_available(stream: DataFrame, out: StreamOutput, handle) -> None:
    """Process everything available now, batch by batch, then stop."""
    q = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", out.checkpoint())
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


CLASSIFIED = "response_id bigint, run_id bigint, key string, outcome string, has_data boolean"
LATE = "response_id bigint, run_id bigint, key string, delay_s bigint"
COUNTS = "run_id bigint, outcome string, n_replies bigint"
HOURLY = "window_start timestamp_ntz, outcome string, n_replies bigint"
LATEST = "numero_perdcomp string, situacao string, data_atualizacao string"


def _classified(batch: DataFrame) -> DataFrame:
    return with_outcome(batch).select("response_id", "run_id", "key", "outcome", "has_data", "requested_at", "landed_at")


def _late(classified: DataFrame, threshold_s: int) -> DataFrame:
    us = micros_between(F.col("requested_at"), F.col("landed_at"))
    late = classified.filter(us > threshold_s * 1_000_000)
    return late.select("response_id", "run_id", "key", F.floor(us / 1_000_000).cast("long").alias("delay_s"))


ALL_OUTPUTS = ("classified", "late", "counts", "hourly")


def classify_stream(
    spark: SparkSession,
    stream: DataFrame,
    out: StreamOutput,
    late_after_s: int = 3600,
    outputs: tuple[str, ...] = ALL_OUTPUTS,
) -> None:
    """Classify landing replies; also divert late ones to a side table and count outcomes.

    Tables (any subset, by ``outputs``): ``classified`` (one row per reply),
    ``late`` (side output of replies landing more than ``late_after_s`` after
    their request; they stay in the other outputs too), ``counts`` (per-batch
    counts per run and outcome) and ``hourly`` (per-batch counts per request
    hour and outcome).
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        c = _classified(batch).persist()
        try:
            if "classified" in outputs:
                cols = ("response_id", "run_id", "key", "outcome", "has_data")
                out.write_batch(c.select(*cols), "classified", batch_id)
            if "late" in outputs:
                out.write_batch(_late(c, late_after_s), "late", batch_id)
            if "counts" in outputs:
                counts = c.groupBy("run_id", "outcome").agg(F.count("*").alias("n_replies"))
                out.write_batch(counts, "counts", batch_id)
            if "hourly" in outputs:
                hour = wall_clock_floor(F.col("requested_at"), "HOUR").alias("window_start")
                out.write_batch(c.groupBy(hour, "outcome").agg(F.count("*").alias("n_replies")), "hourly", batch_id)
        finally:
            c.unpersist()

    run_available(distinct_landings(stream), out, handle)


BRONZE_OUTPUTS = ("bronze", "latest")


def latest_table(out: StreamOutput) -> KeyedTable:
    """The latest status of every document number, kept by :func:`bronze_stream`."""
    return KeyedTable(out.table("latest"), "numero_perdcomp", LATEST)


def bronze_stream(
    spark: SparkSession, stream: DataFrame, out: StreamOutput, outputs: tuple[str, ...] = BRONZE_OUTPUTS
) -> None:
    """Append the bronze rows of each landing reply and keep the latest status of every document."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows, records = bronze_from_replies(batch)
        bronze = rows.select(*BRONZE_COLUMNS)
        try:
            if "bronze" in outputs:
                out.write_batch(bronze, "bronze", batch_id)
            if "latest" in outputs:
                latest_table(out).merge(latest_status(bronze).drop("n_versions"), latest_first())
        finally:
            records.unpersist()

    run_available(distinct_landings(stream) if "bronze" in outputs else stream, out, handle)


def current_counts(spark: SparkSession, out: StreamOutput) -> DataFrame:
    """Running counts per run and outcome: the sum of every batch's counts."""
    return out.read(spark, "counts", COUNTS).groupBy("run_id", "outcome").agg(
        F.sum("n_replies").cast("long").alias("n_replies")
    )


def current_hourly(spark: SparkSession, out: StreamOutput) -> DataFrame:
    return out.read(spark, "hourly", HOURLY).groupBy("window_start", "outcome").agg(
        F.sum("n_replies").cast("long").alias("n_replies")
    )


def current_latest(spark: SparkSession, out: StreamOutput) -> DataFrame:
    """Latest status per document number after every reply handled so far."""
    return latest_table(out).read(spark)
