"""End-to-end jobs: backfill to bronze, silver promotion, gold curation, dated refresh.

Each job takes DataFrames or paths and a lake folder, writes its layers as
snapshots and returns the written table read back.  Jobs never stop the
session they are given.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlake.functions.keys import normalize_key
from recordlake.operators.curate import cast_failures, curate
from recordlake.operators.keylists import lookback_range, scan_lines
from recordlake.operators.records import explode_records, flatten_records, infer_bronze_schema
from recordlake.operators.replies import coverage
from recordlake.plans.layers import read_snapshot, write_snapshot
from recordlake.plans.serving import append_to_serving
from recordlake.session import ensure_checkpoint_dir
from recordlake.sources.tables import path_exists


@dataclass
class Lake:
    """Folder layout of one lake: one sub-folder per layer."""

    root: str
    fmt: str = "parquet"

    def path(self, layer: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}"

    def of_run(self, list_name: str, run_date: date) -> Lake:
        """The part of the lake that holds one list's dated run."""
        return Lake(self.path(f"{list_name}/{run_date}"), self.fmt)

    def done(self, spark: SparkSession, layer: str) -> bool:
        """True when the layer's last write committed (Spark left its _SUCCESS marker)."""
        return path_exists(spark, self.path(layer) + "/_SUCCESS")

    def write(self, df: DataFrame, layer: str, partition_by: tuple[str, ...] = (), fmt: str | None = None) -> None:
        write_snapshot(df, self.path(layer), fmt or self.fmt, partition_by)

    def read(self, spark: SparkSession, layer: str, fmt: str | None = None, schema=None) -> DataFrame:
        return read_snapshot(spark, self.path(layer), fmt or self.fmt, schema)


def listed_key_set(key_lines: DataFrame, list_name: str | None = None) -> DataFrame:
    """Distinct normalised keys of one list (or of every list)."""
    lines = scan_lines(key_lines)
    if list_name is not None:
        lines = lines.filter(F.col("list_name") == list_name)
    return lines.select(normalize_key(F.col("key_raw")).alias("key")).distinct()


def store_replies(spark: SparkSession, replies: DataFrame, lake: Lake) -> DataFrame:
    """Keep one copy per response_id and store the replies once; later steps read them."""
    lake.write(replies.dropDuplicates(["response_id"]), "replies", fmt="parquet")
    return lake.read(spark, "replies", fmt="parquet")


def write_manifest(spark: SparkSession, replies: DataFrame, lake: Lake) -> DataFrame:
    """Coverage manifest of the stored replies, partitioned by has_data."""
    manifest = coverage(replies)
    lake.write(manifest, "manifest", partition_by=("has_data",), fmt="parquet")
    # An empty manifest has no partition folder to infer from, so read it with its schema.
    return lake.read(spark, "manifest", fmt="parquet", schema=manifest.schema)


def bronze_from_replies(
    replies: DataFrame, keep: tuple[str, ...] = ("response_id", "record_index", "key")
) -> tuple[DataFrame, DataFrame]:
    """(bronze rows, decoded records) of stored replies; raises on a name collision.

    The records are decoded once and cached (memory, spilling to disk) for the
    two passes that need them, schema inference and flattening, so the schema
    is known and checked before anything is written.  Unpersist the records
    once the bronze rows are written.
    """
    records = explode_records(replies, keep=tuple(k for k in keep if k != "record_index"))
    records = records.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        schema = infer_bronze_schema(records)
    except Exception:
        records.unpersist()
        raise
    return flatten_records(records, schema, keep=keep), records


def write_bronze(spark: SparkSession, replies: DataFrame, lake: Lake) -> DataFrame:
    """Write the bronze snapshot of stored replies and return it read back."""
    bronze, records = bronze_from_replies(replies)
    try:
        lake.write(bronze, "bronze", fmt="parquet")
    finally:
        records.unpersist()
    return lake.read(spark, "bronze", fmt="parquet")


def ingest_bronze(
    spark: SparkSession,
    key_lines: DataFrame,
    runs: DataFrame,
    replies: DataFrame,
    lake: Lake,
    run_kind: str = "backfill",
) -> DataFrame:
    """Backfill: replies of the listed keys from ``run_kind`` runs to bronze and the manifest."""
    keys = listed_key_set(key_lines)
    run_ids = runs.filter(F.col("run_kind") == run_kind).select("run_id")
    picked = replies.join(run_ids, "run_id", "left_semi").join(keys, "key", "left_semi")
    stored = store_replies(spark, picked, lake)
    bronze = write_bronze(spark, stored, lake)  # first, as colliding column names end the job here
    write_manifest(spark, stored, lake)
    return bronze


def promote_silver(spark: SparkSession, bronze_path: str, silver_path: str, fmt: str = "parquet") -> DataFrame:
    """Copy bronze to silver unchanged, replacing the previous silver snapshot."""
    bronze = spark.read.parquet(bronze_path)
    write_snapshot(bronze, silver_path, fmt, source_path=bronze_path)
    return read_snapshot(spark, silver_path, fmt)


def curate_gold(spark: SparkSession, silver: DataFrame, gold_path: str, run_date: date, fmt: str = "parquet") -> DataFrame:
    """Gold rows of silver stamped with ``run_date``, written as the gold snapshot."""
    write_snapshot(curate(silver, run_date), gold_path, fmt)
    return read_snapshot(spark, gold_path, fmt)


def fetch_window(
    spark: SparkSession,
    key_lines: DataFrame,
    list_name: str,
    start,
    end,
    spec,
    lake: Lake,
    run_id: int | None = None,
) -> DataFrame:
    """Send the window's requests (one per distinct listed key) and return them as stored replies.

    Replies are appended to the lake's fetch log.  Keys whose logged reply for
    this date range is settled (a status that is not a transient failure) are not sent
    again, so a stopped run resumes where it left off.  The result has the
    stored-reply layout: one row per key, its latest reply, with a response id
    derived from the key and the request time.
    """
    from recordlake.operators.replies import is_transient
    from recordlake.sources.fetch import fetch_and_store

    keys = listed_key_set(key_lines, list_name)
    requests = keys.select(
        F.xxhash64("key").alias("line_id"), "key", F.lit(start).alias("start_date"), F.lit(end).alias("end_date")
    )
    log_path = lake.path("fetch_log")
    if lake.done(spark, "fetch_log"):
        settled = spark.read.parquet(log_path).filter(~is_transient(F.col("status")))
        window = ["key", "start_date", "end_date"]
        requests = requests.join(settled.select(window), window, "left_anti")
    log = fetch_and_store(spark, requests, spec, log_path)
    log = log.where((F.col("start_date") == F.lit(start)) & (F.col("end_date") == F.lit(end)))
    latest = log.groupBy("key").agg(F.max(F.struct(*_LOGGED)).alias("r"))
    return as_stored_replies(latest.select("key", "r.*"), run_id)


# Fetch-log columns carried into stored replies, request time first so a max picks the latest.
_LOGGED = ("requested_at", "status", "body", "error", "elapsed_ms", "start_date", "end_date")


def as_stored_replies(fetched: DataFrame, run_id: int | None, attempt: int = 1) -> DataFrame:
    """Fetch results in the stored-reply layout; the response id derives from key and request time."""
    landed = F.col("requested_at") + F.make_dt_interval(secs=F.col("elapsed_ms") / F.lit(1000))
    return fetched.select(
        F.xxhash64("key", "requested_at").alias("response_id"),
        F.lit(run_id).cast("long").alias("run_id"),
        "key",
        "start_date",
        "end_date",
        F.lit(attempt).cast("int").alias("attempt"),
        "requested_at",
        landed.alias("landed_at"),
        "status",
        "body",
        "error",
        "elapsed_ms",
    )


def resume_run(
    spark: SparkSession,
    key_lines: DataFrame,
    run: DataFrame,
    replies_path: str,
    spec,
    portion: int = 1_000,
) -> DataFrame:
    """Send the requests of a stopped run that lack a settled reply; append their replies.

    ``run`` is the run's row of ``fetch_runs``; ``replies_path`` holds the stored
    replies.  Only unsettled keys are sent, as attempt ``max(attempt) + 1`` of the run.
    Replies are added after about every ``portion`` requests, so another stop keeps them.
    Returns the replies that were added.
    """
    from recordlake.operators.runs import unsettled_requests
    from recordlake.sources.fetch import fetch_replies, in_portions

    ensure_checkpoint_dir(spark)
    stored = spark.read.parquet(replies_path)
    run_id = run.select("run_id").first()[0]
    # Stored first: what is sent must not depend on the table that grows meanwhile.
    todo = unsettled_requests(key_lines, run, stored).select(F.xxhash64("key").alias("line_id"), "*").checkpoint()
    attempt = (stored.filter(F.col("run_id") == run_id).agg(F.max("attempt")).first()[0] or 0) + 1
    for part in in_portions(todo, portion, ("key",)):
        added = as_stored_replies(fetch_replies(part, spec), run_id, attempt)
        added.select(*stored.columns).write.mode("append").parquet(replies_path)
    return spark.read.schema(stored.schema).parquet(replies_path).where((F.col("run_id") == run_id) & (F.col("attempt") == attempt))


def curate_with_quarantine(spark: SparkSession, silver: DataFrame, lake: Lake, run_date: date) -> DataFrame:
    """Write gold and, beside it, the quarantine of kept rows whose conversions failed.

    Returns the quarantine read back: cleaned number, raw company key, raw
    filing time and which conversion failed.
    """
    lake.write(curate(silver, run_date), "gold")
    lake.write(cast_failures(silver), "gold_quarantine")
    return lake.read(spark, "gold_quarantine")


def full_refresh(
    spark: SparkSession,
    key_lines: DataFrame,
    replies: DataFrame,
    serving,
    lake: Lake,
    run_date: date,
    list_name: str,
    lookback_days: int = 2,
) -> DataFrame:
    """One dated run: lookback window, replies, manifest, bronze, silver, gold, serving append.

    ``replies`` is the source of answers for the window's requests: stored
    replies, or the result of :func:`fetch_window` for a live fetch.  Layers
    already committed by an earlier, stopped attempt on the same lake are
    reused, so answered keys are not requested again and finished layers are
    not rebuilt.  Progress is kept by list and run date.  The append is one commit: a
    resumed run loads again only if the serving table has not grown since it began, so
    loads of one table must not run side by side.
    """
    lake = lake.of_run(list_name, run_date)
    start, end = lookback_range(run_date, lookback_days)
    if not lake.done(spark, "replies"):
        keys = listed_key_set(key_lines, list_name)
        window = replies.filter((F.col("start_date") == F.lit(start)) & (F.col("end_date") == F.lit(end)))
        store_replies(spark, window.join(keys, "key", "left_semi"), lake)
    stored = lake.read(spark, "replies", fmt="parquet")
    if not lake.done(spark, "bronze"):
        write_bronze(spark, stored, lake)
    if not lake.done(spark, "manifest"):
        write_manifest(spark, stored, lake)
    if not lake.done(spark, "silver"):
        write_snapshot(lake.read(spark, "bronze", fmt="parquet"), lake.path("silver"), lake.fmt,
                       source_path=lake.path("bronze"))
    if not lake.done(spark, "gold"):
        lake.write(curate(lake.read(spark, "silver"), run_date), "gold")
    if not lake.done(spark, "loaded"):
        n_rows = serving.read(spark).count() if serving.exists(spark) else 0
        if not lake.done(spark, "loading"):
            lake.write(spark.range(1).select(F.lit(n_rows).alias("n_rows")), "loading", fmt="parquet")
        if n_rows == lake.read(spark, "loading", fmt="parquet").first()["n_rows"]:
            append_to_serving(serving, lake.read(spark, "gold"))
        lake.write(spark.range(1).select(F.lit(str(run_date)).alias("run_date")), "loaded", fmt="parquet")
    return serving.read(spark)
