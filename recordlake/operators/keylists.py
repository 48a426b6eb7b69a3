"""Key lists: scanning, normalising, de-duplicating, validating and planning requests.

A line counts when it is non-empty after stripping Unicode white space from
both ends; inner white space is kept.  Its key is the normalised form of
:func:`recordlake.functions.keys.normalize_key`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordlake.functions.keys import KEY_WIDTH, key_digits, key_line, normalize_key

ALL_LISTS = "todas"


def scan_lines(key_lines: DataFrame) -> DataFrame:
    """Counted lines: line_id, list_name, line_no, key_raw (the stripped text)."""
    stripped = key_lines.select("line_id", "list_name", "line_no", key_line(F.col("line")).alias("key_raw"))
    return stripped.filter(F.col("key_raw") != "")


def normalized_keys(key_lines: DataFrame) -> DataFrame:
    """line_id and the normalised key of every counted line."""
    return scan_lines(key_lines).select("line_id", normalize_key(F.col("key_raw")).alias("key"))


def listed_keys(key_lines: DataFrame) -> DataFrame:
    """Distinct normalised keys of the lists."""
    return normalized_keys(key_lines).select("key").distinct()


def dedup_keys(key_lines: DataFrame) -> DataFrame:
    """Per distinct key: n_lines, n_lists and n_spellings (distinct stripped texts)."""
    lines = scan_lines(key_lines).withColumn("key", normalize_key(F.col("key_raw")))
    return lines.groupBy("key").agg(
        F.count("*").alias("n_lines"),
        F.count_distinct("list_name").alias("n_lists"),
        F.count_distinct("key_raw").alias("n_spellings"),
    )


def reject_reason(text: Column, width: int = KEY_WIDTH) -> Column:
    """Why a line cannot name a key: non_ascii_digit, no_digits, too_long; null when it can."""
    digits = key_digits(text)
    return (
        F.when(F.regexp_replace(digits, "[0-9]", "") != "", F.lit("non_ascii_digit"))
        .when(digits == "", F.lit("no_digits"))
        .when(F.length(digits) > width, F.lit("too_long"))
    )


def validate_lines(key_lines: DataFrame) -> DataFrame:
    """Counted lines with ``reason`` (null for accepted lines) and the original line text."""
    counted = key_lines.withColumn("key_raw", key_line(F.col("line"))).filter(F.col("key_raw") != "")
    return counted.withColumn("reason", reject_reason(F.col("key_raw")))


def rejected_lines(key_lines: DataFrame) -> DataFrame:
    """Quarantine rows: line_id, list_name, the original line and the reason."""
    v = validate_lines(key_lines).filter(F.col("reason").isNotNull())
    return v.select("line_id", "list_name", "line", "reason")


def accepted_lines(key_lines: DataFrame) -> DataFrame:
    """Key-list rows whose line names a key; they go on to request planning."""
    v = validate_lines(key_lines).filter(F.col("reason").isNull())
    return v.select(*key_lines.columns)


def run_window(runs: DataFrame, lookback_days: int = 2) -> DataFrame:
    """run_id, list_name, start_date, end_date of each run.

    The range ends on the run date and starts at the explicit requested start,
    or ``lookback_days`` before the run date when none was given.
    """
    start = F.coalesce(F.col("requested_start"), F.date_sub(F.col("run_date"), lookback_days))
    return runs.select("run_id", "list_name", start.alias("start_date"), F.col("run_date").alias("end_date"))


def run_lists(run: DataFrame, key_lines: DataFrame) -> DataFrame:
    """run_id, list_name, start_date, end_date for every list a run covers (``todas`` = all)."""
    window = run_window(run)
    lists = key_lines.select(F.col("list_name").alias("covered")).distinct()
    # Runs and list names are both small; this pairs them so the big side joins on equality.
    covers = (F.col("list_name") == ALL_LISTS) | (F.col("list_name") == F.col("covered"))
    return window.join(lists, covers).select(
        "run_id", F.col("covered").alias("list_name"), "start_date", "end_date"
    )


def plan_requests(key_lines: DataFrame, run: DataFrame) -> DataFrame:
    """One request per counted line of the run's list (every list for ``todas``).

    ``run`` holds the run's row(s) of ``fetch_runs``.  A key listed twice gives
    two requests: callers can de-duplicate before fetching.
    """
    lines = scan_lines(key_lines).select("line_id", "list_name", normalize_key(F.col("key_raw")).alias("key"))
    joined = lines.join(run_lists(run, key_lines), "list_name")
    return joined.select("line_id", "key", "start_date", "end_date")


def lookback_range(run_date, days: int = 2):
    """(start, end) of a scheduled run: ``days`` before the run date to the run date."""
    from datetime import timedelta

    return run_date - timedelta(days=days), run_date
