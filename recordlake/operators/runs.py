"""Fetch-run history: run summaries, missed dates, retry and resume plans, key history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordlake.operators.keylists import run_lists, scan_lines
from recordlake.functions.casts import micros_between, wall_clock_floor
from recordlake.functions.keys import normalize_key
from recordlake.operators.replies import DATA, EMPTY, classify_replies, distinct_replies, is_transient, with_outcome


def run_summary(runs: DataFrame, replies: DataFrame) -> DataFrame:
    """Per run: date, kind, state, replies, distinct keys, request span and duration."""
    per_run = (
        distinct_replies(replies, "run_id", "key", "requested_at", "landed_at")
        .groupBy("run_id")
        .agg(
            F.count("*").alias("n_replies"),
            F.count_distinct("key").alias("n_keys"),
            F.min("requested_at").alias("first_requested_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )
    duration = F.floor(micros_between(F.col("started_at"), F.col("ended_at")) / F.lit(1_000_000))
    return runs.join(per_run, "run_id", "left").select(
        "run_id",
        "run_date",
        "run_kind",
        "state",
        F.coalesce("n_replies", F.lit(0)).cast("long").alias("n_replies"),
        F.coalesce("n_keys", F.lit(0)).cast("long").alias("n_keys"),
        "first_requested_at",
        "last_landed_at",
        duration.cast("long").alias("duration_s"),
    )


def missed_runs(runs: DataFrame, kind: str = "scheduled") -> DataFrame:
    """Odd days of the month between the first and last scheduled run without a successful run."""
    sched = runs.filter(F.col("run_kind") == kind)
    bounds = sched.agg(F.min("run_date").alias("lo"), F.max("run_date").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("run_date"))
    expected = days.filter(F.dayofmonth("run_date") % 2 == 1)
    per_date = sched.groupBy("run_date").agg(
        F.count("*").alias("n_attempts"),
        F.max(F.when(F.col("state") == "success", 1).otherwise(0)).alias("ok"),
        F.max_by("state", F.struct("attempt", "run_id")).alias("last_state"),
    )
    joined = expected.join(per_date, "run_date", "left")
    return joined.filter(F.coalesce(F.col("ok"), F.lit(0)) == 0).select(
        "run_date",
        F.coalesce("n_attempts", F.lit(0)).cast("long").alias("n_attempts"),
        "last_state",
    )


def late_replies(replies: DataFrame, threshold_s: int = 3600) -> DataFrame:
    """Replies that reached storage more than ``threshold_s`` after their request."""
    d = distinct_replies(replies, "run_id", "key", "requested_at", "landed_at")
    delay = micros_between(F.col("requested_at"), F.col("landed_at"))
    out = d.select("response_id", "run_id", "key", delay.alias("_us"))
    out = out.filter(F.col("_us") > threshold_s * 1_000_000)
    return out.select("response_id", "run_id", "key", F.floor(F.col("_us") / 1_000_000).cast("long").alias("delay_s"))


def retry_plan(replies: DataFrame) -> DataFrame:
    """Requests whose latest reply in a run failed transiently, with the number of tries."""
    d = distinct_replies(replies, "run_id", "key", "start_date", "end_date", "attempt", "requested_at", "status")
    latest = F.max_by(
        F.struct("start_date", "end_date", "status"), F.struct("requested_at", "attempt", "response_id")
    )
    per_key = d.groupBy("run_id", "key").agg(latest.alias("last"), F.count("*").alias("n_attempts"))
    return per_key.filter(is_transient(F.col("last.status"))).select(
        "run_id",
        "key",
        F.col("last.start_date").alias("start_date"),
        F.col("last.end_date").alias("end_date"),
        F.col("last.status").alias("last_status"),
        "n_attempts",
    )


def requested_keys(key_lines: DataFrame, run: DataFrame) -> DataFrame:
    """Distinct normalised keys of the run's lists with the run's date range."""
    lines = scan_lines(key_lines).select("list_name", normalize_key(F.col("key_raw")).alias("key"))
    joined = lines.join(run_lists(run, key_lines), "list_name")
    return joined.select("run_id", "key", "start_date", "end_date").distinct()


def unsettled_requests(key_lines: DataFrame, run: DataFrame, replies: DataFrame) -> DataFrame:
    """Requested keys of the run that hold no settled reply (status present, not transient)."""
    keys = requested_keys(key_lines, run)
    settled = replies.filter(~is_transient(F.col("status"))).select("run_id", "key")
    return keys.join(settled, ["run_id", "key"], "left_anti").select("key", "start_date", "end_date")


def key_fetch_history(replies: DataFrame, runs: DataFrame) -> DataFrame:
    """Per key as sent: requests, data replies, request span, latest outcome, last data run date."""
    classified = with_outcome(replies.select("response_id", "run_id", "key", "requested_at", "status", "body"))
    d = distinct_replies(classified, "run_id", "key", "requested_at", "outcome", "has_data")
    dated = d.join(runs.select("run_id", "run_date"), "run_id", "left")
    return dated.groupBy("key").agg(
        F.count("*").alias("n_requests"),
        F.sum(F.col("has_data").cast("long")).alias("n_with_data"),
        F.min("requested_at").alias("first_requested_at"),
        F.max("requested_at").alias("last_requested_at"),
        F.max_by("outcome", F.struct("requested_at", "response_id")).alias("last_outcome"),
        F.max(F.when(F.col("has_data"), F.col("run_date"))).alias("last_data_run_date"),
    )


def keys_without_data(listed: DataFrame, replies: DataFrame) -> DataFrame:
    """Listed keys with no data reply, with their number of distinct replies."""
    c = classify_replies(replies)
    per_key = c.groupBy("key").agg(
        F.count("*").alias("n_requests"), F.max(F.col("has_data").cast("int")).alias("any_data")
    )
    joined = listed.join(per_key, "key", "left")
    return joined.filter(F.coalesce(F.col("any_data"), F.lit(0)) == 0).select(
        "key", F.coalesce("n_requests", F.lit(0)).cast("long").alias("n_requests")
    )


def fetch_rate_profile(replies: DataFrame) -> DataFrame:
    """Requests sent per run and minute."""
    d = distinct_replies(replies, "run_id", "requested_at")
    minute = wall_clock_floor(F.col("requested_at"), "MINUTE")
    return d.groupBy("run_id", minute.alias("minute")).agg(F.count("*").alias("n_requests"))


def response_dedup(replies: DataFrame) -> DataFrame:
    """One reply per (run_id, key, start_date, end_date): latest landed, ties to the greatest id.

    One aggregation keeps the greatest (landed_at, response_id, row) per
    request, combined map-side, so each request costs one shuffled row per
    partition and no request's replies are sorted together in one task.
    """
    keys = ["run_id", "key", "start_date", "end_date"]
    others = [c for c in replies.columns if c not in keys and c not in ("landed_at", "response_id")]
    best = F.max(F.struct("landed_at", "response_id", *others)).alias("m")
    picked = replies.groupBy(*keys).agg(best)
    return picked.select(*[F.col(c) if c in keys else F.col(f"m.{c}") for c in replies.columns])


def duplicate_responses(replies: DataFrame) -> DataFrame:
    """response_id values stored in two or more rows, with n_copies."""
    g = replies.groupBy("response_id").agg(F.count("*").alias("n_copies"))
    return g.filter(F.col("n_copies") >= 2)


def outcome_counts(replies: DataFrame) -> DataFrame:
    """Replies and distinct keys per run and outcome."""
    c = classify_replies(replies)
    return c.groupBy("run_id", "outcome").agg(
        F.count("*").alias("n_replies"), F.count_distinct("key").alias("n_keys")
    )


def key_coverage(replies: DataFrame) -> DataFrame:
    """Replies and distinct keys per run and has_data."""
    c = classify_replies(replies)
    return c.groupBy("run_id", "has_data").agg(
        F.count("*").alias("n_replies"), F.count_distinct("key").alias("n_keys")
    )


def first_replies(replies: DataFrame, by: list[str], n: int) -> DataFrame:
    """The first ``n`` distinct replies of every ``by`` group, numbered by ``round``: response_id, status.

    They are ordered by request time, then id.  Each task sends on no more than ``n``
    replies of a group, so a group of any size is ranked without being gathered.
    """
    found = distinct_replies(replies, *by, "requested_at", "status")
    order = Window.partitionBy(*by).orderBy("requested_at", "response_id")
    ranked = found.withColumn("round", F.row_number().over(order)).where(F.col("round") <= n)
    return ranked.select(*by, "round", "response_id", "status")


def settle_rounds(replies: DataFrame, max_rounds: int = 3) -> DataFrame:
    """Final reply per (run_id, key) when transient failures are re-sent for up to ``max_rounds``.

    Stored replies answer the rounds in order of requested_at, then response_id.  A request
    closes at its first non-transient reply, at round ``max_rounds``, or when its replies run out.
    """
    answer = F.struct("round", "status")
    settled = F.min(F.when(~is_transient(F.col("status")), answer))
    rounds = first_replies(replies, ["run_id", "key"], max_rounds).groupBy("run_id", "key")
    finals = rounds.agg(settled.alias("settled"), F.max(answer).alias("last")).withColumn("final", F.coalesce("settled", "last"))
    return finals.select(
        "run_id", "key", F.col("final.round").alias("rounds_used"), F.col("final.status").alias("final_status"), F.col("settled").isNotNull().alias("settled")
    )


def coverage_gaps(listed: DataFrame, replies: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Per listed key: the unbroken stretches of days from ``first_day`` to ``last_day`` that no successful reply covers.

    A reply with the outcome data or empty covers its whole requested range.
    """
    known = with_outcome(replies.select("key", "start_date", "end_date", "status", "body")).where(F.col("outcome").isin(DATA, EMPTY))
    start, end = F.greatest("start_date", F.lit(first_day)), F.least("end_date", F.lit(last_day))
    spans = known.select("key", start.alias("start"), end.alias("end")).where("start <= end")
    # At most one row for each key and day goes on, however many replies there are.
    spans = spans.groupBy("key", "start").agg(F.max("end").alias("end")).join(listed, "key", "left_semi")
    # The day before the period counts as covered, so that every key has a first span.
    before = F.date_sub(F.lit(first_day), 1)
    spans = spans.unionByName(listed.select("key", before.alias("start"), before.alias("end")))
    by_start = Window.partitionBy("key").orderBy("start")
    covered_to = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    next_start = F.coalesce(F.lead("start").over(by_start), F.date_add(F.lit(last_day), 1))
    gaps = spans.select("key", F.date_add(covered_to, 1).alias("gap_start"), F.date_sub(next_start, 1).alias("gap_end"))
    return gaps.where("gap_start <= gap_end").withColumn("n_days", F.datediff("gap_end", "gap_start").cast("long") + 1)
