"""Named queries over a folder of published tables.

Each function takes a session and the folder holding ``key_lines``,
``fetch_runs``, ``api_responses``, ``filing_records`` and ``serving_filings``
as Parquet, and returns a DataFrame.  Queries that write (layers, quarantines,
manifests, exports) write under a fresh folder of the session's lake and
return what they wrote, read back.

Dated queries take a ``run_date``.  Gold curation defaults to
:data:`CURATION_DATE`, the first scheduled date after the published run
calendar; the incremental curation defaults to the run of 2026-03-01.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from recordlake.functions.json_values import signature_leaves
from recordlake.functions.keys import normalize_key
from recordlake.functions.text import code_points, utf8_bytes
from recordlake.operators import audit, companies, decisions, documents, key_repairs, keylists, replies, runs, serving, sketches, vanished
from recordlake.operators.curate import GOLD_COLUMNS, GOLD_SCHEMA, curate, in_lookback
from recordlake.operators.delivery import filings_by_list
from recordlake.plans import jobs
from recordlake.plans.layers import export_delimited, read_delimited, write_snapshot
from recordlake.session import as_date, ensure_checkpoint_dir, new_run_dir
from recordlake.sources.tables import (
    read_layer,
    API_RESPONSES,
    FETCH_RUNS,
    FILING_RECORDS,
    KEY_LINES,
    SERVING_FILINGS,
    read_table,
)

CURATION_DATE = date(2027, 1, 1)
REPLAY_RUN_DATE = date(2026, 3, 1)
#: First day of which filings are fetched, and the last one that the published runs cover.
HISTORY_START, LAST_DAY = date(2010, 1, 1), date(2026, 12, 31)


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# ------------------------------------------------------------------ silver audits


def layer_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the silver, gold and serving layers (every row, repeats included)."""
    from recordlake.operators.curate import kept_by_gold

    silver = _t(spark, tables_dir, FILING_RECORDS)
    # Gold keeps exactly the rows its filter keeps, so one scan of silver counts both layers.
    kept = F.coalesce(kept_by_gold(F.col("numero_perdcomp")), F.lit(False))
    both = silver.agg(F.count("*").alias("silver"), F.count_if(kept).alias("gold"))
    layers = both.select(F.explode(F.array(
        F.struct(F.lit("silver").alias("layer"), F.col("silver").alias("n_rows")),
        F.struct(F.lit("gold").alias("layer"), F.col("gold").alias("n_rows")),
    )).alias("l")).select("l.layer", "l.n_rows")
    serving_rows = _t(spark, tables_dir, SERVING_FILINGS)
    served = serving_rows.agg(F.count("*").alias("n_rows")).select(F.lit("serving").alias("layer"), "n_rows")
    return layers.unionByName(served)


def distinct_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw document numbers in silver, exactly as stored; null counts as one value."""
    return audit.distinct_ids(_t(spark, tables_dir, FILING_RECORDS))


def distinct_invalid_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw document numbers the audit reports as invalid (null, blank or 'null')."""
    return audit.distinct_invalid_ids(_t(spark, tables_dir, FILING_RECORDS))


def invalid_id_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows whose document number the audit reports as invalid, unchanged and with repeats."""
    return audit.invalid_id_rows(_t(spark, tables_dir, FILING_RECORDS))


def gold_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw number gold drops, marked 'reported_invalid' or 'silent', with its row count."""
    return audit.gold_rejects(_t(spark, tables_dir, FILING_RECORDS))


def silver_gold_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row reconciling silver with gold: kept, reported and silent drops, failed conversions."""
    return audit.silver_gold_reconcile(_t(spark, tables_dir, FILING_RECORDS))


def silver_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per silver column: rows, nulls, distinct values and blank texts."""
    return audit.column_profile(_t(spark, tables_dir, FILING_RECORDS))


def exact_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows stored more than once, identical in every column, with their copy count."""
    return audit.exact_duplicates(_t(spark, tables_dir, FILING_RECORDS))


def document_latest_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document number: the status of its latest version and how many versions it has."""
    return documents.latest_status(_t(spark, tables_dir, FILING_RECORDS))


def document_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document number and status: when the status was first and last seen (UTC)."""
    return documents.status_history(_t(spark, tables_dir, FILING_RECORDS))


def conflicting_document_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents whose versions disagree on type, credit, company key or filing date."""
    return documents.conflicting_versions(_t(spark, tables_dir, FILING_RECORDS))


# ------------------------------------------------------------------ gold


def curate_gold(spark: SparkSession, tables_dir: str, run_date: date | str = CURATION_DATE) -> DataFrame:
    """Flagship: silver filing rows to typed gold rows, written as the gold snapshot."""
    silver = _t(spark, tables_dir, FILING_RECORDS)
    return jobs.curate_gold(spark, silver, new_run_dir(spark, "curate_gold") + "/gold", as_date(run_date))


def layer_preview(spark: SparkSession, tables_dir: str, run_date: date | str = CURATION_DATE, n: int = 20) -> DataFrame:
    """The first ``n`` gold rows ordered by all nine columns, nulls first (a top-n report)."""
    gold = curate(_t(spark, tables_dir, FILING_RECORDS), as_date(run_date))
    return gold.orderBy(*[F.col(c).asc_nulls_first() for c in GOLD_COLUMNS]).limit(n)


def gold_cast_failures(spark: SparkSession, tables_dir: str, run_date: date | str = CURATION_DATE) -> DataFrame:
    """Kept gold rows with a failed key or date conversion, written to a quarantine beside gold."""
    lake = jobs.Lake(new_run_dir(spark, "gold_cast_failures"))
    return jobs.curate_with_quarantine(spark, _t(spark, tables_dir, FILING_RECORDS), lake, as_date(run_date))


def incremental_gold(spark: SparkSession, tables_dir: str, run_date: date | str = REPLAY_RUN_DATE) -> DataFrame:
    """Gold rows filed inside the run's two-day lookback window."""
    d = as_date(run_date)
    return in_lookback(curate(_t(spark, tables_dir, FILING_RECORDS), d), d)


def gold_export(spark: SparkSession, tables_dir: str, run_date: date | str = CURATION_DATE) -> DataFrame:
    """Gold exported as delimited text with a header, returned as read back from the files."""
    path = new_run_dir(spark, "gold_export") + "/gold_csv"
    export_delimited(curate(_t(spark, tables_dir, FILING_RECORDS), as_date(run_date)), path)
    return read_delimited(spark, path, GOLD_SCHEMA)


def silver_promote(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The filing records, read as bronze, promoted unchanged to a silver snapshot."""
    src = f"{tables_dir.rstrip('/')}/{FILING_RECORDS}.parquet"
    return jobs.promote_silver(spark, src, new_run_dir(spark, "silver_promote") + "/silver")


# ------------------------------------------------------------------ serving reports


def company_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per company in the serving table: raw and normalised name spellings."""
    return serving.company_name_variants(_t(spark, tables_dir, SERVING_FILINGS))


def serving_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serving rows loaded more than once, identical in every column, with their copy count."""
    return audit.exact_duplicates(_t(spark, tables_dir, SERVING_FILINGS))


def top_companies_by_filings(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` companies with most distinct documents in the serving table, ranked."""
    return serving.top_companies(_t(spark, tables_dir, SERVING_FILINGS), n)


def filings_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct documents per filing month and normalised document type in the serving table."""
    return serving.filings_by_month(_t(spark, tables_dir, SERVING_FILINGS))


def filings_by_credit_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct documents per normalised credit type and status in the serving table."""
    return serving.filings_by_credit_status(_t(spark, tables_dir, SERVING_FILINGS))


def serving_reconcile(spark: SparkSession, tables_dir: str, run_date: date | str = CURATION_DATE) -> DataFrame:
    """Freshly curated gold against the serving table per document: row counts and status sets."""
    gold = curate(_t(spark, tables_dir, FILING_RECORDS), as_date(run_date))
    return serving.serving_reconcile(gold, _t(spark, tables_dir, SERVING_FILINGS))


def serving_history_scd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status history of the serving table: one row per document and status interval."""
    return serving.status_intervals(_t(spark, tables_dir, SERVING_FILINGS))


def company_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per company of the key lists, filings and serving table, all spellings of its key joined."""
    return companies.company_master(*(_t(spark, tables_dir, t) for t in (KEY_LINES, FILING_RECORDS, SERVING_FILINGS)))


def credit_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claimed credit per company and current status of its documents."""
    return companies.credit_position(_t(spark, tables_dir, FILING_RECORDS))


def decision_time(spark: SparkSession, tables_dir: str, snapshot: date | str = LAST_DAY) -> DataFrame:
    """Per credit type: documents, decided ones, and the median wait for the first decision."""
    return decisions.decision_times(_t(spark, tables_dir, FILING_RECORDS), as_date(snapshot))


def pending_credit_by_month(spark: SparkSession, tables_dir: str, last_day: date | str = LAST_DAY) -> DataFrame:
    """Per credit type and month: filings filed, decided and pending at its end, and the credit they claim."""
    return decisions.pending_by_month(_t(spark, tables_dir, FILING_RECORDS), as_date(last_day))


def list_delivery(spark: SparkSession, tables_dir: str, run_date: date | str = CURATION_DATE) -> DataFrame:
    """Current filings of the companies on each key list, written as one folder per list."""
    rows = filings_by_list(_t(spark, tables_dir, KEY_LINES), _t(spark, tables_dir, FILING_RECORDS), as_date(run_date))
    path = f"{new_run_dir(spark, 'list_delivery')}/deliveries"
    write_snapshot(rows, path, partition_by=("provedor",))
    return spark.read.schema(rows.schema).parquet(path).select(rows.columns)


def approx_distinct_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per company: serving rows and a sketch estimate of its distinct documents."""
    return sketches.approx_documents_per_company(_t(spark, tables_dir, SERVING_FILINGS))


# ------------------------------------------------------------------ key lists


def key_list_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key-list lines stripped of Unicode white space, blank lines dropped."""
    return keylists.scan_lines(_t(spark, tables_dir, KEY_LINES))


def normalize_key_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every counted line with its normalised key."""
    return keylists.normalized_keys(_t(spark, tables_dir, KEY_LINES))


def key_list_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct normalised keys with how many lines, lists and spellings carry each."""
    return keylists.dedup_keys(_t(spark, tables_dir, KEY_LINES))


def key_list_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that cannot name a 14-digit key, written to a quarantine table.

    Accepted lines are written beside it for request planning.
    """
    lines = _t(spark, tables_dir, KEY_LINES)
    root = new_run_dir(spark, "key_list_rejects")
    write_snapshot(keylists.rejected_lines(lines), root + "/key_quarantine")
    write_snapshot(keylists.accepted_lines(lines), root + "/accepted_lines")
    return spark.read.parquet(root + "/key_quarantine")


def latest_run(runs_df: DataFrame) -> DataFrame:
    """The most recent run (by run date, attempt, run id)."""
    best = runs_df.agg(F.max(F.struct("run_date", "attempt", "run_id")).alias("m"))
    return runs_df.join(best.select(F.col("m.run_id").alias("run_id")), "run_id", "left_semi")


def latest_unfinished_run(runs_df: DataFrame) -> DataFrame:
    """The most recent run that did not succeed (stopped or still running)."""
    return latest_run(runs_df.filter(F.col("state") != "success"))


def _run(runs_df: DataFrame, run_id: int | None, unfinished: bool = False) -> DataFrame:
    if run_id is not None:
        return runs_df.filter(F.col("run_id") == run_id)
    return latest_unfinished_run(runs_df) if unfinished else latest_run(runs_df)


def request_plan(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """Requests of run ``run_id`` (default: the latest run), one per counted line."""
    run = _run(_t(spark, tables_dir, FETCH_RUNS), run_id)
    return keylists.plan_requests(_t(spark, tables_dir, KEY_LINES), run)


def resume_fetch(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """Requests of a stopped run (default: the latest unfinished one) still lacking a settled reply."""
    run = _run(_t(spark, tables_dir, FETCH_RUNS), run_id, unfinished=True)
    return runs.unsettled_requests(_t(spark, tables_dir, KEY_LINES), run, _t(spark, tables_dir, API_RESPONSES))


def key_list_vs_filings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed companies against companies present in silver."""
    listed = keylists.listed_keys(_t(spark, tables_dir, KEY_LINES)).withColumn("in_list", F.lit(True))
    silver = _t(spark, tables_dir, FILING_RECORDS)
    present = (
        silver.filter(F.col("contribuinte_ni").isNotNull())
        .select(normalize_key(keylists.key_line(F.col("contribuinte_ni"))).alias("key"))
        .groupBy("key")
        .agg(F.count("*").alias("n_filing_rows"))
    )
    j = listed.join(present, "key", "full_outer")
    return j.select(
        "key",
        F.coalesce("in_list", F.lit(False)).alias("in_list"),
        F.coalesce("n_filing_rows", F.lit(0)).cast("long").alias("n_filing_rows"),
    )


def keys_without_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed keys that never received a data reply, with their number of replies."""
    listed = keylists.listed_keys(_t(spark, tables_dir, KEY_LINES))
    return runs.keys_without_data(listed, _t(spark, tables_dir, API_RESPONSES))


# ------------------------------------------------------------------ replies


def response_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct stored reply with its outcome and whether it carries data."""
    return replies.classify_replies(_t(spark, tables_dir, API_RESPONSES))


def coverage_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage of every reply, saved partitioned by has_data, returned as read back."""
    root = new_run_dir(spark, "coverage_manifest")
    lake = jobs.Lake(root)
    return jobs.write_manifest(spark, _t(spark, tables_dir, API_RESPONSES), lake).select(
        "response_id", "run_id", "key", "has_data", "outcome"
    )


def key_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: replies and distinct keys with and without data."""
    return runs.key_coverage(_t(spark, tables_dir, API_RESPONSES))


def outcome_counts_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and outcome: replies and distinct keys."""
    return runs.outcome_counts(_t(spark, tables_dir, API_RESPONSES))


def retry_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests whose latest reply in a run failed transiently, ready to be sent again."""
    return runs.retry_plan(_t(spark, tables_dir, API_RESPONSES))


def fetch_until_settled(spark: SparkSession, tables_dir: str, max_rounds: int = 3) -> DataFrame:
    """Final reply per request when stored replies answer up to ``max_rounds`` rounds."""
    return runs.settle_rounds(_t(spark, tables_dir, API_RESPONSES), max_rounds)


def coverage_gaps(spark: SparkSession, tables_dir: str, last_day: date | str = LAST_DAY) -> DataFrame:
    """Per listed key: the periods since 2010 that no successful reply ever covered."""
    listed = keylists.listed_keys(_t(spark, tables_dir, KEY_LINES))
    return runs.coverage_gaps(listed, _t(spark, tables_dir, API_RESPONSES), HISTORY_START, as_date(last_day))


def vanished_filings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filings that later replies for their filing day no longer hold: since when, and how many replies."""
    stored = _t(spark, tables_dir, API_RESPONSES)
    path = f"{new_run_dir(spark, 'vanished_filings')}/sightings"
    bronze, decoded = jobs.bronze_from_replies(stored, keep=("response_id", "key", "requested_at"))
    try:
        write_snapshot(vanished.last_sightings(bronze), path)
    finally:
        decoded.unpersist()
    return vanished.vanished_filings(spark.read.parquet(path), vanished.complete_replies(stored))


def suggest_key_repairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed keys that match no known company, with the known keys one digit away."""
    return key_repairs.suggest_key_repairs(*(_t(spark, tables_dir, name) for name in (KEY_LINES, FILING_RECORDS, SERVING_FILINGS)))


def key_fetch_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key as sent: requests, data replies, request span, latest outcome, last data run date."""
    return runs.key_fetch_history(_t(spark, tables_dir, API_RESPONSES), _t(spark, tables_dir, FETCH_RUNS))


def missed_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduled dates (odd days of the month) without a successful run, with the attempts made."""
    return runs.missed_runs(_t(spark, tables_dir, FETCH_RUNS))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetch run: state, replies, keys, request span and duration."""
    return runs.run_summary(_t(spark, tables_dir, FETCH_RUNS), _t(spark, tables_dir, API_RESPONSES))


def late_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replies that reached storage more than an hour after their request."""
    return runs.late_replies(_t(spark, tables_dir, API_RESPONSES))


def fetch_rate_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests sent per run and minute, to check that the rate limit held."""
    return runs.fetch_rate_profile(_t(spark, tables_dir, API_RESPONSES))


def top_keys_by_body_bytes(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` keys whose distinct replies carry the most body bytes."""
    r = _t(spark, tables_dir, API_RESPONSES)
    sized = r.select("response_id", "key", utf8_bytes(F.col("body")).alias("bytes"))
    d = replies.distinct_replies(sized, "key", "bytes")
    per_key = d.groupBy("key").agg(
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("total_bytes"), F.count("*").alias("n_replies")
    )
    order = [F.col("total_bytes").desc(), F.col("key").asc()]
    top = per_key.orderBy(*order).limit(n)
    return top.select("key", "total_bytes", "n_replies", F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"))


def body_record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per successful reply: outcome, number of bronze rows and body length in code points."""
    from recordlake.functions.json_values import body_shape

    r = _t(spark, tables_dir, API_RESPONSES).filter(F.col("status").between(200, 299))
    shaped = replies.with_outcome(r.select("response_id", "status", "body"))
    shaped = shaped.withColumn("_s", body_shape(F.col("body")))
    measured = shaped.select(
        "response_id",
        "outcome",
        F.col("_s.n_records").cast("long").alias("n_records"),
        code_points(F.col("body")).alias("body_chars"),
    )
    return replies.distinct_replies(measured, "outcome", "n_records", "body_chars")


def response_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One stored reply per request: the latest to land for each run, key and date range."""
    return runs.response_dedup(_t(spark, tables_dir, API_RESPONSES))


def duplicate_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replies stored more than once, with their number of copies."""
    return runs.duplicate_responses(_t(spark, tables_dir, API_RESPONSES))


def response_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: replies and estimated median and tail round-trip times."""
    return sketches.latency_quantiles(_t(spark, tables_dir, API_RESPONSES))


def body_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per outcome: replies with a body, estimated size quantiles and the exact maximum."""
    return sketches.body_size_quantiles(_t(spark, tables_dir, API_RESPONSES))


def approx_keys_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: stored rows and a sketch estimate of its distinct keys."""
    return sketches.approx_keys_per_run(_t(spark, tables_dir, API_RESPONSES))


# ------------------------------------------------------------------ records and schema drift


def fetch_outcome_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed key: request history and the estimated chance that the next request returns data."""
    from recordlake.operators.priority import key_data_model

    return key_data_model(
        _t(spark, tables_dir, API_RESPONSES),
        _t(spark, tables_dir, FETCH_RUNS),
        keylists.listed_keys(_t(spark, tables_dir, KEY_LINES)),
    )


def ingest_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill replies of listed keys to bronze (and the coverage manifest)."""
    lake = jobs.Lake(new_run_dir(spark, "ingest_bronze"))
    out = jobs.ingest_bronze(
        spark,
        _t(spark, tables_dir, KEY_LINES),
        _t(spark, tables_dir, FETCH_RUNS),
        _t(spark, tables_dir, API_RESPONSES),
        lake,
    )
    return out


# ------------------------------------------------------------------ single operators over the tables


def parquet_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bronze-layout filing records read with their stored schema."""
    return read_layer(spark, f"{tables_dir.rstrip('/')}/{FILING_RECORDS}.parquet")


def layer_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The silver layer's current snapshot read by path and format."""
    return read_layer(spark, f"{tables_dir.rstrip('/')}/{FILING_RECORDS}.parquet", "parquet")


def bronze_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored reply flattened to bronze rows, written as the bronze snapshot."""
    lake = jobs.Lake(new_run_dir(spark, "bronze_write"))
    stored = jobs.store_replies(spark, _t(spark, tables_dir, API_RESPONSES), lake)
    return jobs.write_bronze(spark, stored, lake)


def drop_failed_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct successful replies whose body decodes to something other than null or []."""
    from recordlake.functions.json_values import body_shape

    r = _t(spark, tables_dir, API_RESPONSES).filter(F.col("status").between(200, 299))
    shaped = replies.distinct_replies(
        r.select("response_id", "run_id", "key", "status", body_shape(F.col("body")).alias("s")),
        "run_id", "key", "status", "s",
    )
    keep = F.col("s.valid") & (F.col("s.kind") != "null") & ~(F.col("s.is_array") & (F.col("s.n_records") == 0))
    return shaped.filter(keep).select("response_id", "run_id", "key", "status", F.col("s.kind").alias("kind"))


def json_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct reply: whether its body is one JSON value, and of which type."""
    from recordlake.functions.json_values import body_shape

    r = _t(spark, tables_dir, API_RESPONSES)
    shaped = r.select("response_id", body_shape(F.col("body")).alias("s"))
    return replies.distinct_replies(
        shaped.select("response_id", F.col("s.valid").alias("decoded"), F.col("s.kind").alias("kind")),
        "decoded", "kind",
    )


def _distinct_mapping(spark: SparkSession, tables_dir: str, column: str, fn, name: str) -> DataFrame:
    silver = _t(spark, tables_dir, FILING_RECORDS).select(column).distinct()
    return silver.select(F.col(column), fn(F.col(column)).alias(name))


def clean_document_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw document number with its digits-only form."""
    from recordlake.operators.curate import clean_document_id as clean

    return _distinct_mapping(spark, tables_dir, "numero_perdcomp", clean, "cleaned")


def lenient_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw company key with its 64-bit reading (null when malformed)."""
    from recordlake.functions.casts import lenient_long as to_long

    return _distinct_mapping(spark, tables_dir, "contribuinte_ni", to_long, "cnpj")


def lenient_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw filing time with the calendar date it starts with (null otherwise)."""
    from recordlake.functions.casts import lenient_date as to_date

    return _distinct_mapping(spark, tables_dir, "data_transmissao", to_date, "data_transmissao_date")


def gold_rows(spark: SparkSession, tables_dir: str, run_date: date | str = CURATION_DATE) -> DataFrame:
    """Gold rows of silver (filter, projection, casts, run-date stamp) without writing a layer."""
    return curate(_t(spark, tables_dir, FILING_RECORDS), as_date(run_date))


def drop_empty_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows whose document number keeps at least one ASCII digit, all columns unchanged."""
    from recordlake.operators.curate import kept_by_gold

    return _t(spark, tables_dir, FILING_RECORDS).filter(kept_by_gold(F.col("numero_perdcomp")))


def lookback_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetch run: the requested range, explicit start or a two-day lookback, to the run date."""
    runs_df = _t(spark, tables_dir, FETCH_RUNS)
    return keylists.run_window(runs_df).join(runs_df.select("run_id", "run_date"), "run_id").select(
        "run_id", "run_date", "start_date", "end_date"
    )
