"""Physical plans: what is shuffled, what runs in Python, what the scans read."""

import datetime as dt

from recordlake.operators.curate import curate
from recordlake.plans import queries as q


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_gold_is_one_stage_without_shuffle_or_python(spark, sf001):
    gold = curate(spark.read.parquet(f"{sf001}/filing_records.parquet"), dt.date(2027, 1, 1))
    plan = plan_of(gold)
    assert "Exchange" not in plan
    assert "Python" not in plan
    assert "valor_credito" not in plan and "pendencias" not in plan and "data_atualizacao" not in plan


def test_audit_scan_reads_one_column(spark, sf001):
    plan = plan_of(q.distinct_invalid_ids(spark, sf001))
    assert "ReadSchema: struct<numero_perdcomp:string>" in plan


def formatted(df) -> str:
    return df.sparkSession.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def exchanges(df) -> list[str]:
    """The formatted sections of every exchange in the plan."""
    sections = formatted(df).split("\n\n")
    return [sec for sec in sections if ") Exchange" in sec.split("\n")[0]]


def test_classification_keeps_bodies_out_of_shuffles(spark, sf001):
    # Bodies may only move in the optional spread before decoding, never in a
    # shuffle the aggregation needs.
    found = exchanges(q.response_classify(spark, sf001))
    required = [sec for sec in found if "ENSURE_REQUIREMENTS" in sec]
    assert required
    for sec in required:
        inputs = [line for line in sec.splitlines() if line.startswith("Input")]
        assert all("body" not in line for line in inputs)


def test_reports_on_hot_keys_aggregate_partially(spark, sf001):
    for df in (q.key_fetch_history(spark, sf001), q.document_latest_status(spark, sf001), q.response_dedup(spark, sf001)):
        text = plan_of(df)
        assert "Window" not in text
        assert "partial_" in text or "Partial" in text


def test_rounds_read_replies_once_and_send_on_only_the_first_of_each_request(spark, sf001):
    lines = plan_of(q.fetch_until_settled(spark, sf001)).splitlines()
    assert sum("FileScan" in line for line in lines) == 1
    window = next(i for i, line in enumerate(lines) if "- Window [" in line)
    exchange = next(i for i, line in enumerate(lines) if i > window and "Exchange" in line)
    # The limit stands below the shuffle too, so a request with many replies is never gathered.
    assert "WindowGroupLimit" in lines[exchange + 1] and "row_number(), 3, Partial" in lines[exchange + 1]


def test_top_n_ranks_only_the_kept_rows(spark, sf001):
    text = plan_of(q.top_companies_by_filings(spark, sf001))
    lines = [line for line in text.splitlines() if "Window" in line or "TakeOrderedAndProject" in line]
    assert "Window" in lines[0] and "TakeOrderedAndProject" in lines[1]
