"""Sketch estimates within their stated error, and keyed picks against plain Python."""

import math

import pytest

from recordlake.operators.curate import GOLD_COLUMNS, curate
from recordlake.operators.serving import upsert_candidates
from recordlake.plans import queries as q
from recordlake.streaming import queries as sq
from recordlake.sources.tables import read_key_files
from tests import brute
from tests.compare import canon


def rank_bounds(values, qtile):
    """Values at 1-based ranks floor((q - 0.01) n) and ceil((q + 0.01) n), clamped to the data."""
    v = sorted(values)
    n = len(v)
    lo = min(n, max(1, math.floor((qtile - 0.01) * n)))
    hi = min(n, max(1, math.ceil((qtile + 0.01) * n)))
    return v[lo - 1], v[hi - 1]


@pytest.fixture(params=["sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_latency_quantiles_within_rank_error(spark, tables):
    per_run = {}
    for r in brute.distinct_replies(brute.rows(tables, "api_responses")):
        per_run.setdefault(r["run_id"], []).append(r["elapsed_ms"])
    got = {r["run_id"]: r for r in q.response_latency_quantiles(spark, tables).collect()}
    assert set(got) == set(per_run)
    for run_id, values in per_run.items():
        assert got[run_id]["n"] == len(values)
        for name, qt in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            lo, hi = rank_bounds(values, qt)
            assert lo <= got[run_id][name] <= hi


def test_body_size_quantiles_within_rank_error(spark, tables):
    per_outcome = {}
    for r in brute.distinct_replies(brute.rows(tables, "api_responses")):
        if r["body"] is not None:
            per_outcome.setdefault(brute.outcome(r["status"], r["body"]), []).append(len(r["body"]))
    got = {r["outcome"]: r for r in q.body_size_quantiles(spark, tables).collect()}
    assert set(got) == set(per_outcome)
    for outcome, values in per_outcome.items():
        assert got[outcome]["n"] == len(values) and got[outcome]["max_chars"] == max(values)
        for name, qt in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            lo, hi = rank_bounds(values, qt)
            assert lo <= got[outcome][name] <= hi


def test_upsert_against_plain_python(spark, tables):
    silver = spark.read.parquet(f"{tables}/filing_records.parquet")
    serving = spark.read.parquet(f"{tables}/serving_filings.parquet")
    import datetime as dt

    run_date = dt.date(2027, 1, 1)
    gold = curate(silver, run_date, extra=("data_atualizacao",))
    got = upsert_candidates(gold, serving)
    assert got.count() == got.select("numero_perdcomp").distinct().count()

    def order_key(row):
        return tuple((v is not None, v if v is not None else "") for v in row)

    best = {}
    for r in gold.collect():
        t = brute.instant_us(r["data_atualizacao"])
        key = (0, -(t if t is not None else -(2**62)), order_key(tuple(r[c] for c in GOLD_COLUMNS)))
        best.setdefault(r["numero_perdcomp"], []).append((key, tuple(r[c] for c in GOLD_COLUMNS)))
    for r in serving.collect():
        row = tuple(r[c] for c in GOLD_COLUMNS)
        d = r["data_processamento"]
        key = (1, -(d.toordinal() if d is not None else -(2**30)), order_key(row))
        best.setdefault(r["numero_perdcomp"], []).append((key, row))
    expected = [min(v)[1] for v in best.values()]
    assert canon(got.collect()) == canon(expected)


def test_stream_latest_status_against_plain_python(spark, tables):
    got = {r["numero_perdcomp"]: (r["situacao"], r["data_atualizacao"])
           for r in sq.stream_latest_document_status(spark, tables).collect()}
    assert got == brute.latest_status(brute.all_bronze(tables))


def test_document_latest_status_against_plain_python(spark, tables):
    got = {r["numero_perdcomp"]: (r["situacao"], r["data_atualizacao"])
           for r in q.document_latest_status(spark, tables).collect()}
    assert got == brute.latest_status(brute.rows(tables, "filing_records"))


def test_read_key_files(spark, scratch_dir):
    import os

    # Made-up key lists with the spellings real lists carry.
    with open(os.path.join(scratch_dir, "lista_a.txt"), "w", encoding="utf-8", newline="") as f:
        f.write("12.345.678/0001-95\r\n\t 00000001000100 \n\n 98765432000110 \n")
    with open(os.path.join(scratch_dir, "lista_b.txt"), "w", encoding="utf-8") as f:
        f.write("1000100\n")
    lines = read_key_files(spark, [os.path.join(scratch_dir, "lista_a.txt"), os.path.join(scratch_dir, "lista_b.txt")])
    rows = sorted((r["list_name"], r["line_no"], r["line"]) for r in lines.collect())
    assert rows == [
        ("lista_a", 1, "12.345.678/0001-95"),
        ("lista_a", 2, "\t 00000001000100 "),
        ("lista_a", 3, ""),
        ("lista_a", 4, " 98765432000110 "),
        ("lista_b", 1, "1000100"),
    ]
    assert lines.select("line_id").distinct().count() == 5
    from recordlake.operators.keylists import normalized_keys

    keys = sorted(r["key"] for r in normalized_keys(lines).collect())
    assert keys == ["00000001000100", "00000001000100", "12345678000195", "98765432000110"]
