"""Reports over companies, waits, uncovered days and status intervals on small rows made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from recordlake.functions.keys import company_key
from recordlake.operators.companies import company_master, credit_position
from recordlake.operators.decisions import decision_times
from recordlake.operators.runs import coverage_gaps
from recordlake.operators.serving import status_intervals
from recordlake.plans.history import replay_history
from recordlake.sources.switched import SwitchedTable
from tests.compare import canon

DAY = dt.timedelta(days=1)


def test_one_company_however_its_key_is_written(spark):
    texts = ["12.345.678/0001-95", " 12345678000195 ", "12345678000195.0", "1.2345678000195E13", "１２３４５６７８０００１９５", "12345678000195/X"]
    got = spark.createDataFrame([(t,) for t in texts], "s string").select(company_key(F.col("s"))).collect()
    assert [r[0] for r in got] == ["12345678000195"] * len(texts)
    texts = ["1234500.0", "1.5e3", "12.5", "7", None, "", "abc", "0.0", "000", "123456789012345", "1E20", "1E999999999", "1e-3"]
    got = spark.createDataFrame([(t,) for t in texts], "s string").select(company_key(F.col("s"))).collect()
    assert [r[0] and r[0].lstrip("0") for r in got] == ["1234500", "1500", "12", "7"] + [None] * 9


def test_company_names_by_frequency_and_then_the_least(spark):
    lines = spark.createDataFrame([("1",), ("01",), ("9",), ("none",)], "line string")
    silver = spark.createDataFrame([("1", " acme  sa"), ("1.0", "ACME SA"), ("1", "Beta"), ("2", "b"), ("2", "A")], "contribuinte_ni string, contribuinte_nome string")
    serving = spark.createDataFrame([(1, "beta"), (1, "BETA "), (3, " "), (None, "x")], "cnpj long, razao_social string")
    got = {int(r[0]): tuple(r[1:]) for r in company_master(lines, silver, serving).collect()}
    assert got == {1: ("BETA", 2, 3, 2), 9: (None, 1, 0, 0), 2: ("A", 0, 2, 0), 3: (None, 0, 0, 1)}


def test_each_document_counts_once_with_its_latest_credit(spark):
    early, late = "2026-01-01T00:00:00-03:00", "2026-01-01T00:00:00-05:00"
    rows = [
        ("1", "5", "pago", late, 10.0), ("1", "5", "novo", early, 99.0), ("1", "5", "pago", late, 10.0),
        ("2", "5.0", "Pago ", "x", float("nan")), ("3", None, None, None, float("inf")), ("3", None, None, None, 4.0),
        ("4", "5", "pago", late, 7.0), ("4", "4", "pago", late, 8.0), (None, "5", "pago", late, 1.0),
    ]
    silver = spark.createDataFrame(rows, "numero_perdcomp string, contribuinte_ni string, situacao string, data_atualizacao string, valor_credito double")
    got = {(r[0] and int(r[0]), r[1]): tuple(r[2:]) for r in credit_position(silver).collect()}
    assert got == {(5, "PAGO"): (2, 1, 10.0), (None, None): (1, 1, 4.0), (4, "PAGO"): (1, 1, 8.0)}


def median_wait(waits):
    """Days at which half are decided, by the product over all waits with a decision."""
    waiting = 1.0
    for day in sorted({d for d, decided in waits if decided}):
        waiting *= 1 - sum(d == day and decided for d, decided in waits) / sum(d >= day for d, _ in waits)
        if waiting <= 0.5 + 1e-9:
            return day
    return None


def test_waits_count_filings_that_are_still_open(spark):
    rng, snapshot, rows, waits = random.Random(4), dt.date(2026, 12, 31), [], {}
    for doc in range(1, 400):
        kind = rng.choice(["A", "B", "C", None])
        filed = snapshot - rng.randrange(60) * DAY
        decided = rng.random() < {"A": 0.9, "B": 0.5}.get(kind, 0.2)
        days = rng.randrange(-2, 40) if decided else (snapshot - filed).days
        rows.append((str(doc), kind, "Em analise ", str(filed), str(filed)))
        if decided:
            rows.append((str(doc), None, "PAGO", str(filed + DAY), str(filed + days * DAY)))
        waits.setdefault(kind, []).append((max(days, 0), decided))
    rows += [("900", "A", "PAGO", "2026-01-01", "never"), ("901", "A", None, "?", None), ("-", "A", None, "2026-01-01", None)]
    silver = spark.createDataFrame(rows, "numero_perdcomp string, tipo_credito string, situacao string, data_transmissao string, data_atualizacao string")
    got = {r[0]: tuple(r[1:]) for r in decision_times(silver, snapshot).collect()}
    assert got == {kind: (len(w), sum(decided for _, decided in w), median_wait(w)) for kind, w in waits.items()}
    assert {got[k][2] is None for k in got} == {True, False}


@pytest.mark.parametrize("seed", range(3))
def test_gaps_are_the_days_that_no_reply_covers(spark, seed):
    rng, first, last = random.Random(seed), dt.date(2026, 1, 1), dt.date(2026, 3, 1)
    rows, covered = [], {}
    for _ in range(60):
        key, start = rng.choice("abcdx"), first + rng.randrange(-5, 65) * DAY
        end, status, body = start + rng.randrange(-2, 9) * DAY, rng.choice([200, 200, 200, 500, None]), rng.choice(["[]", "[{}]", "<html>"])
        rows.append((key, start, end, status, body))
        if status == 200 and body != "<html>":
            covered.setdefault(key, set()).update(start + i * DAY for i in range((end - start).days + 1))
    rows += rows[:20]
    replies = spark.createDataFrame(rows, "key string, start_date date, end_date date, status int, body string")
    expected = []
    for key in "abcde":
        days = [first + i * DAY for i in range(60) if first + i * DAY not in covered.get(key, set())]
        starts = [d for d in days if d - DAY not in days]
        ends = [d for d in days if d + DAY not in days]
        expected += [(key, s, e, (e - s).days + 1) for s, e in zip(starts, ends)]
    listed = spark.createDataFrame([(k,) for k in "abcde"], "key string")
    assert canon(coverage_gaps(listed, replies, first, last).collect()) == canon(expected)


def test_intervals_follow_each_other_without_gaps(spark):
    rng = random.Random(1)
    rows = [(rng.choice("abc"), rng.choice(["x", "X ", "y", None]), dt.date(2026, 1, 1) + rng.randrange(40) * DAY) for _ in range(90)]
    serving = spark.createDataFrame(rows, "numero_perdcomp string, situacao string, data_processamento date")
    found = status_intervals(serving).orderBy("numero_perdcomp", "valid_from").collect()
    status = {}
    for doc, text, day in rows:
        status.setdefault((doc, day), set()).add(text and text.strip().upper())
    for doc in "abc":
        own = [r for r in found if r[0] == doc]
        assert [r["is_current"] for r in own] == [False] * (len(own) - 1) + [True] and own[-1]["valid_to"] is None
        assert all(a["valid_to"] + DAY == b["valid_from"] and a["situacao"] != b["situacao"] for a, b in zip(own, own[1:]))
        for (d, day), texts in status.items():
            if d == doc:
                current = [r for r in own if r["valid_from"] <= day <= (r["valid_to"] or day)]
                assert [r["situacao"] for r in current] == [None if None in texts else min(texts)]


def test_a_failed_replay_keeps_the_serving_table(spark, scratch_dir):
    runs = spark.createDataFrame([(1, dt.date(2026, 1, 1), "success"), (2, dt.date(2026, 1, 3), "failed")], "run_id long, run_date date, state string")
    body = '[{"numeroPerdcomp": "1-2", "situacao": "x"}, {"numeroPerdcomp": "1-2", "situacao": "x"}, null]'
    replies = spark.createDataFrame([(i, run, "k", 200, body) for i, run in [(1, 1), (1, 1), (2, 1), (3, 2), (4, 9)]], "response_id long, run_id long, key string, status int, body string")
    target = SwitchedTable(scratch_dir)
    for _ in range(2):
        replay_history(runs, replies, target)
        assert [(r["numero_perdcomp"], str(r["data_processamento"])) for r in target.read(spark).collect()] == [("12", "2026-01-01")] * 4
    broken = replies.withColumn("body", F.when(F.col("response_id") == 2, F.raise_error(F.lit("lost block")).cast("string")).otherwise(F.col("body")))
    with pytest.raises(Exception, match="lost block"):
        replay_history(runs, broken, target)
    assert target.read(spark).count() == 4
