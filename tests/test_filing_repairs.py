"""Pending credit, vanished filings, deliveries and repairs, against plain Python on rows made up for the tests."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from recordlake.operators.companies import fill_companies
from recordlake.operators.decisions import pending_by_month
from recordlake.operators.delivery import filings_by_list
from recordlake.operators.key_repairs import suggest_key_repairs
from recordlake.operators.vanished import vanished_filings
from recordlake.plans.silver import merge_replies
from recordlake.sources.switched import SwitchedTable
from tests.compare import canon

DAY = dt.timedelta(days=1)
SILVER = (
    "numero_perdcomp string, tipo_documento string, tipo_credito string, situacao string, descricao_situacao string, contribuinte_ni string, "
    "contribuinte_nome string, data_transmissao string, data_atualizacao string, valor_credito double, pendencias array<string>"
)
SERVING = (
    "numero_perdcomp string, tipo_documento string, tipo_credito string, situacao string, descricao_situacao string, cnpj long, "
    "razao_social string, data_transmissao date, data_processamento date"
)


def silver_row(number=None, kind=None, status=None, company=None, name=None, filed=None, updated=None, credit=None):
    return (number, None, kind, status, None, company, name, filed, updated, credit, None)


def test_pending_credit_at_each_months_end(spark):
    rng, last, rows, filings = random.Random(3), dt.date(2026, 6, 30), [], []
    for number in range(1, 300):
        kind, filed = rng.choice(["A", "B", None]), dt.date(2025, 11, 3) + rng.randrange(260) * DAY
        decided = filed + rng.randrange(-3, 90) * DAY if rng.random() < 0.7 else None
        credit = rng.choice([None, float("nan"), float("inf"), 10.25, 7.0])
        rows.append(silver_row(str(number), kind, "em analise", filed=str(filed), credit=credit))
        if decided:
            rows.append(silver_row(f" {number}.", kind, "PAGO", filed=str(filed + DAY), updated=str(decided)))
        if filed <= last:
            filings.append((kind, filed, max(filed, decided) if decided and decided <= last else None, credit if credit in (10.25, 7.0) else 0.0))
    rows += rows[:50] + [silver_row("900", "A", "PAGO", filed="2026-01-01", updated="?"), silver_row("901", "Z", filed="2026-02-10")]
    filings.append(("Z", dt.date(2026, 2, 10), None, 0.0))
    expected = []
    for kind in {f[0] for f in filings}:
        own = [f for f in filings if f[0] == kind]
        month = min(f[1] for f in own).replace(day=1)
        while month <= last:
            following = (month + 31 * DAY).replace(day=1)
            pending = [f for f in own if f[1] < following and not (f[2] and f[2] < following)]
            within = lambda d: d is not None and month <= d < following
            expected.append((kind, month, sum(within(f[1]) for f in own), sum(within(f[2]) for f in own), len(pending), sum(f[3] for f in pending)))
            month = following
    assert canon(pending_by_month(spark.createDataFrame(rows, SILVER), last).collect()) == canon(expected)


@pytest.mark.parametrize("seed", range(3))
def test_filings_missing_from_later_replies(spark, seed):
    rng, first, start = random.Random(seed), dt.date(2025, 12, 20), dt.datetime(2026, 1, 1, 9)
    replies = []
    for i in range(150):
        begin = first + rng.randrange(90) * DAY
        replies.append((rng.choice("aab"), begin, begin + rng.choice([-1, 0, 2, 30, 31, 100, 400]) * DAY, start + dt.timedelta(hours=7 * rng.randrange(60))))
    seen = [(rng.choice("abc"), str(i), first + rng.randrange(120) * DAY, rng.choice(replies)[3]) for i in range(200)]
    expected = []
    for key, number, filed, last in seen:
        misses = [r[3] for r in replies if r[0] == key and r[3] > last and r[1] <= filed <= r[2]]
        if misses:
            expected.append((key, number, filed, last, min(misses), len(misses)))
    asked = spark.createDataFrame(replies, "key string, start_date date, end_date date, requested_at timestamp_ntz")
    sightings = spark.createDataFrame(seen, "key string, numero_perdcomp string, filed date, last_seen_at timestamp_ntz")
    assert expected and canon(vanished_filings(sightings, asked).collect()) == canon(expected)


def test_each_list_gets_the_latest_row_of_its_companies_documents(spark):
    lines = spark.createDataFrame([("norte", "1"), ("norte", "01 "), ("sul", "1"), ("sul", "2"), ("leste", "x"), ("leste", "9")], "list_name string, line string")
    early, late = "2026-01-01T00:00:00-03:00", "2026-01-01T00:00:00-05:00"
    rows = [
        silver_row("1-1", status="old", company="1", updated=early), silver_row("11", status="new", company="3.0", updated=late),
        silver_row("2", status="b", company="2", updated="?"), silver_row("2", status="a", company="2"), silver_row("2", company="2.0", name="z"),
        silver_row("3", company="4"), silver_row("-", company="1"),
    ]
    got = filings_by_list(lines, spark.createDataFrame(rows + rows, SILVER), dt.date(2027, 1, 1)).collect()
    assert sorted((r["provedor"], r["numero_perdcomp"], r["situacao"], r["cnpj"]) for r in got) == [
        ("NORTE", "11", "new", 3), ("SUL", "11", "new", 3), ("SUL", "2", None, 2)
    ]


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_unknown_keys_are_one_digit_away_from_known_ones(spark):
    rng = random.Random(8)
    known = {"".join(rng.choice("012") for _ in range(14)) for _ in range(60)} | {"0" * 10 + "1201", "0" * 13 + "7", "0" * 13 + "6"}
    written = ["", "abc", "000", "0" * 20 + "1201", "8", "1" * 3000]
    for key in sorted(known):
        i = rng.randrange(14)
        written += [key, key[:i] + key[i + 1 :], key[:i] + "1" + key[i:], key[:i] + "9" + key[i + 1 :], key + "123", key.lstrip("0")[:-1], "/".join(key[:13])]
    expected = []
    for i, line in enumerate(written):
        digits = "".join(c for c in line if c.isdigit())
        if digits.strip("0") and digits.rjust(14, "0") not in known:
            near = {k for k in known if one_edit_apart(digits.rjust(14, "0"), k) or one_edit_apart(digits.lstrip("0"), k.lstrip("0")) or (len(digits) > 14 and digits[:14] == k)}
            if near:
                expected.append((i, "l", line, len(near), min(near) if len(near) == 1 else None))
    half = sorted(known)[::2]
    silver = spark.createDataFrame([(k,) for k in half * 2], "contribuinte_ni string")
    serving = spark.createDataFrame([(int(k),) for k in known - set(half)] + [(None,)], "cnpj long")
    lines = spark.createDataFrame([(i, "l", line) for i, line in enumerate(written)], "line_id long, list_name string, line string")
    assert {r[3] > 1 for r in expected} == {True, False}
    assert canon(suggest_key_repairs(lines, silver, serving).collect()) == canon(expected)


def test_missing_companies_come_from_the_document_and_then_from_the_name(spark):
    row = lambda number, company, name: (number, None, None, None, None, company, name, None, dt.date(2026, 1, 1))
    serving = [
        row("1", None, "other"), row("1", 5, "acme"), row("2", None, "ACME "), row("3", None, "twice"), row("4", None, "acme"),
        row("6", None, None), row("-", None, " "), row("6", None, None), row("7", 8, "twice"), row("8", 9, "twice"),
    ]
    silver = spark.createDataFrame([silver_row("4.", company="6"), silver_row("4", company="7.0"), silver_row("-", company="3", name=" ")], SILVER)
    got = fill_companies(spark.createDataFrame(serving, SERVING), silver)
    filled = {0: 5, 2: 5}
    assert canon(got.collect()) == canon([(*r[:5], filled.get(i, r[5]), *r[6:]) for i, r in enumerate(serving)])


def test_merging_replies_adds_new_records_once(spark, scratch_dir):
    kept = [silver_row("1", credit=1234.5), silver_row("1", credit=1234.5), silver_row("2", credit=float("nan"))]
    values = [(1234.5, None), ("1.234,56", ["a", None]), ("1234,5", []), ("1234.5", ["a", 1]), ("1.23,5", "a"), ("-0,5", [None]), (7, {"a": 1}), (True, [["a"]]), (None, None)]
    records = [{"numeroPerdcomp": "1", "valorCredito": v, "pendencias": p} for v, p in values]
    replies = spark.createDataFrame(
        [(i, "k", 200, json.dumps(body)) for i, body in enumerate([records[:5], records[5:], records[3], [], None, records])], "response_id long, key string, status int, body string"
    )
    amounts = [(1234.56, ["a", None]), (1234.5, []), (None, None), (-0.5, [None]), (7.0, None)]
    expected = kept + [(*silver_row("1")[:9], *a) for a in amounts]
    for name, portions in {"whole": [replies, replies], "parts": [replies.where(f"response_id % 3 = {i}") for i in (2, 0, 1)]}.items():
        silver = SwitchedTable(f"{scratch_dir}/{name}")
        silver.replace(spark.createDataFrame(kept, SILVER))
        for portion in portions:
            merge_replies(silver, portion)
        assert canon(silver.read(spark).collect()) == canon(expected)
    broken = replies.withColumn("body", F.when(F.col("response_id") == 2, F.raise_error(F.lit("lost block")).cast("string")).otherwise(F.col("body")))
    with pytest.raises(Exception, match="lost block"):
        merge_replies(silver, broken)
    assert silver.read(spark).count() == len(expected)
