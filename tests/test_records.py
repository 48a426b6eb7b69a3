"""Bronze rows and schema-drift reports against the plain-Python versions."""

import json

import pyarrow as pa
import pytest

from recordlake.functions import json_values
from recordlake.plans import queries as q
from recordlake.streaming import queries as sq
from tests import brute
from tests.compare import canon

BRONZE = ["response_id", "record_index", "key", *brute.TEXT_COLUMNS]


def _as_rows(dicts, cols):
    return canon([tuple(d[c] for c in cols) for d in dicts])


@pytest.fixture(params=["sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_ingest_bronze(spark, tables):
    got = q.ingest_bronze(spark, tables).select(*BRONZE)
    assert canon(got.collect()) == _as_rows(brute.ingest_bronze(tables), BRONZE)


def test_stream_bronze_ingest(spark, tables):
    got = sq.stream_bronze_ingest(spark, tables)
    assert got.columns == BRONZE
    assert canon(got.collect()) == _as_rows(brute.all_bronze(tables), BRONZE)


def _replies(spark, bodies):
    rows = [(i, f"k{i}", 200, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "response_id long, key string, status int, body string")


def test_bronze_write(spark, tables):
    got = q.bronze_write(spark, tables).select(*BRONZE)
    assert canon(got.collect()) == _as_rows(brute.all_bronze(tables), BRONZE)


def test_settle_rounds_edge_cases(spark):
    from datetime import datetime

    from recordlake.operators.runs import settle_rounds

    def t(m):
        return datetime(2026, 1, 1, 0, m)

    rows = [
        (1, 1, "a", t(1), 503), (2, 1, "a", t(2), 200), (3, 1, "a", t(3), 500),   # settles in round 2
        (4, 1, "b", t(1), None), (5, 1, "b", t(2), 429), (6, 1, "b", t(3), 500), (7, 1, "b", t(4), 200),  # limit
        (8, 1, "c", t(1), 500),                                                   # replies run out
        (10, 1, "d", t(5), 500), (9, 1, "d", t(5), 404),                          # tie on time: id 9 first
        (11, 1, "e", t(1), 200), (11, 1, "e", t(1), 200),                         # a stored copy
    ]
    df = spark.createDataFrame(rows, "response_id long, run_id long, key string, requested_at timestamp_ntz, status int")
    got = {r["key"]: (r["rounds_used"], r["final_status"], r["settled"]) for r in settle_rounds(df, 3).collect()}
    assert got == {"a": (2, 200, True), "b": (3, 500, False), "c": (1, 500, False), "d": (1, 404, True),
                   "e": (1, 200, True)}


def test_records_leave_the_decoder_in_portions(monkeypatch):
    """A worker holds few records with their shapes at a time, however many bodies come in one batch."""
    body = json.dumps([{"nome": "a", "valor": 1}, None, {"nome": "b"}])
    batch = pa.RecordBatch.from_pydict({"response_id": list(range(500)), "body": [body, "null", None, "x", "[]"] * 100})
    monkeypatch.setattr(json_values, "CHARACTERS_AT_ONCE", 1_000)
    portions = list(json_values.record_rows([batch], ["signature"], lambda b: [(s,) for s in json_values.body_signatures_py(b)]))
    assert max(p.nbytes for p in portions) < 2_000
    rows = [r for p in portions for r in p.to_pylist()]
    assert [(r["response_id"], r["record_index"]) for r in rows] == [(i, place) for i in range(0, 500, 5) for place in range(3)]
    assert [r["signature"] for r in rows] == json_values.body_signatures_py(body) * 100


def test_signatures_kept_by_a_worker_are_limited(monkeypatch):
    monkeypatch.setattr(json_values, "CACHED_SHAPES", 10)
    cache = json_values.SignatureCache()
    for i in [*range(50), *range(50)]:
        assert cache({f"campo_{i}": i}) == json_values.shape_signature({f"campo_{i}": i})
    assert len(cache._by_shape) <= 10
