"""The key data model: formula on made-up history, and held-out accuracy on the tables."""

import math

from pyspark.sql import functions as F

from recordlake.operators.keylists import listed_keys
from recordlake.operators.priority import key_data_model, prioritize
from recordlake.operators.replies import classify_replies


def test_model_formula(spark):
    # Made-up history: key a has data in both runs, key b never, key c is listed but never requested.
    runs = spark.createDataFrame([(1, "2026-01-01"), (2, "2026-04-01")], "run_id long, run_date string").select(
        "run_id", F.to_date("run_date").alias("run_date"))
    replies = spark.createDataFrame(
        [(1, 1, "a", 200, '[{"x":1}]'), (2, 2, "a", 200, '{"x":1}'), (3, 2, "b", 200, "[]"), (3, 2, "b", 200, "[]")],
        "response_id long, run_id long, key string, status int, body string")
    listed = spark.createDataFrame([("a",), ("b",), ("c",)], "key string")
    got = {r["key"]: r for r in key_data_model(replies, runs, listed, half_life_days=90.0, prior_strength=2.0).collect()}
    w1 = 0.5 ** (90 / 90.0)
    g = (w1 + 1.0) / (w1 + 1.0 + 1.0)
    assert math.isclose(got["a"]["p_data"], (w1 + 1.0 + 2 * g) / (w1 + 1.0 + 2), rel_tol=1e-9)
    assert math.isclose(got["b"]["p_data"], (0 + 2 * g) / (1.0 + 2), rel_tol=1e-9)
    assert math.isclose(got["c"]["p_data"], g, rel_tol=1e-9)
    assert got["b"]["n_requests"] == 1 and got["c"]["n_requests"] == 0 and got["a"]["n_with_data"] == 2


def _log_loss(pairs):
    eps = 1e-9
    return -sum(y * math.log(max(p, eps)) + (1 - y) * math.log(max(1 - p, eps)) for p, y in pairs) / len(pairs)


def test_held_out_no_worse_than_overall_rate(spark, sf001):
    runs = spark.read.parquet(f"{sf001}/fetch_runs.parquet")
    replies = spark.read.parquet(f"{sf001}/api_responses.parquet")
    lines = spark.read.parquet(f"{sf001}/key_lines.parquet")
    cutoff = F.lit("2026-07-01").cast("date")
    train_runs = runs.filter(F.col("run_date") < cutoff)
    test_ids = runs.filter(F.col("run_date") >= cutoff).select("run_id")
    train = replies.join(train_runs.select("run_id"), "run_id", "left_semi")
    model = key_data_model(train, train_runs, listed_keys(lines)).select("key", "p_data")
    held = classify_replies(replies.join(test_ids, "run_id", "left_semi")).join(model, "key")
    pairs = [(r["p_data"], int(r["has_data"])) for r in held.select("p_data", "has_data").collect()]
    base_rate = sum(y for _, y in pairs) / len(pairs)
    train_rate = classify_replies(train).agg(F.avg(F.col("has_data").cast("double"))).first()[0]
    assert len(pairs) > 50
    assert _log_loss(pairs) <= _log_loss([(train_rate, y) for _, y in pairs]) * 1.02
    assert abs(base_rate - train_rate) < 0.2


def test_prioritize_orders_plan(spark):
    plan = spark.createDataFrame([(1, "a"), (2, "b"), (3, "z")], "line_id long, key string")
    model = spark.createDataFrame([("a", 0.2), ("b", 0.9)], "key string, p_data double")
    assert [r["key"] for r in prioritize(plan, model).collect()] == ["b", "a", "z"]
