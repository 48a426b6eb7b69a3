"""Sketch-based estimates: distinct counts and quantiles.

Distinct counts use Theta sketches with 2^14 nominal entries: exact while a
group holds fewer distinct values than that, about 0.8% relative standard
error beyond.  Quantiles use Spark's Greenwald-Khanna ``percentile_approx``
with accuracy 1000, a rank error of at most 0.1% of the group size.  Both are
mergeable partial aggregates, so hot groups are combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordlake.functions.text import code_points
from recordlake.operators.replies import distinct_replies, with_outcome

THETA_LG_ENTRIES = 14
QUANTILE_ACCURACY = 1000


def approx_distinct(c: Column) -> Column:
    """Estimated number of distinct non-null texts of ``c``; the sketch itself would skip empty ones."""
    return F.theta_sketch_estimate(F.theta_sketch_agg(F.concat(F.lit("="), c), THETA_LG_ENTRIES)).cast("long")


def quantiles(c: Column, qs: list[float]) -> Column:
    return F.percentile_approx(c, qs, QUANTILE_ACCURACY)


def approx_documents_per_company(serving: DataFrame) -> DataFrame:
    rows = serving.filter(F.col("cnpj").isNotNull())
    return rows.groupBy("cnpj").agg(
        F.count("*").alias("n_rows"), approx_distinct(F.col("numero_perdcomp")).alias("approx_documents")
    )


def approx_keys_per_run(replies: DataFrame) -> DataFrame:
    return replies.groupBy("run_id").agg(
        F.count("*").alias("n_rows"), approx_distinct(F.col("key")).alias("approx_keys")
    )


def latency_quantiles(replies: DataFrame) -> DataFrame:
    d = distinct_replies(replies, "run_id", "elapsed_ms")
    g = d.groupBy("run_id").agg(F.count("*").alias("n"), quantiles(F.col("elapsed_ms"), [0.5, 0.95, 0.99]).alias("q"))
    return g.select(
        "run_id",
        "n",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p95"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def body_size_quantiles(replies: DataFrame) -> DataFrame:
    """Per outcome: replies with a body, p50/p90/p99 and the exact maximum of body length."""
    classified = with_outcome(replies.select("response_id", "status", "body"))
    sized = classified.select("response_id", "outcome", code_points(F.col("body")).alias("chars"))
    d = distinct_replies(sized.filter(F.col("chars").isNotNull()), "outcome", "chars")
    g = d.groupBy("outcome").agg(
        F.count("*").alias("n"),
        quantiles(F.col("chars"), [0.5, 0.9, 0.99]).alias("q"),
        F.max("chars").alias("max_chars"),
    )
    return g.select(
        "outcome",
        "n",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
        F.col("max_chars").cast("long"),
    )
