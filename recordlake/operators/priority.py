"""Which keys to request first: a per-key estimate of the chance of a data reply.

The request rate is the scarce resource, so the fetch plan can be ordered by
how likely each key is to return data.  The estimate is a time-decayed data
rate shrunk toward the overall rate (empirical Bayes):

    p = (sum w * has_data + m * g) / (sum w + m),   w = 0.5 ** (age_days / half_life)

where ``g`` is the overall decayed data rate, ``m`` the prior strength and the
age is measured from the latest run.  Keys never requested get ``g``.  Every
term is a per-key partial aggregation; only the scalar ``g`` and the latest run
date pass through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordlake.operators.replies import distinct_replies, with_outcome

HALF_LIFE_DAYS = 90.0
PRIOR_STRENGTH = 10.0


def key_data_model(
    replies: DataFrame,
    runs: DataFrame,
    listed: DataFrame,
    half_life_days: float = HALF_LIFE_DAYS,
    prior_strength: float = PRIOR_STRENGTH,
) -> DataFrame:
    """One row per listed key: n_requests, n_with_data, last_data_run_date, p_data."""
    classified = with_outcome(replies.select("response_id", "run_id", "key", "status", "body"))
    d = distinct_replies(classified, "run_id", "key", "has_data")
    dated = d.join(runs.select("run_id", "run_date"), "run_id")
    latest = dated.agg(F.max("run_date")).first()[0]
    if latest is None:
        return listed.select(
            "key",
            F.lit(0).cast("long").alias("n_requests"),
            F.lit(0).cast("long").alias("n_with_data"),
            F.lit(None).cast("date").alias("last_data_run_date"),
            F.lit(None).cast("double").alias("p_data"),
        )
    age = F.datediff(F.lit(latest), F.col("run_date")).cast("double")
    weighted = dated.withColumn("w", F.pow(F.lit(0.5), age / F.lit(half_life_days)))
    hit = F.col("has_data").cast("double")
    g_row = weighted.agg((F.sum(F.col("w") * hit) / F.sum("w")).alias("g")).first()
    g = float(g_row["g"])
    per_key = weighted.groupBy("key").agg(
        F.count("*").alias("n_requests"),
        F.sum(F.col("has_data").cast("long")).alias("n_with_data"),
        F.max(F.when(F.col("has_data"), F.col("run_date"))).alias("last_data_run_date"),
        F.sum(F.col("w") * hit).alias("wd"),
        F.sum("w").alias("wn"),
    )
    joined = listed.select("key").distinct().join(per_key, "key", "left")
    m = F.lit(prior_strength)
    p = (F.coalesce(F.col("wd"), F.lit(0.0)) + m * F.lit(g)) / (F.coalesce(F.col("wn"), F.lit(0.0)) + m)
    return joined.select(
        "key",
        F.coalesce("n_requests", F.lit(0)).cast("long").alias("n_requests"),
        F.coalesce("n_with_data", F.lit(0)).cast("long").alias("n_with_data"),
        "last_data_run_date",
        p.alias("p_data"),
    )


def prioritize(plan: DataFrame, model: DataFrame) -> DataFrame:
    """A request plan ordered by the model's chance of data, most promising first."""
    scored = plan.join(model.select("key", "p_data"), "key", "left")
    return scored.orderBy(F.col("p_data").desc_nulls_last(), F.col("key"))
