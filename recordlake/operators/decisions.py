"""How long filings wait for their first decision, and how much credit waits with them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordlake.functions.casts import lenient_date
from recordlake.functions.text import normalize_label
from recordlake.operators.documents import numbered_documents

#: The status of a filing that has not been decided.
PENDING = "EM ANALISE"


def first_decisions(silver: DataFrame, **more: Column) -> DataFrame:
    """Per document: credit type, day it was ``filed`` and day it was first ``decided`` (null while open).

    ``more`` are further aggregates of the document's rows, by name.
    Documents without a readable filing day are left out, and so are decided ones of
    which no decision has a readable day.
    """
    status = normalize_label(F.col("situacao"))
    is_decision = status.isNotNull() & (status != PENDING)
    found = numbered_documents(silver).groupBy("_doc").agg(
        F.min(normalize_label(F.col("tipo_credito"))).alias("tipo_credito"),
        F.min(lenient_date(F.col("data_transmissao"))).alias("filed"),
        F.min(F.when(is_decision, lenient_date(F.col("data_atualizacao")))).alias("decided"),
        F.count_if(is_decision).alias("n_decisions"),
        *(c.alias(name) for name, c in more.items()),
    )
    usable = F.col("filed").isNotNull() & ((F.col("n_decisions") == 0) | F.col("decided").isNotNull())
    return found.where(usable).select(F.col("_doc").alias("numero_perdcomp"), "tipo_credito", "filed", "decided", *more)


def decision_times(silver: DataFrame, snapshot: date) -> DataFrame:
    """Per credit type: documents, decided ones, and the days by which half of all are decided.

    A filing that is still open has waited until ``snapshot`` at least.  The share still
    waiting falls, at each wait with decisions, by the part decided then of all that waited
    so long; the median is where it reaches one half, null if it never does.
    """
    waited = F.datediff(F.coalesce("decided", F.lit(snapshot)), "filed")
    waits = first_decisions(silver).select("tipo_credito", F.greatest(waited, F.lit(0)).alias("days"), "decided")
    # One row per type and number of days, however many documents there are.
    per_wait = waits.groupBy("tipo_credito", "days").agg(F.count("*").alias("n"), F.count("decided").alias("n_decided"))
    by_days = Window.partitionBy("tipo_credito").orderBy("days")
    at_risk = F.sum("n").over(by_days.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    stays = per_wait.withColumn("stays", 1 - F.col("n_decided") / at_risk)
    waiting = F.product("stays").over(by_days.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return stays.withColumn("waiting", waiting).groupBy("tipo_credito").agg(
        F.sum("n").alias("n_documents"),
        F.sum("n_decided").alias("n_decided"),
        F.min(F.when(F.col("waiting") <= 0.5 + 1e-9, F.col("days"))).alias("median_days"),
    )


def pending_by_month(silver: DataFrame, last_day: date) -> DataFrame:
    """Per credit type and month up to ``last_day``, a month's end: filings filed, decided and pending, with their credit.

    A filing is pending from the day it was filed until the day it was decided.  Every type
    has all months from its first filing on, quiet ones included.  A document claims its
    greatest finite amount, 0 without one.
    """
    amount = F.max(F.when(F.abs("valor_credito") < float("inf"), F.col("valor_credito")))
    month = lambda c: F.trunc(c, "month")
    decided = F.greatest("decided", "filed")
    filings = first_decisions(silver, credit=F.coalesce(amount, F.lit(0.0))).where(F.col("filed") <= F.lit(last_day)).select(
        "tipo_credito", month("filed").alias("since"), month(F.when(F.col("decided") <= F.lit(last_day), decided)).alias("until"), "credit"
    )
    # One row per type and pair of months, however many filings there are.
    cohorts = filings.groupBy("tipo_credito", "since", "until").agg(F.count("*").alias("n"), F.sum("credit").alias("credit"))
    cohorts = cohorts.withColumn("first", F.min("since").over(Window.partitionBy("tipo_credito")))
    goes_on = (F.col("since") == F.col("first")) | F.col("until").isNull()
    last = F.when(goes_on, month(F.lit(last_day))).otherwise(F.col("until"))
    months = cohorts.select("*", F.explode(F.sequence("since", last, F.expr("interval 1 month"))).alias("month"))
    is_pending = F.col("until").isNull() | (F.col("month") < F.col("until"))
    total = lambda condition, c: F.coalesce(F.sum(F.when(condition, F.col(c))), F.lit(0))
    return months.groupBy("tipo_credito", "month").agg(
        total(F.col("month") == F.col("since"), "n").alias("n_filed"),
        total(F.col("month") == F.col("until"), "n").alias("n_decided"),
        total(is_pending, "n").alias("n_pending"),
        total(is_pending, "credit").alias("pending_credit"),
    )
