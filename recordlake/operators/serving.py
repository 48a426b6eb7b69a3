"""Reports over the serving table and its comparison with freshly curated gold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordlake.functions.casts import parse_instant
from recordlake.functions.text import normalize_label, normalize_name
from recordlake.operators.curate import GOLD_COLUMNS


def company_name_variants(serving: DataFrame) -> DataFrame:
    """Per company: rows, distinct raw names and distinct normalised names.

    Normalised: Unicode NFC, white space trimmed and collapsed to one space,
    upper-cased.
    """
    rows = serving.filter(F.col("cnpj").isNotNull())
    # Normalise each distinct (company, name) pair once rather than every row.
    pairs = rows.groupBy("cnpj", "razao_social").agg(F.count("*").alias("n"))
    named = pairs.withColumn("normalized", normalize_name(F.col("razao_social")))
    return named.groupBy("cnpj").agg(
        F.sum("n").alias("n_rows"),
        F.count("razao_social").alias("n_names"),
        F.count_distinct("normalized").alias("n_names_normalized"),
    )


def top_companies(serving: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` companies with most distinct documents (ties by cnpj), ranked 1..n.

    Distinct documents are counted with a two-level aggregation; the final
    ordering touches one row per company.
    """
    rows = serving.filter(F.col("cnpj").isNotNull())
    per_doc = rows.groupBy("cnpj", "numero_perdcomp").agg(F.count("*").alias("n"))
    per_company = per_doc.groupBy("cnpj").agg(
        F.count("*").alias("n_documents"), F.sum("n").alias("n_rows")
    )
    top = per_company.orderBy(F.col("n_documents").desc(), F.col("cnpj").asc()).limit(n)
    w = Window.orderBy(F.col("n_documents").desc(), F.col("cnpj").asc())
    return top.select("cnpj", "n_documents", "n_rows", F.row_number().over(w).cast("int").alias("rank"))


def filings_by_month(serving: DataFrame) -> DataFrame:
    """Distinct documents per filing month and normalised document type."""
    month = F.trunc(F.col("data_transmissao"), "month").alias("month")
    kind = normalize_label(F.col("tipo_documento")).alias("tipo_documento")
    pairs = serving.select(month, kind, "numero_perdcomp").distinct()
    return pairs.groupBy("month", "tipo_documento").agg(F.count("numero_perdcomp").alias("n_documents"))


def filings_by_credit_status(serving: DataFrame) -> DataFrame:
    """Distinct documents per normalised credit type and status."""
    credit = normalize_label(F.col("tipo_credito")).alias("tipo_credito")
    status = normalize_label(F.col("situacao")).alias("situacao")
    pairs = serving.select(credit, status, "numero_perdcomp").distinct()
    return pairs.groupBy("tipo_credito", "situacao").agg(F.count("numero_perdcomp").alias("n_documents"))


def serving_reconcile(gold: DataFrame, serving: DataFrame) -> DataFrame:
    """Per document number: rows on each side and whether the status sets agree.

    Each side is reduced to one row per number before the full outer join, so
    the join sees one row per key per side.  Status sets are compared as sorted
    arrays of distinct normalised labels; a document's distinct statuses are few.
    """

    def side(df: DataFrame, prefix: str) -> DataFrame:
        labels = df.select("numero_perdcomp", normalize_label(F.col("situacao")).alias("s"))
        per_status = labels.groupBy("numero_perdcomp", "s").agg(F.count("*").alias("n"))
        return per_status.groupBy("numero_perdcomp").agg(
            F.sum("n").alias(f"n_{prefix}"),
            F.sort_array(F.collect_list("s")).alias(f"s_{prefix}"),
        )

    g = side(gold, "gold")
    s = side(serving, "serving")
    j = g.join(s, "numero_perdcomp", "full_outer")
    both = F.col("n_gold").isNotNull() & F.col("n_serving").isNotNull()
    return j.select(
        "numero_perdcomp",
        F.coalesce("n_gold", F.lit(0)).cast("long").alias("n_gold"),
        F.coalesce("n_serving", F.lit(0)).cast("long").alias("n_serving"),
        (both & F.coalesce(F.col("s_gold") == F.col("s_serving"), F.lit(False))).alias("status_match"),
    )


def upsert_candidates(gold_with_update: DataFrame, serving: DataFrame) -> DataFrame:
    """One row per document number: the newest gold candidate, else the latest serving row.

    Gold candidates carry their silver ``data_atualizacao``; the greatest
    instant wins (unreadable lowest).  Without gold candidates the serving row
    with the latest ``data_processamento`` stays.  Remaining ties go to the
    smallest row by the output columns.  The pick is a max over a struct, a
    partial aggregation, so a document with many versions is not sorted in one task.
    """
    cols = list(GOLD_COLUMNS)
    g = gold_with_update.select(
        *cols,
        F.lit(1).alias("_side"),
        F.coalesce(F.unix_micros(parse_instant(F.col("data_atualizacao"))), F.lit(-(2**62))).alias("_t"),
    )
    s = serving.select(
        *cols, F.lit(0).alias("_side"), F.coalesce(F.unix_date("data_processamento"), F.lit(-(2**30))).cast("long").alias("_t")
    )
    both = g.unionByName(s)
    # Greatest side, then greatest time, then the smallest row: negate the numeric keys
    # so one min over a struct picks the winner in a single partial aggregation.
    key = F.struct((-F.col("_side")).alias("a"), (-F.col("_t")).alias("b"), F.struct(*cols).alias("r"))
    picked = both.groupBy("numero_perdcomp").agg(F.min(key).alias("k"))
    return picked.select(*[F.col(f"k.r.{c}").alias(c) for c in cols])


def status_intervals(serving: DataFrame) -> DataFrame:
    """Per document and unbroken status: the load dates it was valid from and to.

    A document has one status on each load date: the least of its normalised ones, null
    first.  An interval ends on the day before the next one begins; the last is current
    and has no end.
    """
    status = F.min(F.struct(normalize_label(F.col("situacao")).alias("situacao"))).alias("s")
    daily = serving.groupBy("numero_perdcomp", F.col("data_processamento").alias("valid_from")).agg(status)
    by_day = Window.partitionBy("numero_perdcomp").orderBy("valid_from")
    begins = ~F.lag("s").over(by_day).eqNullSafe(F.col("s"))
    next_from = F.lead("valid_from").over(by_day)
    return daily.withColumn("begins", begins).where("begins").select(
        "numero_perdcomp", "s.situacao", "valid_from", F.date_sub(next_from, 1).alias("valid_to"), next_from.isNull().alias("is_current")
    )
