"""Companies across key lists, filings and the serving table, whatever way their keys are written."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordlake.functions.casts import parse_instant
from recordlake.functions.keys import company_key
from recordlake.functions.text import ascii_digits, normalize_label, normalize_name
from recordlake.operators.documents import numbered_documents

SOURCES = ("lines", "filings", "served")


def company_master(key_lines: DataFrame, silver: DataFrame, serving: DataFrame) -> DataFrame:
    """One row per company: its most frequent name, and its rows in each of the three tables.

    Names are compared in their normalised form; ties go to the least one.
    """
    written = [
        key_lines.select(F.col("line").alias("raw_key"), F.lit(None).cast("string").alias("raw_name")),
        silver.select(F.col("contribuinte_ni").alias("raw_key"), F.col("contribuinte_nome").alias("raw_name")),
        serving.select(F.col("cnpj").cast("string").alias("raw_key"), F.col("razao_social").alias("raw_name")),
    ]
    rows = reduce(DataFrame.unionByName, (df.withColumn("source", F.lit(s)) for df, s in zip(written, SOURCES)))
    # Every spelling is counted first, so each is read and normalised only once.
    spellings = rows.groupBy("raw_key", "raw_name").agg(*(F.count_if(F.col("source") == s).alias(s) for s in SOURCES))
    named = spellings.select(company_key(F.col("raw_key")).alias("company_key"), normalize_name(F.col("raw_name")).alias("name"), *SOURCES)
    names = named.where("company_key is not null").groupBy("company_key", "name").agg(*(F.sum(s).alias(s) for s in SOURCES))
    most_frequent = F.min(F.when(F.col("name") != "", F.struct((-F.col("filings") - F.col("served")).alias("n"), "name")))
    return names.groupBy("company_key").agg(most_frequent.alias("best"), *(F.sum(s).alias(f"n_{s}") for s in SOURCES)).select(
        "company_key", "best.name", *(f"n_{s}" for s in SOURCES)
    )


def credit_position(silver: DataFrame) -> DataFrame:
    """Claimed credit per company and current status; each document counts once, by its latest row.

    Ties between rows go to the least company, status and amount, nulls last.
    """
    finite = F.abs("valor_credito") < float("inf")  # false for NaN, which Spark takes for the greatest number
    updated = F.unix_micros(parse_instant(F.col("data_atualizacao")))
    values = {
        "company_key": company_key(F.col("contribuinte_ni")),
        "situacao": normalize_label(F.col("situacao")),
        "credit": F.when(finite, F.col("valor_credito")),
    }
    rows = numbered_documents(silver).select("_doc", updated.alias("updated"), *(v.alias(k) for k, v in values.items()))
    nulls_last = [part for name in values for part in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))]
    latest = F.min(F.struct(F.col("updated").isNull().alias("undated"), (-F.col("updated")).alias("t"), *nulls_last)).alias("r")
    return rows.groupBy("_doc").agg(latest).groupBy("r.company_key", "r.situacao").agg(
        F.count("*").alias("n_documents"), F.count("r.credit").alias("n_valued"), F.sum("r.credit").alias("total_credit")
    )


def fill_companies(serving: DataFrame, silver: DataFrame) -> DataFrame:
    """Serving rows with a missing ``cnpj`` filled in where the other rows leave no doubt.

    All rows of the same document are asked first, those of the same company name only if
    none of them names a company.  Several companies leave the key missing.  Every other
    row passes unchanged.
    """
    document = F.nullif(ascii_digits(F.col("numero_perdcomp")), F.lit(""))
    name = lambda c: F.nullif(normalize_name(F.col(c)), F.lit(""))
    written = serving.select("numero_perdcomp", F.col("cnpj").cast("string").alias("raw_key"), F.col("razao_social").alias("raw_name"))
    written = written.unionByName(silver.select("numero_perdcomp", F.col("contribuinte_ni").alias("raw_key"), F.col("contribuinte_nome").alias("raw_name")))
    evidence = written.distinct().select(document.alias("_document"), name("raw_name").alias("_name"), company_key(F.col("raw_key")).alias("company"))

    def companies_by(column: str) -> DataFrame:
        known = evidence.where(F.col(column).isNotNull() & F.col("company").isNotNull())
        return known.groupBy(column).agg(F.min("company").alias(f"{column}_least"), F.max("company").alias(f"{column}_greatest"))

    missing = serving.where("cnpj is null").select("*", document.alias("_document"), name("razao_social").alias("_name"))
    asked = missing.join(companies_by("_document"), "_document", "left").join(companies_by("_name"), "_name", "left")
    only = lambda column: F.when(F.col(f"{column}_least") == F.col(f"{column}_greatest"), F.col(f"{column}_least"))
    company = F.when(F.col("_document_least").isNull(), only("_name")).otherwise(only("_document"))
    filled = asked.withColumn("cnpj", company.cast("long")).select(serving.columns)
    return serving.where("cnpj is not null").unionByName(filled)
