"""Silver filing rows to typed gold rows.

Gold rules, applied in one projection with no shuffle:

* ``numero_perdcomp`` keeps only ASCII digits; a null or digit-free number
  drops the row (repeated rows stay repeated, nothing is de-duplicated);
* type, credit, status and status description pass unchanged;
* ``cnpj`` is ``contribuinte_ni`` read leniently as a 64-bit integer;
* ``razao_social`` is ``contribuinte_nome``;
* ``data_transmissao`` is the calendar date at the start of its text;
* ``data_processamento`` is the run date, one constant for the whole run.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordlake.functions.casts import lenient_date, lenient_long
from recordlake.functions.text import ascii_digits

GOLD_SCHEMA = T.StructType(
    [
        T.StructField("numero_perdcomp", T.StringType()),
        T.StructField("tipo_documento", T.StringType()),
        T.StructField("tipo_credito", T.StringType()),
        T.StructField("situacao", T.StringType()),
        T.StructField("descricao_situacao", T.StringType()),
        T.StructField("cnpj", T.LongType()),
        T.StructField("razao_social", T.StringType()),
        T.StructField("data_transmissao", T.DateType()),
        T.StructField("data_processamento", T.DateType()),
    ]
)
GOLD_COLUMNS = tuple(f.name for f in GOLD_SCHEMA.fields)


def clean_document_id(c: Column) -> Column:
    """Document number reduced to its ASCII digits; leading zeros survive."""
    return ascii_digits(c)


def kept_by_gold(numero: Column) -> Column:
    """True when gold keeps a row: its cleaned number is not null and not empty.

    That is the same as the raw number holding an ASCII digit, which one regex
    find answers without building the cleaned text.
    """
    return numero.rlike("[0-9]")


def gold_columns(run_date: date | Column) -> list[Column]:
    """The nine gold expressions over silver columns."""
    stamp = run_date if isinstance(run_date, Column) else F.lit(run_date)
    return [
        clean_document_id(F.col("numero_perdcomp")).alias("numero_perdcomp"),
        F.col("tipo_documento").cast("string").alias("tipo_documento"),
        F.col("tipo_credito").cast("string").alias("tipo_credito"),
        F.col("situacao").cast("string").alias("situacao"),
        F.col("descricao_situacao").cast("string").alias("descricao_situacao"),
        lenient_long(F.col("contribuinte_ni")).alias("cnpj"),
        F.col("contribuinte_nome").cast("string").alias("razao_social"),
        lenient_date(F.col("data_transmissao")).alias("data_transmissao"),
        stamp.cast("date").alias("data_processamento"),
    ]


def curate(silver: DataFrame, run_date: date | Column, extra: tuple[str, ...] = ()) -> DataFrame:
    """Gold rows of a silver DataFrame; ``extra`` silver columns may ride along at the end."""
    kept = silver.filter(kept_by_gold(F.col("numero_perdcomp")))
    return kept.select(*gold_columns(run_date), *[F.col(c) for c in extra])


def in_lookback(gold: DataFrame, run_date: date, days: int = 2) -> DataFrame:
    """Gold rows filed from ``run_date - days`` to ``run_date``, both included."""
    end = F.lit(run_date)
    return gold.filter(F.col("data_transmissao").between(F.date_sub(end, days), end))


def cast_failures(silver: DataFrame) -> DataFrame:
    """Kept gold rows whose company key or filing date failed to convert, with the raw text."""
    cnpj = lenient_long(F.col("contribuinte_ni"))
    filed = lenient_date(F.col("data_transmissao"))
    bad_cnpj = cnpj.isNull() & (F.trim(F.col("contribuinte_ni")) != "")
    bad_date = filed.isNull() & (F.trim(F.col("data_transmissao")) != "")
    kept = silver.filter(kept_by_gold(F.col("numero_perdcomp")))
    flagged = kept.select(
        clean_document_id(F.col("numero_perdcomp")).alias("numero_perdcomp"),
        F.col("contribuinte_ni"),
        F.col("data_transmissao").alias("data_transmissao_raw"),
        F.coalesce(bad_cnpj, F.lit(False)).alias("_c"),
        F.coalesce(bad_date, F.lit(False)).alias("_d"),
    ).filter(F.col("_c") | F.col("_d"))
    field = (
        F.when(F.col("_c") & F.col("_d"), "both").when(F.col("_c"), "cnpj").otherwise("data_transmissao")
    )
    return flagged.select(
        "numero_perdcomp", "contribuinte_ni", "data_transmissao_raw", field.alias("failed_field")
    )
