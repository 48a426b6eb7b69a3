"""Audits of the silver and gold layers.

Two notions of a bad document number coexist on purpose.  Gold silently drops
every number without an ASCII digit.  The audit reports only numbers that are
null, empty after removing ASCII spaces from both ends, or exactly ``null``;
``N/A``, ``NULL`` and a lone tab are dropped by gold without being reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordlake.functions.text import strip_unicode
from recordlake.operators.curate import kept_by_gold, lenient_date, lenient_long


def reported_invalid(numero: Column) -> Column:
    """The audit's invalid-ID predicate (never null)."""
    return F.coalesce(numero.isNull() | (F.trim(numero) == "") | (numero == "null"), F.lit(True))


def distinct_ids(silver: DataFrame) -> DataFrame:
    """Distinct raw document numbers, null counting as one value."""
    return silver.select("numero_perdcomp").distinct()


def distinct_invalid_ids(silver: DataFrame) -> DataFrame:
    """Distinct raw document numbers the audit reports as invalid."""
    return silver.filter(reported_invalid(F.col("numero_perdcomp"))).select("numero_perdcomp").distinct()


def invalid_id_rows(silver: DataFrame) -> DataFrame:
    """Silver rows whose document number the audit reports, all columns unchanged."""
    return silver.filter(reported_invalid(F.col("numero_perdcomp")))


def gold_rejects(silver: DataFrame) -> DataFrame:
    """Every distinct raw number gold drops, with the reason and its row count."""
    dropped = silver.filter(~kept_by_gold(F.col("numero_perdcomp")) | F.col("numero_perdcomp").isNull())
    grouped = dropped.groupBy("numero_perdcomp").agg(F.count("*").alias("n_rows"))
    reason = F.when(reported_invalid(F.col("numero_perdcomp")), "reported_invalid").otherwise("silent")
    return grouped.select("numero_perdcomp", reason.alias("reason"), "n_rows")


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def silver_gold_reconcile(silver: DataFrame) -> DataFrame:
    """One row: silver, gold, reported and silent rows, and gold rows with failed casts."""
    numero = F.col("numero_perdcomp")
    kept = F.coalesce(kept_by_gold(numero), F.lit(False))
    reported = reported_invalid(numero)
    return silver.agg(
        F.count("*").alias("silver_rows"),
        _count_if(kept).alias("gold_rows"),
        _count_if(~kept & reported).alias("reported_invalid_rows"),
        _count_if(~kept & ~reported).alias("silent_rows"),
        _count_if(kept & lenient_long(F.col("contribuinte_ni")).isNull()).alias("null_cnpj_rows"),
        _count_if(kept & lenient_date(F.col("data_transmissao")).isNull()).alias("null_date_rows"),
    )


def exact_duplicates(df: DataFrame) -> DataFrame:
    """Groups of rows identical in every column (null equal to null), with n_copies >= 2."""
    cols = df.columns
    return (
        df.groupBy(*cols).agg(F.count("*").alias("n_copies")).filter(F.col("n_copies") >= 2)
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, nulls, distinct non-null values and blank texts (text columns only).

    All columns are profiled in one pass: each row is unpivoted into
    (column, value) cells and the cells are counted per distinct value with a
    partial aggregation, so no column's distinct set is gathered in one task.
    Non-text values are compared through a canonical text form (doubles by
    value, lists as whole values).  Blankness is decided once per distinct
    text value, after the aggregation.
    """
    fields = df.schema.fields
    cells = []
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            token = c
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            # -0.0 equals 0.0 and every NaN is one value.
            token = F.when(F.isnan(c), F.lit("NaN")).otherwise((c + F.lit(0.0)).cast("string"))
        else:
            token = F.to_json(F.array(c))
        cells.append(F.struct(F.lit(i).alias("i"), F.when(c.isNotNull(), token).alias("v")))
    exploded = df.select(F.explode(F.array(*cells)).alias("p")).select("p.i", "p.v")
    per_value = exploded.groupBy("i", "v").agg(F.count("*").alias("n"))
    text_columns = [i for i, f in enumerate(fields) if isinstance(f.dataType, T.StringType)]
    blank = F.col("i").isin(text_columns) & (strip_unicode(F.col("v")) == "")
    per_column = per_value.groupBy("i").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(F.col("v").isNull(), F.col("n")).otherwise(0)).alias("n_null"),
        F.count("v").alias("n_distinct"),
        F.sum(F.when(blank, F.col("n")).otherwise(0)).alias("n_blank"),
    )
    names = df.sparkSession.createDataFrame(
        [(i, f.name, isinstance(f.dataType, T.StringType)) for i, f in enumerate(fields)],
        "i int, column_name string, is_text boolean",
    )
    joined = names.join(per_column, "i", "left")
    return joined.select(
        "column_name",
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.col("n_null"), F.lit(0)).cast("long").alias("n_null"),
        F.coalesce(F.col("n_distinct"), F.lit(0)).cast("long").alias("n_distinct"),
        F.when(F.col("is_text"), F.coalesce(F.col("n_blank"), F.lit(0))).cast("long").alias("n_blank"),
    )
