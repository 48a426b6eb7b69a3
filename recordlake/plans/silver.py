"""Newly fetched records added to the silver layer that is kept."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordlake.operators.records import FILING_TEXT_COLUMNS, BronzeSchema, explode_records, flatten_records, infer_bronze_schema
from recordlake.sources.switched import SwitchedTable

#: Amounts as texts: points between groups of three digits or none, then a comma and the decimals.
LOCAL_NUMBER = r"^-?([0-9]{1,3}(\.[0-9]{3})+|[0-9]+),[0-9]+\z"


def _value_of(schema: BronzeSchema, name: str) -> Column:
    """The value of the record's field that a bronze column is named after, with its JSON type; null without one."""
    path = next((p for p, column in schema.names.items() if column == name), None)
    if path is None:
        return F.lit(None).cast("variant")
    dtype = reduce(lambda inner, step: T.StructType([T.StructField(step, inner)]), reversed(path), T.VariantType())
    return reduce(lambda c, step: c.getField(step), path, F.from_json(F.col("record"), dtype))


def amount(value: Column) -> Column:
    """A JSON number, or a text like ``1.234,56`` or ``1234,56``, as a number; null for anything else."""
    text = F.try_variant_get(value, "$", "string")
    plain = F.translate(F.when(text.rlike(LOCAL_NUMBER), text), ",.", ".")
    is_text, is_number = (F.schema_of_variant(value).rlike(kinds) for kinds in ("^STRING", "^(BIGINT|DECIMAL|DOUBLE)"))
    return F.when(is_number, F.try_variant_get(value, "$", "double")).when(is_text, plain.try_cast("double"))


def texts(value: Column) -> Column:
    """A JSON array of texts and nulls; null for anything else."""
    return F.when(F.schema_of_variant(value).isin("ARRAY<STRING>", "ARRAY<VOID>"), F.try_variant_get(value, "$", "array<string>"))


def merge_replies(silver: SwitchedTable, replies: DataFrame) -> None:
    """Add the records of ``replies`` to silver, each distinct one that no silver row equals in all columns.

    Rows that are there stay as they are, repeats included, so merging replies again adds
    nothing.  The new rows are added in one commit; a merge that fails adds none.
    """
    records = explode_records(replies, keep=("response_id",)).persist()
    try:
        schema = infer_bronze_schema(records)
        bronze = flatten_records(records.select("record"), schema, keep=("record",))
        added = {"valor_credito": amount(_value_of(schema, "valor_credito")), "pendencias": texts(_value_of(schema, "pendencias"))}
        new = bronze.select(*FILING_TEXT_COLUMNS, *(c.alias(name) for name, c in added.items()))
        kept = silver.read(replies.sparkSession)
        both = kept.select(*new.columns, F.lit(True).alias("is_kept")).unionByName(new.withColumn("is_kept", F.lit(False)))
        unseen = both.groupBy(*new.columns).agg(F.bool_or("is_kept").alias("is_kept")).where("not is_kept")
        silver.append(unseen.select(kept.columns))
    finally:
        records.unpersist()
