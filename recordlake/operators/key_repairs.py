"""Listed keys that name no known company, and the company they probably mean."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordlake.functions.keys import KEY_WIDTH, as_ascii_digits, company_key, key_digits


def _padded(digits: Column) -> Column:
    return F.lpad(digits, F.greatest(F.length(digits), F.lit(KEY_WIDTH)), "0")


def _with_one_digit_less(digits: Column) -> Column:
    """The text itself and every text that lacks one of its digits.

    Two texts that differ by one inserted, deleted or replaced digit have one of these in common.
    """
    places = F.sequence(F.lit(1), F.length(digits))
    shorter = F.transform(places, lambda i: F.concat(F.substring(digits, F.lit(1), i - 1), F.substring(digits, i + 1, F.length(digits))))
    return F.array_distinct(F.concat(F.array(digits), shorter))


def _spellings(keys: DataFrame, column: str) -> DataFrame:
    """``column``, the ``form`` in which its digits are compared (padded or without leading zeros), and ``part``s to meet by."""
    digits = F.col(column)
    forms = F.array(
        F.struct(F.lit("padded").alias("form"), _padded(digits).alias(f"{column}_text")),
        F.struct(F.lit("bare").alias("form"), F.ltrim(digits, F.lit("0")).alias(f"{column}_text")),
    )
    spelled = keys.select(column, F.inline(forms))
    # No known key is long enough for a longer text to be one digit away from it.
    spelled = spelled.where(F.length(f"{column}_text") <= KEY_WIDTH + 1)
    return spelled.select("*", F.explode(_with_one_digit_less(F.col(f"{column}_text"))).alias("part"))


def suggest_key_repairs(key_lines: DataFrame, silver: DataFrame, serving: DataFrame) -> DataFrame:
    """Lines whose key is no known company's but one digit away from one, or one with more digits behind it.

    ``suggested_key`` is the known key if there is only one such.  Keys are compared both
    with leading zeros and without them.
    """
    written = silver.select(F.col("contribuinte_ni").alias("key")).unionByName(serving.select(F.col("cnpj").cast("string").alias("key")))
    known = written.distinct().select(company_key(F.col("key")).alias("known")).where("known is not null").distinct()
    lines = key_lines.select("line_id", "list_name", "line", as_ascii_digits(key_digits(F.col("line"))).alias("digits"))
    lines = lines.where(F.col("digits").rlike("[1-9]"))
    unknown = lines.select("digits").distinct().join(known, _padded(F.col("digits")) == F.col("known"), "left_anti")
    near = _spellings(unknown, "digits").join(_spellings(known, "known"), ["form", "part"])
    near = near.where(F.levenshtein("digits_text", "known_text") <= 1).select("digits", "known")
    glued = unknown.where(F.length("digits") > KEY_WIDTH).join(known, F.substring("digits", 1, KEY_WIDTH) == F.col("known"))
    candidates = near.unionByName(glued).distinct().groupBy("digits").agg(F.count("*").alias("n_candidates"), F.min("known").alias("least"))
    suggested = F.when(F.col("n_candidates") == 1, F.col("least")).alias("suggested_key")
    return lines.join(candidates, "digits").select("line_id", "list_name", "line", "n_candidates", suggested)
