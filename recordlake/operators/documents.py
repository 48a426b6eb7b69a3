"""Document-level views of silver: latest status, status history, conflicting versions.

Document numbers are cleaned to their ASCII digits; rows whose cleaned number
is empty or null are skipped.  A document appears once per observed status, so
these views group by the cleaned number.  Every pick is a min or max over a
struct, a partial aggregation, so a document's versions are never sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordlake.functions.casts import lenient_date, parse_instant, utc_wall_clock
from recordlake.functions.keys import normalize_key
from recordlake.functions.text import ascii_digits, normalize_label

_NEVER = 2**62


def numbered_documents(silver: DataFrame) -> DataFrame:
    """Silver rows that name a document, with its digits in ``_doc``."""
    # A number with an ASCII digit cleans to a non-empty text; test that first, clean once.
    kept = silver.filter(F.col("numero_perdcomp").rlike("[0-9]"))
    return kept.withColumn("_doc", ascii_digits(F.col("numero_perdcomp")))


def latest_first() -> Column:
    """Order of a document's versions: latest update first (unreadable last), then least status, nulls first."""
    t = F.unix_micros(parse_instant(F.col("data_atualizacao")))
    return F.struct(
        F.coalesce(-t, F.lit(_NEVER)).alias("t"),
        F.col("situacao").alias("s"),
        F.col("data_atualizacao").alias("u"),
    )


def latest_status(silver: DataFrame) -> DataFrame:
    """Per document: status and update time of its latest version, and its number of versions.

    Latest: greatest ``data_atualizacao`` instant (unreadable lowest), ties to
    the smallest ``situacao`` by code point, nulls first.
    """
    docs = numbered_documents(silver)
    g = docs.groupBy("_doc").agg(F.min(latest_first()).alias("k"), F.count("*").alias("n_versions"))
    return g.select(
        F.col("_doc").alias("numero_perdcomp"),
        F.col("k.s").alias("situacao"),
        F.col("k.u").alias("data_atualizacao"),
        "n_versions",
    )


def status_history(silver: DataFrame) -> DataFrame:
    """Per document and normalised status: first and last update (UTC wall clock) and rows."""
    docs = numbered_documents(silver)
    seen = parse_instant(F.col("data_atualizacao"))
    g = docs.groupBy(F.col("_doc").alias("numero_perdcomp"), normalize_label(F.col("situacao")).alias("situacao"))
    agg = g.agg(F.min(seen).alias("first"), F.max(seen).alias("last"), F.count("*").alias("n_rows"))
    # Instants are ordered before conversion; only each group's bounds are converted.
    return agg.select(
        "numero_perdcomp",
        "situacao",
        utc_wall_clock(F.col("first")).alias("first_seen"),
        utc_wall_clock(F.col("last")).alias("last_seen"),
        "n_rows",
    )


def conflicting_versions(silver: DataFrame) -> DataFrame:
    """Documents whose versions disagree on fields that should never change.

    Fields: document type, credit type (normalised labels), company key
    (normalised key) and filing date (gold's date rule); nulls are ignored.
    """
    docs = numbered_documents(silver)
    values = F.array(
        F.struct(F.lit("tipo_documento").alias("field"), normalize_label(F.col("tipo_documento")).alias("v")),
        F.struct(F.lit("tipo_credito").alias("field"), normalize_label(F.col("tipo_credito")).alias("v")),
        F.struct(F.lit("contribuinte_ni").alias("field"), normalize_key(F.col("contribuinte_ni")).alias("v")),
        F.struct(
            F.lit("data_transmissao").alias("field"),
            lenient_date(F.col("data_transmissao")).cast("string").alias("v"),
        ),
    )
    cells = docs.select(F.col("_doc").alias("numero_perdcomp"), F.explode(values).alias("c"))
    cells = cells.select("numero_perdcomp", "c.field", "c.v").filter(F.col("v").isNotNull()).distinct()
    g = cells.groupBy("numero_perdcomp", "field").agg(F.count("*").alias("n_values"))
    return g.filter(F.col("n_values") >= 2)
