"""Current filings of the companies on each key list, for the list's owner."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordlake.functions.casts import parse_instant
from recordlake.functions.keys import company_key
from recordlake.operators.curate import GOLD_COLUMNS, curate
from recordlake.operators.documents import numbered_documents


def filings_by_list(key_lines: DataFrame, silver: DataFrame, run_date: date) -> DataFrame:
    """One gold row per list (``provedor``) and document of a company on it.

    A document belongs to every company that any of its rows names, and is delivered as
    its latest row; ties go to the least gold row.
    """
    listed = key_lines.select(F.upper("list_name").alias("provedor"), company_key(F.col("line")).alias("company"))
    named = numbered_documents(silver).select(F.col("_doc").alias("numero_perdcomp"), company_key(F.col("contribuinte_ni")).alias("company"))
    owners = named.where("company is not null").distinct().join(listed.distinct(), "company").select("provedor", "numero_perdcomp").distinct()
    updated = F.unix_micros(parse_instant(F.col("data_atualizacao")))
    order = F.struct(updated.isNull().alias("undated"), (-updated).alias("t"), F.struct(*GOLD_COLUMNS).alias("gold"))
    latest = curate(silver, run_date, extra=("data_atualizacao",)).groupBy(F.col("numero_perdcomp").alias("document")).agg(F.min(order).alias("first"))
    rows = owners.join(latest, F.col("numero_perdcomp") == F.col("document"))
    return rows.select("provedor", "first.gold.*")
