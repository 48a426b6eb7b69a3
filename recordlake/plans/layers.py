"""Layer snapshots, quarantines, manifests and exports.

Every layer is a full snapshot replaced on each run.  Parquet is the default
format; pass ``fmt="delta"`` on a session with Delta Lake for atomic
snapshots, since a Parquet overwrite is not atomic.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _same_path(a: str, b: str) -> bool:
    def norm(p: str) -> str:
        p = p[len("file:") :] if p.startswith("file:") else p
        return os.path.normpath(p).rstrip("/")

    return norm(a) == norm(b)


def write_snapshot(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: tuple[str, ...] = (),
    source_path: str | None = None,
) -> None:
    """Replace the table at ``path`` with ``df``; refuses to overwrite its own source."""
    if source_path is not None and _same_path(source_path, path):
        raise ValueError(f"refusing to overwrite the source table {path}")
    w = df.write.format(fmt).mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def append_rows(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append ``df`` to the table at ``path``, creating it when absent."""
    df.write.format(fmt).mode("append").save(path)


def read_snapshot(spark: SparkSession, path: str, fmt: str = "parquet", schema: T.StructType | None = None) -> DataFrame:
    r = spark.read.format(fmt)
    if schema is not None:
        r = r.schema(schema)
    return r.load(path)


# Options that make a delimited export lossless: quotes doubled, white space
# kept, records allowed to span lines, null written as an empty field and
# empty text as a quoted "".
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "multiLine": "true",
    "encoding": "UTF-8",
}
# On reading, a quoted "" is first read as this marker and then turned back
# into empty text.  The CSV writer drops NUL characters, so the marker never
# comes from a written value.
_EMPTY_MARK = "\u0000"


def export_delimited(df: DataFrame, path: str, max_records_per_file: int = 1_000_000) -> None:
    """Write ``df`` as UTF-8 CSV with one header row per file, for spreadsheet users."""
    opts = dict(CSV_OPTIONS, emptyValue='""', maxRecordsPerFile=str(max_records_per_file))
    df.write.mode("overwrite").options(**opts).csv(path)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export of :func:`export_delimited` back with its column types."""
    from pyspark.sql import functions as F

    raw = spark.read.options(**dict(CSV_OPTIONS, emptyValue=_EMPTY_MARK)).schema(schema).csv(path)
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            c = F.when(c == _EMPTY_MARK, F.lit("")).otherwise(c)
        cols.append(c.alias(f.name))
    return raw.select(*cols)
