"""Shared steps of the text operators: words, and a per-text map over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

#: Lower-cases A-Z and turns every ASCII byte other than a letter or digit into a space.
#: Bytes of non-ASCII characters stay, so words are runs of [0-9a-z] and non-ASCII characters.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def words_of(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text: lower-case runs of ASCII letters, digits and non-ASCII characters."""
    return text.translate(WORD_BYTES).split()


def map_texts(
    df: DataFrame,
    fields: str,
    start: Callable[[], Callable[[bytes | None], tuple]],
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One result row per input row: the id column and what a function makes of the text.

    ``start`` runs once in each task and returns the function, which may keep
    caches; it gets the text as UTF-8 bytes (None for null) and returns one value
    for each of ``fields`` (a DDL string).  Other columns of ``df`` are not read.
    """
    out = StructType([StructField(id_col, df.schema[id_col].dataType), *StructType.fromDDL(fields)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_text, schema = start(), to_arrow_schema(out)
        for batch in batches:
            if not batch.num_rows:
                continue
            texts = batch.column(1).cast(pa.large_binary())
            made = zip(*(of_text(t.as_py()) for t in texts))
            columns = [pa.array(v, f.type) for v, f in zip(made, list(schema)[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(schema.field(0).type), *columns], schema=schema)

    return df.select(id_col, text_col).mapInArrow(run, out)
