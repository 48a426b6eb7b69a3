"""Packing documents into fixed-length training sequences by bounded best fit.

Documents are cut only where they are longer than a sequence.  Pieces arrive one by
one; each goes to the open sequence with the least space that still takes it.  The
free spaces of the open sequences are bits of one integer, so that sequence is the
lowest set bit at or above the piece's length.  Beyond a fixed number of open
sequences the fullest one closes.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from recordlake.llm.tokens import share_vocabulary, worker_tokenizer
from recordlake.session import ensure_checkpoint_dir


class OpenSequences:
    """Partly filled sequences of ``capacity`` ids, at most ``most_open`` at a time."""

    def __init__(self, capacity: int, most_open: int):
        self.capacity, self.most_open = capacity, most_open
        self.free_spaces, self.by_free, self.n_open, self.n_sequences = 0, {}, 0, 0

    def _take(self, free: int) -> int:
        sequences = self.by_free[free]
        if len(sequences) == 1:
            self.free_spaces ^= 1 << free
        self.n_open -= 1
        return sequences.pop()

    def place(self, length: int) -> tuple[int, int]:
        """Sequence number and offset for the next piece, of 1 to ``capacity`` ids."""
        fitting = self.free_spaces >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.capacity, self.n_sequences
            self.n_sequences += 1
        offset, free = self.capacity - free, free - length
        if free:
            if self.n_open == self.most_open:
                self._take((self.free_spaces & -self.free_spaces).bit_length() - 1)
            self.by_free.setdefault(free, []).append(sequence)
            self.free_spaces |= 1 << free
            self.n_open += 1
        return sequence, offset


def token_pieces(
    docs: DataFrame, vocabulary: str | None = None, capacity: int = 4096, with_ids: bool = False, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pieces of at most ``capacity`` token ids, in order, of every whole text and its end id.

    Columns: the document's id, ``piece`` from 0, ``start`` (its ids before the piece),
    ``length``, ``ids_crc32`` and, if asked for, ``ids`` (little-endian unsigned 32-bit).
    """
    fields = "piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    out = StructType([StructField(id_col, docs.schema[id_col].dataType), *StructType.fromDDL(fields)])
    shared = share_vocabulary(docs.sparkSession, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, schema, size = worker_tokenizer(shared), to_arrow_schema(out), 4 * capacity
        for batch in batches:
            rows, made = [], []
            for row, ids in enumerate(words.encode(batch.column(1))):
                for piece, at in enumerate(range(0, len(ids), size)):
                    part = ids[at : at + size]
                    rows.append(row)
                    made.append((piece, at // 4, len(part) // 4, zlib.crc32(part), *[part] * with_ids))
            columns = [pa.array(v, f.type) for v, f in zip(zip(*made), list(schema)[1:])] if made else [pa.array([], f.type) for f in list(schema)[1:]]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), *columns], schema=schema)
        # Workers wait for other tasks, and would keep what encoding took.
        pa.default_memory_pool().release_unused()

    return docs.select(id_col, text_col).mapInArrow(run, out)


def pack_pieces(pieces: DataFrame, capacity: int = 4096, most_open: int = 4096, pieces_per_task: int = 200_000, id_col: str = "doc_id") -> DataFrame:
    """``pieces`` with the sequence (``sequence_id``) and the place in it (``offset``) of each.

    Pieces are dealt by a hash to tasks of about ``pieces_per_task``, each of which
    packs its own sequences.  Within an Arrow batch long pieces go first, so that
    short ones fill the gaps.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    pieces = pieces.checkpoint()
    out = StructType([*pieces.schema, *StructType.fromDDL("sequence_id long, offset long")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, schema, sequences = TaskContext.get().partitionId() << 40, to_arrow_schema(out), OpenSequences(capacity, most_open)
        for batch in batches:
            lengths = batch.column(batch.schema.get_field_index("length")).to_numpy()
            places = np.empty((len(lengths), 2), np.int64)
            for row in np.argsort(-lengths, kind="stable"):
                places[row] = sequences.place(int(lengths[row]))
            columns = [*batch.columns, pa.array(first + places[:, 0]), pa.array(places[:, 1])]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)

    tasks = max(1, math.ceil(pieces.count() / pieces_per_task))
    order = F.xxhash64(F.col(id_col).cast("string"), "piece")
    return pieces.repartition(tasks, order).sortWithinPartitions(order, id_col, "piece").mapInArrow(run, out)


def pack_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = 4096, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every whole text as pieces placed in sequences of at most ``capacity`` ids.

    A null or empty text has its end id alone.  Repeated rows are packed once each.
    An empty table gives no rows.
    """
    return pack_pieces(token_pieces(docs, vocabulary, capacity, id_col=id_col, text_col=text_col), capacity, id_col=id_col)
