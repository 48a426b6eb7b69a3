"""Exact removal of long strings that occur more than once in a table of texts.

A string of ``window`` bytes is repeated if it also starts anywhere else, in the same text
or another.  Suffix arrays find them, but not one array over everything:

1. Every window names its anchor: the shortest-lived choice that equal windows share, the
   40-byte string inside it with the least hash.  Neighbouring windows with one anchor
   form a run.
2. Runs with equal bytes repeat each other.  A run whose anchor occurs in no other bytes
   repeats nothing.  Only hashes are shuffled to see this.
3. The bytes of the remaining runs come together by anchor, and a suffix array of each
   batch of them finds equal windows.  Anchors with very many different runs are spread
   over all tasks by hashes of their windows instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from recordlake.llm.membership import may_be_among
from recordlake.llm.near_duplicates import _mixed
from recordlake.llm.suffix_sort import repeated_windows
from recordlake.session import ensure_checkpoint_dir, free_shuffles

ANCHOR_BYTES = 40
#: Windows of a text handled at a time, a power of two.
BLOCK = 1 << 16
#: Bytes of runs sorted together, and different runs of one anchor that are sorted rather than hashed.
SORTED_BYTES = 400_000
MOST_SORTED_RUNS = 2_000


def _powers(base: int, n: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.concatenate(([np.uint64(1)], np.cumprod(np.full(n - 1, base, np.uint64))))


class RollingHash:
    """Hashes of all strings of one length in a text of up to ``longest`` bytes, modulo 2**64."""

    def __init__(self, base: int, longest: int):
        self.up, self.down = _powers(base, longest), _powers(pow(base, -1, 1 << 64), longest)

    def __call__(self, text: np.ndarray, size: int) -> np.ndarray:
        sums = np.concatenate(([np.uint64(0)], np.cumsum((text.astype(np.uint64) + np.uint64(1)) * self.up[: len(text)])))
        return (sums[size:] - sums[:-size]) * self.down[: len(text) - size + 1]


def anchored_runs(text: bytes, window: int, rolling: RollingHash) -> list[tuple[int, int, int]]:
    """Runs (first window, end, anchor hash) that cover every window of the text."""
    grams, runs = window - ANCHOR_BYTES + 1, []
    for at in range(0, len(text) - window + 1, BLOCK):
        part = np.frombuffer(text, np.uint8)[at : at + BLOCK + window - 1]
        hashes = _mixed(rolling(part, ANCHOR_BYTES))
        mask = np.uint64(4 * BLOCK - 1)
        least, width = hashes & ~mask | np.arange(len(hashes), dtype=np.uint64), 1
        while 2 * width <= grams:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        if width < grams:
            least = np.minimum(least[: len(hashes) - grams + 1], least[grams - width :])
        anchors = (least & mask).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1])))
        keys = hashes[anchors[first]].view(np.int64)
        runs += zip((at + first).tolist(), (at + np.append(first[1:], len(anchors))).tolist(), keys.tolist())
    return runs


def _text_runs(docs: DataFrame, window: int, id_col: str, text_col: str) -> DataFrame:
    """Per row its id, the MD5 of its text and the runs of it, each with a hash of its bytes."""
    fields = "digest binary, n_bytes long, runs array<struct<first: int, end: int, anchor: long, content: long>>"
    out = StructType([StructField("id", docs.schema[id_col].dataType), *StructType.fromDDL(fields)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        rolling, schema = RollingHash(0x5851F42D4C957F2D, BLOCK + window), to_arrow_schema(out)
        item = schema.field("runs").type.value_type
        for batch in batches:
            digests, sizes, ends, found = [], [], [0], []
            for value in batch.column(1).cast(pa.large_binary()):
                text = value.as_py() or b""
                digests.append(hashlib.md5(text).digest())
                sizes.append(len(text))
                found += [(a, b, key, xxhash.xxh3_64_intdigest(text[a : b + window - 1]) - (1 << 63)) for a, b, key in anchored_runs(text, window, rolling)]
                ends.append(len(found))
            columns = list(zip(*found)) or [()] * 4
            runs = pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, item)], fields=list(item))
            runs = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), runs).cast(schema.field("runs").type)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(digests, pa.binary()), pa.array(sizes), runs], schema=schema)

    return docs.select(id_col, text_col).mapInArrow(run, out)


def _run_bytes(docs: DataFrame, wanted: DataFrame, window: int, id_col: str, text_col: str) -> DataFrame:
    """``wanted`` (digest, id, runs) with the bytes of each run, one row for each.

    Texts are found by digest; the id, which can be null, only picks one of their copies.
    """
    out = StructType.fromDDL("digest binary, first int, end int, anchor long, content long, many boolean, bytes binary")
    texts = docs.select(F.unhex(F.md5(F.col(text_col).cast("binary"))).alias("digest"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    texts = texts.where(may_be_among(wanted.select(F.struct("digest", "id").alias("key")), F.struct("digest", "id")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(out)
        for batch in batches:
            for text, runs in zip(batch.column(0).cast(pa.large_binary()), batch.column(1)):
                text = text.as_py()
                rows = [{**r, "bytes": text[r["first"] : r["end"] + window - 1]} for r in runs.as_py()]
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    same = (texts["digest"] == wanted["digest"]) & texts["id"].eqNullSafe(wanted["id"])
    return texts.join(wanted, same).select("text", "runs").mapInArrow(run, out)


def _sorted_repeats(runs: DataFrame, window: int) -> DataFrame:
    """Repeated windows of runs that come together by anchor, as (digest, first, end)."""
    out = StructType.fromDDL("digest binary, first int, end int")

    def repeats(rows: list[dict]) -> pa.RecordBatch:
        text = b"".join(r["bytes"] for r in rows)
        at = np.cumsum([0] + [len(r["bytes"]) for r in rows])
        starts = np.concatenate([np.arange(a, a + r["end"] - r["first"]) for a, r in zip(at.tolist(), rows)])
        found = repeated_windows(text, starts, window)
        row = np.searchsorted(at, found, "right") - 1
        begins = np.flatnonzero(np.concatenate(([True], (np.diff(found) != 1) | (np.diff(row) != 0)))) if len(found) else found
        firsts = found[begins] - at[row[begins]] + np.array([r["first"] for r in rows])[row[begins]]
        digests = [rows[i]["digest"] for i in row[begins].tolist()]
        ends = firsts + np.diff(np.append(begins, len(found)))
        columns = [pa.array(digests, pa.binary()), pa.array(firsts, pa.int32()), pa.array(ends, pa.int32())]
        return pa.RecordBatch.from_arrays(columns, schema=to_arrow_schema(out))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size, seen, anchor = [], 0, set(), None
        for batch in batches:
            for r in batch.to_pylist():
                if r["anchor"] != anchor:
                    if size > SORTED_BYTES:
                        yield repeats(waiting)
                        waiting, size = [], 0
                    anchor, seen = r["anchor"], set()
                if r["content"] not in seen:  # a text stored twice under one id or without any
                    seen.add(r["content"])
                    waiting.append(r)
                    size += len(r["bytes"])
        if waiting:
            yield repeats(waiting)

    return runs.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, out)


def _hashed_repeats(runs: DataFrame, window: int) -> DataFrame:
    """The same for anchors with very many runs: windows are counted by two 64-bit hashes, whatever task they are in."""
    out = StructType.fromDDL("h1 long, h2 long, digest binary, first int")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, rolling = to_arrow_schema(out), [RollingHash(b, BLOCK + window) for b in (0x5851F42D4C957F2D, 0x2545F4914F6CDD1D)]
        for batch in batches:
            for digest, first, text in zip(*(batch.column(batch.schema.get_field_index(c)) for c in ("digest", "first", "bytes"))):
                part = np.frombuffer(text.as_py(), np.uint8)
                hashes = [_mixed(r(part, window)).view(np.int64) for r in rolling]
                n = len(hashes[0])
                yield pa.RecordBatch.from_arrays([*map(pa.array, hashes), pa.array([digest.as_py()] * n, pa.binary()), pa.array(np.arange(n, dtype=np.int32) + first.as_py())], schema=schema)

    windows = runs.dropDuplicates(["anchor", "content"]).mapInArrow(run, out)
    often = windows.groupBy("h1", "h2").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    return windows.join(often, ["h1", "h2"]).select("digest", "first", (F.col("first") + 1).alias("end"))


def repeated_spans(docs: DataFrame, window: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Repeated windows of each different text: ``digest`` (MD5 of the text) and ``spans`` [first, end) of window starts.

    Texts without repeated windows have no row.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    with free_shuffles(docs.sparkSession):
        rows = _text_runs(docs, window, id_col, text_col).where(F.col("n_bytes") >= window)
        texts = rows.groupBy("digest").agg(F.count("*").alias("copies"), F.min("id").alias("id"), F.max("n_bytes").alias("n_bytes"), F.first("runs").alias("runs")).checkpoint()
        runs = texts.select("digest", "copies", F.inline("runs"))
        contents = runs.groupBy("anchor", "content").agg(F.sum("copies").alias("n"), F.min(F.struct("digest", "first", "end")).alias("at"))
        anchors = contents.groupBy("anchor").agg(F.count("*").alias("k"), F.max("n").alias("most")).where("k > 1 or most > 1")
        contents = contents.join(anchors.select("anchor", "k"), "anchor").checkpoint()
        again = runs.where("copies = 1").join(contents.where("n > 1").select("anchor", "content"), ["anchor", "content"]).select("digest", "first", "end")
        compared = contents.where("k > 1").select("at.*", "anchor", "content", (F.col("k") > MOST_SORTED_RUNS).alias("many"))
        wanted = compared.groupBy("digest").agg(F.collect_list(F.struct("digest", "first", "end", "anchor", "content", "many")).alias("runs"))
        wanted = wanted.join(texts.select("digest", "id"), "digest").select("digest", "id", "runs").checkpoint()
        segments = _run_bytes(docs, wanted, window, id_col, text_col).checkpoint()
        found = _sorted_repeats(segments.where("not many"), window).unionByName(_hashed_repeats(segments.where("many"), window))
        whole = texts.where("copies > 1").select("digest", F.lit(0).alias("first"), (F.col("n_bytes") - window + 1).cast("int").alias("end"))
        spans = again.unionByName(found).unionByName(whole)
        return spans.groupBy("digest").agg(F.collect_list(F.struct("first", "end")).alias("spans")).checkpoint()


def removed_parts(spans: list[dict], window: int) -> list[tuple[int, int]]:
    """Bytes [start, end) covered by windows that begin in ``spans``, joined where they touch."""
    parts: list[tuple[int, int]] = []
    for first, end in sorted((s["first"], s["end"] + window - 1) for s in spans):
        if parts and first <= parts[-1][1]:
            parts[-1] = (parts[-1][0], max(parts[-1][1], end))
        else:
            parts.append((first, end))
    return parts


def remove_repeats(docs: DataFrame, window: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with what is left of its text once repeated strings are gone.

    Adds ``removed`` (byte ranges [first, end) of the text) and ``kept_text`` (binary: a cut
    can split a character).  Strings are judged on the texts as they came.  A null text
    counts as empty and a text shorter than ``window`` bytes stays whole.  Repeated rows
    repeat each other, so nothing long is left of them.
    """
    spans = repeated_spans(docs, window, id_col, text_col).withColumnRenamed("digest", "removed_by")
    columns = [c for c in docs.columns if c not in ("removed", "kept_text", "removed_by")]
    text = F.coalesce(F.col(text_col), F.lit(""))
    marked = docs.select(*columns, F.unhex(F.md5(text.cast("binary"))).alias("removed_by"))
    marked = marked.withColumn("looked_up", may_be_among(spans.select("removed_by"), F.col("removed_by")))
    nothing = F.array().cast("array<struct<first: int, end: int>>")
    whole = marked.where("not looked_up").select(*columns, nothing.alias("removed"), text.cast("binary").alias("kept_text"))

    @F.arrow_udf("struct<removed: array<struct<first: int, end: int>>, kept_text: binary>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        made = []
        for text, found in zip(texts.cast(pa.large_binary()), spans):
            text, parts = text.as_py(), removed_parts(found.as_py(), window)
            ends = [0, *(x for p in parts for x in p), len(text)]
            kept = b"".join(text[a:b] for a, b in zip(ends[::2], ends[1::2]))
            made.append({"removed": [{"first": a, "end": b} for a, b in parts], "kept_text": kept})
        return pa.array(made, pa.struct([("removed", pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))), ("kept_text", pa.binary())]))

    joined = marked.where("looked_up").join(spans, "removed_by", "left")
    # Else conditions on the result would cut each text again, with a Python worker of their own.
    cut = cut.asNondeterministic()
    joined = joined.withColumn("cut", cut(text, F.coalesce("spans", nothing)))
    return whole.unionByName(joined.select(*columns, "cut.removed", "cut.kept_text"))
