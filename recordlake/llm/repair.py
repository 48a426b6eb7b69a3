"""Token shards compressed by a grammar of repeated pairs, with random access to documents.

In each shard frequent neighbouring pairs of symbols are replaced by new symbols, round
after round.  A shard keeps the pair behind each new symbol and how many ids it stands
for, so one document can be decoded without the rest.  Pairs never cross documents.

Shards are rows of a Parquet table:

* ``task`` and ``part`` number them in document order; ``n_ids`` counts their ids;
* ``doc_ids`` and ``symbol_ends`` give the documents and where their symbols end;
* ``symbols``, ``pairs`` and ``lengths`` hold little-endian unsigned 32-bit integers:
  the compressed sequence, two symbols per rule, and each rule's expansion length.
  Symbols from ``first_rule`` on are rules.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructField, StructType

from recordlake.llm.tokens import gather_runs, share_vocabulary, worker_tokenizer

#: Bits of the hashes by which pairs are looked up.
HASH_BITS = 18
#: Bytes of text encoded together; a worker also holds a shard and the arrays that compress it.
BYTES_AT_ONCE = 4_000_000
#: Bytes of text that one task sorts and encodes, as Spark hands over thousands of rows together, however long.
BYTES_PER_TASK = 16_000_000
#: Shards that one task decodes, for the same reason.
SHARDS_PER_TASK = 4


@dataclass
class Grammar:
    """Symbols of all documents in order, where each document's end, and the rules."""

    symbols: np.ndarray
    ends: np.ndarray
    pairs: np.ndarray
    lengths: np.ndarray
    first_rule: int


def _hashes(pairs: np.ndarray) -> np.ndarray:
    return (pairs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - HASH_BITS)).view(np.int64)


def _find_pairs(keys: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``keys`` that are among ``found`` (ascending, distinct), and where they stand in it.

    One table holds a pair for each hash.  Pairs whose hash another one took are searched
    for among the keys that met that other one.
    """
    table, own = np.zeros(1 << HASH_BITS, np.int32), _hashes(found)
    table[own] = np.arange(len(found))
    at = table.take(_hashes(keys))
    is_hit = found.take(at) == keys
    hidden = np.flatnonzero(table[own] != np.arange(len(found)))
    if len(hidden):
        hides = np.zeros(len(found), bool)
        hides[table[own[hidden]]] = True
        places = np.flatnonzero(hides.take(at) & ~is_hit)
        there = hidden[np.minimum(np.searchsorted(found[hidden], keys[places]), len(hidden) - 1)]
        at[places], is_hit[places] = there, found[there] == keys[places]
    hits = np.flatnonzero(is_hit)
    return hits, at[hits]


def compress(ids: np.ndarray, ends: np.ndarray, rounds: int = 6, least_count: int = 16, rules_per_round: int = 8192) -> Grammar:
    """Replace frequent pairs in ``ids``; ``ends`` are the document ends.

    Each round takes the ``rules_per_round`` most frequent pairs that occur at least
    ``least_count`` times and replaces them from left to right.  It stops early when no
    pair is that frequent.
    """
    first_rule = int(ids.max(initial=0)) + 1
    symbols, ends = ids.astype(np.uint32), ends.astype(np.int64)
    pairs, lengths = np.zeros((0, 2), np.uint32), np.zeros(0, np.uint32)
    for _ in range(rounds):
        if len(symbols) < 2:
            break
        keys = symbols[:-1].astype(np.uint64) << np.uint64(32) | symbols[1:]
        inner = ends[:-1][(ends[:-1] > 0) & (ends[:-1] < len(symbols))]
        keys[inner - 1] = np.iinfo(np.uint64).max  # across documents
        ordered = np.sort(keys)
        starts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
        counts = np.diff(starts, append=len(ordered))
        often = (counts >= least_count) & (ordered[starts] != np.iinfo(np.uint64).max)
        found, counts = ordered[starts[often]], counts[often]
        if not len(found):
            break
        if len(found) > rules_per_round:
            found = np.sort(found[np.argsort(-counts, kind="stable")[:rules_per_round]])
        hits, rules = _find_pairs(keys, found)
        # Of neighbouring hits, which share a symbol, the first, third, ... are replaced.
        begins = np.flatnonzero(np.concatenate(([True], np.diff(hits) != 1)))
        odd = (hits - np.repeat(hits[begins], np.diff(begins, append=len(hits)))) & 1 == 1
        hits, rules = hits[~odd], rules[~odd]
        new = np.stack([found >> np.uint64(32), found & np.uint64(0xFFFFFFFF)], axis=1).astype(np.uint32)
        symbols[hits] = (first_rule + len(pairs) + rules).astype(np.uint32)
        stay = np.ones(len(symbols), bool)
        stay[hits + 1] = False
        ends = ends - np.searchsorted(hits + 1, ends)
        symbols = symbols[stay]
        known = np.concatenate([np.ones(first_rule, np.uint32), lengths])
        pairs, lengths = np.concatenate([pairs, new]), np.concatenate([lengths, known[new].sum(axis=1, dtype=np.uint32)])
    return Grammar(symbols, ends, pairs, lengths, first_rule)


def expand(symbols: np.ndarray, pairs: np.ndarray, lengths: np.ndarray, first_rule: int) -> np.ndarray:
    """Token ids of ``symbols``; only the rules they use are followed."""
    while len(symbols) and symbols.max() >= first_rule:
        is_rule = symbols >= first_rule
        places = np.cumsum(is_rule + 1) - is_rule - 1
        out = np.empty(len(symbols) + int(is_rule.sum()), np.uint32)
        out[places[~is_rule]] = symbols[~is_rule]
        both = pairs[symbols[is_rule] - first_rule]
        out[places[is_rule]], out[places[is_rule] + 1] = both[:, 0], both[:, 1]
        symbols = out
    return symbols


def write_token_shards(
    docs: DataFrame, path: str, vocabulary: str | None = None, ids_per_shard: int = 1_000_000, rows_per_task: int = 20_000, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every whole text, append the end id, and write compressed shards in ascending id order.

    A null text counts as empty.  Null ids come first; rows with equal ids follow each
    other in any order.  An empty table gives an empty shard table.
    """
    shared = share_vocabulary(docs.sparkSession, vocabulary)
    fields = "task int, part int, n_ids long, symbol_ends binary, symbols binary, pairs binary, lengths binary, first_rule long"
    out = StructType([*StructType.fromDDL(fields), StructField("doc_ids", ArrayType(docs.schema[id_col].dataType))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, words, task, part = to_arrow_schema(out), worker_tokenizer(shared), TaskContext.get().partitionId(), 0
        keys, texts, n_ids = [], [], 0

        def shard() -> pa.RecordBatch:
            ends = np.cumsum([len(t) // 4 for t in texts])
            g = compress(np.frombuffer(b"".join(texts), "<u4"), ends)
            row = (task, part, int(ends[-1]), g.ends.astype("<u4").tobytes(), g.symbols.tobytes(), g.pairs.tobytes(), g.lengths.tobytes(), g.first_rule, list(keys))
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema)], schema=schema)

        for batch in batches:
            for key, ids in zip(batch.column(0).to_pylist(), words.encode(batch.column(1), BYTES_AT_ONCE)):
                keys.append(key)
                texts.append(ids)
                n_ids += len(ids) // 4
                if n_ids >= ids_per_shard:
                    yield shard()
                    part, n_ids = part + 1, 0
                    keys.clear()
                    texts.clear()
        if keys:
            yield shard()

    n_rows, n_bytes = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length(text_col)), F.lit(0))).first()
    tasks = max(1, math.ceil(n_rows / rows_per_task), math.ceil(n_bytes / BYTES_PER_TASK))
    ordered = docs.select(id_col, text_col).repartitionByRange(tasks, F.col(id_col)).sortWithinPartitions(id_col)
    ordered.mapInArrow(run, out).write.mode("errorifexists").parquet(path)


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """The shard table at ``path``."""
    return spark.read.parquet(path)


def shard_starts(shards: DataFrame) -> DataFrame:
    """``first_id`` of each shard: the number of ids in all earlier shards."""
    before = Window.orderBy("task", "part").rowsBetween(Window.unboundedPreceding, -1)
    return shards.select("task", "part", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("first_id"))


def decode_documents(shards: DataFrame, with_ids: bool = False) -> DataFrame:
    """Every document of the shards: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and, if asked for, ``ids``.

    Shards are dealt over tasks in small numbers, so that none holds many of them in memory.
    """
    fields = "task int, part int, start long, n_tokens long, ids_crc32 long" + ", ids binary" * with_ids
    out = StructType([StructField("doc_id", shards.schema["doc_ids"].dataType.elementType), *StructType.fromDDL(fields)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(out)
        for batch in batches:
            for row in range(batch.num_rows):
                task, part, first_rule, *parts = (batch.column(i)[row] for i in range(batch.num_columns))
                ends, symbols, pairs, lengths = (np.frombuffer(p.as_buffer(), "<u4") for p in parts[:4])
                first_rule = first_rule.as_py()
                # Every rule is followed once; the symbols then copy what it stands for.
                rules = np.arange(first_rule, first_rule + len(lengths), dtype=np.uint32)
                known = np.concatenate([np.arange(first_rule, dtype=np.uint32), expand(rules, pairs.reshape(-1, 2), lengths, first_rule)])
                known_ends = np.cumsum(np.concatenate([np.ones(first_rule, np.int64), lengths]))
                ids, symbol_stops = gather_runs(known, known_ends, symbols)
                stops = symbol_stops[ends.astype(np.int64) - 1]
                starts = np.concatenate(([0], stops[:-1]))
                texts = [ids[a:b].tobytes() for a, b in zip(starts, stops)]
                shard = [pa.repeat(task, len(ends)), pa.repeat(part, len(ends))]
                columns = [parts[4].values, *shard, starts, stops - starts, [zlib.crc32(t) for t in texts], *[texts] * with_ids]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) if not isinstance(c, pa.Array) else c.cast(f.type) for c, f in zip(columns, schema)], schema=schema)

    columns = ["task", "part", "first_rule", "symbol_ends", "symbols", "pairs", "lengths", "doc_ids"]
    tasks = max(1, math.ceil(shards.count() / SHARDS_PER_TASK))
    decoded = shards.select(*columns).repartition(tasks, "task", "part").mapInArrow(run, out).join(shard_starts(shards), ["task", "part"])
    return decoded.withColumn("start", F.col("start") + F.col("first_id")).drop("task", "part", "first_id")
