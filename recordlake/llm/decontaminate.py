"""Benchmark passages in training texts, found through an FM-index of each shard of texts.

A benchmark item is searched by its windows of ten consecutive words; an item with fewer
words is one window.  Every batch of texts is a shard with an index of its own, so
nothing is shuffled.  The index leaves out words between which no window can lie: those
outside runs of benchmark words as long as the shortest window.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from recordlake.llm.fm_index import FMIndex
from recordlake.llm.texts import WORD_BYTES, words_of
from recordlake.session import ensure_checkpoint_dir

WINDOW_WORDS = 10
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


@dataclass
class Windows:
    """Distinct windows by length, as rows of word numbers from 1, with the items of each."""

    words: dict[bytes, int]
    rows: dict[int, np.ndarray]
    items: dict[int, list[list[str]]]


def benchmark_windows(items: list[tuple[str, bytes | None]], window_words: int = WINDOW_WORDS) -> Windows:
    """Windows of (item id, text) pairs."""
    words: dict[bytes, int] = {}
    found: dict[int, dict[tuple[int, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        numbers = [words.setdefault(w, len(words) + 1) for w in words_of(text or b"")]
        size = min(window_words, len(numbers))
        for i in range(len(numbers) - size + 1 if size else 0):
            found[size][tuple(numbers[i : i + size])].add(item)
    return Windows(words, {n: np.array(list(w)) for n, w in found.items()}, {n: [sorted(i) for i in w.values()] for n, w in found.items()})


@dataclass
class Found:
    """Of one text: its number of words, merged hit runs [first, last] and items with a window in it."""

    n_words: int
    spans: list[tuple[int, int]]
    items: set[str]


def search_texts(texts: Iterator[bytes | None], windows: Windows) -> list[Found]:
    """Index the texts as one shard and look up every window."""
    numbers = []
    for text in texts:
        words = words_of(text or b"")
        numbers.append(np.fromiter(map(windows.words.get, words, repeat(0)), np.int32, len(words)))
    out = [Found(len(n), [], set()) for n in numbers]
    if not windows.rows:
        return out
    starts = np.cumsum([0] + [len(n) + 1 for n in numbers])  # a 0 ends each text
    line = np.concatenate([np.concatenate((n, np.zeros(1, np.int32))) for n in numbers])
    gaps = np.flatnonzero(line == 0)
    run_starts = np.concatenate(([0], gaps[:-1] + 1))
    long_enough = gaps - run_starts >= min(windows.rows)
    if not long_enough.any():
        return out
    # Kept runs, each with the gap behind it; a gap's symbol is one above all words.
    sizes = gaps[long_enough] - run_starts[long_enough] + 1
    at = np.arange(sizes.sum()) + np.repeat(run_starts[long_enough] - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes)
    index = FMIndex(np.where(line[at] == 0, len(windows.words) + 1, line[at]))
    change = np.zeros(len(line) + 1, np.int64)
    for size, rows in windows.rows.items():
        low, high = index.search(rows)
        hit = np.flatnonzero(high > low)
        counts = (high - low)[hit]
        suffixes = np.arange(counts.sum()) + np.repeat(low[hit] - np.concatenate(([0], np.cumsum(counts)[:-1])), counts)
        places = at[index.locate(suffixes.astype(np.int64))]
        np.add.at(change, places, 1)
        np.add.at(change, places + size, -1)
        pairs = np.unique(np.stack((np.searchsorted(starts, places, "right") - 1, np.repeat(hit, counts))), axis=1)
        for text, window in pairs.T.tolist():
            out[text].items.update(windows.items[size][window])
    covered = np.concatenate(([0], np.cumsum(change) > 0, [0])).astype(np.int8)
    edges = np.diff(covered)
    for first, end in zip(np.flatnonzero(edges == 1).tolist(), np.flatnonzero(edges == -1).tolist()):
        text = int(np.searchsorted(starts, first, "right")) - 1
        out[text].spans.append((first - int(starts[text]), end - 1 - int(starts[text])))
    return out


def _blocks(benchmark: DataFrame, most_bytes: int, item_col: str, text_col: str) -> Iterator[tuple[list[tuple[str, bytes]], bool]]:
    """The benchmark in blocks of about ``most_bytes``, the size that is sent to every task, and whether each is the last."""
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"), F.col(text_col).cast("binary").alias("text")).where("text is not null")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n = max(1, math.ceil(total / most_bytes))
    for k in range(n):
        yield [(r["item"], bytes(r["text"])) for r in items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == k).collect()], k == n - 1


#: What a pass over the texts adds to their rows.
FOUND = "n_words long, spans array<struct<first_word: long, last_word: long>>, items array<string>"


def _search_all(rows: DataFrame, text_at: int, blocks: Iterator[tuple[list[tuple[str, bytes]], bool]], cut: bool = False) -> DataFrame:
    """``rows`` and what ``FOUND`` says of their whole texts, which stand in column ``text_at``.

    Each block of the benchmark is one pass over the unchanged texts and adds to what was
    found before.  Passes are jobs of their own, so a worker holds one block at a time.
    If asked to, the last pass cuts what was found: a step of its own would need a second
    Python worker for every task.
    """
    width = len(rows.columns)
    out = StructType([*rows.schema, *StructType.fromDDL(FOUND)])
    for number, (block, last) in enumerate(blocks):
        windows = benchmark_windows(block)
        # Plain values, as executors need not have this package to read them.
        shared = rows.sparkSession.sparkContext.broadcast((windows.words, windows.rows, windows.items))

        def run(batches: Iterator[pa.RecordBatch], shared=shared, cut=cut and last) -> Iterator[pa.RecordBatch]:
            windows, schema = Windows(*shared.value), to_arrow_schema(out)
            for batch in batches:
                if not batch.num_rows:
                    continue
                found = search_texts((t.as_py() for t in batch.column(text_at).cast(pa.large_binary())), windows)
                spans, items = [f.spans for f in found], [f.items for f in found]
                if batch.num_columns > width:
                    spans = [merge_spans([(s["first_word"], s["last_word"]) for s in old] + new) for old, new in zip(batch.column(width + 1).to_pylist(), spans)]
                    items = [new.union(old) for old, new in zip(batch.column(width + 2).to_pylist(), items)]
                made = [[f.n_words for f in found], [[{"first_word": a, "last_word": b} for a, b in s] for s in spans], [sorted(i) for i in items]]
                made = [pa.array(c, f.type) for c, f in zip(made, list(schema)[width:])]
                columns = batch.columns[:width]
                if cut:
                    columns[text_at] = _cut_texts(columns[text_at], made[1])
                yield pa.RecordBatch.from_arrays([*columns, *made], schema=schema)

        if number:
            ensure_checkpoint_dir(rows.sparkSession)
            rows = rows.checkpoint()
        rows = rows.mapInArrow(run, out)
    return rows


def find_benchmark_text(
    docs: DataFrame, benchmark: DataFrame, most_bytes: int = 4_000_000, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """Where each whole text repeats benchmark items.

    Returns the id, ``n_words``, ``spans`` (merged runs of hit words as first and last word,
    from 0) and ``items`` (distinct ids as text, sorted).  A null text has no words; a null
    item text has no windows.  Repeated rows give repeated results.  A benchmark larger
    than ``most_bytes`` is searched in blocks, one pass each, with the same result.
    """
    texts = docs.select(F.col(id_col), F.col(text_col).alias(f"text of {id_col}"))
    return _search_all(texts, 1, _blocks(benchmark, most_bytes, item_col, item_text_col)).drop(f"text of {id_col}")


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans [first, last] joined where they overlap or touch."""
    merged: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if merged and first <= merged[-1][1] + 1:
            merged[-1] = (merged[-1][0], max(merged[-1][1], last))
        else:
            merged.append((first, last))
    return merged


def cut_words(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The text without the words of the spans and what stands between them."""
    words = [m.span() for m in _WORD.finditer(text.translate(WORD_BYTES))]
    kept, at = [], 0
    for first, last in spans:
        kept.append(text[at : words[first][0]])
        at = words[last][1]
    return b"".join([*kept, text[at:]])


def _cut_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """``texts`` without the words of their ``spans``; those without spans stay as they are."""
    hit = pc.greater(pc.list_value_length(spans), 0)
    runs = ([(s["first_word"], s["last_word"]) for s in of_text] for of_text in spans.filter(hit).to_pylist())
    left = [cut_words(t.as_py(), r) for t, r in zip(texts.filter(hit).cast(pa.large_binary()), runs)]
    return pc.replace_with_mask(texts, hit, pa.array(left, pa.large_binary()).cast(pa.large_string()).cast(texts.type))


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame, most_bytes: int = 4_000_000, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``docs`` with all their columns and every benchmark window cut out of the texts.

    Windows are judged on the whole text, not on what is left of it.  Texts without one,
    null and empty texts stay as they are, and no row is dropped.
    """
    # Numbered columns cannot clash with those that the search adds.
    rows = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))
    found = _search_all(rows, docs.columns.index(text_col), _blocks(benchmark, most_bytes, item_col, item_text_col), cut=True)
    return found.select(rows.columns).toDF(*docs.columns)
