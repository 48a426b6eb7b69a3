"""The best-matching documents for each of a set of query texts.

Documents are scored by the terms they share with a query, rare terms more and repeats
less, long documents less.  A task turns its documents into lists of places by term and
goes through a query's terms one by one, the rarest first.  A document gets a running
score when it holds a term.  Once all terms left together cannot lift a new document to
the k-th best score so far, no new scores are opened; those there are completed exactly.
Each task sends its k best documents for each query, and the best of them are the result.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from recordlake.llm.texts import words_of

MOST_RESULTS = 10
#: Bytes of query text that are searched for in one pass over the documents.
QUERY_BYTES = 4_000_000
#: Places of terms that a task holds before it scores their documents.
PLACES_AT_ONCE = 2_000_000
#: Share of a document's length in what its term counts are held against, in percent.
LENGTH_SHARE = 90


def count_terms(docs: DataFrame, numbers: Broadcast, text_col: str = "text") -> tuple[np.ndarray, int, int]:
    """Documents that hold each numbered term, documents with any term, and all their terms with repeats."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = numbers.value
        counts = np.zeros(len(known) + 2, np.int64)
        for batch in batches:
            for text in batch.column(0).cast(pa.large_binary()):
                words = words_of(text.as_py() or b"")
                if words:
                    counts[[known[w] for w in known.keys() & set(words)]] += 1
                    counts[-2:] += 1, len(words)
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(counts[at])], ["term", "n"])

    found = docs.select(text_col).mapInArrow(run, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(numbers.value) + 2, np.int64)
    counts[found.column("term").to_numpy()] = found.column("n").to_numpy()
    return counts[:-2], int(counts[-2]), int(counts[-1])


def term_weights(frequencies: np.ndarray, n_docs: int) -> np.ndarray:
    """A thousand times the logarithm of how rare each term is, rounded down."""
    return np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in frequencies], np.int64)


def best_of(gains: list[tuple[np.ndarray, np.ndarray]], n_docs: int, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents that can be among the ``k`` best, and their scores.

    ``gains`` has for each term, rarest first, the documents that hold it (each once) and
    what it adds to their scores.  ``least`` is a score that ``k`` documents are known to reach.
    """
    scores, opening = np.zeros(n_docs, np.int64), True
    left = np.cumsum([int(gain.max()) for _, gain in gains][::-1])[::-1]
    for (docs, gain), most in zip(gains, left):
        if opening and most < scores.max() and n_docs >= k:
            least = max(least, int(np.partition(scores, n_docs - k)[n_docs - k]))
        if opening and most < least:
            opening = False
        if not opening:
            opened = scores[docs] > 0
            docs, gain = docs[opened], gain[opened]
        scores[docs] += gain
    best = np.flatnonzero(scores >= max(least, 1))
    if len(best) > k:
        best = best[scores[best] >= np.partition(scores[best], len(best) - k)[len(best) - k]]
    return best, scores[best]


class TermLists:
    """Documents of a task by term, for the terms of the queries only."""

    def __init__(self, weights: np.ndarray, n_docs: int, n_terms: int):
        self.weights, self.n_docs, self.n_terms = weights, n_docs, n_terms
        self.clear()

    def clear(self) -> None:
        self.ids, self.lengths, self.sizes, self.terms, self.counts = [], [], [], [], []

    def add(self, doc_id, words: list[bytes], numbers: dict[bytes, int]) -> None:
        counts = Counter(words)
        shared = numbers.keys() & counts.keys()
        if shared:
            self.ids.append(doc_id)
            self.lengths.append(len(words))
            self.sizes.append(len(shared))
            self.terms.extend(map(numbers.__getitem__, shared))
            self.counts.extend(map(counts.__getitem__, shared))

    def by_term(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Documents and gains in the order of terms, and where each term's begin."""
        terms, counts = np.array(self.terms, np.int64), np.array(self.counts, np.int64)
        docs = np.repeat(np.arange(len(self.ids)), self.sizes)
        lengths = [100 - LENGTH_SHARE + LENGTH_SHARE * n * self.n_docs // self.n_terms for n in self.lengths]
        gains = self.weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * np.array(lengths, np.int64)[docs]))
        order = np.argsort(terms, kind="stable")
        return docs[order], gains[order], np.searchsorted(terms[order], np.arange(len(self.weights) + 1))


def _search_once(docs: DataFrame, queries: DataFrame, k: int, id_col: str, text_col: str) -> DataFrame:
    """The ``k`` best documents of each task for every query; ``queries`` (``id``, ``text``) is small."""
    found = queries.toArrow().combine_chunks()
    terms_of: dict = {}
    for query, text in zip(found.column("id").to_pylist(), found.column("text").cast(pa.large_binary())):
        terms_of.setdefault(query, set()).update(words_of(text.as_py() or b""))
    context = docs.sparkSession.sparkContext
    numbers = context.broadcast({w: i for i, w in enumerate(sorted(set().union(*terms_of.values())))})
    frequencies, n_docs, n_terms = count_terms(docs, numbers, text_col)
    weights = term_weights(frequencies, n_docs)
    rarest_first = [sorted((numbers.value[w] for w in terms), key=lambda t: (frequencies[t], t)) for terms in terms_of.values()]
    shared = context.broadcast((list(terms_of), rarest_first, weights, n_docs, n_terms))
    out = StructType([StructField("query", queries.schema["id"].dataType), StructField("doc", docs.schema[id_col].dataType), *StructType.fromDDL("score long")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, terms_of_queries, *statistics = shared.value
        lists, best, schema = TermLists(*statistics), [[] for _ in names], to_arrow_schema(out)

        def score() -> None:
            docs_of, gains, starts = lists.by_term()
            for terms, top in zip(terms_of_queries, best):
                held = [slice(starts[t], starts[t + 1]) for t in terms if starts[t] < starts[t + 1]]
                if held:
                    at, scores = best_of([(docs_of[s], gains[s]) for s in held], len(lists.ids), k, -top[-1][0] if len(top) == k else 0)
                    made = [(-s, lists.ids[i] is None, lists.ids[i]) for i, s in zip(at.tolist(), scores.tolist())]
                    top[:] = heapq.nsmallest(k, top + made)
            lists.clear()

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.large_binary())):
                lists.add(doc_id, words_of(text.as_py() or b""), numbers.value)
                if len(lists.terms) >= PLACES_AT_ONCE:
                    score()
        if lists.ids:
            score()
        rows = [(name, doc, -score) for name, top in zip(names, best) for score, _, doc in top]
        columns = zip(*rows) if rows else [[]] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return docs.select(id_col, text_col).mapInArrow(run, out)


def search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = MOST_RESULTS,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "item_id",
    query_text_col: str = "text",
) -> DataFrame:
    """The ``k`` highest-scoring documents of each query: the query's id, ``rank`` from 1, the document's id and ``score``.

    Equal scores go to the lesser document id, null last.  A document that shares no
    weighty term with a query is no result.  Rows of ``queries`` with one id are one query
    with the terms of all its texts; each row of ``docs`` is a document.  Null and empty
    texts have no terms, and an empty table on either side gives no rows.  Queries are
    taken in blocks of about ``QUERY_BYTES``.
    """
    asked = queries.select(F.col(query_id_col).alias("id"), F.col(query_text_col).alias("text"))
    blocks = (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES + 1
    found = [_search_once(docs, asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == i), k, id_col, text_col) for i in range(blocks)]
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc"))
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("query").alias(query_id_col), "rank", F.col("doc").alias(id_col), "score")
