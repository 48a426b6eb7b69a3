"""Language identification by known words, backing off to character n-grams.

The model holds, for each language, the log frequency of its frequent words and
of the character n-grams of all its words.  A word of the model scores by its
frequency.  An unseen word scores by its longest n-grams that the model knows:
five characters first, then four, down to one.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordlake.llm.texts import map_texts

LETTER_RUNS = re.compile(r"[^\W\d_]+")
LONGEST_GRAM = 5
#: Words scored by one task before it starts a new cache.
CACHED_WORDS = 200_000
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Languages, and for words (order 0) and n-grams (orders 1 to 5) a row of log frequencies by language."""

    languages: list[str]
    entries: list[dict[str, int]]
    scores: np.ndarray


def _grams(word: str, n: int) -> list[str]:
    padded = f" {word} "
    return [padded[i : i + n] for i in range(len(padded) - n + 1)]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and n-grams of a batch, counted by language."""
    for batch in batches:
        words: dict[str, Counter] = defaultdict(Counter)
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            words[lang].update(LETTER_RUNS.findall(text.as_py().lower()))
        for lang, counts in words.items():
            found = Counter({(0, w): n for w, n in counts.items()})
            for word, times in counts.items():
                for n in range(1, LONGEST_GRAM + 1):
                    for gram in _grams(word, n):
                        found[n, gram] += times
            keys = list(found)
            yield pa.RecordBatch.from_pydict(
                {"lang": [lang] * len(keys), "size": pa.array([k[0] for k in keys], pa.int32()), "entry": [k[1] for k in keys], "n": list(found.values())}
            )


def train_language_model(
    labelled: DataFrame, rows_per_language: int = 5_000, most_entries: int = 50_000
) -> LanguageModel:
    """Fit the model on texts with a known language (columns ``lang`` and ``text``).

    The fit reads about ``rows_per_language`` texts of each language, chosen by a
    hash of the text.  An entry is kept if it makes up at least one part in
    ``most_entries`` of its kind in a language, so the model's size has a bound.
    Rows without a language or text are left out; without any, the model is empty.
    """
    known = labelled.select("lang", "text").where("lang is not null and text is not null")
    rows = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not rows:
        return LanguageModel([], [{} for _ in range(LONGEST_GRAM + 1)], np.zeros((1, 0)))
    share = F.create_map(*(F.lit(x) for lang, n in rows.items() for x in (lang, min(1.0, rows_per_language / n))))
    chosen = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < 1_000_000 * share[F.col("lang")])
    counts = chosen.mapInArrow(_count, "lang string, size int, entry string, n long").groupBy("lang", "size", "entry").agg(F.sum("n").alias("n"))
    counts = counts.persist()
    totals = {(r["lang"], r["size"]): r["n"] for r in counts.groupBy("lang", "size").agg(F.sum("n").alias("n")).collect()}
    least = F.create_map(*(F.lit(x) for (lang, size), n in totals.items() for x in (f"{size} {lang}", max(2.0, n / most_entries))))
    kept = counts.where(F.col("n") >= least[F.concat_ws(" ", "size", "lang")]).collect()
    counts.unpersist()
    languages = sorted(rows)
    column = {lang: i for i, lang in enumerate(languages)}
    entries: list[dict[str, int]] = [{} for _ in range(LONGEST_GRAM + 1)]
    n_rows = 1  # row 0: no evidence
    for r in kept:
        if r["entry"] not in entries[r["size"]]:
            entries[r["size"]][r["entry"]] = n_rows
            n_rows += 1
    total = np.array([[totals.get((lang, size), 0) + 1.0 for lang in languages] for size in range(LONGEST_GRAM + 1)])
    scores = np.zeros((n_rows, len(languages)))
    for size, rows_of in enumerate(entries):
        scores[list(rows_of.values())] = np.log(0.5 / total[size])
    for r in kept:
        scores[entries[r["size"]][r["entry"]], column[r["lang"]]] = np.log(r["n"] / total[r["size"], column[r["lang"]]])
    return LanguageModel(languages, entries, scores)


def _word_scores(model: LanguageModel, word: str) -> np.ndarray:
    if word in model.entries[0]:
        return model.scores[model.entries[0][word]]
    for n in range(LONGEST_GRAM, 0, -1):
        rows = [model.entries[n][g] for g in _grams(word, n) if g in model.entries[n] and g != " "]
        if rows:
            return model.scores[rows].mean(axis=0)
    return model.scores[0]


def identify_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Language of every whole text: ``lang_pred`` and its probability ``score``.

    A null text, one without any letter, or an empty model gives ``und`` with score
    0.  Letters the model has never seen leave all languages equal; the first one
    in alphabetical order is returned then.  Repeated rows give repeated results.
    """
    # Plain values, as executors need not have this package to read them.
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.entries, model.scores))

    def start():
        m = LanguageModel(*shared.value)
        rows: dict[str, int] = {}
        table = np.zeros((CACHED_WORDS + 1, len(m.languages)))

        def row(word: str) -> int:
            if word not in rows:
                table[len(rows)] = _word_scores(m, word)
                rows[word] = len(rows)
            return rows[word]

        def of_text(text: bytes | None) -> tuple:
            if text is None or not m.languages:
                return UNKNOWN, 0.0
            words = LETTER_RUNS.findall(text.decode("utf-8", "replace").lower())
            if not any(c.isalpha() for w in words for c in w):
                return UNKNOWN, 0.0
            total = np.zeros(len(m.languages))
            for i in range(0, len(words), CACHED_WORDS // 2):
                part = words[i : i + CACHED_WORDS // 2]
                if len(rows) + len(part) > CACHED_WORDS:
                    rows.clear()
                known = list(map(rows.get, part))
                if None in known:
                    known = [row(w) for w in part]
                total += table[known].sum(axis=0)
            best = int(total.argmax())
            return m.languages[best], float(1 / np.exp(total - total[best]).sum())

        return of_text

    return map_texts(docs, "lang_pred string, score double", start, id_col, text_col)
