"""Document quality: a text classifier's evidence combined with how good its site is.

A logistic regression on words and a few counts judges each text alone.  Its
probabilities are then added up by host and by path.  A site's share of good texts is
shrunk towards that of the level above, by as much as the levels below really differ:
paths towards their host, hosts towards the whole table.  A text's final probability
shifts its own odds by how its site compares with the whole.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordlake.llm.quality_rules import TextFacts
from recordlake.llm.texts import words_of
from recordlake.session import ensure_checkpoint_dir

WORD_BUCKETS = 1 << 18
#: Counts per word that describe a text, each sorted into steps of these limits.
FACTS = ("n_symbols", "n_dup_lines", "n_repeat_words", "n_capital_words", "n_unlettered", "word_chars")
LIMITS = np.array([0.002, 0.01, 0.03, 0.1, 0.2, 0.35, 0.5, 0.8, 1.2, 3, 4, 5, 6, 8, 12])
#: Sites whose shares are sent to every task.
SENT_SITES = 50_000
N_FEATURES = WORD_BUCKETS + (len(FACTS) + 1) * (len(LIMITS) + 1)


def text_features(text: bytes) -> np.ndarray:
    """Numbers of the features a text has: hashed words, steps of its counts and of its length."""
    words = {zlib.crc32(w) & (WORD_BUCKETS - 1) for w in words_of(text)}
    facts = TextFacts(text)
    n = max(1, len(facts.words))
    rates = [getattr(facts, name) / n for name in FACTS] + [np.log10(n)]
    steps = np.searchsorted(LIMITS, rates, "right") + np.arange(len(rates)) * (len(LIMITS) + 1)
    return np.concatenate((np.fromiter(words, np.int32, len(words)), WORD_BUCKETS + steps.astype(np.int32)))


@dataclass
class QualityModel:
    weights: np.ndarray
    intercept: float

    def probability(self, text: bytes) -> float:
        """Chance that a text is good, judged by the text alone."""
        return float(1 / (1 + np.exp(-np.clip(self.intercept + self.weights[text_features(text)].sum(), -30, 30))))


def fit_weights(rows: list[np.ndarray], good: np.ndarray, steps: int = 80, rate: float = 0.1, penalty: float = 2.0, least_rows: int = 3) -> QualityModel:
    """Logistic regression by Adam over all rows at once; features seen in fewer than ``least_rows`` rows get no weight."""
    if not len(rows) or good.min() == good.max():
        return QualityModel(np.zeros(N_FEATURES, np.float32), 5.0 if not len(rows) or good.min() else -5.0)
    columns = np.concatenate(rows)
    seen = np.bincount(columns, minlength=N_FEATURES) >= least_rows
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])[seen[columns]]
    numbers = np.cumsum(seen) - 1
    columns = numbers[columns[seen[columns]]]
    w, b = np.zeros(int(seen.sum())), float(np.log(good.mean() / (1 - good.mean())))
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        logit = b + np.bincount(row, w[columns], len(rows))
        error = 1 / (1 + np.exp(-np.clip(logit, -30, 30))) - good
        gradient = np.bincount(columns, error[row], len(w)) + penalty * w
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        b -= 0.5 * error.mean()
    weights = np.zeros(N_FEATURES, np.float32)
    weights[seen] = w
    return QualityModel(weights, b)


def train_quality_model(labelled: DataFrame, most_rows: int = 12_000, text_col: str = "text", good_col: str = "good") -> QualityModel:
    """Fit on texts with a boolean label.

    The fit reads about ``most_rows`` labelled texts, chosen by a hash of the text.  Rows
    without a label are left out and a null text counts as empty.  With no labels, or
    labels of one kind only, every text gets that kind (good if there is none).
    """
    known = labelled.select(F.col(good_col).alias("good"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).where("good is not null")
    share = min(1.0, most_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1_000_000 * share))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [text_features(t.as_py()).tobytes() for t in batch.column(1).cast(pa.large_binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(made, pa.binary())], ["good", "features"])

    rows = chosen.mapInArrow(run, "good boolean, features binary").toArrow()
    features = [np.frombuffer(f.as_py(), np.int32) for f in rows.column("features")]
    return fit_weights(features, np.array(rows.column("good").to_pylist(), float))


def text_quality(model: QualityModel, docs: DataFrame, text_col: str = "text") -> Column:
    """Chance that each text is good, judged by the text alone; a null text counts as empty."""
    # Plain values, as executors need not have this package to read them.
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.intercept))

    @F.arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        own = QualityModel(*shared.value)
        return pa.array([own.probability(t.as_py()) for t in texts.cast(pa.large_binary())], pa.float64())

    return probability(F.coalesce(F.col(text_col), F.lit("")))


def _strength(groups: DataFrame, above: Column) -> float:
    """Texts that the level above counts for: many if the groups differ no more than chance explains.

    ``groups`` has the sum ``s`` and number ``n`` of each group; ``above`` is the share expected of it.
    """
    r = groups.select(
        F.sum("n").alias("n"),
        F.sum(F.col("n") * F.pow(F.col("s") / F.col("n") - above, 2)).alias("spread"),
        F.sum(F.lit(1.0)).alias("k"),
        F.avg(above * (1 - above)).alias("chance"),
    ).first()
    if not r["n"] or not r["chance"]:
        return 100.0
    between = max((r["spread"] - r["k"] * r["chance"]) / r["n"], r["chance"] / 10_000)
    return max(1.0, r["chance"] / between - 1)


def site_shares(scored: DataFrame) -> tuple[DataFrame, float]:
    """Posterior share of good texts by ``host`` and ``path``, and the share of the whole table.

    ``scored`` has a row for each text with ``host``, ``path`` and its probability ``p``.  A
    null host or path is a site of its own.  ``scored`` is read once.
    """
    ensure_checkpoint_dir(scored.sparkSession)
    paths = scored.groupBy("host", "path").agg(F.sum("p").alias("s"), F.count("*").alias("n")).checkpoint()
    total = paths.agg(F.sum("s"), F.sum("n")).first()
    overall = min(max(total[0] / total[1], 1e-4), 1 - 1e-4) if total[1] else 0.5
    hosts = paths.groupBy("host").agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
    m = _strength(hosts, F.lit(overall))
    hosts = hosts.select(F.col("host").alias("of_host"), ((F.col("s") + m * overall) / (F.col("n") + m)).alias("host_share"))
    paths = paths.join(hosts, F.col("host").eqNullSafe(F.col("of_host"))).drop("of_host")
    m = _strength(paths, F.col("host_share"))
    return paths.select("host", "path", "n", "host_share", ((F.col("s") + m * F.col("host_share")) / (F.col("n") + m)).alias("path_share")), overall


def with_posterior(scored: DataFrame, sites: DataFrame, overall: float) -> DataFrame:
    """``scored`` with the shares of its site and the ``posterior`` chance that each text is good.

    The ``SENT_SITES`` sites with most texts go to every task, so their texts stay where
    they are; only texts of further sites are shuffled.
    """
    keys = sites.select(F.col("host").alias("of_host"), F.col("path").alias("of_path"), "n", "host_share", "path_share")
    keys = keys.orderBy(F.desc("n"), "of_host", "of_path").drop("n")
    same_site = F.col("host").eqNullSafe(F.col("of_host")) & F.col("path").eqNullSafe(F.col("of_path"))
    frequent = F.broadcast(keys.limit(SENT_SITES))
    at_site = scored.join(frequent, same_site)
    if sites.count() > SENT_SITES:
        at_site = at_site.unionByName(scored.join(frequent, same_site, "left_anti").join(keys.offset(SENT_SITES), same_site))
    odds = lambda p: F.log(F.greatest(p, F.lit(1e-9)) / F.greatest(1 - p, F.lit(1e-9)))
    logit = odds(F.col("p")) + odds(F.col("path_share")) - odds(F.lit(overall))
    return at_site.drop("of_host", "of_path").withColumn("posterior", 1 / (1 + F.exp(-logit)))


def keep_good_texts(docs: DataFrame, model: QualityModel, host_col: str, path_col: str, text_col: str = "text", least: float = 0.5) -> DataFrame:
    """Rows of ``docs``, all columns kept, whose posterior is at least ``least``.

    Texts are scored twice, for the shares of their sites and for their own verdict, so
    that they need not be shuffled.
    """
    host, path = F.col(host_col), F.col(path_col)
    sites, overall = site_shares(docs.select(host.alias("host"), path.alias("path"), text_quality(model, docs, text_col).alias("p")))
    whole = docs.select(F.struct(*docs.columns).alias("row"), host.alias("host"), path.alias("path"), text_quality(model, docs, text_col).alias("p"))
    return with_posterior(whole, sites, overall).where(F.col("posterior") >= least).select("row.*")
