"""Near-copies of texts by improved consistent weighted sampling over TF-IDF shingles.

A text is the weighted set of its shingles of five words.  A shingle weighs its count
times the mean inverse document frequency of its words, so frequent phrases say little
and a large group of copies does not make its own phrases worthless.  Two texts agree in
one sample with the probability of their weighted Jaccard similarity.  Texts that agree
in all samples of a band are compared in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from recordlake.llm.components import connected_components
from recordlake.llm.membership import may_be_among
from recordlake.llm.texts import words_of
from recordlake.session import ensure_checkpoint_dir, free_shuffles

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 15, 4
#: Document frequencies are counted by word hash; words that share a bucket add up.
FREQUENCY_BUCKETS = 1 << 20
CACHED_WORDS = 300_000
#: Passes that compare texts with leaders only; what they leave apart is searched exactly.
LEADER_PASSES = 2
#: Tasks over which the comparisons with one text are spread.
PARTS = 32
#: Share by which bounds on a similarity are loosened against rounding.
ROUNDING = 1e-3
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes:
    """64-bit hashes of words, looked up once each."""

    def __init__(self):
        self._known: dict[bytes, int] = {}

    def __call__(self, text: bytes) -> np.ndarray:
        import xxhash

        words, known = words_of(text), self._known
        if len(known) > CACHED_WORDS:
            known.clear()
        for w in {w for w in words if w not in known}:
            known[w] = xxhash.xxh3_64_intdigest(w)
        return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def count_documents(docs: DataFrame, text_col: str = "text", parts: Callable[[np.ndarray], np.ndarray] | None = None) -> tuple[np.ndarray, int]:
    """Texts that hold a word of each bucket, over the whole table, and the number of texts.

    ``parts`` makes other hashes of those of the words, to be counted instead.  Tasks add up their own texts first; what comes together has one row for each bucket.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts, n = WordHashes(), np.zeros(FREQUENCY_BUCKETS, np.int64), 0
        for batch in batches:
            for text in batch.column(0).cast(pa.large_binary()):
                n += 1
                if text.is_valid:
                    found = hashes(text.as_py())
                    counts[np.unique((parts(found) if parts else found) & np.uint64(FREQUENCY_BUCKETS - 1)).astype(np.int64)] += 1
        buckets = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(buckets, -1), pa.int32()), pa.array(np.append(counts[buckets], n))], ["bucket", "n"])

    table = docs.select(text_col).mapInArrow(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    buckets, counts = (table.column(c).to_numpy() for c in ("bucket", "n"))
    frequencies = np.zeros(FREQUENCY_BUCKETS, np.int64)
    frequencies[buckets[buckets >= 0]] = counts[buckets >= 0]
    return frequencies, int(counts[buckets < 0].sum())


def word_weights(frequencies: np.ndarray, n_texts: int) -> np.ndarray:
    """Damped inverse document frequency of each bucket, always above 1."""
    return np.sqrt(1 + np.log((1 + n_texts) / (1 + np.minimum(frequencies, n_texts)))).astype(np.float32)


def weighted_shingles(words: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of a text, ascending, and their weights; a shorter text is one shingle."""
    if not len(words):
        return words, np.zeros(0, np.float32)
    size = min(SHINGLE_WORDS, len(words))
    n = len(words) - size + 1
    of_word = weights[(words & np.uint64(FREQUENCY_BUCKETS - 1)).astype(np.int64)]
    hashes, weight = np.full(n, np.uint64(size)), np.zeros(n, np.float32)
    for i in range(size):
        hashes = (hashes ^ words[i : i + n]) * _MIX
        hashes ^= hashes >> np.uint64(29)
        weight += of_word[i : i + n]
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    first = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
    return hashes[first], np.add.reduceat(weight[order], first) / size


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Sum of the lesser weights over the sum of the greater ones."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = float(np.minimum(a[1][i], b[1][j]).sum())
    return shared / max(float(a[1].sum() + b[1].sum()) - shared, 1e-9)


class Sampler:
    """Improved consistent weighted sampling with one random table for all samples.

    Each sample needs two gamma-distributed numbers and a uniform one for each shingle.
    They are looked up by parts of the shingle's hash, mixed anew for each sample.
    """

    BITS = 12
    BLOCK = 2048

    def __init__(self, n_samples: int = BANDS * ROWS, seed: int = 7):
        random, size = np.random.default_rng(seed), 1 << self.BITS
        self.r = random.gamma(2, 1, size).astype(np.float32)
        self.log_c = np.log(random.gamma(2, 1, size)).astype(np.float32)
        self.beta = random.random(size, np.float32)
        self.salts = random.integers(1, 1 << 63, n_samples, np.uint64) | np.uint64(1)

    def bands(self, hashes: np.ndarray, weights: np.ndarray) -> list[int]:
        """One hash for each band of samples."""
        n, mask, log_w = len(self.salts), np.uint64((1 << self.BITS) - 1), np.log(weights)
        least, shingle, level = np.full(n, np.inf, np.float32), np.zeros(n, np.uint64), np.zeros(n, np.float32)
        for i in range(0, len(hashes), self.BLOCK):
            h = hashes[None, i : i + self.BLOCK] * self.salts[:, None]
            h ^= h >> np.uint64(32)
            r = self.r[h & mask]
            beta = self.beta[h >> np.uint64(12) & mask]
            t = np.floor(log_w[None, i : i + self.BLOCK] / r + beta)
            drawn = self.log_c[h >> np.uint64(24) & mask] - r * (t - beta + 1)
            best = drawn.argmin(axis=1)
            at = np.arange(n), best
            better = drawn[at] < least
            least = np.where(better, drawn[at], least)
            shingle = np.where(better, hashes[i + best], shingle)
            level = np.where(better, t[at], level)
        samples = _mixed(shingle + level.astype(np.int64).view(np.uint64) * _MIX).reshape(-1, ROWS)
        return reduce(lambda x, y: _mixed(x) + y, samples.T).view(np.int64).tolist()


def text_bands(docs: DataFrame, weights: Broadcast[np.ndarray], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each text ``digest`` (null without words) and ``bands`` of its weighted shingles."""
    out = StructType([StructField("id", docs.schema[id_col].dataType), *StructType.fromDDL("digest string, bands array<long>")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        hashes, sampler, schema = WordHashes(), Sampler(), to_arrow_schema(out)
        for batch in batches:
            digests, bands = [], []
            for text in batch.column(1).cast(pa.large_binary()):
                words = hashes(text.as_py() or b"")
                digests.append(xxhash.xxh3_128_hexdigest(words.tobytes()) if len(words) else None)
                bands.append(sampler.bands(*weighted_shingles(words, weights.value)) if len(words) else [])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(digests, schema.field(1).type), pa.array(bands, schema.field(2).type)], schema=schema)

    return docs.select(id_col, text_col).mapInArrow(run, out)


def similar_pairs(pairs: DataFrame, texts: DataFrame, weights: Broadcast[np.ndarray], similarity: float) -> DataFrame:
    """Those of ``pairs`` (a, b) whose texts (``id``, ``text``) are as similar as asked for."""
    # A third of all texts can be compared with one b, so b goes out in several copies.
    pairs = pairs.withColumn("part", F.pmod(F.xxhash64("a"), F.lit(PARTS)))
    others = pairs.select("b", "part").distinct().join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    both = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    both = both.join(others, ["b", "part"]).select("a", "b", "text_a", "text_b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, last, other = WordHashes(), None, None
        for batch in batches:
            keep = []
            for a, b in zip(*(batch.column(i).cast(pa.large_binary()) for i in (2, 3))):
                if (text := b.as_py()) != last:
                    last, other = text, weighted_shingles(hashes(text), weights.value)
                keep.append(weighted_jaccard(weighted_shingles(hashes(a.as_py()), weights.value), other) >= similarity)
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return both.mapInArrow(run, both.select("a", "b").schema)


def possible_pairs(texts: DataFrame, weights: Broadcast[np.ndarray], similarity: float) -> DataFrame:
    """Pairs (a, b) of different components among ``texts`` (``id``, ``component``, ``text``): all that can be as similar as asked for.

    With the shingles of all texts in one order, rare ones first, take the first shingle
    that two texts share.  What they share weighs no more than the rest of either text
    from there on.  So only shingles with enough weight behind them are looked up, and
    texts that have a frequent passage in common do not meet for it alone.
    """
    least = similarity * (1 - ROUNDING)
    frequencies = texts.sparkSession.sparkContext.broadcast(count_documents(texts, parts=lambda words: weighted_shingles(words, weights.value)[0])[0])
    out = StructType([StructField("a", texts.schema["id"].dataType), StructField("component", texts.schema["id"].dataType), *StructType.fromDDL("shingle long, rest double, total double")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, schema = WordHashes(), to_arrow_schema(out)
        for batch in batches:
            for i, text in enumerate(batch.column(2).cast(pa.large_binary())):
                shingles, weight = weighted_shingles(hashes(text.as_py()), weights.value)
                order = np.argsort(frequencies.value[(shingles & np.uint64(FREQUENCY_BUCKETS - 1)).astype(np.int64)], kind="stable")
                rest = np.cumsum(weight[order][::-1], dtype=np.float64)[::-1]
                first = order[rest >= least * rest[0]]
                columns = [batch.column(c).take(pa.array(np.full(len(first), i))) for c in (0, 1)]
                columns += [pa.array(shingles[first].view(np.int64)), pa.array(rest[: len(first)]), pa.array(np.full(len(first), rest[0]))]
                yield pa.RecordBatch.from_arrays(columns, schema=schema)

    looked_up = texts.select("id", "component", "text").mapInArrow(run, out)
    mixed = looked_up.groupBy("shingle").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.mode("component").alias("main")).where("x <> y")
    looked_up = looked_up.join(mixed.select("shingle", "main"), "shingle").checkpoint()
    frequencies.destroy()
    # Most texts of a shingle can be of one component; they meet the others only.
    x, y = looked_up.where("component <> main").alias("x"), looked_up.alias("y")
    once = (F.col("y.component") == F.col("y.main")) | (F.col("x.a") < F.col("y.a"))
    enough = F.least("x.rest", "y.rest") * (1 + least) >= (F.col("x.total") + F.col("y.total")) * least
    pairs = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") != F.col("y.component")) & once & enough)
    return pairs.select(F.least("x.a", "y.a").alias("a"), F.greatest("x.a", "y.a").alias("b")).distinct()


def _mixed_buckets(members: DataFrame) -> DataFrame:
    """Members of the buckets that hold texts of several components."""
    apart = members.groupBy("band", "bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
    return members.join(apart.select("band", "bucket"), ["band", "bucket"])


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The class of near-copies of every text: ``class_id``, the least id in it.

    Texts with the same words are copies, and one of each set of copies is compared.  In
    every bucket of a band the members are compared with its leader: the one that meets
    most texts in all its buckets, as the original of a large group does.  A first pass
    compares each text with the strongest of its leaders only, which joins large groups
    cheaply.  A second one compares members of different classes only, with all their
    leaders.  Last, all texts in buckets that still hold several classes are compared with
    each other, but for pairs that cannot be similar enough (see :func:`possible_pairs`).

    Texts without words, null ones included, are a class of their own each.  Rows that
    share an id share a class; a null id has no class of its own.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    with free_shuffles(spark):
        weights = spark.sparkContext.broadcast(word_weights(*count_documents(docs, text_col)))
        sketches = text_bands(docs, weights, id_col, text_col).checkpoint()
        copies = sketches.where("digest is not null").groupBy("digest").agg(F.min("id").alias("a"), F.min("bands").alias("bands"))
        members = copies.where("a is not null").select("a", F.posexplode("bands").alias("band", "bucket"))
        sizes = members.groupBy("band", "bucket").agg(F.count("*").alias("size")).where("size > 1")
        members = members.join(sizes, ["band", "bucket"]).checkpoint()
        reach = members.groupBy("a").agg(F.sum("size").alias("reach")).checkpoint()
        texts = docs.where(may_be_among(reach.select("a"), F.col(id_col))).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        texts = texts.where("text is not null").join(reach, F.col("id") == F.col("a"), "leftsemi").checkpoint()
        waiting = members.drop("size").join(reach, "a").withColumn("component", F.col("a"))
        links = components = None
        for number in range(LEADER_PASSES):
            order = F.struct("reach", F.xxhash64("a"), "a")
            leaders = waiting.groupBy("band", "bucket").agg(F.max(F.struct(order.alias("rank"), "component")).alias("leader"))
            led = waiting.join(leaders, ["band", "bucket"])
            pairs = led.where("component <> leader.component").select("a", F.col("leader.rank").alias("rank"))
            if number == 0:
                pairs = pairs.groupBy("a").agg(F.max("rank").alias("rank"))
            found = similar_pairs(pairs.select("a", F.col("rank.a").alias("b")).distinct(), texts, weights, similarity).checkpoint()
            # The first pass has not compared all members with their leaders, so these stay.
            waiting = (led if number == 0 else led.where("a <> leader.rank.a")).select("band", "bucket", "a", "reach", "component")
            if not found.isEmpty():
                links = found if links is None else links.unionByName(found)
                components = connected_components(links)
                waiting = waiting.drop("component").join(components, "a", "left").withColumn("component", F.coalesce("component", "a"))
            waiting = _mixed_buckets(waiting).checkpoint()
        left = texts.join(waiting.select(F.col("a").alias("id"), "component").distinct(), "id").checkpoint()
        found = similar_pairs(possible_pairs(left, weights, similarity), left, weights, similarity).checkpoint()
        if not found.isEmpty():
            components = connected_components(found if links is None else links.unionByName(found))
        weights.destroy()
    classes = sketches.select("id", "digest").join(copies.select("digest", "a"), "digest", "left")
    if components is None:
        return classes.select(F.col("id").alias(id_col), F.coalesce("a", "id").alias("class_id"))
    classes = classes.join(components, "a", "left")
    return classes.select(F.col("id").alias(id_col), F.coalesce("component", "a", "id").alias("class_id"))
