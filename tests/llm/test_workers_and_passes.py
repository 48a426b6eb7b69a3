"""Workers without the package, results that do not depend on sizes, and hot groups of near-copies, on made-up texts."""

import os
import random
import subprocess
import sys
import time
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from recordlake.llm import decontaminate, near_duplicates, quality_model, repeated_text
from recordlake.session import BATCH_BYTES_CONF, SHUFFLE_CLEANUP_CONF, limit_batches
from tests.llm.test_text_operators import ODD, sentence, table
from tests.test_plans import plan_of

ROOT = Path(__file__).resolve().parents[2]

ON_THE_DRIVER_ONLY = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
from recordlake.llm import decontaminate, language, quality_model, ranked_search

spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").getOrCreate()
docs = spark.createDataFrame([(i, "one two three four " * 9, "en", i % 2 == 0) for i in range(9)], "doc_id long, text string, lang string, good boolean")

def importable(batches):
    import importlib.util
    for batch in batches:
        yield batch.assign(id=int(importlib.util.find_spec("recordlake") is not None))

assert spark.range(1).mapInPandas(importable, "id long").first()[0] == 0
assert language.identify_language(docs, language.train_language_model(docs)).first()["lang_pred"] == "en"
items = docs.limit(1).withColumnRenamed("doc_id", "item_id")
assert decontaminate.find_benchmark_text(docs, items).where("size(spans) = 1").count() == 9
assert decontaminate.remove_benchmark_text(docs, items).where("trim(text) = ''").count() == 9
assert quality_model.keep_good_texts(docs, quality_model.train_quality_model(docs), "lang", "lang", least=0.0).count() == 9
assert ranked_search.search(docs, items).count() == 9
print("all ran")
"""


def test_workers_need_not_have_the_package(scratch_dir):
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    ran = subprocess.run([sys.executable, "-c", ON_THE_DRIVER_ONLY, str(ROOT)], cwd=scratch_dir, env=env, capture_output=True, text=True, timeout=600)
    assert "all ran" in ran.stdout, ran.stderr[-3000:]


def test_benchmark_text_is_cut_alike_in_blocks_of_any_size(spark):
    rng = random.Random(11)
    words = sentence(rng, 60, "abcdefghijk").split()
    items = [" ".join(words[i : i + 14]) for i in range(0, 45, 5)]  # each overlaps the next two
    texts = [*ODD, "x y " + " ".join(words) + " z", " ".join(words[:20]), "none of it"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = table(spark, texts).withColumn("spans", F.lit(1)).withColumn("items", F.lit("own"))
    whole, parts = ([tuple(r) for r in decontaminate.remove_benchmark_text(docs, benchmark, most_bytes=size).orderBy("doc_id").collect()] for size in (10**6, 200))
    assert whole == parts and [r[1] for r in whole[: len(ODD)]] == ODD
    assert whole[len(ODD)][1].split() == ["x", "y", *words[54:], "z"]


def test_every_text_is_scored_twice_at_most(spark, monkeypatch):
    scored = spark.sparkContext.accumulator(0)

    def counting(model, docs, text_col="text"):
        @F.udf("double")
        def one(text):
            scored.add(1)
            return 0.9

        return one(F.col(text_col))

    monkeypatch.setattr(quality_model, "text_quality", counting)
    docs = table(spark, ["text"] * 400).withColumn("source", (F.col("doc_id") % 40).cast("string"))
    assert quality_model.keep_good_texts(docs, None, "source", "lang").count() == 400 and scored.value <= 800


def test_sites_beyond_those_sent_to_all_tasks_count_alike(spark, monkeypatch):
    rows = [("hot", "p", 0.9)] * 300 + [(f"h{i % 30}", None, i % 10 / 10) for i in range(90)] + [(None, "p", 0.2)] * 3
    scored = spark.createDataFrame(rows, "host string, path string, p double")
    judge = lambda: sorted(map(str, quality_model.with_posterior(scored, *quality_model.site_shares(scored)).collect()))
    expected = judge()
    monkeypatch.setattr(quality_model, "SENT_SITES", 3)
    assert len(expected) == len(rows) and judge() == expected


def test_a_hot_group_of_near_copies_takes_few_passes(spark, monkeypatch):
    rng = random.Random(12)
    base, line = sentence(rng, 100).split(), sentence(rng, 40)
    texts = []
    for _ in range(300):
        copy = base.copy()
        for _ in range(rng.randrange(4)):
            copy[rng.randrange(100)] = sentence(rng, 1)
        texts.append(" ".join(copy))
    texts += [f"{line} {sentence(rng, 60)}" for _ in range(300)]  # one long line in common, else unlike
    passes, compare = [], near_duplicates.similar_pairs

    def counted(pairs, *rest):
        passes.append(1)
        return compare(pairs, *rest)

    monkeypatch.setattr(near_duplicates, "similar_pairs", counted)
    classes = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(table(spark, texts)).collect()}
    assert len(passes) == near_duplicates.LEADER_PASSES + 1
    # Against all pairs of different texts.
    weights = near_duplicates.word_weights(*near_duplicates.count_documents(table(spark, texts)))
    hashes = near_duplicates.WordHashes()
    sets = [near_duplicates.weighted_shingles(hashes(t.encode()), weights) for t in texts]
    linked = [(i, j) for i in range(len(texts)) for j in range(i) if len(sets[i][0]) and near_duplicates.weighted_jaccard(sets[i], sets[j]) >= near_duplicates.SIMILARITY]
    missed = sum(classes[i] != classes[j] for i, j in linked)
    assert len(linked) > 5000 and missed == 0
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, j in linked:
        parent[max(root(i), root(j))] = min(root(i), root(j))
    assert all(classes[i] == root(i) for i in range(len(texts)))


def test_pipeline_hands_long_texts_over_in_small_batches(spark):
    docs = spark.range(0, 3000, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 1000).alias("text"))

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    before = spark.conf.get(BATCH_BYTES_CONF, None)
    try:
        spark.conf.unset(BATCH_BYTES_CONF)
        assert corpus_pipeline.pack_sequences(spark, docs.limit(2), "").count() == 2
        found = [r["size"] for r in docs.mapInArrow(sizes, "size long").collect()]
        assert sum(found) >= 15_000_000 and max(found) < 5_000_000
        spark.conf.set(BATCH_BYTES_CONF, "1m")
        limit_batches(spark)
        assert spark.conf.get(BATCH_BYTES_CONF) == "1m"
    finally:
        spark.conf.unset(BATCH_BYTES_CONF)
        if before is not None:
            spark.conf.set(BATCH_BYTES_CONF, before)


def test_texts_are_cut_by_one_python_step(spark, scratch_dir):
    rng = random.Random(13)
    passage = sentence(rng, 80)
    docs = table(spark, [f"{passage} {sentence(rng, 30)}" for _ in range(3)]).withColumn("lang", F.lit("en"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    repeated = corpus_pipeline.cut_repeated_text(spark, docs, scratch_dir)
    assert plan_of(repeated).count("ArrowEvalPython [cut(") == 1 and repeated.where(F.col("text").contains(passage)).isEmpty()
    leaks = corpus_pipeline.cut_benchmark_text(spark, docs, scratch_dir)
    assert plan_of(leaks).count("MapInArrow") == 1 and "EvalPython" not in plan_of(leaks)
    assert leaks.count() == 3 and leaks.where(F.col("text").contains(passage)).isEmpty()


def shuffles_on_disk(spark):
    disk = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    return {f.name.split("_")[1] for d in disk.localDirsString() for f in Path(d).rglob("shuffle_*")}


@pytest.mark.parametrize("job", [near_duplicates.near_duplicate_classes, repeated_text.repeated_spans])
def test_steps_do_not_pile_up_shuffle_files(spark, job):
    rng = random.Random(14)
    passage = sentence(rng, 200)
    docs = table(spark, [f"{passage} {sentence(rng, 10)}" for _ in range(20)])
    before, setting = shuffles_on_disk(spark), spark.conf.get(SHUFFLE_CLEANUP_CONF, None)
    result = job(docs)
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF, None) == setting
    for _ in range(50):  # Spark removes them in the background
        if len(left := shuffles_on_disk(spark) - before) < 2:
            break
        time.sleep(0.2)
    assert len(left) < 2  # one can still be written when the plan no longer needs it
    assert result.count() == len(result.collect()) == len(result.collect()) == 20
