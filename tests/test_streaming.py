"""Streaming jobs: restarts and re-delivered replies neither lose nor repeat rows."""

import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from recordlake.operators import runs
from recordlake.operators.replies import classify_replies
from recordlake.streaming import replies as sr
from tests import brute
from tests.compare import canon


def land(folder, name, table):
    tmp = os.path.join(folder, f".{name}.tmp")
    pq.write_table(table, tmp)
    os.rename(tmp, os.path.join(folder, f"{name}.parquet"))


def landing_files(sf001):
    """The replies in landing order, cut into four files; later files re-deliver earlier rows."""
    t = pq.read_table(f"{sf001}/api_responses.parquet")
    t = t.take(pc.sort_indices(t, sort_keys=[("landed_at", "ascending"), ("response_id", "ascending")]))
    n = t.num_rows
    cuts = [0, n // 4, n // 2, 3 * n // 4, n]
    parts = [t.slice(cuts[i], cuts[i + 1] - cuts[i]) for i in range(4)]
    parts[1] = pa.concat_tables([parts[1], parts[0].slice(0, 5)])
    parts[3] = pa.concat_tables([parts[3], parts[1].slice(0, 5), parts[2].slice(3, 4)])
    return parts


def test_classify_stream_survives_restart(spark, sf001, scratch_dir):
    folder = os.path.join(scratch_dir, "landing")
    os.makedirs(folder)
    parts = landing_files(sf001)
    out = sr.StreamOutput(os.path.join(scratch_dir, "out"))
    land(folder, "part0", parts[0])
    land(folder, "part1", parts[1])
    sr.classify_stream(spark, sr.reply_stream(spark, folder, "*.parquet"), out)
    land(folder, "part2", parts[2])
    land(folder, "part3", parts[3])
    # A new query on the same checkpoint resumes after the files already processed.
    sr.classify_stream(spark, sr.reply_stream(spark, folder, "*.parquet"), out)

    replies = spark.read.parquet(f"{sf001}/api_responses.parquet")
    expected = classify_replies(replies).select("response_id", "run_id", "key", "outcome", "has_data")
    got = out.read(spark, "classified", sr.CLASSIFIED)
    assert got.count() == replies.select("response_id").distinct().count()
    assert canon(got.collect()) == canon(expected.collect())
    counts = runs.outcome_counts(replies).select("run_id", "outcome", "n_replies")
    assert canon(sr.current_counts(spark, out).collect()) == canon(counts.collect())
    late = runs.late_replies(replies)
    assert canon(out.read(spark, "late", sr.LATE).collect()) == canon(late.collect())


def test_bronze_stream_exactly_once(spark, sf001, scratch_dir):
    folder = os.path.join(scratch_dir, "landing")
    os.makedirs(folder)
    parts = landing_files(sf001)
    out = sr.StreamOutput(os.path.join(scratch_dir, "out"))
    for i, part in enumerate(parts):
        land(folder, f"part{i}", part)
        sr.bronze_stream(spark, sr.reply_stream(spark, folder, "*.parquet"), out)
    cols = list(sr.BRONZE_COLUMNS)
    got = out.read(spark, "bronze", ", ".join(f"{c} string" for c in cols)).select(*cols)
    expected = canon([tuple(r[c] for c in cols) for r in brute.all_bronze(sf001)])
    assert canon(got.collect()) == expected
    latest = sr.current_latest(spark, out)
    assert latest.count() == latest.select("numero_perdcomp").distinct().count()
    assert latest.filter(F.col("numero_perdcomp") == "").count() == 0


def test_no_reply_is_lost_when_files_come_in_any_order(spark, sf001, scratch_dir):
    from recordlake.streaming import replies as streams

    stored = spark.read.parquet(f"{sf001}/api_responses.parquet").limit(300).cache()
    stored.repartition(80, F.xxhash64("response_id")).write.parquet(scratch_dir + "/many")
    out = streams.StreamOutput(scratch_dir + "/out")
    streams.classify_stream(spark, streams.reply_stream(spark, scratch_dir + "/many", max_files_per_trigger=30), out, outputs=("classified",))
    found = out.read(spark, "classified", streams.CLASSIFIED)
    assert found.count() == stored.select("response_id").distinct().count()
