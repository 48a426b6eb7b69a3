"""Layer snapshots, exports and serving loads, written to fresh folders and read back."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordlake.operators.curate import GOLD_SCHEMA
from recordlake.plans import jobs
from recordlake.plans.layers import export_delimited, read_delimited, write_snapshot
from recordlake.plans.serving import PathTable, append_to_serving, dedupe_serving, replace_serving, upsert_serving
from tests.compare import canon

D = dt.date(2027, 1, 1)


def gold_rows(spark, rows):
    return spark.createDataFrame(rows, GOLD_SCHEMA)


def sample_gold(spark):
    # Made-up rows with the awkward texts a spreadsheet export must keep.
    return gold_rows(spark, [
        ("001", " lead", "trail ", "", None, 12, 'quote " inside', dt.date(2024, 3, 5), D),
        ("002", "comma, here", "line\nbreak", "tab\there", "back\\slash", None, "", None, D),
        ("003", None, "\"\"", "null", "N/A", -5, "Ünïcode ção", dt.date(1999, 12, 31), D),
    ])


def test_snapshot_replaces(spark, scratch_dir):
    path = scratch_dir + "/gold"
    write_snapshot(spark.range(5), path)
    write_snapshot(spark.range(3), path)
    assert spark.read.parquet(path).count() == 3


def test_snapshot_refuses_its_source(spark, scratch_dir):
    path = scratch_dir + "/bronze"
    write_snapshot(spark.range(2), path)
    with pytest.raises(ValueError, match="source"):
        jobs.promote_silver(spark, path, path + "/")


def test_silver_promote_is_unchanged_copy(spark, sf001, scratch_dir):
    src = f"{sf001}/filing_records.parquet"
    out = jobs.promote_silver(spark, src, scratch_dir + "/silver")
    original = spark.read.parquet(src)
    assert out.schema == original.schema
    assert canon(out.collect()) == canon(original.collect())
    again = jobs.promote_silver(spark, src, scratch_dir + "/silver")
    assert again.count() == original.count()


def test_delimited_export_round_trip(spark, scratch_dir):
    df = sample_gold(spark)
    export_delimited(df, scratch_dir + "/csv")
    back = read_delimited(spark, scratch_dir + "/csv", GOLD_SCHEMA)
    assert back.schema == df.schema
    assert canon(back.collect()) == canon(df.collect())
    header = spark.read.text(scratch_dir + "/csv").first()[0]
    assert header.replace('"', "").split(",") == list(GOLD_SCHEMA.fieldNames())


def test_serving_append_twice_doubles(spark, scratch_dir):
    target = PathTable(scratch_dir + "/serving")
    gold = sample_gold(spark)
    append_to_serving(target, gold)
    append_to_serving(target, gold)
    assert target.read(spark).count() == 2 * gold.count()


def test_serving_replace_twice_is_once(spark, scratch_dir):
    target = PathTable(scratch_dir + "/serving")
    append_to_serving(target, sample_gold(spark))
    replace_serving(target, sample_gold(spark).limit(2))
    replace_serving(target, sample_gold(spark).limit(2))
    assert target.read(spark).count() == 2


def test_serving_dedupe(spark, scratch_dir):
    target = PathTable(scratch_dir + "/serving")
    gold = sample_gold(spark)
    append_to_serving(target, gold.union(gold))
    dedupe_serving(spark, target)
    assert canon(target.read(spark).collect()) == canon(gold.collect())


def test_serving_upsert_newest_gold_wins(spark, scratch_dir):
    target = PathTable(scratch_dir + "/serving")
    old = gold_rows(spark, [
        ("1", "T", "C", "EM ANALISE", "d", 1, "n", None, dt.date(2026, 1, 1)),
        ("1", "T", "C", "DEFERIDO", "d", 1, "n", None, dt.date(2026, 2, 1)),
        ("2", "T", "C", "ARQUIVADO", "d", 2, "n", None, dt.date(2026, 1, 1)),
    ])
    target.replace(old)
    fresh = spark.createDataFrame(
        [("1", "T", "C", "HOMOLOGADO", "d", 1, "n", None, D, "2026-05-01T10:00:00-03:00"),
         ("1", "T", "C", "INDEFERIDO", "d", 1, "n", None, D, "2026-04-01T10:00:00-03:00"),
         ("3", "T", "C", "EM ANALISE", "d", 3, "n", None, D, None)],
        T.StructType(GOLD_SCHEMA.fields + [T.StructField("data_atualizacao", T.StringType())]),
    )
    upsert_serving(spark, target, fresh)
    first = {r["numero_perdcomp"]: r["situacao"] for r in target.read(spark).collect()}
    assert first == {"1": "HOMOLOGADO", "2": "ARQUIVADO", "3": "EM ANALISE"}
    upsert_serving(spark, target, fresh)
    again = {r["numero_perdcomp"]: r["situacao"] for r in target.read(spark).collect()}
    assert again == first


def test_serving_upsert_creates_table(spark, scratch_dir):
    target = PathTable(scratch_dir + "/absent")
    fresh = sample_gold(spark).withColumn("data_atualizacao", F.lit(None).cast("string"))
    upsert_serving(spark, target, fresh)
    assert target.read(spark).count() == 3


def test_manifest_partitioned_by_has_data(spark, sf001, scratch_dir):
    lake = jobs.Lake(scratch_dir)
    replies = spark.read.parquet(f"{sf001}/api_responses.parquet")
    m = jobs.write_manifest(spark, replies, lake)
    assert dict(m.dtypes)["has_data"] == "boolean"
    folders = {p.split("=")[0] for p in __import__("os").listdir(lake.path("manifest")) if "=" in p}
    assert folders == {"has_data"}
    assert m.count() == replies.select("response_id").distinct().count()


def test_full_refresh_appends_and_resumes(spark, sf001, scratch_dir):
    key_lines = spark.read.parquet(f"{sf001}/key_lines.parquet")
    replies = spark.read.parquet(f"{sf001}/api_responses.parquet")
    serving = spark.read.parquet(f"{sf001}/serving_filings.parquet")
    target = PathTable(scratch_dir + "/serving")
    target.replace(serving)
    lake = jobs.Lake(scratch_dir + "/lake")
    d = dt.date(2025, 9, 25)
    out = jobs.full_refresh(spark, key_lines, replies, target, lake, d, "lista_sul")
    gold = lake.of_run("lista_sul", d).read(spark, "gold")
    assert out.count() == serving.count() + gold.count()
    assert gold.count() > 0
    # A second call on the same lake finds every layer committed: nothing is re-requested or re-loaded.
    again = jobs.full_refresh(spark, key_lines, replies.limit(0), target, lake, d, "lista_sul")
    assert again.count() == out.count()


def test_full_refresh_loads_once_after_a_stop_and_every_date(spark, sf001, scratch_dir):
    key_lines = spark.read.parquet(f"{sf001}/key_lines.parquet")
    replies = spark.read.parquet(f"{sf001}/api_responses.parquet")
    lake, dates = jobs.Lake(scratch_dir + "/lake"), [dt.date(2025, 9, 25), dt.date(2025, 9, 27)]

    class StoppedAfterAppend(PathTable):
        def append(self, df):
            super().append(df)
            raise InterruptedError

    target = PathTable(scratch_dir + "/serving")
    with pytest.raises(InterruptedError):
        jobs.full_refresh(spark, key_lines, replies, StoppedAfterAppend(target.path), lake, dates[0], "lista_sul")
    jobs.full_refresh(spark, key_lines, replies, target, lake, dates[0], "lista_sul")
    served = jobs.full_refresh(spark, key_lines, replies, target, lake, dates[1], "lista_sul")
    gold = [lake.of_run("lista_sul", d).read(spark, "gold") for d in dates]
    assert served.exceptAll(gold[0].unionByName(gold[1])).isEmpty()
    assert served.count() == gold[0].count() + gold[1].count()
