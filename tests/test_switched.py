"""Tables that change in one step: merges by bucket, and replacements that fail."""

import os

import pytest
from pyspark.sql import functions as F

from recordlake.sources.switched import Head, KeyedTable, SwitchedTable
from tests import brute
from tests.compare import canon

def least_value():
    return F.struct("v")


def rows(spark, pairs):
    return spark.createDataFrame(pairs, "k string, v int")


def failing(df):
    """The same rows, but computing any of them raises an error."""
    return df.withColumn("v", F.raise_error(F.lit("no rows today")).cast("int"))


def test_merges_keep_the_first_row_of_every_key(spark, scratch_dir):
    table = KeyedTable(scratch_dir, "k", "k string, v int", buckets=4)
    assert table.read(spark).count() == 0
    expected = {}
    for batch in ([("a", 5), ("b", 3), ("a", 4)], [], [("c", 1), ("b", 9)], [("c", 0), ("a", 4), ("d", None)], [("b", 2)]):
        table.merge(rows(spark, batch), least_value())
        table.merge(rows(spark, batch), least_value())  # a repeated batch
        for k, v in batch:
            expected[k] = min(expected.get(k, v), v, key=lambda x: (x is not None, x))
        assert {r["k"]: r["v"] for r in table.read(spark).collect()} == expected
        assert table.read(spark).count() == len(expected)


def test_a_merge_rewrites_only_the_buckets_of_its_rows(spark, scratch_dir):
    table = KeyedTable(scratch_dir, "k", "k string, v int", buckets=8)
    table.merge(rows(spark, [(str(i), i) for i in range(200)]), least_value())
    _, before = Head(scratch_dir, 8).load(spark)
    files = len(table.read(spark).inputFiles())
    for v in range(-1, -6, -1):
        table.merge(rows(spark, [("7", v)]), least_value())
    _, after = Head(scratch_dir, 8).load(spark)
    assert sum(a != b for a, b in zip(before, after)) == 1
    assert len(table.read(spark).inputFiles()) == files
    assert table.read(spark).where("k = '7'").first()["v"] == -5 and table.read(spark).count() == 200


def test_a_failed_merge_or_replacement_changes_nothing(spark, scratch_dir):
    keyed = KeyedTable(scratch_dir + "/keyed", "k", "k string, v int")
    whole = SwitchedTable(scratch_dir + "/whole")
    assert not whole.exists(spark)
    data = rows(spark, [("a", 1), ("b", 2)])
    keyed.merge(data, least_value())
    whole.replace(data)
    for _ in range(2):
        with pytest.raises(Exception, match="no rows today"):
            keyed.merge(failing(data), least_value())
        with pytest.raises(Exception, match="no rows today"):
            whole.replace(failing(data))
        assert canon(keyed.read(spark).collect()) == canon(whole.read(spark).collect()) == [("a", 1), ("b", 2)]
    whole.append(rows(spark, [("a", 1)]))
    whole.replace(whole.read(spark).distinct())  # reads the table that it replaces
    assert canon(whole.read(spark).collect()) == [("a", 1), ("b", 2)]


def test_latest_status_matches_plain_python(spark, sf001, odd):
    from recordlake.streaming.queries import stream_latest_document_status

    for tables in (sf001, odd):
        expected = brute.latest_status(brute.all_bronze(tables))
        got = stream_latest_document_status(spark, tables).collect()
        assert len(got) == len(expected)
        assert {r["numero_perdcomp"]: (r["situacao"], r["data_atualizacao"]) for r in got} == expected
