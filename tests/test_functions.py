"""Column expressions on literal edge cases, with ANSI mode on and off."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from recordlake.functions.casts import lenient_date, lenient_long, parse_instant, utc_wall_clock
from recordlake.functions.json_values import decode, record_signature_py
from recordlake.functions.keys import normalize_key
from recordlake.functions.text import normalize_label, strip_unicode
from recordlake.operators.audit import reported_invalid
from recordlake.operators.curate import clean_document_id, kept_by_gold


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


def test_normalize_key_cases(spark, ansi):
    got = one_col(spark, ["12.345.678/0001-95", "1000100", "abc", "123456789012345", None], normalize_key)
    assert got == ["12345678000195", "00000001000100", "00000000000000", "123456789012345", None]


def test_normalize_key_keeps_other_scripts(spark):
    # Full-width and Arabic-Indic digits are decimal digits and are kept as they are.
    got = one_col(spark, ["１２٣"], normalize_key)
    assert got == ["00000000000１２٣"]


def test_strip_unicode_white_space(spark):
    got = one_col(spark, ["\xa086.951.712/0001-03 ", " 66377486000196 \r", "\t", "a b"], strip_unicode)
    assert got == ["86.951.712/0001-03", "66377486000196", "", "a b"]


def test_lenient_long(spark, ansi):
    values = [" 0012 ", "12.5", "12.345.678/0001-95", "1e3", "9" * 20, "-7", "+8", "24542865000144.0", "", None]
    assert one_col(spark, values, lenient_long) == [12, 12, None, None, None, -7, 8, 24542865000144, None, None]


def test_lenient_date(spark, ansi):
    values = ["2024-03-05T23:30:00-03:00", "2024-3-5 junk", "2024-03", "2024", "05/03/2024", "2024/03/05",
              "2024-02-30", "2024-03-05x", "", None]
    d = dt.date
    expected = [d(2024, 3, 5), d(2024, 3, 5), d(2024, 3, 1), d(2024, 1, 1), None, None, None, None, None, None]
    assert one_col(spark, values, lenient_date) == expected


def test_parse_instant_to_utc(spark):
    got = one_col(spark, ["2022-03-05T16:13:53.600465-03:00", "2022-03-05T16:13:53-03:00", "2022-03-05", None],
                  lambda c: utc_wall_clock(parse_instant(c)))
    assert got == [dt.datetime(2022, 3, 5, 19, 13, 53, 600465), dt.datetime(2022, 3, 5, 19, 13, 53), None, None]


def test_document_ids(spark):
    values = [" 0012.3-4 ", None, "", "   ", "null", "N/A", "NULL", " null ", "\t"]
    assert one_col(spark, values, clean_document_id) == ["001234", None, "", "", "", "", "", "", ""]
    assert one_col(spark, values, lambda c: F.coalesce(kept_by_gold(c), F.lit(False))) == [True] + [False] * 8
    assert one_col(spark, values, reported_invalid) == [False, True, True, True, True, False, False, False, False]


def test_labels(spark):
    assert one_col(spark, [" Em Analise ", "EM ANALISE", None], normalize_label) == ["EM ANALISE", "EM ANALISE", None]


@pytest.mark.parametrize(
    "body, ok",
    [("[]", True), (" [1] ", True), ('{"a":1,"a":2}', True), ("[] junk", False), ("", False),
     ("<html>", False), ("NaN", False), ("[1] [2]", False), (None, False)],
)
def test_decode_is_strict(body, ok):
    assert decode(body)[0] is ok


def test_decode_repeated_field_keeps_last():
    assert decode('{"a":1,"a":2}')[1] == {"a": 2}


def test_record_shape_signature():
    import json

    leaves = json.loads(record_signature_py('{"a":1,"b":{"c":2.5},"e":{},"t":["x",null,"y"],"n":null}'))
    by_path = {tuple(leaf["path"]): leaf["facts"] for leaf in leaves}
    assert set(by_path) == {("a",), ("b", "c"), ("t",), ("n",)}
    assert by_path[("a",)] == [{"sub": [], "kind": "bigint"}]
    assert by_path[("t",)] == [{"sub": [], "kind": "array"}, {"sub": ["[]"], "kind": "null"},
                               {"sub": ["[]"], "kind": "string"}]


def test_same_shape_same_signature():
    a = record_signature_py('{"x":1,"tags":["a"],"c":{"ni":"1"}}')
    b = record_signature_py('{"c":{"ni":"22"},"tags":["b","c","d"],"x":7}')
    assert a == b
    assert a != record_signature_py('{"x":1.5,"tags":["a"],"c":{"ni":"1"}}')


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="0123456789./- \t١２abc", max_size=20), min_size=1, max_size=8))
def test_normalize_key_is_idempotent(spark, values):
    once = one_col(spark, values, normalize_key)
    assert one_col(spark, once, normalize_key) == once


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(max_size=12), min_size=1, max_size=8))
def test_clean_document_id_is_idempotent(spark, values):
    once = one_col(spark, values, clean_document_id)
    assert one_col(spark, once, clean_document_id) == once


json_values_strategy = st.recursive(
    st.none() | st.booleans() | st.integers(-(2**70), 2**70) | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(max_size=3),
    lambda children: st.lists(children, max_size=4) | st.dictionaries(st.sampled_from("abAB_"), children, max_size=4),
    max_leaves=20,
)


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(st.sampled_from(["a", "bC", "c.d", "x"]), json_values_strategy, max_size=5))
def test_memoised_signature_matches_direct(obj):
    from recordlake.functions.json_values import SignatureCache, shape_signature

    cache = SignatureCache()
    assert cache(obj) == shape_signature(obj)
    assert cache(obj) == shape_signature(obj)
