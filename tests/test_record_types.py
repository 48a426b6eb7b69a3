"""Types merged over all values of a field, and bronze rows of payloads with unusual fields."""

import json

import pytest
from recordlake.plans import jobs


def replies(spark, bodies):
    rows = [(i, 1, f"k{i}", 200, body) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "response_id long, run_id long, key string, status int, body string")


CASES = [
    ([{"a": {"b": None}}, {"a_b": 3}], "a_b"),  # two fields of one column: a null fits an integer
    ([{"a": 1}, {"a": 2.5}, {"a": None}], "a"),
    ([{"a": 1}, {"a": True}], "a"),
    ([{"a": 2**70}], "a"),
    ([{"a": []}, {"a": None}], "a"),
    ([{"a": [1, None]}, {"a": [2.5]}], "a"),
    ([{"a": [[1], []]}, {"a": [["x"]]}], "a"),
    ([{"a": [1]}, {"a": "x"}], "a"),
    ([{"a": [{"z": 1, "b": {"c": [None]}}, {"z": 2.0}]}, {"a": [{"d": [{"e": False}]}]}], "a"),
    ([{"a": [{}]}, {"a": [None]}], "a"),
]


def bronze_of(spark, bodies):
    rows, records = jobs.bronze_from_replies(replies(spark, bodies))
    found = [r.asDict(True) for r in rows.orderBy("response_id", "record_index").collect()]
    records.unpersist()
    return found


def test_numbers_in_text_columns_never_get_an_exponent(spark):
    numbers = ["12345678.5", "0.0001", "1.5e-7", "12.50", "7", "98765432109876543210", "1e3"]
    rows = bronze_of(spark, [f'[{{"situacao": {n}, "contribuinte": {{"ni": {n}}}, "valor": {n}}}]' for n in numbers])
    expected = ["12345678.5", "0.0001", "0.00000015", "12.5", "7", "98765432109876543210", "1000.0"]
    assert [r["situacao"] for r in rows] == [r["contribuinte_ni"] for r in rows] == expected
    assert [r["valor"] for r in rows] == [float(n) for n in numbers]


def test_fields_whose_names_differ_in_case_only_stay_apart(spark, scratch_dir):
    bodies = ['{"dataHora": "a", "datahora": "b", "lista": [{"Nome": 1, "nome": 2}]}', '{"pai": {"idade": 1, "iDade": 2}}']
    first, second = bronze_of(spark, bodies)
    assert (first["data_hora"], first["datahora"], json.loads(first["lista"])) == ("a", "b", [{"Nome": 1, "nome": 2}])
    assert (second["pai_idade"], second["pai_i_dade"]) == (1, 2)
    assert jobs.write_bronze(spark, replies(spark, bodies), jobs.Lake(scratch_dir)).count() == 2
