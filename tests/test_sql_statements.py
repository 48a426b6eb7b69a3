"""Every named query with a SQL statement of its result, compared on two table folders."""

import pytest

from recordlake.plans import queries as q
from recordlake.streaming import queries as sq
from tests.compare import SQL_DIR, assert_same, sql_expected

# Query names that share a library function with another name.
FUNCTIONS = {
    "normalize_key": q.normalize_key_query,
    "gold_write": q.curate_gold,
    "gold_projection": q.gold_rows,
    "processing_date": q.gold_rows,
    "manifest_write": q.coverage_manifest,
    "tabular_export": q.gold_export,
    "key_line_filter": q.key_list_scan,
    "invalid_id_filter": q.invalid_id_rows,
}


def library_query(name):
    if name in FUNCTIONS:
        return FUNCTIONS[name]
    return getattr(q, name, None) or getattr(sq, name, None)


NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql") if library_query(p.stem) is not None)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, sf001, name):
    cols, rows = sql_expected(sf001, name)
    assert_same(library_query(name)(spark, sf001), cols, rows)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql_on_odd_rows(spark, odd, name):
    cols, rows = sql_expected(odd, name)
    assert_same(library_query(name)(spark, odd), cols, rows)
