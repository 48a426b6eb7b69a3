"""Values that are rare but valid: clock changes, short offsets, empty text, failed table reads."""

import pytest
from pyspark.sql import functions as F

from recordlake.functions.casts import lenient_date, parse_instant, utc_wall_clock, wall_clock_floor
from recordlake.operators.sketches import approx_distinct
from recordlake.plans.serving import JdbcTable


@pytest.fixture()
def new_york(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", zone)


def test_date_followed_by_a_line_break_is_no_date(spark):
    rows = spark.createDataFrame([("2024-03-05\n",), ("2024-03-05",)], "s string").select(lenient_date(F.col("s"))).collect()
    assert [str(r[0]) for r in rows] == ["None", "2024-03-05"]


def test_every_iso_offset_form_is_read(spark):
    texts = ["2024-03-05T23:30:00-03:00", "2024-03-05T23:30:00-0300", "2024-03-05T23:30-03", "2024-03-06T02:30:00.000000000Z"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    assert df.select(parse_instant(F.col("s"))).distinct().count() == 1
    assert df.where(parse_instant(F.col("s")).isNull()).isEmpty()


def test_times_keep_their_hour_when_clocks_change(spark, new_york):
    df = spark.sql("select timestamp_ntz '2025-03-09 02:30:10' as t")
    assert str(df.select(wall_clock_floor(F.col("t"), "HOUR")).first()[0]) == "2025-03-09 02:00:00"
    assert str(df.select(wall_clock_floor(F.col("t"), "MINUTE")).first()[0]) == "2025-03-09 02:30:00"
    instants = spark.sql("select explode(array(timestamp_seconds(1762061400), timestamp_seconds(1762065000))) as i")
    assert [str(r[0]) for r in instants.select(utc_wall_clock(F.col("i"))).collect()] == ["2025-11-02 05:30:00", "2025-11-02 06:30:00"]


def test_empty_text_counts_as_a_value(spark):
    df = spark.createDataFrame([("",), ("a",), ("b",), (None,)], "s string")
    assert df.agg(approx_distinct(F.col("s"))).first()[0] == 3


class DatabaseError(Exception):
    """Stands in for Spark's error around one of the JDBC driver."""

    def __init__(self, state):
        self.java_exception = type("Cause", (), {"getSQLState": lambda s: state, "getCause": lambda s: None})()


def test_only_a_missing_table_counts_as_absent(spark, monkeypatch):
    table = JdbcTable("jdbc:none", "t")

    def fail(state):
        def read(self, spark):
            raise DatabaseError(state)

        return read

    monkeypatch.setattr(JdbcTable, "read", fail("42P01"))
    assert not table.exists(spark)
    monkeypatch.setattr(JdbcTable, "read", fail("08001"))
    with pytest.raises(DatabaseError):
        table.exists(spark)
