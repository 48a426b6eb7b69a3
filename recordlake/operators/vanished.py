"""Filings that the service once returned and has left out of later replies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordlake.functions.casts import lenient_date
from recordlake.operators.documents import numbered_documents
from recordlake.operators.replies import DATA, EMPTY, is_success, with_outcome


def _days(first: Column, last: Column) -> Column:
    return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<date>"))


def _cells_of_range(start: Column, end: Column) -> Column:
    """The whole months and, before and after them, the single days that make up a range of days."""
    first = F.add_months(F.trunc(F.date_sub(start, 1), "month"), 1)
    stop = F.trunc(F.date_add(end, 1), "month")
    cells = lambda unit, dates: F.transform(dates, lambda d: F.struct(F.lit(unit).alias("unit"), d.alias("day")))
    months = F.sequence(first, F.add_months(stop, -1), F.expr("interval 1 month"))
    around = F.concat(_days(start, F.date_sub(first, 1)), _days(stop, end))
    return F.when(first < stop, F.concat(cells("month", months), cells("day", around))).otherwise(cells("day", _days(start, end)))


def _cells_of_day(day: Column) -> Column:
    """The cells of :func:`_cells_of_range` that can hold the day."""
    cell = lambda unit: F.struct(F.lit(unit).alias("unit"), F.trunc(day, unit).alias("day") if unit == "month" else day.alias("day"))
    return F.array(cell("month"), cell("day"))


def last_sightings(bronze: DataFrame) -> DataFrame:
    """Per key and document: day it was ``filed`` and ``last_seen_at``, from bronze rows with their ``requested_at``."""
    seen = numbered_documents(bronze).groupBy("key", F.col("_doc").alias("numero_perdcomp")).agg(
        F.min(lenient_date(F.col("data_transmissao"))).alias("filed"), F.max("requested_at").alias("last_seen_at")
    )
    return seen.where("filed is not null")


def complete_replies(replies: DataFrame) -> DataFrame:
    """Distinct replies that list all filings of their key and range, possibly none."""
    answered = with_outcome(replies.where(is_success(F.col("status")))).where(F.col("outcome").isin(DATA, EMPTY))
    return answered.select("response_id", "key", "start_date", "end_date", "requested_at").distinct()


def vanished_filings(sightings: DataFrame, replies: DataFrame) -> DataFrame:
    """Filings missing from later replies whose range holds their filing day: since when, and from how many.

    Replies and filings of a key meet in the months and days that they share.  There the
    later replies are counted by running totals, first over days of request and then
    within one, so they are never paired and no task gets all rows of a large company.
    """
    place = ["key", "unit", "day"]
    asked = replies.select("key", F.inline(_cells_of_range(F.col("start_date"), F.col("end_date"))), F.col("requested_at").alias("at"), F.lit(1).alias("is_reply"))
    points = sightings.select("key", "filed", "last_seen_at").distinct()
    points = points.select("key", F.inline(_cells_of_day(F.col("filed"))), F.col("last_seen_at").alias("at"), F.lit(0).alias("is_reply"), "filed")
    events = asked.withColumn("filed", F.lit(None).cast("date")).unionByName(points).withColumn("on", F.to_date("at"))
    reply_time = F.when(F.col("is_reply") == 1, F.col("at"))

    by_date = events.groupBy(*place, "on").agg(F.sum("is_reply").alias("n"), F.min(reply_time).alias("first"))
    next_dates = Window.partitionBy(*place).orderBy(F.col("on").desc()).rowsBetween(Window.unboundedPreceding, -1)
    later = by_date.select(*place, "on", F.sum("n").over(next_dates).alias("n_later"), F.min("first").over(next_dates).alias("first_later"))
    # A reply of the very time at which the filing was last seen comes after it here, so it does not count.
    same_date = Window.partitionBy(*place, "on").orderBy(F.col("at").desc(), "is_reply").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = events.select("*", F.sum("is_reply").over(same_date).alias("n"), F.min(reply_time).over(same_date).alias("first")).where("is_reply = 0")
    misses = counted.join(later, [*place, "on"]).groupBy("key", "filed", F.col("at").alias("last_seen_at")).agg(
        F.least(F.min("first"), F.min("first_later")).alias("missing_since"),
        F.sum(F.col("n") + F.coalesce("n_later", F.lit(0))).alias("n_misses"),
    )
    found = sightings.join(misses.where("n_misses > 0"), ["key", "filed", "last_seen_at"])
    return found.select("key", "numero_perdcomp", "filed", "last_seen_at", "missing_since", "n_misses")
