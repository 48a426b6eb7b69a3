"""Fetches in rounds that stop and go on; the service and its answers are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from recordlake.plans.backfill import fetch_in_rounds, last_answers, over_http
from recordlake.sources.fetch import FetchSpec
from tests.compare import canon

FIRST, LAST = dt.date(2010, 1, 1), dt.date(2026, 12, 31)
#: Statuses that a key gets in turn, by its last digit; later rounds repeat the last one.
SCRIPT = {0: [200], 1: [503, 200], 2: [None, 429, 404], 3: [500, 500, 500], 4: [412], 5: [None]}


def requests_of(spark, n):
    return spark.createDataFrame([(f"{i:014d}", FIRST, LAST) for i in range(n)], "key string, start_date date, end_date date")


def expected(n):
    out = []
    for i in range(n):
        script = SCRIPT[i % 10 % 6]
        for attempt in (1, 2, 3):
            status = script[min(attempt, len(script)) - 1]
            settled = status is not None and status != 429 and status < 500
            if settled or attempt == 3:
                out.append((f"{i:014d}", attempt, status, i * 10 + attempt, settled))
                break
    return canon(out)


class Service:
    """Answers by script; ``stop_at`` names the call whose job fails after some of its rows."""

    def __init__(self, stop_at=None):
        self.stop_at, self.calls = stop_at, 0

    def __call__(self, requests, attempt):
        number = F.col("key").cast("long")
        status = F.lit(None).cast("int")
        for digit, script in SCRIPT.items():
            status = F.when(number % 10 % 6 == digit, F.lit(script[min(attempt, len(script)) - 1]).cast("int")).otherwise(status)
        if self.calls == self.stop_at:
            status = F.when(number % 7 == 3, F.raise_error(F.lit("power cut")).cast("int")).otherwise(status)
        self.calls += 1
        return requests.select((number * 10 + attempt).alias("response_id"), "*", F.lit(attempt).alias("attempt"), status.alias("status"))


def answers(journal):
    return canon(last_answers(journal).select("key", "rounds_used", "final_status", "response_id", "settled").collect())


@pytest.mark.parametrize("stop_at", [None, 1, 3, 5, 7])
def test_rows_are_the_same_after_a_stop(spark, scratch_dir, stop_at):
    requests, path = requests_of(spark, 60), scratch_dir + "/journal"
    fetch = lambda send: fetch_in_rounds(spark, requests.union(requests), send, path, portion=20, pause_s=0)
    if stop_at is not None:
        with pytest.raises(Exception, match="power cut"):
            fetch(Service(stop_at))
    journal = fetch(Service())
    assert answers(journal) == expected(60)
    # No request was answered twice in a round, nor again once it had settled.
    assert journal.count() == journal.select("key", "attempt").distinct().count() == sum(r[1] for r in expected(60))
    again = Service()
    assert fetch(again).count() == journal.count() and again.calls == 1  # that call only tells the schema


def test_failures_are_sent_again_after_a_pause(spark, scratch_dir):
    pauses = []
    fetch_in_rounds(spark, requests_of(spark, 6), Service(), scratch_dir + "/a", pause_s=9, sleep=pauses.append)
    assert pauses == [9, 9]
    pauses.clear()
    fetch_in_rounds(spark, requests_of(spark, 1), Service(), scratch_dir + "/b", pause_s=9, sleep=pauses.append)
    assert pauses == []


def test_no_requests_give_an_empty_journal(spark, scratch_dir):
    journal = fetch_in_rounds(spark, requests_of(spark, 1).limit(0), Service(), scratch_dir + "/journal")
    assert journal.count() == last_answers(journal).count() == 0


class Busy:
    """Is too busy for every second key, always."""

    def get(self, url, params, headers, timeout):
        return (503, None, None) if int(url[-1]) % 2 else (200, f'[{{"situacao": "{params["dataInicial"]}"}}]', None)


def test_live_rounds_keep_one_rate_and_feed_bronze(spark, scratch_dir):
    from recordlake.plans import jobs

    spec = FetchSpec("stub://svc/{key}", Busy, rate=20.0, partitions=2)
    journal = fetch_in_rounds(spark, requests_of(spark, 10), over_http(spec, run_id=5), scratch_dir + "/journal", portion=4, pause_s=0)
    assert [r["n"] for r in journal.groupBy("attempt").agg(F.count("*").alias("n")).orderBy("attempt").collect()] == [10, 5, 5]
    times = sorted(r[0] for r in journal.select("requested_at").collect())
    # 20 requests at 20 a second, over many jobs, take at least 19 intervals.
    assert (times[-1] - times[0]).total_seconds() >= 19 / 20 * 0.98
    bronze = jobs.write_bronze(spark, journal, jobs.Lake(scratch_dir + "/lake"))
    assert {r["situacao"] for r in bronze.collect()} == {"2010-01-01"} and bronze.count() == 5
