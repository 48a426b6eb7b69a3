"""Keyed fetch with an injected transport: no test opens a socket."""

import datetime as dt
import threading

from pyspark.sql import functions as F

from recordlake.sources.fetch import FetchSpec, fetch_and_store, fetch_replies


class ScriptedService:
    """Answers by key: made-up replies covering success, HTTP errors and a timeout."""

    def get(self, url, params, headers, timeout):
        key = url.rsplit("/", 1)[-1]
        if key.endswith("0"):
            raise TimeoutError("read timed out")
        if key.endswith("1"):
            return 412, None, None
        if key.endswith("2"):
            return 503, "<html>busy</html>", None
        return 200, f'[{{"k":"{key}","ini":"{params["dataInicial"]}"}}]', None


def requests_df(spark, n):
    rows = [(i, f"{i:014d}", dt.date(2026, 2, 27), dt.date(2026, 3, 1)) for i in range(n)]
    return spark.createDataFrame(rows, "line_id long, key string, start_date date, end_date date")


def test_one_row_per_request_even_on_failure(spark, scratch_dir):
    spec = FetchSpec("stub://svc/{key}", transport_factory=ScriptedService, rate=1000.0, partitions=3)
    out = fetch_and_store(spark, requests_df(spark, 40), spec, scratch_dir + "/replies")
    rows = {r["line_id"]: r for r in out.collect()}
    assert sorted(rows) == list(range(40))
    assert rows[10]["status"] is None and "Timeout" in rows[10]["error"]
    assert rows[11]["status"] == 412 and rows[11]["error"]
    assert rows[12]["status"] == 503 and rows[12]["body"] == "<html>busy</html>" and rows[12]["error"]
    assert rows[13]["status"] == 200 and rows[13]["error"] is None and '"ini":"2026-02-27"' in rows[13]["body"]
    assert rows[13]["key"] == "00000000000013" and rows[13]["end_date"] == dt.date(2026, 3, 1)


def test_rows_do_not_depend_on_parallelism(spark):
    cols = ["line_id", "key", "start_date", "end_date", "status", "body", "error"]
    a = fetch_replies(requests_df(spark, 25), FetchSpec("stub://svc/{key}", ScriptedService, rate=1e4, partitions=1))
    b = fetch_replies(requests_df(spark, 25), FetchSpec("stub://svc/{key}", ScriptedService, rate=1e4, partitions=5))
    assert sorted(a.select(*cols).collect()) == sorted(b.select(*cols).collect())


class FakeClock:
    """A clock that only moves when the fetch sleeps, recording every pause."""

    def __init__(self):
        self.now = 0.0
        self.lock = threading.Lock()

    def time(self):
        return self.now

    def sleep(self, s):
        with self.lock:
            self.now += s


def test_rate_is_paced_per_task():
    from recordlake.sources.fetch import _fetch_partition
    import pandas as pd

    clock = FakeClock()
    spec = FetchSpec("stub://svc/{key}", ScriptedService, rate=0.5, partitions=2, sleep=clock.sleep, clock=clock.time)
    batch = pd.DataFrame(
        {"line_id": range(5), "key": [f"{i:014d}" for i in range(3, 8)],
         "start_date": [dt.date(2026, 1, 1)] * 5, "end_date": [dt.date(2026, 1, 3)] * 5}
    )
    out = pd.concat(list(_fetch_partition(spec)(iter([batch]))))
    assert len(out) == 5
    # Two tasks sharing 0.5 requests/s: each task waits 4 s between its requests.
    assert clock.now == 16.0


def test_default_rate_and_timeout():
    spec = FetchSpec("https://example.invalid/{key}")
    assert spec.rate == 0.5 and spec.timeout_s == 20.0


def test_refresh_with_live_fetch_resumes(spark, sf001, scratch_dir):
    from recordlake.plans import jobs
    from recordlake.plans.serving import PathTable

    key_lines = spark.read.parquet(f"{sf001}/key_lines.parquet")
    lake = jobs.Lake(scratch_dir + "/lake")
    spec = FetchSpec("stub://svc/{key}", ScriptedService, rate=1e4, partitions=2)
    start, end = dt.date(2026, 2, 27), dt.date(2026, 3, 1)
    first = jobs.fetch_window(spark, key_lines, "lista_norte", start, end, spec, lake)
    n_keys = jobs.listed_key_set(key_lines, "lista_norte").count()
    assert first.count() == n_keys
    logged = spark.read.parquet(lake.path("fetch_log")).count()
    assert logged == n_keys
    # A restart sends only the keys whose reply was a transient failure (503 or no reply).
    again = jobs.fetch_window(spark, key_lines, "lista_norte", start, end, spec, lake)
    transient = first.filter(F.col("status").isNull() | (F.col("status") >= 500)).count()
    assert spark.read.parquet(lake.path("fetch_log")).count() == logged + transient
    assert again.count() == n_keys
    target = PathTable(scratch_dir + "/serving")
    out = jobs.full_refresh(spark, key_lines, again, target, lake, end, "lista_norte")
    run = lake.of_run("lista_norte", end)
    assert out.count() == run.read(spark, "gold").count()
    assert run.read(spark, "bronze").count() > 0


def test_resume_run_sends_only_unsettled(spark, sf001, scratch_dir):
    from recordlake.operators.runs import unsettled_requests
    from recordlake.plans import jobs

    key_lines = spark.read.parquet(f"{sf001}/key_lines.parquet")
    runs = spark.read.parquet(f"{sf001}/fetch_runs.parquet")
    replies_path = scratch_dir + "/replies"
    spark.read.parquet(f"{sf001}/api_responses.parquet").write.parquet(replies_path)
    run = runs.filter(F.col("state") == "running")
    before = unsettled_requests(key_lines, run, spark.read.parquet(replies_path)).count()
    spec = FetchSpec("stub://svc/{key}", ScriptedService, rate=1e4, partitions=2)
    added = jobs.resume_run(spark, key_lines, run, replies_path, spec)
    assert added.count() == before > 0
    after = unsettled_requests(key_lines, run, spark.read.parquet(replies_path)).count()
    transient = added.filter(F.col("status").isNull() | (F.col("status") >= 500)).count()
    assert after == transient
    assert added.select("attempt").distinct().count() == 1
