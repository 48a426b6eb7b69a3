"""Keyed fetch: one GET per planned request, under a shared total request rate.

Requests are spread over ``partitions`` tasks that run ``mapInPandas``.  Each
task paces itself to ``rate / partitions`` requests per second, so the whole
job never exceeds ``rate`` however many tasks run at once.  Every request
yields exactly one row, also when the transport fails.  The transport is
pluggable: :class:`HttpTransport` for a live service, or any object with the
same ``get`` method in tests.

A fetch has side effects and Spark may evaluate a plan more than once, so
callers store the replies once (:func:`fetch_and_store`) and derive everything
else from the stored table.  Task retries make delivery at-least-once, which is
harmless for GET requests; keep speculative execution off for fetch jobs.
"""

from __future__ import annotations

import math
import time
from dataclasses import dataclass, field
from typing import Callable, Iterator, Protocol

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordlake._ship import ship_by_value
from recordlake.sources.tables import path_exists

# Executors receive this module's functions inside the UDFs themselves, so the
# package does not have to be installed on every worker.
ship_by_value(__name__)

REPLY_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("elapsed_ms", T.IntegerType()),
    ]
)

DEFAULT_RATE = 0.5
DEFAULT_TIMEOUT_S = 20.0


class Transport(Protocol):
    def get(self, url: str, params: dict, headers: dict, timeout: float) -> tuple[int | None, str | None, str | None]:
        """(status, body, error); status None when no reply came."""


@dataclass
class HttpTransport:
    """GET over HTTP(S) with the standard library; no retry."""

    def get(self, url, params, headers, timeout):
        import urllib.error
        import urllib.parse
        import urllib.request

        full = f"{url}?{urllib.parse.urlencode(params)}" if params else url
        req = urllib.request.Request(full, headers=headers, method="GET")
        try:
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", "replace"), None
        except urllib.error.HTTPError as e:
            body = e.read().decode("utf-8", "replace") if e.fp is not None else None
            return e.code, body, f"{e.code} {e.reason}"
        except Exception as e:
            return None, None, f"{type(e).__name__}: {e}"


@dataclass
class FetchSpec:
    """Where and how to send requests: ``url_template`` holds ``{key}``."""

    url_template: str
    transport_factory: Callable[[], Transport] = HttpTransport
    headers: dict = field(default_factory=dict)
    start_param: str = "dataInicial"
    end_param: str = "dataFinal"
    rate: float = DEFAULT_RATE
    timeout_s: float = DEFAULT_TIMEOUT_S
    partitions: int = 1
    sleep: Callable[[float], None] = time.sleep
    clock: Callable[[], float] = time.monotonic


def _fetch_partition(spec: FetchSpec) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    interval = spec.partitions / spec.rate if spec.rate > 0 else 0.0

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = spec.transport_factory()
        # Tasks take turns: each starts one interval of the total rate after the one before,
        # and the first one an interval after all requests of earlier jobs.
        task = TaskContext.get()
        next_slot = spec.clock() + ((task.partitionId() + 1) / spec.rate if task and spec.rate > 0 else 0.0)
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                now = spec.clock()
                if now < next_slot:
                    spec.sleep(next_slot - now)
                next_slot = max(now, next_slot) + interval
                params = {spec.start_param: str(row.start_date), spec.end_param: str(row.end_date)}
                sent = pd.Timestamp.now()
                t0 = time.monotonic()
                try:
                    status, body, error = transport.get(
                        spec.url_template.format(key=row.key), params, dict(spec.headers), spec.timeout_s
                    )
                except Exception as e:
                    status, body, error = None, None, f"{type(e).__name__}: {e}"
                if status is not None and 400 <= status <= 599 and not error:
                    error = f"HTTP {status}"
                elapsed = int((time.monotonic() - t0) * 1000)
                out.append((row.line_id, row.key, row.start_date, row.end_date, status, body, error, sent, elapsed))
            yield pd.DataFrame(out, columns=REPLY_SCHEMA.fieldNames()).astype(
                {"status": "Int32", "elapsed_ms": "Int32", "line_id": "Int64"}
            )

    return run


def fetch_replies(requests: DataFrame, spec: FetchSpec) -> DataFrame:
    """One reply row per request row (line_id, key, start_date, end_date unchanged).

    The plan is lazy; use :func:`fetch_and_store` so requests are sent once.
    """
    cols = requests.select("line_id", "key", "start_date", "end_date")
    spread = cols.repartition(spec.partitions, F.xxhash64("line_id"))
    return spread.mapInPandas(_fetch_partition(spec), REPLY_SCHEMA)


def in_portions(requests: DataFrame, size: int, by: tuple[str, ...]) -> Iterator[DataFrame]:
    """The requests in parts of about ``size``, dealt by the columns that tell them apart; store them first."""
    portions = math.ceil(requests.count() / size)
    for number in range(portions):
        yield requests.where(F.pmod(F.xxhash64(*by), F.lit(portions)) == number)


def fetch_and_store(spark: SparkSession, requests: DataFrame, spec: FetchSpec, path: str, portion: int = 1_000) -> DataFrame:
    """Send the requests once, append their replies to ``path`` and return the stored rows.

    Replies are committed after about every ``portion`` requests, so a fetch that stops
    keeps all but the last of them.
    """
    for part in in_portions(requests, portion, ("line_id", "key")):
        fetch_replies(part, spec).write.mode("append").parquet(path)
    stored = spark.read.schema(REPLY_SCHEMA)
    return stored.parquet(path) if path_exists(spark, path) else spark.createDataFrame([], REPLY_SCHEMA)
