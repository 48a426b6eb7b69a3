"""Long fetches that may stop at any point and go on from there.

Requests are sent in rounds: all in the first one, then only those whose last answer was
a transient failure.  Within a round they go out in portions, and the replies of each
portion are added to a journal before the next one is sent.  What is left to send follows
from the journal alone, so a new start neither loses nor repeats an answer.  The journal
is a table of stored replies, ready for :func:`recordlake.plans.jobs.write_bronze`.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlake.operators.replies import is_transient
from recordlake.plans.jobs import as_stored_replies
from recordlake.session import ensure_checkpoint_dir
from recordlake.sources.fetch import FetchSpec, fetch_replies, in_portions
from recordlake.sources.tables import path_exists

#: What tells one request from another.
REQUEST = ("key", "start_date", "end_date")
MAX_ROUNDS = 3
PORTION = 1_000
PAUSE_S = 60.0

#: Requests and the number of their round to stored replies, one for each, with that ``attempt``.
Send = Callable[[DataFrame, int], DataFrame]


def over_http(spec: FetchSpec, run_id: int | None = None) -> Send:
    """Sends to a live service at the rate of ``spec``, which holds over all portions and rounds."""

    def send(requests: DataFrame, attempt: int) -> DataFrame:
        numbered = requests.select(F.xxhash64(*REQUEST).alias("line_id"), *REQUEST)
        return as_stored_replies(fetch_replies(numbered, spec), run_id, attempt)

    return send


def open_requests(requests: DataFrame, journal: DataFrame, attempt: int) -> DataFrame:
    """Requests to send in round ``attempt``: not settled, and without a reply of this round."""
    answered = journal.where(~is_transient(F.col("status")) | (F.col("attempt") >= attempt))
    return requests.join(answered, list(REQUEST), "left_anti")


def last_answers(journal: DataFrame) -> DataFrame:
    """Per request: the number of its last round, that round's status and reply, and whether it settled."""
    last = F.max(F.struct("attempt", "response_id", "status")).alias("last")
    return journal.groupBy(*REQUEST).agg(last).select(
        *REQUEST,
        F.col("last.attempt").alias("rounds_used"),
        F.col("last.status").alias("final_status"),
        F.col("last.response_id").alias("response_id"),
        (~is_transient(F.col("last.status"))).alias("settled"),
    )


def fetch_in_rounds(
    spark: SparkSession,
    requests: DataFrame,
    send: Send,
    journal_path: str,
    max_rounds: int = MAX_ROUNDS,
    portion: int = PORTION,
    pause_s: float = PAUSE_S,
    sleep: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """Send every request until it settles or ``max_rounds`` are over, and return the journal.

    Call it again with the same journal after a stop: replies that were stored count, and
    only open requests are sent.  ``pause_s`` seconds pass before failures are sent again.
    Equal requests are sent once.
    """
    ensure_checkpoint_dir(spark)
    requests = requests.select(*REQUEST).distinct()
    schema = send(requests, 1).schema

    def journal() -> DataFrame:
        stored = path_exists(spark, journal_path)
        return spark.read.schema(schema).parquet(journal_path) if stored else spark.createDataFrame([], schema)

    for attempt in range(1, max_rounds + 1):
        todo = open_requests(requests, journal(), attempt).checkpoint()
        if attempt > 1 and not todo.isEmpty():
            sleep(pause_s)
        for part in in_portions(todo, portion, REQUEST):
            send(part, attempt).write.mode("append").parquet(journal_path)
    return journal()
