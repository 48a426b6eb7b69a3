"""Stored replies: de-duplication and the six fetch outcomes.

Outcome of one reply (the names are ours):

* ``transport_error``: no status, the request never got an answer;
* ``precondition_failed``: HTTP 412;
* ``http_error``: any other status from 400 to 599;
* ``not_json``: otherwise, a body that is not exactly one JSON value
  (null and empty bodies included);
* ``empty``: a JSON value that is null, false, zero, or an empty text,
  array or object;
* ``data``: anything else.

A repeated reply is an exact copy sharing its ``response_id``.  Outcomes are
computed before de-duplication, on the map side, so only small projections are
shuffled, never the bodies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordlake.functions.json_values import body_shape
from recordlake.session import spread_for_cpu

TRANSPORT_ERROR = "transport_error"
PRECONDITION_FAILED = "precondition_failed"
HTTP_ERROR = "http_error"
NOT_JSON = "not_json"
EMPTY = "empty"
DATA = "data"
OUTCOMES = (DATA, EMPTY, NOT_JSON, PRECONDITION_FAILED, HTTP_ERROR, TRANSPORT_ERROR)


def is_transient(status: Column) -> Column:
    """A failure worth retrying: no reply, 429, or a server error."""
    return status.isNull() | (status == 429) | status.between(500, 599)


def is_success(status: Column) -> Column:
    return status.between(200, 299)


def outcome_of(status: Column, shape: Column) -> Column:
    """Outcome from the HTTP status and the decoded body shape."""
    return (
        F.when(status.isNull(), F.lit(TRANSPORT_ERROR))
        .when(status == 412, F.lit(PRECONDITION_FAILED))
        .when(status.between(400, 599), F.lit(HTTP_ERROR))
        .when(~shape["valid"], F.lit(NOT_JSON))
        .when(~shape["truthy"], F.lit(EMPTY))
        .otherwise(F.lit(DATA))
    )


def with_outcome(replies: DataFrame, status: str = "status", body: str = "body") -> DataFrame:
    """Add ``outcome`` and ``has_data``; the body is decoded only when the status lets it matter."""
    st = F.col(status)
    needs_body = st.isNotNull() & (st != 412) & ~st.between(400, 599)
    shape = body_shape(F.when(needs_body, F.col(body)))  # Python gets no other body
    out = spread_for_cpu(replies).withColumn("_shape", shape)
    out = out.withColumn("outcome", outcome_of(st, F.col("_shape")))
    return out.drop("_shape").withColumn("has_data", F.col("outcome") == DATA)


def distinct_replies(replies: DataFrame, *columns: str) -> DataFrame:
    """One row per ``response_id`` with the given columns (exact copies collapse).

    Copies are identical, so the projection is taken before the shuffle (bodies
    stay out of it) and a hash ``distinct`` on the projected row collapses copies
    with a map-side partial aggregation.
    """
    cols = ["response_id", *[c for c in columns if c != "response_id"]]
    return replies.select(*cols).distinct()


def classify_replies(replies: DataFrame) -> DataFrame:
    """One row per distinct reply: response_id, run_id, key, status, outcome, has_data."""
    classified = with_outcome(replies.select("response_id", "run_id", "key", "status", "body"))
    return distinct_replies(classified, "run_id", "key", "status", "outcome", "has_data")


def coverage(replies: DataFrame) -> DataFrame:
    """Coverage manifest: for every distinct request reply, has_data and its outcome."""
    return classify_replies(replies).select("response_id", "run_id", "key", "has_data", "outcome")
