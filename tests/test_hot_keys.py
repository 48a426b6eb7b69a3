"""Per-key reports when one key holds a third of all replies."""

import datetime as dt
import random

from recordlake.operators import runs
from tests.compare import canon


def hot_replies(spark, n=3000, seed=7):
    # Made-up replies: key "hot" gets a third of them, spread over a few runs.
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if i % 3 == 0 else f"k{rng.randrange(200)}"
        run_id = rng.randrange(1, 6)
        at = dt.datetime(2026, 1, 1) + dt.timedelta(seconds=rng.randrange(86_400))
        status = rng.choice([200, 200, 500, 429, None, 404])
        body = '[{"a":1}]' if status == 200 else None
        rows.append((i, run_id, key, dt.date(2025, 12, 30), dt.date(2026, 1, 1), 1, at,
                     at + dt.timedelta(seconds=1), status, body, None, 10))
        if i % 50 == 0:
            rows.append(rows[-1])  # a stored copy
    schema = ("response_id long, run_id long, key string, start_date date, end_date date, attempt int, "
              "requested_at timestamp_ntz, landed_at timestamp_ntz, status int, body string, error string, elapsed_ms int")
    return spark.createDataFrame(rows, schema), rows


def transient(s):
    return s is None or s == 429 or 500 <= s <= 599


def test_settle_rounds_on_hot_key(spark):
    df, rows = hot_replies(spark)
    groups = {}
    for r in {r[0]: r for r in rows}.values():
        groups.setdefault((r[1], r[2]), []).append(r)
    expected = []
    for (run_id, key), rs in groups.items():
        rs.sort(key=lambda r: (r[6], r[0]))
        used = rs[:3]
        final = next((i for i, r in enumerate(used) if not transient(r[8])), len(used) - 1)
        expected.append((run_id, key, final + 1, used[final][8], not transient(used[final][8])))
    assert canon(runs.settle_rounds(df, 3).collect()) == canon(expected)


def test_retry_plan_and_dedup_on_hot_key(spark):
    df, rows = hot_replies(spark)
    distinct = {r[0]: r for r in rows}.values()
    latest = {}
    for r in distinct:
        k = (r[1], r[2], r[3], r[4])
        if k not in latest or (r[7], r[0]) > (latest[k][7], latest[k][0]):
            latest[k] = r
    got = {(r["run_id"], r["key"]): r["response_id"] for r in runs.response_dedup(df).collect()}
    assert got == {(k[0], k[1]): r[0] for k, r in latest.items()}
    per = {}
    for r in distinct:
        per.setdefault((r[1], r[2]), []).append(r)
    expected = []
    for (run_id, key), rs in per.items():
        last = max(rs, key=lambda r: (r[6], r[5], r[0]))
        if transient(last[8]):
            expected.append((run_id, key, last[3], last[4], last[8], len(rs)))
    assert canon(runs.retry_plan(df).collect()) == canon(expected)
