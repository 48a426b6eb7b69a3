"""The serving table rebuilt from all stored replies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordlake.operators.curate import curate
from recordlake.plans.jobs import bronze_from_replies
from recordlake.plans.serving import replace_serving


def replay_history(runs: DataFrame, replies: DataFrame, target) -> None:
    """Replace the serving table by the gold rows of every successful run, dated as that run.

    Replies stored more than once count once; nothing else is de-duplicated, as each run
    appended its rows.  With a :class:`~recordlake.sources.switched.SwitchedTable` as
    ``target``, a rebuild that fails leaves the table as it was.
    """
    successful = runs.where(F.col("state") == "success").select("run_id", "run_date")
    wanted = replies.select("response_id", "run_id", "key", "status", "body").join(successful, "run_id")
    rows, records = bronze_from_replies(wanted.dropDuplicates(["response_id"]), keep=("response_id", "record_index", "key", "run_date"))
    try:
        replace_serving(target, curate(rows, F.col("run_date")))
    finally:
        records.unpersist()
