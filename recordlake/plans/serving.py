"""The serving table: append, full replace and upsert.

Two targets share one interface.  :class:`JdbcTable` loads a relational
database table through Spark's JDBC writer, one transaction per partition
(``num_partitions=1`` puts the whole load in one transaction).
:class:`PathTable` keeps the serving table as a Parquet or Delta folder.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from recordlake.operators.serving import upsert_candidates
from recordlake.plans.layers import append_rows, read_snapshot, write_snapshot
from recordlake.session import lake_dir
from recordlake.sources.tables import path_exists


#: SQL states for a table that does not exist, by the standard and as databases report it.
NO_SUCH_TABLE = ("42P01", "42S02", "42Y07", "42X05", "42704")


def sql_state(error: BaseException) -> str | None:
    """SQL state of the database error behind an exception of Spark's JDBC reader."""
    cause = getattr(error, "java_exception", None) or getattr(error, "_origin", None)
    while cause is not None:
        if hasattr(cause, "getSQLState"):
            try:
                return cause.getSQLState()
            except Exception:  # the gateway answers for methods that the Java object lacks
                pass
        cause = cause.getCause()
    return None


@dataclass
class PathTable:
    """Serving table stored as a folder of files."""

    path: str
    fmt: str = "parquet"

    def read(self, spark: SparkSession) -> DataFrame:
        return read_snapshot(spark, self.path, self.fmt)

    def exists(self, spark: SparkSession) -> bool:
        return path_exists(spark, self.path)

    def append(self, df: DataFrame) -> None:
        append_rows(df, self.path, self.fmt)

    def replace(self, df: DataFrame) -> None:
        write_snapshot(df, self.path, self.fmt)


@dataclass
class JdbcTable:
    """Serving table in a relational database reached over JDBC."""

    url: str
    table: str
    properties: dict = field(default_factory=dict)
    num_partitions: int | None = None
    batch_size: int = 10_000

    def _writer(self, df: DataFrame, mode: str):
        if self.num_partitions:
            df = df.coalesce(self.num_partitions)
        props = {"batchsize": str(self.batch_size), **self.properties}
        return lambda: df.write.jdbc(self.url, self.table, mode=mode, properties=props)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.jdbc(self.url, self.table, properties=self.properties)

    def exists(self, spark: SparkSession) -> bool:
        """False only if the database says that there is no such table; any other error is raised."""
        try:
            self.read(spark).schema
            return True
        except Exception as error:
            if sql_state(error) in NO_SUCH_TABLE:
                return False
            raise

    def append(self, df: DataFrame) -> None:
        self._writer(df, "append")()

    def replace(self, df: DataFrame) -> None:
        self._writer(df, "overwrite")()


def append_to_serving(target, gold: DataFrame) -> None:
    """Append gold rows; the table is created when absent.  Nothing is de-duplicated."""
    target.append(gold)


def replace_serving(target, gold: DataFrame) -> None:
    """Full load: the table ends up holding exactly the gold rows."""
    target.replace(gold)


def _staged(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the lake so it no longer reads the table it will replace."""
    path = f"{lake_dir(spark)}/staging/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def upsert_serving(spark: SparkSession, target, gold_with_update: DataFrame) -> None:
    """Merge gold into the table so each document number keeps one row, new rows winning.

    The merged table is staged first, then replaces the target, so the target
    is never read and overwritten by the same job.
    """
    if target.exists(spark):
        merged = upsert_candidates(gold_with_update, target.read(spark))
    else:
        empty = gold_with_update.limit(0).drop("data_atualizacao")
        merged = upsert_candidates(gold_with_update, empty)
    target.replace(_staged(spark, merged))


def dedupe_serving(spark: SparkSession, target) -> None:
    """Replace the table's content with its distinct rows."""
    target.replace(_staged(spark, target.read(spark).distinct()))
