"""Tables that change in one step, or not at all.

Every part of such a table has two slots.  A write fills the slot that readers do not
use and then stores a new head record, which names the slot in use of every part.  A
write that fails before that leaves the table as it was, and the next write reuses the
slot.  There are two head records in turn, so one is always whole.

* :class:`SwitchedTable` is replaced as a whole.
* :class:`KeyedTable` keeps one row per key in hash buckets.  A merge rewrites only the
  buckets that its rows fall in, and reading never depends on how many merges there were.

A DataFrame that was read stays valid until the same part has been written twice more.
One writer at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlake.sources.tables import path_exists

EMPTY = -1


@dataclass
class Head:
    """The two head records of a table: version and the slot in use of every part."""

    root: str
    parts: int = 1

    def load(self, spark: SparkSession) -> tuple[int, list[int]]:
        """Version and slots of the newest whole record; version 0 and empty parts without one."""
        newest = (0, [EMPTY] * self.parts)
        for turn in (0, 1):
            path = f"{self.root}/head-{turn}"
            if path_exists(spark, f"{path}/_SUCCESS"):
                row = spark.read.schema("version long, slots array<int>").parquet(path).first()
                newest = max(newest, (row["version"], list(row["slots"])))
        return newest

    def store(self, spark: SparkSession, version: int, slots: list[int]) -> None:
        row = spark.range(1).select(F.lit(version).cast("long").alias("version"), F.lit(slots).cast("array<int>").alias("slots"))
        row.write.mode("overwrite").parquet(f"{self.root}/head-{version % 2}")


@dataclass
class SwitchedTable:
    """A Parquet table whose full replacement either succeeds or changes nothing."""

    root: str

    def _slot(self, spark: SparkSession) -> tuple[int, int]:
        version, slots = Head(self.root).load(spark)
        return version, slots[0]

    def exists(self, spark: SparkSession) -> bool:
        return self._slot(spark)[1] != EMPTY

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.root}/slot={self._slot(spark)[1]}")

    def replace(self, df: DataFrame) -> None:
        """Make ``df`` the table's content; it may itself be read from the table."""
        spark = df.sparkSession
        version, slot = self._slot(spark)
        df.write.mode("overwrite").parquet(f"{self.root}/slot={1 - max(slot, 0)}")
        Head(self.root).store(spark, version + 1, [1 - max(slot, 0)])

    def append(self, df: DataFrame) -> None:
        """Add rows in one commit; the table is created when absent."""
        if self.exists(df.sparkSession):
            df.write.mode("append").parquet(f"{self.root}/slot={self._slot(df.sparkSession)[1]}")
        else:
            self.replace(df)


@dataclass
class KeyedTable:
    """One row per ``key`` in ``buckets`` hash buckets (choose them so that one holds some 100 MB).

    ``schema`` is the DDL of the rows.  The number of buckets is fixed by the first merge.
    """

    root: str
    key: str
    schema: str
    buckets: int = 64

    def _read(self, spark: SparkSession, slots: dict[int, int]) -> DataFrame:
        paths = [f"{self.root}/rows/slot={s}/bucket={b}" for b, s in slots.items() if s != EMPTY]
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, dict(enumerate(Head(self.root, self.buckets).load(spark)[1])))

    def merge(self, rows: DataFrame, order: Column) -> None:
        """Keep, for every key, the row that comes first by ``order`` among the stored and the given ones.

        ``order`` is a struct over the table's columns; equal ones are decided by the other
        columns.  Merging rows again changes nothing, so a repeated batch does no harm.
        """
        spark = rows.sparkSession
        version, slots = Head(self.root, self.buckets).load(spark)
        names = spark.createDataFrame([], self.schema).columns
        first = F.min(F.struct(order.alias("order"), F.struct(*names).alias("row")))
        bucket = F.pmod(F.xxhash64(self.key), F.lit(len(slots))).cast("int").alias("bucket")
        new = rows.select(*names).groupBy(self.key).agg(first.alias("f")).select("f.row.*").persist()
        try:
            touched = [r["bucket"] for r in new.select(bucket).distinct().collect()]
            if not touched:
                return
            kept = self._read(spark, {b: slots[b] for b in touched})
            for b in touched:
                slots[b] = 1 - max(slots[b], 0)
            # Rows are dealt by bucket, which also brings the rows of a key together.
            dealt = new.unionByName(kept).select("*", bucket).repartition(len(touched), "bucket")
            merged = dealt.groupBy("bucket", self.key).agg(first.alias("f")).select("f.row.*", "bucket")
            placed = merged.select("*", F.element_at(F.lit(slots), F.col("bucket") + 1).alias("slot"))
            writer = placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            writer.partitionBy("slot", "bucket").parquet(f"{self.root}/rows")
            Head(self.root, len(slots)).store(spark, version + 1, slots)
        finally:
            new.unpersist()
