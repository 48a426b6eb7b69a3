"""From raw documents to packed training sequences, in five stages.

Each stage is a function of ``(spark, docs, tables_dir)``.  Its result is written as
Parquet and read again as the next stage's ``docs``; all but the last return the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlake.llm import decontaminate, near_duplicates, packing, quality_model, repeated_text
from recordlake.llm.queries import labelled_documents
from recordlake.session import limit_batches, new_run_dir
from recordlake.sources.tables import read_table

#: Shortest repeated string that is cut, in bytes: about fifty words.
REPEATED_BYTES = 250


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    limit_batches(spark)
    model = quality_model.train_quality_model(labelled_documents(docs, read_table(spark, tables_dir, "labels")))
    return quality_model.keep_good_texts(docs, model, host_col="source", path_col="lang")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first row of each class of near-copies.

    Rows are told apart by a key of their own, since ids can be null or repeated.  It is
    written out with them, so that it stays the same however often they are read.
    """
    limit_batches(spark)
    path = f"{new_run_dir(spark, 'corpus')}/rows"
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    classes = near_duplicates.near_duplicate_classes(rows, id_col="_row")
    others = classes.where("_row <> class_id").select("_row")
    return rows.join(others, "_row", "left_anti").select(docs.columns)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut long strings that occur more than once; documents of which nothing is left go."""
    limit_batches(spark)
    left = repeated_text.remove_repeats(docs, window=REPEATED_BYTES)
    # A cut can split a character; what is left of it goes too.
    whole_characters = F.replace(F.make_valid_utf8(F.col("kept_text").cast("string")), F.lit("\ufffd"), F.lit(""))
    text = F.when(F.size("removed") == 0, F.col("text")).otherwise(whole_characters)
    return left.where((F.size("removed") == 0) | (F.length("kept_text") > 0)).withColumn("text", text).select(docs.columns)


def cut_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of benchmark items."""
    limit_batches(spark)
    return decontaminate.remove_benchmark_text(docs, read_table(spark, tables_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every document in training sequences of at most 4096 ids."""
    limit_batches(spark)
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("repeated text", cut_repeated_text),
    ("benchmark decontamination", cut_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; what each one returns is kept under the lake folder."""
    result, folder = read_table(spark, tables_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, result, tables_dir).write.parquet(path)
        result = spark.read.parquet(path)
    return result
