"""The text operators applied to a folder of tables, one query each.

Each takes ``(spark, tables_dir)``; the folder holds ``documents`` (doc_id, text, lang,
source), ``pages`` (page_id, url), ``labels`` (doc_id, quality, toxic) and ``benchmark``
(item_id, text) as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlake.llm import decontaminate, language, licenses, near_duplicates, packing, quality_model, quality_rules, ranked_search, repair, repeated_text as repeats, shared_lines, url_filter
from recordlake.session import ensure_checkpoint_dir, new_run_dir
from recordlake.sources.tables import read_table


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them by a hash of the id."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = language.train_language_model(docs.where(~held_out))
    return language.identify_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every document and whether the quality rules keep it."""
    return quality_rules.apply_quality_rules(read_table(spark, tables_dir, "documents"))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block for every page, by rule or by the URL classifier."""
    classifier = url_filter.train_url_classifier(url_filter.training_urls(spark))
    return url_filter.filter_urls(read_table(spark, tables_dir, "pages"), classifier)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License mentions in every document."""
    return licenses.license_summary(licenses.scan_licenses(read_table(spark, tables_dir, "documents")))


def document_token_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's ids, written as compressed shards and read back from them."""
    path = new_run_dir(spark, "token-shards")
    repair.write_token_shards(read_table(spark, tables_dir, "documents"), path)
    return repair.decode_documents(repair.read_token_shards(spark, path))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into training sequences of at most 4096 ids."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document: hit words and a digest of the items found."""
    docs, benchmark = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    found = decontaminate.find_benchmark_text(docs, benchmark)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last_word"] - s["first_word"] + 1)
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts with ``good``: of good quality and not toxic; a label that is null counts as no fault."""
    fit = (F.coalesce("quality", F.lit(1)) == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    return labels.select("doc_id", fit.alias("good")).join(docs.select("doc_id", "text"), "doc_id")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document from its text, its source and its language section of that source."""
    docs = read_table(spark, tables_dir, "documents")
    model = quality_model.train_quality_model(labelled_documents(docs, read_table(spark, tables_dir, "labels")))
    ensure_checkpoint_dir(spark)
    scored = docs.select(
        "doc_id", F.col("source").alias("host"), F.col("lang").alias("path"), quality_model.text_quality(model, docs).alias("p")
    ).checkpoint()
    judged = quality_model.with_posterior(scored, *quality_model.site_shares(scored))
    return judged.withColumn("kept", F.col("posterior") >= 0.5)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near-copies of every document, named by its least ``doc_id``."""
    return near_duplicates.near_duplicate_classes(read_table(spark, tables_dir, "documents"))


def repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur again anywhere."""
    left = repeats.remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["first"])
    return left.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def shared_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the long lines that three or more documents share."""
    left = shared_lines.drop_shared_lines(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.search(*(read_table(spark, tables_dir, name) for name in ("documents", "benchmark")))
