"""Lines that many documents share, such as menus and notices, kept in one document only.

Every long line is reduced to a key and hashed.  Spark counts the documents of each hash;
where they are many enough, the line stays in the document with the greatest id and goes
from all others.  All steps are DataFrame functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordlake.session import ensure_checkpoint_dir

SPACES = " \t\n\x0b\x0c\r"
LEAST_CHARS = 20
LEAST_DOCUMENTS = 3
#: Most frequent lines that are looked up without a shuffle.  Any other line is held by
#: less than one in so many of all lines, so none weighs on a single task.
FREQUENT_LINES = 1_000


def hashed_lines(docs: DataFrame, least_chars: int = LEAST_CHARS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc``, ``digest`` of its text, position ``at`` and 96 bits of hash of every long enough line.

    Lines are compared without white space at both ends and with A-Z in lower case.
    """
    lines = docs.select(F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("digest"), F.posexplode(F.split(text_col, "\n")).alias("at", "line"))
    lines = lines.withColumn("line", F.btrim("line", F.lit(SPACES))).where(F.char_length("line") >= least_chars)
    is_ascii = F.char_length("line") == F.octet_length("line")
    key = F.when(is_ascii, F.lower("line")).otherwise(F.translate("line", string.ascii_uppercase, string.ascii_lowercase))
    return lines.withColumn("line", key).select("doc", "digest", "at", F.xxhash64("line").alias("hash"), F.hash("line").alias("check"))


def _without(lines: Column, dropped: Column) -> Column:
    """``lines`` but for those at the ascending positions ``dropped``, in time linear in both."""
    cuts = F.concat(F.array(F.lit(-1)), dropped, F.array(F.size(lines)))
    # The outer transform evaluates lines and cuts once.
    return F.transform(
        F.array(F.struct(lines.alias("lines"), cuts.alias("cuts"))),
        lambda x: F.flatten(
            F.transform(
                F.sequence(F.lit(0), F.size(x["cuts"]) - 2),
                lambda i: F.slice(x["lines"], x["cuts"][i] + 2, x["cuts"][i + 1] - x["cuts"][i] - 1),
            )
        ),
    )[0]


def drop_shared_lines(
    docs: DataFrame,
    least_documents: int = LEAST_DOCUMENTS,
    least_chars: int = LEAST_CHARS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """For every row the id, ``n_lines``, ``n_dropped`` and ``kept_text``, the other lines in order.

    Lines of at least ``least_chars`` characters in ``least_documents`` documents or more
    stay in the one with the greatest id only, there at every place.  A null text is one
    empty line.  Rows that share an id are one document; a row without an id is not
    counted and keeps all its lines.  An empty table gives no rows; other columns of
    ``docs`` are not read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    lines = hashed_lines(docs, least_chars, id_col, text_col)
    shared = lines.groupBy("hash", "check").agg(F.count_distinct("doc").alias("n"), F.max("doc").alias("keeper"))
    shared = shared.where(F.col("n") >= least_documents).checkpoint()
    frequent = shared.orderBy(F.desc("n"), "hash", "check").limit(FREQUENT_LINES).select("hash", "check", F.col("keeper").alias("known_keeper"))
    found = lines.join(F.broadcast(frequent), ["hash", "check"], "left")
    # Lines found already go on under a hash of their place, which matches nothing and spreads them evenly.
    known = F.col("known_keeper").isNotNull()
    found = found.withColumns({"hash": F.when(known, F.xxhash64("doc", "at")).otherwise(F.col("hash")), "check": F.when(~known, F.col("check"))})
    found = found.join(shared.select("hash", "check", "keeper"), ["hash", "check"], "left")
    dropped = found.where(F.col("doc") != F.coalesce("known_keeper", "keeper")).groupBy("doc", "digest").agg(F.sort_array(F.collect_set("at")).alias("dropped"))
    texts = docs.select(F.col(id_col).alias("doc"), F.coalesce(text_col, F.lit("")).alias("whole"), F.xxhash64(text_col).alias("digest"))
    lines_of = F.split("whole", "\n")
    return texts.join(dropped, ["doc", "digest"], "left").select(
        F.col("doc").alias(id_col),
        F.size(lines_of).cast("long").alias("n_lines"),
        F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.col("whole")).otherwise(F.array_join(_without(lines_of, F.col("dropped")), "\n")).alias("kept_text"),
    )
