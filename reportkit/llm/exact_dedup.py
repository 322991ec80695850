"""Find documents with equal texts, in DataFrame operations alone.

Groups of copies can hold a large share of all rows, so they are combined in three steps: each
task combines its own rows, the results meet by salted digest, so that many tasks share a large
group, and the winners of the salts are combined at last. Every step groups by the text itself
beside its digest, so texts that differ are never taken for equal.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.llm.rows import keep_one

WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Tasks that share the copies of one text.
SALTS = 16

_IDS = "decimal(38,0)"


def _content(text: Column) -> Column:
    """The text without white space; null counts as empty."""
    return F.translate(F.coalesce(text.cast("string"), F.lit("")), WHITE_SPACE, "")


def _rank(doc_id: Column, text: Column) -> Column:
    """One number that orders rows by code points, then by the smaller doc_id; no doc_id comes last."""
    length = F.coalesce(F.char_length(text.cast("string")), F.lit(0)).cast(_IDS)
    span = F.lit(Decimal(2**64))
    place = F.coalesce(F.lit(Decimal(2**63)) - doc_id.cast("decimal(19,0)"), F.lit(Decimal(0)))
    return (length.cast("decimal(11,0)") * span + place).cast(_IDS)


def _doc_id(rank: Column) -> Column:
    """The doc_id that a rank holds."""
    place = rank % F.lit(Decimal(2**64))
    return F.when(place != 0, (F.lit(Decimal(2**63)) - place).cast("long"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Tell for every row which row of its group of equal texts stays.

    Takes `doc_id` and `text`; other columns are ignored. Texts are equal when they are identical
    without white space ``[\\x20\\x09-\\x0D]``; null is an empty text, and empty texts are equal.
    The row with the most code points stays, then the one with the smallest doc_id; a row without
    doc_id only if no other is as long. Returns one row per input row: `doc_id`, `keep_id`,
    `group_size`, `kept` and `text_sha256` of the text without white space. Rows that repeat both
    doc_id and text are alike in every column, so both say `kept`.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _rank(F.col("doc_id").cast("long"), F.col("text")).alias("rank"), _content(F.col("text")).alias("content"))
    # The digest takes part in joins alone; a second one and the length keep colliding texts apart there.
    rows = rows.withColumns({"text_sha256": F.sha2("content", 256), "check": F.xxhash64("content"), "length": F.length("content")})
    key = ["text_sha256", "check", "length"]
    salted = rows.groupBy(F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).alias("salt"), *key, "content").agg(F.max("rank").alias("rank"), F.count("*").alias("n"))
    best = salted.groupBy(*key, "content").agg(F.max("rank").alias("best"), F.sum("n").alias("group_size")).drop("content")
    return rows.drop("content").join(best, key).select("doc_id", _doc_id(F.col("best")).alias("keep_id"), "group_size", (F.col("rank") == F.col("best")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of `docs`, with all their columns, whose text no better row repeats.

    Rules as in `exact_duplicates`; of rows that repeat both doc_id and text one stays.
    """
    kept = exact_duplicates(docs).where("kept").select(F.xxhash64("doc_id", "text_sha256").alias("key"))
    key = F.xxhash64(F.col("doc_id").cast("long"), F.sha2(_content(F.col("text")), 256))
    return keep_one(docs, key, F.coalesce(F.char_length("text"), F.lit(0)), kept)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts in the `documents` table."""
    return exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))


DOCUMENT_COPIES_SQL = """
WITH d AS (SELECT doc_id, coalesce(length(text), 0) AS n, regexp_replace(coalesce(text, ''), '[\\x20\\x09-\\x0D]', '', 'g') AS content FROM documents)
SELECT doc_id, first_value(doc_id) OVER w AS keep_id, count(*) OVER (PARTITION BY content) AS group_size,
       doc_id = first_value(doc_id) OVER w AS kept, sha256(content) AS text_sha256
FROM d WINDOW w AS (PARTITION BY content ORDER BY n DESC, doc_id)
"""
