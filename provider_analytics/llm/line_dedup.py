"""Removes lines that many documents share: navigation bars, licences, footers.

Lines are normalised and hashed, the documents holding each hash are counted,
and every line whose hash reaches the threshold is dropped.  The others are put
back together by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from provider_analytics.llm import tables


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _line_hash(line: Column) -> Column:
    """128 bits of the normalised line; null for a line shorter than the limit."""
    return F.struct(F.xxhash64(line).alias("a"), F.xxhash64(F.lit("line"), line).alias("b"))


def _hashes(text: Column, min_chars: int) -> Column:
    keys = F.transform(_lines(text), lambda line: tables.ascii_lower(F.btrim(line, F.lit(tables.WHITESPACE))))
    return F.transform(keys, lambda key: F.when(F.char_length(key) >= min_chars, _line_hash(key)))


def drop_common_lines(
    documents: DataFrame,
    min_documents: int = 10,
    min_chars: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``documents`` without the lines found in at least ``min_documents`` of them.

    Two lines are the same if they agree after stripping ASCII whitespace at
    both ends and lower-casing A-Z.  Lines with fewer than ``min_chars``
    characters left are kept and not counted.  A line counts once per row, so
    repeated rows count as documents of their own.

    Returns every input column with the text replaced, plus ``n_lines`` (before
    dropping) and ``n_dropped``; input columns of those two names are replaced.
    A null or empty text is one empty line and comes back as an empty text, and
    so does a text that loses all its lines.  An empty table gives an empty one.
    """
    text = F.col(text_column)
    rows = documents.select(
        F.col(id_column).alias("_id"),
        tables.row_hash(text).alias("_row"),
        _hashes(text, min_chars).alias("hashes"),
    )
    common = (
        rows.select(F.explode(F.array_distinct("hashes")).alias("hash"))
        .where("hash is not null")
        .groupBy("hash.a", "hash.b")
        .count()
        .where(F.col("count") >= min_documents)
        .select("a", "b")
    )
    found = (
        rows.select("_id", "_row", F.posexplode("hashes").alias("position", "hash"))
        .where("hash is not null")
        .select("_id", "_row", "position", "hash.a", "hash.b")
        .join(common, ["a", "b"], "left_semi")
        .groupBy("_id", "_row")
        .agg(F.collect_set("position").alias("_dropped"))
    )
    kept = [c for c in documents.columns if c.lower() not in ("n_lines", "n_dropped")]
    whole = documents.select(
        F.col(id_column).alias("_id"), tables.row_hash(text).alias("_row"), F.struct(*kept).alias("_document")
    )
    lines = _lines(F.col("_document")[text_column])
    dropped = F.coalesce("_dropped", F.array().cast("array<int>"))
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped)
    new_text = F.array_join(F.transform(left, lambda i: F.get(F.col("_lines"), i)), "\n")
    return (
        whole.join(found, tables.same_row(whole, found), "left")
        .select("_document", lines.alias("_lines"), dropped.alias("_dropped"))
        .select(
            *[(new_text if c == text_column else F.col("_document")[c]).alias(c) for c in kept],
            F.size("_lines").cast("long").alias("n_lines"),
            F.size("_dropped").cast("long").alias("n_dropped"),
        )
    )


def common_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, how many were dropped, and the SHA-256 of the text that is left."""
    cleaned = drop_common_lines(tables.read(spark, folder, "documents"), min_documents=10, min_chars=1)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))
