"""Row keys, text helpers and resampling shared by the corpus operators.

A corpus has an integer ``doc_id`` and ``text``, and for some operators ``lang`` and ``source``. IDs may be
null or duplicated, so results identify rows by ``ROW_KEY``: the ID and a digest of the other three columns.
Operators read only those four columns, so additional columns may have any name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    regexp_count,
    struct,
    xxhash64,
)

from turnledger.llm.tables import lookup_join, stored

ROW_KEY = ("doc_id", "row_digest")

# Matches one or more characters other than ASCII whitespace.
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"


def row_key(docs: DataFrame) -> list[Column]:
    content_columns = [
        col(name) for name in ("text", "lang", "source") if name in docs.columns
    ]
    digest = xxhash64(
        *content_columns, *(column.isNull() for column in content_columns)
    )
    return [col("doc_id").cast("long").alias("doc_id"), digest.alias("row_digest")]


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def encode_utf8(name: str = "text") -> Column:
    """Return ``text_or_empty`` as UTF-8 bytes, preserving the column name."""
    return text_or_empty(name).cast("binary").alias(name)


def word_count(name: str = "text") -> Column:
    return regexp_count(text_or_empty(name), lit(NON_WHITESPACE_PATTERN)).cast("long")


def resample(docs: DataFrame, decisions: DataFrame, copies: Column) -> DataFrame:
    """Repeat each row of ``docs`` ``copies`` times, preserving all columns. False counts as 0 and true as 1.

    ``decisions`` has one row per row of ``docs``, with its ``ROW_KEY``. Rows with the same key are treated as
    interchangeable: their copies are split evenly, and one of them is replicated to cover the remainder.
    """
    totals = decisions.groupBy(*ROW_KEY).agg(
        count("*").alias("found"), F.sum(copies.cast("long")).alias("wanted")
    )
    copy_count_exprs = ["wanted DIV found AS each", "wanted % found AS remainder"]
    changes = stored(
        totals.filter("wanted != found").selectExpr(*ROW_KEY, *copy_count_exprs)
    )
    rows = docs.select(*row_key(docs), struct("*").alias("row"))
    sample = _replicate_rows(lookup_join(rows, changes, ROW_KEY), expr("nvl(each, 1)"))

    remainders = changes.filter("remainder > 0")
    if remainders.isEmpty():
        return sample
    rows_by_key = lookup_join(rows, remainders, ROW_KEY, "inner").groupBy(
        *ROW_KEY, "remainder"
    )
    representatives = rows_by_key.agg(
        expr("min_by(row, xxhash64(to_json(row))) AS row")
    )
    return sample.union(_replicate_rows(representatives, col("remainder")))


def _replicate_rows(rows: DataFrame, copies: Column) -> DataFrame:
    return rows.select(
        "row", explode(array_repeat(lit(True), copies.cast("int")))
    ).select("row.*")
