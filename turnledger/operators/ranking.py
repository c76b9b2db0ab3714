"""Sorting and ranking helpers for reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number, spark_partition_id

_SALT_BUCKETS = 256


def in_order(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Sort rows, breaking ties by source partition so that skewed sort keys still span multiple partitions."""
    return (
        rows.withColumn("_source", spark_partition_id())
        .orderBy(*order, "_source")
        .drop("_source")
    )


def sort_after_shuffle(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Rebalance, then sort with ``in_order``. Use for rows parsed directly from the log.

    A sort evaluates its input twice, first to sample it. Shuffling first means only the shuffle output is reread.
    """
    return in_order(rows.hint("rebalance"), *order)


def with_position(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group.

    Use only for groups that do not grow with the log, such as one row per model, agent or tool. For
    larger groups, use ``operators.running``.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("position", position.cast("bigint"))


def top_k(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group with their ``position``, without shuffling a whole group to one task.

    Spark limits each input partition to ``k`` rows per group. Because there can be many partitions,
    these partial results are first reduced within a fixed number of salt buckets.
    """
    salted = rows.withColumn("_heat", spark_partition_id() % _SALT_BUCKETS)
    candidates = _take_first_k(salted, [*keys, "_heat"], order, k).drop("_heat")
    return _take_first_k(candidates, keys, order, k).withColumn(
        "position", col("position").cast("bigint")
    )


def _take_first_k(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("position", position).filter(col("position") <= k)
