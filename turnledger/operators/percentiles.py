"""Exact percentiles of integers, for groups of any size.

Millisecond durations and byte counts repeat often, so value counts compress a group about as well as a
quantile sketch. Unlike sketches, the counts of a skewed group do not have to be merged in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from turnledger.operators.running import group_sum, sum_before, with_running_measures


def value_counts(rows: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count occurrences (``times``) of each ``value`` per group. Nulls get a count of 0, preserving all-null groups."""
    return rows.groupBy(*keys, col(value_col).alias("value")).agg(
        count(value_col).alias("times")
    )


def summarize_distribution(
    counts: DataFrame, keys: Sequence[str], **percentiles: int
) -> DataFrame:
    """Compute ``count``, ``sum``, ``max`` and the named percentiles per group from ``value_counts`` output.

    The p-th percentile is the smallest value with at least p percent of the values at or below it.
    """
    # Bucketing by square root keeps both the block count and the values per block far below the value range.
    block = expr("bigint(signum(value) * sqrt(abs(double(value))))")
    cumulative = with_running_measures(
        counts,
        keys,
        ["value"],
        block,
        below=sum_before("times"),
        in_all=group_sum("times"),
    )
    percentile_exprs = (
        expr(
            f"min(value) FILTER (WHERE 100 * (below + times) >= {percent} * in_all) AS {name}"
        )
        for name, percent in percentiles.items()
    )
    return cumulative.groupBy(*keys).agg(
        F.sum("times").alias("count"),
        expr("sum(value * times) AS sum"),
        F.max("value").alias("max"),
        *percentile_exprs,
    )
