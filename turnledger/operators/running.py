"""Row numbers, running totals and previous values within groups of any size.

Spark evaluates each window partition in one task, which fails for a session that holds a third of the
log. This module splits each group into ordered *blocks* and aggregates each block to one row. A window
over those aggregates computes the carry-over from preceding blocks, which is then prepended to each
block as an extra row. As a result, the window over the data rows never spans
more than one block.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    first,
    last,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from turnledger.sources.workspace import checkpoint_dataframe


@dataclass(frozen=True)
class RunningMeasure:
    """An aggregate over the rows of a group that strictly precede the current row.

    ``fold`` aggregates ``value`` over a window and must also be able to merge its own partial results.
    ``reduce_block`` computes the same aggregate for a whole block, given the sort key as a single column.
    If ``whole_group`` is set, the aggregate covers all rows of the group instead.
    """

    value: Column
    fold: Callable[[str], Column]
    reduce_block: Callable[[str, Column], Column]
    finish: Callable[[Column], Column] = lambda result: result
    whole_group: bool = False


def sum_before(value_col: str) -> RunningMeasure:
    """Return a measure for the sum of preceding rows, which is 0 for the first row."""
    return RunningMeasure(
        col(value_col), F.sum, lambda name, _: F.sum(name), zeroifnull
    )


def row_number() -> RunningMeasure:
    """Return a measure for the 1-based row number within the group."""
    return RunningMeasure(
        lit(1),
        F.sum,
        lambda name, _: F.sum(name),
        lambda preceding_count: zeroifnull(preceding_count) + 1,
    )


def group_sum(value_col: str) -> RunningMeasure:
    """Return a measure for the group total, repeated on every row."""
    return RunningMeasure(
        col(value_col), F.sum, lambda name, _: F.sum(name), whole_group=True
    )


def max_before(value_col: str) -> RunningMeasure:
    """Return a measure for the maximum of preceding rows."""
    return RunningMeasure(col(value_col), F.max, lambda name, _: F.max(name))


def last_before(value_col: str) -> RunningMeasure:
    """Return a measure for the last non-null value in preceding rows."""
    return RunningMeasure(
        col(value_col),
        lambda name: last(name, ignorenulls=True),
        lambda name, order: max_by(name, when(col(name).isNotNull(), order)),
    )


def with_running_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column | None = None,
    **measures: RunningMeasure
) -> DataFrame:
    """Add one column per measure, partitioned by ``keys`` and sorted by ``order`` (ascending, nulls first).

    By default, ``in_sorted_blocks`` eagerly materializes and splits the rows, and each block runs in its own task.
    If an expression is known to produce blocks of bounded size, pass it as ``block``. It must be non-decreasing
    in sort order, and ``rows`` is then scanned twice, the second time only for the columns referenced here.
    """
    use_sampling = block is None
    with_blocks = (
        in_sorted_blocks(rows, *keys, *order, name="_block")
        if use_sampling
        else rows.withColumn("_block", block)
    )
    preceding_frame = (Window.unboundedPreceding, -1)
    group_window = Window.partitionBy(*keys)
    preceding_blocks = group_window.orderBy("_block").rowsBetween(*preceding_frame)
    preceding_rows = (
        Window.partitionBy(*keys, "_block")
        .orderBy("_own", *order)
        .rowsBetween(*preceding_frame)
    )

    value_exprs = {}
    block_aggs = []
    carry_exprs = {}
    result_exprs = {}
    for name, measure in measures.items():
        value_exprs[name] = measure.value
        block_aggs.append(measure.reduce_block(name, struct(*order)).alias(name))
        carry_exprs[name] = measure.fold(name).over(
            group_window if measure.whole_group else preceding_blocks
        )
        within_block = first(name) if measure.whole_group else measure.fold(name)
        result_exprs[name] = measure.finish(within_block.over(preceding_rows))

    data_rows = with_blocks.withColumns({"_own": lit(True), **value_exprs})
    carry_rows = (
        data_rows.groupBy(*keys, "_block").agg(*block_aggs).withColumns(carry_exprs)
    )
    combined = data_rows.unionByName(
        carry_rows.dropna(how="all", subset=list(measures)), allowMissingColumns=True
    )
    if use_sampling:
        combined = combined.repartitionById(
            max(1, with_blocks.rdd.getNumPartitions()), "_block"
        )
    return combined.withColumns(result_exprs).filter("_own").drop("_block", "_own")


def in_sorted_blocks(rows: DataFrame, *order: str, name: str = "block") -> DataFrame:
    """Range-partition rows into similarly sized blocks and add a block ID that increases with ``order``.

    Boundaries are sampled, so the result is checkpointed to ensure all consumers see the same blocks.
    The source partition ID is the final sort key so that skewed keys still span multiple blocks.
    """
    partitioned = rows.withColumn(name, spark_partition_id()).repartitionByRange(
        *order, name
    )
    return checkpoint_dataframe(partitioned.withColumn(name, spark_partition_id()))
