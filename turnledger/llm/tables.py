"""Materialization of intermediate tables in the shared workspace, with join and row-numbering helpers."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from turnledger.llm.arrays import lengths_to_offsets
from turnledger.operators.joins import broadcast_if_small
from turnledger.session import unless_configured
from turnledger.sources import workspace
from turnledger.sources.workspace import new_work_folder, unique_name

Materializer = Callable[[DataFrame], DataFrame]

# Each Arrow batch sent to Python is held in several off-heap copies, so stay well below Spark's 64 MB default.
_SMALL_ARROW_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def materialize_to_parquet(frame: DataFrame, path: str) -> DataFrame:
    """Eagerly write a DataFrame to a new Parquet directory and read it back."""
    with unless_configured(frame.sparkSession, _SMALL_ARROW_BATCH_SETTINGS):
        return workspace.written(frame, path)


def stored(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared workspace as compressed, columnar files that survive executor loss."""
    return materialize_to_parquet(frame, new_work_folder(frame.sparkSession, "corpus"))


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer like ``stored`` that writes to a temporary directory, which is deleted on exit."""
    folder = new_work_folder(spark, "scratch")
    try:
        yield lambda frame: materialize_to_parquet(
            frame, f"{folder}/{unique_name('table')}"
        )
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on identically named key columns using null-safe equality."""
    key_aliases = {key: unique_name("key") for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def lookup_join(
    frame: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Apply ``null_safe_join`` to a materialized lookup table of plain columns.

    The lookup table is broadcast if its measured size is small. Otherwise both sides are shuffled, and
    adaptive query execution splits the skewed partitions.
    """
    return null_safe_join(frame, broadcast_if_small(lookup), keys, how)


def with_global_row_number(
    frame: DataFrame,
    order_by: Sequence[Column | str],
    keep_columns: Sequence[str],
    materialize: Materializer = stored,
    weight: str | None = None,
) -> DataFrame:
    """Return ``keep_columns`` with each row's zero-based ``number`` in the total order given by ``order_by``.

    If a ``weight`` column is given, ``weight_before`` is its sum over all preceding rows. Rows are range-partitioned,
    then sorted and counted within each partition. Only one summary row per partition is shuffled to a single task.
    """
    ordered = frame.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    counters = {"number": count("*")}
    if weight is not None:
        ordered = _with_partition_running_sum(
            ordered.select(*keep_columns, col(weight).cast("long").alias("_weight"))
        )
        counters["weight_before"] = F.sum("_weight")
    id_columns = {
        "_range": spark_partition_id(),
        "number": monotonically_increasing_id(),
    }
    numbered = materialize(
        (ordered.select(*keep_columns) if weight is None else ordered).withColumns(
            id_columns
        )
    )

    partition_stats = (
        struct(size.alias("size"), F.min(name).alias("first")).alias(name)
        for name, size in counters.items()
    )
    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset_columns = {
        name: zeroifnull(F.sum(f"{name}.size").over(preceding_window))
        - col(f"{name}.first")
        for name in counters
    }
    partition_offsets = materialize(
        numbered.groupBy("_range").agg(*partition_stats).withColumns(offset_columns)
    )
    with_offsets = numbered.join(
        broadcast(
            partition_offsets.select("_range", struct(*counters).alias("_shift"))
        ),
        "_range",
    )
    return with_offsets.select(
        *keep_columns, *(expr(f"{name} + _shift.{name} AS {name}") for name in counters)
    )


def _with_partition_running_sum(frame: DataFrame) -> DataFrame:
    """Add an exclusive running sum per partition, avoiding the extra shuffle and sort of a window function."""

    def add_running_sum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            prefix_sums = total + lengths_to_offsets(batch["_weight"].to_numpy())
            total = prefix_sums[-1]
            yield batch.append_column("weight_before", pa.array(prefix_sums[:-1]))

    return frame.mapInArrow(
        add_running_sum, f"{frame.schema.toDDL()}, weight_before long"
    )
