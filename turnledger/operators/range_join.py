"""Point-in-interval joins on time ranges that avoid a nested loop join."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import expr, unix_micros

from turnledger.functions.clock import HOUR, time_bucket_sql

MAX_PUSHED_RANGES = 64


def collect_ranges_if_few(ranges: DataFrame) -> list[Row] | None:
    """Collect ranges with bounds in epoch microseconds, or return None if there are too many to inline in a filter."""
    bounds = {bound: unix_micros(bound) for bound in ("range_start", "range_end")}
    rows = ranges.withColumns(bounds).head(MAX_PUSHED_RANGES + 1)
    return rows if len(rows) <= MAX_PUSHED_RANGES else None


def get_bounding_range(ranges: DataFrame) -> Row:
    """Return the range from the earliest start to the latest end, in the format of ``collect_ranges_if_few``."""
    bounds = [
        "unix_micros(min(range_start)) AS range_start",
        "unix_micros(max(range_end)) AS range_end",
    ]
    return ranges.selectExpr(*bounds).first()


def in_any_range(time_col: str, ranges: Iterable[Row]) -> Column:
    """Test ``time_col`` against ranges from ``collect_ranges_if_few``. Unlike a join, this allows predicate pushdown."""
    predicates = (
        f"({time_col} >= timestamp_micros({row.range_start}) AND {time_col} <= timestamp_micros({row.range_end}))"
        for row in ranges
        if row.range_start <= row.range_end
    )
    return expr(" OR ".join(predicates) or "false")


@dataclass(frozen=True)
class TimeBuckets:
    """Time slices of ``width``, assigned round-robin to ``count`` buckets (the ``lane`` column).

    A row falls in one bucket, and a range of any length in at most ``count``. Adding the bucket to the
    join keys turns a range join into a hash join that compares each row only with ranges in its time
    bucket. It also distributes the rows of a skewed key across buckets.
    """

    width: timedelta
    count: int

    def spread(self, ranges: DataFrame) -> DataFrame:
        """Explode each range (``range_start``, ``range_end``) into one row per bucket, dropping reversed ranges."""
        first = time_bucket_sql("range_start", self.width)
        last = time_bucket_sql("range_end", self.width)
        slices = expr(
            f"explode(sequence({first}, least({last}, {first} + {self.count - 1})))"
        )
        by_slice = ranges.filter("range_start <= range_end").withColumn("lane", slices)
        return by_slice.withColumn("lane", expr(f"pmod(lane, {self.count})"))

    def join(
        self,
        rows: DataFrame,
        bucketed_ranges: DataFrame,
        time_col: str,
        keys: Sequence[str] = (),
        how: str = "inner",
    ) -> DataFrame:
        """Join rows to the ranges that match on ``keys`` and contain ``time_col``, bounds inclusive."""
        condition = " AND ".join(
            [
                f"pmod({time_bucket_sql(f'point.{time_col}', self.width)}, {self.count}) = span.lane",
                *(f"point.{key} = span.{key}" for key in keys),
                f"point.{time_col} >= span.range_start AND point.{time_col} <= span.range_end",
            ]
        )
        joined = rows.alias("point").join(
            bucketed_ranges.alias("span"), expr(condition), how
        )
        join_cols = (*keys, "lane", "range_start", "range_end")
        payload_cols = (
            []
            if how == "semi"
            else [name for name in bucketed_ranges.columns if name not in join_cols]
        )
        return joined.selectExpr("point.*", *(f"span.{name}" for name in payload_cols))


# For a few ranges that apply to every row: the bucket is the only join key, so it must provide the parallelism.
FINE_TIME_BUCKETS = TimeBuckets(HOUR, 1024)

# For many keyed ranges: limits range replication while still splitting skewed keys.
COARSE_TIME_BUCKETS = TimeBuckets(6 * HOUR, 64)
