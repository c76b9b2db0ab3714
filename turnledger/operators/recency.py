"""Find each owner's most recently seen items across many time ranges at once."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from turnledger.functions.clock import DAY, HOUR, MINUTE, to_micros
from turnledger.operators.joins import broadcast_if_small
from turnledger.operators.ranking import top_k

_ONE_MICROSECOND = to_micros(timedelta(microseconds=1))
_SLICE_WIDTHS = (to_micros(MINUTE), to_micros(HOUR), to_micros(DAY))

# Days have no parent slice to use as a join key, so they are assigned round-robin to this many buckets.
_DAY_BUCKETS = 64


def get_latest_in_ranges(
    events: DataFrame,
    ranges: DataFrame,
    range_id_col: str,
    owner_col: str,
    item_col: str,
    k: int,
) -> DataFrame:
    """Return the owner's ``k`` most recently seen items in each range, with ``last_seen`` and ``position``.

    Joining a high-volume owner's ranges directly to their events would be quadratic in the log size.
    Instead, the latest ``k`` items are precomputed per owner for every minute, hour and day. This is exact:
    an item outside a slice's top ``k`` has ``k`` later items in any range that uses that slice. Each range
    is then decomposed backwards from its end: individual events to a minute boundary, minutes to an hour
    boundary, hours to a day boundary, and days for the remainder.
    """
    newest_first = [desc("seen"), item_col]
    item_events = events.select(
        owner_col, item_col, unix_micros("event_time").alias("seen")
    )
    by_minute = item_events.groupBy(
        owner_col, item_col, _floor_to_width("seen", lit(_SLICE_WIDTHS[0]))
    ).agg(F.max("seen").alias("seen"))
    by_slice = (
        by_minute.withColumn("width", explode(lit(list(_SLICE_WIDTHS))))
        .groupBy(
            owner_col,
            item_col,
            "width",
            _floor_to_width("seen", col("width")).alias("slice"),
        )
        .agg(F.max("seen").alias("seen"))
    )
    candidates = (
        top_k(by_slice, [owner_col, "width", "slice"], newest_first, k)
        .select(owner_col, item_col, "seen", "width")
        .unionByName(item_events.withColumn("width", lit(_ONE_MICROSECOND)))
        .withColumn("parent", _parent_slice_key("seen", _epoch_day("seen")))
    )
    num_day_buckets = least(
        _epoch_day("before") - _epoch_day("since"), lit(_DAY_BUCKETS)
    )
    num_buckets = when(col("width") == to_micros(DAY), num_day_buckets).otherwise(1)
    range_segments = (
        ranges.select(
            range_id_col,
            owner_col,
            unix_micros("range_start").alias("since"),
            (unix_micros("range_end") + _ONE_MICROSECOND).alias("end"),
            explode(lit([_ONE_MICROSECOND, *_SLICE_WIDTHS])).alias("width"),
        )
        .withColumn("before", _floor_to_width("end", col("width")))
        .filter("since < before")
        .withColumn(
            "day",
            explode(
                sequence(_epoch_day("since"), _epoch_day("since") + num_buckets - 1)
            ),
        )
        .withColumn("parent", _parent_slice_key("end", col("day")))
    )
    last_seen = (
        candidates.join(
            broadcast_if_small(range_segments), [owner_col, "width", "parent"]
        )
        .filter("seen >= since AND seen < before")
        .groupBy(range_id_col, item_col)
        .agg(F.max("seen").alias("seen"))
    )
    latest = top_k(last_seen, [range_id_col], newest_first, k)
    return latest.select(
        range_id_col, "position", item_col, timestamp_micros("seen").alias("last_seen")
    )


def _floor_to_width(micros_col: str, width: Column) -> Column:
    return col(micros_col) - pmod(micros_col, width)


def _epoch_day(micros_col: str) -> Column:
    return expr(
        f"({micros_col} - pmod({micros_col}, {to_micros(DAY)})) DIV {to_micros(DAY)}"
    )


def _parent_slice_key(micros_col: str, day: Column) -> Column:
    """Return the join key shared by sibling slices: the start of the parent slice, or the bucket for a day."""
    parent_key = pmod(day, lit(_DAY_BUCKETS))
    for width, parent_width in zip((_ONE_MICROSECOND, *_SLICE_WIDTHS), _SLICE_WIDTHS):
        parent_key = when(
            col("width") == width, _floor_to_width(micros_col, lit(parent_width))
        ).otherwise(parent_key)
    return parent_key
