"""A salted inner join for keys that can be skewed on both sides.

Adaptive query execution detects skew by input size, so it misses a key whose few thousand rows per side produce
millions of pairs. This join salts each side of such a key into buckets (strips) and joins each pair of left and
right strips as a separate tile. Rows with other keys are shuffled once, as usual.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from turnledger.operators.frames import union_by_name
from turnledger.operators.joins import broadcast_if_small
from turnledger.sources.workspace import checkpoint_dataframe

_STRIP_COLUMNS = ("_left_strip", "_right_strip")


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    row_id_col: str,
    rows_per_strip: int = 512,
) -> DataFrame:
    """Inner join on ``keys`` in tiles of at most roughly ``rows_per_strip`` rows per side.

    Both sides are scanned twice. ``row_id_col`` distinguishes duplicate rows and is dropped from the result.
    It must be materialized so that salting is deterministic across task retries.
    """
    sides = dict(zip(_STRIP_COLUMNS, (left, right)))
    tagged_keys = union_by_name(
        *(rows.select(*keys, lit(1).alias(strip)) for strip, rows in sides.items())
    )
    strip_counts = [
        ceil(count(strip) / rows_per_strip).alias(strip) for strip in _STRIP_COLUMNS
    ]
    skewed_keys = broadcast_if_small(
        checkpoint_dataframe(
            tagged_keys.groupBy(*keys)
            .agg(*strip_counts)
            .filter(greatest(*_STRIP_COLUMNS) > 1)
        )
    )

    def salt_and_replicate(strip_col: str, other_strip_col: str) -> DataFrame:
        num_strips, num_other_strips = (
            greatest(strip, lit(1)) for strip in (strip_col, other_strip_col)
        )
        salted = (
            sides[strip_col]
            .join(skewed_keys, list(keys), "left")
            .withColumn(strip_col, pmod(xxhash64(row_id_col), num_strips))
        )
        return salted.withColumn(
            other_strip_col, explode(sequence(lit(0), num_other_strips - 1))
        ).drop(row_id_col)

    # Force a sort-merge join: a broadcast join would produce all of a key's pairs in the task that read its rows.
    joined = (
        salt_and_replicate(*_STRIP_COLUMNS)
        .hint("merge")
        .join(salt_and_replicate(*reversed(_STRIP_COLUMNS)), [*keys, *_STRIP_COLUMNS])
    )
    return joined.drop(*_STRIP_COLUMNS)
