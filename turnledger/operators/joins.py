"""Joins whose broadcast side is measured first and whose hot keys can be split."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

BROADCAST_MAX_ROWS = 500_000
BROADCAST_MAX_BYTES = 32 * 2**20
BLOOM_FILTER_BLOCKS = 2**21


def is_broadcastable(frame: DataFrame) -> bool:
    """Whether a frame of plain columns fits a broadcast. Reading stops at the row limit."""
    widths = [
        f"nvl(octet_length(`{name}`), 0)"
        for name, kind in frame.dtypes
        if kind in ("string", "binary")
    ]
    width = " + ".join([str(8 * len(frame.columns)), *widths])
    measured = (
        frame.selectExpr(f"{width} AS width").coalesce(1).limit(BROADCAST_MAX_ROWS + 1)
    )
    rows, size = measured.selectExpr("count(*)", "nvl(sum(width), 0)").first()
    return rows <= BROADCAST_MAX_ROWS and size <= BROADCAST_MAX_BYTES


def broadcast_if_small(frame: DataFrame) -> DataFrame:
    """Mark a join side for a broadcast if it is measured to be small, otherwise for a shuffle."""
    return broadcast(frame) if is_broadcastable(frame) else frame.hint("merge")


def _bloom_block_sql(key: str) -> str:
    return f"pmod(xxhash64({key}), {BLOOM_FILTER_BLOCKS})"


def _bloom_mask_sql(key: str) -> str:
    return " | ".join(
        f"shiftleft(1L, int(shiftright(xxhash64({key}), {shift}) & 63))"
        for shift in (40, 48, 56)
    )


def build_bloom_filter(keys: DataFrame, key: str) -> DataFrame:
    """A Bloom filter of a column, as a table of at most ``SIEVE_CELLS`` rows however many keys there are."""
    cells = keys.groupBy(expr(_bloom_block_sql(key)).alias("sieve_cell"))
    return cells.agg(expr(f"bit_or({_bloom_mask_sql(key)}) AS sieve_bits"))


def apply_bloom_filter(
    rows: DataFrame, sieve: DataFrame, key: str, how: str = "semi"
) -> DataFrame:
    """Join rows to a sieve without a shuffle. All its keys match, and a few others, so an exact join must follow."""
    passes = f"{_bloom_block_sql(key)} = sieve_cell AND (~sieve_bits & ({_bloom_mask_sql(key)})) = 0"
    return rows.join(broadcast(sieve), expr(passes), how)


def skew_join_condition_sql(rows: str, totals: str, keys: Sequence[str]) -> str:
    """The equality of ``keys`` between some rows and totals that were grouped by those keys.

    Adaptive execution splits a hot key only if both sides of the join come straight from a shuffle,
    and totals that are already partitioned by the keys do not. One more term, implied by the
    others, has the small side shuffled again.
    """
    terms = [f"{rows}.{key} = {totals}.{key}" for key in keys]
    return " AND ".join([*terms, f"hash({rows}.{keys[0]}) = hash({totals}.{keys[0]})"])


def join_group_totals(
    rows: DataFrame, totals: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Give rows the figures of their group, one row of ``totals``, so that a hot key can be split."""
    condition = expr(skew_join_condition_sql("detail", "totals", keys))
    joined = rows.alias("detail").join(totals.alias("totals"), condition, how)
    return joined.select(
        "detail.*", *(f"totals.{name}" for name in totals.columns if name not in keys)
    )


def null_safe_semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows that equal a row of ``keys`` in all its columns, null equalling null."""
    return _filter_by_keys(rows, keys, "semi")


def null_safe_anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows that ``with_keys_in`` leaves out."""
    return _filter_by_keys(rows, keys, "anti")


def _filter_by_keys(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    condition = " AND ".join(
        f"candidate.{name} <=> wanted.{name}" for name in keys.columns
    )
    return rows.alias("candidate").join(keys.alias("wanted"), expr(condition), how)
