"""Distributed generalized suffix array using difference cover modulo 3, or DC3 (Kärkkäinen and Sanders, 2003).

Strings are represented as rows of ``string``, zero-based ``position`` and an integer ``symbol``. Suffixes do not
cross string boundaries. Every step is a Spark sort, a join or a window over one string. Sorts use the position
as the final tiebreaker, so that large groups of equal suffixes do not skew partitions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    explode,
    expr,
    greatest,
    lag,
    lead,
    lit,
    struct,
    when,
)

from turnledger.llm.expressions import common_prefix_length
from turnledger.llm.tables import Materializer, with_global_row_number

_POSITION_KEYS = ("string", "position")
_TRIPLE_COLUMNS = ("symbol", "second", "third")
_SUFFIXES_PER_BLOCK = 1024


def build_suffix_array(
    symbols: DataFrame, depth: int, materialize: Materializer
) -> DataFrame:
    """Add ``number``, the zero-based index of each suffix in sorted order.

    Suffixes that share their first ``depth`` symbols are adjacent, in unspecified order. This limits the
    recursion to log3(depth) levels, regardless of repeat length.
    """
    return with_global_row_number(
        _rank_suffixes(symbols, depth, 1, materialize),
        ["rank", *_POSITION_KEYS],
        [*_POSITION_KEYS, "symbol"],
        materialize,
    )


def _rank_suffixes(
    symbols: DataFrame, depth: int, stride: int, materialize: Materializer
) -> DataFrame:
    """Rank the suffixes of strings whose consecutive symbols are ``stride`` positions apart."""
    stride_window = Window.partitionBy("string", col("position") % stride).orderBy(
        "position"
    )
    residue = expr(f"position DIV {stride} % 3")
    next_symbols = {
        "second": lead("symbol").over(stride_window),
        "third": lead("symbol", 2).over(stride_window),
    }
    triples = materialize(symbols.withColumns({"residue": residue, **next_symbols}))
    residue_counts = {0: 0, 1: 0, 2: 0} | dict(
        triples.groupBy("residue").count().collect()
    )

    sample = triples.filter("residue != 0").select(
        *_POSITION_KEYS, struct(*_TRIPLE_COLUMNS).alias("triple")
    )
    # A triple's lexicographic name is the count of smaller triples in the sample, so names can also serve as ranks.
    triple_names = with_global_row_number(
        sample.select("triple.*").groupBy(*_TRIPLE_COLUMNS).count(),
        _TRIPLE_COLUMNS,
        _TRIPLE_COLUMNS,
        materialize,
        weight="count",
    )
    named_sample = sample.join(
        triple_names.select(
            struct(*_TRIPLE_COLUMNS).alias("triple"), expr("weight_before AS name")
        ),
        "triple",
    )
    if (
        3 * stride < depth
        and triple_names.count() < residue_counts[1] + residue_counts[2]
    ):
        sample_ranks = _rank_suffixes(
            named_sample.selectExpr(*_POSITION_KEYS, "name AS symbol"),
            depth,
            3 * stride,
            materialize,
        ).drop("symbol")
    else:
        sample_ranks = named_sample.selectExpr(*_POSITION_KEYS, "name AS rank")

    next_ranks = {
        "next_rank": lead("rank").over(stride_window),
        "rank_after_next": lead("rank", 2).over(stride_window),
    }
    return _merge_suffixes(
        triples.drop("third")
        .join(sample_ranks, list(_POSITION_KEYS), "left")
        .withColumns(next_ranks),
        residue_counts,
        materialize,
    )


def _merge_suffixes(
    suffixes: DataFrame, residue_counts: dict[int, int], materialize: Materializer
) -> DataFrame:
    """Merge the non-sample (residue 0) suffixes into the ranked sample.

    No single sort key orders all suffixes. Residues 0 and 1 both fall in the sample after advancing one symbol,
    and residues 0 and 2 after two. Residue 0 is therefore sorted with each other residue (``side``) separately,
    and each suffix's rank is derived by counting the suffixes that precede it.
    """
    is_non_sample = col("residue") == 0
    exploded = suffixes.withColumn(
        "side", explode(when(is_non_sample, lit([1, 2])).otherwise(array("residue")))
    )
    sort_keys = {
        "middle": "IF(side = 1, next_rank, second)",
        "last": "IF(side = 1, NULL, rank_after_next)",
    }
    keyed = exploded.withColumns(
        {
            "is_rest": is_non_sample,
            **{name: expr(key) for name, key in sort_keys.items()},
        }
    )
    numbered = with_global_row_number(
        keyed,
        ["side", "symbol", *sort_keys, *_POSITION_KEYS],
        [*_POSITION_KEYS, "symbol", "side", "rank"],
        materialize,
        "is_rest",
    )

    non_sample_before = expr(f"weight_before - IF(side = 2, {residue_counts[0]}L, 0)")
    sample_before = expr(
        f"number - weight_before - IF(side = 2, {residue_counts[1]}L, 0)"
    )
    sample = numbered.filter("rank IS NOT NULL").select(
        *_POSITION_KEYS, "symbol", (col("rank") + non_sample_before).alias("rank")
    )
    non_sample = (
        numbered.filter("rank IS NULL")
        .groupBy(*_POSITION_KEYS, "symbol")
        .agg(F.sum(sample_before) + F.min(non_sample_before))
    )
    return sample.union(non_sample)


def find_longest_repeats(suffixes: DataFrame, depth: int) -> DataFrame:
    """Return ``shared``, the length of each suffix's longest prefix that also occurs elsewhere, capped at ``depth``.

    ``suffixes`` is the output of ``build_suffix_array``. A suffix's longest common prefix (LCP) is with one of its
    two neighbours, so the array is partitioned into blocks that each include the preceding and following suffix.
    """
    string_window = Window.partitionBy("string").orderBy("position")
    prefix = array_compact(
        array(*(lead("symbol", offset).over(string_window) for offset in range(depth)))
    )
    block_ids = [
        expr(f"(number + {offset}) DIV {_SUFFIXES_PER_BLOCK}") for offset in (0, -1, 1)
    ]
    prefixes = suffixes.select(*_POSITION_KEYS, "number", prefix.alias("prefix"))
    prefixes = prefixes.withColumn("block", explode(array_distinct(array(*block_ids))))

    block_window = Window.partitionBy("block").orderBy("number")
    with_lcp = prefixes.withColumn(
        "above", common_prefix_length(col("prefix"), lag("prefix").over(block_window))
    )
    max_lcp = greatest("above", lead("above").over(block_window), lit(0))
    return (
        with_lcp.withColumn("shared", max_lcp)
        .filter(col("block") == block_ids[0])
        .select(*_POSITION_KEYS, "shared")
    )
