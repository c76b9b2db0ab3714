"""Mix sources according to target weights, with token-level precision.

Each source's target splits into full epochs and a remainder. Filling the remainder is a subset-sum problem,
solved on a histogram of exact document lengths, which stays small regardless of the source's size.
Documents of each length are then sampled in seeded hash order.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    expr,
    least,
    lit,
    shiftright,
    when,
    xxhash64,
    zeroifnull,
)

from turnledger.llm.corpus import ROW_KEY, resample, row_key, word_count
from turnledger.llm.tables import lookup_join, with_global_row_number, stored
from turnledger.operators.frames import create_small_dataframe
from turnledger.operators.running import row_number, with_running_measures

Weights = Mapping[str | None, float] | Sequence[float]

# Tokens of each remainder reserved for the knapsack solver; the rest are allocated proportionally across lengths.
KNAPSACK_TOKEN_BUDGET = 2**16
# Documents of the same length are ranked in up to 2**10 blocks, keyed by the leading bits of their sampling hash.
_SAMPLING_BLOCK_BITS = 10


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Return each row's ``size``, ``copies`` and tokens ``taken``, plus its source's ``source_size`` and ``target``.

    ``weights`` is either a mapping from source to weight, where unlisted sources get zero, or a list assigned
    cyclically to the sources in code point order, nulls last. The budget is ``budget_share`` of all tokens,
    and no document is sampled more than ``max_epochs`` times. ``size`` defaults to the word count.

    Null is treated as its own source. Null and empty texts have size 0 and are never sampled. Duplicate rows
    and rows with null IDs are separate documents. Documents are never truncated, so a few very long ones may
    cause a source to miss its target. The plan is deterministic for a given input and seed. Empty input
    returns no rows.
    """
    size = zeroifnull(word_count() if size is None else size).cast("long")
    doc_sizes = stored(
        docs.select(*row_key(docs), col("source").cast("string"), size.alias("size"))
    )
    histogram = stored(
        doc_sizes.groupBy("source", "size").agg(F.count("*").alias("documents"))
    )
    sources = _assign_weights(
        histogram.groupBy("source").agg(expr("sum(size * documents) AS source_size")),
        weights,
    )
    targets = compute_source_targets(stored(sources), budget_share, max_epochs)
    targets = targets.withColumn(
        "epochs", expr("nvl(floor(try_divide(target, source_size)), 0)")
    )

    def compute_quotas(table: pa.Table) -> pa.Table:
        table = table.sort_by("size")
        source = table.slice(0, 1).to_pylist()[0]
        remainder = round(source["target"] - source["epochs"] * source["source_size"])
        quotas = fit_budget(
            table["size"].to_numpy(), table["documents"].to_numpy(), remainder, seed
        )
        return table.append_column("quota", pa.array(quotas))

    with_targets = lookup_join(histogram, targets, ["source"])
    quotas = stored(
        with_targets.groupBy("source").applyInArrow(
            compute_quotas, f"{with_targets.schema.toDDL()}, quota long"
        )
    )

    hashed = doc_sizes.withColumn("draw", xxhash64(lit(seed), *ROW_KEY))
    block = shiftright("draw", 64 - _SAMPLING_BLOCK_BITS)
    ranked = with_running_measures(
        hashed, ["source", "size"], ["draw", *ROW_KEY], block, rank=row_number()
    )
    plan = lookup_join(ranked, quotas, ["source", "size"])
    plan = plan.withColumn(
        "copies", expr("IF(size > 0, epochs + int(rank <= quota), 0)")
    )
    return plan.selectExpr(
        *ROW_KEY,
        "source",
        "size",
        "source_size",
        "target",
        "copies",
        "copies * size AS taken",
    )


def mix_sources(docs: DataFrame, weights: Weights, **settings) -> DataFrame:
    """Resample ``docs`` according to ``plan_mix``, preserving all columns."""
    return resample(docs, plan_mix(docs, weights, **settings), col("copies"))


def _assign_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("Give at least one weight and no negative ones")
    if isinstance(weights, Mapping):
        weight_lookup = create_small_dataframe(
            sources.sparkSession,
            zip(weights, values),
            {"source": "string", "weight": "double"},
        )
        return lookup_join(sources, weight_lookup, ["source"]).fillna({"weight": 0.0})
    numbered = with_global_row_number(
        sources, [asc_nulls_last("source")], sources.columns
    )
    return numbered.select(
        *sources.columns, lit(values)[col("number") % len(values)].alias("weight")
    )


def compute_source_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Add each source's ``target``: its budget share by ``weight``, capped at ``max_epochs`` times ``source_size``.

    Excess budget from capped sources is redistributed to the others by weight until no more reach their cap.
    """
    capacity = max_epochs * col("source_size")
    tokens_per_weight, n_capped = 0.0, None
    while True:
        is_capped = (col("weight") > 0) & (
            capacity <= tokens_per_weight * col("weight")
        )
        state = sources.agg(
            count_if(is_capped).alias("n_full"),
            (
                budget_share * F.sum("source_size")
                - F.sum(when(is_capped, capacity).otherwise(0))
            ).alias("budget"),
            F.sum(when(~is_capped, col("weight"))).alias("weight"),
        ).first()
        if state.n_full == n_capped or not state.weight:
            return sources.withColumn(
                "target",
                least(capacity.cast("double"), tokens_per_weight * col("weight")),
            )
        tokens_per_weight = max(tokens_per_weight, state.budget / state.weight)
        n_capped = state.n_full


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return how many documents of each length to sample, up to ``counts``, for a total closest to ``budget``."""
    order = np.random.default_rng(seed).permutation(np.flatnonzero(lengths > 0))
    lengths, available = lengths[order], counts[order]
    base_quotas = _allocate_proportionally(
        lengths, available, max(0, budget - KNAPSACK_TOKEN_BUDGET)
    )
    quotas = np.zeros(len(counts), np.int64)
    quotas[order] = base_quotas + _solve_bounded_knapsack(
        lengths, available - base_quotas, max(0, budget - int(base_quotas @ lengths))
    )
    return quotas


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Allocate the same fraction of documents at each length, carrying rounding remainders to the next length."""
    cumulative_tokens = np.cumsum(lengths * counts).tolist()
    quotas, allocated = [], 0
    for length, count, running_total in zip(
        lengths.tolist(), counts.tolist(), cumulative_tokens
    ):
        quotas.append(
            min(
                count,
                (budget * running_total // cumulative_tokens[-1] - allocated) // length,
            )
        )
        allocated += quotas[-1] * length
    return np.array(quotas, np.int64)


def _solve_bounded_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Return the counts whose total length is closest to ``budget``, breaking ties toward the lower total.

    Each count is split into bundles of 1, 2, 4, ... documents, which can combine into any smaller count. The
    bundle that first reaches each total is recorded so the solution can be recovered by backtracking.
    """
    reachable = np.arange(2 * budget + 1) == 0
    last_index, last_count = np.zeros((2, len(reachable)), np.int32)
    for index, count in (
        (index, bundle)
        for index, count in enumerate(counts.tolist())
        for bundle in _binary_split(count)
    ):
        if reachable[budget]:
            break
        tokens = count * int(lengths[index])
        new_totals = np.flatnonzero(reachable[:-tokens] & ~reachable[tokens:]) + tokens
        reachable[new_totals], last_index[new_totals], last_count[new_totals] = (
            True,
            index,
            min(count, len(reachable)),
        )

    totals = np.flatnonzero(reachable)
    total = totals[np.abs(totals - budget).argmin()]
    quotas = np.zeros(len(counts), np.int64)
    while total:
        quotas[last_index[total]] += last_count[total]
        total -= last_count[total] * lengths[last_index[total]]
    return quotas


def _binary_split(count: int) -> list[int]:
    return [min(2**power, count - 2**power + 1) for power in range(count.bit_length())]
