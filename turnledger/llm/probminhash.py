"""ProbMinHash signatures (Ertl, 2020) and the probability Jaccard similarity that they estimate.

Each text is represented as a *bag* (multiset) of sorted word shingle hashes. A shingle's weight is its count.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from turnledger.llm.arrays import GOLDEN_GAMMA, mix64
from turnledger.llm.words import WordBatch

# Allow for floating-point error in sums, so that a pair exactly on the threshold is linked.
TOLERANCE = 1e-9
_CHUNK_SIZE = 512


def build_shingle_bags(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the bag of shingle hashes for each text.

    A text with fewer than ``shingle_size`` words yields one shingle. If it has no words, its raw bytes are hashed.
    """
    words = WordBatch(texts)
    shingles = words.gram_hashes(shingle_size)
    bags = []
    for text_idx, (start, end) in enumerate(pairwise(words.bounds.tolist())):
        if end - start >= shingle_size:
            bags.append(np.sort(shingles[start : end - shingle_size + 1]))
        else:
            content = words.hashes[start:end].tobytes() or texts[text_idx].as_buffer()
            bags.append(np.array([xxhash.xxh3_64_intdigest(content)], np.uint64))
    return bags


def compute_shingle_weights(
    bags: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bag index, hash and relative frequency of each distinct shingle in each bag."""
    sizes = np.array([len(bag) for bag in bags])
    shingles = np.concatenate(bags)
    bag_ids = np.repeat(np.arange(len(bags)), sizes)
    starts = np.flatnonzero(
        np.append(True, (shingles[1:] != shingles[:-1]) | (bag_ids[1:] != bag_ids[:-1]))
    )
    return (
        bag_ids[starts],
        shingles[starts],
        np.diff(starts, append=len(shingles)) / sizes[bag_ids[starts]],
    )


def compute_signatures(bags: Sequence[np.ndarray], size: int) -> np.ndarray:
    """Compute a ProbMinHash signature with ``size`` registers for each bag.

    The probability that two bags match in a register equals their probability Jaccard similarity.

    Each shingle is a Poisson process seeded by its hash, with its weight as the rate. Each arrival goes to a
    random register, which keeps the shingle that arrives first. Sampling stops for a shingle once it can no
    longer update any register of its bag, so a bag of n shingles takes about n + size * ln(size) arrivals.
    """
    bag_ids, shingles, rates = compute_shingle_weights(bags)
    min_arrivals = np.full(len(bags) * size, np.inf)
    signatures = np.zeros(len(bags) * size, np.uint64)
    last_arrivals = np.zeros(len(shingles))
    n_draws = 0
    while len(shingles):
        draw_ids = n_draws + 1 + np.arange(max(1, n_draws // 3), dtype=np.uint64)
        random_bits = mix64(shingles + draw_ids[:, None] * GOLDEN_GAMMA)
        wait_times = -np.log(((random_bits >> 24).view(np.int64) + 1) * 2.0**-40)
        arrivals = (
            last_arrivals
            + (wait_times.cumsum(axis=0) if len(draw_ids) > 1 else wait_times) / rates
        )
        registers = bag_ids * size + (
            (random_bits & 0xFFFFFF).view(np.int64) * size >> 24
        )

        np.minimum.at(min_arrivals, registers.ravel(), arrivals.ravel())
        min_indices = np.flatnonzero(arrivals == min_arrivals[registers])
        signatures[registers.ravel()[min_indices]] = shingles[
            min_indices % len(shingles)
        ]

        active = np.flatnonzero(
            arrivals[-1] < min_arrivals.reshape(-1, size).max(axis=1)[bag_ids]
        )
        bag_ids = bag_ids[active]
        shingles = shingles[active]
        rates = rates[active]
        last_arrivals = arrivals[-1][active]
        n_draws += len(draw_ids)
    return signatures.reshape(-1, size)


def compute_band_hashes(
    bags: Sequence[np.ndarray], n_bands: int, band_size: int
) -> np.ndarray:
    """Return one hash per LSH band of each bag's signature."""
    position_salts = np.arange(n_bands * band_size, dtype=np.uint64) * GOLDEN_GAMMA
    return (
        mix64(compute_signatures(bags, n_bands * band_size) + position_salts)
        .reshape(-1, n_bands, band_size)
        .sum(axis=2)
    )


def probability_jaccard(one: np.ndarray, other: np.ndarray) -> float:
    """Compute the probability Jaccard similarity of two bags (Moulton and Jiang, 2018).

    This is the sum over shared shingles i of 1 / sum_j max(x_j / x_i, y_j / y_i), which equals the standard
    Jaccard similarity when no shingle repeats. After sorting by x / y, the maximum is the y term for
    shingles before i and the x term from i onward.
    """
    (x_shingles, x), (y_shingles, y) = np.unique(one, return_counts=True), np.unique(
        other, return_counts=True
    )
    positions = np.searchsorted(y_shingles, x_shingles).clip(max=len(y_shingles) - 1)
    is_shared = y_shingles[positions] == x_shingles
    x, y = x[is_shared], y[positions[is_shared]]
    order = np.argsort(x / y, kind="stable")
    x, y = x[order], y[order]
    x_suffix_sum = len(one) - (x.cumsum() - x)
    y_prefix_sum = len(other) - y.sum() + (y.cumsum() - y)
    return float((1 / (x_suffix_sum / x + y_prefix_sum / y)).sum())


def compute_similarity_upper_bounds(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute pairwise similarity upper bounds for two blocks of bags. Bounds are exact when no shingle repeats.

    If shared shingles make up fractions a and b of two bags, the similarity is at most ab / (a + b - ab).
    """
    weighted_blocks = [compute_shingle_weights(left), compute_shingle_weights(right)]
    common = np.intersect1d(weighted_blocks[0][1], weighted_blocks[1][1])
    a, b = np.zeros((2, len(left), len(right)))
    for chunk in (
        np.split(common, range(_CHUNK_SIZE, len(common), _CHUNK_SIZE))
        if len(common)
        else ()
    ):
        left_weights = np.zeros((len(left), len(chunk)))
        right_weights = np.zeros((len(right), len(chunk)))
        for matrix, (bag_ids, shingles, weights) in zip(
            (left_weights, right_weights), weighted_blocks
        ):
            in_range = np.flatnonzero((shingles >= chunk[0]) & (shingles <= chunk[-1]))
            columns = np.searchsorted(chunk, shingles[in_range])
            is_match = chunk[columns] == shingles[in_range]
            matrix[bag_ids[in_range[is_match]], columns[is_match]] = weights[
                in_range[is_match]
            ]
        a += left_weights @ np.sign(right_weights).T
        b += np.sign(left_weights) @ right_weights.T
    return np.divide(a * b, a + b - a * b, out=np.zeros_like(a), where=a > 0)


def find_spanning_edges(
    left: Sequence[np.ndarray],
    right: Sequence[np.ndarray],
    cluster_ids: np.ndarray,
    threshold: float,
) -> Iterator[tuple[int, int]]:
    """Yield a minimal set of edges between clusters that connects all similar left and right bags.

    ``cluster_ids`` holds the cluster of each left bag, followed by that of each right bag.
    """
    components = cluster_ids.copy()
    for row, is_candidate in enumerate(
        compute_similarity_upper_bounds(left, right) >= threshold - TOLERANCE
    ):
        for column in np.flatnonzero(
            is_candidate & (components[len(left) :] != components[row])
        ):
            left_id = components[row]
            right_id = components[len(left) + column]
            if (
                left_id != right_id
                and probability_jaccard(left[row], right[column])
                >= threshold - TOLERANCE
            ):
                components[components == right_id] = left_id
                yield int(left_id), int(right_id)
