"""A Bloom filter for pre-filtering hashes that would not match in an exact join."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, shiftrightunsigned

MAX_BITS = 2**28
_BITS_PER_HASH = 1024
# Each probe derives its bit index from a different part of the hash.
_PROBE_SHIFTS = (0, 18, 36)


class BloomFilter:
    """A Bloom filter built from a single-column DataFrame of 64-bit hashes.

    Its size is capped at 32 MiB; saturation only increases the false positive rate.
    """

    def __init__(self, hashes: DataFrame):
        self._mask = min(MAX_BITS, _BITS_PER_HASH << hashes.count().bit_length()) - 1
        probes = [
            shiftrightunsigned(hashes.columns[0], shift).bitwiseAND(self._mask)
            for shift in _PROBE_SHIFTS
        ]
        bit_indices = hashes.select(explode(array(*probes)).alias("bit"))
        nonzero_words = (
            bit_indices.groupBy(expr("bit DIV 64"))
            .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))"))
            .toArrow()
        )
        bitset = np.zeros((self._mask + 1) // 64, "<i8")
        bitset[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
        self._bytes = bitset.view(np.uint8)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the set."""
        candidates = np.arange(len(hashes))
        for shift in _PROBE_SHIFTS:
            bit_indices = ((hashes[candidates] >> shift) & self._mask).view(np.int64)
            candidates = candidates[
                (self._bytes[bit_indices >> 3] >> (bit_indices & 7)) & 1 == 1
            ]
        return candidates
