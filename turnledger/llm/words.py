"""Tokenize text for matching. A word is a run of digits, letters and non-ASCII characters, with A-Z lowercased."""

import numpy as np
import pyarrow as pa

from turnledger.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    hash_spans,
    to_list_array,
    mix64,
    lengths_to_offsets,
    ranges,
    to_byte_buffer,
)

# Maps word bytes to their lowercase form and separator bytes to 0.
_CASE_FOLD_TABLE = b"".join(
    bytes([code]).lower() if code > 0x7F or chr(code).isalnum() else b"\0"
    for code in range(256)
)


class WordBatch:
    """A tokenized batch of texts, with words indexed consecutively across the batch.

    Text ``t`` covers word indices ``[bounds[t], bounds[t + 1])``, and ``owners`` maps each word to its text index.
    """

    def __init__(self, texts: pa.Array):
        data, offsets = to_byte_buffer(texts)
        self._data = np.frombuffer(
            np.insert(data, offsets, 0).tobytes().translate(_CASE_FOLD_TABLE), np.uint8
        )
        word_boundaries = np.flatnonzero(np.diff(self._data != 0)) + 1
        self._starts = word_boundaries[0::2]
        self._ends = word_boundaries[1::2]
        self.bounds = np.searchsorted(self._starts, offsets + np.arange(len(offsets)))
        self.counts = np.diff(self.bounds)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)
        self.hashes = hash_spans(self._data, self._starts, self._ends)

    def gram_hashes(self, ngram_size: int) -> np.ndarray:
        """Hash the n-gram starting at each word. Only the hashes at ``gram_starts`` indices are valid."""
        ngram_hashes = self.hashes.copy()
        for shift in range(1, ngram_size):
            ngram_hashes *= GOLDEN_GAMMA
            ngram_hashes[:-shift] += self.hashes[shift:]
        return mix64(ngram_hashes)

    def gram_starts(self, ngram_size: int) -> np.ndarray:
        """Return the starting word index of each n-gram that fits within a single text."""
        return ranges(
            self.bounds[:-1],
            np.maximum(self.bounds[:-1], self.bounds[1:] - ngram_size + 1),
        )

    def spelled(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the words in each half-open index range as a list of byte strings."""
        word_indices = ranges(starts, ends)
        byte_starts = self._starts[word_indices]
        byte_ends = self._ends[word_indices]
        return to_list_array(
            to_binary_array(
                self._data[ranges(byte_starts, byte_ends)],
                lengths_to_offsets(byte_ends - byte_starts),
            ),
            lengths_to_offsets(ends - starts),
        )

    def by_text(self, word_indices: np.ndarray, values: pa.Array) -> pa.Array:
        """Group the values for the words at ``word_indices`` into one list per text."""
        order = np.argsort(word_indices, kind="stable")
        return to_list_array(
            values.take(order), np.searchsorted(word_indices[order], self.bounds)
        )
