"""Per-worker cache of token ids for short pieces of text."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from turnledger.llm.arrays import hash_spans, to_byte_buffer

# Bytes of cached pieces and ids per index slot, chosen to keep the load factor low.
_BYTES_PER_SLOT = 8


class PieceCache:
    """Cache about ``max_bytes`` of pieces and token ids, evicting the least frequently used half when full.

    A lookup finds a candidate by hash and verifies its bytes. A collision therefore causes re-encoding
    but never returns wrong ids, and lookup time stays constant as the cache fills.
    """

    def __init__(self, max_bytes: int):
        self._max_bytes = max_bytes
        self._index = np.full(max_bytes // _BYTES_PER_SLOT + 1, -1, np.int32)
        self._pieces = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        self._uses = np.empty(0, np.uint32)

    def ids_of(
        self, pieces: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        """Return token ids for ``pieces``, none of which may be empty. Each distinct cache miss is encoded once."""
        if self._pieces.nbytes + self._ids.nbytes > self._max_bytes:
            self._forget()
        dict_encoded = pieces.dictionary_encode()
        slots = self._slots_of(dict_encoded.dictionary)
        positions = self._index[slots]
        candidates = self._pieces.take(pa.array(positions, mask=positions < 0))
        misses = np.flatnonzero(
            pc.not_equal(candidates, dict_encoded.dictionary).fill_null(True)
        )

        new_pieces = dict_encoded.dictionary.take(misses)
        self._ids = pa.concat_arrays([self._ids, encode(new_pieces)])
        self._index[slots[misses]] = positions[misses] = len(self._pieces) + np.arange(
            len(misses)
        )
        self._pieces = pa.concat_arrays([self._pieces, new_pieces])
        self._uses = np.pad(self._uses, (0, len(misses)))
        self._uses[positions] += 1
        return self._ids.take(positions).take(dict_encoded.indices)

    def _slots_of(self, pieces: pa.Array) -> np.ndarray:
        data, offsets = to_byte_buffer(pieces)
        return hash_spans(data, offsets[:-1], offsets[1:]) % np.uint64(len(self._index))

    def _forget(self) -> None:
        """Evict the least frequently used half, and halve use counts so entries from earlier sources age out."""
        slots = np.flatnonzero(self._index >= 0)
        slots = slots[
            np.argsort(self._uses[self._index[slots]])[(len(slots) + 1) // 2 :]
        ]
        retained = self._index[slots]
        self._pieces, self._ids, self._uses = (
            self._pieces.take(retained),
            self._ids.take(retained),
            self._uses[retained] // 2,
        )
        self._index.fill(-1)
        self._index[slots] = np.arange(len(retained))
