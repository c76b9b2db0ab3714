"""Vectorized NumPy helpers for processing Arrow batches of text on executors."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)
_EMPTY_ARRAY = np.empty(0, np.int64)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as a contiguous byte buffer, plus their start offsets and the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets. Inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def pack_arrays(arrays: Sequence[np.ndarray]) -> pa.Array:
    return to_list_array(
        np.concatenate(arrays), lengths_to_offsets([len(array) for array in arrays])
    )


def pack_struct_lists(fields: Mapping[str, Sequence[np.ndarray]]) -> pa.Array:
    """Build an Arrow list-of-structs array from one NumPy array per field and row."""
    columns = [pack_arrays(arrays) for arrays in fields.values()]
    structs = pa.StructArray.from_arrays(
        [column.values for column in columns], list(fields)
    )
    return pa.ListArray.from_arrays(columns[0].offsets, structs)


def unpack_struct_fields(structs: pa.ListScalar, *names: str) -> list[np.ndarray]:
    """Extract the named fields from one row of ``pack_struct_lists`` output. A null row yields empty arrays."""
    return [
        structs.values.field(name).to_numpy() if structs.is_valid else _EMPTY_ARRAY
        for name in names
    ]


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def iter_chunk_ranges(
    offsets: np.ndarray, chunk_size: int
) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges, splitting after each item that reaches the next multiple of ``chunk_size``."""
    chunk_starts = np.flatnonzero(np.diff(offsets[:-1] // chunk_size, prepend=-1))
    return pairwise([*chunk_starts.tolist(), len(offsets) - 1])


def chunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_size: int = 2**20, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Slice batches to about ``chunk_size`` bytes of ``column`` to bound task memory. Rows are never split."""
    for batch in filter(len, batches):
        for start, end in iter_chunk_ranges(
            to_byte_buffer(batch[column])[1], chunk_size
        ):
            yield batch.slice(start, end - start)


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the half-open integer ranges ``[start, end)`` into one array."""
    offsets = lengths_to_offsets(ends - starts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    mixed = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span. Spans may overlap but must not be empty."""
    if not len(starts):
        return np.empty(0, np.uint64)
    block_counts = (ends - starts + 7) >> 3
    block_offsets = lengths_to_offsets(block_counts)
    byte_offsets = 8 * np.arange(block_offsets[-1]) + np.repeat(
        starts - 8 * block_offsets[:-1], block_counts
    )
    remaining_bytes = np.repeat(ends, block_counts) - byte_offsets
    blocks = (
        sliding_uint64(data)[byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    return np.add.reduceat(
        mix64(blocks + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA),
        block_offsets[:-1],
    )


def sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of each sliding window's minimum hash by its upper 32 bits, breaking ties by lowest index."""
    minima = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        minima = np.minimum(minima[:-step], minima[step:])
        current_size += step
    return (minima & 0xFFFFFFFF).view(np.int64)
