"""Patched frame-of-reference (PFOR) encoding for unsigned integers (Zukowski et al., 2006).

Each block stores its values as offsets from the block minimum, at a bit width that fits a given percentile
of them. The upper bits of larger offsets go to an exception list. A block of width w consists of w *bit
planes* of 32 bytes; plane b holds bit b of all 256 values.
"""

from typing import NamedTuple

import numpy as np

BLOCK = 256
PLANE_BYTES = BLOCK // 8
_EXCEPTION_BITS = 24


class PackedBlocks(NamedTuple):
    """Per-block minimums, bit widths and exception counts, followed by the concatenated bit planes and exceptions."""

    bases: np.ndarray
    widths: np.ndarray
    n_exceptions: np.ndarray
    planes: np.ndarray
    slots: np.ndarray
    upper_bits: np.ndarray


def pack(values: np.ndarray, percentile: float = 0.9) -> PackedBlocks:
    """Encode values, padding the final block with the last value.

    A block falls back to its full bit width if its exceptions would cost more than the narrower width saves.
    """
    blocks = np.concatenate(
        [values, np.repeat(values[-1:], -len(values) % BLOCK)]
    ).reshape(-1, BLOCK)
    sorted_blocks = np.sort(blocks, axis=1)
    bases = sorted_blocks[:, 0].copy()
    blocks = blocks - bases[:, None]
    narrow_widths, full_widths = (
        _bit_lengths(sorted_blocks[:, rank] - bases)
        for rank in (int(percentile * (BLOCK - 1)), -1)
    )
    n_outliers = np.count_nonzero(blocks >> narrow_widths[:, None], axis=1)
    widths = np.where(
        n_outliers * _EXCEPTION_BITS < (full_widths - narrow_widths) * BLOCK,
        narrow_widths,
        full_widths,
    )

    planes = np.empty((len(blocks), widths.max(initial=0), PLANE_BYTES), np.uint8)
    for bit in range(planes.shape[1]):
        if bit % 8 == 0:
            byte = (blocks >> bit).astype(np.uint8)
        planes[:, bit] = np.packbits(byte & (1 << bit % 8)).reshape(-1, PLANE_BYTES)

    upper_bits = (blocks >> widths[:, None]).ravel()
    exception_indices = np.flatnonzero(upper_bits != 0)
    n_exceptions = np.bincount(exception_indices // BLOCK, minlength=len(blocks))
    plane_mask = np.arange(planes.shape[1]) < widths[:, None]
    return PackedBlocks(
        bases,
        widths,
        n_exceptions,
        planes[plane_mask],
        (exception_indices % BLOCK).astype(np.uint8),
        upper_bits[exception_indices],
    )


def unpack(blocks: PackedBlocks) -> np.ndarray:
    """Decode all values in the blocks, including padding."""
    widths = blocks.widths.astype(np.uint32)
    planes = np.zeros((len(widths), widths.max(initial=0), PLANE_BYTES), np.uint8)
    planes[np.arange(planes.shape[1]) < widths[:, None]] = blocks.planes.reshape(
        -1, PLANE_BYTES
    )
    values = np.repeat(blocks.bases.astype(np.uint32), BLOCK)
    for shift in range(0, planes.shape[1], 8):
        byte = np.zeros(len(values), np.uint8)
        for bit in range(shift, min(shift + 8, planes.shape[1])):
            byte |= np.unpackbits(planes[:, bit]) * np.uint8(1 << bit % 8)
        values += byte.astype(np.uint32) << shift

    block_indices = np.repeat(np.arange(len(widths)), blocks.n_exceptions)
    values[block_indices * BLOCK + blocks.slots] += (
        blocks.upper_bits.astype(np.uint32) << widths[block_indices]
    )
    return values


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.uint32)
