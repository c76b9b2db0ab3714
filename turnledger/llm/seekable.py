"""Zstandard seekable format: independent frames followed by a skippable frame that lists their sizes.

Any Zstandard tool can read the file as one stream, while the seek table allows random access to individual frames.
"""

import struct
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import zstandard

from turnledger.llm.arrays import lengths_to_offsets

# Magic numbers and layouts defined by the seekable format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_FOOTER_FORMAT = "<IBI"
_ENTRY_BYTES = 8


def build_seek_table(frame_sizes: Sequence[tuple[int, int]]) -> bytes:
    """Build the trailing seek table from each frame's compressed and decompressed sizes."""
    table = np.array(frame_sizes, "<u4").tobytes() + struct.pack(
        _FOOTER_FORMAT, len(frame_sizes), 0, _SEEKABLE_MAGIC
    )
    return struct.pack("<II", _SKIPPABLE_MAGIC, len(table)) + table


class SeekableReader:
    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = file.size() - struct.calcsize(_FOOTER_FORMAT)
        self.n_frames, flags, magic = struct.unpack(
            _FOOTER_FORMAT, file.read_at(struct.calcsize(_FOOTER_FORMAT), footer_offset)
        )
        if (flags, magic) != (0, _SEEKABLE_MAGIC):
            raise ValueError("The file does not end in a seek table")
        table = file.read_at(
            self.n_frames * _ENTRY_BYTES, footer_offset - self.n_frames * _ENTRY_BYTES
        )
        self._offsets = lengths_to_offsets(np.frombuffer(table, "<u4")[0::2]).tolist()

    def frame(self, index: int) -> bytes:
        """Decompress the frame at ``index`` and verify its checksum."""
        start, end = self._offsets[index : index + 2]
        return self._decompressor.decompress(self._file.read_at(end - start, start))
