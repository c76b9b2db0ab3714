"""Encode Arrow batches of text into token ids using a ``tokenizers`` file."""

import json
import os
from functools import cached_property, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from turnledger.llm.arrays import to_binary_array, to_list_array, to_byte_buffer
from turnledger.llm.piece_cache import PieceCache

CHUNK_BYTES = 2**21
_MEMORY_BYTES = 2**24
_WHITESPACE_BYTES = b" \n"
_PUNCTUATION_BYTES = b".,;:!?)*#$%&"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    With a byte-level tokenizer, a token never crosses from a visible character into whitespace, or from a letter
    into punctuation. Texts are split at these boundaries and only uncached pieces are tokenized, which avoids
    most of the work. Other tokenizers receive whole texts. Broadcast the encoder so that each worker
    reuses its piece cache across tasks.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._cuts_words = _splits_into_words(json.loads(self._definition))

    @cached_property
    def _cache(self) -> PieceCache:
        return PieceCache(_MEMORY_BYTES)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and their offsets: the start of each text, then the end of the last."""
        data, offsets = to_byte_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._cuts_words:
            is_boundary[2:-1] = _token_boundary_mask(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = self._cache.ids_of(
            to_binary_array(data, boundaries), self._encode_each
        )
        # An idle worker would otherwise retain the memory allocated for the last hash table.
        pa.default_memory_pool().release_unused()
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[
            np.searchsorted(boundaries, offsets)
        ].astype(np.int64)

    def _encode_each(self, pieces: pa.Array) -> pa.ListArray:
        ids, offsets = [], [0]
        for piece in pieces.to_pylist():
            ids += self._tokenizer.encode(
                piece.decode(errors="replace"), add_special_tokens=False
            ).ids
            offsets.append(len(ids))
        return to_list_array(np.array(ids, np.uint32), np.array(offsets))


def _splits_into_words(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens") or []
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not any(
            token.get("rstrip")
            or set(token["content"].encode())
            & set(_WHITESPACE_BYTES + _PUNCTUATION_BYTES)
            for token in added_tokens
        )
    )


def _token_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over ``data[2:]`` marking whitespace after a visible character, or punctuation after a letter.

    Only characters with an unambiguous class are considered: ASCII, plus U+00E0 to U+00F6 as letters.
    """

    def is_in(values: np.ndarray, members: bytes) -> np.ndarray:
        return reduce(np.logical_or, (values == member for member in members))

    before_previous = data[:-2]
    previous = data[1:-1]
    current = data[2:]
    after_letter = ((previous | 0x20) - 0x61 < 26) | (
        (before_previous == 0xC3) & (previous - 0xA0 <= 0x16)
    )
    return (
        is_in(current, _WHITESPACE_BYTES) & (after_letter | (previous - 0x21 < 0x5E))
    ) | (is_in(current, _PUNCTUATION_BYTES) & after_letter)
