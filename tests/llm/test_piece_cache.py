"""Tests for the token id cache, using a fake encoder that maps each piece to its byte values."""

from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from turnledger.llm.piece_cache import PieceCache


def lookup_token_ids(cache, pieces, miss_counts):
    def encode(uncached_pieces):
        miss_counts.update(uncached_pieces.to_pylist())
        return pa.array(
            [list(piece) for piece in uncached_pieces.to_pylist()],
            pa.list_(pa.uint32()),
        )

    return cache.ids_of(pa.array(pieces, pa.binary()), encode).to_pylist()


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.binary(min_size=1, max_size=20)), max_size=12),
    st.sampled_from([0, 40, 300, 2**16]),
)
def test_collisions_and_evictions_do_not_change_token_ids(batches, max_bytes):
    cache = PieceCache(max_bytes)
    for pieces in batches * 2:
        assert lookup_token_ids(cache, pieces, Counter()) == [
            list(piece) for piece in pieces
        ]


def test_evicts_rare_pieces_and_retains_late_arriving_frequent_piece():
    cache, miss_counts = PieceCache(2**16), Counter()
    for batch in range(200):
        rare_pieces = [b"%0100d" % (10 * batch + i) for i in range(10)]
        lookup_token_ids(
            cache, rare_pieces + [b"frequent"] * (2 if batch >= 50 else 0), miss_counts
        )
    lookup_token_ids(cache, [b"%0100d" % 1_000], miss_counts)
    assert miss_counts[b"frequent"] == 1 and miss_counts[b"%0100d" % 1_000] == 2
