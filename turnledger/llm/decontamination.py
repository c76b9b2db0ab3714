"""Detect benchmark passages in training documents using winnowing (Schleimer et al., 2003).

The minimum k-gram hash in each window of words is kept as a fingerprint. A window shared by a document and
a benchmark item has the same minimum k-gram in both, so joining on fingerprints has no false negatives.
Each fingerprint includes its surrounding words, and matches are extended by comparing those words, so hash
collisions cannot cause false positives. Texts are read once and never shuffled.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    expr,
    flatten,
    get,
    inline,
    lit,
    reverse,
    size,
    sort_array,
    struct,
)

from turnledger.llm.arrays import chunk_batches, mix64, sliding_argmin
from turnledger.llm.bloom import BloomFilter
from turnledger.llm.corpus import ROW_KEY, resample, row_key, encode_utf8
from turnledger.llm.expressions import common_prefix_length, evaluate_once
from turnledger.llm.shipping import broadcast
from turnledger.llm.tables import null_safe_join, stored
from turnledger.llm.words import WordBatch

_FINGERPRINTS_SCHEMA = (
    "fingerprints array<struct<hash long, window int, place long,"
    " before array<binary>, gram array<binary>, after array<binary>>>"
)
_SPANS_TYPE = "array<struct<start long, end long>>"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 7
) -> DataFrame:
    """Report the overlap between each row of ``docs`` and the benchmark items (``item_id``, ``text``).

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter. The result has
    ``n_words``, the half-open word ``spans`` covered by matching windows, their total length ``n_hit``, the
    matching ``items`` as sorted distinct strings, and ``contaminated``. ``gram`` only affects performance.

    Null and empty texts have no words and match nothing; long texts are not truncated. Duplicate rows each
    get a result, and duplicate items count once. An item with a null ID can match but is not listed.
    An empty benchmark flags no documents, and an empty corpus returns no rows.
    """
    if not 1 <= gram <= window:
        raise ValueError("A gram needs at least one word and at most those of a window")
    item_fingerprints = stored(_fingerprint_items(benchmark, window, gram))
    doc_fingerprints = stored(_fingerprint_documents(docs, item_fingerprints, gram))

    seeds = doc_fingerprints.select(*ROW_KEY, inline("fingerprints"))
    hits = seeds.alias("doc").join(
        item_fingerprints.alias("item"), ["hash", "window", "gram"]
    )
    start = col("place") - common_prefix_length(
        reverse("doc.before"), reverse("item.before")
    )
    end = (
        col("place")
        + size("gram")
        + common_prefix_length(col("doc.after"), col("item.after"))
    )
    extended = hits.select(
        *ROW_KEY,
        "window",
        "items",
        struct(start.alias("start"), end.alias("end")).alias("span"),
    )
    hits_by_doc = extended.filter("span.end - span.start >= window").groupBy(*ROW_KEY)
    matches = hits_by_doc.agg(
        collect_set("span").alias("spans"), flatten(collect_set("items")).alias("items")
    )

    report = null_safe_join(
        doc_fingerprints.drop("fingerprints"), matches, ROW_KEY
    ).withColumns(
        {
            "spans": _merge_spans(coalesce("spans", array())),
            "items": sort_array(array_distinct(coalesce("items", array()))),
        }
    )
    n_hit = expr("aggregate(spans, 0L, (total, span) -> total + span.end - span.start)")
    return report.withColumns({"n_hit": n_hit, "contaminated": size("spans") > 0})


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving all columns."""
    return resample(
        docs, find_contamination(docs, benchmark, **settings), ~col("contaminated")
    )


def winnow(words: WordBatch, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and fingerprint hash of the minimum-hash k-gram of each window within a text."""
    gram = min(gram, window)
    hashes = words.gram_hashes(gram)
    min_positions = sliding_argmin(hashes, window - gram + 1)[words.gram_starts(window)]
    positions = min_positions[np.diff(min_positions, prepend=-1) > 0]
    return positions, mix64(hashes[positions] + np.uint64(window))


def _build_fingerprints_with_context(
    words: WordBatch, gram: int, selected: Iterable[tuple[int, np.ndarray, np.ndarray]]
) -> pa.Array:
    """Build each text's fingerprints with enough context on both sides to cover any window containing them."""
    columns = (
        (np.full(len(positions), window, np.int32), positions, hashes)
        for window, positions, hashes in selected
    )
    windows, positions, hashes = map(np.concatenate, zip(*columns))
    text_starts = words.bounds[words.owners[positions]]
    text_ends = words.bounds[words.owners[positions] + 1]
    ends = positions + np.minimum(gram, windows)
    fields = {
        "hash": hashes.view(np.int64),
        "window": windows,
        "place": positions - text_starts,
        "before": words.spelled(np.maximum(text_starts, ends - windows), positions),
        "gram": words.spelled(positions, ends),
        "after": words.spelled(ends, np.minimum(text_ends, positions + windows)),
    }
    return words.by_text(positions, pa.record_batch(fields).to_struct_array())


def _fingerprint_items(benchmark: DataFrame, window: int, gram: int) -> DataFrame:
    """Fingerprint the benchmark, deduplicating passages shared by multiple ``items``, such as a prompt."""

    def select_fingerprints(
        words: WordBatch,
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        windows = np.clip(words.counts, 1, window)
        for length in np.unique(windows).tolist():
            positions, hashes = winnow(words, length, gram)
            matches_length = windows[words.owners[positions]] == length
            yield length, positions[matches_length], hashes[matches_length]

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            words = WordBatch(batch["text"])
            yield batch.drop_columns("text").append_column(
                "fingerprints",
                _build_fingerprints_with_context(
                    words, gram, select_fingerprints(words)
                ),
            )

    items = benchmark.select(col("item_id").cast("string"), encode_utf8())
    fingerprinted = items.mapInArrow(
        fingerprint_batches, f"item_id string, {_FINGERPRINTS_SCHEMA}"
    )
    passages = fingerprinted.select("item_id", inline("fingerprints")).groupBy(
        "hash", "window", "before", "gram", "after"
    )
    return passages.agg(sort_array(collect_set("item_id")).alias("items"))


def _fingerprint_documents(
    docs: DataFrame, item_fingerprints: DataFrame, gram: int
) -> DataFrame:
    """Fingerprint each document for every benchmark window length, pre-filtering with a Bloom filter."""
    window_lengths = [
        row.window for row in item_fingerprints.select("window").distinct().collect()
    ] or [gram]
    bloom_filter = broadcast(
        docs.sparkSession, BloomFilter(item_fingerprints.select("hash"))
    )

    def select_fingerprints(
        words: WordBatch,
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for length in window_lengths:
            positions, hashes = winnow(words, length, gram)
            candidates = bloom_filter.value.passing(hashes)
            yield length, positions[candidates], hashes[candidates]

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            words = WordBatch(batch["text"])
            with_counts = batch.drop_columns("text").append_column(
                "n_words", pa.array(words.counts)
            )
            yield with_counts.append_column(
                "fingerprints",
                _build_fingerprints_with_context(
                    words, gram, select_fingerprints(words)
                ),
            )

    texts = docs.select(*row_key(docs), encode_utf8())
    return texts.mapInArrow(
        fingerprint_batches,
        f"doc_id long, row_digest long, n_words long, {_FINGERPRINTS_SCHEMA}",
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. In sorted order, a start greater than the previous end marks a gap."""

    def split_at_gaps(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts,
            lambda start, index: coalesce(start > get(ends, index - 1), lit(True)),
        )
        merged_ends = F.filter(
            ends, lambda end, index: coalesce(end < get(starts, index + 1), lit(True))
        )
        return arrays_zip(merged_starts, merged_ends).cast(_SPANS_TYPE)

    bounds = struct(
        sort_array(spans["start"]).alias("starts"),
        sort_array(spans["end"]).alias("ends"),
    )
    return evaluate_once(bounds, split_at_gaps)
