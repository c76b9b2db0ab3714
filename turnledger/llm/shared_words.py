"""Find passages shared between documents, using a minimum length in words rather than bytes.

Identical texts are deduplicated first. Identical word windows have the same *anchor* (minimizer): the n-gram with
the smallest hash in the window. Only windows whose anchor occurs in at least two texts are therefore compared,
using a hash of the full window.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    expr,
    inline,
    monotonically_increasing_id,
    struct,
)

from turnledger.llm.arrays import (
    unpack_struct_fields,
    chunk_batches,
    ranges,
    pack_struct_lists,
    sliding_argmin,
)
from turnledger.llm.phrases import merge_spans
from turnledger.llm.tables import lookup_join, scratch, stored
from turnledger.llm.words import WordBatch
from turnledger.operators.joins import join_group_totals


def find_shared_word_bounds(texts: DataFrame, min_words: int) -> DataFrame:
    """Return, per ``digest``, the spans of ``text`` sharing at least ``min_words`` consecutive words with another row.

    ``word_bounds`` holds the starts and ends of the half-open spans as packed 64-bit integers.
    Texts without a shared span are omitted.
    """
    with scratch(texts.sparkSession) as materialize:
        anchored = materialize(_compute_anchor_ranges(texts, min_words))
        digest_counts = anchored.groupBy("digest", "n_windows").agg(
            F.min("text_id").alias("original"), count("*").alias("n")
        )
        duplicates = materialize(digest_counts.filter("n > 1").drop("n"))
        deduplicated = lookup_join(
            anchored, duplicates.drop("n_windows"), ["digest"]
        ).filter("text_id = nvl(original, text_id)")
        candidate_windows = materialize(_select_candidate_windows(deduplicated))
        candidates = deduplicated.join(candidate_windows, "text_id", "semi")
        candidates = materialize(
            candidates.selectExpr("digest", "text_id", "original IS NOT NULL AS copied")
        )

        candidate_texts = lookup_join(
            texts, candidates, ["digest"], "inner"
        ).dropDuplicates(["text_id"])
        hashed = materialize(
            _hash_windows(
                candidate_texts.join(candidate_windows.hint("merge"), "text_id"),
                min_words,
            )
        )
        match_results = hashed.filter("NOT copied").join(
            _find_unshared_windows(hashed).hint("merge"), "text_id", "left"
        )
        full_matches = duplicates.selectExpr(
            "digest", "array(struct(0L AS first, n_windows AS end)) AS checked"
        )
        match_results = match_results.select("digest", "checked", "echoes", "unshared")
        return stored(
            _compute_word_bounds(
                match_results.unionByName(full_matches, allowMissingColumns=True),
                min_words,
            )
        )


def _compute_anchor_ranges(texts: DataFrame, min_words: int) -> DataFrame:
    """Group consecutive ``windows`` with the same anchor into ranges, for each text of at least ``min_words`` words."""
    ngram_size = max(1, min_words // 3)

    def compute_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            words = WordBatch(batch["text"])
            hashes = words.gram_hashes(ngram_size)
            starts = words.gram_starts(min_words)
            anchor_indices = sliding_argmin(hashes, min_words - ngram_size + 1)[starts]
            change_points = np.flatnonzero(np.diff(anchor_indices, prepend=-1))
            run_starts = starts[change_points]
            run_lengths = np.diff(change_points, append=len(starts))
            local_starts = run_starts - words.bounds[words.owners[run_starts]]
            fields = {
                "anchor": hashes[anchor_indices[change_points]].view(np.int64),
                "first": local_starts,
                "end": local_starts + run_lengths,
            }
            windows = words.by_text(
                run_starts, pa.record_batch(fields).to_struct_array()
            )
            columns = {
                "digest": batch["digest"],
                "n_windows": words.counts - min_words + 1,
                "windows": windows,
            }
            yield pa.record_batch(columns).filter(words.counts >= min_words)

    windows_ddl = "windows array<struct<anchor long, first long, end long>>"
    anchored = texts.mapInArrow(
        compute_anchors, f"digest binary, n_windows long, {windows_ddl}"
    )
    return anchored.withColumn("text_id", monotonically_increasing_id())


def _select_candidate_windows(anchored: DataFrame) -> DataFrame:
    """Return, per text, the window ranges whose anchor also occurs in another text."""
    windows = anchored.select("text_id", inline("windows"))
    shared_anchors = (
        windows.groupBy("anchor")
        .agg(expr("min(text_id) < max(text_id) AS is_common"))
        .filter("is_common")
    )
    candidates = join_group_totals(windows, shared_anchors.select("anchor"), ["anchor"])
    return candidates.groupBy("text_id").agg(
        collect_list(struct("first", "end")).alias("checked")
    )


def _hash_windows(candidate_texts: DataFrame, min_words: int) -> DataFrame:
    """Replace each text with its distinct hashed candidate ``windows`` and their in-text duplicates (``echoes``)."""

    def deduplicate_windows(
        hashes: np.ndarray, candidate_ranges: pa.ListScalar
    ) -> tuple:
        starts = ranges(*unpack_struct_fields(candidate_ranges, "first", "end"))
        unique_hashes, first_indices, inverse = np.unique(
            hashes[starts], return_index=True, return_inverse=True
        )
        original_starts = starts[first_indices][inverse]
        return (
            unique_hashes,
            starts[first_indices],
            starts[starts != original_starts],
            original_starts[starts != original_starts],
        )

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            words = WordBatch(batch["text"])
            hashes_by_text = np.split(
                words.gram_hashes(min_words).view(np.int64), words.bounds[1:-1]
            )
            hashes, starts, duplicate_starts, original_starts = zip(
                *map(deduplicate_windows, hashes_by_text, batch["checked"])
            )
            hashed = batch.select(["text_id", "digest", "copied", "checked"])
            hashed = hashed.append_column(
                "windows", pack_struct_lists({"hash": hashes, "start": starts})
            )
            yield hashed.append_column(
                "echoes",
                pack_struct_lists(
                    {"start": duplicate_starts, "original": original_starts}
                ),
            )

    passthrough_ddl = "text_id long, digest binary, copied boolean, checked array<struct<first long, end long>>"
    added_ddl = "windows array<struct<hash long, start long>>, echoes array<struct<start long, original long>>"
    return candidate_texts.mapInArrow(hash_batches, f"{passthrough_ddl}, {added_ddl}")


def _find_unshared_windows(hashed: DataFrame) -> DataFrame:
    """Return, per text, the start positions of the hashed windows that occur in no other text."""
    windows_by_hash = hashed.select("text_id", inline("windows")).groupBy("hash")
    hash_counts = windows_by_hash.agg(
        count("*").alias("n"),
        F.min("text_id").alias("text_id"),
        F.min("start").alias("start"),
    )
    return (
        hash_counts.filter("n = 1")
        .groupBy("text_id")
        .agg(collect_list(struct("start")).alias("unshared"))
    )


def _compute_word_bounds(match_results: DataFrame, min_words: int) -> DataFrame:
    def pack_shared_spans(
        candidate_ranges: pa.ListScalar,
        duplicates: pa.ListScalar,
        unshared: pa.ListScalar,
    ) -> bytes:
        (unshared_starts,), (duplicate_starts, original_starts) = unpack_struct_fields(
            unshared, "start"
        ), unpack_struct_fields(duplicates, "start", "original")
        unshared_starts = np.append(
            unshared_starts, duplicate_starts[np.isin(original_starts, unshared_starts)]
        )
        shared_starts = np.setdiff1d(
            ranges(*unpack_struct_fields(candidate_ranges, "first", "end")),
            unshared_starts,
            assume_unique=True,
        )
        return merge_spans(shared_starts, shared_starts + min_words).tobytes()

    def compute_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = pa.array(
                map(
                    pack_shared_spans,
                    batch["checked"],
                    batch["echoes"],
                    batch["unshared"],
                ),
                pa.binary(),
            )
            yield pa.record_batch({"digest": batch["digest"], "word_bounds": spans})

    return match_results.mapInArrow(
        compute_bounds, "digest binary, word_bounds binary"
    ).filter("length(word_bounds) > 0")
