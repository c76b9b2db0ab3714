"""Exact substring deduplication: remove every repeated passage in a corpus using a distributed suffix array.

Sorting one suffix per byte would shuffle dozens of times the corpus size, so the alphabet consists of
content-defined phrases (see ``phrases``) of about sixty bytes each:

1. Deduplicate identical texts. A phrase that occurs once cannot be part of a repeat, so it terminates a string.
2. Sort the suffixes of those strings (see ``suffix_array``) and compare adjacent suffixes.
   This finds all repeats, except for a partial phrase at either end.
3. Resolve those ends to exact byte offsets by comparing 128-bit digests of windows that share a core.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    flatten,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
)

from turnledger.llm.arrays import (
    unpack_struct_fields,
    chunk_batches,
    pack_arrays,
    to_list_array,
    lengths_to_offsets,
    ranges,
    pack_struct_lists,
)
from turnledger.llm.corpus import encode_utf8
from turnledger.llm.phrases import Phrases, is_within_spans, merge_spans
from turnledger.llm.shared_words import find_shared_word_bounds
from turnledger.llm.suffix_array import find_longest_repeats, build_suffix_array
from turnledger.llm.tables import Materializer, lookup_join, scratch, stored
from turnledger.operators.joins import join_group_totals

_EXCERPTS_PER_BATCH = 2**13
_WINDOWS_PER_BATCH = 2**17
_WINDOWS_PER_CORE = 2**13


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 400, depth: int = 9, min_words: int | None = None
) -> DataFrame:
    """Return each row's ``n_bytes``, removed byte ``spans``, their total ``n_removed``, and remaining text (``kept``).

    A byte is removed if it lies in a window of ``min_bytes`` UTF-8 bytes that also occurs elsewhere, in the same
    document or another. Overlapping occurrences count, and all occurrences are removed. ``kept`` is binary because
    a repeat can end inside a character. ``depth``, the number of phrases to sort by, only affects performance.

    A passage of many short words can stay under ``min_bytes``. If ``min_words`` is set, ``shared_spans`` therefore
    lists runs of at least that many input words shared with another row, as half-open spans of word positions
    (see ``words.WordBatch``). These spans are informational and do not affect what is removed.

    Null text is treated as empty, and texts shorter than ``min_bytes`` are unchanged. Long texts are searched in
    full. Duplicate rows count as repeats. Ids are passed through, including nulls. Empty input returns no rows.
    """
    if min_bytes < 3:
        raise ValueError("A passage needs at least 3 bytes")
    if min_words is not None and min_words < 1:
        raise ValueError("A passage needs at least one word")
    texts = docs.select(col("doc_id").cast("long"), encode_utf8())
    texts = texts.withColumn("digest", unhex(substring(sha2("text", 256), 1, 32)))
    long_texts = texts.drop("doc_id").filter(length("text") >= min_bytes)
    if min_words is not None:
        texts = lookup_join(
            texts, find_shared_word_bounds(texts.drop("doc_id"), min_words), ["digest"]
        )

    with scratch(docs.sparkSession) as materialize:
        # Drop the suffix sort's temporary tables before window verification creates its own.
        with scratch(docs.sparkSession) as materialize_sort:
            parsed = materialize_sort(_parse_phrases(long_texts, min_bytes))
            digest_counts = parsed.groupBy("digest").agg(
                F.min("text_id").alias("original"), count("*").alias("copies")
            )
            duplicates = materialize(digest_counts.filter("copies > 1").drop("copies"))
            distinct = lookup_join(parsed, duplicates, ["digest"]).filter(
                "text_id = nvl(original, text_id)"
            )
            matches = materialize(
                _find_phrase_matches(
                    distinct, Phrases.shortest_core(min_bytes), depth, materialize_sort
                )
            )
            candidate_keys = distinct.join(matches, "text_id", "semi")
            candidate_keys = materialize(
                candidate_keys.selectExpr(
                    "digest", "text_id", "original IS NOT NULL AS copied"
                )
            )

        candidates = lookup_join(
            long_texts, candidate_keys, ["digest"], "inner"
        ).dropDuplicates(["text_id"])
        candidates = materialize(
            _locate_matches(candidates.join(matches, "text_id"), min_bytes, depth)
        )
        candidate_windows = materialize(
            _select_candidate_windows(candidates, materialize)
        )
        unique_windows = materialize(
            _find_unique_windows(
                candidate_windows, candidates.select("text_id", "text"), min_bytes
            )
        )

        match_results = candidates.filter("NOT copied").select(
            "text_id", "digest", "sure"
        )
        match_results = match_results.join(candidate_windows, "text_id", "left").join(
            unique_windows, "text_id", "left"
        )
        full_removals = duplicates.select("digest", lit(True).alias("whole"))
        removals = stored(
            _compute_removal_spans(match_results, min_bytes).unionByName(
                full_removals, allowMissingColumns=True
            )
        )
    return _remove_spans(lookup_join(texts, removals, ["digest"]).drop("digest"))


def _parse_phrases(texts: DataFrame, min_bytes: int) -> DataFrame:
    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            parses = [Phrases(text, min_bytes) for text in batch["text"].to_pylist()]
            columns = {
                "symbol": [parse.symbols for parse in parses],
                "length": [np.diff(parse.cuts) for parse in parses],
            }
            yield pa.record_batch(
                {"digest": batch["digest"], "phrases": pack_struct_lists(columns)}
            )

    parsed = texts.mapInArrow(
        parse_batches, "digest binary, phrases array<struct<symbol long, length long>>"
    )
    return parsed.withColumn("text_id", monotonically_increasing_id())


def _find_phrase_matches(
    parsed: DataFrame, min_core_bytes: int, depth: int, materialize: Materializer
) -> DataFrame:
    """Return the longest repeat length in phrases (``shared``) starting at each ``phrase`` of each text's runs.

    Identical runs are deduplicated before sorting, since they are already known to repeat in full.
    """
    runs = materialize(_find_repeated_runs(parsed, min_core_bytes))
    strings = materialize(
        runs.groupBy("symbols")
        .count()
        .withColumn("string", monotonically_increasing_id())
    )
    suffixes = build_suffix_array(
        strings.select("string", posexplode("symbols").alias("position", "symbol")),
        depth,
        materialize,
    )
    lengths = sort_array(collect_list(struct("position", "shared")))["shared"]
    repeats = strings.join(
        find_longest_repeats(suffixes, depth)
        .groupBy("string")
        .agg(lengths.alias("shared")),
        "string",
    )

    match_expr = "struct(first + at AS phrase, IF(count > 1, size(shared) - at, found) AS shared)"
    matches = flatten(
        collect_list(expr(f"transform(shared, (found, at) -> {match_expr})"))
    )
    return (
        runs.join(repeats, "symbols").groupBy("text_id").agg(matches.alias("matches"))
    )


def _find_repeated_runs(parsed: DataFrame, min_core_bytes: int) -> DataFrame:
    """Return the ``first`` phrase and ``symbols`` of each run of recurring phrases long enough to contain a core."""
    phrases = (
        parsed.select("text_id", posexplode("phrases").alias("phrase", "own"))
        .select("*", "own.*")
        .drop("own")
    )
    recurring = phrases.groupBy("symbol").count().filter("count > 1").drop("count")
    text_window = Window.partitionBy("text_id").orderBy("phrase")
    runs = join_group_totals(phrases, recurring, ["symbol"]).withColumn(
        "run", col("phrase") - row_number().over(text_window)
    )
    symbols = sort_array(collect_list(struct("phrase", "symbol")))["symbol"].alias(
        "symbols"
    )
    aggregated_runs = runs.groupBy("text_id", "run").agg(
        F.min("phrase").alias("first"), symbols, F.sum("length").alias("length")
    )
    return aggregated_runs.filter(col("length") >= min_core_bytes).select(
        "text_id", "first", "symbols"
    )


def _locate_matches(candidates: DataFrame, min_bytes: int, depth: int) -> DataFrame:
    """Convert phrase matches into confirmed byte spans (``sure``) and ranges of ``windows`` that may repeat.

    A range is ``open`` (unresolved) if it would remove a byte outside the confirmed spans.
    """

    def locate_in_text(
        text: bytes, matches: pa.ListScalar, is_duplicate: bool
    ) -> tuple:
        phrases = Phrases(text, min_bytes)
        match_lengths = np.zeros(len(phrases.symbols), np.int64)
        np.put(match_lengths, *unpack_struct_fields(matches, "phrase", "shared"))
        confirmed = (
            np.array([[0, len(text)]])
            if is_duplicate
            else phrases.repeated_spans(match_lengths)
        )
        starts, ends, cores = phrases.possible_repeats(match_lengths, depth)
        return (
            confirmed.ravel(),
            starts,
            ends,
            cores,
            ~is_within_spans(confirmed, starts, ends - 1 + min_bytes),
        )

    def locate_in_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            confirmed, *windows = zip(
                *map(
                    locate_in_text,
                    batch["text"].to_pylist(),
                    batch["matches"],
                    batch["copied"].to_pylist(),
                )
            )
            located = batch.select(
                ["text_id", "digest", "text", "copied"]
            ).append_column("sure", pack_arrays(confirmed))
            yield located.append_column(
                "windows",
                pack_struct_lists(dict(zip(["first", "end", "core", "open"], windows))),
            )

    windows_ddl = "windows array<struct<first long, end long, core long, open boolean>>"
    return candidates.mapInArrow(
        locate_in_batches,
        f"text_id long, digest binary, text binary, copied boolean, sure array<long>, {windows_ddl}",
    )


def _select_candidate_windows(
    candidates: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return each text's unresolved ranges and those that could contain another occurrence of an unresolved window.

    A range is flagged ``crowded`` if its core is a skewed key, with too many windows to collect in one task.
    """
    windows = candidates.select("text_id", inline("windows"))
    to_verify = materialize(
        join_group_totals(
            windows.drop("open"),
            windows.filter("open").select("core").distinct(),
            ["core"],
        )
    )
    cores = to_verify.groupBy("core").agg(
        expr(f"sum(end - first) > {_WINDOWS_PER_CORE} AS crowded")
    )
    flagged = join_group_totals(
        to_verify, cores.filter("crowded"), ["core"], "left"
    ).fillna({"crowded": False})
    return flagged.groupBy("text_id").agg(
        collect_list(struct("first", "end", "core", "crowded")).alias("checked")
    )


def _find_unique_windows(
    candidate_windows: DataFrame, texts: DataFrame, min_bytes: int
) -> DataFrame:
    """Return the start offsets of candidate windows that occur only once, grouped by text."""

    def get_ranges_with_text(skewed: bool) -> DataFrame:
        filtered = candidate_windows.withColumn(
            "checked", F.filter("checked", lambda entry: entry["crowded"] == skewed)
        )
        return filtered.filter("size(checked) > 0").join(texts.hint("merge"), "text_id")

    by_core = _find_unique_by_core(
        _extract_excerpts(get_ranges_with_text(skewed=False), min_bytes), min_bytes
    )
    unique_windows = by_core.unionByName(
        _find_unique_by_digest(get_ranges_with_text(skewed=True), min_bytes)
    )
    return unique_windows.groupBy("text_id").agg(
        flatten(collect_list("unique")).alias("unique")
    )


def _extract_excerpts(candidate_windows: DataFrame, min_bytes: int) -> DataFrame:
    """Return one row per candidate range, with the ``text`` that its windows cover."""

    def extract_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            texts = batch["text"].to_pylist()
            exploded = pa.Table.from_struct_array(batch["checked"].flatten())
            exploded = exploded.append_column(
                "owner", batch["checked"].value_parent_indices()
            )
            for chunk in exploded.to_batches(_EXCERPTS_PER_BATCH):
                positions = zip(
                    *(
                        chunk[name].to_numpy().tolist()
                        for name in ("owner", "first", "end")
                    )
                )
                excerpts = [
                    texts[text_idx][start : end - 1 + min_bytes]
                    for text_idx, start, end in positions
                ]
                text_ids = batch["text_id"].take(chunk["owner"])
                yield pa.record_batch(
                    {
                        "core": chunk["core"],
                        "text_id": text_ids,
                        "at": chunk["first"],
                        "text": excerpts,
                    }
                )

    return candidate_windows.mapInArrow(
        extract_from_batches, "core long, text_id long, at long, text binary"
    )


def _find_unique_by_core(excerpts: DataFrame, min_bytes: int) -> DataFrame:
    """Find each core's unique windows in a single task, shuffling one row per range instead of one per window."""

    def compare_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            text_ids, excerpt_starts, texts = batch["excerpts"].flatten().flatten()
            dict_encoded = texts.dictionary_encode()
            distinct_texts = dict_encoded.dictionary.to_pylist()
            _, first_rows, counts = np.unique(
                dict_encoded.indices.to_numpy(), return_index=True, return_counts=True
            )
            sizes = [len(text) - min_bytes + 1 for text in distinct_texts]
            windows = (
                text[pos : pos + min_bytes]
                for text, size in zip(distinct_texts, sizes)
                for pos in range(size)
            )
            is_unique = _unique_digest_mask(
                b"".join(map(xxhash.xxh3_128_digest, windows))
            ) & np.repeat(counts == 1, sizes)

            starts = excerpt_starts.to_numpy()[first_rows]
            offsets = lengths_to_offsets(is_unique)[lengths_to_offsets(sizes)]
            unique_starts = to_list_array(
                ranges(starts, starts + sizes)[is_unique], offsets
            )
            yield pa.record_batch(
                {"text_id": text_ids.take(first_rows), "unique": unique_starts}
            ).filter(np.diff(offsets) > 0)

    cores = excerpts.groupBy("core").agg(
        collect_list(struct("text_id", "at", "text")).alias("excerpts")
    )
    return cores.mapInArrow(compare_windows, "text_id long, unique array<long>")


def _unique_digest_mask(digests: bytes) -> np.ndarray:
    """Return a boolean mask of the concatenated 128-bit digests that occur exactly once."""
    values = pa.Array.from_buffers(
        pa.binary(16), len(digests) // 16, [None, pa.py_buffer(digests)]
    )
    codes = values.dictionary_encode().indices.to_numpy()
    return np.bincount(codes)[codes] == 1


def _find_unique_by_digest(candidate_windows: DataFrame, min_bytes: int) -> DataFrame:
    """Find unique windows by grouping on their digests, which distributes skewed cores across all tasks."""

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            texts = batch["text"].to_pylist()
            starts = pack_arrays(
                [
                    ranges(*unpack_struct_fields(entries, "first", "end"))
                    for entries in batch["checked"]
                ]
            )
            exploded = pa.table(
                {"owner": starts.value_parent_indices(), "start": starts.values}
            )
            for chunk in exploded.to_batches(_WINDOWS_PER_BATCH):
                positions = zip(
                    chunk["owner"].to_numpy().tolist(),
                    chunk["start"].to_numpy().tolist(),
                )
                digests = b"".join(
                    [
                        xxhash.xxh3_128_digest(texts[idx][pos : pos + min_bytes])
                        for idx, pos in positions
                    ]
                )
                high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
                text_ids = batch["text_id"].take(chunk["owner"])
                yield pa.record_batch(
                    {
                        "high": high,
                        "low": low,
                        "text_id": text_ids,
                        "start": chunk["start"],
                    }
                )

    by_digest = candidate_windows.mapInArrow(
        hash_windows, "high long, low long, text_id long, start long"
    ).groupBy("high", "low")
    counts = by_digest.agg(
        count("*").alias("n"),
        F.min("text_id").alias("text_id"),
        F.min("start").alias("start"),
    )
    return (
        counts.filter("n = 1")
        .groupBy("text_id")
        .agg(collect_list("start").alias("unique"))
    )


def _compute_removal_spans(match_results: DataFrame, min_bytes: int) -> DataFrame:
    """Return the ``bounds`` of the spans to remove, as packed 64-bit integers, for each text with a repeat."""

    def compute_bounds(
        confirmed: pa.ListScalar, candidates: pa.ListScalar, unique: pa.ListScalar
    ) -> bytes:
        windows = ranges(*unpack_struct_fields(candidates, "first", "end"))
        starts = (
            np.setdiff1d(windows, unique.values.to_numpy(), assume_unique=True)
            if unique.is_valid
            else windows
        )
        bounds = confirmed.values.to_numpy()
        return merge_spans(
            np.append(bounds[0::2], starts), np.append(bounds[1::2], starts + min_bytes)
        ).tobytes()

    def merge_batch_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = pa.array(
                map(compute_bounds, batch["sure"], batch["checked"], batch["unique"]),
                pa.binary(),
            )
            yield pa.record_batch({"digest": batch["digest"], "bounds": spans})

    return match_results.mapInArrow(
        merge_batch_spans, "digest binary, bounds binary"
    ).filter("length(bounds) > 0")


def _remove_spans(texts: DataFrame) -> DataFrame:
    has_word_bounds = "word_bounds" in texts.columns

    def remove_from_text(
        text: bytes, packed_bounds: bytes | None, remove_all: bool | None
    ) -> tuple:
        bounds = (
            np.array([0, len(text)])
            if remove_all
            else np.frombuffer(packed_bounds or b"", np.int64)
        )
        kept_bounds = [0, *bounds.tolist(), len(text)]
        return (
            len(text),
            bounds[0::2],
            bounds[1::2],
            b"".join(text[a:b] for a, b in zip(kept_bounds[0::2], kept_bounds[1::2])),
        )

    def remove_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            columns = (batch[name].to_pylist() for name in ("text", "bounds", "whole"))
            sizes, starts, ends, cleaned_texts = zip(*map(remove_from_text, *columns))
            spans = pack_struct_lists({"start": starts, "end": ends})
            output_cols = {
                "doc_id": batch["doc_id"],
                "n_bytes": sizes,
                "spans": spans,
                "kept": cleaned_texts,
            }
            if has_word_bounds:
                output_cols["shared_spans"] = _unpack_spans(batch["word_bounds"])
            yield pa.record_batch(output_cols)

    spans_type = "array<struct<start long, end long>>"
    shared_ddl = f", shared_spans {spans_type}" if has_word_bounds else ""
    result = texts.mapInArrow(
        remove_from_batches,
        f"doc_id long, n_bytes long, spans {spans_type}, kept binary{shared_ddl}",
    )
    return result.withColumn("n_removed", col("n_bytes") - length("kept"))


def _unpack_spans(packed_bounds: pa.Array) -> pa.Array:
    bounds = [
        np.frombuffer(packed or b"", np.int64) for packed in packed_bounds.to_pylist()
    ]
    return pack_struct_lists(
        {"start": [row[0::2] for row in bounds], "end": [row[1::2] for row in bounds]}
    )
