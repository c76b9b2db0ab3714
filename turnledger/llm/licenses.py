"""Detect license names and notices in text using diagonal voting.

Document word k-grams are joined to template k-grams by hash. Each match votes for a *diagonal*: its position
in the document minus its offset in the template. A verbatim copy puts all its votes on one diagonal, and
each inserted or deleted word shifts later votes to an adjacent one. Nearby diagonals are therefore merged,
and the resulting span is verified against the actual words. Texts are never shuffled.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    expr,
    flatten,
    inline,
    lag,
    least,
    sort_array,
    struct,
    when,
)

from turnledger.llm.arrays import chunk_batches
from turnledger.llm.bloom import BloomFilter
from turnledger.llm.corpus import ROW_KEY, row_key, encode_utf8
from turnledger.llm.license_templates import DEFAULT_TEMPLATES, Template
from turnledger.llm.shipping import broadcast
from turnledger.llm.tables import null_safe_join, stored
from turnledger.llm.words import WordBatch

_TEMPLATE_COLUMNS = ("template", "label", "is_base", "min_score", "length", "gram")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = DEFAULT_TEMPLATES,
    gram: int = 3,
    max_drift: int = 8,
) -> DataFrame:
    """Return each row's ``n_words`` and its verified license ``matches``, sorted by start position.

    A match has the half-open word span ``start`` to ``end``, its template's ``label`` and ``is_base``, and a
    ``score``: the number of words matched in order, divided by the template or span length, whichever is
    greater. Each edit may insert or delete up to ``max_drift`` words. Case and punctuation are ignored.

    Null and empty texts have no words and no matches; long texts are not truncated. Overlapping matches are
    all listed. Duplicate rows and rows with null IDs each get a result. Empty input returns no rows.
    """
    template_ngrams = _build_template_ngrams(docs.sparkSession, templates, gram)
    doc_ngrams = stored(_build_document_ngrams(docs, template_ngrams))

    hits = doc_ngrams.select(*ROW_KEY, inline("grams")).join(template_ngrams, "hash")
    vote = struct(
        "place", "offset", (col("words") == col("template_words")).alias("genuine")
    )
    diagonals = hits.groupBy(
        *ROW_KEY, *_TEMPLATE_COLUMNS, (col("place") - col("offset")).alias("diagonal")
    )
    spans = _merge_nearby_diagonals(
        diagonals.agg(collect_set(vote).alias("votes")), max_drift
    )

    spans = spans.filter("size(votes) * gram >= min_score * length").withColumn(
        "chain", _chain_matches(col("votes"))
    )
    spans = spans.withColumn(
        "score", expr("chain.found / greatest(length, chain.end - chain.start)")
    )
    match = struct("chain.start", "chain.end", "label", "is_base", "score")
    matches = (
        spans.filter("score >= min_score")
        .groupBy(*ROW_KEY)
        .agg(collect_list(match).alias("matches"))
    )
    report = null_safe_join(doc_ngrams.drop("grams"), matches, ROW_KEY)
    return report.withColumn("matches", sort_array(coalesce("matches", array())))


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[Template], gram: int
) -> DataFrame:
    """Return every template k-gram with its ``offset``. A template shorter than k words yields a single gram."""
    tables = []
    for template_id, template in enumerate(templates):
        words = WordBatch(pa.array([template.text]))
        length = len(words.hashes)
        if not length or not 0 < template.min_score <= 1:
            raise ValueError(
                f"The template for {template.label} needs words and a score above 0 and up to 1"
            )
        gram_size = min(gram, length)
        starts = words.gram_starts(gram_size)
        metadata = (
            template_id,
            template.label,
            template.is_base,
            float(template.min_score),
            length,
            gram_size,
        )
        grams = {
            "hash": words.gram_hashes(gram_size)[starts].view(np.int64),
            "offset": starts,
            "template_words": words.spelled(starts, starts + gram_size),
        }
        tables.append(
            pa.table(
                {
                    **grams,
                    **{
                        name: [value] * len(starts)
                        for name, value in zip(_TEMPLATE_COLUMNS, metadata)
                    },
                }
            )
        )
    return spark.createDataFrame(pa.concat_tables(tables).combine_chunks())


def _build_document_ngrams(docs: DataFrame, template_ngrams: DataFrame) -> DataFrame:
    """Extract each document's k-grams for every k used by the templates, pre-filtering with a Bloom filter."""
    lengths = [row.gram for row in template_ngrams.select("gram").distinct().collect()]
    bloom_filter = broadcast(
        docs.sparkSession, BloomFilter(template_ngrams.select("hash"))
    )

    def extract_ngrams(
        words: WordBatch, length: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts = words.gram_starts(length)
        hashes = words.gram_hashes(length)
        starts = starts[bloom_filter.value.passing(hashes[starts])]
        return starts, starts + length, hashes[starts].view(np.int64)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            words = WordBatch(batch["text"])
            starts, ends, hashes = map(
                np.concatenate,
                zip(*(extract_ngrams(words, length) for length in lengths)),
            )
            positions = starts - words.bounds[words.owners[starts]]
            grams = pa.record_batch(
                {
                    "hash": hashes,
                    "place": positions,
                    "words": words.spelled(starts, ends),
                }
            )
            with_counts = batch.drop_columns("text").append_column(
                "n_words", pa.array(words.counts)
            )
            yield with_counts.append_column(
                "grams", words.by_text(starts, grams.to_struct_array())
            )

    grams_schema = "grams array<struct<hash long, place long, words array<binary>>>"
    return docs.select(*row_key(docs), encode_utf8()).mapInArrow(
        scan_batches, f"doc_id long, row_digest long, n_words long, {grams_schema}"
    )


def _merge_nearby_diagonals(diagonals: DataFrame, max_drift: int) -> DataFrame:
    """Merge the votes of nearby diagonals. Diagonals of exact-match templates are never merged."""
    window_spec = Window.partitionBy(*ROW_KEY, "template").orderBy("diagonal")
    is_new_band = (col("min_score") == 1) | (
        col("diagonal") - lag("diagonal").over(window_spec) > max_drift
    )
    bands = diagonals.withColumn("apart", is_new_band).withColumn(
        "band", count_if("apart").over(window_spec)
    )
    return bands.groupBy(*ROW_KEY, *_TEMPLATE_COLUMNS, "band").agg(
        flatten(collect_list("votes")).alias("votes")
    )


def _chain_matches(votes: Column) -> Column:
    """Chain verified matches that advance in both texts, returning their span and matched word count (``found``)."""
    gram = col("gram")

    def extend_chain(chain: Column, vote: Column) -> Column:
        end = vote["place"] + gram
        template_end = vote["offset"] + gram
        n_new_words = least(
            gram, end - chain["end"], template_end - chain["template_end"]
        )
        extended = struct(
            coalesce(chain["start"], vote["place"]),
            end,
            template_end,
            chain["found"] + n_new_words,
        )
        return when(
            vote["genuine"] & (n_new_words > 0), extended.cast(chain_type)
        ).otherwise(chain)

    chain_type = "struct<start long, end long, template_end long, found long>"
    return aggregate(
        sort_array(votes), expr("struct(NULL, 0, 0, 0)").cast(chain_type), extend_chain
    )
