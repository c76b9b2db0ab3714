"""Quality rules with adaptive thresholds per language and source, implemented as DataFrame expressions.

Four signals are computed for every text and summarised in logarithmic histograms (Masson et al.,
"DDSketch", 2019). Each sketch estimates any quantile within one percent, has at most a few thousand
buckets, and merges by adding counts, so it is independent of partitioning and row order. A document
is rejected if a signal lies far outside its group's interquartile range (IQR). Unlike a percentile cutoff,
this drops nothing from a clean source and tolerates high symbol ratios in sources of program code.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    ceil,
    coalesce,
    col,
    expr,
    flatten,
    get,
    greatest,
    length,
    lit,
    log,
    regexp_count,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from turnledger.llm.corpus import (
    ROW_KEY,
    NON_WHITESPACE_PATTERN,
    resample,
    row_key,
    text_or_empty,
)
from turnledger.llm.expressions import evaluate_once
from turnledger.llm.tables import null_safe_join, lookup_join, stored

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOL_PATTERN = "[#*$%&|<>]"

_GROUP_KEYS = ("lang", "source")
_BUCKET_RATIO = 1.02
# Sentinel bucket index, low enough that its value underflows to 0.
_ZERO_BUCKET = -(2**30)


@dataclass(frozen=True)
class QualitySignal:
    """A quality signal defined as a ratio of two count columns. ``min_spread`` is the floor applied to its IQR."""

    name: str
    count: str
    per: str
    min_spread: float
    low_is_bad: bool = False

    @property
    def value(self) -> Column:
        return try_divide(self.count, self.per)


QUALITY_SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", 0.6, low_is_bad=True),
    QualitySignal("symbols", "n_symbols", "n_words", 0.04),
    QualitySignal("dup_lines", "n_dup_lines", "n_lines", 0.12),
    QualitySignal("repeat_words", "n_repeat_words", "n_words", 0.12),
)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Compute the per-row counts used by the quality rules, without a shuffle. Null text has no words.

    ``word_chars`` counts code points in words, ``n_lines`` non-blank lines, and ``n_dup_lines`` those that
    duplicate an earlier line. ``n_repeat_words`` counts words covered by a trigram that occurs more than once.
    """
    normalized_text = reduce(
        lambda text, char: replace(text, lit(char), lit(" ")),
        "\t\n\v\f\r",
        text_or_empty(),
    )
    tokenized = docs.select(
        *row_key(docs),
        *(col(name).cast("string") for name in _GROUP_KEYS),
        length(text_or_empty()).alias("length"),
        regexp_count(text_or_empty(), lit(SYMBOL_PATTERN)).alias("n_symbols"),
        split(normalized_text, " ").alias("pieces"),
        F.filter(
            split(text_or_empty(), "\n"),
            lambda line: line.rlike(NON_WHITESPACE_PATTERN),
        ).alias("lines"),
    ).withColumn("words", array_remove("pieces", ""))
    counts = {
        "n_words": size("words"),
        "word_chars": col("length") - (size("pieces") - 1),
        "n_symbols": col("n_symbols"),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": evaluate_once(
            col("words"), _count_words_in_repeated_trigrams
        ),
    }
    return tokenized.select(
        *ROW_KEY,
        *_GROUP_KEYS,
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )


def _count_words_in_repeated_trigrams(words: Column) -> Column:
    def build_trigram(word: Column, pos: Column) -> Column:
        return struct(
            xxhash64(word, words[pos + 1], words[pos + 2]).alias("hash"),
            pos.alias("place"),
        )

    def find_repeated_positions(ordered: Column) -> Column:
        def is_duplicate(gram: Column, idx: Column) -> Column:
            return (gram["hash"] == get(ordered, idx - 1)["hash"]) | (
                gram["hash"] == get(ordered, idx + 1)["hash"]
            )

        return F.filter(ordered, is_duplicate)["place"]

    trigrams = transform(
        F.slice(words, 1, greatest(size(words) - 2, lit(0))), build_trigram
    )
    positions = evaluate_once(sort_array(trigrams), find_repeated_positions)
    return size(
        array_distinct(
            flatten(transform(positions, lambda pos: sequence(pos, pos + 2)))
        )
    )


def build_quantile_sketches(metrics: DataFrame) -> DataFrame:
    """Build one sketch per language, source and ``signal``, as a count of ``documents`` per ``bucket``."""
    signals = metrics.select(
        *_GROUP_KEYS, *(signal.value.alias(signal.name) for signal in QUALITY_SIGNALS)
    )
    values = signals.unpivot(list(_GROUP_KEYS), None, "signal", "value").filter(
        "value IS NOT NULL"
    )
    bucket = when(col("value") > 0, ceil(log(_BUCKET_RATIO, "value"))).otherwise(
        _ZERO_BUCKET
    )
    return values.groupBy(*_GROUP_KEYS, "signal", bucket.alias("bucket")).agg(
        F.count("*").alias("documents")
    )


def merge_sketches(sketches: DataFrame, keys: Sequence[str] = _GROUP_KEYS) -> DataFrame:
    """Merge sketches grouped by ``keys``, for example across crawls or across a language's sources."""
    return sketches.groupBy(*keys, "signal", "bucket").agg(
        F.sum("documents").alias("documents")
    )


def compute_quartiles(
    sketches: DataFrame, keys: Sequence[str] = _GROUP_KEYS
) -> DataFrame:
    """Return the number of ``documents`` and the ``lower`` and ``upper`` quartiles of each merged sketch."""
    window = Window.partitionBy(*keys, "signal")
    cumulative_share = F.sum("documents").over(window.orderBy("bucket")) / F.sum(
        "documents"
    ).over(window)
    bucket_value = F.pow(lit(_BUCKET_RATIO), "bucket") * (2 / (1 + _BUCKET_RATIO))
    return (
        merge_sketches(sketches, keys)
        .withColumn("share", cumulative_share)
        .groupBy(*keys, "signal")
        .agg(
            F.sum("documents").alias("documents"),
            F.min(when(col("share") >= 0.25, bucket_value)).alias("lower"),
            F.min(when(col("share") >= 0.75, bucket_value)).alias("upper"),
        )
    )


def compute_adaptive_thresholds(
    sketches: DataFrame, iqr_factor: float = 3.0, min_documents: int = 100
) -> DataFrame:
    """Compute ``min_<signal>`` and ``max_<signal>`` per language and source, ``iqr_factor`` IQRs beyond the quartiles.

    A group with fewer than ``min_documents`` falls back to its language's merged sketch, then to the corpus sketch.
    """

    def roll_up(name: str, keys: Sequence[str]) -> DataFrame:
        return compute_quartiles(sketches, keys).select(
            *keys, "signal", struct("documents", "lower", "upper").alias(name)
        )

    levels = null_safe_join(
        roll_up("own", _GROUP_KEYS), roll_up("language", ["lang"]), ["lang", "signal"]
    )
    levels = levels.join(roll_up("corpus", []), "signal")
    basis = coalesce(
        *(
            when(levels[name].documents >= min_documents, levels[name])
            for name in ("own", "language")
        )
    )
    quartiles = levels.select(
        *_GROUP_KEYS, "signal", coalesce(basis, "corpus").alias("basis")
    ).select("*", "basis.*")

    thresholds = []
    for signal in QUALITY_SIGNALS:
        iqr = greatest(col("upper") - col("lower"), lit(signal.min_spread))
        margin = when(col("signal") == signal.name, iqr_factor * iqr)
        lower_bound = F.max(col("lower") - margin) if signal.low_is_bad else lit(0.0)
        thresholds += [
            lower_bound.alias(f"min_{signal.name}"),
            F.max(col("upper") + margin).alias(f"max_{signal.name}"),
        ]
    return quartiles.groupBy(*_GROUP_KEYS).agg(*thresholds)


def evaluate_quality(
    docs: DataFrame, iqr_factor: float = 3.0, min_documents: int = 100
) -> DataFrame:
    """Return the ``compute_quality_metrics`` counts plus ``base_failed``, ``outliers`` (signal names) and ``kept``.

    In every group, a text fails the base rules if it has under 50 words or over half of its words are in
    repeated trigrams. Each input row yields one output row, and duplicate rows are counted individually.
    Null and empty texts fail the base rules, and long texts are never truncated. A null language or source
    forms its own group. Thresholds are inclusive. Empty input returns no rows.
    """
    metrics = stored(compute_quality_metrics(docs))
    thresholds = stored(
        compute_adaptive_thresholds(
            stored(build_quantile_sketches(metrics)), iqr_factor, min_documents
        )
    )
    outliers = [
        when(
            ~signal.value.between(col(f"min_{signal.name}"), col(f"max_{signal.name}")),
            signal.name,
        )
        for signal in QUALITY_SIGNALS
    ]
    evaluated = lookup_join(metrics, thresholds, _GROUP_KEYS).select(
        *metrics.columns,
        expr(
            f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words AS base_failed"
        ),
        array_compact(array(*outliers)).alias("outliers"),
    )
    return evaluated.withColumn("kept", expr("NOT base_failed AND size(outliers) = 0"))


def drop_low_quality(docs: DataFrame, **settings) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving all input columns."""
    return resample(docs, evaluate_quality(docs, **settings), col("kept"))
