"""Text normalization for grouping questions and error messages."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    substring_index,
    trim,
)


def normalize_text(text: Column | str) -> Column:
    """Lowercase the text, collapse consecutive spaces, tabs and line breaks into one space, and trim."""
    return trim(regexp_replace(lower(text), r"[ \t\r\n]+", " "))


def error_signature(message: str) -> Column:
    """Return the normalized first line of a message with each number replaced by ``#``."""
    return regexp_replace(
        normalize_text(substring_index(message, "\n", 1)), "[0-9]+", "#"
    )


def tokenize_words(text: Column | str) -> Column:
    """Split text into lowercase tokens of Unicode letters. Null input yields an empty array."""
    word_pattern = lit(r"[\p{L}\p{M}]+")
    return regexp_extract_all(lower(coalesce(text, lit(""))), word_pattern, 0)
