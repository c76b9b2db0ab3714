"""Helpers for building small synthetic test corpora."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.compare import collect_rows
from turnledger.operators.frames import create_small_dataframe

DOCUMENT_COLUMNS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
}

# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = (
    "row row_digest kept copies size rank digest spans n_words content bands each count host path tie payload items"
).split()

_SYLLABLES = "ka lo mi ne ru ta vi zo pé ßu ña 字".split()


def generate_text(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_edge_case_documents(first_id: int = 9_000) -> list[tuple]:
    """Return rows covering nulls in every column, empty, blank and long texts, a duplicate row and a duplicate id."""
    rng = random.Random(first_id)
    duplicate_row = (first_id + 5, generate_text(rng, 120), "en", "web")
    return [
        (first_id, None, "en", "web"),
        (first_id + 1, "", None, None),
        (first_id + 2, " \t\n\x0b\x0c\r", "en", None),
        (first_id + 3, "\x00İ K 😀\u00a0x\u2028y \x1f <&>", None, "web"),
        (first_id + 4, generate_text(rng, 60_000), "en", "web"),
        duplicate_row,
        duplicate_row,
        (first_id + 5, generate_text(rng, 90), "de", "web"),
        (None, generate_text(rng, 80), "en", "web"),
        (None, generate_text(rng, 80), "en", "web"),
        (None, None, None, None),
    ]


def make_documents(
    texts: Iterable[str | None], source: str = "web", first_id: int = 0
) -> list[tuple]:
    return [(doc_id, text, "en", source) for doc_id, text in enumerate(texts, first_id)]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def make_corpus_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a documents DataFrame with extra columns that collide with the operators' column names."""
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, DOCUMENT_COLUMNS)
    )


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_normalized_words(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def count_rows_by(df: DataFrame, *columns: str) -> Counter:
    """Count the rows for each distinct combination of values in ``columns``."""
    return Counter(collect_rows(df.selectExpr(*columns)))
