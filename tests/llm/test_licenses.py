import random
from collections import Counter

import pytest

from tests.llm.corpora import (
    make_corpus_df,
    split_normalized_words,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from turnledger.llm.license_templates import BASE_PHRASES, NOTICE_TEMPLATES, Template
from turnledger.llm.licenses import scan_licenses

MIT = next(
    split_normalized_words(template.text)
    for template in NOTICE_TEMPLATES
    if template.label == "mit"
)


def find_base_phrase_positions(text):
    words = split_normalized_words(text)
    phrases = [
        (split_normalized_words(template.text), template.label)
        for template in BASE_PHRASES
    ]
    return tuple(
        (start, label)
        for start in range(len(words))
        for phrase, label in phrases
        if words[start : start + len(phrase)] == phrase
    )


def test_base_phrases_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        "GNU general",
        "general",
        "Public License",
        "license",
        "Apache",
        "MIT",
        "cc",
        "BY",
        "CC-BY",
        "émit",
        "x",
    ]
    rows = (
        make_documents(
            " ".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(120)
        )
        + make_edge_case_documents()
    )
    rows += [rows[1], (None, "MIT\nLicense", None, None)]
    actual = Counter(
        (
            row.doc_id,
            row.n_words,
            tuple((match.start, match.label) for match in row.matches if match.is_base),
        )
        for row in scan_licenses(make_corpus_df(spark, rows)).collect()
    )
    assert actual == Counter(
        (
            row[0],
            len(split_normalized_words(row[1])),
            find_base_phrase_positions(row[1]),
        )
        for row in rows
    )


def test_matches_edited_notices_across_alignment_diagonals(spark):
    filler = generate_text(random.Random(2), 10).split()
    variants = {
        "verbatim": MIT,
        "inserted": [*MIT[:8], "by", "its", "owner", *MIT[8:]],
        "dropped": MIT[:13] + MIT[15:],
        "twice": MIT + filler + MIT,
        "halved": MIT[:14],
        "reordered": MIT[18:] + MIT[9:18] + MIT[:9],
        "far apart": MIT[:14] + filler * 3 + MIT[14:],
    }
    scanned_df = scan_licenses(
        make_corpus_df(
            spark,
            make_documents(" ".join(filler + words) for words in variants.values()),
        )
    )
    actual = {
        name: [
            (match.start, match.end, match.label, match.score) for match in row.matches
        ]
        for name, row in zip(variants, scanned_df.orderBy("doc_id").collect())
    }
    n = len(MIT)
    assert actual == {
        "verbatim": [(10, 10 + n, "mit", 1)],
        "inserted": [(10, 13 + n, "mit", n / (n + 3))],
        "dropped": [(10, 8 + n, "mit", (n - 2) / n)],
        "twice": [(10, 10 + n, "mit", 1), (20 + n, 20 + 2 * n, "mit", 1)],
        "halved": [],
        "reordered": [],
        "far apart": [],
    }


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="needs words"):
        scan_licenses(make_corpus_df(spark, []), [Template("none", "...")])


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_corpus_df(spark, [])).isEmpty()
