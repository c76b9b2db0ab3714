from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tests.llm.corpora import count_rows_by, with_conflicting_columns
from turnledger.llm.queries import URL_RULES
from turnledger.llm.url_filters import is_junk_page, classify_urls, build_rule_table
from turnledger.operators.frames import create_small_dataframe

# All hosts and paths are synthetic test data.


def run_url_filter(spark, labelled_urls, rules=()):
    rows = [
        (None if i == 1 else i // 2, *entry) for i, entry in enumerate(labelled_urls)
    ]
    pages_df = with_conflicting_columns(
        create_small_dataframe(
            spark, rows, {"page_id": "bigint", "url": "string", "bad": "boolean"}
        )
    )
    return classify_urls(pages_df, build_rule_table(spark, rules), col("bad"))


def test_longest_matching_rule_takes_precedence(spark):
    deep_path = "/a" * 3_000
    expected = [
        ("https://Shop.COM/x?y=/en/", "shop.com", "/x", "com/", "allow"),
        (
            "http://example.com/en/1#top",
            "example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "http://example.com/en/1#top",
            "example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "http://a.b.example.com/en/",
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        (
            "http://m.www.example.com/en/2",
            "m.www.example.com",
            "/en/2",
            "www.example.com/en/",
            "allow",
        ),
        ("http://myexample.com/en/2", "myexample.com", "/en/2", "com/", "allow"),
        ("http://example.com/EN/2", "example.com", "/EN/2", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("x://net/es/\n://y/", "net", "/es/\n://y/", "net/es/", "block"),
        ("http://a.net:80/fr/", "a.net:80", "/fr/", None, "allow"),
        ("http://É.planet/fr/", "É.planet", "/fr/", None, "allow"),
        (f"http://deep.org{deep_path}", "deep.org", deep_path, None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    result_df = run_url_filter(spark, [(row[0], None) for row in expected], URL_RULES)
    assert count_rows_by(result_df, "host", "path", "rule", "verdict") == Counter(
        row[1:] for row in expected
    )


def test_templates_are_generalised_merged_and_classified_by_label(spark):
    slugs = [first + second for first in "ghijk" for second in "mnopqr"]
    urls = [(f"http://a.org/tag/{slug}/feed", True) for slug in slugs] + [
        ("http://a.org/tag/unseen/feed", None)
    ]
    urls += [(f"http://a.org/post/{i}.html", i == 7) for i in range(30)]
    urls += [(f"http://b.org/tag/{slug}/feed", False) for slug in slugs]
    # No single language has enough labels to be blocked, but the merged template does.
    urls += [
        (f"http://c.org/{lang}/ad/{n}", n < 2 or None)
        for lang in ("de", "en", "es", "fr")
        for n in range(6)
    ]
    urls += [(f"http://c.org/docs/{i}", None) for i in range(6)] + [
        ("http://d.org/0123456789abcdef0", True)
    ]

    result_df = (
        run_url_filter(spark, urls)
        .groupBy("host", "template", "verdict")
        .agg(count("*"), F.max("purity"))
    )
    assert {tuple(row[:3]): tuple(row[3:]) for row in result_df.collect()} == {
        ("a.org", "/tag/*/feed", "block"): (31, pytest.approx(30.4 / 32)),
        ("a.org", "/post/{n}.html", "allow"): (30, pytest.approx(1.4 / 32)),
        ("b.org", "/tag/*/feed", "allow"): (30, pytest.approx(0.4 / 32)),
        ("c.org", "/*/ad/{n}", "block"): (24, pytest.approx(8.4 / 10)),
        ("c.org", "/docs/{n}", "allow"): (6, pytest.approx(0.2)),
        ("d.org", "/*", "allow"): (1, pytest.approx(1.4 / 3)),
    }


def test_detects_junk_pages_from_visible_text(spark):
    cases = {
        f"<p>{'word &amp; ' * 50}</p>": False,
        f"<p>{'word ' * 49}</p><script>{'code ' * 90}": True,
        f"<p>{'word### ' * 90}</p>": True,
        "": True,
        None: None,
    }
    pages_df = create_small_dataframe(
        spark, [(html,) for html in cases], {"html": "string"}
    )
    assert dict(pages_df.select("html", is_junk_page()).collect()) == cases


def test_empty_input_returns_no_rows(spark):
    assert run_url_filter(spark, [], URL_RULES).isEmpty()
