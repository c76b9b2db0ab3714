"""Allow or block URLs by explicit rules and by path templates learned per host, using only DataFrame expressions.

The paths of a host form a tree. Numbers, ids and rare segments are replaced with wildcards. Sibling
branches whose bad-page rates do not differ significantly are merged to pool their labels.
Each path from the root is then a template, which is blocked if its purity (smoothed bad-page rate) is high enough.
The tree is stored as rows and built from counts per distinct path shape, so large hosts do not cause task skew.
"""

import string
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    greatest,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    translate,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from turnledger.llm.corpus import NON_WHITESPACE_PATTERN, text_or_empty
from turnledger.llm.expressions import evaluate_once
from turnledger.llm.quality import MIN_WORDS, SYMBOL_PATTERN
from turnledger.llm.tables import lookup_join, stored
from turnledger.operators.frames import create_small_dataframe
from turnledger.operators.joins import join_group_totals

WILDCARD = "*"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_HEX_ID_PATTERN = r"[0-9a-fA-F][0-9a-fA-F-]{15,}"
_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*>|&#?\w+;"
_SHAPE_KEYS = ("host", "shape")
_COUNT_COLUMNS = ("pages", "labelled", "bad")


@dataclass(frozen=True)
class TreeSettings:
    # Minimum support: a segment seen in fewer pages for a given host and depth becomes a wildcard.
    min_pages: int = 5
    # A branch is not merged if its bad-page rate differs from its siblings' by more than this many standard errors.
    min_z: float = 2.58
    # Purity is the bad-page rate after adding ``smoothing`` pseudo-observations with a bad-page rate of ``prior``.
    smoothing: float = 2.0
    prior: float = 0.2
    block_purity: float = 0.8


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a DataFrame from (verdict, host, path) tuples, where the verdict is ``allow`` or ``block``."""
    return create_small_dataframe(
        spark, rules, {"verdict": "string", "host": "string", "path": "string"}
    )


def is_junk_page(html_column: str = "html") -> Column:
    """Flag pages with fewer than 50 visible words or more than one symbol per four words.

    Intended as a heuristic label for unlabelled crawls. Returns null for null input.
    """

    def is_junk(visible_text: Column) -> Column:
        n_symbols = regexp_count(visible_text, lit(SYMBOL_PATTERN)).cast("long")
        return regexp_count(visible_text, lit(NON_WHITESPACE_PATTERN)) < greatest(
            lit(MIN_WORDS), 4 * n_symbols
        )

    return evaluate_once(
        regexp_replace(col(html_column).cast("string"), _MARKUP_PATTERN, " "), is_junk
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    is_bad: Column,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Return ``host``, ``path``, ``rule``, ``template``, ``purity`` and ``verdict`` per page (``page_id``, ``url``).

    A rule matches its host and all subdomains by path prefix. The longest matching rule takes precedence, with ties
    resolved to ``block``; if no rule matches, the template determines the verdict. ``is_bad`` is a nullable label.

    Null URLs and URLs without ``://`` get an empty host and path and share one template. Paths may have any
    length and depth. An unlabelled template's purity equals the prior. Each input row is counted once and produces
    one output row, including duplicate rows and ids. Extra columns are ignored. Empty input produces no rows.
    """
    host, path = (
        regexp_extract(text_or_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    urls = stored(
        pages.select(
            "page_id",
            host.alias("host"),
            path.alias("path"),
            is_bad.cast("boolean").alias("bad"),
        )
    )
    normalized_path = regexp_replace(
        regexp_replace("path", _HEX_ID_PATTERN, "{id}"), "[0-9]+", "{n}"
    )
    urls = urls.withColumn("outline", normalized_path).withColumn(
        "shape", xxhash64("outline")
    )

    enriched = lookup_join(urls, stored(learn_templates(urls, settings)), _SHAPE_KEYS)
    enriched = lookup_join(
        enriched, stored(_match_rules(urls, rules)), ["host", "path"]
    )
    template_verdict = when(col("purity") >= settings.block_purity, "block").otherwise(
        "allow"
    )
    verdict = coalesce("verdict", template_verdict).alias("verdict")
    return enriched.select(
        "page_id", "host", "path", "rule", verdict, "template", "purity"
    )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence ``rule`` and its ``verdict`` for each host and path that matches a rule."""
    valid_rules = rules.selectExpr(
        "host AS domain", "nvl(path, '') AS prefix", "verdict"
    ).dropna()
    max_domain_labels = (
        valid_rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    )
    domains = array_distinct(
        array(
            *(substring_index("host", ".", -n) for n in range(1, max_domain_labels + 1))
        )
    )
    url_domains = (
        urls.select("host", "path").distinct().withColumn("domain", explode(domains))
    )
    matches = lookup_join(url_domains, valid_rules, ["domain"], "inner").filter(
        col("path").startswith(col("prefix"))
    )
    matches = matches.withColumn("rule", concat("domain", "prefix"))
    best_match = F.max(struct(length("rule"), "verdict", "rule")).alias("best")
    return (
        matches.groupBy("host", "path")
        .agg(best_match)
        .select("host", "path", "best.rule", "best.verdict")
    )


def learn_templates(urls: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return the ``template`` and its ``purity`` for each host and path shape."""
    leaves = urls.groupBy(*_SHAPE_KEYS, "outline").agg(
        count("*").alias("pages"),
        count("bad").alias("labelled"),
        count_if("bad").alias("bad"),
    )
    leaves = leaves.select(
        *_SHAPE_KEYS, *_COUNT_COLUMNS, split("outline", "/").alias("segments")
    )
    leaves = stored(_generalise_rare_segments(leaves, settings.min_pages))
    leaves = stored(_merge_similar_branches(leaves, settings.min_z))
    leaves = leaves.withColumn("template", array_join("segments", "/"))
    purity = (F.sum("bad") + settings.smoothing * settings.prior) / (
        F.sum("labelled") + settings.smoothing
    )
    templates = leaves.groupBy("host", "template").agg(purity.alias("purity"))
    return join_group_totals(
        leaves.select(*_SHAPE_KEYS, "template"), templates, ["host", "template"]
    )


def _explode_path_segments(leaves: DataFrame) -> DataFrame:
    """Explode each leaf's path into one row per ``segment``."""
    return leaves.select(
        *_SHAPE_KEYS, *_COUNT_COLUMNS, posexplode("segments").alias("depth", "segment")
    )


def _with_wildcards(segments: DataFrame, wildcard_segments: DataFrame) -> DataFrame:
    """Reassemble the leaves, replacing each segment that matches a row of ``wildcard_segments`` with a wildcard."""
    flagged = join_group_totals(
        segments,
        wildcard_segments.withColumn("wildcard", lit(WILDCARD)),
        wildcard_segments.columns,
        "left",
    )
    ordered = sort_array(
        collect_list(struct("depth", coalesce("wildcard", "segment").alias("segment")))
    )
    return flagged.groupBy(*_SHAPE_KEYS, *_COUNT_COLUMNS).agg(
        ordered["segment"].alias("segments")
    )


def _generalise_rare_segments(leaves: DataFrame, min_pages: int) -> DataFrame:
    segments = _explode_path_segments(leaves)
    support = (
        segments.filter("segment != ''")
        .groupBy("host", "depth", "segment")
        .agg(F.sum("pages").alias("pages"))
    )
    return _with_wildcards(
        segments, support.filter(col("pages") < min_pages).drop("pages")
    )


def _merge_similar_branches(leaves: DataFrame, min_z: float) -> DataFrame:
    """Merge branches that a two-proportion z-test cannot distinguish from their pooled siblings.

    Branches without labels are never merged.
    """
    ancestor_window = (
        Window.partitionBy(*_SHAPE_KEYS)
        .orderBy("depth")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    segments = _explode_path_segments(leaves).withColumn(
        "parent",
        zeroifnull(bit_xor(xxhash64("depth", "segment")).over(ancestor_window)),
    )
    branches = segments.groupBy("host", "parent", "segment").agg(
        F.sum("labelled").alias("n"), F.sum("bad").alias("bad")
    )
    parent_totals = branches.groupBy("host", "parent").agg(
        F.sum("n").alias("all_n"), F.sum("bad").alias("all_bad")
    )
    rate_difference = expr("try_divide(bad, n) - try_divide(all_bad - bad, all_n - n)")
    pooled_rate = try_divide("all_bad", "all_n")
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * expr("try_divide(1, n) + try_divide(1, all_n - n)")
    )
    similar_branches = join_group_totals(
        branches, parent_totals, ["host", "parent"]
    ).filter(rate_difference**2 <= min_z**2 * variance)
    return _with_wildcards(
        segments, similar_branches.select("host", "parent", "segment")
    )
