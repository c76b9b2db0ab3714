"""Queries that run the corpus operators on the tables in a data directory, using production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, expr

from turnledger.llm.decontamination import find_contamination
from turnledger.llm.licenses import scan_licenses
from turnledger.llm.mixing import plan_mix
from turnledger.llm.near_duplicates import cluster_near_duplicates
from turnledger.llm.quality import evaluate_quality
from turnledger.llm.repeated_passages import remove_repeated_passages
from turnledger.llm.tables import lookup_join, stored
from turnledger.llm.token_files import read_token_files, write_token_files
from turnledger.llm.tokenization import resolve_tokenizer_path
from turnledger.llm.url_filters import is_junk_page, classify_urls, build_rule_table
from turnledger.llm.warc import read_archives, write_archives
from turnledger.sources.workspace import new_work_folder

MIX_SETTINGS = {"weights": (5, 2, 1), "budget_share": 1.5, "max_epochs": 2}
TOKENIZER_FILENAME = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the thresholds for its language and source."""
    evaluated = evaluate_quality(read_table(spark, data_dir, "documents"))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        array_join("outliers", ",").alias("outliers"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), **MIX_SETTINGS)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of 400+ bytes and return per-document counts and a digest of the remaining text.

    ``n_shared_words`` counts words in passages of over 50 words shared with another document, removed or not.
    """
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), min_words=51
    )
    summary_exprs = ["bigint(size(spans)) AS n_spans", "sha2(kept, 256) AS kept_sha256"]
    shared_words_expr = "aggregate(shared_spans, 0L, (total, span) -> total + span.end - span.start) AS n_shared_words"
    return deduplicated.selectExpr(
        "doc_id", "n_bytes", "n_removed", *summary_exprs, shared_words_expr
    )


def web_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC bundles, then read back each page's record with revisits resolved."""
    output_dir = new_work_folder(spark, "web_archives")
    write_archives(read_table(spark, data_dir, "pages"), output_dir)
    payload_exprs = [
        "bigint(length(payload)) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
    ]
    join_key_expr = "nvl(refers_to_record, record_id) AS holder"
    records = stored(
        read_archives(spark, output_dir).selectExpr(
            "page_id", "record_type", join_key_expr, *payload_exprs
        )
    )
    responses, revisits = (
        records.filter(col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    referenced = responses.join(
        revisits.select("holder").distinct(), "holder", "semi"
    ).drop("record_type")
    originals = stored(referenced.withColumnRenamed("page_id", "refers_to").distinct())
    resolved = lookup_join(
        revisits.select("page_id", "record_type", "holder"), originals, ["holder"]
    )
    pages = resolved.unionByName(responses, allowMissingColumns=True)
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is retained as the representative."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents")).drop(
        "row_digest"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages and summarise the matching items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_exprs = [
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
    ]
    return contamination.selectExpr(
        "doc_id", "n_words", "n_hit", *item_exprs, "contaminated"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to the junk rate of its path template."""
    return classify_urls(
        read_table(spark, data_dir, "pages"),
        build_rule_table(spark, URL_RULES),
        is_junk_page(),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses each document names or quotes, with match positions for the four base licenses."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.withColumn(
        "base", expr("filter(matches, match -> match.is_base)")
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(matches.label)), ',') AS labels",
        "nvl(array_max(matches.score), 0D) AS score",
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, then report each document's offset and checksum from those files."""
    return export_tokens(read_table(spark, data_dir, "documents"))


def export_tokens(docs: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Run the ``token_files`` export on any corpus. ``output_dir`` defaults to a new shared work directory."""
    output_dir = output_dir or new_work_folder(docs.sparkSession, "token_files")
    write_token_files(
        docs, output_dir, resolve_tokenizer_path(TOKENIZER_FILENAME), EOS_TOKEN_ID
    )
    documents = read_token_files(docs.sparkSession, output_dir)
    return documents.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
