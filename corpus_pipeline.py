"""Five-stage pipeline that turns raw documents into token files for a training mix.

Each stage takes ``(spark, docs, sf_dir)``. Its output is written to Parquet and passed to the next stage as ``docs``.
"""

from pyspark.sql import DataFrame, SparkSession

from turnledger.llm.decontamination import drop_contaminated
from turnledger.llm.mixing import mix_sources
from turnledger.llm.near_duplicates import drop_near_duplicates
from turnledger.llm.quality import drop_low_quality
from turnledger.llm.queries import MIX_SETTINGS, export_tokens, read_table
from turnledger.llm.tables import materialize_to_parquet
from turnledger.sources.workspace import new_work_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents, including null and empty texts. Duplicate rows are kept or dropped together."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster, and deduplicate identical rows."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a passage from the benchmark in ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice, keeping its id, to meet per-source targets. Drop documents with no words."""
    return mix_sources(docs, **MIX_SETTINGS)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows to token files in the shared directory, then read back each row's location and checksum."""
    return export_tokens(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mix", mix),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``. Extra columns pass through; empty input gives empty output."""
    docs = read_table(spark, sf_dir, "documents")
    work_dir = new_work_folder(spark, "corpus_pipeline")
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), f"{work_dir}/{name}")
    return docs
