"""Ingest exported JSON Lines files into the typed event log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from turnledger.functions.clock import utc_date
from turnledger.functions.json_fields import (
    Field,
    json_text_sql,
    extract_fields,
    value_sql,
)
from turnledger.operators.frames import union_by_name
from turnledger.operators.running import row_number, with_running_measures
from turnledger.sources import files, schemas
from turnledger.sources.workspace import checkpoint_dataframe

_LINE_KEY = ["file_name", "line_id"]
_ACCEPTED_SCHEMA = {
    **schemas.EVENTS,
    "file_name": "string",
    "line_id": "bigint",
    "event_date": "date",
}
_QUARANTINE_SCHEMA = {**schemas.EVENT_LINES, "outcome": "string"}

# Require ISO 8601 with a time zone. Spark's cast alone would also accept dates, local times and year zero.
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)\z"
)

_LINE_FIELDS = {
    "is_object": Field("raw_line", lambda line: rf"{line} RLIKE r'\A\s*\{{'"),
    "time_text": Field("raw_line", value_sql, ("timestamp",)),
    **{
        name: Field(
            "raw_line",
            json_text_sql if name in schemas.DOCUMENT_COLUMNS else value_sql,
            (name,),
        )
        for name in schemas.EVENTS
        if name != "event_time"
    },
}


def read_line_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of JSON Lines files as ``line_id`` (1-based per file), ``file_name`` and ``raw_line``.

    Large files are read and numbered in parallel splits; line numbers do not depend on split boundaries.
    """
    lines = spark.read.text(folder).selectExpr(
        "_metadata.file_path AS file_name",
        "value AS raw_line",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS read_order",
    )
    numbered = with_running_measures(
        lines, ["file_name"], ["read_order"], col("split_start"), line_id=row_number()
    )
    return numbered.select(*schemas.EVENT_LINES)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the parsed event columns and an ``outcome``: ``blank``, ``not_object``, ``bad_time`` or ``accepted``."""
    event_time = when(
        col("time_text").rlike(_TIMESTAMP_PATTERN),
        col("time_text").try_cast("timestamp"),
    )
    outcome_sql = """CASE WHEN trim(raw_line) = '' THEN 'blank'
                      WHEN is_object IS NOT TRUE THEN 'not_object'
                      WHEN event_time IS NULL THEN 'bad_time'
                      ELSE 'accepted' END"""
    parsed = extract_fields(
        lines.select(*schemas.EVENT_LINES), _LINE_FIELDS
    ).withColumn("event_time", event_time)
    return parsed.select(
        *schemas.EVENT_LINES, expr(outcome_sql).alias("outcome"), *schemas.EVENTS
    )


def ingest_event_lines(
    spark: SparkSession, lines: DataFrame | str, target: str
) -> DataFrame:
    """Ingest lines from a DataFrame or a folder of files and return the outcome of every line seen so far.

    Accepted events go to ``target/events``, partitioned by UTC date, and rejected lines to ``target/quarantine``.
    Both store the file name and line id, and lines already in either are skipped. The load is therefore
    idempotent: a rerun after an interruption, or after a file was appended to, adds only the missing lines.
    A rejected line is retried if its text has changed, for example if it was read while partially written.
    """
    events_path = f"{target}/events"
    quarantine_path = f"{target}/quarantine"

    def read_accepted() -> DataFrame:
        return files.read_stored(spark, events_path, schemas.to_ddl(_ACCEPTED_SCHEMA))

    def read_quarantined() -> DataFrame:
        return files.read_stored(
            spark, quarantine_path, schemas.to_ddl(_QUARANTINE_SCHEMA)
        )

    new_lines = read_line_files(spark, lines) if isinstance(lines, str) else lines
    if files.exists(spark, events_path):
        new_lines = new_lines.join(read_accepted(), _LINE_KEY, "anti")
    if had_quarantine := files.exists(spark, quarantine_path):
        new_lines = new_lines.join(read_quarantined(), [*_LINE_KEY, "raw_line"], "anti")

    rejected_text = expr("IF(outcome = 'accepted', NULL, raw_line)")
    parsed = checkpoint_dataframe(
        parse_lines(new_lines).withColumn("raw_line", rejected_text)
    )
    accepted = parsed.filter("outcome = 'accepted'").withColumn(
        "event_date", utc_date("event_time")
    )
    partitioned = files.repartition_by_day(
        accepted.select(*_ACCEPTED_SCHEMA), ["event_time"]
    )
    files.append_load(partitioned, events_path, "event_date")
    files.append_load(
        parsed.filter("outcome <> 'accepted'").select(*_QUARANTINE_SCHEMA),
        quarantine_path,
    )

    rejected = read_quarantined()
    if had_quarantine:
        rejected = rejected.join(read_accepted(), _LINE_KEY, "anti").dropDuplicates(
            _LINE_KEY
        )
    all_lines = union_by_name(
        read_accepted().withColumn("outcome", lit("accepted")), rejected
    )
    return all_lines.select("line_id", "outcome", *schemas.EVENTS)
