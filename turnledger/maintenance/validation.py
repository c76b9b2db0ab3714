"""Data quality checks for event log rows that the views would skip or double-count."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, expr, lit

from turnledger.functions.clock import utc_date
from turnledger.functions.events import MAIN_EVENT_TYPES, is_type_sql
from turnledger.functions.json_fields import (
    FIELDS,
    Field,
    prevent_filter_pushdown,
    integer_sql,
    extract_fields,
    value_sql,
)
from turnledger.operators.event_rows import event_digest
from turnledger.operators.joins import build_bloom_filter, apply_bloom_filter
from turnledger.sources import schemas
from turnledger.sources.event_log import enforce_log_schema
from turnledger.sources.files import read_stored


class BlockingRuleError(ValueError):
    """Raised in strict mode when the event log violates a blocking rule."""


def _is_bad_number_sql(node: str) -> str:
    """Build a SQL predicate for non-integer scalars. Checks the variant type, since 12.0 and 12 have the same text."""
    value = value_sql(node)
    is_integer_string = f"IF(schema_of_variant({node}) = 'STRING', {integer_sql(value)} IS NOT NULL, false)"
    return f"(schema_of_variant({node}) <> 'BIGINT' AND {value} IS NOT NULL AND NOT {is_integer_string})"


_VALID_JSON_FIELDS = {
    f"valid_{document}": Field(document, lambda _: "true")
    for document in schemas.DOCUMENT_COLUMNS
}
_BAD_NUMBER_FIELDS = {
    f"bad_{name}": Field(field.document, _is_bad_number_sql, field.paths)
    for name, field in FIELDS.items()
    if field.read is integer_sql
}

ROW_RULES = {
    "bad_content": "content IS NOT NULL AND valid_content IS NULL",
    "bad_attributes": "attributes IS NOT NULL AND valid_attributes IS NULL",
    "bad_latency": "latency_ms IS NOT NULL AND valid_latency_ms IS NULL",
    "bad_number": " OR ".join(_BAD_NUMBER_FIELDS),
    "no_session": "session_id IS NULL",
    "no_turn": "invocation_id IS NULL",
    "no_user": "user_id IS NULL",
    "other_type": f"({is_type_sql(*MAIN_EVENT_TYPES)}) IS NOT TRUE",
}
RULES = (*ROW_RULES, "repeated_row")

# An unparseable number silently excludes the call from every cost metric.
BLOCKING_RULES = ("bad_number",)


def find_invalid_rows(events: DataFrame) -> DataFrame:
    """Return each distinct invalid event with its row count (``copies``) and the ``rules`` it violates.

    Row-level rules are evaluated during the scan, and duplicates are detected by digest. Payloads are
    shuffled only for rows that violate a rule or match a Bloom filter of the duplicate digests.
    """
    hashed_events = events.withColumn("digest", event_digest())
    duplicate_filter = build_bloom_filter(
        hashed_events.groupBy("digest").count().filter("count > 1"), "digest"
    )
    rule_checks_sql = ", ".join(
        f"IF({condition}, '{rule}', NULL)" for rule, condition in ROW_RULES.items()
    )
    checked = extract_fields(
        apply_bloom_filter(hashed_events, duplicate_filter, "digest", "left"),
        _VALID_JSON_FIELDS | _BAD_NUMBER_FIELDS,
    ).selectExpr(
        *schemas.EVENTS,
        "sieve_cell IS NOT NULL AS may_repeat",
        f"array_compact(array({rule_checks_sql})) AS rules",
    )
    candidates = prevent_filter_pushdown(checked, "rules").filter(
        "may_repeat OR size(rules) > 0"
    )
    return (
        candidates.groupBy(*schemas.EVENTS, "rules")
        .agg(count("*").alias("copies"))
        .selectExpr(
            *schemas.EVENTS,
            "copies",
            "IF(copies > 1, array_append(rules, 'repeated_row'), rules) AS rules",
        )
        .filter("size(rules) > 0")
    )


def validate_event_log(
    stored_log: DataFrame, quarantine_path: str, strict: bool = False
) -> DataFrame:
    """Count violations per rule and UTC day, and copy invalid rows to ``quarantine_path``, which must not exist.

    A schema mismatch raises ``SchemaError``. In strict mode, violating a blocking rule raises
    ``BlockingRuleError`` after the quarantine has been written. The log is never modified. Duplicates share
    the same timestamp, so it is enough to validate the days that are about to be published.
    """
    events = enforce_log_schema(stored_log)
    event_date = utc_date("event_time").alias("event_date")
    invalid_rows = find_invalid_rows(events)
    invalid_rows.write.parquet(quarantine_path)

    violations = (
        read_stored(events.sparkSession, quarantine_path, invalid_rows.schema)
        .withColumn("rule", explode("rules"))
        .groupBy(event_date, "rule")
        .agg(expr("sum(IF(rule = 'repeated_row', copies - 1, copies)) AS violations"))
    )
    report = (
        events.groupBy(event_date)
        .agg(count("*").alias("events"))
        .withColumn("rule", explode(lit(list(RULES))))
        .join(violations, ["event_date", "rule"], "left")
        .fillna({"violations": 0})
        .withColumn(
            "blocking", col("rule").isin(*BLOCKING_RULES) & (col("violations") > 0)
        )
    )
    if strict and (
        blocking_violation := violations.filter(
            col("rule").isin(*BLOCKING_RULES)
        ).first()
    ):
        raise BlockingRuleError(
            f"The log breaks the rule {blocking_violation.rule}; the rows are in {quarantine_path}"
        )
    return report
