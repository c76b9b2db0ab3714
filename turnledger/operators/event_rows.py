"""Event log operators for deduplication and LLM call cost calculation."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, when

from turnledger.functions.events import (
    LLM_RESPONSE,
    USAGE_FIELDS,
    call_cost_sql,
    is_type,
)
from turnledger.functions.json_fields import FIELDS, extract_fields, with_fields
from turnledger.operators.joins import broadcast_if_small
from turnledger.sources import schemas


def event_digest(*excluded_columns: str) -> Column:
    """Return a SHA-256 digest of an event's columns, excluding the given string columns."""
    string_columns = (
        name
        for name, data_type in schemas.EVENTS.items()
        if data_type == "string" and name not in excluded_columns
    )
    hash_inputs = [
        "unix_micros(event_time)",
        *(f"nvl(octet_length({name}), -1), {name}" for name in string_columns),
    ]
    return expr(f"unhex(sha2(concat_ws(':', {', '.join(hash_inputs)}), 256))")


def deduplicate_events(events: DataFrame, *columns: str) -> DataFrame:
    """Return one row per distinct event, with the requested ``columns`` and its row count in ``copies``.

    The log has no event id, so rows are duplicates only if all columns match. Columns that are not
    requested are shuffled as a single SHA-256 digest instead of kilobytes of payload.
    """
    deduplicated = events.groupBy(
        *columns, event_digest(*columns).alias("_digest")
    ).agg(count("*").alias("copies"))
    return deduplicated.drop("_digest")


def with_fields_if(
    events: DataFrame, condition: Column, *field_names: str
) -> DataFrame:
    """Extract JSON fields for events matching ``condition``. Other events get nulls and are not parsed."""
    masked_aliases = {
        FIELDS[name].document: f"_wanted_{FIELDS[name].document}"
        for name in field_names
    }
    masked_documents = {
        alias: when(condition, col(document))
        for document, alias in masked_aliases.items()
    }
    fields = {
        name: replace(FIELDS[name], document=masked_aliases[FIELDS[name].document])
        for name in field_names
    }
    return extract_fields(events.withColumns(masked_documents), fields).drop(
        *masked_documents
    )


def with_call_cost(calls: DataFrame, pricing: DataFrame) -> DataFrame:
    """Add the model, the three token counts and ``cost_usd`` to model responses."""
    usage = with_fields(calls, *USAGE_FIELDS)
    priced = usage.join(
        broadcast_if_small(pricing), expr("model = model_version"), "left"
    )
    return priced.withColumn("cost_usd", expr(call_cost_sql())).drop(*pricing.columns)


def with_usage(events: DataFrame, pricing: DataFrame) -> DataFrame:
    """Apply ``with_call_cost`` to events of any type; only model responses are billed."""
    return with_call_cost(
        with_fields_if(events, is_type(LLM_RESPONSE), *USAGE_FIELDS), pricing
    )
