"""Declared schemas of the input tables."""

from collections.abc import Mapping

ID_AND_STATUS_COLUMNS = (
    "event_type",
    "session_id",
    "invocation_id",
    "user_id",
    "agent",
    "status",
)
DOCUMENT_COLUMNS = ("content", "attributes", "latency_ms")

EVENTS = {
    "event_time": "timestamp",
    **dict.fromkeys(
        (*ID_AND_STATUS_COLUMNS, "error_message", *DOCUMENT_COLUMNS), "string"
    ),
}
DELIVERIES = {"message_id": "bigint", "published_at": "timestamp", **EVENTS}
EVENT_LINES = {"line_id": "bigint", "file_name": "string", "raw_line": "string"}
PRICING = {
    "model_version": "string",
    "input_cost_per_token": "double",
    "output_cost_per_token": "double",
}
PRICE_LISTS = {
    "entry_id": "bigint",
    "saved_at": "timestamp",
    "model_version": "string",
    "input_usd_per_million": "double",
    "output_usd_per_million": "double",
}
_RANGE_AND_IDS = {
    "range_start": "timestamp",
    "range_end": "timestamp",
    "user_id": "string",
    "session_id": "string",
}
SELECTIONS = {
    "selection_id": "bigint",
    **_RANGE_AND_IDS,
    "agent_name": "string",
    "tool_name": "string",
}
DRILLDOWNS = {"request_id": "bigint", **_RANGE_AND_IDS}

TABLES = {
    "agent_events": EVENTS,
    "event_deliveries": DELIVERIES,
    "event_lines": EVENT_LINES,
    "model_pricing": PRICING,
    "price_lists": PRICE_LISTS,
    "saved_selections": SELECTIONS,
    "drilldowns": DRILLDOWNS,
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from a table or has the wrong type."""


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format a schema as a DDL string for Spark's readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
