"""The flattened event log with costs, partitioned by date so readers avoid JSON parsing and can prune partitions."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct, count_if, when

from turnledger.functions.clock import in_utc_date_range, utc_date
from turnledger.functions.events import LLM_RESPONSE, is_error, is_type
from turnledger.functions.json_fields import with_fields
from turnledger.operators.event_rows import with_call_cost
from turnledger.sources import schemas
from turnledger.sources.batch_tables import DatePartitionedTable

_PASSTHROUGH_COLUMNS = {
    "event_time": "timestamp",
    **dict.fromkeys(schemas.ID_AND_STATUS_COLUMNS, "string"),
}
_EXTRACTED_COLUMNS = {
    **dict.fromkeys(
        (
            "model",
            "root_agent",
            "user_timezone",
            "tool_name",
            "user_text",
            "answer_text",
        ),
        "string",
    ),
    **dict.fromkeys(
        ("prompt_tokens", "completion_tokens", "total_tokens", "total_ms", "ttft_ms"),
        "bigint",
    ),
}
_DASHBOARD_COLUMNS = {
    "error_message": "string",
    "text_summary": "string",
    "cost_usd": "double",
}
_DAILY_LAYER_SCHEMA = {
    **_PASSTHROUGH_COLUMNS,
    **_EXTRACTED_COLUMNS,
    **_DASHBOARD_COLUMNS,
    "event_date": "date",
}


def flatten_event_log(events: DataFrame) -> DataFrame:
    """Replace each event's three JSON documents with typed columns."""
    return with_fields(events, *_EXTRACTED_COLUMNS).select(
        *_PASSTHROUGH_COLUMNS, *_EXTRACTED_COLUMNS
    )


def materialize_daily_layer(
    events: DataFrame,
    pricing: DataFrame,
    path: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> None:
    """Overwrite the partitions in the given UTC date range (all by default), leaving the others unchanged.

    All partitions are committed together at the end, so an interrupted run is safe to retry. Each partition
    is sorted by session and time, which lets single-session queries skip most row groups.
    """
    events_in_range = events.filter(
        in_utc_date_range("event_time", first_day, last_day)
    )
    priced = with_call_cost(
        with_fields(events_in_range, *_EXTRACTED_COLUMNS, "text_summary"), pricing
    )
    layer = priced.withColumns(
        {
            "cost_usd": _llm_response_value("cost_usd"),
            "event_date": utc_date("event_time"),
        }
    )
    table = DatePartitionedTable(events.sparkSession, path, _DAILY_LAYER_SCHEMA)
    table.replace_days(
        "days", layer, ["session_id", "event_time"], run=(first_day, last_day)
    )


def read_daily_layer(
    spark: SparkSession,
    path: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Read the daily layer. ``Telemetry`` accepts it in place of the event log unless payloads are needed."""
    return DatePartitionedTable(spark, path, _DAILY_LAYER_SCHEMA).read(
        first_day, last_day
    )


def summarize_daily_layer(layer: DataFrame) -> DataFrame:
    """Aggregate events, sessions, errors, calls, tokens and cost per day."""
    return layer.groupBy("event_date").agg(
        count("*").alias("events"),
        countDistinct("session_id").alias("sessions"),
        count_if(is_error()).alias("errors"),
        count_if(is_type(LLM_RESPONSE)).alias("calls"),
        F.sum(_llm_response_value("total_tokens")).alias("total_tokens"),
        F.sum("cost_usd").alias("cost_usd"),
    )


def _llm_response_value(column: str) -> Column:
    return when(is_type(LLM_RESPONSE), col(column))
