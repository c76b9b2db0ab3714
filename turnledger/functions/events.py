"""Event types, keys, predicates and call cost expressions for the event log."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

USER_MESSAGE = "USER_MESSAGE_RECEIVED"
LLM_REQUEST = "LLM_REQUEST"
LLM_RESPONSE = "LLM_RESPONSE"
LLM_ERROR = "LLM_ERROR"
TOOL_STARTING = "TOOL_STARTING"
TOOL_COMPLETED = "TOOL_COMPLETED"
TOOL_ERROR = "TOOL_ERROR"
AGENT_STARTING = "AGENT_STARTING"
AGENT_COMPLETED = "AGENT_COMPLETED"

MAIN_EVENT_TYPES = (
    USER_MESSAGE,
    LLM_REQUEST,
    LLM_RESPONSE,
    TOOL_STARTING,
    TOOL_COMPLETED,
    AGENT_STARTING,
    AGENT_COMPLETED,
)

# Turn ids are not unique across sessions, so a turn is identified by this composite key.
TURN = ("session_id", "invocation_id")

USAGE_FIELDS = ("model", "prompt_tokens", "completion_tokens", "total_tokens")


def is_type_sql(*event_types: str) -> str:
    return f"event_type IN ({', '.join(map(repr, event_types))})"


def is_type(*event_types: str) -> Column:
    return expr(is_type_sql(*event_types))


def is_error() -> Column:
    """Return true if the status is exactly ``ERROR``, and false for any other status, including null."""
    return expr("status IS NOT NULL AND status = 'ERROR'")


def has_turn_key() -> Column:
    """Return true if both ``session_id`` and ``invocation_id`` are non-null."""
    return expr("session_id IS NOT NULL AND invocation_id IS NOT NULL")


def call_cost_sql(price_prefix: str = "") -> str:
    """Build SQL for a call's cost in USD: zero for an unpriced model, null if either token count is null.

    ``price_prefix`` is the table qualifier for the two price columns, including the trailing dot.
    """
    return (
        f"prompt_tokens * coalesce({price_prefix}input_cost_per_token, 0)"
        f" + completion_tokens * coalesce({price_prefix}output_cost_per_token, 0)"
    )


def round_cost(cost_col: str) -> Column:
    """Round a cost to nine decimal places so that floating-point summation order cannot break ties."""
    return F.round(cost_col, 9)
