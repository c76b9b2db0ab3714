"""Build training examples from turns: user questions and their outcome labels."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull

from turnledger.functions.events import (
    LLM_REQUEST,
    TURN,
    USER_MESSAGE,
    has_turn_key,
    is_error,
    is_type,
)
from turnledger.functions.json_fields import filter_not_null, with_fields

# Spark ML requires an iteration limit. This value effectively lets training run until convergence.
UNBOUNDED_MAX_ITER = 2**31 - 1


def extract_turn_questions(events: DataFrame) -> DataFrame:
    """Return ``asked_at``, ``question`` and ``root_agent`` from the first user message of each turn that has one."""
    messages = with_fields(
        events.filter(has_turn_key() & is_type(USER_MESSAGE)), "user_text", "root_agent"
    )
    first_message = "min(struct(event_time AS asked_at, user_text IS NULL, user_text AS question, root_agent)) AS first"
    return (
        messages.groupBy(*TURN)
        .agg(expr(first_message))
        .select(*TURN, "first.asked_at", "first.question", "first.root_agent")
    )


def with_failed(turns: DataFrame, events: DataFrame) -> DataFrame:
    """Add ``failed``: whether the turn has any error event."""
    error_counts = events.filter(has_turn_key() & is_error()).groupBy(*TURN).count()
    return turns.join(error_counts, list(TURN), "left").select(
        *turns.columns, isnotnull("count").alias("failed")
    )


def with_specialist(turns: DataFrame, events: DataFrame) -> DataFrame:
    """Add ``specialist``: the first agent other than the orchestrator to call a model in the turn."""
    requests = filter_not_null(
        with_fields(events.filter(has_turn_key() & is_type(LLM_REQUEST)), "root_agent"),
        "root_agent",
    )
    first_agent = expr("min(struct(event_time, agent)).agent AS specialist")
    return turns.join(
        requests.filter("agent <> root_agent").groupBy(*TURN).agg(first_agent),
        list(TURN),
        "left",
    )
