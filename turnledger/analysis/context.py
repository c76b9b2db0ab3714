"""Reports comparing context size with billed tokens.

Every call in a turn resends the conversation. Billed tokens are therefore the sum across calls, while
context window usage is the maximum.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, lit, zeroifnull

from turnledger.functions.events import TURN
from turnledger.operators.joins import join_group_totals
from turnledger.operators.running import (
    last_before,
    row_number,
    sum_before,
    with_running_measures,
)
from turnledger.plans.telemetry import Telemetry, with_turn_index
from turnledger.plans.views import TURN_ORDER


def _with_token_counts(turns: DataFrame, telemetry: Telemetry, how: str) -> DataFrame:
    token_counts = telemetry.calls.groupBy(*TURN).agg(
        count("*").alias("calls"),
        F.max("prompt_tokens").alias("context_tokens"),
        F.max("completion_tokens").alias("response_tokens"),
        F.sum("total_tokens").alias("billable_tokens"),
    )
    return join_group_totals(turns, token_counts, TURN, how)


def turn_context(telemetry: Telemetry) -> DataFrame:
    """Return the turn index and the peak and billed token counts for each turn with an LLM call."""
    return _with_token_counts(
        with_turn_index(telemetry.turns.select("session_id", *TURN_ORDER)),
        telemetry,
        "inner",
    )


def context_growth(telemetry: Telemetry) -> DataFrame:
    """Return each turn's context size and delta from the session's last known size (negative on a reset)."""
    turns = _with_token_counts(
        telemetry.turns.select("session_id", *TURN_ORDER), telemetry, "left"
    )
    turns_with_previous = with_running_measures(
        turns,
        keys=["session_id"],
        order=TURN_ORDER,
        turn_index=row_number(),
        previous_tokens=last_before("context_tokens"),
    )
    return turns_with_previous.filter("calls > 0").selectExpr(
        "session_id",
        "turn_index",
        "invocation_id",
        "context_tokens",
        "response_tokens",
        "billable_tokens",
        "context_tokens - previous_tokens AS growth_tokens",
    )


def token_budget_breaches(
    telemetry: Telemetry, budgets: Sequence[int] = (100_000, 1_000_000)
) -> DataFrame:
    """Return when each session's running token total first reached each budget, and the tokens used afterwards.

    Calls with the same timestamp are aggregated together because the log does not record their order.
    """
    usage_by_timestamp = (
        telemetry.calls.filter("session_id IS NOT NULL")
        .groupBy("session_id", "event_time")
        .agg(
            count("*").alias("calls"), zeroifnull(F.sum("total_tokens")).alias("tokens")
        )
    )
    running_totals = with_running_measures(
        usage_by_timestamp,
        keys=["session_id"],
        order=["event_time"],
        calls_before=sum_before("calls"),
        tokens_before=sum_before("tokens"),
    )
    cumulative_usage_sql = "struct(event_time, calls_before + calls AS calls, tokens_before + tokens AS tokens)"
    return (
        running_totals.withColumn(
            "budget", explode(lit(sorted(set(budgets))).cast("array<bigint>"))
        )
        .groupBy("session_id", "budget")
        .agg(
            expr(
                f"min({cumulative_usage_sql}) FILTER (WHERE tokens_before + tokens >= budget) AS breach"
            ),
            F.sum("tokens").alias("session_tokens"),
        )
        .filter("breach IS NOT NULL")
        .selectExpr(
            "session_id",
            "budget",
            "breach.event_time AS breached_at",
            "breach.calls AS calls_at_breach",
            "breach.tokens AS tokens_at_breach",
            "session_tokens - breach.tokens AS tokens_after",
        )
    )
