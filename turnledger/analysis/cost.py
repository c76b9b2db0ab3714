"""Cost breakdowns and what-if analysis for alternative prices and models.

A call is one LLM response. Unpriced models have zero cost, and calls missing a token count have a
null cost; ``unpriced_models`` and ``cost_reconciliation`` report the affected usage.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    countDistinct,
    count_if,
    explode,
    expr,
    greatest,
    grouping_id,
    isnotnull,
    lead,
    lit,
    nvl,
    struct,
    timestamp_micros,
    trunc,
    unix_micros,
    when,
    zeroifnull,
)

from turnledger.functions.clock import utc_date
from turnledger.functions.events import (
    LLM_REQUEST,
    LLM_RESPONSE,
    TURN,
    USAGE_FIELDS,
    call_cost_sql,
    round_cost,
    has_turn_key,
    is_type,
)
from turnledger.functions.json_fields import (
    prevent_filter_pushdown,
    filter_not_null,
    with_fields,
)
from turnledger.operators.event_rows import deduplicate_events, with_call_cost
from turnledger.operators.joins import broadcast_if_small
from turnledger.operators.range_join import FINE_TIME_BUCKETS
from turnledger.operators.ranking import top_k
from turnledger.operators.running import (
    group_sum,
    row_number,
    sum_before,
    with_running_measures,
)
from turnledger.plans.pricing import get_prices_by_version, resolve_pricing
from turnledger.sources.workspace import checkpoint_dataframe

_MAX_TIMESTAMP_SQL = "TIMESTAMP '9999-12-31 23:59:59.999999Z'"


def _filter_llm_responses(events: DataFrame) -> DataFrame:
    return events.filter(is_type(LLM_RESPONSE))


def _aggregate_billable_tokens(responses: DataFrame, *keys: str) -> DataFrame:
    """Aggregate calls and tokens by ``keys`` and model, so prices are applied to only a few rows.

    Token sums include only ``costed_calls``: calls with both prompt and completion token counts.
    """
    has_token_counts = "prompt_tokens IS NOT NULL AND completion_tokens IS NOT NULL"
    return (
        with_fields(responses, "model", "prompt_tokens", "completion_tokens")
        .groupBy(*keys, "model")
        .agg(
            count("*").alias("calls"),
            expr(f"count_if({has_token_counts}) AS costed_calls"),
            expr(
                f"sum(prompt_tokens) FILTER (WHERE {has_token_counts}) AS prompt_tokens"
            ),
            expr(
                f"sum(completion_tokens) FILTER (WHERE {has_token_counts}) AS completion_tokens"
            ),
        )
    )


def unpriced_models(events: DataFrame, pricing: DataFrame) -> DataFrame:
    """Summarize usage of models missing from the pricing table, whose calls therefore appear free."""
    calls = with_fields(_filter_llm_responses(events), *USAGE_FIELDS)
    return (
        calls.join(broadcast_if_small(pricing), expr("model = model_version"), "left")
        .filter("model_version IS NULL")
        .groupBy("model")
        .agg(
            count("*").alias("calls"),
            countDistinct("session_id").alias("sessions"),
            *(
                F.sum(token_col).alias(token_col)
                for token_col in ("prompt_tokens", "completion_tokens", "total_tokens")
            ),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
    )


def reprice_history(
    events: DataFrame, pricing: DataFrame, price_lists: DataFrame
) -> DataFrame:
    """Compare cost per day and model under the published prices and the latest price list version."""
    usage = _aggregate_billable_tokens(
        _filter_llm_responses(events).withColumn("event_date", utc_date("event_time")),
        "event_date",
    )
    return (
        usage.join(pricing.alias("old"), expr("model = old.model_version"), "left")
        .join(
            resolve_pricing(price_lists, pricing).alias("new"),
            expr("model = new.model_version"),
            "left",
        )
        .selectExpr(
            "event_date",
            "model",
            "calls",
            f"{call_cost_sql('old.')} AS old_cost_usd",
            f"{call_cost_sql('new.')} AS new_cost_usd",
            "old.model_version IS NOT NULL AS was_listed",
            "new.model_version IS NOT NULL AS is_listed",
        )
    )


def cost_at_historical_prices(events: DataFrame, price_lists: DataFrame) -> DataFrame:
    """Compute cost per price list version and model, using the version in effect at the time of each call.

    Each version fully replaces the previous one. Calls before the first version have a null ``saved_at``.
    """
    # An unpartitioned window is safe here: there is only one row per manually saved version.
    next_saved_us = lead(unix_micros("saved_at")).over(Window.orderBy("saved_at"))
    validity_ranges = (
        price_lists.select("saved_at")
        .distinct()
        .withColumn("range_start", col("saved_at"))
        .withColumn(
            "range_end",
            nvl(timestamp_micros(next_saved_us - 1), expr(_MAX_TIMESTAMP_SQL)),
        )
    )
    version_buckets = broadcast_if_small(FINE_TIME_BUCKETS.spread(validity_ranges))
    versioned_calls = FINE_TIME_BUCKETS.join(
        _filter_llm_responses(events), version_buckets, "event_time", how="left"
    )
    prices = get_prices_by_version(price_lists).withColumnRenamed(
        "model_version", "model"
    )
    return (
        _aggregate_billable_tokens(versioned_calls, "saved_at")
        .join(prices, ["saved_at", "model"], "left")
        .selectExpr(
            "saved_at",
            "model",
            "input_cost_per_token IS NOT NULL AS listed",
            "calls",
            f"{call_cost_sql()} AS cost_usd",
        )
    )


def cost_rollup(events: DataFrame, pricing: DataFrame) -> DataFrame:
    """Roll up usage and cost by month, orchestrator, agent and model, with subtotals and a grand total.

    ``depth`` is the number of leading dimensions a row is grouped by; it distinguishes subtotals from null keys.
    """
    dimensions = ("month", "root_agent", "agent", "model")
    sum_exprs = [F.sum(name).alias(name) for name in ("total_tokens", "cost_usd")]
    calls = with_call_cost(
        with_fields(_filter_llm_responses(events), "root_agent", *USAGE_FIELDS), pricing
    )
    # Pre-aggregate the calls because the rollup and the two distinct counts expand each row 15 times.
    pre_aggregated = (
        calls.withColumn("month", trunc(utc_date("event_time"), "month"))
        .groupBy(*dimensions, "session_id", "user_id")
        .agg(count("*").alias("calls"), *sum_exprs)
    )
    totals = pre_aggregated.rollup(*dimensions).agg(
        F.sum("calls").alias("calls"),
        countDistinct("session_id").alias("sessions"),
        countDistinct("user_id").alias("users"),
        *sum_exprs,
        (len(dimensions) - bit_count(grouping_id())).cast("bigint").alias("depth"),
    )
    return totals.filter("calls > 0").select("depth", *totals.columns[:-1])


def cost_reconciliation(events: DataFrame, pricing: DataFrame) -> DataFrame:
    """Reconcile each model's cost across the call, session and turn views.

    The summary views drop calls with missing IDs and count the rest once per user in the session or turn.
    All three views include duplicate rows.
    """
    user_keys = events.select(*TURN, "user_id").filter("session_id IS NOT NULL")
    turn_user_counts = (
        user_keys.distinct().groupBy(*TURN).agg(count("*").alias("users"))
    )
    session_user_counts = (
        user_keys.drop("invocation_id")
        .distinct()
        .groupBy("session_id")
        .agg(count("*").alias("users"))
    )

    calls = deduplicate_events(
        with_call_cost(_filter_llm_responses(events), pricing),
        *TURN,
        "model",
        "cost_usd",
    )
    by_turn = calls.groupBy(*TURN, "model").agg(
        expr("sum(copies) AS calls"),
        expr("sum(IF(cost_usd IS NULL, copies, 0)) AS uncosted_calls"),
        expr("sum(cost_usd * copies) AS call_usd"),
        expr("sum(cost_usd * (copies - 1)) AS repeated_usd"),
    )

    def with_view_costs(
        costs: DataFrame,
        user_counts: DataFrame,
        unmatched_cost_col: str,
        view_cost_col: str,
    ) -> DataFrame:
        joined = costs.join(user_counts, user_counts.columns[:-1], "left")
        return joined.selectExpr(
            "*",
            f"nvl2(users, 0, call_usd) AS {unmatched_cost_col}",
            f"call_usd * users AS {view_cost_col}",
        )

    call_metrics = ("calls", "uncosted_calls", "call_usd", "repeated_usd")
    by_session = (
        with_view_costs(by_turn, turn_user_counts, "no_turn_usd", "turn_view_usd")
        .groupBy("session_id", "model")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in (*call_metrics, "no_turn_usd", "turn_view_usd")
            )
        )
    )
    all_metrics = (
        *call_metrics,
        "no_session_usd",
        "no_turn_usd",
        "session_view_usd",
        "turn_view_usd",
    )
    return (
        with_view_costs(
            by_session, session_user_counts, "no_session_usd", "session_view_usd"
        )
        .groupBy("model")
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in all_metrics))
    )


def user_cost_concentration(events: DataFrame, pricing: DataFrame) -> DataFrame:
    """Rank all users by the cost of their own calls, descending, with the cumulative share of total cost."""
    user_costs = (
        with_call_cost(
            _filter_llm_responses(events).filter("user_id IS NOT NULL"), pricing
        )
        .groupBy("user_id")
        .agg(count("*").alias("calls"), zeroifnull(F.sum("cost_usd")).alias("cost_usd"))
        .withColumn("dearest_first", -round_cost("cost_usd"))
    )
    order_cols = ["dearest_first", "user_id"]
    measures = {
        "position": row_number(),
        "above": sum_before("cost_usd"),
        "in_all": group_sum("cost_usd"),
    }
    ranked = with_running_measures(user_costs, [], order_cols, **measures)
    cumulative_share = expr("try_divide(above + cost_usd, in_all)")
    return ranked.select(
        "user_id",
        "calls",
        "cost_usd",
        "position",
        cumulative_share.alias("cumulative_share"),
    )


def most_expensive_calls(
    events: DataFrame, pricing: DataFrame, limit: int = 20
) -> DataFrame:
    """Return each model's most expensive calls with a prompt from the same turn, parsing only those prompts."""
    detail_cols = ("event_time", *TURN, "agent", "prompt_tokens", "completion_tokens")
    calls = prevent_filter_pushdown(
        with_call_cost(_filter_llm_responses(events), pricing), "cost_usd"
    ).filter("cost_usd > 0")
    # Only calls without a turn key fall back to their own prompt, so drop the other payloads before ranking.
    calls = calls.withColumn("content", when(~has_turn_key(), col("content")))
    ranked = top_k(
        calls, ["model"], [round_cost("cost_usd").desc(), *detail_cols], limit
    )
    top_calls = checkpoint_dataframe(
        ranked.select("model", "position", *detail_cols, "cost_usd", "content")
    )

    turn_keys = broadcast_if_small(top_calls.select(*TURN))
    llm_events = events.filter(is_type(LLM_REQUEST, LLM_RESPONSE)).join(
        turn_keys, list(TURN), "semi"
    )
    prompts = (
        with_fields(llm_events, "prompt_json")
        .groupBy(*TURN)
        .agg(F.min("prompt_json").alias("turn_prompt"))
    )
    return (
        with_fields(top_calls, "own_prompt_json")
        .join(prompts, list(TURN), "left")
        .selectExpr(
            "model",
            "position",
            *detail_cols,
            "cost_usd",
            "nvl(turn_prompt, own_prompt_json) AS prompt",
        )
    )


def routing_model_savings(events: DataFrame, pricing: DataFrame) -> DataFrame:
    """Compare the cost of each turn's non-final calls with their cost on the cheapest priced model."""
    responses = _filter_llm_responses(events).filter(has_turn_key())
    last_calls = responses.groupBy(*TURN).agg(
        F.max("event_time").alias("event_time"), lit(True).alias("is_last")
    )
    # Including event_time in the join key spreads a skewed turn's calls across many tasks.
    calls = with_fields(responses, "model", "prompt_tokens", "completion_tokens")
    intermediate_calls = calls.join(last_calls, [*TURN, "event_time"], "left").filter(
        "is_last IS NULL"
    )

    models_by_price = pricing.orderBy(
        expr("input_cost_per_token + output_cost_per_token"), "model_version"
    )
    return (
        prevent_filter_pushdown(
            _aggregate_billable_tokens(intermediate_calls, "agent").filter(
                "costed_calls > 0"
            ),
            "model",
        )
        .join(pricing, expr("model = model_version"))
        .withColumn("cheapest", models_by_price.limit(1).select(struct("*")).scalar())
        .selectExpr(
            "agent",
            "model",
            "cheapest.model_version AS cheapest_model",
            "costed_calls AS calls",
            f"{call_cost_sql()} AS cost_usd",
            f"{call_cost_sql('cheapest.')} AS cheapest_cost_usd",
        )
    )


def output_limit_savings(
    events: DataFrame, pricing: DataFrame, limits: Sequence[int] = (256, 512, 1_024)
) -> DataFrame:
    """Estimate truncated responses and the resulting savings for each model and output token limit.

    A call without a prompt token count has no cost in any view, so it contributes only to token savings.
    """
    usage = with_fields(
        _filter_llm_responses(events), "model", "prompt_tokens", "completion_tokens"
    )
    calls = filter_not_null(usage, "completion_tokens")
    excess_tokens = greatest(col("completion_tokens") - col("output_limit"), lit(0))
    savings = (
        calls.withColumn(
            "output_limit", explode(lit(sorted(set(limits))).cast("array<bigint>"))
        )
        .groupBy("model", "output_limit")
        .agg(
            count("*").alias("calls"),
            count_if(excess_tokens > 0).alias("cut_calls"),
            F.sum(excess_tokens).alias("saved_tokens"),
            F.sum(when(isnotnull("prompt_tokens"), excess_tokens).otherwise(0)).alias(
                "billed_tokens"
            ),
        )
    )
    priced = savings.join(pricing, expr("model = model_version"), "left")
    return priced.selectExpr(
        *savings.columns[:-1],
        "billed_tokens * nvl(output_cost_per_token, 0) AS saved_usd",
    )
