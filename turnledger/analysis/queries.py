"""Report entry points that run on the tables in a data folder with default parameters."""

from pyspark.sql import DataFrame, SparkSession

from turnledger.analysis import (
    agents,
    context,
    conversations,
    cost,
    errors,
    latency,
    tools,
    users,
)
from turnledger.plans.telemetry import Telemetry
from turnledger.sources.data_folder import DataFolder
from turnledger.sources.workspace import new_work_folder

# Terms that indicate refunds, escalations, failures, German verification requests, and citations.
TRANSCRIPT_SEARCH_TERMS = ("refund", "talk to a person", "could not", "prüfen", "[1]")


def unpriced_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """List models in use that are missing from the pricing table."""
    data = DataFolder(spark, data_dir)
    return cost.unpriced_models(data.events, data.pricing)


def reprice_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cost per day and model under the published and latest price lists."""
    data = DataFolder(spark, data_dir)
    return cost.reprice_history(data.events, data.pricing, data.price_lists)


def cost_at_historical_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cost per model using the price list in effect at the time of each call."""
    data = DataFolder(spark, data_dir)
    return cost.cost_at_historical_prices(data.events, data.price_lists)


def cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up usage and cost by month, orchestrator, agent and model, with subtotals."""
    data = DataFolder(spark, data_dir)
    return cost.cost_rollup(data.events, data.pricing)


def cost_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile total cost across the call, session and turn views."""
    data = DataFolder(spark, data_dir)
    return cost.cost_reconciliation(data.events, data.pricing)


def user_cost_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank users by cost, with their cumulative share of total spend."""
    data = DataFolder(spark, data_dir)
    return cost.user_cost_concentration(data.events, data.pricing)


def most_expensive_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most expensive calls per model, with their prompts."""
    data = DataFolder(spark, data_dir)
    return cost.most_expensive_calls(data.events, data.pricing)


def routing_model_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cost of running intermediate calls on the cheapest listed model."""
    data = DataFolder(spark, data_dir)
    return cost.routing_model_savings(data.events, data.pricing)


def output_limit_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate truncation and savings per model at limits of 256, 512 and 1,024 output tokens."""
    data = DataFolder(spark, data_dir)
    return cost.output_limit_savings(data.events, data.pricing)


def context_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare context size with billed tokens across all sessions."""
    return context.context_growth(Telemetry.unpriced(spark, data_dir))


def token_budget_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each session exhausted budgets of 100,000 and 1,000,000 tokens."""
    return context.token_budget_breaches(Telemetry.unpriced(spark, data_dir))


def model_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and tail latency per model, by week and overall."""
    return latency.model_latency_percentiles(DataFolder(spark, data_dir).events)


def ttft_by_call_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize time to first token for opening, orchestration and final calls."""
    return latency.ttft_by_call_phase(DataFolder(spark, data_dir).events)


def orchestration_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each agent's idle time before it starts the next model or tool call."""
    return latency.orchestration_gaps(DataFolder(spark, data_dir).events)


def cold_start_overhead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overhead of turns that start a session or follow a long idle period."""
    return latency.cold_start_overhead(Telemetry.unpriced(spark, data_dir))


def peak_concurrent_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent turns per hour."""
    return latency.peak_concurrent_turns(DataFolder(spark, data_dir).events)


def tool_calls_paired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair tool starts one-to-one with their completions."""
    return tools.tool_calls_paired(DataFolder(spark, data_dir).events)


def tool_cache_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the calls and latency saved by a result cache with a one-hour TTL."""
    return tools.tool_cache_savings(DataFolder(spark, data_dir).events)


def tool_parallelism(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tool wait time per turn and the potential savings from parallel calls."""
    return tools.tool_parallelism(DataFolder(spark, data_dir).events)


def tool_retry_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failures and successful retries per tool."""
    return tools.tool_retry_recovery(DataFolder(spark, data_dir).events)


def tool_payload_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute result size percentiles per tool."""
    return tools.tool_payload_percentiles(DataFolder(spark, data_dir).events)


def frequent_tool_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the most frequent tool inputs."""
    return tools.frequent_tool_inputs(DataFolder(spark, data_dir).events)


def error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group error messages by signature, ignoring numeric values."""
    return errors.error_signatures(DataFolder(spark, data_dir).events)


def error_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours in which a tool fails far more often than in the preceding week."""
    return errors.error_spikes(DataFolder(spark, data_dir).events)


def unfinished_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find operations that started but never completed."""
    return errors.unfinished_operations(DataFolder(spark, data_dir).events)


def session_health_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each session green, yellow or red on five metrics."""
    return errors.session_health_scorecard(DataFolder(spark, data_dir).events)


def error_risk_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a turn fails after each step type."""
    return errors.error_risk_by_step(DataFolder(spark, data_dir).events)


def top_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the most frequent user questions per orchestrator."""
    return conversations.top_questions(DataFolder(spark, data_dir).events)


def questions_by_local_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count questions by hour of day in the user's local time."""
    return conversations.questions_by_local_hour(DataFolder(spark, data_dir).events)


def transcript_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions whose transcripts contain the default search terms."""
    return conversations.transcript_search(
        Telemetry.unpriced(spark, data_dir), TRANSCRIPT_SEARCH_TERMS
    )


def agent_handoff_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count handoffs from one agent to another."""
    return agents.agent_handoff_edges(DataFolder(spark, data_dir).events)


def delegation_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the agents reachable from each orchestrator through handoffs."""
    return agents.delegation_reach(DataFolder(spark, data_dir).events)


def linked_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users connected by shared sessions."""
    return users.linked_user_groups(DataFolder(spark, data_dir).events)


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and rolling seven-day active users from stored daily sketches."""
    path = new_work_folder(spark, "audience")
    users.write_daily_audience(DataFolder(spark, data_dir).events, path)
    return users.rolling_active_users(users.read_daily_audience(spark, path))
