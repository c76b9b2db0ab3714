"""Entry points that run the dashboards and their panels against the tables in a data directory.

Each refresh writes to a new directory under ``spark.checkpoint.dir``; call a dashboard's own ``refresh``
to choose the output path.
"""

from pyspark.sql import DataFrame, SparkSession

from turnledger.dashboards import (
    audit,
    diagnostics,
    filter_lists,
    finops,
    home,
    traces,
    transcript,
)
from turnledger.dashboards.drilldowns import Drilldowns
from turnledger.dashboards.selections import Selections
from turnledger.plans.telemetry import Telemetry
from turnledger.sources.data_folder import DataFolder
from turnledger.sources.workspace import new_work_folder


def _load_selections(spark: SparkSession, data_dir: str) -> Selections:
    return Selections(DataFolder(spark, data_dir).selections)


def _load_drilldowns(spark: SparkSession, data_dir: str) -> Drilldowns:
    return Drilldowns(DataFolder(spark, data_dir).drilldowns)


def home_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the fleet overview and return session, question, token and cost totals per selection."""
    output = new_work_folder(spark, "home")
    return home.refresh(
        Telemetry.priced(spark, data_dir), _load_selections(spark, data_dir), output
    )


def finops_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the cost dashboard and return tokens and cost by model per selection."""
    output = new_work_folder(spark, "finops")
    return finops.refresh(
        Telemetry.priced(spark, data_dir), _load_selections(spark, data_dir), output
    )


def diagnostics_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the health dashboard and return errors, maximum time to first token, cost and success rate."""
    output = new_work_folder(spark, "diagnostics")
    return diagnostics.refresh(
        Telemetry.priced(spark, data_dir), _load_selections(spark, data_dir), output
    )


def traces_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the trace dashboard and return session duration and model and tool call counts per request."""
    output = new_work_folder(spark, "traces")
    return traces.refresh(
        Telemetry.unpriced(spark, data_dir), _load_drilldowns(spark, data_dir), output
    )


def llm_audit_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the LLM audit dashboard and return each requested call with its cost, prompt and response."""
    output = new_work_folder(spark, "audit")
    return audit.refresh(
        Telemetry.priced(spark, data_dir), _load_drilldowns(spark, data_dir), output
    )


def transcript_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the chat replay dashboard and return the numbered messages with the time between them."""
    output = new_work_folder(spark, "transcript")
    return transcript.refresh(
        Telemetry.unpriced(spark, data_dir), _load_drilldowns(spark, data_dir), output
    )


def daily_usage_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session, question and token counts per day."""
    return home.daily_usage_trends(
        Telemetry.unpriced(spark, data_dir), _load_selections(spark, data_dir)
    )


def user_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user questions, newest first."""
    return home.user_questions(
        Telemetry.unpriced(spark, data_dir), _load_selections(spark, data_dir)
    )


def recent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recently started sessions."""
    return home.recent_sessions(
        Telemetry.priced(spark, data_dir), _load_selections(spark, data_dir)
    )


def top_users_by_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 users by total session cost."""
    return home.top_users_by_cost(
        Telemetry.priced(spark, data_dir), _load_selections(spark, data_dir)
    )


def recent_session_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the forensic views linked from each recent session."""
    return home.recent_session_drilldown(
        Telemetry.unpriced(spark, data_dir), _load_selections(spark, data_dir)
    )


def usage_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total tokens and cost per model."""
    return finops.usage_by_model(
        Telemetry.priced(spark, data_dir), _load_selections(spark, data_dir)
    )


def usage_by_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total tokens per agent."""
    return finops.usage_by_agent(
        Telemetry.unpriced(spark, data_dir), _load_selections(spark, data_dir)
    )


def session_cost_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's total cost, attributed to its start time."""
    return finops.session_cost_trend(
        Telemetry.priced(spark, data_dir), _load_selections(spark, data_dir)
    )


def turn_token_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each turn's token count, attributed to its start time."""
    return finops.turn_token_trend(
        Telemetry.unpriced(spark, data_dir), _load_selections(spark, data_dir)
    )


def session_cost_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tokens and cost for the 20 latest sessions, counting only calls in the time range."""
    return finops.session_cost_breakdown(
        Telemetry.priced(spark, data_dir), _load_selections(spark, data_dir)
    )


def latency_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and 95th percentile of model, tool and overhead time per turn."""
    return diagnostics.latency_attribution(
        Telemetry.unpriced(spark, data_dir), _load_selections(spark, data_dir)
    )


def turn_latency_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration of each selected turn."""
    return diagnostics.turn_latency_values(
        Telemetry.unpriced(spark, data_dir), _load_selections(spark, data_dir)
    )


def turn_latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count turns in one-second duration buckets."""
    log = Telemetry.unpriced(spark, data_dir)
    return diagnostics.turn_latency_histogram(log, _load_selections(spark, data_dir))


def latency_split_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each turn's latency into model, tool and overhead time."""
    return diagnostics.latency_split_trend(
        Telemetry.unpriced(spark, data_dir), _load_selections(spark, data_dir)
    )


def ttft_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time to first token for each model call."""
    return diagnostics.ttft_trend(
        Telemetry.unpriced(spark, data_dir), _load_selections(spark, data_dir)
    )


def orchestrator_handoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the model requests routed to each specialist agent."""
    log = Telemetry.unpriced(spark, data_dir)
    return diagnostics.orchestrator_handoffs(log, _load_selections(spark, data_dir))


def error_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failed event with its context, newest first."""
    return diagnostics.error_details(
        Telemetry.unpriced(spark, data_dir), _load_selections(spark, data_dir)
    )


def slowest_tools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 tools with the highest mean latency."""
    pair_totals = diagnostics.tool_pair_totals(
        Telemetry.unpriced(spark, data_dir), _load_selections(spark, data_dir)
    )
    return diagnostics.slowest_tools(pair_totals)


def agent_tool_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return call counts and latency per agent and tool."""
    pair_totals = diagnostics.tool_pair_totals(
        Telemetry.unpriced(spark, data_dir), _load_selections(spark, data_dir)
    )
    return diagnostics.agent_tool_distribution(pair_totals)


def session_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-turn latency breakdown for each requested session."""
    return traces.session_profile(
        Telemetry.unpriced(spark, data_dir), _load_drilldowns(spark, data_dir)
    )


def drilldown_chronology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the steps of each requested session within the request's time range."""
    return traces.drilldown_chronology(
        Telemetry.unpriced(spark, data_dir), _load_drilldowns(spark, data_dir)
    )


def session_token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens billed to each requested session within the request's time range."""
    return audit.session_token_totals(
        Telemetry.unpriced(spark, data_dir), _load_drilldowns(spark, data_dir)
    )


def context_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak context and response size per turn for each requested session."""
    return audit.context_inflation(
        Telemetry.unpriced(spark, data_dir), _load_drilldowns(spark, data_dir)
    )


def list_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """List user filter options: the 1,000 users who most recently started a session."""
    return filter_lists.list_users(
        Telemetry.unpriced(spark, data_dir), _load_selections(spark, data_dir)
    )


def list_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List session filter options for the summary dashboards: the 1,000 most recently active sessions."""
    return filter_lists.list_sessions(
        Telemetry.unpriced(spark, data_dir), _load_selections(spark, data_dir)
    )


def list_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List session filter options for the forensic dashboards: the selected user's most recent sessions."""
    return filter_lists.list_user_sessions(
        Telemetry.unpriced(spark, data_dir), _load_drilldowns(spark, data_dir)
    )


def list_tools_and_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List tool and agent filter options: the distinct names matching each selection."""
    log = Telemetry.unpriced(spark, data_dir)
    return filter_lists.list_tools_and_agents(log, _load_selections(spark, data_dir))
