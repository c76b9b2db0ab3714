"""Entry points for running the views and catalog jobs against the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from turnledger.plans import catalog
from turnledger.plans.telemetry import Telemetry, with_turn_index
from turnledger.plans.views import TURN_SUMMARY_COLUMNS
from turnledger.sources.data_folder import DataFolder
from turnledger.sources.workspace import new_work_folder, unique_name


def build_analytics_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the pricing table and the eight views in a new namespace and report the status of each."""
    data = DataFolder(spark, data_dir)
    location = new_work_folder(spark, "layer")
    return catalog.build_analytics_layer(
        spark,
        unique_name("turnledger"),
        data.path("agent_events"),
        data.pricing,
        location,
    )


def replace_model_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the latest price list to a copy of the pricing table and return the price diff."""
    data = DataFolder(spark, data_dir)
    namespace = unique_name("turnledger")
    catalog.create_namespace(spark, namespace, new_work_folder(spark, "layer"))
    catalog.replace_table(data.pricing, namespace, catalog.PRICE_TABLE)
    return catalog.replace_model_pricing(data.price_lists, namespace)


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time span, turns, calls, errors, tokens and cost per session and user."""
    return Telemetry.priced(spark, data_dir).session_summary


def turn_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the question, index, tokens, cost and latency breakdown of each turn."""
    return with_turn_index(Telemetry.priced(spark, data_dir).turns).select(
        *TURN_SUMMARY_COLUMNS
    )


def llm_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each LLM call with its tokens, cost, prompt and response."""
    return Telemetry.priced(spark, data_dir).llm_calls


def tool_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tool start events joined to completions, with input, result, status and latency."""
    return Telemetry.unpriced(spark, data_dir).tool_usage


def agent_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delegations from orchestrators to specialist agents."""
    return Telemetry.unpriced(spark, data_dir).agent_routing


def user_intent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user questions with each user's time zone."""
    return Telemetry.unpriced(spark, data_dir).user_intent


def session_transcript(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user messages and final agent responses of every session."""
    return Telemetry.unpriced(spark, data_dir).session_transcript


def session_chronology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a step-by-step audit trail of all sessions."""
    return Telemetry.unpriced(spark, data_dir).session_chronology
