"""The learned models over the tables of a data folder. Saved models go under ``spark.checkpoint.dir``."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from turnledger.learning import anomalies, classifiers, forecast, latency_model, topics
from turnledger.plans.telemetry import Telemetry
from turnledger.sources.data_folder import DataFolder
from turnledger.sources.workspace import new_work_folder

TRAINING_CUTOFF = datetime(2025, 4, 1, tzinfo=UTC)


def llm_latency_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each model's latency on prompt and output length."""
    return latency_model.llm_latency_model(DataFolder(spark, data_dir).events)


def turn_failure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the failure probability of each turn after the training cutoff from its first message."""
    model_path = new_work_folder(spark, "failure_model")
    return classifiers.turn_failure_risk(
        DataFolder(spark, data_dir).events, TRAINING_CUTOFF, model_path
    )


def specialist_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual specialist for each turn after the training cutoff."""
    model_path = new_work_folder(spark, "specialist_model")
    return classifiers.specialist_prediction(
        DataFolder(spark, data_dir).events, TRAINING_CUTOFF, model_path
    )


def daily_token_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual token usage per orchestrator for the last week of the log."""
    return forecast.daily_token_forecast(DataFolder(spark, data_dir).events)


def question_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster user questions into topics and report their keywords, volume, cost and failure rate."""
    return topics.question_topics(Telemetry.priced(spark, data_dir))


def anomalous_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sessions by an anomaly score based on steps, latency, tokens and cost."""
    data = DataFolder(spark, data_dir)
    return anomalies.anomalous_sessions(data.events, data.pricing)
