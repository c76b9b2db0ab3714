"""Session anomaly detection."""

from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    countDistinct,
    count_if,
    greatest,
    lit,
    log1p,
    sqrt,
    struct,
    zeroifnull,
)

from turnledger.functions.clock import millis_between
from turnledger.functions.events import LLM_RESPONSE, TOOL_COMPLETED, is_error, is_type
from turnledger.operators.event_rows import with_fields_if, with_usage
from turnledger.operators.running import row_number, with_running_measures
from turnledger.sources.workspace import checkpoint_dataframe

# Session features, each mapped to the scale below which differences are considered negligible.
_FEATURE_SCALES = {
    "turns": 1,
    "steps": 1,
    "tool_calls": 1,
    "errors": 1,
    "duration_ms": 1_000,
    "slowest_step_ms": 1_000,
    "total_tokens": 1_000,
    "cost_usd": 0.001,
}

# Added to the covariance diagonal to keep distances finite for constant or perfectly correlated features.
_VARIANCE_FLOOR = 0.01

# The 99.9th percentile of the Mahalanobis distance for an eight-dimensional Gaussian.
ANOMALY_THRESHOLD = 5.11


def anomalous_sessions(
    events: DataFrame, pricing: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Rank all sessions by anomaly score and report the most anomalous feature of each.

    ``anomaly_score`` is the Mahalanobis distance from a Gaussian fitted to log-transformed session features.
    A long session with proportionate token usage therefore scores lower than a short session with the same
    usage. ``unusual_figure`` is the feature that deviates most from its expected value given the other
    features, and ``deviation`` is that residual in standard deviations (negative if below expected).
    """
    sessions = checkpoint_dataframe(_compute_session_features(events, pricing))
    scaled = [
        log1p(greatest(col(name) / scale, lit(0)))
        for name, scale in _FEATURE_SCALES.items()
    ]
    mean, precision = _fit_gaussian(sessions, scaled)

    centered = {
        f"offset_{name}": value - center
        for name, value, center in zip(_FEATURE_SCALES, scaled, mean.tolist())
    }
    weighted = {
        f"pull_{name}": _dot_product(centered, weights)
        for name, weights in zip(_FEATURE_SCALES, precision.tolist())
    }
    z_scores = [
        col(name) / stddev
        for name, stddev in zip(weighted, np.sqrt(precision.diagonal()).tolist())
    ]
    top_feature = greatest(
        *(
            struct(
                F.abs(z_score).alias("size"),
                lit(name).alias("figure"),
                z_score.alias("deviation"),
            )
            for name, z_score in zip(_FEATURE_SCALES, z_scores)
        )
    )
    distance = sqrt(F.abs(_dot_product(centered, [col(name) for name in weighted])))
    scored = (
        sessions.withColumns(centered)
        .withColumns(weighted)
        .select(
            "session_id",
            F.round(distance, 6).alias("anomaly_score"),
            top_feature["figure"].alias("unusual_figure"),
            F.round(top_feature["deviation"], 2).alias("deviation"),
            *_FEATURE_SCALES,
        )
    )
    with_sort_key = scored.withColumn("likeness", -col("anomaly_score"))
    ranked = with_running_measures(
        with_sort_key, [], ["likeness", "session_id"], position=row_number()
    )
    return ranked.select(
        "position", *scored.columns, (col("anomaly_score") > threshold).alias("unusual")
    )


def _compute_session_features(events: DataFrame, pricing: DataFrame) -> DataFrame:
    session_events = events.filter("session_id IS NOT NULL")
    with_latency = with_fields_if(
        session_events, is_type(LLM_RESPONSE, TOOL_COMPLETED), "total_ms"
    )
    return (
        with_usage(with_latency, pricing)
        .groupBy("session_id")
        .agg(
            countDistinct("invocation_id").alias("turns"),
            count("*").alias("steps"),
            count_if(is_type(TOOL_COMPLETED)).alias("tool_calls"),
            count_if(is_error()).alias("errors"),
            millis_between("min(event_time)", "max(event_time)").alias("duration_ms"),
            F.max("total_ms").alias("slowest_step_ms"),
            F.sum("total_tokens").alias("total_tokens"),
            F.sum("cost_usd").alias("cost_usd"),
        )
    )


def _fit_gaussian(
    df: DataFrame, features: list[Column]
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the mean vector and precision (inverse covariance) matrix in a single aggregation."""
    upper_indices = np.triu_indices(len(features))
    products = (features[i] * features[j] for i, j in zip(*upper_indices))
    moments = np.array(
        df.agg(*(zeroifnull(avg(term)) for term in (*features, *products))).first()
    )
    mean = moments[: len(features)]
    second_moments = np.zeros((len(features), len(features)))
    second_moments[upper_indices] = second_moments.T[upper_indices] = moments[
        len(features) :
    ]
    covariance = (
        second_moments - np.outer(mean, mean) + _VARIANCE_FLOOR * np.eye(len(features))
    )
    return mean, np.linalg.inv(covariance)


def _dot_product(columns: dict[str, Column], weights: list) -> Column:
    return reduce(add, (col(name) * weight for name, weight in zip(columns, weights)))
