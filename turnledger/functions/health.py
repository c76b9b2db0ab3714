"""Health metric thresholds for yellow and red status, shared by the scorecard and the live alerts."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, when


@dataclass(frozen=True)
class Thresholds:
    """Inclusive lower bounds for each health level."""

    errors_red: int = 1
    ttft_yellow_ms: int = 3_000
    ttft_red_ms: int = 7_000
    duration_red_ms: int = 30_000
    tokens_red: int = 1_000_000
    success_yellow: float = 0.8
    success_green: float = 0.95


def grade_by_thresholds(
    metric_col: str, default_level: str, **thresholds: float
) -> Column:
    """Return the level with the highest threshold the metric meets, else ``default_level``. Nulls stay null."""
    level_expr = when(col(metric_col).isNull(), None)
    for level, threshold in sorted(
        thresholds.items(), key=lambda item: item[1], reverse=True
    ):
        level_expr = level_expr.when(col(metric_col) >= threshold, level)
    return level_expr.otherwise(default_level)
