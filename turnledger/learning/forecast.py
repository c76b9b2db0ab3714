"""Seven-day token usage forecast per orchestrator, backtested on the last week of the log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    date_diff,
    explode,
    greatest,
    lit,
    max_by,
    nvl,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sequence,
    sqrt,
    try_divide,
    unix_date,
    var_samp,
    weekday,
    when,
    zeroifnull,
)

from turnledger.functions.clock import utc_date
from turnledger.functions.events import LLM_RESPONSE, is_type
from turnledger.functions.json_fields import filter_not_null, with_fields
from turnledger.sources.workspace import checkpoint_dataframe

DAYS_PER_WEEK = 7

# The trend shrinks to zero unless its explained sum of squares exceeds this multiple of the noise variance.
_TREND_EVIDENCE = 8


def daily_token_forecast(events: DataFrame) -> DataFrame:
    """Return actual, baseline (historical weekday mean) and forecast tokens for each of the last seven days.

    The model is a per-weekday level plus a linear trend, fitted to the square root of historical daily
    tokens to reduce the influence of outlier sessions. James-Stein shrinkage, based on the estimated noise,
    moves the trend toward zero and the weekday levels toward the weekly seasonality of all orchestrators.
    """
    weekday_stats = _with_trend(
        _compute_weekday_moments(_aggregate_daily_tokens(events))
    )
    by_agent = Window.partitionBy("root_agent")
    by_day = Window.partitionBy("day")

    seasonality = nvl(
        try_divide(F.sum("own").over(by_day), F.sum("typical").over(by_day)), lit(1)
    )
    pooled = weekday_stats.withColumn("typical", avg("own").over(by_agent)).withColumn(
        "shared", col("typical") * seasonality
    )
    residual = col("own") - col("shared")
    weight = _shrinkage_factor(var_samp(residual).over(by_agent), col("level_noise"))
    sqrt_forecast = greatest(col("shared") + weight * zeroifnull(residual), lit(0))
    forecast = F.round(sqrt_forecast**2).alias("forecast_tokens")
    return pooled.select(
        "root_agent", "day", "actual_tokens", "baseline_tokens", forecast
    )


def _with_trend(weekday_stats: DataFrame) -> DataFrame:
    """Add ``own``, the weekday level extrapolated to its test day, and ``level_noise``, the level's variance."""

    def agent_sum(expr: str) -> Column:
        return F.sum(F.expr(expr)).over(Window.partitionBy("root_agent"))

    slope = zeroifnull(try_divide(agent_sum("comovement"), agent_sum("day_spread")))
    explained_ss = slope * agent_sum("comovement")
    degrees_of_freedom = greatest(agent_sum("days - sign(days)") - 1, lit(0))
    noise_variance = zeroifnull(
        try_divide(agent_sum("spread") - explained_ss, degrees_of_freedom)
    )
    trend = (
        slope
        * _shrinkage_factor(explained_ss, _TREND_EVIDENCE * noise_variance)
        * (unix_date("day") - col("mean_day"))
    )
    level_variance = noise_variance * agent_sum("sign(days)") / agent_sum("days")
    return weekday_stats.withColumns(
        {"own": col("level") + trend, "level_noise": level_variance}
    )


def _shrinkage_factor(variance: Column, noise_variance: Column) -> Column:
    return greatest(1 - try_divide(noise_variance, variance), lit(0))


def _aggregate_daily_tokens(events: DataFrame) -> DataFrame:
    """Return zero-filled daily token totals for each orchestrator that was active before the last week."""
    calls = with_fields(
        events.filter(is_type(LLM_RESPONSE)), "root_agent", "total_tokens"
    )
    daily_tokens = checkpoint_dataframe(
        filter_not_null(calls, "root_agent")
        .groupBy("root_agent", utc_date("event_time").alias("day"))
        .agg(F.sum("total_tokens").alias("tokens"))
    )
    first_day, last_day = (
        lit(day).cast("date")
        for day in daily_tokens.agg(F.min("day"), F.max("day")).first()
    )
    is_train = date_diff(last_day, "day") >= DAYS_PER_WEEK
    orchestrators = daily_tokens.filter(is_train).select("root_agent").distinct()
    date_spine = orchestrators.withColumn("day", explode(sequence(first_day, last_day)))
    return (
        date_spine.join(daily_tokens, ["root_agent", "day"], "left")
        .fillna({"tokens": 0})
        .withColumn("known", is_train)
    )


def _compute_weekday_moments(daily_tokens: DataFrame) -> DataFrame:
    """Return one row per orchestrator and test day, with moments of the training data for that weekday."""
    is_train = col("known")
    sqrt_tokens = when(is_train, sqrt(greatest("tokens", lit(0))))
    epoch_day = when(is_train, unix_date("day"))
    return daily_tokens.groupBy("root_agent", weekday("day")).agg(
        F.max("day").alias("day"),
        max_by("tokens", "day").alias("actual_tokens"),
        zeroifnull(avg(when(is_train, col("tokens")))).alias("baseline_tokens"),
        count_if(is_train).alias("days"),
        avg(sqrt_tokens).alias("level"),
        avg(epoch_day).alias("mean_day"),
        regr_sxx(sqrt_tokens, epoch_day).alias("day_spread"),
        regr_sxy(sqrt_tokens, epoch_day).alias("comovement"),
        regr_syy(sqrt_tokens, epoch_day).alias("spread"),
    )
