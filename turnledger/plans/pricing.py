"""Default model pricing and conversion of manually edited price lists to per-token prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, when

from turnledger.operators.frames import create_small_dataframe
from turnledger.sources import schemas

TOKENS_PER_PRICE_UNIT = 1_000_000

# Public list prices in USD per million tokens (input, output), used when no pricing table is provided.
DEFAULT_USD_PER_MILLION = {
    "gemini-1.5-flash": (0.075, 0.30),
    "gemini-1.5-pro": (1.25, 5.00),
    "gemini-2.0-flash": (0.10, 0.40),
    "gemini-2.0-pro": (1.50, 6.00),
    "gemini-2.5-flash": (0.30, 2.50),
    "gemini-2.5-pro": (1.25, 10.00),
    "gemini-3.0-flash": (0.50, 3.00),
    "gemini-3.0-pro": (2.00, 12.00),
}

# Smaller differences are floating-point error from dividing by a million, not price edits.
_PRICE_TOLERANCE = 1e-15


def default_pricing(spark: SparkSession) -> DataFrame:
    rows = (
        (model, input_usd / TOKENS_PER_PRICE_UNIT, output_usd / TOKENS_PER_PRICE_UNIT)
        for model, (input_usd, output_usd) in DEFAULT_USD_PER_MILLION.items()
    )
    return create_small_dataframe(spark, rows, schemas.PRICING)


def get_latest_price_list(price_lists: DataFrame) -> DataFrame:
    return price_lists.filter(
        col("saved_at") == price_lists.agg(F.max("saved_at")).scalar()
    )


def with_rejection_reason(price_lists: DataFrame) -> DataFrame:
    """Add ``rejection``: ``blank_model``, ``bad_price``, ``overruled``, or null for an accepted entry.

    If a price list version has several valid entries for a model, the highest ``entry_id`` takes precedence.
    """
    valid_prices_sql = " AND ".join(
        f"{price_col} >= 0 AND {price_col} < double('inf')"
        for price_col in ("input_usd_per_million", "output_usd_per_million")
    )
    rejection_sql = f"""CASE WHEN nvl(trim(model_version), '') = '' THEN 'blank_model'
                    WHEN ({valid_prices_sql}) IS NOT TRUE THEN 'bad_price' END"""
    latest_entry_sql = (
        "max(entry_id) OVER (PARTITION BY saved_at, model_version, rejection)"
    )
    validated = price_lists.withColumn("rejection", expr(rejection_sql))
    return validated.withColumn(
        "rejection",
        expr(f"nvl(rejection, IF(entry_id < {latest_entry_sql}, 'overruled', NULL))"),
    )


def get_prices_by_version(price_lists: DataFrame) -> DataFrame:
    """Return the accepted per-token prices of each price list version, identified by ``saved_at``."""
    return (
        with_rejection_reason(price_lists)
        .filter("rejection IS NULL")
        .select(
            "saved_at",
            "model_version",
            (col("input_usd_per_million") / TOKENS_PER_PRICE_UNIT).alias(
                "input_cost_per_token"
            ),
            (col("output_usd_per_million") / TOKENS_PER_PRICE_UNIT).alias(
                "output_cost_per_token"
            ),
        )
    )


def resolve_pricing(price_lists: DataFrame, current_prices: DataFrame) -> DataFrame:
    """Return the latest version's prices, falling back to ``current_prices`` if it has no valid entries."""
    latest_prices = get_prices_by_version(get_latest_price_list(price_lists)).drop(
        "saved_at"
    )
    return current_prices if latest_prices.isEmpty() else latest_prices


def diff_prices(old_prices: DataFrame, new_prices: DataFrame) -> DataFrame:
    """Return new prices for every model in either table, labelled ``added``, ``dropped``, ``changed`` or ``kept``."""
    previous = old_prices.selectExpr(
        "model_version",
        "input_cost_per_token AS old_input",
        "output_cost_per_token AS old_output",
    )
    max_delta = expr(
        "greatest(abs(input_cost_per_token - old_input), abs(output_cost_per_token - old_output))"
    )
    change_type = (
        when(isnull("old_input"), "added")
        .when(isnull("input_cost_per_token"), "dropped")
        .when(max_delta > _PRICE_TOLERANCE, "changed")
        .otherwise("kept")
    )
    return new_prices.join(previous, "model_version", "full").select(
        *schemas.PRICING, change_type.alias("change")
    )
