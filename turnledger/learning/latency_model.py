"""Linear regression of LLM latency on prompt and completion token counts."""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, struct, udf

from turnledger.functions.events import LLM_RESPONSE, is_type
from turnledger.functions.json_fields import filter_not_null, with_fields

_VARIABLES = {"p": "prompt_tokens", "c": "completion_tokens", "t": "total_ms"}
_FIT_SCHEMA = "base_ms double, ms_per_prompt_token double, ms_per_output_token double, rmse_ms double"


def llm_latency_model(events: DataFrame, min_calls: int = 30) -> DataFrame:
    """Fit a least-squares regression per model. The fit is null if the token counts are constant or collinear.

    A single aggregation computes the exact sums and sums of products for all models.
    """
    required_fields = ("model", *_VARIABLES.values())
    calls = filter_not_null(
        with_fields(events.filter(is_type(LLM_RESPONSE)), *required_fields),
        *required_fields
    )
    decimals = {
        symbol: col(column).cast("decimal(19)") for symbol, column in _VARIABLES.items()
    }
    terms = decimals | {
        a + b: decimals[a] * decimals[b]
        for a, b in combinations_with_replacement(decimals, 2)
    }
    moments = (
        calls.filter(least(*_VARIABLES.values()) >= 0)
        .groupBy("model")
        .agg(
            count("*").alias("calls"),
            *(F.sum(term).alias(name) for name, term in terms.items())
        )
        .filter(col("calls") >= min_calls)
    )
    return moments.withColumn("fit", _fit_plane(struct("calls", *terms))).select(
        "model", "calls", "fit.*"
    )


def _fit_plane(moments: Column) -> Column:
    """Solve the normal equations from each model's row of moments using arbitrary-precision integers.

    In floating point, collinear token counts would give a tiny nonzero determinant and unstable slopes.
    """

    @udf(_FIT_SCHEMA)
    def solve(row):
        n = row.calls
        sums = {name: int(value) for name, value in row.asDict().items()}
        pp, pc, pt, cc, ct, tt = (
            n * sums[a + b] - sums[a] * sums[b]
            for a, b in ("pp", "pc", "pt", "cc", "ct", "tt")
        )
        determinant = pp * cc - pc * pc
        if determinant == 0:
            return None
        prompt_numerator = pt * cc - ct * pc
        output_numerator = ct * pp - pt * pc
        intercept_numerator = (
            sums["t"] * determinant
            - prompt_numerator * sums["p"]
            - output_numerator * sums["c"]
        )
        mse_numerator = tt * determinant - prompt_numerator * pt - output_numerator * ct
        return (
            intercept_numerator / (n * determinant),
            prompt_numerator / determinant,
            output_numerator / determinant,
            (mse_numerator / (n * n * determinant)) ** 0.5,
        )

    return solve(moments)
