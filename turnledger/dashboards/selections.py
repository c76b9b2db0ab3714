"""Filter settings for the summary dashboards."""

from datetime import datetime, timedelta
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, col, expr, lit, when

from turnledger.operators.frames import create_small_dataframe
from turnledger.operators.joins import broadcast_if_small
from turnledger.operators.range_join import (
    FINE_TIME_BUCKETS,
    collect_ranges_if_few,
    in_any_range,
    get_bounding_range,
)
from turnledger.sources import schemas

USER = "user_id"
SESSION = "session_id"
AGENT = "agent"
TOOL = "tool_name"

NO_USER = "Select_User"
NO_SESSION = "Select_Session"
ALL = "All"
DEFAULT_RANGE = timedelta(hours=6)

# Maps each filter column to the selection column holding its value and the placeholders that disable the filter.
_FILTERS = {
    USER: ("user_id", (NO_USER, "--", ALL, "")),
    SESSION: ("session_id", (NO_SESSION, "--", ALL, "")),
    AGENT: ("agent_name", (ALL,)),
    TOOL: ("tool_name", (ALL,)),
}
FILTER_VALUE_COLUMNS = {column: f"wanted_{column}" for column in _FILTERS}


class Selections:
    """Saved selections: an inclusive time range and optional user, session, agent and tool filters.

    Rows are matched to selections with a hash join on the hour bucket. Ranges and filter values are also
    pushed down to the file scan as predicates: individually for a few selections, as overall bounds for many.
    """

    def __init__(self, df: DataFrame):
        filter_values = (
            when(~col(setting_col).isin(*placeholders), col(setting_col)).alias(
                FILTER_VALUE_COLUMNS[column]
            )
            for column, (setting_col, placeholders) in _FILTERS.items()
        )
        settings = df.select("selection_id", "range_start", "range_end", *filter_values)
        self.ranges = df.select("selection_id", "range_start", "range_end")
        self.ids = df.select("selection_id")

        self._few = collect_ranges_if_few(settings)
        self._settings = settings
        self._pushed_ranges = (
            [get_bounding_range(settings)] if self._few is None else self._few
        )
        bucketed_ranges = FINE_TIME_BUCKETS.spread(settings)
        self._lanes = (
            broadcast_if_small(bucketed_ranges)
            if self._few is None
            else broadcast(bucketed_ranges)
        )

    @classmethod
    def single(
        cls,
        spark: SparkSession,
        range_end: datetime,
        range_start: datetime | None = None,
        user_id: str = ALL,
        session_id: str = ALL,
        agent_name: str = ALL,
        tool_name: str = ALL,
    ) -> "Selections":
        """Create one selection with id 0, by default for the six hours up to ``range_end``. Naive datetimes are UTC."""
        selection = (
            0,
            range_start or range_end - DEFAULT_RANGE,
            range_end,
            user_id,
            session_id,
            agent_name,
            tool_name,
        )
        return cls(create_small_dataframe(spark, [selection], schemas.SELECTIONS))

    def match(self, df: DataFrame, time_col: str, *filter_cols: str) -> DataFrame:
        """Join each row to every selection whose range contains ``time_col`` and that matches on ``filter_cols``.

        Adds ``selection_id`` and the ``FILTER_VALUE_COLUMNS``, so ``matches_filters`` can apply more filters later.
        """
        df = self.candidates(df, *filter_cols).filter(
            in_any_range(time_col, self._pushed_ranges)
        )
        return FINE_TIME_BUCKETS.join(df, self._lanes, time_col).filter(
            matches_filters(*filter_cols)
        )

    def candidates(self, df: DataFrame, *filter_cols: str) -> DataFrame:
        """Prune rows that cannot match any selection, where this can be determined without a join."""
        for column in filter_cols:
            if self._few is None:
                bounds = self._value_bounds[column]
                df = (
                    df
                    if bounds.passes_all
                    else df.filter(col(column).between(bounds.least, bounds.greatest))
                )
            elif None not in (
                values := {row[FILTER_VALUE_COLUMNS[column]] for row in self._few}
            ):
                df = df.filter(col(column).isin(sorted(values)))
        return df

    @cached_property
    def _value_bounds(self) -> Row:
        bounds_exprs = (
            f"struct(bool_or({value_col} IS NULL) AS passes_all, min({value_col}) AS least, max({value_col}) AS greatest) {column}"
            for column, value_col in FILTER_VALUE_COLUMNS.items()
        )
        return self._settings.selectExpr(*bounds_exprs).first()


def matches_filters(*filter_cols: str) -> Column:
    """Return whether a joined row matches its selection on all ``filter_cols``. Unset filters match every row."""
    predicates = (
        expr(
            f"{FILTER_VALUE_COLUMNS[column]} IS NULL OR {FILTER_VALUE_COLUMNS[column]} = {column}"
        )
        for column in filter_cols
    )
    return reduce(and_, predicates, lit(True))
