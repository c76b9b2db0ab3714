"""The analytic views as DataFrames."""

from collections.abc import Callable, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from turnledger.functions.json_fields import with_fields
from turnledger.operators.joins import is_broadcastable
from turnledger.operators.running import row_number, with_running_measures
from turnledger.plans.views import (
    PUBLISHED_VIEWS,
    TURN_ORDER,
    get_view_dependencies,
    build_view_sql,
)
from turnledger.sources import schemas
from turnledger.sources.data_folder import DataFolder
from turnledger.sources.workspace import checkpoint_dataframe


def evaluate_view(name: str, source_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Build a view from ``source_dfs``: the event log and pricing table, or materialized upstream views."""
    relations, fields = get_view_dependencies(name, source_dfs)
    inputs = {relation: source_dfs[relation] for relation in relations}
    if "events" in inputs:
        inputs["events"] = with_fields(inputs["events"], *sorted(fields))
    spark = next(iter(inputs.values())).sparkSession
    return spark.sql(
        build_view_sql(name, {relation: f"{{{relation}}}" for relation in inputs}),
        **inputs,
    )


def with_turn_index(turns: DataFrame) -> DataFrame:
    """Materialize ``turns`` and add ``turn_index``, avoiding skew even if a session's turns all start at once."""
    return with_running_measures(
        turns, ["session_id"], TURN_ORDER, turn_index=row_number()
    )


class Telemetry:
    """An event log, its pricing table, and the views derived from them.

    The views are lazy and not persisted; Spark prunes the joins and JSON parsing for columns that are
    not selected. No view deduplicates the input events. Without ``pricing``, every model is treated
    as unpriced and has zero cost.

    Time filters cannot be pushed below a summary's aggregation, since a session may have started
    earlier. For a large log, pass the tables from ``maintenance.summaries`` as ``session_summary=`` and
    ``turn_summary=``; downstream queries then read those tables instead of the events.
    """

    def __init__(
        self,
        events: DataFrame,
        pricing: DataFrame | None = None,
        **materialized_views: DataFrame,
    ):
        self.events = events
        self.pricing = pricing
        self._stored = materialized_views
        if "turn_summary" in materialized_views:
            self._stored.setdefault(
                "turns", materialized_views["turn_summary"].drop("turn_index")
            )

    @classmethod
    def priced(cls, spark: SparkSession, data_dir: str) -> "Telemetry":
        """Load the event log and pricing table from a data folder."""
        data = DataFolder(spark, data_dir)
        return cls(data.events, data.pricing)

    @classmethod
    def unpriced(cls, spark: SparkSession, data_dir: str) -> "Telemetry":
        """Load only the event log from a data folder, for queries that do not report cost."""
        return cls(DataFolder(spark, data_dir).events)

    def sharing(self, view: str, without: tuple[str, ...] = ()) -> "Telemetry":
        """Return a copy with ``view`` checkpointed, minus the ``without`` columns. No-op if already materialized."""
        if view in self._stored:
            return self
        checkpointed_views = {
            view: checkpoint_dataframe(self.view(view).drop(*without))
        }
        return Telemetry(
            self.events, self.pricing, **self._stored, **checkpointed_views
        )

    def with_events(self, events: DataFrame) -> "Telemetry":
        """Return a copy backed by ``events``, a different representation of the same log."""
        return Telemetry(events, self.pricing, **self._stored)

    def restricted(
        self, filter_sessions: Callable[[DataFrame], DataFrame]
    ) -> "Telemetry":
        """Return a copy with events and materialized views filtered on ``session_id``, keeping sessions complete."""
        filtered_views = {
            name: filter_sessions(df) for name, df in self._stored.items()
        }
        return Telemetry(filter_sessions(self.events), self.pricing, **filtered_views)

    @cached_property
    def _prices(self) -> DataFrame:
        if self.pricing is not None:
            # Coalesce to one partition so the prices can be aggregated without a shuffle.
            return (
                broadcast(self.pricing.coalesce(1))
                if is_broadcastable(self.pricing)
                else self.pricing.hint("merge")
            )
        columns = ", ".join(
            f"CAST(NULL AS {dtype}) AS {name}"
            for name, dtype in schemas.PRICING.items()
        )
        return self.events.sparkSession.sql(f"SELECT {columns} LIMIT 0")

    def view(self, name: str) -> DataFrame:
        """Return the named view from ``plans.views.VIEWS``."""
        if name in self._stored:
            return self._stored[name]
        source_dfs = {"events": self.events, **self._stored}
        relations, _ = get_view_dependencies(name, source_dfs)
        if "pricing" in relations:
            source_dfs["pricing"] = self._prices
        return evaluate_view(name, source_dfs)

    def register_views(self) -> None:
        """Register the eight published views as temp views. Use ``plans.catalog`` for permanent views."""
        for name in PUBLISHED_VIEWS:
            self.view(name).createOrReplaceTempView(name)

    @property
    def calls(self) -> DataFrame:
        """One row per model response with its model, tokens and ``cost_usd``, but no text."""
        return self.view("calls")

    @property
    def questions(self) -> DataFrame:
        """One row per user message with its ids and ``text_summary``."""
        return self.view("questions")

    @property
    def turns(self) -> DataFrame:
        """``turn_summary`` without ``turn_index``, which saves a sort and a second scan."""
        return self.view("turns")

    @property
    def session_summary(self) -> DataFrame:
        """One row per session and user: time range, turns, calls, errors, tokens and cost.

        Tokens and cost are session-level totals, so a session with two users reports them
        twice. They are null for events without a session id.
        """
        return self.view("session_summary")

    @property
    def turn_summary(self) -> DataFrame:
        """One row per turn and user: user query, turn index, tokens, cost and latency breakdown.

        Overhead is the part of the turn's duration that neither models nor tools account for.
        The query, tokens and cost are turn-level values, regardless of user. Session filters are pushed
        down to the scan; when querying all sessions, ``with_turn_index(log.turns)`` reads less data.
        """
        return self.view("turn_summary")

    @property
    def llm_calls(self) -> DataFrame:
        """One row per model response with tokens, cost, response text and a prompt from the same turn."""
        return self.view("llm_calls")

    @property
    def tool_usage(self) -> DataFrame:
        """A many-to-many join of tool start and completion events on turn id and tool name.

        The log has no call ids, so a tool that ran twice produces four rows. The dashboards use weights
        instead of expanding these pairs, and ``analysis.tools.tool_calls_paired`` matches one-to-one.
        """
        return self.view("tool_usage")

    @property
    def agent_routing(self) -> DataFrame:
        """The orchestrator and assigned agent for each model request and completed agent run."""
        return self.view("agent_routing")

    @property
    def user_intent(self) -> DataFrame:
        """One row per user message with the prompt and the user's time zone."""
        return self.view("user_intent")

    @property
    def session_transcript(self) -> DataFrame:
        """All conversations: every human message and the last model response of each turn."""
        return self.view("session_transcript")

    @property
    def session_chronology(self) -> DataFrame:
        """An audit trail: one labelled step per event of the main types, with untruncated payloads."""
        return self.view("session_chronology")
