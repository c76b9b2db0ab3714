"""Option lists for the dashboard filters.

User and session lists are ordered most recent first, after a placeholder at position 0.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit

from turnledger.dashboards.diagnostics import tool_pair_totals
from turnledger.dashboards.drilldowns import Drilldowns
from turnledger.dashboards.publish import publish_panels
from turnledger.dashboards.selections import (
    ALL,
    NO_SESSION,
    NO_USER,
    SESSION,
    USER,
    Selections,
)
from turnledger.functions.events import LLM_RESPONSE, is_type
from turnledger.operators.frames import union_by_name
from turnledger.operators.ranking import top_k, with_position
from turnledger.operators.recency import get_latest_in_ranges
from turnledger.plans.telemetry import Telemetry

MAX_LIST_ENTRIES = 1_000


def refresh(log: Telemetry, settings: Selections | Drilldowns, output: str) -> None:
    """Write filter lists to ``output``: per selection for summary dashboards, per request for forensic ones."""
    if isinstance(settings, Selections):
        panels = {
            query.__name__: query(log, settings)
            for query in (list_users, list_sessions, list_tools_and_agents)
        }
    else:
        wildcard_filters = dict.fromkeys(
            ("user_id", "session_id", "agent_name", "tool_name"), lit(ALL)
        )
        selections = Selections(
            settings.requests.withColumnRenamed(
                "request_id", "selection_id"
            ).withColumns(wildcard_filters)
        )
        users = list_users(log, selections).withColumnRenamed(
            "selection_id", "request_id"
        )
        panels = {
            "list_users": users,
            "list_user_sessions": list_user_sessions(log, settings),
        }
    publish_panels(output, **panels)


def _prepend_placeholder(
    placeholder: str, list_ids: DataFrame, entries: DataFrame, item_col: str
) -> DataFrame:
    placeholder_rows = list_ids.withColumns(
        {"position": lit(0).cast("bigint"), item_col: lit(placeholder)}
    )
    return union_by_name(placeholder_rows, entries)


def _get_most_recent_items(
    df: DataFrame, item_col: str, time_col: str, limit: int
) -> DataFrame:
    last_seen = df.groupBy("selection_id", item_col).agg(
        F.max(time_col).alias("last_seen")
    )
    return top_k(last_seen, ["selection_id"], [desc("last_seen"), item_col], limit)


def list_users(
    log: Telemetry, selections: Selections, limit: int = MAX_LIST_ENTRIES
) -> DataFrame:
    """List the users who most recently started a session in the time range."""
    sessions = selections.match(
        log.session_summary.filter("user_id IS NOT NULL"), "session_start"
    )
    return _prepend_placeholder(
        NO_USER,
        selections.ids,
        _get_most_recent_items(sessions, USER, "session_start", limit),
        USER,
    )


def list_sessions(
    log: Telemetry, selections: Selections, limit: int = MAX_LIST_ENTRIES
) -> DataFrame:
    """List the most recently active sessions in the time range, filtered by the selected user, if any."""
    events = selections.match(log.events, "event_time", USER)
    return _prepend_placeholder(
        NO_SESSION,
        selections.ids,
        _get_most_recent_items(events, SESSION, "event_time", limit),
        SESSION,
    )


def list_user_sessions(
    log: Telemetry, requests: Drilldowns, limit: int = MAX_LIST_ENTRIES
) -> DataFrame:
    """List the requested user's most recently active sessions, or only the placeholder if no user is selected."""
    sessions = get_latest_in_ranges(
        log.events, requests.with_chosen(USER), "request_id", USER, SESSION, limit
    )
    return _prepend_placeholder(
        NO_SESSION, requests.requests.select("request_id"), sessions, SESSION
    )


def list_tools_and_agents(log: Telemetry, selections: Selections) -> DataFrame:
    """List tools with completed calls and agents that called a model, filtered by time range, user and session."""
    responses = selections.match(
        log.events.filter(is_type(LLM_RESPONSE)), "event_time", USER, SESSION
    )
    entries = union_by_name(
        tool_pair_totals(log, selections).selectExpr(
            "selection_id", "'tool' AS list_name", "tool_name AS entry"
        ),
        responses.selectExpr("selection_id", "'agent' AS list_name", "agent AS entry"),
    )
    numbered = with_position(
        entries.distinct(), ["selection_id", "list_name"], ["entry"]
    )
    return numbered.select("selection_id", "list_name", "position", "entry")
