"""Drilldown requests that scope the forensic dashboards to a single session."""

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, col

from turnledger.dashboards.selections import ALL, DEFAULT_RANGE, NO_SESSION, NO_USER
from turnledger.operators.frames import create_small_dataframe
from turnledger.operators.joins import (
    broadcast_if_small,
    is_broadcastable,
    build_bloom_filter,
    apply_bloom_filter,
)
from turnledger.operators.range_join import (
    COARSE_TIME_BUCKETS,
    collect_ranges_if_few,
    in_any_range,
    get_bounding_range,
)
from turnledger.plans.telemetry import Telemetry
from turnledger.sources import schemas

# Placeholder values indicating that a request has no user or session selected yet.
_PLACEHOLDER_VALUES = {
    "user_id": (NO_USER, "--", ALL),
    "session_id": (NO_SESSION, "--", ALL),
}


class Drilldowns:
    """Drilldown requests, each with a session, a user and an inclusive time range.

    A small set of requests is converted to predicates pushed down to the file scan. In general the request
    count grows with the log, so requests are joined, and broadcast only if their measured size is small.
    Otherwise a Bloom filter drops unrequested sessions before the shuffle. Filtering always precedes JSON parsing.
    """

    def __init__(self, requests: DataFrame):
        self.requests = requests

    @classmethod
    def single(
        cls,
        spark: SparkSession,
        session_id: str,
        range_end: datetime,
        range_start: datetime | None = None,
        user_id: str = NO_USER,
    ) -> "Drilldowns":
        """Create one request with id 0, by default for the six hours up to ``range_end``. Naive datetimes are UTC."""
        request = (
            0,
            range_start or range_end - DEFAULT_RANGE,
            range_end,
            user_id,
            session_id,
        )
        return cls(create_small_dataframe(spark, [request], schemas.DRILLDOWNS))

    def with_chosen(self, column: str) -> DataFrame:
        """Return the requests where ``column`` (``user_id`` or ``session_id``) is not a placeholder."""
        return self.requests.filter(~col(column).isin(*_PLACEHOLDER_VALUES[column]))

    @cached_property
    def _few(self) -> list[Row] | None:
        return collect_ranges_if_few(self.requests)

    @cached_property
    def _broadcast_sessions(self) -> DataFrame | None:
        sessions = self.requests.select("session_id")
        return broadcast(sessions) if is_broadcastable(sessions) else None

    @cached_property
    def _by_session(self) -> DataFrame:
        return broadcast_if_small(
            self.with_chosen("session_id").select("session_id", "request_id")
        )

    @cached_property
    def _by_lane(self) -> DataFrame:
        return broadcast_if_small(
            COARSE_TIME_BUCKETS.spread(self.requests.drop("user_id"))
        )

    def _probably_requested(self, df: DataFrame) -> DataFrame:
        """Filter to requested sessions without a shuffle. Exact unless the requests are too large to broadcast."""
        if self._few is not None:
            return df.filter(
                col("session_id").isin(sorted({row.session_id for row in self._few}))
            )
        if self._broadcast_sessions is not None:
            return df.join(self._broadcast_sessions, "session_id", "semi")
        return apply_bloom_filter(
            df, build_bloom_filter(self.requests, "session_id"), "session_id"
        )

    def narrow(self, log: Telemetry) -> Telemetry:
        """Restrict the log so that its views process only the requested sessions."""
        log = log.restricted(self._probably_requested)
        if self._few is None and self._broadcast_sessions is None:
            sessions = self.requests.select("session_id").hint("merge")
            return log.restricted(lambda df: df.join(sessions, "session_id", "semi"))
        return log

    def requested_events(self, log: Telemetry) -> DataFrame:
        """Apply ``match_range`` to the raw events, for callers that then parse each event independently."""
        ranges = [get_bounding_range(self.requests)] if self._few is None else self._few
        return self.match_range(
            self._probably_requested(
                log.events.filter(in_any_range("event_time", ranges))
            )
        )

    def match_session(self, df: DataFrame) -> DataFrame:
        """Join each row to every request for its session, ignoring the time range. Adds ``request_id``."""
        return df.join(self._by_session, "session_id")

    def match_range(self, df: DataFrame) -> DataFrame:
        """Join each row to every request for its session whose time range contains its ``event_time``.

        Adds ``request_id`` and any extra request columns.
        """
        return COARSE_TIME_BUCKETS.join(df, self._by_lane, "event_time", ["session_id"])
