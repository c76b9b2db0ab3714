"""Conversation reports: top questions, activity by local hour and transcript search."""

import zoneinfo
from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    contains,
    count,
    countDistinct,
    desc,
    explode,
    expr,
    lit,
    lower,
)

from turnledger.functions.events import USER_MESSAGE, is_type
from turnledger.functions.json_fields import prevent_filter_pushdown, with_fields
from turnledger.functions.text import normalize_text
from turnledger.operators.ranking import top_k
from turnledger.plans.telemetry import Telemetry


def top_questions(events: DataFrame, limit: int = 20) -> DataFrame:
    """Return the most frequent questions per orchestrator after normalizing case and whitespace."""
    messages = with_fields(
        events.filter(is_type(USER_MESSAGE)), "root_agent", "user_text"
    )
    question_counts = (
        prevent_filter_pushdown(
            messages.withColumn("question", normalize_text("user_text")), "question"
        )
        .filter("question <> ''")
        .groupBy("root_agent", "question")
        .agg(
            count("*").alias("times_asked"),
            countDistinct("user_id").alias("users"),
            countDistinct("session_id").alias("sessions"),
            F.max("event_time").alias("last_asked"),
        )
    )
    ranked = top_k(
        question_counts, ["root_agent"], [desc("times_asked"), "question"], limit
    )
    return ranked.select("root_agent", "position", *question_counts.columns[1:])


@cache
def known_time_zones() -> tuple[str, ...]:
    """Return UTC and the Area/Location names from the IANA time zone database."""
    return tuple(
        sorted(
            zone
            for zone in zoneinfo.available_timezones()
            if "/" in zone or zone == "UTC"
        )
    )


def questions_by_local_hour(events: DataFrame) -> DataFrame:
    """Count questions and users by time zone and local hour; unknown zones share one row with null keys."""
    zones_sql = ", ".join(f"'{zone}'" for zone in known_time_zones())
    validated_zone = expr(f"IF(user_timezone IN ({zones_sql}), user_timezone, NULL)")
    local_seconds_sql = "unix_seconds(from_utc_timestamp(event_time, user_timezone))"
    return (
        with_fields(events.filter(is_type(USER_MESSAGE)), "user_timezone")
        .withColumn("user_timezone", validated_zone)
        .groupBy(
            "user_timezone",
            expr(f"pmod({local_seconds_sql}, 86400) DIV 3600 AS local_hour"),
        )
        .agg(count("*").alias("questions"), countDistinct("user_id").alias("users"))
    )


def transcript_search(telemetry: Telemetry, terms: Sequence[str]) -> DataFrame:
    """Find sessions whose transcript contains a search term, using a case-insensitive literal substring match."""
    search_terms = lit(sorted({term.lower() for term in terms})).cast("array<string>")
    return (
        telemetry.session_transcript.withColumn("message", lower("message"))
        .withColumn(
            "term",
            explode(F.filter(search_terms, lambda term: contains("message", term))),
        )
        .groupBy("term", "session_id")
        .agg(
            expr("count_if(speaker = 'Human') AS human_hits"),
            expr("count_if(speaker = 'Agent') AS agent_hits"),
            F.min("event_time").alias("first_hit"),
            F.max("event_time").alias("last_hit"),
        )
    )
