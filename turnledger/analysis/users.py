"""User reports: active users over time and users linked by shared sessions."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    isnotnull,
    lit,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
    zeroifnull,
)

from turnledger.functions.clock import utc_date
from turnledger.operators.graphs import connected_components
from turnledger.operators.joins import join_group_totals
from turnledger.sources.batch_tables import DatePartitionedTable
from turnledger.sources.workspace import checkpoint_dataframe

# A sketch keeps the 2**14 smallest hashes: at most 128 KiB, exact below that many ids, and with a
# standard error of 0.8 percent above. It depends only on the set of ids, not on their order.
_SKETCH_LG_NOM_ENTRIES = 14

_AUDIENCE_SCHEMA = {
    "event_date": "date",
    "events": "bigint",
    "users": "binary",
    "sessions": "binary",
}


def write_daily_audience(events: DataFrame, path: str) -> None:
    """Write each day's event count with theta sketches of its users and sessions.

    ``events`` must contain complete days. Their partitions are overwritten and all others are preserved.
    """

    def build_sketch(column: str) -> Column:
        # Hash the ids first because sketches ignore the empty string, which is a valid id here.
        return theta_sketch_agg(
            when(isnotnull(column), xxhash64(column)), _SKETCH_LG_NOM_ENTRIES
        )

    daily_audience = events.groupBy(utc_date("event_time").alias("event_date")).agg(
        count("*").alias("events"),
        build_sketch("user_id").alias("users"),
        build_sketch("session_id").alias("sessions"),
    )
    DatePartitionedTable(events.sparkSession, path, _AUDIENCE_SCHEMA).replace_days(
        "days", daily_audience
    )


def read_daily_audience(spark: SparkSession, path: str) -> DataFrame:
    return DatePartitionedTable(spark, path, _AUDIENCE_SCHEMA).read()


def _estimate_distinct(sketches: Column | str) -> Column:
    return theta_sketch_estimate(theta_union_agg(sketches, _SKETCH_LG_NOM_ENTRIES))


def estimate_audience_between(
    daily_audience: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return the event count and estimated distinct users and sessions for an inclusive date range."""
    return daily_audience.filter(col("event_date").between(first_day, last_day)).agg(
        zeroifnull(F.sum("events")).alias("events"),
        _estimate_distinct("users").alias("users"),
        _estimate_distinct("sessions").alias("sessions"),
    )


def rolling_active_users(daily_audience: DataFrame) -> DataFrame:
    """Estimate daily active users and trailing seven-day users and sessions for each stored day."""
    is_same_day = col("day") == col("event_date")
    return (
        daily_audience.withColumn("later", explode(sequence(lit(0), lit(6))))
        .withColumn("day", date_add("event_date", col("later")))
        .groupBy("day")
        .agg(
            F.sum(when(is_same_day, col("events"))).alias("events"),
            _estimate_distinct(when(is_same_day, col("users"))).alias("daily_users"),
            _estimate_distinct("users").alias("weekly_users"),
            _estimate_distinct("sessions").alias("weekly_sessions"),
        )
        .filter("events IS NOT NULL")
    )


def linked_user_groups(events: DataFrame) -> DataFrame:
    """Group users into connected components by shared sessions, so each session belongs to exactly one group.

    Each user is linked to the session's minimum ``user_id`` rather than to every other user, so a
    session needs only one edge per user.
    """
    session_users = checkpoint_dataframe(
        events.filter("user_id IS NOT NULL").select("session_id", "user_id").distinct()
    )
    owners = (
        session_users.filter("session_id IS NOT NULL")
        .groupBy("session_id")
        .agg(F.min("user_id").alias("owner"))
    )
    edges = join_group_totals(session_users, owners, ["session_id"]).selectExpr(
        "user_id AS source", "owner AS target"
    )

    session_counts = owners.groupBy(col("owner").alias("user_id")).agg(
        count("*").alias("sessions")
    )
    users = (
        session_users.select("user_id")
        .distinct()
        .join(
            connected_components(edges).withColumnRenamed("node", "user_id"),
            "user_id",
            "left",
        )
        .selectExpr("user_id", "nvl(root, user_id) AS group_id")
    )
    group_totals = (
        users.join(session_counts, "user_id", "left")
        .groupBy("group_id")
        .agg(
            count("*").alias("group_users"),
            zeroifnull(F.sum("sessions")).alias("group_sessions"),
        )
    )
    return join_group_totals(users, group_totals, ["group_id"])
