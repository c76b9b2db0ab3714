"""Incrementally maintained daily metrics that handle late-arriving events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import countDistinct, expr, lit

from turnledger.functions.clock import utc_date
from turnledger.maintenance.deliveries import iter_event_batches
from turnledger.maintenance.repricing import reprice_if_changed
from turnledger.operators.joins import broadcast_if_small
from turnledger.plans.telemetry import evaluate_view
from turnledger.sources.batch_tables import DatePartitionedTable
from turnledger.sources.workspace import checkpoint_dataframe

_DAILY_METRICS_SCHEMA = {
    "event_date": "date",
    "events": "bigint",
    "sessions": "bigint",
    "total_tokens": "bigint",
    "cost_usd": "double",
    "added_events": "bigint",
    "rewrites": "bigint",
}
_PARTIAL_KEYS = {"event_date": "date", "session_id": "string", "billed_model": "string"}
_PARTIAL_SUMS = {
    "events": "bigint",
    "call_tokens": "bigint",
    "billed_input": "double",
    "billed_output": "double",
}
_PARTIAL_SCHEMA = {**_PARTIAL_KEYS, **_PARTIAL_SUMS, "origin": "int"}


class DailyMetricsTable:
    """A metrics table at ``path`` with one row per UTC day, partitioned by ``event_date``.

    Distinct session counts are not additive, so ``path/_session_days`` stores each batch's partial aggregates per
    day, session and model. An affected day is recomputed from its partition there, never from the event log.
    Opening the table after a pricing change rewrites it with the new prices.
    """

    def __init__(self, spark: SparkSession, path: str, pricing: DataFrame):
        self.days = DatePartitionedTable(spark, path, _DAILY_METRICS_SCHEMA)
        self._parts = DatePartitionedTable(
            spark, f"{path}/_session_days", _PARTIAL_SCHEMA
        )
        self._prices = broadcast_if_small(pricing)
        reprice_if_changed(
            path,
            pricing,
            lambda batch_name: self._summarise(batch_name, self._parts.read()),
        )

    def apply(self, batch_name: str, events: DataFrame) -> None:
        """Apply a batch of events idempotently, rewriting only the affected date partitions.

        ``added_events`` and ``rewrites`` count the changes made to a day by batches after the initial one.
        """
        if batch_name in self.days.names:
            return
        new_partials = checkpoint_dataframe(
            evaluate_view("activity", {"events": events})
            .withColumns({"event_date": utc_date("first_at"), "events": lit(1)})
            .groupBy(*_PARTIAL_KEYS)
            .agg(*(F.sum(column).alias(column) for column in _PARTIAL_SUMS))
            .withColumn("origin", lit(len(self._parts.names)))
        )
        affected_dates = [
            row.event_date
            for row in new_partials.select("event_date").distinct().collect()
        ]
        if batch_name not in self._parts.names:
            self._parts.replace_days(
                batch_name,
                self._parts.read_days(affected_dates).unionByName(new_partials),
            )
        self._summarise(batch_name, self._parts.read_days(affected_dates))

    def _summarise(self, batch_name: str, partials: DataFrame) -> None:
        priced = evaluate_view(
            "priced_activity", {"activity": partials, "pricing": self._prices}
        )
        metrics = priced.groupBy("event_date").agg(
            F.sum("events").alias("events"),
            countDistinct("session_id").alias("sessions"),
            F.sum("call_tokens").alias("total_tokens"),
            F.sum("cost_usd").alias("cost_usd"),
            expr("sum(IF(origin > 0, events, 0)) AS added_events"),
            expr("count(DISTINCT nullif(origin, 0)) AS rewrites"),
        )
        self.days.replace_days(batch_name, metrics)

    def catch_up(self, events: DataFrame, deliveries: DataFrame) -> None:
        """Apply the event log and the daily feed batches, skipping those already applied."""
        for batch_name, batch in iter_event_batches(events, deliveries, self.days.path):
            self.apply(batch_name, batch)


def read_daily_metrics(spark: SparkSession, path: str) -> DataFrame:
    return DatePartitionedTable(spark, path, _DAILY_METRICS_SCHEMA).read()


def refresh_late_days(
    events: DataFrame, deliveries: DataFrame, pricing: DataFrame, path: str
) -> DataFrame:
    """Build the daily metrics from the event log if needed, then apply any pending feed batches."""
    DailyMetricsTable(events.sparkSession, path, pricing).catch_up(events, deliveries)
    return read_daily_metrics(events.sparkSession, path)
