"""Register the analytics layer in the Spark catalog: a pricing table and eight views for SQL clients."""

import logging
from collections import Counter
from collections.abc import Callable
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from turnledger.functions.json_fields import ALLOW_DUPLICATE_KEYS_CONF, with_fields_sql
from turnledger.operators.frames import run_concurrently, create_small_dataframe
from turnledger.plans.pricing import (
    default_pricing,
    get_latest_price_list,
    resolve_pricing,
    diff_prices,
    with_rejection_reason,
)
from turnledger.plans.views import (
    PUBLISHED_VIEWS,
    get_view_dependencies,
    build_view_sql,
)
from turnledger.sources import files, schemas
from turnledger.sources.event_log import log_columns_sql, relation_sql
from turnledger.sources.workspace import checkpoint_dataframe, unique_name

logger = logging.getLogger(__name__)

PRICE_TABLE = "model_pricing"
REJECTED_PRICES_TABLE = "rejected_price_entries"
_REPORT_SCHEMA = {
    "object_name": "string",
    "position": "bigint",
    "kind": "string",
    "outcome": "string",
    "row_count": "bigint",
}


def create_namespace(
    spark: SparkSession, namespace: str, location: str | None = None
) -> None:
    """Create a namespace if it does not exist, storing its tables under ``location`` or the Spark warehouse."""
    statement = f"CREATE NAMESPACE IF NOT EXISTS {namespace}"
    if location is None:
        spark.sql(statement)
    else:
        spark.sql(
            f"{statement} LOCATION :location",
            {"location": files.qualify_path(spark, location)},
        )


def replace_table(rows: DataFrame, namespace: str, name: str) -> None:
    """Write ``rows`` to a new directory, then switch the table location to it.

    In-flight queries keep reading their original files, and the previous data stays on disk.
    An existing table with a different format or schema is kept under a new name.
    """
    spark = rows.sparkSession
    table = f"{namespace}.{name}"
    location = f"{spark.catalog.getDatabase(namespace).locationUri}/{unique_name(name)}"
    rows.write.parquet(location)
    if spark.catalog.tableExists(table) and not _is_parquet_table_like(
        spark, table, rows
    ):
        spark.sql(f"ALTER TABLE {table} RENAME TO {unique_name(f'{table}_replaced')}")
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION :folder", {"folder": location})
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, location, "parquet", rows.schema)


def _is_parquet_table_like(spark: SparkSession, table: str, rows: DataFrame) -> bool:
    details = {
        row.col_name: row.data_type
        for row in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    }
    return (
        details.get("Provider") == "parquet"
        and spark.table(table).dtypes == rows.dtypes
    )


def build_analytics_layer(
    spark: SparkSession,
    namespace: str,
    event_source: str,
    pricing: DataFrame | None = None,
    location: str | None = None,
) -> DataFrame:
    """Write the pricing table and create the views over ``event_source``, a catalog table or a Parquet path.

    The views are not materialized, so they reflect new events and prices immediately. Returns one row
    per object with its outcome and row count. A failure is logged and does not block the other objects.
    """
    spark.conf.set(ALLOW_DUPLICATE_KEYS_CONF, "true")
    source = relation_sql(spark, event_source)
    events_sql = (
        f"(SELECT {', '.join(log_columns_sql(spark.table(source)))} FROM {source})"
    )
    prices = default_pricing(spark) if pricing is None else pricing
    create_namespace(spark, namespace, location)

    def create_object(name: str) -> bool:
        if name == PRICE_TABLE:
            replace_table(prices.select(*schemas.PRICING), namespace, name)
        else:
            _, fields = get_view_dependencies(name)
            relations = {
                "events": with_fields_sql(events_sql, sorted(fields)),
                "pricing": f"{namespace}.{PRICE_TABLE}",
            }
            spark.sql(
                f"CREATE OR REPLACE VIEW {namespace}.{name} AS {build_view_sql(name, relations)}"
            )
        return True

    def count_rows(name: str) -> int:
        return spark.table(f"{namespace}.{name}").count()

    object_types = {PRICE_TABLE: "table", **dict.fromkeys(PUBLISHED_VIEWS, "view")}
    created = [name for name in object_types if _try_setup_step(create_object, name)]
    row_counts = dict(
        zip(
            created,
            run_concurrently(spark, partial(_try_setup_step, count_rows), created),
        )
    )
    outcomes = {
        name: "failed" if row_counts.get(name) is None else "created"
        for name in object_types
    }

    summary = Counter(
        object_types[name] if outcome == "created" else outcome
        for name, outcome in outcomes.items()
    )
    logger.info(
        "%d tables and %d views created, %d failed",
        summary["table"],
        summary["view"],
        summary["failed"],
    )
    report_rows = (
        (name, position, object_types[name], outcomes[name], row_counts.get(name))
        for position, name in enumerate(object_types, 1)
    )
    return create_small_dataframe(spark, report_rows, _REPORT_SCHEMA)


def _try_setup_step(step: Callable[[str], int], name: str) -> int | None:
    try:
        return step(name)
    except (PySparkException, Py4JJavaError):
        logger.exception("Could not set up %s", name)
        return None


def replace_model_pricing(price_lists: DataFrame, namespace: str) -> DataFrame:
    """Publish the latest price list version to an analytics layer and return the price diff.

    The layer's views then apply the new prices retroactively to all events. Rejected entries are
    written to the ``rejected_price_entries`` table with their rejection reason.
    """
    spark = price_lists.sparkSession
    table = f"{namespace}.{PRICE_TABLE}"
    old_prices = checkpoint_dataframe(spark.table(table))
    rejected = with_rejection_reason(get_latest_price_list(price_lists)).filter(
        "rejection IS NOT NULL"
    )
    replace_table(rejected, namespace, REJECTED_PRICES_TABLE)
    replace_table(resolve_pricing(price_lists, old_prices), namespace, PRICE_TABLE)
    return diff_prices(old_prices, spark.table(table))
