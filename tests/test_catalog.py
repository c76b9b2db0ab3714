"""Tests for building the analytics layer in the catalog and publishing prices to it."""

import pytest
from pyspark.sql.functions import expr

from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.logs import (
    PRICES,
    at,
    make_llm_response,
    frame,
    make_telemetry,
    write_parquet_file,
)
from turnledger import DataFolder, read_event_log
from turnledger.plans.catalog import (
    PUBLISHED_VIEWS,
    build_analytics_layer,
    replace_model_pricing,
)
from turnledger.sources import schemas
from turnledger.sources.schemas import SchemaError
from turnledger.sources.workspace import unique_name


@pytest.fixture
def namespace():
    return unique_name("layer")


def collect_call_costs(spark, namespace):
    return sorted(
        row[0]
        for row in spark.sql(
            f"SELECT calculated_usd_cost FROM {namespace}.llm_calls"
        ).collect()
    )


def test_catalog_views_match_reference_sql(spark, namespace, unruly_dir):
    data = DataFolder(spark, unruly_dir)
    build_analytics_layer(spark, namespace, data.path("agent_events"), data.pricing)
    for view in PUBLISHED_VIEWS:
        assert_matches_sql(
            spark.newSession().table(f"{namespace}.{view}"), view, unruly_dir
        )


def test_events_dataframe_is_queryable_through_temp_views(spark):
    session = spark.newSession()
    make_telemetry(
        session, make_llm_response(0), make_llm_response(1, "large")
    ).register_views()
    assert collect_rows(session.sql("SELECT turn_index, cost FROM turn_summary")) == [
        (1, 33.0)
    ]


def test_views_reflect_new_events_and_price_updates(spark, namespace, tmp_path):
    write_parquet_file(tmp_path / "log/first.parquet", [make_llm_response(0)])
    build_analytics_layer(
        spark, namespace, f"{tmp_path}/log", frame(spark, PRICES, schemas.PRICING)
    )
    write_parquet_file(tmp_path / "log/second.parquet", [make_llm_response(1, "large")])
    assert collect_call_costs(spark, namespace) == [3.0, 30.0]

    entries = [
        (1, at(0), "large", 1.0, 1.0),
        (2, at(1), "small", 9e6, 9e6),
        (3, at(1), "small", 2e6, 3e6),
        (4, at(1), "small", -1.0, 1.0),
        (5, at(1), "  ", 1.0, 1.0),
        (6, at(1), "new", 0.0, 0.0),
    ]
    update_df = frame(spark, entries, schemas.PRICE_LISTS)
    expected_changes = [
        ("small", 2.0, 3.0, "changed"),
        ("large", None, None, "dropped"),
        ("new", 0.0, 0.0, "added"),
    ]
    assert_same_rows(
        collect_rows(replace_model_pricing(update_df, namespace)), expected_changes
    )
    assert collect_call_costs(spark, namespace) == [0.0, 5.0]
    rejected_df = spark.table(f"{namespace}.rejected_price_entries").select(
        "entry_id", "rejection"
    )
    assert_same_rows(
        collect_rows(rejected_df),
        [(2, "overruled"), (4, "bad_price"), (5, "blank_model")],
    )

    invalid_update_df = frame(
        spark, [*entries, (7, at(2), "small", None, 1.0)], schemas.PRICE_LISTS
    )
    for price_lists_df in (update_df, invalid_update_df):
        expected_unchanged = [("small", 2.0, 3.0, "kept"), ("new", 0.0, 0.0, "kept")]
        assert_same_rows(
            collect_rows(replace_model_pricing(price_lists_df, namespace)),
            expected_unchanged,
        )


def test_builds_from_warehouse_table_and_isolates_view_failures(spark, namespace):
    exported_df = frame(
        spark, [make_llm_response(0, "gemini-2.5-pro", 10**6, 10**6)]
    ).selectExpr(
        "event_time AS timestamp",
        "* EXCEPT (event_time, attributes)",
        "parse_json(attributes) AS attributes",
    )
    spark.sql(f"CREATE NAMESPACE {namespace}")
    exported_df.write.saveAsTable(f"{namespace}.log")
    for conflicting_table in ("turn_summary", "model_pricing"):
        spark.range(1).write.saveAsTable(f"{namespace}.{conflicting_table}")

    report = collect_rows(build_analytics_layer(spark, namespace, f"{namespace}.log"))
    assert [row for row in report if row[3] != "created"] == [
        ("turn_summary", 3, "view", "failed", None)
    ]
    assert (
        collect_rows(build_analytics_layer(spark, namespace, f"{namespace}.log"))
        == report
    )

    exported_df.write.insertInto(f"{namespace}.log")
    assert collect_call_costs(spark, namespace) == pytest.approx([11.25, 11.25])


def test_timestamp_ntz_is_read_as_utc(spark, tmp_path):
    timestamp_ntz = expr("TIMESTAMP_NTZ '2025-03-31 12:00:00.000001'")
    frame(spark, [make_llm_response(0)]).withColumn(
        "event_time", timestamp_ntz
    ).write.parquet(f"{tmp_path}/log")
    assert collect_rows(read_event_log(spark, f"{tmp_path}/log")) == [
        make_llm_response(1e-6)
    ]


def test_rejects_table_with_invalid_schema(spark, namespace, tmp_path):
    frame(spark, [make_llm_response(0)]).selectExpr(
        "* EXCEPT (agent, user_id)", "7 AS user_id"
    ).write.parquet(f"{tmp_path}/log")
    with pytest.raises(
        SchemaError, match="user_id is int, not string; agent is missing"
    ):
        build_analytics_layer(spark, namespace, f"{tmp_path}/log")
