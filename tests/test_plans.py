"""Tests for the physical plan properties that let the jobs scale to a large, skewed event log."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from tests.compare import assert_matches_sql
from tests.logs import at, frame, make_tool_completion, make_tool_start
from turnledger import DataFolder, Telemetry
from turnledger.dashboards import finops, traces
from turnledger.dashboards.drilldowns import Drilldowns
from turnledger.dashboards.selections import Selections
from turnledger.maintenance import validation
from turnledger.operators import joins
from turnledger.operators.ranking import in_order
from turnledger.operators.running import in_sorted_blocks
from turnledger.plans.telemetry import with_turn_index
from turnledger.registry import QUERIES
from turnledger.sources import schemas, workspace


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def create_session_with_conf(spark, **settings):
    session = spark.newSession()
    for key, value in {"maxMetadataStringLength": 10_000, **settings}.items():
        session.conf.set(f"spark.sql.{key.replace('_', '.')}", value)
    return session


def largest_partition_share(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    "view", ["session_summary", "turn_summary", "llm_calls", "session_transcript"]
)
def test_session_filter_is_pushed_down_to_every_event_log_scan(spark, sample_dir, view):
    plan = get_query_plan(
        Telemetry.priced(create_session_with_conf(spark), sample_dir)
        .view(view)
        .filter("session_id = 'wanted'")
    )
    scans = [line for line in plan.splitlines() if "agent_events" in line]
    assert scans and all("EqualTo(session_id,wanted)" in scan for scan in scans)


def test_selection_is_pushed_down_and_columns_are_pruned(spark, sample_dir):
    session = create_session_with_conf(spark)
    selection = Selections.single(session, at(0), user_id="wanted")
    plan = get_query_plan(
        finops.usage_by_model(Telemetry.priced(session, sample_dir), selection)
    )
    (scan,) = [line for line in plan.splitlines() if "agent_events" in line]
    assert "EqualTo(user_id,wanted)" in scan and "GreaterThanOrEqual(event_time" in scan
    assert "content" not in scan and "latency_ms" not in scan
    assert plan.count("from_json") == 1


def test_single_drilldown_is_pushed_down(spark, sample_dir):
    session = create_session_with_conf(spark)
    drilldown = Drilldowns.single(session, "wanted", at(0))
    plan = get_query_plan(
        traces.drilldown_chronology(Telemetry.unpriced(session, sample_dir), drilldown)
    )
    assert "EqualTo(session_id,wanted)" in plan and "LessThanOrEqual(event_time" in plan


def test_placeholder_drilldown_skips_file_scan(spark, sample_dir):
    drilldown = Drilldowns.single(spark, "Select_Session", at(0))
    assert "FileScan" not in get_query_plan(
        traces.trace_totals(Telemetry.unpriced(spark, sample_dir), drilldown)
    )


@pytest.mark.parametrize(
    ("name", "parses"),
    [
        ("list_users", 0),
        ("turn_latency_histogram", 0),
        ("session_summary", 2),
        ("flatten_event_log", 3),
        ("session_chronology", 3),
        ("llm_calls", 3),
        ("tool_usage", 3),
        ("slowest_tools", 3),
        ("top_questions", 2),
        ("transcript_search", 2),
        ("routing_model_savings", 1),
        ("unpriced_models", 1),
        ("error_spikes", 1),
        ("list_user_sessions", 0),
    ],
)
def test_plan_avoids_redundant_json_parsing_and_expensive_operators(
    spark, sample_dir, name, parses
):
    plan = get_query_plan(QUERIES[name](spark, sample_dir))
    assert plan.count("from_json") == parses
    assert not re.search(
        "CartesianProduct|NestedLoop|EvalPython|Exchange SinglePartition", plan
    )


@pytest.mark.parametrize(("view", "scans"), [("session_summary", 1), ("turns", 2)])
def test_summary_parses_each_json_document_once(spark, sample_dir, view, scans):
    plan = get_query_plan(
        Telemetry.priced(create_session_with_conf(spark), sample_dir).view(view)
    )
    assert (plan.count("agent_events"), plan.count("from_json")) == (scans, scans + 1)


def test_many_selections_push_down_min_max_bounds(spark, sample_dir):
    session = create_session_with_conf(spark)
    selection_rows = [
        (i, at(i), at(i + 9), f"u{i + 10}", "All", "All", "All") for i in range(65)
    ]
    selections = Selections(frame(session, selection_rows, schemas.SELECTIONS))
    plan = get_query_plan(
        finops.usage_by_model(Telemetry.priced(session, sample_dir), selections)
    )
    (scan,) = [line for line in plan.splitlines() if "agent_events" in line]
    assert (
        "GreaterThanOrEqual(event_time" in scan
        and "LessThanOrEqual(user_id,u74)" in scan
    )


def test_sessions_are_filtered_before_parsing_when_drilldowns_exceed_broadcast_limit(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", 1)
    telemetry = Telemetry.unpriced(spark, sample_dir)
    drilldowns = Drilldowns(DataFolder(spark, sample_dir).drilldowns)
    chronology = traces.drilldown_chronology(telemetry, drilldowns)
    for panel_df in (
        chronology,
        drilldowns.narrow(telemetry).llm_calls,
        drilldowns.narrow(telemetry).session_transcript,
    ):
        # Expected plan order, top to bottom: JSON parsing, exact join, Bloom filter, scan.
        operators = " ".join(
            re.findall(
                r"from_json|\w+Join\b|content#\d+[^\]]*] Batched",
                get_query_plan(panel_df),
            )
        )
        assert (
            0
            < operators.count("from_json SortMergeJoin BroadcastHashJoin content")
            == operators.count("Batched")
        )
    assert_matches_sql(chronology, "drilldown_chronology", sample_dir)
    assert_matches_sql(
        traces.session_profile(telemetry, drilldowns), "session_profile", sample_dir
    )


def test_duplicate_detection_shuffles_only_candidate_payloads(spark, sample_dir):
    plan = get_query_plan(
        validation.find_invalid_rows(
            DataFolder(create_session_with_conf(spark), sample_dir).events
        )
    )
    (shuffle,) = re.finditer(r"Exchange hashpartitioning\([^\n]*content", plan)
    assert (
        "Filter (may_repeat" in plan[shuffle.end() :]
        and "hashpartitioning(digest" in plan
    )


@pytest.mark.parametrize("name", ["latency_attribution", "model_latency_percentiles"])
def test_running_measure_branches_share_one_scan(spark, sample_dir, name):
    result = QUERIES[name](create_session_with_conf(spark), sample_dir)
    result.collect()
    assert (
        get_query_plan(result).partition("== Initial Plan ==")[0].count("agent_events")
        == 1
    )


def test_top_k_applies_partial_limit_before_shuffle(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit .* 1000, Partial",
        get_query_plan(QUERIES["list_sessions"](spark, sample_dir)),
    )


def test_pricing_is_broadcast_only_within_size_limit(spark, sample_dir, monkeypatch):
    assert "BroadcastHashJoin" in get_query_plan(
        Telemetry.priced(spark, sample_dir).calls
    )
    monkeypatch.setattr(joins, "BROADCAST_MAX_BYTES", 10)
    assert "Broadcast" not in get_query_plan(Telemetry.priced(spark, sample_dir).calls)


def test_turn_indexing_avoids_skew_for_large_session(spark, sample_dir):
    session = create_session_with_conf(spark, adaptive_coalescePartitions_enabled=False)
    events = DataFolder(session, sample_dir).events.withColumn(
        "session_id", expr("left(session_id, 1)")
    )
    assert (
        largest_partition_share(Telemetry(events).turn_summary.filter("turn_index > 0"))
        < 0.25
    )


@pytest.mark.parametrize("hot_time", ["id", "0"])
def test_turn_indexing_avoids_skew_for_burst_with_background_traffic(spark, hot_time):
    session = create_session_with_conf(
        spark, adaptive_coalescePartitions_enabled=False, shuffle_partitions=24
    )
    # A third of the turns start in one session, within 30 seconds or at the same timestamp.
    # The rest are spread over 100 other time buckets.
    turns = session.range(90_000).selectExpr(
        "IF(id < 30000, 'hot', string(id)) AS session_id",
        f"timestamp_millis(IF(id < 30000, {hot_time}, (1 + id % 100) * 300000)) AS turn_start",
        "id AS invocation_id",
        "'u' AS user_id",
    )
    correctly_indexed_df = with_turn_index(turns).filter(
        "session_id = 'hot' AND turn_index = invocation_id + 1"
    )
    assert (
        correctly_indexed_df.count() == 30_000
        and largest_partition_share(correctly_indexed_df) < 0.25
    )


def test_tool_usage_join_avoids_skew_for_duplicate_starts(spark):
    session = create_session_with_conf(
        spark,
        adaptive_coalescePartitions_enabled=False,
        autoBroadcastJoinThreshold=-1,
        shuffle_partitions=24,
    )
    events = frame(
        session, [make_tool_start(0)] * 10_000 + [make_tool_completion(1)] * 3
    )
    pairs = Telemetry(events).tool_usage
    assert pairs.count() == 30_000 and largest_partition_share(pairs) < 0.25


@pytest.mark.parametrize("arrange", [in_sorted_blocks, in_order])
def test_sort_distributes_identical_rows_across_partitions(spark, arrange):
    session = create_session_with_conf(spark, adaptive_coalescePartitions_enabled=False)
    identical_rows = session.range(0, 8_000, numPartitions=16).selectExpr(
        "id DIV 8000 AS cost"
    )
    assert largest_partition_share(arrange(identical_rows, "cost")) < 0.3


def test_join_group_totals_uses_skew_join_for_hot_key(spark):
    session = create_session_with_conf(
        spark,
        autoBroadcastJoinThreshold=-1,
        adaptive_skewJoin_skewedPartitionThresholdInBytes="10k",
        adaptive_advisoryPartitionSizeInBytes="10k",
    )
    skewed_df = session.range(0, 100_000, numPartitions=8).selectExpr(
        "IF(id % 10 > 0, 0, id) AS key", "id"
    )
    joined_df = joins.join_group_totals(
        skewed_df, skewed_df.groupBy("key").count(), ["key"], "left"
    )
    assert len(joined_df.collect()) == 100_000
    assert "skew=true" in get_query_plan(joined_df)


def test_work_folder_uses_shared_folder_and_cluster_requires_checkpoint_dir(
    spark, monkeypatch
):
    assert workspace.new_work_folder(spark, "test").startswith(
        workspace.get_shared_folder(spark)
    )
    monkeypatch.setattr(type(spark.conf), "get", lambda self, key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(spark)
