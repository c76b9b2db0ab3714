"""Tests for the streaming jobs with out-of-order events, small micro-batches, restarts and batch replays.

All events and answers are synthetic.
"""

import os
from dataclasses import replace
from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import input_file_name

from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.logs import (
    ask,
    at,
    make_llm_response,
    make_event,
    make_tool_completion,
    make_tool_start,
    write_parquet_file,
)
from tests.unruly import generate_fuzzed_tables
from turnledger import DataFolder
from turnledger.sources.batch_tables import read_keyed_table
from turnledger.sources.schemas import TABLES
from turnledger.streaming import ingest, sessions, totals, turns
from turnledger.streaming.runner import StreamingJob, StreamMismatchError

# Query name -> (start function, whether it requires pricing, output table reader).
JOBS = {
    "stream_ingest_deliveries": (
        ingest.start_ingest_deliveries,
        False,
        ingest.read_ingested_deliveries,
    ),
    "stream_daily_totals": (totals.start_daily_totals, True, read_keyed_table),
    "stream_rolling_model_cost": (
        totals.start_rolling_model_cost,
        True,
        read_keyed_table,
    ),
    "stream_health_alerts": (totals.start_health_alerts, False, read_keyed_table),
    "stream_live_sessions": (sessions.start_live_sessions, True, read_keyed_table),
    "stream_activity_bursts": (sessions.start_activity_bursts, False, read_keyed_table),
    "stream_tool_usage": (turns.start_tool_usage, False, turns.read_tool_usage),
    "stream_final_answers": (turns.start_final_answers, False, read_keyed_table),
    "stream_unanswered_turns": (
        turns.start_unanswered_turns,
        False,
        turns.read_unanswered_turns,
    ),
}


@pytest.fixture
def stream(spark, tmp_path):
    return StreamingJob(
        spark,
        f"{tmp_path}/source",
        f"{tmp_path}/table",
        f"{tmp_path}/progress",
        max_files_per_batch=1,
    )


@pytest.mark.parametrize("name", JOBS)
def test_result_is_unaffected_by_batching_restarts_replays_and_backfills(
    spark, unruly_dir, tmp_path, stream, name
):
    start_job, requires_pricing, read_output = JOBS[name]
    source_table = (
        "event_deliveries" if name == "stream_ingest_deliveries" else "agent_events"
    )
    rows = generate_fuzzed_tables()[source_table]
    Random(4).shuffle(rows)

    def write_and_process(file_age=timedelta(0), **rows_by_file):
        for file_name, file_rows in rows_by_file.items():
            path = tmp_path / f"source/{file_name}.parquet"
            mtime = (datetime.now() - file_age).timestamp()
            write_parquet_file(path, file_rows, TABLES[source_table])
            os.utime(path, (mtime, mtime))
        start_job(
            stream,
            *([DataFolder(spark, unruly_dir).pricing] if requires_pricing else []),
        ).awaitTermination()

    write_and_process(first=rows[:30], second=rows[30:-10])
    # Delete the last batch's commit file to force a replay, simulating a crash right after the write.
    for commit_file in (tmp_path / "progress/commits").glob("*1*"):
        commit_file.unlink()
    write_and_process(timedelta(days=30), backfill=rows[-10:])
    assert_matches_sql(read_output(spark, stream.target), name, unruly_dir)


@pytest.mark.parametrize(("starts", "ends"), [(10_000, 3), (3, 10_000), (2_100, 2_100)])
def test_tool_usage_join_avoids_skew_for_repeated_tool_calls(
    spark, tmp_path, stream, starts, ends
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 24)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    write_parquet_file(
        tmp_path / "source/ends.parquet", [make_tool_completion(1)] * ends
    )
    write_parquet_file(
        tmp_path / "source/starts.parquet", [make_tool_start(0)] * starts
    )
    turns.start_tool_usage(replace(stream, spark=session)).awaitTermination()
    counts_per_file = (
        turns.read_tool_usage(session, stream.target).groupBy(input_file_name()).count()
    )
    sizes = [size for _, size in counts_per_file.collect()]
    assert sum(sizes) == starts * ends and max(sizes) < sum(sizes) / 4


def test_overdue_turn_is_inserted_updated_and_retracted(tmp_path, stream):
    def process_and_get_overdue_turns(file_name, *events):
        write_parquet_file(tmp_path / f"source/{file_name}.parquet", events)
        turns.start_unanswered_turns(stream).awaitTermination()
        return collect_rows(
            turns.read_unanswered_turns(stream.spark, stream.target).select(
                "first_response_at", "state"
            )
        )

    assert (
        process_and_get_overdue_turns(
            "asked",
            ask(0),
            make_llm_response(-1),
            make_event(10, None, session="other"),
        )
        == []
    )
    assert process_and_get_overdue_turns(
        "deadline", make_event(10.000001, None, session="other")
    ) == [(None, "never")]
    assert process_and_get_overdue_turns("slow", make_llm_response(30)) == [
        (at(30), "slow")
    ]
    assert process_and_get_overdue_turns("timely", make_llm_response(10)) == []


def test_late_event_merges_two_bursts(tmp_path, stream):
    def process_and_get_bursts(file_name, *times):
        write_parquet_file(tmp_path / f"source/{file_name}.parquet", map(ask, times))
        sessions.start_activity_bursts(stream).awaitTermination()
        return collect_rows(
            read_keyed_table(stream.spark, stream.target).select(
                "burst_start", "burst_end", "events"
            )
        )

    assert_same_rows(
        process_and_get_bursts("apart", 0, 3_600),
        [(at(0), at(0), 1), (at(3_600), at(3_600), 1)],
    )
    assert process_and_get_bursts("bridge", 1_800, -1) == [(at(-1), at(3_600), 4)]


def test_alert_is_written_in_triggering_batch(tmp_path, stream):
    def process_and_get_alerts(file_name, *events):
        write_parquet_file(tmp_path / f"source/{file_name}.parquet", events)
        totals.start_health_alerts(stream).awaitTermination()
        return collect_rows(
            read_keyed_table(stream.spark, stream.target).select("events", "level")
        )

    assert (
        process_and_get_alerts(
            "fine", make_llm_response(0, latency={"time_to_first_token_ms": 2_999})
        )
        == []
    )
    assert process_and_get_alerts(
        "slow", make_llm_response(1, latency={"time_to_first_token_ms": 3_000})
    ) == [(2, "yellow")]
    assert process_and_get_alerts("failed", make_llm_response(2, status="ERROR")) == [
        (3, "red")
    ]


def test_running_stream_picks_up_new_files(tmp_path, stream):
    (tmp_path / "source").mkdir()
    query = turns.start_final_answers(replace(stream, every="0 seconds"))
    try:
        for time, answer in enumerate(["draft", "final"]):
            write_parquet_file(
                tmp_path / f"{answer}.parquet",
                [make_llm_response(time, content={"text": answer})],
            )
            (tmp_path / f"{answer}.parquet").rename(
                tmp_path / f"source/{answer}.parquet"
            )
            query.processAllAvailable()
            assert (
                read_keyed_table(stream.spark, stream.target).first().message == answer
            )
    finally:
        query.stop()


@pytest.mark.parametrize(
    "start", [sessions.start_activity_bursts, turns.start_tool_usage]
)
def test_mismatched_target_and_checkpoint_are_rejected(tmp_path, stream, start):
    for folder in ("source", "empty"):
        (tmp_path / folder).mkdir()
    for _ in range(2):
        start(stream).awaitTermination()
    for field_name in ("target", "progress"):
        with pytest.raises(StreamMismatchError):
            start(replace(stream, **{field_name: f"{tmp_path}/empty"}))


def test_stream_fails_on_schema_mismatch(tmp_path, stream):
    write_parquet_file(
        tmp_path / "source/other.parquet", [(at(0),)], {"timestamp": "timestamp"}
    )
    with pytest.raises(StreamingQueryException, match="no event_time"):
        totals.start_health_alerts(stream).awaitTermination()
