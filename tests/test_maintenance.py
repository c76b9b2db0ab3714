"""Stored tables under reruns, stops and other batch boundaries."""

import json
from contextlib import contextmanager
from datetime import date
from itertools import count

import pyarrow.parquet
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.logs import PRICES, ask, at, make_llm_response, frame, write_parquet_file
from turnledger import DataFolder, read_event_log
from turnledger.maintenance import daily_layer, ingest, late_days, summaries, validation
from turnledger.sources import files, schemas
from turnledger.sources.batch_tables import KeyedTable, BucketedLog

SECONDS_PER_DAY = 86_400
SUMMARY_CLASSES = (summaries.StoredSessions, summaries.StoredTurns)


@contextmanager
def stopped_at_commit(number):
    """Expect the job to stop just before its ``number``-th commit, with that batch's files written."""
    commits = count(1)
    create_marker = files.create_marker

    def commit_or_stop(spark, path):
        if next(commits) == number:
            raise InterruptedError
        create_marker(spark, path)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "create_marker", commit_or_stop)
        yield


def test_a_keyed_table_upserts_removes_and_compacts(spark, tmp_path):
    def table():
        return KeyedTable(spark, str(tmp_path), ["key"], compact_every=2)

    def rows(*pairs):
        return frame(spark, pairs, {"key": "string", "value": "bigint"})

    table().upsert("first", rows(("a", 1), ("b", 1), (None, 1)))
    table().upsert("second", rows((None, 2), ("", 2)))
    table().upsert("second", rows(("ignored", 9)))
    with stopped_at_commit(1):
        table().upsert("third", rows(("unseen", 9)))
    assert_same_rows(
        collect_rows(table().read()), [("a", 1), ("b", 1), (None, 2), ("", 2)]
    )

    table().upsert("third", rows(("b", 3)), replacing=rows(("a", 0), ("b", 0)))
    table().upsert("fourth", rows(("", 4)), replacing=rows((None, 0)))
    assert_same_rows(collect_rows(table().read()), [("b", 3), ("", 4)])
    assert_same_rows(
        collect_rows(table().read(as_of="first")), [("a", 1), ("b", 1), (None, 1)]
    )
    assert [folder.split("/")[-2] for folder in table().superseded()] == [
        "batch=1",
        "batch=2",
    ]


@pytest.mark.parametrize(
    "job",
    [
        late_days.refresh_late_days,
        summaries.merge_session_summary,
        summaries.merge_turn_summary,
    ],
)
def test_a_stopped_merge_resumes_and_a_repeated_one_writes_nothing(
    spark, unruly_dir, tmp_path, job
):
    data = DataFolder(spark, unruly_dir)

    def run():
        return job(data.events, data.deliveries, data.pricing, str(tmp_path))

    for commit in (3, 2, 2):
        with stopped_at_commit(commit):
            run()
    run()
    written = set(tmp_path.rglob("*"))
    assert_matches_sql(run(), job.__name__, unruly_dir)
    assert set(tmp_path.rglob("*")) == written


@pytest.mark.parametrize("kind", SUMMARY_CLASSES)
def test_a_stored_summary_does_not_depend_on_batch_boundaries(
    spark, unruly_dir, tmp_path, kind
):
    data = DataFolder(spark, unruly_dir)
    summary = kind(spark, str(tmp_path), data.pricing)
    for batch in range(2):
        summary.apply(
            str(batch), data.events.filter(pmod(F.hash("content"), lit(2)) == batch)
        )
    assert_matches_sql(summary.table.read().drop("written_by"), kind.view, unruly_dir)


def test_a_late_turn_rewrites_only_itself_and_the_turns_behind_it(spark, tmp_path):
    turns = summaries.StoredTurns(
        spark, str(tmp_path), frame(spark, PRICES, schemas.PRICING)
    )
    turns.apply(
        "log",
        frame(
            spark,
            [
                ask(0, turn="a"),
                ask(SECONDS_PER_DAY, turn="c"),
                ask(SECONDS_PER_DAY, turn="x", session="other"),
            ],
        ),
    )
    turns.apply("late", frame(spark, [ask(60, turn="b")]))
    expected = [("a", 1, "log"), ("b", 2, "late"), ("c", 3, "late"), ("x", 1, "log")]
    assert_same_rows(
        collect_rows(
            turns.table.read().select("invocation_id", "turn_index", "written_by")
        ),
        expected,
    )


def test_a_price_edit_reaches_every_stored_cost(spark, tmp_path):
    events = frame(
        spark,
        [
            make_llm_response(0),
            make_llm_response(1, "large"),
            make_llm_response(2, prompt=None),
            make_llm_response(SECONDS_PER_DAY, "new", session="other"),
        ],
    )
    feed = frame(
        spark,
        [(1, at(SECONDS_PER_DAY), *make_llm_response(3, "new", 5, 5))],
        schemas.DELIVERIES,
    )
    jobs = {
        late_days.refresh_late_days: "cost_usd",
        summaries.merge_session_summary: "session_total_cost_usd",
        summaries.merge_turn_summary: "cost",
    }
    listed = frame(spark, PRICES, schemas.PRICING)
    edited = frame(spark, [("small", 2.0, 2.0), ("new", 100.0, 0.0)], schemas.PRICING)
    for job, cost in jobs.items():
        path = f"{tmp_path}/{cost}"
        assert sorted(collect_rows(job(events, feed, listed, path).select(cost))) == [
            (0,),
            (33,),
        ]
        assert sorted(
            collect_rows(job(events.limit(0), feed, edited, path).select(cost))
        ) == [(100,), (504,)]


def test_a_part_log_is_compacted_and_read_by_bucket(spark, tmp_path):
    parts = BucketedLog(spark, str(tmp_path), ["key"], compact_every=2)
    for number, keys in enumerate([["a", None], ["b"], ["a"], [None]]):
        rows = frame(
            spark, [(key, number) for key in keys], {"key": "string", "n": "bigint"}
        )
        batch = parts.append(str(number), rows)
    touched = parts.with_keys_of(batch)
    assert_same_rows(collect_rows(touched.select("key", "n")), [(None, 0), (None, 3)])
    assert "EqualTo(bucket," in touched._jdf.queryExecution().executedPlan().toString()
    assert (
        parts.read().count() == 5
        and len({file.rpartition("/")[0] for file in parts.read().inputFiles()}) == 2
    )


def test_a_late_batch_rewrites_only_its_days(spark, tmp_path):
    figures = late_days.DailyMetricsTable(
        spark, str(tmp_path), frame(spark, PRICES, schemas.PRICING)
    )
    figures.apply(
        "log", frame(spark, [make_llm_response(0), make_llm_response(SECONDS_PER_DAY)])
    )
    figures.apply("late", frame(spark, [make_llm_response(1)]))
    assert [folder.rpartition("=")[2] for folder in figures.days.superseded()] == [
        "2025-03-31"
    ]
    expected = [
        (date(2025, 3, 31), 2, 1, 4, 6.0, 1, 1),
        (date(2025, 4, 1), 1, 1, 2, 3.0, 0, 0),
    ]
    assert_same_rows(collect_rows(figures.days.read()), expected)


def test_messages_that_turn_up_after_their_day_was_merged_count_once(spark, tmp_path):
    def events_after(*message_ids):
        feed = frame(
            spark,
            [(number, at(number), *ask(0)) for number in message_ids],
            schemas.DELIVERIES,
        )
        days = late_days.refresh_late_days(
            frame(spark, []), feed, frame(spark, [], schemas.PRICING), str(tmp_path)
        )
        return days.first().events

    # The prices, the log's parts and days, and the copy of the message are committed first.
    with stopped_at_commit(5):
        events_after(5)
    assert events_after(6, 6) == 2
    assert events_after(5, 6, 4, 7, 4) == 4


def test_only_the_ids_of_merged_messages_are_kept(spark, tmp_path):
    feed = frame(
        spark,
        [(number, at(number * SECONDS_PER_DAY), *ask(0)) for number in (1, 2, 2)],
        schemas.DELIVERIES,
    )
    for _ in range(2):
        days = late_days.refresh_late_days(
            frame(spark, []), feed, frame(spark, [], schemas.PRICING), str(tmp_path)
        )
        assert days.first().events == 2
    kept = [
        pyarrow.parquet.read_schema(file).names
        for file in (tmp_path / "_messages").rglob("*.parquet")
    ]
    assert kept and all(columns == ["message_id"] for columns in kept)


def test_turns_are_added_to_a_session_without_reading_its_earlier_ones(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    turns = summaries.StoredTurns(
        session, str(tmp_path), frame(session, PRICES, schemas.PRICING)
    )
    for name, times in {
        "log": (10, 20, 40),
        "appended": (50,),
        "nothing": (),
        "late": (30,),
    }.items():
        turns.apply(name, frame(session, [ask(time, turn=str(time)) for time in times]))
    written = collect_rows(
        turns.table.read().orderBy("turn_start").select("turn_index", "written_by")
    )
    assert written == [(1, "log"), (2, "log"), (3, "late"), (4, "late"), (5, "late")]

    recent = turns.stored_since(
        frame(session, [("s", at(45))], {"session_id": "string", "since": "timestamp"})
    )
    (scan,) = [
        line
        for line in recent._jdf.queryExecution().toString().splitlines()
        if "batch=0" in line
    ]
    assert "GreaterThanOrEqual(turn_start" in scan and recent.count() == 1


def test_materializing_a_range_replaces_only_those_days(spark, tmp_path):
    def materialize(copies, *days):
        events = frame(
            spark,
            [
                make_llm_response(SECONDS_PER_DAY / 2 - 1e-6),
                make_llm_response(SECONDS_PER_DAY / 2),
                make_llm_response(1.5 * SECONDS_PER_DAY),
            ]
            * copies,
        )
        daily_layer.materialize_daily_layer(
            events, frame(spark, PRICES, schemas.PRICING), str(tmp_path), *days
        )

    def events_per_day(*days):
        totals = daily_layer.summarize_daily_layer(
            daily_layer.read_daily_layer(spark, str(tmp_path), *days)
        )
        return [row[1] for row in sorted(collect_rows(totals))]

    materialize(1)
    with stopped_at_commit(1):
        materialize(5)
    materialize(2, date(2025, 4, 1), date(2025, 4, 1))
    assert events_per_day() == [1, 2, 1]
    assert events_per_day(date(2025, 4, 1)) == [2, 1]
    materialize(0, date(2025, 4, 2), date(2025, 4, 9))
    assert events_per_day() == [1, 2]
    assert events_per_day(date(2025, 4, 2)) == []


@pytest.mark.parametrize(
    "days", [(None, None), (date(2025, 4, 1), None), (None, date(2025, 4, 1))]
)
def test_a_day_that_left_the_log_leaves_the_layer_even_with_an_open_range(
    spark, tmp_path, days
):
    prices = frame(spark, PRICES, schemas.PRICING)
    daily_layer.materialize_daily_layer(
        frame(
            spark,
            [
                make_llm_response(0),
                make_llm_response(SECONDS_PER_DAY),
                make_llm_response(2 * SECONDS_PER_DAY),
            ],
        ),
        prices,
        str(tmp_path),
    )
    daily_layer.materialize_daily_layer(
        frame(spark, [make_llm_response(0), make_llm_response(2 * SECONDS_PER_DAY)]),
        prices,
        str(tmp_path),
        *days,
    )
    stored = daily_layer.read_daily_layer(spark, str(tmp_path)).select("event_time")
    assert_same_rows(collect_rows(stored), [(at(0),), (at(2 * SECONDS_PER_DAY),)])


def test_loading_files_again_adds_only_their_new_lines(spark, tmp_path):
    # A made-up export with a repeated event and three lines that cannot be loaded.
    line = json.dumps(
        {
            "timestamp": "2025-03-31T23:30:00-01:00",
            "user_id": 7,
            "content": {"b": 1, "a": 2},
        }
    )
    (tmp_path / "export").mkdir()
    export = tmp_path / "export/day.jsonl"
    target = f"{tmp_path}/target"
    export.write_text(
        "\n".join([line, line, "", line[:-1], '{"timestamp": "yesterday"}']) + "\n"
    )

    def outcomes():
        return [
            row[1]
            for row in sorted(
                collect_rows(
                    ingest.ingest_event_lines(spark, str(export.parent), target)
                )
            )
        ]

    first = ["accepted", "accepted", "blank", "not_object", "bad_time"]
    assert outcomes() == outcomes() == first

    # What a killed append would leave behind must not come into the table with the next one.
    write_parquet_file(
        tmp_path
        / "target/events/_temporary/0/task_0/event_date=2025-04-01/stale.parquet",
        [ask(0)],
    )
    export.write_text(export.read_text() + line[:9])
    assert outcomes() == [*first, "not_object"]
    export.write_text(export.read_text() + line[9:])
    assert outcomes() == [*first, "accepted"]
    assert list(files.list_date_partitions(spark, f"{target}/events")) == ["2025-04-01"]
    loaded = read_event_log(spark, f"{target}/events").select("user_id", "content")
    assert collect_rows(loaded) == [("7", '{"a":2,"b":1}')] * 3
    quarantined = (
        spark.read.parquet(f"{target}/quarantine").filter("line_id = 4").first()
    )
    assert quarantined.raw_line == line[:-1] and quarantined.file_name.endswith(
        "day.jsonl"
    )


def test_line_numbers_do_not_depend_on_how_a_file_is_split(spark, tmp_path):
    (tmp_path / "long.jsonl").write_text(
        "".join(f"{number}\n" for number in range(1, 2_001))
    )
    splitting = spark.newSession()
    splitting.conf.set("spark.sql.files.maxPartitionBytes", 700)
    lines = ingest.read_line_files(splitting, str(tmp_path)).select(
        "line_id", "raw_line"
    )
    assert_same_rows(
        collect_rows(lines), [(number, str(number)) for number in range(1, 2_001)]
    )


def test_strict_validation_fails_only_on_a_blocking_rule_and_keeps_the_evidence(
    spark, tmp_path
):
    harmless = [make_llm_response(0), ask(1, user=None), ask(1, user=None)]
    validation.validate_event_log(
        frame(spark, harmless), f"{tmp_path}/passed", strict=True
    )
    with pytest.raises(validation.BlockingRuleError, match="bad_number"):
        validation.validate_event_log(
            frame(spark, [*harmless, make_llm_response(2, prompt=1.0)]),
            f"{tmp_path}/failed",
            True,
        )
    quarantined = spark.read.parquet(f"{tmp_path}/failed").select("copies", "rules")
    assert sorted(collect_rows(quarantined)) == [
        (1, ["bad_number"]),
        (2, ["no_user", "repeated_row"]),
    ]
