"""Tests for the CLI, run in the shared test Spark session."""

import pytest

from tests.logs import (
    PRICES,
    ask,
    at,
    make_llm_response,
    write_parquet_file,
    write_data_folder,
)
from turnledger.cli import main
from turnledger.dashboards.publish import read_panel
from turnledger.registry import QUERIES


@pytest.fixture
def data(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("turnledger.cli.build_session", lambda master, settings: spark)
    return write_data_folder(
        tmp_path / "data",
        agent_events=[
            ask(0),
            make_llm_response(1, prompt=40, output=2),
            make_llm_response(2, prompt="many"),
        ],
        model_pricing=PRICES,
        saved_selections=[(1, at(0), at(9), "All", "All", "All", "All")],
    )


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(QUERIES) and "None" not in descriptions.values()


def test_run_writes_query_result_to_output_dir(spark, data, tmp_path):
    main(["run", "session_summary", "--data", data, "--output", f"{tmp_path}/out"])
    assert spark.read.parquet(f"{tmp_path}/out").first().session_total_cost_usd == 44


@pytest.mark.parametrize(
    "command",
    [
        "refresh finops --settings {data}/saved_selections.parquet",
        "materialize --first-day 2025-03-31",
        "merge days --deliveries {data}/event_deliveries.parquet",
    ],
)
def test_job_prints_result(data, tmp_path, capsys, command):
    table_args = f"--events {data}/agent_events.parquet --pricing {data}/model_pricing.parquet --target {tmp_path}/out"
    main(f"{command.format(data=data)} {table_args}".split())
    assert "44.0" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("dashboard", "sessions"),
    [("finops", "list_sessions"), ("audit", "list_user_sessions")],
)
def test_refreshes_single_selection_and_its_filter_options(
    spark, data, tmp_path, capsys, dashboard, sessions
):
    table_args = f"--events {data}/agent_events.parquet --pricing {data}/model_pricing.parquet --target {tmp_path}/out"
    main(
        f"refresh {dashboard} --until 2025-03-31T14:30+02:00 --user u --session s {table_args}".split()
    )
    assert "44.0" in capsys.readouterr().out
    filter_options = {
        name: read_panel(spark, f"{tmp_path}/out/filters", name)
        for name in ("list_users", sessions)
    }
    assert {row.user_id for row in filter_options["list_users"].collect()} == {
        "Select_User",
        "u",
    }
    assert {row.session_id for row in filter_options[sessions].collect()} == {
        "Select_Session",
        "s",
    }

    with pytest.raises(SystemExit, match="cannot be combined"):
        main(
            f"refresh {dashboard} --user u --settings {data}/saved_selections.parquet {table_args}".split()
        )


def test_stream_prints_table_after_processing_available_data(data, tmp_path, capsys):
    path_args = f"--source {data}/agent_events.parquet --target {tmp_path}/table --progress {tmp_path}/progress"
    main(
        f"stream daily-totals --pricing {data}/model_pricing.parquet {path_args}".split()
    )
    assert "44.0" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("table", "message"),
    [
        ("agent_events", "bad_number"),
        ("model_pricing", "event_time is missing"),
        ("absent", "does not exist"),
    ],
)
def test_invalid_input_exits_with_error_message(data, tmp_path, table, message):
    with pytest.raises(SystemExit, match=message):
        main(
            f"validate --strict --events {data}/{table}.parquet --quarantine {tmp_path}/quarantine".split()
        )


def test_rejects_data_folder_with_invalid_table_schema(data, tmp_path):
    write_parquet_file(
        tmp_path / "data/model_pricing.parquet",
        [("small",)],
        {"model_version": "string"},
    )
    with pytest.raises(SystemExit, match="lacks input_cost_per_token double"):
        main(["run", "session_summary", "--data", data])
