"""Test helpers for building small event logs and data folders. All events and prices are synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession

from turnledger import Telemetry
from turnledger.sources import schemas

START = datetime(2025, 3, 31, 12, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pyarrow.string(),
    "bigint": pyarrow.int64(),
    "double": pyarrow.float64(),
    "timestamp": pyarrow.timestamp("us", "UTC"),
}

# Whole dollars per token keep the expected costs easy to read.
PRICES = [("small", 1.0, 2.0), ("large", 10.0, 20.0)]


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_event(
    seconds: float,
    event_type: str | None,
    session: str | None = "s",
    turn: str | None = "t",
    user: str | None = "u",
    agent: str | None = "root",
    status: str | None = "OK",
    error: str | None = None,
    content: object = None,
    attributes: object = None,
    latency: object = None,
) -> tuple:
    """Build an event log row. String payloads are passed through unchanged so tests can supply malformed JSON."""
    documents = (
        (
            document
            if document is None or isinstance(document, str)
            else json.dumps(document)
        )
        for document in (content, attributes, latency)
    )
    return (
        at(seconds),
        event_type,
        session,
        turn,
        user,
        agent,
        status,
        error,
        *documents,
    )


def ask(seconds: float, text: str | None = "question", **columns) -> tuple:
    return make_event(
        seconds, "USER_MESSAGE_RECEIVED", content={"text_summary": text}, **columns
    )


def make_llm_response(
    seconds: float,
    model: object = "small",
    prompt: object = 1,
    output: object = 1,
    **columns,
) -> tuple:
    total_tokens = (
        prompt + output if isinstance(prompt, int) and isinstance(output, int) else None
    )
    usage = {
        "prompt_token_count": prompt,
        "candidates_token_count": output,
        "total_token_count": total_tokens,
    }
    attributes = {
        "model_version": model,
        "root_agent_name": "root",
        "usage_metadata": usage,
    }
    return make_event(seconds, "LLM_RESPONSE", attributes=attributes, **columns)


def make_tool_start(
    seconds: float, tool: str | None = "search", args: object = None, **columns
) -> tuple:
    return make_event(
        seconds, "TOOL_STARTING", content={"tool": tool, "args": args}, **columns
    )


def make_tool_completion(
    seconds: float, tool: str | None = "search", ms: object = None, **columns
) -> tuple:
    return make_event(
        seconds,
        "TOOL_COMPLETED",
        content={"tool": tool},
        latency={"total_ms": ms},
        **columns,
    )


def make_arrow_table(
    rows: Iterable[tuple], columns: Mapping[str, str]
) -> pyarrow.Table:
    schema = pyarrow.schema(
        (name, _ARROW_TYPES[data_type]) for name, data_type in columns.items()
    )
    return pyarrow.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def frame(
    spark: SparkSession,
    rows: Iterable[tuple],
    columns: Mapping[str, str] = schemas.EVENTS,
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, columns))


def make_telemetry(spark: SparkSession, *events: tuple) -> Telemetry:
    return Telemetry(frame(spark, events), frame(spark, PRICES, schemas.PRICING))


def write_parquet_file(
    path: Path, rows: Iterable[tuple], columns: Mapping[str, str] = schemas.EVENTS
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pyarrow.parquet.write_table(make_arrow_table(rows, columns), path)


def write_data_folder(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write the given tables to a data folder and return its path. Unspecified tables are written empty."""
    for name, columns in schemas.TABLES.items():
        write_parquet_file(folder / f"{name}.parquet", tables.get(name, ()), columns)
    return str(folder)
