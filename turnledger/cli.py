"""Command-line interface. See ``python -m turnledger --help``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from turnledger.dashboards import (
    audit,
    diagnostics,
    filter_lists,
    finops,
    home,
    traces,
    transcript,
)
from turnledger.dashboards.drilldowns import Drilldowns
from turnledger.dashboards.selections import ALL, Selections
from turnledger.maintenance import daily_layer, ingest, late_days, summaries, validation
from turnledger.plans import catalog
from turnledger.plans.pricing import default_pricing
from turnledger.plans.telemetry import Telemetry
from turnledger.registry import QUERIES
from turnledger.session import build_session
from turnledger.sources.batch_tables import read_keyed_table
from turnledger.sources.data_folder import DataFolder
from turnledger.sources.event_log import read_event_log, read_source
from turnledger.sources.schemas import SchemaError
from turnledger.streaming import ingest as stream_ingest
from turnledger.streaming import sessions, totals, turns
from turnledger.streaming.runner import StreamingJob, StreamMismatchError

logger = logging.getLogger(__name__)

DASHBOARDS = {
    "home": (home.refresh, Selections),
    "finops": (finops.refresh, Selections),
    "diagnostics": (diagnostics.refresh, Selections),
    "traces": (traces.refresh, Drilldowns),
    "audit": (audit.refresh, Drilldowns),
    "transcript": (transcript.refresh, Drilldowns),
}
MERGES = {
    "days": late_days.refresh_late_days,
    "sessions": summaries.merge_session_summary,
    "turns": summaries.merge_turn_summary,
}
PRICED_STREAMS = {
    "daily-totals": totals.start_daily_totals,
    "model-cost": totals.start_rolling_model_cost,
    "live-sessions": sessions.start_live_sessions,
}
OTHER_STREAMS = {
    "deliveries": stream_ingest.start_ingest_deliveries,
    "health-alerts": totals.start_health_alerts,
    "activity-bursts": sessions.start_activity_bursts,
    "tool-usage": turns.start_tool_usage,
    "final-answers": turns.start_final_answers,
    "unanswered-turns": turns.start_unanswered_turns,
}
STREAM_READERS = {
    "deliveries": stream_ingest.read_ingested_deliveries,
    "tool-usage": turns.read_tool_usage,
    "unanswered-turns": turns.read_unanswered_turns,
}

# Input errors that are reported with a message rather than a stack trace.
_INPUT_ERRORS = (
    AnalysisException,
    FileNotFoundError,
    SchemaError,
    StreamMismatchError,
    validation.BlockingRuleError,
)

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def _load_pricing(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return (
        read_source(spark, options.pricing)
        if options.pricing
        else default_pricing(spark)
    )


def _run_query(spark: SparkSession, options: argparse.Namespace) -> DataFrame | None:
    """Run one query on a data folder."""
    DataFolder(spark, options.data).check()
    result = QUERIES[options.query](spark, options.data)
    if options.output is None:
        return result
    result.write.parquet(options.output)
    return None


def _build_layer(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Create the pricing table and the eight views in a catalog namespace."""
    if (
        spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
        and "." not in options.namespace
    ):
        logger.warning(
            "This session has no metastore, so the layer will be gone when the command ends"
        )
    pricing = _load_pricing(spark, options)
    report = catalog.build_analytics_layer(
        spark, options.namespace, options.events, pricing, options.location
    )
    if failed := [
        row.object_name for row in report.collect() if row.outcome == "failed"
    ]:
        raise SystemExit(f"turnledger: could not create {', '.join(failed)}")
    return report


def _publish_prices(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Overwrite a layer's pricing table with the latest version of a price list."""
    return catalog.replace_model_pricing(
        read_source(spark, options.price_lists), options.namespace
    )


def _settings(
    spark: SparkSession, options: argparse.Namespace, settings_cls: type
) -> Selections | Drilldowns:
    """Load the settings table if given; otherwise build a single selection or drill-down from the options."""
    filter_args = [
        options.since,
        options.until,
        options.user,
        options.session,
        options.agent,
        options.tool,
    ]
    if options.settings:
        if any(filter_args):
            raise SystemExit(
                "turnledger: --settings cannot be combined with a range or a filter"
            )
        return settings_cls(read_source(spark, options.settings))
    common_kwargs = {
        "range_end": options.until or datetime.now(UTC),
        "range_start": options.since,
        "user_id": options.user or ALL,
        "session_id": options.session or ALL,
    }
    if settings_cls is Drilldowns:
        return Drilldowns.single(spark, **common_kwargs)
    return Selections.single(
        spark,
        **common_kwargs,
        agent_name=options.agent or ALL,
        tool_name=options.tool or ALL,
    )


def _refresh_dashboard(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write a dashboard's panels and filter lists for one selection or a table of selections."""
    refresh, settings_cls = DASHBOARDS[options.dashboard]
    settings = _settings(spark, options, settings_cls)
    log = Telemetry(
        read_event_log(spark, options.events), _load_pricing(spark, options)
    )
    filter_lists.refresh(log, settings, f"{options.target}/filters")
    return refresh(log, settings, options.target)


def _ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load a folder of JSON-lines files into an event table."""
    return (
        ingest.ingest_event_lines(spark, options.lines, options.target)
        .groupBy("outcome")
        .count()
    )


def _validate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Validate the event log and copy invalid rows to a new quarantine folder."""
    report = validation.validate_event_log(
        read_source(spark, options.events), options.quarantine, options.strict
    )
    return report.filter("violations > 0").orderBy("event_date", "rule")


def _materialize(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Materialize the flattened, priced event log, partitioned by date."""
    events = read_event_log(spark, options.events)
    date_range = (options.first_day, options.last_day)
    daily_layer.materialize_daily_layer(
        events, _load_pricing(spark, options), options.target, *date_range
    )
    materialized = daily_layer.read_daily_layer(spark, options.target, *date_range)
    return daily_layer.summarize_daily_layer(materialized).orderBy("event_date")


def _merge(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Merge updates from a message feed into a stored summary."""
    events = read_event_log(spark, options.events)
    deliveries = read_source(spark, options.deliveries)
    return MERGES[options.summary](
        events, deliveries, _load_pricing(spark, options), options.target
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a streaming job that updates a table from a folder of Parquet files."""
    stream = StreamingJob(
        spark, options.source, options.target, options.progress, options.every
    )
    if options.job in PRICED_STREAMS:
        PRICED_STREAMS[options.job](
            stream, _load_pricing(spark, options)
        ).awaitTermination()
    else:
        OTHER_STREAMS[options.job](stream).awaitTermination()
    return STREAM_READERS.get(options.job, read_keyed_table)(spark, options.target)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="turnledger",
        description="Analytics for the event log of LLM agents.",
        epilog="Tables are read as Parquet if their name holds a slash, and otherwise from the catalog.",
    )
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of the result to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the queries.").set_defaults(command=None)

    def add_command(
        name: str, command: Command, *required: str, priced: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in required:
            subparser.add_argument(f"--{option}", required=True)
        if priced:
            subparser.add_argument(
                "--pricing", help="price table; by default the built-in list prices"
            )
        return subparser

    run = add_command("run", _run_query, "data")
    run.add_argument("query", choices=QUERIES, metavar="QUERY")
    run.add_argument("--output", help="new Parquet folder for the whole result")
    add_command(
        "build-layer", _build_layer, "namespace", "events", priced=True
    ).add_argument("--location")
    add_command("publish-prices", _publish_prices, "namespace", "price-lists")
    refresh = add_command(
        "refresh", _refresh_dashboard, "events", "target", priced=True
    )
    refresh.add_argument("dashboard", choices=DASHBOARDS)
    refresh.add_argument(
        "--settings", help="table of saved selections or drill-down requests"
    )
    for option, default in {
        "--since": "six hours before the end",
        "--until": "now",
    }.items():
        refresh.add_argument(
            option,
            type=datetime.fromisoformat,
            help=f"ISO time, UTC unless given; default {default}",
        )
    for option in ("--user", "--session", "--agent", "--tool"):
        refresh.add_argument(option)
    add_command("ingest", _ingest, "lines", "target")
    add_command("validate", _validate, "events", "quarantine").add_argument(
        "--strict", action="store_true"
    )
    materialize = add_command(
        "materialize", _materialize, "events", "target", priced=True
    )
    for option in ("--first-day", "--last-day"):
        materialize.add_argument(option, type=date.fromisoformat, metavar="YYYY-MM-DD")
    add_command(
        "merge", _merge, "events", "deliveries", "target", priced=True
    ).add_argument("summary", choices=MERGES)
    stream = add_command("stream", _stream, "source", "target", "progress", priced=True)
    stream.add_argument("job", choices=PRICED_STREAMS | OTHER_STREAMS)
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command is None:
        for name, query in QUERIES.items():
            print(f"{name:30} {query.__doc__}")
        return

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("turnledger").setLevel(logging.INFO)
    spark = build_session(
        options.master, dict(setting.split("=", 1) for setting in options.conf)
    )
    try:
        result = options.command(spark, options)
    except _INPUT_ERRORS as error:
        raise SystemExit(f"turnledger: {error}") from error
    if result is not None:
        result.show(options.rows, truncate=60)
