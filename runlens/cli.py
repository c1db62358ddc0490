"""Command-line interface. Spark configuration comes from ``spark-submit`` or ``spark-defaults.conf``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from runlens.loads.star import refresh_star
from runlens.loads.upkeep import compact_with_stats, replay_missing
from runlens.operators.measures import aggregate_fact_totals, slice_measures
from runlens.operators.views import register_views
from runlens.plans.catalog import JOBS
from runlens.schemas import (
    CALENDAR_SCHEMA,
    DIMENSIONS,
    RAW_WIDTHS,
    STATUS,
    WORKSPACE_LOGS_SCHEMA,
    to_ddl,
)
from runlens.session import build_session
from runlens.sources.envelope_files import read_envelope_files
from runlens.sources.raw_table import MAX_ROWS_PER_FILE, RawTable
from runlens.sources.star_store import StarStore
from runlens.streaming.batches import run_until_caught_up
from runlens.streaming.bursts import FailureBursts
from runlens.streaming.deadlines import DeadlineAlerts
from runlens.streaming.fatal_failures import FatalFailures
from runlens.streaming.ingest import ingest_stream, is_invalid_record_error
from runlens.streaming.live_tables import (
    EventDeduplicator,
    LiveHourlyMeasures,
    LiveRunStates,
)
from runlens.streaming.message_folder import PROVENANCE_SCHEMA, MessageFolderIngest

_LIVE_TABLES = {
    "run-states": LiveRunStates,
    "hourly-measures": LiveHourlyMeasures,
    "first-sightings": EventDeduplicator,
    "failure-bursts": FailureBursts,
    "fatal-failures": FatalFailures,
    "deadline-alerts": DeadlineAlerts,
}

# Maps the type of a job parameter's default value to its argparse converter and metavar.
_PARAMETER_PARSERS: dict[type, tuple[Callable[[str], object], str]] = {
    int: (int, "N"),
    float: (float, "X"),
    date: (date.fromisoformat, "DATE"),
    datetime: (datetime.fromisoformat, "TIME"),
    timedelta: (lambda text: timedelta(seconds=float(text)), "SECONDS"),
    tuple: (lambda text: tuple(text.split(",")), "A,B"),
    type(None): (str, "FOLDER"),
}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)


def _ingest(arguments: argparse.Namespace) -> None:
    """Incrementally ingest new envelope or broker message files into a raw table."""
    spark = build_session()
    widths = {**RAW_WIDTHS, **dict(arguments.width)}
    options = (arguments.checkpoint, widths, arguments.stop_on_invalid)
    if arguments.files:
        messages_df = read_envelope_files(spark, arguments.files, streaming=True)
        _run_streaming_job(
            ingest_stream(messages_df, RawTable(spark, arguments.raw), *options),
            arguments,
        )
        return
    ingest = MessageFolderIngest(spark, arguments.raw)
    try:
        if arguments.every:
            _run_streaming_job(ingest.follow(arguments.messages, *options), arguments)
        else:
            ingest.run(arguments.messages, *options)
    except StreamingQueryException as error:
        if is_invalid_record_error(error):
            resume_points_df = ingest.resume_points.read()
            resume_points_df.orderBy("partition_id").show(resume_points_df.count())
        raise


def _runs(arguments: argparse.Namespace) -> None:
    """Show what each broker message ingestion run consumed per partition, newest run first."""
    history_df = MessageFolderIngest(build_session(), arguments.raw).account()
    _output_result(
        history_df.orderBy("run_no", "partition_id", ascending=[False, True]), arguments
    )


def _replay(arguments: argparse.Namespace) -> None:
    """Backfill archived events that are missing from a raw table. Run after ingestion has caught up."""
    spark = build_session()
    widths = {**RAW_WIDTHS, **dict(arguments.width)}
    logs_df = spark.read.schema(to_ddl(WORKSPACE_LOGS_SCHEMA)).parquet(
        arguments.archive
    )
    _output_result(
        replay_missing(logs_df, RawTable(spark, arguments.raw), widths=widths),
        arguments,
    )


def _watch(arguments: argparse.Namespace) -> None:
    """Update a live state or alert table from a raw table."""
    spark = build_session()
    table = _LIVE_TABLES[arguments.table](spark, arguments.into)
    _run_streaming_job(table.follow(RawTable(spark, arguments.raw).stream()), arguments)
    _output_result(table.read(), arguments)


def _refresh(arguments: argparse.Namespace) -> None:
    """Refresh a stored star schema from a raw table."""
    spark = build_session()
    refresh_star(
        RawTable(spark, arguments.raw),
        StarStore(spark, arguments.star),
        datetime.now(UTC).date(),
    )


def _compact(arguments: argparse.Namespace) -> None:
    """Compact the small files of a raw table. Run only while ingestion is stopped."""
    raw_table = RawTable(build_session(), arguments.raw, extra=PROVENANCE_SCHEMA)
    if arguments.count:
        _output_result(
            compact_with_stats(
                raw_table, arguments.max_rows_per_file, whole=not arguments.recent
            ),
            arguments,
        )
    else:
        raw_table.compact(arguments.max_rows_per_file, whole=not arguments.recent)


def _report(arguments: argparse.Namespace) -> None:
    """Report the five measures from a stored star schema, grouped by the given attributes."""
    store = StarStore(build_session(), arguments.star)
    required_dims = [
        dim
        for dim in DIMENSIONS
        if dim is STATUS or set(dim.schema) & set(arguments.by)
    ]
    totals_df = aggregate_fact_totals(
        store.fact.read(), store.dimensions(required_dims)
    )
    report_df = slice_measures(
        totals_df,
        arguments.by,
        statuses=arguments.status,
        keep_status_filter=arguments.keep_status_filter,
    )
    _output_result(report_df, arguments)


def _sql(arguments: argparse.Namespace) -> None:
    """Run a Spark SQL query against the seven views over a raw table and a stored star schema."""
    spark = build_session()
    raw_table = RawTable(spark, arguments.raw)
    store = StarStore(spark, arguments.star)
    register_views(
        raw_table.read(),
        store.dimensions(),
        store.calendar.read(),
        arguments.pascal_case,
    )
    _output_result(spark.sql(arguments.query), arguments)


def _run(arguments: argparse.Namespace) -> None:
    """Run a built-in job on a folder of input tables."""
    job = JOBS[arguments.job]
    parameters = {
        parameter.name: getattr(arguments, parameter.name)
        for parameter in _get_optional_parameters(job)
    }
    _output_result(job(build_session(), arguments.data, **parameters), arguments)


def _run_streaming_job(writer: DataStreamWriter, arguments: argparse.Namespace) -> None:
    if arguments.every:
        writer.trigger(processingTime=arguments.every).start().awaitTermination()
    else:
        run_until_caught_up(writer)


def _output_result(df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.output:
        df.write.parquet(arguments.output)
    else:
        df.show(arguments.show, truncate=60)


def _parse_column_width(text: str) -> tuple[str, int]:
    column, _, limit = text.partition("=")
    if column not in RAW_WIDTHS or not limit.isdigit():
        raise argparse.ArgumentTypeError(
            f"expected COLUMN=N with one of {', '.join(RAW_WIDTHS)}"
        )
    return column, int(limit)


def _get_optional_parameters(job: Callable) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(job).parameters.values()
        if param.default is not param.empty
    ]


def _add_output_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="write the result to this new folder as Parquet",
    )
    parser.add_argument(
        "--show",
        metavar="N",
        type=int,
        default=20,
        help="otherwise, print this many rows",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="runlens", description="Telemetry of data pipelines on Apache Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *folder_options: str
    ) -> argparse.ArgumentParser:
        command_parser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(command=handler)
        for option in folder_options:
            command_parser.add_argument(f"--{option}", metavar="FOLDER", required=True)
        return command_parser

    ingest = add_command("ingest", _ingest, "raw", "checkpoint")
    source_group = ingest.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--files", metavar="FOLDER", help="text files with one envelope per line"
    )
    source_group.add_argument(
        "--messages", metavar="FOLDER", help="Parquet files of broker messages"
    )
    ingest.add_argument(
        "--stop-on-invalid",
        action="store_true",
        help="fail rather than set an invalid record aside",
    )
    _add_output_options(add_command("runs", _runs, "raw"))

    replay = add_command("replay", _replay, "raw", "archive")
    _add_output_options(replay)
    for subparser in (ingest, replay):
        subparser.add_argument(
            "--width",
            nargs="+",
            type=_parse_column_width,
            default=[],
            metavar="COLUMN=N",
            help="change width limits",
        )

    watch = add_command("watch", _watch, "raw", "into")
    watch.add_argument("table", choices=_LIVE_TABLES)
    _add_output_options(watch)
    for subparser in (ingest, watch):
        subparser.add_argument(
            "--every",
            metavar="INTERVAL",
            help="stay up and look for new input, e.g. '1 minute'",
        )

    add_command("refresh", _refresh, "raw", "star")

    compact = add_command("compact", _compact, "raw")
    compact.add_argument(
        "--max-rows-per-file",
        metavar="N",
        type=int,
        default=MAX_ROWS_PER_FILE,
        help="(%(default)s)",
    )
    compact.add_argument(
        "--recent",
        action="store_true",
        help="rewrite only what came since the last compaction",
    )
    compact.add_argument(
        "--count",
        action="store_true",
        help="report rows and files per category and event date",
    )
    _add_output_options(compact)

    report = add_command("report", _report, "star")
    attributes = [
        *CALENDAR_SCHEMA,
        *(name for dim in DIMENSIONS for name in dim.schema),
    ]
    report.add_argument(
        "--by",
        nargs="+",
        default=[],
        choices=attributes,
        metavar="ATTRIBUTE",
        help="%(choices)s",
    )
    report.add_argument(
        "--status", nargs="+", help="count only events with these statuses"
    )
    report.add_argument(
        "--keep-status-filter",
        action="store_true",
        help="count failures within the status slice",
    )
    _add_output_options(report)

    sql = add_command("sql", _sql, "raw", "star")
    sql.add_argument("query")
    sql.add_argument(
        "--pascal-case", action="store_true", help="name columns like PipelineRunId"
    )
    _add_output_options(sql)

    job_subparsers = add_command("run", _run).add_subparsers(
        dest="job", required=True, metavar="JOB"
    )
    for name, job in JOBS.items():
        job_parser = job_subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        job_parser.add_argument("--data", metavar="FOLDER", required=True)
        for parameter in _get_optional_parameters(job):
            converter, metavar = _PARAMETER_PARSERS[type(parameter.default)]
            flag = f"--{parameter.name.replace('_', '-')}"
            job_parser.add_argument(
                flag,
                type=converter,
                default=parameter.default,
                metavar=metavar,
                help="(%(default)s)",
            )
        _add_output_options(job_parser)
    return parser
