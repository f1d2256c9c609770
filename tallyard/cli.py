"""Spark analytics for YARN container logs and monthly trip records."""

import argparse
import inspect
import json
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyard.analyses.applications import extract_submissions
from tallyard.analyses.sampling import UniformSample
from tallyard.analyses.search import query_logs
from tallyard.errors import TallyardError
from tallyard.jobs import (
    daily_trips,
    exports,
    inventory,
    levels,
    self_test,
    trip_quality,
    usage,
)
from tallyard.jobs.timeline_store import TimelineStore
from tallyard.jobs.trip_store import TripStore
from tallyard.models import submission, workloads
from tallyard.plans.catalog import get_named_queries
from tallyard.session import build_session, build_s3_settings
from tallyard.sinks.files import write_table
from tallyard.sources.logs import TREE_PATTERN, read_logs
from tallyard.sources.trips import read_mixed_trips, read_months, read_trips
from tallyard.streaming.aggregates import DailyTripMetrics, HourlyLevelCounts
from tallyard.streaming.bursts import ErrorBursts
from tallyard.streaming.ingest import ParsedLines
from tallyard.streaming.tasks import TaskDurations
from tallyard.streaming.timeline import AppTimeline

LOG_STREAMS = {
    "lines": ParsedLines,
    "levels": HourlyLevelCounts,
    "timeline": AppTimeline,
    "tasks": TaskDurations,
    "bursts": ErrorBursts,
}
SCORERS = {
    "failure": lambda lines, model_dir: submission.score_failures(
        extract_submissions(lines), model_dir
    ),
    "duration": lambda lines, model_dir: submission.predict_durations(
        extract_submissions(lines), model_dir
    ),
    "profile": workloads.assign_profiles,
}
MAX_DISPLAY_ROWS = 60

_LOGS_HELP = "a log store, a pattern of text logs, or a Parquet table of lines"
_STORE_HELP = "the folder that holds the application_* folders"
_TRIPS_HELP = "monthly Parquet files: a folder or a pattern"


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code, which is 0 only if it fully succeeded."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyard").setLevel(logging.INFO)
    if args.command == "list":
        for name, query in get_named_queries().items():
            print(f"{query.topic:<15}{name:<30}{query.summary}")
        return 0
    settings = {
        **build_s3_settings(args.s3_endpoint, args.s3_credentials_provider),
        **dict(args.conf),
    }
    try:
        args.run(build_session(args.master, f"tallyard {args.command}", settings), args)
    except TallyardError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _cmd_levels(spark: SparkSession, args: Namespace) -> None:
    """Write the level counts, sample entries and a text summary."""
    levels.run(
        spark, args.input, args.output, UniformSample(args.sample_size, args.seed)
    ).show()


def _cmd_usage(spark: SparkSession, args: Namespace) -> None:
    """Write the application timeline, cluster summary, usage statistics and chart data."""
    if args.resume:
        usage.resume(spark, args.output)
    else:
        usage.run(spark, args.input, args.output)


def _trips(spark: SparkSession, args: Namespace) -> None:
    """Write a year's daily trip metrics and print a digest."""
    months = [f"{args.year}-{month:02d}" for month in args.months or range(1, 13)]
    if "{month}" in args.input:
        trips = read_months(spark, args.input, months)
    else:
        trips = (read_mixed_trips if args.mixed_schemas else read_trips)(
            spark, args.input
        )
    if args.months:
        daily_trips.run_months(trips, months, args.year, args.output)
    else:
        daily_trips.run(trips, args.year, args.output)


def _cmd_check_trips(spark: SparkSession, args: Namespace) -> None:
    """Profile trip files, and split their rows into an accepted table and a quarantine."""
    trip_quality.profile(spark, args.input).orderBy("file_month", "measure").show(
        MAX_DISPLAY_ROWS
    )
    validation_results = trip_quality.validate_trips(
        read_trips(spark, args.input), args.year, args.output
    )
    validation_results.orderBy("file_month", "verdict").show(MAX_DISPLAY_ROWS)


def _cmd_store_trips(spark: SparkSession, args: Namespace) -> None:
    """Store trips with their daily metrics, or apply reissued months to such a store."""
    store = TripStore(spark, args.output, args.year)
    (store.replace_months if args.reissue else store.load)(
        read_trips(spark, args.input)
    )


def _cmd_ingest(spark: SparkSession, args: Namespace) -> None:
    """Turn a log store into a data folder for the named queries."""
    exports.ingest_log_store(spark, args.input, args.output, args.pattern, args.part)


def _cmd_inventory(spark: SparkSession, args: Namespace) -> None:
    """List every file of a log store, and count the files and bytes of each application folder."""
    inventory.run(spark, args.input, args.output, args.hadoop_client)


def _cmd_parse(spark: SparkSession, args: Namespace) -> None:
    """Store every line with its time, level, component and ids."""
    exports.save_parsed_logs(read_logs(spark, args.input), args.output)


def _cmd_export(spark: SparkSession, args: Namespace) -> None:
    """Write the lines that contain a text, each prefixed with its file."""
    lines = read_logs(spark, args.input, numbered=False)
    exports.export_matching_lines(lines, args.text, args.output)


def _cmd_sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL over the parsed lines, which are offered as the table `logs`."""
    lines = read_logs(spark, args.input, numbered=False)
    _write_or_show(query_logs(lines, args.statement), args.output, "sql_result")


def _cmd_merge_load(spark: SparkSession, args: Namespace) -> None:
    """Merge a load of log lines into a stored application timeline."""
    if not TimelineStore(spark, args.output).merge(
        args.load_id, read_logs(spark, args.input)
    ):
        print(f"Load {args.load_id} was merged before; nothing changed.")


def _cmd_stream_logs(spark: SparkSession, args: Namespace) -> None:
    """Keep a table current as Parquet files of log lines arrive."""
    LOG_STREAMS[args.table](spark, args.output).follow(
        args.input, args.every, args.files_per_batch
    )


def _cmd_stream_trips(spark: SparkSession, args: Namespace) -> None:
    """Keep the daily trip metrics current as trip files arrive."""
    table = DailyTripMetrics(spark, args.output, args.year)
    table.follow(args.input, args.every, args.files_per_batch)


def _cmd_score(spark: SparkSession, args: Namespace) -> None:
    """Apply a saved model to the applications in new logs."""
    predictions = SCORERS[args.model](read_logs(spark, args.input), args.models)
    _write_or_show(predictions, args.output, f"{args.model}_scores")


def _cmd_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a data folder."""
    query = get_named_queries()[args.name].run
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(query).parameters.items()
        if parameter.default is not parameter.empty
    }
    options = {"output": args.output} if "output" in defaults else {}
    for name, text in args.set:
        if name not in defaults:
            raise TallyardError(
                f"{args.name} has no option {name}; it has {list(defaults)}"
            )
        options[name] = _parse_option_value(defaults[name], text)
    _write_or_show(
        query(spark, args.input, **options), args.output, f"{args.name}_result"
    )


def _cmd_self_test(spark: SparkSession, args: Namespace) -> None:
    """Check that the cluster can run this library."""
    results = self_test.run(spark)
    for capability, passed in results.items():
        print(f"{capability}: {'ok' if passed else 'FAILED'}")
    if not all(results.values()):
        raise TallyardError("The self-test failed.")


def _write_or_show(result: DataFrame, output: str | None, name: str) -> None:
    if output:
        write_table(result, output, f"{name}.parquet")
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=False)


def _parse_option_value(default: object, text: str) -> object:
    """Parse an option value based on the type of its default."""
    if isinstance(default, datetime):
        parsed = datetime.fromisoformat(text)
        return parsed.replace(tzinfo=parsed.tzinfo or default.tzinfo)
    return text if isinstance(default, str) else json.loads(text)


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    key_value_kwargs = {
        "type": _parse_key_value,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    session_parser = argparse.ArgumentParser(add_help=False)
    session_parser.add_argument(
        "--master", help="Spark master URL (default: that of spark-submit)"
    )
    session_parser.add_argument(
        "--conf", help="a Spark setting; may be repeated", **key_value_kwargs
    )
    session_parser.add_argument(
        "--s3-endpoint", help="address of an S3-compatible store"
    )
    session_parser.add_argument(
        "--s3-credentials-provider", help="class that supplies S3 credentials"
    )

    parser = argparse.ArgumentParser(prog="tallyard", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(
        name: str,
        handler: Callable,
        input_help: str | None,
        output_required: bool | None = True,
    ):
        command = subparsers.add_parser(
            name, parents=[session_parser], help=handler.__doc__
        )
        command.description = handler.__doc__
        command.set_defaults(run=handler)
        if input_help:
            command.add_argument("--input", required=True, help=input_help)
        if output_required is not None:
            command.add_argument(
                "--output", required=output_required, help="folder for the results"
            )
        return command

    command = add_command("levels", _cmd_levels, _LOGS_HELP)
    command.add_argument("--sample-size", type=int, default=UniformSample.size)
    command.add_argument("--seed", type=int, default=UniformSample.seed)

    source_group = add_command(
        "usage", _cmd_usage, input_help=None
    ).add_mutually_exclusive_group(required=True)
    source_group.add_argument("--input", help=_LOGS_HELP)
    source_group.add_argument(
        "--resume", action="store_true", help="use the saved CSVs, not the logs"
    )

    command = add_command(
        "trips", _trips, f"{_TRIPS_HELP}, or a template with {{month}} for yyyy-MM"
    )
    command.add_argument("--year", type=int, required=True)
    command.add_argument(
        "--months", type=int, nargs="+", help="stage and use only these months"
    )
    command.add_argument(
        "--mixed-schemas", action="store_true", help="read each match on its own"
    )

    add_command("check-trips", _cmd_check_trips, _TRIPS_HELP).add_argument(
        "--year", type=int, required=True
    )

    command = add_command("store-trips", _cmd_store_trips, _TRIPS_HELP)
    command.add_argument("--year", type=int, required=True)
    command.add_argument(
        "--reissue", action="store_true", help="replace the input's months only"
    )

    command = add_command("ingest", _cmd_ingest, _STORE_HELP)
    command.add_argument(
        "--pattern", default=TREE_PATTERN, help="the files to take in this run"
    )
    command.add_argument(
        "--part", default="all", help="the name under which they are stored"
    )

    command = add_command("inventory", _cmd_inventory, _STORE_HELP)
    command.add_argument(
        "--hadoop-client", action="store_true", help="list on one machine"
    )

    add_command("parse", _cmd_parse, _LOGS_HELP)
    add_command("export", _cmd_export, _LOGS_HELP).add_argument(
        "--text", default="ERROR"
    )
    add_command("sql", _cmd_sql, _LOGS_HELP, output_required=False).add_argument(
        "statement"
    )
    add_command("merge-load", _cmd_merge_load, _LOGS_HELP).add_argument(
        "--load-id", required=True
    )

    log_stream_parser = add_command(
        "stream-logs", _cmd_stream_logs, "a folder of Parquet files of lines"
    )
    log_stream_parser.add_argument("table", choices=LOG_STREAMS)
    trip_stream_parser = add_command("stream-trips", _cmd_stream_trips, _TRIPS_HELP)
    trip_stream_parser.add_argument("--year", type=int, required=True)
    for command in (log_stream_parser, trip_stream_parser):
        command.add_argument(
            "--every", help="such as '1 minute' (default: catch up and stop)"
        )
        command.add_argument("--files-per-batch", type=int)

    command = add_command("score", _cmd_score, _LOGS_HELP, output_required=False)
    command.add_argument("model", choices=SCORERS)
    command.add_argument(
        "--models", required=True, help="the folder that the model was saved in"
    )

    command = add_command("query", _cmd_query, "a data folder", output_required=False)
    command.add_argument(
        "name", choices=get_named_queries(), metavar="NAME", help="see `list`"
    )
    command.add_argument(
        "--set", help="an option of the query; may be repeated", **key_value_kwargs
    )

    add_command("self-test", _cmd_self_test, input_help=None, output_required=None)
    return parser
