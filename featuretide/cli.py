"""Run a report, batch job or streaming job of the feature pipeline."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from featuretide.catalog import BATCH_JOBS, REPORTS, STREAMING_JOBS
from featuretide.session import build_session
from featuretide.sources.kafka import KafkaTopics
from featuretide.sources.logs import ALL_LOGS, LogFiles, MissingLogError
from featuretide.sources.tables import superseded_folders
from featuretide.streaming.enrich import METADATA_IDLE_S
from featuretide.streaming.job import RunOptions
from featuretide.streaming.monitors import current_health
from featuretide.streaming.serving import look_up


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


# Query-specific CLI options, added when the query has a parameter with the same name.
_OWN_OPTIONS = {
    "now": {
        "type": _instant,
        "metavar": "TIME",
        "help": "measure freshness up to this UTC time",
    },
    "serving": {
        "metavar": "DIR",
        "help": "the folder of the serving table (OUTPUT/serving)",
    },
    "more_to_come": {
        "action": "store_true",
        "help": "hold events until the metadata catches up",
    },
    "metadata_idle_s": {
        "type": float,
        "default": METADATA_IDLE_S,
        "metavar": "SECONDS",
        "help": "how long events wait for metadata that is silent (%(default)s)",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.publish and not args.kafka:
        parser.error("--publish needs --kafka.")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    try:
        result = args.run(build_session(f"featuretide {args.command}"), args)
    except MissingLogError as error:
        parser.error(f"{error} Name it, or a folder of logs with --data.")
    if args.export:
        result.write.parquet(args.export, mode="errorifexists")
        result = result.sparkSession.read.parquet(args.export)
    if args.show:
        result.show(args.show, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with subcommands for each catalog query and for inspecting job tables."""
    parser = argparse.ArgumentParser(prog="featuretide", description=__doc__)
    parser.set_defaults(publish=False)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)

    def add_command(name: str, function: object) -> argparse.ArgumentParser:
        docstring = inspect.getdoc(function)
        summary = docstring.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=docstring)
        command.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="print N rows of the result (20)",
        )
        command.add_argument(
            "--export", metavar="DIR", help="write it to a new Parquet folder"
        )
        return command

    for query in (*STREAMING_JOBS, *BATCH_JOBS, *REPORTS):
        command = add_command(query.__name__, query)
        command.set_defaults(query=query, run=_run_query)
        _add_source_options(command)
        if query not in REPORTS:
            command.add_argument(
                "--output", metavar="DIR", required=True, help="the job's folder"
            )
        if query in STREAMING_JOBS:
            _add_run_options(command)
        for name in _get_query_options(query):
            command.add_argument(f"--{name.replace('_', '-')}", **_OWN_OPTIONS[name])
        if "send" in inspect.signature(query).parameters:
            command.add_argument(
                "--publish",
                action="store_true",
                help="also send the messages to the feature topic",
            )

    lookup = add_command("lookup", look_up)
    lookup.add_argument("entity_id", help="a user or content id")
    lookup.add_argument(
        "--store", metavar="DIR", required=True, help="the snapshot job's folder"
    )
    lookup.set_defaults(
        run=lambda spark, args: look_up(spark, args.store, args.entity_id)
    )

    health = add_command("health", current_health)
    health.add_argument(
        "--store", metavar="DIR", required=True, help="the monitor's folder"
    )
    health.set_defaults(run=lambda spark, args: current_health(spark, args.store))

    superseded = add_command("superseded", superseded_folders)
    superseded.add_argument("table", metavar="DIR", help="a table in a job's folder")
    superseded.set_defaults(
        run=lambda spark, args: superseded_folders(spark, args.table)
    )
    return parser


def _get_query_options(query: Callable) -> list[str]:
    return [
        name for name in inspect.signature(query).parameters if name in _OWN_OPTIONS
    ]


def _add_source_options(command: argparse.ArgumentParser) -> None:
    group = command.add_argument_group(
        "sources", "A command reads only the logs that it needs."
    )
    group.add_argument(
        "--data", metavar="DIR", help="a folder with each log as NAME.FORMAT"
    )
    for log in ALL_LOGS:
        flag = f"--{log.name.replace('_', '-')}"
        group.add_argument(
            flag, metavar="PATH", help="this log's own file, folder or glob"
        )
    group.add_argument(
        "--format", default="parquet", help="the format of the files (parquet)"
    )
    group.add_argument(
        "--max-files",
        type=int,
        metavar="N",
        help="files per delivery of a stream, by modification time; unless that is also the order "
        "of event time, windowed jobs drop rows of a backlog as late",
    )
    group.add_argument(
        "--kafka", metavar="SERVERS", help="read the topics from these brokers"
    )
    group.add_argument(
        "--kafka-option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="an option of Spark's Kafka connector",
    )


def _add_run_options(command: argparse.ArgumentParser) -> None:
    group = command.add_argument_group("running")
    group.add_argument(
        "--checkpoint", metavar="DIR", help="restart location (OUTPUT/checkpoint)"
    )
    group.add_argument("--interval", help="keep running, such as every '10 seconds'")
    group.add_argument(
        "--watermark-delay",
        type=int,
        default=RunOptions.delay_s,
        metavar="SECONDS",
        help="how long windows wait for late events (%(default)s)",
    )


def _build_log_source(args: argparse.Namespace) -> LogFiles | KafkaTopics:
    paths = {log.name: path for log in ALL_LOGS if (path := getattr(args, log.name))}
    files = LogFiles(args.data, paths, args.format, args.max_files)
    return (
        KafkaTopics(args.kafka, dict(args.kafka_option), files) if args.kafka else files
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    logs = _build_log_source(args)
    kwargs = {name: getattr(args, name) for name in _get_query_options(args.query)}
    if args.query not in REPORTS:
        kwargs["output"] = args.output
    if args.query in STREAMING_JOBS:
        kwargs["options"] = RunOptions(
            args.checkpoint, args.interval, args.watermark_delay
        )
    if args.publish:
        kwargs["send"] = logs.send
    return args.query(spark, logs, **kwargs)
