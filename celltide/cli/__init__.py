"""Command-line interface: ``celltide [--warehouse NAME] <command> ...``.

Each command is a function. Its parameters become arguments and its docstring becomes the help.
"""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession

from celltide.cli import batch, streams
from celltide.cli.arguments import add_command, call_command
from celltide.queries import all_queries
from celltide.session import build_session
from celltide.storage.scratch import temporary_intermediates
from celltide.storage.warehouse import Warehouse
from celltide.streaming.runner import TRIGGER_SECONDS, StreamRunner


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command in ``spark``, or in a new session that uses the cluster's metastore."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("celltide").setLevel(logging.INFO)
    if spark is None:
        # A query on an extract needs no metastore and should not leave metadata in one.
        catalog = "in-memory" if arguments.source else "hive"
        spark_conf = {"spark.sql.catalogImplementation": catalog}
        spark = build_session(f"celltide {arguments.name}", spark_conf)
    with temporary_intermediates(spark):
        arguments.run(spark, arguments)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "celltide", description="Jobs and reports on mobile-network telemetry."
    )
    parser.add_argument(
        "--warehouse", default="telemetry", help="database that holds the tables"
    )
    parser.add_argument(
        "--location", help="folder for that database, if it has to be created"
    )
    parser.set_defaults(source=None)
    commands = parser.add_subparsers(metavar="command", required=True)
    for job in batch.COMMANDS:
        add_command(commands, job, given=1).set_defaults(run=_run_job)

    group = commands.add_parser("stream", help="Run one stream of the speed layer.")
    stream_commands = group.add_subparsers(metavar="stream", required=True)
    for stream in streams.COMMANDS:
        command = add_command(stream_commands, stream, given=1)
        command.add_argument("--trigger-seconds", type=int, default=TRIGGER_SECONDS)
        command.add_argument(
            "--drain", action="store_true", help="end once nothing is left"
        )
        command.set_defaults(run=_run_stream)

    group = commands.add_parser(
        "query", help="Show a report, or try a job out in scratch space."
    )
    query_commands = group.add_subparsers(metavar="query", required=True)
    for query in all_queries().values():
        command = add_command(query_commands, query, given=2)
        command.add_argument(
            "--source", help="folder of Parquet tables; default: the warehouse"
        )
        command.add_argument(
            "--output", help="new folder to write the whole result to, as Parquet"
        )
        command.add_argument(
            "--show", type=int, default=20, help="rows to print without --output"
        )
        command.set_defaults(run=_run_query)
    return parser


def _run_job(spark: SparkSession, arguments: Namespace) -> None:
    call_command(arguments, Warehouse(spark, arguments.warehouse, arguments.location))


def _run_stream(spark: SparkSession, arguments: Namespace) -> None:
    warehouse = Warehouse(spark, arguments.warehouse, arguments.location)
    call_command(
        arguments, StreamRunner(warehouse, arguments.trigger_seconds, arguments.drain)
    )


def _run_query(spark: SparkSession, arguments: Namespace) -> None:
    result = call_command(arguments, spark, arguments.source or arguments.warehouse)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.show, truncate=False)
