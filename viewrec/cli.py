"""Command-line interface with one subcommand per job, callable from any scheduler."""

import inspect
import json
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from viewrec.operators.logs import union_log_events, to_watch_events
from viewrec.plans import (
    bundle,
    evaluation,
    explicit,
    extract,
    incremental,
    ingest,
    prepare,
    serving,
    training,
    weekly,
)
from viewrec.plans.feeds import publish_feeds
from viewrec.plans.logistic import run_logistic_snapshot
from viewrec.plans.promotion import promote_if_better
from viewrec.queries.index import discover_reports
from viewrec.schemas import CLICKS, WATCHES, Table
from viewrec.session import build_session
from viewrec.sources import Sources, Store
from viewrec.sources.database import Database
from viewrec.sources.scratch import materialize
from viewrec.streaming import landing, lists, totals
from viewrec.streaming.runtime import read_inbox_stream

Handler = Callable[[SparkSession, Namespace], DataFrame | None]
AddCommand = Callable[[str, Callable, Handler], ArgumentParser]

# Each job takes the sources and an output directory. Its remaining parameters become subcommand options.
JOBS: dict[str, Callable[..., DataFrame | None]] = {
    "validate": prepare.validate_sources,
    "extract-week": extract.extract_next_week,
    "export-csv": extract.export_query,
    "ingest-lines": ingest.ingest_lines,
    "merge-corrections": ingest.merge_corrections,
    "merge-totals": incremental.merge_pair_totals,
    "summarise-audience": incremental.update_audience_summaries,
    "correct-catalog": prepare.correct_catalog,
    "prepare-week": prepare.prepare_week,
    "prepare-split": prepare.prepare_train_test,
    "prepare-matrix": prepare.prepare_indexed_matrix,
    "weekly": weekly.run_weekly,
    "logistic-snapshot": run_logistic_snapshot,
    "explicit-top-ten": explicit.run_explicit_recommendation,
    "train-explicit": training.train_explicit,
    "train-logistic": training.train_logistic,
    "train-warp": training.train_warp,
    "train-implicit": training.train_implicit,
    "train-genres": training.train_genre_model,
    "update-model": training.update_stored_model,
    "add-subscribers": training.add_new_subscribers,
    "promote-model": promote_if_better,
    "publish-bundle": bundle.publish_stored_model,
    "publish-documents": serving.publish_list_documents,
    "publish-feeds": publish_feeds,
    "publish-audiences": serving.publish_target_audiences,
    "publish-titled-lists": serving.publish_titled_lists,
    "publish-discovery-lists": serving.publish_discovery_lists,
    "publish-refitted-lists": weekly.publish_refitted_lists,
    "publish-metrics": evaluation.publish_metrics_snapshot,
    "track-metrics": evaluation.track_stored_model,
}

STREAMS = {
    "stream-landing": landing.start_landing,
    "stream-ratings": totals.start_pair_ratings,
    "stream-audience": totals.start_weekly_audience,
    "stream-lists": lists.start_list_refresh,
    "stream-uptake": lists.start_list_uptake,
}

_JOB_OPTIONS: dict[str, dict[str, Any]] = {
    "week": {"type": int, "help": "the last week of the cut"},
    "weeks": {"type": int, "nargs": "+", "help": "the weeks to take"},
    "first_week": {
        "type": int,
        "help": "the week of the first run; later runs follow the stored cursor",
    },
    "year": {
        "type": int,
        "help": "the year of that week; without it, equal weeks of all years count as one",
    },
    "logs_complete": {
        "action": "store_true",
        "help": "take the week even if the logs do not reach past it",
    },
    "audience_size": {"type": int, "help": "the number of subscribers per programme"},
    "query": {"help": "Spark SQL over the source tables"},
    "subscriber": {"type": int, "help": "the subscriber's id"},
    "fraction": {"type": float, "help": "the share of ratings to hold out"},
    "seed": {"type": int, "help": "the seed of all random choices"},
    "components": {"type": int, "help": "the number of factors per id"},
    "epochs": {"type": int, "help": "the number of passes over the training pairs"},
    "l2": {"type": float, "help": "the penalty on large factors"},
    "max_viewers": {
        "type": int,
        "help": "the most viewers that a listed programme may have",
    },
}

# Hyperparameters exposed as options in place of a job's `learner` parameter.
_LEARNER_OPTIONS = ("components", "epochs", "l2", "seed")


def _job_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def job_options(job: Callable, arguments: Namespace) -> dict[str, Any]:
    """Build a job's keyword arguments from the parsed command-line options."""
    options = {}
    for parameter in _job_parameters(job):
        if parameter.name == "learner":
            hyperparameters = {
                name: getattr(arguments, name) for name in _LEARNER_OPTIONS
            }
            options["learner"] = replace(parameter.default, **hyperparameters)
        else:
            options[parameter.name] = getattr(arguments, parameter.name)
    return options


def _open_sources(spark: SparkSession, arguments: Namespace) -> Sources:
    sources = Sources.from_parquet(spark, arguments.sources)
    if arguments.landed:
        logs = {
            log.name: landing.read_full_log(spark, log, arguments.landed)
            for log in landing.LOGS
        }
        sources = sources.replacing(logs)
    for store_dir in arguments.stored:
        sources = sources.preferring(Store(spark, store_dir))
    return sources.converting() if arguments.convert_types else sources


def _run_job(spark: SparkSession, arguments: Namespace) -> DataFrame | None:
    job = JOBS[arguments.command]
    return job(
        _open_sources(spark, arguments), arguments.output, **job_options(job, arguments)
    )


def _run_report(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Compute a ready-made report and store it under its name."""
    store = Store(spark, arguments.output)
    store.publish(
        {arguments.name: discover_reports()[arguments.name](spark, arguments.sources)}
    )
    return store.read(arguments.name)


def _run_database_job(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Run a JDBC extract, reading credentials from the environment to keep them out of process lists and scheduler logs."""
    credentials = {
        "user": os.getenv("VIEWREC_DB_USER"),
        "password": os.getenv("VIEWREC_DB_PASSWORD"),
    }
    jdbc_properties = {key: value for key, value in credentials.items() if value}
    database = Database(arguments.url, jdbc_properties, arguments.connections)
    if arguments.query:
        if not arguments.split_by:
            raise ValueError(
                "--query needs --split-by, so that its result is read over all connections"
            )
        return extract.export_csv(
            database.split_query(spark, arguments.query, arguments.split_by),
            arguments.output,
        )
    return extract.extract_database(
        spark, database, arguments.output, arguments.week, arguments.year
    )


def _show_status(spark: SparkSession, arguments: Namespace) -> None:
    """Print an output folder's state, its current tables, and the folders that may be expired, as JSON."""
    store = Store(spark, arguments.output)
    tables = {name: store.paths(name) for name in store.tables}
    print(
        json.dumps(
            {"state": store.state, "tables": tables, "superseded": store.superseded()},
            indent=2,
        )
    )


def _start_streams(spark: SparkSession, arguments: Namespace) -> list[StreamingQuery]:
    def read_stream(log: Table) -> DataFrame:
        return read_inbox_stream(spark, arguments.inbox, log, arguments.files_per_batch)

    start_query = partial(
        STREAMS[arguments.command], output=arguments.output, interval=arguments.interval
    )
    if arguments.command == "stream-landing":
        return [start_query(read_stream(log), log) for log in landing.LOGS]
    if "bundle" not in arguments:
        return [
            start_query(union_log_events(read_stream(WATCHES), read_stream(CLICKS)))
        ]
    watch_events = to_watch_events(read_stream(WATCHES))
    model_bundle = bundle.ModelBundle.load(spark, arguments.bundle)
    if arguments.command == "stream-lists":
        return [start_query(watch_events, model_bundle.model)]
    return [
        start_query(
            watch_events, materialize(model_bundle.lists()), model_bundle.run_week
        )
    ]


def _run_streams(spark: SparkSession, arguments: Namespace) -> None:
    active_queries = _start_streams(spark, arguments)
    while active_queries:
        active_queries = [
            query for query in active_queries if not query.awaitTermination(timeout=1)
        ]


def _add_option(subparser: ArgumentParser, name: str, default: Any) -> None:
    settings = _JOB_OPTIONS[name]
    if default is inspect.Parameter.empty:
        settings = settings | {"required": True}
    elif default is not None:
        settings = settings | {
            "default": default,
            "help": f"{settings['help']} (default: {default})",
        }
    subparser.add_argument(f"--{name.replace('_', '-')}", **settings)


def _add_batch_jobs(add_command: AddCommand) -> None:
    for name, job in JOBS.items():
        subparser = add_command(name, job, _run_job)
        subparser.add_argument(
            "--sources", required=True, help="a folder of <table>.parquet source tables"
        )
        subparser.add_argument(
            "--stored",
            action="append",
            default=[],
            help="a job's output to take source tables from",
        )
        subparser.add_argument(
            "--landed", help="the output of stream-landing, to take both logs from"
        )
        subparser.add_argument(
            "--convert-types",
            action="store_true",
            help="accept ids as floats and times as text",
        )
        for parameter in _job_parameters(job):
            if parameter.name == "learner":
                for hyperparameter in _LEARNER_OPTIONS:
                    _add_option(
                        subparser,
                        hyperparameter,
                        getattr(parameter.default, hyperparameter),
                    )
            else:
                _add_option(subparser, parameter.name, parameter.default)


def _add_database_job(add_command: AddCommand) -> None:
    subparser = add_command(
        "extract-database", extract.extract_database, _run_database_job
    )
    subparser.add_argument("--url", required=True, help="the JDBC address")
    subparser.add_argument(
        "--connections",
        type=int,
        default=Database.connections,
        help="parallel reads per table",
    )
    selection = subparser.add_mutually_exclusive_group()
    selection.add_argument("--week", type=int, help="the last week of the logs to take")
    selection.add_argument(
        "--query", help="export the result of this SQL as CSV instead"
    )
    subparser.add_argument(
        "--split-by",
        help="a whole-number column of the query by which the reads are divided",
    )
    _add_option(subparser, "year", None)


def _add_stream_jobs(add_command: AddCommand) -> None:
    for name, job in STREAMS.items():
        subparser = add_command(name, job, _run_streams)
        subparser.add_argument(
            "--inbox",
            required=True,
            help="Parquet files arrive in its vods_sumut/ and contlog/",
        )
        subparser.add_argument(
            "--interval",
            help='such as "5 minutes"; without it, take what has arrived and stop',
        )
        subparser.add_argument(
            "--files-per-batch",
            type=int,
            help="the most files of a log that one batch takes",
        )
        if name in ("stream-lists", "stream-uptake"):
            subparser.add_argument(
                "--bundle", required=True, help="the folder of a published model bundle"
            )


def build_parser() -> ArgumentParser:
    """Build the parser for all subcommands. The parsed arguments expose the selected handler as `run`."""
    parser = ArgumentParser(
        prog="viewrec", description="Video-on-demand recommendation jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="job")

    def add_command(name: str, job: Callable, handler: Handler) -> ArgumentParser:
        summary = job.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--output",
            required=True,
            help="the folder that holds the job's results and state",
        )
        subparser.set_defaults(run=handler)
        return subparser

    _add_database_job(add_command)
    _add_batch_jobs(add_command)
    _add_stream_jobs(add_command)
    report_parser = add_command("report", _run_report, _run_report)
    report_parser.add_argument(
        "name", choices=discover_reports(), metavar="NAME", help="one of %(choices)s"
    )
    report_parser.add_argument(
        "--sources", required=True, help="a folder of <table>.parquet source tables"
    )
    add_command("status", _show_status, _show_status)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, logging its progress, and print the first rows of its result."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("viewrec").setLevel(logging.INFO)
    result = arguments.run(build_session(), arguments)
    if result is not None:
        result.show()
