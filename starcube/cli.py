"""The command line: ``python -m starcube <command>``, or ``spark-submit starcube/__main__.py <command>``."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from starcube.analytics.standard_reports import REPORTS
from starcube.etl.deliveries import from_exports
from starcube.etl.loading import load
from starcube.plans import analyses, files, loads, models, quality, reports, streams
from starcube.scratch import scratch_path
from starcube.session import session_builder
from starcube.sinks.catalog import generate_namespace_name
from starcube.sinks.database import Database
from starcube.sinks.database_star import DatabaseStar
from starcube.sinks.warehouse import StarStore, Warehouse
from starcube.sources.archive import read_archive, unpack_archive
from starcube.sources.exports import (
    ExportFormat,
    Exports,
    read_export_folder,
    read_export_pair,
)
from starcube.sources.tables import read_star
from starcube.streaming.runner import StreamOptions
from starcube.streaming.upserts import watch_export_folder

log = logging.getLogger("starcube")

EXIT_FAILED = 1
EXIT_SOME_REJECTED = 3
EXIT_INTERRUPTED = 130

# Credentials come from the environment, so that they show up in neither process lists nor shell histories.
_JDBC_VARIABLES = {"user": "STARCUBE_DB_USER", "password": "STARCUBE_DB_PASSWORD"}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        return options.command(
            SparkSession.getActiveSession() or session_builder().getOrCreate(), options
        )
    except KeyboardInterrupt:
        log.warning("interrupted")
        return EXIT_INTERRUPTED
    except Exception:
        log.exception("failed")
        return EXIT_FAILED


def get_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The ready-made jobs by name."""
    return {
        name: function
        for module in (files, quality, loads, reports, analyses, models, streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _create(spark: SparkSession, options: argparse.Namespace) -> int:
    _open_store(spark, options).create()
    return 0


def _load(spark: SparkSession, options: argparse.Namespace) -> int:
    deliveries = from_exports(_read_exports(spark, options))
    store = _open_store(spark, options)
    store.create()
    batch = load(
        deliveries, store, options.run_time or datetime.now(UTC), options.strict
    )
    if options.verdicts:
        batch.verdicts.write.parquet(options.verdicts)
    if not batch.n_passed:
        log.error("nothing was loaded")
        return EXIT_FAILED
    if options.report:
        _run_reports(store, list(REPORTS), options)
    return EXIT_SOME_REJECTED if batch.n_rejected else 0


def _watch(spark: SparkSession, options: argparse.Namespace) -> int:
    warehouse = _open_warehouse(spark, options, options.namespace)
    warehouse.create()
    stream = StreamOptions(
        f"{options.target}/checkpoints/exports",
        options.interval,
        options.manifests_per_batch,
    )
    watch_export_folder(
        options.input, warehouse, stream, _get_export_format(options)
    ).awaitTermination()
    warehouse.merge_pending_members()
    warehouse.merge_pending_facts()
    return 0


def _report(spark: SparkSession, options: argparse.Namespace) -> int:
    _run_reports(_open_store(spark, options), options.only or list(REPORTS), options)
    return 0


def _sql(spark: SparkSession, options: argparse.Namespace) -> int:
    name = options.namespace or "mobility"
    warehouse = _open_warehouse(spark, options, generate_namespace_name())
    if not (warehouse.members.is_merged() and warehouse.facts.is_merged()):
        # The catalog shows merged folders only, and a query must not become a second writer of the target.
        warehouse = Warehouse(
            spark,
            scratch_path(spark, "warehouse"),
            warehouse.star(),
            generate_namespace_name(),
        )
    warehouse.create()
    warehouse.create_views(name, options.key_column)
    spark.catalog.setCurrentDatabase(name)
    for file in options.files:
        _output_result(file.stem, spark.sql(file.read_text(encoding="utf-8")), options)
    return 0


def _unpack(spark: SparkSession, options: argparse.Namespace) -> int:
    unpack_archive(read_archive(spark, options.data), options.into)
    return 0


def _superseded(spark: SparkSession, options: argparse.Namespace) -> int:
    warehouse = _open_warehouse(spark, options, None)
    for location in [
        *warehouse.members.superseded_locations(),
        *warehouse.facts.superseded_locations(),
    ]:
        print(location)
    return 0


def _job(spark: SparkSession, options: argparse.Namespace) -> int:
    job = get_jobs()[options.name]
    paths = {
        name: path for name in ("target", "report") if (path := getattr(options, name))
    }
    if unknown := sorted(paths.keys() - inspect.signature(job).parameters.keys()):
        raise ValueError(f"{options.name} takes no --{unknown[0]}")
    _output_result(options.name, job(spark, options.data, **paths), options)
    return 0


def _run_reports(
    store: StarStore, names: Sequence[str], options: argparse.Namespace
) -> None:
    star = store.star()
    for name in names:
        _output_result(name, REPORTS[name](star), options)


def _output_result(name: str, result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(f"{options.output}/{name}.parquet")
    else:
        print(name)
        result.show(options.show, truncate=False)


def _open_store(spark: SparkSession, options: argparse.Namespace) -> StarStore:
    if options.target.startswith("jdbc:"):
        settings = {
            name: os.environ[variable]
            for name, variable in _JDBC_VARIABLES.items()
            if variable in os.environ
        }
        settings |= dict(setting.split("=", 1) for setting in options.jdbc_option)
        return DatabaseStar(
            Database(spark, options.target, options.namespace, settings),
            options.key_column,
        )
    return _open_warehouse(spark, options, options.namespace)


def _open_warehouse(
    spark: SparkSession, options: argparse.Namespace, namespace: str | None
) -> Warehouse:
    if options.target.startswith("jdbc:"):
        raise ValueError(
            "this command needs a warehouse folder as its target, not a database"
        )
    base = options.base and read_star(spark, options.base)
    return Warehouse(spark, options.target, base, namespace, options.region_buckets)


def _get_export_format(options: argparse.Namespace) -> ExportFormat:
    return ExportFormat(options.separator, options.metadata_separator, options.charset)


def _read_exports(spark: SparkSession, options: argparse.Namespace) -> Exports:
    if options.files:
        return read_export_pair(spark, *options.files, _get_export_format(options))
    return read_export_folder(spark, options.input, _get_export_format(options))


def _build_parser() -> argparse.ArgumentParser:
    target = argparse.ArgumentParser(add_help=False)
    target.add_argument(
        "--target",
        required=True,
        help="a warehouse folder, or the JDBC URL of a database",
    )
    target.add_argument(
        "--namespace", help="the catalog namespace or database schema of the tables"
    )
    target.add_argument(
        "--base", help="a folder of stored tables that a warehouse continues from"
    )
    target.add_argument(
        "--region-buckets",
        type=int,
        help="the parts per period of a new warehouse (default: by size)",
    )
    target.add_argument(
        "--key-column",
        default="member_key",
        help="the dimension key in a database or in SQL files",
    )
    target.add_argument(
        "--jdbc-option", action="append", default=[], metavar="NAME=VALUE"
    )

    file_format = argparse.ArgumentParser(add_help=False)
    file_format.add_argument(
        "--separator", default=";", help="of the fact files whose manifest names none"
    )
    file_format.add_argument("--metadata-separator", default=";")
    file_format.add_argument("--charset", default="utf-8")

    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--output",
        help="a folder to write results to as Parquet, instead of showing them",
    )
    output.add_argument(
        "--show",
        type=int,
        default=200,
        metavar="ROWS",
        help="how many rows of a result to show",
    )

    parser = argparse.ArgumentParser(
        prog="starcube", description="Load and analyse travel statistics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        function: Callable, summary: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            function.__name__.lstrip("_"),
            help=summary,
            description=summary,
            parents=parents,
        )
        added.set_defaults(command=function)
        return added

    command(_create, "create the star schema where it is absent", target)

    loading = command(
        _load,
        "validate exports and upsert them into the star schema",
        target,
        file_format,
        output,
    )
    source = loading.add_mutually_exclusive_group(required=True)
    source.add_argument("--input", help="a folder of exports")
    source.add_argument(
        "--files",
        nargs=2,
        metavar=("METADATA", "FACTS"),
        help="the two files of a single export",
    )
    loading.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="the audit time, in ISO 8601 (default: now)",
    )
    loading.add_argument(
        "--strict", action="store_true", help="load nothing if any export is rejected"
    )
    loading.add_argument(
        "--verdicts", help="a new folder to write the verdict on every export to"
    )
    loading.add_argument(
        "--report", action="store_true", help="run the standard reports after the load"
    )

    watching = command(
        _watch,
        "load exports as their manifests arrive in a folder",
        target,
        file_format,
    )
    watching.add_argument("--input", required=True, help="a folder of exports")
    watching.add_argument(
        "--interval",
        help='such as "5 minutes" (default: load what has arrived, then end)',
    )
    watching.add_argument("--manifests-per-batch", type=int)

    reporting = command(_report, "run the standard reports", target, output)
    reporting.add_argument("--only", nargs="+", choices=list(REPORTS))

    querying = command(
        _sql, "run SQL files of one query each against a warehouse", target, output
    )
    querying.add_argument("files", nargs="+", type=Path, metavar="FILE")

    command(
        _superseded,
        "list the warehouse folders that a retention job may remove",
        target,
    )

    unpacking = command(
        _unpack, "write the archived exports of a data folder back to files"
    )
    unpacking.add_argument(
        "--data", required=True, help="a folder with the table export_files.parquet"
    )
    unpacking.add_argument("--into", required=True, help="the export folder to write")

    running = command(
        _job, "run a ready-made job on a folder of Parquet tables", output
    )
    running.add_argument(
        "name", choices=sorted(get_jobs()), metavar="NAME", help="one of: %(choices)s"
    )
    running.add_argument(
        "--data", required=True, help="a folder of <table>.parquet tables"
    )
    running.add_argument(
        "--target",
        help="where a job that writes keeps its tables (default: scratch space)",
    )
    running.add_argument(
        "--report", help="a new folder for the list of the files that a job leaves out"
    )
    return parser
