"""Command-line interface. Exits with 0 on success and 1 on invalid input so schedulers can detect failures."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import datetime, timedelta
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from fleetloom import plans
from fleetloom.deployment import Deployment
from fleetloom.errors import ConfigError, FleetloomError
from fleetloom.plans.profiles.preflight import run_all_checks
from fleetloom.plans.profiles.refresh import refresh_profile
from fleetloom.session import build_session
from fleetloom.sinks.published import PublishedTable
from fleetloom.sources.catalog import load_sources
from fleetloom.sources.feeds import read_feed
from fleetloom.sources.schemas import ENTITY_CHANGES
from fleetloom.sources.snapshot import snapshot_sources
from fleetloom.streaming.vehicles import maintain_profile, require_empty_quarantine

_EXTRACTS = {
    "none": load_sources,
    "verify": snapshot_sources,
    "pause": partial(snapshot_sources, may_pause_edits=True),
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of every ``queries`` module, keyed by name."""
    packages = [
        f"{plans.__name__}.{info.name}"
        for info in pkgutil.iter_modules(plans.__path__)
        if info.ispkg
    ]
    modules = [
        importlib.import_module(f"{package}.queries")
        for package in [*packages, "fleetloom.streaming"]
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fleetloom").setLevel(options.log_level)
    try:
        return options.run(options)
    except (FleetloomError, AnalysisException) as error:
        print(f"fleetloom: {error}", file=sys.stderr)
        return 1


def _refresh(options: argparse.Namespace) -> int:
    """Rebuild the profile, overwrite the target table and log a checkpoint."""
    deployment = Deployment.load(options.deployment)
    spark = build_session()
    report = refresh_profile(
        spark,
        deployment.catalog(),
        deployment.target(spark),
        deployment.checkpoints(spark),
        deployment.profile,
        options.run_time,
        allow_empty=options.allow_empty,
        extract=_EXTRACTS[options.snapshot],
    )
    print(json.dumps(asdict(report), default=datetime.isoformat))
    return 0


def _preflight(options: argparse.Namespace) -> int:
    """Validate the sources without writing anything; fail if a refresh would be blocked."""
    deployment = Deployment.load(options.deployment)
    findings = run_all_checks(
        load_sources(build_session(), deployment.catalog()), deployment.profile
    ).collect()
    for finding in findings:
        print(json.dumps(finding.asDict()))
    return int(any(finding.blocks_run for finding in findings))


def _follow(options: argparse.Namespace) -> int:
    """Incrementally update the profile table from a directory of vehicle change files."""
    deployment = Deployment.load(options.deployment)
    spark = build_session()
    target = deployment.target(spark)
    if not isinstance(target, PublishedTable):
        raise ConfigError(
            "Following a feed needs a warehouse with a path; a database can only be refreshed in full"
        )
    changes_df = read_feed(spark, options.feed, ENTITY_CHANGES, options.files_per_batch)
    interval = timedelta(seconds=options.every) if options.every else None
    sources = load_sources(spark, deployment.catalog())
    maintain_profile(
        changes_df, sources, target, deployment.profile, options.progress, interval
    ).awaitTermination()
    require_empty_quarantine(target)
    return 0


def _list(_options: argparse.Namespace) -> int:
    """List the built-in queries."""
    for name, query in discover_queries().items():
        print(f"{name:34}{inspect.getdoc(query)}")
    return 0


def _query(options: argparse.Namespace) -> int:
    """Run a built-in query against a directory of source extracts."""
    query = discover_queries().get(options.name)
    if query is None:
        raise ConfigError(
            f"There is no query {options.name}; 'fleetloom list' shows them all"
        )
    result_df = query(build_session(), options.data_dir)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fleetloom", description="Vehicle profiles and fleet analytics on Spark."
    )
    parser.add_argument(
        "--log-level", default="INFO", choices=["DEBUG", "INFO", "WARNING", "ERROR"]
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable[[argparse.Namespace], int],
        needs_deployment: bool = True,
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if needs_deployment:
            subparser.add_argument(
                "deployment",
                help="TOML file that names the sources, targets and partner",
            )
        return subparser

    refresh = add_command("refresh", _refresh)
    refresh.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="ISO time to stamp rows with (default: now)",
    )
    refresh.add_argument(
        "--allow-empty",
        action="store_true",
        help="load even if a back-office table is empty",
    )
    refresh.add_argument(
        "--snapshot",
        choices=_EXTRACTS,
        default="none",
        help="read all databases as of one moment: by rereading until nothing changed, or in the end by pausing edits",
    )
    add_command("preflight", _preflight)
    follow = add_command("follow", _follow)
    follow.add_argument("feed", help="folder of Parquet files of vehicle changes")
    follow.add_argument(
        "progress", help="shared folder in which the stream keeps its progress"
    )
    follow.add_argument(
        "--every",
        type=int,
        metavar="SECONDS",
        help="keep polling (default: catch up, then end)",
    )
    follow.add_argument("--files-per-batch", type=int, default=1000)
    add_command("list", _list, needs_deployment=False)
    query = add_command("query", _query, needs_deployment=False)
    query.add_argument("name")
    query.add_argument(
        "data_dir", help="folder with one <table>.parquet per source table"
    )
    query.add_argument(
        "--output",
        help="new folder for the whole result as Parquet (default: show the first rows)",
    )
    return parser
