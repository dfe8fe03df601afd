"""Command-line interface to list and run jobs, and to load or report on logger CSV files."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from wayfold.functions.clock import HOUR_S, LOCAL_OFFSET_S
from wayfold.functions.geo import EARTH_RADIUS_KM
from wayfold.loads.csv_load import CsvLoad
from wayfold.plans import catalog
from wayfold.plans.report import trajectory_report
from wayfold.scale.scratch import releasing_scratch
from wayfold.session import get_session
from wayfold.sources.logger_csv import read_lines


def _write_or_show(name: str, result: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        result.write.parquet(f"{output_dir}/{name}")
    else:
        print(name)
        result.show(truncate=200)


def _list(_: argparse.Namespace) -> None:
    for topic in catalog.TOPICS:
        print(topic)
        for name, job in catalog.get_jobs(topic).items():
            print(f"  {name}: {job.__doc__}")


def _run_job(arguments: argparse.Namespace) -> None:
    job = catalog.get_jobs()[arguments.job]
    if arguments.store and "store" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{arguments.job} keeps no stored tables, so it takes no --store"
        )
    options = {"store": arguments.store} if arguments.store else {}
    spark = get_session()
    with releasing_scratch(spark):
        _write_or_show(
            arguments.job, job(spark, arguments.data_dir, **options), arguments.output
        )


def _run_report(arguments: argparse.Namespace) -> None:
    offset_s = round(arguments.offset_hours * HOUR_S)
    report = trajectory_report(
        get_session(), arguments.csv_folder, offset_s, arguments.radius_km
    )
    results = {"refused_files": report.refused_files, "local_points": report.points}
    for name, result in (results | report.answers).items():
        _write_or_show(name, result, arguments.output)


def _run_load(arguments: argparse.Namespace) -> None:
    spark = get_session()
    ledger = CsvLoad(spark, arguments.store).load(
        read_lines(spark, arguments.csv_folder)
    )
    _write_or_show("ledger", ledger, arguments.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wayfold", description="GPS trajectory analytics"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="describe every job").set_defaults(action=_list)

    run = commands.add_parser("run", help="run one job on a folder of Parquet tables")
    run.add_argument(
        "job", choices=catalog.get_jobs(), metavar="job", help="a name from 'list'"
    )
    run.add_argument(
        "data_dir", help="the folder of gps_points.parquet and the other tables"
    )
    run.add_argument(
        "--store", help="where a loading or streaming job keeps its tables"
    )
    run.set_defaults(action=_run_job)

    report = commands.add_parser(
        "report", help="answer the standard questions on logger CSV files"
    )
    report.add_argument("csv_folder")
    report.add_argument(
        "--offset-hours",
        type=float,
        default=LOCAL_OFFSET_S / HOUR_S,
        help="local time minus UTC",
    )
    report.add_argument(
        "--radius-km", type=float, default=EARTH_RADIUS_KM, help="Earth radius"
    )
    report.set_defaults(action=_run_report)

    load = commands.add_parser(
        "load", help="store new logger CSV files and quarantine bad lines"
    )
    load.add_argument("csv_folder")
    load.add_argument(
        "store", help="the folder of the point table, the quarantine and the ledger"
    )
    load.set_defaults(action=_run_load)

    for command in (run, report, load):
        command.add_argument(
            "--output", help="write whole results to this folder as Parquet"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to ``sys.argv[1:]``."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("wayfold").setLevel(logging.INFO)
    arguments.action(arguments)
