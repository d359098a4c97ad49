"""Yearly land-use reports and spatial analyses of forest tenures."""

import argparse
import inspect
import json
import logging
import os
import sys
from collections.abc import Sequence
from dataclasses import fields
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from landtally.catalogue import discover_batch_jobs
from landtally.functions.wkt import LINE, POLYGON
from landtally.plans.annual_run import AnnualRun, annual_report_run, replay_run
from landtally.plans.changes import diff_sources, with_change_causes
from landtally.plans.comparisons import report_drift
from landtally.plans.further_datasets import report_rows
from landtally.plans.importing import import_layer
from landtally.plans.loading import DATABASE_RELATIONS, load_database
from landtally.plans.storing import refresh_year_store
from landtally.reports.outputs import YearOutputs
from landtally.reports.scope import DEFAULT_ORGANISATION, DEFAULT_YEAR, ReportOptions
from landtally.session import get_or_create_session
from landtally.sources.database import read_statement
from landtally.sources.extracts import write_extract
from landtally.sources.schemas import SourceError, table_named
from landtally.sources.snapshots import SnapshotStore
from landtally.sources.statements import run_statement
from landtally.sources.warehouse import Warehouse
from landtally.streaming.amendments import FirstAmendments, MonthlyAmendmentCounts
from landtally.streaming.job import read_table_stream
from landtally.streaming.roads import EditSessions, RoadAlerts
from landtally.streaming.sites import RecreationReport, SpecialUseMatches
from landtally.workspace import checkpoint

STREAMING_JOBS = {
    "first_amendments": FirstAmendments,
    "monthly_amendment_counts": MonthlyAmendmentCounts,
    "road_alerts": RoadAlerts,
    "edit_sessions": EditSessions,
    "special_use_matches": SpecialUseMatches,
    "recreation_report": RecreationReport,
}


def _parse_setting(text: str) -> tuple[str, object]:
    """Parse a ``name=value`` pair, decoding the value as JSON and falling back to a plain string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected name=value, not {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _options(arguments: argparse.Namespace) -> ReportOptions:
    return ReportOptions(
        **{
            option.name: getattr(arguments, option.name)
            for option in fields(ReportOptions)
        }
    )


def _connection_options(arguments: argparse.Namespace) -> dict[str, str]:
    jdbc_options = {
        "url": arguments.database,
        "user": arguments.user,
        "password": arguments.password,
    }
    return {
        option: value for option, value in jdbc_options.items() if value is not None
    }


def _output_result(df: DataFrame, path: str | None) -> None:
    if path is None:
        df.show(truncate=40)
    elif path.endswith(".csv"):
        write_extract(df, path)
    else:
        df.write.parquet(path)


def _cmd_annual(spark: SparkSession, arguments: argparse.Namespace) -> None:
    annual_report_run(
        spark,
        arguments.warehouse,
        year=arguments.year,
        organisation=arguments.organisation,
        nation_layer=arguments.nation_layer,
        options=_options(arguments),
        output=arguments.output,
        snapshots=arguments.snapshots,
    ).orderBy("dataset").show()


def _cmd_replay(spark: SparkSession, arguments: argparse.Namespace) -> None:
    replay_run(
        spark, arguments.snapshots, arguments.snapshot, arguments.output
    ).orderBy("dataset").show()


def _load_warehouses(
    spark: SparkSession, names: Sequence[str], snapshot_dir: str | None
) -> list[Warehouse]:
    """Open one warehouse per name. Names are snapshot names if ``snapshot_dir`` is set, otherwise folder paths."""
    return [
        (
            SnapshotStore(spark, snapshot_dir).open(name).warehouse
            if snapshot_dir
            else Warehouse(spark, name)
        )
        for name in names
    ]


def _cmd_drift(spark: SparkSession, arguments: argparse.Namespace) -> None:
    runs = [
        YearOutputs(Warehouse(spark, run), run, arguments.year)
        for run in (arguments.pinned, arguments.live)
    ]
    drift_df = report_drift(*runs).where("drift != 'same'")
    if arguments.snapshots:
        snapshot_names = [
            AnnualRun(
                Warehouse(spark, run.folder), run.folder, arguments.year
            ).snapshot_name()
            for run in runs
        ]
        if None in snapshot_names:
            raise SourceError(
                f"the run in {runs[snapshot_names.index(None)].folder} did not pin its sources"
            )
        drift_df = with_change_causes(
            drift_df,
            diff_sources(*_load_warehouses(spark, snapshot_names, arguments.snapshots)),
        )
    _output_result(drift_df, arguments.save)


def _cmd_changes(spark: SparkSession, arguments: argparse.Namespace) -> None:
    warehouses = _load_warehouses(
        spark, [arguments.earlier, arguments.later], arguments.snapshots
    )
    _output_result(diff_sources(*warehouses), arguments.save)


def _cmd_statement(spark: SparkSession, arguments: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, arguments.warehouse).with_nation_layer(
        arguments.nation_layer
    )
    query_args = (
        Path(arguments.file).read_text(),
        arguments.year,
        arguments.include_last_day,
    )
    if arguments.database:
        df = checkpoint(
            read_statement(spark, _connection_options(arguments), *query_args)
        )
    else:
        df = run_statement(warehouse, *query_args)
    scope = {
        "year": arguments.year,
        "organisation": arguments.organisation,
        "options": _options(arguments),
    }
    _output_result(
        report_rows(
            warehouse,
            df,
            arguments.dataset,
            arguments.output,
            kind=arguments.kind,
            **scope,
        ),
        None,
    )


def _store(spark: SparkSession, arguments: argparse.Namespace) -> None:
    years_df = refresh_year_store(
        Warehouse(spark, arguments.warehouse), arguments.output
    )
    _output_result(
        years_df.where("change != 'same'").orderBy("source_table", "report_year"),
        arguments.save,
    )


def _cmd_import(spark: SparkSession, arguments: argparse.Namespace) -> None:
    layer = table_named(arguments.layer)
    import_layer(
        spark,
        arguments.file,
        layer,
        arguments.output,
        arguments.srid,
        arguments.convert,
    )


def _load(spark: SparkSession, arguments: argparse.Namespace) -> None:
    profile_df = load_database(
        spark,
        _connection_options(arguments),
        arguments.output,
        DATABASE_RELATIONS | dict(arguments.table),
    )
    profile_df.select("source_table", "loaded_rows").distinct().orderBy(
        "source_table"
    ).show()


def _cmd_run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, arguments.warehouse)
    warehouse.verify(warehouse.present_tables())
    parameters = {
        name: ReportOptions(**value) if name == "options" else value
        for name, value in arguments.set
    }
    _output_result(
        discover_batch_jobs()[arguments.job](spark, arguments.warehouse, **parameters),
        arguments.save,
    )


def _cmd_stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = STREAMING_JOBS[arguments.job](
        Warehouse(spark, arguments.warehouse), arguments.output, **dict(arguments.set)
    )
    streams = [
        read_table_stream(spark, f"{arguments.landing}/{table.name}", table)
        for table in job.feeds
    ]
    job.start(*streams, every=arguments.every).awaitTermination()


def _cmd_verify(spark: SparkSession, arguments: argparse.Namespace) -> None:
    Warehouse(spark, arguments.warehouse).verify()


def _add_database_arguments(parser: argparse.ArgumentParser, required: bool) -> None:
    parser.add_argument("--database", required=required, metavar="JDBC_URL")
    parser.add_argument("--user")
    parser.add_argument(
        "--password",
        default=os.environ.get("LANDTALLY_PASSWORD"),
        help="or $LANDTALLY_PASSWORD",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="landtally", description=__doc__)
    subparsers = parser.add_subparsers(required=True, dest="command")
    subparsers.add_parser("list", help="list the batch and streaming jobs")

    source_parent = argparse.ArgumentParser(add_help=False)
    source_parent.add_argument(
        "--warehouse", required=True, help="folder with one <table>.parquet per table"
    )
    settings_parent = argparse.ArgumentParser(add_help=False)
    settings_parent.add_argument(
        "--set",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job parameter",
    )

    save_parent = argparse.ArgumentParser(add_help=False)
    save_parent.add_argument(
        "--save",
        help="a new folder for the result: CSV if it ends in .csv, otherwise Parquet",
    )
    report_parent = argparse.ArgumentParser(add_help=False, parents=[source_parent])
    report_parent.add_argument("--output", required=True)
    report_parent.add_argument("--year", type=int, default=DEFAULT_YEAR)
    report_parent.add_argument("--organisation", default=DEFAULT_ORGANISATION)
    report_parent.add_argument(
        "--nation-layer", help="a layer file to use instead of the warehouse's"
    )
    for option in fields(ReportOptions):
        kwargs = (
            {"action": "store_true"}
            if option.type is bool
            else {"type": option.type, "default": option.default}
        )
        report_parent.add_argument(f"--{option.name.replace('_', '-')}", **kwargs)

    annual = subparsers.add_parser(
        "annual",
        parents=[report_parent],
        help="write, or finish writing, a year's reports and maps",
    )
    annual.add_argument("--snapshots", help="a folder in which to pin the sources")
    annual.set_defaults(action=_cmd_annual)

    replay = subparsers.add_parser(
        "replay", help="repeat the annual run that pinned a snapshot"
    )
    replay.add_argument("snapshot")
    replay.add_argument("--snapshots", required=True)
    replay.add_argument("--output", required=True)
    replay.set_defaults(action=_cmd_replay)

    drift = subparsers.add_parser(
        "drift",
        parents=[save_parent],
        help="list the labels in which two annual runs differ",
    )
    drift.add_argument("pinned", help="the output folder of the earlier run")
    drift.add_argument("live", help="the output folder of the later run")
    drift.add_argument("--year", type=int, default=DEFAULT_YEAR)
    drift.add_argument(
        "--snapshots",
        help="where both runs pinned their sources, to name the cause of each difference",
    )
    drift.set_defaults(action=_cmd_drift)

    changes = subparsers.add_parser(
        "changes",
        parents=[save_parent],
        help="list the labels whose source rows have changed",
    )
    changes.add_argument(
        "earlier",
        help="a warehouse folder or, with --snapshots, the name of a snapshot",
    )
    changes.add_argument("later", help="another one")
    changes.add_argument("--snapshots")
    changes.set_defaults(action=_cmd_changes)

    statement = subparsers.add_parser(
        "statement",
        parents=[report_parent],
        help="report on the rows of an SQL statement",
    )
    statement.add_argument("dataset")
    statement.add_argument(
        "file", help="the statement, over the warehouse or else over --database"
    )
    statement.add_argument(
        "--kind",
        choices=(POLYGON, LINE),
        help="count shapes of the other kind as unreadable",
    )
    _add_database_arguments(statement, required=False)
    statement.set_defaults(action=_cmd_statement)

    store = subparsers.add_parser(
        "store",
        parents=[source_parent, save_parent],
        help="keep a copy arranged by year and label",
    )
    store.add_argument("--output", required=True)
    store.set_defaults(action=_store)

    import_ = subparsers.add_parser(
        "import", help="bring a layer file into a warehouse folder"
    )
    import_.add_argument("layer", help="the table that the file holds")
    import_.add_argument("file")
    import_.add_argument("--srid", type=int, help="the EPSG code of the file's grid")
    import_.add_argument(
        "--convert",
        action="store_true",
        help="move degrees or Web Mercator to the warehouse's grid",
    )
    import_.add_argument("--output", required=True)
    import_.set_defaults(action=_cmd_import)

    load = subparsers.add_parser(
        "load", help="copy the warehouse's tables out of a database"
    )
    _add_database_arguments(load, required=True)
    load.add_argument(
        "--output",
        required=True,
        help="the warehouse folder to create or bring up to date",
    )
    load.add_argument(
        "--table",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="NAME=RELATION",
        help="where a table is found",
    )
    load.set_defaults(action=_load)

    run = subparsers.add_parser(
        "run",
        parents=[source_parent, settings_parent, save_parent],
        help="run one batch job",
    )
    run.add_argument("job", choices=discover_batch_jobs(), metavar="JOB")
    run.set_defaults(action=_cmd_run)

    stream = subparsers.add_parser(
        "stream",
        parents=[source_parent, settings_parent],
        help="start or resume a streaming job",
    )
    stream.add_argument("job", choices=STREAMING_JOBS)
    stream.add_argument(
        "--landing",
        required=True,
        help="folder with one subfolder of arriving files per table",
    )
    stream.add_argument("--output", required=True)
    stream.add_argument(
        "--every",
        help="keep running and look for new files at this interval, such as '5 minutes'",
    )
    stream.set_defaults(action=_cmd_stream)

    subparsers.add_parser(
        "verify", parents=[source_parent], help="check the tables' columns and labels"
    ).set_defaults(action=_cmd_verify)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for command, jobs in (
            ("run", discover_batch_jobs()),
            ("stream", STREAMING_JOBS),
        ):
            for name, job in jobs.items():
                print(f"{command} {name}: {inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("landtally").setLevel(logging.INFO)
    try:
        arguments.action(get_or_create_session(), arguments)
    except SourceError as error:
        print(f"landtally: {error}", file=sys.stderr)
        return 1
    return 0
