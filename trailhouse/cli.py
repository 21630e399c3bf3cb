"""Command-line interface to refresh and query a lake, or run a query on a dataset folder."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from trailhouse.catalog import QUERIES
from trailhouse.plans import incremental, refresh, run_log
from trailhouse.plans.lake import Lake
from trailhouse.plans.sports import read_categories
from trailhouse.reporting import Reporting
from trailhouse.semantic import model
from trailhouse.semantic.fields import FIELDS, GRAINS
from trailhouse.semantic.measures import MEASURES
from trailhouse.semantic.star import PublishedStar
from trailhouse.session import build_session, settings
from trailhouse.sources.dataset import REPORTING_DATE_SETTING, Dataset
from trailhouse.streaming.activities import (
    ActivityUpsert,
    HourlyIngestionStats,
    WeeklyTotals,
)
from trailhouse.streaming.files import FileIngestion
from trailhouse.streaming.gears import GearReconciliation, ServiceAlerts, WearStates

_MAX_DISPLAY_ROWS = 50
_STREAMS = {
    job.name: job
    for job in (
        FileIngestion,
        ActivityUpsert,
        WeeklyTotals,
        HourlyIngestionStats,
        WearStates,
        ServiceAlerts,
        GearReconciliation,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("trailhouse").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        raise SystemExit(f"trailhouse: {error}") from error


def _list(_: argparse.Namespace) -> None:
    """List the queries, measures and fields."""
    for name, query in QUERIES.items():
        print(f"{name:32} {inspect.getdoc(query).splitlines()[0]}")
    print(
        "\nmeasures:",
        ", ".join(f"{name} ({measure.unit})" for name, measure in MEASURES.items()),
    )
    print(
        "\nfields:",
        ", ".join(name for name, field in FIELDS.items() if field.is_visible),
    )


def _describe(arguments: argparse.Namespace) -> None:
    """Show a query's documentation."""
    print(inspect.getdoc(_get_query(arguments.query)))


def _run(arguments: argparse.Namespace) -> None:
    """Run a query on a dataset folder."""
    query = _get_query(arguments.query)
    spark = _get_session()
    with settings(
        spark, {REPORTING_DATE_SETTING: arguments.as_of} if arguments.as_of else {}
    ):
        _write_or_show(query(spark, arguments.dataset), arguments.output)


def _refresh(arguments: argparse.Namespace) -> None:
    """Ingest a delivery and rebuild the lake's silver and gold tables."""
    lake = _open_lake(arguments)
    refresh.refresh(
        lake,
        _reporting(arguments),
        _read_delivery(lake.spark, arguments.delivery),
        arguments.graph,
    )
    refresh.table_counts(lake).show(truncate=False)


def _resume(arguments: argparse.Namespace) -> None:
    """Resume the lake's latest refresh after an interruption."""
    lake = _open_lake(arguments)
    refresh.resume(lake, _read_delivery(lake.spark, arguments.delivery))
    refresh.table_counts(lake).show(truncate=False)


def _status(arguments: argparse.Namespace) -> None:
    """Show the lake's refresh outcomes and the steps of the latest run."""
    lake = _open_lake(arguments)
    steps = (
        run_log.Run.last(lake).steps().orderBy("log_no").drop("log_no", "graph_name")
    )
    run_log.read_outcomes(lake).orderBy("run_id", ascending=False).show(truncate=False)
    steps.show(_MAX_DISPLAY_ROWS, truncate=60)


def _roll_over(arguments: argparse.Namespace) -> None:
    """Close a month without rebuilding the activity fact table."""
    updated_activities = incremental.roll_over(
        _open_lake(arguments), arguments.from_month, arguments.to_month
    )
    print(f"{updated_activities.count()} activities changed their snapshot")


def _stream(arguments: argparse.Namespace) -> None:
    """Run a streaming job on all pending input and show its output table."""
    lake = Lake(_get_session(), arguments.lake, arguments.feeds)
    job_cls = _STREAMS[arguments.name]
    job = (
        WeeklyTotals(lake, read_categories(lake), _reporting(arguments))
        if job_cls is WeeklyTotals
        else job_cls(lake)
    )
    job.catch_up(arguments.files_per_batch)
    _write_or_show(job.read(), arguments.output)


def _measure(arguments: argparse.Namespace) -> None:
    """Compute measures on the lake's published star schema."""
    star = PublishedStar(_open_lake(arguments))
    request = {
        "measures": arguments.measures,
        "by": arguments.by,
        "where": dict(arguments.where),
    }
    if arguments.grain:
        result = model.aggregate_by_period(star, grain=arguments.grain, **request)
    elif arguments.top:
        result = model.top(star, k=arguments.top, **request)
    else:
        result = model.query(star, include_empty=arguments.include_empty, **request)
        result = result.orderBy(*result.columns)
    _write_or_show(result, arguments.output)


def _sql(arguments: argparse.Namespace) -> None:
    """Run Spark SQL on the lake's silver and gold tables."""
    lake = _open_lake(arguments)
    lake.register_views()
    _write_or_show(lake.spark.sql(arguments.statement), arguments.output)


def _superseded(arguments: argparse.Namespace) -> None:
    """List the folders of old table versions, which are safe to delete when no job is running."""
    for folder in _open_lake(arguments).superseded_folders():
        print(folder)


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _open_lake(arguments: argparse.Namespace) -> Lake:
    return Lake(_get_session(), arguments.lake, database=arguments.database)


def _reporting(arguments: argparse.Namespace) -> Reporting:
    return Reporting(arguments.as_of, *arguments.calendar)


def _get_query(name: str) -> Callable[..., DataFrame]:
    if name not in QUERIES:
        raise ValueError(f"unknown query {name!r}; the list command names them all")
    return QUERIES[name]


def _read_delivery(spark: SparkSession, folder: str | None) -> refresh.Delivery | None:
    if folder is None:
        return None
    dataset = Dataset(spark, folder)
    tables = {
        field.name: dataset[field.name]
        for field in fields(refresh.Delivery)
        if field.name in dataset
    }
    if not tables:
        raise FileNotFoundError(f"{folder} holds no table that can be landed")
    return refresh.Delivery(**tables)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _parse_filter(text: str) -> tuple[str, object]:
    """Parse ``field=value``, decoding the value as JSON and falling back to a plain string."""
    field, _, value = text.partition("=")
    try:
        return field, json.loads(value)
    except json.JSONDecodeError:
        return field, value


def _build_parser() -> argparse.ArgumentParser:
    lake_opts, delivery_opts, date_opts, output_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    lake_opts.add_argument("lake", help="the lake's root folder")
    lake_opts.add_argument(
        "--database",
        help="keep the star's tables readable by name in this database of the catalog",
    )
    delivery_opts.add_argument(
        "--delivery", help="a dataset folder with the tables to land"
    )
    date_opts.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="the reporting date",
    )
    date_opts.add_argument(
        "--calendar",
        nargs=2,
        type=date.fromisoformat,
        default=(),
        metavar=("FIRST", "LAST"),
    )
    output_opts.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )

    parser = argparse.ArgumentParser(prog="trailhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("list", _list)
    add_command("describe", _describe).add_argument("query")

    run_parser = add_command("run", _run, output_opts)
    run_parser.add_argument("query")
    run_parser.add_argument(
        "dataset", help="a folder with one <table>.parquet per source table"
    )
    run_parser.add_argument(
        "--as-of", type=date.fromisoformat, help="the reporting date"
    )

    add_command("refresh", _refresh, lake_opts, delivery_opts, date_opts).add_argument(
        "--graph", choices=refresh.GRAPHS, default="daily"
    )
    add_command("resume", _resume, lake_opts, delivery_opts)
    add_command("status", _status, lake_opts)

    rollover_parser = add_command("roll-over", _roll_over, lake_opts)
    rollover_parser.add_argument(
        "from_month", type=int, help="the month that the fact stands at, as yyyyMM"
    )
    rollover_parser.add_argument("to_month", type=int, help="the new reporting month")

    stream_parser = add_command("stream", _stream, lake_opts, date_opts, output_opts)
    stream_parser.add_argument("name", choices=_STREAMS)
    stream_parser.add_argument(
        "--feeds",
        help="the dataset folder in which records arrive, if not the lake's own",
    )
    stream_parser.add_argument("--files-per-batch", type=int)

    measure_parser = add_command("measure", _measure, lake_opts, output_opts)
    measure_parser.add_argument("measures", nargs="+")
    measure_parser.add_argument("--by", nargs="+", default=[], metavar="FIELD")
    measure_parser.add_argument(
        "--where", nargs="+", type=_parse_filter, default=[], metavar="FIELD=VALUE"
    )
    layout_group = measure_parser.add_mutually_exclusive_group()
    layout_group.add_argument(
        "--grain", choices=GRAINS, help="show a trend by this period"
    )
    layout_group.add_argument(
        "--top",
        type=int,
        help="show only so many groups, best first by the first measure",
    )
    layout_group.add_argument(
        "--include-empty", action="store_true", help="also show members without facts"
    )

    add_command("sql", _sql, lake_opts, output_opts).add_argument("statement")
    add_command("superseded", _superseded, lake_opts)
    return parser
