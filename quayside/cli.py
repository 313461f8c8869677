"""Run Quayside's jobs and reports from the command line."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from quayside import queries
from quayside.errors import (
    ColumnMismatchError,
    DataQualityError,
    MissingTableError,
    NetworkChangedError,
)
from quayside.plans import incremental, ingestion, refresh, reports
from quayside.plans.model import LiveModel
from quayside.session import build_session
from quayside.sources.inputs import read_announcements, read_bronze, read_deliveries
from quayside.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code: 0 on success, 1 on a data error."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quayside").setLevel(logging.INFO)
    try:
        args.run(args)
    except (
        ColumnMismatchError,
        DataQualityError,
        MissingTableError,
        NetworkChangedError,
    ) as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    warehouse_options = argparse.ArgumentParser(add_help=False)
    warehouse_options.add_argument(
        "--warehouse", required=True, help="root folder of the stored tables"
    )
    warehouse_options.add_argument(
        "--name", help="prefix of the warehouse's catalog databases"
    )
    quality_options = argparse.ArgumentParser(add_help=False)
    quality_options.add_argument(
        "--strict",
        action="store_true",
        help="stop on fatal findings instead of reporting them",
    )

    parser = argparse.ArgumentParser(prog="quayside", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    refresh_parser = add_command(
        "refresh", _refresh, warehouse_options, quality_options
    )
    refresh_parser.add_argument(
        "--bronze",
        help="folder of the seven <table>.parquet inputs; default: the warehouse's own",
    )
    scope_group = refresh_parser.add_mutually_exclusive_group()
    scope_group.add_argument(
        "--resume",
        action="store_true",
        help="keep the stages that a stopped run finished",
    )
    scope_group.add_argument(
        "--stage",
        choices=refresh.STAGE_NAMES,
        help="run only this stage; `views` publishes",
    )

    deliver_parser = add_command(
        "deliver", _deliver, warehouse_options, quality_options
    )
    deliver_parser.add_argument(
        "folder", help="holds landing_files.parquet and expected_files.parquet"
    )
    add_command(
        "load-workbooks", _load_workbooks, warehouse_options, quality_options
    ).add_argument("folder", help="holds xlsx files")
    add_command("load-csv", _load_csv, warehouse_options, quality_options).add_argument(
        "folder", help="holds CSV files, at any depth"
    )
    add_command("load-parquet", _load_parquet, warehouse_options).add_argument(
        "folder", help="holds orders under the sheet's headers"
    )
    add_command("merge", _merge, warehouse_options).add_argument(
        "folder", help="holds the new orders and the unchanged network"
    )
    add_command("merge-network", _merge_network, warehouse_options).add_argument(
        "folder", help="holds new rows of the network tables"
    )
    add_command("old-runs", _old_runs, warehouse_options)

    add_command("list", _list)
    report_parser = add_command("report", _report)
    report_parser.add_argument(
        "query",
        choices=sorted(_discover_queries()),
        metavar="QUERY",
        help="a name that `list` shows",
    )
    source_group = report_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "folder", nargs="?", help="holds the input tables as <table>.parquet"
    )
    source_group.add_argument(
        "--warehouse",
        help=f"answer from its stored tables; for {', '.join(reports.REPORTS)}",
    )
    report_parser.add_argument(
        "--name", help="prefix of the warehouse's catalog databases"
    )
    report_parser.add_argument(
        "--limit", type=int, help="with --warehouse: the rows of a top list"
    )
    report_parser.add_argument(
        "--port", help="with --warehouse: the destination to drill into"
    )
    report_parser.add_argument(
        "--watched",
        nargs="+",
        metavar="PLANT",
        help="with --warehouse: the plants to mark",
    )
    report_parser.add_argument(
        "--output",
        help="new folder to write the result to as Parquet; default: print its first rows",
    )
    return parser


def _refresh(args: argparse.Namespace) -> None:
    """Rebuild the warehouse from the bronze tables."""
    warehouse = _get_warehouse(args)
    bronze = (
        read_bronze(warehouse.spark, args.bronze)
        if args.bronze
        else ingestion.read_stored_bronze(warehouse)
    )
    if args.stage:
        refresh.run_stage(args.stage, bronze, warehouse, strict=args.strict)
    else:
        refresh.refresh(bronze, warehouse, strict=args.strict, resume=args.resume)


def _deliver(args: argparse.Namespace) -> None:
    """Land delivered files, load them and rebuild the warehouse."""
    spark = _get_session()
    deliveries = read_deliveries(spark, args.folder)
    expected_files = read_announcements(spark, args.folder)
    refresh.refresh_from_workbooks(
        deliveries, expected_files, _get_warehouse(args), strict=args.strict
    )


def _load_workbooks(args: argparse.Namespace) -> None:
    """Overwrite the bronze tables with the workbooks in a folder."""
    ingestion.load_workbooks(args.folder, _get_warehouse(args), strict=args.strict)


def _load_csv(args: argparse.Namespace) -> None:
    """Overwrite the bronze orders with the CSV exports in a folder."""
    ingestion.load_csv_exports(args.folder, _get_warehouse(args), strict=args.strict)


def _load_parquet(args: argparse.Namespace) -> None:
    """Overwrite the bronze orders with the Parquet extracts in a folder."""
    ingestion.load_extracts(args.folder, _get_warehouse(args))


def _merge(args: argparse.Namespace) -> None:
    """Upsert new and corrected orders into the daily tables, and reassign only the affected dates."""
    model = LiveModel.over(_get_session(), args.folder)
    warehouse = _get_warehouse(args)
    job = (
        incremental.merge_orders
        if incremental.is_loaded(warehouse)
        else incremental.load_orders
    )
    job(model.silver_orders, model.network, warehouse)


def _merge_network(args: argparse.Namespace) -> None:
    """Merge new tariffs, links, costs and capacities into the daily tables, and reassign all orders if needed."""
    incremental.merge_network(
        read_bronze(_get_session(), args.folder), _get_warehouse(args)
    )


def _old_runs(args: argparse.Namespace) -> None:
    """List run folders that no published table references."""
    for folder in _get_warehouse(args).unpublished_runs():
        print(folder)


def _list(_: argparse.Namespace) -> None:
    """List the queries available to `report`, with their descriptions."""
    for name, query in sorted(_discover_queries().items()):
        print(f"{name:34}{inspect.getdoc(query)}")


def _report(args: argparse.Namespace) -> None:
    """Run one query against the input tables or the tables published by a refresh."""
    parameters = {
        name: value
        for name in ("limit", "port", "watched")
        if (value := getattr(args, name)) is not None
    }
    if args.warehouse:
        result = reports.stored_report(args.query, _get_warehouse(args), **parameters)
    else:
        result = _discover_queries()[args.query](
            _get_session(), args.folder, **parameters
        )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(50, truncate=False)


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _get_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(_get_session(), args.warehouse, args.name)


def _discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    modules = pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        if not module.ispkg
        and function.__module__ == module.name
        and not name.startswith("_")
    }
