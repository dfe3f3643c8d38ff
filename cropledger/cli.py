"""Import farms' daily workbooks into a store, maintain it and report from it."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from pathlib import Path

from pyspark.sql import SparkSession

from cropledger.execution import cached
from cropledger.functions.stamps import today
from cropledger.jobs import compaction, maintenance
from cropledger.jobs.exporting import export_tables
from cropledger.jobs.importing import ImportOptions, import_drop_folder
from cropledger.jobs.reporting import import_and_report, rebuild_derived_reports
from cropledger.jobs.resending import replace_resent
from cropledger.jobs.sheet_loading import reprocess_quarantined_rows
from cropledger.jobs.takeover import ForeignTable, migrate_tables
from cropledger.layouts import LAYOUTS, with_required_orders
from cropledger.operators.report import (
    daily_report,
    get_report_page,
    compute_report_totals,
)
from cropledger.plans.registry import get_named_queries
from cropledger.session import build_session
from cropledger.sources.catalogues import Catalogues
from cropledger.sources.database import Database
from cropledger.sources.drop_folder import read_drop_folder, watch_drop_folder
from cropledger.sources.folder import TableFolder
from cropledger.sources.store import Store
from cropledger.streaming.imports import start_importing
from cropledger.streaming.polling import start_polling
from cropledger.tables import (
    CATALOGUES,
    FACT_TABLES,
    FARM_SNAPSHOTS,
    HARVEST,
    SNAPSHOTS,
    UPLOADS,
)

Arguments = argparse.Namespace

_COPYABLE_TABLES = {
    table.name: table for table in (*CATALOGUES, UPLOADS, *FACT_TABLES, FARM_SNAPSHOTS)
}


def _load_catalogues(store: Store) -> Catalogues:
    """The store's catalogues. Without them an import would refuse every row and still succeed."""
    version = store.current()
    if missing := [table.name for table in CATALOGUES if not version.folders(table)]:
        raise SystemExit(
            f"{store.root} lacks {', '.join(missing)}; add them with 'copy' first"
        )
    return Catalogues(store)


def _build_import_options(arguments: Arguments) -> ImportOptions:
    layout = LAYOUTS[arguments.layout]
    if arguments.require_orders is not None:
        layout = with_required_orders(layout, arguments.require_orders)
    return ImportOptions(layout, compat=arguments.compat, month_of=arguments.month_of)


def _read_json(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _load_database(spark: SparkSession, settings: str) -> Database:
    return Database(spark, **_read_json(settings))


def _copy(store: Store, arguments: Arguments) -> None:
    """Copy catalogues, or a former system's tables, from a folder or database."""
    if arguments.folder:
        source = TableFolder(store.spark, arguments.folder)
    else:
        source = _load_database(store.spark, arguments.database)
    names = _read_json(arguments.mapping) if arguments.mapping else {}
    mapping = {
        _COPYABLE_TABLES[name]: ForeignTable(**names.get(name, {}))
        for name in arguments.tables
    }
    if lossy := migrate_tables(
        source, store, mapping, arguments.allow_lossy, arguments.replace
    ):
        print(f"Kept the originals of {lossy} changed values in lossy_values.")


def _import(store: Store, arguments: Arguments) -> None:
    """Load the new workbooks of a drop folder."""
    catalogues = _load_catalogues(store)
    options = _build_import_options(arguments)
    if arguments.with_reports:
        files = read_drop_folder(store.spark, arguments.drop_folder)
        file_count = import_and_report(files, store, catalogues, options)
    else:
        file_count = import_drop_folder(
            arguments.drop_folder, store, catalogues, options
        )
    print(f"Loaded {file_count} workbooks.")


def _watch(store: Store, arguments: Arguments) -> None:
    """Poll a drop folder, whose files may change, and load what is new."""
    catalogues = _load_catalogues(store)
    options = _build_import_options(arguments)
    timing = arguments.interval, arguments.with_reports, arguments.reader_hours
    start_polling(
        arguments.drop_folder, store, catalogues, options, *timing
    ).awaitTermination()


def _stream(store: Store, arguments: Arguments) -> None:
    """Load workbooks that land complete, oldest first and a bounded number at a time."""
    files = watch_drop_folder(
        store.spark, arguments.drop_folder, arguments.files_per_batch
    )
    catalogues = _load_catalogues(store)
    options = _build_import_options(arguments)
    start_importing(
        files, store, catalogues, options, arguments.interval, arguments.with_reports
    ).awaitTermination()


def _replace_resent(store: Store, arguments: Arguments) -> None:
    """Replace the uploads whose file was sent again under the same name."""
    files = read_drop_folder(store.spark, arguments.drop_folder)
    file_count = replace_resent(
        files, store, _load_catalogues(store), _build_import_options(arguments)
    )
    print(f"Replaced {file_count} workbooks.")


def _report(store: Store, arguments: Arguments) -> None:
    """Print the totals and one page of a day's product report."""
    version = store.current()
    day = arguments.day or today(arguments.zone)
    snapshots = SNAPSHOTS if arguments.derived_snapshots else FARM_SNAPSHOTS
    report = daily_report(
        version.read_facts(HARVEST, [day.isoformat()]),
        version.read(snapshots, [day.isoformat()]),
        _load_catalogues(store),
        day,
        arguments.farm,
        arguments.category,
        keep_partial=arguments.keep_partial,
    )
    with cached(report):
        compute_report_totals(report).show(truncate=False)
        get_report_page(report, arguments.page).show(truncate=False)


def _rebuild_reports(store: Store, arguments: Arguments) -> None:
    """Store the reports of all days, or replace those of some."""
    snapshots = SNAPSHOTS if arguments.derived_snapshots else FARM_SNAPSHOTS
    rebuild_derived_reports(store, _load_catalogues(store), arguments.days, snapshots)


def _release(store: Store, arguments: Arguments) -> None:
    """Load the quarantined rows whose products the catalogues now have."""
    row_count = reprocess_quarantined_rows(
        store, _load_catalogues(store), LAYOUTS[arguments.layout]
    )
    print(f"Released {row_count} rows.")


def _backfill_harvest_dates(store: Store, _: Arguments) -> None:
    """Date every stored picking line by its report."""
    maintenance.backfill_harvest_dates(store)


def _refresh_forecast_names(store: Store, _: Arguments) -> None:
    """Bring the names on stored forecasts up to date with the catalogues."""
    maintenance.refresh_forecast_names(store, _load_catalogues(store)).groupBy(
        "outcome"
    ).count().show()


def _compact(store: Store, arguments: Arguments) -> None:
    """Merge the small files that frequent imports leave."""
    compaction.compact(store, arguments.set_orphans_aside)


def _restore_orphans(store: Store, _: Arguments) -> None:
    """Bring back the facts set aside whose upload is now in the ledger."""
    compaction.restore_orphans(store)


def _unused(store: Store, arguments: Arguments) -> None:
    """Print the folders that no reader needs; they may be deleted while no job is writing."""
    for folder in store.unlisted_folders(arguments.reader_hours):
        print(folder)


def _export(store: Store, arguments: Arguments) -> None:
    """Append the ledger and facts to a relational database."""
    export_tables(store.current(), _load_database(store.spark, arguments.database))


def _query(spark: SparkSession, arguments: Arguments) -> None:
    """Run a named query on a folder of Parquet tables."""
    result = get_named_queries()[arguments.name](spark, arguments.folder)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=False)


def _add_workbook_options(command: argparse.ArgumentParser) -> argparse.ArgumentParser:
    command.add_argument("drop_folder")
    command.add_argument("--layout", choices=LAYOUTS, default="v3")
    command.add_argument(
        "--compat", action="store_true", help="reproduce legacy accidents"
    )
    command.add_argument("--require-orders", type=int, nargs="*", metavar="TAG")
    command.add_argument("--month-of", type=date.fromisoformat, metavar="DATE")
    return command


def _add_snapshot_option(command: argparse.ArgumentParser) -> argparse.ArgumentParser:
    command.add_argument(
        "--derived-snapshots",
        action="store_true",
        help="take stock figures from the loaded sheets, not from farm_snapshots",
    )
    return command


def _add_reader_option(command: argparse.ArgumentParser) -> argparse.ArgumentParser:
    command.add_argument(
        "--reader-hours",
        type=lambda hours: timedelta(hours=float(hours)),
        default=compaction.READER_GRACE_PERIOD,
        help="how long readers may go on using replaced files; default: 24",
    )
    return command


def build_parser() -> argparse.ArgumentParser:
    """The commands and their options."""
    parser = argparse.ArgumentParser(prog="cropledger", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    settings_help = (
        "JSON file with the url and optional properties, schema and connections"
    )

    def on_store(action: Callable[[Store, Arguments], None]) -> argparse.ArgumentParser:
        name = action.__name__.strip("_").replace("_", "-")
        command = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        command.add_argument("store")
        command.set_defaults(
            run=lambda spark, given: action(Store(spark, given.store), given)
        )
        return command

    copy = on_store(_copy)
    copy.add_argument("tables", nargs="+", choices=_COPYABLE_TABLES)
    origin = copy.add_mutually_exclusive_group(required=True)
    origin.add_argument("--folder", help="folder with a <table>.parquet for each table")
    origin.add_argument("--database", help=settings_help)
    copy.add_argument(
        "--mapping",
        help="JSON file with each table's name, columns, absent, ignored and partition_column",
    )
    copy.add_argument(
        "--allow-lossy", action="store_true", help="truncate what does not fit"
    )
    copy.add_argument(
        "--replace", action="store_true", help="drop rows that the source lacks"
    )

    load = _add_workbook_options(on_store(_import))
    watch = _add_reader_option(_add_workbook_options(on_store(_watch)))
    stream = _add_workbook_options(on_store(_stream))
    for command in (load, watch, stream):
        command.add_argument(
            "--with-reports", action="store_true", help="derive reports as well"
        )
    for command in (watch, stream):
        command.add_argument(
            "--interval", help="such as '5 minutes'; default: stop once caught up"
        )
    stream.add_argument("--files-per-batch", type=int)

    _add_workbook_options(on_store(_replace_resent))

    report = _add_snapshot_option(on_store(_report))
    report.add_argument("--day", type=date.fromisoformat, help="default: today")
    report.add_argument(
        "--zone", default="UTC", help="time zone of today, such as Asia/Shanghai"
    )
    report.add_argument("--farm", type=int, help="number on the farm menu")
    report.add_argument("--category", type=int, help="number on the category menu")
    report.add_argument("--page", type=int)
    report.add_argument(
        "--keep-partial", action="store_true", help="count missing figures as 0"
    )

    rebuild = _add_snapshot_option(on_store(_rebuild_reports))
    rebuild.add_argument("--days", type=date.fromisoformat, nargs="+")

    on_store(_release).add_argument("--layout", choices=LAYOUTS, default="v3")
    on_store(_backfill_harvest_dates)
    on_store(_refresh_forecast_names)
    on_store(_compact).add_argument(
        "--set-orphans-aside",
        action="store_true",
        help="move facts without a ledger entry away",
    )
    on_store(_restore_orphans)
    _add_reader_option(on_store(_unused))
    on_store(_export).add_argument("database", help=settings_help)

    query = commands.add_parser(
        "query",
        help=_query.__doc__,
        epilog="\n".join(
            f"{name}: {run.__doc__}" for name, run in get_named_queries().items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query.add_argument("name", choices=get_named_queries(), metavar="name")
    query.add_argument("folder")
    query.add_argument(
        "--output", help="new folder for the whole result; default: show a preview"
    )
    query.set_defaults(run=_query)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cropledger").setLevel(logging.INFO)
    arguments.run(build_session(), arguments)
