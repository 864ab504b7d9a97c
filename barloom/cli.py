"""Command-line interface. Each command is a function whose docstring is used as its help text."""

import inspect
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

import barloom
from barloom import ArchiveRequest, BarStore, model
from barloom.ingest import logs
from barloom.ingest.admission import CONFLICT_POLICIES
from barloom.jobs import discover_queries
from barloom.maintenance.compaction import file_census
from barloom.operators.bundles import read_bundles
from barloom.plans.parquet import write_parquet
from barloom.store.partitions import read_bars

Command = Callable[[SparkSession, Namespace], DataFrame | str]

_TABLES = {
    "catalog": BarStore.catalog,
    "splits": BarStore.splits,
    "dividends": BarStore.dividends,
    "contract_dates": BarStore.contract_dates,
    "listings": BarStore.ticker_listing,
    "outcomes": logs.archive_outcomes,
    "conflicts": logs.conflicts,
    "damaged_lines": logs.damaged_lines,
    "catalog_faults": barloom.catalog_faults,
    "digests": BarStore.month_digests,
    "files": file_census,
    "quarantine": barloom.quarantine,
    "superseded": barloom.superseded_copies,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit status 1 if the input is rejected or a file is missing."""
    options = _build_parser().parse_args(argv)
    if options.command is None:
        for name, query in discover_queries().items():
            print(f"{name:30}{_get_docstring_summary(query)}")
        return 0

    spark_conf = {"spark.ui.enabled": "false", **dict(options.conf)}
    spark = SparkSession.builder.appName("barloom").config(map=spark_conf).getOrCreate()
    try:
        result = options.command(spark, options)
    except (barloom.RefusedError, FileNotFoundError) as error:
        print(f"{type(error).__name__}: {error}", file=sys.stderr)
        return 1

    if isinstance(result, str):
        print(result)
    elif options.output:
        write_parquet(result, options.output)
    else:
        result.show(options.rows, truncate=False)
    return 0


def _run(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a built-in job on a directory of Parquet tables."""
    return discover_queries()[options.job](spark, options.data_dir)


def _import(spark: SparkSession, options: Namespace) -> DataFrame:
    """Import existing Parquet bars, partitioned or unpartitioned, into a store."""
    store = BarStore(spark, options.store, by_period=options.by_period)
    store.import_bars(read_bars(spark, options.bars))
    return store.catalog()


def _file(spark: SparkSession, options: Namespace) -> str:
    """Ingest one zip archive, given the request parameters that describe it."""
    request_args = {
        field.name: getattr(options, field.name) for field in fields(ArchiveRequest)
    }
    store = BarStore(spark, options.store)
    request = ArchiveRequest(**request_args)
    result = barloom.file_archive(store, options.zip, request, options.on_conflict)
    return f"filed {result.rows} bars of {result.tickers} tickers"


def _ingest(spark: SparkSession, options: Namespace) -> DataFrame:
    """Ingest the unprocessed zip archives in a landing directory."""
    store = BarStore(spark, options.store)
    unprocessed = logs.get_unprocessed_archives(
        store, barloom.landed_zips(spark.read, options.landing)
    )
    return barloom.file_archives(store, unprocessed).drop("position")


def _sweep(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run or resume a sweep: ingest the landed bars and side tables specified by JSON bundles."""
    store = BarStore(spark, options.store)
    result = barloom.sweep_bundles(
        store,
        read_bundles(spark, options.bundles),
        barloom.landed_zips(spark.read, options.landing),
        barloom.landed_metafiles(spark, options.landing),
        options.name,
        stop_at_refusal=options.stop_at_refusal,
    )
    if result.stopped:
        raise barloom.RefusedError(
            "see the outcomes table, then run this again to go on"
        )
    result.require_side_tables()
    return logs.archive_outcomes(store)


def _load(spark: SparkSession, options: Namespace) -> str:
    """Overwrite one asset type's listing or other side table from a vendor file."""
    store = BarStore(spark, options.store)
    if options.kind == "listing":
        count = barloom.load_listing_file(store, options.file, options.asset_type)
    else:
        count = barloom.load_metafile(
            store, options.file, options.asset_type, options.kind
        )
    return f"loaded {count} rows"


def _read(spark: SparkSession, options: Namespace) -> DataFrame:
    """Read bars from a store."""
    filters = {
        name: getattr(options, name)
        for name in (*model.SERIES_KEYS, "start", "end", "hours")
    }
    return BarStore(spark, options.store).bars(**filters)


def _show(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show a store's catalog, digests or files, a side table or a log."""
    return _TABLES[options.table](BarStore(spark, options.store))


def _recover(spark: SparkSession, options: Namespace) -> DataFrame:
    """Repair a store after an interrupted commit."""
    return barloom.recover(BarStore(spark, options.store))


def _refresh(spark: SparkSession, options: Namespace) -> DataFrame:
    """Refresh a store of split- and dividend-adjusted bars from its unadjusted source."""
    return barloom.refresh_adjusted(
        BarStore(spark, options.source), BarStore(spark, options.store)
    )


def _compact(spark: SparkSession, options: Namespace) -> DataFrame:
    """Compact the small files created by appends to a store."""
    return barloom.compact(BarStore(spark, options.store))


def _sync(spark: SparkSession, options: Namespace) -> DataFrame:
    """Sync changed months and side tables from a primary store to its replica."""
    primary = BarStore(spark, options.primary)
    if options.dry_run:
        return barloom.changed_months(primary, BarStore(spark, options.store))
    replica = BarStore(spark, options.store, by_period=options.by_period)
    synced_months = barloom.sync_replica(primary, replica)
    barloom.sync_side_tables(primary, replica)
    return synced_months


def _scrub(spark: SparkSession, options: Namespace) -> DataFrame:
    """List months whose bars differ from what was committed, and restore them if given a backup."""
    store = BarStore(spark, options.store)
    if options.restore_from is None:
        return barloom.damaged_months(store)
    return barloom.restore(store, BarStore(spark, options.restore_from))


def _clean(spark: SparkSession, options: Namespace) -> DataFrame:
    """Publish a source store's valid bars to a new store, and count the quarantined bars."""
    clean_store = BarStore(spark, options.store)
    barloom.publish_clean(BarStore(spark, options.source).bars(), clean_store)
    return barloom.quarantine(clean_store).groupBy("verdict").count()


def _peek(spark: SparkSession, options: Namespace) -> DataFrame:
    """Read bars directly from the zip archives in a landing directory, without ingesting them."""
    return barloom.scan_archives(
        spark, options.landing, options.where, skip_damage=options.skip_damage
    )


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> ArgumentParser:
    common_parser = ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--output", help="write a resulting table to this new Parquet folder"
    )
    common_parser.add_argument(
        "--rows", type=int, default=20, help="rows to print without --output"
    )
    common_parser.add_argument(
        "--conf",
        type=_parse_key_value,
        action="append",
        default=[],
        help="a Spark setting, as KEY=VALUE",
    )
    parser = ArgumentParser(prog="barloom", description=barloom.__doc__)
    subparsers = parser.add_subparsers(metavar="command", required=True)
    subparsers.add_parser("jobs", help="List the ready-made jobs.").set_defaults(
        command=None
    )

    def add_command(
        name: str, command: Command, *positional_args: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_get_docstring_summary(command), parents=[common_parser]
        )
        subparser.set_defaults(command=command)
        for argument in positional_args:
            subparser.add_argument(argument)
        return subparser

    run_parser = add_command("run", _run)
    run_parser.add_argument("job", choices=discover_queries(), metavar="job")
    run_parser.add_argument("data_dir")

    sync_parser = add_command("sync", _sync, "store", "primary")
    sync_parser.add_argument(
        "--dry-run", action="store_true", help="only name the months that differ"
    )
    for command_parser in (
        add_command("import", _import, "store", "bars"),
        sync_parser,
    ):
        command_parser.add_argument(
            "--by-period",
            action="store_true",
            help="give a new store folders by month or year",
        )

    file_parser = add_command("file", _file, "store", "zip")
    file_parser.add_argument("--asset-type", choices=model.ASSET_TYPES, required=True)
    file_parser.add_argument("--timeframe", choices=model.TIMEFRAMES, required=True)
    file_parser.add_argument(
        "--adjustment", choices=model.ADJUSTMENTS, default="UNADJUSTED"
    )
    file_parser.add_argument("--kind", choices=model.ARCHIVE_KINDS, default="bars")
    file_parser.add_argument("--period", choices=model.PERIODS, default="full")
    file_parser.add_argument(
        "--ticker-range", help="the first letter of a full stock or ETF archive"
    )
    file_parser.add_argument(
        "--selector", help="which delisted archive, or which half of the contracts"
    )
    file_parser.add_argument(
        "--on-conflict", choices=CONFLICT_POLICIES, default="refuse"
    )

    add_command("ingest", _ingest, "store", "landing")

    sweep_parser = add_command("sweep", _sweep, "store", "landing", "bundles")
    sweep_parser.add_argument(
        "--name", required=True, help="a new name starts, a known one resumes"
    )
    sweep_parser.add_argument("--stop-at-refusal", action="store_true")

    load_parser = add_command("load", _load, "store", "file")
    load_parser.add_argument("--asset-type", choices=model.ASSET_TYPES, required=True)
    load_parser.add_argument(
        "--kind", choices=("listing", *model.METAFILE_KINDS), required=True
    )

    read_parser = add_command("read", _read, "store")
    read_parser.add_argument("--asset-type", choices=model.ASSET_TYPES)
    read_parser.add_argument("--adjustment", choices=model.ADJUSTMENTS)
    read_parser.add_argument("--timeframe", choices=model.TIMEFRAMES)
    read_parser.add_argument("--ticker", nargs="+")
    read_parser.add_argument("--start", type=date.fromisoformat)
    read_parser.add_argument("--end", type=date.fromisoformat)
    read_parser.add_argument("--hours", choices=model.TRADING_HOURS, default="all")

    peek_parser = add_command("peek", _peek, "landing")
    peek_parser.add_argument(
        "--where", default="true", help="an SQL condition, such as \"ticker = 'AA'\""
    )
    peek_parser.add_argument("--skip-damage", action="store_true")

    add_command("show", _show, "store").add_argument("table", choices=_TABLES)
    add_command("recover", _recover, "store")
    add_command("scrub", _scrub, "store").add_argument(
        "--restore-from", help="a replica of the store"
    )
    add_command("compact", _compact, "store")
    add_command("clean", _clean, "store", "source")
    add_command("refresh", _refresh, "store", "source")
    return parser
