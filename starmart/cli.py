"""Command-line interface. Every command runs once and exits, so any scheduler can call it."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from starmart.catalog import QUERIES
from starmart.errors import NoMonthError, StarmartError
from starmart.functions.periods import period_of_date
from starmart.jobs.backfill import MONTHS_PER_BATCH, StarArchive, backfill
from starmart.jobs.daily import run_daily_refresh
from starmart.jobs.preview import preview_refresh
from starmart.quality.reconciliation import reconcile, require_reconciled
from starmart.reports.bundle import refresh_reports
from starmart.schema import NULL_TOKENS, PERIOD, WIDE_NULL_TOKENS
from starmart.session import get_session, size_tasks
from starmart.sinks.compaction import ROWS_PER_FILE, compact
from starmart.sinks.partitioned import PartitionedTable
from starmart.sinks.versions import VersionedWarehouse
from starmart.sinks.warehouse import (
    CatalogWarehouse,
    ConnectorWarehouse,
    FolderWarehouse,
    Warehouse,
)
from starmart.sources.landing import find_latest_month, read_landing
from starmart.sources.lookup import (
    audit_zone_lookup,
    read_zone_lookup,
    require_unique_ids,
)
from starmart.sources.tables import write_data_folder
from starmart.storage import temporary_outputs
from starmart.streaming.arrivals import read_arrivals
from starmart.streaming.dedup import DeduplicatedTable
from starmart.streaming.intake import ScreenedTrips
from starmart.streaming.refresh import refresh_from_arrivals
from starmart.streaming.summaries import (
    BoroughRevenue,
    PickupSessions,
    DimensionMembers,
    HourlyDemand,
)

log = logging.getLogger("starmart")

_STREAMING_TABLES = {
    "unique-records": DeduplicatedTable,
    "hourly-demand": HourlyDemand,
    "dimension-members": DimensionMembers,
    "borough-revenue": BoroughRevenue,
    "busy-spells": PickupSessions,
}

_PATH_ARGUMENT_HELP = {
    "source": "landing folder of monthly trip files",
    "inbox": "folder in which trip files arrive",
    "lookup": "zone lookup, a CSV file",
    "target": "where the tables are kept",
    "data": "folder of <table>.parquet files",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return 0 on success, or 1 if the job rejected its input or target."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        arguments.run(arguments)
    except StarmartError as error:
        log.error("%s", error)
        return 1
    return 0


def _refresh(arguments: argparse.Namespace) -> None:
    """Overwrite the six star schema tables with the latest month's data."""
    target = _create_warehouse(_session_for_month(arguments), arguments)
    options = {
        "skip_unchanged": arguments.skip_unchanged,
        "null_tokens": _get_null_tokens(arguments),
    }
    if not run_daily_refresh(
        arguments.source, arguments.lookup, target, arguments.as_of, **options
    ):
        raise NoMonthError(f"Nothing was published for {arguments.as_of}")


def _preview(arguments: argparse.Namespace) -> None:
    """Dry-run a refresh, showing the trips and dimension members it would add or remove."""
    target = _create_warehouse(_session_for_month(arguments), arguments)
    inputs = arguments.source, arguments.lookup
    with temporary_outputs(target.spark):
        changes = preview_refresh(
            *inputs, target, arguments.as_of, _get_null_tokens(arguments)
        )
        _write_or_show(changes, arguments)


def _list_versions(arguments: argparse.Namespace) -> None:
    """List the versions retained in a warehouse folder."""
    target = VersionedWarehouse(get_session(), arguments.target)
    for version, period, is_current in target.versions():
        print(version, period, *["current"] * is_current)


def _roll_back(arguments: argparse.Namespace) -> None:
    """Roll back to a retained version, by default the previous one."""
    version = VersionedWarehouse(get_session(), arguments.target).roll_back(
        arguments.to
    )
    log.info("Version %d is current", version)


def _watch(arguments: argparse.Namespace) -> None:
    """Ingest pending files and publish the latest month if it has changed."""
    spark = get_session(arguments.inbox)
    refresh_from_arrivals(
        arguments.inbox, _zones(spark, arguments), _create_warehouse(spark, arguments)
    )


def _validate_deliveries(arguments: argparse.Namespace) -> None:
    """Load each month's trips from the valid pending files and report on every delivery."""
    validated_trips = ScreenedTrips(get_session(arguments.inbox), arguments.target)
    validated_trips.take_in(arguments.inbox)
    _write_or_show(
        validated_trips.report().orderBy("delivery_no", ascending=False), arguments
    )


def _compact(arguments: argparse.Namespace) -> None:
    """Compact the small files of a Parquet table partitioned by month."""
    spark = get_session(arguments.target)
    schema = spark.read.parquet(arguments.target, mergeSchema=True).drop(PERIOD).schema
    table = PartitionedTable(
        spark, arguments.target, schema.add(PERIOD, "string"), [PERIOD]
    )
    compact(table, arguments.rows_per_file)


def _backfill(arguments: argparse.Namespace) -> None:
    """Backfill an archive folder with the star schema of every missing or modified month."""
    spark = get_session(arguments.source)
    backfill(
        arguments.source,
        _zones(spark, arguments),
        StarArchive(spark, arguments.target),
        arguments.first,
        arguments.last,
        redo=arguments.redo,
        months_per_step=arguments.months_per_step,
    )


def _reconcile(arguments: argparse.Namespace) -> None:
    """Fail unless an archive's record counts and amounts reconcile with the landing folder."""
    spark = get_session(arguments.source)
    star = StarArchive(spark, arguments.target).read()
    reconciliation = require_reconciled(
        reconcile(read_landing(spark, arguments.source), star)
    )
    log.info("All %d months balance", reconciliation.count())


def _reports(arguments: argparse.Namespace) -> None:
    """Rebuild the report tables from all months in the landing folder."""
    spark = get_session(arguments.source)
    zones = _zones(spark, arguments)
    refresh_reports(
        read_landing(spark, arguments.source),
        zones,
        _create_warehouse(spark, arguments),
    )


def _stream(arguments: argparse.Namespace) -> None:
    """Ingest pending files into a streaming table."""
    table_class = _STREAMING_TABLES[arguments.table]
    spark = get_session(arguments.inbox)
    if table_class is not BoroughRevenue:
        table = table_class(spark, arguments.target)
    elif arguments.lookup:
        zones = require_unique_ids(_zones(spark, arguments))
        table = table_class(spark, arguments.target, zones)
    else:
        raise StarmartError(f"{arguments.table} needs --lookup")
    table.take_in(read_arrivals(spark, arguments.inbox))


def _check_lookup(arguments: argparse.Namespace) -> None:
    """Show the malformed lines and duplicate ids in a zone lookup, and fail if there are any."""
    invalid_rows = audit_zone_lookup(get_session(), arguments.lookup).where(
        "status <> 'ok'"
    )
    if count := invalid_rows.count():
        invalid_rows.show(truncate=False)
        raise StarmartError(f"{count} line(s) of {arguments.lookup} cannot be loaded")


def _import(arguments: argparse.Namespace) -> None:
    """Convert a landing folder and a lookup into a data folder that queries can run on."""
    spark = get_session(arguments.source)
    zones = read_zone_lookup(spark, arguments.lookup, null_tokens=())
    write_data_folder(read_landing(spark, arguments.source), zones, arguments.data)


def _run_query(arguments: argparse.Namespace) -> None:
    """Run a named query on a data folder."""
    query = QUERIES[arguments.name]
    options = {"target": arguments.target} if arguments.target else {}
    if options and "target" not in inspect.signature(query).parameters:
        raise StarmartError(
            f"{arguments.name} keeps no tables, so it takes no --target"
        )
    spark = get_session(arguments.data)
    with temporary_outputs(spark):
        _write_or_show(query(spark, arguments.data, **options), arguments)


def _list_queries(_: argparse.Namespace) -> None:
    """List the queries."""
    lines = (
        f"{name:28}{query.__doc__.splitlines()[0]}\n" for name, query in QUERIES.items()
    )
    print("".join(lines), end="")


def _session_for_month(arguments: argparse.Namespace) -> SparkSession:
    """Return a session sized for the month that a refresh reads, if one is available."""
    spark = get_session()
    with suppress(NoMonthError):
        size_tasks(
            spark, find_latest_month(spark, arguments.source, arguments.as_of).paths
        )
    return spark


def _create_warehouse(spark: SparkSession, arguments: argparse.Namespace) -> Warehouse:
    """Resolve the target to a connector, a folder (if it has a slash) or a catalog namespace."""
    target = arguments.target
    work_folder = arguments.work_folder
    is_folder = "/" in target and not arguments.connector
    if is_folder:
        versioned = VersionedWarehouse(spark, target)
        versioning_enabled = arguments.keep_versions or versioned.current_number()
        return versioned if versioning_enabled else FolderWarehouse(spark, target)
    if arguments.keep_versions:
        raise StarmartError("Only a folder can keep versions")
    if not arguments.connector:
        return CatalogWarehouse(spark, target, work_folder=work_folder)
    if not work_folder:
        raise StarmartError(
            "--connector needs a --work-folder that lasts from run to run"
        )
    options = dict(arguments.options)
    return ConnectorWarehouse(
        spark, arguments.connector, target, options, work_folder, arguments.table_option
    )


def _get_null_tokens(arguments: argparse.Namespace) -> list[str]:
    return [*arguments.usual_null_tokens, *arguments.more_null_tokens]


def _zones(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return read_zone_lookup(spark, arguments.lookup, _get_null_tokens(arguments))


def _write_or_show(result: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show()


def _parse_month(text: str) -> str:
    return period_of_date(datetime.strptime(text, "%Y-%m").date())


def _parse_option(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _parse_secret(text: str) -> tuple[str, str]:
    key, env_var = _parse_option(text)
    if env_var not in os.environ:
        raise argparse.ArgumentTypeError(
            f"the environment variable for {key} is not set"
        )
    return key, os.environ[env_var]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *required_paths: str
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(run=handler)
        for arg_name in required_paths:
            sub.add_argument(
                f"--{arg_name}", required=True, help=_PATH_ARGUMENT_HELP[arg_name]
            )
        return sub

    refresh = add_command("refresh", _refresh, "source", "lookup", "target")
    refresh.add_argument(
        "--skip-unchanged",
        action="store_true",
        help="load nothing if the input is as last time",
    )
    preview = add_command("preview", _preview, "source", "lookup", "target")
    add_command("versions", _list_versions, "target")
    add_command("roll-back", _roll_back, "target").add_argument(
        "--to", type=int, metavar="VERSION"
    )
    watch = add_command("watch", _watch, "inbox", "lookup", "target")
    screen = add_command("screen", _validate_deliveries, "inbox", "target")
    compact_cmd = add_command("compact", _compact, "target")
    compact_cmd.add_argument(
        "--rows-per-file", type=int, default=ROWS_PER_FILE, metavar="N"
    )

    backfill_cmd = add_command("backfill", _backfill, "source", "lookup", "target")
    backfill_cmd.add_argument("--first", type=_parse_month, metavar="YYYY-MM")
    backfill_cmd.add_argument("--last", type=_parse_month, metavar="YYYY-MM")
    backfill_cmd.add_argument(
        "--redo", action="store_true", help="rebuild unchanged months as well"
    )
    backfill_cmd.add_argument(
        "--months-per-step", type=int, default=MONTHS_PER_BATCH, metavar="N"
    )
    add_command("reconcile", _reconcile, "source", "target")
    reports = add_command("reports", _reports, "source", "lookup", "target")

    stream = add_command("stream", _stream, "inbox", "target")
    stream.add_argument("table", choices=_STREAMING_TABLES)
    stream.add_argument("--lookup", help=_PATH_ARGUMENT_HELP["lookup"])

    add_command("check-lookup", _check_lookup, "lookup")
    add_command("import", _import, "source", "lookup", "data")
    query = add_command("query", _run_query, "data")
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument(
        "--target", help="folder in which a query that stores tables keeps them"
    )
    add_command("list", _list_queries)

    for sub in (refresh, preview):
        sub.add_argument(
            "--as-of",
            type=date.fromisoformat,
            default=date.today(),
            help="ignore later months",
        )
    for sub in (preview, screen, query):
        sub.add_argument(
            "--output", help="new Parquet folder; without it the first rows are shown"
        )
    for sub in (refresh, preview, watch, reports, backfill_cmd, stream):
        _add_lookup_arguments(sub)
    for sub in (refresh, preview, watch, reports):
        _add_target_arguments(sub)
    return parser


def _add_lookup_arguments(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group(
        "lookup", "NA, N/A and the empty text always mean null"
    )
    group.add_argument(
        "--wide-null-tokens",
        dest="usual_null_tokens",
        action="store_const",
        const=WIDE_NULL_TOKENS,
        default=NULL_TOKENS,
        help="so do NULL, None, NaN, #N/A and the like",
    )
    group.add_argument(
        "--null-token",
        dest="more_null_tokens",
        action="append",
        default=[],
        metavar="TEXT",
    )


def _add_target_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--keep-versions",
        action="store_true",
        help="keep a folder's publications from now on",
    )
    parser.add_argument(
        "--work-folder", help="lasting folder for a target that is not a folder"
    )
    group = parser.add_argument_group(
        "outside warehouse",
        "With --connector, --target is a table name pattern such as trips.{}",
    )
    group.add_argument("--connector", help="name of a Spark data source, such as jdbc")
    group.add_argument(
        "--table-option", default="dbtable", help="its option for the table name"
    )
    append_kwargs = {"action": "append", "dest": "options", "default": []}
    group.add_argument(
        "--option", type=_parse_option, metavar="KEY=VALUE", **append_kwargs
    )
    group.add_argument(
        "--secret", type=_parse_secret, metavar="KEY=ENV_VARIABLE", **append_kwargs
    )
