"""Commands for maintaining and inspecting stored tables."""

from argparse import Namespace
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from flowtally import schemas
from flowtally.cli.arguments import (
    DATA_DIR_ARG,
    FOLDER_ARG,
    LOG_ARG,
    MONITOR_ARGS,
    CommandRegistry,
    argument,
    build_monitor,
    utc_time,
)
from flowtally.jobs import maintenance, monitors, upserts
from flowtally.jobs.purge import ARCHIVE, StoredLog
from flowtally.operators import definitions
from flowtally.sources.inputs import Inputs
from flowtally.sources.stored import AppendTable, VersionedTable
from flowtally.sources.tables import read_parquet

TABLE_ARG = argument(
    "table", "folder of a table that is stored in version=<n> subfolders"
)

commands = CommandRegistry()


@commands.add(
    argument("log", "folder of a log that is stored in load=<name> subfolders"),
    *MONITOR_ARGS,
)
def write_back(spark: SparkSession, args: Namespace) -> None:
    """Append a monitor's record copies to a stored log, skipping those already present."""
    print(
        f"appended {monitors.write_back(AppendTable(spark, args.log, schemas.LOG_SCHEMA), build_monitor(args))} copies"
    )


@commands.add(
    LOG_ARG,
    FOLDER_ARG,
    *MONITOR_ARGS,
    argument("--since", "rebuild only from this UTC day on", type=date.fromisoformat),
)
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill a monitor's record copies, overwriting those from an earlier definition."""
    log_df = read_parquet(spark, args.log, schemas.LOG_SCHEMA)
    maintenance.CopyStore(spark, args.folder).rebuild(
        log_df, [build_monitor(args)], args.since
    )


@commands.add(
    DATA_DIR_ARG,
    FOLDER_ARG,
    argument(
        "--until",
        "the log is complete up to this arrival time",
        type=utc_time,
        required=True,
    ),
)
def update(spark: SparkSession, args: Namespace) -> None:
    """Merge new data into the client catalog, daily delivery and monitor history tables."""
    inputs = Inputs(spark, args.data_dir)
    routes_df = definitions.routes(inputs.selections, inputs.mappings)
    arrival_range = datetime.min.replace(tzinfo=timezone.utc), args.until
    upserts.ClientCatalog(spark, f"{args.folder}/catalog").merge(
        inputs.log, arrival_range
    )
    upserts.DailyDelivery(spark, f"{args.folder}/delivery").merge(
        inputs.log, routes_df, arrival_range
    )
    upserts.MonitorRegistry(spark, f"{args.folder}/registry").merge(inputs.specs)


@commands.add(
    LOG_ARG,
    FOLDER_ARG,
    argument(
        "--before", "fold the records before this time", type=utc_time, required=True
    ),
)
def roll_up(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a copy of the log with old records rolled up into hourly totals."""
    log_df = read_parquet(spark, args.log, maintenance.TIERED_LOG_SCHEMA)
    return (
        maintenance.roll_up_log(log_df, args.before, args.folder)
        .groupBy("tier")
        .count()
    )


@commands.add(DATA_DIR_ARG, FOLDER_ARG)
def purge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Move retired monitors' copies from a stored log to its archive. The first run loads the log from data_dir."""
    inputs = Inputs(spark, args.data_dir)
    stored_log = StoredLog(spark, args.folder)
    stored_log.start_with(inputs.log)
    stored_log.purge(inputs.monitor_names)
    return stored_log.read(ARCHIVE).groupBy("cluster_id").count()


@commands.add(
    TABLE_ARG,
    argument(
        "--where", "show only the rows that meet this SQL condition", default="true"
    ),
)
def show(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the current rows of a stored table."""
    return VersionedTable(spark, args.table).read().filter(args.where)


@commands.add(
    TABLE_ARG,
    argument(
        "--keep",
        "how many versions stay readable (default: %(default)s)",
        type=int,
        default=10,
    ),
)
def superseded(spark: SparkSession, args: Namespace) -> None:
    """List the folders of a stored table that no recent version references, without deleting them."""
    for path in VersionedTable(spark, args.table).superseded(args.keep):
        print(path)
