"""Batch commands that read stored input and write to a new folder."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally import schemas
from flowtally.cli.arguments import (
    DATA_DIR_ARG,
    FOLDER_ARG,
    LOCATION_ARG,
    LOG_ARG,
    MONITOR_ARGS,
    PAYLOAD_ARGS,
    SPLIT_ARGS,
    CommandRegistry,
    argument,
    build_monitor,
    get_payload_options,
    seconds,
)
from flowtally.functions.times import DAY
from flowtally.jobs import checks, ingest, monitors
from flowtally.queries import get_all_queries
from flowtally.sources.inputs import Inputs
from flowtally.sources.tables import read_parquet, write_parquet
from flowtally.sources.topics import open_topics

MESSAGES_ARG = argument("messages", "Parquet file or folder of envelopes")
SUMMARY_ARG = argument("summary", "folder of the mirror cluster's summary")

commands = CommandRegistry()


@commands.add(
    DATA_DIR_ARG,
    FOLDER_ARG,
    argument(
        "--specs", "take monitor_specs, not the form's tables", action="store_true"
    ),
)
def launch(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate all defined monitors and run the valid ones over the archived log."""
    inputs = Inputs(spark, args.data_dir)
    if args.specs:
        return monitors.launch_from_specs(inputs.log, inputs.specs, args.folder)
    return monitors.set_up_and_launch(
        inputs.log, inputs.selections, inputs.mappings, args.folder
    )


@commands.add(DATA_DIR_ARG, FOLDER_ARG)
def check_launches(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate the arguments of all launches without running them, and list those that would be rejected."""
    return checks.check_launches(Inputs(spark, args.data_dir).specs, args.folder)


@commands.add(
    LOG_ARG,
    FOLDER_ARG,
    *MONITOR_ARGS,
    argument("--window", "seconds per row (default: a day)", type=seconds),
)
def monitor(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one monitor over an archived log and show its delivery metrics."""
    log_df = read_parquet(spark, args.log, schemas.LOG_SCHEMA)
    return monitors.run_monitor(
        log_df, build_monitor(args), args.folder, args.window or DAY
    ).orderBy("topic", "window_start")


@commands.add(LOCATION_ARG, FOLDER_ARG, *SPLIT_ARGS)
def check_split(spark: SparkSession, args: Namespace) -> DataFrame:
    """Randomly split a topic in two and reconcile the hourly output counts against the input."""
    topics = open_topics(spark, args.location)
    return monitors.split_and_monitor(
        topics, args.topic, *args.into, args.folder
    ).orderBy("window_start")


@commands.add(
    MESSAGES_ARG,
    FOLDER_ARG,
    argument(
        "--when",
        "a SQL condition on the envelope's columns and its body, and the topic it leads to; can be repeated",
        nargs=2,
        metavar=("CONDITION", "TOPIC"),
        action="append",
        required=True,
    ),
    argument(
        "--otherwise", "the topic for messages that meet no condition", required=True
    ),
)
def branch(spark: SparkSession, args: Namespace) -> DataFrame:
    """Route each text message to the topic of the first matching condition."""
    conditions = [(topic, F.expr(condition)) for condition, topic in args.when]
    messages_df = read_parquet(spark, args.messages, schemas.ENVELOPE_SCHEMA)
    return (
        ingest.write_branches(messages_df, conditions, args.otherwise, args.folder)
        .groupBy("topic")
        .count()
    )


@commands.add(
    LOCATION_ARG,
    FOLDER_ARG,
    *PAYLOAD_ARGS,
    argument("--strict", "fail on the first unfit payload", action="store_true"),
)
def decode(spark: SparkSession, args: Namespace) -> DataFrame:
    """Decode the monitoring topic into a table and count invalid payloads by reason."""
    topics = open_topics(spark, args.location)
    decoded = ingest.decode_topic(
        topics, args.folder, strict=args.strict, **get_payload_options(args)
    )
    return decoded.quarantine.groupBy("reason").count()


@commands.add(
    LOG_ARG,
    argument("location", "where the output topics are"),
    *PAYLOAD_ARGS,
    argument(
        "--load",
        "a name for this replay; files that already hold it don't get it again",
        required=True,
    ),
)
def encode(spark: SparkSession, args: Namespace) -> None:
    """Replay an archived log onto the monitoring topic."""
    log_df = read_parquet(spark, args.log, schemas.LOG_SCHEMA)
    ingest.publish_log(
        log_df,
        open_topics(spark, args.location),
        args.load,
        **get_payload_options(args),
    )


@commands.add(MESSAGES_ARG, SUMMARY_ARG)
def summarize_replica(spark: SparkSession, args: Namespace) -> None:
    """Build a compact summary of a mirror cluster (a few bytes per message) for use by find-lost."""
    checks.store_replica_summary(
        read_parquet(spark, args.messages, schemas.ENVELOPE_SCHEMA), args.summary
    )


@commands.add(MESSAGES_ARG, SUMMARY_ARG, FOLDER_ARG)
def find_lost(spark: SparkSession, args: Namespace) -> None:
    """Write the positions of origin messages that the summary shows are definitely missing from the mirror."""
    origin_df = read_parquet(spark, args.messages, schemas.ENVELOPE_SCHEMA)
    write_parquet(checks.find_lost_messages(origin_df, args.summary), args.folder)


@commands.add(
    argument(
        "query",
        "one of: %(choices)s",
        choices=sorted(get_all_queries()),
        metavar="query",
    ),
    DATA_DIR_ARG,
    argument(
        "--output", "write the result to this new Parquet folder instead of showing it"
    ),
)
def query(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run a predefined query over a folder of input tables."""
    result_df = get_all_queries()[args.query](spark, args.data_dir)
    if args.output is None:
        return result_df
    write_parquet(result_df, args.output)
    return None
