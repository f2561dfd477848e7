"""Commands that run a streaming job."""

from argparse import Namespace
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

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
    utc_time,
)
from flowtally.functions.times import GRACE_PERIOD
from flowtally.model import MONITORING_TOPIC
from flowtally.operators import definitions
from flowtally.operators.discovery import SearchLimits
from flowtally.plans.reuse import materialize
from flowtally.sources.inputs import Inputs
from flowtally.sources.tables import read_parquet
from flowtally.sources.topics import Topics, open_topics
from flowtally.streaming.archive import Archive
from flowtally.streaming.closing import WindowedCountJob, LossAlerts, MeteringJob
from flowtally.streaming.delivery import HourlyDelivery, RollingDelivery
from flowtally.streaming.discovery import Discovery
from flowtally.streaming.job import StreamingJob
from flowtally.streaming.launches import LiveLaunchJob
from flowtally.streaming.regeneration import (
    MonitorRegenerationJob,
    SharedRegenerationJob,
)
from flowtally.streaming.replicas import ReplicaMatchJob
from flowtally.streaming.reports import ClientActivityJob, ReportDeduplicationJob
from flowtally.streaming.split import MonitoredSplit, Split

OUTPUT_TOPICS_ARG = argument(
    "--output", "where the output topics are (default: in the job's folder)"
)
ROUTES_ARG = argument(
    "--routes",
    "the definitions that launch stored (default: all monitors on the form, unchecked)",
)
AUDIT_ARG = argument(
    "--audit",
    "also record each match, with the session of its copy",
    action="store_true",
)
BATCH_LIMIT_ARG = argument(
    "--batch-limit", "the most files, or Kafka messages, in a batch", type=int
)
TRIGGER_ARGS = [
    argument(
        "--every",
        "keep running, with a batch this many seconds apart (default: catch up and end)",
        type=seconds,
    ),
    BATCH_LIMIT_ARG,
]
WINDOW_CLOSE_ARGS = [
    argument(
        "--grace",
        "seconds after its end for which a window accepts rows",
        type=seconds,
        default=GRACE_PERIOD,
    ),
    argument(
        "--disorder",
        "close windows as rows come, at most this many seconds out of order",
        type=seconds,
    ),
    argument(
        "--until",
        "the input is complete up to this arrival time, so close what is due by then",
        type=utc_time,
    ),
    argument(
        "--lenient",
        "set rows for published windows aside instead of failing",
        action="store_true",
    ),
    argument(
        "--final",
        "the input has ended, so close the windows that are still open",
        action="store_true",
    ),
]

commands = CommandRegistry()


def _open_output_topics(spark: SparkSession, args: Namespace) -> Topics | None:
    return open_topics(spark, args.output) if args.output else None


def _load_routes(inputs: Inputs, args: Namespace) -> DataFrame:
    """Load a snapshot of the routes so that overwriting the definitions doesn't affect a running job."""
    if args.routes:
        return materialize(
            read_parquet(inputs.spark, args.routes, definitions.ROUTE_SCHEMA).dropna()
        )
    return materialize(definitions.routes(inputs.selections, inputs.mappings))


def _run_jobs(
    job: StreamingJob, args: Namespace, *downstream_jobs: StreamingJob
) -> None:
    """Run a job and its downstream jobs sequentially until caught up or, with --every, concurrently until one stops."""
    with ExitStack() as stack:
        queries = []
        for current_job in (job, *downstream_jobs):
            queries.append(current_job.start(args.every, args.batch_limit))
            stack.callback(queries[-1].stop)
            if args.every is None:
                queries[-1].awaitTermination()
        while not any(query.awaitTermination(1) for query in queries):
            pass


def _get_window_close_options(args: Namespace) -> dict:
    return {"grace": args.grace, "disorder": args.disorder, "strict": not args.lenient}


def _run_windowed_job(job: WindowedCountJob, args: Namespace) -> None:
    if args.every is not None and args.disorder is None:
        raise ValueError("a job that keeps running closes no window without --disorder")
    _run_jobs(job, args)
    if args.final:
        job.close_all()
    elif args.until:
        job.close_until(args.until)


def _get_regeneration_options(spark: SparkSession, args: Namespace) -> dict:
    return {
        "output": _open_output_topics(spark, args),
        "audited": args.audit,
        **get_payload_options(args),
    }


@commands.add(
    LOCATION_ARG,
    FOLDER_ARG,
    *PAYLOAD_ARGS,
    argument(
        "--idle",
        "end after this many seconds without a new client",
        type=seconds,
        default=SearchLimits.idle,
    ),
    argument(
        "--limit",
        "end after this many seconds in all",
        type=seconds,
        default=SearchLimits.total,
    ),
    BATCH_LIMIT_ARG,
)
def discover(spark: SparkSession, args: Namespace) -> DataFrame:
    """Discover clients on the monitoring topic and list the keys used to select them."""
    job = Discovery(
        open_topics(spark, args.location), args.folder, **get_payload_options(args)
    )
    return job.search(SearchLimits(args.idle, args.limit), args.batch_limit).orderBy(
        "client_key"
    )


@commands.add(
    LOCATION_ARG,
    FOLDER_ARG,
    *MONITOR_ARGS,
    OUTPUT_TOPICS_ARG,
    AUDIT_ARG,
    *PAYLOAD_ARGS,
    *TRIGGER_ARGS,
)
def regenerate(spark: SparkSession, args: Namespace) -> None:
    """Stream one monitor's source and sink records into its virtual cluster."""
    topics = open_topics(spark, args.location)
    _run_jobs(
        MonitorRegenerationJob(
            topics,
            build_monitor(args),
            args.folder,
            **_get_regeneration_options(spark, args),
        ),
        args,
    )


@commands.add(
    LOCATION_ARG,
    DATA_DIR_ARG,
    FOLDER_ARG,
    ROUTES_ARG,
    OUTPUT_TOPICS_ARG,
    AUDIT_ARG,
    *PAYLOAD_ARGS,
    *TRIGGER_ARGS,
)
def regenerate_all(spark: SparkSession, args: Namespace) -> None:
    """Stream record copies for every defined monitor."""
    topics = open_topics(spark, args.location)
    routes_df = _load_routes(Inputs(spark, args.data_dir), args)
    _run_jobs(
        SharedRegenerationJob(
            topics, routes_df, args.folder, **_get_regeneration_options(spark, args)
        ),
        args,
    )


@commands.add(
    argument("specs", "Parquet file or folder of launches"),
    LOG_ARG,
    FOLDER_ARG,
    *TRIGGER_ARGS,
)
def follow_launches(spark: SparkSession, args: Namespace) -> None:
    """Stream record copies from the log, picking up monitor launches and relaunches while the job runs."""
    _run_jobs(LiveLaunchJob(spark, args.specs, args.log, args.folder), args)


@commands.add(LOCATION_ARG, FOLDER_ARG, *SPLIT_ARGS, OUTPUT_TOPICS_ARG, *TRIGGER_ARGS)
def split(spark: SparkSession, args: Namespace) -> None:
    """Stream a text topic, randomly routing each message to one of two output topics."""
    _run_jobs(
        Split(
            open_topics(spark, args.location),
            args.topic,
            *args.into,
            args.folder,
            _open_output_topics(spark, args),
        ),
        args,
    )


@commands.add(
    LOCATION_ARG,
    FOLDER_ARG,
    *SPLIT_ARGS,
    OUTPUT_TOPICS_ARG,
    argument(
        "--monitoring", "where the monitoring topic is (default: in the job's folder)"
    ),
    argument(
        "--monitoring-topic",
        "its name (default: %(default)s)",
        default=MONITORING_TOPIC,
    ),
    *TRIGGER_ARGS,
)
def watch_split(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a metered streaming split and maintain a table that reconciles its outputs against its input."""
    monitoring_options = {"monitoring_topic": args.monitoring_topic}
    if args.monitoring:
        monitoring_options["monitoring"] = open_topics(spark, args.monitoring)
    topics = open_topics(spark, args.location)
    job = MonitoredSplit(
        topics,
        args.topic,
        *args.into,
        args.folder,
        _open_output_topics(spark, args),
        **monitoring_options,
    )
    _run_jobs(job, args, job.monitor, job.delivery)
    return job.report().orderBy("window_start")


@commands.add(
    argument("traffic", "Parquet file or folder of sent and received messages"),
    FOLDER_ARG,
    *WINDOW_CLOSE_ARGS,
    *TRIGGER_ARGS,
)
def meter(spark: SparkSession, args: Namespace) -> None:
    """Aggregate a stream of individual messages into monitoring records."""
    _run_windowed_job(
        MeteringJob(
            spark, args.traffic, args.folder, **_get_window_close_options(args)
        ),
        args,
    )


@commands.add(
    LOCATION_ARG,
    FOLDER_ARG,
    argument("--log", "the log's folder (default: in the job's folder)"),
    *PAYLOAD_ARGS,
    *TRIGGER_ARGS,
)
def archive(spark: SparkSession, args: Namespace) -> None:
    """Stream the monitoring topic into the log read by the delivery jobs and queries."""
    _run_jobs(
        Archive(
            open_topics(spark, args.location),
            args.folder,
            args.log,
            **get_payload_options(args),
        ),
        args,
    )


@commands.add(
    DATA_DIR_ARG,
    FOLDER_ARG,
    ROUTES_ARG,
    argument("--rolling", "rates in sliding windows", action="store_true"),
    *TRIGGER_ARGS,
)
def reconcile(spark: SparkSession, args: Namespace) -> None:
    """Stream the log into a table of hourly delivery per monitor and topic."""
    inputs = Inputs(spark, args.data_dir)
    job_class = RollingDelivery if args.rolling else HourlyDelivery
    _run_jobs(job_class(inputs.log_path, _load_routes(inputs, args), args.folder), args)


@commands.add(DATA_DIR_ARG, FOLDER_ARG, ROUTES_ARG, *WINDOW_CLOSE_ARGS, *TRIGGER_ARGS)
def alert(spark: SparkSession, args: Namespace) -> None:
    """Stream the log and raise an alert whenever a monitor's hourly window closes with missing messages."""
    inputs = Inputs(spark, args.data_dir)
    job = LossAlerts(
        inputs.log_path,
        _load_routes(inputs, args),
        args.folder,
        **_get_window_close_options(args),
    )
    _run_windowed_job(job, args)


@commands.add(LOG_ARG, FOLDER_ARG, *TRIGGER_ARGS)
def drop_resends(spark: SparkSession, args: Namespace) -> None:
    """Stream the log into a deduplicated log with one row per report."""
    _run_jobs(ReportDeduplicationJob(spark, args.log, args.folder), args)


@commands.add(LOG_ARG, FOLDER_ARG, *TRIGGER_ARGS)
def track_activity(spark: SparkSession, args: Namespace) -> None:
    """Stream the log into a table of activity periods per client."""
    _run_jobs(ClientActivityJob(spark, args.log, args.folder), args)


@commands.add(
    LOCATION_ARG,
    argument("mirror", "where the replica topics are"),
    FOLDER_ARG,
    argument("--topic", "the replicated topic", required=True),
    *TRIGGER_ARGS,
)
def match_replica(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stream a topic and its replica, and list the messages missing from the replica."""
    job = ReplicaMatchJob(
        open_topics(spark, args.location),
        open_topics(spark, args.mirror),
        args.topic,
        args.folder,
    )
    _run_jobs(job, args)
    return job.read().filter("matches = 0")
