"""Command registration and shared CLI arguments."""

import json
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from flowtally.functions.json_payloads import JSON
from flowtally.functions.protobuf_payloads import ProtobufFormat
from flowtally.model import MONITORING_TOPIC, Monitor

Argument = tuple[str, dict]
Command = Callable[[SparkSession, Namespace], DataFrame | None]


class CommandRegistry(dict[Command, Sequence[Argument]]):
    """Maps each subcommand handler to its arguments."""

    def add(self, *arguments: Argument) -> Callable[[Command], Command]:
        """Register the decorated function. Its docstring is the help text, and any DataFrame it returns is shown."""

        def register(handler: Command) -> Command:
            self[handler] = arguments
            return handler

        return register


def argument(name: str, help_text: str, **options) -> Argument:
    return name, {"help": help_text, **options}


def seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def protobuf_layout(path: str) -> ProtobufFormat:
    layout = json.loads(Path(path).read_text(encoding="utf-8"))
    return ProtobufFormat(
        layout["field_numbers"],
        layout["client_types"],
        bytes.fromhex(layout.get("header", "")),
    )


LOCATION_ARG = argument("location", "where the input topics are")
DATA_DIR_ARG = argument(
    "data_dir", "folder with the input tables, each as <name>.parquet"
)
LOG_ARG = argument("log", "Parquet file or folder of the monitoring log")
FOLDER_ARG = argument("folder", "the job's own folder")
PAYLOAD_ARGS = [
    argument(
        "--topic",
        "the monitoring topic (default: %(default)s)",
        default=MONITORING_TOPIC,
    ),
    argument(
        "--protobuf",
        "read and write Protocol Buffers, laid out as this JSON file says",
        dest="payload_format",
        metavar="LAYOUT",
        type=protobuf_layout,
        default=JSON,
    ),
]
MONITOR_ARGS = [
    argument(
        "--name", "the monitor's name, which becomes its virtual cluster", required=True
    ),
    argument(
        "--sources", "comma-separated client keys, cluster:TYPE:topic", required=True
    ),
    argument("--sinks", "comma-separated client keys", required=True),
    argument("--mappings", "comma-separated topic rules, from=to", default=""),
]
SPLIT_ARGS = [
    argument("--topic", "the input topic", required=True),
    argument("--into", "the two output topics", nargs=2, required=True),
]


def get_payload_options(args: Namespace) -> dict:
    """Convert the parsed ``PAYLOAD_ARGS`` to keyword arguments for a job."""
    return {"topic": args.topic, "payload_format": args.payload_format}


def build_monitor(args: Namespace) -> Monitor:
    """Build a monitor from the parsed ``MONITOR_ARGS``."""
    return Monitor.parse(args.name, args.sources, args.sinks, args.mappings)
