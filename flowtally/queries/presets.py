"""Preset topics, monitors and dates that the built-in queries pass to the library's jobs."""

from datetime import date, datetime, timezone

from flowtally.model import Monitor

ORDERS = "checkout.orders"
READINGS_TOPIC = "sensor.readings"
READINGS_BRANCH_TOPICS = ("sensor.readings.a", "sensor.readings.b")

# Compares two producers to check that the mirror cluster received every order. No consumer is required.
REPLICATION_MONITOR = Monitor.parse(
    "replication",
    sources="alder:PRODUCER:checkout.orders",
    sinks="birch:PRODUCER:checkout.orders.replica",
    mappings="checkout.orders.replica=checkout.orders",
)
# Compares a job's consumer with its producers to check that the two outputs sum to the input.
SPLIT_MONITOR = Monitor.parse(
    "split",
    sources="alder:CONSUMER:sensor.readings",
    sinks="alder:PRODUCER:sensor.readings.a,alder:PRODUCER:sensor.readings.b",
    mappings="sensor.readings.a=sensor.readings,sensor.readings.b=sensor.readings",
)
# The split monitor before its correction, with the second branch missing.
UNCORRECTED_SPLIT_MONITOR = Monitor.parse(
    "split",
    sources="alder:CONSUMER:sensor.readings",
    sinks="alder:PRODUCER:sensor.readings.a",
    mappings="sensor.readings.a=sensor.readings",
)
SPLIT_CORRECTION_DATE = date(2025, 3, 8)
# Covers two flows, with a duplicate source, a client that is both source and sink, and chained mapping rules.
MIXED_MONITOR = Monitor.parse(
    "m",
    sources="alder:CONSUMER:sensor.readings,alder:CONSUMER:sensor.readings,alder:PRODUCER:checkout.orders",
    sinks="alder:PRODUCER:sensor.readings.a,alder:PRODUCER:checkout.orders",
    mappings="sensor.readings.a=sensor.readings,sensor.readings=readings",
)
# The monitor used when streaming the monitoring topic.
WATCH_MONITOR = Monitor.parse(
    "watch",
    sources="alder:PRODUCER:checkout.orders,alder:CONSUMER:sensor.readings",
    sinks="birch:PRODUCER:checkout.orders.replica,alder:CONSUMER:sensor.readings",
    mappings="checkout.orders.replica=checkout.orders,sensor.readings=readings",
)

# Models are trained on data before this date.
TRAINING_CUTOFF = date(2025, 3, 14)
# Records before this time are retained only as hourly aggregates.
RETENTION_CUTOFF = datetime(2025, 3, 14, tzinfo=timezone.utc)
