"""Input table schemas and their key column groups."""

LOG_SCHEMA = (
    "record_id bigint, ts timestamp, record_key string, cluster_id string, cluster_name string, "
    "client_type string, topic string, client_id string, group_id string, session_id string, "
    "msg_count bigint, arrived_at timestamp"
)
ENVELOPE_SCHEMA = "topic string, partition_no int, log_offset bigint, ts timestamp, msg_key binary, payload binary"
TRAFFIC_SCHEMA = (
    "cluster_id string, client_type string, topic string, partition_no int, log_offset bigint, "
    "ts timestamp, seen_at timestamp, client_id string, group_id string"
)
SELECTIONS_SCHEMA = "monitor string, client_role string, cluster_id string, client_type string, topic string"
MAPPINGS_SCHEMA = "rule_id bigint, monitor string, from_topic string, to_topic string"
SPECS_SCHEMA = "spec_id bigint, submitted_at timestamp, monitor string, sources string, sinks string, mappings string"

# Identifies a client, which a monitor can select as a source or sink.
CLIENT_COLUMNS = ["cluster_id", "client_type", "topic"]
# Identifies a client instance: one process or one consumer group member.
INSTANCE_COLUMNS = [*CLIENT_COLUMNS, "client_id", "group_id"]
# The fields of a monitoring payload.
TEXT_FIELDS = [
    "cluster_id",
    "cluster_name",
    "client_type",
    "topic",
    "client_id",
    "group_id",
    "session_id",
]
RECORD_FIELDS = [*TEXT_FIELDS, "msg_count"]
RECORD_SCHEMA = ", ".join(
    [*(f"{name} string" for name in TEXT_FIELDS), "msg_count bigint"]
)
# Deduplication key for reports. Log rows that match on all of these columns are one report, resent or reloaded.
REPORT_COLUMNS = ["ts", "record_key", *RECORD_FIELDS]
# Identifies a message within its topic by partition and offset.
POSITION_COLUMNS = ["partition_no", "log_offset"]


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema string formatted like those above."""
    return [column.split()[0] for column in schema.split(", ")]


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks so that Spark treats it literally, including any dots."""
    return "`" + name.replace("`", "``") + "`"
