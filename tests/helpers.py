"""Helpers for building small test tables and comparing results regardless of row order."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta, timezone
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from flowtally.queries import get_all_queries, get_reference_sql
from flowtally.sources.inputs import INPUT_SCHEMAS

START_TS = datetime(2025, 3, 13, tzinfo=timezone.utc)
ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(seconds: float = 0, **timedelta_kwargs: float) -> datetime:
    return START_TS + timedelta(seconds=seconds, **timedelta_kwargs)


def make_log_row(
    record_id: int,
    client: str,
    ts: datetime = START_TS,
    msg_count: int | None = 1,
    **columns,
) -> dict:
    """Build a log row for a client given as ``cluster:TYPE:topic``. ``arrived_at`` defaults to ``ts``."""
    cluster_id, client_type, topic = client.split(":")
    client_fields = {
        "cluster_id": cluster_id,
        "client_type": client_type,
        "topic": topic,
    }
    return {
        "record_id": record_id,
        "ts": ts,
        "arrived_at": ts,
        "msg_count": msg_count,
        **client_fields,
        **columns,
    }


def make_envelope(
    log_offset: int, payload: bytes | None, topic: str = "_monitoring", **columns
) -> dict:
    return {
        "topic": topic,
        "partition_no": 0,
        "log_offset": log_offset,
        "ts": START_TS,
        "payload": payload,
        **columns,
    }


def make_selection(monitor: str, role: str, client: str) -> tuple:
    return (monitor, role, *client.split(":"))


def make_arrow_table(rows: Iterable[dict | tuple], schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    columns = dict(column.split() for column in schema.split(", "))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        row_dicts,
        pa.schema({name: ARROW_TYPES[dtype] for name, dtype in columns.items()}),
    )


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: str
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def add_parquet_file(folder: Path, rows: Iterable[dict | tuple], schema: str) -> str:
    """Atomically add a Parquet file to ``folder`` so that a running stream never reads a partial file."""
    folder.mkdir(parents=True, exist_ok=True)
    file_name = f"{len(list(folder.iterdir())):04d}.parquet"
    pq.write_table(make_arrow_table(rows, schema), folder / f".{file_name}")
    (folder / f".{file_name}").rename(folder / file_name)
    return str(folder)


def chunks(rows: list, num_chunks: int) -> list[list]:
    return [
        rows[len(rows) * index // num_chunks : len(rows) * (index + 1) // num_chunks]
        for index in range(num_chunks)
    ]


def write_inputs(folder: Path, tables: Mapping[str, list], files: int = 1) -> str:
    for name, rows in tables.items():
        for chunk in chunks(rows, files):
            add_parquet_file(folder / f"{name}.parquet", chunk, INPUT_SCHEMAS[name])
    return str(folder)


def read_input(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                conn.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return conn.sql(statement).to_arrow_table()


def collect_dicts(result: DataFrame | pa.Table) -> list[dict]:
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def collect_sorted_tuples(
    result: DataFrame | pa.Table | Iterable[tuple],
) -> list[tuple]:
    """Collect rows as sorted tuples. The sort key excludes floats so that rounding errors cannot affect the order."""
    if isinstance(result, (DataFrame, pa.Table)):
        result = (tuple(row.values()) for row in collect_dicts(result))
    return sorted(
        result,
        key=lambda row: [
            (value is None, value) for value in row if not isinstance(value, float)
        ],
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    actual_rows = collect_sorted_tuples(actual)
    expected_rows = collect_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_same_value, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(spark: SparkSession, query_name: str, data_dir: str) -> None:
    query = get_all_queries()[query_name]
    actual = query(spark, data_dir).toArrow()
    expected = run_sql(get_reference_sql(query), data_dir)
    assert expected.num_rows > 0
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"got {_get_column_types(actual)}, expected {_get_column_types(expected)}"
    assert_same_rows(actual, expected)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    """Return column names and types, ignoring timestamp units and time zones."""
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _is_same_value(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-10)
    return got == wanted


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()
