"""Read and write plain Parquet tables. Reads always use an explicit schema."""

from pyspark.sql import DataFrame, SparkSession

from flowtally.schemas import column_names
from flowtally.session import unless_set
from flowtally.sources.folders import Folder

# Partition column that identifies each load in an append-only table.
LOAD_COLUMN = "load"
TIMESTAMP_SETTING = "spark.sql.parquet.outputTimestampType"


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the columns in ``schema`` from a Parquet file or folder."""
    return spark.read.schema(schema).parquet(str(path)).select(*column_names(schema))


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str,
    max_files: int | None = None,
    loads_cut_by: str | None = None,
) -> DataFrame:
    """Stream a Parquet file or folder, oldest file first, with at most ``max_files`` per micro-batch.

    Spark discovers partition columns at stream startup and finds none in an empty folder. In that case, data files
    must contain every column except ``loads_cut_by``, the partition column within each load.
    """
    location = Folder(spark, path)
    reader = spark.readStream.schema(schema)
    pattern = location.path
    if location.is_file():
        # The file source requires a folder or a glob, so use a glob that matches only this file.
        pattern = f"{pattern[:-1]}[{pattern[-1]}]"
    elif not location.names("[^_.]*"):
        if loads_cut_by:
            column_types = dict(column.split() for column in schema.split(", "))
            column_types |= {
                LOAD_COLUMN: "string",
                loads_cut_by: column_types.pop(loads_cut_by),
            }
            reader = reader.schema(", ".join(map(" ".join, column_types.items())))
        else:
            reader = reader.option("recursiveFileLookup", True)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(pattern).select(*column_names(schema))


def write_parquet(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Write ``rows`` to a new Parquet folder, failing if ``path`` already exists.

    Timestamps are written as microseconds unless the session overrides this. Spark's default (INT96) has no
    statistics for predicate pushdown, so reading a single day would require a full scan.
    """
    with unless_set(rows.sparkSession, {TIMESTAMP_SETTING: "TIMESTAMP_MICROS"}):
        rows.write.partitionBy(*partition_by).parquet(str(path))


def write_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``rows`` with :func:`write_parquet` and return a DataFrame backed by the written files."""
    write_parquet(rows, path, *partition_by)
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(str(path))
        .select(*rows.columns)
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so it can eliminate joins and unions with it."""
    return spark.createDataFrame([], schema).limit(0)
