"""Read corpus tables from a data directory. Each table is a Parquet file or directory named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from flowtally.sources.folders import Folder
from flowtally.sources.tables import read_parquet

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<double>",
    "pages": "page_id bigint, url string, html string",
}
# A file in this size range benefits from parallelism, but usually has one row group, which only one task can read.
REPARTITION_BYTES_RANGE = range(2**20, 2**27)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. A single medium-sized file is repartitioned to the default parallelism."""
    location = Folder(spark, f"{data_dir}/{name}.parquet")
    df = read_parquet(spark, location.path, SCHEMAS[name])
    if location.is_file() and location.size() in REPARTITION_BYTES_RANGE:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df
