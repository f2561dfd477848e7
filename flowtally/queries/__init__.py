"""Built-in queries over a directory of input tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

A query that runs a job gives it a new directory in the shared scratch space and returns the job's output.
Queries that can be expressed in plain SQL have a reference ``.sql`` file of the same name in their package,
written in DuckDB's dialect. The tests compare the two results.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Return the public functions defined in this package's subpackages, keyed by name."""
    subpackages = [
        import_module(f"{__name__}.{info.name}")
        for info in pkgutil.iter_modules(__path__)
        if info.ispkg
    ]
    return {
        name: function
        for subpackage in subpackages
        for name, function in vars(subpackage).items()
        if inspect.isfunction(function)
        and function.__module__ == subpackage.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the reference SQL for ``query``, or ``None`` if it has none."""
    sql_file = resources.files(query.__module__) / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
