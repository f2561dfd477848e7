"""Scratch storage for intermediate tables that is shared by all executors and survives executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import SparkSession

from flowtally.sources.folders import Folder, TempFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_active_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's subfolder of the cluster's shared folder."""
    app_folder = (
        Folder(spark, _get_shared_folder(spark))
        / f"flowtally-{spark.sparkContext.applicationId}"
    )
    folder = TempFolder(app_folder, prefix)
    scope = _active_scope.get()
    if scope is not None:
        scope.callback(folder.discard)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch tables created in the block on exit. Consume any dependent results inside the block."""
    with ExitStack() as scope:
        scope.callback(_active_scope.reset, _active_scope.set(scope))
        yield


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _get_local_folder()


@cache
def _get_local_folder() -> str:
    """Return a per-process temp folder as the local-mode fallback, without changing the session config."""
    folder = tempfile.mkdtemp(prefix="flowtally-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return f"file:{folder}"
