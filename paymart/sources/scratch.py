"""Intermediate results in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from paymart.sources.files import ManagedFolder

_application_folders: dict[str, ManagedFolder] = {}
_lock = threading.Lock()
_scope_folder: ContextVar[ManagedFolder | None] = ContextVar(
    "scope_folder", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local sessions fall back to the system temp folder."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path that is cleaned up with the enclosing `scratch_scope`, or else at application exit."""
    folder = _scope_folder.get() or _get_application_folder(spark)
    return f"{folder.path}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data created inside the block on exit. Intended for jobs that write out all their results."""
    folder = ManagedFolder(spark, _get_application_folder(spark).path, "scope")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `rows` to a scratch table and read it back with `spark`, which defaults to the DataFrame's session.

    This truncates the lineage in a way that survives executor loss, and gives downstream reads column pruning
    and accurate size statistics.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_scoped(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build` and delete any intermediate scratch tables it created."""
    path = new_scratch_path(spark)
    with scratch_scope(spark):
        rows = build()
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def iterate(
    rows: DataFrame, step_fn: Callable[[DataFrame], DataFrame]
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Apply `step_fn` repeatedly, yielding (input, materialized result) pairs. Only the last two results are kept."""
    spark = rows.sparkSession
    base_path = new_scratch_path(rows.sparkSession)
    folders: list[ManagedFolder] = []
    while True:
        if len(folders) == 2:
            folders.pop(0).remove()
        folders.append(ManagedFolder(spark, base_path, "step"))
        next_rows = step_fn(rows)
        path = f"{folders[-1].path}/rows"
        next_rows.write.parquet(path)
        previous_rows = rows
        rows = spark.read.schema(next_rows.schema).parquet(path)
        yield previous_rows, rows


def _get_application_folder(spark: SparkSession) -> ManagedFolder:
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _application_folders:
            _application_folders[app_id] = ManagedFolder(
                spark, get_scratch_root(spark), "paymart"
            )
            _application_folders[app_id].remove_at_exit()
        return _application_folders[app_id]
