"""Sort-free partitioned writes that keep task memory independent of input size.

By default each task sorts all its rows by partition before writing, and in-memory rows are many times larger than
the compressed source files. Concurrent output writers keep one file open per partition, so no sort or shuffle is needed.
"""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
MAX_OPEN_FILES = 64

# Bytes of encoded, compressed data that each open file buffers before flushing.
_BUFFER_BYTES = dict.fromkeys(
    ("parquet.block.size", "orc.stripe.size"), 16 * 1024 * 1024
)

_active_write_sessions: list[SparkSession] = []
_overridden_sessions: list[SparkSession] = []
_lock = threading.Lock()


@contextmanager
def partitioned_writer(rows: DataFrame, *columns: str) -> Iterator[DataFrameWriter]:
    """Yield a writer that partitions by `columns` without sorting, provided the write runs inside the `with` block.

    A task that reaches `MAX_OPEN_FILES` partitions falls back to sorting its remaining rows, spilling as needed.
    If the session already sets `OPEN_FILES_SETTING`, that value takes precedence.
    """
    with _enable_concurrent_writers(rows.sparkSession):
        yield rows.write.partitionBy(*columns).options(**_BUFFER_BYTES)


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers unless the session already configures them.

    Spark reads the setting during both planning and execution, so it stays set until all overlapping writes finish.
    """
    with _lock:
        if spark.conf.get(OPEN_FILES_SETTING, None) is None:
            spark.conf.set(OPEN_FILES_SETTING, str(MAX_OPEN_FILES))
            _overridden_sessions.append(spark)
        _active_write_sessions.append(spark)
    try:
        yield
    finally:
        with _lock:
            _active_write_sessions.remove(spark)
            while _overridden_sessions and not _active_write_sessions:
                _overridden_sessions.pop().conf.unset(OPEN_FILES_SETTING)
