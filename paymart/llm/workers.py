"""Helpers for running this package's Arrow code in the executors' Python workers."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from paymart.sources.files import ManagedFolder, write_bytes
from paymart.sources.scratch import get_scratch_root

_SLICE_BYTES = 2 * 1024 * 1024

_shipped_app_ids: set[str] = set()
_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship the package source to the executors once per application, so it does not have to be installed there."""
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id in _shipped_app_ids:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for name, source in _iter_source_files(files("paymart"), "paymart"):
                archive.writestr(name, source)
        folder = ManagedFolder(spark, get_scratch_root(spark), "paymart-code")
        folder.remove_at_exit()
        path = f"{folder.path}/{folder.name}.zip"
        write_bytes(spark, path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_app_ids.add(app_id)


def make_arrow_udf(
    spark: SparkSession, function: Callable[..., pa.Array], result: pa.DataType
) -> Callable[..., Column]:
    """Wrap a function over Arrow arrays as an Arrow UDF with return type `result`."""

    def apply(*arrays: pa.Array) -> pa.Array:
        return function(*arrays)

    ship_package(spark)
    return F.arrow_udf(apply, from_arrow_type(result))


def make_text_udf(
    spark: SparkSession, function: Callable[[pa.Array], pa.Array], result: pa.DataType
) -> Callable[[Column], Column]:
    """Like `make_arrow_udf` for a single text column, but stream one result per chunk from `iter_text_slices`."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (function(texts[chunk]) for chunk in iter_text_slices(texts))

    ship_package(spark)
    return F.arrow_udf(apply, from_arrow_type(result))


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of whole texts, a few megabytes each, since intermediate arrays are many times the input size."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    chunk_ids = (np.cumsum(sizes) - sizes) // _SLICE_BYTES
    for start, stop in pairwise(
        [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(texts)]
    ):
        yield slice(start, stop)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and its offsets, including the final end offset."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `data` into a binary array at the given byte offsets, without copying it."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return each list's offset into the flattened values, plus the final end offset. `lists` must have no nulls."""
    return np.append(
        0, np.cumsum(pc.list_value_length(lists).to_numpy(), dtype=np.int64)
    )


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
