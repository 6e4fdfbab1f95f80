"""Helpers for running NumPy code on executors, over Arrow batches split into bounded chunks."""

from __future__ import annotations

import io
import sys
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.functions.sql import quote_identifier
from tidemark.sources.files import Folder
from tidemark.sources.scratch import new_scratch_folder

# Bounds worker memory: intermediate arrays are tens of times larger than the input text.
CHUNK_BYTES = 2 << 20

_LIBRARY_ZIP_NAME = "tidemark-library.zip"
_distribution_lock = threading.Lock()


def column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or spaces."""
    return F.col(quote_identifier(name))


def clean_text_column(name: str) -> Column:
    """Cast a column to a valid UTF-8 string, replacing null with the empty string."""
    return F.make_valid_utf8(F.coalesce(column(name).cast("string"), F.lit("")))


def broadcast(value: object) -> Broadcast:
    """Broadcast a value to the Python workers, along with the code needed to unpickle it."""
    spark = SparkSession.active()
    distribute_library(spark)
    return spark.sparkContext.broadcast(value)


def broadcast_method(func: Callable) -> Callable:
    """Broadcast a model's method, so that workers reuse the model and its caches across tasks."""
    broadcast_func = broadcast(func)
    return lambda *args: broadcast_func.value(*args)


def distribute_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, whether or not it is installed there."""
    sc = spark.sparkContext
    with _distribution_lock:
        if any(path.endswith(_LIBRARY_ZIP_NAME) for path in sc.listFiles):
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for name, source in _iter_source_files(files("tidemark"), "tidemark"):
                archive.writestr(name, source.read_bytes())
        folder = Folder(spark, new_scratch_folder(spark, "library"))
        folder.write_bytes(_LIBRARY_ZIP_NAME, zip_buffer.getvalue())
        sc.addPyFile(f"{folder.uri}/{_LIBRARY_ZIP_NAME}")


def _iter_source_files(
    folder: Traversable, path: str
) -> Iterator[tuple[str, Traversable]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry


def chunk_row_indices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> list[np.ndarray]:
    """Group row indices into chunks of about ``chunk_bytes`` of text, never splitting a text.

    Texts of similar length are grouped together, which suits code that vectorises across them.
    """
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    order = np.argsort(sizes, kind="stable")
    chunk_ids = np.cumsum(sizes[order]) // chunk_bytes
    return np.split(order, np.flatnonzero(np.diff(chunk_ids)) + 1)


def apply_text_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    *columns: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of ``columns`` as an Arrow UDF. The text column must come first."""
    distribute_library(SparkSession.active())

    def apply(*arrays: pa.Array) -> pa.Array:
        chunks = chunk_row_indices(arrays[0], chunk_bytes)
        chunk_results = (
            func(*(array.take(indices) for array in arrays)) for indices in chunks
        )
        result = pa.concat_arrays(chunk_results).take(
            np.argsort(np.concatenate(chunks))
        )
        pa.default_memory_pool().release_unused()
        return result

    return F.arrow_udf(apply, return_type)(*columns)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` after distributing this library to the executors."""
    distribute_library(df.sparkSession)
    return df.mapInArrow(lambda batches: func(batches), schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Run :func:`map_batches` with a function that iterates over rows, e.g. a reader or writer."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(offset, 64)
            for batch in batches
            for offset in range(0, len(batch), 64)
        )
        buffer, buffer_bytes = [], 0
        for row in func(
            row for batch_slice in slices for row in batch_slice.to_pylist()
        ):
            buffer.append(row)
            if (
                buffer_bytes := buffer_bytes + sum(map(sys.getsizeof, row.values()))
            ) >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return map_batches(df, apply, schema)


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch into chunks by its ``text`` column, using :func:`chunk_row_indices`."""
    for batch in batches:
        for indices in chunk_row_indices(batch["text"]):
            yield batch.take(indices)


def build_list_array(
    values: np.ndarray | pa.Array, row_indices: np.ndarray, num_rows: int
) -> pa.ListArray:
    """Group ``values`` into ``num_rows`` lists by ``row_indices``, which must be ascending."""
    offsets = np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def build_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
