"""Helpers for running Arrow functions in Spark tasks, slicing text batches to limit memory usage."""

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from cardsieve.cluster import get_shared_dir
from cardsieve.llm.arrays import chunk_by_size
from cardsieve.sources.files import publish_bytes

Batches = Iterable[pa.RecordBatch]

# Intermediate arrays use about 20x the size of a slice's text. A text above this limit gets its own slice.
TEXT_SLICE_BYTES = 3 << 20

_PACKAGE_NAME = __name__.partition(".")[0]
_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def _iter_module_sources(
    folder: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package once per application so executors can import it without installing it."""
    with _lock:
        if spark.sparkContext.applicationId in _shipped_app_ids:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for name, source in _iter_module_sources(
                resources.files(_PACKAGE_NAME), _PACKAGE_NAME
            ):
                archive.writestr(name, source)
        path = f"{get_shared_dir(spark)}/{_PACKAGE_NAME}-{uuid.uuid4().hex}.zip"
        publish_bytes(spark, path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_app_ids.add(spark.sparkContext.applicationId)


def _chunk_texts(texts: pa.Array) -> Iterator[slice]:
    return chunk_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy(), TEXT_SLICE_BYTES
    )


def slice_text_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``TEXT_SLICE_BYTES`` in the ``text`` column."""
    for batch in batches:
        for row_slice in _chunk_texts(batch["text"]):
            yield batch[row_slice]


def records(batches: Batches) -> Iterator[dict]:
    """Yield rows as dicts, converting a few at a time to limit memory usage for large rows."""
    for batch in batches:
        for start in range(0, len(batch), 64):
            yield from batch.slice(start, 64).to_pylist()


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def make_text_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to a text column and any additional columns, one slice at a time."""
    ship_library(spark)

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        row_slices = _chunk_texts(columns[0])
        return pa.concat_arrays(
            [
                func(*(column[row_slice] for column in columns))
                for row_slice in row_slices
            ]
        )

    # Mark as nondeterministic so the optimizer does not inline the UDF into filters on its result and run it twice.
    return arrow_udf(apply_in_slices, return_type).asNondeterministic()
