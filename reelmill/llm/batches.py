"""Helpers for running NumPy code on Spark's Python workers in batches of bounded size."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

import reelmill
from reelmill.sources import folders

# Limit Arrow batches by bytes, because the default limit of 10,000 rows does not bound their size.
ARROW_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * 1024 * 1024

_prepared_contexts: weakref.WeakSet = weakref.WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the Python workers and set the Arrow batch byte limit if it is not already configured."""
    if spark.conf.get(ARROW_BYTES_SETTING, None) is None:
        spark.conf.set(ARROW_BYTES_SETTING, str(BATCH_BYTES))
    if spark.sparkContext in _prepared_contexts:
        return
    package_dir = Path(reelmill.__file__).parent
    # If the library was imported from an archive, --py-files has already shipped it to the workers.
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        path = f"{folders.create_scratch_folder(spark)}/reelmill-workers.zip"
        folders.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
    _prepared_contexts.add(spark.sparkContext)


def text_batches(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[pa.Array]:
    """Yield batches of roughly `max_bytes`. Nulls become empty strings, and individual texts are never split."""
    texts = texts.cast(pa.large_string()).fill_null("")
    sizes = pc.binary_length(texts).to_numpy() + 1
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // max_bytes, prepend=-1)
    )
    for start, stop in zip(starts, [*starts[1:], len(texts)]):
        yield texts[start:stop]


def map_texts(
    spark: SparkSession,
    text: Column | str,
    batch_fn: Callable[[pa.Array], list],
    schema_ddl: str,
    max_bytes: int = BATCH_BYTES,
) -> Column:
    """Build a struct column of type `schema_ddl`. `batch_fn` maps a batch of whole texts to one sequence per field."""
    prepare_workers(spark)
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def process_texts(texts: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_type)]
        for batch in text_batches(texts, max_bytes):
            columns = [
                pa.array(values, field.type)
                for values, field in zip(batch_fn(batch), arrow_type)
            ]
            results.append(pa.StructArray.from_arrays(columns, fields=list(arrow_type)))
        return pa.concat_arrays(results)

    return process_texts(sanitize_text(text))


def sanitize_text(text: Column | str) -> Column:
    """Make text decodable in Python: nulls become empty strings and invalid UTF-8 becomes the replacement character."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns with the same names."""
    return df.withColumns(
        {name: struct[name] for name in df.select(struct).schema[0].dataType.names}
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges `[start, start + length)`."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(
        starts - (ends - lengths), lengths
    )


def range_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between each pair of consecutive offsets, which must run from 0 to `len(values)`."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], axis=0)
    return sums


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous ranges with the given lengths, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and value offsets of a string or binary array that contains no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from data bytes and value offsets. This is the inverse of `byte_view`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
