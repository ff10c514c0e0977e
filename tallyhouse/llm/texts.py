"""Helpers for reading the text column and passing it to Python UDFs in size-bounded slices."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

# Intermediate arrays are many times larger than the text, so Arrow batches are sliced to this size.
SLICE_BYTES = 4 * 2**20


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to a 64-bit integer."""
    return col("doc_id").cast("long").alias("doc_id")


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and sanitized ``text``, the columns that most operators read."""
    return docs.select(doc_id(), sanitize_text().alias("text"))


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to UTF-8 bytes, so ``split``, ``strip`` and ``lower`` apply only to ASCII."""
    return texts.cast(pa.binary()).to_pylist()


def iter_slices(values: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield contiguous slices of about ``target_bytes``. Individual strings are never split."""
    sizes = pc.binary_length(values).to_numpy().astype(np.int64)
    slice_ids = (np.cumsum(sizes) - sizes) // target_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(values)]))


def make_text_udf(
    func: Callable[[pa.Array], Sequence], result_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from ``func``, which maps a slice of non-null texts to one value each."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.array(func(texts[row_slice]), arrow_type)
            for row_slice in iter_slices(texts)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return arrow_udf(apply_to_slices, spark_type)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence[Sequence]],
    schema: str,
    sized_by: str = "text",
) -> DataFrame:
    """Apply ``func`` to each slice of ``df``. It returns any number of rows in columnar form."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply_to_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch[sized_by]):
                yield pa.record_batch(list(func(batch[row_slice])), schema=arrow_schema)

    return df.mapInArrow(apply_to_slices, schema)


def broadcast_per_worker(spark: SparkSession, obj: object) -> Broadcast:
    """Broadcast a bounded-size object so each Python worker reuses its own copy across tasks."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(obj),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())
