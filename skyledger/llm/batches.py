"""Apply vectorized functions to a DataFrame's texts in size-bounded chunks, without a shuffle."""

import pickle
from collections.abc import Callable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Intermediate arrays take roughly 20 times the memory of the input text.
CHUNK_BYTES = 1 << 20


def iter_chunks(rows: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield chunks of whole texts or lists of 4-byte numbers. A chunk exceeds `chunk_bytes` by at most its last row."""
    sizes = (
        pc.multiply(pc.list_value_length(rows), 4)
        if pa.types.is_list(rows.type)
        else pc.binary_length(rows)
    )
    end_offsets = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64)
    first = 0
    while first < len(rows):
        last = int(
            np.searchsorted(
                end_offsets, (end_offsets[first - 1] if first else 0) + chunk_bytes
            )
        )
        yield rows[first : last + 1]
        first = last + 1


def map_chunks(
    func: Callable[[pa.Array], Mapping[str, Any]],
    column: Column,
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Build a struct column by applying `func` to each chunk. `func` returns one array per field of `schema`."""

    @F.arrow_udf(schema)
    def process_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunks(batch, chunk_bytes):
                yield pa.record_batch(dict(func(chunk))).to_struct_array()
            # Workers are reused across tasks and would otherwise retain their peak memory allocation.
            pa.default_memory_pool().release_unused()

    return process_chunks(column)


class _PickledByValue:
    """Serializes a value with cloudpickle so the receiver can unpickle it without importing its classes."""

    def __init__(self, value: Any) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model of bounded size to each executor once. Workers reuse their copy across tasks."""
    return spark.sparkContext.broadcast(_PickledByValue(model))
