"""Arrow and NumPy helpers for code that runs inside Spark tasks."""

import pickle
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

SLICE_BYTES = 2 << 20
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


class _PickleByValueWrapper:
    """A wrapper that unpickles as the wrapped value, even if the value's class cannot be imported."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an instance of a class from this package. The caller must ensure it is small enough."""
    return spark.sparkContext.broadcast(_PickleByValueWrapper(value))


@contextmanager
def bounded_batches(spark: SparkSession, batch_bytes: int) -> Iterator[None]:
    """Limit Arrow batches sent to Python to about ``batch_bytes`` for jobs the session runs in this context.

    Each task buffers several copies of a batch, both off-heap in the JVM and in Python. Rows are never split.
    """
    previous_limit = spark.conf.get(BATCH_BYTES_CONF_KEY, None)
    spark.conf.set(BATCH_BYTES_CONF_KEY, batch_bytes)
    try:
        yield
    finally:
        if previous_limit is None:
            spark.conf.unset(BATCH_BYTES_CONF_KEY)
        else:
            spark.conf.set(BATCH_BYTES_CONF_KEY, previous_limit)


def iter_slice_bounds(
    values: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Yield (start, stop) for slices of about ``slice_bytes``, keeping working memory independent of batch size."""
    sizes = pc.binary_length(values).to_numpy().astype(np.int64)
    slice_ids = (np.cumsum(sizes) - sizes) // slice_bytes
    return pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(values)]
    )


def iter_slices(values: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield the slices defined by ``iter_slice_bounds``. Individual texts are never split."""
    return (
        values[start:stop] for start, stop in iter_slice_bounds(values, slice_bytes)
    )


def iter_slices_across_arrays(
    arrays: Iterable[pa.Array], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield the same slices as ``iter_slices`` on the concatenated arrays, regardless of input array boundaries."""
    buffer, remaining_bytes = [], slice_bytes
    for values in arrays:
        while len(values):
            end_offsets = np.cumsum(pc.binary_length(values).to_numpy(), dtype=np.int64)
            num_values = min(
                int(np.searchsorted(end_offsets, remaining_bytes)) + 1, len(values)
            )
            buffer.append(values[:num_values])
            values = values[num_values:]
            remaining_bytes = remaining_bytes - end_offsets[num_values - 1]
            if remaining_bytes <= 0:
                yield pa.concat_arrays(buffer)
                buffer = []
                remaining_bytes = remaining_bytes % slice_bytes or slice_bytes
    if buffer:
        yield pa.concat_arrays(buffer)


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``0 .. length - 1`` for each length."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
