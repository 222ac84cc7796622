"""Arrow batch helpers shared by the operators' Python steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Text that one numpy step works on at a time; bounds a task's memory whatever the batch.
SLICE_BYTES = 2 << 20


def column_step(run: Callable[[Iterator[pa.Array]], Iterator[pa.Array]], returns: str,
                column: Column | str) -> Column:
    """``run`` as a column expression: it maps an iterator of Arrow arrays to arrays as long."""
    return F.arrow_udf(run, returns)(column)


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of about ``limit`` bytes of text; a longer text stands alone."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False),
                     dtype=np.int64)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of the concatenated ranges ``starts[i] .. starts[i] + lengths[i]``."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


def list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """An Arrow list array of ``values`` cut by ``lengths``."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
