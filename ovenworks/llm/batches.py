"""Helpers for functions that map over Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import types as T


def slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces of about ``max_bytes`` of text, so that memory stays level when
    texts are long.  A text longer than that stands alone; none is cut."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def utf8_rows(column: pa.Array) -> list[bytes]:
    """Each text as UTF-8 bytes; null reads as empty."""
    return pc.fill_null(column, "").cast(pa.binary()).to_pylist()


def text_rows(column: pa.Array) -> list[str]:
    """Each text; null reads as empty."""
    return pc.fill_null(column, "").to_pylist()


def stretches(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All whole numbers from each start up to its end, one stretch after another."""
    size = end - start
    return np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)


def result_schema(source: T.StructType, key: str, fields: str) -> T.StructType:
    """The key column as it is in ``source``, then the columns of a DDL string."""
    return T.StructType([T.StructField(key, source[key].dataType), *T.StructType.fromDDL(fields).fields])

