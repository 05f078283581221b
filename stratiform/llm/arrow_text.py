"""UTF-8 bytes of Arrow string columns as numpy views."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

TEXT_ROWS = 1000
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def short_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs started inside hand at most ``TEXT_ROWS`` rows at a time to Python, so that few whole texts are in memory."""
    usual = spark.conf.get(_BATCH_ROWS)
    if not 0 < int(usual) <= TEXT_ROWS:
        spark.conf.set(_BATCH_ROWS, str(TEXT_ROWS))
    try:
        yield
    finally:
        spark.conf.set(_BATCH_ROWS, usual)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and its row offsets into them (one more than rows); nulls are empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    buffer = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return buffer[at[0] : at[-1]], at - at[0]


def runs(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut rows into runs (first, end) of at most ``limit`` bytes; a longer row is a run alone."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        end = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        end = min(rows, max(end, first + 1))
        yield first, end
        first = end
