"""Helpers for operators that work on Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute

# Text handled at once inside a task, so that memory does not depend on how long texts are.
PIECE_BYTES = 8 << 20


def small_pieces(batches: Iterable[pa.RecordBatch], column: str,
                 most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the strings of `column` take at most `most` bytes in each piece,
    or the piece is a single row."""
    for batch in batches:
        start, size = 0, 0
        lengths = pa.compute.binary_length(batch.column(column)).fill_null(0).to_pylist()
        for row, length in enumerate(lengths):
            if size + length > most and row > start:
                yield batch.slice(start, row - start)
                start, size = row, 0
            size += length
        if batch.num_rows > start:
            yield batch.slice(start)
