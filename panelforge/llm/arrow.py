"""Small helpers for steps that run over Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

# Rows turned into Python objects at a time; bounds a worker's memory when texts are long.
SLICE_ROWS = 256


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """The batches cut into slices of at most ``rows`` rows."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
