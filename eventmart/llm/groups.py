"""Sorted Arrow batches as whole groups of rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], column: str, rows: int = 1) -> Iterator[pa.Table]:
    """Tables that end where the value of a sorted column changes, of at least `rows` rows but for the last."""
    held, count = [], 0
    for batch in batches:
        held.append(batch)
        count += len(batch)
        if count >= rows:
            table = pa.Table.from_batches(held).combine_chunks()
            values = table.column(column).to_numpy()
            last = int(np.argmax(values == values[-1]))
            if last:
                yield table.slice(0, last)
            held = table.slice(last).to_batches()
            count -= last
    if count:
        yield pa.Table.from_batches(held).combine_chunks()
