"""Rows of one key together, for tasks that read sorted partitions as Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def gathered(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` with equal keys in one partition and next to each other."""
    return rows.repartition(*keys).sortWithinPartitions(*keys)


def groups(batches: Iterator[pa.RecordBatch], keys: Sequence[str], least: int = 1) -> Iterator[pa.Table]:
    """The rows of each key, from ``gathered`` rows; keys of fewer than ``least`` rows are passed over."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        if held and any(held[-1].column(k)[-1] != batch.column(k)[0] for k in keys):
            yield from _large_enough(held, least)
            held = []
        changed = np.zeros(batch.num_rows - 1, bool)
        for k in keys:
            values = batch.column(k)
            changed |= pc.fill_null(pc.not_equal(values[1:], values[:-1]), True).to_numpy(zero_copy_only=False)
        cuts = np.concatenate([[0], np.flatnonzero(changed) + 1, [batch.num_rows]])
        if len(cuts) == 2:
            held.append(batch)
            continue
        yield from _large_enough([*held, batch.slice(0, cuts[1])], least)
        sizes = np.diff(cuts)
        for i in np.flatnonzero(sizes[1:-1] >= least) + 1:
            yield pa.Table.from_batches([batch.slice(cuts[i], sizes[i])])
        held = [batch.slice(cuts[-2])]
    if held:
        yield from _large_enough(held, least)


def _large_enough(parts: list[pa.RecordBatch], least: int) -> Iterator[pa.Table]:
    if sum(p.num_rows for p in parts) >= least:
        yield pa.Table.from_batches(parts).combine_chunks()
