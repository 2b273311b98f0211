"""Run a function over whole texts, a bounded slice of documents at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of `batch` whose `column` holds about `size` bytes, or list items, each; a longer text is a part of its own."""
    values = batch.column(column)
    length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    lengths = pc.fill_null(length(values), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = np.concatenate([[0], np.cumsum(lengths)[:-1]]) // size if len(lengths) else np.array([])
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
    for start, end in zip(cuts[:-1], cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def with_results(
    docs: DataFrame, results: str, start: Callable[[], Callable[..., list]], *columns: str
) -> DataFrame:
    """`docs` with result columns computed from `columns` (`text` by default), in one pass and without a shuffle.

    `results` declares the result columns as DDL. `start` runs once in each task
    and returns the function that takes a list of values (None where null) for
    each of `columns` and returns one sequence per result column.
    """
    columns = columns or ("text",)
    added = StructType.fromDDL(results)
    taken = {name.lower() for name in added.names}
    kept = [f for f in docs.schema.fields if f.name.lower() not in taken]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for part in slices(batch, columns[0]):
                values = compute(*(part.column(c).to_pylist() for c in columns))
                yield pa.RecordBatch.from_arrays(
                    [part.column(f.name) for f in kept] + [pa.array(v) for v in values],
                    names=[f.name for f in kept] + added.names,
                )

    return docs.mapInArrow(run, StructType(kept + added.fields))


def whole_groups(batches: Iterator[pa.RecordBatch], column: str, size: int) -> Iterator[pa.RecordBatch]:
    """The rows of sorted batches again, cut so that equal values of `column` stay together.

    A part holds `size` rows or the few more that its last group has, unless the rows end.
    """
    held: list[pa.RecordBatch] = []
    for batch in chain(batches, [None]):
        if batch is not None:
            held.append(batch)
            if sum(b.num_rows for b in held) <= size:
                continue
        if not held:
            return
        rows = pa.concat_batches(held)
        values = rows.column(column).to_numpy()
        starts = np.flatnonzero(values[1:] != values[:-1]) + 1
        done = 0
        while (at := np.searchsorted(starts, done + size)) < len(starts):
            yield rows.slice(done, starts[at] - done)
            done = int(starts[at])
        held = [rows.slice(done)] if batch is not None else []
        if batch is None and rows.num_rows > done:
            yield rows.slice(done)
