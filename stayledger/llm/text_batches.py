"""Adds columns computed in Python, batch by batch, to a table of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: UTF-8 bytes of text worked on at once; one longer text is a batch of its own.
BATCH_BYTES = 4_000_000


def text_slices(batch: pa.RecordBatch, column: str, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Split a batch so that each part holds at most `limit` bytes of text, or one row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Columns of rows sorted by the first column, cut only between its values.

    A value's rows are held together in one task.
    """

    def column(values: pa.Array) -> np.ndarray | list:
        return values.to_pylist() if pa.types.is_binary(values.type) else values.to_numpy()

    def joined(parts: list[pa.RecordBatch]) -> list:
        return [column(pa.concat_arrays([part.column(k) for part in parts])) for k in range(parts[0].num_columns)]

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            keys = batch.column(0).to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if held and (cut or held[-1].column(0)[-1].as_py() != keys[-1]):
                yield joined([*held, batch.slice(0, cut)])
                held = []
            elif cut:
                yield joined([batch.slice(0, cut)])
            held.append(batch.slice(cut))
    if held:
        yield joined(held)


def with_text_columns(
    table: DataFrame,
    column: str,
    added: StructType,
    start: Callable[[], Callable[[pa.RecordBatch], list]],
    limit: int = BATCH_BYTES,
) -> DataFrame:
    """`table` with the columns `added`, which replace columns of the same names.

    `start` runs once per task and returns the function that computes the added
    columns of a batch (lists or Arrow arrays, in the order of `added`). A batch has
    `limit` bytes of text or one row. No rows move between tasks.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    names = {name.lower() for name in added.names}
    kept = [field for field in table.schema if field.name.lower() not in names]
    types = [to_arrow_type(field.dataType) for field in added]
    kept_names = [field.name for field in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for part in text_slices(batch, column, limit):
                new = [
                    values if isinstance(values, pa.Array) else pa.array(values, type=kind)
                    for values, kind in zip(compute(part), types, strict=True)
                ]
                yield pa.RecordBatch.from_arrays(
                    [part.column(name) for name in kept_names] + new, names=kept_names + added.names
                )

    return table.mapInArrow(run, StructType([*kept, *added]))
