"""Tables of fixed size that tell tasks about hashed values of the whole corpus.

A value's low bits name its cell. Other values may share the cell, so a table only spares work: what it lets through is
checked exactly. Tasks fill tables of their own, which are merged on the cluster; the driver gets one table.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 64
COUNTED, MARKED = 1 << 24, 1 << 24  # cells of the tables of counts and of marks


def cells_of(values: np.ndarray, size: int) -> np.ndarray:
    return (values & np.uint64(size - 1)).astype(np.int64)


def count(table: np.ndarray, values: np.ndarray) -> None:
    """Add the values to a table of 16-bit counts, which stop at the highest they can hold."""
    cells, times = np.unique(cells_of(values, len(table)), return_counts=True)
    table[cells] = np.minimum(table[cells] + times, 65535)


def table_rows(table: np.ndarray) -> Iterator[tuple[int, bytes]]:
    for part, cells in enumerate(table.reshape(PARTS, -1)):
        if cells.any():
            yield part, zlib.compress(cells.tobytes(), 1)


def merge_tables(rows: DataFrame, join: Callable[[np.ndarray, np.ndarray], np.ndarray], size: int, kind: type) -> np.ndarray:
    """One table from the tasks' tables, merged in two steps on the cluster."""

    def merge(group: pa.Table) -> pa.Table:
        cells = np.zeros(size // PARTS, kind)
        for x in group.column("cells"):
            cells = join(cells, np.frombuffer(zlib.decompress(x.as_py()), kind))
        return pa.table([group.column("part")[:1], pa.array([zlib.compress(cells.tobytes(), 1)], pa.binary())], names=["part", "cells"])

    some = rows.withColumn("some", F.pmod(F.xxhash64("cells"), F.lit(PARTS))).groupBy("part", "some").applyInArrow(merge, "part int, cells binary")
    table = np.zeros((PARTS, size // PARTS), kind)
    for row in some.groupBy("part").applyInArrow(merge, "part int, cells binary").collect():
        table[row["part"]] = np.frombuffer(zlib.decompress(row["cells"]), kind)
    return table.ravel()


def add_counts(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.minimum(a.astype(np.uint32) + b, 65535).astype(np.uint16)


def marked(values: DataFrame) -> np.ndarray:
    """A table in which the cells of all values (a bigint column) hold 1, or the highest mark (an int column) of theirs."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(MARKED, np.uint8)
        for batch in batches:
            marks = batch.column(1).to_numpy(zero_copy_only=False).astype(np.uint8) if batch.num_columns > 1 else np.uint8(1)
            np.maximum.at(table, cells_of(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64), MARKED), marks)
        rows = [*table_rows(table)]
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary())], names=["part", "cells"])

    return merge_tables(values.mapInArrow(run, "part int, cells binary"), np.maximum, MARKED, np.uint8)
