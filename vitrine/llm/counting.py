"""Sum fixed-size tables of counts over all partitions of a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vitrine.llm.columns import map_batches

BLOCK = 4096


def summed_tables(
    df: DataFrame, count: Callable[[Iterable[pa.RecordBatch]], dict[str, np.ndarray]], width: int
) -> dict[str, np.ndarray]:
    """Call ``count`` on each partition and add up the tables that it returns under the same name.

    Every table holds ``width`` counts, so what a task holds and what comes back
    to the driver depend on the number of names only, not on the rows.  Tables
    travel in blocks, which spreads the sums over many tasks.
    """
    schema = "name string, block int, counts binary"

    def rows(blocks: dict[tuple[str, int], np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            [pa.array([n for n, _ in blocks], pa.string()), pa.array([b for _, b in blocks], pa.int32()),
             pa.array([x.tobytes() for x in blocks.values()], pa.binary())],
            names=["name", "block", "counts"],
        )

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, table in count(batches).items():
            parts = {(name, i // BLOCK): table[i: i + BLOCK].astype(np.int64) for i in range(0, width, BLOCK)}
            yield rows({key: part for key, part in parts.items() if part.any()})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[tuple[str, int], np.ndarray] = {}
        for batch in batches:
            for name, block, counts in zip(*(batch.column(i).to_pylist() for i in range(3))):
                part = np.frombuffer(counts, dtype=np.int64)
                total[name, block] = total[name, block] + part if (name, block) in total else part
        yield rows(total)

    out: dict[str, np.ndarray] = {}
    summed = map_batches(map_batches(df, partial, schema).repartition("name", "block"), add, schema)
    for row in summed.toLocalIterator():
        table = out.setdefault(row.name, np.zeros(width, dtype=np.int64))
        part = np.frombuffer(row.counts, dtype=np.int64)
        table[row.block * BLOCK: row.block * BLOCK + len(part)] = part
    return out
