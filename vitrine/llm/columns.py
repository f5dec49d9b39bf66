"""Work on DataFrames in Arrow batches, and add columns that are computed from a text column."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from vitrine.llm.hashing import ROW_GROUP_BYTES, row_groups

BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
#: About how many bytes of rows a Python worker gets at a time (one row at least).
BATCH_BYTES = 2 << 20


def map_batches(
    df: DataFrame, compute: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: StructType | str
) -> DataFrame:
    """``df.mapInArrow(compute, schema)`` with batches of ``BATCH_BYTES``.

    A batch exists several times, in the executor and in its Python worker, so
    Spark's usual 64 MB of long texts take several hundred MB.  A limit that
    the session already has is kept.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_CONF, None) is None:
        conf.set(BATCH_CONF, BATCH_BYTES)
    return df.mapInArrow(compute, schema)


def with_computed(
    df: DataFrame, column: str, fields: str, compute: Callable[[pa.Array], list[pa.Array]],
    limit: int = ROW_GROUP_BYTES,
) -> DataFrame:
    """``df`` with the columns that the DDL string ``fields`` names, computed from ``column``.

    ``compute`` gets the values of some neighbouring rows, about ``limit`` bytes at
    a time, and returns one array for each field.  Columns of ``df`` that have
    a field's name are replaced.
    """
    new = StructType.fromDDL(fields)
    kept = df.drop(*new.names)
    names, added = kept.columns, new.names
    source = kept.withColumn("__source", df[column]) if column in added else kept
    read = "__source" if column in added else column

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_groups(batch, read, limit):
                arrays = [part.column(name) for name in names] + compute(part.column(read))
                yield pa.record_batch(arrays, names=names + added)

    return map_batches(source, add, StructType(kept.schema.fields + new.fields))
