"""Compress vectors to a few bytes: each part of a vector becomes the number of its nearest codebook entry.

All arithmetic is on integers, so every run on any cluster gives the same codes.
Components are scaled and rounded down.  Parts and entries, padded with zeros to
a power of two, go through a Walsh-Hadamard transform: it scales all squared
distances by the same number and moves most of a difference into the slowest
waves.  Those are compared first, so most entries are ruled out early.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.common import fresh_dir
from vitrine.llm.columns import with_computed
from vitrine.llm.hashing import row_groups

#: Waves that are compared before each time entries are ruled out.
WAVES = 2


def walsh(rows: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row, its waves by their number of sign changes; zeros fill rows up."""
    n, width = rows.shape
    full = 1 << (width - 1).bit_length()
    return _waves(np.pad(rows, ((0, 0), (0, full - width))))[:, _by_sign_changes(full)]


def _waves(rows: np.ndarray) -> np.ndarray:
    n, width = rows.shape
    half = 1
    while half < width:
        pairs = rows.reshape(n, -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
        half *= 2
    return rows


def _by_sign_changes(width: int) -> np.ndarray:
    return np.argsort((np.diff(_waves(np.eye(width, dtype=np.int64)), axis=1) != 0).sum(axis=1))


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``parts`` the nearest row of ``entries``, the first one of several, and the squared distance."""
    if not len(parts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    a, b = walsh(parts), walsh(entries)
    so_far = ((a[:, None, :WAVES] - b[None, :, :WAVES]) ** 2).sum(axis=2)
    bound = ((a - b[so_far.argmin(axis=1)]) ** 2).sum(axis=1)  # what one entry reaches; farther ones are out
    row, entry = np.nonzero(so_far <= bound[:, None])
    so_far = so_far[row, entry]
    for wave in range(WAVES, a.shape[1], WAVES):
        waves = slice(wave, wave + WAVES)
        so_far = so_far + ((a[row, waves] - b[entry, waves]) ** 2).sum(axis=1)
        left = so_far <= bound[row]
        row, entry, so_far = row[left], entry[left], so_far[left]
    least = np.minimum.reduceat(so_far, np.searchsorted(row, np.arange(len(parts))))
    best = np.flatnonzero(so_far == least[row])
    best = best[np.searchsorted(row[best], np.arange(len(parts)))]
    return entry[best], so_far[best] // a.shape[1]


def encode_vectors(
    vectors: DataFrame, column: str = "embedding", key: str = "vec_id",
    parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096,
) -> tuple[DataFrame, np.ndarray]:
    """``vectors`` with ``code`` and ``error`` in place of ``column``, and the codebooks.

    Each component ``x`` counts as ``floor(scale * x)``.  ``code`` is the entry of
    each of the ``parts`` equal parts, two hex digits each, and ``error`` the sum
    of their squared distances.  The codebooks, an array over part, entry and
    component, start as the vectors with the smallest ``key`` (of equal keys, the
    smallest vectors) and move to the rounded-down means of their parts
    ``rounds`` times; an entry without parts stays.  With fewer vectors than
    ``entries`` there are only so many entries.

    Rows whose vector is null, empty or holds a null, an infinity or a NaN are dropped;
    repeated rows stay.  Without any row left, the result is empty.  All
    vectors must have one length that ``parts`` divides.  Components
    so large that squared distances would not fit into 64 bits are an error.
    """
    if not 0 < entries <= 256:
        raise ValueError(f"a code has room for 1 to 256 entries, not {entries}")
    spark = vectors.sparkSession
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(column, lambda x: F.floor(x.cast("double") * scale))
    folder = fresh_dir(spark, "part-codes")
    rows = vectors.where((F.size(column) > 0) & finite).withColumn("__whole", whole).drop(column)
    rows.write.parquet(folder)
    rows = spark.read.schema(rows.schema).parquet(folder)

    least, length, largest = rows.agg(
        F.min(F.size("__whole")), F.max(F.size("__whole")),
        F.max(F.greatest(F.array_max("__whole"), -F.array_min("__whole"))),
    ).first()
    if length and (least != length or length % parts):
        raise ValueError(f"vectors of {least} to {length} components can't be cut into {parts} equal parts")
    width = (length or parts) // parts
    if (2 * (largest or 0) * 2 * width) ** 2 >= 1 << 63:
        raise ValueError(f"components up to {largest / scale} are too large for exact distances")

    first = rows.select(key, "__whole").orderBy(key, "__whole").limit(entries).collect()
    books = np.array([row["__whole"] for row in first], np.int64).reshape(len(first), parts, width).swapaxes(0, 1)
    for _ in range(rounds if len(first) else 0):
        books = _means(rows.select("__whole"), books)

    def assign(values: pa.Array) -> list[pa.Array]:
        whole = _matrix(values, parts, width)
        found = [nearest(whole[:, i], books[i]) for i in range(parts)]
        codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
        return [pa.array([row.tobytes().hex() for row in codes], pa.string()), pa.array(sum(error for _, error in found))]

    return with_computed(rows, "__whole", "code string, error bigint", assign).drop("__whole"), books


def _matrix(column: pa.Array, parts: int, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, parts, width)


def _means(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round; each task sends the sums of its parts by entry, whatever its number of rows."""
    parts, entries, width = books.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, width + 1), np.int64)  # the last column counts
        for batch in batches:
            for group in row_groups(batch, "__whole"):
                whole = _matrix(group.column("__whole"), parts, width)
                for i in range(parts):
                    entry, _ = nearest(whole[:, i], books[i])
                    np.add.at(total[i, :, :width], entry, whole[:, i])
                    total[i, :, width] += np.bincount(entry, minlength=entries)
        cells = np.flatnonzero(total)
        yield pa.record_batch([pa.array(cells), pa.array(total.ravel()[cells])], names=["cell", "total"])

    total = np.zeros(parts * entries * (width + 1), np.int64)
    for row in rows.mapInArrow(sums, "cell bigint, total bigint").groupBy("cell").agg(F.sum("total")).collect():
        total[row[0]] = row[1]
    total = total.reshape(parts, entries, width + 1)
    count = total[:, :, width:]
    return np.where(count > 0, total[:, :, :width] // np.maximum(count, 1), books)
