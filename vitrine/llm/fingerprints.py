"""Document fingerprints whose likeness follows how well two texts compress together.

A text is parsed into Lempel-Ziv phrases: each is the shortest run of words not
yet in its dictionary.  The smallest hashes of the phrase set are the
fingerprint; two of them estimate the share of phrases that two texts have in
common.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.hashing import mix, row_groups, span_hashes, text_bytes, word_spans, NOT_SPACE

HASHES = 64
#: Words longer than this are read in pieces, so texts without spaces have phrases too.
PIECE_BYTES = 24
_MASK = (1 << 61) - 1


def word_pieces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words, long ones in pieces, and the bounds of each row's."""
    data, bounds = text_bytes(texts)
    starts, ends = word_spans(data, bounds, NOT_SPACE)
    pieces = -(-(ends - starts) // PIECE_BYTES)
    place = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = np.repeat(starts, pieces) + place * PIECE_BYTES
    ends = np.minimum(starts + PIECE_BYTES, np.repeat(ends, pieces))
    return span_hashes(data, starts, ends), np.searchsorted(starts, bounds)


def phrases(words: list[int]) -> set[int]:
    """Hashes of the phrases that a list of word hashes is parsed into."""
    known: set[int] = set()
    phrase = 0
    for word in words:
        phrase = (phrase * 31 + word) & _MASK
        if phrase not in known:
            known.add(phrase)
            phrase = 0
    return known


def fingerprints(texts: list[str]) -> list[np.ndarray]:
    """The ``HASHES`` smallest phrase hashes of each text; fewer if it has fewer phrases."""
    words, bounds = word_pieces(pa.array(texts, pa.string()))
    words = (words >> np.uint64(3)).tolist()
    found = (phrases(words[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()))
    hashed = ((mix(np.fromiter(x, np.uint64, len(x))) >> np.uint64(32)).astype(np.uint32) for x in found)
    return [np.unique(x)[:HASHES] for x in hashed]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common phrases, 0 to 1; two empty texts are alike."""
    either = np.union1d(a, b)[:HASHES]
    if not len(either):
        return 1.0
    return float(np.isin(either, np.intersect1d(a, b, assume_unique=True)).mean())


def with_neighbour(docs: DataFrame, compute: Callable[[list[str], list[str]], list[pa.Array]], fields: str) -> DataFrame:
    """``doc_id`` and ``fields``, computed from each text and that of the next document by ``doc_id``.

    The last document is followed by the first.  Documents are spread by ranges
    of ``doc_id``; the first of each range also goes to the range before, so no
    task needs more than its own range.  Null texts are empty; a null ``doc_id``
    comes before all others, and equal ones follow by text.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "place", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    )
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.approxQuantile("place", [i / ranges for i in range(1, ranges)], 0.25 / ranges)
    splits = [float("-inf"), *sorted({0.0, *cuts}), float("inf")]  # a table may have no cuts
    docs = Bucketizer(splits=splits, inputCol="place_", outputCol="range").transform(
        docs.withColumn("place_", F.col("place").cast("double"))
    ).withColumn("guard", F.lit(False))
    firsts = docs.groupBy("range").agg(F.min("place").alias("place")).orderBy("range").collect()  # one for each range
    before = [(row.place, firsts[i - 1].range) for i, row in enumerate(firsts)]
    guards = (
        docs.drop("range").join(F.broadcast(spark.createDataFrame(before, "place long, range double")), "place")
        .withColumn("guard", F.lit(True)).select(*docs.columns)
    )
    rows = (
        docs.unionByName(guards).select("range", "guard", "place", "doc_id", "text")
        .repartition("range").sortWithinPartitions("range", "guard", "place", "text")
    )
    names = [part.strip().split(" ")[0] for part in fields.split(",")]

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: list[dict] = []
        for batch in batches:
            for part in row_groups(batch, "text", 2 << 20):
                rows = last + part.select(["range", "guard", "doc_id", "text"]).to_pylist()
                last = rows[-1:]
                both = [(a, b) for a, b in zip(rows, rows[1:]) if not a["guard"] and a["range"] == b["range"]]
                if both:
                    found = compute([a["text"] for a, _ in both], [b["text"] for _, b in both])
                    yield pa.record_batch(
                        [pa.array([a["doc_id"] for a, _ in both], part.schema.field("doc_id").type), *found],
                        names=["doc_id", *names],
                    )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(pairs, f"doc_id {kind}, {fields}")


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as much of the start of ``following``."""
    cut = len(text) // 4
    return text[: len(text) - cut] + following[:cut]
