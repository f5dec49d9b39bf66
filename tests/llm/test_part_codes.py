"""Vector codes against plain loops over Python integers."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrine.llm.part_codes import encode_vectors, nearest, walsh


def expected(rows, parts, entries, rounds, scale=4096):
    """``{key: [(code, error), ...]}`` and the codebooks."""
    kept = [(k, [math.floor(scale * x) for x in v]) for k, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][1]) // parts
    cut = [(k, [v[i * width:(i + 1) * width] for i in range(parts)]) for k, v in kept]
    books = [[v[i] for _, v in sorted(cut)[:entries]] for i in range(parts)]

    def closest(part, book):
        return min((sum((x - y) ** 2 for x, y in zip(part, entry)), n) for n, entry in enumerate(book))

    for _ in range(rounds):
        for i, book in enumerate(books):
            groups = [[] for _ in book]
            for _, v in cut:
                groups[closest(v[i], book)[1]].append(v[i])
            books[i] = [[sum(c) // len(g) for c in zip(*g)] if g else old for g, old in zip(groups, book)]
    out = {}
    for k, v in cut:
        found = [closest(part, book) for part, book in zip(v, books)]
        out.setdefault(k, []).append(("".join(f"{n:02x}" for _, n in found), sum(d for d, _ in found)))
    return {k: sorted(v) for k, v in out.items()}, books


@pytest.mark.parametrize("width,parts,entries", [(6, 2, 5), (8, 8, 3), (12, 1, 16)])
def test_codes_equal_plain_loops(spark, width, parts, entries):
    rng = random.Random(width)
    # Coarse values give ties, and few of them leave entries without parts.
    rows = [(i, [rng.choice([-1.5, -0.5, -0.1, 0.0, 0.25, 1.0]) for _ in range(width)]) for i in range(150)]
    rows += rows[:20] + [(7, rows[9][1]), (900, None), (901, [None] * width), (902, [math.nan] * width), (903, [math.inf] * width)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("code", F.lit("clash"))
    coded, books = encode_vectors(vectors.repartition(5), parts=parts, entries=entries, rounds=4)
    found = {}
    for r in coded.collect():
        found.setdefault(r.vec_id, []).append((r.code, r.error))
    rows = [(k, v and [x if x is None else float(np.float32(x)) for x in v]) for k, v in rows]
    want, want_books = expected(rows, parts, entries, 4)
    assert {k: sorted(v) for k, v in found.items()} == want
    assert books.tolist() == want_books


def test_small_and_odd_tables(spark):
    schema = "vec_id long, embedding array<float>, label int"
    assert encode_vectors(spark.createDataFrame([], schema))[0].collect() == []
    assert encode_vectors(spark.createDataFrame([(1, None, 1)], schema))[0].collect() == []
    two = spark.createDataFrame([(1, [0.5] * 8, None), (2, [-0.5] * 8, 3)], schema)
    assert {(r.vec_id, r.code, r.error, r.label) for r in encode_vectors(two)[0].collect()} == {(1, "00" * 8, 0, None), (2, "01" * 8, 0, 3)}
    with pytest.raises(ValueError, match="equal parts"):
        encode_vectors(spark.createDataFrame([(1, [1.0] * 9, 1)], schema))
    with pytest.raises(ValueError, match="too large"):
        encode_vectors(spark.createDataFrame([(1, [1e15] * 8, 1)], schema))


def test_transform_scales_distances():
    rng = np.random.default_rng(1)
    a, b = rng.integers(-5000, 5000, (2, 40, 6))
    assert np.array_equal(((walsh(a) - walsh(b)) ** 2).sum(axis=1), 8 * ((a - b) ** 2).sum(axis=1))
    plain = ((a[:, None] - b[None]) ** 2).sum(axis=2)
    assert np.array_equal(nearest(a, b)[0], plain.argmin(axis=1))
    assert np.array_equal(nearest(a, b)[1], plain.min(axis=1))
