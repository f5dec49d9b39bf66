"""Shards by size: every row once, even sizes, gapless slots, also where one text fills several shards."""

import random
from collections import defaultdict

import pytest

from vitrine.llm.shards import split_by_bytes


def check(rows, found, shards, slack):
    """Made-up rows may repeat, so they are compared as bags."""
    assert sorted((r.doc_id or 0, r.text or "") for r in found) == sorted((i or 0, t or "") for i, t in rows)
    assert all(r.size == len((r.text or "").encode()) + 16 for r in found)
    slots, sizes = defaultdict(list), defaultdict(int)
    for r in found:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(sizes) <= set(range(shards))
    mean = sum(sizes.values()) / shards
    assert max(abs(sizes[i] - mean) for i in range(shards)) <= slack


def test_sizes_are_even(spark):
    rng = random.Random(3)
    rows = [(i, "é" * rng.randint(0, 300)) for i in range(3000)]
    rows += [(i, "one text that fills several shards " * 9) for i in range(3000, 5000)]
    rows += [(7, "the same row again and again " * 10)] * 1500 + [(None, None)] * 40
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'clash' AS shard").repartition(6)
    for shards in (1, 7, 12):
        found = split_by_bytes(docs, shards).collect()
        check(rows, found, shards, 650 + 0.004 * sum(r.size for r in found) / shards)


def test_equal_texts_stay_together(spark):
    """Few rows of each text: no cut has to go through them."""
    rows = [(i, f"text {i % 4000} " * 5) for i in range(12_000)]
    found = split_by_bytes(spark.createDataFrame(rows, "doc_id long, text string"), 2).collect()
    homes = defaultdict(set)
    for r in found:
        homes[r.text].add(r.shard)
    assert all(len(h) == 1 for h in homes.values())


def test_few_rows(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None), (3, "a long text " * 1000)], "doc_id long, text string")
    check([tuple(r) for r in docs.collect()], split_by_bytes(docs, 5).collect(), 5, 13_000)
    assert split_by_bytes(docs.limit(0), 5).collect() == []
    with pytest.raises(ValueError):
        split_by_bytes(docs, 0)
