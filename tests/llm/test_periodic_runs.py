"""Periodic runs against a search that tries every period at every place."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrine.llm.periodic_runs import digest, find_runs, runs


def expected(words, least_words=6, least_repeats=4):
    found = []
    for period in range(1, len(words) // least_repeats + 1):
        at = 0
        while at < len(words) - period:
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            shorter = any(words[at:at + length - p] == words[at + p:at + length] for p in range(1, period))
            if length >= max(least_words, least_repeats * period) and end > at and not shorter:
                found.append((at, length, period))
            at = end + 1
    return sorted(found)


def made_up(rng):
    """Made-up words of a small alphabet, with repeated phrases inside repeated phrases."""
    words = [rng.choice("abcd"[: rng.randint(1, 4)]) for _ in range(rng.randint(0, 12))]
    for _ in range(rng.randint(0, 3)):
        at = rng.randint(0, len(words))
        words[at:] = words[at:][: rng.randint(1, 9)] * rng.randint(1, 9)
        words += [rng.choice("abcde") for _ in range(rng.randint(0, 6))]
    return words[:160]


@pytest.mark.parametrize("least_words,least_repeats", [(6, 4), (1, 3), (12, 5)])
def test_runs_equal_a_plain_search(least_words, least_repeats):
    rng = random.Random(least_words)
    texts = [made_up(rng) for _ in range(400)]
    rows = np.cumsum([0, *map(len, texts)])
    found = runs(np.array([ord(w) for t in texts for w in t], np.int64), rows, least_words, least_repeats)
    got = [sorted((s - a, n, p) for s, n, p in found if a <= s < b) for a, b in zip(rows, rows[1:])]
    assert got == [expected(t, least_words, least_repeats) for t in texts]
    assert sum(map(len, got)) > 100


def test_texts(spark):
    """Nulls, blanks, repeated rows, other white space and clashing columns."""
    rows = [
        (1, None), (2, ""), (3, " \n\t"), (4, "a b a b a b a b"), (4, "a b a b a b a b"), (5, "x\x0bx\u00a0x x x x x x x"),
        (6, "one  Ha ha Ha ha Ha ha Ha ha\nHa two"), (None, "é é é é é é é"), (7, "a a a a a"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", F.lit("clash"))
    found = sorted((r.doc_id or 0, [tuple(x) for x in r.runs], r.collapsed) for r in find_runs(docs).collect())
    assert found == [
        (0, [(0, 7, 1)], "é"), (1, [], ""), (2, [], ""), (3, [], ""), (4, [(0, 8, 2)], "a b"), (4, [(0, 8, 2)], "a b"),
        (5, [(2, 6, 1)], "x x\u00a0x x"), (6, [(1, 9, 2)], "one Ha ha two"), (7, [], "a a a a a"),
    ]
    assert find_runs(docs.limit(0)).collect() == []


def test_long_text(spark):
    """One word 200,000 times, and a long period; both need few steps."""
    phrase = " ".join(f"w{i}" for i in range(20_000))
    docs = spark.createDataFrame([(1, "na " * 200_000), (2, f"start {phrase} {phrase} {phrase} {phrase} w0 end")], "doc_id long, text string")
    found = {r.doc_id: r for r in digest(find_runs(docs)).collect()}
    assert (found[1].n_runs, found[1].length, found[1].period, found[1].exponent_milli) == (1, 200_000, 1, 200_000_000)
    assert (found[2].n_runs, found[2].start, found[2].length, found[2].period) == (1, 1, 80_001, 20_000)


def test_digest_picks_the_most_repeats(spark):
    docs = spark.createDataFrame([(1, "b b b b b b a a a a a a c d c d c d c d c d c d"), (2, "none")], "doc_id long, text string")
    first, second = sorted(digest(find_runs(docs)).collect(), key=lambda r: r.doc_id)
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (3, 0, 6, 1, 6000)
    assert (second.n_runs, second.start, second.exponent_milli) == (0, None, None)
    assert first.runs_sha256 != second.runs_sha256
