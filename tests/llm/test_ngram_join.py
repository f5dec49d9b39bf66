"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

import pytest
from pyspark.sql import functions as F

from vitrine.llm.ngram_join import near_duplicates


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def expected(rows, size, percent):
    sets = {i: shingles(text, size) for i, text in rows}
    group = {i: i for i in sets}
    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def corpus(seed, n=260):
    """Made-up texts: copies, edits at random places, chains of edits and a passage that many share."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("aeioudnst") for _ in range(rng.randint(1, 6)))
    passage = [word() for _ in range(30)]
    texts = []
    for _ in range(n):
        kind = rng.random()
        if texts and kind < 0.6:
            words = rng.choice(texts[-40:]).split(" ")
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = word()
        else:
            words = [word() for _ in range(rng.randint(1, 150))]
            if kind > 0.8:
                at = rng.randrange(len(words))
                words[at:at] = passage
        texts.append(" ".join(words))
    odd = [None, "", " \n", "one two", "One  TWO\n", "one two three", "É a b c d", "é a b c d", "x y z a b"]
    return list(enumerate(texts + odd))


@pytest.mark.parametrize("size,percent", [(4, 85), (5, 80)])
def test_groups_equal_those_of_all_pairs(spark, size, percent):
    rows = corpus(size)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component_id", F.lit("clash"))
    found = near_duplicates(docs.repartition(5), size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected(rows, size, percent)
    assert len(found) == len(rows)


def test_long_texts(spark):
    """Made-up texts whose sizes lie on both sides of a change of map length; some are just too different."""
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("aeioudnst") for _ in range(7))
    rows = []
    for size in (1030, 2050, 4100):
        base = [word() for _ in range(size)]
        for change in (0.03, 0.12, 0.17, 0.3):
            at = int(size * change)
            rows += [base[at:], base + [word() for _ in range(at)], base[:-at] + [word() for _ in range(at)]]
    rows = list(enumerate(" ".join(words) for words in rows))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected(rows, 4, 85)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(docs).collect() == []


def test_copies_just_below_the_threshold(spark):
    """Made-up copies of one text with several changed words each: few are similar to the text or to each other."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("aeioudnst") for _ in range(7))
    base, other = ([word() for _ in range(90)] for _ in range(2))
    texts = [base]
    for i in range(500):
        words = list(base)
        if i % 5 == 0:  # a family within the family
            words[20:45] = other[20:45]
        if i % 7 == 0 and i > 20:  # a copy of a copy
            words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 9)):
            words[rng.randrange(len(words))] = word()
        texts.append(words)
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), 4, 85).collect()
    want = expected(rows, 4, 85)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == want
    assert 50 < len({group for _, group in want.values()}) < 450


def test_small_tables_are_not_broadcast_through_the_driver(spark):
    rows = [(1, "one two three four five six"), (2, "one two three four five six"), (3, "another text")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {row.doc_id: row.component_id for row in found.collect()} == {1: 1, 2: 1, 3: 3}
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()
