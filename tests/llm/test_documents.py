"""Toxicity, language, decontamination, fingerprints and training order on rows made up for the tests."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrine.llm import decontaminate, fingerprints, language, toxicity, training_order
from vitrine.llm.counting import summed_tables

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = [None, "", " \n", "12 34 !!", "word", "日本語"]
CLEAN = "the morning train leaves the old station and people read quietly about gardens rivers music bread and weather".split()


def texts(seed, n, extra=()):
    rng = random.Random(seed)
    return [" ".join(rng.choices(CLEAN, k=25) + ([rng.choice(extra)] if extra else [])) for _ in range(n)]


def test_disguised_insults_score_high_and_clean_texts_low(spark):
    bad = ["idiot", "moron", "stupid"]  # stand-ins for toxic words
    rows = texts(1, 60) + texts(2, 60, bad)
    disguised = ["read 1d10t about", "the i d i o t and", "m0r0n", "stuuuupid", "$tup!d people", "m.o.r.o.n"]
    docs = spark.createDataFrame(
        list(enumerate(rows + disguised + texts(3, 5) + ODD)), "doc_id long, text string"
    ).withColumn("score", F.lit("clash"))
    labels = spark.createDataFrame([(i, int(i >= 60)) for i in range(120)] + [(1, None)], "doc_id long, toxic int")
    found = {r.doc_id: r.score for r in toxicity.score(docs, labels, F.lit(True)).collect()}
    assert len(found) == docs.count()
    first = len(rows)
    assert all(found[i] >= 0.7 for i in range(first, first + len(disguised)))
    assert all(found[i] < 0.5 for i in range(first + len(disguised), len(found)))
    none = docs.limit(0)
    assert toxicity.score(none, labels, F.lit(True)).collect() == []


def test_insults_in_spelled_out_phrases_are_found(spark):
    bad = ["idiot", "moron"]  # stand-ins for toxic words
    rows = texts(1, 60, ["you", "such a"]) + texts(2, 60, bad)
    spelled = ["y o u i d i o t", "s u c h a m o r o n", "y.o.u.1.d.1.o.t", "r e a d a b o u t m u s i c"]
    docs = spark.createDataFrame(list(enumerate(rows + spelled)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i >= 60)) for i in range(120)], "doc_id long, toxic int")
    found = {r.doc_id: r.score for r in toxicity.score(docs, labels, F.lit(True)).collect()}
    assert [found[120 + i] >= 0.7 for i in range(4)] == [True, True, True, False]
    restored = toxicity.restore_texts(docs).where("doc_id in (120, 121, 123)").orderBy("doc_id").collect()
    assert [r.restored for r in restored] == ["you idiot", "such a moron", "read about music"]


@pytest.mark.parametrize("toxic", [50, 80])
def test_insults_are_learnt_when_most_labels_are_toxic(spark, toxic):
    rows = texts(1, 100 - toxic) + texts(2, toxic, ["idiot", "moron", "stupid"]) + ["read m0r0n about", *texts(3, 5)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i >= 100 - toxic)) for i in range(100)], "doc_id long, toxic int")
    found = {r.doc_id: r.score for r in toxicity.score(docs, labels, F.lit(True)).collect()}
    assert found[100] >= 0.7
    assert all(found[i] < 0.5 for i in range(101, 106))


def test_languages_and_mixtures(spark):
    words = {"xx": "sator arepo tenet opera rotas".split(), "yy": "blick knurz grumpf schlick zwirn".split()}
    rng = random.Random(5)
    make = lambda lang, n: " ".join(rng.choices(words[lang], k=n))
    rows = [(i, make(lang, 30), lang) for i, lang in enumerate(["xx", "yy"] * 20)]
    mixed = [(100, make("xx", 60) + " " + make("yy", 20), None), (101, make("yy", 5), None)]
    odd = [(200 + i, text, None) for i, text in enumerate(ODD[:4])]
    docs = spark.createDataFrame(rows + mixed + odd, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.identify(docs, F.col("doc_id") < 20).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows)
    assert found[100].lang_pred == "xx" and abs(found[100].score - 0.75) < 0.05 and len(found[100].languages) == 2
    assert found[101].lang_pred == "yy"
    assert all((found[i].lang_pred, found[i].score) == ("und", 0.0) for i, _, _ in odd)
    assert language.identify(docs.limit(0), F.lit(True)).collect() == []


def test_changed_numbers_and_names_are_still_found(spark):
    question = "A farmer called Anna sells 12 apples for 3 dollars each and then gives Anna back 12 apples, how much is left?"
    items = spark.createDataFrame([(1, question), (2, None), (3, "too short")], "item_id long, text string")
    changed = question.replace("Anna", "Boris").replace("12", "40").replace("3 dollars", "7 euros")
    torn = question.replace("sells 12", "sells 40")
    mixed = changed.replace("gives Boris back 40", "gives Carol back 50")  # other values that don't fit together
    rows = [question, "Before it. " + changed + " And after.", torn, mixed, " ".join(CLEAN * 3), *ODD]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {(r.doc_id, r.item_id): r.altered for r in decontaminate.contaminated(docs, items).collect()}
    assert found == {(0, 1): False, (1, 1): True, (2, 1): False}
    assert decontaminate.contaminated(docs, items.limit(0)).collect() == []
    assert decontaminate.contaminated(docs.limit(0), items).collect() == []


def test_verbatim_items_and_passages_are_found(spark):
    rng = random.Random(4)
    long = " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(500))
    items = ["What is 12 + 7?", "小明有十二个苹果，吃了三个，还剩几个？", long, "Why so?", "Ann 3 Bob 4 Cid 5 Dan 6"]
    docs = {
        "He asked: what is 12 + 7? Nobody knew.": {0}, "What is 13 + 7?": set(), "题目：小明有十二个苹果，吃了三个，还剩几个？答案": {1},
        "今天天气很好，我们去公园吧": set(), "Now " + " ".join(long.split()[100:290]): {2}, " ".join(long.split()[:9]): set(),
        "She left.\nWhy so?\nNobody knew.": {3}, "Nobody knew why so many left": set(), "see Ann 3 Bob 4 Cid 5 Dan 6 there": {4},
    }
    found = decontaminate.contaminated(
        spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
        spark.createDataFrame(list(enumerate(items)), "item_id long, text string"),
    ).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, k) for i, held in enumerate(docs.values()) for k in held}
    assert len(found) == 5 and all(0 < r.share <= 1 and not r.altered for r in found)


def test_neighbours_and_likeness(spark):
    rng = random.Random(9)
    rows = [(i, " ".join("".join(rng.choices("abcdef", k=4)) for _ in range(200))) for i in range(0, 90, 3)]
    rows[4] = (rows[4][0], rows[5][1])
    rows += [(1000 + i, text) for i, text in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)

    def compare(own, following):
        import pyarrow as pa

        a, b = fingerprints.fingerprints(own), fingerprints.fingerprints(following)
        cut = fingerprints.fingerprints(list(map(fingerprints.edited, own, following)))
        like = lambda x, y: pa.array(map(fingerprints.likeness, x, y), pa.float64())
        return [pa.array(following), like(a, b), like(a, cut)]

    found = {r.doc_id: r for r in fingerprints.with_neighbour(docs, compare, "following string, next double, cut double").collect()}
    assert len(found) == len(rows)
    for (i, _), (_, following) in zip(rows, rows[1:] + rows[:1]):
        assert found[i].following == (following or "")
    assert found[rows[4][0]].next == 1.0
    assert all(found[i].cut > 0.3 > found[i].next for i, _ in rows[6:29])


def test_every_token_has_one_slot(spark):
    for count in (1, 2, 5, 64, 1000):
        assert sorted(training_order.permute(np.arange(count), count, 3)) == list(range(count))


def test_shards_hold_all_documents_in_the_order_of_the_key(spark, tmp_path):
    with open(FILE, encoding="utf-8") as file:
        coder = training_order.PackingCoder(file.read())
    rng = random.Random(9)
    rows = [(i, " ".join(rng.choices(CLEAN, k=rng.choice([3, 40, 3000])))) for i in range(60)]
    rows += [(100 + i, text) for i, text in enumerate(ODD)] + [(3, "again"), (3, "again"), (None, "no number")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("start", F.lit("clash"))
    # The plain way: everything in one row of tokens, cut and dealt.
    ordered = sorted((i is not None, i or 0, text) for i, text in rows if text)
    stream = np.concatenate([ids for *_, text in ordered for ids in (coder.encode(text), [50256])])
    count = -(-len(stream) // training_order.SEQUENCE)
    stream = np.append(stream, [50256] * (count * training_order.SEQUENCE - len(stream))).reshape(count, -1)
    want = dict(zip(training_order.permute(np.arange(count), count, 1).tolist(), stream.tolist()))
    for parts in (1, 7):
        folder = str(tmp_path / str(parts))
        training_order.write_shards(docs.repartition(parts), FILE, end_token=50256, key=1, folder=folder)
        written = training_order.read_shards(spark, folder)
        found = {r.slot: np.frombuffer(r.tokens, "<u2").tolist() for r in training_order.read_from(written).collect()}
        assert found == want
        assert training_order.read_from(written, 3).count() == count - 3
    training_order.write_shards(docs.limit(0), FILE, 50256, 1, str(tmp_path / "none"))
    assert training_order.read_shards(spark, str(tmp_path / "none")).collect() == []


def test_compiled_ids_equal_the_plain_ones():
    with open(FILE, encoding="utf-8") as file:
        coder = training_order.PackingCoder(file.read())
    for text in ["", "a  b\n \nc's <|endoftext|> é日本", " " * 1_500_000 + "a", "x" * 20_000]:
        assert np.array_equal(coder.encode(text), coder.plain.encode([text])[0])


def test_no_documents(spark):
    """Empty tables give empty results."""
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert fingerprints.with_neighbour(docs, lambda texts, after: [], "n bigint").collect() == []


def test_workers_get_long_texts_in_small_batches(spark):
    """Made-up texts of 100 KB: how many of them a worker holds depends on their length."""
    docs = spark.range(0, 300, 1, 1).select(F.repeat(F.lit("word "), 20_000).alias("text"))

    def count(batches):
        sizes = [batch.nbytes for batch in batches]
        return {"largest": np.array([max(sizes)]), "all": np.array([sum(sizes)])}

    found = summed_tables(docs, count, 1)
    assert found["all"][0] >= 300 * 100_000
    assert found["largest"][0] < 3_000_000
