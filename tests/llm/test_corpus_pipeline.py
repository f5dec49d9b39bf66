"""Pipeline stages on rows made up for the tests."""

import os
import random

import tokenizers

import corpus_pipeline


def test_one_row_of_each_group_of_copies_stays(spark):
    one, two, three = (" ".join(f"{name}{i}" for i in range(40)) for name in ("ant", "bee", "cat"))
    rows = [(1, one), (1, one), (2, one), (2, two), (None, two), (None, three), (None, three), (3, None), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(
        map(repr, [(1, one), (2, two), (None, three), (3, None), (3, "")])
    )


def test_contaminated_rows_are_told_apart(spark, tmp_path):
    """Made-up texts; identifiers repeat or are missing, and the clean rows among them stay."""
    question = "Which of the seven quiet rivers near the old mill carries the most sand in early spring every year"
    clean = "Nothing in this row has anything to do with a question that somebody might ask about water or stone"
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, question), (1, clean), (None, f"{clean} {question}"), (None, clean), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    found = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, [(1, clean), (None, clean), (2, None)]))


def test_every_stage_takes_effect(spark, tmp_path):
    """Made-up documents: toxic ones, one without a language, a near copy, a benchmark question, and clean ones."""
    rng = random.Random(2)
    common = "the small house by a river where people walk and talk about their day with some bread and warm tea".split()
    text = lambda *more: " ".join(rng.sample([*rng.choices(common, k=60), *more], 60 + len(more)))
    rows = [(i, text(*["idiot", "moron"] * (i % 4 == 0))) for i in range(240)]
    question = "Which of the seven quiet rivers near the old mill carries the most sand in early spring every year"
    clean = text()
    rows += [(300, clean), (301, clean + " indeed"), (302, f"{text()} {question}"), (303, "12 34 !!"), (304, None)]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(i % 4 == 0)) for i in range(240)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert sorted(found) == [i for i in range(240) if i % 4] + [300]
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert found[300].ids == tokenizer.encode(clean, add_special_tokens=False).ids
