"""Ids and decoded texts against the tokenizers library."""

import os
import random

import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vitrine.llm.bpe import ByteLevelBPE, decode_ids, encode_texts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = [
    None, "", " ", "  ", "\n", "a", " a", "a ", "a  b", "a   b\n \n c", "don't I'LL we're 's", "naïve café №5 x²",
    "日本語のテキスト。", "emoji 👩‍👩‍👧 ok", "tab\tand\x0bvt\x1cfs\x85nel\xa0nbsp", "<|endoftext|>", "a<|endoftext|> b <|endoftext|>",
    " " * 3000 + "a", "x" * 5000, "ab" * 700 + " " + "1234567890" * 60, "a　b   c", "﻿bom \x00 nul", "a\n b", "a \nb", " \n\n  x  ",
]


def generated(n=400):
    rng = random.Random(7)
    pool = list("abcdeinorst   \n\t.,'!0189éß中") + ["the ", "ing", " 's", "  ", "\r\n", "​", "<|endoftext|>"]
    return ["".join(rng.choice(pool) for _ in range(rng.randint(0, 60))) for _ in range(n)]


def test_ids_and_round_trip(spark):
    texts = ODD + generated()
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", F.lit("clash"))
    found = decode_ids(encode_texts(docs, FILE), FILE).collect()
    library = Tokenizer.from_file(FILE)
    assert len(found) == len(rows)
    for row in found:
        want = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == want, repr(row.text)
        assert row.decoded == library.decode(want, skip_special_tokens=False)


def test_long_and_short_words_merge_alike():
    with open(FILE, encoding="utf-8") as file:
        coder = ByteLevelBPE(file.read())
    rng = random.Random(3)
    for _ in range(300):
        word = "".join(rng.choice("theinga") for _ in range(rng.randint(1, 60)))
        assert coder.merge([word])[word] == coder._merge_long(word.encode())


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert decode_ids(encode_texts(docs, FILE), FILE).collect() == []


def test_rows_are_decoded_together_and_known_pieces_merged_once(monkeypatch):
    with open(FILE, encoding="utf-8") as file:
        coder = ByteLevelBPE(file.read())
    merged = []
    merge = coder.merge
    monkeypatch.setattr(coder, "merge", lambda pieces: merged.extend(pieces) or merge(pieces))
    known, longer = (coder.encode([text])[0].tolist() for text in ("a known word", "a known, word"))
    assert sorted(merged) == [" known", " word", ",", "a"]
    cut = coder.encode(["中"])[0].tolist()[:1] if len(coder.encode(["中"])[0]) > 1 else [int(coder.byte_ids[0xE4])]
    rows = pa.array([[1], known, None, [], cut, longer], pa.list_(pa.int32()))[1:]
    assert coder.decode_all(rows).to_pylist() == ["a known word", "", "", "\ufffd", "a known, word"]
