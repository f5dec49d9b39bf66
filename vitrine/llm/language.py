"""Language identification of texts that may mix several languages.

Each language has a model of letter triples, counted over all documents whose
language is known.  A document is taken as a mixture: expectation-maximisation
over its words estimates the share of each language, and a penalty for every
further language decides which of them the document holds at all.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.columns import with_computed
from vitrine.llm.counting import summed_tables
from vitrine.llm.hashing import row_groups, text_bytes, word_spans

UNDETERMINED = "und"
ROUNDS = 8
MOST_LANGUAGES = 4
#: Log-likelihood that one more language must gain, per logarithm of the word count.
PENALTY = 3.0
LEAST_SHARE = 0.02

#: Classes of bytes: a-z with A-Z 1 to 26, bytes of other letters 27 to 58, all else 0.
CLASSES = np.zeros(256, dtype=np.int32)
CLASSES[65:91] = CLASSES[97:123] = np.arange(1, 27)
CLASSES[128:] = 27 + np.arange(128) % 32
TRIPLES = 64 ** 3
TEXT_BYTES = 1 << 19


def letter_triples(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The triple that ends at each letter byte, where words start among these, and the bounds of each row's words.

    What lies before a word counts as class 0.
    """
    data, bounds = text_bytes(texts)
    starts, ends = word_spans(data, bounds, CLASSES > 0)
    kind = CLASSES[data]
    before, second = np.zeros_like(kind), np.zeros_like(kind)
    before[1:], second[2:] = kind[:-1], kind[:-2]
    before[starts] = second[starts] = 0
    later = starts[starts + 1 < ends] + 1
    second[later] = 0
    triples = ((second * 64 + before) * 64 + kind)[kind > 0]
    lengths = ends - starts
    return triples, np.cumsum(lengths) - lengths, np.searchsorted(starts, bounds)


def count_triples(labelled: DataFrame) -> dict[str, np.ndarray]:
    """Letter triples of ``text`` for each value of ``lang``, over all rows where neither is null."""

    def count(batches: Iterable[pa.RecordBatch]) -> dict[str, np.ndarray]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in row_groups(batch, "text", TEXT_BYTES):
                langs = part.column("lang").to_pylist()
                for lang in set(langs):
                    texts = part.column("text").filter(pa.array([x == lang for x in langs]))
                    found = np.bincount(letter_triples(texts)[0], minlength=TRIPLES)
                    total[lang] = total[lang] + found if lang in total else found
        return total

    known = labelled.where("text is not null and lang is not null")
    return summed_tables(known.select("text", F.col("lang").cast("string").alias("lang")), count, TRIPLES)


def log_likelihoods(counts: dict[str, np.ndarray]) -> np.ndarray:
    """For each language (in order of name) the log-probability of a triple's last letter after the other two."""
    tables = np.stack([counts[lang] for lang in sorted(counts)]).reshape(len(counts), -1, 64).astype(np.float64)
    usual = tables.sum(axis=0) + 0.01
    usual /= usual.sum(axis=-1, keepdims=True)
    smooth = tables + 2 * usual
    return np.log(smooth / smooth.sum(axis=-1, keepdims=True)).reshape(len(counts), -1).astype(np.float32)


def mixtures(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The share of each language in each document.

    ``words`` has the log-likelihood of every word (rows) under every language,
    ``starts`` the first word of each document; none is empty.
    """
    n_langs = words.shape[1]
    sizes = np.diff(np.append(starts, len(words)))
    alone = np.add.reduceat(words, starts, axis=0)
    shares = np.eye(n_langs)[alone.argmax(axis=1)]
    if n_langs == 1:
        return shares
    top = words.max(axis=1, keepdims=True)
    like, base = np.exp(words - top), np.add.reduceat(top[:, 0], starts)
    penalty = PENALTY * np.log(sizes + 1.0)
    best = alone.max(axis=1) - penalty

    def improve(doc: np.ndarray, first: np.ndarray, part: np.ndarray, mix: np.ndarray) -> tuple:
        for _ in range(ROUNDS):
            joint = part * np.repeat(mix, doc, axis=0)
            each = joint.sum(axis=1, keepdims=True) + 1e-300
            mix = np.add.reduceat(joint / each, first, axis=0) / doc[:, None]
        each = (part * np.repeat(mix, doc, axis=0)).sum(axis=1) + 1e-300
        return mix, np.add.reduceat(np.log(each), first)

    everything, _ = improve(sizes, starts, like, np.full((len(starts), n_langs), 1 / n_langs))
    order = np.argsort(-everything, axis=1)
    for size in range(2, min(n_langs, MOST_LANGUAGES) + 1):
        least = np.take_along_axis(everything, order[:, size - 1: size], axis=1)[:, 0]
        tried = np.flatnonzero(least >= LEAST_SHARE)
        if not len(tried):
            break
        allowed = np.zeros((len(tried), n_langs))
        np.put_along_axis(allowed, order[tried, :size], 1.0, axis=1)
        mix = allowed * everything[tried]
        part = like[np.repeat(np.isin(np.arange(len(starts)), tried), sizes)]
        doc = sizes[tried]
        mix, gained = improve(doc, np.cumsum(doc) - doc, part, mix / mix.sum(axis=1, keepdims=True))
        gained = gained + base[tried] - size * penalty[tried]
        better = gained > best[tried]
        shares[tried[better]], best[tried[better]] = mix[better], gained[better]
    return shares


def identify(docs: DataFrame, known: Column, column: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (its share of the text) and ``languages`` (all shares over 0).

    The models learn from the rows of ``docs`` where ``known`` is true and
    ``lang`` is not null; predictions use the text only.  A null text or one
    without a letter is ``und`` with score 0, as is every text if no language
    could be learnt.  Of equal shares the first language by name counts.
    """
    counts = count_triples(docs.where(known))
    langs = sorted(counts)
    tables = docs.sparkSession.sparkContext.broadcast(log_likelihoods(counts) if langs else None)

    def predict(texts: pa.Array) -> list[pa.Array]:
        names, scores, parts = [], [], []
        triples, words, bounds = letter_triples(texts)
        sizes = np.diff(bounds)
        full = np.flatnonzero(sizes)
        shares = np.zeros((len(sizes), len(langs)))
        if len(full) and langs:
            each = np.stack([np.add.reduceat(table[triples], words) for table in tables.value], axis=1)
            shares[full] = mixtures(each.astype(np.float64), bounds[:-1][full])
        for i, row in enumerate(shares):
            if not row.any() or not has_letter(texts[i].as_py()):
                names.append(UNDETERMINED), scores.append(0.0), parts.append([])
                continue
            best = int(row.argmax())
            names.append(langs[best]), scores.append(min(1.0, float(row[best])))
            parts.append([(langs[k], float(row[k])) for k in np.flatnonzero(row > 0)])
        return [pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                pa.array(parts, pa.map_(pa.string(), pa.float64()))]

    return with_computed(docs, column, "lang_pred string, score double, languages map<string,double>", predict,
                         TEXT_BYTES)


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))
