"""Toxicity scores that see through leetspeak, spelled-out and stretched words.

A disguised word is read as the noisy form of a plain one.  Its characters span
a lattice of readings (``1`` may be ``i`` or ``l``, a symbol may be padding, a
stretched letter may stand for one or two), and the Viterbi algorithm picks the
likeliest path under a letter model counted over all documents.  Letters that
stand apart may spell several words; there the path also decides where words
end, by the frequency of each word in all documents.  A logistic
model over the restored words and their beginnings then scores the text.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.common import fresh_dir
from vitrine.llm.columns import with_computed
from vitrine.llm.counting import summed_tables
from vitrine.llm.hashing import row_groups, span_hashes, text_bytes, word_hashes, word_spans
from vitrine.llm.language import CLASSES, TEXT_BYTES, TRIPLES
from vitrine.llm.lookup import rows_with
from vitrine.llm.stores import release

#: Labelled documents that the classifier learns from, about this many at most.
TRAINING_ROWS = 20_000
#: Words and beginnings that the classifier may weigh, those most typical of toxic documents.
VOCABULARY = 2_000
BEGINNINGS = range(5, 9)
LEAST_DOCUMENTS = 3
#: How many times more often a telling word stands in a toxic document than in a clean one, at least.
TYPICAL = 2
#: Tokens that a task remembers with what they stand for, and their length at most.
REMEMBERED, REMEMBERED_LENGTH = 200_000, 40

#: Letters that a digit or symbol may stand for.
READINGS = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "<": "c", "€": "e", "£": "l", "*": "aeiou",
}
#: Cyrillic and Greek letters that look like Latin ones.
LOOKALIKES = str.maketrans("аеіјорсухѕԁαοιν", "aeijopcyxsdaoiv")

DROP, SPLIT, READ, KEEP, SHORTEN = 0.7, 2.0, 1.0, 15.0, 0.7
#: Price of a spelled-out word that no document has plainly, and of each of its letters.
NEW_WORD, NEW_LETTER = 4.0, 1.0
#: Letters of a word in a spelled-out phrase, at most; longer ones are read in parts.
LONGEST = 24
#: Bits of a word's hash that each table of word counts leaves out.
SHIFTS = (0, 15, 30, 46)
#: Starts of words that are priced together.
STARTS = 1024
EDGES = ".,;:?\"'()[]{}<>|/\\-_–—…«»„“”‘’&%#~^=`"
#: Symbols repeated at either end of a word are decoration.
DECORATION = re.compile(r"^([^\w\s])\1+|([^\w\s])\2+$")
STRETCHED = re.compile(r"([^\W\d_])\1\1")
SEPARATORS = re.compile(r"[ .,\-_/|~]+")
#: Single characters with the same few separators between them.
SPELLED = re.compile(r"(?<![\w@$!*])[\w@$!*](?:[ .,\-_/|~]{1,3}[\w@$!*]){3,}(?![\w@$!*])")


def letter_costs(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Minus the log-probabilities of letters and of words.

    The first has each letter class after the two before it; class 0 ends a
    word.  The second has a table of word hashes for each of ``word_slots``.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> dict[str, np.ndarray]:
        total = np.zeros((len(names), TRIPLES), dtype=np.int64)
        for batch in batches:
            for part in row_groups(batch, "text", TEXT_BYTES):
                data, bounds = text_bytes(part.column("text"))
                kind = np.concatenate([np.zeros(2, np.int32), CLASSES[data], np.zeros(1, np.int32)])
                second, before, last = kind[:-2], kind[1:-1], kind[2:]
                triples = (np.where(before > 0, second, 0) * 64 + before) * 64 + last
                total[0] += np.bincount(triples[(last > 0) | (before > 0)], minlength=TRIPLES)
                words = span_hashes(data, *word_spans(data, bounds, CLASSES > 0))
                for table, slots in zip(total[1:], word_slots(words)):
                    table += np.bincount(slots, minlength=TRIPLES)
        return dict(zip(names, total))

    names = ["letters", *(f"words {shift}" for shift in SHIFTS)]
    tables = summed_tables(docs.select("text"), count, TRIPLES)
    letters, *words = (tables.get(name, np.zeros(TRIPLES)) for name in names)
    letters = letters.reshape(64, 64, 64) + 0.05
    words = np.stack(words)
    shared = np.quantile(words, 0.9, axis=1, keepdims=True)  # so much may come from rare words in one slot
    words = np.where(words > shared, words, 1e-200) / max(1, words[0].sum())
    return -np.log(letters / letters.sum(axis=2, keepdims=True)).astype(np.float32), -np.log(words).astype(np.float32)


def word_slots(hashes: np.ndarray) -> list[np.ndarray]:
    """Where each word counts in each table; the smallest of its counts is the best estimate."""
    return [((hashes >> np.uint64(shift)) % np.uint64(TRIPLES)).astype(np.int64) for shift in SHIFTS]


class Restorer(dict):
    """Maps a lower-case token to what ``select`` takes from the plain words it stands for, on first use."""

    def __init__(self, costs: tuple[np.ndarray, np.ndarray], select: Callable[[list[str]], Iterable[str]] = list):
        super().__init__()
        self.costs = costs[0].reshape(64 * 64, 64)
        self.words = costs[1]
        self.select = select

    def __missing__(self, token: str) -> tuple[str, ...]:
        if len(self) >= REMEMBERED:
            self.clear()
        words = self.restore(token).split()
        if SPELLED.fullmatch(token):  # it may also be one word that no document has plainly, beside a one-letter word
            whole = self.decode(SEPARATORS.sub("", token).translate(LOOKALIKES))
            words = list(dict.fromkeys([*words, whole, whole[1:], whole[:-1]]))
        found = tuple(self.select(words))
        if len(token) <= REMEMBERED_LENGTH:
            self[token] = found
        return found

    def restore(self, token: str) -> str:
        """The likeliest plain reading of a token, which may be several words."""
        if token.isalpha() and token.isascii() and not STRETCHED.search(token):
            return token
        if SPELLED.fullmatch(token):
            return self.phrase(SEPARATORS.sub("", token).translate(LOOKALIKES))
        core = unicodedata.normalize("NFKC", token).lower().translate(LOOKALIKES)
        core = "".join(c for c in core if unicodedata.category(c) != "Cf")
        core = DECORATION.sub("", core.strip(EDGES)).strip(EDGES).rstrip("!")
        if not any(map(str.isalpha, core)) or core.isalpha() and not STRETCHED.search(core):
            return core
        return self.decode(core)

    def decode(self, noisy: str) -> str:
        """Viterbi path through the readings of ``noisy``; a state is the last two letter classes."""
        best = {0: (0.0, 0.0, "")}
        for options in lattice(noisy):
            best = self.extended(best, options)
        return min((cost + float(self.costs[state, 0]), text) for state, (cost, _, text) in best.items())[1]

    def extended(self, best: dict[int, tuple], options: list[tuple[str, float]]) -> dict[int, tuple]:
        """The best paths after one more step: for each state the whole cost, the readings' part of it, and the text."""
        then: dict[int, tuple[float, float, str]] = {}
        for state, (cost, read, text) in best.items():
            for letters, price in options:
                total, now = cost + price, state
                for kind in CLASSES[list(letters.encode())].tolist():
                    if kind or now:
                        total += float(self.costs[now, kind])
                    now = (now % 64) * 64 + kind if kind else 0
                if now not in then or total < then[now][0]:
                    then[now] = (total, read + price, text + letters)
        return then

    def phrase(self, noisy: str) -> str:
        """The likeliest words that the letters ``noisy`` spell, where a word may end after each of them."""
        steps = []
        for run in re.finditer(r"(.)\1*", noisy, re.DOTALL):
            again = [("", SHORTEN if len(run[0]) > 2 else 3 * SHORTEN)]
            steps += [lattice(run[1])[0] + again * (i > 0) for i in range(len(run[0]))]
        costs = np.full(len(steps) + 1, np.inf)
        costs[0] = 0.0
        last: list[tuple[int, str]] = [(0, "")] * len(costs)
        for first in range(0, len(steps), STARTS):
            words = []
            for start in range(first, min(first + STARTS, len(steps))):
                best = {0: (0.0, 0.0, "")}
                for stop in range(start, min(start + LONGEST, len(steps))):
                    best = self.extended(best, steps[stop])
                    words += [
                        (start, stop + 1, text, read,
                         cost - read + float(self.costs[state, 0]) + NEW_WORD + NEW_LETTER * len(text))
                        for state, (cost, read, text) in best.items() if text
                    ]
            hashes, bounds = word_hashes(pa.array([text for _, _, text, _, _ in words]))
            usual = np.max([t[s] for t, s in zip(self.words, word_slots(hashes[bounds[:-1]]))], axis=0).tolist()
            for (start, stop, text, read, new), known in zip(words, usual):
                total = costs[start] + read + min(new, known)
                if total < costs[stop]:
                    costs[stop], last[stop] = total, (start, text)
        found, at = [], len(steps)
        while at:
            at, text = last[at]
            found.append(text)
        return " ".join(reversed(found))

    def found(self, text: str) -> set[str]:
        """What ``select`` takes from all plain words of a whole text."""
        text = text.lower()
        found = set().union(*map(self.__getitem__, set(text.split())))
        for spelled in SPELLED.finditer(text):
            found.update(self[spelled[0]])
        return found

    def restored(self, text: str) -> str:
        """The whole text in lower case with its disguised words restored."""
        text = SPELLED.sub(lambda m: self.restore(m[0]), text.lower())
        return re.sub(r"\S+", lambda m: self.restore(m[0]) or m[0], text)


def lattice(noisy: str) -> list[list[tuple[str, float]]]:
    """For each run of one character its readings with their prices."""
    steps = []
    for run in re.finditer(r"(.)\1*", noisy, re.DOTALL):
        c, length = run[1], len(run[0])
        if c.isalpha():
            once = [(c, (0.0, 3 * SHORTEN, SHORTEN)[min(length, 3) - 1])]
            twice = [(c + c, 0.0 if length == 2 else SHORTEN)]
            steps.append(once + twice if length > 1 else once)
            continue
        options = [(letter, READ) for letter in READINGS.get(c, "")]
        if c.isdigit():
            options += [(letter * 2, 2 * READ) for letter in READINGS.get(c, "") if length > 1]
            options.append((run[0], KEEP * length))
        else:
            options += [("", DROP)] if options else [("", DROP), (" ", SPLIT)]
        steps.append(options)
    return steps


def restore_texts(docs: DataFrame, column: str = "text") -> DataFrame:
    """``docs`` with ``restored``: each whole text in lower case, disguised words made plain; '' for a null."""
    costs = docs.sparkSession.sparkContext.broadcast(letter_costs(docs.select(F.col(column).alias("text"))))

    def restore(texts: pa.Array) -> list[pa.Array]:
        restorer = Restorer(costs.value)
        return [pa.array([restorer.restored(text or "") for text in texts.to_pylist()], pa.string())]

    return with_computed(docs, column, "restored string", restore)


def features(words: Iterable[str]) -> list[str]:
    """Words and their beginnings."""
    return [f for word in words for f in (word, *(word[:n] + "~" for n in BEGINNINGS if n < len(word)))]


def score(docs: DataFrame, labels: DataFrame, may_learn: Column) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, likelier toxic if higher) and ``evidence``, the restored words and beginnings that count.

    The classifier learns from ``labels`` (``doc_id``, ``toxic`` 0 or 1) of the
    documents where ``may_learn`` is true.  Above ``TRAINING_ROWS`` of them it
    takes a fixed sample by the hash of ``doc_id``.  A null or empty text scores
    as one without evidence.  Rows with a null label are not learnt from.  If
    the labels hold one class only, every document gets that class's score; if no
    word tells the classes apart, every document gets 0.5.
    """
    costs = docs.sparkSession.sparkContext.broadcast(letter_costs(docs))
    base, weights = _learn(docs, labels, may_learn, costs)

    readers: list[Restorer] = []  # made by each task for all its rows

    def judge(texts: pa.Array) -> list[pa.Array]:
        if not readers:
            release()
            readers.append(Restorer(costs.value, lambda words: [f for f in features(words) if f in weights]))
        scores, evidence = [], []
        for text in texts.to_pylist():
            found = sorted(readers[0].found(text or ""))
            scores.append(1 / (1 + np.exp(-max(-500.0, base + sum(map(weights.__getitem__, found))))))
            evidence.append(found)
        return [pa.array(scores, pa.float64()), pa.array(evidence, pa.list_(pa.string()))]

    return with_computed(docs, "text", "score double, evidence array<string>", judge)


def _learn(docs: DataFrame, labels: DataFrame, may_learn: Column, costs) -> tuple[float, dict[str, float]]:
    """The intercept and the weight of each telling word."""
    known = labels.where(may_learn & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, TRAINING_ROWS / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))

    def split(texts: pa.Array) -> list[pa.Array]:
        restorer = Restorer(costs.value, features)
        return [pa.array([sorted(restorer.found(text or "")) for text in texts.to_pylist()], pa.list_(pa.string()))]

    texts = rows_with(docs.select("doc_id", "text"), sample, "doc_id").select("text", "toxic")
    words = with_computed(texts, "text", "words array<string>", split).drop("text")
    folder = fresh_dir(docs.sparkSession, "toxicity")
    words.write.parquet(folder)
    words = docs.sparkSession.read.schema(words.schema).parquet(folder)
    toxic, total = words.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    if toxic in (0, total):
        return float(np.log((toxic + 0.5) / (total - toxic + 0.5))), {}
    usual = toxic / total
    typical = (
        words.select("toxic", F.explode("words").alias("word"))
        .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
        .where(F.col("toxic") >= LEAST_DOCUMENTS)
        .where(F.col("toxic") / toxic >= TYPICAL * (F.col("n") - F.col("toxic")) / (total - toxic))
        .orderBy(F.desc((F.col("toxic") - usual * F.col("n")) / F.sqrt("n")), "word")
        .limit(VOCABULARY)
    )
    vocabulary = [row.word for row in typical.collect()]  # VOCABULARY words at most
    if not vocabulary:
        return 0.0, {}  # both classes count alike, as below
    counter = CountVectorizerModel.from_vocabulary(vocabulary, "words", "features")
    rows = counter.setBinary(True).transform(words).select(
        "features",
        F.col("toxic").cast("double").alias("label"),
        F.when(F.col("toxic") == 1, (total - toxic) / toxic).otherwise(1.0).alias("weight"),  # both classes count alike
    )
    model = LogisticRegression(
        maxIter=100, regParam=1e-4, elasticNetParam=0.5, standardization=False, weightCol="weight"
    ).fit(rows.coalesce(4))
    weights = {word: float(w) for word, w in zip(vocabulary, model.coefficients.toArray()) if w}
    return float(model.intercept), weights
