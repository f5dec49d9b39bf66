"""Find stretches of a text in which the same words come round again and again.

A run is a stretch of words with smallest period ``q`` (words ``q`` apart are
identical) that no neighbouring word extends.  In a table of all pairs of words
it is a stretch of matches on diagonal ``q``: the earlier occurrences of each
word are the lags of the diagonals that the word may continue.

Only few diagonals are worth opening.  A run with a period from ``s`` to
``2 * s - 1`` has so many matches in a row that every ``s``-th word of the text
alone finds it.  So for each power of two ``s``, every ``s``-th word looks up its
earlier occurrences between ``s`` and ``2 * s - 1`` words back, which are at most
``s``.  A text of ``n`` words thus costs about ``n * log(n)`` steps, even if it is
one word repeated.  Running hashes show whether a diagonal goes on matching; the
words themselves then decide where a run starts and ends.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.columns import with_computed
from vitrine.llm.hashing import NOT_SPACE, mix, text_bytes, word_spans

_STEP = 0x9E3779B97F4A7C15  # any odd number: the base of the running hashes


def find_runs(docs: DataFrame, column: str = "text", least_words: int = 6, least_repeats: int = 4) -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed``.

    ``runs`` lists the runs of each whole text by start, then period, as
    ``(start, length, period)``, counted in words from 0.  They have at least
    ``least_words`` words and ``least_repeats`` (3 or more) periods.
    ``collapsed`` is the text with each run cut to its first period and one
    space between words.  Words are separated by ASCII white space only, and
    compared exactly.  A null, empty or blank text has no runs and collapses
    to ''.
    """
    if least_repeats < 3:
        raise ValueError(f"least_repeats must be 3 or more, not {least_repeats}")

    def compute(texts: pa.Array) -> list[pa.Array]:
        data, bounds = text_bytes(texts)
        starts, ends = word_spans(data, bounds, NOT_SPACE)
        words = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(starts),
            [None, pa.py_buffer(np.concatenate([[0], np.cumsum(ends - starts)])), pa.py_buffer(data[NOT_SPACE[data]])],
        )
        rows = np.searchsorted(starts, bounds)
        numbers = words.dictionary_encode().indices.to_numpy().astype(np.int64)
        found = np.array(sorted(runs(numbers, rows, least_words, least_repeats)), np.int64).reshape(-1, 3)
        kept = np.ones(len(words), dtype=bool)
        for start, length, period in found.tolist():
            kept[start + period: start + length] = False
        left = words.filter(pa.array(kept)).cast(pa.string())
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(kept)])[rows].astype(np.int32)), left)
        owners = np.searchsorted(rows, found[:, 0], side="right") - 1
        found[:, 0] -= rows[owners]
        triples = pa.StructArray.from_arrays([pa.array(x) for x in found.T], names=["start", "length", "period"])
        per_text = np.searchsorted(owners, np.arange(len(texts) + 1)).astype(np.int32)
        return [pa.ListArray.from_arrays(pa.array(per_text), triples), pc.binary_join(lists, " ")]

    fields = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    return with_computed(docs, column, fields, compute)


def runs(words: np.ndarray, rows: np.ndarray, least_words: int, least_repeats: int) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs; equal ``words`` have equal numbers, text ``i`` has those from ``rows[i]`` on."""
    n = len(words)
    sizes = np.diff(rows)
    first, end = np.repeat(rows[:-1], sizes), np.repeat(rows[1:], sizes)
    places = np.sort(words * n + np.arange(n))  # each word's occurrences lie together, in order
    powers = np.full(n + 1, _STEP, dtype=np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(mix(words.astype(np.uint64)) * powers[:-1], out=sums[1:])
    found: list[tuple[int, int, int]] = []
    size = 1
    while size * least_repeats <= sizes.max(initial=0):
        more = size * (least_repeats - 2)  # so many matches follow one of the words looked at in each run
        at = np.arange(0, n, size)
        at = at[(at + more < end[at]) & (at - size >= first[at])]
        low = np.searchsorted(places, words[at] * n + np.maximum(at - 2 * size + 1, first[at]))
        counts = np.searchsorted(places, words[at] * n + at - size, side="right") - low
        now = np.repeat(at, counts)
        nth = np.arange(len(now)) - np.repeat(np.cumsum(counts) - counts, counts)
        before = places[np.repeat(low, counts) + nth] - words[now] * n
        lag = now - before
        goes_on = sums[now + more + 1] - sums[now] == (sums[before + more + 1] - sums[before]) * powers[lag]
        found += _emit(words, first, end, found, np.sort(lag[goes_on] * n + now[goes_on]), size, more, least_words, least_repeats)
        size *= 2
    return found


def _emit(
    words: np.ndarray, first: np.ndarray, end: np.ndarray, known: list[tuple[int, int, int]], active: np.ndarray,
    size: int, more: int, least_words: int, least_repeats: int,
) -> list[tuple[int, int, int]]:
    """The runs on the diagonals that ``active`` holds as ``lag * len(words) + place``, a place every ``size`` words.

    Each run in ``known`` with a shorter period also matches on the multiples
    of its period; these diagonals are passed over.
    """
    ending = defaultdict(list)
    for start, length, period in known:
        if length > size + more:
            ending[(start + length - 1 - more) // size * size].append((start, period))
    breaks = np.flatnonzero(np.diff(active) != size) + 1
    out = []
    for i, j in zip([0, *breaks.tolist()], [*breaks.tolist(), len(active)]):
        if i == j:
            continue
        lag, low = divmod(int(active[i]), len(words))
        high = low + (j - i - 1) * size
        if any(lag % period == 0 and start + lag <= low for start, period in ending[high]):
            continue
        low = max(low - size + 1, int(first[low]) + lag)
        high = min(high + more + size, int(end[high]))
        same = np.zeros(high - low + 2, dtype=np.int8)
        same[1:-1] = words[low:high] == words[low - lag: high - lag]
        turns = np.flatnonzero(np.diff(same)).reshape(-1, 2)  # each stretch of matches and its end
        for start, stop in (turns + low).tolist():
            length = stop - start + lag
            if length >= max(least_words, least_repeats * lag):
                out.append((start - lag, length, lag))
    return out


def digest(found: DataFrame) -> DataFrame:
    """Per row of ``find_runs``: ``doc_id``, the number of runs, the one with the most repeats, and digests.

    Of runs with equally many repeats the first one counts, then the one with
    the shorter period; a text without runs has nulls there.
    """
    best = F.aggregate(
        "runs", F.get("runs", F.lit(0)),
        lambda most, run: F.when(run.length * most.period > most.length * run.period, run).otherwise(most),
    )
    listed = F.transform("runs", lambda run: F.concat_ws(",", run.start, run.length, run.period))
    written = F.concat(F.array_join(listed, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start", "best.length", "best.period",
        F.floor(F.lit(1000) * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(written.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
