"""Find benchmark questions in documents, also with other numbers, names and units.

Numbers, capitalised names and units after a number become typed placeholders.
Windows over what remains, the template, are joined by their hash.  A window
with the question's own values always counts, one with other values only if
they are consistent: wherever the question repeats a value, the document must
repeat its own value too.  Long verbatim runs of words count whatever their
share of the question, and so do whole questions that are too short or hold too
many placeholders for a window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.common import fresh_dir
from vitrine.llm.columns import map_batches
from vitrine.llm.counting import summed_tables
from vitrine.llm.hashing import (
    byte_flags, combine, mix, row_groups, span_hashes, text_bytes, word_hashes, word_spans,
)

WINDOW = 5
#: Words of a window that are no placeholders, at least.
LITERALS = 3
#: Words of a verbatim run that is reported whatever its share of the item.
RUN = 20
#: Shorter whole items are common phrases; they must begin and end a line.
LEAST_INSIDE = 4
#: Slots of the table that tells which windows the benchmark may hold.
SLOTS = 1 << 20
TEXT_BYTES = 2 << 20

UNITS = (
    "mm cm m km in inch inches ft feet yard yards mile miles mg g kg gram grams kilogram kilograms lb pound pounds oz "
    "ounce ounces ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week "
    "weeks month months year years percent degree degrees celsius fahrenheit dollar dollars euro euros cent cents "
    "meter meters metre metres kilometer kilometers kilometre kilometres mph kmh watt watts volt volts"
)
NUMBER_WORDS = (
    "two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen "
    "nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million"
)
NUMBER, NAME, UNIT = (int(x) for x in mix(np.arange(3, dtype=np.uint64)))

IN_WORD = byte_flags(bytes(b for b in range(128) if not chr(b).isalnum()))
DIGIT = ~byte_flags(b"0123456789")
POINT = ~byte_flags(b".,")
SENTENCE_END = ~byte_flags(b".!?:;\n\"(|")


def spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-end byte of each word; in scripts without spaces each character is a word."""
    if not (data >= 0xE0).any():
        return word_spans(data, bounds, IN_WORD)
    following = np.append(data[1:], np.uint8(0))
    alone = (data >= 0xE3) & (data <= 0xE9)  # Chinese and Japanese
    alone |= (data == 0xE0) & (following >= 0xB8) & (following <= 0xBB)  # Thai and Lao
    alone |= (data == 0xE1) & np.isin(following, [0x80, 0x81, 0x82, 0x9E, 0x9F])  # Burmese and Khmer
    rare = (data == 0xF0) & (following >= 0xA0)  # further Chinese characters, of four bytes
    three, four = np.flatnonzero(alone), np.flatnonzero(rare)
    return word_spans(data, np.unique(np.concatenate([bounds, three, three + 3, four, four + 4])), IN_WORD)


def _hashes(words: str) -> np.ndarray:
    return np.unique(word_hashes(pa.array([words]))[0])


UNIT_HASHES, NUMBER_HASHES = _hashes(UNITS), _hashes(NUMBER_WORDS)


def template(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words with placeholders, the hashes of what stands there, which are placeholders, and each row's bounds."""
    data, bounds = text_bytes(texts)
    if len(data) > 2:
        inner = POINT[data[1:-1]] & DIGIT[data[:-2]] & DIGIT[data[2:]]
        data = data.copy()
        data[1:-1][inner] = ord("0")  # 3.5 and 1,000 are one number
    starts, ends = spans(data, bounds)
    values = span_hashes(data, starts, ends)
    digits = np.concatenate([[0], np.cumsum(DIGIT[data])])
    number = (digits[ends] - digits[starts] == ends - starts) | np.isin(values, NUMBER_HASHES)
    after_number = np.concatenate([[False], number[:-1]])[: len(number)]
    unit = after_number & np.isin(values, UNIT_HASHES)
    padded = np.concatenate([np.full(2, ord("."), np.uint8), data, np.zeros(2, np.uint8)])
    first, second = padded[starts + 2], padded[starts + 3]
    inside = (padded[starts + 1] == ord(" ")) & ~SENTENCE_END[padded[starts]]
    name = inside & (first >= 65) & (first <= 90) & (second >= 97)
    words = np.where(number, np.uint64(NUMBER), np.where(unit, np.uint64(UNIT), np.where(name, np.uint64(NAME), values)))
    word_bounds = np.searchsorted(starts, bounds)
    same_name = name & np.concatenate([[False], name[:-1]])[: len(name)]
    same_name[word_bounds[:-1][word_bounds[:-1] < len(name)]] = False
    kept = ~same_name  # a name of several words is one placeholder
    before = np.concatenate([[0], np.cumsum(kept)])
    return words[kept], values[kept], (number | unit | name)[kept], before[word_bounds]


def windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row, place in the row and template positions of each window with enough literal words."""
    words, values, slots, bounds = template(texts)
    hashes = combine(words, WINDOW)
    rows = np.repeat(np.arange(len(texts)), np.diff(bounds))[: len(hashes)]
    at = np.arange(len(hashes))
    filled = np.concatenate([[0], np.cumsum(slots)])
    good = (at + WINDOW <= bounds[rows + 1]) & (filled[at + WINDOW] - filled[at] <= WINDOW - LITERALS)
    at, rows = at[good], rows[good]
    return hashes[good], rows, at - bounds[rows], at, values, slots


def runs(texts: pa.Array, lengths: Iterable[int], wanted: np.ndarray | None = None) -> Iterator[tuple]:
    """For each length the rows and hashes of all runs of so many words.

    With ``wanted``, a length for each row, only runs of that length.
    """
    data, bounds = text_bytes(texts)
    starts, ends = spans(data, bounds)
    words = span_hashes(data, starts, ends)
    bounds = np.searchsorted(starts, bounds)
    rows = np.repeat(np.arange(len(texts)), np.diff(bounds))
    line = np.concatenate([[0], np.cumsum(data == ord("\n"))])[starts] + rows
    begins = np.append(True, line[1:] != line[:-1])
    stops = np.append(begins[1:], True)
    for length in lengths:
        hashes = combine(words, length)
        at = np.arange(len(hashes))
        good = at + length <= bounds[rows[at] + 1]
        if length < LEAST_INSIDE:
            good &= begins[at] & stops[at + length - 1]
        if wanted is not None:
            good &= wanted[rows[at]] == length
        yield length, rows[at][good], hashes[good]


def item_runs(texts: pa.Array) -> Iterator[tuple]:
    """The runs that stand for each item: those of ``RUN`` words or, in a shorter item without a window, all its words."""
    data, bounds = text_bytes(texts)
    sizes = np.diff(np.searchsorted(spans(data, bounds)[0], bounds))
    without = np.bincount(windows(texts)[1], minlength=len(texts)) == 0
    yield from runs(texts, range(1, RUN + 1), np.where(sizes >= RUN, RUN, np.where(without, sizes, 0)))


def run_table(df: DataFrame, key: str, find: Callable[[pa.Array], Iterator[tuple]], present=None) -> DataFrame:
    """``(key, run, length)`` for every run that ``find`` yields, with ``present`` only those that it marks."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_groups(batch, "text", TEXT_BYTES):
                for length, rows, hashes in find(part.column("text")):
                    if present is not None:
                        likely = marked(present.value, hashes)
                        rows, hashes = rows[likely], hashes[likely]
                    yield pa.record_batch(
                        [part.column(key).take(pa.array(rows)), pa.array(hashes.astype(np.int64)),
                         pa.array(np.full(len(rows), length, np.int32))],
                        names=[key, "run", "length"],
                    )

    kind = df.schema[key].dataType.simpleString()
    return map_batches(df.select(key, "text"), build, f"{key} {kind}, run bigint, length int")


def verbatim(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``(doc_id, item_id, runs, run_share)``: how many of an item's runs a document holds word for word."""
    spark = docs.sparkSession
    asked = run_table(items, "item_id", item_runs).distinct()
    lengths = sorted(row.length for row in asked.select("length").distinct().collect())  # RUN at most
    present = spark.sparkContext.broadcast(
        _present(items, lambda texts: np.concatenate([hashes for _, _, hashes in item_runs(texts)]))
    )
    found = run_table(docs, "doc_id", lambda texts: runs(texts, lengths), present).distinct()
    sizes = asked.groupBy("item_id").agg(F.count("*").alias("size"))
    return (
        found.join(asked, ["run", "length"]).groupBy("doc_id", "item_id").agg(F.count("*").alias("runs"))
        .join(sizes, "item_id").select("doc_id", "item_id", "runs", (F.col("runs") / F.col("size")).alias("run_share"))
    )


def window_table(df: DataFrame, key: str, place: str, slots: str, present=None) -> DataFrame:
    """A row for each window of ``text``: ``window``, the key, its place, and the values of its placeholders.

    With ``present``, a broadcast table of hash remainders, only windows that it marks.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_groups(batch, "text", TEXT_BYTES):
                hashes, rows, places, at, values, filled = windows(part.column("text"))
                if present is not None:
                    likely = np.flatnonzero(marked(present.value, hashes))
                    hashes, rows, places, at = hashes[likely], rows[likely], places[likely], at[likely]
                found = [values[i: i + WINDOW][filled[i: i + WINDOW]].astype(np.int64) for i in at]
                yield pa.record_batch(
                    [part.column(key).take(pa.array(rows)), pa.array(hashes.astype(np.int64)),
                     pa.array(places.astype(np.int64)), pa.array(found, pa.list_(pa.int64()))],
                    names=[key, "window", place, slots],
                )

    kind = df.schema[key].dataType.simpleString()
    return map_batches(df.select(key, "text"), build, f"{key} {kind}, window bigint, {place} bigint, {slots} array<bigint>")


def marked(present: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return present[(hashes % np.uint64(SLOTS)).astype(np.int64)] & present[
        ((hashes >> np.uint64(32)) % np.uint64(SLOTS)).astype(np.int64)
    ]


def _present(benchmark: DataFrame, find: Callable[[pa.Array], np.ndarray]) -> np.ndarray:
    """Which remainders the hashes have that ``find`` returns for the benchmark's texts."""

    def count(batches: Iterable[pa.RecordBatch]) -> dict[str, np.ndarray]:
        total = np.zeros(SLOTS, dtype=np.int64)
        for batch in batches:
            for part in row_groups(batch, "text", TEXT_BYTES):
                hashes = find(part.column("text"))
                total[(hashes % np.uint64(SLOTS)).astype(np.int64)] = 1
                total[((hashes >> np.uint64(32)) % np.uint64(SLOTS)).astype(np.int64)] = 1
        return {"windows": total}

    return summed_tables(benchmark.select("text"), count, SLOTS).get("windows", np.zeros(SLOTS)) > 0


def contaminated(docs: DataFrame, benchmark: DataFrame, least_share: float = 0.4, least_windows: int = 3) -> DataFrame:
    """``(doc_id, item_id, windows, share, altered)`` for every document that holds a benchmark item.

    ``windows`` of the item's windows, the given ``share`` of them, occur in the
    document with the item's values or consistent other ones; ``altered`` says
    that some value in them differs from the item's.  Both least values must be reached, the second
    as far as the item has so many.  A verbatim run of ``RUN`` words is enough by
    itself, as is the whole of an item that has no window; where no window is
    found, ``windows`` and ``share`` count such runs.  Texts without words hold
    nothing and are held nowhere.
    """
    docs = docs.where("doc_id is not null")
    items = benchmark.where("item_id is not null").select("item_id", "text")
    present = docs.sparkSession.sparkContext.broadcast(_present(items, lambda texts: windows(texts)[0]))
    asked = window_table(items, "item_id", "item_place", "item_slots")
    sizes = asked.groupBy("item_id").agg(F.count_distinct("item_place").alias("size"))
    found = window_table(docs, "doc_id", "place", "slots", present)
    matches = found.join(asked, "window").withColumn("shift", F.col("place") - F.col("item_place")).drop("window")
    folder = fresh_dir(docs.sparkSession, "benchmark-matches")
    matches.write.parquet(folder)
    matches = docs.sparkSession.read.schema(matches.schema).parquet(folder)

    copy = ["doc_id", "item_id", "shift"]
    values = (
        matches.where(F.size("slots") > 0)
        .select(*copy, F.explode(F.arrays_zip("item_slots", "slots")).alias("pair"))
        .groupBy(*copy, F.col("pair.item_slots").alias("asked"))
        .agg(F.min("pair.slots").alias("low"), F.max("pair.slots").alias("high"))
    )
    clashing = values.where("low != high").groupBy(*copy).agg(F.collect_set("asked").alias("clashing"))
    consistent = F.col("clashing").isNull() | ~F.arrays_overlap("item_slots", "clashing")
    return (
        matches.join(clashing, copy, "left")
        .where((F.col("slots") == F.col("item_slots")) | consistent)
        .groupBy("doc_id", "item_id", "item_place")
        .agg(F.min(F.col("slots") != F.col("item_slots")).alias("altered"))
        .groupBy("doc_id", "item_id")
        .agg(F.count("*").alias("windows"), F.max("altered").alias("altered"))
        .join(sizes, "item_id")
        .withColumn("share", F.col("windows") / F.col("size"))
        .join(verbatim(docs, items), ["doc_id", "item_id"], "full_outer")
        .where(
            F.col("runs").isNotNull()
            | (F.col("share") >= least_share) & (F.col("windows") >= F.least(F.lit(least_windows), "size"))
        )
        .select(
            "doc_id", "item_id", F.coalesce("windows", "runs").alias("windows"),
            F.coalesce("share", "run_share").alias("share"), F.coalesce("altered", F.lit(False)).alias("altered"),
        )
    )
