"""Near-duplicate documents by exact Jaccard similarity of their word shingles.

Texts with the same shingle set form one class.  Two classes are compared only
if they share enough of their rarest shingles:

* A total order puts frequent shingles last.  Frequencies come from a
  fixed-size table of counts over all documents; since any order is correct,
  its collisions cost time, never links.
* Two sets that are similar enough share at least ``m`` shingles within the
  first ``n - required + m`` of each, where ``required`` is the least overlap a
  set of ``n`` can have with a similar one.  Each document takes the ``m``
  whose longer prefix is worth its extra postings: where a prefix holds
  frequent shingles, asking for more matches saves comparisons.  A pair must
  then reach the smaller ``m`` of the two.
* Large groups of near copies are joined through one pivot per shingle first: the
  text with the most common shingles, which is the likeliest origin of the others.
* Copies that are not quite similar enough to their pivot are described by their
  difference from it.  Two of them differ by what only one of their differences
  holds, so they can only be similar if these have much in common.  They are joined
  on the rarest shingles of their differences; copies with unrelated changes
  never meet, and a group of ``n`` copies costs about ``n`` comparisons.
* Bit maps as long as the sets bound the overlap of a pair from above, which rules
  most other pairs out before any text is moved.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.common import fresh_dir
from vitrine.llm.columns import map_batches
from vitrine.llm.components import connected_components
from vitrine.llm.counting import summed_tables
from vitrine.llm.hashing import row_groups, shingle_sets
from vitrine.llm.lookup import rows_with, shuffle_join

#: Counters of the frequency table: 4 bytes each, whatever the corpus size.
COUNTERS = 1 << 20
MOST_MATCHES = 4
#: What comparing two sets costs, in postings read.
COMPARISON_COST = 20
#: Bits in the map of a short text; longer ones get the next power of two from twice their shingles on.
MAP_BITS = 2048
#: Percentage of common shingles from which a text is described by its difference from a pivot.
NEAR = 50
#: How often the references of references are followed; each time doubles the distance.
HOPS = 2


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs``.

    Two documents are linked when their sets of ``shingle_words``-word shingles
    (A-Z read as a-z) have a Jaccard similarity of at least ``percent`` / 100.
    ``component_id`` is the smallest ``doc_id`` that links lead to.  Documents
    without words, nulls included, have no shingles and no links.  Other
    columns of ``docs`` are not read.  ``percent`` is above 50.
    """
    if not 50 < percent <= 100:
        raise ValueError(f"percent must be above 50 and at most 100, not {percent}")
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    folder = fresh_dir(spark, "ngram-join")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    counts = spark.sparkContext.broadcast(shingle_frequencies(docs, shingle_words))
    profiles = stored(_profiles(docs, counts, shingle_words, percent), "profiles")
    counts.destroy()
    postings = stored(_shared_postings(profiles, percent), "postings")
    classes = profiles.where("key is not null").groupBy("key").agg(F.min("doc_id").alias("doc_id"))
    maps = profiles.where("bits is not null").groupBy("key").agg(F.first("n_shingles").alias("n"), F.first("bits").alias("bits"))

    def compare(pairs: DataFrame, name: str) -> DataFrame:
        keys = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
        wanted = stored(shuffle_join(classes, keys, "key"), f"{name}-texts")
        return stored(_compare(pairs, wanted, docs, shingle_words, percent), name)

    near = stored(_overlaps(_pivot_pairs(postings, percent), maps).where(_reaches(NEAR)), "near")
    described = shuffle_join(near, _references(near), ["a", "b"], "left").withColumn("described", F.col("reference").isNotNull())
    first = stored(described.where(_reaches(percent) | F.col("described")).select("a", "b", "described"), "first")
    compared = compare(first, "compared")
    stars = compared.where("linked").select("a", "b")

    members = compared.where("difference IS NOT NULL").select(F.col("b").alias("key"), F.col("a").alias("reference"), "difference")
    for hop in range(HOPS):
        members = stored(_from_further(members), f"members-{hop}")
    members = stored(_with_references(members, postings, stars), "members")
    slacks = stored(_with_slack(members, percent), "slacks")
    tokens = stored(_difference_tokens(slacks, percent), "tokens")
    within = stored(_difference_pairs(tokens), "within")
    between = stored(_cross_pairs(postings, members.select("key", F.col("reference").alias("label")), percent), "between")
    left = stored(_overlaps(within.unionByName(between), maps).where(_reaches(percent)).select("a", "b", F.lit(False).alias("described")), "left")
    rest = compare(left, "rest").where("linked").select("a", "b")
    sure = slacks.where("NOT outer AND key != closest.key").select(F.col("closest.key").alias("a"), F.col("key").alias("b"))
    components = connected_components(stored(stars.unionByName(sure).unionByName(rest), "links"))

    grouped = (
        shuffle_join(classes, components.withColumnRenamed("node", "key"), "key", "left")
        .withColumn("component", F.coalesce("component", "key"))
    )
    least = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    ids = shuffle_join(grouped, least, "component").select("key", "component_id")
    return shuffle_join(profiles, ids, "key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def shingle_frequencies(docs: DataFrame, shingle_words: int) -> np.ndarray:
    """How many documents have a shingle with a given remainder of its hash, for each remainder."""

    def count(batches: Iterable[pa.RecordBatch]) -> dict[str, np.ndarray]:
        total = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for part in row_groups(batch, "text"):
                for found in shingle_sets(part.column("text"), shingle_words):
                    np.add.at(total, (found % np.uint64(COUNTERS)).astype(np.int64), 1)
        return {"shingles": total}

    found = summed_tables(docs.select("text"), count, COUNTERS)
    return found.get("shingles", np.zeros(COUNTERS, dtype=np.int64))


def _required(n: int, percent: int) -> int:
    """The least overlap that a set of ``n`` has with a similar one."""
    return -(-percent * n // 100)


def choose_prefix(frequencies: np.ndarray, percent: int) -> tuple[int, int]:
    """Matches to ask for and the prefix length that goes with them.

    ``frequencies`` are those of a document's shingles in the common order.  A
    prefix costs its postings; with ``m`` matches asked for, at most one in
    ``m`` of the shingles met leads to a comparison.
    """
    n = len(frequencies)
    first = n - _required(n, percent) + 1
    met = np.cumsum(frequencies[: first + MOST_MATCHES - 1])
    options = [
        (first + m - 1 + met[first + m - 2] * (1 + COMPARISON_COST / m), m)
        for m in range(1, MOST_MATCHES + 1)
        if first + m - 1 <= n
    ]
    _, matches = min(options)
    return matches, first + matches - 1


def _profiles(docs: DataFrame, counts, shingle_words: int, percent: int) -> DataFrame:
    """Per document its set's hash and size; once per set and task also the prefix."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = counts.value
        usual = int(np.median(often))  # what chance alone puts on a counter
        seen: set[int] = set()
        for batch in batches:
            for part in row_groups(batch, "text"):
                keys, sizes, matches, prefixes, bits, common = [], [], [], [], [], []
                for found in shingle_sets(part.column("text"), shingle_words):
                    sizes.append(len(found))
                    key = int(np.bitwise_xor.reduce(found * (found | np.uint64(1)))) if len(found) else None
                    key = key if key is None else int(np.uint64(key).astype(np.int64))
                    keys.append(key)
                    if key is None or key in seen:
                        matches.append(None)
                        prefixes.append(None)
                        bits.append(None)
                        common.append(None)
                        continue
                    seen.add(key)
                    more = np.maximum(often[(found % np.uint64(COUNTERS)).astype(np.int64)] - usual, 0)
                    common.append(float(np.log1p(more).mean()))
                    order = np.argsort(more, kind="stable")
                    least, length = choose_prefix(more[order], percent)
                    matches.append(least)
                    prefixes.append(found[order[:length]].astype(np.int64))
                    bits.append(_bit_map(found))
                yield pa.record_batch(
                    [part.column("doc_id"), pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()),
                     pa.array(matches, pa.int32()), pa.array(prefixes, pa.list_(pa.int64())),
                     pa.array(bits, pa.list_(pa.int64())), pa.array(common, pa.float32())],
                    names=["doc_id", "key", "n_shingles", "matches", "prefix", "bits", "common"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(
        docs,
        profile,
        f"doc_id {kind}, key bigint, n_shingles bigint, matches int, prefix array<bigint>, bits array<bigint>, "
        "common float",
    )


def _bit_map(found: np.ndarray) -> np.ndarray:
    """A power of two of bits, of which each shingle sets one."""
    size = max(MAP_BITS, 1 << (2 * len(found) - 1).bit_length())
    bits = np.zeros(size, dtype=bool)
    bits[(found >> np.uint64(24)).astype(np.int64) % size] = True
    return np.packbits(bits).view(np.int64)


def _shared_postings(profiles: DataFrame, percent: int) -> DataFrame:
    """Prefix shingles that another class of a fitting size has too, a row for each class and shingle."""
    by_size = Window.partitionBy("token").orderBy("n", "key")
    rows = (
        profiles.where("prefix is not null")
        .select("key", F.col("n_shingles").alias("n"), "matches", "common", F.explode("prefix").alias("token"))
        .withColumn("again", F.lag("key").over(by_size).eqNullSafe(F.col("key")))
        .where("not again")
        .withColumn("smaller", F.lag("n").over(by_size))
        .withColumn("larger", F.lead("n").over(by_size))
    )
    return rows.where(
        (F.col("smaller") * 100 >= F.col("n") * percent) | (F.col("n") * 100 >= F.col("larger") * percent)
    ).select("token", "key", "n", "matches", "common")


def _pivot_pairs(postings: DataFrame, percent: int) -> DataFrame:
    """As ``a`` the class with the most common shingles of those with a shingle and a size like that of ``b``."""
    band = F.floor(F.log(F.col("n").cast("double")) / float(np.log(100 / percent)))
    rows = postings.withColumn("band", band)
    pivots = rows.groupBy("token", "band").agg(
        F.max(F.struct("common", "key"))["key"].alias("a"), F.count("*").alias("size")
    ).where("size > 1")
    return (
        shuffle_join(rows, pivots, ["token", "band"])
        .where("key != a")
        .groupBy("a", F.col("key").alias("b"))
        .agg(F.count("*").alias("shared"), F.max("matches").alias("matches"))
        .where("shared >= matches")
        .select("a", "b")
    )


def _labels(stars: DataFrame) -> DataFrame:
    """For each class that is linked with a pivot, or is one, the pivot with the most links."""
    pivots = stars.groupBy("a").agg(F.count("*").alias("links"))
    linked = shuffle_join(stars, pivots, "a").select(F.col("b").alias("key"), "links", "a")
    return (
        linked.unionByName(pivots.select(F.col("a").alias("key"), "links", "a"))
        .groupBy("key").agg(F.max(F.struct("links", "a"))["a"].alias("label"))
    )


def _cross_pairs(postings: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Pairs of classes with different labels that share as many prefix shingles as either asks for."""
    rows = shuffle_join(postings, labels, "key", "left").withColumn("label", F.coalesce("label", "key"))
    groups = rows.groupBy("token", "label").agg(F.min("n").alias("low"), F.max("n").alias("high"))
    mixed = groups.groupBy("token").agg(F.count("*").alias("labels")).where("labels > 1").select("token")
    groups = shuffle_join(groups, mixed, "token")
    a, b = (groups.select("token", *[F.col(c).alias(f"{c}_{x}") for c in ("label", "low", "high")]) for x in "ab")
    fits = lambda small, large: F.col(small) * 100 >= F.col(large) * percent
    between = shuffle_join(a, b, "token").where(F.col("label_a") < F.col("label_b")).where(
        fits("high_a", "low_b") & fits("high_b", "low_a")
    )
    left, right = (
        rows.select("token", *[F.col(c).alias(f"{c}_{x}") for c in ("label", "key", "n", "matches")]) for x in "ab"
    )
    first = shuffle_join(between.select("token", "label_a", "label_b"), left, ["token", "label_a"])
    return (
        shuffle_join(first, right, ["token", "label_b"])
        .where(fits("n_a", "n_b") & fits("n_b", "n_a"))
        .groupBy(F.col("key_a").alias("a"), F.col("key_b").alias("b"))
        .agg(F.count("*").alias("shared"), F.min(F.least("matches_a", "matches_b")).alias("matches"))
        .where("shared >= matches")
        .select("a", "b")
    )


def _references(near: DataFrame) -> DataFrame:
    """``(a, b, reference)``: for each class ``b`` the pivot ``a`` that most others are near, if that is more than are near ``b``."""
    pivots = near.groupBy("a").agg(F.count("*").alias("links"))
    own = pivots.select(F.col("a").alias("b"), F.col("links").alias("own"))
    better = F.struct("links", "a") > F.struct(F.coalesce("own", F.lit(0)).alias("links"), F.col("b").alias("a"))
    counted = shuffle_join(shuffle_join(near, pivots, "a"), own, "b", "left")
    best = counted.where(better).groupBy("b").agg(F.max(F.struct("links", "a"))["a"].alias("a"))
    return best.select("a", "b", F.lit(True).alias("reference"))


def _from_further(members: DataFrame) -> DataFrame:
    """Describe each class by its difference from its reference's own reference, if that has one."""
    further = members.select(F.col("key").alias("reference"), F.col("reference").alias("further"), F.col("difference").alias("more"))
    either = F.concat(F.array_except("difference", "more"), F.array_except("more", "difference"))
    return shuffle_join(members, further, "reference", "left").select(
        "key", F.coalesce("further", "reference").alias("reference"), F.coalesce(either, "difference").alias("difference")
    )


def _with_references(members: DataFrame, postings: DataFrame, stars: DataFrame) -> DataFrame:
    """``members`` and their references, which differ from themselves by nothing, with sizes and labels."""
    roots = shuffle_join(members.select(F.col("reference").alias("key")).distinct(), members.select("key"), "key", "left_anti")
    roots = roots.select("key", F.col("key").alias("reference"), F.array().cast("array<bigint>").alias("difference"))
    sizes = postings.groupBy("key").agg(F.first("n").alias("n"))
    sized = shuffle_join(members.unionByName(roots), sizes, "key")
    return shuffle_join(sized, _labels(stars), "key", "left").withColumn(
        "label", F.coalesce("label", "key")
    )


def _with_slack(members: DataFrame, percent: int) -> DataFrame:
    """``members`` with ``slack``, the ``closest`` class of the same reference, and ``outer``.

    With ``d`` for the size of a difference and ``n`` for that of a set, the slack is
    ``(100 + percent) * d - (100 - percent) * n``.  Two classes are certainly
    similar if their slacks add up to 0 or less.  The class with the least
    slack then has a link to both, so all but the ``outer`` classes are linked with it.
    """
    slack = (100 + percent) * F.size("difference").cast("long") - (100 - percent) * F.col("n")
    rows = members.withColumn("slack", slack)
    closest = rows.groupBy("reference").agg(F.min(F.struct("slack", "key")).alias("closest"))
    return shuffle_join(rows, closest, "reference").withColumn("outer", F.col("slack") + F.col("closest.slack") > 0)


def _difference_tokens(slacks: DataFrame, percent: int) -> DataFrame:
    """The shingles of each difference that others share, in a common order with the rarest first.

    To be similar, two classes that aren't certainly so must share a
    ``2 * (100 + percent)``-th part of the sum of their slacks.  So they share one
    of the first shingles, as the rest alone is not enough: ``for_outer`` says how many
    to look at for any outer partner, ``for_inner`` for any other one.
    """
    least = slacks.where("outer").groupBy("reference").agg(F.min("slack").alias("least"))
    share = lambda other: F.greatest(F.lit(1), F.ceil((F.col("slack") + other) / (2.0 * (100 + percent))))
    places = lambda other: F.size("difference") + 1 - share(other)
    tokens = shuffle_join(slacks, least, "reference").select(
        "reference", "key", "label", "outer", places(F.col("least")).alias("for_outer"),
        places(F.col("closest.slack")).alias("for_inner"), F.explode("difference").alias("token"),
    )
    often = tokens.groupBy("reference", "token").agg(F.count("*").alias("often"))
    place = F.row_number().over(Window.partitionBy("key").orderBy("often", "token"))
    return shuffle_join(tokens, often, ["reference", "token"]).withColumn("place", place).where("often > 1").drop("often")


def _difference_pairs(tokens: DataFrame) -> DataFrame:
    """Pairs of classes, one of them an outer one, that share one of those first shingles and aren't linked with one pivot."""
    columns = ["key", "label", "outer", "for_outer", "for_inner", "place"]
    x, y = (tokens.select("reference", "token", *[F.col(c).alias(f"{c}_{side}") for c in columns]) for side in "xy")
    x, y = x.where("place_x <= for_outer_x"), y.where("outer_y AND place_y <= greatest(for_outer_y, for_inner_y)")
    fits = (F.col("label_x") != F.col("label_y")) & F.when(
        F.col("outer_x"), (F.col("key_x") < F.col("key_y")) & (F.col("place_y") <= F.col("for_outer_y"))
    ).otherwise(F.col("place_y") <= F.col("for_inner_y"))
    return shuffle_join(x, y, ["reference", "token"]).where(fits).select(F.col("key_x").alias("a"), F.col("key_y").alias("b")).distinct()


def _reaches(percent: int) -> Column:
    """May a pair of ``_overlaps`` have that much in common?"""
    return F.col("most") * 100 >= (F.col("n_a") + F.col("n_b") - F.col("most")) * percent


def _overlaps(pairs: DataFrame, maps: DataFrame) -> DataFrame:
    """``(a, b, n_a, n_b, most)``: how many shingles each pair has in common at most.

    Each bit that only one set has stands for at least one shingle that the
    other lacks.  Sizes of similar sets are so close that one map is at most
    twice as long as the other; its halves are then laid over each other.
    """
    a, b = (maps.select(F.col("key").alias(x), *[F.col(c).alias(f"{c}_{x}") for c in ("n", "bits")]) for x in "ab")
    half = lambda x: (F.size(x) / 2).cast("int")
    as_short = lambda x, y: F.when(F.size(x) <= F.size(y), F.col(x)).otherwise(
        F.zip_with(F.slice(x, 1, half(x)), F.slice(x, half(x) + 1, half(x)), lambda p, q: p.bitwiseOR(q))
    )
    lacks = lambda x, y: F.aggregate(  # how many bits of x are not in y
        F.zip_with(x, y, lambda p, q: F.bit_count(p.bitwiseAND(F.bitwise_not(q)))), F.lit(0), lambda t, n: t + n
    )
    most = F.least(F.col("n_a") - lacks("map_a", "map_b"), F.col("n_b") - lacks("map_b", "map_a"))
    return (
        shuffle_join(shuffle_join(pairs, a, "a"), b, "b")
        .withColumns({"map_a": as_short("bits_a", "bits_b"), "map_b": as_short("bits_b", "bits_a")})
        .select("a", "b", "n_a", "n_b", most.alias("most"))
    )


def _compare(pairs: DataFrame, wanted: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``(a, b, linked, difference)`` from one whole text of each class; ``wanted`` has their keys and documents.

    ``difference`` holds the shingles that only one of the two has, for the pairs
    where ``described`` is true.
    """
    texts = rows_with(docs, wanted, "doc_id").select("key", "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, known = None, None
        for batch in batches:
            for part in row_groups(batch, "text_b"):
                linked, differences = [], []
                a, texts_a, described = part.column("a"), part.column("text_a"), part.column("described").to_pylist()
                for i, other in enumerate(shingle_sets(part.column("text_b"), shingle_words)):
                    if a[i] != last:
                        last, known = a[i], next(shingle_sets(texts_a.slice(i, 1), shingle_words))
                    both = len(np.intersect1d(known, other, assume_unique=True))
                    linked.append(100 * both >= percent * (len(known) + len(other) - both))
                    differences.append(np.setxor1d(known, other, assume_unique=True).astype(np.int64) if described[i] else None)
                yield pa.record_batch(
                    [part.column("a"), part.column("b"), pa.array(linked, pa.bool_()), pa.array(differences, pa.list_(pa.int64()))],
                    names=["a", "b", "linked", "difference"],
                )

    both_texts = (
        pairs.join(texts.select(F.col("key").alias("b"), F.col("text").alias("text_b")), "b")
        .join(texts.select(F.col("key").alias("a"), F.col("text").alias("text_a")), "a")
        .select("a", "b", "described", "text_a", "text_b")
    )
    return map_batches(both_texts, compare, "a bigint, b bigint, linked boolean, difference array<bigint>")
