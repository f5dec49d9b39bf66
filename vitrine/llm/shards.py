"""Cut a table into shards of nearly equal size in bytes, with one exchange of its rows.

Rows are ordered by a key: the hash of their text, then one of their own.  The
cuts between shards are found before any row moves.  Each round adds up the
exact bytes in every interval of the key that may hold a cut, keeps the one that
does, and divides it further, until a bound lies close enough to where the cut
should be.  Only these sums reach the driver.  Equal texts stay together unless
a cut has to go through them, as with a text that fills several shards.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitrine.common import fresh_dir

#: How far a cut may lie from its place, as a share of one shard.
TOLERANCE = 0.002
#: The key is two 64-bit numbers.  Each round looks at this many bits more.
BITS = 11
#: Bytes that one task numbers.
PIECE_BYTES = 128 << 20


def split_by_bytes(docs: DataFrame, shards: int, overhead: int = 16) -> DataFrame:
    """``docs`` with ``size``, ``shard`` (0 to ``shards - 1``) and ``slot``, one row for each row.

    ``size`` is the text's length in UTF-8 bytes, none for a null, plus
    ``overhead``.  The shards' sizes differ by little more than ``TOLERANCE``, or
    by a row where rows are larger than that.  A shard without rows is possible
    if there are few.  Slots number the rows of each shard from 0 without gaps.
    Repeated rows and null or repeated identifiers don't matter: rows are told
    apart by a number that is written with them.  Columns of ``docs`` that have
    one of the three names are replaced.
    """
    if shards < 1:
        raise ValueError(f"there must be a shard at least, not {shards}")
    spark = docs.sparkSession
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + overhead
    folder = fresh_dir(spark, "shards")
    rows = docs.drop("size", "shard", "slot").withColumns({
        "size": size, "__text": F.xxhash64("text"), "__row": F.xxhash64(F.monotonically_increasing_id()),
    })
    rows.write.parquet(folder)
    rows = spark.read.schema(rows.schema).parquet(folder)

    total = rows.agg(F.sum("size")).first()[0] or 0
    pieces = max(1, -(-total // (shards * PIECE_BYTES)))
    placed = rows.withColumns({
        "shard": _shard(find_cuts(rows, total, shards)), "__piece": F.pmod("__row", F.lit(pieces)),
    })
    place = ["shard", "__piece"]
    counts = placed.groupBy(*place).agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("__piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*place, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__start"))
    number = F.row_number().over(Window.partitionBy(*place).orderBy("__row")) - 1
    return (
        placed.join(starts, place)
        .withColumn("slot", F.col("__start") + number)
        .select(*[F.col(f"`{c}`") for c in docs.columns if c not in ("size", "shard", "slot")], "size", "shard", "slot")
    )


def find_cuts(rows: DataFrame, total: int, shards: int) -> list[tuple[int, int]]:
    """The key ``(__text, __row)`` at which each shard but the first starts."""
    slack = TOLERANCE * total / shards
    # Cuts that are still looked for: (bytes up to the interval, how it is found, its number) -> their places.
    open_cuts: dict[tuple, list[int]] = {(0, 0, ()): [total * i // shards for i in range(1, shards)]}
    cuts: list[tuple[int, int]] = []
    while open_cuts and total:
        depth = min(depth for _, depth, _ in open_cuts)
        now = {key: places for key, places in open_cuts.items() if key[1] == depth}
        open_cuts = {key: places for key, places in open_cuts.items() if key[1] != depth}
        bins = _measure(rows, depth, [prefix for _, _, prefix in now])
        for (below, _, prefix), places in now.items():
            found = sorted(bins[prefix])
            edges = list(accumulate((size for _, size, *_ in found), initial=below))
            for place in places:
                i = max(1, bisect_left(edges, place))  # the cut lies in interval i - 1
                _, _, count, low, high, least, most = found[i - 1]
                near = i - 1 if place - edges[i - 1] <= edges[i] - place else i
                if count == 1 or abs(edges[near] - place) <= slack:
                    if near < len(found):
                        cuts.append((found[near][3], found[near][5]))
                    else:  # behind the last row of the interval
                        cuts.append((high, most + 1) if most < (1 << 63) - 1 else (high + 1, -1 << 63))
                    continue
                deeper = _depth(low, high, least, most)
                open_cuts.setdefault((edges[i - 1], *deeper), []).append(place)
    return sorted(cuts)


def _depth(low: int, high: int, least: int, most: int) -> tuple[int, tuple]:
    """How many leading bits all keys of an interval share, and these bits."""
    if low != high:
        shared = 64 - (low ^ high if (low < 0) == (high < 0) else 1 << 63).bit_length()
        return shared, (low >> (64 - shared) if shared else 0,)
    shared = 64 - (least ^ most if (least < 0) == (most < 0) else 1 << 63).bit_length()
    return 64 + shared, (low, least >> (64 - shared) if shared else 0)


def _measure(rows: DataFrame, depth: int, prefixes: list[tuple]) -> dict[tuple, list[tuple]]:
    """Per interval its parts in order: number, bytes, rows, and the bounds of their keys."""
    column, shared = ("__text", depth) if depth < 64 else ("__row", depth - 64)
    leading = lambda bits: F.shiftright(column, 64 - bits) if bits else F.lit(0).cast("long")
    prefix = [leading(shared)] if depth < 64 else [F.col("__text"), leading(shared)]
    names = [f"__p{i}" for i in range(len(prefix))]
    keyed = rows.select("size", "__text", "__row", *[p.alias(n) for p, n in zip(prefix, names)])
    if depth:
        wanted = rows.sparkSession.createDataFrame(prefixes, ", ".join(f"{n} long" for n in names))
        keyed = keyed.join(F.broadcast(wanted), names)  # a row for each cut at most
    parts = keyed.groupBy(*names, leading(min(64, shared + BITS)).alias("part")).agg(
        F.sum("size"), F.count("*"), F.min("__text"), F.max("__text"),
        F.min(F.struct("__text", "__row"))["__row"], F.max(F.struct("__text", "__row"))["__row"],
    )
    out: dict[tuple, list[tuple]] = {}
    for row in parts.collect():  # 2 ** BITS for each cut at most
        key = tuple(row[: len(names)]) if depth else ()
        out.setdefault(key, []).append(tuple(row[len(names):]))
    return out


def _shard(cuts: list[tuple[int, int]]) -> Column:
    """How many cuts a row's key has reached; a search by halves, so that each row is compared with few."""
    key, row = F.col("__text"), F.col("__row")

    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        text, number = cuts[middle]
        return F.when((key < text) | ((key == text) & (row < number)), search(low, middle)).otherwise(search(middle + 1, high))

    return search(0, len(cuts))
