"""Write token sequences in a random but reproducible training order.

Documents are encoded in the order of their identifiers, as one long row of
tokens, and cut into sequences of equal length.  A keyed Feistel network permutes
the sequences' numbers: it is a bijection on a power of four, and walking a number
through it until it falls below the count keeps it one on any count.  Ranges of
the new numbers are then written as shards of fixed stride, so a reader can start
at any slot without an index.  The order depends on the documents and the key
only, not on how Spark splits the work.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.common import fresh_dir
from vitrine.llm.bpe import PIECES, ByteLevelBPE, shared_definition
from vitrine.llm.hashing import mix, row_groups

SEQUENCE = 2048
PER_SHARD = 512
FEISTEL_ROUNDS = 6
SHARD_ROWS = "shard bigint, first_slot bigint, n_sequences bigint, data binary"


class PackingCoder:
    """Gives the ids of ``ByteLevelBPE`` by a compiled encoder."""

    def __init__(self, definition: str):
        self.plain = ByteLevelBPE(definition)
        special = {token: int(np.frombuffer(i, np.int32)[0]) for token, i in self.plain.added.items()}
        ranks = {token: i for i, token in enumerate(self.plain.token_bytes) if i not in special.values()}
        self.compiled = tiktoken.Encoding(
            "packing", pat_str=PIECES.pattern, mergeable_ranks=ranks, special_tokens=special
        )

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.compiled.encode_to_numpy(text, allowed_special="all").astype(np.int32)
        except ValueError:  # its patterns can't take white space of about a million characters
            return self.plain.encode([text])[0]


@lru_cache(maxsize=1)
def _coder(definition: str) -> PackingCoder:
    return PackingCoder(definition)


def permute(numbers: np.ndarray, count: int, key: int) -> np.ndarray:
    """The slots of sequence ``numbers`` below ``count``: every slot below ``count`` is taken once."""
    half = np.uint64(max(1, -(-(count - 1).bit_length() // 2)))
    low = np.uint64((1 << int(half)) - 1)
    out = numbers.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & low
        for i in range(FEISTEL_ROUNDS):
            turn = np.uint64((key * FEISTEL_ROUNDS + i) % (1 << 64))
            left, right = right, left ^ (mix(right ^ mix(np.array([turn]))) & low)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= count]
    return out.astype(np.int64)


def token_runs(docs: DataFrame, tokenizer_file: str, end_token: int) -> DataFrame:
    """``(part, start, tokens)``: runs of the one row of tokens that all documents make, as 16-bit little-endian integers.

    Documents follow each other by ``doc_id``, then text, each followed by
    ``end_token``.  ``part`` numbers the ranges of documents, and ``start`` is the
    run's first place within its range.  Null and empty texts take no place.
    Raises an error for ids above 65,535.
    """
    definition = shared_definition(docs, tokenizer_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, start, end = _coder(definition.value), 0, np.array([end_token], np.int32)
        for batch in batches:
            for group in row_groups(batch, "text"):
                run = np.concatenate([ids for text in group.column("text").to_pylist() for ids in (coder.encode(text), end)])
                if run.max() > 0xFFFF:
                    raise ValueError(f"token id {run.max()} doesn't fit in 16 bits")
                yield pa.record_batch(
                    [pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([start], pa.int64()),
                     pa.array([run.astype("<u2").tobytes()], pa.binary())],
                    names=["part", "start", "tokens"],
                )
                start += len(run)

    texts = docs.where("text != ''").select("doc_id", "text")
    return texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").select("text").mapInArrow(
        encode, "part int, start bigint, tokens binary"
    )


def write_shards(docs: DataFrame, tokenizer_file: str, end_token: int, key: int, folder: str) -> None:
    """Write all sequences of ``docs`` under ``folder``, as Parquet rows ``(shard, first_slot, n_sequences, data)``.

    The sequences stand in the order that ``key`` gives.  ``data`` holds those of
    slots ``first_slot`` and on, each in ``2 * SEQUENCE`` bytes; every shard but the
    last has ``PER_SHARD`` of them.  Each file holds a range of shards.  A document
    may go on in the next sequence; the last one is filled up with ``end_token``.
    """
    spark = docs.sparkSession
    encoded = fresh_dir(spark, "encoded-documents")
    token_runs(docs, tokenizer_file, end_token).write.option("compression", "zstd").parquet(encoded)
    runs = spark.read.schema("part int, start bigint, tokens binary").parquet(encoded)
    firsts, total = [], 0
    sizes = runs.groupBy("part").agg(F.sum(F.octet_length("tokens") / 2).cast("long").alias("n"))
    for row in sizes.orderBy("part").collect():  # one row for each task that encoded
        firsts.append((row.part, total))
        total += row.n
    count = -(-total // SEQUENCE)
    placed_runs = runs.join(F.broadcast(spark.createDataFrame(firsts, "part int, first long")), "part").select(
        (F.col("first") + F.col("start")).alias("start"), "tokens"
    )
    stride = 2 * SEQUENCE

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, tokens in zip(batch.column("start").to_pylist(), batch.column("tokens")):
                tokens = tokens.as_py()
                numbers = np.arange(start // SEQUENCE, -(-(start + len(tokens) // 2) // SEQUENCE))
                cuts = np.append(numbers, numbers[-1] + 1) * stride - 2 * start
                cuts = np.clip(cuts, 0, len(tokens))
                slots = permute(numbers, count, key)
                yield pa.record_batch(
                    [pa.array(slots // PER_SHARD), pa.array(slots), pa.array(cuts[:-1] // 2 + start),
                     pa.array([tokens[i:j] for i, j in zip(cuts, cuts[1:])], pa.binary())],
                    names=["shard", "slot", "start", "tokens"],
                )

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, first, data = None, 0, bytearray()
        end = np.array([end_token], "<u2").tobytes()

        def row() -> pa.RecordBatch:
            data.extend(end * (-len(data) % stride // 2))
            return pa.record_batch(
                [pa.array([shard]), pa.array([first]), pa.array([len(data) // stride]), pa.array([bytes(data)], pa.binary())],
                names=["shard", "first_slot", "n_sequences", "data"],
            )

        for batch in batches:
            for number, slot, tokens in zip(*(batch.column(i).to_pylist() for i in (0, 1, 3))):
                if number != shard:
                    if data:
                        yield row()
                    shard, first, data = number, slot, bytearray()
                # The one sequence that is not full may lie anywhere.
                data.extend(end * (((slot - first) * stride - len(data)) // 2))
                data.extend(tokens)
        if data:
            yield row()

    pieces = placed_runs.mapInArrow(place, "shard bigint, slot bigint, start bigint, tokens binary")
    # Shards are equally large, so their ranges are known without sampling.
    n_shards = max(1, -(-count // PER_SHARD))
    ranges = min(n_shards, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = pieces.repartitionById(ranges, F.floor(F.col("shard") * ranges / n_shards).cast("int"))
    shards = ranged.sortWithinPartitions("shard", "slot", "start").mapInArrow(join, SHARD_ROWS)
    shards.write.parquet(folder)


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shards that ``write_shards`` wrote."""
    return spark.read.schema(SHARD_ROWS).parquet(folder)


def read_from(written: DataFrame, slot: int = 0) -> DataFrame:
    """``(slot, tokens)`` of all sequences from ``slot`` on, reading only the shards that hold them."""
    stride = 2 * SEQUENCE
    places = F.sequence(F.lit(0), (F.col("n_sequences") - 1).cast("int"))
    return (
        written.where(F.col("shard") >= slot // PER_SHARD)
        .select("first_slot", "data", F.explode(places).alias("i"))
        .select((F.col("first_slot") + F.col("i")).alias("slot"),
                F.substring("data", F.col("i") * stride + 1, F.lit(stride)).alias("tokens"))
        .where(F.col("slot") >= slot)
    )
