"""Byte-pair encoding and decoding of whole text columns.

The vocabulary comes from a tokenizer file in the JSON format of the tokenizers
library (byte-level BPE).  Ids and decoded texts equal that library's.

Words not met before are merged together, one row of two matrices each: the
parts of the word and the ranks of adjacent parts.  Each turn finds the lowest
rank of every row by a scan, deletes its boundary, and looks the two ranks
beside it up again.  Long runs without a break use a heap instead, so their
cost stays near linear.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from vitrine.llm.columns import with_computed
from vitrine.llm.stores import held

#: The pieces that byte-level BPE never merges across.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
SPACES = [c for c in map(chr, range(0x3001)) if c.isspace()]
#: Pieces of up to so many bytes are merged in matrices as wide as the next of these.
WIDTHS = [8, 12, 16, 32, 64, 200]
#: Words kept with their ids; beyond that many the store starts afresh.
REMEMBERED = 500_000
#: Text encoded at a time, which bounds the words merged together.
BLOCK_BYTES = 2 << 20
NEVER = 1 << 40


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {b: chr(b) for b in shown}
    return letters | {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in letters)}


class ByteLevelBPE:
    """Encodes and decodes texts; ids of words are kept as little-endian 32-bit integers."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocabulary = spec["model"]["vocab"]
        letters = byte_letters()
        back = {letter: byte for byte, letter in letters.items()}
        added = {token["content"]: token["id"] for token in spec.get("added_tokens", [])}
        size = 1 + max([*vocabulary.values(), *added.values()])
        self.token_bytes = [b""] * size
        for token, i in vocabulary.items():
            self.token_bytes[i] = bytes(back[c] for c in token) if all(c in back for c in token) else token.encode()
        for token, i in added.items():
            self.token_bytes[i] = token.encode()
        self.tokens = pa.array(self.token_bytes, pa.large_binary())

        self.byte_ids = np.array([vocabulary[letters[b]] for b in range(256)])
        self.gap = size  # stands beside the first and last part of a word; merges with nothing
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.merged = np.array([vocabulary[a + b] for a, b in pairs])
        keys = np.array([self._pair(vocabulary[a], vocabulary[b]) for a, b in pairs])
        self.pair_ranks = dict(zip(keys.tolist(), range(len(keys))))
        self.ranks = np.append(np.argsort(keys), NEVER)
        self.pairs = np.append(keys[self.ranks[:-1]], self._pair(self.gap, self.gap) + 1)

        self.added = {token: np.int32(i).tobytes() for token, i in added.items()}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.split_added = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if added else None
        self.words: dict[str, bytes] = dict(self.added)

    def _pair(self, a, b):
        return a * (self.gap + 1) + b

    def _rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The ranks of pairs of parts, ``NEVER`` for those that don't merge."""
        pairs = self._pair(a, b)
        at = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[at] == pairs, self.ranks[at], NEVER)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        cut = list(map(self._cut, texts))
        if len(self.words) > REMEMBERED:
            self.words = dict(self.added)
        self._learn(set(chain.from_iterable(cut)).difference(self.words))
        ids = self.words.__getitem__
        return [np.frombuffer(b"".join(map(ids, words)), dtype=np.int32) for words in cut]

    def _cut(self, text: str) -> list[str]:
        """The text in words that no merge crosses; added tokens are words of their own."""
        if any(token in text for token in self.added):
            parts = self.split_added.split(text)
            return [word for i, part in enumerate(parts) for word in ([part] if i % 2 else self._cut(part))]
        if any(space in text and space + " " in text for space in SPACES):
            # A run of white space is one piece, which a cut at each space would tear apart.
            return PIECES.findall(text)
        first, *rest = text.split(" ")
        return [first, *[" " + word for word in rest]]

    def _learn(self, words: Iterable[str]) -> None:
        plain, mixed = set(), {}
        for word in words:
            if word[1:].isalpha() and word[0] == " ":
                plain.add(word)
            else:
                mixed[word] = PIECES.findall(word)
        # A piece is a word too, so those met before are not merged again.
        plain.update(chain.from_iterable(mixed.values()))
        self.words.update(self.merge(list(plain.difference(self.words))))
        ids = self.words.__getitem__
        self.words.update([(word, b"".join(map(ids, found))) for word, found in mixed.items() if len(found) != 1])

    def merge(self, pieces: list[str]) -> dict[str, bytes]:
        """The ids of each piece."""
        written = [piece.encode() for piece in pieces]
        sizes = np.array(list(map(len, written)), dtype=np.int64)
        widths = np.searchsorted(WIDTHS, sizes)
        out: dict[str, bytes] = {}
        for i, width in enumerate(WIDTHS):
            own = np.flatnonzero(widths == i)
            if len(own):
                found = self._merge_short([written[j] for j in own], sizes[own], width)
                out.update(zip([pieces[j] for j in own], found))
        for j in np.flatnonzero(widths == len(WIDTHS)):
            out[pieces[j]] = self._merge_long(written[j])
        return out

    def _merge_short(self, words: list[bytes], sizes: np.ndarray, width: int) -> list[bytes]:
        out = [b""] * len(words)
        parts = np.full((len(words), width + 2), self.gap)
        letters = np.array(words, dtype=f"S{width}").view(np.uint8).reshape(-1, width)
        parts[:, 1:-1] = np.where(np.arange(width) < sizes[:, None], self.byte_ids[letters], self.gap)
        ranks = self._rank(parts[:, :-1], parts[:, 1:])
        rows = np.arange(len(words))
        while len(rows):
            at = ranks.argmin(axis=1)
            least = ranks[np.arange(len(rows)), at]
            done = least == NEVER
            if done.any():
                real = parts[done] != self.gap
                ids = parts[done][real].astype("<i4").tobytes()
                stops = (4 * np.cumsum(real.sum(axis=1))).tolist()
                for row, start, stop in zip(rows[done].tolist(), [0, *stops], stops):
                    out[row] = ids[start:stop]
                rows, parts, ranks, at, least = (x[~done] for x in (rows, parts, ranks, at, least))
            # Every row loses one part and one rank, so the matrices stay whole.
            i, n = np.arange(len(rows)), parts.shape[1] - 1
            parts = parts[np.arange(n + 1) != at[:, None] + 1].reshape(-1, n)
            ranks = ranks[np.arange(n) != at[:, None]].reshape(-1, n - 1)
            parts[i, at] = self.merged[least]
            ranks[i, at - 1] = self._rank(parts[i, at - 1], parts[i, at])
            ranks[i, at] = self._rank(parts[i, at], parts[i, at + 1])
        return out

    def _merge_long(self, word: bytes) -> bytes:
        parts = [self.gap, *self.byte_ids[list(word)].tolist(), self.gap]
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap: list[tuple[int, int, int, int]] = []

        def offer(start: int) -> None:
            a, b = parts[start], parts[after[start]]
            rank = self.pair_ranks.get(self._pair(a, b))
            if rank is not None:
                heapq.heappush(heap, (rank, start, a, b))

        for i in range(len(word)):
            offer(i)
        while heap:
            rank, start, a, b = heapq.heappop(heap)
            middle = after[start]
            if parts[start] != a or parts[middle] != b:
                continue
            parts[start], parts[middle] = int(self.merged[rank]), self.gap
            after[start] = after[middle]
            before[after[start]] = start
            offer(before[start])
            offer(start)
        return np.array([part for part in parts if part != self.gap], dtype="<i4").tobytes()

    def decode(self, ids: list[int]) -> str:
        """The text that ids stand for; bytes that are no UTF-8 become U+FFFD."""
        return self.decode_all(pa.array([ids], pa.list_(pa.int32())))[0].as_py()

    def decode_all(self, ids: pa.ListArray) -> pa.Array:
        """The text of each row of ids; a null gives ''."""
        lengths = pc.fill_null(pc.list_value_length(ids), 0)
        written = self.tokens.take(ids.flatten())
        # The bytes of neighbouring tokens lie side by side, so a row's text is one stretch of them.
        ends = np.frombuffer(written.buffers()[1], dtype=np.int64)[written.offset:][: len(written) + 1]
        bounds = ends[np.cumsum([0, *lengths.to_numpy(zero_copy_only=False)])]
        texts = pa.Array.from_buffers(
            pa.large_binary(), len(ids), [None, pa.py_buffer(bounds.tobytes()), written.buffers()[2]]
        )
        try:
            return texts.cast(pa.large_string()).cast(pa.string())
        except pa.ArrowInvalid:  # a text is no UTF-8
            return pa.array([text.decode("utf-8", "replace") for text in texts.to_pylist()], pa.string())


def _coder(definition: str) -> ByteLevelBPE:
    return held(("bpe", definition), lambda: ByteLevelBPE(definition))


def shared_definition(df: DataFrame, tokenizer_file: str):
    with open(tokenizer_file, encoding="utf-8") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode_texts(df: DataFrame, tokenizer_file: str, column: str = "text") -> DataFrame:
    """``df`` with the column ``ids``: the token ids of each whole text, none for a null or empty one.

    ``tokenizer_file`` is read by the driver only.
    """
    definition = shared_definition(df, tokenizer_file)

    def encode(texts: pa.Array) -> list[pa.Array]:
        coder = _coder(definition.value)
        found = coder.encode([text or "" for text in texts.to_pylist()])
        bounds = np.cumsum([0, *map(len, found)], dtype=np.int32)
        values = np.concatenate([np.zeros(0, np.int32), *found])
        return [pa.ListArray.from_arrays(pa.array(bounds), pa.array(values))]

    return with_computed(df, column, "ids array<int>", encode, BLOCK_BYTES)


def decode_ids(df: DataFrame, tokenizer_file: str, column: str = "ids") -> DataFrame:
    """``df`` with the column ``decoded``: the text that the token ids in ``column`` stand for; a null gives ''."""
    definition = shared_definition(df, tokenizer_file)

    def decode(ids: pa.Array) -> list[pa.Array]:
        coder = _coder(definition.value)
        return [coder.decode_all(ids)]

    return with_computed(df, column, "decoded string", decode)
