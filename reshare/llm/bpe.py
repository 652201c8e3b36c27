"""Byte-level BPE encoding and decoding with a segment tree.

A text is cut into pieces by a split pattern, and each piece is encoded by
itself.  Over the byte positions of a piece stands a segment tree whose root
holds the leftmost pair of lowest rank.  A merge removes one position, so it
updates the tree at three places only, each in logarithmic time.

Short pieces, nearly all of them, run side by side: one numpy step performs
the next merge of every piece of a batch.  Long pieces run one by one.
Encoded pieces are remembered within a task, in bounded memory.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANKS_FILE = "byte_bpe_50k.tiktoken"
LONG_PIECE = 64
REMEMBERED = 400_000
_NONE = np.iinfo(np.int64).max


# Contractions, words, numbers and other runs, each with a leading space, and
# white space that leaves one space to the word after it.
SPLIT = regex.compile(r"'(?:[stmd]|re|ve|ll)| ?+\p{L}++| ?+\p{N}++| ?+[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+")


def read_ranks(folder: str | None = None, name: str = RANKS_FILE) -> bytes:
    """Content of a rank file; ``folder`` defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class Tokenizer:
    """Encoder and decoder for the vocabulary of a rank file's content."""

    def __init__(self, ranks: bytes):
        self.ranks = {base64.b64decode(token): int(rank)
                      for token, rank in map(bytes.split, ranks.splitlines())}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {(self.ranks[token[:i]] << 32) | self.ranks[token[i:]]: rank
                 for token, rank in self.ranks.items() for i in range(1, len(token))
                 if token[:i] in self.ranks and token[i:] in self.ranks}
        self.pairs = pairs
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int64)
        self.known: dict[str, bytes] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of ids, or -1; an id of -1 pairs with nothing."""
        wanted = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pair_keys, wanted), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[at] == wanted) & (right >= 0), self.pair_ranks[at], -1)

    def _encode_batch(self, pieces: list[bytes]) -> list[bytes]:
        """Pieces of similar length, one merge of each per step."""
        n, width = len(pieces), 1 << max(1, (max(map(len, pieces)) - 1).bit_length())
        sizes = np.array([len(p) for p in pieces])
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(n, width)
        # Two columns more than positions: "after the end" is width, "before
        # the start" is the last column, which takes updates that do not count.
        ids = np.full((n, width + 2), -1, np.int64)
        ids[:, :width] = np.where(np.arange(width) < sizes[:, None], self.byte_ids[raw], -1)
        after = np.tile(np.arange(1, width + 3), (n, 1))
        before = np.tile(np.arange(-1, width + 1), (n, 1))
        before[:, 0] = width + 1
        tree = np.full((n, 2 * width), _NONE, np.int64)

        def key(rank: np.ndarray, position: np.ndarray) -> np.ndarray:
            return np.where(rank >= 0, rank * width + position, _NONE)

        tree[:, width:] = key(self._rank(ids[:, :width], ids[:, 1:width + 1]), np.arange(width))
        for level in range(width.bit_length() - 1, 0, -1):
            low, high = 1 << (level - 1), 1 << level
            tree[:, low:high] = np.minimum(tree[:, high:2 * high:2], tree[:, high + 1:2 * high:2])
        tree, ids, after, before = tree.ravel(), ids.ravel(), after.ravel(), before.ravel()
        rows = np.flatnonzero(tree[1::2 * width] != _NONE)
        while len(rows):
            top, base = rows * (2 * width), rows * (width + 2)
            best = tree[top + 1]
            rank, left = best // width, best % width
            right = after[base + left]
            beyond = after[base + right]
            ahead = before[base + left]
            ids[base + left] = rank
            ids[base + right] = -1
            after[base + left] = beyond
            before[base + beyond] = left
            tree[top + width + right] = _NONE
            tree[top + width + left] = key(self._rank(rank, ids[base + beyond]), left)
            inner = np.flatnonzero(ahead < width)
            back = ahead[inner]
            tree[top[inner] + width + back] = key(self._rank(ids[base[inner] + back], rank[inner]), back)
            ahead = np.minimum(ahead, left)  # without a pair ahead, the left path once more
            for place in (left, right, ahead):
                node = (width + place) >> 1
                while node[0]:
                    child = top + 2 * node
                    tree[top + node] = np.minimum(tree[child], tree[child + 1])
                    node = node >> 1
            rows = rows[tree[top + 1] != _NONE]
        ids = ids.reshape(n, -1)[:, :width]
        used = ids >= 0
        ends = np.cumsum(used.sum(axis=1)) * 4
        whole = ids[used].astype("<u4").tobytes()
        return [whole[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]

    def _encode_long(self, piece: bytes) -> bytes:
        n = len(piece)
        width = 1 << (n - 1).bit_length()
        ids = [*self.byte_ids[np.frombuffer(piece, np.uint8)].tolist(), -1]
        after, before = list(range(1, n + 2)), list(range(-1, n))
        before.append(n - 1)
        pairs, last = self.pairs, (1 << 62)
        tree = [last] * (2 * width)

        def key(i: int) -> int:
            j = after[i]
            rank = pairs.get((ids[i] << 32) | ids[j]) if j < n else None
            return last if rank is None else rank * width + i

        for i in range(n):
            tree[width + i] = key(i)
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def update(i: int, value: int) -> None:
            node = width + i
            tree[node] = value
            while node > 1:
                node >>= 1
                a, b = tree[2 * node], tree[2 * node + 1]
                low = a if a < b else b
                if tree[node] == low:
                    break
                tree[node] = low

        while tree[1] != last:
            rank, left = divmod(tree[1], width)
            right = after[left]
            beyond = after[right]
            ids[left], ids[right] = rank, -1
            after[left], before[beyond] = beyond, left
            update(right, last)
            update(left, key(left))
            if left and before[left] >= 0:
                update(before[left], key(before[left]))
        return np.array([i for i in ids if i >= 0], "<u4").tobytes()

    def _learn(self, pieces: Iterable[str]) -> None:
        """Encode ``pieces`` and remember them."""
        by_size: dict[int, list[tuple[str, bytes]]] = {}
        for text in pieces:
            raw = text.encode("utf-8", "surrogatepass")
            if len(raw) > LONG_PIECE:
                self.known[text] = self._encode_long(raw)
            else:
                by_size.setdefault(max(2, 1 << (len(raw) - 1).bit_length()), []).append((text, raw))
        for group in by_size.values():
            for first in range(0, len(group), 8192):
                part = group[first:first + 8192]
                self.known.update(zip([t for t, _ in part], self._encode_batch([r for _, r in part])))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        out, split = [], SPLIT.findall
        start = 0
        while start < len(texts):
            # Texts of about four million characters at a time share a step.
            size, stop = 0, start
            while stop < len(texts) and size < 4_000_000:
                size += len(texts[stop])
                stop += 1
            pieces = [split(text) for text in texts[start:stop]]
            if len(self.known) > REMEMBERED:
                self.known.clear()
            self._learn(set().union(*pieces) - self.known.keys())
            look_up = self.known.__getitem__
            out += [b"".join(map(look_up, found)) for found in pieces]
            start = stop
        return out

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the token ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def tokenizer(ranks: bytes) -> Tokenizer:
    """One tokenizer per Python process and vocabulary."""
    return Tokenizer(ranks)


def encode_texts(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id, ids``, the token ids of the whole text as
    little-endian unsigned 32-bit integers, without special tokens.  Null and
    empty texts have no tokens.  Other columns are ignored."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # a vocabulary file, about 1 MB

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = tokenizer(shared.value).encode([t or "" for t in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["id", "ids"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(encode, f"id {texts.schema['id'].dataType.simpleString()}, ids binary")


def decode_texts(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``encoded`` (``id, ids``) plus ``decoded``, the bytes of the text."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def decode(ids: pa.Array) -> pa.Array:
        back = tokenizer(shared.value).decode
        return pa.array([back(i) for i in ids.to_pylist()], pa.binary())

    return encoded.withColumn("decoded", F.arrow_udf(decode, "binary")("ids"))


def token_digests(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_tokens, ids_sha256, decoded_sha256``: the digests of each
    text's token ids and of what they decode to."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = tokenizer(shared.value)
            ids = own.encode([t or "" for t in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(i) // 4 for i in ids], pa.int64()),
                 pa.array([hashlib.sha256(i).hexdigest() for i in ids]),
                 pa.array([hashlib.sha256(own.decode(i)).hexdigest() for i in ids])],
                ["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(digest, f"id {texts.schema['id'].dataType.simpleString()}, n_tokens bigint,"
                                    " ids_sha256 string, decoded_sha256 string")
