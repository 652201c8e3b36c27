"""SentencePiece encoding and decoding with a table of distinct chunks.

A text is marked as the model expects: a marker in front and in place of every
space.  Where no piece of the vocabulary holds a marker after another
character, no merge can cross from a word into the next marker.  The text then
falls into chunks, markers with the word after them, that are segmented by
themselves.  Every task keeps a table of the distinct chunks it has met, with
their ids; each is segmented once, and a text's ids are the table's entries
joined back by position.
"""

from __future__ import annotations

import heapq
import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

MODEL_FILE = "piece_bpe_32k.model"
MARK = "▁"
WORDS = regex.compile(f"{MARK}*+[^{MARK}]++|{MARK}++")
# Finer chunks, for vocabularies without a piece of both letters and others.
LETTERS_APART = regex.compile(rf"{MARK}*+(?:[\p{{L}}\p{{M}}]++|[^{MARK}\p{{L}}\p{{M}}]++)|{MARK}++")
_MIXED = regex.compile(rf"[\p{{L}}\p{{M}}][^\p{{L}}\p{{M}}]|[^{MARK}\p{{L}}\p{{M}}][\p{{L}}\p{{M}}]")
LONG_CHUNK = 48  # symbols from which pairs are kept in a heap
REMEMBERED = 500_000  # chunks in a task's table
_AT_ONCE = 200_000  # chunks of one text that are held at a time
_BATCH_CHARS = 2_000_000
_TEXTS = 256
_NONE = float("inf")


def read_model(folder: str | None = None, name: str = MODEL_FILE) -> bytes:
    """Content of a model file; ``folder`` defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class PieceTable:
    """Encoder and decoder for a BPE model's content.

    Accepted are models that leave texts as they are but for the markers, fall
    back to bytes for unknown characters and have no piece that crosses from a
    word into the next marker; others raise ValueError.
    """

    def __init__(self, content: bytes):
        model = model_format.ModelProto()
        model.ParseFromString(content)
        kind = model_format.ModelProto.SentencePiece
        rules = model.normalizer_spec
        if (model.trainer_spec.model_type != model_format.TrainerSpec.BPE
                or not model.trainer_spec.byte_fallback or model.trainer_spec.treat_whitespace_as_suffix
                or rules.precompiled_charsmap or rules.remove_extra_whitespaces
                or not rules.add_dummy_prefix or not rules.escape_whitespaces):
            raise ValueError("only BPE models with byte fallback and unchanged texts can be used")
        self.ids, self.scores, self.bytes = {}, {}, [0] * 256
        self.surface: list[bytes] = []
        for number, piece in enumerate(model.pieces):
            shown = b""
            if piece.type == kind.NORMAL:
                if regex.search(f"[^{MARK}]{MARK}", piece.piece):
                    raise ValueError(f"piece {number} crosses into the next word")
                self.ids[piece.piece] = number
                self.scores[piece.piece] = -piece.score
                shown = piece.piece.encode()
            elif piece.type == kind.BYTE:
                byte = int(piece.piece[3:5], 16)
                self.bytes[byte] = number
                shown = bytes([byte])
            elif piece.type == kind.UNKNOWN:
                shown = model.trainer_spec.unk_surface.encode()
            elif piece.type != kind.CONTROL:
                raise ValueError(f"piece {number} has a type that is not supported")
            self.surface.append(shown)
        self.chunk = WORDS if any(map(_MIXED.search, self.ids)) else LETTERS_APART
        self.known: dict[str, bytes] = {}

    def _merge_short(self, parts: list[str]) -> list[str]:
        score = self.scores.get
        pairs = [score(a + b, _NONE) for a, b in zip(parts, parts[1:])]
        while pairs and (best := min(pairs)) != _NONE:
            at = pairs.index(best)
            joined = parts[at] = parts[at] + parts.pop(at + 1)
            del pairs[at]
            if at < len(pairs):
                pairs[at] = score(joined + parts[at + 1], _NONE)
            if at:
                pairs[at - 1] = score(parts[at - 1] + joined, _NONE)
        return parts

    def _merge_long(self, parts: list[str]) -> list[str]:
        scores, n = self.scores, len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap: list[tuple[float, int, int]] = []

        def offer(left: int, right: int) -> None:
            pair = parts[left] + parts[right]
            if pair in scores:
                heapq.heappush(heap, (scores[pair], left, len(pair)))

        for i in range(n - 1):
            offer(i, i + 1)
        while heap:
            _, left, size = heapq.heappop(heap)
            right = after[left]
            # A pair is stale once either side has been merged elsewhere.
            if not parts[left] or right == n or len(parts[left]) + len(parts[right]) != size:
                continue
            parts[left] += parts[right]
            parts[right] = ""
            after[left] = after[right]
            if after[left] < n:
                before[after[left]] = left
                offer(left, after[left])
            if before[left] >= 0:
                offer(before[left], left)
        return [p for p in parts if p]

    def _segment(self, chunk: str) -> bytes:
        """Ids of one chunk as 32-bit integers."""
        parts = (self._merge_short if len(chunk) < LONG_CHUNK else self._merge_long)(list(chunk))
        try:
            ids = [self.ids[part] for part in parts]
        except KeyError:  # characters without a piece become bytes
            ids = []
            for part in parts:
                ids += [self.ids[part]] if part in self.ids else [self.bytes[b] for b in part.encode("utf-8", "replace")]
        return array("i", ids).tobytes()

    def _look_up(self, chunks: Iterable[str]) -> None:
        """Segment the chunks that the table doesn't have yet."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        for chunk in chunks:
            if chunk not in self.known:
                self.known[chunk] = self._segment(chunk)

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as 32-bit integers."""
        if not text:
            return b""
        found = self.chunk.finditer(MARK + text.replace(" ", MARK))
        out = []
        while chunks := [m.group() for m in islice(found, _AT_ONCE)]:
            self._look_up(chunks)
            out.append(b"".join(map(self.known.__getitem__, chunks)))
        return b"".join(out)

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Ids of several texts, which share one look at the table."""
        if sum(map(len, texts)) > _BATCH_CHARS:
            return [self.encode(text) for text in texts]
        chunks = [self.chunk.findall(MARK + text.replace(" ", MARK)) if text else [] for text in texts]
        self._look_up(set().union(*chunks))
        return [b"".join(map(self.known.__getitem__, found)) for found in chunks]

    def decode(self, ids: Iterable[int]) -> str:
        """The text that ids stand for, without the marker in front; bytes
        that are no UTF-8 become replacement characters."""
        text = b"".join(map(self.surface.__getitem__, ids)).decode("utf-8", "replace")
        return text.removeprefix(MARK).replace(MARK, " ")


@lru_cache(maxsize=2)
def piece_table(content: bytes) -> PieceTable:
    """One table per Python process and model."""
    return PieceTable(content)


def _shares(column: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """The texts of an Arrow column, a bounded number at a time, each with the
    index of its first; null is empty."""
    for first in range(0, len(column), _TEXTS):
        yield first, [text or "" for text in column.slice(first, _TEXTS).to_pylist()]


def encode_texts(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id, ids``, the piece ids of the whole text,
    without begin and end ids.  Null and empty texts have no ids; repeated
    rows are encoded like any others.  Other columns are ignored."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a vocabulary file, about 1 MB

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = piece_table(shared.value)
            for first, texts in _shares(batch.column(1)):
                ids = table.encode_all(texts)
                ends = np.cumsum([0, *(len(i) // 4 for i in ids)]).astype(np.int32)
                values = pa.array(np.frombuffer(b"".join(ids), np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.ListArray.from_arrays(pa.array(ends), values)],
                    ["id", "ids"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(encode, f"id {texts.schema['id'].dataType.simpleString()}, ids array<int>")


def decode_texts(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` (``id, ids``) plus ``decoded``, the text.  A text comes back
    as it was, except that markers in it have become spaces.  Null ids give
    null."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def decode(ids: pa.Array) -> pa.Array:
        table, values = piece_table(shared.value), ids.values.to_numpy(zero_copy_only=False)
        ends = ids.offsets.to_numpy()
        return pa.array([table.decode(values[a:b].tolist()) if known else None
                         for a, b, known in zip(ends, ends[1:], ids.is_valid().to_pylist())], pa.string())

    return encoded.withColumn("decoded", F.arrow_udf(decode, "string")("ids"))

