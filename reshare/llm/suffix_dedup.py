"""Repeated passages of a corpus, found with partial suffix arrays.

A byte is removed when it lies in a string of ``length`` bytes that also
starts earlier in the corpus.  The strings that start at all bytes of a large
corpus cannot be sorted in one place, so they are dealt out by content:

1. Every string of ``length`` bytes has an anchor, the short string inside it
   with the lowest hash.  Equal strings have equal anchors at equal places.
   Neighbouring strings mostly share their anchor and form one fragment.
2. Anchors that occur once rule their strings out.  Only fragments around
   repeated anchors are sent, to the task that sorts for their anchor.  An
   anchor that very many texts share is split by the text next to it.
3. Each task sorts the suffixes of its fragments: multikey quicksort, eight
   bytes at a time, to a shallow depth; groups that still agree there have
   long common prefixes and are ordered with blind tries.  Of suffixes that
   agree in ``length`` bytes all but the first in the corpus are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reshare.llm.shingles import CHUNK_BYTES, chunks, mix, prefix_hashes

LENGTH = 100
ANCHOR = 24
SHALLOW = 32
SORT_BYTES = 8 << 20  # fragments sorted together
CROWD = 10_000  # texts with an anchor, above which its fragments are split


def fragments(texts: list[bytes], length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """For runs of neighbouring strings with a common anchor: ``text`` index,
    ``first`` start in the text, ``count`` of strings, the anchor's hash, and
    its ``place`` in the text."""
    ends = np.cumsum([len(t) for t in texts])
    buf = b"".join(texts)
    if len(buf) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.int64))
    total, back = prefix_hashes(buf)
    grams = mix((total[anchor:] - total[:-anchor]) * back[:len(buf) - anchor + 1])
    # High hash bits over the place: the least value is the leftmost lowest hash.
    low = (grams >> np.uint64(32) << np.uint64(32)) | np.arange(len(grams), dtype=np.uint64)
    span, width = length - anchor + 1, 1
    while 2 * width <= span:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    if span > width:
        low = np.minimum(low[:width - span], low[span - width:])
    place = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))[:len(place)]
    inside = np.flatnonzero(np.arange(len(place)) + length <= ends[text])
    first = inside[np.flatnonzero(np.diff(place[inside], prepend=-1))]
    count = np.diff(np.append(np.searchsorted(inside, first), len(inside)))
    text, place = text[first], place[first]
    begin = ends[text] - np.array([len(t) for t in texts])[text]
    return text, first - begin, count, grams[place], place - begin


def split_crowded(texts: list[bytes], found: tuple[np.ndarray, ...], crowded: np.ndarray, length: int,
                  anchor: int) -> tuple[np.ndarray, ...]:
    """``text, first, count, key`` of the fragments ``found``, with those that
    are ``crowded`` split in two and keyed by more than their anchor.

    Every string holds half of what is not anchor before or after its anchor,
    and that text goes into its key.  Equal strings still get equal keys.
    """
    text, first, count, key, place = found
    half = (length - anchor) // 2
    before = np.where(crowded, np.clip(place - (length - anchor - half) - first, 0, count), 0)
    sides = []
    for skip, size, beside in ((0, before, -half), (before, count - before, anchor)):
        finer = key.copy()
        for i in np.flatnonzero(crowded & (size > 0)).tolist():
            start = place[i] + beside
            finer[i] ^= np.uint64(crc32(texts[text[i]][start:start + half]))
        sides.append([column[size > 0] for column in (text, first + skip, size, finer)])
    return tuple(map(np.concatenate, zip(*sides)))


def _lcp(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix, at least ``known``."""
    low, high = known, len(a)
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def blind_trie(strings: list[bytes], depth: int) -> list[int]:
    """For each string the number of the first string equal to it.

    All strings have one length and agree in ``depth`` bytes.  The trie keeps
    only the places where strings part and the bytes there; a new string goes
    down by those bytes alone, is compared once with the string it ends at,
    and is hung in where the two part.
    """
    root: list | int = 0
    same = [0] * len(strings)
    for i in range(1, len(strings)):
        text, node = strings[i], root
        while type(node) is list:
            branches = node[1]
            node = branches.get(text[node[0]])
            if node is None:
                node = next(iter(branches.values()))
        other = strings[node]
        if text == other:
            same[i] = node
            continue
        same[i] = i
        part = _lcp(text, other, depth)
        above, node = None, root
        while type(node) is list and node[0] < part:
            above, node = node, node[1][text[node[0]]]
        if type(node) is list and node[0] == part:
            node[1][text[part]] = i
            continue
        fork = [part, {other[part]: node, text[part]: i}]
        if above is None:
            root = fork
        else:
            above[1][text[above[0]]] = fork
    return same


def equal_suffixes(buf: np.ndarray, starts: np.ndarray, length: int, shallow: int) -> np.ndarray:
    """For each start the index of one start whose ``length`` bytes are equal,
    the same for all of a group; -1 where there is no other."""
    group = np.full(len(starts), -1)
    rows, of = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    weights = np.uint64(1) << np.arange(56, -8, -8, dtype=np.uint64)
    words = np.zeros(len(buf), np.uint64)
    for k, weight in enumerate(weights):
        words[:len(buf) - k] += buf[k:] * weight
    for depth in range(0, shallow, 8):
        word = words[starts[rows] + depth]
        order = np.lexsort((word, of))
        rows, of, word = rows[order], of[order], word[order]
        new = np.concatenate(([True], (of[1:] != of[:-1]) | (word[1:] != word[:-1])))
        of = np.cumsum(new) - 1
        many = np.bincount(of)[of] > 1
        rows, of = rows[many], of[many]
        if not len(rows):
            return group
    data = buf.tobytes()
    edges = np.append(np.flatnonzero(np.diff(of, prepend=-1)), len(rows)).tolist()
    begins, numbers = starts[rows].tolist(), rows.tolist()
    found = np.empty(len(rows), np.int64)
    for a, b in zip(edges, edges[1:]):
        strings = [data[s:s + length] for s in begins[a:b]]
        found[a:b] = [numbers[a + i] for i in blind_trie(strings, shallow)]
    group[rows] = found
    counts = np.bincount(found, minlength=len(starts))
    group[rows[counts[found] == 1]] = -1
    return group


def _repeats(ids: np.ndarray, firsts: np.ndarray, texts: list[bytes], length: int,
             shallow: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Removed strings as runs ``id, first, count``."""
    # Equal fragments sort next to each other: only the earliest is cut into
    # suffixes, the others repeat it whole.
    order = np.lexsort((firsts, ids))
    leader: dict[bytes, int] = {}
    whole, kept = [], []
    for i in order.tolist():
        j = leader.setdefault(texts[i], i)
        if i == j:
            kept.append(i)
        elif ids[i] != ids[j] or firsts[i] != firsts[j]:
            whole.append(i)
    kept, whole = np.array(kept, np.int64), np.array(whole, np.int64)
    sizes = np.array([len(t) for t in texts], np.int64) - length + 1
    buf = np.frombuffer(b"".join(texts[i] for i in kept) + bytes(8), np.uint8)
    count = sizes[kept]
    begin = np.cumsum(count + length - 1) - (count + length - 1)
    fragment = np.repeat(np.arange(len(kept)), count)
    within = np.arange(len(fragment)) - np.repeat(np.cumsum(count) - count, count)
    group = equal_suffixes(buf, begin[fragment] + within, length, shallow)
    # Fragments are in corpus order, so the first suffix of a group is its earliest.
    hit = np.flatnonzero(group >= 0)
    spot = firsts[kept][fragment[hit]] + within[hit]
    owner = ids[kept][fragment[hit]]
    _, index, back = np.unique(group[hit], return_index=True, return_inverse=True)
    earliest = index[back]
    later = (owner != owner[earliest]) | (spot != spot[earliest])
    return (np.concatenate((ids[whole], owner[later])), np.concatenate((firsts[whole], spot[later])),
            np.concatenate((sizes[whole], np.ones(later.sum(), np.int64))))


def _batch(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], list(columns))


def _as_bytes(column: pa.Array) -> list[bytes]:
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def _anchor_rows(length: int, anchor: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for start, part in chunks(_as_bytes(batch.column(1))):
                text, _, _, key, _ = fragments(part, length, anchor)
                pairs = np.unique(np.rec.fromarrays((text, key)))
                yield _batch(id=ids[start + pairs.f0], anchor=pairs.f1.view(np.int64))

    return rows


def _merge_runs(owner: np.ndarray, first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs ``owner, first, count`` in order, with those that touch made one."""
    order = np.lexsort((first, owner))
    owner, first, count = owner[order], first[order], count[order]
    if not len(order):
        return owner, first, count
    new = np.flatnonzero(np.concatenate(([True], (owner[1:] != owner[:-1])
                                         | (first[1:] != first[:-1] + count[:-1]))))
    return owner[new], first[new], np.add.reduceat(count, new)


def _fragment_rows(length: int, anchor: int):
    """Fragments around repeated anchors, each distinct one once per batch.

    Its later copies in the batch repeat it whole.  They travel without text
    and are dealt out by document, so that common passages do not pile up."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = np.flatnonzero(batch.column(0).is_valid().to_numpy(zero_copy_only=False))
            batch = batch.take(pa.array(known))
            ids, shared, crowds = batch.column(0).to_numpy(), batch.column(2).to_pylist(), batch.column(3).to_pylist()
            found: list[list] = [[], [], [], []]
            cut: list[bytes] = []
            for start, part in chunks(_as_bytes(batch.column(1))):
                pieces = fragments(part, length, anchor)
                text, key = pieces[0], pieces[3]
                wanted, crowded = np.zeros(len(text), bool), np.zeros(len(text), bool)
                edges = np.searchsorted(text, np.arange(len(part) + 1))
                for i, (a, b) in enumerate(zip(edges, edges[1:])):
                    own, times = np.unique(key[a:b], return_counts=True)
                    repeated = np.concatenate((np.array(shared[start + i] or [], np.int64).view(np.uint64),
                                               own[times > 1]))
                    wanted[a:b] = np.isin(key[a:b], repeated)
                    if crowds[start + i]:
                        crowded[a:b] = np.isin(key[a:b], np.array(crowds[start + i], np.int64).view(np.uint64))
                text, first, count, key = split_crowded(part, tuple(c[wanted] for c in pieces), crowded[wanted],
                                                        length, anchor)
                cut += [part[t][f:f + c + length - 1]
                        for t, f, c in zip(text.tolist(), first.tolist(), count.tolist())]
                for into, column in zip(found, (ids[start + text], first, count, key.view(np.int64))):
                    into.append(column)
            if not cut:
                continue
            owner, first, count, key = map(np.concatenate, found)
            leader: dict[bytes, int] = {}
            order = np.lexsort((first, owner)).tolist()
            lead = np.array([leader.setdefault(cut[i], i) for i in order])
            order = np.array(order)
            kept = np.array(list(leader.values()))
            later = order[(owner[order] != owner[lead]) | (first[order] != first[lead])]
            yield _batch(anchor=key[kept], id=owner[kept], first=first[kept], count=count[kept],
                         fragment=pa.array([cut[i] for i in kept.tolist()], pa.binary()))
            owner, first, count = _merge_runs(owner[later], first[later], count[later])
            yield _batch(anchor=owner, id=owner, first=first, count=count,
                         fragment=pa.nulls(len(owner), pa.binary()))

    return rows


def _sort_rows(length: int, shallow: int):
    def sort(anchors: list, ids: list, firsts: list, texts: list) -> pa.RecordBatch:
        owner, first, count = _merge_runs(*_repeats(np.array(ids, np.int64), np.array(firsts, np.int64), texts,
                                                    length, shallow))
        return _batch(id=owner, first=first, count=count)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list] = [[], [], [], []]
        size = 0
        for batch in batches:
            whole = batch.column(4).is_null()
            yield batch.filter(whole).select(["id", "first", "count"])
            batch = batch.filter(pc.invert(whole)).select(["anchor", "id", "first", "fragment"])
            for into, column in zip(held, batch.columns):
                into += column.to_pylist()
            size += batch.column(3).nbytes
            if size > SORT_BYTES:
                # The last anchor may go on in the next batch.
                anchors, stop = held[0], len(held[0])
                while stop and anchors[stop - 1] == anchors[-1]:
                    stop -= 1
                if stop:
                    yield sort(*[c[:stop] for c in held])
                    held = [c[stop:] for c in held]
                    size = sum(map(len, held[3]))
        if held[0]:
            yield sort(*held)

    return rows


def _cut_rows(length: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, runs in zip(_as_bytes(batch.column(1)), batch.column(2).to_pylist()):
                spans: list[list[int]] = []
                for run in sorted(runs or [], key=lambda r: r["first"]):
                    end = run["first"] + run["count"] + length - 1
                    if spans and run["first"] <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], end)
                    else:
                        spans.append([run["first"], end])
                edges = [0, *[e for span in spans for e in span], len(text)]
                out.append((spans, b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(t) for t in _as_bytes(batch.column(1))], pa.int64()),
                 pa.array([s for s, _ in out], pa.list_(pa.list_(pa.int64()))),
                 pa.array([k for _, k in out], pa.binary())], ["id", "n_bytes", "spans", "kept"])

    return rows


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH,
                   anchor: int = ANCHOR, shallow: int = SHALLOW, crowd: int = CROWD) -> DataFrame:
    """One row per input row: ``id, n_bytes, spans, kept``.

    ``spans`` are the removed byte ranges of the UTF-8 text, maximal and with
    exclusive ends; ``kept`` is what is left, joined.  Repeats are judged on
    the input.  Earlier means a smaller id, or the same text further to the
    left; ids are integers.  Null counts as empty.  Rows that repeat an id
    are judged as one document.  Rows without an id stay as they are and make
    nothing else a repeat.  Other columns are ignored.  ``crowd`` only says
    from how many texts on the work for one anchor is split.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    # Both uses of the anchors, and both of the texts, read the same shuffle.
    anchors = (texts.where("id is not null").mapInArrow(_anchor_rows(length, anchor), "id bigint not null, anchor bigint not null")
               .repartition("anchor"))
    repeated = (anchors.groupBy("anchor").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count("*").alias("n"))
                .where("low < high").select("anchor", (F.col("n") > crowd).alias("crowded")))
    shared = (anchors.join(repeated, "anchor").groupBy("id")
              .agg(F.collect_list("anchor").alias("anchors"),
                   F.collect_list(F.when(F.col("crowded"), F.col("anchor"))).alias("crowds")))
    cut = (texts.join(shared, "id", "left").select("id", "text", "anchors", "crowds")
           .mapInArrow(_fragment_rows(length, anchor),
                       "anchor bigint, id bigint, first bigint, count bigint, fragment binary"))
    runs = (cut.repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(_sort_rows(length, shallow), "id bigint, first bigint, count bigint"))
    removed = runs.groupBy("id").agg(F.collect_list(F.struct("first", "count")).alias("runs"))
    return (texts.join(removed, "id", "left").select("id", "text", "runs")
            .mapInArrow(_cut_rows(length), "id bigint, n_bytes bigint, spans array<array<bigint>>, kept binary"))
