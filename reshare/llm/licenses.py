"""License notices in texts, found by patience alignment.

A text is compared with the wording of each notice.  Words that occur exactly
once in both are anchors; the longest increasing run of anchors is kept, and
the gaps between them are aligned in the same way.  The share of the notice's
words that find their place is its coverage, so a notice is recognised with
words added, changed or left out.

The words that tell one license from another, such as its name and version,
must stand in the text unchanged and together.  Where several notices fit, the
one with the most words found is reported.

A notice may occur anywhere in a long text and more than once.  The text is
therefore aligned around each place of the notice's deciding words, or of its
rarest word if it has none.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reshare.llm.license_table import DECIDING, NOTICES

COVERAGE = 0.8
_WORD = re.compile(r"\w+")


class Notice(NamedTuple):
    """A notice's words, and its deciding phrases with their places in it."""
    license: str
    words: list[str]
    phrases: list[tuple[int, list[str]]]


def read_notice(name: str, wording: str, deciding: list[str]) -> Notice:
    words, phrases = _WORD.findall(wording.lower()), []
    for phrase in deciding:
        part = _WORD.findall(phrase.lower())
        at = next((i for i in range(len(words)) if words[i:i + len(part)] == part), None)
        if at is None:
            raise ValueError(f"the wording of {name} lacks its deciding phrase {phrase!r}")
        phrases.append((at, part))
    return Notice(name.partition("/")[0], words, phrases)


def longest_increasing(values: list[int]) -> list[int]:
    """Indexes of a longest strictly increasing subsequence, by piles."""
    tops: list[int] = []
    piles: list[int] = []
    below = [-1] * len(values)
    for i, value in enumerate(values):
        pile = bisect_left(tops, value)
        if pile:
            below[i] = piles[pile - 1]
        tops[pile:pile + 1] = [value]
        piles[pile:pile + 1] = [i]
    chain, i = [], piles[-1] if piles else -1
    while i >= 0:
        chain.append(i)
        i = below[i]
    return chain[::-1]


def align(text: list[str], notice: list[str]) -> list[tuple[int, int]]:
    """Matched places ``(in text, in notice)``, increasing in both."""
    out, todo = [], [(0, len(text), 0, len(notice))]
    while todo:
        a, b, c, d = todo.pop()
        while a < b and c < d and text[a] == notice[c]:
            out.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == notice[d - 1]:
            b, d = b - 1, d - 1
            out.append((b, d))
        if a == b or c == d:
            continue
        in_text, in_notice = Counter(text[a:b]), Counter(notice[c:d])
        place = {w: i for i, w in enumerate(text[a:b], a) if in_text[w] == 1}
        shared = [(place[w], j) for j, w in enumerate(notice[c:d], c) if in_notice[w] == 1 and w in place]
        anchors = [shared[i] for i in longest_increasing([i for i, _ in shared])]
        if not anchors:
            continue
        out += anchors
        edges = [(a - 1, c - 1), *anchors, (b, d)]
        todo += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:])]
    return sorted(out)


def find_notices(text: str, notices: list[Notice], coverage: float) -> Iterator[tuple[str, float, int, int]]:
    """``(license, coverage, start, end)`` of every notice in the text by
    start, with places in characters; finds do not overlap."""
    places = {}
    # The dotted capital I is the only character that grows in lower case.
    lowered = text.replace("\u0130", "i").lower()
    found = [(m.group(), m.start(), m.end()) for m in _WORD.finditer(lowered)]
    for i, (word, _, _) in enumerate(found):
        places.setdefault(word, []).append(i)
    words = [w for w, _, _ in found]
    finds = [(size, size / len(notice.words), start, end, notice.license)
             for notice in notices for size, start, end in _matches(words, places, notice, coverage)]
    used, best = bytearray(len(words)), []
    for _, share, start, end, name in sorted(finds, key=lambda f: (-f[0], -f[1], f[2])):
        if not any(used[start:end + 1]):
            used[start:end + 1] = b"\1" * (end + 1 - start)
            best.append((start, end, name, share))
    for start, end, name, share in sorted(best):
        yield name, share, found[start][1], found[end][2]


def _matches(words: list[str], places: dict[str, list[int]], notice: Notice,
             coverage: float) -> Iterator[tuple[int, int, int]]:
    """``(words found, first, last)`` of each place of one notice."""
    wanted = notice.words
    # The coverage applies to the words that do not decide.
    free = len(wanted) - sum(len(part) for _, part in notice.phrases)
    missing = free - ceil(coverage * free)
    if not all(word in places for _, part in notice.phrases for word in part):
        return
    if not wanted or sum(w not in places for w in wanted) > missing:
        return
    reach, used = len(wanted) + missing + 2, -1
    if notice.phrases:
        at, part = notice.phrases[0]
        spots = [i for i in places[part[0]] if words[i:i + len(part)] == part]
    else:
        # Enough of the rarest words that one of them must be in any match.
        keys = sorted(set(wanted), key=lambda w: (len(places.get(w, ())), w))[:missing + 1]
        spots = sorted({i for key in keys for i in places.get(key, ())})
    for spot in spots:
        # The find may be an earlier copy, with another one behind it.
        while spot > used:
            first, last = max(used + 1, spot - reach), spot + reach
            if notice.phrases:
                tries = [_around(words, first, spot, last, wanted, at, len(part))]
            else:
                # Copies in a row leave no word unique, unless one is held fast.
                tries = [_around(words, first, spot, last, wanted, j, 1)
                         for j, word in enumerate(wanted) if word == words[spot]]
                tries.append([(first + i, j) for i, j in align(words[first:last], wanted)])
            matched = max(tries, key=lambda m: (len(m), m[0][0] - m[-1][0] if m else 0))
            if len(matched) < len(wanted) - missing or not _decided(matched, notice):
                break
            used = matched[-1][0]
            yield len(matched), matched[0][0], used


def _around(words: list[str], first: int, spot: int, last: int, wanted: list[str], at: int,
            size: int) -> list[tuple[int, int]]:
    """Alignment of ``words[first:last]`` where the ``size`` words from
    ``spot`` on are those from ``at`` on in the notice."""
    end, rest = spot + size, at + size
    return [*((first + i, j) for i, j in align(words[first:spot], wanted[:at])),
            *((spot + k, at + k) for k in range(size)),
            *((end + i, rest + j) for i, j in align(words[end:last], wanted[rest:]))]


def _decided(matched: list[tuple[int, int]], notice: Notice) -> bool:
    """Whether all deciding phrases were found, each in one piece."""
    pairs = set(matched)
    place = {j: i for i, j in matched}
    return all(at in place and (place[at] + k, at + k) in pairs
               for at, part in notice.phrases for k in range(len(part)))


def scan_licenses(docs: DataFrame, notices: dict[str, str] | None = None, coverage: float = COVERAGE,
                  id_col: str = "doc_id", text_col: str = "text",
                  deciding: dict[str, list[str]] | None = None) -> DataFrame:
    """One row per notice found: ``id, license, coverage, start, end``.

    Whole texts are searched, letter case and punctuation aside.  ``coverage``
    is the share of the notice's words that must be found in order, besides
    its ``deciding`` phrases, which must all be there.  Places count
    characters of the lower-cased text.  Null and empty texts have no notices
    and give no row; repeated rows give their rows again.  Other columns are
    ignored.

    ``notices`` maps names to wordings, by default those of
    :mod:`reshare.llm.license_table`.  What follows a slash in a name only
    tells the wordings of one license apart.
    """
    if notices is None:
        notices, deciding = NOTICES, DECIDING
    wanted = [read_notice(name, wording, (deciding or {}).get(name, [])) for name, wording in notices.items()]
    # What a text must hold for the notice to be looked for.
    hints = [_hints(notice, coverage) for notice in wanted]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                lowered = (text or "").lower()
                held = {hint for hint in every_hint if hint[0] in lowered and _together(hint, lowered)}
                likely = [notice for notice, any_of in zip(wanted, hints) if not held.isdisjoint(any_of)]
                if likely:
                    rows += [(key, *find) for find in find_notices(text, likely, coverage)]
            columns = list(zip(*rows)) or [[]] * 5
            kinds = [batch.schema.field(0).type, pa.string(), pa.float64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                             ["id", "license", "coverage", "start", "end"])

    every_hint = {hint for any_of in hints for hint in any_of}
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(scan, f"id {texts.schema['id'].dataType.simpleString()}, license string,"
                                  " coverage double, start bigint, end bigint")


def _together(hint: tuple[str, ...], lowered: str) -> bool:
    return len(hint) == 1 or re.search(r"\W+".join(hint), lowered) is not None


def _hints(notice: Notice, coverage: float) -> list[tuple[str, ...]]:
    """Neighbouring words of which every sufficient match has some: the start
    of the first deciding phrase, or else the fewest long words."""
    if notice.phrases:
        return [tuple(notice.phrases[0][1][:2])]
    counts = Counter(notice.words)
    hints, spare = [], len(notice.words) - coverage * len(notice.words)
    for word in sorted(counts, key=lambda w: (-len(w), w)):
        hints.append((word,))
        spare -= counts[word]
        if spare < 0:
            break
    return hints
