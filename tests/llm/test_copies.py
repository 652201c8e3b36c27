"""Exact copies, near copies and repeated passages against brute force.

All texts are made up for the tests."""

import hashlib
import random
import re
from itertools import combinations

from reshare.llm.exact_dedup import drop_exact_copies, exact_copies
from reshare.llm.near_dedup import banding, drop_near_copies, near_copies
from reshare.llm.suffix_dedup import blind_trie, remove_repeats

SCHEMA = "doc_id bigint, text string, digest string, row int"


def frame(spark, texts):
    """Rows with numbers from 0 and extra columns named like internal ones."""
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def words(seed, n):
    random.seed(seed)
    return ["w%d" % random.randrange(5000) for _ in range(n)]


def test_exact_copies(spark):
    texts = ["a b", "a\t\n b", None, "", "  ", " ", "a  b ", "a b", " a b", "x" * 200_000, "x" * 200_000]
    docs = frame(spark, texts).union(spark.createDataFrame(
        [(7, "a b", "x", 1), (None, "a b", "x", 1), (None, "only here", "x", 1)], SCHEMA))
    groups = {}
    for row in docs.collect():
        text = re.sub(r"[\x20\x09-\x0D]+", " ", row.text or "")
        groups.setdefault(hashlib.sha256(text.encode()).hexdigest(), []).append(row.doc_id)
    # The smallest filter raises false alarms for none of the rows, or for all.
    for size in (4096, 1):
        got = exact_copies(docs, max_filter_bytes=size).collect()
        assert len(got) == docs.count()
        for digest, ids in groups.items():
            rows = [r for r in got if r.digest == digest]
            assert sorted(map(str, ids)) == sorted(str(r.id) for r in rows)
            first = min((i for i in ids if i is not None), default=None)
            assert {(r.keep_id, r.group_size) for r in rows} == {(first, len(ids))}
            assert [r.id for r in rows if r.kept] == [first]
    kept = drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(str(r.id) for r in got if r.kept)


def shingle_set(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def test_near_copies(spark):
    base = words(1, 120)
    texts = [" ".join(base)]
    for k in range(12):  # one or two changed words each
        copy = list(base)
        for _ in range(k % 2 + 1):
            copy[random.randrange(120)] = "new%d" % k
        texts.append(" ".join(copy))
    texts += [texts[0], texts[0].replace(" ", "\n"), " ".join(words(2, 80)), " ".join(words(2, 80)[:40]),
              "one two", "one two", "one  two three", None, "", " ", " ".join(words(3, 30_000)),
              " ".join(words(3, 30_000)[:29_000])]
    sets = [shingle_set(t) for t in texts]
    links = {i: set() for i in range(len(texts))}
    for i, j in combinations(range(len(texts)), 2):
        if sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
            links[i].add(j)
            links[j].add(i)
    group = list(range(len(texts)))
    for _ in texts:
        group = [min([group[i], *(group[j] for j in links[i])]) for i in range(len(texts))]
    # A block of 4 splits the large group over several tasks.
    for block in (512, 4):
        got = {r.id: r for r in near_copies(frame(spark, texts), block=block).collect()}
        assert {i: (r.class_id, r.links) for i, r in got.items()} == {
            i: (group[i], len(links[i])) for i in range(len(texts))}
    kept = drop_near_copies(frame(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, g in enumerate(group) if i == g]


def test_near_copies_without_ids_and_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f")],
                                 "doc_id bigint, text string")
    got = sorted((str(r.id), r.class_id, r.links) for r in near_copies(docs).collect())
    assert got == [("1", 1, 1), ("1", 1, 1), ("None", None, 0)]
    for function in (near_copies, exact_copies, remove_repeats):
        assert function(docs.limit(0)).count() == 0


def test_banding_reaches_recall():
    for recall in (0.9, 0.99, 0.999):
        bands, rows = banding(0.8, recall)
        assert 1 - (1 - 0.8 ** rows) ** bands >= recall


def removed(texts, length):
    """Bytes in a string of ``length`` that starts earlier, by a dictionary."""
    seen, marks = set(), []
    for text in texts:
        mark = bytearray(len(text))
        for i in range(len(text) - length + 1):
            part = text[i:i + length]
            if part in seen:
                mark[i:i + length] = b"\1" * length
            seen.add(part)
        marks.append(bytes(mark))
    return marks


def test_repeated_passages(spark):
    passage = " ".join(words(4, 60))
    texts = ["start " + passage + " end", "é" * 30 + passage, passage[:99], passage[:100], passage[7:107] + "x",
             None, "", "ab" * 300, "z" * 500 + passage[50:200] + "z" * 120, "b" + "ab" * 60, " ".join(words(5, 900)),
             " ".join(words(5, 900))[1000:3000] + passage, passage + passage, "start " + passage + " end"]
    raw = [(t or "").encode() for t in texts]
    # With a crowd of 1 the fragments of every shared anchor are split.
    for crowd in (10_000, 1):
        got = {r.id: r for r in remove_repeats(frame(spark, texts), crowd=crowd).collect()}
        for i, (text, mark) in enumerate(zip(raw, removed(raw, 100))):
            assert got[i].n_bytes == len(text)
            assert bytes(got[i].kept) == bytes(b for b, m in zip(text, mark) if not m), i
            assert got[i].spans == [[m.start(), m.end()] for m in re.finditer(b"\1+", mark)]


def test_repeated_rows_are_one_document(spark):
    text = " ".join(words(6, 50))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id bigint, text string")
    got = sorted((str(r.id), len(r.kept)) for r in remove_repeats(docs).collect())
    assert got == [("1", len(text)), ("1", len(text)), ("2", 0), ("None", len(text))]


def test_blind_trie_groups_equal_strings():
    random.seed(9)
    strings = [b"same" + bytes(random.choice(b"ab") for _ in range(6)) for _ in range(400)]
    first = {}
    assert blind_trie(strings, 4) == [first.setdefault(s, i) for i, s in enumerate(strings)]
