"""Spelling variants, piece ids and conversation repair against plain versions.

All texts and conversations are made up for the tests; some are misspelt or
broken on purpose."""

import hashlib
import heapq
import random
import re

import sentencepiece
from pyspark.sql import functions as F

from reshare.llm import conversations, sentence_pieces, spelling


# -- spelling ---------------------------------------------------------------

def one_step(a, b):
    """Whether one edit turns a into b, by trying all of them."""
    if abs(len(a) - len(b)) > 1:
        return False
    cut = [a[:i] + a[i + 1:] for i in range(len(a))]
    return a != b and (b in cut or a in [b[:i] + b[i + 1:] for i in range(len(b))]
                       or len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1)


def variants(counts, times=5):
    forms, near = {}, {a: [b for b in counts if one_step(a, b)] for a in counts}
    for word, found in near.items():
        best = min(found, key=lambda w: (-counts[w], w), default=None)
        if best and counts[best] >= times * counts[word]:
            forms[word] = best

    def root(word):
        return root(forms[word]) if word in forms else word

    return {(w, forms.get(w), root(w), n, len(near[w]), counts.get(forms.get(w))) for w, n in counts.items()}


def test_variants_match_trying_every_edit(spark):
    draw = random.Random(3)
    words = {"".join(draw.choice("abéz") for _ in range(draw.randint(5, 8))) for _ in range(700)}
    counts = {word: int(5 ** draw.uniform(0, 6)) for word in words} | {"": 9, "x" * 1_000: 7, "x" * 999: 70}
    table = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    want = variants(counts)
    assert any(form and form != root for _, form, root, *_ in want)
    for options in ({}, {"cell_words": 3}, {"groups": 2}):  # small parts split every cell
        assert {tuple(r) for r in spelling.group_variants(table, **options).select(
            "word", "form", "root", "n", "n_near", "form_n").collect()} == want


def test_words_of_odd_documents(spark):
    texts = ["Letters LETTERS letters", "lettérs×letters;letters", None, "", "letter lettre" * 2, "ÉTAGES étages"]  # only A to Z change case
    docs = spark.createDataFrame([(t, 1, "w") for t in texts * 5], "text string, n int, word string")
    found = {r.word: r.n for r in spelling.count_words(docs).collect()}
    assert found == {"letters": 20, "lettérs×letters": 5, "letter": 5, "lettreletter": 5, "lettre": 5,
                     "Étages": 5, "étages": 5}
    assert spelling.spelling_variants(docs).count() == len(found)
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


# -- pieces -----------------------------------------------------------------

def test_piece_ids_match_the_library(spark):
    model = sentence_pieces.read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    draw = random.Random(4)
    letters = "abcdefgh eiou  \n\t▁.,é漢字😀\0ÀßAB<0x41></s>'s0123   "
    texts = ["".join(draw.choice(letters) for _ in range(draw.choice([1, 5, 30, 300]))) for _ in range(300)]
    texts += [None, "", " ", "   ", "▁", "the " * 700_000, "ab" * 20_000, "same", "same"]
    docs = spark.createDataFrame([(i, t, b"x") for i, t in enumerate(texts)], "doc_id bigint, text string, ids binary")
    rows = sentence_pieces.decode_texts(sentence_pieces.encode_texts(docs, model), model).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.id] or "")
        assert row.ids == ids and row.decoded == library.decode(ids)
    assert sentence_pieces.encode_texts(docs.limit(0), model).count() == 0


def test_a_full_table_is_emptied_and_results_stay(monkeypatch):
    monkeypatch.setattr(sentence_pieces, "REMEMBERED", 3)
    monkeypatch.setattr(sentence_pieces, "_AT_ONCE", 2)
    table = sentence_pieces.PieceTable(sentence_pieces.read_model())
    text = "one two three four five six seven " * 3
    before = table.encode(text)
    assert before == table.encode(text) and len(before) > 60 and len(table.known) < 8


# -- conversations ----------------------------------------------------------

SPACE = "\x20\x09\x0a\x0b\x0c\x0d"
NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def cheapest(turns):
    """Faults and repair of one conversation by Dijkstra's method over whole
    audits."""
    seen, faults = set(), []
    for _, role, text in turns:
        bare = text.strip(SPACE)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen
                      else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, lines = heapq.heappop(heap)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(turns) and last in ("", "a"):
            break
        for role in ("user", "assistant"):
            if (last, role[0]) in NEXT:
                heapq.heappush(heap, (cost + 5, audit + "I", at, NEXT[last, role[0]], (*lines, role + ":")))
        if at == len(turns):
            continue
        heapq.heappush(heap, (cost + 2, audit + "D", at + 1, last, lines))
        if faults[at] in ("blank", "duplicate"):
            continue
        _, own, text = turns[at]
        for edit, role, price in (("K", own, 0), ("R", "user", 1), ("R", "assistant", 1)):
            if (last, role[:1]) in NEXT:
                price += 5 * (faults[at] == "truncated")
                heapq.heappush(heap, (cost + price, audit + edit, at + 1, NEXT[last, role[:1]], (*lines, f"{role}:{text}")))
    numbers = [n for n, _, _ in turns if n is not None]
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:])),
            cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up_turns(lengths):
    draw = random.Random(6)
    rows = []
    for number, length in enumerate(lengths):
        for turn in range(length):
            role = draw.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
            text = draw.choice([None, "", " \n", "Yes.", "No!", "cut off", f"Turn {turn}.", f"Turn {turn}? ", f"open {turn}"])
            rows.append((number, None if draw.random() < 0.05 else turn + turn // 5, role, text, "extra"))
    return rows + draw.sample(rows, len(rows) // 20)


def test_repair_matches_shortest_path(spark):
    rows = made_up_turns([1, 1, 2, 2, 3, 3, 3, 4, 4, 5, 6, 7, 9, 12, 30, 300] * 3)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "Lost.", "x")],
                                  "conv_id bigint, turn bigint, role string, text string, place string")
    want = {}
    for number in {r[0] for r in rows}:
        own = [(t, role or "", text or "") for n, t, role, text, _ in rows if n == number]
        want[number] = cheapest(sorted(own, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2])))
    for bits in (16, 3):  # blocks of eight turns split the longer conversations
        repair = conversations.Repair(turns, block_bits=bits)
        digests = {r.conversation: r.sha256 for r in conversations.digests(repair.turns()).collect()}
        empty = hashlib.sha256(b"").hexdigest()
        got = {r[0]: (*r[1:], digests.get(r[0], empty)) for r in repair.report().collect()}
        assert got == want


def test_repaired_conversations_are_sound(spark):
    turns = spark.createDataFrame(made_up_turns([8] * 40), "conv_id int, turn int, role string, text string, x string")
    repaired = conversations.Repair(turns).turns()
    roles = repaired.groupBy("conversation").agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("place", "step", "role"))), lambda t: F.substring(t["role"], 1, 1)), "").alias("r"))
    assert all(re.fullmatch("s?(ua)+", r.r) for r in roles.collect())
    none = conversations.Repair(turns.limit(0))
    assert none.report().count() == none.turns().count() == conversations.digests(none.turns()).count() == 0

