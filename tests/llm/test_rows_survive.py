"""Filters over documents keep every row that they have no reason to drop.

All documents are made up for the tests; ids are repeated and missing on
purpose."""

import numpy as np

from reshare.llm import exact_dedup, mixing, near_dedup, shingles

LONG = " ".join(f"word{i}" for i in range(60))
SCHEMA = "doc_id bigint, text string, source string, `meta.lang` string, id string, row int"


def docs_with(spark, rows):
    return spark.createDataFrame([(i, t, s, "en", "x", n) for n, (i, t, s) in enumerate(rows)], SCHEMA)


def test_near_copies_go_by_text_where_ids_repeat(spark):
    docs = docs_with(spark, [(1, LONG, "a"), (5, LONG + " end", "a"), (5, "something else entirely " * 5, "a"),
                             (None, "a third text that nobody has copied", "a"), (None, LONG + " last", "a"),
                             (7, None, "a"), (8, "", "a")])
    kept = near_dedup.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r["row"] for r in kept.collect()) == [0, 2, 3, 5, 6]


def test_mix_keeps_documents_without_an_id(spark):
    rows = [(None, f"text number {i} of this source", "a") for i in range(20)] + [(3, f"other text {i}", None) for i in range(20)]
    mixed = mixing.mixed_documents(docs_with(spark, rows), [1.0], 2.0)  # both sources twice
    assert {r["row"] for r in mixed.collect()} == set(range(40))
    assert exact_dedup.drop_exact_copies(docs_with(spark, rows)).count() == 40


def test_long_texts_have_the_same_shingles_in_parts():
    text = " ".join(f"w{i % 997}x{i % 13}" for i in range(3000)).encode() + b"  \n " * 40
    whole = np.unique(shingles.shingles([text], 5)[0])
    for limit in (40, 1000, 10**6):
        parts = list(shingles.long_text_parts(text, 5, limit))
        assert (np.unique(np.concatenate([shingles.shingles([p], 5)[0] for p in parts])) == whole).all()
