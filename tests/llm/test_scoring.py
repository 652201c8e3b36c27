"""Source mix, toxicity, quality rules and license scans.

All texts and labels are made up for the tests."""

import os
import random
import re
from importlib.resources import files
from math import exp, fsum, lgamma, log

import pytest
from pyspark.sql import functions as F

from reshare.llm import jobs
from reshare.llm.licenses import NOTICES, align, scan_licenses
from reshare.llm.mixing import mix_sources, mixed_documents
from reshare.llm.quality import binomial_tail, judge_quality, safe_cutoffs
from reshare.llm.toxicity import held_out, score, toxicity_model, train


def targets(sizes, weights, total, most):
    """Share by weight, cap, and share the excess again until none is above."""
    target, free = dict.fromkeys(sizes, 0.0), set(sizes)
    while free:
        rest = total - sum(target[s] for s in sizes if s not in free)
        unit = rest / sum(weights[s] for s in free)
        over = {s for s in free if unit * weights[s] > most * sizes[s]}
        for s in over or free:
            target[s] = most * sizes[s] if over else unit * weights[s]
        free = free - over if over else set()
    return target


def test_mix_meets_targets(spark):
    random.seed(3)
    rows = [(i, " ".join("w" * random.randrange(1, 9) for _ in range(random.randrange(60))), source, 5)
            for i, source in enumerate(random.choices(["b", "a", "Z", "é", None], [8, 3, 1, 1, 1], k=600))]
    rows += [(600, None, "a", 5), (601, "", "empty", 5), (602, " \t ", None, 5), (603, "w " * 5000, "b", 5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, size int")
    got = mix_sources(docs, [5.0, 2.0, 1.0], 1.5).collect()
    assert got == mix_sources(docs.repartition(5), [5.0, 2.0, 1.0], 1.5).collect() or \
        sorted(got) == sorted(mix_sources(docs.repartition(5), [5.0, 2.0, 1.0], 1.5).collect())
    source = {r[0]: r[2] for r in rows}
    sizes, taken = {}, {}
    for r in got:
        assert r.size == len((rows[r.id][1] or "").split())
        assert 0 <= r.taken <= 2 * r.size
        sizes[source[r.id]] = sizes.get(source[r.id], 0) + r.size
        taken[source[r.id]] = taken.get(source[r.id], 0) + r.taken
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: [5, 2, 1][i % 3] for i, s in enumerate(order)}
    want = targets(sizes, weights, 1.5 * sum(sizes.values()), 2)
    for r in got:
        assert r.source_size == sizes[source[r.id]]
        assert r.target == pytest.approx(want[source[r.id]])
    for s in sizes:
        assert abs(taken[s] - want[s]) <= 1
    # Whole documents only, each at most twice, and the same columns.
    mixed = mixed_documents(docs, [5.0, 2.0, 1.0], 1.5)
    assert mixed.columns == docs.columns
    copies = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert set(copies.values()) <= {1, 2}
    assert mix_sources(docs.limit(0), [1.0], 1.5).count() == 0


def test_mix_prefers_quality(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("a b c").alias("text"),
                                    F.lit("s").alias("source"))
    good = F.when(F.col("doc_id") % 2 == 0, 1.0).otherwise(0.2)
    taken = mix_sources(docs, [1.0], 0.3, quality=good).groupBy(F.col("id") % 2 == 0).agg(F.sum("taken"))
    share = dict(taken.collect())
    assert share[True] > 2.5 * share[False]


def test_toxicity_on_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = jobs.table(spark, folder, "documents"), jobs.table(spark, folder, "labels")
    model = toxicity_model(docs, labels)
    rated = (score(docs, model).join(labels.withColumnRenamed("doc_id", "id"), "id")
             .where(held_out(F.col("id"))).groupBy("toxic").agg(F.avg((F.col("score") >= 0.3).cast("int"))))
    share = dict(rated.collect())
    assert share[1] > 0.85 and share[0] < 0.05


def test_toxicity_of_odd_rows(spark):
    model = train(["bad"], [[0]] * 40, [[]] * 400 + [[0]] * 20, 0.1)
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "fine " * 50_000 + "bad"), (1, "bad")],
                                 "doc_id bigint, text string")
    got = {(r.id, i): r.score for i, r in enumerate(score(docs, model).collect())}
    assert len(got) == 4 and all(0 <= s <= 1 for s in got.values())
    assert got[(1, 0)] == got[(2, 1)] < got[(1, 3)]
    none = toxicity_model(docs, spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert score(docs, none).count() == 4


def statistics(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(found[i:i + 5]) for i in range(len(found) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_text_statistics(spark):
    texts = [None, "", "\n\n", "a b c d e f g h i j", "a b c d e " * 3, "one two\none two\n\n \none two ",
             "x y z x y z x y z x y z", "# $5 <b>é漢</b>\x0b|", "q " * 900, " ".join(map(str, range(3000)))]
    docs = spark.createDataFrame([(i, t, None, 1) for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, lang string, words int")
    labels = spark.createDataFrame([(3, 1), (4, None), (None, 1)], "doc_id bigint, quality int")
    for r in judge_quality(docs, labels).collect():
        want = statistics(texts[r.id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, texts[r.id]
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert r.kept == (not r.base_failed)
    assert judge_quality(docs.limit(0), labels).count() == 0


def test_binomial_tail(spark):
    cases = [(100, 0), (100, 2), (5000, 60), (20, 0), (40000, 700)]
    rows = spark.createDataFrame(cases, "n bigint, k bigint")
    got = [r[0] for r in rows.select(binomial_tail(F.col("n"), F.col("k"), 0.02)).collect()]
    for (n, k), tail in zip(cases, got):
        exact = fsum(exp(lgamma(n + 1) - lgamma(j + 1) - lgamma(n - j + 1) + j * log(0.02) + (n - j) * log(0.98))
                     for j in range(k + 1))
        assert tail == pytest.approx(exact, rel=1e-6)


def test_cutoffs_limit_false_rejections(spark):
    names = ["symbols", "capitals", "marks", "repeats", "dup_lines"]
    good = spark.range(20_000).select(
        F.when(F.col("id") < 19_980, "many").otherwise("few").alias("stratum"),
        *[F.rand(i).alias(n) for i, n in enumerate(names)])
    cutoffs = {(r.stratum, r.rule): r.cutoff for r in safe_cutoffs(good, 0.05).collect()}
    assert {s for s, _ in cutoffs} == {"many"}  # 20 documents prove nothing
    assert len(cutoffs) == 5 and all(0.98 < c < 1 for c in cutoffs.values())


def test_cutoffs_for_small_strata(spark):
    names = ["symbols", "capitals", "marks", "repeats", "dup_lines"]
    docs = spark.range(900).select(
        F.when(F.col("id") % 3 == 0, "a").when(F.col("id") % 3 == 1, "b").otherwise("c").alias("stratum"),
        F.lit(0.1).alias("usual"), F.when(F.col("id") < 90, 0.9).otherwise(0.1).alias("odd"))
    good = docs.select("stratum", *[F.col("usual").alias(n) for n in names])
    others = docs.select("stratum", *[F.col("odd").alias(n) for n in names])
    cutoffs = safe_cutoffs(good, others=others).collect()
    assert len(cutoffs) == 15 and all(r.cutoff == 0.1 for r in cutoffs)


def test_telling_ratio_rejects_bad_texts(spark):
    """Bad texts hold a symbol; capitals are as common in good ones."""
    rows, labels = [], []
    for i in range(1200):
        bad = i % 6 == 0
        text = " ".join(f"w{i}x{k}" for k in range(12)) + (" #" if bad else " a") + "B" * (i % 7)
        rows.append((i, text, None if i < 1150 else "few", 1))
        if i % 2 == 0 or not bad:
            labels.append((i, int(not bad)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, bad int")
    marks = spark.createDataFrame(labels, "doc_id bigint, quality int")
    kept = {r.id: r.kept for r in judge_quality(docs, marks).collect()}
    assert not any(kept[i] for i in range(0, 1150, 6))
    assert sum(not kept[i] for i in range(1150) if i % 6) <= 0.02 * 958
    assert all(kept[i] for i in range(1150, 1200))


def test_quality_on_labelled_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = jobs.table(spark, folder, "labels")
    rated = jobs.quality_verdicts(spark, folder).where("not base_failed").join(labels, "doc_id")
    share = dict(rated.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect())
    assert share[1] > 0.98 and share[0] < 0.1


def test_license_notices(spark):
    apache = NOTICES["apache-2.0"]
    texts = [f"x. {apache}. y", "licensed UNDER the apache license -- version 2.0", None, "",
             "the license of the word", f"{apache}\n" + "the word " * 20_000 + apache,
             "Permission is hereby granted, gratis, to any person obtaining copies of this software and associated "
             "documentation files, to deal in the Software without restriction, including without limitation the "
             "rights to use, copy, change, merge, publish, distribute, sublicense, and/or sell copies of it"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = sorted((r.id, r.license, r.start, r.end) for r in scan_licenses(docs).collect())
    size = len(apache)
    assert got[:2] == [(0, "apache-2.0", 3, 3 + size), (1, "apache-2.0", 0, 48)]
    assert got[2:4] == [(5, "apache-2.0", 0, size), (5, "apache-2.0", size + 1 + 180_000, 2 * size + 1 + 180_000)]
    assert [g[:2] for g in got[4:]] == [(6, "mit-grant")]
    assert scan_licenses(docs.limit(0)).count() == 0


def test_other_licenses_keep_their_names(spark):
    texts = ["Released under the BSD License", "Licensed under CC BY 4.0", "Licensed under CC BY-NC-SA 4.0",
             "This work is licensed under the GNU General Public License, version 2",
             "This work is licensed under the GNU Lesser General Public License, version 3",
             "Released under the MIT License", "This work was licensed under the GNU General Public License, version 3"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.id: r.license for r in scan_licenses(docs).collect()}
    assert not {"mit", "cc-by-nc-4.0", "gpl-3.0"} & {got.get(i) for i in range(5)}
    assert got[5] == "mit" and got[6] == "gpl-3.0"


def test_common_licenses_are_known(spark):
    texts = {
        "bsd": "Released under the BSD License", "cc-by-4.0": "Licensed under CC BY 4.0",
        "isc": "available under the terms of the ISC License",
        "mpl-2.0": "Licensed under the Mozilla Public License 2.0",
        "lgpl-2.1": "Licensed under the GNU Lesser General Public License, version 2.1",
        "gpl-3.0": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                   "General Public License as published by the Free Software Foundation, either version 3 of the "
                   "License, or (at your option) any later version.",
        "gpl-2.0": (files("reshare.llm") / "license_texts/gpl-2.0.txt").read_text(),
        "apache-2.0": (files("reshare.llm") / "license_texts/apache-2.0.txt").read_text()}
    docs = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    assert sorted((r.id, r.license) for r in scan_licenses(docs).collect()) == sorted((k, k) for k in texts)


def test_notices_in_a_row_are_all_found(spark):
    grant = NOTICES["mit-grant"]
    texts = ["by us. All rights reserved. All rights reserved. And more", "x All rights reserved. All rights reserved.",
             f"so: {grant}. {grant}. {grant}. end"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = sorted((r.id, r.start) for r in scan_licenses(docs).collect())
    size = len(grant) + 2
    assert got == [(0, 7), (0, 28), (1, 2), (1, 23), (2, 4), (2, 4 + size), (2, 4 + 2 * size)]


def test_places_count_characters_of_the_text(spark):
    notice = "Released under the MIT License"
    docs = spark.createDataFrame([(1, f"\u0130\u0130\u0130 {notice}")], "doc_id bigint, text string")
    assert [(r.start, r.end) for r in scan_licenses(docs).collect()] == [(4, 4 + len(notice))]


def test_alignment_is_increasing():
    random.seed(2)
    for _ in range(200):
        notice = [random.choice("abcdefghij") for _ in range(12)]
        text = [w for w in notice if random.random() < 0.8]
        pairs = align(text, notice)
        assert all(text[i] == notice[j] for i, j in pairs)
        assert all(a < c and b < d for (a, b), (c, d) in zip(pairs, pairs[1:]))
