"""Approximate jobs checked against exact counts from plain Python, with the
error bounds they promise."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

import brute
from reshare.plans import approx
from reshare.sources import tables


def _exact_candidates(raw):
    groups = defaultdict(set)
    for _, p in brute.candidates(raw):
        groups[p["author_screen_name"]].add(brute.cand_key(p))
    return groups


def test_common_friends_are_counted_in_blocks(spark, monkeypatch):
    """Made-up reposts: two busy friends, others at random; small blocks and tasks."""
    monkeypatch.setattr(approx, "BLOCK_AUTHORS", 7)
    monkeypatch.setattr(approx, "COMPARISONS_PER_TASK", 500)
    sets = {a: {f for f in range(12) if (a * 31 + f * 17) % 7 == 0 or (f < 2 and (a + f) % 3)} for a in range(40)}
    members = spark.createDataFrame([(a, f) for a, fs in sets.items() for f in fs], "author_id bigint, friend_id bigint")
    for support in (1, 2, 3):
        want = {(a, b, len(sets[a] & sets[b])) for a in sets for b in sets
                if a < b and len(sets[a] & sets[b]) >= support}
        assert {tuple(r) for r in approx.authors_in_common(members, support).collect()} == want


def test_busy_friend_alone_makes_no_pairs(spark):
    """Made-up reposts: one friend reposts 60,000 authors, and every two of them share one more friend."""
    members = spark.range(60_000).select(F.col("id").alias("author_id"), F.explode(F.array(
        F.lit(-1).cast("bigint"), F.floor(F.col("id") / 2))).alias("friend_id"))
    got = approx.authors_in_common(members, 2)
    assert got.select(F.count("*"), F.min("friends"), F.max(F.col("author_b") - F.col("author_a"))).first() == (30_000, 2, 1)
