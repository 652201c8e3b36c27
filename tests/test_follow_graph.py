"""Friend lists and graph jobs against plain Python."""

from __future__ import annotations

import datetime as dt
import re

import brute
from reshare.operators.graph import label_propagation
from reshare.plans import follow_graph as fg
from reshare.sources import tables


def _follows(spark, folder):
    return tables.follows(spark, folder), brute.load(folder, "follows")


def test_friend_ids_unknown_viewer(spark, small_dir):
    df, _ = _follows(spark, small_dir)
    assert fg.friend_ids(df, -1).count() == 0


def test_size_estimates_stay_small_over_many_rounds(spark, capsys):
    # A chain of accounts, where labels move on for several rounds.
    chain = spark.range(1, 8)
    edges = chain.selectExpr("id AS src", "id + 1 AS dst").union(chain.selectExpr("id + 1", "id"))
    label_propagation(edges).explain("cost")
    sizes = re.findall(r"sizeInBytes=(\S+) (\w+)", capsys.readouterr().out)
    assert sizes and all(unit in ("B", "KiB") and float(size) < 2048 for size, unit in sizes)
