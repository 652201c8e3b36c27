"""Results that outlast one run: topics, follow tables and streams over
folders.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from reshare.operators.graph import pagerank
from reshare.plans.stores import merge_current_follows, read_current_follows


def test_pagerank_reports_missing_convergence(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (1, 3)], "src bigint, dst bigint")
    with pytest.raises(RuntimeError):
        pagerank(edges, max_iter=5)
