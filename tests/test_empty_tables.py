"""Every job gives an empty or all-zero result for tables without rows."""

from __future__ import annotations

import inspect
import os

import pytest

from reshare import jobs
from reshare.session import fresh_dir

JOBS = sorted(name for name, job in inspect.getmembers(jobs, inspect.isfunction)
              if job.__module__ == jobs.__name__ and not name.startswith("_"))
COUNTS_EVERYTHING = {"approx_distinct_candidates": 1, "recommendation_backtest": 3}


@pytest.fixture(scope="module")
def empty_dir(spark, small_dir):
    folder = fresh_dir(spark, "empty")
    for table in ("topic_records", "timelines", "follows", "follow_changes"):
        spark.read.parquet(os.path.join(small_dir, f"{table}.parquet")).limit(0).write.parquet(f"{folder}/{table}.parquet")
    return folder


@pytest.mark.parametrize("name", JOBS)
def test_no_rows(spark, empty_dir, name):
    result = getattr(jobs, name)(spark, empty_dir)
    assert result.columns and result.count() == COUNTS_EVERYTHING.get(name, 0)
