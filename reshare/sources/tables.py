"""Readers for the harvest tables kept as Parquet in one folder.

The folder holds ``topic_records`` (the topic as its source delivers it),
``timelines`` (timeline exports), ``follows`` (friend-list listings) and
``follow_changes`` (follow and unfollow events).  Readers only scan: filters
and column selections applied by callers reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TOPIC_RECORDS = "topic_records"
TIMELINES = "timelines"
FOLLOWS = "follows"
FOLLOW_CHANGES = "follow_changes"


def table_path(tables_dir: str, name: str) -> str:
    """Path of one table in a tables folder."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``key, value, topic, partition, offset, timestamp, headers``."""
    return read_table(spark, tables_dir, TOPIC_RECORDS)


def timelines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``user_id, viewer_id, fetched_at, posts ARRAY<STRING>``."""
    return read_table(spark, tables_dir, TIMELINES)


def follows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``viewer_id, friend_id, listed_at``."""
    return read_table(spark, tables_dir, FOLLOWS)


def follow_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``event_id, viewer_id, target_id, action, changed_at``."""
    return read_table(spark, tables_dir, FOLLOW_CHANGES)


TIMELINE_EXPORT_SCHEMA = ("user_id BIGINT, viewer_id BIGINT, fetched_at TIMESTAMP, "
                          "posts ARRAY<STRING>")


def timeline_exports(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """Timeline exports written as JSON lines (or Parquet), one fetch per line.

    Each element of ``posts`` must be the post's JSON text; the declared
    schema keeps it as a string, exactly as exported, and ids of 64 bits
    keep all their digits.
    """
    reader = spark.read.schema(TIMELINE_EXPORT_SCHEMA)
    return reader.json(path) if fmt == "json" else reader.parquet(path)
