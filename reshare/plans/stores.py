"""Persistent keyed tables that jobs merge into: the post store, the latest
timeline snapshot per (viewer, friend) and the current follow state.

Each merge is idempotent: applying the same input again leaves the table
unchanged, and inputs may come in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reshare.functions.timeline_posts import TIMELINE_ROW
from reshare.plans import timelines as tl
from reshare.plans.follow_graph import follow_state
from reshare.sinks import state_table

FETCH_KEY = ["post_id"] + TIMELINE_ROW


def merge_post_store(spark: SparkSession, store: str, timelines: DataFrame) -> None:
    """Merge timeline fetches into the post store at ``store``.

    The store keeps a log of distinct (post, fetch) rows, so fetch counts
    stay exact when input repeats, and a post table keyed by post id whose
    rows are rebuilt from the log only for the posts the input touches.  A new
    fetch counts even if it is older than the last one.
    """
    fetches = tl.post_fetches(timelines)
    log_path, posts_path = f"{store}/fetch_log", f"{store}/posts"
    state_table.upsert(spark, log_path, fetches, FETCH_KEY,
                       [F.col("retweet_count").desc_nulls_last(),
                        F.col("favorite_count").desc_nulls_last(), F.col("is_repost").desc()])
    log = state_table.read_table(spark, log_path)
    touched = fetches.select("post_id").distinct()
    # One copy of the last fetch gives all columns; of equal ones, that of the
    # smallest friend id.
    last = F.max_by(F.struct("user_id", "retweet_count", "favorite_count", "is_repost"),
                    F.struct("fetched_at", "retweet_count", "favorite_count", "is_repost", -F.col("user_id")))
    rebuilt = (log.join(touched, "post_id", "left_semi")
               .groupBy("post_id")
               .agg(last.alias("last"), F.max("fetched_at").alias("last_fetched_at"),
                    F.count(F.lit(1)).cast("int").alias("fetch_count"))
               .select("post_id", "last.user_id", "last_fetched_at", "fetch_count", "last.retweet_count",
                       "last.favorite_count", "last.is_repost", F.lit(True).alias("_fresh")))

    def replace(current: DataFrame | None, updates: DataFrame) -> DataFrame:
        stored = None if current is None else current.withColumn("_fresh", F.lit(False))
        return state_table.merge(stored, updates, ["post_id"], [F.col("_fresh").desc()]).drop(
            "_fresh")

    state_table.upsert(spark, posts_path, rebuilt, ["post_id"], [], combine=replace)


def read_post_store(spark: SparkSession, store: str) -> DataFrame:
    return state_table.read_table(spark, f"{store}/posts")


def merge_timeline_snapshots(spark: SparkSession, store: str, timelines: DataFrame) -> None:
    """Upsert the newest fetch per (viewer, friend); an older fetch never
    replaces a newer one."""
    latest = tl.latest_timeline_snapshot(timelines)
    state_table.upsert(spark, store, latest, ["viewer_id", "user_id"],
                       [F.col("fetched_at").desc(), F.col("post_count").desc()])


def merge_current_follows(spark: SparkSession, store: str, follows: DataFrame,
                          changes: DataFrame) -> None:
    """Merge the decided follow state of every (viewer, account) pair.

    The newer decision of a pair wins.  Each row also carries its viewer's
    listing time: a viewer's newest listing overrules everything decided
    before it, so friends it lacks leave the table, in whichever order the
    listings are merged.
    """
    listed = follows.groupBy("viewer_id").agg(F.max("listed_at").alias("listed_at"))
    state = follow_state(follows, changes).join(listed, "viewer_id", "left")
    newest_first = [F.col("since").desc(), F.col("event_id").desc_nulls_last()]

    def overrule(current: DataFrame | None, updates: DataFrame) -> DataFrame:
        rows = updates if current is None else current.unionByName(updates)
        newest = rows.groupBy("viewer_id").agg(F.max("listed_at").alias("newest"))
        merged = state_table.merge(current, updates, ["viewer_id", "friend_id"], newest_first)
        return (merged.join(newest, "viewer_id")
                .where(F.col("newest").isNull() | (F.col("since") >= F.col("newest")))
                .withColumn("listed_at", F.col("newest")).drop("newest"))

    state_table.upsert(spark, store, state, ["viewer_id", "friend_id"], newest_first, combine=overrule)


def read_current_follows(spark: SparkSession, store: str) -> DataFrame:
    table = state_table.read_table(spark, store)
    return table.where(F.col("followed")).select("viewer_id", "friend_id", "since")
