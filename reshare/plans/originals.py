"""Views of the reposted original posts: reach, counters across fetches and
how fast friends repost.

A *repost* here is a valid post whose ``retweeted_status.id`` is not null,
whatever the following flag says.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reshare.functions.posts import VALID_POSTS_SQL
from reshare.functions.records import DEFAULT_TOPIC
from reshare.functions.timefmt import post_time
from reshare.operators.ranking import top_n
from reshare.plans.recommend import posts_of_topic


def _reposts(records: DataFrame, topic: str | None, keep: list[str] | None = None) -> DataFrame:
    return posts_of_topic(records, topic, keep).where(F.col("original_id").isNotNull())


def original_post_reposts(records: DataFrame, topic: str | None = DEFAULT_TOPIC) -> DataFrame:
    """Per original post: distinct reposting friends (by handle), distinct
    reposting posts, counter maxima and the first and last record time."""
    reposts = _reposts(records, topic, ["timestamp"])
    return (reposts.groupBy("original_id")
            .agg(F.count_distinct("friend_screen_name").alias("reposting_friends"),
                 F.count_distinct("post_id").alias("repost_posts"),
                 F.max("retweet_count").alias("max_retweet"),
                 F.max("favorite_count").alias("max_favourite"),
                 F.min("timestamp").alias("first_seen"),
                 F.max("timestamp").alias("last_seen")))


def top_original_posts(records: DataFrame, n: int = 20,
                       topic: str | None = DEFAULT_TOPIC) -> DataFrame:
    """The ``n`` originals reposted by the most distinct friends."""
    per_original = (_reposts(records, topic).groupBy("original_id")
                    .agg(F.count_distinct("friend_screen_name").alias("reposting_friends"),
                         F.max("retweet_count").alias("max_retweet")))
    order = [F.col("reposting_friends").desc(), F.col("max_retweet").desc_nulls_last(),
             F.col("original_id").asc()]
    return top_n(per_original, order, n).select("position", "original_id", "reposting_friends",
                                                "max_retweet")


def counter_versions(records: DataFrame, topic: str | None = DEFAULT_TOPIC) -> DataFrame:
    """Per original post: distinct counter pairs seen, counter ranges, and
    whether a later record ever showed a smaller repost counter.

    Records are first reduced to one row per (original, timestamp).  The
    running maximum of earlier counters is taken within each day in
    parallel, with the maxima of earlier days (one row per day) carried in,
    so a much-reposted original is not scanned in a single task.
    """
    reposts = _reposts(records, topic, ["timestamp"])
    summary = (reposts.groupBy("original_id")
               .agg(F.count_distinct(F.struct("retweet_count", "favorite_count")).alias("versions"),
                    F.min("retweet_count").alias("min_retweet"),
                    F.max("retweet_count").alias("max_retweet"),
                    F.min("favorite_count").alias("min_favourite"),
                    F.max("favorite_count").alias("max_favourite")))
    at_time = (reposts.where(F.col("retweet_count").isNotNull())
               .groupBy("original_id", "timestamp")
               .agg(F.min("retweet_count").alias("low"), F.max("retweet_count").alias("high"))
               .withColumn("_day", F.to_date("timestamp")))
    day_high = at_time.groupBy("original_id", "_day").agg(F.max("high").alias("_dh"))
    carried = day_high.select(
        "original_id", "_day",
        F.max("_dh").over(Window.partitionBy("original_id").orderBy("_day")
                          .rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    earlier = Window.partitionBy("original_id", "_day").orderBy("timestamp").rowsBetween(
        Window.unboundedPreceding, -1)
    scanned = at_time.join(carried, ["original_id", "_day"]).withColumn(
        "_prev", F.greatest(F.max("high").over(earlier), F.col("_carry")))
    drops = (scanned.select("original_id", (F.col("low") < F.col("_prev")).alias("drop"))
             .groupBy("original_id").agg(F.max("drop").alias("decreased")))
    return (summary.join(drops, "original_id", "left")
            .select("original_id", "versions", "min_retweet", "max_retweet", "min_favourite",
                    "max_favourite", F.coalesce("decreased", F.lit(False)).alias("decreased")))


def lower_median(values: DataFrame, group: list[str], value: str, name: str,
                 block: int = 3600) -> DataFrame:
    """Exact lower median (the value at rank ceil(n/2)) per group.

    Values are first counted per (group, value), so a hot group shrinks to
    its distinct values.  Running counts are then taken within blocks of
    ``block`` consecutive values in parallel, with the counts of all lower
    blocks (one row per block) carried in, so no group is ordered in a
    single task.
    """
    counted = (values.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c"))
               .withColumn("_blk", F.floor(F.col(value) / block)))
    per_block = counted.groupBy(*group, "_blk").agg(F.sum("_c").alias("_bc"))
    lower = Window.partitionBy(*group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = per_block.select(*group, "_blk",
                              F.coalesce(F.sum("_bc").over(lower), F.lit(0)).alias("_before"),
                              F.sum("_bc").over(Window.partitionBy(*group)).alias("_n"))
    inner = Window.partitionBy(*group, "_blk").orderBy(value).rowsBetween(
        Window.unboundedPreceding, 0)
    running = (counted.join(blocks, [*group, "_blk"])
               .withColumn("_run", F.col("_before") + F.sum("_c").over(inner)))
    hit = running.where(F.col("_run") >= F.ceil(F.col("_n") / 2))
    return hit.groupBy(*group).agg(F.min(value).alias(name))


def repost_delay_by_author(records: DataFrame, topic: str | None = DEFAULT_TOPIC) -> DataFrame:
    """Per author handle: reposts and the delay, in seconds, between the
    original's creation and the friend's repost (min, lower median, max)."""
    posts = posts_of_topic(records, topic).where(
        F.col("is_repost") & F.col("author_screen_name").isNotNull())
    delays = (posts.select(
        F.col("author_screen_name").alias("screen_name"), "post_id",
        (F.unix_timestamp(post_time(F.col("created_at_text")))
         - F.unix_timestamp(post_time(F.col("original_created_at_text")))).alias("delay"))
        .where(F.col("delay").isNotNull())
        .groupBy("screen_name", "post_id").agg(F.min("delay").alias("delay")))
    stats = (delays.groupBy("screen_name")
             .agg(F.count(F.lit(1)).alias("reposts"), F.min("delay").alias("min_delay"),
                  F.max("delay").alias("max_delay")))
    median = lower_median(delays, ["screen_name"], "delay", "median_delay")
    return stats.join(median, "screen_name").select(
        "screen_name", "reposts", "min_delay", "max_delay",
        F.col("median_delay").cast("bigint").alias("median_delay"))


# DuckDB reference SQL over the ``topic_records`` view: reach, counters and
# first and last sighting of each reposted original.
ORIGINAL_POST_REPOSTS_SQL = f"""
SELECT original_id, count(DISTINCT friend_screen_name) AS reposting_friends,
       count(DISTINCT post_id) AS repost_posts, max(retweet_count) AS max_retweet,
       max(favorite_count) AS max_favourite, min(ts) AS first_seen, max(ts) AS last_seen
FROM ({VALID_POSTS_SQL}) AS posts
WHERE original_id IS NOT NULL
GROUP BY original_id
"""

# The twenty originals reposted by the most distinct friends.
TOP_ORIGINAL_POSTS_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY reposting_friends DESC, max_retweet DESC NULLS LAST,
                                 original_id) AS INTEGER) AS position,
         original_id, reposting_friends, max_retweet
  FROM (SELECT original_id, count(DISTINCT friend_screen_name) AS reposting_friends,
               max(retweet_count) AS max_retweet
        FROM ({VALID_POSTS_SQL}) AS posts
        WHERE original_id IS NOT NULL GROUP BY original_id) AS per_original) AS ranked
WHERE position <= 20
"""
