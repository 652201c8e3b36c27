"""Harvest: publish the newest posts of a viewer's friends as keyed records.

For viewer V the friends are the distinct accounts of V's latest listing.
For each friend, the posts come from the timeline rows fetched by V at the
friend's latest fetch time (tied rows pool their posts).  Each post id
counts once per (viewer, friend), the ``cap`` highest ids are kept, and each
kept post becomes one record: key = friend id as decimal bytes, value = the
post's JSON as ASCII bytes, partition = ``crc32(key) mod P``.

The per-friend cap is a row_number filter, which Spark plans as a group
limit below the shuffle, so even the busiest friend sends at most ``cap``
rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reshare.functions.encode import key_partition, record_key, record_value
from reshare.functions.posts import is_object, json_document
from reshare.functions.records import DEFAULT_TOPIC, viewer_id_header
from reshare.functions.timeline_posts import newest_fetches, parsed_timeline_posts
from reshare.operators.graph import latest_listing_edges
from reshare.operators.ranking import top_n_per_group

DEFAULT_PARTITIONS = 12


def newest_friend_posts(follows: DataFrame, timelines: DataFrame, cap: int = 200,
                        all_copies: bool = False) -> DataFrame:
    """``viewer_id, friend_id, post_id, post`` for the kept posts of every
    viewer's friends.  With ``all_copies``, differing copies of a post all stay
    and count once towards ``cap``."""
    friends = latest_listing_edges(follows).withColumnRenamed("friend_id", "user_id")
    newest = newest_fetches(timelines).join(friends, ["viewer_id", "user_id"], "left_semi")
    posts = parsed_timeline_posts(newest, distinct_rows=False)
    if all_copies:
        ids = Window.partitionBy("viewer_id", "user_id").orderBy(F.col("post_id").desc())
        kept = (posts.select("viewer_id", "user_id", "post_id", "post").distinct()
                .withColumn("rank", F.dense_rank().over(ids)).where(F.col("rank") <= cap))
    else:
        posts = posts.groupBy("viewer_id", "user_id", "post_id").agg(F.max("post").alias("post"))
        kept = top_n_per_group(posts, ["viewer_id", "user_id"], [F.col("post_id").desc()], cap)
    return kept.select("viewer_id", F.col("user_id").alias("friend_id"), "post_id", "post")


def as_records(posts: DataFrame, topic: str = DEFAULT_TOPIC,
               partitions: int = DEFAULT_PARTITIONS) -> DataFrame:
    """Keyed topic records for ``friend_id, post`` rows; other columns kept."""
    key = record_key(F.col("friend_id"))
    return posts.select("*", key.alias("key"), record_value(F.col("post")).alias("value"),
                        F.lit(topic).alias("topic"), key_partition(key, partitions).alias("partition"))


def ingest_timelines(follows: DataFrame, timelines: DataFrame, viewer_id: int, cap: int = 200,
                     topic: str = DEFAULT_TOPIC, partitions: int = DEFAULT_PARTITIONS) -> DataFrame:
    """The records of one viewer's harvest: ``key, value, topic, partition``."""
    mine_f = follows.where(F.col("viewer_id") == F.lit(viewer_id))
    mine_t = timelines.where(F.col("viewer_id") == F.lit(viewer_id))
    return as_records(newest_friend_posts(mine_f, mine_t, cap), topic, partitions).select(
        "key", "value", "topic", "partition")


def ingest_timelines_all_viewers(follows: DataFrame, timelines: DataFrame, cap: int = 200,
                                 topic: str = DEFAULT_TOPIC,
                                 partitions: int = DEFAULT_PARTITIONS) -> DataFrame:
    """The records of every viewer's harvest, with the viewer id."""
    return as_records(newest_friend_posts(follows, timelines, cap), topic, partitions).select(
        "key", "value", "topic", "partition", "viewer_id")


def ingest_reconciliation(follows: DataFrame, timelines: DataFrame, records: DataFrame,
                          cap: int = 200, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Expected harvest posts that no record of the topic delivered for that
    viewer and friend."""
    expected = newest_friend_posts(follows, timelines, cap).select("viewer_id", "friend_id",
                                                                   "post_id")
    text = F.col("value").cast("string")
    docs = (records.where(F.col("topic") == F.lit(topic))
            .select(viewer_id_header("headers").alias("viewer_id"),
                    F.when(F.col("key").cast("string").rlike(r"^[0-9]{1,19}$"),
                           F.col("key").cast("string").try_cast("bigint")).alias("friend_id"),
                    F.inline(F.array(F.struct(json_document(text).alias("doc"))))))
    node = F.variant_get(F.col("doc"), "$.id", "variant")
    delivered = (docs.where(is_object(F.col("doc"))
                            & (F.schema_of_variant(node) == "BIGINT"))
                 .select("viewer_id", "friend_id", F.variant_get(node, "$", "bigint").alias("post_id"))
                 .where(F.col("viewer_id").isNotNull() & F.col("friend_id").isNotNull()))
    return expected.join(delivered, ["viewer_id", "friend_id", "post_id"], "left_anti")
