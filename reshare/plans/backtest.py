"""How well past suggestions predicted whom viewers went on to follow."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reshare.functions.records import DEFAULT_TOPIC, viewer_id_header
from reshare.plans.follow_graph import current_follows
from reshare.plans.recommend import posts_of_topic

RANKINGS = ["max_retweet", "reposts", "friends"]


def recommendation_backtest(records: DataFrame, follows: DataFrame, changes: DataFrame, cutoff: str,
                            k: int = 10, topic: str | None = DEFAULT_TOPIC) -> DataFrame:
    """Precision and recall of each way to order suggestions, as of ``cutoff``.

    Suggestions are authors that a viewer's friends had reposted and the viewer
    did not follow then; the first ``k`` of each viewer count as suggested.
    One is a hit if the viewer followed it from ``cutoff`` on.  Viewers whose
    friends weren't listed by then are left out.  All rankings come from one
    pass over the suggestions; a share of nothing is null.
    """
    moment = F.lit(cutoff).cast("timestamp")
    listings = follows.where(F.col("listed_at") < moment)
    known = (current_follows(listings, changes.where(F.col("changed_at") < moment))
             .select("viewer_id", F.col("friend_id").alias("author_id")))
    later = (changes.where((F.col("changed_at") >= moment) & (F.col("action") == "follow"))
             .select("viewer_id", F.col("target_id").alias("author_id")).distinct().withColumn("hit", F.lit(1)))
    posts = posts_of_topic(records.where(F.col("timestamp") < moment), topic, ["headers"])
    suggested = (posts.where("is_repost and author_id is not null")
                 .select(viewer_id_header("headers").alias("viewer_id"), "author_id", "post_id", "friend_id", "retweet_count")
                 .where("viewer_id <> author_id")
                 .join(listings.select("viewer_id").distinct(), "viewer_id", "left_semi")
                 .join(known, ["viewer_id", "author_id"], "left_anti")
                 .groupBy("viewer_id", "author_id")
                 .agg(F.max("retweet_count").alias("max_retweet"), F.count_distinct("post_id").alias("reposts"),
                      F.count_distinct("friend_id").alias("friends"))
                 .join(later, ["viewer_id", "author_id"], "left"))
    places = {name: F.row_number().over(Window.partitionBy("viewer_id").orderBy(F.col(name).desc_nulls_last(), "author_id"))
              for name in RANKINGS}
    placed = suggested.select("viewer_id", F.coalesce("hit", F.lit(0)).alias("hit"),
                              *[(place <= k).alias(name) for name, place in places.items()])
    counts = placed.agg(F.count_distinct("viewer_id").alias("viewers"), F.coalesce(F.sum("hit"), F.lit(0)).alias("possible"),
                        *[F.struct(F.lit(name).alias("ranking"), F.count_if(name).alias("suggested"),
                                   F.count_if(F.col(name) & (F.col("hit") == 1)).alias("hits")).alias(name) for name in RANKINGS])
    return counts.select("viewers", "possible", F.inline(F.array(*RANKINGS))).select(
        "ranking", "viewers", "suggested", "hits", "possible",
        F.try_divide("hits", "suggested").alias("precision"), F.try_divide("hits", "possible").alias("recall"))
