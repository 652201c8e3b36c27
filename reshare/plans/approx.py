"""Approximate versions of the ranking's figures for very large inputs, and
similar-author discovery by MinHash.

* Distinct counts use theta sketches, which are exact until they hold 2^lg
  entries and within about 1% beyond; sketches merge map-side, so no task
  ever holds a group's distinct values.
* Quantiles use Spark's mergeable quantile summary (``percentile_approx``).
* Heavy authors use per-task Misra-Gries summaries.
* Similar authors: MinHash signatures, banded into buckets (LSH), then the
  exact Jaccard similarity of each candidate pair is computed by a join on
  shared friends, so reported similarities are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reshare.functions.records import DEFAULT_TOPIC, of_topic
from reshare.functions.posts import valid_posts
from reshare.operators.sketches import heavy_hitters
from reshare.plans.recommend import CANDIDATE_COLUMNS, candidate_rows, posts_of_topic
from reshare.session import shared_dir

THETA_LG_ENTRIES = 14
BLOCK_AUTHORS = 1000  # authors of one friend that are compared at a time
COMPARISONS_PER_TASK = 1_000_000


def approx_author_reach(records: DataFrame, topic: str | None = DEFAULT_TOPIC) -> DataFrame:
    """Per author handle, an estimate of the distinct friend handles that
    reposted it."""
    rows = candidate_rows(posts_of_topic(records, topic))
    # The sketch skips empty strings, so it takes the hash of the handle.
    friend = F.when(F.col("friend_screen_name").isNotNull(), F.xxhash64("friend_screen_name"))
    return (rows.groupBy(F.col("author_screen_name").alias("screen_name"))
            .agg(F.theta_sketch_agg(friend, THETA_LG_ENTRIES).alias("_s"))
            .select("screen_name", F.theta_sketch_estimate("_s").alias("friends_estimate")))


def approx_distinct_candidates(records: DataFrame, topic: str | None = DEFAULT_TOPIC) -> DataFrame:
    """An estimate of the distinct candidates, and the exact number of
    records of the topic."""
    scoped = of_topic(records, topic)
    rows = candidate_rows(valid_posts(scoped, []))
    digest = F.xxhash64(*CANDIDATE_COLUMNS)
    estimate = rows.select(F.theta_sketch_estimate(F.theta_sketch_agg(digest, 20))).scalar()
    read = scoped.select("partition", "offset").distinct().select(F.count(F.lit(1))).scalar()
    return scoped.sparkSession.range(1).select(estimate.alias("candidates_estimate"),
                                               read.alias("records_read"))


def approx_heavy_authors(records: DataFrame, phi: float = 0.01, eps: float = 0.001,
                         topic: str | None = DEFAULT_TOPIC) -> DataFrame:
    """Authors drawing at least ``phi`` of all distinct candidates."""
    distinct = candidate_rows(posts_of_topic(records, topic)).select(*CANDIDATE_COLUMNS).distinct()
    hits = heavy_hitters(distinct.select(F.col("retweeted_tweet_user.screen_name").alias("a")),
                         "a", phi, eps)
    return hits.select(F.col("item").alias("screen_name"), "count_estimate")


def approx_counter_quantiles(records: DataFrame, topic: str | None = DEFAULT_TOPIC,
                             accuracy: int = 10000) -> DataFrame:
    """Per author handle: how many distinct candidates carry a repost
    counter, and estimates of its median and 90th percentile."""
    distinct = candidate_rows(posts_of_topic(records, topic)).select(*CANDIDATE_COLUMNS).distinct()
    counters = distinct.where(F.col("retweeted_tweet_retweet_count").isNotNull())
    return (counters.groupBy(F.col("retweeted_tweet_user.screen_name").alias("screen_name"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("retweeted_tweet_retweet_count", [0.5, 0.9], accuracy)
                 .alias("_q"))
            .select("screen_name", "n", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90")))


def similar_sets(members: DataFrame, min_size: int, threshold: float) -> DataFrame:
    """Pairs of authors whose sets of friends have Jaccard similarity at least
    ``threshold``, from distinct ``author_id, friend_id`` rows; every such pair
    is found.

    Two sets that alike must share one of the first friends of each when
    friends are ordered from rarest to most common, so only those are joined.
    Friends who repost nearly everybody come last and pair up nobody.
    """
    sizes = members.groupBy("author_id").agg(F.count("*").alias("size")).where(F.col("size") >= min_size)
    kept = members.join(sizes, "author_id")
    spread = kept.groupBy("friend_id").agg(F.count("*").alias("authors"))
    rarest = Window.partitionBy("author_id").orderBy("authors", "friend_id")
    needed = F.ceil(F.col("size") * threshold - 1e-9)
    first = (kept.join(spread, "friend_id").withColumn("place", F.row_number().over(rarest))
             .where(F.col("place") <= F.col("size") - needed + 1))
    left = first.select("friend_id", F.col("author_id").alias("author_a"), F.col("size").alias("size_a"))
    right = first.select("friend_id", F.col("author_id").alias("author_b"), F.col("size").alias("size_b"))
    pairs = (left.join(right, "friend_id")
             .where("author_a < author_b")
             .where(F.least("size_a", "size_b") >= threshold * F.greatest("size_a", "size_b") - 1e-9)
             .select("author_a", "author_b", "size_a", "size_b").distinct())
    common = (pairs.join(kept.select(F.col("author_id").alias("author_a"), "friend_id"), "author_a")
              .join(kept.select(F.col("author_id").alias("author_b"), "friend_id"), ["author_b", "friend_id"])
              .groupBy("author_a", "author_b", "size_a", "size_b").agg(F.count("*").alias("common")))
    similarity = F.col("common") / (F.col("size_a") + F.col("size_b") - F.col("common"))
    return (common.select("author_a", "author_b", similarity.alias("similarity"))
            .where(F.col("similarity") >= threshold - 1e-9))


def similar_authors(records: DataFrame, topic: str | None = DEFAULT_TOPIC,
                    min_friends: int = 3, threshold: float = 0.5) -> DataFrame:
    """Author pairs reposted by largely the same friends, with the Jaccard
    similarity of their sets of reposting friends."""
    posts = posts_of_topic(records, topic)
    members = (posts.where(F.col("author_id").isNotNull() & F.col("friend_id").isNotNull())
               .select("author_id", "friend_id").distinct())
    return similar_sets(members, min_friends, threshold)


def authors_in_common(members: DataFrame, support: int) -> DataFrame:
    """Pairs of authors with at least ``support`` friends in common, and how
    many, from distinct ``author_id, friend_id`` rows.

    Friends who repost many authors would give most of the pairs, nearly all
    of them with no other friend in common.  So each author's busiest friend
    is left out when pairs are sought, which loses no pair with two friends in
    common, and is counted on the pairs that were found.  The authors of a
    friend are compared in blocks, and the number of tasks follows the number
    of comparisons, so a task's share stays the same however large the input.
    """
    shared_dir(members.sparkSession)
    spread = members.groupBy("friend_id").agg(F.count("*").alias("authors"))
    ranked = members.join(spread, "friend_id")
    busiest = F.max(F.struct("authors", "friend_id"))["friend_id"]
    authors = (ranked.groupBy("author_id").agg(F.count("*").alias("n"), busiest.alias("busiest"))
               .where(F.col("n") >= support)
               .select("author_id", F.when(F.lit(support > 1), F.col("busiest")).alias("busiest")))
    kept = (members.join(authors, "author_id")
            .withColumn("late", F.coalesce(F.col("friend_id") == F.col("busiest"), F.lit(False))).checkpoint())

    counts = (kept.groupBy("friend_id").agg(F.count("*").alias("n"), F.count_if(~F.col("late")).alias("early"))
              .where("n > 1 AND early > 0"))
    comparisons = counts.agg(F.sum(F.col("n") * F.col("early"))).first()[0] or 0
    tasks = 1 + comparisons // COMPARISONS_PER_TASK
    blocks = counts.select("friend_id", F.ceil(F.col("early") / BLOCK_AUTHORS).alias("early_blocks"),
                           F.ceil(F.col("n") / BLOCK_AUTHORS).alias("all_blocks"))
    dealt = kept.join(blocks, "friend_id").withColumn("hash", F.xxhash64("author_id"))
    cell = ["friend_id", "early_block", "block"]
    early = (dealt.where(~F.col("late"))
             .select("friend_id", F.expr("pmod(hash, early_blocks)").alias("early_block"),
                     F.explode(F.expr("sequence(0L, all_blocks - 1)")).alias("block"),
                     F.col("author_id").alias("author"), F.col("busiest").alias("author_busiest")))
    every = dealt.select("friend_id", F.explode(F.expr("sequence(0L, early_blocks - 1)")).alias("early_block"),
                         F.expr("pmod(hash, all_blocks)").alias("block"),
                         F.col("author_id").alias("other"), F.col("busiest").alias("other_busiest"), "late")
    found = (early.repartition(tasks, *cell).join(every.repartition(tasks, *cell), cell)
             .where("late OR author < other")
             .select(F.least("author", "other").alias("author_a"), F.greatest("author", "other").alias("author_b"),
                     F.expr("if(author_busiest = other_busiest, 1, 0)").alias("same_busiest")))
    return (found.repartition(tasks, "author_a", "author_b").groupBy("author_a", "author_b")
            .agg((F.count("*") + F.max("same_busiest")).alias("friends"))
            .where(F.col("friends") >= support))


def author_cooccurrence(records: DataFrame, support: int = 2,
                        topic: str | None = DEFAULT_TOPIC) -> DataFrame:
    """Author pairs reposted by at least ``support`` common friends."""
    posts = posts_of_topic(records, topic)
    shared_dir(records.sparkSession)
    members = (posts.where(F.col("author_id").isNotNull() & F.col("friend_id").isNotNull())
               .select("friend_id", "author_id").distinct().checkpoint())
    return authors_in_common(members, support)
