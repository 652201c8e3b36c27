"""The who-to-follow ranking over time: as of a moment, newcomers since a
moment, cumulative daily leaders and hourly trends.

All of these use the candidates of :mod:`reshare.plans.recommend` and the
record timestamp (producer time) of each candidate's copies.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reshare.functions.posts import VALID_POSTS_SQL
from reshare.functions.records import DEFAULT_TOPIC, of_topic
from reshare.operators.ranking import top_n_per_group, with_position
from reshare.plans.recommend import (CANDIDATE_COLUMNS, candidate_rows, flat_ranking,
                                     posts_of_topic, ranking_order, repost_candidates)


def _as_timestamp(moment) -> F.Column:
    if isinstance(moment, F.Column):
        return moment
    if isinstance(moment, dt.datetime):
        if moment.tzinfo is None:
            moment = moment.replace(tzinfo=dt.timezone.utc)
        return F.lit(moment.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")).cast(
            "timestamp")
    return F.lit(str(moment)).cast("timestamp")


def ranking_as_of(records: DataFrame, as_of, topic: str | None = DEFAULT_TOPIC) -> DataFrame:
    """The ranking built only from records with timestamp at most ``as_of``."""
    past = records.where(F.col("timestamp") <= _as_timestamp(as_of))
    ranking = flat_ranking(repost_candidates(past, topic))
    return with_position(ranking, ranking_order(F.col("screen_name"))).select(
        "screen_name", "number_connections_who_retweeted", "max_retweet", "max_favourite",
        "position")


def _first_seen_candidates(records: DataFrame, topic: str | None) -> DataFrame:
    """Distinct candidates with the least record timestamp among their copies."""
    posts = posts_of_topic(records, topic, ["timestamp"])
    return (candidate_rows(posts).groupBy(*CANDIDATE_COLUMNS)
            .agg(F.min("timestamp").alias("first_seen")))


def new_candidates_since(records: DataFrame, since, topic: str | None = DEFAULT_TOPIC) -> DataFrame:
    """Authors whose first candidate record is later than ``since``."""
    firsts = _first_seen_candidates(records, topic)
    per_author = (firsts.groupBy(F.col("retweeted_tweet_user.screen_name").alias("screen_name"))
                  .agg(F.min("first_seen").alias("first_seen"),
                       F.count(F.lit(1)).alias("candidate_reposts")))
    return per_author.where(F.col("first_seen") > _as_timestamp(since))


def daily_cumulative_top_authors(records: DataFrame, k: int = 10,
                                 topic: str | None = DEFAULT_TOPIC) -> DataFrame:
    """For each UTC day, the first ``k`` authors of the ranking built from all
    records up to that day's end.

    A candidate counts from the day of its first copy onwards.  Per author the
    running totals change only on days with new candidates, so they are
    computed on those days and then spread over the days until the next change
    (or the last day of the topic); each day keeps its own top ``k``, which
    Spark trims inside each task before the shuffle.
    """
    firsts = _first_seen_candidates(records, topic)
    last_day = of_topic(records, topic).select(F.max(F.to_date("timestamp"))).scalar()
    handle = F.col("retweeted_tweet_user.screen_name")
    per_day = (firsts.groupBy(handle.alias("screen_name"),
                              F.to_date("first_seen").alias("change_day"))
               .agg(F.count(F.lit(1)).alias("new_candidates"),
                    F.max("retweeted_tweet_retweet_count").alias("new_max")))
    w = Window.partitionBy("screen_name").orderBy("change_day")
    running = per_day.select(
        "screen_name", "change_day",
        F.sum("new_candidates").over(w).alias("number_connections_who_retweeted"),
        F.max("new_max").over(w).alias("max_retweet"),
        F.lead("change_day").over(w).alias("next_change"))
    spread = running.select(
        "screen_name", "number_connections_who_retweeted", "max_retweet",
        F.explode(F.sequence(
            F.col("change_day"),
            F.coalesce(F.date_sub("next_change", 1), last_day))).alias("day"))
    ranked = top_n_per_group(spread, ["day"], ranking_order(F.col("screen_name")), k)
    return ranked.select("day", "position", "screen_name", "number_connections_who_retweeted",
                         "max_retweet")


def trending_authors_hourly(records: DataFrame, topic: str | None = DEFAULT_TOPIC) -> DataFrame:
    """Distinct candidates per hour of their first arrival and author handle,
    with the number of distinct reposting friends."""
    firsts = _first_seen_candidates(records, topic)
    return (firsts.groupBy(F.date_trunc("hour", "first_seen").alias("hour"),
                           F.col("retweeted_tweet_user.screen_name").alias("screen_name"))
            .agg(F.count(F.lit(1)).alias("reposts"),
                 F.count_distinct("tweet_user.screen_name").alias("friends")))


# DuckDB reference SQL over the ``topic_records`` view: candidates counted
# at the hour of their first copy, per author handle.
TRENDING_AUTHORS_HOURLY_SQL = f"""
WITH posts AS ({VALID_POSTS_SQL}),
firsts AS (
  SELECT post_id, friend_screen_name, original_id, author_screen_name, retweet_count,
         favorite_count, min(ts) AS first_seen
  FROM posts WHERE is_repost AND author_following = false
  GROUP BY ALL)
SELECT date_trunc('hour', first_seen) AS hour, author_screen_name AS screen_name,
       count(*) AS reposts, count(DISTINCT friend_screen_name) AS friends
FROM firsts GROUP BY 1, 2
"""

# The ranking from records up to 2026-11-15T00:00:00Z, numbered.
RANKING_AS_OF_SQL = f"""
WITH posts AS ({VALID_POSTS_SQL}
               AND "timestamp" <= TIMESTAMPTZ '2026-11-15 00:00:00+00'),
candidates AS (
  SELECT DISTINCT post_id, friend_screen_name, original_id, author_screen_name,
         author_following, retweet_count, favorite_count
  FROM posts WHERE is_repost AND author_following = false),
ranking AS (
  SELECT author_screen_name AS screen_name, count(*) AS number_connections_who_retweeted,
         max(retweet_count) AS max_retweet, max(favorite_count) AS max_favourite
  FROM candidates GROUP BY author_screen_name)
SELECT *, CAST(row_number() OVER (ORDER BY max_retweet DESC NULLS LAST,
                                  screen_name ASC NULLS LAST) AS INTEGER) AS position
FROM ranking
"""

# Authors whose first candidate record is later than 2026-11-15T00:00:00Z.
NEW_CANDIDATES_SINCE_SQL = f"""
WITH posts AS ({VALID_POSTS_SQL}),
firsts AS (
  SELECT post_id, friend_screen_name, original_id, author_screen_name, retweet_count,
         favorite_count, min(ts) AS first_seen
  FROM posts WHERE is_repost AND author_following = false
  GROUP BY ALL)
SELECT author_screen_name AS screen_name, min(first_seen) AS first_seen,
       count(*) AS candidate_reposts
FROM firsts GROUP BY author_screen_name
HAVING min(first_seen) > TIMESTAMP '2026-11-15 00:00:00'
"""
