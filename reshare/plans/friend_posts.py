"""What friends' timelines show over time: posting sessions and deleted posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reshare.functions.timefmt import post_time
from reshare.functions.timeline_posts import parsed_timeline_posts
from reshare.session import shared_dir

SESSION_GAP = 1800


def timed_posts(timelines: DataFrame) -> DataFrame:
    """``user_id, post_id, created_at, is_repost`` of the timeline posts with a
    readable time; copies not yet removed."""
    return (parsed_timeline_posts(timelines, distinct_rows=False)
            .select("user_id", "post_id", post_time(F.col("created_at_text")).alias("created_at"), "is_repost")
            .where("created_at is not null"))


def posts_in_sessions(posts: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Each post once, at its earliest time, with the start of its session.

    A post ``gap`` seconds or more after the one before starts a new session.
    The result can take part again together with later copies and posts, so
    sessions grow and join however late a post arrives.
    """
    single = posts.groupBy("user_id", "post_id").agg(
        F.min("created_at").alias("created_at"), F.max("is_repost").alias("is_repost"))
    in_order = Window.partitionBy("user_id").orderBy("created_at", "post_id")
    pause = F.unix_micros("created_at") - F.unix_micros(F.lag("created_at").over(in_order))
    starts = F.when(F.coalesce(pause >= gap * 1_000_000, F.lit(True)), F.col("created_at"))
    return (single.withColumn("starts", starts)
            .withColumn("session_start", F.last("starts", ignorenulls=True).over(in_order)).drop("starts"))


def friend_sessions(posts: DataFrame) -> DataFrame:
    """One row per session of :func:`posts_in_sessions`."""
    return posts.groupBy("user_id", "session_start").agg(
        F.max("created_at").alias("session_end"), F.count("*").alias("posts"),
        F.count_if("is_repost").alias("reposts")).select(
        "user_id", "session_start", "session_end", "posts", "reposts")


def deleted_posts(timelines: DataFrame) -> DataFrame:
    """Posts that a later fetch should hold but doesn't, and since when.

    A fetch returns an account's newest posts, so one that holds an older post
    but not this one shows that it is gone.  Fetches with unreadable elements
    prove nothing.  The first such fetch is looked up in two steps, by hour and
    then within the hour, so that an account fetched very often doesn't pair
    all its posts with all its fetches.
    """
    shared_dir(timelines.sparkSession)
    held = (parsed_timeline_posts(timelines, distinct_rows=False)
            .select("user_id", "fetched_at", "post_id").checkpoint())
    elements = (timelines.where("posts is not null").groupBy("user_id", "fetched_at")
                .agg(F.sum(F.size("posts")).alias("elements")))
    fetches = (held.groupBy("user_id", "fetched_at").agg(F.min("post_id").alias("lowest"), F.count("*").alias("n"))
               .join(elements, ["user_id", "fetched_at"]).where("n = elements"))
    by_hour = fetches.groupBy("user_id", F.date_trunc("hour", "fetched_at").alias("hour")).agg(
        F.min("lowest").alias("lowest"), F.collect_list(F.struct("fetched_at", "lowest")).alias("fetches"))
    hours = by_hour.groupBy("user_id").agg(F.collect_list(F.struct("hour", "lowest")).alias("hours"))

    last_seen = held.groupBy("user_id", "post_id").agg(F.max("fetched_at").alias("last_seen_at"))
    own_hour = F.date_trunc("hour", "last_seen_at")
    later = F.array_min(F.transform(
        F.filter("hours", lambda h: (h["hour"] > F.col("own_hour")) & (h["lowest"] < F.col("post_id"))),
        lambda h: h["hour"]))
    places = (last_seen.withColumn("own_hour", own_hour).join(hours, "user_id")
              .select("user_id", "post_id", "last_seen_at", F.explode(F.array("own_hour", later)).alias("hour")))
    missing = F.array_min(F.transform(
        F.filter("fetches", lambda f: (f["fetched_at"] > F.col("last_seen_at")) & (f["lowest"] < F.col("post_id"))),
        lambda f: f["fetched_at"]))
    return (places.join(by_hour.drop("lowest"), ["user_id", "hour"]).withColumn("missing_at", missing)
            .groupBy("user_id", "post_id", "last_seen_at").agg(F.min("missing_at").alias("missing_at"))
            .where("missing_at is not null"))
