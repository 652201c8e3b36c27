"""What friends' reposts tell about authors and about the friends themselves.

A *signal* is a valid repost with a post id, the author's account id and a
readable time.  Signals are narrow rows, kept in the shared folder once parsed,
because the jobs here read them more than once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reshare.functions.records import DEFAULT_TOPIC, of_topic, viewer_id_header
from reshare.functions.timefmt import post_time
from reshare.operators.graph import latest_listing_edges
from reshare.operators.ranking import top_n_per_group
from reshare.plans.recommend import posts_of_topic
from reshare.session import shared_dir

WEEK = 7 * 86400.0
DAY = 86400


def repost_signals(records: DataFrame, topic: str | None = DEFAULT_TOPIC) -> DataFrame:
    """``viewer_id, friend_id, author_id, post_id, original_id, created_at`` of
    the valid reposts with a readable time; copies not yet removed."""
    posts = posts_of_topic(records, topic, ["headers"]).where("is_repost")
    return posts.select(viewer_id_header("headers").alias("viewer_id"), "friend_id", "author_id", "post_id",
                        "original_id", post_time(F.col("created_at_text")).alias("created_at")
                        ).where("created_at is not null")


def _seconds(moment: Column) -> Column:
    return F.unix_micros(moment) / 1e6


def viewer_author_affinity(records: DataFrame, half_life: float = WEEK,
                           topic: str | None = DEFAULT_TOPIC) -> DataFrame:
    """Every viewer's authors, by the reposts of the viewer's friends.

    A repost weighs 1 when it is new and half as much after every
    ``half_life`` seconds, counted back from the topic's newest record.  A post
    fetched again counts once, at its latest time.
    """
    known = repost_signals(records, topic).where(
        "viewer_id is not null and author_id is not null and post_id is not null")
    posts = known.groupBy("viewer_id", "author_id", "post_id").agg(F.max("created_at").alias("created_at"))
    now = of_topic(records, topic).select(F.max("timestamp")).scalar()
    # Ages are never negative, so no weight exceeds 1 however long the span.
    age = F.greatest(_seconds(now) - _seconds(F.col("created_at")), F.lit(0.0))
    scored = posts.groupBy("viewer_id", "author_id").agg(
        F.count("*").alias("reposts"), F.max("created_at").alias("last_repost_at"),
        F.sum(F.pow(F.lit(0.5), age / half_life)).alias("affinity"))
    return top_n_per_group(scored, ["viewer_id"], [F.col("affinity").desc(), F.col("author_id")], None)


def follow_attribution(records: DataFrame, changes: DataFrame, topic: str | None = DEFAULT_TOPIC,
                       block: int = DAY) -> DataFrame:
    """Each follow event with what the viewer's friends had reposted of the
    account before: distinct posts, the last repost and who made it.

    Reposts and follows of a (viewer, account) pair are swept in order of time,
    with running totals.  Time is cut into blocks of ``block`` seconds, each
    swept by itself and given the totals of the blocks before it, so no pair
    has to fit one task.
    """
    shared_dir(records.sparkSession)
    pair = ["viewer_id", "author_id"]
    follows = (changes.where("action = 'follow'").dropDuplicates(["event_id"])
               .select("viewer_id", F.col("target_id").alias("author_id"), F.col("changed_at").alias("at"), "event_id"))
    seen = (repost_signals(records, topic).where("friend_id is not null and post_id is not null")
            .select(*pair, "post_id", "friend_id", F.col("created_at").alias("at"))
            .join(follows.select(*pair).distinct(), pair, "left_semi").distinct().checkpoint())
    # A post is new at its first time; any copy of it can be the last repost.
    new = seen.groupBy(*pair, "post_id").agg(F.min("at").alias("at")).groupBy(*pair, "at").agg(F.count("*").alias("posts"))
    last = seen.groupBy(*pair, "at").agg(F.min("friend_id").alias("friend_id"))
    number = F.floor(F.unix_seconds("at") / block).alias("block")
    signals = last.join(new, [*pair, "at"], "left").select(
        *pair, "at", number, F.coalesce("posts", F.lit(0)).alias("posts"), F.struct("at", "friend_id").alias("last"))

    steps = Window.partitionBy(*pair).orderBy("block")
    totals = (signals.groupBy(*pair, "block").agg(F.sum("posts").alias("posts"), F.max("last").alias("last"))
              .unionByName(follows.select(*pair, number).distinct(), allowMissingColumns=True)
              .groupBy(*pair, "block").agg(F.sum("posts").alias("posts"), F.max("last").alias("last"))
              .select(*pair, "block", F.sum("posts").over(steps.rowsBetween(Window.unboundedPreceding, -1)).alias("posts_before"),
                      F.max("last").over(steps.rowsBetween(Window.unboundedPreceding, -1)).alias("last_before")))
    # At the same moment the follow comes first: only earlier reposts count.
    sweep = (Window.partitionBy(*pair, "block").orderBy("at", F.col("event_id").isNull())
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    swept = (signals.unionByName(follows.withColumn("block", number), allowMissingColumns=True)
             .select(*pair, "block", "at", "event_id", F.sum("posts").over(sweep).alias("posts"),
                     F.max("last").over(sweep).alias("last")).where("event_id is not null"))
    latest = F.coalesce("last", "last_before")
    return swept.join(totals, [*pair, "block"]).select(
        "event_id", "viewer_id", F.col("author_id").alias("target_id"), F.col("at").alias("changed_at"),
        (F.coalesce("posts", F.lit(0)) + F.coalesce("posts_before", F.lit(0))).cast("long").alias("reposts_before"),
        latest["friend_id"].alias("last_friend_id"), latest["at"].alias("last_repost_at"))


def coordinated_reposters(records: DataFrame, window: int = 600, topic: str | None = DEFAULT_TOPIC) -> DataFrame:
    """Pairs of accounts that reposted the same original at most ``window``
    seconds apart, with how many originals they share in all.

    Accounts meet only within an original and a bucket of time, so one that
    everybody reposts doesn't compare all of them in one place.  Shared
    originals are looked up from the less active account of each pair.
    """
    shared_dir(records.sparkSession)
    reposts = (repost_signals(records, topic).where("friend_id is not null and original_id is not null")
               .groupBy(F.col("friend_id").alias("account"), "original_id").agg(F.min("created_at").alias("at"))
               .checkpoint())
    bucket = F.floor(F.unix_seconds("at") / window)
    first = reposts.select("original_id", F.col("account").alias("account_a"), F.col("at").alias("at_a"), bucket.alias("bucket"))
    near = F.explode(F.array(bucket - 1, bucket, bucket + 1))
    second = reposts.select("original_id", F.col("account").alias("account_b"), F.col("at").alias("at_b"), near.alias("bucket"))
    apart = F.abs(F.unix_micros("at_a") - F.unix_micros("at_b"))
    close = (first.join(second, ["original_id", "bucket"])
             .where((F.col("account_a") < F.col("account_b")) & (apart <= window * 1_000_000))
             .groupBy("account_a", "account_b").agg(F.count("*").alias("close_reposts")).checkpoint())

    activity = reposts.groupBy("account").agg(F.count("*").alias("n"))
    a, b = (activity.select(F.col("account").alias(f"account_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab")
    less = F.col("n_a") <= F.col("n_b")
    sided = close.join(a, "account_a").join(b, "account_b").select(
        "account_a", "account_b", F.when(less, F.col("account_a")).otherwise(F.col("account_b")).alias("account"),
        F.when(less, F.col("account_b")).otherwise(F.col("account_a")).alias("other"))
    shared = (sided.join(reposts.select("account", "original_id"), "account")
              .select("account_a", "account_b", F.col("other").alias("account"), "original_id")
              .join(reposts, ["account", "original_id"], "left_semi")
              .groupBy("account_a", "account_b").agg(F.count("*").alias("shared_originals")))
    return close.join(shared, ["account_a", "account_b"]).select(
        "account_a", "account_b", "close_reposts", "shared_originals",
        (F.col("close_reposts") / F.col("shared_originals")).alias("close_share"))


ALERT_GROUP = ["viewer_id", "original_id", "author_id"]


def alert_signals(records: DataFrame, follows: DataFrame, topic: str | None = DEFAULT_TOPIC) -> DataFrame:
    """Friends' reposts of accounts that their viewer neither is nor follows:
    ``viewer_id, original_id, author_id, friend_id, created_at``."""
    known = repost_signals(records, topic).select(*ALERT_GROUP, "friend_id", "created_at").dropna()
    followed = latest_listing_edges(follows).withColumnRenamed("friend_id", "author_id")
    return known.where("author_id <> viewer_id").join(followed, ["viewer_id", "author_id"], "left_anti")


def signals_with_alerts(signals: DataFrame, friends: int = 3, within: int = DAY) -> DataFrame:
    """Each friend's earliest repost of an original, with the alert it belongs
    to: ``alerted_at``, when ``friends`` friends had reposted the original at
    most ``within`` seconds apart for the first time, and their ``friend_ids``.

    The result can take part again together with later records, which correct
    an alert instead of repeating it.
    """
    first = signals.groupBy(*ALERT_GROUP, "friend_id").agg(F.min("created_at").alias("created_at"))
    group = Window.partitionBy(*ALERT_GROUP)
    recent = group.orderBy(F.unix_micros("created_at")).rangeBetween(-within * 1_000_000, Window.currentRow)
    met = F.when(F.size("recent") >= friends, F.struct("created_at", F.array_sort("recent").alias("friend_ids")))
    return (first.withColumn("recent", F.collect_list("friend_id").over(recent))
            .withColumn("alert", F.min(met).over(group))
            .select(*ALERT_GROUP, "friend_id", "created_at", F.col("alert.created_at").alias("alerted_at"),
                    "alert.friend_ids"))


def repost_alerts(signals: DataFrame) -> DataFrame:
    """One row per alert of :func:`signals_with_alerts`."""
    return (signals.where("alerted_at is not null").groupBy(*ALERT_GROUP)
            .agg(F.first("alerted_at").alias("alerted_at"), F.first("friend_ids").alias("friend_ids")))
