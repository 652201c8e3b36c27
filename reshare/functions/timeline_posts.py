"""Posts inside timeline exports (``user_id, viewer_id, fetched_at, posts``).

A *timeline post* is a non-null element of ``posts`` that is one JSON
object with an integer ``id``; other elements are skipped.  A repeated
export row is an exact copy; instead of shuffling whole rows with their
post arrays, rows are told apart by a fingerprint of the array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reshare.functions.posts import PARSE_OPTIONS, edge_char

TIMELINE_ROW = ["user_id", "viewer_id", "fetched_at"]


def posts_fingerprint(posts: Column | str = "posts") -> Column:
    """A fingerprint of a posts array: null flag, size and two hashes."""
    p = F.col(posts) if isinstance(posts, str) else posts
    return F.struct(p.isNull().alias("null"), F.size(p).alias("n"),
                    F.xxhash64(p).alias("h1"), F.hash(p).alias("h2"))


def exploded_posts(timelines: DataFrame, distinct_rows: bool = True,
                   print_col: str | None = None) -> DataFrame:
    """One row per non-null element: the row columns, ``row_print`` (the
    row's fingerprint), ``position`` (0-based index) and ``post`` (text).

    With ``distinct_rows``, exact copies of an export row give their
    elements once.  ``print_col`` names a column that already holds the
    fingerprint; rows dealt out by it then need no further shuffle to be
    grouped by ``row_print``.
    """
    row_print = F.col(print_col) if print_col else posts_fingerprint("posts")
    out = (timelines.select(*TIMELINE_ROW, row_print.alias("row_print"),
                            F.posexplode("posts").alias("position", "post"))
           .where(F.col("post").isNotNull()))
    if distinct_rows:
        out = out.dropDuplicates(TIMELINE_ROW + ["row_print", "position"])
    return out.withColumn("position", F.col("position").cast("int"))


# The fields the timeline jobs read, as a from_json schema of small variants.
TIMELINE_POST_SCHEMA = ("id VARIANT, created_at VARIANT, retweet_count VARIANT, "
                        "favorite_count VARIANT, retweeted_status VARIANT, "
                        "__unparsed_record__ STRING")


def _bigint(v: Column) -> Column:
    return F.when(F.schema_of_variant(v) == "BIGINT", F.try_variant_get(v, "$", "bigint"))


def parsed_timeline_posts(timelines: DataFrame, distinct_rows: bool = True,
                          print_col: str | None = None) -> DataFrame:
    """Timeline posts with ``post_id`` and the fields the timeline jobs read:
    ``created_at_text``, ``is_repost`` (``retweeted_status`` present and not
    null), ``author_id`` (integer ``retweeted_status.user.id``) and the
    post's own ``retweet_count`` and ``favorite_count``.

    Each element is parsed once with a schema of only those fields; elements
    that are not one JSON object, or have no integer id, are skipped.
    ``distinct_rows`` and ``print_col`` are those of :func:`exploded_posts`."""
    post = F.col("post")
    looks_like_object = (edge_char(post, True) == "{") & (edge_char(post, False) == "}")
    staged = exploded_posts(timelines, distinct_rows, print_col).select(
        "*", F.inline(F.array(F.struct(
            F.when(looks_like_object, F.from_json(post, TIMELINE_POST_SCHEMA, PARSE_OPTIONS))
            .alias("p")))))
    p, rs = F.col("p"), F.col("p.retweeted_status")
    parsed = p.isNotNull() & p["__unparsed_record__"].isNull()
    return (staged.where(parsed)
            .select(*TIMELINE_ROW, "row_print", "position", "post",
                    _bigint(p["id"]).alias("post_id"),
                    F.try_variant_get(p["created_at"], "$", "string").alias("created_at_text"),
                    F.coalesce(rs.isNotNull() & ~F.is_variant_null(rs), F.lit(False))
                    .alias("is_repost"),
                    _bigint(F.variant_get(rs, "$.user.id", "variant")).alias("author_id"),
                    _bigint(p["retweet_count"]).alias("retweet_count"),
                    _bigint(p["favorite_count"]).alias("favorite_count"))
            .where(F.col("post_id").isNotNull()))


def distinct_rows(timelines: DataFrame) -> DataFrame:
    """Export rows with exact copies removed, carrying the fingerprint and
    narrow per-row facts instead of the array: ``failed`` (posts null),
    ``elements`` (non-null elements)."""
    return (timelines.select(*TIMELINE_ROW, posts_fingerprint("posts").alias("row_print"),
                             F.col("posts").isNull().alias("failed"),
                             F.coalesce(F.size(F.filter("posts", lambda x: x.isNotNull())),
                                        F.lit(0)).alias("elements"))
            .dropDuplicates(TIMELINE_ROW + ["row_print"]))


def newest_fetches(timelines: DataFrame) -> DataFrame:
    """The rows of each viewer's latest fetch of each friend.  Every task drops
    older fetches before the shuffle, so their posts never cross it."""
    newest = Window.partitionBy("viewer_id", "user_id").orderBy(F.col("fetched_at").desc())
    return (timelines.select(*TIMELINE_ROW, "posts").withColumn("age", F.rank().over(newest))
            .where("age = 1").drop("age"))
