"""Learning from the harvest: which suggested authors a viewer will follow,
and vectors for viewers and authors.

Both build their training data with the same joins and aggregates as the
ranking jobs and train with Spark ML, so features and fitting run
distributed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reshare.functions.records import DEFAULT_TOPIC
from reshare.operators.graph import follow_edges
from reshare.operators.ranking import with_position
from reshare.plans.viewers import VIEWER_CANDIDATE_KEY, viewer_candidates
from reshare.session import shared_dir

DEFAULT_CUTOFF = "2026-11-15T00:00:00Z"

FEATURES = ["reposts", "distinct_friends", "log_max_retweet", "log_max_favourite", "days_since_last",
            "flagged_following", "flagged_not_following",
            "author_viewers", "author_reposts", "share_of_viewer", "friends_following_author",
            "author_follows_viewer", "changed_before"]


def pair_features(records: DataFrame, follows: DataFrame, changes: DataFrame,
                  cutoff: str = DEFAULT_CUTOFF, topic: str | None = DEFAULT_TOPIC) -> DataFrame:
    """One row per suggested (viewer, author) pair seen before ``cutoff``,
    with features from records, friend lists and earlier follow events."""
    cut = F.lit(cutoff).cast("timestamp")
    cands = viewer_candidates(records.where(F.col("timestamp") < cut), follows, topic)
    pairs = (cands.groupBy("viewer_id", "author_id")
             .agg(F.count_distinct(F.struct(*VIEWER_CANDIDATE_KEY)).alias("reposts"),
                  F.count_distinct("friend_id").alias("distinct_friends"),
                  F.log1p(F.greatest(F.max("retweet_count"), F.lit(0))).alias("log_max_retweet"),
                  F.log1p(F.greatest(F.max("favorite_count"), F.lit(0))).alias("log_max_favourite"),
                  ((F.unix_timestamp(cut) - F.unix_timestamp(F.max("timestamp"))) / 86400.0)
                  .alias("days_since_last"),
                  F.count(F.when(F.col("author_following"), 1)).alias("flagged_following"),
                  F.count(F.when(~F.col("author_following"), 1)).alias("flagged_not_following")))
    per_author = pairs.groupBy("author_id").agg(F.count(F.lit(1)).alias("author_viewers"),
                                                F.sum("reposts").alias("author_reposts"))
    per_viewer = pairs.groupBy("viewer_id").agg(F.sum("reposts").alias("_viewer_reposts"))
    edges = follow_edges(follows)
    via_friends = (edges.select(F.col("src").alias("viewer_id"), F.col("dst").alias("mid"))
                   .join(edges.select(F.col("src").alias("mid"), F.col("dst").alias("author_id")),
                         "mid")
                   .join(pairs.select("viewer_id", "author_id"), ["viewer_id", "author_id"],
                         "left_semi")
                   .groupBy("viewer_id", "author_id")
                   .agg(F.count(F.lit(1)).alias("friends_following_author")))
    back = edges.select(F.col("dst").alias("viewer_id"), F.col("src").alias("author_id"),
                        F.lit(1.0).alias("author_follows_viewer"))
    earlier = (changes.where(F.col("changed_at") < cut)
               .select("viewer_id", F.col("target_id").alias("author_id"))
               .distinct().withColumn("changed_before", F.lit(1.0)))
    return (pairs.join(per_author, "author_id").join(per_viewer, "viewer_id")
            .join(via_friends, ["viewer_id", "author_id"], "left")
            .join(back, ["viewer_id", "author_id"], "left")
            .join(earlier, ["viewer_id", "author_id"], "left")
            .withColumn("share_of_viewer", F.col("reposts") / F.col("_viewer_reposts"))
            .fillna(0, ["friends_following_author", "author_follows_viewer", "changed_before",
                        "log_max_retweet", "log_max_favourite"])
            .drop("_viewer_reposts"))


def follow_labels(pairs: DataFrame, changes: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """``label`` 1.0 when the viewer followed the author at or after the
    cutoff."""
    later = (changes.where((F.col("changed_at") >= F.lit(cutoff).cast("timestamp"))
                           & (F.col("action") == "follow"))
             .select("viewer_id", F.col("target_id").alias("author_id")).distinct()
             .withColumn("label", F.lit(1.0)))
    return pairs.join(later, ["viewer_id", "author_id"], "left").fillna(0.0, ["label"])


def held_out(df: DataFrame) -> F.Column:
    """The evaluation split: viewers whose id is a multiple of five."""
    return F.pmod(F.col("viewer_id"), F.lit(5)) == 0


def train_follow_model(train: DataFrame) -> PipelineModel:
    """Logistic regression on log-scaled, standardised features; a linear
    model stays stable when few follows are observed."""
    logged = [f"log_{c}" for c in FEATURES]
    steps = [SQLTransformer(statement="SELECT *, " + ", ".join(
                 f"ln(1 + greatest(coalesce({c}, 0), 0)) AS log_{c}" for c in FEATURES)
                 + " FROM __THIS__"),
             VectorAssembler(inputCols=logged, outputCol="raw_features", handleInvalid="keep"),
             StandardScaler(inputCol="raw_features", outputCol="features", withMean=True),
             LogisticRegression(labelCol="label", featuresCol="features", regParam=0.05,
                                elasticNetParam=0.0, maxIter=100)]
    return Pipeline(stages=steps).fit(train)


def follow_prediction(records: DataFrame, follows: DataFrame, changes: DataFrame,
                      cutoff: str = DEFAULT_CUTOFF, model_path: str | None = None,
                      topic: str | None = DEFAULT_TOPIC) -> DataFrame:
    """Scores for held-out viewers' suggested authors: the probability that
    the viewer follows the author after the cutoff.  Without pairs to learn
    from there are no scores."""
    labelled = follow_labels(pair_features(records, follows, changes, cutoff, topic), changes,
                             cutoff).cache()
    known = labelled.where(~held_out(labelled))
    if known.isEmpty():
        return labelled.limit(0).select("viewer_id", "author_id", F.lit(0.0).alias("probability"))
    model = train_follow_model(known)
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(labelled.where(held_out(labelled)))
    return scored.select("viewer_id", "author_id",
                         vector_to_array("probability")[1].alias("probability"))


def author_embeddings(records: DataFrame, follows: DataFrame, rank: int = 16,
                      topic: str | None = DEFAULT_TOPIC, seed: int = 7) -> DataFrame:
    """Vectors for viewers and authors from implicit repost feedback (ALS).

    Account ids are 64-bit, so each side is first numbered densely with a
    distributed position; ALS then factors the (viewer, author, reposts)
    matrix.  The pairs are saved before that, so the records are parsed once.
    Returns ``entity`` ('viewer' or 'author'), ``account_id`` and ``vector``.
    """
    cands = viewer_candidates(records, follows, topic)
    shared_dir(records.sparkSession)
    pairs = (cands.groupBy("viewer_id", "author_id")
             .agg(F.count_distinct(F.struct(*VIEWER_CANDIDATE_KEY)).alias("reposts")).checkpoint())
    viewers = with_position(pairs.select("viewer_id").distinct(), [F.col("viewer_id")], "v")
    authors = with_position(pairs.select("author_id").distinct(), [F.col("author_id")], "a")
    ratings = (pairs.join(viewers, "viewer_id").join(authors, "author_id")
               .select("v", "a", F.col("reposts").cast("float").alias("r")))
    if ratings.isEmpty():
        return ratings.select(F.lit("").alias("entity"), F.lit(0).cast("bigint").alias("account_id"),
                              F.array(F.lit(0.0).cast("float")).alias("vector"))
    als = ALS(userCol="v", itemCol="a", ratingCol="r", implicitPrefs=True, rank=rank,
              maxIter=10, regParam=0.05, seed=seed, coldStartStrategy="drop")
    model = als.fit(ratings)
    v_vec = model.userFactors.join(viewers, F.col("id") == F.col("v")).select(
        F.lit("viewer").alias("entity"), F.col("viewer_id").alias("account_id"),
        F.col("features").alias("vector"))
    a_vec = model.itemFactors.join(authors, F.col("id") == F.col("a")).select(
        F.lit("author").alias("entity"), F.col("author_id").alias("account_id"),
        F.col("features").alias("vector"))
    return v_vec.union(a_vec)
