"""Friend lists and the follow graph: who a viewer follows now, how lists
change, degrees, mutual follows, friends of friends, PageRank, components
and communities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reshare.operators.graph import (follow_edges, graph_nodes, label_propagation,
                                     latest_listing, latest_listing_edges, pagerank,
                                     weak_components)


def friend_ids(follows: DataFrame, viewer_id: int) -> DataFrame:
    """Distinct friends in the viewer's latest listing; the filter on the
    viewer reaches the Parquet scan."""
    mine = follows.where(F.col("viewer_id") == F.lit(viewer_id))
    return latest_listing_edges(mine).select("friend_id")


def follow_state(follows: DataFrame, changes: DataFrame) -> DataFrame:
    """The decided state of every (viewer, account) pair: ``followed``,
    ``since`` and the deciding ``event_id`` (null when the listing decides).

    Per viewer the start is the distinct friends of the latest listing (time
    L); viewers never listed start empty.  For a pair, the event after L
    with the greatest ``(changed_at, event_id)`` decides; pairs without such
    events keep their listing state, dated L.
    """
    listed = (latest_listing(follows)
              .select("viewer_id", "friend_id", "listed_at").distinct())
    list_time = follows.groupBy("viewer_id").agg(F.max("listed_at").alias("list_time"))
    events = (changes.dropDuplicates(["event_id"])
              .join(list_time, "viewer_id", "left")
              .where(F.col("list_time").isNull() | (F.col("changed_at") > F.col("list_time"))))
    decided = (events.groupBy("viewer_id", F.col("target_id").alias("friend_id"))
               .agg(F.max_by(F.struct("action", "changed_at", "event_id"),
                             F.struct("changed_at", "event_id")).alias("last")))
    merged = listed.join(decided, ["viewer_id", "friend_id"], "full")
    followed = F.when(F.col("last").isNotNull(), F.col("last.action") == "follow").otherwise(
        F.lit(True))
    return merged.select("viewer_id", "friend_id", followed.alias("followed"),
                         F.coalesce(F.col("last.changed_at"), F.col("listed_at")).alias("since"),
                         F.col("last.event_id").alias("event_id"))


def current_follows(follows: DataFrame, changes: DataFrame) -> DataFrame:
    """Each viewer's latest listing brought up to date by later follow and
    unfollow events: one row per followed pair."""
    return (follow_state(follows, changes).where(F.col("followed"))
            .select("viewer_id", "friend_id", "since"))


def follower_counts(follows: DataFrame) -> DataFrame:
    """In- and out-degree of every node of the latest-listing graph."""
    edges = follow_edges(follows)
    degrees = (edges.select(F.col("dst").alias("account_id"), F.lit(1).alias("i"), F.lit(0).alias("o"))
               .union(edges.select(F.col("src").alias("account_id"), F.lit(0), F.lit(1))))
    return (degrees.groupBy("account_id")
            .agg(F.sum("i").cast("bigint").alias("followers"),
                 F.sum("o").cast("bigint").alias("following")))


def mutual_follows(follows: DataFrame) -> DataFrame:
    """Pairs of accounts with edges both ways, smaller id first."""
    edges = follow_edges(follows)
    back = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    both = edges.join(back, ["src", "dst"], "left_semi").where(F.col("src") < F.col("dst"))
    return both.select(F.col("src").alias("account_a"), F.col("dst").alias("account_b"))


def friends_of_friends(follows: DataFrame) -> DataFrame:
    """Accounts two hops from a viewer that the viewer does not follow,
    scored by how many of the viewer's friends follow them.

    The two-hop join is keyed on the middle account; a much-followed friend
    is split across tasks by the adaptive skew-join handling.
    """
    edges = follow_edges(follows)
    first = edges.select(F.col("src").alias("viewer_id"), F.col("dst").alias("mid"))
    second = edges.select(F.col("src").alias("mid"), F.col("dst").alias("candidate_id"))
    paths = (first.join(second, "mid")
             .where(F.col("viewer_id") != F.col("candidate_id")))
    direct = edges.select(F.col("src").alias("viewer_id"), F.col("dst").alias("candidate_id"))
    scored = (paths.groupBy("viewer_id", "candidate_id")
              .agg(F.count(F.lit(1)).alias("mutual_friends")))
    return scored.join(direct, ["viewer_id", "candidate_id"], "left_anti")


def follow_graph_pagerank(follows: DataFrame, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """PageRank of every account in the latest-listing graph."""
    ranks = pagerank(follow_edges(follows), damping=damping, tol=tol)
    return ranks.select(F.col("node").alias("account_id"), "score")


def personalized_pagerank(follows: DataFrame, viewer_id: int, damping: float = 0.85,
                          tol: float = 1e-10) -> DataFrame:
    """Scores of a walk that restarts at the viewer; nodes it reaches."""
    ranks = pagerank(follow_edges(follows), damping=damping, source=viewer_id, tol=tol)
    return ranks.where(F.col("score") > 0).select(F.col("node").alias("account_id"), "score")


def follow_graph_components(follows: DataFrame) -> DataFrame:
    """Weakly connected components, named by their smallest account id."""
    comps = weak_components(follow_edges(follows))
    return comps.select(F.col("node").alias("account_id"), F.col("component").alias("component_id"))


def follow_communities(follows: DataFrame) -> DataFrame:
    """Communities of the mutual-follow graph by label propagation; accounts
    without a mutual follow form their own community."""
    edges = follow_edges(follows)
    mutual = mutual_follows(follows)
    undirected = (mutual.select(F.col("account_a").alias("src"), F.col("account_b").alias("dst"))
                  .union(mutual.select(F.col("account_b").alias("src"),
                                       F.col("account_a").alias("dst"))))
    labels = label_propagation(undirected)
    nodes = graph_nodes(edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return (nodes.join(labels, "node", "left")
            .select(F.col("node").alias("account_id"),
                    F.coalesce("label", "node").alias("community_id"))
            .join(sizes.withColumnRenamed("label", "community_id"), "community_id", "left")
            .select("account_id", "community_id",
                    F.coalesce("size", F.lit(1)).cast("bigint").alias("community_size")))


def friend_list_changes(follows: DataFrame) -> DataFrame:
    """Friends gained or lost between each listing and the viewer's previous
    one."""
    members = follows.select("viewer_id", "listed_at", "friend_id").distinct()
    times = follows.select("viewer_id", "listed_at").distinct()
    pairs = (times.withColumn("prev_at", F.lag("listed_at").over(
        Window.partitionBy("viewer_id").orderBy("listed_at")))
        .where(F.col("prev_at").isNotNull()))
    now = members.join(pairs, ["viewer_id", "listed_at"])
    before = (members.withColumnRenamed("listed_at", "prev_at")
              .join(pairs, ["viewer_id", "prev_at"]))
    key = ["viewer_id", "listed_at", "prev_at", "friend_id"]
    added = now.join(before, key, "left_anti").withColumn("change", F.lit("added"))
    removed = before.join(now, key, "left_anti").withColumn("change", F.lit("removed"))
    return (added.select("viewer_id", "listed_at", "friend_id", "change")
            .union(removed.select("viewer_id", "listed_at", "friend_id", "change")))


# DuckDB reference SQL over the ``follows`` and ``follow_changes`` views.
_EDGES_CTE = """
WITH latest AS (SELECT viewer_id, max(listed_at) AS t FROM follows GROUP BY viewer_id),
e AS (SELECT DISTINCT f.viewer_id AS src, f.friend_id AS dst
      FROM follows f JOIN latest l ON f.viewer_id = l.viewer_id AND f.listed_at = l.t
      WHERE f.viewer_id <> f.friend_id)
"""

# Friends of the smallest viewer id in its latest listing.
FRIEND_IDS_SQL = """
WITH v AS (SELECT min(viewer_id) AS viewer_id FROM follows),
l AS (SELECT max(listed_at) AS t FROM follows WHERE viewer_id = (SELECT viewer_id FROM v))
SELECT DISTINCT friend_id FROM follows
WHERE viewer_id = (SELECT viewer_id FROM v) AND listed_at = (SELECT t FROM l)
"""

FOLLOWER_COUNTS_SQL = _EDGES_CTE + """,
n AS (SELECT src AS node FROM e UNION SELECT dst FROM e)
SELECT n.node AS account_id, coalesce(i.c, 0) AS followers, coalesce(o.c, 0) AS following
FROM n LEFT JOIN (SELECT dst, count(*) AS c FROM e GROUP BY dst) i ON i.dst = n.node
       LEFT JOIN (SELECT src, count(*) AS c FROM e GROUP BY src) o ON o.src = n.node
"""

MUTUAL_FOLLOWS_SQL = _EDGES_CTE + """
SELECT a.src AS account_a, a.dst AS account_b
FROM e a JOIN e b ON a.src = b.dst AND a.dst = b.src WHERE a.src < a.dst
"""

FRIENDS_OF_FRIENDS_SQL = _EDGES_CTE + """
SELECT a.src AS viewer_id, b.dst AS candidate_id, count(*) AS mutual_friends
FROM e a JOIN e b ON a.dst = b.src
WHERE b.dst <> a.src
  AND NOT EXISTS (SELECT 1 FROM e c WHERE c.src = a.src AND c.dst = b.dst)
GROUP BY a.src, b.dst
"""

FRIEND_LIST_CHANGES_SQL = """
WITH m AS (SELECT DISTINCT viewer_id, listed_at, friend_id FROM follows),
p AS (SELECT viewer_id, listed_at,
             lag(listed_at) OVER (PARTITION BY viewer_id ORDER BY listed_at) AS prev
      FROM (SELECT DISTINCT viewer_id, listed_at FROM follows) AS t)
SELECT p.viewer_id, timezone('UTC', p.listed_at) AS listed_at, m.friend_id, 'added' AS change
FROM p JOIN m ON m.viewer_id = p.viewer_id AND m.listed_at = p.listed_at
WHERE p.prev IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM m o WHERE o.viewer_id = p.viewer_id AND o.listed_at = p.prev
                      AND o.friend_id = m.friend_id)
UNION ALL
SELECT p.viewer_id, timezone('UTC', p.listed_at) AS listed_at, m.friend_id, 'removed' AS change
FROM p JOIN m ON m.viewer_id = p.viewer_id AND m.listed_at = p.prev
WHERE NOT EXISTS (
  SELECT 1 FROM m o WHERE o.viewer_id = p.viewer_id AND o.listed_at = p.listed_at
                      AND o.friend_id = m.friend_id)
"""

CURRENT_FOLLOWS_SQL = """
WITH lt AS (SELECT viewer_id, max(listed_at) AS t FROM follows GROUP BY viewer_id),
listed AS (SELECT DISTINCT f.viewer_id, f.friend_id, l.t
           FROM follows f JOIN lt l ON f.viewer_id = l.viewer_id AND f.listed_at = l.t),
ev AS (SELECT DISTINCT event_id, viewer_id, target_id, action, changed_at FROM follow_changes),
later AS (SELECT ev.* FROM ev LEFT JOIN lt ON ev.viewer_id = lt.viewer_id
          WHERE lt.t IS NULL OR ev.changed_at > lt.t),
last AS (SELECT viewer_id, target_id AS friend_id, action, changed_at FROM later
         QUALIFY row_number() OVER (PARTITION BY viewer_id, target_id
                                    ORDER BY changed_at DESC, event_id DESC) = 1)
SELECT coalesce(l.viewer_id, s.viewer_id) AS viewer_id,
       coalesce(l.friend_id, s.friend_id) AS friend_id,
       timezone('UTC', coalesce(l.changed_at, s.t)) AS since
FROM listed s FULL JOIN last l ON s.viewer_id = l.viewer_id AND s.friend_id = l.friend_id
WHERE l.action IS NULL OR l.action = 'follow'
"""
