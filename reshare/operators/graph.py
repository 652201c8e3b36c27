"""Follow-graph operators on DataFrames of edges ``(src, dst)``.

The graph of the latest friend lists has an edge V → F for each distinct
friend F in viewer V's latest listing (largest ``listed_at``), self edges
left out.  Iterative algorithms (PageRank, components, label propagation)
keep their per-node state as a DataFrame and save it as a table in the shared
folder after every iteration, so lineage stays one iteration long and a lost
executor recomputes at most one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reshare.session import fresh_dir

CHECK_EVERY = 5  # iterations between convergence checks


def listings(follows: DataFrame) -> DataFrame:
    """One row per listing: ``viewer_id, listed_at``."""
    return follows.select("viewer_id", "listed_at").distinct()


def latest_listing(follows: DataFrame) -> DataFrame:
    """Rows of each viewer's latest listing (``viewer_id, friend_id, listed_at``)."""
    latest = follows.groupBy("viewer_id").agg(F.max("listed_at").alias("listed_at"))
    return follows.join(latest, ["viewer_id", "listed_at"], "left_semi")


def latest_listing_edges(follows: DataFrame) -> DataFrame:
    """Distinct ``viewer_id, friend_id`` of each viewer's latest listing."""
    return latest_listing(follows).select("viewer_id", "friend_id").distinct()


def follow_edges(follows: DataFrame) -> DataFrame:
    """Edges ``src → dst`` of the latest-listing graph, without self edges."""
    return (latest_listing_edges(follows)
            .where(F.col("viewer_id") != F.col("friend_id"))
            .select(F.col("viewer_id").alias("src"), F.col("friend_id").alias("dst")))


def graph_nodes(edges: DataFrame) -> DataFrame:
    """The ids on the edges, once each, as ``node``."""
    return (edges.select(F.col("src").alias("node"))
            .union(edges.select(F.col("dst").alias("node"))).distinct())


def _materialise(df: DataFrame) -> DataFrame:
    """The rows, saved in the shared folder and read again.

    A saved table has a true size.  A checkpoint would keep the size that was
    estimated for its rows; every join multiplies the estimates of its sides,
    so after some iterations the driver would be busy with these numbers alone.
    """
    path = fresh_dir(df.sparkSession, "graph")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def pagerank(edges: DataFrame, damping: float = 0.85, source: int | None = None,
             tol: float = 1e-9, max_iter: int = 300) -> DataFrame:
    """Stationary PageRank scores ``node, score`` summing to 1.

    Without ``source``, teleports and the mass of nodes without out-edges
    spread evenly over all nodes.  With ``source``, both go to that node
    (personalized PageRank), and only nodes reached from it are kept.  A graph
    without edges gives no rows.

    PageRank saves its scores every iteration; a personalized step reads the
    previous scores only once, so a few steps are chained between
    saved states.  At each check the L1 change since the previous saved state
    is measured and the loop stops once it is below ``tol``.
    """
    spark = edges.sparkSession
    edges = _materialise(edges.select("src", "dst"))
    if edges.isEmpty():
        return edges.select(F.col("src").alias("node"), F.lit(0.0).alias("score"))
    out_deg = _materialise(edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg")))
    weighted = _materialise(edges.join(out_deg, "src")
                            .select("src", "dst", (1.0 / F.col("deg")).alias("w")))
    if source is None:
        nodes = _materialise(graph_nodes(edges))
        n = nodes.count()
        ranks = _materialise(nodes.select("node", F.lit(1.0 / n).alias("score")))
    else:
        home = spark.range(1).select(F.lit(source).cast("bigint").alias("node"))
        ranks = _materialise(home.select("node", F.lit(1.0).alias("score")))
    prev = ranks
    for i in range(1, max_iter + 1):
        if source is None:
            flow = (ranks.join(weighted, ranks.node == weighted.src)
                    .select(F.col("dst").alias("node"),
                            (F.col("score") * F.col("w")).alias("score")))
            stuck = ranks.join(out_deg, ranks.node == out_deg.src, "left_anti")
            spill = stuck.select(F.coalesce(F.sum("score"), F.lit(0.0))).scalar()
            inflow = flow.groupBy("node").agg(F.sum("score").alias("inflow"))
            base = F.lit((1.0 - damping) / n) + F.lit(damping / n) * spill
            new = (nodes.join(inflow, "node", "left")
                   .select("node", (base + damping * F.coalesce("inflow", F.lit(0.0)))
                           .alias("score")))
        else:
            # One pass over the scores: each node sends its share along its
            # out-edges, or all of it home when it has none, and keeps a zero
            # row so it stays in the state.
            walked = ranks.join(weighted, ranks.node == weighted.src, "left")
            home = F.lit(source).cast("bigint")
            moved = walked.select(F.inline(F.array(
                F.struct(F.coalesce(F.col("dst"), home).alias("node"),
                         (damping * F.col("score") * F.coalesce(F.col("w"), F.lit(1.0)))
                         .alias("score")),
                F.struct(F.col("node").alias("node"), F.lit(0.0).alias("score")))))
            jump = spark.range(1).select(home.alias("node"), F.lit(1.0 - damping).alias("score"))
            new = moved.unionByName(jump).groupBy("node").agg(F.sum("score").alias("score"))
        if source is not None and i % CHECK_EVERY and i < max_iter:
            # Personalized steps read the previous scores once, so a few can
            # be chained before the next saved state.
            ranks = new
            continue
        ranks = _materialise(new)
        if i % CHECK_EVERY and i < max_iter:
            prev = ranks
            continue
        # The change since the last saved state (one step for PageRank, a
        # few for personalized PageRank, which only overstates the change).
        delta = (ranks.join(prev.withColumnRenamed("score", "old"), "node", "full")
                 .select(F.sum(F.abs(F.coalesce("score", F.lit(0.0))
                                     - F.coalesce("old", F.lit(0.0))))).first()[0])
        if delta is None or delta < tol:
            return ranks
        prev = ranks
    raise RuntimeError(f"PageRank still changes by {delta} after {max_iter} rounds")


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and order-free hash of the edges, to see whether a step changed them."""
    return tuple(edges.select(F.count("*"), F.bit_xor(F.xxhash64("src", "dst"))).first())


def weak_components(edges: DataFrame) -> DataFrame:
    """``node, component`` where component is the smallest id connected to
    the node, ignoring direction.

    Alternates two steps until the edges stay as they are.  The large star
    links each node's larger neighbours to the smallest node it knows, the
    small star does the same for its smaller neighbours and itself.  The edges
    end as one star per component.  The number of rounds grows with the
    logarithm of the component's size, also on long chains.
    """
    edges = _materialise(edges.select("src", "dst").distinct())
    stars = _materialise(edges.where("src <> dst")
                         .select(F.greatest("src", "dst").alias("src"),
                                 F.least("src", "dst").alias("dst")).distinct())
    before, now = None, _fingerprint(stars)
    while now != before:
        both = stars.union(stars.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        lowest = both.groupBy("src").agg(F.min("dst").alias("low"))
        large = (both.join(lowest, "src").where("dst > src")
                 .select(F.col("dst").alias("src"), F.least("src", "low").alias("dst")).distinct())
        lowest = large.groupBy("src").agg(F.min("dst").alias("low"))
        small = (large.join(lowest, "src")
                 .select(F.inline(F.array(F.struct(F.col("src"), F.col("low").alias("dst")),
                                          F.struct(F.col("dst").alias("src"), F.col("low").alias("dst")))))
                 .where("src <> dst").distinct())
        stars = _materialise(small)
        before, now = now, _fingerprint(stars)
    return (graph_nodes(edges).join(stars.withColumnRenamed("src", "node"), "node", "left")
            .select("node", F.coalesce("dst", "node").alias("component")))


def label_propagation(edges: DataFrame, free_rounds: int = 10) -> DataFrame:
    """Community labels by label propagation over undirected ``edges``, given
    in both directions: a node takes the label most common among its
    neighbours, and keeps its own where that is as common.

    In the first rounds all nodes change at once, which is fast but can go
    back and forth.  After that, of neighbours that want to change only the
    first in a random order does, so each round raises the number of edges
    whose ends agree.  It ends when no node wants to change.
    """
    edges = _materialise(edges.select("src", "dst"))
    labels = _materialise(graph_nodes(edges).select("node", F.col("node").alias("label")))
    number = 0
    while True:
        own = labels.select("node", F.col("label").alias("own"))
        votes = (edges.join(labels, edges.src == labels.node)
                 .groupBy(F.col("dst").alias("node"), "label").agg(F.count(F.lit(1)).alias("votes")))
        wanted = _materialise(
            votes.join(own, "node").groupBy("node")
            .agg(F.min(F.struct((-F.col("votes")).alias("votes"), "label")).alias("best"),
                 F.sum(F.when(F.col("label") == F.col("own"), F.col("votes")).otherwise(0)).alias("kept"))
            .where(-F.col("best.votes") > F.col("kept")).select("node", F.col("best.label").alias("new")))
        if wanted.isEmpty():
            return labels
        if number >= free_rounds:
            def turn(node: str) -> F.Column:
                return F.struct(F.xxhash64(node, F.lit(number)).alias("order"), F.col(node).alias("node"))

            later = (edges.join(wanted.select(F.col("node").alias("src")), "src")
                     .join(wanted.select(F.col("node").alias("dst")), "dst")
                     .where(turn("src") < turn("dst")).select(F.col("dst").alias("node")))
            wanted = wanted.join(later, "node", "left_anti")
        labels = _materialise(labels.join(wanted, "node", "left")
                              .select("node", F.coalesce("new", "label").alias("label")))
        number += 1
