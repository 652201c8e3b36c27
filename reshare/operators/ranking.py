"""Ordering operators: global positions, top-k and top-k per group.

``with_position`` numbers every row of a totally ordered DataFrame without
moving all rows into one task: the sort range-partitions the rows, each
partition counts its rows, and a running sum of those counts (one row per
partition, so bounded by the partition count) gives each partition its
starting position.  The sorted rows are checkpointed first, which also cuts
the lineage of the aggregate that produced them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reshare.session import shared_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based ``name`` column following ``order``.

    ``order`` must be a total order over the rows (break ties on a key);
    otherwise tied rows get an arbitrary but distinct order.
    """
    shared_dir(df.sparkSession)
    # Materialise the sorted rows once in the shared checkpoint folder, so the
    # per-partition counts and the numbering read the very same partitions.
    ordered = (df.orderBy(*order).checkpoint(eager=True)
               .withColumn("_mid", F.monotonically_increasing_id())
               .withColumn("_part", F.shiftright(F.col("_mid"), _ROW_BITS)))
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_start"))
    row_in_part = F.col("_mid") - F.shiftleft(F.col("_part"), _ROW_BITS)
    out = (ordered.join(F.broadcast(starts), "_part")
           .withColumn(name, (F.coalesce(F.col("_start"), F.lit(0)) + row_in_part + 1).cast("int"))
           .drop("_mid", "_part", "_start"))
    return out


def top_n(df: DataFrame, order: list[Column], n: int, name: str = "position") -> DataFrame:
    """The first ``n`` rows by ``order`` with their 1-based position.

    Each task keeps only its own first ``n`` rows before the merge, so at
    most ``n`` rows per task cross the network.
    """
    head = df.orderBy(*order).limit(n)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_per_group(df: DataFrame, group: list[str], order: list[Column], n: int | None,
                    name: str = "position") -> DataFrame:
    """Rows numbered 1, 2, ... within each group by ``order``; with ``n``, only
    the first ``n`` of each group.  Spark plans a per-group limit below the
    shuffle when ``n`` is small, so each task pre-trims its groups."""
    w = Window.partitionBy(*group).orderBy(*order)
    out = df.withColumn(name, F.row_number().over(w).cast("int"))
    if n is not None:
        out = out.where(F.col(name) <= n)
    return out
