"""Mixing the documents of several sources to target weights.

Every source gets a word budget.  A budget of more than the source's own size
first takes the whole source in complete epochs; the rest is a fraction of one
epoch, filled by weighted sampling without replacement after Efraimidis and
Spirakis: documents are ordered by exponential keys divided by their quality
weight and taken until the budget is used up.

No source is sorted in one task.  The keys are cut into blocks, the blocks are
summed, and only the documents of the one block where a source's budget runs
out are put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reshare.llm.columns import all_columns, column
from reshare.operators.ranking import with_position
from reshare.session import shared_dir

WORD = r"[^\x20\x09-\x0D]+"
BLOCKS = 1 << 16


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def text_quality(text: Column) -> Column:
    """A weight from 0.1 to 1: the share of characters that are letters or
    spaces, so that prose is sampled before tables and markup."""
    odd = F.length(F.regexp_replace(text, r"[\p{L} ]+", ""))
    return F.coalesce(1 - 0.9 * odd / F.greatest(F.length(text), F.lit(1)), F.lit(0.1))


def cycled_weights(sources: DataFrame, weights: list[float]) -> DataFrame:
    """``sources`` plus ``weight``: ``weights`` in turn, by the code points of
    ``source``, null last."""
    numbered = with_position(sources, [F.col("source").asc_nulls_last()], "place")
    return numbered.withColumn(
        "weight", F.element_at(F.lit(weights), (F.col("place") - 1) % len(weights) + 1)).drop("place")


def fill_targets(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """``sources`` (``size``, ``weight``) plus ``target``: shares of ``total``
    by weight, where no source gets more than ``max_epochs`` times its size
    and the excess is shared among the others by weight.

    The result is ``least(cap, level * weight)`` for one common level, which
    rises until no further source reaches its cap.
    """
    cap, weight, level = max_epochs * F.col("size"), F.col("weight"), 0.0
    while True:
        full = cap <= weight * level
        capped, free = sources.select(F.sum(F.when(full, cap).otherwise(0.0)),
                                      F.sum(F.when(full, 0.0).otherwise(weight))).first()
        if not free:
            break
        risen = (total - capped) / free
        if risen <= level * (1 + 1e-12):
            break
        level = risen
    return sources.withColumn("target", F.least(cap.cast("double"), weight * level))


def mix_sources(docs: DataFrame, weights: list[float], epochs: float, max_epochs: float = 2.0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                quality: Column | None = None, seed: int = 17, cut_last: bool = True) -> DataFrame:
    """One row per input row: ``id, size, source_size, target, taken``.

    ``size`` counts words.  Sources in order of their names, null last, get
    ``weights`` in turn; together they get ``epochs`` times the words of all
    documents.  ``taken`` is how many words of the document the mix uses,
    repeats counted: whole epochs first, then the sampled fraction.  With
    ``cut_last`` the last sampled document of a source gives only the words
    that the budget still has room for; otherwise it is taken whole if at
    least half of it fits.  ``quality`` is a positive sampling weight.

    Keys depend on ``seed`` and the id, so reruns agree.  Null and empty texts
    have size 0 and give nothing.  Repeated rows are documents of their own.
    An empty table gives an empty result.  Other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    text = F.col(text_col)
    chance = (F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit(seed)), 11) + 0.5) / float(1 << 53)
    key = -F.log(chance) / F.greatest(quality if quality is not None else text_quality(text), F.lit(1e-6))
    sized = (docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                         word_count(text).alias("size"), key.alias("key"))
             .withColumn("block", F.floor(F.col("key") / (1 + F.col("key")) * BLOCKS)).checkpoint())

    sources = sized.groupBy("source").agg(F.sum("size").alias("size"))
    total = epochs * (sources.agg(F.sum("size")).first()[0] or 0)
    plan = fill_targets(cycled_weights(sources, weights), total, max_epochs).select(
        F.col("source").alias("name"), F.col("size").alias("source_size"), "target",
        F.coalesce(F.floor(F.try_divide("target", "size")), F.lit(0)).alias("epochs"))
    plan = plan.withColumn("rest", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long"))

    sums = sized.groupBy("source", "block").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    last = (before.join(plan, F.col("source").eqNullSafe(F.col("name")))
            .where("before < rest and before + words >= rest")
            .select(F.col("source").alias("last_source"), F.col("block").alias("last_block"), "before"))
    plan = (plan.join(last, F.col("name").eqNullSafe(F.col("last_source")), "left")
            .withColumn("last_block", F.coalesce("last_block", F.lit(-1))).drop("last_source"))

    placed = sized.join(plan, F.col("source").eqNullSafe(F.col("name")))
    decided = placed.where("block <> last_block").withColumn(
        "extra", F.when(F.col("block") < F.col("last_block"), F.col("size")).otherwise(0))
    within = Window.partitionBy("source").orderBy("key", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    room = F.col("rest") - F.col("before") - F.coalesce(F.sum("size").over(within), F.lit(0))
    fitting = (F.greatest(F.least(room, "size"), F.lit(0)) if cut_last
               else F.when(2 * room >= F.col("size"), F.col("size")).otherwise(0))
    ordered = placed.where("block = last_block").withColumn("extra", fitting)
    return decided.unionByName(ordered).select(
        "id", "size", "source_size", "target",
        (F.col("epochs") * F.col("size") + F.col("extra")).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, weights: list[float], epochs: float, id_col: str = "doc_id",
                    text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """The mix itself: rows of ``docs``, whole, each as often as
    :func:`mix_sources` takes it.  All columns stay, whatever their names.
    Texts without words are not part of a mix.  Rows are told apart by id,
    source and text, so rows that share or lack an id each count by their own
    share; rows equal in all three are taken equally often."""
    source = column(docs, source_col)
    row = F.struct(column(docs, id_col).alias("id"), source.alias("source"),
                   F.sha2(F.coalesce(column(docs, text_col), F.lit("")), 256).alias("digest"))
    taken = mix_sources(docs.select(row.alias("row"), column(docs, text_col).alias("text"), source.alias("source")),
                        weights, epochs, id_col="row", cut_last=False, **options)
    copies = (taken.where("taken > 0").groupBy(F.col("id").alias("row"))
              .agg(F.max((F.col("taken") / F.col("size")).cast("int")).alias("copies")))
    packed = docs.select(F.struct(*all_columns(docs)).alias("doc"), row.alias("row"))
    return (packed.join(copies, "row")
            .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).select("doc.*"))
