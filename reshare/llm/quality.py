"""Quality rules whose thresholds limit how much good text they reject.

A document's statistics are ratios where more is worse.  Each stratum
(language) has one sequence of steps; every step tightens the cutoff of one
ratio.  The steps that reject most bad text for each good text lost come first,
as far as other labelled documents show.  They are tested in this order on
documents labelled good: a step passes when the exact binomial tail shows that
all cutoffs so far together reject less than the allowed share of good text.
The last step before the first failure gives the rules.  Because the order is
fixed before the test, the number of steps costs no certainty; the error is
only divided among the strata.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reshare.session import shared_dir

WORD = r"[^\x20\x09-\x0D]+"
NOT_WORD = r"[\x20\x09-\x0D]+"
WINDOW = 5
RATIOS = ["symbols", "capitals", "marks", "repeats", "dup_lines"]
FALSE_REJECTIONS = 0.02
ERROR = 0.05
# One in so many good documents helps to order the steps; the others test them.
ORDERING_SHARE = 5
# Quantiles of text not labelled bad that give each ratio's cutoffs, loosest first.
LEVELS = [1 - i / 400 for i in range(201)]


def _left(pattern: str) -> Column:
    """Characters of ``text`` outside the pattern."""
    return F.length(F.regexp_replace("text", pattern, "")).cast("long")


def _per(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def text_statistics(docs: DataFrame, id_col: str, text_col: str, stratum_col: str) -> DataFrame:
    """Word, symbol, line and repetition counts of every whole text."""
    text = F.col("text")
    base = docs.select(F.col(id_col).alias("id"), F.col(stratum_col).cast("string").alias("stratum"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    counted = base.select(
        "id", "stratum", _left(NOT_WORD).alias("word_chars"),
        _left(r"[^#*$%&|<>]+").alias("n_symbols"),
        _left(r"[^\p{Lu}]+").alias("n_capitals"), _left(r"[\p{L}\p{N}\x20\x09-\x0D.,]+").alias("n_marks"),
        lines.alias("lines"),
        F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w)).alias("words"))
    spots = F.when(F.size("words") >= WINDOW, F.sequence(F.lit(0), F.size("words") - WINDOW)).otherwise(
        F.array().cast("array<int>"))
    windows = F.transform(spots, lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)]))
    counted = counted.select(
        "id", "stratum", "word_chars", "n_symbols", "n_capitals", "n_marks",
        F.size("words").cast("long").alias("n_words"), F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("windows"))
    # Texts without a repeated window, most of them, are not sorted.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = counted.withColumn("windows", F.when(repeats, F.sort_array(
        F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))))

    def same(x: Column, i: Column) -> Column:
        return F.get("windows", i)["w"].eqNullSafe(x["w"])

    places = F.sort_array(F.transform(
        F.filter("windows", lambda x, i: ((i > 0) & same(x, i - 1)) | same(x, i + 1)), lambda x: x["i"]))
    placed = ordered.withColumn("places", places).drop("windows")
    covered = F.aggregate(
        F.transform("places", lambda p, i: F.when(i == 0, WINDOW).otherwise(
            F.least(F.lit(WINDOW), p - F.get("places", i - 1)))),
        F.lit(0).cast("long"), lambda total, n: total + n)
    return placed.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0))).drop("places")


def binomial_tail(n: Column, k: Column, share: float) -> Column:
    """Probability of at most ``k`` hits in ``n`` trials at chance ``share``,
    summed in logarithms; 1 where ``k`` is above the mean, which never passes."""
    odds = share / (1 - share)
    start = n * F.log(F.lit(1 - share))

    def add(state: Column, j: Column) -> Column:
        term = state["term"] + F.log((n - j + 1) / j * odds)
        high, low = F.greatest(term, state["total"]), F.least(term, state["total"])
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))

    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))
    total = F.aggregate(steps, F.struct(start.alias("term"), start.alias("total")), add,
                        lambda state: F.exp(state["total"]))
    return F.when(k > n * share, F.lit(1.0)).otherwise(total)


def _join_stratum(left: DataFrame, right: DataFrame, *keys: str, how: str = "inner") -> DataFrame:
    """Join on ``stratum``, where null equals null, and on ``keys``."""
    right = right.withColumnRenamed("stratum", "_stratum")
    for key in keys:
        right = right.withColumnRenamed(key, f"_{key}")
    same = reduce(lambda a, b: a & b, [left[key] == right[f"_{key}"] for key in keys],
                  left["stratum"].eqNullSafe(right["_stratum"]))
    return left.join(right, same, how).drop("_stratum", *[f"_{key}" for key in keys])


def _ordered_steps(others: DataFrame) -> DataFrame:
    """``stratum, rule, cutoff, step``: cutoffs in the order to test them.

    A level's promise is the most bad documents per good one that its ratio
    still rejects from there on.  Levels that promise nothing are left out,
    unless the stratum has no document labelled bad to tell them apart.
    """
    grids = others.where("bad is null or bad = 0").groupBy("stratum").agg(*[
        F.array_distinct(F.percentile_approx(name, F.lit(LEVELS), F.lit(10000))).alias(f"{name}_grid")
        for name in RATIOS])
    levels = (grids.select("stratum", F.inline(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col(f"{name}_grid").alias("grid")) for name in RATIOS])))
        .select("stratum", "rule", F.posexplode("grid").alias("level", "cutoff")))
    # Cutoffs fall from level to level, so a document passes the first few.
    failed = F.inline(F.array(*[F.struct(F.lit(name).alias("rule"), F.size(F.filter(
        f"{name}_grid", lambda cutoff: F.col(name) <= cutoff)).alias("level")) for name in RATIOS]))
    tally = (_join_stratum(others.where("bad is not null"), grids).select("stratum", "bad", failed)
             .groupBy("stratum", "rule", "level")
             .agg(F.sum("bad").alias("n_bad"), F.sum(1 - F.col("bad")).alias("n_good")))
    by_level = Window.partitionBy("stratum", "rule").orderBy("level")
    onwards = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    so_far = by_level.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = (_join_stratum(levels, tally, "rule", "level", how="left").na.fill(0, ["n_bad", "n_good"])
               .withColumns({"sum_bad": F.sum("n_bad").over(so_far), "sum_good": F.sum("n_good").over(so_far)})
               .withColumn("later", F.collect_list(F.struct("sum_bad", "sum_good")).over(onwards)))
    gain = F.array_max(F.transform("later", lambda x: (x["sum_bad"] - F.col("sum_bad") + F.col("n_bad"))
                                   / (x["sum_good"] - F.col("sum_good") + F.col("n_good") + 1)))
    rated = (counted.withColumn("gain", gain).withColumn("promise", F.min("gain").over(so_far))
             .withColumn("best", F.max("promise").over(Window.partitionBy("stratum"))))
    order = Window.partitionBy("stratum").orderBy(F.desc("promise"), "level", "rule")
    return (rated.where("promise > 0 or best = 0")
            .select("stratum", "rule", "cutoff", F.row_number().over(order).alias("step")))


def safe_cutoffs(good: DataFrame, share: float = FALSE_REJECTIONS, error: float = ERROR,
                 others: DataFrame | None = None) -> DataFrame:
    """``stratum, rule, cutoff`` from the ratios of good documents.

    ``share`` is the false rejection allowed to all rules of a stratum
    together, ``error`` the chance that any stratum exceeds it.  ``others``
    are documents apart from ``good`` that give the cutoffs to test and their
    order; without them every second good document serves for that.  Their
    column ``bad``, if any, is 1 for bad documents, 0 for good ones and null
    for unlabelled ones.
    """
    if others is None:
        dealt = good.withColumn("turn", F.monotonically_increasing_id() % 2)
        good, others = dealt.where("turn = 0"), dealt.where("turn = 1")
    if "bad" not in others.columns:
        others = others.withColumn("bad", F.lit(None).cast("int"))
    steps = _ordered_steps(others).checkpoint()
    ladders = steps.groupBy("stratum").agg(F.collect_list(F.struct("rule", "cutoff", "step")).alias("steps"))
    ratios = F.create_map(*[x for name in RATIOS for x in (F.lit(name), F.col(name))])
    fails = F.filter("steps", lambda s: F.col("ratios")[s["rule"]] > s["cutoff"])
    first_failed = (_join_stratum(good.withColumn("ratios", ratios), ladders)
                    .select("stratum", F.array_min(F.transform(fails, lambda s: s["step"])).alias("step"))
                    .groupBy("stratum", "step").agg(F.count("*").alias("docs")))
    sizes = first_failed.groupBy("stratum").agg(F.sum("docs").alias("n"))
    strata = good.select("stratum").distinct().count()
    so_far = Window.partitionBy("stratum").orderBy("step")
    rejected = (_join_stratum(_join_stratum(steps, first_failed, "step", how="left"), sizes)
                .withColumn("rejected", F.sum(F.coalesce("docs", F.lit(0))).over(so_far)))
    # Rejections only grow, so the last step that passes ends the sequence.
    reached = (rejected.groupBy("stratum", "n", "rejected").agg(F.max("step").alias("reached"))
               .where(binomial_tail(F.col("n"), F.col("rejected"), share) <= error / max(strata, 1))
               .groupBy("stratum").agg(F.max("reached").alias("reached")))
    return (_join_stratum(steps, reached).where("step <= reached")
            .groupBy("stratum", "rule").agg(F.min("cutoff").alias("cutoff")))


def judge_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  stratum_col: str = "lang", label_col: str = "quality", share: float = FALSE_REJECTIONS,
                  error: float = ERROR) -> DataFrame:
    """One row per input row: ``id``, the counts, ``base_failed`` and ``kept``.

    A document fails the base rules with fewer than 10 words or when more than
    a fifth of its words repeat.  Others are kept unless a ratio lies above
    the cutoff of its stratum.  ``labels`` marks good documents with 1 and bad
    ones with 0; a document with both counts as good.  Null and empty texts
    have no words and fail.  A null stratum is one of its own; strata with few
    good labels (under about 270 with four strata) reject nothing.  Other
    columns are ignored.
    """
    shared_dir(docs.sparkSession)
    rated = text_statistics(docs, id_col, text_col, stratum_col).withColumns({
        "symbols": _per("n_symbols", "word_chars"), "capitals": _per("n_capitals", "word_chars"),
        "marks": _per("n_marks", "word_chars"), "repeats": _per("n_repeat_words", "n_words"),
        "dup_lines": _per("n_dup_lines", "n_lines"),
        "base_failed": (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")),
    }).checkpoint()
    marks = (labels.where(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("id"))
             .agg(F.min((F.col(label_col).cast("int") != 1).cast("int")).alias("bad")))
    usable = (rated.where(~F.col("base_failed")).join(marks, "id", "left")
              .withColumn("tests", F.coalesce((F.col("bad") == 0) & (
                  F.crc32(F.col("id").cast("string").cast("binary")) % ORDERING_SHARE > 0), F.lit(False))))
    cutoffs = safe_cutoffs(usable.where("tests"), share, error, usable.where(~F.col("tests")))
    rules = cutoffs.groupBy(F.col("stratum").alias("s")).agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    over = reduce(lambda a, b: a | b, [F.coalesce(F.col(name) > F.col("cutoffs")[name], F.lit(False))
                                       for name in RATIOS])
    return (rated.join(rules, F.col("stratum").eqNullSafe(F.col("s")), "left")
            .select("id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", (~F.col("base_failed") & ~over).alias("kept")))
