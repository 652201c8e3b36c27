"""Days on which an author gets far more reposts than usual."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reshare.functions.records import DEFAULT_TOPIC
from reshare.plans.signals import repost_signals
from reshare.session import shared_dir


def log_binomial_tail(x: np.ndarray, n: np.ndarray, p: float) -> np.ndarray:
    """Natural log of the chance of at least ``x`` of ``n`` at rate ``p`` each,
    for ``x`` above the mean, from where the terms only shrink."""
    if p >= 1:
        return np.zeros(len(x))
    first = np.array([math.lgamma(m + 1) - math.lgamma(k + 1) - math.lgamma(m - k + 1) for k, m in zip(x.tolist(), n.tolist())])
    first += x * math.log(p) + (n - x) * math.log1p(-p)
    total, term, k = np.ones(len(x)), np.ones(len(x)), x.astype(float)
    while len(term) and (term > 1e-16 * total).any():
        term = term * (n - k) / (k + 1) * (p / (1 - p))
        total, k = total + term, k + 1
    return first + np.log(total)


def repost_bursts(records: DataFrame, risk: float = 0.01, topic: str | None = DEFAULT_TOPIC) -> DataFrame:
    """Author and day pairs with more reposts than chance allows.

    Each author is held against its own base rate: its reposts spread evenly
    over all days of the topic.  A day stands out if its count, or a higher one,
    has a chance of at most ``risk`` divided by the number of author and day
    pairs, so among all steady authors a false burst turns up with a chance of
    at most ``risk``.  A post counts once, on the day of its earliest time.
    """
    shared_dir(records.sparkSession)
    posts = (repost_signals(records, topic).where("author_id is not null and post_id is not null")
             .groupBy("author_id", "post_id").agg(F.to_date(F.min("created_at")).alias("day")))
    daily = posts.groupBy("author_id", "day").agg(F.count("*").alias("reposts")).checkpoint()
    totals = daily.groupBy("author_id").agg(F.sum("reposts").alias("n"))
    days, authors = daily.select(F.date_diff(F.max("day"), F.min("day")) + 1, F.count_distinct("author_id")).first()
    days, allowed = days or 1, math.log(risk) - math.log(max((days or 1) * authors, 1))

    @F.arrow_udf("double")
    def chance(reposts: pa.Array, n: pa.Array) -> pa.Array:
        return pa.array(log_binomial_tail(reposts.to_numpy(), n.to_numpy(), 1 / days))

    # Counts up to the mean are never rare.
    high = daily.join(totals, "author_id").where(F.col("reposts") * days > F.col("n"))
    return high.where(chance("reposts", "n") <= allowed).select(
        "author_id", "day", "reposts", (F.col("n") / days).alias("expected"))
