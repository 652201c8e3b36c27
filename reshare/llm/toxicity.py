"""Toxicity scores from confirmed toxic examples and unlabelled text.

Only toxic documents are trusted as labels; all other text is unlabelled and
may hold toxic documents too.  A linear classifier over word features is
trained with numpy by non-negative positive-unlabelled learning: the risk of
calling clean text toxic is estimated from the unlabelled texts, minus the
share that toxic texts contribute at their class prior, and is kept from
falling below zero.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reshare.session import shared_dir

MAX_TOXIC = 4000
MAX_UNLABELLED = 12000
_WORD = re.compile(r"[^\W\d_]+")
_STEMS = (4, 5, 6)


def features(text: str | None) -> set[str]:
    """The text's distinct words in lower case, and their first letters, which
    catch a stem under any ending."""
    words = set(_WORD.findall((text or "").lower()))
    out = set(words)
    for n in _STEMS:
        out.update([w[:n] + "*" for w in words if len(w) > n])
    return out


@dataclass
class Model:
    """Feature weights and intercept; the score is their logistic sum."""

    weights: dict[str, float]
    intercept: float

    def score(self, text: str | None) -> float:
        found = self.weights.keys() & features(text)
        total = self.intercept + sum(sorted(map(self.weights.__getitem__, found)))
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def train(names: list[str], toxic: list[list[int]], unlabelled: list[list[int]], prior: float,
          rounds: int = 400, rate: float = 0.05, ridge: float = 2e-3) -> Model:
    """Fit by full-batch Adam on the non-negative risk
    ``prior * R_toxic(+) + max(0, R_unlabelled(-) - prior * R_toxic(-))``.

    A text is given by the places in ``names`` of the features it has.
    """
    if not toxic or not unlabelled:
        return Model({}, float(np.log(prior / (1 - prior))))
    sizes = [len(found) for found in toxic + unlabelled]
    row = np.repeat(np.arange(len(sizes)), sizes)
    col = np.array([i for found in toxic + unlabelled for i in found], np.int64)
    n, p = len(toxic) + len(unlabelled), len(toxic)
    theta = np.zeros(len(names) + 1)
    theta[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, rounds + 1):
        margin = np.bincount(row, theta[col], n) + theta[-1]
        chance = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        loss_clean = np.logaddexp(0, margin)
        clean_risk = loss_clean[p:].mean() - prior * loss_clean[:p].mean()
        # Slopes of the toxic part, and of the clean part while it is positive;
        # below zero the clean part is pushed back up instead.
        slope = np.zeros(n)
        unlabelled_slope = np.concatenate((-prior * chance[:p] / p, chance[p:] / (n - p)))
        if clean_risk >= 0:
            slope[:p] = prior * (chance[:p] - 1) / p
            slope += unlabelled_slope
        else:
            slope -= unlabelled_slope
        gradient = np.append(np.bincount(col, slope[row], len(names)), slope.sum()) + ridge * theta
        first += 0.1 * (gradient - first)
        second += 0.01 * (gradient ** 2 - second)
        theta -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return Model(dict(zip(names, theta[:-1].tolist())), float(theta[-1]))


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and how many other texts of a batch each feature
    occurs; the empty feature is in all texts."""
    for batch in batches:
        counts = {True: Counter(), False: Counter()}
        for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            counts[toxic].update(features(text) | {""})
        names = list(counts[True].keys() | counts[False].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), pa.array([counts[True][n] for n in names], pa.int64()),
             pa.array([counts[False][n] for n in names], pa.int64())], ["feature", "toxic", "other"])


def telling_features(texts: DataFrame, surprise: float = 5.0, most: int = 4000) -> list[str]:
    """Features of ``texts`` (``toxic, text``) that are more common in toxic
    than in unlabelled text by at least ``surprise`` standard errors, so that
    chance finds stay out; at most ``most``."""
    counts = (texts.mapInArrow(_feature_counts, "feature string, toxic bigint, other bigint")
              .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")))
    a, b = texts.select(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
    if not a or not b:
        return []
    pooled = (F.col("toxic") + F.col("other") + 1) / (a + b + 2)
    error = F.sqrt(pooled * (1 - pooled) * (1 / a + 1 / b))
    gap = F.when(F.col("feature") != "", (F.col("toxic") / a - F.col("other") / b) / error)
    best = counts.where("toxic > 1").withColumn("gap", gap).where(F.col("gap") >= surprise)
    return [r.feature for r in best.orderBy(F.desc("gap"), "feature").limit(most).collect()]


def _feature_places(names: list[str]):
    place = {name: i for i, name in enumerate(names)}

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(place[f] for f in place.keys() & features(t)) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int32()))],
                                             ["toxic", "places"])

    return places


def fit(docs: DataFrame, toxic_ids: DataFrame, prior: float, id_col: str = "doc_id",
        text_col: str = "text", max_toxic: int = MAX_TOXIC,
        max_unlabelled: int = MAX_UNLABELLED) -> Model:
    """Train on a sample of bounded size: up to ``max_toxic`` documents of
    ``toxic_ids`` (column ``id``) and ``max_unlabelled`` of all ``docs``,
    chosen by a hash of the id."""
    def sample(ids: DataFrame, most: int, toxic: bool) -> DataFrame:
        order = F.xxhash64("id", F.lit(11))
        return (ids.where("id is not null").distinct().orderBy(order, "id").limit(most)
                .withColumn("toxic", F.lit(toxic)))

    shared_dir(docs.sparkSession)
    chosen = sample(toxic_ids, max_toxic, True).union(
        sample(docs.select(F.col(id_col).alias("id")), max_unlabelled, False)).checkpoint()
    # At most max_toxic + max_unlabelled ids are broadcast, and as many short
    # lists of numbers collected.
    texts = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
             .join(F.broadcast(chosen), "id").select("toxic", "text"))
    names = telling_features(texts)
    split: dict[bool, list[list[int]]] = {True: [], False: []}
    for toxic, places in texts.mapInArrow(_feature_places(names), "toxic boolean, places array<int>").collect():
        split[toxic].append(places)
    return train(names, split[True], split[False], prior)


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, score`` of every row, from its whole text; 1 is toxic.  Null and
    empty texts get the score of a text without any known feature."""
    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())],
                                             ["id", "score"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(rate, f"id {texts.schema['id'].dataType.simpleString()}, score double")


def held_out(id_column) -> F.Column:
    """The quarter of ids that never serve as labels."""
    return F.coalesce(F.crc32(id_column.cast("string")) % 4 == 2, F.lit(False))


def toxicity_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                   label_col: str = "toxic", **options) -> Model:
    """Fit on the toxic rows of ``labels`` that are not held out; the other
    labels serve only to estimate how common toxic documents are."""
    known = labels.where(~held_out(F.col(id_col)) & F.col(label_col).isNotNull())
    toxic, total = known.select(F.sum(F.col(label_col).cast("int")), F.count("*")).first()
    prior = min(max((toxic or 0) / max(total, 1), 1e-3), 0.5)
    ids = known.where(F.col(label_col).cast("int") == 1).select(F.col(id_col).alias("id"))
    return fit(docs, ids, prior, id_col, **options)


def drop_toxic(docs: DataFrame, model: Model, threshold: float, text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` that score below ``threshold``; all columns stay."""
    score_text = F.arrow_udf(lambda texts: pa.array(map(model.score, texts.to_pylist()), pa.float64()),
                             "double")
    return docs.where(score_text(docs[text_col]) < threshold)
