"""Join of near-equal texts by the Jaccard similarity of their word n-grams.

1. Every text becomes a set of hashed word shingles.  Texts with equal sets
   form one class, which takes part once however many copies it has.
2. MinHash banding: the band and row counts are chosen so that a pair at the
   threshold shares a band with the wanted probability.  Classes shuffle on
   their band hashes; each band bucket links its members to one of them.
3. Buckets that share a member form a cluster.  Full shingle sets are sent to
   the clusters, and every pair inside a cluster is verified there, in blocks
   of bounded size.  Pairs are counted where they are found and never emitted.
4. Verified links give each text its group and its number of links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reshare.llm.columns import column
from reshare.llm.shingles import CHUNK_BYTES, long_text_parts, mix, shares, shingles
from reshare.operators.graph import weak_components
from reshare.session import shared_dir

WORDS = 5
THRESHOLD = 0.8
RECALL = 0.999
BLOCK = 256  # classes verified against each other in one task
_COLUMNS = 4096  # shingles compared in one matrix product


def banding(threshold: float, recall: float, max_hashes: int = 200) -> tuple[int, int]:
    """``bands, rows``: the most rows a band can have, so that few unlike
    texts meet, while pairs at ``threshold`` share one of at most
    ``max_hashes // rows`` bands with probability ``recall``."""
    for rows in range(32, 0, -1):
        missed = 1 - threshold ** rows
        bands = 1 if missed == 0 else int(np.ceil(np.log(1 - recall) / np.log(missed)))
        if bands * rows <= max_hashes:
            return bands, rows
    raise ValueError("the recall cannot be reached with max_hashes")


def _set_key(values: np.ndarray) -> bytes:
    """128-bit identity of a shingle set."""
    other = mix(values ^ np.uint64(0x5851F42D4C957F2D))
    return values.sum(dtype=np.uint64).tobytes() + other.sum(dtype=np.uint64).tobytes()


def _shingle_sets(texts: pa.Array, words: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The shingle set of each text, for a bounded part of ``texts`` at a time."""
    for first, part in shares(texts):
        if len(part) == 1 and len(part[0]) > CHUNK_BYTES:
            found = [np.unique(shingles([piece], words)[0]) for piece in long_text_parts(part[0], words)]
            yield first, [np.unique(np.concatenate(found))]
            continue
        hashes, ends = shingles(part, words)
        yield first, [np.unique(own) for own in np.split(hashes, ends[:-1])]


def _sketch(words: int, bands: int, rows: int):
    random = np.random.default_rng(7)
    factors = (random.integers(0, 2**31, bands * rows, dtype=np.uint32) << 1) | np.uint32(1)
    shifts = random.integers(0, 2**32, bands * rows, dtype=np.uint32)
    weights = random.integers(0, 2**63, rows, dtype=np.uint64) | np.uint64(1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets in _shingle_sets(batch.column(1), words):
                keys, signs = [], []
                for values in sets:
                    if not len(values):
                        keys.append(None)
                        signs.append(None)
                        continue
                    short = (values >> np.uint64(32)).astype(np.uint32)
                    lows = np.array([(short * a + b).min() for a, b in zip(factors, shifts)], np.uint64)
                    keys.append(_set_key(values))
                    signs.append(mix((mix(lows).reshape(bands, rows) * weights)
                                     .sum(axis=1, dtype=np.uint64)).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(sets)), pa.array(keys, pa.binary()),
                     pa.array(signs, pa.list_(pa.int64()))], ["id", "key", "bands"])

    return sketch


def _full_sets(words: int):
    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, sets in _shingle_sets(batch.column(1), words):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_set_key(s) for s in sets], pa.binary()),
                     pa.array([s.tobytes() for s in sets], pa.binary())], ["key", "shingles"])

    return full_sets


def common_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all ``left`` sets with all ``right`` sets."""
    values, column = np.unique(np.concatenate(left + right), return_inverse=True)
    row = np.repeat(np.arange(len(left) + len(right)), [len(s) for s in left + right])
    shared = np.bincount(column)[column] > 1
    _, column = np.unique(column[shared], return_inverse=True)
    row = row[shared]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    out = np.zeros((len(left), len(right)), np.float32)
    for first in range(0, column[-1] + 1 if len(column) else 0, _COLUMNS):
        a, b = np.searchsorted(column, [first, first + _COLUMNS])
        block = np.zeros((len(left) + len(right), column[b - 1] - first + 1), np.float32)
        block[row[a:b], column[a:b] - first] = 1
        out += block[:len(left)] @ block[len(left):].T
    return out


def _verify(threshold: float):
    def verify(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("key")
        first, second = group["first"].iloc[0], group["second"].iloc[0]
        left = group[group["block"] == first]
        right = group[group["block"] == second]
        a = [np.frombuffer(s, np.uint64) for s in left["shingles"]]
        b = [np.frombuffer(s, np.uint64) for s in right["shingles"]]
        if not a or not b:
            return pd.DataFrame({"key": [], "hub": [], "links": []})
        common = common_counts(a, b)
        sizes = np.add.outer([len(s) for s in a], [len(s) for s in b]) - common
        linked = common >= threshold * sizes - 1e-6
        if first == second:
            np.fill_diagonal(linked, False)
        # The hubs join each linked text to its part of the block.
        out = [(left, linked @ right["copies"].to_numpy())]
        if first != second:
            out.append((right, linked.T @ left["copies"].to_numpy()))
        n = len(left)
        label = np.arange(n + (len(right) if first != second else 0))
        la, lb = np.nonzero(linked)
        if first != second:
            lb = lb + n
        while len(la):
            low = np.minimum(label[la], label[lb])
            before = label.copy()
            np.minimum.at(label, la, low)
            np.minimum.at(label, lb, low)
            label = label[label]
            if (label == before).all():
                break
        keys = pd.concat([part["key"] for part, _ in out], ignore_index=True)
        links = np.concatenate([count for _, count in out])
        found = links > 0
        return pd.DataFrame({"key": keys[found], "hub": keys.to_numpy()[label][found],
                             "links": links[found]})

    return verify


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                words: int = WORDS, threshold: float = THRESHOLD,
                recall: float = RECALL, block: int = BLOCK) -> DataFrame:
    """One row per input row: ``id, class_id, links``.

    Two texts are linked when the Jaccard similarity of their sets of
    ``words``-word shingles is at least ``threshold``; texts shorter than
    that are one shingle.  ``class_id`` is the smallest id in the group that
    links connect, ``links`` the number of other rows a row is linked to,
    copies included.  Rows that repeat id and text count as copies.  Null,
    empty and blank texts have no shingles and link to nothing, nor do rows
    without an id, whose ``class_id`` is null.  Other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    bands, rows = banding(threshold, recall)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    sketches = texts.mapInArrow(_sketch(words, bands, rows),
                                f"id {id_type}, key binary, bands array<bigint>").checkpoint()
    classes = (sketches.where("id is not null and key is not null").groupBy("key")
               .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"),
                    F.first("bands").alias("bands")).checkpoint())

    entries = classes.select("key", F.posexplode("bands").alias("band", "hash"))
    buckets = (entries.groupBy("band", "hash").agg(F.min("key").alias("hub"), F.count("*").alias("n"))
               .where("n > 1").drop("n"))
    meets = (entries.join(buckets, ["band", "hash"]).where("key <> hub")
             .select(F.col("key").alias("src"), F.col("hub").alias("dst")).distinct())
    clusters = weak_components(meets).select(F.col("node").alias("key"), "component")

    sizes = clusters.groupBy("component").agg(F.count("*").alias("n"))
    members = (clusters.join(sizes, "component").join(classes.drop("bands"), "key")
               .withColumn("blocks", F.ceil(F.col("n") / block).cast("int"))
               .withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")))
    sets = (texts.join(members.select(F.col("first_id").alias("id")).distinct(), "id", "left_semi")
            .mapInArrow(_full_sets(words), "key binary, shingles binary"))
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = (members.join(sets, "key").withColumn("other", others)
              .withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")})
              .select("component", "first", "second", "key", "block", "copies", "shingles"))
    found = (placed.groupBy("component", "first", "second")
             .applyInPandas(_verify(threshold), "key binary, hub binary, links bigint").checkpoint())

    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    joined = weak_components(found.select(F.col("key").alias("src"), F.col("hub").alias("dst")))
    grouped = (classes.drop("bands").join(joined.withColumnRenamed("node", "key"), "key", "left")
               .join(links, "key", "left")
               .withColumn("component", F.coalesce("component", "key")))
    lowest = grouped.groupBy("component").agg(F.min("first_id").alias("class_id"))
    per_class = grouped.join(lowest, "component").select(
        "key", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    known = F.col("id").isNotNull()
    return (sketches.drop("bands").join(per_class, "key", "left")
            .select("id", F.when(known, F.coalesce("class_id", "id")).alias("class_id"),
                    F.when(known, F.coalesce("links", F.lit(0))).otherwise(0).alias("links")))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     **options) -> DataFrame:
    """``docs`` with one document of each group of :func:`near_copies`, the
    one with the smallest id; rows without an id rank last.  All columns stay,
    whatever their names.  Texts without words stay.  Rows are told apart by id
    and text, so of rows that repeat an id each is judged by its own text; rows
    equal in both stay or go together."""
    text = F.coalesce(column(docs, text_col), F.lit(""))
    row = F.struct(column(docs, id_col).isNull().alias("unnamed"), column(docs, id_col).alias("id"),
                   F.sha2(text, 256).alias("digest"))
    groups = near_copies(docs.select(row.alias("row"), text.alias("text")), "row", "text", **options)
    dropped = groups.where("id <> class_id").select(F.col("id").alias("_dropped")).distinct()
    return docs.join(dropped, row == dropped["_dropped"], "left_anti")
