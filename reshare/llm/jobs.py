"""The corpus operators as jobs of ``(spark, tables_dir)``.

Each job applies one operator with its production settings to a whole table
of the folder and names the result's columns.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reshare.llm import (
    bpe, exact_dedup, licenses, mixing, near_dedup, pii, quality, sentence_pieces,
    suffix_dedup, toxicity, url_rules)

MIX_WEIGHTS = [5.0, 2.0, 1.0]
MIX_EPOCHS = 1.5
TOXIC_SCORE = 0.3
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    # Local Python workers find the operators where this package lies, also
    # when the session was started from another folder.
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).parents[2]))
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near copies and its number of links."""
    return (near_dedup.near_copies(table(spark, tables_dir, "documents"))
            .select(F.col("id").alias("doc_id"), "class_id", "links"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes."""
    return (mixing.mix_sources(table(spark, tables_dir, "documents"), MIX_WEIGHTS, MIX_EPOCHS)
            .withColumnRenamed("id", "doc_id"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of each document, learned from confirmed toxic ones."""
    docs = table(spark, tables_dir, "documents")
    model = toxicity.toxicity_model(docs, table(spark, tables_dir, "labels"))
    return toxicity.score(docs, model).select(
        F.col("id").alias("doc_id"), toxicity.held_out(F.col("id")).alias("held_out"), "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of each document, and digests of its ids and decoded text."""
    return (bpe.token_digests(table(spark, tables_dir, "documents"), bpe.read_ranks())
            .withColumnRenamed("id", "doc_id"))


def piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece count of each document, and digests of its ids and decoded text."""
    model = sentence_pieces.read_model()
    encoded = sentence_pieces.encode_texts(table(spark, tables_dir, "documents"), model)
    return sentence_pieces.decode_texts(encoded, model).select(
        F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of equal texts and whether it stays."""
    return (exact_dedup.exact_copies(table(spark, tables_dir, "documents"))
            .select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept",
                    F.col("digest").alias("text_sha256")))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of each document and whether it is good enough."""
    return (quality.judge_quality(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
            .withColumnRenamed("id", "doc_id"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path and verdict of each page's url."""
    rules = spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(host).alias("host"), F.lit(path).alias("path"), F.lit(verdict).alias("verdict"))
        for host, path, verdict in URL_RULES])))
    return url_rules.judge_urls(table(spark, tables_dir, "pages"), rules).withColumnRenamed("id", "page_id")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    found = pii.find_personal_data(table(spark, tables_dir, "documents"))
    certain = F.filter("spans", lambda s: s["rank"] < len(pii.CERTAIN))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in pii.CERTAIN]
    return found.select(F.col("id").alias("doc_id"), *counts,
                        F.sha2(pii.span_list(certain), 256).alias("base_sha256"),
                        pii.span_list(F.col("spans")).alias("spans"),
                        F.transform("spans", lambda s: F.round(s["score"], 2)).alias("scores"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in the documents, with their place and coverage."""
    return licenses.scan_licenses(table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats earlier text, and what is left."""
    left = suffix_dedup.remove_repeats(table(spark, tables_dir, "documents"))
    return left.select(F.col("id").alias("doc_id"), "n_bytes",
                       (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                       F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
