"""Health of the topic itself: replays, partition summaries, offset gaps,
key placement, byte-equal resends, key volume, late records and hourly
volume.

A record is one ``(topic, partition, offset)``; exported copies are removed
on narrow projections (ids, key, value length or digest), never by
shuffling raw payloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reshare.functions.encode import key_partition
from reshare.functions.records import (DEFAULT_TOPIC, RECORD_ID, distinct_records, key_text,
                                       of_topic, utf8_text)

LATE_BLOCK = 1 << 20  # offsets per block when scanning a partition in parallel


def replay_topic(records: DataFrame, topic: str | None = DEFAULT_TOPIC) -> DataFrame:
    """Every record of the topic with its value as text."""
    rows = of_topic(records, topic).select(*RECORD_ID, utf8_text("value").alias("value_text"))
    return distinct_records(rows).select("partition", "offset", "value_text")


def topic_partition_summary(records: DataFrame) -> DataFrame:
    """Per topic partition: records, offset range, keys, null keys and
    values, and time range."""
    rows = distinct_records(records.select(
        *RECORD_ID, "key", F.col("value").isNull().alias("null_value"), "timestamp"))
    return (rows.groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
                 F.count_distinct("key").alias("distinct_keys"),
                 F.count(F.when(F.col("key").isNull(), 1)).alias("null_keys"),
                 F.count(F.when(F.col("null_value"), 1)).alias("null_values"),
                 F.min("timestamp").alias("min_timestamp"),
                 F.max("timestamp").alias("max_timestamp")))


def merged_topic(records: DataFrame, topics: list[str], partitions: int) -> DataFrame:
    """The records of ``topics``, once each, with their partition in a topic of
    ``partitions``; null keys go where empty ones do.  ``source_topic``,
    ``source_partition`` and ``source_offset`` say where each came from."""
    own = distinct_records(records.where(F.col("topic").isin(topics)))
    return own.select("key", "value", "timestamp", "headers", F.col("topic").alias("source_topic"),
                      F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
                      key_partition(F.coalesce("key", F.lit(b"")), partitions).alias("partition"))


def offset_gaps(records: DataFrame, block: int = LATE_BLOCK) -> DataFrame:
    """Maximal runs of absent offsets between each partition's least and
    greatest offset.

    Run boundaries are found with two anti-joins (an offset whose successor,
    or predecessor, is absent), evenly spread by offset.  Boundaries are then
    paired within blocks of ``block`` offsets in parallel; a run end that is
    the last boundary of its block takes the first run start of the later
    blocks, from a summary with one row per block.
    """
    present = records.select(*RECORD_ID).distinct()
    nxt = present.select("topic", "partition", (F.col("offset") - 1).alias("offset"))
    prv = present.select("topic", "partition", (F.col("offset") + 1).alias("offset"))
    ends = present.join(nxt, RECORD_ID, "left_anti").withColumn("kind", F.lit(1))
    starts = present.join(prv, RECORD_ID, "left_anti").withColumn("kind", F.lit(0))
    bounds = ends.union(starts).withColumn("_block", F.floor(F.col("offset") / block))
    w = Window.partitionBy("topic", "partition", "_block").orderBy("offset", "kind")
    paired = bounds.select("*", F.lead("offset").over(w).alias("_next"))
    first_starts = (bounds.groupBy("topic", "partition", "_block")
                    .agg(F.min(F.when(F.col("kind") == 0, F.col("offset"))).alias("_first")))
    carried = first_starts.select(
        "topic", "partition", "_block",
        F.min("_first").over(Window.partitionBy("topic", "partition").orderBy("_block")
                             .rowsBetween(1, Window.unboundedFollowing)).alias("_later"))
    gap_ends = (paired.where(F.col("kind") == 1)
                .join(carried, ["topic", "partition", "_block"], "left")
                .withColumn("next_start", F.coalesce("_next", "_later"))
                .where(F.col("next_start").isNotNull()))
    return gap_ends.select("topic", "partition", (F.col("offset") + 1).alias("gap_start"),
                           (F.col("next_start") - 1).alias("gap_end"),
                           (F.col("next_start") - F.col("offset") - 1).alias("missing"))


def key_partition_conflicts(records: DataFrame) -> DataFrame:
    """Keys found in more than one partition of their topic."""
    rows = distinct_records(records.where(F.col("key").isNotNull()).select(*RECORD_ID, "key"))
    per_key = (rows.groupBy("topic", "key")
               .agg(F.count_distinct("partition").alias("partitions"),
                    F.count(F.lit(1)).alias("records")))
    return per_key.where(F.col("partitions") > 1).select(
        "topic", "key", key_text("key").alias("key_text"), "partitions", "records")


def duplicate_deliveries(records: DataFrame) -> DataFrame:
    """Groups of records equal in topic, key and value bytes.  Values are
    compared by their SHA-256 digest, computed before any shuffle."""
    rows = distinct_records(records.where(F.col("value").isNotNull()).select(
        *RECORD_ID, "key", F.sha2("value", 256).alias("value_sha256")))
    groups = (rows.groupBy("topic", "key", "value_sha256")
              .agg(F.count(F.lit(1)).alias("copies"), F.min("offset").alias("first_offset"),
                   F.max("offset").alias("last_offset")))
    return groups.where(F.col("copies") > 1).select(
        "topic", F.when(F.col("key").isNotNull(), key_text("key")).alias("key_text"),
        "value_sha256", "copies", "first_offset", "last_offset")


def key_volume(records: DataFrame) -> DataFrame:
    """Records per key and their share of the topic."""
    rows = distinct_records(records.select(*RECORD_ID, "key"))
    per_key = rows.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records"))
    totals = rows.groupBy("topic").agg(F.count(F.lit(1)).alias("_total"))
    return (per_key.join(totals, "topic")
            .select("topic", key_text("key").alias("key_text"), "records",
                    (F.col("records") / F.col("_total")).alias("share")))


def late_records(records: DataFrame, delay_seconds: float = 600.0,
                 block: int = LATE_BLOCK) -> DataFrame:
    """Records more than ``delay_seconds`` older than the newest record at a
    smaller offset of their partition.

    Each partition is cut into blocks of ``block`` offsets: the running
    maximum is taken within each block in parallel, and the maxima of all
    earlier blocks (one row per block) are carried in.
    """
    rows = (distinct_records(records.select(*RECORD_ID, "timestamp"))
            .withColumn("_block", F.floor(F.col("offset") / block)))
    block_max = rows.groupBy("topic", "partition", "_block").agg(F.max("timestamp").alias("_bmax"))
    carried = block_max.select(
        "topic", "partition", "_block",
        F.max("_bmax").over(Window.partitionBy("topic", "partition").orderBy("_block")
                            .rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    inner = Window.partitionBy("topic", "partition", "_block").orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1)
    scanned = (rows.join(carried, ["topic", "partition", "_block"])
               .withColumn("_prev", F.greatest(F.max("timestamp").over(inner), F.col("_carry"))))
    lateness = F.unix_micros("_prev") - F.unix_micros("timestamp")
    return (scanned.where(lateness > F.lit(int(delay_seconds * 1_000_000)))
            .select(*RECORD_ID, "timestamp", (lateness / 1e6).alias("lateness_seconds")))


def hourly_topic_volume(records: DataFrame) -> DataFrame:
    """Records, distinct keys and value bytes per topic and UTC hour."""
    rows = distinct_records(records.select(
        *RECORD_ID, F.date_trunc("hour", "timestamp").alias("hour"), "key",
        F.octet_length("value").alias("_bytes")))
    return (rows.groupBy("topic", "hour")
            .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("key").alias("distinct_keys"),
                 F.coalesce(F.sum("_bytes"), F.lit(0)).cast("bigint").alias("value_bytes")))


# DuckDB reference SQL over the ``topic_records`` view.  Exported copies are
# equal in every column, so DISTINCT over a record's columns keeps one.

PARTITION_SUMMARY_SQL = """
SELECT topic, "partition", count(*) AS records, min("offset") AS min_offset,
       max("offset") AS max_offset, count(DISTINCT key) AS distinct_keys,
       count(*) FILTER (WHERE key IS NULL) AS null_keys,
       count(*) FILTER (WHERE null_value) AS null_values,
       timezone('UTC', min("timestamp")) AS min_timestamp,
       timezone('UTC', max("timestamp")) AS max_timestamp
FROM (SELECT DISTINCT topic, "partition", "offset", key, value IS NULL AS null_value, "timestamp"
      FROM topic_records) AS r
GROUP BY topic, "partition"
"""

OFFSET_GAPS_SQL = """
SELECT topic, "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end,
       nxt - "offset" - 1 AS missing
FROM (SELECT topic, "partition", "offset",
             lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt
      FROM (SELECT DISTINCT topic, "partition", "offset" FROM topic_records) AS o) AS n
WHERE nxt - "offset" > 1
"""

KEY_VOLUME_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", key FROM topic_records),
k AS (SELECT topic, key, count(*) AS records FROM r GROUP BY topic, key),
t AS (SELECT topic, count(*) AS total FROM r GROUP BY topic)
SELECT k.topic, CASE WHEN key IS NOT NULL THEN decode(key) END AS key_text, records,
       records / total AS share
FROM k JOIN t ON k.topic = t.topic
"""

DUPLICATE_DELIVERIES_SQL = """
SELECT topic, CASE WHEN key IS NOT NULL THEN decode(key) END AS key_text,
       sha256(value) AS value_sha256, count(*) AS copies, min("offset") AS first_offset,
       max("offset") AS last_offset
FROM (SELECT DISTINCT topic, "partition", "offset", key, value FROM topic_records
      WHERE value IS NOT NULL) AS r
GROUP BY topic, key, value HAVING count(*) > 1
"""

HOURLY_VOLUME_SQL = """
SELECT topic, date_trunc('hour', timezone('UTC', "timestamp")) AS hour, count(*) AS records,
       count(DISTINCT key) AS distinct_keys, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS value_bytes
FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp", key,
             octet_length(value) AS bytes FROM topic_records) AS r
GROUP BY 1, 2
"""

LATE_RECORDS_SQL = """
SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp",
       (epoch_us(prev) - epoch_us("timestamp")) / 1e6 AS lateness_seconds
FROM (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
      FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_records) AS r) AS m
WHERE epoch_us(prev) - epoch_us("timestamp") > 600000000
"""
