"""Writing keyed records to the topic, over Kafka or a folder of files.

* **Kafka**: ``write.format("kafka")`` with leader-and-replica
  acknowledgement, retries and an idempotent producer; a failed send fails
  the task, and so the job.
* **Files**: Parquet laid out by ``harvest``, ``topic`` and ``partition``.
  Offsets run on without gaps in each partition, from where the harvests before
  ended.  A harvest is written aside and becomes part of the topic by one
  rename, so a failed one leaves nothing; one that is already there is left as
  it is.  A folder has one writer at a time.

Before a file write, records are spread by topic partition and a hash of
the value over ``spread`` slots, so a hot partition is written by several
tasks while each partition still gets a bounded number of files.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reshare.functions.records import DEFAULT_TOPIC
from reshare.session import shared_dir


@dataclass(frozen=True)
class TopicSink:
    """Where records go: ``servers`` for Kafka, or ``path`` for a folder."""

    topic: str = DEFAULT_TOPIC
    servers: str | None = None
    path: str | None = None
    acks: str = "all"
    retries: int = 5

    def kafka_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers or "", "topic": self.topic,
                "kafka.acks": self.acks, "kafka.retries": str(self.retries),
                "kafka.enable.idempotence": "true"}


def with_viewer_header(records: DataFrame, viewer_col: str = "viewer_id") -> DataFrame:
    """Add ``headers`` carrying the viewer id as decimal text."""
    header = F.struct(F.lit("viewer_id").alias("key"),
                      F.col(viewer_col).cast("string").cast("binary").alias("value"))
    return records.withColumn("headers", F.array(header))


def _numbered(records: DataFrame, spread: int, order: list[str]) -> DataFrame:
    """``records`` plus ``place``, which counts from 0 in each partition, by
    ``order`` if given.

    Every task holds the rows of a partition together, so their places follow
    from the counts of the tasks before it.  The rows are kept in the shared
    folder first: a repeated task must not deal them out anew.
    """
    shared_dir(records.sparkSession)
    dealt = (records.repartitionByRange("partition", *order) if order
             else records.repartition("partition", F.pmod(F.xxhash64("value"), F.lit(spread))))
    dealt = (dealt.sortWithinPartitions("partition", *order).checkpoint()
             .withColumn("row", F.monotonically_increasing_id()).withColumn("task", F.shiftright("row", 33)))
    earlier = Window.partitionBy("partition").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy("partition", "task").agg(F.min("row").alias("first"), F.count("*").alias("n"))
              .select("partition", "task", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift")))
    return dealt.join(starts, ["partition", "task"]).withColumn("place", F.col("row") + F.col("shift")).drop(
        "row", "task", "shift")


def write_records(records: DataFrame, sink: TopicSink, harvest: str,
                  spread: int = 8, order: list[str] | None = None) -> None:
    """Append ``key, value, partition`` (and ``headers`` and ``timestamp`` when
    present) to the topic.  Offsets in a folder follow the columns in ``order``.  ``harvest`` names this harvest, by letters, digits, ``_``, ``-`` and
    dots; use a new name for new data."""
    cols = ["key", "value", *(c for c in ("headers", "timestamp") if c in records.columns)]
    if sink.servers:
        (records.select(*cols, "partition").write.format("kafka").options(**sink.kafka_options()).save())
        return
    if not re.fullmatch(r"\w[\w.-]*", harvest):
        raise ValueError(f"not a name for a harvest: {harvest!r}")
    spark = records.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    root, done = path(sink.path), path(f"{sink.path}/harvest={harvest}")
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(done):
        return
    if "timestamp" not in cols:
        records = records.withColumn("timestamp", F.current_timestamp())
        cols.append("timestamp")
    order = order or []
    numbered = _numbered(records.select(*dict.fromkeys([*cols, "partition", *order])), spread, order)
    if files.exists(root) and any(f.getPath().getName().startswith("harvest=") for f in files.listStatus(root)):
        written = spark.read.schema("topic string, partition int, offset bigint").parquet(sink.path)
        ends = written.where(F.col("topic") == sink.topic).groupBy("partition").agg((F.max("offset") + 1).alias("end"))
        numbered = numbered.join(F.broadcast(ends), "partition", "left")  # a row per partition of the topic
    else:
        numbered = numbered.withColumn("end", F.lit(0))
    aside = f"{sink.path}/_writing-{uuid.uuid4().hex}"
    (numbered.select(*cols, (F.coalesce("end", F.lit(0)) + F.col("place")).alias("offset"),
                     F.lit(sink.topic).alias("topic"), "partition")
     .write.partitionBy("topic", "partition").parquet(aside))
    if not files.rename(path(aside), done):
        raise OSError(f"the harvest could not be moved to {done}")
