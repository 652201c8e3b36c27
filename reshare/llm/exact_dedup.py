"""Exact copies of texts, found with a two-pass Bloom filter.

Texts are equal when they are identical after every run of ASCII white space
is replaced by one space.  The first pass counts how many digests hit each
filter slot; slots hit at least twice are set in a bitmap of bounded size.
The second pass tests every digest against that bitmap: a digest with a clear
slot occurs once, so its row passes straight through.  Only the rows that may
be repeated are shuffled and compared by their full SHA-256 digest, which
also removes the filter's false alarms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reshare.llm.columns import all_columns, column
from reshare.session import shared_dir

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SLOTS_PER_DIGEST = 2
BITS_PER_ROW = 32
MAX_FILTER_BYTES = 64 << 20


def text_digest(text: Column) -> Column:
    """Lowercase hex SHA-256 of the text with white space collapsed; null
    counts as the empty text."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " "), 256)


def _slot(digest: Column, number: int, bits: int) -> Column:
    return F.pmod(F.xxhash64(digest, F.lit(number)), F.lit(bits)) + 1


class RepeatFilter:
    """Bitmap of the filter slots that at least two digests hit.

    The bitmap takes ``BITS_PER_ROW`` bits a row up to ``max_bytes``, which
    bounds what is broadcast.  Beyond that size more rows raise a false alarm
    and are compared by digest; the result stays the same.
    """

    def __init__(self, digests: DataFrame, rows: int, max_bytes: int = MAX_FILTER_BYTES):
        self.bits = min(max(rows * BITS_PER_ROW, 1 << 15), max_bytes * 8)
        slots = F.explode(F.array(*[_slot(F.col("digest"), k, self.bits)
                                    for k in range(SLOTS_PER_DIGEST)]))
        hits = digests.select(slots.alias("slot")).groupBy("slot").agg(F.count("*").alias("hits"))
        self.bitmap = (hits.where("hits > 1")
                       .groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
                       .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bitmap")))

    def test(self, rows: DataFrame) -> DataFrame:
        """``rows`` (with a ``digest`` column) plus ``repeated``: false when
        the digest certainly occurs once."""
        tested = rows.withColumn("repeated", F.lit(True))
        for k in range(SLOTS_PER_DIGEST):
            slot = _slot(F.col("digest"), k, self.bits)
            position = F.bitmap_bit_position(slot)
            byte = F.conv(F.hex(F.substring(F.col("bitmap"), (position / 8).cast("int") + 1,
                                            F.lit(1))), 16, 10).cast("int")
            is_set = F.expr("shiftright(_byte, _bit) & 1") == 1
            tested = (tested.withColumn("bucket", F.bitmap_bucket_number(slot))
                      .join(F.broadcast(self.bitmap), "bucket", "left")
                      .withColumns({"_byte": F.coalesce(byte, F.lit(0)),
                                    "_bit": (position % 8).cast("int")})
                      .withColumn("repeated", F.col("repeated") & is_set)
                      .drop("bucket", "bitmap", "_byte", "_bit"))
        return tested


def _digest_table(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, digest`` of every row, kept in the shared folder so that texts
    are read and hashed once."""
    shared_dir(docs.sparkSession)
    return docs.select(F.col(id_col).alias("id"),
                       text_digest(F.col(text_col)).alias("digest")).checkpoint()


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 max_filter_bytes: int = MAX_FILTER_BYTES) -> DataFrame:
    """One row per input row: ``id, keep_id, group_size, kept, digest``.

    ``keep_id`` is the smallest id among the rows of equal text and
    ``group_size`` counts those rows.  ``kept`` is true for exactly one row of
    each group: of rows that repeat both id and text one stays.  Null ids rank
    after all others.  Null and empty texts are equal.  An empty table gives
    an empty result.  Other columns are ignored.
    """
    digests = (_digest_table(docs, id_col, text_col)
               .withColumn("row", F.monotonically_increasing_id()))
    tested = RepeatFilter(digests, digests.count(), max_filter_bytes).test(digests)
    once = tested.where(~F.col("repeated")).select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "digest")
    maybe = tested.where("repeated").select("id", "digest", "row")
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row"))
    groups = maybe.groupBy("digest").agg(first.alias("first"), F.count("*").alias("group_size"))
    compared = maybe.join(groups, "digest").select(
        "id", F.col("first.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), "digest")
    return once.unionByName(compared)


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      max_filter_bytes: int = MAX_FILTER_BYTES) -> DataFrame:
    """``docs`` with one row of each group of equal texts, the one with the
    smallest id; all columns stay, whatever their names.

    Rows whose digest occurs once never leave their task.  Of the others,
    each task sends at most one row per text through the shuffle.
    """
    digests = _digest_table(docs, id_col, text_col)
    packed = docs.select(F.struct(*all_columns(docs)).alias("doc"),
                         column(docs, id_col).alias("id"), text_digest(column(docs, text_col)).alias("digest"))
    tested = RepeatFilter(digests, digests.count(), max_filter_bytes).test(packed)
    order = Window.partitionBy("digest").orderBy(F.col("id").asc_nulls_last())
    firsts = (tested.where("repeated").withColumn("place", F.row_number().over(order))
              .where("place = 1").select("doc"))
    return tested.where(~F.col("repeated")).select("doc").union(firsts).select("doc.*")
