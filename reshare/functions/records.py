"""Column functions over topic records (``key, value, topic, partition, offset,
timestamp, headers``).

A record's identity is ``(topic, partition, offset)``; an export may hold the
same record twice, and the two rows are then equal in every column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORD_ID = ["topic", "partition", "offset"]
DEFAULT_TOPIC = "social-posts"


def raw_text(value: Column | str = "value") -> Column:
    """The value bytes reinterpreted as a string, without any repair."""
    return F.col(value).cast("string") if isinstance(value, str) else value.cast("string")


def utf8_text(value: Column | str = "value") -> Column:
    """The value decoded as UTF-8, each invalid byte sequence replaced by U+FFFD.

    A null value stays null and an empty value gives the empty string.
    """
    return F.make_valid_utf8(raw_text(value))


def key_text(key: Column | str = "key") -> Column:
    """The record key as text (U+FFFD for invalid bytes); null for a null key."""
    return utf8_text(key)


def header_value(name: str, headers: Column | str = "headers") -> Column:
    """Bytes of the first header called ``name``; null when there is none."""
    hs = F.col(headers) if isinstance(headers, str) else headers
    return F.get(F.filter(hs, lambda h: h["key"] == F.lit(name)), 0)["value"]


def decimal_id(text: Column) -> Column:
    """A BIGINT from decimal digit text; null unless the text is only digits
    and fits in 64 bits."""
    return F.when(text.rlike(r"^[0-9]{1,19}$"), text.try_cast("bigint"))


def viewer_id_header(headers: Column | str = "headers") -> Column:
    """The harvesting viewer: the first ``viewer_id`` header as a decimal id."""
    return decimal_id(raw_text(header_value("viewer_id", headers)))


def of_topic(records: DataFrame, topic: str | None) -> DataFrame:
    """Records of one topic; all topics when ``topic`` is None.  The filter
    reaches the Parquet scan as a pushed predicate."""
    if topic is None:
        return records
    return records.where(F.col("topic") == F.lit(topic))


def distinct_records(records: DataFrame, id_cols: list[str] | None = None) -> DataFrame:
    """One row per record identity, dropping exported copies.

    Copies are equal in every column, so keeping any one of them is exact.
    Callers project to the columns they need first, so the shuffle carries
    only narrow rows.
    """
    return records.dropDuplicates(id_cols or RECORD_ID)
