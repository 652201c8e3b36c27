"""Encoding posts as keyed topic records.

* The key is the friend's account id as decimal ASCII bytes.
* The value is the post's JSON text with every field kept, made ASCII-only:
  each non-ASCII character becomes ``\\uXXXX`` escapes (a surrogate pair for
  characters beyond the Basic Multilingual Plane).  Outside strings JSON is
  ASCII already, so escaping characters one by one never changes the parsed
  value.  Text that is ASCII already passes through untouched.
* The partition is ``crc32(key) mod P``, never negative, so a key always
  lands in one partition.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_json(text: Column) -> Column:
    """JSON text with every non-ASCII character escaped as ``\\uXXXX``."""
    chars = F.split(text, "")
    escaped = F.transform(chars, lambda c: F.when(
        F.octet_length(c) == 1, c).otherwise(
        F.regexp_replace(F.hex(F.encode(c, "UTF-16BE")), "(.{4})", r"\\u$1")))
    return F.when(F.octet_length(text) == F.length(text), text).otherwise(
        F.array_join(escaped, ""))


def record_key(account_id: Column) -> Column:
    """Decimal text of the account id, as bytes."""
    return account_id.cast("string").cast("binary")


def record_value(post_text: Column) -> Column:
    """The post's ASCII JSON text, as bytes."""
    return ascii_json(post_text).cast("binary")


def key_partition(key: Column, partitions: int) -> Column:
    """``crc32(key) mod partitions``, non-negative."""
    return F.pmod(F.crc32(key), F.lit(partitions)).cast("int")
