"""Parsing post JSON into typed columns, with a reason for every rejection.

The fields the jobs read, and their declared JSON types:

======================================  ==========================
field                                    type
======================================  ==========================
id, retweeted_status.id                  integer or string
user, retweeted_status,                  object
retweeted_status.user
user.screen_name,                        string
retweeted_status.user.screen_name
retweeted_status.user.following          boolean
retweeted_status.retweet_count,          integer within INT
retweeted_status.favorite_count
======================================  ==========================

A field that is missing or JSON ``null`` is fine; a nested field is checked
only when its parent is an object.  Names are case-sensitive.  A record is a
*valid post* when its value is UTF-8 text of one JSON object with no type
error; the first failing check gives the reason: ``null``, ``empty``,
``not_utf8``, ``not_json``, ``not_object`` or ``type_error``.

Records are parsed once with ``from_json`` and a schema holding only the
read fields, so the parser skips everything else in a post.  Objects,
booleans and counters are typed in the schema: a value of another type marks
the record corrupt.  Ids and handles must keep their exact JSON type, so
they are read as small ``VARIANT`` values and their type is checked.  Only
the rare corrupt or non-object records are parsed a second time, into a
``VARIANT``, to tell invalid JSON apart from a type error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reshare.functions.records import raw_text

INT_MIN = -(2 ** 31)
INT_MAX = 2 ** 31 - 1

# The fields read from a post, with their JSON path and declared kind.
READ_FIELDS = [
    ("id", "$.id", "id"),
    ("user", "$.user", "object"),
    ("user.screen_name", "$.user.screen_name", "string"),
    ("retweeted_status", "$.retweeted_status", "object"),
    ("retweeted_status.id", "$.retweeted_status.id", "id"),
    ("retweeted_status.user", "$.retweeted_status.user", "object"),
    ("retweeted_status.user.screen_name", "$.retweeted_status.user.screen_name", "string"),
    ("retweeted_status.user.following", "$.retweeted_status.user.following", "boolean"),
    ("retweeted_status.retweet_count", "$.retweeted_status.retweet_count", "int"),
    ("retweeted_status.favorite_count", "$.retweeted_status.favorite_count", "int"),
]

# Reasons a record is not a usable post, in the order they are checked.
REASONS = ["null", "empty", "not_utf8", "not_json", "not_object", "type_error"]

JSON_SPACE = " \t\n\r"


def _node(doc: Column, path: str) -> Column:
    return F.variant_get(doc, path, "variant")


def _present(node: Column) -> Column:
    """The field exists and is not JSON null."""
    return node.isNotNull() & ~F.is_variant_null(node)


def is_object(node: Column) -> Column:
    """True when a variant holds a JSON object.  Casting to an empty struct
    succeeds only for objects and reads none of their fields."""
    return F.try_variant_get(node, "$", "struct<>").isNotNull()


def _is_id(kind: Column) -> Column:
    """Integers and strings.  Whole numbers of fewer than 19 digits are BIGINT
    unless they were written with a fraction, as in 5.0."""
    return (kind == "BIGINT") | (kind == "STRING") | kind.rlike(r"^DECIMAL\((19|[23][0-9]),0\)$")


def _kind_ok(node: Column, kind: str) -> Column:
    if kind == "object":
        return is_object(node)
    t = F.schema_of_variant(node)
    if kind == "id":
        return _is_id(t)
    if kind == "string":
        return t == "STRING"
    if kind == "boolean":
        return t == "BOOLEAN"
    if kind == "int":
        n = F.try_variant_get(node, "$", "bigint")
        return (t == "BIGINT") & n.between(INT_MIN, INT_MAX)
    raise ValueError(kind)


def field_type_error(doc: Column, path: str, kind: str) -> Column:
    """True when the field at ``path`` is present, non-null and of another
    type.  Missing parents make the field absent, so it is not checked."""
    node = _node(doc, path)
    return F.coalesce(_present(node) & ~_kind_ok(node, kind), F.lit(False))


def any_type_error(doc: Column) -> Column:
    errors = [field_type_error(doc, path, kind) for _, path, kind in READ_FIELDS]
    out = errors[0]
    for e in errors[1:]:
        out = out | e
    return out


def edge_char(text: Column, first: bool) -> Column:
    """The first (or last) character that is not JSON white space.  Only a
    short window of bytes at the edge is decoded and trimmed, unless it is
    all white space; white space and the JSON brackets are single bytes, so
    a character cut at the window's far end never matters."""
    raw = text.cast("binary")
    window = (F.substring(raw, 1, 64) if first else F.substring(raw, -64, 64)).cast("string")
    trimmed = F.ltrim(window, F.lit(JSON_SPACE)) if first else F.rtrim(window, F.lit(JSON_SPACE))
    near = F.substring(trimmed, 1 if first else -1, 1)
    whole = F.substring(F.btrim(text, F.lit(JSON_SPACE)), 1 if first else -1, 1)
    return F.coalesce(F.nullif(near, F.lit("")), whole)


def _closes_nothing(text: Column) -> Column:
    """Whether text that parses inside an array leaves that array open.  Only
    text with an object or value right before a closing bracket can fail."""
    as_field = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}")))
    return F.when(text.rlike(r"\}\s*\]|^\s*[^{\s]"), as_field.isNotNull()).otherwise(F.lit(True))


def json_document(text: Column) -> Column:
    """The parsed document of valid UTF-8 text, or null when the text is not
    exactly one JSON value.

    The variant parser stops after the first value.  The text is therefore
    parsed as the only element of an array, where anything after the value is
    an error, unless it closes the array itself; such text fails as the value
    of an object's field.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    alone = F.try_variant_get(listed, "$[1]", "variant").isNull()
    return F.when(F.is_valid_utf8(text) & alone & _closes_nothing(text), F.try_variant_get(listed, "$[0]", "variant"))


def rejection_reason(value: Column, text: Column, doc: Column) -> Column:
    """Why a record is not a usable post; null for a valid post."""
    return (F.when(value.isNull(), F.lit("null"))
            .when(text.rlike(r"^\s*$"), F.lit("empty"))
            .when(~F.is_valid_utf8(text), F.lit("not_utf8"))
            .when(doc.isNull(), F.lit("not_json"))
            .when(~is_object(doc), F.lit("not_object"))
            .when(any_type_error(doc), F.lit("type_error")))


POST_COLUMNS = ["post_id", "has_user", "friend_id", "friend_screen_name", "created_at_text", "is_repost",
                "original_id", "original_created_at_text", "author_id", "author_screen_name",
                "author_following", "retweet_count", "favorite_count"]


# The read fields as a from_json schema; ids and handles stay VARIANT so
# their exact JSON type can be checked.  The text is parsed as the only
# element of an array, so that text after the post is an error.
POST_SCHEMA = (
    "__record__ ARRAY<STRUCT<id: VARIANT, created_at: VARIANT, "
    "user: STRUCT<id: VARIANT, screen_name: VARIANT>, "
    "retweeted_status: STRUCT<id: VARIANT, created_at: VARIANT, "
    "user: STRUCT<id: VARIANT, screen_name: VARIANT, following: BOOLEAN>, "
    "retweet_count: INT, favorite_count: INT>>>, "
    "__unparsed_record__ STRING")

PARSE_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
                 "columnNameOfCorruptRecord": "__unparsed_record__"}


def _is_kind(v: Column, kind: str) -> Column:
    """Null-safe type test of a small variant: true when null or of ``kind``."""
    t = F.schema_of_variant(v)
    ok = _is_id(t) if kind == "id" else t == "STRING"
    return F.coalesce(~_present(v) | ok, F.lit(True))


def _variant_text(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def _variant_bigint(v: Column) -> Column:
    return F.when(F.schema_of_variant(v) == "BIGINT", F.try_variant_get(v, "$", "bigint"))


def _variant_string(v: Column) -> Column:
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def parse_records(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parse each record's value once and add the post columns.

    Returns ``keep`` (default: every record column but the value) plus
    ``reason`` (null for a valid post), ``valid`` and the columns named in
    :data:`POST_COLUMNS`.  The parse runs inside a generator so that filters
    on the result cannot be pushed below it and repeat it.
    """
    keep = keep if keep is not None else [c for c in records.columns if c != "value"]
    text = raw_text("value")
    edges = records.select(
        *keep, "value",
        F.inline(F.array(F.struct(edge_char(text, True).alias("_head"),
                                  edge_char(text, False).alias("_tail")))))
    head, tail = F.col("_head"), F.col("_tail")
    closed = (F.when(head == "{", tail == "}")
              .when(head == "[", tail == "]")
              .when(head == '"', tail == '"')
              .otherwise(F.lit(True)))
    usable = F.is_valid_utf8(text) & closed
    staged = edges.select(
        *keep, F.col("value").alias("_value"),
        F.inline(F.array(F.struct(
            usable.alias("_closed"), (head == "{").alias("_brace"),
            F.when(usable & (head == "{"),
                   F.from_json(F.concat(F.lit('{"__record__":['), text, F.lit("]}")), POST_SCHEMA, PARSE_OPTIONS))
            .alias("_p")))))
    parsed = F.col("_p")
    p = F.get(parsed["__record__"], F.lit(0))
    value_text = raw_text("_value")
    parses = json_document(value_text).isNotNull()
    whole = (F.size(parsed["__record__"]) == 1) & _closes_nothing(value_text)
    blank = (F.substring(value_text, 1, 1).rlike(r"^\s?$")
             & value_text.rlike(r"^\s*$"))
    kinds_ok = (_is_kind(p["id"], "id") & _is_kind(p["user"]["screen_name"], "string")
                & _is_kind(p["retweeted_status"]["id"], "id")
                & _is_kind(p["retweeted_status"]["user"]["screen_name"], "string"))
    reason = (F.when(F.col("_value").isNull(), F.lit("null"))
              .when(blank, F.lit("empty"))
              .when(~F.is_valid_utf8(value_text), F.lit("not_utf8"))
              .when(~F.col("_closed"), F.lit("not_json"))
              .when(~F.col("_brace"), F.when(parses, F.lit("not_object")).otherwise("not_json"))
              .when(parsed["__unparsed_record__"].isNotNull() | ~F.coalesce(whole, F.lit(False)),
                    F.when(parses, F.lit("type_error")).otherwise("not_json"))
              .when(~kinds_ok, F.lit("type_error")))
    judged = staged.select(*keep, "_p", F.inline(F.array(F.struct(reason.alias("reason")))))
    valid = F.col("reason").isNull()
    rs, user = p["retweeted_status"], p["user"]
    cols = {
        "post_id": _variant_text(p["id"]),
        "has_user": user.isNotNull(),
        "friend_id": _variant_bigint(user["id"]),
        "friend_screen_name": _variant_string(user["screen_name"]),
        "created_at_text": _variant_string(p["created_at"]),
        "is_repost": rs.isNotNull(),
        "original_id": _variant_text(rs["id"]),
        "original_created_at_text": _variant_string(rs["created_at"]),
        "author_id": _variant_bigint(rs["user"]["id"]),
        "author_screen_name": _variant_string(rs["user"]["screen_name"]),
        "author_following": rs["user"]["following"],
        "retweet_count": rs["retweet_count"],
        "favorite_count": rs["favorite_count"],
    }
    return judged.select(*keep, "reason", valid.alias("valid"),
                         *[F.when(valid, c).alias(name) for name, c in cols.items()])


def valid_posts(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Only the valid posts of :func:`parse_records`."""
    return parse_records(records, keep).where(F.col("valid"))


# DuckDB SQL for the valid posts of topic social-posts over the
# ``topic_records`` view, with the same field rules as ``parse_records``;
# the reference queries of the ranking jobs build on it.
VALID_POSTS_SQL = """
SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS ts, headers,
       json_extract_string(txt, '$.id') AS post_id,
       json_extract_string(txt, '$.user.screen_name') AS friend_screen_name,
       CASE WHEN json_type(txt, '$.user.id') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(txt, '$.user.id') AS BIGINT) END AS friend_id,
       coalesce(json_type(txt, '$.retweeted_status'), 'NULL') <> 'NULL' AS is_repost,
       json_extract_string(txt, '$.retweeted_status.id') AS original_id,
       CASE WHEN json_type(txt, '$.retweeted_status.user.id') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(txt, '$.retweeted_status.user.id') AS BIGINT) END AS author_id,
       json_extract_string(txt, '$.retweeted_status.user.screen_name') AS author_screen_name,
       CAST(json_extract(txt, '$.retweeted_status.user.following') AS BOOLEAN) AS author_following,
       CAST(json_extract(txt, '$.retweeted_status.retweet_count') AS INTEGER) AS retweet_count,
       CAST(json_extract(txt, '$.retweeted_status.favorite_count') AS INTEGER) AS favorite_count
FROM (SELECT *, CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS txt
      FROM topic_records WHERE topic = 'social-posts') AS r
WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
  AND coalesce(json_type(txt, '$.id'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'VARCHAR')
  AND coalesce(json_type(txt, '$.user'), 'NULL') IN ('NULL', 'OBJECT')
  AND coalesce(json_type(txt, '$.user.screen_name'), 'NULL') IN ('NULL', 'VARCHAR')
  AND coalesce(json_type(txt, '$.retweeted_status'), 'NULL') IN ('NULL', 'OBJECT')
  AND coalesce(json_type(txt, '$.retweeted_status.id'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'VARCHAR')
  AND coalesce(json_type(txt, '$.retweeted_status.user'), 'NULL') IN ('NULL', 'OBJECT')
  AND coalesce(json_type(txt, '$.retweeted_status.user.screen_name'), 'NULL') IN ('NULL', 'VARCHAR')
  AND coalesce(json_type(txt, '$.retweeted_status.user.following'), 'NULL') IN ('NULL', 'BOOLEAN')
  AND (coalesce(json_type(txt, '$.retweeted_status.retweet_count'), 'NULL') = 'NULL'
       OR (json_type(txt, '$.retweeted_status.retweet_count') IN ('BIGINT', 'UBIGINT')
           AND TRY_CAST(json_extract(txt, '$.retweeted_status.retweet_count') AS INTEGER) IS NOT NULL))
  AND (coalesce(json_type(txt, '$.retweeted_status.favorite_count'), 'NULL') = 'NULL'
       OR (json_type(txt, '$.retweeted_status.favorite_count') IN ('BIGINT', 'UBIGINT')
           AND TRY_CAST(json_extract(txt, '$.retweeted_status.favorite_count') AS INTEGER) IS NOT NULL))
"""
