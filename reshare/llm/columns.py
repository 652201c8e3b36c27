"""Columns of tables that may have any names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def column(docs: DataFrame, name: str) -> Column:
    """The column called exactly ``name``, dots and backticks included."""
    return docs["`" + name.replace("`", "``") + "`"]


def all_columns(docs: DataFrame) -> list[Column]:
    return [column(docs, name) for name in docs.columns]
