"""Shared document column expressions and a helper to join operator decisions back to input rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from stationlab.lookup import LookupTable


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text``."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def digest(text: Column | str) -> Column:
    """Return a 128-bit hash, as a struct of ``high`` and ``low``, to shuffle instead of the text."""
    return struct(xxhash64(text).alias("high"), xxhash64(lit(1), text).alias("low"))


def document_key() -> Column:
    """Return a composite key that sorts by id and distinguishes texts with null or duplicate ids."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return struct(doc_id, xxhash64(text_or_empty()).alias("text_hash"))


def join_decisions(docs: DataFrame, decisions: DataFrame, how: str) -> DataFrame:
    """Join ``docs`` to ``decisions``, whose ``document`` column holds a ``document_key``.

    Each input row is nested in the struct ``row`` to avoid column name collisions.
    Texts are shuffled only if ``decisions`` is too large to broadcast.
    """
    keyed_docs = docs.select(struct("*").alias("row"), document_key().alias("document"))
    return LookupTable(decisions, ["document"]).join(keyed_docs, how)
