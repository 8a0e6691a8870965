"""Shared corpus conventions for null handling, word boundaries and document keys."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"
MAX_DOC_ID = 2**63 - 1


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit("")).alias("text")


def has_word(text: Column) -> Column:
    """Check that `text` is not blank. Unlike matching `NON_WHITESPACE_PATTERN`, trimming avoids decoding all of it."""
    return F.ltrim(text, F.lit(string.whitespace)) != ""


def doc_id_sort_key() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID))


def document_key() -> Column:
    """Build a sortable key that identifies a document even with duplicate or null ids. Duplicate rows share a key."""
    return F.struct(
        doc_id_sort_key().alias("id"), F.xxhash64("text").alias("version")
    ).alias("document")


def text_digest() -> Column:
    """Compute a 128-bit hash of `text` for equality comparisons. A null text hashes like the empty string."""
    return F.struct(
        F.xxhash64(text_or_empty()), F.xxhash64(F.lit(0), text_or_empty())
    ).alias("digest")


def select_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select `doc_id`, a non-null `text` and `extra_columns`, dropping other columns to avoid name collisions."""
    return docs.select(F.col("doc_id").cast("long"), text_or_empty(), *extra_columns)


def wrap_with_document_key(docs: DataFrame) -> DataFrame:
    """Select the `document` key and nest all original columns in a `row` struct to avoid name collisions."""
    return docs.select(document_key(), F.struct("*").alias("row"))
