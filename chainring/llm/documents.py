"""Composite keys for documents whose ids may be null or duplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct, xxhash64

KEY_TYPE = "struct<doc_id: long, text_hash: long>"


def document_key(docs: DataFrame) -> Column:
    """Build ``key``, a null-safe join key made of the document id and a hash of the text."""
    doc_id = docs["doc_id"].cast("long")
    text_hash = xxhash64(docs["text"])
    return struct(doc_id.alias("doc_id"), text_hash.alias("text_hash")).alias("key")


def filter_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``key`` is in ``keys``."""
    return docs.join(keys, document_key(docs) == keys["key"], "left_semi")


def exclude_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``key`` is not in ``keys``."""
    return docs.join(keys, document_key(docs) == keys["key"], "left_anti")
