"""Filter documents by joining them against narrow tables of document keys.

A document's composite key is its ``doc_id`` and ``text_hash``, so joins match the right rows even
when ids are null or duplicated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOCUMENT_KEY = ("doc_id", "text_hash")

# With a few numeric columns, this many rows produce a hash table of about 100 MB.
MAX_BROADCAST_ROWS = 1_000_000


def text_hash(docs: DataFrame) -> Column:
    """Return the hash of ``text``, the second part of the document key."""
    return F.xxhash64(docs["text"])


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized numeric table if small. Otherwise joins shuffle it."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def semi_join_documents(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the documents, unchanged, whose key is in the materialized ``keys_df``."""
    return _join_on_document_key(docs, keys_df, "left_semi")


def anti_join_documents(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the documents, unchanged, whose key is not in the materialized ``keys_df``."""
    return _join_on_document_key(docs, keys_df, "left_anti")


def _join_on_document_key(docs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Join on the document key, broadcasting a small key table to avoid shuffling the texts."""
    keys = broadcast_if_small(keys_df.select(*DOCUMENT_KEY))
    condition = docs["doc_id"].eqNullSafe(keys["doc_id"]) & (
        text_hash(docs) == keys["text_hash"]
    )
    return docs.join(keys, condition, how)
