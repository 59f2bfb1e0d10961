"""Near-duplicate detection using SimHash and the pigeonhole principle.

Each fingerprint is split into d + 2 blocks. Fingerprints within Hamming distance d match on at
least two blocks, so joining on every pair of blocks finds all similar pairs. See Manku, Jain and
Das Sarma, "Detecting near-duplicates for web crawling" (WWW 2007).

Fingerprints are deduplicated before the join. A bucket that is still oversized, because of near
duplicates or corpus size, is split again on its unconstrained bits by the same principle. No pairs
are missed, and tasks only compare fingerprints within small buckets.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from kickstand.llm.selection import (
    DOCUMENT_KEY,
    semi_join_documents,
    text_hash,
    anti_join_documents,
)
from kickstand.llm.tasks import prepare_executors
from kickstand.operators.components import connected_components
from kickstand.operators.joins import lookup_join
from kickstand.runtime import materialize, create_small_df

_HASH_SEED = 42
_ALL_BITS = -1
_SHINGLES_PER_BATCH = 1 << 15
_BUCKET_KEY = ("free", "fixed")


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings. Documents match if fingerprints differ in at most ``max_distance`` bits.

    A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the text's
    shingles. A shingle is ``shingle_words`` words joined by a space, or all words of a shorter
    text. Text is split on ASCII whitespace, and only A-Z are lowercased. Buckets with more than
    ``max_bucket`` fingerprints are split further, which does not affect the result.
    """

    shingle_words: int = 3
    max_distance: int = 2
    max_bucket: int = 256

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 <= self.max_distance < self.max_bucket.bit_length()
        ):
            raise ValueError(
                "shingles need a word, and buckets room for 2 ** max_distance members"
            )


def group_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Group documents into connected components of near duplicates.

    Returns ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` and ``is_first`` for each
    row. ``component_id`` is the smallest id in the component. ``is_first`` marks the canonical
    document, which has that id, with ties broken by lowest text hash. Null ids sort last, so
    ``component_id`` is null only if every id in the component is null.

    Texts are fingerprinted without truncation. A text that is null or has no words gets fingerprint
    0 and is matched like any other. Duplicate rows are preserved, empty input gives empty output,
    and other columns are ignored.
    """
    prepare_executors(docs.sparkSession)
    fingerprint = _fingerprint(docs["text"], config.shingle_words).alias("fingerprint")
    hashed = docs.select("doc_id", text_hash(docs).alias("text_hash"), fingerprint)
    hashed = materialize(hashed, "fingerprints")

    min_key = F.min(F.struct(F.isnull("doc_id").alias("lacks_id"), *DOCUMENT_KEY))
    distinct = materialize(
        hashed.groupBy("fingerprint").agg(min_key.alias("first")), "distinct"
    )
    components = connected_components(find_similar_pairs(distinct, config))
    matched = distinct.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    matched = materialize(matched, "linked")
    component_keys = matched.groupBy("component").agg(F.min("first").alias("leader"))
    resolved = lookup_join(
        matched, materialize(component_keys, "leaders"), ("component",), "inner"
    )

    canonical = distinct.join(
        resolved.select("fingerprint", "leader"), "fingerprint", "left"
    )
    canonical = canonical.select(
        "fingerprint", F.coalesce("leader", "first").alias("first")
    )
    return lookup_join(
        hashed, materialize(canonical, "firsts"), ("fingerprint",), "inner"
    ).selectExpr(
        *hashed.columns,
        "first.doc_id AS component_id",
        "doc_id <=> first.doc_id AND text_hash = first.text_hash AS is_first",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return the canonical row, unchanged, of each ``group_near_duplicates`` component.

    If several rows share the canonical id and text, keep the one that sorts first as a string.
    """
    key_counts = (
        group_near_duplicates(docs, config).groupBy(*DOCUMENT_KEY, "is_first").count()
    )
    duplicates = materialize(key_counts.where("NOT is_first OR count > 1"), "surplus")
    unique_docs = anti_join_documents(docs, duplicates)
    tied_keys = duplicates.where("is_first")
    if tied_keys.isEmpty():
        return unique_docs
    row = F.struct(docs["*"])
    return unique_docs.union(
        semi_join_documents(docs, tied_keys)
        .groupBy(docs["doc_id"], text_hash(docs))
        .agg(F.min_by(row, row.cast("string")).alias("row"))
        .select("row.*")
    )


def find_similar_pairs(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each similar pair among distinct ``fingerprint`` values once, as ``node`` < ``other``.

    A bucket is keyed by its ``free`` bitmask and the ``fixed`` values of the remaining bits.
    """
    members = fingerprints.selectExpr("fingerprint", f"{_ALL_BITS}L AS free")
    masks = [_ALL_BITS]
    pairs, max_distance = [], config.max_distance
    while masks:
        entries = _split_buckets(members, masks, max_distance)
        buckets = materialize(
            entries.groupBy(*_BUCKET_KEY).count().where("count > 1"), "buckets"
        )
        entries = materialize(
            lookup_join(entries, buckets, _BUCKET_KEY, "inner"), "members"
        )
        is_oversized = F.col("count") > config.max_bucket
        pairs.append(
            _compare_within_buckets(entries.where(~is_oversized), max_distance)
        )
        members = entries.where(is_oversized).select("fingerprint", "free")
        masks = buckets.where(is_oversized).agg(F.collect_set("free")).first()[0]
    return reduce(DataFrame.union, pairs).distinct()


def _split_buckets(
    members: DataFrame, masks: list[int], max_distance: int
) -> DataFrame:
    """Expand each member to one row per sub-bucket. Its ``free`` bitmask must be in ``masks``."""
    bucket_exprs = ("fingerprint", "part AS free", "fingerprint & ~part AS fixed")
    splits = [
        (mask, submask)
        for mask in masks
        for submask in _sub_bucket_masks(mask, max_distance)
    ]
    if len(masks) == 1:
        submasks = F.array(*(F.lit(submask).cast("long") for _, submask in splits))
        return members.withColumn("part", F.explode(submasks)).selectExpr(*bucket_exprs)
    submasks = create_small_df(members.sparkSession, splits, "free long, part long")
    # Two buckets can produce the same sub-bucket, so deduplicate to count its members only once.
    return members.join(submasks, "free").selectExpr(*bucket_exprs).distinct()


def _sub_bucket_masks(free_mask: int, max_distance: int) -> set[int]:
    """Return the masks left after fixing any two blocks of the free bits, as signed longs."""
    bits = [
        bit
        for bit in (*(1 << shift for shift in range(63)), -(1 << 63))
        if free_mask & bit
    ]
    n_blocks = min(max_distance + 2, len(bits))
    blocks = [sum(bits[block::n_blocks]) for block in range(n_blocks)]
    return {sum(free_blocks) for free_blocks in combinations(blocks, max_distance)}


def _compare_within_buckets(entries: DataFrame, max_distance: int) -> DataFrame:
    left = entries.selectExpr(*_BUCKET_KEY, "fingerprint AS node")
    right = entries.selectExpr(*_BUCKET_KEY, "fingerprint AS other")
    return (
        left.join(right, list(_BUCKET_KEY))
        .where(f"node < other AND bit_count(node ^ other) <= {max_distance}")
        .select("node", "other")
    )


def _fingerprint(text: Column, shingle_words: int) -> Column:
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = (
            _compute_simhash(text.as_py() or b"", shingle_words) for text in texts
        )
        return pa.array(np.frombuffer(b"".join(fingerprints), "<i8"))

    return F.arrow_udf(simhash, "long")(text.cast("binary"))


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    """Compute a 64-bit SimHash. The text is bytes, so ``lower`` and ``split`` are ASCII-only."""
    words = text.lower().split()
    length = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(length)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_HASH_SEED))
    bit_counts, n_hashes = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bits = np.unpackbits(batch.view(np.uint8), bitorder="little").reshape(-1, 64)
        bit_counts = bit_counts + bits.sum(axis=0, dtype=np.uint16)
        n_hashes = n_hashes + len(batch)
    return np.packbits(2 * bit_counts > n_hashes, bitorder="little").tobytes()
