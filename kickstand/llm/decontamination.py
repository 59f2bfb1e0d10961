"""Detect benchmark contamination in documents using weighted shingles and only Spark built-ins.

1. Select each item's rarest shingles as anchors, until the remaining shingles weigh too little to
   reach the similarity threshold. Every matching passage therefore contains an anchor (the prefix
   filter of Chaudhuri, Ganti and Kaushik, "A primitive operator for similarity joins in data
   cleaning", ICDE 2006).
2. Look up the shingle at every word position of every document in the anchor index.
3. In the candidate span around each hit, score every item-length passage against the item with a
   single running sum.

Step 2 is a broadcast join, so only the candidate spans of step 3 are shuffled. SimHash distance is
reported but not used to filter matches, since a few edited words can flip many fingerprint bits.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kickstand.llm.selection import (
    DOCUMENT_KEY,
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    text_hash,
    anti_join_documents,
)
from kickstand.runtime import materialize

# Words are runs of letters, marks and digits. Kana and Han are unspaced, so each character is a word.
_CJK_RANGES = r"\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
_WORD_PATTERN = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{_CJK_RANGES}]]+|[{_CJK_RANGES}]"

# Weights are fixed-point integers, so rounding errors cannot build up in running sums or break ties.
_ITEM_WEIGHT = 1 << 60


@dataclass(frozen=True, kw_only=True)
class DecontaminationConfig:
    """Shingle size, similarity threshold and size limit for the broadcast anchor index.

    ``max_index_rows`` does not affect results. A larger index is broadcast in batches, with one
    pass over the documents per batch.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    max_index_rows: int = MAX_BROADCAST_ROWS

    def __post_init__(self) -> None:
        if self.shingle_words < 1:
            raise ValueError("a search needs a shingle length")


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return one row per document (``doc_id``, ``text_hash``) and ``item_id`` found in it.

    A passage starts at any word and has the item's length, unless the text ends first.
    ``start_word`` (zero-based), ``distance`` (SimHash Hamming distance to the item) and
    ``similarity`` describe the most similar passage, with ties going to the earliest. Similarity is
    the fraction of the item's shingle weight found in the passage. A shingle that occurs in n
    distinct items has weight 1/n, which down-weights boilerplate.

    Matching ignores case and punctuation, and texts are not truncated. A text or item that is null
    or has no words never matches, and empty input gives empty output. An item that is shorter than
    a shingle must match word for word. Null IDs are preserved, duplicate rows are reported once,
    and other columns are ignored.
    """
    tokenized_items = items.select(
        "item_id", _split_words(items["text"]).alias("words")
    ).where("size(words) > 0")
    tokenized_items = materialize(
        tokenized_items.distinct().withColumn("item", F.xxhash64("words")), "items"
    )
    distinct_items = tokenized_items.select("item", "words").distinct()
    weights = materialize(
        _shingle_weights(distinct_items, config.shingle_words), "shingles"
    )

    tokenized_docs = docs.select(
        "doc_id",
        text_hash(docs).alias("text_hash"),
        _split_words(docs["text"]).alias("words"),
    )
    matches = _verify_candidates(
        _find_candidate_spans(tokenized_docs, weights, config), weights, config
    )
    sort_key = F.struct(-F.col("similarity"), "start_word")
    best_matches = (
        matches.groupBy(*DOCUMENT_KEY, "item")
        .agg(
            F.min_by(F.struct("start_word", "similarity", "words"), sort_key).alias(
                "best"
            )
        )
        .select(*DOCUMENT_KEY, "item", "best.*")
    )
    fingerprints = _with_word_hashes(tokenized_items).select(
        "item", "item_id", _simhash().alias("fingerprint")
    )
    distance = F.bit_count(_simhash().bitwiseXOR(F.col("fingerprint")))
    return (
        _with_word_hashes(best_matches)
        .join(fingerprints, "item")
        .select(
            *DOCUMENT_KEY,
            "item_id",
            "start_word",
            distance.alias("distance"),
            "similarity",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop documents flagged by ``find_contamination``. Keep the rest, including null texts, as is."""
    contaminated_keys = (
        find_contamination(docs, items, config).select(*DOCUMENT_KEY).distinct()
    )
    return anti_join_documents(docs, materialize(contaminated_keys, "leaks"))


def _split_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0)


def _with_word_hashes(df: DataFrame) -> DataFrame:
    return df.withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))


def _simhash() -> Column:
    """Compute the 64-bit SimHash as a per-bit majority vote over the word ``hashes``."""
    ones_count_sql = "aggregate(hashes, 0, (seen, word) -> seen + getbit(word, bit))"
    majority_bit_sql = (
        f"shiftleft(IF(2 * {ones_count_sql} > size(hashes), 1L, 0L), bit)"
    )
    return F.expr(
        f"aggregate(sequence(0, 63), 0L, (bits, bit) -> bits | {majority_bit_sql})"
    )


def _with_shingles(df: DataFrame) -> DataFrame:
    """Explode to one row per shingle of ``shingle_words`` words, without copying the word arrays."""
    positions = F.expr("sequence(0, greatest(size(hashes) - shingle_words, 0))")
    shingle = F.expr("xxhash64(slice(hashes, position + 1, shingle_words))")
    return df.withColumn("position", F.explode(positions)).withColumn(
        "shingle", shingle
    )


def _shingle_weights(items: DataFrame, shingle_size: int) -> DataFrame:
    """Compute the occurrence count and normalized weight per occurrence for each item and shingle."""
    hashed_items = _with_word_hashes(items).withColumns(
        {
            "item_words": F.size("words"),
            "shingle_words": F.least(F.size("words"), F.lit(shingle_size)),
        }
    )
    shingle_counts = (
        _with_shingles(hashed_items)
        .groupBy("item", "item_words", "shingle_words", "shingle")
        .agg(F.count("*").alias("in_item"))
    )
    weights = shingle_counts.groupBy("shingle").agg((1 / F.count("*")).alias("weight"))
    item_weight = F.sum(F.col("weight") * F.col("in_item")).over(
        Window.partitionBy("item")
    )
    normalized_weight = (F.col("weight") / item_weight * _ITEM_WEIGHT).cast("long")
    return shingle_counts.join(weights, "shingle").select(
        *shingle_counts.columns, normalized_weight.alias("share")
    )


def _similarity(weight_sum: Column) -> Column:
    return F.round(weight_sum / _ITEM_WEIGHT, 9)


def _select_anchor_shingles(
    weights: DataFrame, config: DecontaminationConfig
) -> DataFrame:
    """Drop each item's most common shingles, whose combined weight is below the match threshold."""
    running_window = Window.partitionBy("item").orderBy("share", "shingle")
    cumulative_similarity = _similarity(
        F.sum(F.col("share") * F.col("in_item")).over(running_window)
    )
    return (
        weights.withColumn("so_far", cumulative_similarity)
        .where(F.col("so_far") >= config.min_similarity)
        .select("shingle", "item", "item_words", "shingle_words")
        .withColumn("number", F.monotonically_increasing_id())
    )


def _find_candidate_spans(
    docs: DataFrame, weights: DataFrame, config: DecontaminationConfig
) -> DataFrame:
    """Find distinct candidate spans. Any passage with an anchor of its item lies fully within one."""
    anchors = materialize(_select_anchor_shingles(weights, config), "anchors")
    shingle_sizes = [
        row[0] for row in weights.select("shingle_words").distinct().collect()
    ]
    shingles = _text_shingles(docs, shingle_sizes or [config.shingle_words])

    num_batches = max(1, math.ceil(anchors.count() / config.max_index_rows))
    batches = (
        anchors.where(F.col("number") % num_batches == i) for i in range(num_batches)
    )
    span_dfs = [
        materialize(_probe_anchor_index(shingles, batch), "stretches")
        for batch in batches
    ]
    return (
        span_dfs[0]
        if num_batches == 1
        else _span_start_offsets(reduce(DataFrame.union, span_dfs))
    )


def _text_shingles(docs: DataFrame, shingle_sizes: Sequence[int]) -> DataFrame:
    docs_per_size = _with_word_hashes(docs).withColumn(
        "shingle_words", F.explode(F.lit(list(shingle_sizes)))
    )
    return _with_shingles(docs_per_size).drop("shingle_words")


def _probe_anchor_index(shingles: DataFrame, anchors: DataFrame) -> DataFrame:
    """Return one candidate span per item-sized block with a hit: the block and its neighbours."""
    span_start_sql = "int(greatest(position div item_words - 1, 0) * item_words)"
    span_text_sql = "array_join(slice(words, first_word + 1, 3 * item_words), ' ')"
    return _span_start_offsets(
        shingles.join(F.broadcast(anchors), "shingle")
        .withColumn("first_word", F.expr(span_start_sql))
        .withColumn("stretch", F.expr(span_text_sql))
    )


def _span_start_offsets(hits: DataFrame) -> DataFrame:
    return hits.groupBy(
        *DOCUMENT_KEY, "item", "item_words", "shingle_words", "stretch"
    ).agg(F.min("first_word").alias("first_word"))


def _verify_candidates(
    spans: DataFrame, weights: DataFrame, config: DecontaminationConfig
) -> DataFrame:
    """Return each span's best passage, with its ``words``, if it meets the similarity threshold."""
    spans = spans.withColumns(
        {
            "place": F.struct(*DOCUMENT_KEY, "item", "first_word"),
            "words": F.split("stretch", " "),
        }
    )
    weight_lookup = broadcast_if_small(
        weights.select("item", "shingle", "in_item", "share")
    )
    matched_shingles = _with_shingles(_with_word_hashes(spans)).join(
        weight_lookup, ["item", "shingle"]
    )
    running_weight = F.sum("change").over(Window.partitionBy("place").orderBy("start"))
    sort_key = F.struct(-F.col("similarity"), "start")
    best_matches = (
        _sliding_weight_deltas(matched_shingles)
        .withColumn("similarity", _similarity(running_weight))
        .where(F.col("similarity") >= config.min_similarity)
        .groupBy("place")
        .agg(
            F.max("similarity").alias("similarity"),
            F.min_by("start", sort_key).alias("start"),
        )
    )
    return spans.join(best_matches, "place").selectExpr(
        *(*DOCUMENT_KEY, "item", "similarity"),
        "first_word + start AS start_word",
        "slice(words, start + 1, item_words) AS words",
    )


def _sliding_weight_deltas(matched_shingles: DataFrame) -> DataFrame:
    """Compute the changes in matched weight as a passage's ``start`` slides across its span.

    A shingle adds weight when it enters the sliding window and removes it when it leaves. If the
    item contains it n times, an occurrence counts only after the n-th previous one has left.
    """
    occurrence_window = Window.partitionBy("place", "shingle").orderBy("position")
    slot_window = Window.partitionBy("place", "shingle", "turn").orderBy("position")
    entry_offset = F.col("position") + F.col("shingle_words") - F.col("item_words")
    return (
        matched_shingles.select(
            "place",
            "shingle",
            "position",
            "in_item",
            "share",
            entry_offset.alias("since"),
        )
        .repartition("place")
        .withColumn("turn", F.row_number().over(occurrence_window) % F.col("in_item"))
        .withColumn(
            "since", F.greatest("since", F.lag("position", 1, -1).over(slot_window) + 1)
        )
        .selectExpr(
            "place", "stack(2, since, share, position + 1, -share) AS (start, change)"
        )
    )
