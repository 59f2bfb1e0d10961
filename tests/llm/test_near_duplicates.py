import random
import re
import string

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from kickstand.llm import queries
from kickstand.llm.near_duplicates import (
    SimHashConfig,
    find_similar_pairs,
    drop_near_duplicates,
    group_near_duplicates,
)
from kickstand.runtime import create_small_df
from tests.helpers import as_multiset, input_rows
from tests.llm.helpers import (
    EDGE_CASE_DOCUMENTS,
    documents,
    make_text,
    with_conflicting_columns,
    make_words,
    write_table,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + 3]).encode(), seed=42)
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_groups(rows):
    """Group near-duplicates by comparing every pair of fingerprints."""
    fingerprints, groups = [(row[0], fingerprint(row[1])) for row in rows], []
    for member in fingerprints:
        matching_groups = [
            g
            for g in groups
            if any((member[1] ^ other).bit_count() <= 2 for _, other in g)
        ]
        groups = [group for group in groups if group not in matching_groups] + [
            sum(matching_groups, [member])
        ]
    return [
        (
            doc_id,
            f"{value:016x}",
            min((n for n, _ in group if n is not None), default=None),
        )
        for group in groups
        for doc_id, value in group
    ]


def make_near_duplicate_chains():
    """Yield texts that each differ from the previous by one word, so a chain's endpoints are dissimilar."""
    words = make_words("drift", 1500)
    for i in range(60):
        words[25 * i] = "edit"
        yield 200 - i, " ".join(words)


@pytest.mark.parametrize(
    "simhash",
    [
        SimHashConfig(),
        SimHashConfig(max_bucket=4),
        SimHashConfig(3, 3, max_bucket=40),
        SimHashConfig(max_distance=0),
    ],
)
def test_blocking_finds_all_similar_pairs_despite_skewed_buckets(spark, simhash):
    rng = random.Random(8)
    centres = [rng.getrandbits(64) for _ in range(30)]
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randrange(5)))
        for centre, bits in [(centres[0], range(3, 64, 6))] * 600
        + [(centre, range(64)) for centre in centres] * 10
    }
    signed_fingerprints = sorted(
        np.array(list(fingerprints), np.uint64).view(np.int64).tolist()
    )
    expected = [
        (left, right)
        for i, left in enumerate(signed_fingerprints)
        for right in signed_fingerprints[i + 1 :]
        if ((left ^ right) % (1 << 64)).bit_count() <= simhash.max_distance
    ]
    fingerprints_df = create_small_df(
        spark, [(value,) for value in signed_fingerprints], "fingerprint long"
    )
    assert as_multiset(find_similar_pairs(fingerprints_df, simhash)) == as_multiset(
        expected
    )


def test_query_matches_brute_force(spark, medium_dir):
    expected = brute_force_groups(input_rows(medium_dir, "documents"))
    assert as_multiset(queries.near_duplicate_groups(spark, medium_dir)) == as_multiset(
        expected
    )


def test_handles_edge_case_rows_chains_and_many_duplicates(
    spark, tmp_path, no_broadcasts, slice_early
):
    duplicates = [(1000 + i, make_text("flood", 12)) for i in range(200)]
    rows = [*EDGE_CASE_DOCUMENTS, *make_near_duplicate_chains(), *duplicates]
    rows += [(60, "two\twords"), (61, "ÉTÉ"), (62, "été")]
    result = queries.near_duplicate_groups(
        spark, write_table(tmp_path, "documents", rows)
    )
    assert as_multiset(result) == as_multiset(brute_force_groups(rows))


def test_deduplication_keeps_one_row_per_group(spark):
    duplicates = [
        (None, make_text("twice", 30)),
        (70, make_text("one of two", 30).upper()),
    ]
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_DOCUMENTS + duplicates),
        "fingerprint",
        "text_hash",
        "count",
        "row",
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = {row for row in EDGE_CASE_DOCUMENTS if row[0] not in (1, 2)}
    assert as_multiset(deduplicated_df.select("doc_id", "text")) == as_multiset(
        expected
    )


def test_handles_empty_table(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []
