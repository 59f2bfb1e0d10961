import random
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from kickstand.llm import queries
from kickstand.llm.decontamination import (
    DecontaminationConfig,
    drop_contaminated,
    find_contamination,
)
from kickstand.runtime import create_small_df
from tests.helpers import as_multiset, input_rows
from tests.llm.helpers import (
    EDGE_CASE_DOCUMENTS,
    documents,
    make_text,
    with_conflicting_columns,
    make_words,
)


def make_benchmark_df(spark, rows):
    return create_small_df(spark, rows, "item_id bigint, text string")


def simhash(words):
    hashes = np.array([xxh64_intdigest(word.encode(), 42) for word in words], "<u8")
    return 2 * np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0) > len(
        words
    )


def shingles(text, length):
    return Counter(zip(*(text[offset:] for offset in range(length))))


def brute_force_leaks(texts, items, config):
    """Yield expected matches by comparing each benchmark item with each text at every word offset."""
    lengths = [min(len(item), config.shingle_words) for item in items]
    shingles_by_item = list(map(shingles, items, lengths))
    item_frequency = Counter(
        shingle for item_shingles in shingles_by_item for shingle in item_shingles
    )

    def weighted_count(shingle_counts):
        return sum(
            count / item_frequency[shingle] for shingle, count in shingle_counts.items()
        )

    for item_id, (item, length, item_shingles) in enumerate(
        zip(items, lengths, shingles_by_item)
    ):
        for doc_id, text in enumerate(texts):
            passages = [text[start : start + len(item)] for start in range(len(text))]
            overlaps = (
                weighted_count(shingles(passage, length) & item_shingles)
                for passage in passages
            )
            similarities = [
                round(overlap / weighted_count(item_shingles), 9)
                for overlap in overlaps
            ]
            if (max_similarity := max(similarities)) >= config.min_similarity:
                start = similarities.index(max_similarity)
                distance = int((simhash(passages[start]) != simhash(item)).sum())
                yield doc_id, item_id, start, distance, max_similarity


def assert_equals_brute_force(spark, texts, items, config=DecontaminationConfig()):
    docs = documents(spark, list(enumerate(map(" ".join, texts))))
    actual = find_contamination(
        docs, make_benchmark_df(spark, list(enumerate(map(" ".join, items)))), config
    )
    actual = actual.drop("text_hash").collect()
    expected = list(brute_force_leaks(texts, items, config))
    assert len(actual) == len(expected) > 0
    assert as_multiset(actual) == as_multiset(expected)


def test_detects_truncated_and_edited_copies_at_every_offset(spark):
    # The benchmark items and their modified copies are synthetic.
    items = [make_words(length, length) for length in (15, 29, 44, 59, 90)]
    texts = []
    for item in items:
        max_trim = (len(item) - 4) // 5
        middle = len(item) // 2
        copies = [
            item[max_trim:],
            item[:-max_trim],
            item[max_trim + 1 :],
            item[: -max_trim - 1],
        ]
        for dropped, added in ((2, 2), (3, 3), (4, 4), (7, 7), (3, 0), (0, 3)):
            copies.append(
                item[:middle] + make_words("edit", added) + item[middle + dropped :]
            )
        for offset in range(15):
            texts += [
                make_words("head", offset) + copy + make_words("tail", offset % 4)
                for copy in copies
            ]
    assert_equals_brute_force(spark, texts, items)


@pytest.mark.parametrize(
    "search",
    [
        DecontaminationConfig(),
        DecontaminationConfig(shingle_words=2, min_similarity=0.6),
    ],
)
def test_shingle_count_is_capped_at_its_count_in_the_item(spark, search):
    rng = random.Random(4)
    items = [rng.choices("ab", k=length) for length in (1, 3, 7, 12, 20, 45)] + [
        ["a"] * 9
    ]
    texts = [
        rng.choices("aaabbc"[: 5 + n % 2], k=rng.randint(1, 200)) for n in range(60)
    ]
    assert_equals_brute_force(spark, texts, items, search)


@pytest.mark.parametrize(
    "search",
    [
        DecontaminationConfig(),
        DecontaminationConfig(shingle_words=3),
        DecontaminationConfig(min_similarity=0.4, max_index_rows=40),
    ],
)
def test_index_finds_all_passages_meeting_similarity_threshold(spark, search):
    rng = random.Random(2)
    items = [make_words(length, length) for length in (2, 9, 23, 41, 90)]
    texts = []
    for i in range(40):
        edited = [word if rng.random() > 0.06 else "edit" for word in rng.choice(items)]
        texts.append(
            make_words(-i, rng.randrange(20)) + edited + make_words(i + 100, 7)
        )
    assert_equals_brute_force(spark, texts, items, search)


def test_detects_exact_copies_at_any_length_and_offset(spark):
    items = [(n, " ".join(f"w{n}x{k}" for k in range(n))) for n in (*range(1, 90), 300)]
    rows = [
        (
            100 * length + offset,
            f"{make_text(offset, offset)} {text} {make_text(length, offset % 3)}",
        )
        for length, text in items
        for offset in range(16)
    ]
    matches_df = find_contamination(
        documents(spark, rows), make_benchmark_df(spark, items)
    ).drop("text_hash")
    assert as_multiset(matches_df) == as_multiset(
        [(doc_id, *divmod(doc_id, 100), 0, 1.0) for doc_id, _ in rows]
    )


def test_matching_tolerates_case_punctuation_and_small_edits(spark):
    item = make_words("item", 50)
    chinese = "今天天气很好我们一起去公园骑车吧"
    shuffled = random.Random(3).sample(item, len(item))
    passages = [
        ",\n".join(item).upper(),
        " ".join([*item[:-1], "edit"]),
        " ".join([*item[:3], "edit", *item[4:]]),
        f"他说{chinese}然后走了",
        " ".join(shuffled),
        " ".join(item[:30]),
    ]
    rows = [
        (n, f"{make_text(n, 25)} ({text}) {make_text(-n, 25)}")
        for n, text in enumerate(passages)
    ]
    items = make_benchmark_df(spark, [(7, " ".join(item)), (8, chinese)])
    matches_df = find_contamination(documents(spark, rows), items).select(
        "doc_id", "item_id", "similarity"
    )
    expected = [
        (0, 7, 1.0),
        (1, 7, round(45 / 46, 9)),
        (2, 7, round(42 / 46, 9)),
        (3, 8, 1.0),
    ]
    assert as_multiset(matches_df) == as_multiset(expected)


def test_downweights_boilerplate_shared_by_many_items(spark):
    boilerplate = make_text("instruction", 40)
    items = [
        (item_id, f"{boilerplate} {make_text(item_id, 4)}") for item_id in range(10)
    ]
    docs = documents(
        spark, [(1, f"{boilerplate} {make_text('other', 9)}"), (2, items[3][1])]
    )
    matches_df = find_contamination(docs, make_benchmark_df(spark, items)).select(
        "doc_id", "item_id"
    )
    assert as_multiset(matches_df) == as_multiset([(2, 3)])
    single_item_matches_df = find_contamination(
        docs, make_benchmark_df(spark, items[3:4])
    ).select("doc_id", "similarity")
    assert as_multiset(single_item_matches_df) == as_multiset([(1, 0.9), (2, 1.0)])


def test_handles_edge_case_rows(spark):
    suffix = " ".join(make_words("long", 60_000)[-25:])
    texts = [
        None,
        "",
        "--",
        suffix,
        *(make_text(s, 30) for s in ("first nameless", "one of two")),
    ]
    items = [
        *enumerate(texts),
        *[(6, make_text("twice", 30))] * 2,
        (None, make_text("twice", 30)),
    ]
    column_names = ("words", "item", "size", "start", "key", "text_hash")
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_DOCUMENTS), "item_id", *column_names
    )
    items = with_conflicting_columns(
        make_benchmark_df(spark, items), "doc_id", *column_names
    )

    matches_df = find_contamination(docs, items).select(
        "doc_id", "item_id", "start_word"
    )
    assert as_multiset(matches_df) == as_multiset(
        [(12, 3, 59_975), (None, 4, 0), (50, 5, 0), (51, 6, 0), (51, None, 0)]
    )
    clean_df = drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns
    assert Counter(row.doc_id for row in clean_df.collect()) == Counter(
        [*range(12), None, 50]
    )


def test_handles_empty_tables(spark):
    docs = documents(spark, [(1, make_text(1, 30))])
    items = make_benchmark_df(spark, [(1, make_text(1, 30))])
    assert find_contamination(documents(spark, []), items).isEmpty()
    assert as_multiset(
        drop_contaminated(docs, make_benchmark_df(spark, []))
    ) == as_multiset(docs)


def test_query_matches_substring_search(spark, medium_dir):
    expected = {
        (doc_id, item_id)
        for item_id, item in input_rows(medium_dir, "benchmark")
        for doc_id, text, *_ in input_rows(medium_dir, "documents")
        if item.upper() in text.upper()
    }
    assert expected
    matches_df = queries.benchmark_leaks(spark, medium_dir)
    assert as_multiset(matches_df.select("doc_id", "item_id")) == as_multiset(expected)
