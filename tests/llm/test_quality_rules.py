import random
import re
from collections import Counter

import pytest

from kickstand.llm import queries
from kickstand.llm.duckdb_sql import BASE_QUALITY_COUNTS
from kickstand.llm.quality_rules import (
    BASE_POLICY,
    CURRENT_POLICY,
    RULES,
    QualityPolicy,
    ablate_rules,
    apply_policy,
    compare_policies,
    drop_low_quality,
    rule_bitmask,
    write_quality_metrics,
)
from kickstand.llm.text_measures import TEXT_METRICS
from tests.helpers import as_multiset, input_rows, physical_plan
from tests.llm.helpers import (
    EDGE_CASE_DOCUMENTS,
    documents,
    make_text,
    sql_rows,
    with_conflicting_columns,
    make_words,
    write_table,
)

# Synthetic texts paired with the quality rules each is expected to fail.
QUALITY_CASES = [
    (make_text(0, 20), []),
    (make_text(1, 19), ["too_few_words"]),
    (f"{make_text(2, 15)} {make_text(3, 70)} {make_text(2, 15)}", []),
    (
        f"{make_text(2, 15)} {make_text(3, 69)} {make_text(2, 15)}",
        ["repeated_passages"],
    ),
    ("# ".join(make_words(4, 40)), ["many_symbols"]),
    (make_text(5, 40).upper(), ["mostly_capitals"]),
    (" ".join(f"{word} {word}" for word in make_words(6, 20)), ["echoed_words"]),
    (" ".join(word * 3 for word in make_words(7, 30)), ["odd_word_length"]),
    ("\nmenu\n".join(make_text(seed, 9) for seed in range(6)), ["repeated_lines"]),
    (" - ".join(make_words(8, 40)), ["few_letters", "dominant_word"]),
]


def brute_force_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
        sum(any(map(str.isalpha, word)) for word in words),
        sum(map(str.isupper, words)),
        sum(word == prev_word for prev_word, word in zip(words, words[1:])),
        max(Counter(words).values(), default=0),
    )


@pytest.fixture(scope="module")
def junk_ledger(spark, tmp_path_factory):
    docs = documents(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(QUALITY_CASES)]
    )
    return write_quality_metrics(docs, str(tmp_path_factory.mktemp("junk") / "ledger"))


def test_metrics_match_python_reference(spark, tmp_path):
    rng = random.Random(1)
    random_rows = [
        (
            100 + i,
            "".join(rng.choices(["a ", "a ", "B\n", "#é\t"], k=rng.randrange(60))),
        )
        for i in range(300)
    ]
    rows = EDGE_CASE_DOCUMENTS + random_rows
    docs = with_conflicting_columns(
        documents(spark, rows), "counts", "carried", "n_words", "failed_bits"
    )
    metrics_df = write_quality_metrics(docs, str(tmp_path / "ledger"))
    expected = [(doc_id, *brute_force_metrics(text)) for doc_id, text in rows]
    assert as_multiset(metrics_df.select("doc_id", *TEXT_METRICS)) == as_multiset(
        expected
    )


def test_each_rule_sets_its_own_bit(junk_ledger):
    assert {rule for _, failed_rules in QUALITY_CASES for rule in failed_rules} == set(
        RULES
    )
    expected = [
        (doc_id, rule_bitmask(failed_rules))
        for doc_id, (_, failed_rules) in enumerate(QUALITY_CASES)
    ]
    assert as_multiset(junk_ledger.select("doc_id", "failed_bits")) == as_multiset(
        expected
    )


def test_policies_require_only_stored_metrics(junk_ledger):
    def get_rejected_ids(policy):
        verdicts_df = apply_policy(apply_policy(junk_ledger), policy)
        assert as_multiset(
            verdicts_df.select("policy_version").distinct()
        ) == as_multiset([(policy.version,)])
        return {row.doc_id for row in verdicts_df.where("NOT kept").collect()}

    assert get_rejected_ids(BASE_POLICY) == {1, 3}
    assert get_rejected_ids(CURRENT_POLICY) == {1, 3, 4, 5, 6, 9}
    assert get_rejected_ids(
        QualityPolicy(3, hard=(), soft=CURRENT_POLICY.soft, tolerated=0)
    ) == {7, 8, 9}


def test_ablation_counts_data_recovered_by_removing_each_rule(junk_ledger):
    counts_by_rule = {row.rule: row[1:] for row in ablate_rules(junk_ledger).collect()}
    assert set(counts_by_rule) == set(RULES)
    assert counts_by_rule["too_few_words"] == (1, 1, 19)
    assert counts_by_rule["repeated_lines"] == (1, 0, 0)
    assert (
        counts_by_rule["few_letters"] == counts_by_rule["dominant_word"] == (1, 1, 79)
    )


def test_policy_comparison_reports_counts_and_failed_rules(junk_ledger):
    comparison_df = compare_policies(junk_ledger, BASE_POLICY, CURRENT_POLICY)
    rows_by_verdicts = {row[:2]: row for row in comparison_df.collect()}
    assert {pair: row.documents for pair, row in rows_by_verdicts.items()} == {
        (True, True): 4,
        (True, False): 4,
        (False, False): 2,
    }
    assert rows_by_verdicts[False, False].failed_by_any == rule_bitmask(
        BASE_POLICY.hard
    )
    assert rows_by_verdicts[False, False].failed_by_all == 0


def test_filter_matches_stored_metrics_and_computes_them_once(spark, tmp_path):
    rows = EDGE_CASE_DOCUMENTS + [
        (100 + i, text) for i, (text, _) in enumerate(QUALITY_CASES)
    ]
    docs = with_conflicting_columns(documents(spark, rows), "kept", "n_words")
    filtered_df = drop_low_quality(docs)
    verdicts_df = apply_policy(
        write_quality_metrics(docs, str(tmp_path / "ledger"), carry=("doc_id", "text"))
    )
    assert filtered_df.columns == docs.columns
    assert as_multiset(filtered_df.select("doc_id", "text")) == as_multiset(
        verdicts_df.where("kept").select("doc_id", "text")
    )
    assert physical_plan(drop_low_quality(docs)).count("_measure_batch(") == 1


@pytest.mark.parametrize(
    "rows", [None, EDGE_CASE_DOCUMENTS, []], ids=["given", "odd", "empty"]
)
def test_query_matches_reference_sql(spark, medium_dir, tmp_path, rows):
    data_dir = medium_dir if rows is None else write_table(tmp_path, "documents", rows)
    columns, expected = sql_rows(data_dir, "documents", BASE_QUALITY_COUNTS)
    result = queries.quality_verdicts(spark, data_dir)
    assert result.columns[: len(columns) + 1] == [*columns, "kept"]
    assert as_multiset(result.select(*columns)) == as_multiset(expected)
    assert result.where("base_failed AND kept").isEmpty()


def test_verdicts_match_labels(spark, medium_dir):
    verdicts_df = queries.quality_verdicts(spark, medium_dir).where("NOT base_failed")
    kept_by_doc_id = dict(verdicts_df.select("doc_id", "kept").collect())
    labels = [
        row for row in input_rows(medium_dir, "labels") if row[0] in kept_by_doc_id
    ]
    assert (
        sum(kept_by_doc_id[doc_id] == label for doc_id, label, _ in labels)
        >= 0.99 * len(labels)
        > 0
    )
