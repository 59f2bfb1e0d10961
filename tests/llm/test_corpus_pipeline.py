import pytest
from pyspark import TaskContext

import corpus_pipeline
from kickstand.llm.tables import read_table
from kickstand.runtime import materialize
from tests.helpers import as_multiset, input_rows
from tests.llm.helpers import (
    EDGE_CASE_DOCUMENTS,
    SYLLABLES,
    library_ids,
    make_text,
    with_conflicting_columns,
    write_table,
)

BENCHMARK_ITEM = make_text("item", 25)
CLEAN_DOCS = [
    (n, make_text(n, 150, lang), lang) for n, lang in enumerate([*SYLLABLES] * 4)
]
CLEAN_DOCS += [
    (None, make_text("nameless", 80), "north"),
    (20, make_text("unlabelled", 80), None),
]
# Synthetic documents that each stage is expected to drop.
DIRTY_DOCS_BY_STAGE = {
    "language_id": [
        (30, None, "north"),
        (31, "12 345 " * 30, "north"),
        (32, " ".join(make_text(0, 60, lang) for lang in SYLLABLES), None),
    ],
    "quality_rules": [
        (40, make_text(40, 10), "north"),
        (41, make_text(41, 90).upper(), "north"),
    ],
    "near_duplicates": [CLEAN_DOCS[1], (50, CLEAN_DOCS[0][1].title(), "north")],
    "decontamination": [
        (60, f"{make_text(60, 70)}. {BENCHMARK_ITEM}! {make_text(61, 70)}", "north")
    ],
}


def tokens_per_document(packed_df):
    return as_multiset(packed_df.groupBy("doc_id").sum("length"))


def fail_first_attempts(docs):
    def fail_once(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("a failure that the test has made up")

    return docs.mapInArrow(fail_once, docs.schema)


def test_each_stage_drops_only_expected_documents_despite_task_retries(spark, tmp_path):
    write_table(tmp_path, "benchmark", [(1, BENCHMARK_ITEM)])
    data_dir = write_table(
        tmp_path, "documents", sum(DIRTY_DOCS_BY_STAGE.values(), CLEAN_DOCS)
    )
    docs = with_conflicting_columns(
        read_table(spark, data_dir, "documents"), "score", "kept", "words", "ids"
    )
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    assert [name for name, _ in filter_stages] == list(DIRTY_DOCS_BY_STAGE)

    expected = as_multiset(sum(DIRTY_DOCS_BY_STAGE.values(), CLEAN_DOCS))
    for name, stage in filter_stages:
        filtered_df = materialize(
            stage(spark, fail_first_attempts(docs), data_dir), name
        )
        expected -= as_multiset(DIRTY_DOCS_BY_STAGE[name])
        assert filtered_df.dtypes == docs.dtypes
        assert as_multiset(filtered_df.select("doc_id", "text", "lang")) == expected
        docs = filtered_df
    token_counts = [
        (doc_id, len(library_ids(text)) + 1) for doc_id, text, _ in CLEAN_DOCS
    ]
    assert tokens_per_document(
        packing_stage(spark, fail_first_attempts(docs), data_dir)
    ) == as_multiset(token_counts)


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("language_id", [0, 1, 2, 5]),
        ("quality_rules", range(12)),
        ("near_duplicates", [1, 2, 51]),
        ("decontamination", [51, 51]),
    ],
)
def test_each_filter_handles_edge_case_documents(spark, tmp_path, name, dropped):
    write_table(tmp_path, "benchmark", [(None, make_text("twice", 30)), (1, None)])
    data_dir = write_table(tmp_path, "documents", EDGE_CASE_DOCUMENTS)
    docs = read_table(spark, data_dir, "documents")
    filtered_df = dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir)
    assert as_multiset(docs.exceptAll(filtered_df).select("doc_id")) == as_multiset(
        (doc_id,) for doc_id in dropped
    )


def test_empty_tables(spark, tmp_path):
    write_table(tmp_path, "benchmark", [])
    assert (
        corpus_pipeline.run(spark, write_table(tmp_path, "documents", [])).collect()
        == []
    )


def test_packed_corpus_excludes_low_quality_duplicate_and_contaminated_docs(
    spark, medium_dir
):
    texts = {row[0]: row[1] for row in input_rows(medium_dir, "documents")}
    token_counts = dict(
        tokens_per_document(corpus_pipeline.run(spark, medium_dir)).keys()
    )
    assert token_counts == {
        doc_id: len(library_ids(texts[doc_id])) + 1 for doc_id in token_counts
    }
    assert (
        len({texts[doc_id] for doc_id in token_counts})
        == len(token_counts)
        > 0.7 * len(texts)
    )
    benchmark_items = [text for _, text in input_rows(medium_dir, "benchmark")]
    assert not any(
        item in texts[doc_id] for doc_id in token_counts for item in benchmark_items
    )
    assert all(
        is_good
        for doc_id, is_good, _ in input_rows(medium_dir, "labels")
        if doc_id in token_counts
    )
