import zlib

import pytest

from kickstand.llm import queries
from kickstand.llm.language_id import (
    MAX_MODEL_LANGUAGES,
    identify_languages,
    filter_by_language,
    train_language_model,
)
from kickstand.runtime import create_small_df
from tests.helpers import as_multiset, input_rows, physical_plan
from tests.llm.helpers import (
    EDGE_CASE_DOCUMENTS,
    SYLLABLES,
    documents,
    make_text,
    with_conflicting_columns,
    write_table,
)


def train(spark, rows):
    return train_language_model(
        create_small_df(spark, rows, "lang string, text string")
    )


def predict_languages(spark, model, texts):
    docs = documents(spark, list(enumerate(texts)))
    return identify_languages(docs, model).orderBy("doc_id").collect()


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, make_text(seed, 200, lang)) for lang in SYLLABLES for seed in range(5)
    ]
    return train(
        spark, [*rows, (None, "unlabelled"), ("void", None), ("digits", "12 34")]
    )


def test_trains_only_on_labelled_texts_with_letters(model):
    assert model.languages == ("east", "north", "south")


def test_estimates_language_proportions_in_mixed_texts(spark, model):
    mixtures = [
        {"north": 300},
        {"south": 210, "north": 90},
        {"east": 500, "south": 300, "north": 100},
        {"north": 2000, "east": 40},
    ]
    segments_by_doc = [
        {lang: make_text("mix", n, lang) for lang, n in mixture.items()}
        for mixture in mixtures
    ]
    predictions = predict_languages(
        spark, model, [" ".join(segments.values()) for segments in segments_by_doc]
    )
    for segments, row in zip(segments_by_doc, predictions):
        proportions = {
            lang: len(segment) / len(row.text) for lang, segment in segments.items()
        }
        assert dict(row.languages) == pytest.approx(proportions, abs=0.02)
        assert [lang for lang, _ in row.languages] == list(proportions)
        assert (row.lang_pred, pytest.approx(row.score)) == row.languages[0]


def test_penalty_prevents_isolated_words_from_adding_a_language(spark, model):
    (row,) = predict_languages(
        spark,
        model,
        [f"{make_text(1, 100)} {make_text(2, 3, 'east')} {make_text(3, 100)}"],
    )
    assert row.languages == [("north", 1.0)]


def test_long_text_is_not_truncated(spark, model):
    (row,) = predict_languages(
        spark, model, [f"{make_text(1, 50_000)} {make_text(2, 100_000, 'south')}"]
    )
    assert (row.lang_pred, row.score) == ("south", pytest.approx(2 / 3, abs=0.02))


def test_handles_edge_case_rows(spark, model):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_DOCUMENTS), "score", "lang_pred", "lang"
    )
    predictions_df = identify_languages(docs, model)
    assert physical_plan(predictions_df).count("predict_languages(") == 1
    assert as_multiset(predictions_df.select("doc_id", "text")) == as_multiset(
        EDGE_CASE_DOCUMENTS
    )
    assert as_multiset(predictions_df) == as_multiset(
        identify_languages(docs.coalesce(1), model)
    )
    for row in predictions_df.collect():
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in model.languages and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.languages) == ("und", 0, [])


def test_tie_is_broken_alphabetically_and_halves_the_score(spark):
    tied_model = train(spark, [("b", make_text(1, 50)), ("a", make_text(1, 50))])
    (row,) = predict_languages(spark, tied_model, [make_text(2, 50)])
    assert (row.lang_pred, row.score) == ("a", pytest.approx(0.5))


def test_filter_drops_non_target_ambiguous_and_non_alphabetic_texts(spark, model):
    multilingual_text = " ".join(make_text(1, 100, lang) for lang in SYLLABLES)
    texts = [make_text(1, 30), make_text(1, 30, "east"), multilingual_text, "42", None]
    docs = with_conflicting_columns(documents(spark, list(enumerate(texts))), "score")
    assert as_multiset(filter_by_language(docs, model)) == as_multiset(
        docs.where("doc_id < 2")
    )
    assert as_multiset(filter_by_language(docs, model, ["east"])) == as_multiset(
        docs.where("doc_id = 1")
    )


def test_handles_empty_tables(spark, model):
    assert identify_languages(documents(spark, []), model).isEmpty()
    empty_model = train(spark, [])
    assert [
        row.lang_pred for row in predict_languages(spark, empty_model, ["word"])
    ] == ["und"]
    docs = documents(spark, [(1, "word"), (2, "42"), (3, None)])
    assert as_multiset(filter_by_language(docs, empty_model)) == as_multiset(
        [(1, "word")]
    )


def test_training_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="languages"):
        train(spark, [(str(i), "word") for i in range(MAX_MODEL_LANGUAGES + 1)])


def test_held_out_accuracy_meets_threshold(spark, medium_dir):
    labels = {
        doc_id: lang for doc_id, _, lang, *_ in input_rows(medium_dir, "documents")
    }
    predictions = queries.document_languages(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    eval_rows = [row for row in predictions if row.held_out and row.lang_pred != "und"]
    assert (
        sum(row.lang_pred == labels[row.doc_id] for row in eval_rows)
        >= 0.97 * len(eval_rows)
        > 0
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (n, make_text(n, 30), "hidden" if zlib.crc32(b"%d" % n) % 4 == 2 else "seen")
        for n in range(20)
    ]
    data_dir = write_table(
        tmp_path, "documents", [*rows, (None, make_text(0, 30), None)]
    )
    predictions_df = (
        queries.document_languages(spark, data_dir)
        .select("held_out", "lang_pred")
        .distinct()
    )
    assert as_multiset(predictions_df) == as_multiset([(True, "seen"), (False, "seen")])
