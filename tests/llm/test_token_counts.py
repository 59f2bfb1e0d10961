import sys
from functools import cache

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from kickstand.llm import queries
from kickstand.llm.tasks import batches_by_bytes, slices_by_bytes
from kickstand.llm.token_counts import count_tokens
from kickstand.llm.tokenizer import TokenizerFile, load_encoder
from tests.helpers import as_multiset, input_rows, physical_plan
from tests.llm.helpers import (
    EDGE_CASE_DOCUMENTS,
    documents,
    library_ids,
    make_text,
    with_conflicting_columns,
)

TOKENIZER_NAMES = ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r ▁'.1é東",
    " ",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
    "</s>",
    "́",
]

read_tokenizer = cache(TokenizerFile.read)


@cache
def piece_model():
    return sentencepiece.SentencePieceProcessor(
        model_proto=read_tokenizer(TOKENIZER_NAMES[0]).content
    )


def encode_whole_text(text, name):
    return (
        piece_model().encode(text or "")
        if name == TOKENIZER_NAMES[0]
        else list(library_ids(text, name))
    )


def encode_in_segments(text, name, segment_chars):
    encoder = load_encoder(read_tokenizer(name))
    return [
        token
        for ids in encoder.encode(list(encoder.split(text, segment_chars)))
        for token in ids
    ]


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2), max_size=30),
    st.integers(1, 9),
)
def test_splitting_preserves_token_ids(name, fragments, segment_chars):
    text = "".join(fragments)
    assert encode_in_segments(text, name, segment_chars) == encode_whole_text(
        text, name
    )


@settings(max_examples=500, deadline=None)
@given(st.lists(st.text("  \n\t\v\x1c\0a's1.", max_size=14), max_size=12))
def test_batch_encoding_matches_individual_encoding(texts):
    encoded = load_encoder(read_tokenizer(TOKENIZER_NAMES[1])).encode(texts)
    assert list(map(list, encoded)) == [
        encode_whole_text(text, TOKENIZER_NAMES[1]) for text in texts
    ]


def test_encoding_matches_reference_tokenizer_for_all_printable_characters():
    printable = list(filter(str.isprintable, map(chr, range(sys.maxunicode + 1))))
    text = " ".join(f"{character}'s" for character in printable)
    assert encode_in_segments(text, TOKENIZER_NAMES[1], 1000) == encode_whole_text(
        text, TOKENIZER_NAMES[1]
    )


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
def test_long_texts_are_split_into_short_segments(name):
    segments = list(load_encoder(read_tokenizer(name)).split(make_text(1, 1000), 100))
    assert max(map(len, segments)) < 120


def test_batches_are_balanced_by_bytes():
    texts = ["é" * 5, None, "a", "b" * 30, "c" * 4, "d" * 6, "e"]
    text_slices = [
        texts[row_slice] for row_slice in slices_by_bytes(pa.array(texts), 10)
    ]
    assert text_slices == [texts[:2], texts[2:3], texts[3:4], texts[4:6], texts[6:]]
    batches = list(batches_by_bytes([["ééé", "éé", "a"], [], ["b" * 9, "c"]], 10))
    assert batches == [([0, 0], ["ééé", "éé"]), ([0, 2], ["a", "b" * 9]), ([2], ["c"])]


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
def test_handles_edge_case_rows(spark, name):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_DOCUMENTS), "n_bytes", "n_tokens"
    )
    counts_df = count_tokens(
        docs, read_tokenizer(name), batch_bytes=500, segment_chars=50
    )
    expected = [
        (doc_id, len((text or "").encode()), len(encode_whole_text(text, name)))
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert as_multiset(counts_df.drop("text")) == as_multiset(expected)
    assert "Exchange" not in physical_plan(counts_df)


def test_handles_empty_table(spark):
    assert (
        count_tokens(documents(spark, []), read_tokenizer(TOKENIZER_NAMES[0])).collect()
        == []
    )


def test_query_counts_match_reference_tokenizer(spark, medium_dir):
    expected = [
        (
            doc_id,
            len(text.encode()),
            count := len(encode_whole_text(text, TOKENIZER_NAMES[0])),
            count > 4096,
        )
        for doc_id, text, *_ in input_rows(medium_dir, "documents")
    ]
    assert as_multiset(queries.token_counts(spark, medium_dir)) == as_multiset(expected)
