"""Text metrics used by the quality rules, computed in a single pass over each full text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from kickstand.llm.tasks import slices_by_bytes

# Words are delimited by ASCII whitespace and lines by \n. Blank lines are not counted.
TEXT_METRICS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_dup_lines": "lines that equal an earlier line",
    "n_repeat_words": "words in any 8-word window that occurs more than once",
    "n_lines": "lines",
    "n_letter_words": "words that hold a letter",
    "n_upper_words": "words in capitals",
    "n_echo_words": "words that equal the word before",
    "n_top_word": "occurrences of the most frequent word",
}

_WINDOW_WORDS = 8


def measure(text: Column) -> Column:
    """Return a struct of all ``TEXT_METRICS``. Every metric is 0 for null text."""
    schema = ", ".join(f"{name} bigint" for name in TEXT_METRICS)
    return F.arrow_udf(_measure_batch, schema)(text)


def _measure_batch(texts: pa.Array) -> pa.Array:
    results = []
    for row_slice in slices_by_bytes(texts):
        chunk = texts[row_slice].fill_null("")
        counts = _word_counts(chunk) | _line_counts(chunk)
        results.append(
            pa.StructArray.from_arrays(
                [counts[name] for name in TEXT_METRICS], [*TEXT_METRICS]
            )
        )
    return pa.concat_arrays(results)


def _word_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    text_indices, vocab_indices, vocabulary = _encode_non_blank_parts(
        pc.ascii_split_whitespace(texts)
    )
    word_codes = _pair_codes(text_indices, vocab_indices)

    def sum_per_text(weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(text_indices, weights, len(texts)).astype(np.int64)

    def sum_vocab_metric(vocab_metric: pa.Array) -> np.ndarray:
        return sum_per_text(vocab_metric.to_numpy(zero_copy_only=False)[vocab_indices])

    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, text_indices, np.bincount(word_codes)[word_codes])
    return {
        "n_words": sum_per_text(),
        "word_chars": sum_vocab_metric(pc.utf8_length(vocabulary)),
        "n_symbols": sum_vocab_metric(
            pc.count_substring_regex(vocabulary, "[#*$%&|<>]")
        ),
        "n_repeat_words": sum_per_text(_in_repeated_window(word_codes)),
        "n_letter_words": sum_vocab_metric(
            pc.match_substring_regex(vocabulary, r"\pL")
        ),
        "n_upper_words": sum_vocab_metric(pc.utf8_is_upper(vocabulary)),
        "n_echo_words": sum_per_text(np.diff(word_codes, prepend=-1) == 0),
        "n_top_word": top_word_counts,
    }


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    text_indices, line_codes, _ = _encode_non_blank_parts(pc.split_pattern(texts, "\n"))
    _, first_indices = np.unique(
        _pair_codes(text_indices, line_codes), return_index=True
    )
    line_counts = np.bincount(text_indices, minlength=len(texts))
    distinct_counts = np.bincount(text_indices[first_indices], minlength=len(texts))
    return {"n_lines": line_counts, "n_dup_lines": line_counts - distinct_counts}


def _encode_non_blank_parts(
    split_texts: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Dictionary-encode non-blank parts, returning their text indices, codes and dictionary."""
    parts = split_texts.flatten()
    has_content = pc.not_equal(pc.ascii_ltrim_whitespace(parts), "")
    encoded = parts.filter(has_content).dictionary_encode()
    text_indices = pc.list_parent_indices(split_texts).filter(has_content)
    return text_indices.to_numpy(), encoded.indices.to_numpy(), encoded.dictionary


def _pair_codes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Assign a dense integer code to each distinct (left, right) pair."""
    return (
        pa.array(left.astype(np.int64) << 32 | right)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _in_repeated_window(word_codes: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a repeated n-gram.

    Each n-gram is encoded by pairing the codes of its two halves, so collisions cannot occur.
    """
    if len(word_codes) < _WINDOW_WORDS:
        return np.zeros(len(word_codes), bool)
    ngram_codes, width = word_codes, 1
    while width < _WINDOW_WORDS:
        ngram_codes = _pair_codes(ngram_codes[:-width], ngram_codes[width:])
        width = 2 * width
    return (
        np.convolve(np.bincount(ngram_codes)[ngram_codes] > 1, np.ones(_WINDOW_WORDS))
        > 0
    )
