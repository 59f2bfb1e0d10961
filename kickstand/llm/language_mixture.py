"""Vectorized NumPy routines for language identification on a batch of texts.

A text is modelled as a sequence of short spans, each in one language drawn from an unknown mixture.
See Lui, Lau and Baldwin, "Automatic detection and language identification of multilingual
documents" (TACL 2014). Matrices have one row per language.
"""

import sys
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np

from kickstand.llm.tasks import batches_by_bytes

BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS

_MAX_NGRAM_LENGTH = 3
_SPAN_CHARS = 32
_CHUNK_CHARS = 1 << 17
_EM_STEPS = 10
# Cap each span's evidence against a language, so an isolated name or key cannot add another one.
_MAX_SPAN_EVIDENCE = 12.0


def count_buckets(texts: Sequence[str]) -> np.ndarray:
    """Count the n-grams of the texts per hash bucket."""
    counts = np.zeros(BUCKETS, np.int64)
    for _, chunks in batches_by_bytes(map(_split_into_chunks, texts)):
        for buckets in _ngram_buckets(_extract_letters(chunks)[0]):
            counts += np.bincount(buckets, minlength=BUCKETS)
    return counts


def score_spans(
    texts: Sequence[str], log_probs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each span's log-likelihoods relative to its best language, and span counts by text."""
    scores = [np.zeros((len(log_probs), 0), np.float32)]
    n_spans = np.zeros(len(texts), np.int64)
    for text_indices, chunks in batches_by_bytes(map(_split_into_chunks, texts)):
        letters, ends = _extract_letters(chunks)
        starts = [
            np.arange(begin, end, _SPAN_CHARS) for begin, end in zip([0, *ends], ends)
        ]
        np.add.at(n_spans, text_indices, [len(span_starts) for span_starts in starts])
        ngrams, starts = list(_ngram_buckets(letters)), np.concatenate(starts)
        scores.append(
            [np.add.reduceat(sum(map(row.take, ngrams)), starts) for row in log_probs]
        )
    # Each letter ends one n-gram of every length, so normalize to count it only once.
    scores = np.concatenate(scores, axis=1).astype(float) / _MAX_NGRAM_LENGTH
    return np.maximum(scores - scores.max(axis=0), -_MAX_SPAN_EVIDENCE), n_spans


def select_mixtures(
    scores: np.ndarray, n_spans: np.ndarray, max_languages: int, penalty: float
) -> np.ndarray:
    """Return the language shares of each text, with zero for unselected languages.

    Languages are ranked by fitting a mixture of all of them. The top k are then refitted for each
    k, and the set with the highest penalized likelihood is selected. Every text must have at least
    one span.
    """
    likelihoods = np.exp(scores)
    all_shares, _ = _fit_mixture_weights(
        likelihoods, n_spans, np.ones((len(scores), len(n_spans)), bool)
    )
    ranks = np.argsort(np.argsort(-all_shares, axis=0, kind="stable"), axis=0)

    best_shares = np.zeros_like(all_shares)
    best_objective = np.full(len(n_spans), -np.inf)
    for k in range(1, min(max_languages, len(scores)) + 1):
        shares, log_likelihood = _fit_mixture_weights(likelihoods, n_spans, ranks < k)
        objective = log_likelihood - k * (penalty + np.log(n_spans) / 2)
        best_shares = np.where(objective > best_objective, shares, best_shares)
        best_objective = np.maximum(objective, best_objective)
    return best_shares


def main_language_confidence(
    scores: np.ndarray, n_spans: np.ndarray, shares: np.ndarray
) -> np.ndarray:
    """Return the probability of each text's main language relative to the unselected languages."""
    totals = _sum_per_text(scores, n_spans)
    main_index = shares.argmax(axis=0), np.arange(len(n_spans))
    candidate_scores = np.where(shares > 0, -np.inf, totals)
    candidate_scores[main_index] = totals[main_index]
    return np.exp(totals[main_index] - np.logaddexp.reduce(candidate_scores, axis=0))


def _fit_mixture_weights(
    likelihoods: np.ndarray, n_spans: np.ndarray, language_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit language shares by expectation-maximization and return them with the log-likelihoods.

    The iteration count is fixed, so a text's result is independent of the rest of its batch.
    """
    shares = language_mask / language_mask.sum(axis=0)
    for _ in range(_EM_STEPS):
        joint = likelihoods * np.repeat(shares, n_spans, axis=1)
        marginal = joint.sum(axis=0)
        shares = _sum_per_text(joint / marginal, n_spans) / n_spans
    return shares, _sum_per_text(np.log(marginal), n_spans)


def _sum_per_text(span_values: np.ndarray, n_spans: np.ndarray) -> np.ndarray:
    return np.add.reduceat(span_values, np.cumsum(n_spans) - n_spans, axis=-1)


def _split_into_chunks(text: str) -> Iterator[str]:
    return (
        text[start : start + _CHUNK_CHARS]
        for start in range(0, len(text), _CHUNK_CHARS)
    )


@cache
def _lowercase_lookup_table() -> np.ndarray:
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(c.lower()[0]) if c.isalpha() else 0 for c in characters), np.uint32
    )


def _extract_letters(chunks: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase letter code points, with one 0 after each word, and chunk end offsets."""
    code_points = np.frombuffer(" ".join([*chunks, ""]).encode("utf-32-le"), "<u4")
    letters = _lowercase_lookup_table().take(code_points)
    indices = np.flatnonzero((letters != 0) | np.roll(letters != 0, 1))
    return letters[indices], np.searchsorted(
        indices, np.cumsum([len(chunk) + 1 for chunk in chunks])
    )


def _ngram_buckets(letters: np.ndarray) -> Iterator[np.ndarray]:
    """For each n-gram length, yield the hash bucket of the n-gram ending at each position.

    N-grams do not cross word boundaries.
    """
    hashes = np.zeros_like(letters)
    in_word = letters != 0
    for length in range(1, _MAX_NGRAM_LENGTH + 1):
        hashes = (np.roll(hashes * in_word, 1) + letters + (length << 21)) * np.uint32(
            0x9E3779B1
        )
        yield (hashes >> 32 - BUCKET_BITS).astype(np.intp)
