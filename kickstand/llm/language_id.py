"""Language identification with support for multilingual documents.

Training counts hashed character n-grams per language over all labelled texts. Each task shuffles
only its partial counts, and the model has a fixed size per language. Prediction is a single scan
with no shuffle.
"""

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.llm import language_mixture as mixture
from kickstand.llm.tasks import Batches, prepare_executors, slices_by_bytes
from kickstand.runtime import materialize

UNDETERMINED = "und"

# The model takes 256 KB per language, so this caps the collected and broadcast size at 64 MB.
MAX_MODEL_LANGUAGES = 256

# Probability mass spread uniformly over all buckets, so unseen n-grams have a nonzero probability.
_SMOOTHING_WEIGHT = 0.01

_PREDICTION_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"
_SHARES_TYPE = pa.list_(pa.struct({"lang": pa.string(), "share": pa.float64()}))
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "languages": _SHARES_TYPE}
)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Per-language log probabilities of the n-gram buckets, with mixture selection parameters.

    A text is assigned at most ``max_languages`` languages. Each must improve its log-likelihood by
    more than ``penalty`` plus half the log of its span count.
    """

    languages: tuple[str, ...]
    log_chances: np.ndarray
    max_languages: int = 4
    penalty: float = 10.0


def count_ngrams(labelled_docs: DataFrame) -> DataFrame:
    """Return the ``ngrams`` count per ``lang`` and ``bucket``, which is the model in table form.

    Rows with a null ``lang`` or ``text``, or with no letters in the text, are ignored.
    """
    prepare_executors(labelled_docs.sparkSession)
    return (
        labelled_docs.select("lang", "text")
        .dropna()
        .mapInArrow(
            _count_partition_ngrams, "lang string, bucket bigint, ngrams bigint"
        )
        .groupBy("lang", "bucket")
        .agg(F.sum("ngrams").alias("ngrams"))
    )


def model_from_counts(counts: DataFrame) -> LanguageModel:
    """Build a model from materialized ``count_ngrams`` output.

    Raises ValueError if there are more than ``MAX_MODEL_LANGUAGES`` languages.
    """
    lang_rows = (
        counts.select("lang").distinct().limit(MAX_MODEL_LANGUAGES + 1).collect()
    )
    if len(lang_rows) > MAX_MODEL_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_MODEL_LANGUAGES} values; are they languages?"
        )
    languages = sorted(row.lang for row in lang_rows)

    lang_index = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    )
    cells = counts.select(
        lang_index * mixture.BUCKETS + F.col("bucket"), "ngrams"
    ).toArrow()
    count_matrix = np.zeros((len(languages), mixture.BUCKETS))
    count_matrix.flat[cells[0].to_numpy()] = cells[1].to_numpy()
    frequencies = count_matrix / count_matrix.sum(axis=1, keepdims=True)
    probs = (1 - _SMOOTHING_WEIGHT) * frequencies + _SMOOTHING_WEIGHT / mixture.BUCKETS
    return LanguageModel(tuple(languages), np.log(probs).astype(np.float32))


def train_language_model(labelled_docs: DataFrame) -> LanguageModel:
    """Train a model on the ``lang`` label and full ``text`` of every row."""
    return model_from_counts(materialize(count_ngrams(labelled_docs), "ngrams"))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace the ``lang_pred``, ``score`` and ``languages`` columns.

    ``languages`` lists the selected languages and their shares, ordered by descending share and
    then by name. ``lang_pred`` is the first of them. ``score`` is its share times its probability
    relative to the unselected languages, so it is low for both mixed and ambiguous texts.

    Prediction uses only the text, without truncation. A text that is null or has no letters gets
    'und', score 0 and no languages, as does every text if the model is empty. No rows are added or
    dropped, including duplicates and rows with a null id.
    """
    prediction = _prediction_column(docs, model)
    return docs.withColumns(
        {field.name: prediction[field.name] for field in _PREDICTION_TYPE}
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    allowed: list[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Return the rows, unchanged, whose main language is allowed and scores at least ``min_score``.

    ``allowed`` defaults to all of the model's languages. An empty model cannot classify anything,
    so it rejects only texts that are null or have no letters.
    """
    if not model.languages:
        return docs.where(docs["text"].rlike(r"\p{L}"))
    prediction = _prediction_column(docs, model)
    is_allowed = prediction["lang_pred"].isin(
        list(model.languages) if allowed is None else allowed
    )
    return docs.where(is_allowed & (prediction["score"] >= min_score))


def _count_partition_ngrams(batches: Batches) -> Batches:
    counts = defaultdict(int)

    def flush() -> Batches:
        while counts:
            lang, bucket_counts = counts.popitem()
            buckets = np.flatnonzero(bucket_counts)
            columns = [pa.repeat(lang, len(buckets)), buckets, bucket_counts[buckets]]
            yield pa.record_batch(columns, ["lang", "bucket", "ngrams"])

    for batch in batches:
        for rows in slices_by_bytes(batch["text"]):
            texts_by_lang = defaultdict(list)
            for lang, text in zip(*batch[rows].to_pydict().values()):
                texts_by_lang[lang].append(text)
            for lang, texts in texts_by_lang.items():
                counts[lang] += mixture.count_buckets(texts)
                if len(counts) > MAX_MODEL_LANGUAGES:
                    yield from flush()
    yield from flush()


def _prediction_column(docs: DataFrame, model: LanguageModel) -> Column:
    prepare_executors(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_languages(texts: pa.Array) -> pa.Array:
        batches = (
            texts[rows].fill_null("").to_pylist() for rows in slices_by_bytes(texts)
        )
        predictions = [
            row for batch in batches for row in _predict(batch, broadcast_model.value)
        ]
        return pa.array(predictions, _PREDICTION_TYPE)

    return F.arrow_udf(predict_languages, _PREDICTION_SCHEMA)(docs["text"])


def _predict(texts: list[str], model: LanguageModel) -> list[tuple]:
    predictions = [(UNDETERMINED, 0.0, [])] * len(texts)
    if not model.languages:
        return predictions
    scores, n_spans = mixture.score_spans(texts, model.log_chances)
    indices = np.flatnonzero(n_spans)
    shares = mixture.select_mixtures(
        scores, n_spans[indices], model.max_languages, model.penalty
    )
    confidences = mixture.main_language_confidence(scores, n_spans[indices], shares)
    for index, text_shares, confidence in zip(
        indices, shares.T.tolist(), confidences.tolist()
    ):
        selected = [
            (lang, share) for lang, share in zip(model.languages, text_shares) if share
        ]
        selected.sort(key=lambda lang_share: -lang_share[1])
        main_lang, main_share = selected[0]
        predictions[index] = (main_lang, min(1.0, main_share * confidence), selected)
    return predictions
