"""Exact token counting that keeps token ids local to each task."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.llm.tasks import BATCH_BYTES, batches_by_bytes, prepare_executors
from kickstand.llm.tokenizer import SEGMENT_CHARS, TokenizerFile, load_encoder


def count_tokens(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    batch_bytes: int = BATCH_BYTES,
    segment_chars: int = SEGMENT_CHARS,
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each text, replacing any columns with those names.

    Long texts are split at safe token boundaries and batched by bytes rather than by row count,
    which bounds tokenizer memory. Neither ``batch_bytes`` nor ``segment_chars`` affects the counts.
    BOS and EOS tokens are not counted, and null text is treated as empty. Returns one row per input
    row, including duplicates and rows with null ids.
    """
    if segment_chars < 1:
        raise ValueError("a segment needs at least one character")
    prepare_executors(docs.sparkSession)

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        encoder = load_encoder(tokenizer)
        counts = np.zeros(len(texts), np.int64)
        split_texts = (encoder.split(text.as_py(), segment_chars) for text in texts)
        for text_indices, segments in batches_by_bytes(split_texts, batch_bytes):
            np.add.at(
                counts, text_indices, [len(ids) for ids in encoder.encode(segments)]
            )
        return pa.array(counts)

    return docs.withColumns(
        {
            "n_bytes": F.coalesce(F.octet_length(docs["text"]), F.lit(0)).cast("long"),
            "n_tokens": F.arrow_udf(count_batch_tokens, "long")(docs["text"]),
        }
    )
