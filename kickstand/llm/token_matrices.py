"""Best-fit decreasing packing of documents into fixed-length token sequences."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from kickstand.llm.best_fit import BestFitPacker
from kickstand.llm.tasks import Batches, prepare_executors
from kickstand.llm.token_pools import (
    POOL_TOKENS,
    Piece,
    split_and_sort_by_length,
    generate_unique_ids,
    iter_token_pools,
)
from kickstand.llm.tokenizer import TokenizerFile, load_encoder

_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int32(),
        "id_bytes": pa.int32(),
        "input_ids": pa.binary(),
        "position_ids": pa.binary(),
        "cu_seqlens": pa.list_(pa.int32()),
        "doc_ids": pa.list_(pa.int64()),
        "doc_starts": pa.list_(pa.int64()),
    }
)
_CELLS_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class MatrixFormat:
    """Output settings: tokenizer, EOS token id (also used for padding) and sequence ``length``."""

    tokenizer: TokenizerFile
    end_id: int
    length: int = 2048
    pool_tokens: int = POOL_TOKENS

    def __post_init__(self) -> None:
        if self.length < 1 or self.end_id < 0:
            raise ValueError("the length must be positive, and the end id not negative")


def write_token_matrices(docs: DataFrame, path: str, form: MatrixFormat) -> DataFrame:
    """Write all documents as packed sequences to Parquet at a new path, and return that table.

    ``input_ids`` and ``position_ids`` are matrix rows of ``length`` little-endian unsigned
    integers, each ``id_bytes`` wide (2 if the values fit, otherwise 4). Entries after the first
    ``n_tokens`` are padding. Positions restart at each segment and are 0 in the padding.
    ``cu_seqlens`` holds the cumulative segment lengths, starting at 0; ``doc_ids`` and
    ``doc_starts`` give each segment's source document and its token offset in that document.

    Only documents longer than a sequence are split, and no tokens are dropped. Null or empty text
    yields only the EOS token. All input rows are packed, including duplicates and null ids; ties in
    length are broken by id. Empty input produces an empty table, and other columns are ignored.
    """
    prepare_executors(docs.sparkSession)
    schema = from_arrow_schema(_SEQUENCE_SCHEMA)
    texts = docs.select(docs["doc_id"].cast("long"), "text")
    texts.mapInArrow(partial(_pack_partition, form), schema).write.parquet(
        path, compression="zstd"
    )
    return docs.sparkSession.read.schema(schema).parquet(path)


def as_matrix(
    sequences: pa.Table | pa.RecordBatch, column: str = "input_ids"
) -> np.ndarray:
    """Decode the token or position ids of one or more sequences into a 2D array for training."""
    values = np.frombuffer(
        b"".join(sequences[column].to_pylist()), f"<u{sequences['id_bytes'][0]}"
    )
    return values.reshape(len(sequences), -1)


def _pack_partition(form: MatrixFormat, batches: Batches) -> Batches:
    sequence_ids = generate_unique_ids()
    for pool in iter_token_pools(
        batches, form.tokenizer, form.end_id, form.pool_tokens
    ):
        yield from _pack_pool(pool, sequence_ids, form)


def _pack_pool(
    pool: list[Piece], sequence_ids: Iterator[int], form: MatrixFormat
) -> Batches:
    packer = BestFitPacker(form.length)
    rows_per_batch = max(1, _CELLS_PER_BATCH // form.length)
    for piece in split_and_sort_by_length(pool, form.length):
        packer.add(piece)
    for start in range(0, len(packer.bins), rows_per_batch):
        yield _to_record_batch(
            packer.bins[start : start + rows_per_batch], sequence_ids, form
        )


def _to_record_batch(
    sequences: list[list[Piece]], sequence_ids: Iterator[int], form: MatrixFormat
) -> pa.RecordBatch:
    id_upper_bound = max(
        load_encoder(form.tokenizer).vocabulary_size, form.end_id + 1, form.length
    )
    id_bytes = 2 if id_upper_bound <= 1 << 16 else 4
    input_ids = np.full((len(sequences), form.length), form.end_id, f"<u{id_bytes}")
    position_ids = np.zeros_like(input_ids)
    position_range = np.arange(form.length, dtype=input_ids.dtype)
    cu_seqlens = [list(accumulate(map(len, pieces), initial=0)) for pieces in sequences]
    for row, pieces in enumerate(sequences):
        for piece, offset in zip(pieces, cu_seqlens[row]):
            input_ids[row, offset : offset + len(piece)] = piece.ids
            position_ids[row, offset : offset + len(piece)] = position_range[
                : len(piece)
            ]
    columns = {
        "sequence_id": list(islice(sequence_ids, len(sequences))),
        "n_tokens": [offsets[-1] for offsets in cu_seqlens],
        "id_bytes": [id_bytes] * len(sequences),
        "input_ids": [row.tobytes() for row in input_ids],
        "position_ids": [row.tobytes() for row in position_ids],
        "cu_seqlens": cu_seqlens,
        "doc_ids": [[piece.doc_id for piece in pieces] for pieces in sequences],
        "doc_starts": [[piece.start for piece in pieces] for pieces in sequences],
    }
    return pa.record_batch(columns, schema=_SEQUENCE_SCHEMA)
