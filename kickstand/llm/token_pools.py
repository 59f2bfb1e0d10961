"""Size-bounded pools of tokenized documents, packed one pool at a time.

A pool holds a few thousand consecutive documents from a partition. That is enough candidates to
fill sequences, so packing needs no shuffle, and duplicate documents or ids cannot cause task skew.
"""

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

from kickstand.llm.tasks import Batches, batches_by_bytes
from kickstand.llm.tokenizer import TokenizerFile, load_encoder

POOL_TOKENS = 1 << 23

# Larger batches have a higher share of duplicate words, which only need to be encoded once.
_ENCODE_BATCH_BYTES = 1 << 20


@dataclass(slots=True, eq=False)
class Piece:
    """A contiguous span of token ids at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def __len__(self) -> int:
        return len(self.ids)

    def part(self, begin: int, end: int | None = None) -> "Piece":
        """Return the slice ``[begin:end]`` as a new piece."""
        return Piece(
            self.doc_id, self.doc_tokens, self.start + begin, self.ids[begin:end]
        )


def iter_token_pools(
    batches: Batches, tokenizer: TokenizerFile, end_id: int, pool_tokens: int
) -> Iterator[list[Piece]]:
    """Tokenize (id, text) rows and yield pools of whole documents, each terminated by ``end_id``.

    The yielded list is cleared when the next pool is requested, so only one is in memory at a time.
    """
    pool, num_tokens = [], 0
    for batch in batches:
        for doc_id, ids in zip(
            batch[0].to_pylist(), _encode(batch[1], tokenizer, end_id)
        ):
            pool.append(Piece(doc_id, len(ids), 0, ids))
            num_tokens += len(ids)
            if num_tokens >= pool_tokens:
                yield pool
                pool.clear()
                num_tokens = 0
    if pool:
        yield pool


def _encode(
    texts: pa.Array, tokenizer: TokenizerFile, end_id: int
) -> Iterator[np.ndarray]:
    encoder = load_encoder(tokenizer)
    eos = np.array([end_id], "<u4")
    batches = batches_by_bytes(
        (encoder.split(text.as_py()) for text in texts), _ENCODE_BATCH_BYTES
    )
    encoded = (
        segment
        for text_indices, batch in batches
        for segment in zip(text_indices, encoder.encode(batch))
    )
    for _, segments in itertools.groupby(encoded, itemgetter(0)):
        yield np.concatenate([*(np.asarray(ids, "<u4") for _, ids in segments), eos])


def split_and_sort_by_length(pieces: Iterable[Piece], max_tokens: int) -> list[Piece]:
    """Split pieces into chunks of ``max_tokens`` plus a remainder, and sort them longest first."""
    chunks = (
        piece.part(begin, begin + max_tokens)
        for piece in pieces
        for begin in range(0, len(piece), max_tokens)
    )
    return sorted(
        chunks, key=lambda chunk: (-len(chunk), chunk.doc_id or 0, chunk.start)
    )


def generate_unique_ids() -> Iterator[int]:
    """Return increasing ids that are unique across partitions and stable across task retries."""
    return itertools.count(TaskContext.get().partitionId() << 32)
