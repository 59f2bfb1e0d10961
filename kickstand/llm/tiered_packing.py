"""Sequence packing with multiple length tiers and load-balanced training steps.

Short documents don't need a long context window, and a step takes as long as its slowest worker.
See Yao et al., "Hierarchical balance packing" (2025). Within each pool of documents:

1. Assign each document to the shortest tier it fits in.
2. Pack each tier with best-fit decreasing, longest tier first. Fill its gaps from the shorter
   tiers, first with whole documents and then with a document prefix.
3. Sort each tier's sequences by attention cost, so that sequences in a step have similar costs, and
   assign them to the step's workers in snake order.
"""

from bisect import insort
from collections import defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice, pairwise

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
from kickstand.llm.tokenizer import TokenizerFile

PackedSequence = list[Piece]

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
        "doc_tokens": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "window": pa.int32(),
        "step_id": pa.int64(),
        "worker": pa.int32(),
    }
)
_MAX_TOKENS_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class PackingConfig:
    """Settings for tiered packing: tokenizer, EOS token id, and sequence and step sizes.

    ``tiers`` lists sequence lengths in ascending order, and each must divide the longest. In each
    step, each of the ``workers`` gets sequences from one tier that add up to the longest length. A
    sequence in the longest tier may have up to ``max_padding`` padding tokens to avoid splitting a
    document.
    """

    tokenizer: TokenizerFile
    end_id: int
    tiers: tuple[int, ...] = (512, 1024, 2048)
    workers: int = 8
    max_padding: int = 8
    pool_tokens: int = POOL_TOKENS

    def __post_init__(self) -> None:
        is_ascending = self.tiers and all(
            low < high for low, high in pairwise((0, *self.tiers))
        )
        if not is_ascending or any(self.tiers[-1] % tier for tier in self.tiers):
            raise ValueError("tiers must rise, and each must divide the longest")
        if self.workers < 1 or self.max_padding < 0 or self.end_id < 0:
            raise ValueError(
                "a step needs a worker, and padding and end id cannot be negative"
            )


def pack_in_tiers(docs: DataFrame, plan: PackingConfig) -> DataFrame:
    """Pack documents into tiered sequences and return one row per document piece.

    ``ids`` holds ``length`` token ids (32-bit little-endian), beginning at token ``start`` of
    document ``doc_id``, which has ``doc_tokens`` tokens in total. The piece is at ``offset`` in
    ``sequence_id``, which has a padded length of ``window`` and is assigned to ``worker`` in
    training step ``step_id``. The rows of each sequence and each step are contiguous. Sequences in
    the shorter tiers are always full. Each pool may leave one partial sequence, and one partial
    step per tier.

    Every token appears in exactly one piece, regardless of text length. Null or empty text yields
    only the EOS token. All input rows are packed, including duplicates and null ids; ties in length
    are broken by id. Empty input returns no rows, and other columns are ignored. The layout depends
    on input partitioning and order, so write the result out before reusing it.
    """
    prepare_executors(docs.sparkSession)
    texts = docs.select(docs["doc_id"].cast("long"), "text")
    return texts.mapInArrow(
        partial(_pack_partition, plan), from_arrow_schema(_PIECE_SCHEMA)
    )


def _pack_partition(plan: PackingConfig, batches: Batches) -> Batches:
    rows = _piece_rows(plan, batches)
    while batch_rows := list(
        islice(rows, max(1, _MAX_TOKENS_PER_BATCH // plan.tiers[-1]))
    ):
        yield pa.record_batch(list(zip(*batch_rows)), schema=_PIECE_SCHEMA)


def _piece_rows(plan: PackingConfig, batches: Batches) -> Iterator[tuple]:
    sequence_ids = generate_unique_ids()
    step_ids = generate_unique_ids()
    for pool in iter_token_pools(
        batches, plan.tokenizer, plan.end_id, plan.pool_tokens
    ):
        for window, step in _balanced_steps(_pack_pool(pool, plan), plan):
            step_id = next(step_ids)
            for worker, pieces in step:
                sequence_id, offset = next(sequence_ids), 0
                for piece in pieces:
                    piece_fields = (
                        piece.start,
                        len(piece),
                        piece.ids.tobytes(),
                        piece.doc_tokens,
                    )
                    yield piece.doc_id, *piece_fields, sequence_id, offset, window, step_id, worker
                    offset += len(piece)


def _pack_pool(pool: list[Piece], plan: PackingConfig) -> Iterator[PackedSequence]:
    remaining = pool
    for window, next_window in pairwise((*reversed(plan.tiers), 0)):
        packer, unassigned = BestFitPacker(window), []
        for piece in split_and_sort_by_length(remaining, window):
            if len(piece) > next_window:
                packer.add(piece)
            elif not packer.fit(piece):
                unassigned.append(piece)
        min_tokens = window - plan.max_padding if window == plan.tiers[-1] else window
        completed, remaining = _fill_sequence_gaps(
            packer.bins, unassigned, min_tokens, window
        )
        yield from completed
    if remaining:
        yield remaining


def _fill_sequence_gaps(
    sequences: list[PackedSequence],
    unassigned: list[Piece],
    min_tokens: int,
    window: int,
) -> tuple[list[PackedSequence], list[Piece]]:
    """Fill sequences to at least ``min_tokens`` and return them with the remaining pieces.

    Each gap is filled from the longest unassigned piece. If there is none, the shortest pending
    sequence is unpacked and its pieces are reused.
    """
    pending = deque(sorted(sequences, key=_total_tokens, reverse=True))
    completed = []
    unassigned = sorted(unassigned, key=len)
    while pending:
        completed.append(pieces := pending.popleft())
        num_tokens = _total_tokens(pieces)
        while num_tokens < min_tokens and (unassigned or pending):
            unassigned = unassigned or sorted(pending.pop(), key=len)
            longest_piece = unassigned.pop()
            gap = window - num_tokens
            pieces.append(longest_piece.part(0, gap))
            num_tokens += len(pieces[-1])
            if len(longest_piece) > gap:
                insort(unassigned, longest_piece.part(gap), key=len)
    return completed, unassigned


def _balanced_steps(
    sequences: Iterator[PackedSequence], plan: PackingConfig
) -> Iterator[tuple[int, list[tuple[int, PackedSequence]]]]:
    """Yield the window size and (worker, sequence) assignments for each training step."""
    by_window = defaultdict(list)
    max_window = plan.tiers[-1]
    for pieces in sorted(sequences, key=_attention_cost, reverse=True):
        by_window[
            _total_tokens(pieces) if _total_tokens(pieces) in plan.tiers else max_window
        ].append(pieces)

    snake_order = [*range(plan.workers), *reversed(range(plan.workers))]
    for window, tier_sequences in by_window.items():
        sequences_per_worker = max_window // window
        for start in range(0, len(tier_sequences), sequences_per_worker * plan.workers):
            step = tier_sequences[start : start + sequences_per_worker * plan.workers]
            yield window, list(zip(snake_order * sequences_per_worker, step))


def _total_tokens(pieces: PackedSequence) -> int:
    return sum(map(len, pieces))


def _attention_cost(pieces: PackedSequence) -> int:
    """Return the sum of squared piece lengths, since tokens attend only within their own piece."""
    return sum(len(piece) ** 2 for piece in pieces)
