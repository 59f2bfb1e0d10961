import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest

from kickstand.llm import queries
from kickstand.llm.tiered_packing import PackingConfig, pack_in_tiers
from kickstand.llm.tokenizer import TokenizerFile
from tests.helpers import input_rows, physical_plan
from tests.llm.helpers import (
    EDGE_CASE_DOCUMENTS,
    documents,
    library_ids,
    expected_packed_ids,
    with_conflicting_columns,
)


def plan(**settings):
    return PackingConfig(TokenizerFile.read("byte_bpe_50k.json"), 1, **settings)


def group_by_sequence(pieces):
    """Group pieces by sequence and assert that each sequence's pieces are contiguous."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        *offsets, end = accumulate((piece.length for piece in sequence), initial=0)
        assert [piece.offset for piece in sequence] == offsets and end <= sequence[
            0
        ].window
        assert (
            len({(piece.window, piece.step_id, piece.worker) for piece in sequence})
            == 1
        )
    return list(sequences.values())


def count_sequence_tokens(sequence):
    return sum(piece.length for piece in sequence)


@pytest.fixture(scope="module")
def packed(spark, medium_dir):
    return queries.packed_pieces(spark, medium_dir).collect()


def test_gaps_are_filled_from_shorter_tiers(spark):
    lengths = {1: 20, 2: 11, 3: 10, 4: 8, 5: 7, 6: 5}
    docs = documents(
        spark, [(doc_id, " a" * (n - 1)) for doc_id, n in lengths.items()]
    ).coalesce(1)
    pieces = pack_in_tiers(docs, plan(tiers=(8, 16), max_padding=0)).collect()
    layout = [
        (
            sequence[0].window,
            [(piece.doc_id, piece.start, piece.length) for piece in sequence],
        )
        for sequence in group_by_sequence(pieces)
    ]
    assert layout == [
        (16, [(1, 0, 16)]),
        (16, [(2, 0, 11), (6, 0, 5)]),
        (16, [(3, 0, 10), (1, 16, 4), (4, 0, 2)]),
        (16, [(4, 3, 5)]),
        (8, [(5, 0, 7), (4, 2, 1)]),
    ]


@pytest.mark.parametrize("tiers", [(64,), (4, 16, 64)])
def test_handles_edge_case_rows(spark, tiers):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_DOCUMENTS), "start", "length", "ids", "window"
    )
    result = pack_in_tiers(
        docs, plan(tiers=tiers, workers=3, max_padding=2, pool_tokens=150)
    )
    assert "Exchange" not in physical_plan(result)
    pieces = result.collect()
    packed_tokens = (
        (piece.doc_id, position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    )
    assert Counter(packed_tokens) == Counter(
        expected_packed_ids(EDGE_CASE_DOCUMENTS, 1)
    )
    assert all(len(piece.ids) == 4 * piece.length > 0 for piece in pieces)
    assert all(
        sequence[0].window in (64, count_sequence_tokens(sequence))
        for sequence in group_by_sequence(pieces)
    )


def test_handles_empty_table(spark):
    assert pack_in_tiers(documents(spark, []), plan()).collect() == []


@pytest.mark.parametrize("tiers", [(), (0, 8), (16, 8), (6, 16)])
def test_rejects_invalid_tiers(tiers):
    with pytest.raises(ValueError, match="tiers"):
        plan(tiers=tiers)


def test_query_packs_every_token_exactly_once(packed, medium_dir):
    token_ids_by_doc = {
        row[0]: (*library_ids(row[1]), 1) for row in input_rows(medium_dir, "documents")
    }
    packed_counts = dict.fromkeys(token_ids_by_doc, 0)
    for piece in sorted(packed):
        token_ids = np.array(token_ids_by_doc[piece.doc_id], "<u4")
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start :][: piece.length].tobytes()
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }


def test_query_uses_all_tiers_with_low_padding(packed):
    windows = [sequence[0].window for sequence in group_by_sequence(packed)]
    assert set(windows) == {512, 1024, 2048}
    assert count_sequence_tokens(packed) > 0.995 * sum(windows)


def test_steps_balance_tokens_and_cost_across_workers(packed):
    budgets = defaultdict(Counter)
    costs = defaultdict(Counter)
    windows = defaultdict(set)
    for sequence in group_by_sequence(packed):
        step, worker = sequence[0].step_id, sequence[0].worker
        budgets[step][worker] += sequence[0].window
        costs[step][worker] += sum(piece.length**2 for piece in sequence)
        windows[step].add(sequence[0].window)
    full_steps = [
        step
        for step, budget in budgets.items()
        if budget == dict.fromkeys(range(8), 2048)
    ]
    assert len(budgets) - len(full_steps) <= 3
    assert all(len(step_windows) == 1 for step_windows in windows.values())
    cost_with_idle_time = sum(8 * max(costs[step].values()) for step in full_steps)
    assert sum(costs[step].total() for step in full_steps) > 0.97 * cost_with_idle_time
