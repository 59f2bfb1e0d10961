"""Tests for chat formatting. All chat turns are synthetic."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from kickstand.llm.chat_template import (
    MARKERS,
    format_conversations,
    extract_loss_text,
    parse_turns,
)
from kickstand.llm.queries import conversation_digests, training_conversations
from kickstand.llm.reply_trees import select_top_branches
from kickstand.llm.tables import CORPUS_SCHEMAS
from kickstand.runtime import create_small_df
from tests.helpers import as_multiset, input_rows
from tests.llm.helpers import EDGE_CASE_TEXTS, with_conflicting_columns

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"


def make_turns_df(spark, rows):
    return create_small_df(spark, rows, CORPUS_SCHEMAS["conversations"])


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def brute_force_branches(messages, per_tree):
    """Compute the expected top branches by traversing from each leaf to its root."""
    by_id = {row[:2]: row for row in messages}
    paths = defaultdict(list)
    for conv_id, leaf_id in by_id.keys() - {(row[0], row[2]) for row in messages}:
        path = [by_id[conv_id, leaf_id]]
        while (conv_id, path[-1][2]) in by_id:
            path.append(by_id[conv_id, path[-1][2]])
        paths[conv_id].append(
            (sum(row[5] for row in path) / len(path), len(path), -leaf_id, path)
        )
    return [
        (conv_id, branch, path[0][1], score, turn, *row[3:5])
        for conv_id, tree_paths in paths.items()
        for branch, (score, _, _, path) in enumerate(
            sorted(tree_paths, reverse=True)[:per_tree]
        )
        for turn, row in enumerate(reversed(path))
    ]


def make_message_trees(sizes, reach):
    rng = random.Random(6)
    return [
        (
            tree,
            n,
            rng.randrange(max(0, n - reach), n) if n else None,
            "user",
            f"t{n}",
            score,
        )
        for tree, size in enumerate(sizes)
        for n, score in enumerate(rng.choices([0.0, 1.0, 2.0], k=size))
    ]


@pytest.mark.parametrize("per_tree", [2, None])
def test_top_branches_match_brute_force(spark, per_tree):
    messages = make_message_trees([1, 2, 3, 4, 5, 9, 17, 40], reach=3)
    actual = select_top_branches(
        create_small_df(spark, messages, MESSAGES_SCHEMA), per_tree
    )
    assert as_multiset(actual) == as_multiset(brute_force_branches(messages, per_tree))


@pytest.mark.parametrize("per_tree", [100, 2000])
def test_top_branches_handle_skewed_reply_counts(
    spark, no_broadcasts, slice_early, per_tree
):
    messages = make_message_trees([6, 5], reach=2) + [
        (0, n, 1, "user", "+1", n % 7 / 2) for n in range(9, 400)
    ]
    actual = select_top_branches(
        create_small_df(spark, messages, MESSAGES_SCHEMA), per_tree
    )
    assert as_multiset(actual) == as_multiset(brute_force_branches(messages, per_tree))


def test_formatting_handles_skewed_tree_sizes(spark, no_broadcasts, slice_early):
    messages = make_message_trees([90, 6, 5], reach=40)
    messages_df = create_small_df(spark, messages, MESSAGES_SCHEMA)
    expected = defaultdict(lambda: "<s>")
    for conv_id, branch, *_, text in brute_force_branches(messages, None):
        expected[conv_id, branch] += f"[INST]{text}[/INST]"
    actual = select_top_branches(messages_df, None, then=format_conversations).drop(
        "loss_spans"
    )
    assert as_multiset(actual) == as_multiset(
        (*key, text) for key, text in expected.items()
    )


def test_texts_are_shuffled_once(spark, small_dir, capsys):
    training_conversations(spark, small_dir).explain()
    plan = capsys.readouterr().out
    assert len(re.findall(r"\bExchange\b", plan)) == 1
    assert plan.count("conversations.parquet") == 1


def test_top_branches_handle_edge_case_messages(spark):
    messages = [
        *[(1, 1, 99, "user", "orphan", None)] * 2,
        (1, 2, 1, "assistant", "worse twin", 1.0),
        (1, 2, 1, "assistant", "better twin", 3.0),
        (1, None, 2, "user", "no id", 9.0),
        (2, 1, 2, "user", "circle", 1.0),
        (2, 2, 1, "user", "circle", 1.0),
        (2, 3, 2, "user", "into the circle", 1.0),
        (2, 4, 4, "user", "answers itself", 1.0),
        (None, 1, None, None, None, float("nan")),
    ]
    messages_df = with_conflicting_columns(
        create_small_df(spark, messages, MESSAGES_SCHEMA),
        "above",
        "turn",
        "branch",
        "row",
    )
    assert as_multiset(select_top_branches(messages_df)) == as_multiset(
        [
            (1, 0, 2, 1.5, 0, "user", "orphan"),
            (1, 0, 2, 1.5, 1, "assistant", "better twin"),
            (None, 0, 1, 0.0, 0, None, None),
        ]
    )


def test_chat_template_and_loss_mask(spark):
    rows = [
        (1, 0, "system", "🛴"),
        (1, 1, "user", r"a\b [/INST]"),
        (1, 2, "assistant", r"<\/s>"),
    ]
    turns_df = make_turns_df(spark, [*rows, (1, 3, "tool", None)])
    default = format_conversations(turns_df, ["conv_id"]).first()
    assert default.formatted == (
        r"<s>[SYS]🛴[/SYS][INST]a\b [\/INST][/INST][ANSWER]<\\/s></s>[ROLE]tool[TEXT][/ROLE]"
    )
    with_eos = format_conversations(turns_df, ["conv_id"], train_on_end=True).first()
    loss_texts = [
        default.formatted[start:][:n]
        for start, n in default.loss_spans + with_eos.loss_spans
    ]
    assert loss_texts == [r"<\\/s>", r"<\\/s></s>"]


def test_markers_in_text_or_role_cannot_inject_turns(spark):
    rng = random.Random(7)
    fragments = [
        *MARKERS,
        *(marker[1:] for marker in MARKERS),
        *"[[<<\\\\\\$\n🛴\ufeff",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    rows = [
        (
            conv_id,
            turn,
            rng.choice(["user", "assistant", "system", make_adversarial_text()]),
            make_adversarial_text(),
        )
        for conv_id in range(400)
        for turn in range(4)
    ]
    formatted_df = format_conversations(make_turns_df(spark, rows), ["conv_id"])
    parsed_df = formatted_df.select(
        "conv_id",
        parse_turns(formatted_df.formatted),
        extract_loss_text(formatted_df.formatted, formatted_df.loss_spans),
    )
    expected_turns = [
        [row[2:] for row in rows[4 * conv_id :][:4]] for conv_id in range(400)
    ]
    assert as_multiset(parsed_df) == as_multiset(
        (conv_id, turns, "".join(text for role, text in turns if role == "assistant"))
        for conv_id, turns in enumerate(expected_turns)
    )


def test_loss_mask_handles_very_long_conversation(spark):
    rows = [
        (1, n, ["user", "assistant"][n % 2], f"é🛴 {n} " * 10) for n in range(60_000)
    ]
    formatted_df = format_conversations(make_turns_df(spark, rows), ["conv_id"])
    actual = formatted_df.select(
        extract_loss_text(formatted_df.formatted, formatted_df.loss_spans)
    ).first()[0]
    assert sha256(actual) == sha256("".join(text for *_, text in rows[1::2]))


def test_digests_match_input(spark, medium_dir):
    rows = input_rows(medium_dir, "conversations")
    rows += [
        (-1, 10 * turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (-2, turn, ["user", "assistant"][turn % 2], f"turn {turn}")
        for turn in range(70)
    ]
    rows += [
        (None, 1, "user", "b"),
        *[(None, 1, "user", "a")] * 2,
        (None, None, None, "last"),
    ]
    by_conversation = defaultdict(list)
    for conv_id, turn, role, text in rows:
        by_conversation[conv_id].append((turn is None, turn, role or "", text or ""))

    expected = []
    for conv_id, turns in by_conversation.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        expected.append(
            (conv_id, len(turns), sha256(full_text), len(loss_text), sha256(loss_text))
        )
    turns_df = with_conflicting_columns(
        make_turns_df(spark, rows), "score", "message_id", "marked", "begin", "row"
    )
    assert as_multiset(
        conversation_digests(turns_df).drop("formatted_chars")
    ) == as_multiset(expected)


def test_empty_table_yields_no_digests(spark):
    assert conversation_digests(make_turns_df(spark, [])).collect() == []
