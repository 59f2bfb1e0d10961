r"""Format conversations as training text with a loss mask, and parse them, using Spark built-ins.

    <s>[SYS]Be brief.[/SYS][INST]Any scooter near?[/INST][ANSWER]Two.</s>

To prevent turn injection, markers in message text are escaped with a backslash after their first
character: ``[\INST]``. Text that already looks escaped gets another backslash, so removing one
always restores the original. All other text is unchanged.
"""

import codecs
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BEGIN = "<s>"
# Opening and closing turn markers for each role.
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
# For any other role, the role name is written between ROLE_OPEN and ROLE_TEXT.
ROLE_OPEN = "[ROLE]"
ROLE_TEXT = "[TEXT]"
ROLE_CLOSE = "[/ROLE]"
TRAINED_ROLE = "assistant"

_CLOSING_MARKERS = (*(closer for _, closer in ROLE_MARKERS.values()), ROLE_CLOSE)
MARKERS = (
    BEGIN,
    *(opener for opener, _ in ROLE_MARKERS.values()),
    ROLE_OPEN,
    ROLE_TEXT,
    *_CLOSING_MARKERS,
)

# Decoding strips one leading BOM, so prepend one in case the text itself starts with U+FEFF.
_BYTE_ORDER_MARK = codecs.BOM_UTF32_BE

_MARKER_START_PATTERN = r"([<\[])"
_MARKER_SUFFIX_LOOKAHEAD = (
    rf"(?=\\*+(?:{'|'.join(re.escape(marker[1:]) for marker in MARKERS)}))"
)


def escape(text: Column) -> Column:
    """Escape all template markers in the text."""
    return F.regexp_replace(
        text, _MARKER_START_PATTERN + _MARKER_SUFFIX_LOOKAHEAD, r"$1\\"
    )


def unescape(text: Column) -> Column:
    """Reverse ``escape`` to restore the original text."""
    return F.regexp_replace(
        text, _MARKER_START_PATTERN + r"\\" + _MARKER_SUFFIX_LOOKAHEAD, "$1"
    )


def format_conversations(
    turns: DataFrame,
    keys: Sequence[str] = ("conv_id", "branch"),
    train_on_end: bool = False,
) -> DataFrame:
    """Group turns by ``keys`` and build each conversation's ``formatted`` text and ``loss_spans``.

    ``turns`` needs ``turn``, ``role`` and ``text`` columns. A span is the zero-based ``start`` and
    ``length``, in code points, of an assistant message; ``train_on_end`` includes its end marker.

    Null roles and texts are treated as empty strings, and null keys are grouped like any other.
    Null turn numbers sort last, ties are broken by role and escaped text, and duplicate rows are
    kept. Nothing is truncated, so a conversation must fit in one row. Empty input gives empty
    output, and other columns are ignored.
    """
    role = F.coalesce("role", F.lit(""))
    opener = _role_marker(
        role, 0, F.concat(F.lit(ROLE_OPEN), escape(role), F.lit(ROLE_TEXT))
    )
    body = escape(F.coalesce("text", F.lit("")))
    escaped_turns = turns.select(*keys, "turn", role.alias("role"), body.alias("body"))
    formatted_turn = F.concat(opener, "body", _role_marker(role, 1, F.lit(ROLE_CLOSE)))

    running_window = Window.partitionBy(*keys).orderBy(
        F.asc_nulls_last("turn"), "role", "body"
    )
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    turn_offset = len(BEGIN) + F.sum("length").over(running_window) - F.col("length")
    opener_len, closer_len = map(len, ROLE_MARKERS[TRAINED_ROLE])
    span = F.struct(
        (F.col("begin") + opener_len).cast("int").alias("start"),
        (F.col("length") - opener_len - (0 if train_on_end else closer_len)).alias(
            "length"
        ),
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("begin", formatted_turn.alias("marked")))
    )["marked"]
    return (
        escaped_turns.withColumn("length", F.length(formatted_turn))
        .withColumn("begin", turn_offset)
        .groupBy(*keys)
        .agg(
            F.concat(F.lit(BEGIN), F.array_join(sorted_turns, "")).alias("formatted"),
            F.sort_array(F.collect_list(F.when(role == TRAINED_ROLE, span))).alias(
                "loss_spans"
            ),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of ``role`` and ``text`` structs."""
    parts = F.split(
        F.substr(formatted, F.lit(len(BEGIN) + 1)),
        "|".join(map(re.escape, _CLOSING_MARKERS)),
    )

    def build_turn(role: Column, text: Column) -> Column:
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    def parse_turn(part: Column) -> Column:
        known_role_cases = (
            F.when(
                part.startswith(opener),
                build_turn(F.lit(role), _strip_prefix(part, opener)),
            )
            for role, (opener, _) in ROLE_MARKERS.items()
        )
        custom_role = _strip_prefix(F.substring_index(part, ROLE_TEXT, 1), ROLE_OPEN)
        return F.coalesce(
            *known_role_cases,
            build_turn(unescape(custom_role), F.substring_index(part, ROLE_TEXT, -1)),
        )

    return F.transform(F.array_remove(parts, ""), parse_turn)


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Extract, unescape and concatenate the text of all loss spans.

    Spans are sliced from fixed-width UTF-32, since UTF-8 would need a scan from the start for each.
    """

    def concat_spans(utf32_bytes: Column) -> Column:
        def extract_span(span: Column) -> Column:
            span_bytes = F.substr(
                utf32_bytes, 4 * span["start"] + 1, 4 * span["length"]
            )
            return unescape(
                F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), span_bytes), "UTF-32")
            )

        return F.array_join(F.transform(loss_spans, extract_span), "")

    return F.transform(F.array(F.encode(formatted, "UTF-32")), concat_spans)[0]


def _role_marker(role: Column, marker_index: int, default: Column) -> Column:
    known_role_cases = (
        F.when(role == name, markers[marker_index])
        for name, markers in ROLE_MARKERS.items()
    )
    return F.coalesce(*known_role_cases, default)


def _strip_prefix(text: Column, prefix: str) -> Column:
    return F.substr(text, F.lit(len(prefix) + 1))
