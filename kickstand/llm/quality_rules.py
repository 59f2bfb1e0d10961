"""Rule-based quality filtering using a bitmask of failed rules.

Texts are scanned once to build a metrics table with each document's measurements and one bit per
failed rule. A policy decides which failures reject a document, so applying a new policy or
measuring the impact of each rule needs only the metrics table.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.llm.tasks import prepare_executors
from kickstand.llm.text_measures import measure

# Failure predicate for each rule. A rule's position determines its bit, so add new rules last.
RULES = {
    "too_few_words": lambda m: m.n_words < 20,
    "repeated_passages": lambda m: 100 * m.n_repeat_words > 30 * m.n_words,
    "many_symbols": lambda m: 100 * m.n_symbols > 20 * m.n_words,
    "mostly_capitals": lambda m: 100 * m.n_upper_words > 60 * m.n_words,
    "echoed_words": lambda m: 100 * m.n_echo_words > 30 * m.n_words,
    "odd_word_length": lambda m: ~m.word_chars.between(3 * m.n_words, 10 * m.n_words),
    "repeated_lines": lambda m: 100 * m.n_dup_lines > 30 * m.n_lines,
    "few_letters": lambda m: 100 * m.n_letter_words < 80 * m.n_words,
    "dominant_word": lambda m: 100 * m.n_top_word > 30 * m.n_words,
}


def rule_bitmask(rules: Iterable[str]) -> int:
    """Return the bitmask for the given rule names. Raises ValueError for an unknown name."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class QualityPolicy:
    """Rejects documents that fail any hard rule or more than ``tolerated`` soft rules."""

    version: int
    hard: tuple[str, ...]
    soft: tuple[str, ...] = ()
    tolerated: int = 1

    def keeps(self, failed_bits: Column) -> Column:
        """Return whether a document with this failure bitmask passes the policy."""
        soft_failures = F.bit_count(failed_bits.bitwiseAND(rule_bitmask(self.soft)))
        return (failed_bits.bitwiseAND(rule_bitmask(self.hard)) == 0) & (
            soft_failures <= self.tolerated
        )


BASE_POLICY = QualityPolicy(1, hard=("too_few_words", "repeated_passages"))
CURRENT_POLICY = QualityPolicy(
    2,
    hard=(*BASE_POLICY.hard, "many_symbols", "mostly_capitals", "echoed_words"),
    soft=("odd_word_length", "repeated_lines", "few_letters", "dominant_word"),
)


def write_quality_metrics(
    docs: DataFrame, path: str, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Write and return the ``carry`` columns, all metrics and ``failed_bits`` for each row.

    The path must not exist. A null text is treated as empty and fails ``too_few_words``. Texts are
    measured without truncation. Rows with null ids and duplicate rows are preserved, and empty
    input gives an empty table. Columns not in ``carry`` are ignored, regardless of their names.
    """
    prepare_executors(docs.sparkSession)
    measured = docs.select(
        F.struct(*carry).alias("carried"), measure(docs["text"]).alias("counts")
    )
    failed_bits = _failed_bits(F.col("counts")).alias("failed_bits")
    metrics = measured.select("carried.*", "counts.*", failed_bits)
    metrics.write.parquet(path)
    return docs.sparkSession.read.schema(metrics.schema).parquet(path)


def apply_policy(
    metrics: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add the ``kept`` and ``policy_version`` columns, replacing any from an earlier policy."""
    is_kept = policy.keeps(F.col("failed_bits"))
    return metrics.withColumns(
        {"kept": is_kept, "policy_version": F.lit(policy.version)}
    )


def drop_low_quality(
    docs: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Return the rows that pass the policy, unchanged, in a single scan with no shuffle."""
    prepare_executors(docs.sparkSession)
    return docs.where(policy.keeps(_failed_bits(measure(docs["text"]))))


def ablate_rules(
    metrics: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Count each rule's failures, and the documents and words recovered by disabling it."""
    rules = [
        F.struct(F.lit(rule).alias("rule"), _rule_bit(rule).alias("bit"))
        for rule in RULES
    ]
    bits = F.col("failed_bits")
    rule_bit = F.col("bit")
    is_recovered = ~policy.keeps(bits) & policy.keeps(
        bits.bitwiseAND(F.bitwise_not(rule_bit))
    )
    return (
        _failure_patterns(metrics)
        .select("*", F.inline(F.array(*rules)))
        .groupBy("rule")
        .agg(
            _sum_where(bits.bitwiseAND(rule_bit) != 0, "documents").alias(
                "failed_documents"
            ),
            _sum_where(is_recovered, "documents").alias("regained_documents"),
            _sum_where(is_recovered, "words").alias("regained_words"),
        )
    )


def compare_policies(
    metrics: DataFrame, before: QualityPolicy, after: QualityPolicy
) -> DataFrame:
    """Count documents and words for each combination of outcomes under the two policies.

    Each group also has bitmasks of the rules failed by any and by all of its documents.
    """
    bits = F.col("failed_bits")
    return (
        _failure_patterns(metrics)
        .groupBy(
            before.keeps(bits).alias("kept_before"),
            after.keeps(bits).alias("kept_after"),
        )
        .agg(
            F.sum("documents").alias("documents"),
            F.sum("words").alias("words"),
            F.bit_or(bits).alias("failed_by_any"),
            F.bit_and(bits).alias("failed_by_all"),
        )
    )


def _failed_bits(counts: Column) -> Column:
    return sum(
        F.when(fails(counts), _rule_bit(rule)).otherwise(0)
        for rule, fails in RULES.items()
    )


def _rule_bit(rule: str) -> Column:
    return F.lit(rule_bitmask([rule])).cast("long")


def _failure_patterns(metrics: DataFrame) -> DataFrame:
    """Aggregate to one row per combination of failed rules, which bounds the result size."""
    totals = F.count("*").alias("documents"), F.sum("n_words").alias("words")
    return metrics.groupBy("failed_bits").agg(*totals)


def _sum_where(condition: Column, column: str) -> Column:
    return F.sum(F.when(condition, F.col(column)).otherwise(0))
