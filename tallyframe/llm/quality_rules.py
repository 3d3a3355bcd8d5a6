"""Heuristic quality rules for document filtering.

The texts are scanned once to produce each document's metrics and one failure bit per rule. A
policy is a bitmask over these results, so evaluating another policy never rescans the texts.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.arrays import (
    combine_hashes,
    frequencies,
    offsets_to_row_indices,
    concat_ranges,
    row_counts,
    row_sums,
)
from tallyframe.llm.frames import Columns, annotate
from tallyframe.llm.texts import (
    CONTINUATION_BYTE_CLASS,
    ByteSpans,
    Texts,
    byte_class,
    window_hashes,
)

SYMBOL_BYTE_CLASS = byte_class(rb"[#*$%&|<>]")
UPPERCASE_BYTE_CLASS = byte_class(rb"[A-Z]")
LETTER_BYTE_CLASS = byte_class(rb"[A-Za-z\x80-\xFF]")
NON_NEWLINE_BYTE_CLASS = byte_class(rb"[^\n]")

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_letter_words",
    "n_echo_words",
)

# Failure condition for each rule. A rule's position determines its bit, so append new rules.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "repeated_lines": "n_dup_lines > 2 AND 100 * n_dup_lines > 50 * n_lines",
    "symbols": "100 * n_symbols > 10 * n_words",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 15 * n_words",
    "capitals": "100 * n_capitals > 40 * word_chars",
    "few_letters": "100 * n_letter_words < 70 * n_words",
    "echoed_words": "100 * n_echo_words > 25 * n_words",
}
RULE_BITS = {rule: 1 << position for position, rule in enumerate(RULES)}


class Policy(NamedTuple):
    """A versioned set of rules that a document must pass to be kept."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[rule] for rule in set(self.rules))

    def keeps(self) -> Column:
        """Return a predicate that is true for rows that pass every rule in the policy."""
        return F.col("failed_rules").bitwiseAND(self.mask) == 0


BASE_POLICY = Policy(1, ("too_short", "repeated_phrases"))
PROSE_POLICY = Policy(
    2,
    (
        *BASE_POLICY.rules,
        "repeated_lines",
        "symbols",
        "short_words",
        "long_words",
        "capitals",
        "few_letters",
        "echoed_words",
    ),
)


def evaluate_rules(documents: DataFrame) -> DataFrame:
    """Return `doc_id`, the `METRIC_COLUMNS` and the `failed_rules` bitmask for each input row.

    Words are delimited by ASCII whitespace, and `word_chars` counts their code points. Only
    non-blank lines are counted; `n_dup_lines` of them duplicate an earlier line. `n_repeat_words`
    counts words in a trigram that occurs more than once in the text, and `n_echo_words` counts
    words equal to the previous word. Words and lines are compared by 64-bit hashes.

    A null or empty text has all-zero metrics and fails only `too_short`. Texts are never
    truncated, duplicate rows and null ids are preserved, and other columns are ignored.
    """
    schema = ", ".join(f"{name} long" for name in METRIC_COLUMNS)
    metrics = annotate(
        documents.select("doc_id", "text"), ["text"], schema, _compute_metrics
    )
    bits = [
        F.expr(condition).cast("long") * RULE_BITS[rule]
        for rule, condition in RULES.items()
    ]
    failed_rules = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    return metrics.select("doc_id", *METRIC_COLUMNS, failed_rules.alias("failed_rules"))


def apply_policy(rule_results: DataFrame, policy: Policy = PROSE_POLICY) -> DataFrame:
    """Add the `kept` flag and `policy_version` to the output of `evaluate_rules`."""
    return rule_results.withColumns(
        {"kept": policy.keeps(), "policy_version": F.lit(policy.version)}
    )


def compute_ablations(
    rule_results: DataFrame, policies: Sequence[Policy] = (BASE_POLICY, PROSE_POLICY)
) -> DataFrame:
    """Measure the effect of removing each rule from each policy. Empty input returns no rows.

    `n_failed` counts documents that fail the rule. `n_regained` counts those that fail no other
    rule in the policy, and `words_regained` is their total word count. `implied_rules` is the
    bitmask of the policy's rules failed by every document that fails this one.
    """
    failure_patterns = rule_results.groupBy("failed_rules").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    ablations = [
        F.struct(
            F.lit(policy.version).alias("policy_version"),
            F.lit(policy.mask).cast("long").alias("mask"),
            F.lit(rule).alias("rule"),
            F.lit(RULE_BITS[rule]).cast("long").alias("bit"),
        )
        for policy in policies
        for rule in policy.rules
    ]
    failed_bits = F.col("failed_rules").bitwiseAND(F.col("mask"))
    fails_rule = failed_bits.bitwiseAND(F.col("bit")) != 0
    is_only_failure = failed_bits == F.col("bit")

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    return (
        failure_patterns.select("*", F.inline(F.array(*ablations)))
        .groupBy("policy_version", "rule")
        .agg(
            sum_if("documents", failed_bits == 0).alias("n_kept"),
            sum_if("documents", fails_rule).alias("n_failed"),
            sum_if("documents", is_only_failure).alias("n_regained"),
            sum_if("words", is_only_failure).alias("words_regained"),
            F.bit_and(F.when(fails_rule, failed_bits)).alias("implied_rules"),
        )
    )


def _compute_metrics(texts: Texts) -> Columns:
    words = texts.runs()
    hashes = texts.hashes(words)
    positions = concat_ranges(0, np.diff(words.offsets))
    trigrams = combine_hashes(
        offsets_to_row_indices(words.offsets), window_hashes(hashes, words.offsets, 3)
    )
    is_repeat_end = (frequencies(trigrams) > 1) & (positions >= 2)
    is_repeated = (
        is_repeat_end | np.roll(is_repeat_end, -1) | np.roll(is_repeat_end, -2)
    )
    n_lines, n_distinct_lines = _line_counts(texts, words)

    def count_bytes(class_table: bytes) -> np.ndarray:
        return row_counts(texts.flags(class_table), texts.offsets)

    has_letter = np.logical_or.reduceat(texts.flags(LETTER_BYTE_CLASS), words.starts)
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": row_sums(words.ends - words.starts, words.offsets)
        - count_bytes(CONTINUATION_BYTE_CLASS),
        "n_symbols": count_bytes(SYMBOL_BYTE_CLASS),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": row_counts(is_repeated, words.offsets),
        "n_lines": n_lines,
        "n_capitals": count_bytes(UPPERCASE_BYTE_CLASS),
        "n_letter_words": row_counts(has_letter, words.offsets),
        "n_echo_words": row_counts(
            (hashes == np.roll(hashes, 1)) & (positions > 0), words.offsets
        ),
    }


def _line_counts(texts: Texts, words: ByteSpans) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines = texts.runs(NON_NEWLINE_BYTE_CLASS)
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    rows = offsets_to_row_indices(lines.offsets)[has_word]
    _, first_indices = np.unique(
        combine_hashes(rows, texts.hashes(lines)[has_word]), return_index=True
    )
    return np.bincount(rows, minlength=len(texts)), np.bincount(
        rows[first_indices], minlength=len(texts)
    )
