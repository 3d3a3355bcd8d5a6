import re
from collections import Counter

from pyspark.sql import functions as F

from tallyframe.llm import quality_rules as rules
from tests.helpers import assert_same_rows, index_by_key, values
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, words


def brute_force(rows):
    for doc_id, text in rows:
        tokens = words(text, lower=False)
        lines = [line for line in (text or "").split("\n") if words(line)]
        trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
        trigram_counts = Counter(trigrams)
        repeated_positions = {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
        n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        n_duplicate_lines = len(lines) - len(set(lines))
        yield doc_id, len(tokens), len(
            "".join(tokens)
        ), n_symbols, n_duplicate_lines, len(repeated_positions)


def test_metrics_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c x a b c",
        "a b",
        "c a b c",
        "l\n l\nl\r\nl",
        "<#> " * 9,
        generate_text(1, 90_000),
    ]
    rows = [*enumerate(texts), (None, "a b"), (3, "x")]
    rule_results_df = rules.evaluate_rules(
        documents(spark, rows).withColumn("n_words", F.lit("many"))
    )
    assert_same_rows(
        values(rule_results_df, "doc_id", *rules.METRIC_COLUMNS[:5]), brute_force(rows)
    )


def test_policies_and_ablations_use_failed_rules_bitmask(spark):
    clean_text = generate_text(1, 200)
    texts = [
        clean_text,
        clean_text.upper(),
        clean_text.replace(" ", "# ").upper(),
        "few words only",
        None,
    ]
    rule_results_df = rules.evaluate_rules(documents(spark, enumerate(texts)))
    capitals_bit, symbols_bit, too_short_bit = (
        rules.RULE_BITS[rule] for rule in ("capitals", "symbols", "too_short")
    )
    assert values(rule_results_df, "failed_rules") == [
        0,
        capitals_bit,
        capitals_bit | symbols_bit,
        too_short_bit,
        too_short_bit,
    ]
    assert values(rules.apply_policy(rule_results_df), "kept") == [
        True,
        False,
        False,
        False,
        False,
    ]
    assert (
        values(rules.apply_policy(rule_results_df, rules.BASE_POLICY), "kept")
        == [True] * 3 + [False] * 2
    )
    ablations_df = rules.compute_ablations(rule_results_df, [rules.PROSE_POLICY])
    ablations_by_rule = index_by_key(
        ablations_df,
        "rule",
        "n_kept",
        "n_failed",
        "n_regained",
        "words_regained",
        "implied_rules",
    )
    assert ablations_by_rule["capitals"] == (1, 2, 1, 200, capitals_bit)
    assert ablations_by_rule["symbols"] == (1, 1, 0, 0, capitals_bit | symbols_bit)
    assert ablations_by_rule["too_short"] == (1, 2, 2, 3, too_short_bit)
    assert ablations_by_rule["long_words"] == (1, 0, 0, 0, None)


def test_handles_empty_input_and_null_text(spark):
    assert (
        rules.compute_ablations(rules.evaluate_rules(documents(spark, []))).collect()
        == []
    )
    assert values(rules.evaluate_rules(documents(spark, [(1, None)])), "n_words") == [0]
