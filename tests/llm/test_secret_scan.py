"""Tests for secret scanning. All keys and passwords are synthetic."""

import base64
import random
import re

import pytest
from pyspark.sql import functions as F

from tallyframe.llm.secret_scan import (
    find_secrets,
    fit_log_ratios,
    generate_seed_samples,
)
from tests.helpers import make_df, values
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

ASSIGNMENT = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
PLAIN_RULES = {
    "assign": (ASSIGNMENT, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def brute_force(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in PLAIN_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def log_ratios(spark):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(seed, 80) for seed in range(300))]
    return fit_log_ratios(generate_seed_samples(documents(spark, enumerate(texts))))


def test_known_patterns_match_brute_force(spark, log_ratios):
    rng = random.Random(1)
    parts = [
        "Token",
        "API_key",
        "paſſword",
        "secret",
        "=",
        ": ",
        '"',
        " ",
        "é😀",
        "AKIA",
        "ABCD1234" * 2,
    ]
    parts += ["abcdef012345", "x", "\n"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(900)),
    ]
    texts.append(generate_text(1, 100_000) + " token=abcdef " + "0" * 100_000)
    input_df = documents(spark, ((None, text) for text in texts)).withColumn(
        "redacted", F.lit(0)
    )
    detected_spans = values(find_secrets(input_df, log_ratios), "spans")
    regex_spans = [
        [tuple(span[:3]) for span in spans if span.kind != "random"]
        for spans in detected_spans
    ]
    assert regex_spans == list(map(brute_force, texts))


def test_distinguishes_unseen_keys_from_unseen_identifiers(spark, log_ratios):
    rng = random.Random(2)
    encoders = (base64.b64encode, base64.b32encode, base64.urlsafe_b64encode)
    keys = [
        encode(rng.randbytes(20)).decode() for encode in encoders for _ in range(100)
    ]
    identifiers = """
        AbstractSingletonProxyFactoryBean getElementsByTagName internationalization
        MAXIMUM_UPLOAD_BYTES test_shuffle_partitions src/main/resources/logging
        background-position-x Donaudampfschifffahrt XMLHttpRequestUpload convertUtf8ToUtf16
        counterrevolutionaries ---------------------------- 2024-06-30_quarterly_report
    """.split()
    result_df = find_secrets(
        documents(spark, enumerate(keys + identifiers)), log_ratios
    )
    flagged = {text for text, spans in values(result_df, "text", "spans") if spans}
    assert len(flagged & set(keys)) >= 0.97 * len(keys)
    assert flagged.isdisjoint(identifiers)


def test_redacts_only_the_secret_value(spark, log_ratios):
    cases = {
        f'é token = "{"3fa9" * 8}" end': 'é token = "[SECRET]" end',
        "ü use kQ7zX2vB9mW4pL8rT5yN1cJ6 here": "ü use [SECRET] here",
        "token = short": "token = short",
        None: None,
    }
    result_df = find_secrets(documents(spark, enumerate(cases)), log_ratios)
    assert values(result_df, "redacted") == list(cases.values())


def test_handles_empty_and_unlabeled_samples(spark):
    empty_df = documents(spark, [])
    assert not fit_log_ratios(
        make_df(spark, "token string, is_secret boolean", [("a", None)])
    ).any()
    assert (
        find_secrets(
            empty_df, fit_log_ratios(generate_seed_samples(empty_df))
        ).collect()
        == []
    )
