"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re

from pyspark.sql import functions as F

from tallyframe.llm.personal_data import CORE_DETECTORS, find_personal_data, redacted
from tests.helpers import executed_plan, values
from tests.llm.corpus import EDGE_CASE_TEXTS, documents


def extract_digits(match):
    return [int(char) for char in match if char.isdigit()]


def is_card(match):
    luhn_terms = (
        digit * (1 + position % 2)
        for position, digit in enumerate(extract_digits(match)[::-1])
    )
    return (
        14 <= len(extract_digits(match)) <= 19
        and sum(n // 10 + n % 10 for n in luhn_terms) % 10 == 0
    )


PLAIN_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def brute_force(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PLAIN_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans(df):
    return [
        [(span.kind, span.start, span.end) for span in row.spans]
        for row in df.collect()
    ]


def test_core_detectors_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        "a@b.c",
        "@",
        ".",
        "_",
        " ",
        "-",
        "+",
        "é😀",
        "\n",
        "1.2.3.4",
        "256",
        "007",
        "+1 (555) ",
    ]
    fragments += ["4111 1111 1111 1111", "378282246310005", "555-0100", "x"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(600)),
    ]
    docs_df = documents(spark, ((1, text) for text in texts)).withColumn(
        "spans", F.lit(0)
    )
    assert collect_spans(find_personal_data(docs_df, CORE_DETECTORS)) == list(
        map(brute_force, texts)
    )


def test_extended_detectors_use_checksums_and_context(spark):
    cases = {
        "pay DE89 3704 0044 0532 0130 00 now": "pay [IBAN] now",
        "pay GB82WEST12345698765432.": "pay [IBAN].",
        "pay GB83WEST12345698765432.": "pay GB83WEST12345698765432.",
        "SSN: 123-45-6789": "SSN: [SSN]",
        "ssn 666-45-6789": "ssn 666-45-6789",
        "part 123-45-6789": "part 123-45-6789",
        "Téléphone (555) 010-0199, é a@b.org": "Téléphone [LOCAL_PHONE], é [EMAIL]",
        "phone +1 (555) 010-0199": "phone [PHONE]",
        "score 555-010-0199": "score 555-010-0199",
        "version 1.2.3.4 of a@1.2.3.4": "version [IP] of [EMAIL]",
        None: None,
    }
    spans_df = find_personal_data(documents(spark, enumerate(cases)))
    redacted_df = spans_df.select(redacted(F.col("text"), F.col("spans")).alias("text"))
    assert values(redacted_df) == list(cases.values())
    assert [span.score for span in spans_df.collect()[9].spans] == [0.5, 0.7, 0.7]
    assert not re.search("Python|Arrow|Pandas|Exchange", executed_plan(spans_df))


def test_handles_long_character_runs_and_many_matches(spark):
    texts = [
        "1" * 300_000,
        "a" * 300_000 + "@",
        "a@" + "b." * 100_000,
        "a@b.c " * 20_000,
    ]
    spans = collect_spans(find_personal_data(documents(spark, enumerate(texts))))
    assert spans == [[], [], [("email", 0, 200_001)], brute_force(texts[3])]
    assert find_personal_data(documents(spark, [])).collect() == []
