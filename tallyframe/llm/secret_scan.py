"""Detect and redact credentials in text.

Regex patterns match known secret formats. Other long tokens are classified by the log-likelihood
ratio of two character-level Markov models, one for random strings and one for ordinary identifiers.
"""

import random
import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from tallyframe.llm.frames import Columns, annotate, bounded_sample, iter_text_blocks
from tallyframe.llm.texts import Texts, byte_class

ALPHABET = string.ascii_letters + string.digits + "+/_-"
TOKEN_BYTE_CLASS = byte_class(rb"[A-Za-z0-9+/_-]")
# State 0 represents the start of a token.
NUM_STATES = len(ALPHABET) + 1
STATE_BY_BYTE = np.array([ALPHABET.find(chr(code)) + 1 for code in range(256)])
# Weights for the trigram, bigram, unigram and uniform estimates.
INTERPOLATION_WEIGHTS = 0.5, 0.4, 0.08, 0.02

# Alphabets commonly used for keys and tokens.
KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.digits + string.ascii_lowercase,
    string.digits + string.ascii_uppercase,
    string.digits + string.ascii_letters,
    string.digits + string.ascii_letters + "+/",
    string.digits + string.ascii_letters + "_-",
)
# Common words in identifiers, for corpora that contain little code.
IDENTIFIER_WORDS = """
    abstract access account add address application array attribute back base buffer builder cache
    callback change check class client column command config connection content context controller
    count create current customer data database default delete description display document element
    enable error event exception execute factory field file filter find format function get group
    handler header helper index input instance interface item job json key label layout length level
    limit list load local manager map max message method min model module name network number object
    offset option output package page parameter parse path policy process project property provider
    public query queue read remove request resource response result retry row save search service
    session set size source start state status stream string system table text thread timeout type
    update user validate value version view window worker write
""".split()
ACRONYM_SUFFIXES = ("",) * 6 + ("2", "8", "16", "32", "64", "256")


class SecretPattern(NamedTuple):
    """A known secret format. The `value` group must match at least `min_length` characters."""

    kind: str
    regex: str
    min_length: int


PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"(?P<value>[A-Za-z0-9+/_.=-]+)",
        6,
    ),
    SecretPattern("access", r"(?P<value>AKIA[A-Z0-9]+)", 20),
    SecretPattern("hex", r"(?P<value>[0-9a-f]{24,})", 24),
)
KINDS = (*(pattern.kind for pattern in PATTERNS), "random")
REDACTION_MARKER = "[SECRET]"


class Finding(NamedTuple):
    """A detected span in code point offsets. The secret value begins at `value_start`."""

    start: int
    priority: int
    end: int
    value_start: int
    log_ratio: float | None = None


def fit_log_ratios(samples: DataFrame) -> np.ndarray:
    """Fit each transition's secret/ordinary log-likelihood ratio on (`token`, `is_secret`) rows.

    Rows with a null are skipped, and a class without samples gets a uniform distribution. The data
    collected to the driver is bounded by the alphabet size: two counts per character trigram.
    """

    def count_transitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * NUM_STATES**3, np.int64)
        for batch in batches:
            for block in iter_text_blocks(batch["token"]):
                texts = Texts.of(batch["token"][block])
                starts, ends, offsets = texts.runs(TOKEN_BYTE_CLASS)
                labels = batch["label"][block].to_numpy()[
                    offsets_to_row_indices(offsets)
                ]
                class_offsets = np.repeat(labels, ends - starts) * NUM_STATES**3
                np.add.at(
                    counts, class_offsets + _transition_indices(texts, starts, ends), 1
                )
        nonzero_cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero_cells, "n": counts[nonzero_cells]})

    labelled = samples.select(
        "token", F.col("is_secret").cast("long").alias("label")
    ).dropna()
    totals = (
        labelled.mapInArrow(count_transitions, "cell long, n long")
        .groupBy("cell")
        .sum("n")
    )
    counts = np.zeros(2 * NUM_STATES**3)
    for cell, total in totals.collect():
        counts[cell] = total
    ordinary_log_probs, secret_log_probs = map(
        _log_probabilities, counts.reshape(2, NUM_STATES, NUM_STATES, NUM_STATES)
    )
    return (secret_log_probs - ordinary_log_probs).astype(np.float32).ravel()


def generate_seed_samples(documents: DataFrame, max_documents: int = 1000) -> DataFrame:
    """Generate labelled training samples from at most `max_documents` documents.

    Use this when no labelled data is available. Negative samples are words from the documents,
    identifiers built from those words and `IDENTIFIER_WORDS`, separator lines and numbers. Secrets
    are random strings over `KEY_ALPHABETS`, seeded by the document text.
    """

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_text_blocks(batch["text"]):
                texts = batch["text"][block].to_pylist()
                tokens, labels = zip(
                    *(row for text in texts for row in _generate_samples(text or ""))
                )
                yield pa.record_batch(
                    {"token": list(tokens), "is_secret": list(labels)}
                )

    sampled = (
        bounded_sample(documents, "doc_id", max_documents)
        .select("text")
        .hint("rebalance")
    )
    return sampled.mapInArrow(generate_batches, "token string, is_secret boolean")


def find_secrets(
    documents: DataFrame,
    log_ratios: np.ndarray,
    min_length: int = 16,
    min_log_ratio: float = 0.4,
) -> DataFrame:
    """Add secret `spans` and `redacted` text, with each secret replaced by `REDACTION_MARKER`.

    Spans are (kind, start, end, log_ratio) in code points, end exclusive, sorted by start and
    then by position in `KINDS`. A pattern's span covers its full match. A `random` span is a token
    of at least `min_length` characters, not contained in a pattern's span, whose log-likelihood
    ratio per character is at least `min_log_ratio`.

    Null and empty texts have no spans and are unchanged, and texts are never truncated. Rows are
    processed independently, so duplicates are preserved. Existing `spans` and `redacted` columns
    are overwritten.
    """
    fields = {"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}
    spans_type = pa.list_(pa.struct({**fields, "log_ratio": pa.float64()}))

    def scan(texts: Texts) -> Columns:
        findings_by_row: dict[int, list[Finding]] = {}
        for row, finding in (
            *_find_pattern_matches(texts),
            *_find_random_tokens(texts, log_ratios, min_length, min_log_ratio),
        ):
            findings_by_row.setdefault(row, []).append(finding)
        spans = [[]] * len(texts)
        redacted = [None] * len(texts)
        for row, findings in findings_by_row.items():
            findings = list(_drop_covered_findings(findings))
            spans[row] = [
                (KINDS[f.priority], f.start, f.end, f.log_ratio) for f in findings
            ]
            redacted[row] = _redact(texts[row].decode(errors="replace"), findings)
        return {
            "spans": pa.array(spans, spans_type),
            "redacted": pa.array(redacted, pa.string()),
        }

    schema = "spans array<struct<kind:string,start:int,end:int,log_ratio:double>>, redacted string"
    scanned = annotate(documents, ["text"], schema, scan)
    return scanned.withColumn("redacted", F.coalesce("redacted", "text"))


def _transition_indices(
    texts: Texts, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the flat index of the trigram ending at each character of the tokens."""
    states = STATE_BY_BYTE[texts.data[concat_ranges(starts, ends - starts)]]
    positions = concat_ranges(0, ends - starts)
    prev2_states = np.roll(states, 2) * (positions > 1)
    prev_states = np.roll(states, 1) * (positions > 0)
    return (prev2_states * NUM_STATES + prev_states) * NUM_STATES + states


def _log_probabilities(triples: np.ndarray) -> np.ndarray:
    """Return interpolated trigram log probabilities; rare contexts back off to shorter ones."""
    estimates = [np.full(NUM_STATES, 1 / NUM_STATES)]
    for counts in (triples.sum((0, 1)), triples.sum(0), triples):
        context_counts = counts.sum(-1, keepdims=True)
        estimates.insert(
            0, (counts + NUM_STATES * estimates[0]) / (context_counts + NUM_STATES)
        )
    return np.log(
        sum(
            weight * estimate
            for weight, estimate in zip(INTERPOLATION_WEIGHTS, estimates)
        )
    )


def _generate_samples(text: str, n_secrets: int = 10) -> Iterator[tuple[str, bool]]:
    rng = random.Random(text)
    words = sorted(
        set(re.findall(r"(?<![\w+/-])[A-Z]?[a-z]{2,40}(?![\w+/-])", text, re.ASCII))
    )
    for word in rng.sample(words, min(len(words), 2 * n_secrets)):
        yield word, False
    yield rng.choice("-_+/0xX") * 8, False
    yield str(rng.randrange(10**16)), False
    for _ in range(n_secrets):
        alphabet = rng.choice(KEY_ALPHABETS)
        yield "".join(rng.choices(alphabet, k=rng.randint(16, 48))), True
        for vocabulary in (words or IDENTIFIER_WORDS, IDENTIFIER_WORDS):
            parts = [
                word.lower() for word in rng.choices(vocabulary, k=rng.randint(2, 4))
            ]
            if rng.random() < 0.2:
                acronym = "".join(rng.choices(string.ascii_lowercase, k=3))
                parts.insert(rng.randrange(3), acronym + rng.choice(ACRONYM_SUFFIXES))
            camel = parts[0] + "".join(part.title() for part in parts[1:])
            joined = rng.choice("__-/").join(parts)
            identifier = rng.choice(
                [camel, camel[0].upper() + camel[1:], joined, joined.upper()]
            )
            yield identifier + (
                str(rng.randrange(2100)) if rng.random() < 0.1 else ""
            ), False


def _find_pattern_matches(texts: Texts) -> Iterator[tuple[int, Finding]]:
    column = texts.to_arrow()
    for priority, pattern in enumerate(PATTERNS):
        for row in pc.indices_nonzero(
            pc.match_substring_regex(column, pattern.regex)
        ).to_pylist():
            for match in re.finditer(
                pattern.regex, texts[row].decode(errors="replace"), re.ASCII
            ):
                if len(match["value"]) >= pattern.min_length:
                    yield row, Finding(
                        match.start(), priority, match.end(), match.start("value")
                    )


def _find_random_tokens(
    texts: Texts, log_ratios: np.ndarray, min_length: int, min_log_ratio: float
) -> Iterator[tuple[int, Finding]]:
    starts, ends, offsets = texts.runs(TOKEN_BYTE_CLASS)
    is_candidate = ends - starts >= min_length
    rows = offsets_to_row_indices(offsets)[is_candidate]
    starts = starts[is_candidate]
    ends = ends[is_candidate]
    lengths = ends - starts
    char_log_ratios = log_ratios[_transition_indices(texts, starts, ends)].astype(float)
    mean_log_ratios = (
        np.add.reduceat(char_log_ratios, lengths_to_offsets(lengths)[:-1]) / lengths
    )
    char_starts = texts.code_points(rows, starts)
    for i in np.flatnonzero(mean_log_ratios >= min_log_ratio):
        start = int(char_starts[i])
        end = int(char_starts[i] + lengths[i])
        yield int(rows[i]), Finding(
            start, len(PATTERNS), end, start, float(mean_log_ratios[i])
        )


def _drop_covered_findings(findings: list[Finding]) -> Iterator[Finding]:
    max_end = 0
    for finding in sorted(findings):
        if finding.log_ratio is None or finding.end > max_end:
            yield finding
        max_end = max(max_end, finding.end)


def _redact(text: str, findings: list[Finding]) -> str:
    parts, cursor = [], 0
    for start, end in sorted(
        (finding.value_start, finding.end) for finding in findings
    ):
        if start >= cursor:
            parts += [text[cursor:start], REDACTION_MARKER]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
