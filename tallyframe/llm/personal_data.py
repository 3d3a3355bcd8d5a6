"""Personal data in texts, found with SQL functions alone and without a shuffle.

A regular expression proposes spans, a validator confirms or drops them, and the words around a
span raise or lower its score. The patterns are possessive and guarded on the left, so they take
linear time and no stack on texts of any length.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS_TYPE = (
    "array<struct<start:int, priority:int, end:int, kind:string, score:double>>"
)
CONTEXT_BEFORE, CONTEXT_AFTER = 40, 20
CUE_BONUS, DOUBT_PENALTY = 0.35, 0.2
# Words that introduce numbers which are not about a person.
NEGATIVE_CUES = "build|invoice|isbn|order|part|release|serial|sku|tracking|version"
PHONE_CUES = "call|cell|fax|mobile|phone|tel|telefon|telephone|téléphone|teléfono"
CARD_CUES = "amex|card|carte|credit|debit|karte|kreditkarte|mastercard|tarjeta|visa"
ADDRESS_CUES = "address|client|host|ip|ipv4|ipv6|login|server"


class Detector(NamedTuple):
    """One kind of personal data. Only texts that match the cheap `trigger` are searched for it."""

    kind: str
    trigger: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: float
    cues: str


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits ends in its Luhn check digit."""
    weighted = F.transform(
        F.split(F.reverse(digits), ""),
        lambda digit, place: digit.try_cast("int") * (1 + place % 2),
    )
    folded = F.transform(
        weighted, lambda value: F.when(value > 9, value - 9).otherwise(value)
    )
    return F.aggregate(folded, F.lit(0), lambda total, value: total + value) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Whether an account number in capitals and digits has the check digits of ISO 13616."""
    rotated = F.concat(F.substr(account, F.lit(5)), F.substring(account, 1, 4))
    values = F.transform(
        F.split(rotated, ""), lambda sign: F.conv(sign, 36, 10).cast("int")
    )

    def appended(rest: Column, value: Column) -> Column:
        return (rest * F.when(value > 9, 100).otherwise(10) + value) % 97

    return F.aggregate(values, F.lit(0), appended) == 1


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _make_card_validator(fewest: int, most: int) -> Callable[[Column], Column]:
    return lambda match: F.when(
        F.length(_extract_digits(match)).between(fewest, most),
        passes_luhn(_extract_digits(match)),
    )


def _is_valid_iban(match: Column) -> Column:
    account = F.replace(match, F.lit(" "))
    return F.length(account).between(15, 34) & passes_mod_97(account)


def _always_valid(match: Column) -> Column:
    return F.lit(True)


# These score 0.5 or more in any context.
CORE_DETECTORS = (
    Detector(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _always_valid,
        0.9,
        "contact|correo|courriel|e-mail|email|mail|write",
    ),
    Detector(
        "ip",
        r"\.[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda match: match.rlike(
            r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"
        ),
        0.7,
        ADDRESS_CUES,
    ),
    Detector(
        "card",
        "[0-9]",
        r"[0-9](?:[\x20-]?[0-9])++",
        _make_card_validator(14, 19),
        0.8,
        CARD_CUES,
    ),
    Detector(
        "phone",
        r"\+[0-9]",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: F.length(_extract_digits(match)).between(10, 15),
        0.75,
        PHONE_CUES,
    ),
)

# Those that start below 0.5 need a cue word nearby.
EXTENDED_DETECTORS = (
    Detector(
        "iban",
        "[A-Z][0-9]",
        r"\b[A-Z]{2}[0-9]{2}"
        r"(?:[A-Z0-9]{11,30}|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[A-Z0-9]{1,3})?)\b",
        _is_valid_iban,
        0.85,
        "account|bank|compte|cuenta|iban|konto|transfer",
    ),
    Detector(
        "ipv6",
        ":[0-9A-Fa-f]",
        r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![\w:])",
        _always_valid,
        0.6,
        ADDRESS_CUES,
    ),
    Detector(
        "ssn",
        "-[0-9]",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        lambda match: ~match.rlike("^(?:000|666|9)|-00-|0000$"),
        0.4,
        "social security|ssn|taxpayer",
    ),
    Detector(
        "short_card",
        "4[0-9]{12}",
        r"\b4[0-9]{12}\b",
        _make_card_validator(13, 13),
        0.4,
        CARD_CUES,
    ),
    Detector(
        "local_phone",
        "[0-9]{4}",
        r"(?=[(0-9])(?<![\w+(])(?<![0-9][\x20.-])"
        r"(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![\w-])",
        _always_valid,
        0.35,
        PHONE_CUES,
    ),
)


def find_personal_data(
    documents: DataFrame,
    detectors: Sequence[Detector] = CORE_DETECTORS + EXTENDED_DETECTORS,
    min_score: float = 0.5,
) -> DataFrame:
    """Every row with `spans`: (start, priority, end, kind, score), in code points, end exclusive.

    Each kind's matches are leftmost and do not overlap; one that its validator drops is not tried
    again in part. Spans are ordered by start, then by `priority`, the detector's position. Null
    and empty texts have none. Rows are independent, so repeats stay; a `spans` column is replaced.
    """
    text = F.col("text")
    found = [
        F.when(
            text.rlike(detector.trigger), _detect_spans(text, detector, priority)
        ).otherwise(F.array().cast(SPANS_TYPE))
        for priority, detector in enumerate(detectors)
    ]
    likely = F.filter(F.concat(*found), lambda span: span["score"] >= min_score)
    return documents.withColumn("spans", F.sort_array(likely))


def redacted(text: Column, spans: Column) -> Column:
    """The text with `[KIND]` in place of each of its spans; overlapping spans leave one marker."""

    def rewritten(reach: Column) -> Column:
        def piece(span: Column, index: Column) -> Column:
            done = F.get(reach, index)
            kept = F.substr(text, done + 1, span["start"] - done)
            marker = F.format_string("[%s]", F.upper(span["kind"]))
            return F.when(span["start"] >= done, F.concat(kept, marker))

        rest = F.substr(text, F.element_at(reach, -1) + 1)
        return F.concat(F.array_join(F.transform(spans, piece), ""), rest)

    return _bind_once(
        _prefix_scan(F.array_prepend(spans["end"], 0), F.greatest), rewritten
    )


def _detect_spans(text: Column, detector: Detector, priority: int) -> Column:
    """The confirmed matches. Their offsets follow from the lengths of matches and gaps."""

    def located(cut: Column) -> Column:
        matches, gaps = cut["matches"], cut["gaps"]
        steps = F.transform(
            matches, lambda match, at: F.length(F.get(gaps, at)) + F.length(match)
        )

        def span(end: Column, at: Column) -> Column:
            match = F.get(matches, at)
            fields = F.struct(
                (end - F.length(match)).alias("start"),
                F.lit(priority).alias("priority"),
                end.alias("end"),
                F.lit(detector.kind).alias("kind"),
                _score_match(detector, F.get(gaps, at), F.get(gaps, at + 1)).alias(
                    "score"
                ),
            )
            return F.when(detector.confirms(match), fields)

        return F.array_compact(
            F.transform(_prefix_scan(steps, lambda a, b: a + b), span)
        )

    cut = F.struct(
        F.regexp_extract_all(text, F.lit(detector.pattern), 0).alias("matches"),
        F.split(text, detector.pattern).alias("gaps"),
    )
    return _bind_once(cut, located)


def _score_match(detector: Detector, before: Column, after: Column) -> Column:
    lead = F.right(before, F.lit(CONTEXT_BEFORE))
    around = F.concat_ws(" ", lead, F.left(after, F.lit(CONTEXT_AFTER)))
    cued = around.rlike(rf"(?iU)\b(?:{detector.cues})\b").cast("int")
    doubted = lead.rlike(rf"(?iU)\b(?:{NEGATIVE_CUES})\b").cast("int")
    score = detector.score + CUE_BONUS * cued - DOUBT_PENALTY * doubted
    return F.round(F.least(score, F.lit(1.0)), 2)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running sums or maxima of non-negative integers, by doubling; appending is quadratic."""

    def doubled(partial: Column, stride: Column) -> Column:
        return F.when(stride >= F.size(partial), partial).otherwise(
            F.transform(
                partial,
                lambda value, at: combine(
                    value, F.coalesce(F.get(partial, at - stride), F.lit(0))
                ),
            )
        )

    strides = F.expr(f"array({', '.join(str(1 << power) for power in range(31))})")
    return F.aggregate(strides, values.cast("array<int>"), doubled)


def _bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with the value computed once, however often lambdas inside the body use it."""
    return F.get(F.transform(F.array(value), body), 0)
