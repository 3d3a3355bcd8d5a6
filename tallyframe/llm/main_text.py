"""Web page main text extraction by maximum subsequence segmentation (Pasternack and Roth, 2009).

Tokens are scored by their log-odds of being content on labelled pages: positive for words and
negative for tags. One linear scan finds the contiguous region with the highest sum. Boilerplate,
such as an ad between two paragraphs, is penalized for its tags and contributes no text.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.frames import Columns, annotate
from tallyframe.llm.markup import (
    ARTICLE,
    BLOCK_KINDS,
    FURNITURE,
    LINK,
    MAIN,
    NAMED_CONTENT,
    Token,
    count_body_chars_by_zone,
    tokenize_html,
)
from tallyframe.llm.texts import Texts

# Token location relative to the content landmark element; UNMARKED if the page has no landmark.
INSIDE = "inside"
OUTSIDE = "outside"
UNMARKED = "unmarked"
# Prior probabilities that a token is content, and the prior's strength as a pseudocount.
PRIOR_BY_PLACE = {INSIDE: 0.95, OUTSIDE: 0.02}
PRIOR_BY_KIND = {
    "word": 0.8,
    "link word": 0.3,
    "inline": 0.5,
    "paragraph": 0.5,
    "list": 0.35,
    "table": 0.35,
    "link": 0.3,
    "division": 0.1,
    "furniture": 0.1,
}
PRIOR_TOKENS = 50
MIN_WORD_WEIGHT = 0.01
MAX_TAG_WEIGHT = -0.01
MAX_MAGNITUDE = 4.0

Weights = Mapping[tuple[str, str], float]


def fit_token_weights(pages: DataFrame, label_col: str | None = None) -> Weights:
    """Fit a weight for each token (location, kind) pair from all labelled pages.

    `label_col` holds a page's main text, with blank lines between blocks. If it is omitted, labels
    are inferred for pages that have a content landmark. Unlabelled pages are skipped; if no page
    is labelled, the weights come from the priors. Only two counts per weight are collected.
    """

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for html, label_text in zip(batch["html"], batch["wanted"]):
                _update_token_counts(
                    tokenize_html(html.as_py() or ""), label_text.as_py(), counts
                )
        if counts:
            columns = zip(*((*key, count) for key, count in counts.items()))
            yield pa.record_batch(
                list(map(list, columns)), ["place", "kind", "content", "n"]
            )

    labelled_df = pages.filter(F.col(label_col).isNotNull()) if label_col else pages
    label_text = F.col(label_col) if label_col else F.lit(None).cast("string")
    totals_df = (
        labelled_df.select("html", label_text.alias("wanted"))
        .mapInArrow(count_tokens, "place string, kind string, content boolean, n long")
        .groupBy("place", "kind", "content")
        .sum("n")
    )
    totals = Counter({tuple(key): total for *key, total in totals_df.collect()})
    return {
        (location, kind): _weight(
            location, kind, totals[location, kind, True], totals[location, kind, False]
        )
        for location in (INSIDE, OUTSIDE, UNMARKED)
        for kind in PRIOR_BY_KIND
    }


def extract_main_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """Extract the main text of each row's `html` into `text`, overwriting any existing column.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by a blank line. A block that overlaps the selected region is included in full. Null or empty
    HTML and pages without content produce an empty string. Ties go to the first region. Pages are
    never truncated, and duplicate rows are preserved.
    """

    def extract_page(html: bytes) -> str:
        tokens = tokenize_html(html.decode(errors="replace"))
        scores = [
            weights[location, kind] * size
            for location, kind, size in _extract_features(tokens)
        ]
        region = find_max_subarray(scores)
        return "\n\n".join(
            text
            for text, token_indices in _iter_content_blocks(tokens)
            if token_indices[-1] >= region.start and token_indices[0] < region.stop
        )

    def extract_batch(batch: Texts) -> Columns:
        return {
            "text": pa.array(
                [extract_page(batch[row]) for row in range(len(batch))], pa.string()
            )
        }

    return annotate(pages, ["html"], "text string", extract_batch)


def find_max_subarray(scores: Sequence[float]) -> slice:
    """Return the first contiguous range with the highest sum; empty if no score is positive."""
    best_slice = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for position, score in enumerate(scores):
        if running_sum < 0:
            start, running_sum = position, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_slice = slice(start, position + 1)
            best_sum = running_sum
    return best_slice


def _weight(location: str, kind: str, n_content: int, n_non_content: int) -> float:
    prior = PRIOR_BY_PLACE.get(location, PRIOR_BY_KIND[kind])
    odds = (n_content + PRIOR_TOKENS * prior) / (
        n_non_content + PRIOR_TOKENS * (1 - prior)
    )
    weight = max(-MAX_MAGNITUDE, min(MAX_MAGNITUDE, math.log(odds)))
    if kind == "word":
        return max(weight, MIN_WORD_WEIGHT)
    return weight if kind == "link word" else min(weight, MAX_TAG_WEIGHT)


def _extract_features(tokens: Sequence[Token]) -> list[tuple[str, str, int]]:
    """Return each token's location, kind and size (the number of words or tags it represents).

    A link that follows other words in its block is treated as body text, not navigation.
    """
    landmark = _find_content_landmark(tokens)
    features = []
    in_sentence = False
    for kind, zone, text, _ in tokens:
        location = (INSIDE if zone & landmark else OUTSIDE) if landmark else UNMARKED
        size = 1
        in_sentence = in_sentence and kind not in BLOCK_KINDS
        if zone & FURNITURE:
            kind, size = "furniture", int(kind == "division")
        elif kind == "word":
            size = _word_count(text)
            in_sentence = in_sentence or (size > 0 and not zone & LINK)
            kind = kind if in_sentence else "link word"
        elif kind == "link" and in_sentence:
            kind = "inline"
        features.append((location, kind, size))
    return features


def _find_content_landmark(tokens: Sequence[Token]) -> int:
    """Return the zone flag of the element that marks the main content, or 0 if there is none.

    A class name alone qualifies only if it covers more than a third of the body text.
    """
    chars_by_zone = count_body_chars_by_zone(tokens)
    for flag, threshold in (
        (ARTICLE, 0),
        (MAIN, 0),
        (NAMED_CONTENT, chars_by_zone.total() / 3),
    ):
        if (
            sum(n_chars for zone, n_chars in chars_by_zone.items() if zone & flag)
            > threshold
        ):
            return flag
    return 0


def _word_count(text: str) -> int:
    """Count words, with a minimum of one per ten characters for scripts written without spaces."""
    words = text.split()
    return max(len(words), sum(map(len, words)) // 10)


def _iter_content_blocks(tokens: Sequence[Token]) -> Iterator[tuple[str, list[int]]]:
    """Yield the text and token indices of each non-boilerplate block."""
    token_indices = []
    for position, token in enumerate([*tokens, Token("division", 0)]):
        if token.kind in BLOCK_KINDS and token_indices:
            if text := " ".join("".join(tokens[i].text for i in token_indices).split()):
                yield text, token_indices
            token_indices = []
        elif token.text and not token.zone & FURNITURE:
            token_indices.append(position)


def _update_token_counts(
    tokens: Sequence[Token], label_text: str | None, counts: Counter
) -> None:
    """Add tokens to `counts` under their actual location, and again as if the page were unmarked."""
    features = _extract_features(tokens)
    if label_text is None:
        content_mask = [location == INSIDE for location, _, _ in features]
        if not any(content_mask):
            return
    else:
        label_blocks = set(label_text.split("\n\n"))
        matches = [
            i
            for text, indices in _iter_content_blocks(tokens)
            if text in label_blocks
            for i in indices
        ]
        content_mask = [
            bool(matches) and matches[0] <= i <= matches[-1] for i in range(len(tokens))
        ]
    unmarked_features = _extract_features(
        [token._replace(zone=token.zone & LINK) for token in tokens]
    )
    for (location, kind, size), (_, unmarked_kind, unmarked_size), is_content in zip(
        features, unmarked_features, content_mask
    ):
        counts[UNMARKED, unmarked_kind, is_content] += unmarked_size
        if location != UNMARKED:
            counts[location, kind, is_content] += size
