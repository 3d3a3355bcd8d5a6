"""Lenient HTML tokenizer that emits tag and text tokens annotated with their page zone."""

import re
from collections import Counter
from collections.abc import Container, Iterator, Sequence
from html import unescape
from typing import NamedTuple

MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>])[^>]*
        (?:(?<=/)>|.*?(?:</(?P=raw)\s*>|\Z))
      | <[!?][^>]*>?
      | <(?P<closing>/?)(?P<name>[a-z][^\s/>]*)
        (?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)

# HTML elements grouped by structural role. Any other element is inline.
ELEMENTS_BY_KIND = {
    "paragraph": "address blockquote figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr p pre",
    "list": "dd dl dt li ol ul",
    "table": "caption table tbody td tfoot th thead tr",
    "division": "article aside body center details dialog div fieldset footer form head header "
    "html main menu nav section summary",
    "link": "a",
}
KIND_BY_ELEMENT = {
    name: kind for kind, names in ELEMENTS_BY_KIND.items() for name in names.split()
}
BLOCK_KINDS = frozenset({"paragraph", "list", "table", "division"})
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
CLOSED_BY_SIBLING = frozenset("a dd dt li option td th tr".split())
INVISIBLE_ELEMENTS = frozenset(
    "audio button canvas object select svg template video".split()
)
BOILERPLATE_ELEMENTS = frozenset("aside dialog footer form menu nav".split())
# Keywords in class, id and role attributes that indicate boilerplate.
BOILERPLATE_WORDS = frozenset("""
    ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs
    byline comment comments complementary consent contentinfo cookie cookies copyright dialog
    discussion disqus foot footer gdpr masthead menu meta modal nav navbar navigation newsletter
    notice pager pagination popup promo recommended related replies reply responses share sharing
    side sidebar signup social sponsor sponsored subscribe tags teaser toolbar topbar widget
    """.split())
# Keywords in the same attributes that suggest an element contains the main content.
CONTENT_WORDS = frozenset("article content entry main post story".split())
# Class name prefixes that describe a state or a topic, as in "has-sidebar".
QUALIFIERS = frozenset("category has is no tag with without".split())
# Boilerplate around the headline is reclassified as a layout wrapper if that recovers at least
# WRAPPED_CHARS characters of body text and WRAPPED_RATIO times the rest of the page's body text.
WRAPPED_CHARS, WRAPPED_RATIO = 200, 2

HIDDEN, FURNITURE, LINK, MAIN, ARTICLE, NAMED_CONTENT = 1, 2, 4, 8, 16, 32


class Element(NamedTuple):
    """An HTML element, identified by the offset of its opening tag."""

    name: str
    start: int
    zone: int
    parent: "Element | None"


ROOT = Element("", -1, 0, None)


class Token(NamedTuple):
    """A tag, or text if `kind` is "word". `zone` is a bitmask of the enclosing elements' flags."""

    kind: str
    zone: int
    text: str = ""
    element: Element = ROOT


def tokenize_html(html: str) -> list[Token]:
    """Return the visible tokens in document order. Unclosed elements end with their parent.

    Some sites wrap the whole page in a form, or name a wrapper after a sidebar it also contains.
    If every headline and most of the text are classified as boilerplate, the elements enclosing
    the last headline are treated as regular elements instead.
    """
    tokens = list(_scan(html, ()))
    headlines = [token.element for token in tokens if token.element.name == "h1"]
    if not headlines or not all(headline.zone & FURNITURE for headline in headlines):
        return tokens
    chars_by_zone = count_body_chars_by_zone(tokens)
    if any(
        n_chars and zone & (ARTICLE | MAIN) for zone, n_chars in chars_by_zone.items()
    ):
        return tokens
    wrapper_offsets, element = set(), headlines[-1]
    while element:
        wrapper_offsets.add(element.start)
        element = element.parent
    unwrapped_tokens = list(_scan(html, wrapper_offsets))
    recovered_chars = (
        count_body_chars_by_zone(unwrapped_tokens).total() - chars_by_zone.total()
    )
    return (
        unwrapped_tokens
        if recovered_chars >= max(WRAPPED_CHARS, WRAPPED_RATIO * chars_by_zone.total())
        else tokens
    )


def count_body_chars_by_zone(tokens: Sequence[Token]) -> Counter:
    """Count text characters per zone, excluding links and boilerplate."""
    chars_by_zone = Counter()
    for token in tokens:
        if token.text and not token.zone & (FURNITURE | LINK):
            chars_by_zone[token.zone] += len(token.text.strip())
    return chars_by_zone


def _scan(html: str, wrapper_offsets: Container[int]) -> Iterator[Token]:
    current, open_counts, cursor = ROOT, Counter(), 0

    def close_element(name: str) -> int:
        nonlocal current
        while True:
            closed, current = current, current.parent
            open_counts[closed.name] -= 1
            if closed.name == name:
                return closed.zone

    for match in MARKUP_PATTERN.finditer(html):
        zone = current.zone
        if match.start() > cursor and not zone & HIDDEN:
            yield Token("word", zone, unescape(html[cursor : match.start()]), current)
        cursor = match.end()
        if not match["name"]:
            continue
        name, attributes = match["name"].lower(), match["attributes"]
        kind = KIND_BY_ELEMENT.get(name, "inline")
        if match["closing"]:
            zone = close_element(name) if open_counts[name] else zone
        else:
            if kind in BLOCK_KINDS and open_counts["p"]:
                close_element("p")
            if name in CLOSED_BY_SIBLING and current.name == name:
                close_element(name)
            zone = _get_zone_flags(
                name, attributes, current.zone, match.start() in wrapper_offsets
            )
            if name not in VOID_ELEMENTS and not (
                kind == "inline" and attributes.endswith("/")
            ):
                current = Element(name, match.start(), zone, current)
                open_counts[name] += 1
        if not zone & HIDDEN:
            yield Token(kind, zone, " " if name == "br" else "", current)
    if cursor < len(html) and not current.zone & HIDDEN:
        yield Token("word", current.zone, unescape(html[cursor:]), current)


def _get_zone_flags(name: str, attributes: str, zone: int, is_wrapper: bool) -> int:
    """Compute an element's zone flags from its tag name, attributes and parent's `zone`."""
    attr_values = {
        key.lower(): "".join(groups)
        for key, *groups in ATTRIBUTE_PATTERN.findall(attributes)
    }
    style = attr_values.get("style", "").lower().replace(" ", "")
    if name in INVISIBLE_ELEMENTS or "hidden" in attr_values or "display:none" in style:
        return zone | HIDDEN
    if name == "main" or attr_values.get("role") == "main":
        return zone & ~FURNITURE | MAIN
    keywords = set()
    if attr_values and name not in ("html", "body"):
        for identifier in " ".join(
            attr_values.get(key, "") for key in ("class", "id", "role")
        ).split():
            parts = [
                part.lower() for part in re.findall("[A-Z]?[a-z]+|[A-Z]+", identifier)
            ]
            keywords.update(parts if QUALIFIERS.isdisjoint(parts[:1]) else ())
    in_article = zone & (ARTICLE | MAIN) or (keywords & CONTENT_WORDS) - {"main"}
    is_page_header = (name == "header" or "header" in keywords) and not in_article
    is_boilerplate = (
        is_page_header or name in BOILERPLATE_ELEMENTS or keywords & BOILERPLATE_WORDS
    )
    if is_boilerplate and not is_wrapper:
        return zone | FURNITURE
    if name == "article" and not zone & FURNITURE:
        return zone | ARTICLE
    if not CONTENT_WORDS.isdisjoint(keywords):
        zone |= NAMED_CONTENT
    return zone | LINK if name == "a" and "href" in attr_values else zone
