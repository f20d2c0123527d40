"""Parsing of an HTML page into block elements and the text runs directly inside them."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh3_64_intdigest

# Block-level tags: layout containers and text structure elements. All other tags are treated as inline.
CONTAINER_TAGS = frozenset(
    "article aside center dialog div footer form header main menu nav section table tbody td tr".split()
)
_BLOCK_TAGS = CONTAINER_TAGS.union(
    "address blockquote caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup legend li ol p "
    "pre summary tfoot th thead ul".split()
)

# Elements whose content is excluded from the extracted text.
_SKIPPED_TAGS_PATTERN = "audio|button|canvas|iframe|noscript|object|script|select|style|svg|template|textarea|title|video"

# The open elements that each start tag implicitly closes. Any block element also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Tags, and keywords in a class, id or role attribute, that mark the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer header masthead menu nav navbar navigation newsletter notice popup promo "
    "related replies reply share side sidebar social sponsor sponsored".split()
)

_MARKUP_PATTERN = re.compile(
    rf"""<!--.*?(?:-->|\Z) | <[!?][^>]*+>?
    | <(?P<unread>{_SKIPPED_TAGS_PATTERN})(?=[\s/>]) [^>]*+ (?: (?<=/)> | .*?(?:</(?P=unread)\s*>|\Z) )
    | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+) (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) >?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)"""
)
# Numbers, and classes that describe a layout or a topic rather than the element itself, such as "has-sidebar".
_IGNORED_NAME_PATTERN = re.compile(
    r"\d+|\b(?:category|has|no|tag|with|without)[-_][\w-]+"
)
_HIDDEN_PATTERN = re.compile(r"""\shidden(?:=|[^"']*$)|display:\s*none""")


@dataclass(eq=False, slots=True)
class Element:
    """A block element. ``role`` is a hash of the tags and names on its DOM path, and is stable across pages."""

    tag: str
    role: int
    parent: "Element | None" = None
    furniture: bool = False
    in_article: bool = False
    in_main: bool = False
    unnamed_children: dict[str, int] = field(default_factory=dict)


@dataclass(slots=True)
class TextRun:
    """Unescaped, whitespace-normalised text between two block tags. ``link_chars`` counts characters inside links."""

    parent: Element
    text: str
    link_chars: int

    @property
    def role(self) -> int:
        return _hash_role_path(f"#{self.text}", self.parent)


def parse_page(html: str) -> list[Element | TextRun]:
    """Parse a page into elements and text runs in document order, starting with the root.

    Comments, scripts, styles and controls are skipped. Missing end tags are implied and unmatched ones are ignored.
    A span marked as boilerplate is treated as a block.
    """
    current = Element("html", 0)
    tokens = [current]
    open_tags = Counter()
    fragments = []
    link_chars = 0
    in_link = False
    position = 0
    for match in _MARKUP_PATTERN.finditer(html):
        fragments.append(html[position : match.start()])
        link_chars += in_link * len(fragments[-1])
        position = match.end()
        tag = (match["tag"] or "").lower()
        closing = match["closing"]
        if tag == "a":
            in_link = not closing
        elif tag in ("br", "hr"):
            fragments.append(" ")
        elif (
            tag in _BLOCK_TAGS
            or open_tags.get(tag)
            or tag in ("ins", "span")
            and _get_boilerplate_markers(tag, match["attributes"])
        ):
            tokens += _build_text_runs(current, fragments, link_chars)
            fragments, link_chars = [], 0
            if closing:
                current = _close_element(current, tag, open_tags)
                continue
            while (
                current.tag == "p"
                or current.tag in _IMPLIED_END_TAGS.get(tag, "").split()
            ):
                current = _close_element(current, current.tag, open_tags)
            current = _open_element(current, tag, match["attributes"])
            open_tags[tag] += 1
            tokens.append(current)
    return tokens + _build_text_runs(current, [*fragments, html[position:]], link_chars)


def _build_text_runs(
    parent: Element, fragments: list[str], link_chars: int
) -> list[TextRun]:
    text = " ".join("".join(map(unescape, fragments)).split())
    return [TextRun(parent, text, min(link_chars, len(text)))] if text else []


def _names(attributes: str) -> list[str]:
    return (
        re.findall(
            "[a-z]+",
            _IGNORED_NAME_PATTERN.sub(
                "", " ".join(_NAME_ATTRIBUTE_PATTERN.findall(attributes.lower()))
            ),
        )
        if attributes
        else []
    )


def _get_boilerplate_markers(tag: str, attributes: str) -> frozenset[str]:
    """Return the markers in a start tag that identify the element as boilerplate."""
    markers = _BOILERPLATE_KEYWORDS.intersection(
        _names(attributes)
    ) | _BOILERPLATE_TAGS.intersection([tag])
    return markers.union(_HIDDEN_PATTERN.findall(attributes))


def _open_element(parent: Element, tag: str, attributes: str) -> Element:
    path_segment = " ".join([tag, *_names(attributes)])
    if path_segment in ("div", "td"):
        # Unnamed layout containers can only be distinguished by their position among siblings.
        parent.unnamed_children[tag] = parent.unnamed_children.get(tag, 0) + 1
        path_segment += str(parent.unnamed_children[tag])
    markers = _get_boilerplate_markers(tag, attributes)
    if parent.in_article:
        # A header inside an article holds the headline, so it is not boilerplate.
        markers -= {"header"}
    is_main = tag == "main"
    is_boilerplate = not is_main and (parent.furniture or bool(markers))
    in_article = parent.in_article or tag == "article"
    return Element(
        tag,
        _hash_role_path(path_segment, parent),
        parent,
        is_boilerplate,
        in_article,
        parent.in_main or is_main,
    )


def _close_element(current: Element, tag: str, open_tags: Counter) -> Element:
    """Close the innermost open element with this tag, if any, and return the new current element."""
    target_count = open_tags[tag] - 1
    while open_tags[tag] > max(target_count, 0):
        open_tags[current.tag] -= 1
        current = current.parent
    return current


def _hash_role_path(path_segment: str, parent: Element) -> int:
    return xxh3_64_intdigest(path_segment.encode(errors="replace"), parent.role) >> 1
