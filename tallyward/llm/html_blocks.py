"""Split an HTML page into a flat list of text blocks without building a DOM tree."""

from __future__ import annotations

import html
import re
import sys
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from itertools import zip_longest
from typing import NamedTuple

# Matches a comment, an element whose content is not readable text, a declaration, or a tag.
_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(script|style|title|textarea|noscript|iframe)(?=[\s/>])(?:[^<>]*/>|.*?(?:</\1\s*>|\Z))
    | <[!?][^>]*+>?
    | <(/?)([a-z][^\s/>]*+)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
# Used to strip redundant digits from character references; Python rejects very long integer strings.
_OVERLONG_CHARREF_PATTERN = re.compile(r"(?=&#[0-9]{9})&#0*([0-9]{1,8})[0-9]*")
_MAX_CACHED_LENGTH = 256

# Inline elements do not end a block, void elements have no end tag, and non-text elements yield no text.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br button cite code data del dfn em font i img input ins kbd label mark "
    "nobr picture q rb rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist dialog object select svg template video".split()
)
# Elements that belong to the text flow and do not count as containers.
_TEXT_FLOW_TAGS = _INLINE_TAGS | frozenset(
    "blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)
# Elements that are implicitly closed by the next start tag with the same name.
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li td th tr".split())
# Tags and id/class/role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside footer header menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright disclaimer discussion foot "
    "footer gdpr header masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies reply share sharing side sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar widget".split()
)
_CONTENT_KEYWORDS = frozenset("article content entry main post story".split())
# Classes with these keywords only describe layout or topic, e.g. "has-sidebar" or "tag-cookies".
_MODIFIER_KEYWORDS = frozenset("category has no tag with without".split())

# Share of a block's word count credited to its two nearest containers, within the depth limit.
_CONTAINER_SHARES = (1.0, 0.6)
_MAX_TEXT_DEPTH = 16
# Word count multiplier for the containers of the page title.
_TITLE_WEIGHT = 3

UNMARKED, NAMED_CONTENT, MAIN, ARTICLE = range(4)


class TextBlock(NamedTuple):
    """A run of text between block-level tags.

    ``level`` is how strongly the enclosing markup indicates main content, from ``UNMARKED`` to
    ``ARTICLE``. ``furniture`` flags blocks inside boilerplate such as menus, ads or comments.
    ``dense`` is 1 inside the element with the most plain text and -1 outside it, or 0 if that
    element spans the whole page.
    """

    text: str
    words: int
    link_density: float
    heading: bool
    furniture: bool
    level: int
    dense: int = 0


class _Element(NamedTuple):
    tag: str = ""
    link: bool = False
    unseen: bool = False
    heading: bool = False
    furniture: bool = False
    level: int = UNMARKED
    form: bool = False


@dataclass
class _ElementSpan:
    """The range of blocks an element spans and the plain-text word count credited to it."""

    first: int
    end: int = sys.maxsize
    words: float = 0.0
    weight: int = 1


def text_blocks(page: str) -> list[TextBlock]:
    """Return the page's non-empty text blocks in order. Parsing of malformed HTML is best-effort."""
    parser = _BlockParser()
    parts = _MARKUP_PATTERN.split(page)
    for text, is_end_tag, tag, attributes in zip_longest(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text:
            parser.text(_unescape(text))
        if tag:
            parser.tag(tag.lower(), bool(is_end_tag), attributes)
    return parser.finish()


class _BlockParser:
    """Builds text blocks from tag and text events using a stack of open elements."""

    def __init__(self) -> None:
        self._blocks: list[TextBlock] = []
        self._pieces: list[tuple[str, _Element]] = []
        self._extents = [_ElementSpan(0)]
        self._open = [(_Element(), self._extents[0])]
        self._open_tags: Counter[str] = Counter()

    def text(self, text: str) -> None:
        if not self._inner.unseen:
            self._pieces.append((text, self._inner))

    def tag(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        ends_block = (
            tag not in _INLINE_TAGS
            and tag not in _NON_TEXT_TAGS
            and not self._inner.unseen
        )
        if ends_block:
            self._end_block()
        if tag == "br":
            self.text(" ")
        elif is_end_tag:
            self._close(tag)
        elif tag not in _VOID_TAGS and not (
            tag in _NON_TEXT_TAGS and attributes.endswith("/")
        ):
            if ends_block or tag == "p":
                self._close("p")
            if tag in _IMPLICITLY_CLOSED_TAGS and self._inner.tag == tag:
                self._close(tag)
            build_element = (
                _build_element_cached
                if len(attributes) <= _MAX_CACHED_LENGTH
                else _build_element
            )
            self._extents.append(_ElementSpan(len(self._blocks)))
            self._open.append(
                (build_element(self._inner, tag, attributes), self._extents[-1])
            )
            self._open_tags[tag] += 1

    def finish(self) -> list[TextBlock]:
        self._end_block()
        densest = max(self._extents, key=lambda span: span.words * span.weight)
        if densest.first == 0 and densest.end >= len(self._blocks):
            return self._blocks
        dense_range = range(densest.first, densest.end)
        return [
            block._replace(dense=1 if index in dense_range else -1)
            for index, block in enumerate(self._blocks)
        ]

    @property
    def _inner(self) -> _Element:
        return self._open[-1][0]

    def _close(self, tag: str) -> None:
        target_count = self._open_tags[tag] - 1
        while 0 <= target_count < self._open_tags[tag]:
            element, span = self._open.pop()
            self._open_tags[element.tag] -= 1
            span.end = len(self._blocks)

    def _end_block(self) -> None:
        fragments, self._pieces = self._pieces, []
        if not fragments or not (
            words := "".join(text for text, _ in fragments).split()
        ):
            return
        num_link_words = min(
            sum(len(text.split()) for text, element in fragments if element.link),
            len(words),
        )
        parent = fragments[0][1]
        is_boilerplate = parent.furniture or parent.form
        self._blocks.append(
            TextBlock(
                " ".join(words),
                len(words),
                num_link_words / len(words),
                parent.heading,
                is_boilerplate,
                parent.level,
            )
        )
        if not is_boilerplate:
            ancestors = reversed(self._open[-_MAX_TEXT_DEPTH:])
            containers = (
                span
                for element, span in ancestors
                if element.tag not in _TEXT_FLOW_TAGS
            )
            for span, share in zip(containers, _CONTAINER_SHARES, strict=False):
                span.words += share * (len(words) - num_link_words)
                span.weight = _TITLE_WEIGHT if self._open_tags["h1"] else span.weight


def _unescape(text: str) -> str:
    return html.unescape(
        _OVERLONG_CHARREF_PATTERN.sub(r"&#\1", text) if "&#" in text else text
    )


def _build_element(parent: _Element, tag: str, attributes: str) -> _Element:
    """Derive an element's state from its tag, its attributes and its parent's state."""
    attrs = {
        name: "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    names = (
        []
        if tag in ("html", "body")
        else " ".join(attrs.get(a, "") for a in ("id", "class", "role")).split()
    )
    token_sets = (set(re.findall("[a-z]+", name)) for name in names)
    keywords = set().union(
        *(tokens for tokens in token_sets if not tokens & _MODIFIER_KEYWORDS)
    )
    is_main = tag == "main" or attrs.get("role") == "main"
    # A header inside an article holds its title, so it is not boilerplate.
    exempt = {"header"} if parent.level == ARTICLE else set()
    is_boilerplate = bool(
        ({tag} & _BOILERPLATE_TAGS | keywords & _BOILERPLATE_KEYWORDS) - exempt
    )
    level = (
        ARTICLE
        if tag == "article"
        else MAIN if is_main else NAMED_CONTENT * bool(keywords & _CONTENT_KEYWORDS)
    )
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    if tag in _INLINE_TAGS:
        skip_text = parent.unseen or is_hidden or tag in _NON_TEXT_TAGS
        return parent._replace(
            tag=tag, link=parent.link or tag == "a", unseen=skip_text
        )
    return _Element(
        tag,
        parent.link,
        parent.unseen or is_hidden or tag in _NON_TEXT_TAGS,
        bool(re.fullmatch("h[1-6]", tag)),
        (parent.furniture or is_boilerplate) and not is_main,
        max(parent.level, level),
        # Some sites wrap the whole page in a form, so elements marked as content reset the form flag.
        tag == "form" or (parent.form and level == UNMARKED),
    )


_build_element_cached = lru_cache(maxsize=4096)(_build_element)
