"""Parse web pages into DOM trees of block elements with text blocks as leaves.

Parsing is lenient, as in browsers: end tags for paragraphs, list items and cells are implied,
unmatched end tags are ignored, and non-rendered content such as scripts produces no nodes.
"""

import html
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from enum import IntEnum
from functools import cached_property, lru_cache

import numpy as np

# As in browsers, elements nested deeper than this become siblings.
MAX_DEPTH = 512

TEXT, ROOT = "#text", "#root"

# HTML tags grouped by rendering behavior.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q "
    "rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
_IGNORED_TAGS = frozenset(
    "area base body col embed head html input link meta param track".split()
)
_VOID_TAGS = frozenset("br hr img source wbr".split())
_NON_RENDERED_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in "iframe noscript script select style svg template textarea title".split()
}
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in class names, IDs and roles that indicate main content or boilerplate.
_MAIN_CONTENT_KEYWORDS = frozenset(
    "article articlebody body content entry main post prose story text".split()
)
_BOILERPLATE_PATTERN = re.compile(
    r"ads?|advert\w*|adsense|alert|aside|banner|breadcrumbs?|byline|comments?|complementary|consent"
    r"|contentinfo|cookies?|copyright|dialog|discussion|disqus|foot(er)?|gdpr|header|legal|login"
    r"|masthead|menu|meta|modal|nav(bar|igation)?|newsletter|notice|pagination|popular|popup"
    r"|promo\w*|recommend\w*|related|repl(y|ies)|respon(d|ses)|search|shar(e|ing)|side(bar)?|signup"
    r"|social|sponsor\w*|subscri\w+|tags|teasers?|toolbar|topbar|trending|widgets?"
)

_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*>?"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class Hint(IntEnum):
    """Whether an element's attributes suggest main content, boilerplate (``FURNITURE``) or both."""

    NONE = 0
    MAIN = 1
    FURNITURE = 2
    BOTH = 3


UNMARKED = -1


@dataclass(frozen=True)
class _Attributes:
    classes: str = ""
    hint: int = Hint.NONE
    hidden: bool = False
    mark: int = UNMARKED


@lru_cache(maxsize=1024)
def _parse_attributes(source: str) -> _Attributes:
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(source)
    }
    hint_text = " ".join(
        attrs.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    tokens = [token.lower() for token in _NAME_PARTS.findall(hint_text)]
    is_boilerplate = any(map(_BOILERPLATE_PATTERN.fullmatch, tokens))
    return _Attributes(
        classes=attrs.get("class", ""),
        hint=Hint.MAIN * (not _MAIN_CONTENT_KEYWORDS.isdisjoint(tokens))
        + Hint.FURNITURE * is_boilerplate,
        hidden="hidden" in attrs or bool(_INVISIBLE.search(attrs.get("style", ""))),
        mark={"0": 0, "1": 1}.get(attrs.get("data-main-text", ""), UNMARKED),
    )


@dataclass(slots=True)
class _OpenElement:
    """An element that is not yet closed. Its node is created lazily with its first text block."""

    tag: str
    attributes: _Attributes
    hidden: bool
    node: int | None = None


class _PageParser:
    """Parse a page, appending its nodes as (parent, depth, tag, attributes, text, link_chars)."""

    def __init__(self, nodes: list[tuple]) -> None:
        self._nodes = nodes
        self._stack = [_OpenElement(ROOT, _Attributes(), False, len(nodes))]
        self._open: Counter = Counter()
        self._pieces: list[str] = []
        self._linked = 0
        self._link_depth: int | None = None
        nodes.append((-1, 0, ROOT, _Attributes(), "", 0))

    def read(self, page: str) -> None:
        pos = 0
        while match := _MARKUP.search(page, pos):
            if match.start() > pos:
                self._add_text(page[pos : match.start()])
            pos = match.end()
            is_end_tag, tag, attributes = match.groups()
            if tag is None:
                continue
            tag = tag.lower()
            if is_end_tag:
                self._end(tag)
            elif tag not in _NON_RENDERED_END_PATTERNS:
                self._start(tag, attributes)
            elif not attributes.endswith("/"):
                pos = _NON_RENDERED_END_PATTERNS[tag].search(page, pos).end()
        self._add_text(page[pos:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if not self._stack[-1].hidden:
            text = (
                html.unescape(_OVERLONG_REFERENCE.sub("�", text))
                if "&" in text
                else text
            )
            self._pieces.append(text)
            if self._link_depth is not None:
                self._linked += len(text)

    def _start(self, tag: str, source: str) -> None:
        if tag in _VOID_TAGS or tag in _IGNORED_TAGS:
            if tag in ("br", "hr"):
                self._add_text(" ")
            return
        if tag == "a" and "href" in source.lower():
            self._link_depth = len(self._stack)
        attributes = _parse_attributes(source)
        if tag in _INLINE_TAGS:
            is_boilerplate = attributes.hint >= Hint.FURNITURE
            treat_as_block = is_boilerplate and not any(map(str.strip, self._pieces))
            if not (attributes.hidden or treat_as_block or self._open[tag]):
                return
        else:
            self._end_block()
            while self._stack[-1].tag == "p" or self._stack[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
        if len(self._stack) > MAX_DEPTH:
            self._pop()
        self._stack.append(
            _OpenElement(tag, attributes, attributes.hidden or self._stack[-1].hidden)
        )
        self._open[tag] += 1

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = None
        if self._open.get(tag):
            if not (tag in _INLINE_TAGS and self._stack[-1].hidden):
                self._end_block()
            while self._pop() != tag:
                pass
        elif tag in ("p", "br"):
            self._add_text(" ")

    def _pop(self) -> str:
        if self._link_depth == len(self._stack):
            self._link_depth = None
        tag = self._stack.pop().tag
        self._open[tag] -= 1
        return tag

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            depth = len(self._stack)
            while self._stack[depth - 1].node is None:
                depth -= 1
            for depth in range(depth, len(self._stack)):
                element = self._stack[depth]
                parent = self._stack[depth - 1].node
                element.node = len(self._nodes)
                self._nodes.append(
                    (parent, depth, element.tag, element.attributes, "", 0)
                )
            parent = self._stack[-1].node
            link_chars = min(self._linked, len(text))
            self._nodes.append(
                (
                    parent,
                    len(self._stack),
                    TEXT,
                    _parse_attributes(""),
                    text,
                    link_chars,
                )
            )
        self._pieces, self._linked = [], 0


class Forest:
    """DOM nodes of one or more pages, as parallel arrays in document order. One root per page."""

    def __init__(self, pages: Iterable[str]) -> None:
        nodes: list[tuple] = []
        for page in pages:
            _PageParser(nodes).read(page)
        parents, depths, self.tags, attributes, self.texts, link_chars = zip(*nodes)
        self.parents, self.depths, self.link_chars = map(
            np.array, (parents, depths, link_chars)
        )
        self.classes = [attrs.classes for attrs in attributes]
        self.hints = np.array([attrs.hint for attrs in attributes])
        self.marks = np.array([attrs.mark for attrs in attributes])
        self.chars = np.array([len(text) for text in self.texts])
        self.roots = np.flatnonzero(self.depths == 0)
        self.pages = np.cumsum(self.depths == 0) - 1

    def __len__(self) -> int:
        return len(self.parents)

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Node indices grouped by increasing depth, excluding the roots."""
        by_depth = np.argsort(self.depths, kind="stable")
        return np.split(by_depth, np.cumsum(np.bincount(self.depths))[:-1])[1:]

    def sum_below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and all its descendants."""
        sums = values.astype(float)
        for level in reversed(self.levels):
            np.add.at(sums, self.parents[level], sums[level])
        return sums

    def sum_above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and all its ancestors."""
        sums = values.astype(float)
        for level in self.levels:
            sums[level] += sums[self.parents[level]]
        return sums

    def best(self, scores: np.ndarray) -> np.ndarray:
        """Return a mask selecting each page's first top-scoring node, if its score is positive."""
        max_scores = np.maximum.reduceat(scores, self.roots)[self.pages]
        candidates = np.flatnonzero((scores > 0) & (scores == max_scores))
        mask = np.zeros(len(self), bool)
        mask[candidates[np.unique(self.pages[candidates], return_index=True)[1]]] = True
        return mask
