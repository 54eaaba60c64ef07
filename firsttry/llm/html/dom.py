"""Lenient, browser-style parsing of HTML pages into trees of block elements and text runs."""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import numpy as np

# Tags that become nodes, grouped by kind. Other tags are inline and normally contribute only text.
TAGS_BY_KIND = {
    "text": "",
    "inline": "",
    "page": "",
    "article": "article",
    "main": "main",
    "box": "div section center details fieldset hgroup summary",
    "paragraph": "p",
    "quote": "blockquote pre",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr caption",
    "cell": "td th",
    "figure": "figure figcaption",
    "header": "header",
    "furniture": "nav menu footer aside dialog address",
    "form": "form",
    "control": "button label select option legend",
}
KIND_IDS = {name: index for index, name in enumerate(TAGS_BY_KIND)}

# Common keywords in an element's class, id and role attributes, grouped by hint category.
WORDS_BY_HINT = {
    "content": "article articlebody body content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs crumbs links menu nav navbar navigation pager pagination tags",
    "frame": "bottom brand contentinfo copyright foot footer head header legal logo masthead top",
    "side": "aside complementary more popular rail recommended related side sidebar teaser widget",
    "advert": "ad ads adv advert advertisement banner offer promo sponsor sponsored",
    "notice": "alert consent cookie cookies disclaimer gdpr modal notice overlay popup privacy",
    "action": "form login newsletter search share sharing signup social subscribe toolbar",
    "comment": "comment comments discussion disqus feedback replies reply respond responses thread",
    "byline": "author byline date meta",
}
HINT_FLAGS = {name: 1 << index for index, name in enumerate(WORDS_BY_HINT)}

# As in browsers, elements nested deeper than this become siblings. Their text is preserved.
MAX_DEPTH = 256

_TAG_TO_KIND = {
    tag: KIND_IDS[name] for name, tags in TAGS_BY_KIND.items() for tag in tags.split()
}
_WORD_TO_HINT = {
    word: HINT_FLAGS[name]
    for name, words in WORDS_BY_HINT.items()
    for word in words.split()
}
_VOID_TAGS = set(
    "area base body br col embed head hr html img input link meta source track wbr".split()
)
# Open elements that each start tag implicitly closes, innermost first.
_IMPLIED_END_TAGS = {
    "li": ["li"],
    "dt": ["dt", "dd"],
    "dd": ["dt", "dd"],
    "td": ["td", "th"],
    "th": ["td", "th"],
    "tr": ["td", "th", "tr"],
    "option": ["option"],
}
_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_RE = re.compile(
    rf"""([^<]++)
    | <!--.*?(?:-->|\Z)
    | <(script|style|title|noscript|template|textarea|iframe|svg)(?=[\s>]){_ATTRIBUTES_PATTERN}(?<!/)>
      .*?(?:</\2\s*+>|\Z)
    | <(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?
    | <[!?/][^>]*+>?
    | (<)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_LONG_CHAR_REF_RE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Forest(NamedTuple):
    """The DOM nodes of multiple pages, in document order. A root node is its own parent.

    ``text`` is empty for element nodes, and has a leading space at the start of a block.
    """

    parent: np.ndarray
    depth: np.ndarray
    kind: np.ndarray
    hints: np.ndarray
    hidden: np.ndarray
    link_chars: np.ndarray
    n_inputs: np.ndarray
    text: list[str]

    @property
    def page(self) -> np.ndarray:
        """The page index of each node."""
        return np.cumsum(self.depth == 0) - 1

    def levels(self) -> list[np.ndarray]:
        """Return node indices grouped by depth, top-down, excluding the roots."""
        order = np.argsort(self.depth, kind="stable")
        return np.split(order, np.cumsum(np.bincount(self.depth)))[1:-1]

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and all its descendants."""
        sums = values.astype(np.float64)
        for level in reversed(self.levels()):
            np.add.at(sums, self.parent[level], sums[level])
        return sums

    def inherited(self, flags: np.ndarray) -> np.ndarray:
        """Return the bitwise OR of each node's flags with those of all its ancestors."""
        flags = flags.copy()
        for level in self.levels():
            flags[level] |= flags[self.parent[level]]
        return flags

    def page_texts(self, keep_mask: np.ndarray) -> Iterator[str]:
        """Yield each page's text from the nodes in ``keep_mask``, with whitespace normalized."""
        parts = [
            text if keep else " " for text, keep in zip(self.text, keep_mask.tolist())
        ]
        offsets = [*np.flatnonzero(self.depth == 0).tolist(), len(parts)]
        return (
            " ".join("".join(parts[start:end]).split())
            for start, end in zip(offsets, offsets[1:])
        )


def parse_pages(pages: Iterable[str]) -> Forest:
    """Parse full HTML pages into a ``Forest``, dropping comments, scripts, styles and similar."""
    builder = _DomBuilder()
    for page in pages:
        builder.add_page(page)
    columns = np.array(builder.nodes, np.int64).reshape(-1, 5).T
    counts = (
        np.array(column, np.int64) for column in (builder.link_chars, builder.n_inputs)
    )
    return Forest(*columns, *counts, ["".join(parts) for parts in builder.texts])


def _decode_char_refs(text: str) -> str:
    """Decode HTML character references, truncating decimal ones to eight significant digits.

    Python refuses to parse integers with thousands of digits, and eight digits already exceed the
    Unicode range.
    """
    return unescape(_LONG_CHAR_REF_RE.sub(r"&#\1", text)) if "&" in text else text


@lru_cache(1 << 12)
def _parse_attributes(attributes: str) -> tuple[int, bool]:
    """Return the hint bitmask for an element's attributes, and whether the element is hidden."""
    hints, hidden = 0, False
    for name, value in _ATTRIBUTE_RE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role", "itemprop", "aria-label"):
            for word in _NAME_WORD_RE.findall(value):
                hints |= _WORD_TO_HINT.get(word.lower(), 0)
        hidden |= name == "hidden" or (
            name == "style" and bool(_HIDDEN_STYLE_RE.search(value))
        )
    return hints, hidden


class _DomBuilder:
    def __init__(self):
        self.nodes = []
        self.link_chars = []
        self.n_inputs = []
        self.texts = []

    def add_page(self, page: str) -> None:
        self._open = [("", self._add(len(self.nodes), 0, KIND_IDS["page"]))]
        self._n_open, self._run, self._in_link, self._gap = Counter(), None, False, ""
        for text, _, closing_slash, tag, attributes, literal_lt in _MARKUP_RE.findall(
            page
        ):
            if text or literal_lt:
                self._text(_decode_char_refs(text or literal_lt))
            elif closing_slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)

    def _add(
        self, parent: int, depth: int, kind: int, hints: int = 0, hidden: bool = False
    ) -> int:
        self.nodes.append((parent, depth, kind, hints, hidden))
        self.link_chars.append(0)
        self.n_inputs.append(0)
        self.texts.append([])
        return len(self.nodes) - 1

    def _child(self, *properties) -> int:
        depth = min(len(self._open), MAX_DEPTH)
        return self._add(self._open[depth - 1][1], depth, *properties)

    def _text(self, text: str) -> None:
        if self._run is None:
            if text.isspace():
                self._gap = " "
                return
            self._run = self._child(KIND_IDS["text"])
        self.texts[self._run] += self._gap, text
        self._gap = ""
        if self._in_link:
            self.link_chars[self._run] += len(text.strip())

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS:
            self.n_inputs[self._open[-1][1]] += tag == "input"
            if tag in ("br", "hr"):
                self._gap = " "
            return
        hints, hidden = (
            _parse_attributes(attributes) if attributes and tag != "a" else (0, False)
        )
        kind = _TAG_TO_KIND.get(tag)
        if kind is None:
            self._in_link |= tag == "a" and "href" in attributes.lower()
            if not (hidden or hints & ~HINT_FLAGS["content"] or self._n_open[tag]):
                return
            kind = KIND_IDS["inline"]
        else:
            self._gap = " "
            for implied_tag in ["p"] * (
                kind != KIND_IDS["control"]
            ) + _IMPLIED_END_TAGS.get(tag, []):
                if self._open[-1][0] == implied_tag:
                    self._end(implied_tag)
        self._open.append((tag, self._child(kind, hints, hidden)))
        self._n_open[tag] += 1
        self._run = None

    def _end(self, tag: str) -> None:
        if tag in ("a", "li", "td"):
            self._in_link = False
        if tag in _TAG_TO_KIND:
            self._gap = " "
        if self._n_open[tag]:
            self._run = closed_tag = None
            while closed_tag != tag:
                closed_tag, _ = self._open.pop()
                self._n_open[closed_tag] -= 1
