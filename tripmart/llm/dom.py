"""Parse HTML, including malformed markup, into trees of block elements with text block leaves."""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

import numpy as np

# Node types. TEXT is a text block; the others are elements.
TEXT, CONTAINER, PARAGRAPH, HEADLINE, HEADING, ITEM = KINDS = range(6)
BLOCK_ELEMENTS = {
    **dict.fromkeys(
        "address article aside body button center details dialog div dl fieldset figure footer form"
        " header hgroup html main menu nav ol section table tbody tfoot thead tr ul".split(),
        CONTAINER,
    ),
    **dict.fromkeys(
        "blockquote caption figcaption legend p pre summary".split(), PARAGRAPH
    ),
    "h1": HEADLINE,
    **dict.fromkeys("h2 h3 h4 h5 h6".split(), HEADING),
    **dict.fromkeys("dd dt li td th".split(), ITEM),
}

# Open elements that each start tag implicitly closes. Every block element also closes a paragraph.
IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dd": ("p", "dd", "dt"),
    "dt": ("p", "dd", "dt"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}

# Content labels, inferred from an element's tag or from keywords in its class, id and role.
UNMARKED, ARTICLE, MAIN, SIDE = range(4)
BOILERPLATE_TAGS = frozenset("aside button dialog footer form header menu nav".split())
MAIN_CONTENT_WORDS = frozenset("article content entry main post story".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert aside banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies copyright discussion disqus foot footer gdpr"
    " header login masthead menu modal nav navbar navigation newsletter notice pagination popup"
    " promo recommended related replies reply search share sharing side sidebar signup social"
    " sponsor sponsored subscribe toolbar topbar widget".split()
)

# MARKUP_RE matches a comment, an element with no visible page text, a tag or a declaration.
ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
MARKUP_RE = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|(script|style|title|noscript|template|textarea|select|iframe|svg)(?=[\s/>])"
    rf"{ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</\1\b[^>]*+>?|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({ATTRIBUTES_PATTERN})(?:>|\Z)"
    r"|[!?/][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
ATTRIBUTE_RE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
NAME_WORD_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+")


@dataclass(frozen=True)
class Forest:
    """Nodes of multiple pages in document order. Each page starts with a root with parent -1."""

    parents: np.ndarray
    kinds: np.ndarray
    marks: np.ndarray
    linked_characters: np.ndarray
    texts: list[str]

    @classmethod
    def parse(cls, pages: Iterable[str]) -> "Forest":
        """Parse HTML pages, decoding character references and collapsing whitespace in blocks."""
        nodes = []
        for html in pages:
            _PageParser(nodes).read(html)
        *numeric_columns, texts = zip(*nodes) if nodes else [()] * 5
        return cls(
            *(np.array(column, np.int64) for column in numeric_columns), list(texts)
        )

    @property
    def offsets(self) -> np.ndarray:
        """The start offset of each page's nodes, followed by the total node count."""
        return np.append(np.flatnonzero(self.parents < 0), len(self.parents))


class _PageParser:
    """Parses one page, appending (parent, kind, mark, link text length, text) tuples to a list."""

    def __init__(self, nodes: list[tuple]):
        self.nodes = nodes
        self.open = [("", len(nodes))]
        self.open_names = Counter()
        self.pieces = []
        self.linked = 0
        self.in_link = False
        nodes.append((-1, CONTAINER, UNMARKED, 0, ""))

    def read(self, html: str) -> None:
        parts = iter(
            [None] * MARKUP_RE.groups + MARKUP_RE.split(html.removeprefix("﻿"))
        )
        for _, is_end_tag, name, attributes, text in zip(
            *[parts] * (MARKUP_RE.groups + 1)
        ):
            if name:
                self._tag(name.lower(), bool(is_end_tag), attributes)
            if text:
                self.pieces.append(unescape(text))
                self.linked += self.in_link * len(text)
        self._end_block()

    def _tag(self, name: str, is_end_tag: bool, attributes: str) -> None:
        if name in BLOCK_ELEMENTS:
            self._end_block()
            if not is_end_tag:
                self._start(name, attributes)
            elif self.open_names[name]:
                self.in_link = False
                while self._pop() != name:
                    pass
        elif name == "a":
            self.in_link = not is_end_tag and "href" in attributes.lower()
        elif name == "br":
            self.pieces.append(" ")
        elif name == "hr":
            self._end_block()

    def _start(self, name: str, attributes: str) -> None:
        while self.open[-1][0] in IMPLIED_END_TAGS.get(name, ("p",)):
            self._pop()
        mark = _classify_element(name, attributes, self.open_names["article"] > 0)
        self.nodes.append((self.open[-1][1], BLOCK_ELEMENTS[name], mark, 0, ""))
        self.open.append((name, len(self.nodes) - 1))
        self.open_names[name] += 1

    def _pop(self) -> str:
        name, _ = self.open.pop()
        self.open_names[name] -= 1
        return name

    def _end_block(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                link_chars = min(self.linked, len(text))
                self.nodes.append((self.open[-1][1], TEXT, UNMARKED, link_chars, text))
            self.pieces, self.linked = [], 0


@lru_cache(maxsize=4096)
def _classify_element(name: str, attributes: str, in_article: bool) -> int:
    if name in ("html", "body"):
        return UNMARKED
    attrs = {key.lower(): value for key, value in ATTRIBUTE_RE.findall(attributes)}
    identifiers = " ".join(attrs.get(key, "") for key in ("class", "id", "role"))
    words = {word.lower() for word in NAME_WORD_RE.findall(identifiers)}
    # An article's header contains its headline, so don't treat it as boilerplate.
    exempt = (
        {"header"} if in_article or words & (MAIN_CONTENT_WORDS - {"main"}) else set()
    )
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    if (
        is_hidden
        or name in BOILERPLATE_TAGS - exempt
        or words & (BOILERPLATE_WORDS - exempt)
    ):
        return SIDE
    if name == "article":
        return ARTICLE
    return MAIN if name == "main" or words & MAIN_CONTENT_WORDS else UNMARKED
