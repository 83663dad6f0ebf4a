"""Tokenize a web page into words and tags, where each token kind has its own weight.

Explicit boilerplate (``<nav>``, ``class="ad"``, a "Comments" heading, a link-only list) is collapsed
to a single tag with no words. The highest-scoring region is contiguous, so it could not otherwise
exclude an ad in the middle of an article.

Unlabelled reader comments are detected by structure: consecutive similar elements, each with a
short byline followed by text blocks. Their words get the kind ``SIGNED_WORD``.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from itertools import accumulate, pairwise

WORD, LINK_WORD, SIGNED_WORD, HEADLINE_WORD = range(4)
INLINE, LINK, PARAGRAPH, ITEM, CELL, CONTAINER, FURNITURE, NAVIGATION, LANDMARK = range(
    4, 13
)
# Index offset of the second weight that each kind has inside the page's declared article.
IN_ARTICLE = 13
ARTICLE_EDGE = 2 * IN_ARTICLE

# HTML element names by token kind. Unlisted elements are inline.
_ELEMENTS = {
    LINK: "a",
    PARAGRAPH: "p br hr h1 h2 h3 h4 h5 h6 pre blockquote address caption figcaption summary",
    ITEM: "ul ol li dl dt dd figure hgroup details",
    CELL: "table thead tbody tfoot tr td th",
    CONTAINER: "html body div section center fieldset header footer nav aside form dialog menu",
    LANDMARK: "article main",
}
_KINDS = {name: kind for kind, names in _ELEMENTS.items() for name in names.split()}
_MAX_BYLINE_LENGTH = 8
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CLOSED_BY_SIBLING = set("a dd dt li option td th tr".split())
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form header iframe label menu nav noscript object "
    "select svg template video".split()
)
# Keywords in a class, id or role that indicate boilerplate.
_BOILERPLATE_NAME = re.compile(
    r"(?<![a-z])(?:ads?|advert[a-z]*|alertdialog|banner|breadcrumbs?|comments?|commentlist"
    r"|complementary|consent|contentinfo|cookies?|dialog|footer|gdpr"
    r"|(?<!article.)(?<!entry.)(?<!post.)header|masthead|menu"
    r"|modal|nav|navbar|navigation|newsletter|notice|pager|pagination|popup|promo|related|replies"
    r"|share|sharing|sidebar|social|sponsor[a-z]*|subscribe|toolbar|topbar|widget)(?![a-z])"
)
# Modifier classes that describe the content's topic or layout, such as "tag-social" or "has-sidebar".
_MODIFIER_CLASS = re.compile(
    r"(?:(?<![a-z])(?:has|no|with|without)|(?<![\w-])(?:category|tag))[-_][\w-]*"
)
# Headings that introduce boilerplate, matched against the full heading text.
_BOILERPLATE_HEADING = re.compile(
    r"[\d\W]*(?:advertisements?|(?:reader |user )?comments?|leave a (?:comment|reply)|most read"
    r"|related(?: articles| posts| stories)?|replies|share this(?: \w+)?|sponsored(?: \w+)?"
    r"|you (?:may|might) also like)[\d\W]*",
    re.I,
)
_SUBHEADINGS = {"h2", "h3", "h4", "h5", "h6"}
_HEADING_TOKENS = 12
_LANDMARK_ROLE = re.compile(r"""(?<![\w-])role\s*=\s*["']?(?:main|article)\b""", re.I)
_CLASS_ID_ROLE_ATTRIBUTE = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.I
)
_HIDDEN = re.compile(
    r"""\shidden(?:\s*=|(?=(?:\s[^"']*)?$))|display\s*:\s*none|aria-hidden\s*=\s*["']?true""",
    re.I,
)
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")
# On a truncated page, each alternative matches to the end instead of failing, keeping the scan linear.
_MARKUP = re.compile(
    r"""<!(?=--).*?(?:-->|\Z)
      | <(script|style|textarea|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]+|=)*)(?:>|\Z)
      | <[!?/][^>]*(?:>|\Z)""",
    re.I | re.S | re.X,
)


@dataclass
class Tokens:
    """A sequence of tokens, each a tag or a run of ``count`` words. Block boundaries have text None."""

    kinds: list[int] = field(default_factory=list)
    counts: list[int] = field(default_factory=list)
    texts: list[str | None] = field(default_factory=list)

    def add(self, kind: int, count: int, text: str | None) -> None:
        self.kinds.append(kind)
        self.counts.append(count)
        self.texts.append(text)

    def words_before(self) -> list[int]:
        """Return the cumulative word count before each token, followed by the total."""
        word_counts = (
            count * (kind <= HEADLINE_WORD)
            for kind, count in zip(self.kinds, self.counts)
        )
        return list(accumulate(word_counts, initial=0))

    def blocks(self, start: int, end: int) -> list[str]:
        """Expand the token range to block boundaries and return the text of each block."""
        while start > 0 and self.texts[start - 1] is not None:
            start -= 1
        while end < len(self.texts) and self.texts[end] is not None:
            end += 1
        text = "".join("\0" if text is None else text for text in self.texts[start:end])
        return [
            " ".join(words) for block in text.split("\0") if (words := block.split())
        ]


def tokenize_page(page: str) -> tuple[Tokens, range]:
    """Return the page's tokens and the token range of its ``<article>`` or ``<main>``, if any."""
    parser = _PageParser()
    page = page.replace("\0", "").removeprefix("\ufeff")
    position = 0
    for markup in _MARKUP.finditer(page):
        if markup.start() > position:
            parser.text(page[position : markup.start()])
        position = markup.end()
        _, closing, name, attributes = markup.groups()
        if closing:
            parser.close(name.lower())
        elif name:
            parser.open(name.lower(), attributes)
    parser.text(page[position:])
    return parser.finish()


@dataclass
class _Element:
    """An element's token range and counts.

    While the element is open, the counts hold the page's running totals at its start tag. Once it
    is closed, they cover only the element itself.
    """

    name: str
    is_furniture: bool
    first: int
    n_words: int
    n_link_words: int
    n_links: int
    n_headlines: int
    end: int = 0
    has_blocks: bool = False
    children: list[_Element] = field(default_factory=list)

    @property
    def byline(self) -> str | None:
        """The first child's tag name if it is short, not a heading or prose, and followed by blocks."""
        if not self.has_blocks or len(self.children) < 2:
            return None
        first = self.children[0]
        is_prose = _KINDS.get(first.name) in (PARAGRAPH, ITEM, CELL)
        is_marked_up = first.name == "p" and any(
            c.n_words < first.n_words for c in first.children
        )
        is_short = first.n_words <= _MAX_BYLINE_LENGTH < self.n_words
        return first.name if is_short and (is_marked_up or not is_prose) else None


class _PageParser:
    def __init__(self):
        self._tokens = Tokens()
        self._stack: list[_Element] = []
        self._open: Counter[str] = Counter()
        self._furniture: list[_Element] = []
        self._landmarks: list[_Element] = []
        self._signed: list[_Element] = []
        self._n_words = self._n_link_words = self._n_links = self._n_headlines = 0

    def text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_OVERLONG_REFERENCE.sub("\ufffd", text))
        n_words = len(text.split())
        kind = (
            HEADLINE_WORD
            if self._open["h1"]
            else LINK_WORD if self._open["a"] else WORD
        )
        self._n_words += n_words
        self._n_link_words += n_words * (kind == LINK_WORD)
        self._tokens.add(kind, n_words, text)

    def open(self, name: str, attributes: str) -> None:
        kind = _KINDS.get(name, INLINE)
        if kind == CONTAINER and _LANDMARK_ROLE.search(attributes):
            kind = LANDMARK
        if kind >= PARAGRAPH and name != "br" and self._open["p"]:
            self.close("p")
        if name in _CLOSED_BY_SIBLING and self._stack and self._stack[-1].name == name:
            self._pop()
        if name not in _VOID_TAGS and not (kind == INLINE and attributes.endswith("/")):
            if self._stack and kind >= PARAGRAPH:
                self._stack[-1].has_blocks = True
            totals = self._n_words, self._n_link_words, self._n_links, self._n_headlines
            is_boilerplate = self._is_furniture(name, kind, attributes)
            self._stack.append(
                _Element(name, is_boilerplate, len(self._tokens.kinds), *totals)
            )
            self._open[name] += 1
            self._n_links += kind == LINK
            self._n_headlines += (
                name == "h1" or kind == LANDMARK and not self._n_headlines
            )
        self._tag(kind)

    def close(self, name: str) -> None:
        if not self._open[name]:
            self._tag(_KINDS.get(name, INLINE))
            return
        while self._pop() != name:
            pass

    def finish(self) -> tuple[Tokens, range]:
        while self._stack:
            self._pop()
        self._mark_signed_words()
        tokens, cleared_end = self._tokens, 0
        for element in sorted(self._furniture, key=lambda element: element.first):
            # Keep content wrappers, such as <div class="with-sidebar"> or a page-wide <form>.
            wraps_content = element.n_headlines and 2 * element.n_words > self._n_words
            if element.first >= cleared_end and not (
                wraps_content and element.name != "header"
            ):
                inner = slice(element.first + 1, element.end)
                cleared_end = element.end
                tokens.counts[inner] = [0] * (inner.stop - inner.start)
                tokens.texts[inner] = [""] * (inner.stop - inner.start)
                tokens.kinds[element.first] = (
                    NAVIGATION if element.n_links > 2 else FURNITURE
                )
        return tokens, self._declared_article()

    def _is_furniture(self, name: str, kind: int, attributes: str) -> bool:
        if name in _BOILERPLATE_TAGS:
            return not (
                name == "header" and (self._open["article"] or self._open["main"])
            )
        if not attributes or name in ("html", "body", "main"):
            return False
        if _HIDDEN.search(attributes):
            return True
        if kind <= LINK or kind == PARAGRAPH and name != "p":
            return False
        names = _CAMEL_CASE_BOUNDARY.sub(
            "-", " ".join(_CLASS_ID_ROLE_ATTRIBUTE.findall(attributes))
        )
        return bool(_BOILERPLATE_NAME.search(_MODIFIER_CLASS.sub("", names.lower())))

    def _is_headed_as_furniture(self, element: _Element) -> bool:
        if not element.children or element.n_headlines:
            return False
        heading = element.children[0]
        if (
            heading.name not in _SUBHEADINGS
            or heading.end > element.first + _HEADING_TOKENS
        ):
            return False
        leading_text = "".join(
            filter(None, self._tokens.texts[element.first : heading.end])
        )
        return bool(_BOILERPLATE_HEADING.fullmatch(leading_text))

    def _tag(self, kind: int) -> None:
        self._tokens.add(kind, 1, None if kind >= PARAGRAPH else "")

    def _pop(self) -> str:
        element = self._stack.pop()
        self._open[element.name] -= 1
        if element.name == "td" and element.has_blocks:
            self._tokens.kinds[element.first] = CONTAINER
        kind = self._tokens.kinds[element.first]
        self._tag(kind)
        element.end = len(self._tokens.kinds)
        element.n_words = self._n_words - element.n_words
        element.n_link_words = self._n_link_words - element.n_link_words
        element.n_links = self._n_links - element.n_links
        element.n_headlines = self._n_headlines - element.n_headlines
        element.is_furniture |= kind == CONTAINER and self._is_headed_as_furniture(
            element
        )
        is_menu = element.n_links > 1 and element.n_link_words > 0.8 * element.n_words
        if (
            element.is_furniture
            or is_menu
            and (kind == CONTAINER or element.name in ("ul", "ol"))
        ):
            self._furniture.append(element)
        if kind == LANDMARK:
            self._landmarks.append(element)
        if self._stack and element.n_words:
            self._stack[-1].children.append(element)
        for left, right in pairwise(element.children):
            if left.byline and (left.name, left.byline) == (right.name, right.byline):
                self._signed += [left, right]
        return element.name

    def _mark_signed_words(self) -> None:
        kinds, marked_end = self._tokens.kinds, 0
        for element in sorted(self._signed, key=lambda element: element.first):
            if not element.n_headlines:
                for i in range(max(element.first, marked_end), element.end):
                    kinds[i] = SIGNED_WORD if kinds[i] <= LINK_WORD else kinds[i]
                marked_end = max(marked_end, element.end)

    def _declared_article(self) -> range:
        """Return the token range of the landmark most likely to be the article.

        Prefer ``<article>`` elements, then those with a headline, then the highest word count. Skip
        landmarks with under a quarter of the largest one's words, such as a small part of ``<main>``.
        """
        word_offsets = self._tokens.words_before()
        sizes = [
            (e, word_offsets[e.end] - word_offsets[e.first]) for e in self._landmarks
        ]
        max_words = max((n_words for _, n_words in sizes), default=0)
        candidates = [
            (e.name == "article", e.n_headlines > 0, n_words, -e.first, e.end)
            for e, n_words in sizes
            if n_words and 4 * n_words >= max_words
        ]
        *_, negated_start, end = max(candidates, default=(0, 0))
        return range(-negated_start, end)
