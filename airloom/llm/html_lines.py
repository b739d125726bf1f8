"""Split HTML into lines using the standard library's event-based parser, without building a DOM.

A *line* is the content between two block boundaries. Newlines in the source are not significant,
since minified pages have none.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

Attributes = list[tuple[str, str | None]]

# HTML elements grouped by layout type.
_CONTAINER_TAGS = frozenset("article body center div main section table td".split())
_PROSE_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre".split()
)
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _PROSE_TAGS
    | frozenset(
        "address aside br details dialog dl fieldset figure footer form header hgroup hr menu nav ol "
        "summary th tr ul".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, ARIA roles, and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer iframe menu nav noscript object script select style "
    "svg template textarea title video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies share sidebar social sponsor sponsored subscribe widget".split()
)
# Names such as "has-sidebar" or "tag-cookies" describe the content and do not mark boilerplate.
_MODIFIER_NAMES = frozenset("category has no tag with without".split())
_NAME_WORD_PATTERN = re.compile("[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Line(NamedTuple):
    """A line's text, non-link character count, tag count, and whether it is in a prose element."""

    text: str
    plain_chars: int
    tags: int
    is_prose: bool


class Container(NamedTuple):
    """An element that groups blocks, with the range of lines it spans."""

    tag: str
    lines: range
    has_headline: bool


class _OpenElement(NamedTuple):
    """An element on the parser stack, with the state that its children inherit."""

    tag: str = ""
    block: str = ""
    first_line: int = 0
    earlier_headlines: int = 0
    is_furniture: bool = False
    in_form: bool = False
    is_prose: bool = False


def parse_lines(html: str) -> tuple[list[Line], list[Container]]:
    """Parse a page into lines and containers, listing inner containers first.

    Hidden text and text marked up as boilerplate are dropped, but their tags are still counted.
    """
    parser = _LineParser()
    parser.feed(html)
    parser.close()
    return parser.lines, parser.containers


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.lines: list[Line] = []
        self.containers: list[Container] = []
        self._stack = [_OpenElement()]
        self._open: Counter[str] = Counter()
        self._texts: list[str] = []
        self._tags = self._link_chars = self._headlines = 0
        self._in_link = False

    def handle_starttag(self, tag: str, attrs: Attributes) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            while (
                self._stack[-1].block in ("p", *_IMPLIED_END_TAGS.get(tag, ()))
                and tag != "br"
            ):
                self._pop()
        self._tags += 1
        if tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)
        if tag in _VOID_TAGS:
            return
        parent = self._stack[-1]
        # Some sites wrap the whole page in a form, or in an element named after its sidebar.
        is_boilerplate = tag != "main" and (
            parent.is_furniture or self._is_furniture(tag, attrs)
        )
        in_form = tag == "form" or parent.in_form and tag not in ("article", "main")
        is_prose = tag in _PROSE_TAGS or parent.is_prose
        block = tag if tag in _BLOCK_TAGS or tag in _BOILERPLATE_TAGS else parent.block
        self._stack.append(
            _OpenElement(
                tag,
                block,
                len(self.lines),
                self._headlines,
                is_boilerplate,
                in_form,
                is_prose,
            )
        )
        self._open[tag] += 1
        self._headlines += tag == "h1" and not is_boilerplate

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in _BLOCK_TAGS:
            self._end_line()
        if self._open[tag]:
            while self._pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        current = self._stack[-1]
        if not (current.is_furniture or current.in_form):
            self._texts.append(data)
            self._link_chars += len(data.strip()) if self._in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip a marked section as browsers do. The base method raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_line()
        while len(self._stack) > 1:
            self._pop()

    def _is_furniture(self, tag: str, attrs: Attributes) -> bool:
        # A header inside an article contains the headline, so it is not boilerplate.
        outside_article = not (self._open["article"] or self._open["main"])
        if tag in _BOILERPLATE_TAGS or tag == "header" and outside_article:
            return True
        if not attrs or tag in ("html", "body"):
            return False
        attr_values = {name: value or "" for name, value in attrs}
        for (
            name
        ) in f"{attr_values.get('class', '')} {attr_values.get('id', '')}".split():
            words = set(map(str.lower, _NAME_WORD_PATTERN.findall(name)))
            is_page_header = outside_article and words - {"page", "site"} == {"header"}
            if (
                is_page_header
                or words & _BOILERPLATE_NAMES
                and not words & _MODIFIER_NAMES
            ):
                return True
        return (
            "hidden" in attr_values
            or attr_values.get("role") in _BOILERPLATE_ROLES
            or bool(_HIDDEN_STYLE_PATTERN.search(attr_values.get("style", "")))
        )

    def _pop(self) -> str:
        if self._stack[-1].tag in _BLOCK_TAGS:
            self._end_line()
        element = self._stack.pop()
        self._open[element.tag] -= 1
        self._in_link &= element.tag != "a"
        if element.tag in _CONTAINER_TAGS:
            line_range = range(element.first_line, len(self.lines))
            has_headline = self._headlines > element.earlier_headlines
            self.containers.append(Container(element.tag, line_range, has_headline))
        return element.tag

    def _end_line(self) -> None:
        text = " ".join("".join(self._texts).split())
        if text or self._tags:
            plain_chars = max(len(text) - self._link_chars, 0)
            self.lines.append(
                Line(text, plain_chars, self._tags, self._stack[-1].is_prose)
            )
        self._texts, self._tags, self._link_chars = [], 0, 0
