"""Parse an HTML page into lines of visible text, each annotated with its markup context."""

import html
import re
from collections import Counter
from typing import NamedTuple


def _names(names: str) -> frozenset[str]:
    return frozenset(names.split())


# HTML tags, grouped by how they affect text extraction.
_VOID_TAGS = _names(
    "area base br col embed hr img input link meta param source track wbr"
)
_SKIPPED_TAGS = _names("script style title textarea noscript template iframe")
_HEADING_TAGS = _names("h1 h2 h3 h4 h5 h6")
_PROSE_TAGS = _HEADING_TAGS | _names(
    "p li dd dt pre blockquote figcaption caption td th"
)
_BOILERPLATE_TAGS = _names(
    "nav header footer aside form menu dialog button select label svg"
)
_BLOCK_TAGS = (
    _PROSE_TAGS
    | _names(
        "html head body main article section div center address figure details summary fieldset"
    )
    | _names(
        "ul ol dl table thead tbody tfoot tr br hr nav header footer aside form menu dialog"
    )
)
_IMPLICITLY_CLOSED_TAGS = _names("p li dd dt td th tr option")
# Words in class, id and role attributes that commonly indicate boilerplate.
_BOILERPLATE_WORDS = _names(
    "ad ads advert adverts advertisement sponsor sponsored promo banner nav navbar navigation menu breadcrumb"
    " breadcrumbs pagination header masthead footer contentinfo sidebar complementary related share social cookie"
    " cookies consent notice popup modal newsletter subscribe comment comments replies"
)
_CONTENT_WORDS = _names("has with no tag category")

_TAG_PATTERN = re.compile(
    r"<(?:(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+\"[^\"]*+\"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)",
    re.DOTALL,
)
_END_TAGS = {
    name: re.compile(rf"</{name}\b[^>]*>?", re.IGNORECASE) for name in _SKIPPED_TAGS
}
_NAMING_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_HIDDEN_PATTERN = re.compile(
    r"""(?:^|["'])\s+hidden(?![\w-])|aria-hidden\s*=\s*["']?true|display\s*:\s*none""",
    re.IGNORECASE,
)
# Truncate to eight digits: that already exceeds the Unicode range, and Python rejects ints with thousands of digits.
_DECIMAL_ENTITY_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Element(NamedTuple):
    """An open element and the context it inherits from its ancestors.

    ``block`` is the tag name of the innermost block element. ``container`` is the source position of the
    innermost block that wraps paragraphs rather than being a paragraph itself.
    """

    name: str = ""
    block: str = ""
    container: int = 0
    is_furniture: bool = False
    in_article: bool = False
    in_main: bool = False
    in_link: bool = False
    in_article_header: bool = False


class Line(NamedTuple):
    """The text between two block boundaries, and the element in which it starts."""

    text: str
    element: Element
    is_link: bool

    @property
    def is_prose(self) -> bool:
        return self.element.block in _PROSE_TAGS


def parse_page_lines(page_html: str) -> list[Line]:
    """Return a page's text lines in order, with HTML entities decoded and whitespace collapsed.

    Scripts, styles and comments are skipped. Parsing tolerates unclosed and unmatched tags and runs in linear time.
    """
    parser, position = _LineParser(), 0
    while tag := _TAG_PATTERN.search(page_html, position):
        if tag.start() > position:
            parser.add_text(page_html[position : tag.start()])
        position = tag.end()
        closing_slash, name, attributes = tag.groups()
        name = name and name.lower()
        if closing_slash:
            parser.close(name)
        elif name in _SKIPPED_TAGS:
            end_tag = _END_TAGS[name].search(page_html, position)
            position = end_tag.end() if end_tag else len(page_html)
        elif name:
            parser.open(name, attributes, position)
    parser.add_text(page_html[position:])
    parser.end_line()
    return parser.lines


class _LineParser:
    def __init__(self):
        self.lines: list[Line] = []
        self._open = [Element()]
        self._depths = Counter()
        self._runs: list[tuple[str, Element]] = []

    def add_text(self, raw: str) -> None:
        element = self._open[-1]
        if self._runs and self._runs[-1][1].is_furniture != element.is_furniture:
            self.end_line()
        if self._runs or raw.strip():
            self._runs.append(
                (
                    html.unescape(
                        _DECIMAL_ENTITY_PATTERN.sub(r"&#\1", raw)
                        if "&#" in raw
                        else raw
                    ),
                    element,
                )
            )

    def end_line(self) -> None:
        runs, self._runs = self._runs, []
        if runs and (text := " ".join("".join(run for run, _ in runs).split())):
            non_link_chars = sum(
                len(run.strip()) for run, element in runs if not element.in_link
            )
            self.lines.append(Line(text, runs[0][1], 4 * non_link_chars < len(text)))

    def open(self, name: str, attributes: str, position: int) -> None:
        if name in _BLOCK_TAGS:
            self.end_line()
            current_block = self._open[-1].block
            if name != "br" and (
                current_block == "p"
                or current_block == name
                and name in _IMPLICITLY_CLOSED_TAGS
            ):
                self.close(current_block)
        if name not in _VOID_TAGS and not (
            attributes.endswith("/") and name not in _BLOCK_TAGS and name != "a"
        ):
            self._open.append(_child(self._open[-1], name, attributes, position))
            self._depths[name] += 1

    def close(self, name: str) -> None:
        if name in _BLOCK_TAGS:
            self.end_line()
        depth = self._depths[name]
        while depth and self._depths[name] == depth:
            self._depths[self._open.pop().name] -= 1


def _child(parent: Element, name: str, attributes: str, position: int) -> Element:
    is_page_wrapper = name in ("html", "body", "main")
    markers = (
        _find_boilerplate_markers(attributes)
        if attributes and not is_page_wrapper
        else set()
    )
    if name in _BOILERPLATE_TAGS:
        markers.add(name)
    # <main> and the headings in an article's own header don't inherit the boilerplate flag from their ancestors.
    is_exempt = name == "main" or parent.in_article_header and name in _HEADING_TAGS
    is_article_header = (
        markers == {"header"} and parent.in_article and not parent.is_furniture
    )
    return Element(
        name=name,
        block=name if name in _BLOCK_TAGS else parent.block,
        container=(
            position
            if name in _BLOCK_TAGS and name not in _PROSE_TAGS and not is_page_wrapper
            else parent.container
        ),
        is_furniture=bool(markers) or parent.is_furniture and not is_exempt,
        in_article=parent.in_article or name == "article",
        in_main=parent.in_main or name == "main",
        in_link=parent.in_link or name == "a",
        in_article_header=parent.in_article_header or is_article_header,
    )


def _find_boilerplate_markers(attributes: str) -> set[str]:
    """Return an element's boilerplate markers: hidden state, or names like ``site-footer`` (not ``has-sidebar``)."""
    markers = {"hidden"} if _HIDDEN_PATTERN.search(attributes) else set()
    for attribute_value in _NAMING_ATTRIBUTE_PATTERN.findall(attributes):
        for name in attribute_value.split():
            words = {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}
            if not words & _CONTENT_WORDS:
                markers |= words & _BOILERPLATE_WORDS
    return markers
