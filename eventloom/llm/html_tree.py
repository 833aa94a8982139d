"""Lenient parsing of possibly malformed HTML into a tree of block elements with text leaves."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# HTML element categories.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
NON_PROSE_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg
    template textarea title video""".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to any open <p>.
IMPLIED_END_TAGS = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Boilerplate indicators: tag names, ARIA roles, and keywords in class or id attributes.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog form menu menubar navigation
    search""".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts aside banner breadcrumb
    breadcrumbs comment commentlist comments consent cookie cookies copyright disclaimer foot footer
    gdpr header masthead menu modal nav navbar navigation newsletter notice pager pagination popup
    promo recommended related replies reply respond share sharing sidebar signup social sponsor
    sponsored subscribe toolbar topbar widget""".split()
)

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Classes such as "has-sidebar" and "tag-cookies" describe the article, not the element.
_DESCRIPTIVE_NAME = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_TAG_START = re.compile(r"<[A-Za-z/!?]")
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#\d{100,};?")


@dataclass(slots=True, eq=False)
class Node:
    """A block element, or a leaf with one block of ``text``. Inline elements add to ``tags``."""

    tag: str
    parent: Node | None
    css_class: str = ""
    is_furniture: bool = False
    is_article: bool = False
    text: str = ""
    children: list[Node] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0


def parse_page(html: str) -> list[Node]:
    """Return all nodes in document order, body first. Counts are populated only on leaves."""
    # Drop a truncated tag or comment at the end of the page, as browsers do.
    truncated_tag = _TAG_START.search(html, html.rfind(">") + 1)
    html = html[: truncated_tag.start()] if truncated_tag else html
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_CHAR_REFERENCE.sub("�", html) + "<!-- -->")
    builder.close()
    builder.end_text()
    return builder.nodes


@dataclass(slots=True)
class _OpenElement:
    """Parser state for an unclosed element: its nearest block and the flags its text inherits."""

    tag: str
    block: Node
    is_link: bool = False
    is_hidden: bool = False
    in_article: bool = False


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("body", None)]
        self._open = [_OpenElement("body", self.nodes[0])]
        self._open_blocks: Counter[str] = Counter()
        self._open_inline: Counter[tuple[Node, str]] = Counter()
        self._begin_text()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "hr" or (tag == "br" and self._after_break):
            self.end_text()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        elif tag not in VOID_TAGS:
            self._begin(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_text()
        # An inline end tag never closes a block element.
        if self._open_blocks[tag] or self._open_inline[self._open[-1].block, tag]:
            while self._pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_hidden:
            self._pieces.append(data)
            self._after_break &= data.isspace()
            if self._open[-1].is_link:
                self._leaf.link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, where the base class would raise an error."""
        return self.parse_bogus_comment(i, report)

    def end_text(self) -> None:
        """Flush any buffered text to a leaf node and start a new text block."""
        leaf = self._leaf
        leaf.text = " ".join("".join(self._pieces).split())
        if leaf.text:
            leaf.parent, leaf.chars = self._open[-1].block, len(leaf.text)
            self._add(leaf)
        self._begin_text()

    def _begin_text(self) -> None:
        self._leaf, self._pieces, self._after_break = Node("", None), [], False

    def _begin(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in BLOCK_TAGS:
            self.end_text()
            self._end_implied(tag)
        parent = self._open[-1]
        is_link = tag == "a" and "href" in attributes
        is_hidden = parent.is_hidden or tag in NON_PROSE_TAGS or _is_hidden(attributes)
        is_boilerplate = _is_boilerplate(tag, attributes, parent.in_article)

        block = parent.block
        if tag in BLOCK_TAGS:
            is_article = tag == "article" or attributes.get("role") == "article"
            block = Node(
                tag, block, attributes.get("class", ""), is_boilerplate, is_article
            )
            self._add(block)
            self._open_blocks[tag] += 1
        else:
            is_hidden |= is_boilerplate
            self._leaf.tags += not is_hidden
            self._leaf.link_tags += is_link and not is_hidden
            self._open_inline[block, tag] += 1
        in_article = parent.in_article or block.is_article or tag == "main"
        self._open.append(
            _OpenElement(tag, block, is_link or parent.is_link, is_hidden, in_article)
        )

    def _end_implied(self, tag: str) -> None:
        tags_to_close = {
            "p",
            *IMPLIED_END_TAGS.get(tag, ()),
            *(HEADING_TAGS if tag == "p" else ()),
        }
        while self._open[-1].block.tag in tags_to_close:
            self._pop()

    def _pop(self) -> str:
        element = self._open.pop()
        if element.tag in BLOCK_TAGS:
            self._open_blocks[element.tag] -= 1
        else:
            self._open_inline[element.block, element.tag] -= 1
        return element.tag

    def _add(self, node: Node) -> None:
        node.parent.children.append(node)
        self.nodes.append(node)


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )


def _is_boilerplate(tag: str, attributes: dict[str, str], in_article: bool) -> bool:
    labels = {tag} & BOILERPLATE_TAGS
    if attributes:
        # Ignore heading ids, which are usually slugs of the heading text.
        element_id = "" if tag in HEADING_TAGS else attributes.get("id", "")
        names = _DESCRIPTIVE_NAME.sub("", f"{attributes.get('class', '')} {element_id}")
        labels |= BOILERPLATE_WORDS.intersection(
            map(str.lower, _NAME_WORD.findall(names))
        )
        labels |= BOILERPLATE_ROLES.intersection([attributes.get("role")])
    # A header inside an article contains the headline, so it is not boilerplate.
    return bool(labels - {"header"} if in_article or tag in HEADING_TAGS else labels)
