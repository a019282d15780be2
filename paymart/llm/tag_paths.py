"""Parse an HTML page into text blocks, each with its tag path from the root."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that define layout regions, and elements that only structure the text within a region.
_REGIONS = frozenset(
    "article aside center dialog div fieldset footer form header main menu nav section td".split()
)
_TEXT_BLOCKS = HEADINGS | frozenset(
    "address blockquote caption dd details dl dt figcaption figure hgroup hr legend li ol p pre summary "
    "table tbody tfoot th thead tr ul".split()
)
_BLOCKS = _REGIONS | _TEXT_BLOCKS
# Void or optional elements, and elements whose content is not readable text.
_UNTRACKED_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
_SKIPPED_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noframes noscript object script select style svg template textarea title "
    "video".split()
)
# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags and class, id or role keywords that mark an element as boilerplate rather than article content.
_HEADER_WORDS = frozenset("banner header masthead topbar".split())
_COMMENT_WORDS = frozenset(
    "comment comments discussion disqus replies reply respond responses".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert aside breadcrumb breadcrumbs complementary "
    "consent contentinfo cookie cookies copyright dialog disclaimer footer form gdpr login menu modal nav navigation "
    "newsletter notice pager pagination popup promo recommended related search share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split()
).union(_HEADER_WORDS, _COMMENT_WORDS)
# Position and container affixes that combine with the keywords above in names such as "topnav" and "commentlist".
_POSITION_PREFIXES = "alert bottom global left main mobile page primary right side site sub top user".split()
_CONTAINER_SUFFIXES = "area bar block box container form item links list panel section slot thread wrap wrapper".split()
_BOILERPLATE_NAME = re.compile(
    f"(?:{'|'.join(_POSITION_PREFIXES)})?({'|'.join(sorted(_BOILERPLATE_WORDS))})(?:{'|'.join(_CONTAINER_SUFFIXES)})?"
)
# Names that do not indicate the element's type: "has-sidebar", "tag-social" and "comments-open" describe something
# else, and "x7ad3f" is auto-generated.
_IGNORED_NAME = re.compile(
    r"(?<!\S)(?:(?:category|content-sidebar|has|no|tag|with|without)[-_]"
    r"|\S*?[-_](?:closed|disabled|enabled|open)\b|\S*?[0-9][A-Za-z])\S*"
)
_ARTICLE_HEADER_NAME = re.compile(
    r"(?:article|entry|post|story)[-_]*header", re.IGNORECASE
)
_ARTICLE_TYPE = re.compile(r"schema\.org/\w*(?:Article|BlogPosting)\b")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False)
class TagPath:
    """A path from the root: the parent path plus the last element's tag, name and boilerplate keywords.

    `elements` is the number of elements on the page that have this path.
    """

    parent: TagPath | None
    tag: str
    name: str
    words: frozenset[str]
    elements: int = 0

    @property
    def is_region(self) -> bool:
        """Whether the last element is a layout region."""
        return self.tag in _REGIONS

    @property
    def is_header(self) -> bool:
        """Whether the last element is marked as a page or article header."""
        return self.tag in _HEADER_WORDS or not _HEADER_WORDS.isdisjoint(self.words)

    @property
    def is_furniture(self) -> bool:
        """Whether the last element is marked as boilerplate (menu, header, footer, sidebar, ad, comment, etc.)."""
        return self.tag in _BOILERPLATE_WORDS or bool(self.words)

    @property
    def is_article_header(self) -> bool:
        """Whether the last element's name identifies it as an article header."""
        return self.is_header and _ARTICLE_HEADER_NAME.search(self.name) is not None

    @property
    def may_wrap(self) -> bool:
        """Whether this type of boilerplate element may contain the article, as forms and blog widgets can."""
        is_excluded = self.is_header or self.tag in ("aside", "dialog", "footer", "nav")
        return not is_excluded and _COMMENT_WORDS.isdisjoint(self.words)


class Block(NamedTuple):
    """Whitespace-normalized text between two block-level tags, with the number of characters inside links."""

    path: TagPath
    text: str
    linked: int


def parse_blocks(html: str) -> tuple[list[Block], list[TagPath]]:
    """Return a page's blocks in document order and their paths, parents first. Malformed HTML is accepted.

    Regions with different names get distinct paths. So do unnamed regions with multiple blocks; otherwise a page of
    plain divs would share one path across its article, sidebar and footer. Each list also gets its own path, so link
    lists can be distinguished from lists in the main text.
    """
    parser = _PageParser()
    # HTMLParser raises on unknown marked sections and on numeric character references too long to convert.
    parser.feed(
        _OVERLONG_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html).replace(
            "<![", "<!_["
        )
    )
    parser.close()
    for element in reversed(parser.elements[1:]):
        element.parent.blocks += element.blocks

    paths: dict[tuple, TagPath] = {}
    element_paths: dict[_BlockElement, TagPath] = {}
    for element in parser.elements:
        parent = element_paths.get(element.parent)
        is_unnamed_region = (
            element.tag in ("div", "td") and not element.name and element.blocks > 1
        )
        needs_unique_path = is_unnamed_region or element.tag in ("ol", "ul")
        path_key = (
            parent,
            element.tag,
            element.words,
            element if needs_unique_path else element.name,
        )
        element_paths[element] = paths.setdefault(
            path_key, TagPath(parent, element.tag, element.name, element.words)
        )
        element_paths[element].elements += 1
    return [
        Block(element_paths[element], text, link_chars)
        for element, text, link_chars in parser.texts
    ], list(paths.values())


@dataclass(eq=False)
class _BlockElement:
    parent: _BlockElement | None
    tag: str
    name: str = ""
    words: frozenset[str] = frozenset()
    blocks: int = 0


class _OpenTag(NamedTuple):
    tag: str
    element: _BlockElement
    is_unread: bool
    is_link: bool


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.elements = [_BlockElement(None, "body")]
        self.texts: list[tuple[_BlockElement, str, int]] = []
        self._open = [_OpenTag("body", self.elements[0], False, False)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0
        self._follows_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._break_line()
        elif tag in _BLOCKS and not self._open[-1].is_unread:
            self._end_block()
            while (
                (open_tag := self._open[-1].element.tag) == "p"
                or open_tag in HEADINGS
                or open_tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self.handle_endtag(open_tag)
        elif tag == self._open[-1].tag and (
            tag in ("a", "p") or tag in _IMPLIED_END_TAGS
        ):
            self.handle_endtag(tag)
        if tag not in _UNTRACKED_TAGS:
            self._open_element(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCKS and not self._open[-1].is_unread:
            self._end_block()
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            if self._open[-1].element is not self._open[-2].element:
                self._end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unread:
            self._pieces.append(data)
            self._linked += len(" ".join(data.split())) if self._open[-1].is_link else 0
            self._follows_break = self._follows_break and data.isspace()

    def close(self) -> None:
        # Discard a truncated tag or comment at the end of the page so it is not emitted as text.
        if re.match("<[A-Za-z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_block()

    def _open_element(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._open[-1]
        element = parent.element
        words = _extract_boilerplate_words(attributes)
        is_skipped = (
            parent.is_unread or tag in _SKIPPED_CONTENT_TAGS or _is_hidden(attributes)
        )
        if tag not in _BLOCKS:
            # In syntax-highlighted code, "comment" is a token type rather than a boilerplate marker.
            is_skipped = is_skipped or (
                bool(words) and not (self._open_tags["pre"] or self._open_tags["code"])
            )
        elif not is_skipped:
            name = (
                attributes.get("class", attributes.get("id", ""))
                if tag in _REGIONS
                else ""
            )
            if tag in HEADINGS:
                # Ignore heading ids, which are slugs of the heading text (e.g. "related-work").
                words = (
                    _extract_boilerplate_words({"class": attributes.get("class", "")})
                    - _HEADER_WORDS
                )
            element = _BlockElement(
                element, _resolve_semantic_tag(tag, attributes), name, words
            )
            self.elements.append(element)
        self._open.append(
            _OpenTag(
                tag,
                element,
                is_skipped,
                parent.is_link or (tag == "a" and "href" in attributes),
            )
        )
        self._open_tags[tag] += 1

    def _break_line(self) -> None:
        """Treat a single line break as whitespace and end the block on a second consecutive one."""
        if self._follows_break:
            self._end_block()
        self.handle_data(" ")
        self._follows_break = not self._open[-1].is_unread

    def _end_block(self) -> None:
        text = " ".join("".join(self._pieces).split())
        if text:
            self._open[-1].element.blocks += 1
            self.texts.append(
                (self._open[-1].element, text, min(self._linked, len(text)))
            )
        self._pieces, self._linked = [], 0


def _extract_boilerplate_words(attributes: dict[str, str]) -> frozenset[str]:
    names = " ".join(
        attributes[name] for name in ("class", "id", "role") if name in attributes
    )
    words = _NAME_WORD.findall(_IGNORED_NAME.sub("", names))
    return frozenset(
        match[1]
        for word in words
        if (match := _BOILERPLATE_NAME.fullmatch(word.lower()))
    )


def _resolve_semantic_tag(tag: str, attributes: dict[str, str]) -> str:
    """Map a div or section to `article` or `main` by its role or microdata type; otherwise return the tag unchanged."""
    if tag not in ("div", "section"):
        return tag
    if attributes.get("role") in ("article", "main"):
        return attributes["role"]
    return "article" if _ARTICLE_TYPE.search(attributes.get("itemtype", "")) else tag


def _is_hidden(attributes: dict[str, str]) -> bool:
    has_hidden_style = (
        "style" in attributes and _HIDDEN_STYLE.search(attributes["style"]) is not None
    )
    return (
        has_hidden_style
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )
