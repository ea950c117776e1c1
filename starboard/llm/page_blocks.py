"""Text blocks of a web page, each with what the markup and the text say about its role."""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser

import numpy as np

#: Elements whose text is never shown as text of the page.
UNSEEN = {"head", "title", "script", "style", "noscript", "template", "svg", "math", "iframe", "object",
          "select", "textarea", "button", "canvas", "audio", "video", "datalist"}
#: Elements that only mark up a stretch of a block; all others begin and end blocks.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font",
          "i", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike",
          "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track"}
#: An element of these ends an open one of the same group; the search for it stops at ``HOLDS``.
ENDS = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th",
        "option": "option"}
HOLDS = {"ul", "ol", "dl", "table", "div", "section", "article", "aside", "nav", "body", "blockquote"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Roles that elements state by themselves.
MAIN_TAGS, OTHER_TAGS = {"article", "main"}, {"nav", "footer", "aside", "form", "menu", "dialog"}
#: Words in the class, id or role of an element that state its role.
MAIN_WORDS = set("article articlebody content entry main post story text body prose page hentry".split())
OTHER_WORDS = set(
    "ad ads adbox adsense advert advertisement advertising banner promo promotion sponsor sponsored outbrain taboola "
    "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager tabs toolbar skip "
    "footer foot header masthead topbar copyright legal imprint sidebar side aside widget rail "
    "cookie cookies consent gdpr notice notification alert popup modal overlay dialog paywall "
    "comment comments commentlist reply replies respond discussion disqus "
    "share sharing social follow related recommended recommendations trending popular "
    "newsletter subscribe subscription signup login register search form contentinfo complementary".split())
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
FEATURES = ["always", "in main element", "in other element", "named main", "named other", "beside main element",
            "words", "links", "sentences", "heading", "hidden", "list item"]


class Element:
    """An open element; roles are those of its ancestors and its own."""
    __slots__ = ("tag", "parent", "depth", "main", "other", "named_main", "named_other", "hidden")

    def __init__(self, tag: str, parent: Element | None, attrs: list[tuple[str, str | None]]):
        self.tag, self.parent = tag, parent
        self.depth = parent.depth + 1 if parent else 0
        self.main = tag in MAIN_TAGS or bool(parent and parent.main)
        # The header of an article holds its title; any other is the site's.
        self.other = bool(parent and parent.other) or tag in OTHER_TAGS or tag == "header" and not self.main
        self.named_main, self.named_other, self.hidden = (
            (parent.named_main, parent.named_other, parent.hidden) if parent else (False, False, False))
        if attrs and tag not in ("html", "body"):  # these name the layout, not a role
            found = dict(attrs)
            words = {w.lower() for k in ("class", "id", "role") if found.get(k) for w in WORD.findall(found[k])}
            self.named_main |= not words.isdisjoint(MAIN_WORDS)
            # "content-sidebar" is a sidebar, but "main has-sidebar" only stands beside one.
            self.named_other |= not words.isdisjoint(OTHER_WORDS) and not words & {"has", "with", "no"}
            self.hidden |= "hidden" in found or bool(HIDDEN.search(found.get("style") or ""))


class Block:
    __slots__ = ("text", "linked", "element")

    def __init__(self, text: str, linked: int, element: Element):
        self.text, self.linked, self.element = text, linked, element


class BlockParser(HTMLParser):
    """Collects the blocks of a page in ``blocks``."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open = Element("", None, [])
        self.unseen, self.in_link, self.linked = "", False, 0
        self.parts: list[str] = []

    def end_block(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                self.blocks.append(Block(text, self.linked, self.open))
            self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.unseen:
            if self.unseen != "head" or tag != "body":
                return
            self.unseen = ""  # the head ended without saying so
        if tag in UNSEEN:
            self.unseen = tag
        elif tag in INLINE:
            self.in_link |= tag == "a"
        elif tag == "br":
            self.parts.append(" ")
        elif tag in VOID:
            if tag == "hr":
                self.end_block()
        else:
            self.end_block()
            if tag in ENDS:
                self.close_element(ENDS[tag].split())
            elif self.open.tag == "p":
                self.open = self.open.parent
            self.open = Element(tag, self.open, attrs)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in ("svg", "math", "script", "iframe") and self.unseen == tag:
            self.unseen = ""

    def handle_endtag(self, tag: str) -> None:
        if self.unseen:
            if tag == self.unseen:
                self.unseen = ""
        elif tag == "a":
            self.in_link = False
        elif tag not in INLINE and tag not in VOID:
            self.end_block()
            self.close_element([tag], through=True)

    def close_element(self, tags: list[str], through: bool = False) -> None:
        """Close the innermost open element of ``tags``, and all in it."""
        element = self.open
        while element.parent and element.tag not in tags:
            if not through and element.tag in HOLDS:
                return
            element = element.parent
        if element.parent:
            self.open = element.parent

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.parts.append(data)
            if self.in_link:
                self.linked += len(data)


def page_blocks(html: str) -> list[Block]:
    """The blocks of a page in its order, white space made single and trimmed."""
    parser = BlockParser()
    parser.feed(html)
    if re.match("<[A-Za-z/!?]", parser.rawdata):
        parser.rawdata = ""  # the page was cut inside a tag or comment
    parser.close()
    parser.end_block()
    return parser.blocks


def block_features(blocks: list[Block]) -> np.ndarray:
    """One row of ``FEATURES`` for each block."""
    # A reader's comment may be an article element too.
    has_main = any(b.element.main and not b.element.other and not b.element.named_other for b in blocks)
    rows = []
    for b in blocks:
        e, text = b.element, b.text
        words = text.count(" ") + 1
        rows.append((1, e.main, e.other, e.named_main, e.named_other, has_main and not e.main,
                     min(math.log2(words), 8) / 4, min(b.linked / len(text), 1),
                     words > 4 and text[-1] in ".!?…:;\"”»。", e.tag in HEADINGS, e.hidden, e.tag == "li"))
    return np.array(rows, float).reshape(len(rows), len(FEATURES))
