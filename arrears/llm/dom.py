"""A small DOM: block elements of a page as a tree, each with its own text."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# Quotes matter only after an equals sign, so title=it's is a whole attribute.
TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)(?:>|\Z)|<[!?][^>]*(?:>|\Z)""", re.S)
QUOTED = re.compile(r"""=\s*(?:"[^"]*"|'[^']*')""")
HIDES = re.compile(r"(?:^|\s)hidden(?=[\s=/]|$)")
NOT_SHOWN = re.compile(r"display\s*:\s*none")
# Elements whose content is never shown as text.
HIDDEN = frozenset("head script style template noscript svg math iframe object canvas select textarea".split())
# Elements whose content is raw: tags in it mean nothing.
RAW = frozenset("script style textarea noscript iframe".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCK = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup html legend li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()) | HIDDEN
# An opening tag ends an open element of the kinds listed, unless a container stands between.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "body": {"head"}}
CONTAINERS = frozenset("ul ol dl table div section article main".split())


@dataclass(slots=True)
class Element:
    tag: str
    attributes: str
    parent: int
    hidden: bool = False
    characters: int = 0
    link_characters: int = 0


def is_hidden(tag: str, attributes: str) -> bool:
    return tag in HIDDEN or ("none" in attributes and bool(NOT_SHOWN.search(attributes))) or (
        "hidden" in attributes and bool(HIDES.search(QUOTED.sub("=", attributes))))


def parse(html: str) -> tuple[list[Element], list[tuple[int, str]]]:
    """Block elements in page order, parents first, and the text blocks as (element, text).

    A text block is the text of one block element between its block children;
    character references are decoded and white space is one space. Text below an
    element that is not shown is left out.
    """
    elements = [Element("html", "", -1)]
    open_elements = [0]
    open_tags = Counter()
    blocks: list[tuple[int, str]] = []
    parts: list[str] = []
    in_link = place = 0

    def end_block() -> None:
        text = " ".join("".join(parts).split())
        parts.clear()
        if text:
            owner = open_elements[-1]
            blocks.append((owner, text))
            elements[owner].characters += len(text)

    def add_text(raw: str) -> None:
        if raw and not elements[open_elements[-1]].hidden:
            text = unescape(raw) if "&" in raw else raw
            parts.append(text)
            if in_link:
                elements[open_elements[-1]].link_characters += len(text.strip())

    def leave(depth: int) -> None:
        open_tags.subtract(elements[e].tag for e in open_elements[depth:])
        del open_elements[depth:]

    while m := TAG.search(html, place):
        add_text(html[place:m.start()])
        place = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if m[1]:
            if tag == "a":
                in_link = 0
            elif open_tags[tag] > 0:
                end_block()
                leave(next(i for i in range(len(open_elements) - 1, 0, -1) if elements[open_elements[i]].tag == tag))
            continue
        if tag == "a":
            in_link = 1
        elif tag == "br":
            parts.append(" ")
        if tag in VOID or tag not in BLOCK or tag == "html":
            continue
        end_block()
        ended = ENDS.get(tag, frozenset()) | {"p"}
        if any(open_tags[name] > 0 for name in ended):
            for depth in range(len(open_elements) - 1, 0, -1):
                name = elements[open_elements[depth]].tag
                if name in ended:
                    leave(depth)
                elif name in CONTAINERS:
                    break
        attributes = m[3].lower()
        elements.append(Element(tag, attributes, open_elements[-1],
                                elements[open_elements[-1]].hidden or is_hidden(tag, attributes)))
        if tag in RAW:
            end = re.compile(rf"</{tag}\s*>", re.I).search(html, place)
            place = end.end() if end else len(html)
        elif not attributes.endswith("/"):
            open_elements.append(len(elements) - 1)
            open_tags[tag] += 1
    add_text(html[place:])
    end_block()
    return elements, blocks
