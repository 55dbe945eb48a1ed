"""Leaf blocks of an HTML page: runs of text that no block element interrupts."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z))*+)(?:>|\Z)",
    re.S)
_ATTRIBUTE = re.compile(r"\b(class|id|role|data-label)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_WORD = re.compile(r"[a-z]+")
#: Elements whose content is never text of the page.
_SILENT = {"script", "style", "title", "template", "noscript", "textarea", "select", "svg", "iframe", "object"}
_INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strong "
              "sub sup time tt u var".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: A new element of these kinds ends an open one of the same group.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
         "th": {"td", "th"}, "option": {"option"}}


class LeafBlock(NamedTuple):
    text: str
    ancestors: tuple[str, ...]  # tags from the root down
    names: frozenset[str]  # words of their classes, ids and roles
    linked: int  # characters inside links
    labelled: bool  # inside an element with data-label="main"


def leaf_blocks(html: str | None) -> list[LeafBlock]:
    """The non-empty blocks in page order, white space turned into single spaces."""
    html = html or ""
    found: list[LeafBlock] = []
    stack: list[tuple[str, frozenset[str], bool]] = []
    parts: list[str] = []
    linked, at = 0, 0

    def flush() -> None:
        nonlocal parts, linked
        if parts and (text := " ".join(unescape("".join(parts)).split())):
            outer = [x for x in stack if x[0] not in _INLINE]
            names = frozenset().union(*(x[1] for x in outer))
            found.append(LeafBlock(text, tuple(x[0] for x in outer), names, linked, any(x[2] for x in stack)))
        parts, linked = [], 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(text)
            if any(x[0] == "a" for x in stack):
                linked += len(text)

    while m := _TOKEN.search(html, at):
        add(html[at:m.start()])
        at = m.end()
        if not m["tag"]:
            continue
        tag = m["tag"].lower()
        if tag in _INLINE or tag in _VOID:
            if tag in ("br", "img", "input"):
                parts.append(" ")
            elif tag == "hr":
                flush()
        else:
            flush()
        if m["close"]:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == tag:
                    del stack[depth:]
                    break
        elif tag in _SILENT:
            if not m["attributes"].endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*(?:>|\Z)", re.I).search(html, at)
                at = end.end() if end else len(html)
        elif tag not in _VOID:
            if tag not in _INLINE:
                while stack and (stack[-1][0] == "p" or stack[-1][0] in _INLINE or stack[-1][0] in _ENDS.get(tag, ())):
                    stack.pop()
            attributes = {k.lower(): v.strip("\"'").lower() for k, v in _ATTRIBUTE.findall(m["attributes"])}
            label = attributes.pop("data-label", "") == "main"
            stack.append((tag, frozenset(_WORD.findall(" ".join(attributes.values()))), label))
    add(html[at:])
    flush()
    return found
