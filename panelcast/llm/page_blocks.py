"""Cutting web pages into text blocks with the path of elements around them."""

from __future__ import annotations

import re
from html import unescape

_TAG = re.compile(
    r"<!--(?:.*?-->|.*)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?>[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>", re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_WORD = re.compile(r"[a-z]+")
# Elements whose content is never shown as text.
HIDDEN = {"script", "style", "template", "noscript", "iframe", "textarea", "title", "svg", "object"}
VOID = {"br", "hr", "img", "input", "meta", "link", "area", "base", "col", "embed", "source", "track", "wbr"}
# Elements that belong to the line of text around them; all others bound a block.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "br"}
# Elements that end an open one of the same set when they start.
_SIBLINGS = {**dict.fromkeys(["li"], {"li"}), **dict.fromkeys(["dt", "dd"], {"dt", "dd"}), **dict.fromkeys(["td", "th"], {"td", "th"}),
             "tr": {"tr", "td", "th"}, "option": {"option"}}
_HOLDERS = {"ul", "ol", "dl", "table", "select", "div", "section", "article"}


def blocks(html: str) -> list[tuple[tuple[str, ...], str]]:
    """(path, text) of every block with text, in page order.

    The path has the names of the elements around the block, outermost first,
    each with the words of its class, id and role (``.word``). Character
    references are decoded, white space becomes single spaces. Broken markup
    is read as far as it goes: unclosed elements end with their parent.
    """
    out: list[tuple[tuple[str, ...], str]] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    path: tuple[str, ...] = ()
    pieces: list[str] = []

    def close_block() -> None:
        if pieces:
            text = "".join(pieces)
            text = " ".join((unescape(text) if "&" in text else text).split())
            if text:
                out.append((path, text))
            pieces.clear()

    def end(name: str, within: set[str] | None = None) -> bool:
        """Leave the innermost open ``name``, unless one of ``within`` is nearer."""
        nonlocal path
        for i in range(len(stack) - 1, -1, -1):
            if stack[i][0] == name:
                path = stack[i][1]
                del stack[i:]
                return True
            if within and stack[i][0] in within:
                return False
        return False

    at = 0
    while True:
        tag = _TAG.search(html, at)
        if tag is None:
            rest = html[at:]
            cut = re.search(r"<(?:[a-zA-Z/!?][^<]*)?\Z", rest)
            pieces.append(rest[:cut.start()] if cut else rest)
            close_block()
            return out
        if tag.start() > at:
            pieces.append(html[at:tag.start()])
        at = tag.end()
        name = tag[2] or tag[5]
        if name is None:
            continue
        name, closing, attributes = name.lower(), tag[1] or tag[4], tag[3] or tag[6] or ""
        if name in HIDDEN and not closing:
            if not attributes.endswith("/"):
                close = re.compile(rf"</{name}\b[^>]*>", re.I).search(html, at)
                at = close.end() if close else len(html)
            if name not in INLINE:
                pieces.append(" ")
            continue
        if name == "br":
            pieces.append(" ")
            continue
        if name not in INLINE:
            close_block()
        if closing:
            end(name)
            continue
        if name in VOID:
            continue
        if name not in INLINE:
            end("p", _HOLDERS)
            for sibling in _SIBLINGS.get(name, ()):
                end(sibling, _HOLDERS)
        words: tuple[str, ...] = ()
        if "=" in attributes:
            words = tuple("." + w for m in _NAMES.finditer(attributes) for w in _WORD.findall((m[1] or m[2] or m[3] or "").lower()))
        stack.append((name, path))
        if name not in INLINE or name == "a":
            path = (*path, name, *words)
