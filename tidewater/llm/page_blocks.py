"""Split an HTML page into its blocks of text, with the elements that each one lies in."""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

_UNSEEN = "script|style|noscript|template|svg|iframe|textarea|select|title|head"
#: A quote opens a value only right after an equals sign; what was read is not tried again.
_ATTRIBUTES = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+"""
_TAG = rf"<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<rest>{_ATTRIBUTES})>"
_MARKUP = re.compile(
    rf"(?P<comment><!--)|<svg(?=[\s/]){_ATTRIBUTES}(?<=/)>|<(?P<unseen>{_UNSEEN})(?=[\s/>])[^>]*>|{_TAG}|<[!?][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
_ONE_TAG = re.compile(_TAG, re.IGNORECASE)
#: Where an unseen element ends. A head without an end tag ends where the body starts, or earlier.
_ENDS = {tag: re.compile(rf"</{tag}\s*>" + r"|<body(?=[\s/>])" * (tag == "head"), re.IGNORECASE) for tag in _UNSEEN.split("|")}
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br img".split())
_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end by themselves where one of their kind starts.
_SIBLINGS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_HOLDERS = set("ul ol dl table div article section main body nav aside header footer form blockquote".split())


def _behind_unseen(page: str, start: re.Match[str], left_open: set[str]) -> int:
    """Where the page goes on after the start tag of an unseen element.

    Without an end tag, a script or style takes the rest of the page and a title the text up
    to the next tag. Of others only the start tag goes: what follows may be the article.
    ``left_open`` keeps the elements that no later end tag closes.
    """
    tag = start["unseen"].lower()
    end = None if tag in left_open else _ENDS[tag].search(page, start.end())
    if end and end[0].startswith("</"):
        return end.end()
    if not end:
        left_open.add(tag)
    if tag in ("script", "style"):
        return len(page)
    at = (_ONE_TAG.match(page, start.start()) or start).end()
    if tag == "title":
        at = page.find("<", at)
    return at if at >= 0 else len(page)


class Block(NamedTuple):
    """``path``: tag and names of the different elements around; ``linked``: characters inside links."""

    text: str
    path: tuple[str, ...]
    linked: int


def page_blocks(page: str) -> list[Block]:
    """The blocks in page order, without empty ones. Character references are decoded and
    white space is one space. Markup may be broken off or left open anywhere."""
    blocks: list[Block] = []
    # Per open element: its tag, the different elements it lies in, and the open links.
    stack: list[tuple[str, tuple[str, ...], int]] = []
    parts: list[str] = []
    path: tuple[str, ...] | None = None  # of the block's first text
    linked = at = 0
    left_open: set[str] = set()
    still_open: Counter[str] = Counter()

    def end_block() -> None:
        nonlocal parts, linked, path
        if parts and (text := " ".join(html.unescape("".join(parts)).split())):
            blocks.append(Block(text, path, linked))
        parts, linked, path = [], 0, None

    def add(text: str) -> None:
        nonlocal path, linked
        if text:
            _, around, links = stack[-1] if stack else ("", (), 0)
            if path is None and not text.isspace():
                path = around
            parts.append(text)
            linked += len(text) * (links > 0)

    def close(depth: int) -> None:
        for tag, _, _ in stack[depth:]:
            still_open[tag] -= 1
        del stack[depth:]

    # No tag or comment ends behind the last ">".
    last = page.rfind(">") + 1
    while found := _MARKUP.search(page, at, last):
        add(page[at : found.start()])
        if found["comment"]:
            end = page.find("-->", found.end())
            at = end + 3 if end >= 0 else len(page)
            continue
        at = _behind_unseen(page, found, left_open) if found["unseen"] else found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
        elif tag not in _INLINE:
            end_block()
        if found["close"]:
            if still_open[tag]:
                close(next(k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == tag))
            continue
        if any(still_open[t] for t in _SIBLINGS.get(tag, ())):
            depth = next(k for k in range(len(stack) - 1, -1, -1) if stack[k][0] in _SIBLINGS[tag] or stack[k][0] in _HOLDERS)
            if stack[depth][0] in _SIBLINGS[tag]:
                close(depth)
        if tag not in _EMPTY:
            names = " ".join("".join(m) for m in _NAMES.findall(found["rest"])) if "=" in found["rest"] else ""
            element = f"{tag} {names}" if names else tag
            _, around, links = stack[-1] if stack else ("", (), 0)
            stack.append((tag, around if element in around else (*around, element), links + (tag == "a")))
            still_open[tag] += 1
    # A tag or comment that is broken off at the end of the page is no text.
    add(re.sub(r"<!--.*|<[a-zA-Z/!][^<>]*\Z", "", page[at:], flags=re.DOTALL))
    end_block()
    return blocks
