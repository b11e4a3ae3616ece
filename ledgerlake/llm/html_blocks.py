"""Cut an HTML page into its text blocks, each with the path of tags above it."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<![^>]*>|<\?[^>]*>"
    r"|<(?P<raw>script|style|template|title|textarea|svg|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|</?[a-z][^>]*>", re.I | re.S)
WORD = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

# Tags that stand inside a line of text, and tags without an end tag.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Tags whose start ends an open tag of the same kind.
REPEATING = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
             "th": ("td", "th"), "option": ("option",)}


# Open tags that a block's path looks back on; only pages with thousands of unclosed tags have more.
PATH_TAGS = 256


class Block(NamedTuple):
    path: tuple[str, ...]
    text: str
    link_share: float


def text_blocks(html: str | None) -> list[Block]:
    """Blocks in page order, with character references decoded and white space turned into one space.

    Comments, scripts, styles, forms' text areas and the title are no blocks.  Tags that are never
    closed, or closed out of order, end where the next block or outer tag makes them end.
    """
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    pieces: list[tuple[str, bool]] = []
    links = 0

    def finish() -> None:
        text = " ".join(unescape("".join(p for p, _ in pieces)).split())
        if text:
            linked = sum(len(p) for p, link in pieces if link)
            path = tuple(word for tag, words in stack[-PATH_TAGS:] if tag not in INLINE for word in words)
            blocks.append(Block(path, text, linked / max(1, sum(len(p) for p, _ in pieces))))
        pieces.clear()

    def close(at: int) -> None:
        nonlocal links
        links -= sum(tag == "a" for tag, _ in stack[at:])
        del stack[at:]

    html, last = html or "", 0
    for m in TOKEN.finditer(html):
        if m.start() > last:
            pieces.append((html[last:m.start()], links > 0))
        last = m.end()
        if not m["tag"]:
            continue
        tag = m["tag"].lower()
        if tag not in INLINE:
            finish()
        if m["close"]:
            at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if at is not None and (tag not in INLINE or all(t in INLINE for t, _ in stack[at:])):
                close(at)
        elif tag in VOID:
            pieces.append((" ", links > 0))
        else:
            if tag not in INLINE:
                ends = REPEATING.get(tag, ()) + ("p",)
                at = len(stack) - 1
                while at >= 0 and stack[at][0] in INLINE:
                    at -= 1
                if at >= 0 and stack[at][0] in ends:
                    close(at)
            named = " ".join(next(filter(None, w), "") for w in WORD.findall(m["rest"]))
            stack.append((tag, ("<" + tag, *re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", named).lower()))))
            links += tag == "a"
    if last < len(html):
        pieces.append((html[last:], links > 0))
    finish()
    return blocks
