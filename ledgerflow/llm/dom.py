"""Leaf blocks of web pages: a forgiving reader of HTML that keeps what extraction needs."""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

#: Elements that stand on lines of their own; the text between their tags is one block.
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html label legend li main menu nav ol option p pre search section select "
    "summary table tbody td tfoot th thead title tr ul".split())
#: Elements whose content is never text of the page.
HIDDEN = frozenset("script style noscript template textarea svg iframe object canvas audio video".split())
#: Opening one of these ends an open element of the set, up to the given containers.
_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
         "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"}),
         "option": ({"option"}, {"select"})}
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")


class Block(NamedTuple):
    """One leaf block: its text, the innermost tag and all tags around it, the words of their class, id and role,
    and its linked characters."""

    text: str
    tag: str
    tags: frozenset[str]
    names: frozenset[str]
    linked: int


def leaf_blocks(html: str | None) -> list[Block]:
    """Read the leaf blocks of a page in order.

    Character references are decoded, and white space inside a block becomes one space. Scripts,
    styles and other hidden elements are left out. Unclosed, crossed and cut-off tags are accepted. Nested elements
    share what they have in common, so time and memory grow with the page however deep it nests.
    """
    html = html or ""
    found: list[Block] = []
    stack = [("", frozenset(), frozenset())]  # of each open element: its tag, and all tags and names so far
    places = defaultdict(list)  # where each tag stands in the stack
    pieces: list[str] = []
    anchor, linked, at = False, 0, 0

    def innermost(tags) -> int:
        return max((places[tag][-1] for tag in tags if places[tag]), default=0)

    def close(place: int):
        while len(stack) > place > 0:
            places[stack.pop()[0]].pop()

    def flush():
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            found.append(Block(text, *stack[-1], linked))
        pieces.clear()
        linked = 0

    def say(text: str):
        nonlocal linked
        if text:
            pieces.append(unescape(text) if "&" in text else text)
            linked += len(text) * anchor

    while match := _MARKUP.search(html, at):
        say(html[at:match.start()])
        at = match.end()
        tag = (match[2] or match[5] or "").lower()
        closing = match[1] or match[4]
        if tag in HIDDEN and not closing:
            if tag == "svg" and (match[3] or match[6] or "").endswith("/"):
                continue
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif tag == "a":
            anchor = not closing
        elif tag == "br":
            pieces.append(" ")
        elif tag in BLOCKS:
            flush()
            anchor = False
            if closing:
                close(innermost((tag,)))
                continue
            close(innermost(("p",)))
            ends, within = _ENDS.get(tag, ((), ()))
            if innermost(ends) > innermost(within):
                close(innermost(ends))
            if tag != "hr":
                _, tags, names = stack[-1]
                own = " ".join(a or b or c for a, b, c in _NAMES.findall(match[3] or match[6] or ""))
                if own:
                    names = names.union(_WORD.findall(re.sub(r"(?<=[a-z])(?=[A-Z])", " ", own).lower()))
                places[tag].append(len(stack))
                stack.append((tag, tags if tag in tags else tags | {tag}, names))
    say(html[at:])
    flush()
    return found
