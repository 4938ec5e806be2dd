"""Web pages as trees of blocks: tags are read leniently, text is decoded and measured."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field
from html import unescape

# Formulas: their text is shown in the surrounding line.
MATH = frozenset(
    "math maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms "
    "mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics".split()
)
# Elements that carry on their surrounding line of text.
INLINE = MATH | frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is never page text; it is skipped up to the closing tag. Annotations
# hold the source of a formula, which browsers do not show.
HIDDEN = frozenset(
    "script style noscript template title iframe object svg canvas audio video textarea select annotation annotation-xml".split()
)
# Only in drawings and formulas does a slash at the end of a start tag close the element.
SELF_CLOSING = MATH | {"svg", "annotation", "annotation-xml"}
# A start tag that ends an open element: which ones it ends, and the elements it does not look beyond.
_PARAGRAPH = frozenset({"p"})
_TABLE, _LIST = frozenset({"table"}), frozenset("ul ol menu".split())
_ENDS = {
    "li": (frozenset({"li"}), _LIST),
    "dt": (frozenset({"dt", "dd"}), frozenset({"dl"})),
    "dd": (frozenset({"dt", "dd"}), frozenset({"dl"})),
    "tr": (frozenset({"tr", "td", "th"}), _TABLE),
    "td": (frozenset({"td", "th"}), _TABLE | {"tr"}),
    "th": (frozenset({"td", "th"}), _TABLE | {"tr"}),
}
# Elements that say what everything inside them is, up to the next such element.
SECTIONS = frozenset("article main nav aside header footer form".split())
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?/](?![a-zA-Z])[^>]*+>?|<![^>]*+>?|"""
    r"""<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[^>"']|"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))*+)(?:>|\Z)""",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass
class Block:
    """A block-level element with the text directly inside it."""

    tag: str
    parent: int
    attributes: dict[str, str]
    section: str = ""  # the innermost of SECTIONS around the element
    chars: int = 0
    linked: int = 0
    stops: int = 0

    def names(self) -> set[str]:
        """The words that its class, id and role are made of."""
        given = " ".join(self.attributes.get(a, "") for a in ("class", "id", "role"))
        return {part.lower() for part in _NAME_PART.findall(given)}


@dataclass
class Page:
    """Blocks in page order (a parent before its children) and the pieces of text with their block."""

    blocks: list[Block] = field(default_factory=lambda: [Block("body", -1, {})])
    pieces: list[tuple[int, str]] = field(default_factory=list)

    def text_of(self, keep: list[bool]) -> str:
        """Text of the kept blocks: white space becomes one space, and so does the edge of a block."""
        parts, last = [], None
        for block, text in self.pieces:
            if keep[block]:
                parts.append(text if block == last else " " + text)
            last = block
        return " ".join("".join(parts).split())


def _closes_itself(rest: str) -> bool:
    """Whether a start tag ends in a slash that is not part of an unquoted attribute value."""
    if not rest.endswith("/"):
        return False
    last = re.split(r"""[\s"']""", rest)[-1]
    return "=" not in last and not rest[: -len(last)].rstrip().endswith("=")


def parse_page(html: str) -> Page:
    """Read a whole page. Missing, crossed and cut-off tags are closed where browsers would."""
    page, position = Page(), 0
    stack: list[tuple[str, int]] = []  # open elements with the block that surrounds them
    still_open: Counter[str] = Counter()
    current, links = 0, 0

    def add(text: str) -> None:
        text = unescape(text) if "&" in text else text
        if text:
            page.pieces.append((current, text))
            block, size = page.blocks[current], len(text)
            block.chars += size
            block.linked += size if links else 0
            block.stops += sum(map(text.count, ".!?"))

    def close(depth: int) -> None:
        nonlocal current, links
        for tag, outer in reversed(stack[depth:]):
            current = outer
            links -= tag == "a"
            still_open[tag] -= 1
        del stack[depth:]

    def push(tag: str) -> None:
        stack.append((tag, current))
        still_open[tag] += 1

    def close_innermost(tags: frozenset[str], stops: Callable[[str], bool]) -> None:
        """Close the innermost open element of ``tags``, but do not look beyond one that stops."""
        if any(still_open[tag] for tag in tags):
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] in tags:
                    return close(depth)
                if stops(stack[depth][0]):
                    return None
        return None

    while match := _MARKUP.search(html, position):
        add(html[position : match.start()])
        position = match.end()
        tag = (match["tag"] or "").lower()
        if match["end"]:
            if still_open[tag]:
                close_innermost(frozenset({tag}), lambda _: False)
                if tag not in INLINE:
                    page.pieces.append((current, " "))
        elif tag in SELF_CLOSING and _closes_itself(match["rest"]):
            continue
        elif tag in HIDDEN:
            closing = re.compile(rf"</{re.escape(tag)}[^>]*>", re.I).search(html, position)
            position = closing.end() if closing else len(html)
        elif tag in INLINE or tag in EMPTY:
            if tag in EMPTY:
                page.pieces.append((current, " " if tag in ("br", "hr") else ""))
            else:
                push(tag)
                links += tag == "a"
        elif tag not in ("", "html", "body"):
            if tag in _ENDS:
                ended, limits = _ENDS[tag]
                close_innermost(ended, limits.__contains__)
            else:
                # A new block ends an open paragraph, and any styling left open in it.
                close_innermost(_PARAGRAPH, lambda open_tag: open_tag not in INLINE)
            found = {name.lower(): a or b or c for name, a, b, c in _ATTRIBUTE.findall(match["rest"])}
            push(tag)
            outer = page.blocks[current]
            page.blocks.append(Block(tag, current, found, outer.tag if outer.tag in SECTIONS else outer.section))
            current = len(page.blocks) - 1
    add(html[position:])
    return page
