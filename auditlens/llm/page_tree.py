"""Web pages as trees of blocks, and what describes each node of such a tree."""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape

import numpy as np

TAG = re.compile(
    r"""<(?:(?P<comment>!--)|(?P<other>[!?]|/(?![a-zA-Z]))"""
    r"""|(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>"'=]++|=\s*+(?:"[^"]*+"|'[^']*+')|["'=])*+)(?:>|\Z))"""
)
#: Attributes whose words tell what an element is for.
NAMING = re.compile(r"""(?<![\w-])(?:class|id|role|itemprop|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements that never hold running text; all up to their end tag goes.
UNREAD = frozenset("script style title textarea iframe noembed noframes noscript template svg select button datalist object canvas audio video".split())
#: Of these, the ones that take the rest of the page when they have no end tag.
ENDLESS = frozenset(("script", "style"))
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line of text; all others begin a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label map mark math nobr picture q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: Blocks that end when the next one of the same kind begins without an end tag between them.
ENDED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("td", "th", "tr")}

FEATURES = 16


def looks(name: str, attributes: str) -> tuple[str, ...]:
    """An element's name and the words of its naming attributes."""
    said = " ".join(a or b or c for a, b, c in NAMING.findall(attributes)) if attributes else ""
    return (f"<{name}>", *dict.fromkeys(w.lower() for w in WORD.findall(said)))


class Pages:
    """The nodes of several pages, in page order: elements that are blocks, and boxes of text inside them."""

    def __init__(self, evidence: dict[str, float]) -> None:
        self.evidence = evidence
        self.known: dict[tuple[str, str], float] = {}
        self.parent: list[int] = []
        self.end: list[int] = []  # one after the last node below
        self.depth: list[int] = []
        self.kind: list[str] = []
        self.look: list[tuple[float, float, float]] = []  # evidence: own, and the lowest and highest above
        self.named: list[tuple[str, ...]] = []
        self.text: list[str] = []
        self.linked: list[int] = []
        self.first: list[int] = []  # first node of each page

    def seen(self, name: str, attributes: str) -> float:
        key = name, attributes
        if key not in self.known:
            if len(self.known) > 100_000:
                self.known.clear()
            self.known[key] = sum(self.evidence.get(w, 0.0) for w in looks(name, attributes))
        return self.known[key]

    def _node(self, above: int, kind: str, own: float) -> int:
        number = len(self.parent)
        if above < 0:
            look, depth = (own, 0.0, 0.0), 0
        else:
            before, low, high = self.look[above]
            look, depth = (own, min(before, low), max(before, high)), self.depth[above] + 1
        self.parent.append(above)
        self.end.append(number + 1)
        self.depth.append(depth)
        self.kind.append(kind)
        self.look.append(look)
        self.text.append("")
        self.linked.append(0)
        return number

    def add(self, html: str, naming: bool = False) -> None:
        """Reads one page. With ``naming``, ``named`` tells the words that each node goes by."""
        self.first.append(len(self.parent))
        stack = [self._node(-1, "page", 0.0)]
        if naming:
            self.named.append(())
        opened: defaultdict[str, int] = defaultdict(int)
        endless: set[str] = set()
        pieces: list[str] = []
        linked, link_at, at = 0, 0, 0  # link_at: how deep the link that is open began

        def close_box() -> None:
            nonlocal linked
            text = " ".join("".join(pieces).split())
            if text:
                box = self._node(stack[-1], "text", 0.0)
                self.text[box], self.linked[box] = text, min(linked, len(text))
                if naming:
                    self.named.append(())
            pieces.clear()
            linked = 0

        def close_block() -> None:
            nonlocal link_at
            node = stack.pop()
            self.end[node] = len(self.parent)
            opened[self.kind[node]] -= 1
            if link_at > len(stack):
                link_at = 0

        while at < len(html):
            tag = TAG.search(html, at)
            start = tag.start() if tag else len(html)
            if start > at:
                piece = html[at:start]
                if "&" in piece:
                    piece = unescape(piece)
                pieces.append(piece)
                if link_at:
                    linked += len(piece)
            if not tag:
                break
            at = tag.end()
            name = tag["name"]
            if name is None:
                stop = html.find("-->", start + 2) + 3 if tag["comment"] else html.find(">", at) + 1
                at = stop if stop > 2 or (stop and not tag["comment"]) else len(html)
                continue
            name = name.lower()
            if name in INLINE:
                if name == "a":
                    link_at = 0 if tag["end"] else len(stack)
                continue
            if name == "br":
                pieces.append(" ")
                continue
            if tag["end"]:
                if opened[name]:
                    close_box()
                    while self.kind[stack[-1]] != name:
                        close_block()
                    close_block()
                continue
            if name in UNREAD:
                stop = None if name in endless else re.compile(f"</{name}(?![a-z])[^>]*>?", re.IGNORECASE).search(html, at)
                if stop:
                    at = stop.end()
                elif name in ENDLESS:
                    break
                else:
                    endless.add(name)
                continue
            close_box()
            if self.kind[stack[-1]] == "p":
                close_block()
            while self.kind[stack[-1]] in ENDED_BY.get(name, ()):
                close_block()
            if name not in EMPTY:
                stack.append(self._node(stack[-1], name, self.seen(name, tag["attributes"])))
                opened[name] += 1
                if naming:
                    self.named.append(looks(name, tag["attributes"]))
        close_box()
        while stack:
            close_block()

    def features(self) -> np.ndarray:
        """One row per node: text density, links, depth, siblings and attribute evidence, for the whole subtree."""
        parent, end, depth = np.array(self.parent), np.array(self.end), np.array(self.depth)
        box = np.array([k == "text" for k in self.kind])
        here = np.arange(len(parent))

        def below(values: np.ndarray) -> np.ndarray:
            total = np.concatenate([[0], np.cumsum(values)])
            return (total[end] - total[here]).astype(float)

        each = np.array([len(t) for t in self.text])
        chars, links, boxes, blocks = below(each), below(np.array(self.linked)), below(box), below(~box)
        words = below(np.array([t.count(" ") + 1 if t else 0 for t in self.text]))
        stops = below(np.array([t.count(".") + t.count("?") + t.count("!") + t.count("。") if t else 0 for t in self.text]))
        page = np.repeat(self.first, np.diff([*self.first, len(parent)]))
        above = np.maximum(parent, page)
        before = np.cumsum(each) - each
        _, kind = np.unique(self.kind, return_inverse=True)
        _, group, alike = np.unique(parent * (kind.max() + 1) + kind, return_inverse=True, return_counts=True)
        children = np.bincount(above, minlength=len(parent))
        density = words / np.maximum(boxes, 1)
        link_share = links / np.maximum(chars, 1)
        return np.column_stack([
            np.log1p(chars), chars / np.maximum(chars[page], 1), link_share, np.log1p(chars / (blocks + 1)),
            depth, np.log1p(children), np.log1p(alike[group]), chars / np.maximum(chars[above], 1),
            (before - before[page]) / np.maximum(chars[page], 1), stops / np.maximum(words, 1), density, density[above], link_share[above],
            *np.array(self.look).T,
        ])
