"""Main text of web pages, found by a graphical model over the DOM tree.

Every block element and every run of text is a node that is either content or
not.  What a node looks like depends on its label, and so does the label of its
children.  One pass of messages up the tree and one down give each text run's
exact probability of being content.  All tables of the model are counted on
labelled pages.

A null or empty page, and one without content, has the empty text.  Unclosed
and stray tags are put up with as browsers do.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
NAME_PART = re.compile(r"[A-Z]?[a-z]+")
BREAK = re.compile(r"\s+")

# Elements that hold no markup; the next end tag of their own ends them.
RAW = frozenset("script style noscript textarea iframe title".split())
# Elements that aren't part of the text with all that is in them.
HIDDEN = frozenset("template select svg object button label canvas audio video".split())
# Elements that don't begin a block of their own.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd link mark meta "
    "q ruby s samp small source span strike strong sub sup time tt u var wbr picture".split()
)
VOID = frozenset("area base col embed hr param track".split())
# An opening tag of these ends an open element of the same group.
ENDS = {n: g for g in ("li", "dt dd", "tr", "td th", "option") for n in g.split()}
ENDS = {n: frozenset(m for m, h in ENDS.items() if h == g) for n, g in ENDS.items()}
SCOPES = frozenset("ul ol dl table article section aside nav div form body".split())
# Names for the lengths of text runs, and the characters from which they count.
LENGTHS = [("very long", 500), ("long", 150), ("middle", 40), ("short", 0)]


@dataclass(slots=True)
class Node:
    parent: int
    features: tuple
    main: bool = False
    text: str | None = None


@dataclass
class Page:
    """Nodes of a page, parents first."""

    nodes: list[Node] = field(default_factory=list)


def _element(tag: str, attributes: str) -> tuple:
    found = " ".join(m[1].strip("\"'") for m in NAMED.finditer(attributes)) if attributes else ""
    return (f"<{tag}>", *{p.lower() for p in NAME_PART.findall(found)})


def _text_features(text: str, linked: int, tag: str) -> tuple:
    share = linked / max(1, len(text))
    size = next(name for name, least in LENGTHS if len(text) >= least)
    return (
        f"in {tag}",
        "links:" + ("none" if not linked else "some" if share < 0.5 else "most"),
        f"length:{size}",
    )


def parse(source: str) -> Page:
    """Block elements and text runs of a page.

    A ``data-main`` attribute labels an element and all in it as content, and
    ``data-other`` as not content; only labelled pages have them.
    """
    page = Page()
    nodes = page.nodes
    nodes.append(Node(-1, ("<page>",)))
    # Open elements as (node, tag), the outermost first, and how many there are
    # of each tag.  Those from ``hidden`` on are in a hidden element.
    open_elements = [(0, "page")]
    open_tags = Counter(page=1)
    hidden = math.inf
    run: list[str] = []
    linked, in_link, at = 0, False, 0

    def flush() -> None:
        nonlocal linked
        text = BREAK.sub(" ", html.unescape("".join(run))).strip()
        if text:
            parent, tag = open_elements[-1]
            nodes.append(Node(parent, _text_features(text, linked, tag), nodes[parent].main, text))
        run.clear()
        linked = 0

    def leave(depth: int) -> None:
        """Close the elements from ``depth`` on."""
        nonlocal hidden
        if hidden >= depth < len(open_elements) and hidden < len(open_elements):
            _cut(hidden)
            hidden = math.inf
            if tag not in HIDDEN:
                flush()
        _cut(depth)

    def _cut(depth: int) -> None:
        for _, name in open_elements[depth:]:
            open_tags[name] -= 1
        del open_elements[depth:]

    while at < len(source):
        match = TAG.search(source, at)
        if hidden == math.inf:
            piece = source[at : match.start()] if match else source[at:]
            run.append(piece)
            linked += len(piece) if in_link else 0
        if not match:
            break
        at = match.end()
        closing, tag = match[1], (match[2] or "").lower()
        if not tag:
            continue
        if tag in RAW:
            if not closing:
                end = re.compile(f"</{tag}\\s*>", re.I).search(source, at)
                at = end.end() if end else len(source)
            continue
        if tag in INLINE:
            if tag == "a":
                in_link = not closing
            elif tag == "br":
                run.append(" ")
            continue
        if hidden == math.inf and tag not in HIDDEN:
            flush()
        if tag in VOID:
            continue
        if closing:
            if open_tags[tag]:
                leave(next(k for k in range(len(open_elements) - 1, -1, -1) if open_elements[k][1] == tag))
            continue
        if tag in HIDDEN or hidden < math.inf:
            # Only svg can be closed by its own tag.
            if not (tag == "svg" and match[3].endswith("/")):
                hidden = min(hidden, len(open_elements))
                open_elements.append((open_elements[-1][0], tag))
                open_tags[tag] += 1
            continue
        if open_elements[-1][1] == "p":
            leave(len(open_elements) - 1)
        for k in range(len(open_elements) - 1, 0, -1) if tag in ENDS else ():
            if open_elements[k][1] in ENDS[tag]:
                leave(k)
                break
            if open_elements[k][1] in SCOPES:
                break
        parent = open_elements[-1][0]
        main = (nodes[parent].main or "data-main" in match[3]) and "data-other" not in match[3]
        nodes.append(Node(parent, _element(tag, match[3]), main))
        open_elements.append((len(nodes) - 1, tag))
        open_tags[tag] += 1
    flush()
    return page


class ContentModel:
    """Label tables counted on labelled pages, and inference on new ones."""

    def __init__(self, labelled: list[str]):
        seen, labels, steps = (Counter(), Counter()), Counter(), Counter()
        for source in labelled:
            nodes = parse(source).nodes
            for node in nodes[1:]:
                labels[node.main] += 1
                steps[nodes[node.parent].main, node.main] += 1
                seen[node.main].update(node.features)
        # Log odds of each feature; one never seen says nothing.
        self.evidence = {
            f: math.log((seen[1][f] + 0.5) / (labels[True] + 1)) - math.log((seen[0][f] + 0.5) / (labels[False] + 1))
            for f in seen[0] | seen[1]
        }
        rate = lambda a, b: (steps[a, b] + 0.5) / (steps[a, False] + steps[a, True] + 1)
        self.step = [[rate(a, b) for b in (False, True)] for a in (False, True)]

    def marginals(self, nodes: list[Node]) -> list[float]:
        """Probability that each node is content, by sum-product messages."""
        own = []
        for node in nodes:
            odds = math.exp(max(-30.0, min(30.0, sum(self.evidence.get(f, 0.0) for f in node.features))))
            own.append([1 / (1 + odds), odds / (1 + odds)])
        own[0] = [1.0, 0.0]  # a page as a whole isn't content
        up = [(1.0, 1.0)] * len(nodes)
        step = self.step
        for k in range(len(nodes) - 1, 0, -1):
            no, yes = own[k]
            a, b = (step[s][0] * no + step[s][1] * yes for s in (0, 1))
            up[k] = a / (a + b), b / (a + b)
            above = own[nodes[k].parent]
            no, yes = above[0] * up[k][0], above[1] * up[k][1]
            above[0], above[1] = no / (no + yes), yes / (no + yes)
        belief = [own[0]]
        for k in range(1, len(nodes)):
            # The parent's belief without what this child has told it.
            no, yes = (belief[nodes[k].parent][s] / max(up[k][s], 1e-300) for s in (0, 1))
            a = (no * step[0][0] + yes * step[1][0]) * own[k][0]
            b = (no * step[0][1] + yes * step[1][1]) * own[k][1]
            belief.append([a / (a + b), b / (a + b)])
        return [b[1] for b in belief]

    def main_text(self, source: str | None) -> str:
        """Content blocks in page order, with an empty line between them."""
        nodes = parse(source or "").nodes
        sure = self.marginals(nodes)
        return "\n\n".join(n.text for n, p in zip(nodes, sure) if n.text and p >= 0.5)


def main_text(page: Column, labelled: list[str]) -> Column:
    """Main text of an html column, by a model trained on ``labelled`` pages."""
    model = ContentModel(labelled)

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([model.main_text(p.as_py()) for p in pages], pa.string())

    return extract(page)
