"""Main text of web pages by a tree-structured graphical model over their elements.

Every block element and every block of text is a node that belongs to the main text or not.  Its
own evidence comes from its tag, the words of its class, id and role, and the text's length,
links and punctuation; a potential on each edge says how parent and child go together.  Messages
passed up to the root and down again give each node's marginal exactly, and text blocks that are
likelier main text than not are kept.  Evidence and potentials are learnt from labelled pages.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.llm.common import read_table
from estatelake.llm.labelled_pages import labelled_pages

# comments, declarations and tags
MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*>?"
    r"""|<(/?)([a-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>])*+)>?""", re.S | re.I)
# elements that hold no tags and no page text, and the end tag of each
RAW_TEXT = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.I)
            for tag in ("script", "style", "title", "textarea", "iframe")}
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt "
                   "ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track".split())
# drawings and formulas are part of the text around them; a start tag of a page's own blocks ends an unclosed one
EMBEDDED = frozenset(("svg", "math"))
BLOCKS = frozenset("address article aside blockquote body center dd div dl dt fieldset figure footer form h1 h2 h3 h4 h5 "
                   "h6 header hr li main nav ol p pre section table ul".split())
APART = frozenset("br mtd text tspan".split())          # white space parts their text from what is before
UNSEEN = frozenset(("desc", "metadata"))                # notes in a drawing that are not shown
# an open element that a new one of these tags ends
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
NAMES = re.compile(r"""\b(class|id|role|data-main)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
NAME_WORD = re.compile(r"[a-z]+")


@dataclass
class Page:
    """The nodes of a page, parents before children."""

    parent: list[int] = field(default_factory=list)
    kind: list[tuple[str, str]] = field(default_factory=list)     # tag and attributes, or "" and ""
    text: list[str | None] = field(default_factory=list)
    linked: list[float] = field(default_factory=list)             # share of a text that is links

    def add(self, parent: int, tag: str, attributes: str, text: str | None, linked: float) -> int:
        self.parent.append(parent)
        self.kind.append((tag, attributes))
        self.text.append(text)
        self.linked.append(linked)
        return len(self.parent) - 1


def parse_page(source: str) -> Page:
    """Block elements and text blocks of a page; inline elements are part of their text.  White
    space in a block is one space, and character references are decoded."""
    page, parts, state = Page(), [], {"links": 0, "linked": 0}
    # tag and node of each open element, and whether its text is hidden: that of a template is, save
    # where it is shown in place
    opened = [("", page.add(-1, "", "", None, 0.0), False)]
    depth = Counter()                     # open elements by tag

    def close() -> str:
        """Close the innermost element and return its tag."""
        tag = opened.pop()[0]
        depth[tag] -= 1
        return tag

    def end_block() -> None:
        if parts:
            raw = "".join(parts)
            text = " ".join(html.unescape(raw).split())
            if text and not opened[-1][2]:
                page.add(opened[-1][1], "", "", text, min(1.0, state["linked"] / len(raw)))
            parts.clear()
        state["linked"] = state["links"] = 0

    def put(text: str) -> None:
        parts.append(text)
        if state["links"]:
            state["linked"] += len(text)

    at, embedded, unseen = 0, "", ""      # the open drawing or formula, and the open note in it
    while match := MARKUP.search(source, at):
        if match.start() > at and not unseen:
            put(source[at:match.start()])
        at = match.end()
        if match[2] is None:
            continue
        ends, tag, attributes = match[1], match[2].lower(), match[3]
        if embedded and (depth[tag] if ends else tag in BLOCKS):
            embedded = unseen = ""
        closed = (embedded or tag in EMBEDDED) and attributes.endswith("/")
        if tag in RAW_TEXT:
            if not ends and not closed:
                end = RAW_TEXT[tag].search(source, at)
                at = end.end() if end else len(source)
        elif tag in APART and (embedded or tag == "br"):
            parts.append(" ")
        elif tag in EMBEDDED:
            if not embedded and not ends and not closed:
                embedded = tag
            elif ends and tag == embedded:
                embedded = unseen = ""
        elif embedded:
            if ends and tag == unseen:
                unseen = ""
            elif tag in UNSEEN and not ends and not closed:
                unseen = unseen or tag
        elif tag in INLINE:
            if tag == "a":
                state["links"] = 0 if ends else 1
        elif ends:
            end_block()
            while depth[tag]:
                name = close()
                if name == tag:
                    break
        else:
            end_block()
            if opened[-1][0] == "p" or opened[-1][0] in ENDS.get(tag, ()):
                close()
            if tag == "tr" and opened[-1][0] == "tr":
                close()
            if tag not in VOID:
                hidden = opened[-1][2] or (tag == "template" and "shadowrootmode" not in attributes.lower())
                opened.append((tag, page.add(opened[-1][1], tag, attributes, None, 0.0), hidden))
                depth[tag] += 1
    if not unseen:
        put(source[at:])
    end_block()
    return page


def element_evidence(tag: str, attributes: str) -> list[str]:
    """What speaks for or against an element: its tag and the words of its names."""
    values = {m[1].lower(): (m[2] or m[3] or m[4] or "").lower() for m in NAMES.finditer(attributes)}
    words = {w for name, value in values.items() if name != "data-main" for w in NAME_WORD.findall(value)}
    return [f"<{tag}>", *sorted(words)]


def text_evidence(text: str, linked: float) -> list[str]:
    return [f"length {min(len(text).bit_length(), 10)}", f"links {round(linked * 4)}",
            f"ends {text[-1] in '.!?:'}"]


@dataclass
class PageModel:
    """Log odds of each piece of evidence, and potentials ``edge[parent][child]``."""

    weights: dict[str, float]
    edge: list[list[float]]
    elements: dict[tuple[str, str], float] = field(default_factory=dict)

    def evidence(self, page: Page) -> list[float]:
        if len(self.elements) > 100_000:
            self.elements.clear()
        out = []
        for kind, text, linked in zip(page.kind, page.text, page.linked):
            if text is not None:
                out.append(sum(self.weights.get(x, 0.0) for x in text_evidence(text, linked)))
                continue
            known = self.elements.get(kind)
            if known is None:
                known = self.elements[kind] = sum(self.weights.get(x, 0.0) for x in element_evidence(*kind))
            out.append(known)
        return out

    def marginals(self, page: Page) -> list[float]:
        """Log odds that each node is main text, given the whole page."""
        (e00, e01), (e10, e11) = self.edge
        belief, parent, up = self.evidence(page), page.parent, [0.0] * len(page.parent)
        for i in range(len(belief) - 1, 0, -1):
            odds = math.exp(max(-30.0, min(30.0, belief[i])))
            up[i] = math.log((e10 + e11 * odds) / (e00 + e01 * odds))
            belief[parent[i]] += up[i]
        for i in range(1, len(belief)):
            odds = math.exp(max(-30.0, min(30.0, belief[parent[i]] - up[i])))
            belief[i] += math.log((e01 + e11 * odds) / (e00 + e10 * odds))
        return belief

    def main_text(self, source: str | None) -> str:
        """The blocks of main text, one on each line; empty if there is none."""
        page = parse_page(source or "")
        return "\n".join(text for text, odds in zip(page.text, self.marginals(page)) if text is not None and odds >= 0)


def node_labels(page: Page) -> list[int]:
    """The ``data-main`` mark of every node or of the nearest one above it that has one."""
    labels = []
    for parent, (_, attributes) in zip(page.parent, page.kind):
        mark = re.search(r'data-main="([01])"', attributes)
        labels.append(int(mark[1]) if mark else labels[parent] if parent >= 0 else 0)
    return labels


def fit_page_model(pages: list[str], steps: int = 300) -> PageModel:
    """Learn from pages whose elements carry ``data-main`` marks.

    The weights are those of a logistic regression on each node's own evidence; the potentials
    are the smoothed frequencies of parent and child labels against chance.
    """
    nodes, labels, pairs = [], [], np.ones((2, 2))
    for page in map(parse_page, pages):
        marks = node_labels(page)
        for i, (kind, text, linked) in enumerate(zip(page.kind, page.text, page.linked)):
            nodes.append(element_evidence(*kind) if text is None else text_evidence(text, linked))
            if i:
                pairs[marks[page.parent[i]], marks[i]] += 1
        labels += marks
    names = sorted({name for node in nodes for name in node})
    place = {name: i for i, name in enumerate(names)}
    table = np.zeros((len(nodes), len(names)))
    for row, node in zip(table, nodes):
        row[[place[name] for name in node]] = 1
    target, weights = np.array(labels, float), np.zeros(len(names))
    for _ in range(steps):
        expected = 1 / (1 + np.exp(-np.clip(table @ weights, -30, 30)))
        slope = table.T @ (target - expected) - 0.5 * weights
        spread = (table ** 2).T @ (expected * (1 - expected)) + 0.5
        weights += 0.3 * slope / spread
    chance = pairs.sum(axis=1, keepdims=True) * pairs.sum(axis=0, keepdims=True) / pairs.sum()
    return PageModel(dict(zip(names, weights.tolist())), (pairs / chance).tolist())


def extract_text(pages: DataFrame, model: PageModel | None = None) -> DataFrame:
    """``pages`` with the main text of ``html`` in ``text``; empty for a missing page.  Without a
    model, one is learnt from the library's own labelled pages."""
    model = model or fit_page_model(labelled_pages())

    @F.pandas_udf("string")
    def main_text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for sources in batches:
            yield pd.Series([model.main_text(source) for source in sources], dtype=object)

    return pages.withColumn("text", main_text("html"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every row of the ``pages`` table: ``page_id, url, text, n_chars``."""
    texts = extract_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
