"""Main text of web pages by belief propagation over the element tree.

Each block element is in one of three states: it frames the article, belongs to
it, or is chrome (menus, footers, adverts, comments ...).  Parent-child
potentials connect the elements, and feature potentials tie each state to tag,
class names, links and text length.  One sum-product pass up the tree and one
down give every element's exact marginal; blocks that are most likely article
text are kept.  The potentials are counts over labelled pages.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.common import texts
from barsmith.sources.tables import read_table

FRAME, CONTENT, CHROME = range(3)

MARKUP = re.compile(
    r"<!--(?:.*?-->|.*)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?[a-zA-Z][^>]*>"
    r"|<[!?/][^>]*>",
    re.S,
)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

UNSEEN = set("script style title template noscript textarea iframe svg math object".split())
INLINE = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
    "samp small span strike strong sub sup time tt u var wbr br center nobr picture source".split()
)
VOID = set("area base br col embed hr img input link meta source track wbr param".split())
ENDS_PARAGRAPH = set(
    "address article aside blockquote details dialog div dl fieldset figure footer form h1 h2 h3 "
    "h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)
SIBLINGS = {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "option": ("option",),
    "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "body": ("head",),
}
"""Elements that a start tag of this name ends, if one is open."""
LISTS = set("ul ol menu dl table select".split())
CHROME_TAGS = set("nav footer header aside form menu dialog button select fieldset".split())
MAIN_TAGS = {"article", "main"}
PAGE_TAGS = {"html", "body"}
TEXT_TAGS = set("p h1 h2 h3 h4 h5 h6 pre blockquote figcaption td th".split())
LIST_TAGS = set("ul ol li dl dt dd".split())
CHROME_NAMES = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs byline comment comments "
    "consent cookie cookies dialog disqus disclaimer footer form gdpr header login masthead menu "
    "modal nav navbar navigation newsletter notice pager pagination popup promo recommended "
    "related reply replies respond share sharing sidebar signup social sponsor sponsored "
    "subscribe tags toolbar widget".split()
)
MAIN_NAMES = set("article content entry main post story text".split())

EXAMPLES = (
    """<body><header><div>Site name</div></header><nav><ul><li><a>Home</a></li></ul></nav>
    <div><article class="post-content"><h1>Heading</h1><p>First paragraph of the article.</p>
    <aside><p>A long side note that stands beside the article, with words of its own.</p></aside>
    <div class="share"><a>Share</a></div><p>Second paragraph of the article.</p><ul><li>An entry of a
    list in the article.</li><li>Another entry of it.</li></ul>
    <section class="comments"><div class="comment"><p>A reader's long comment, written in whole
    sentences like the article.</p></div><form><p>Leave a reply</p></form></section></article>
    <div class="sidebar"><h2>Latest</h2><ul><li><a>Other</a></li></ul></div></div>
    <footer><p>Imprint</p></footer><div class="cookie notice"><p>We use cookies.</p></div></body>""",
    *["<article>A plain page whose only element holds the whole text, without a menu or a footer.</article>"] * 6,
)
"""Labelled pages that are always counted: kinds of chrome and plain pages a sample may lack."""


class Node:
    __slots__ = ("tag", "parent", "names", "size", "linked", "state")

    def __init__(self, tag: str, parent: int, names: set[str]) -> None:
        self.tag, self.parent, self.names = tag, parent, names
        self.size = self.linked = 0
        self.state = FRAME

    def features(self) -> tuple:
        tag = self.tag
        kind = (
            "chrome" if tag in CHROME_TAGS else "main" if tag in MAIN_TAGS
            else "text" if tag in TEXT_TAGS else "list" if tag in LIST_TAGS
            else "page" if tag in PAGE_TAGS else "box"
        )
        named = (
            "other" if tag in PAGE_TAGS else "chrome" if self.names & CHROME_NAMES
            else "main" if self.names & MAIN_NAMES else "other"
        )
        if not self.size:
            return ("tag", kind), ("name", named)
        size = "short" if self.size < 25 else "medium" if self.size < 120 else "long"
        links = "many" if 3 * self.linked > self.size else "few"
        return ("tag", kind), ("name", named), ("size", size), ("links", links)


def read_page(page: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """Block elements of a page, parents first, and its text blocks with their element.

    Text that stands directly in the page's body, or in no element at all, gets a
    paragraph of its own, since the body frames both the article and its surroundings.
    """
    nodes = [Node("html", -1, set())]
    blocks: list[tuple[int, str]] = []
    open_tags: list[tuple[str, int]] = [("html", 0)]
    run: list[str] = []
    links = linked = 0

    def flush() -> None:
        nonlocal linked
        if run:
            text = " ".join("".join(run).split())
            own = open_tags[-1][1]
            if text:
                if nodes[own].tag in PAGE_TAGS:
                    nodes.append(Node("p", own, set()))
                    own = len(nodes) - 1
                blocks.append((own, text))
                nodes[own].size += len(text)
            nodes[own].linked += linked
            run.clear()
            linked = 0

    def close(names: tuple[str, ...], within: set[str]) -> None:
        for depth in range(len(open_tags) - 1, 0, -1):
            tag = open_tags[depth][0]
            if tag in names:
                if any(t not in INLINE for t, _ in open_tags[depth:]):
                    flush()
                del open_tags[depth:]
                return
            if tag in within:
                return

    at, size = 0, len(page)
    while at < size:
        found = MARKUP.search(page, at)
        text = page[at : found.start() if found else size]
        if text:
            text = html.unescape(text) if "&" in text else text
            run.append(text)
            if links:
                linked += len(text)
        if not found:
            break
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            links = max(0, links - (tag == "a"))
            if tag == "p" or tag not in VOID:
                close((tag,), set() if tag in ENDS_PARAGRAPH else LISTS)
            continue
        if tag in UNSEEN:
            if not found[3].endswith("/"):
                end = re.compile(f"</{re.escape(tag)}[^>]*>", re.I).search(page, at)
                at = end.end() if end else size if tag in ("script", "style") else at
            continue
        if tag in INLINE:
            if tag == "br":
                run.append(" ")
            elif tag not in VOID:
                links += tag == "a"
                open_tags.append((tag, open_tags[-1][1]))
            continue
        if tag in ENDS_PARAGRAPH:
            close(("p",), LISTS | {"td", "th", "button"})
        elif tag in SIBLINGS:
            close(SIBLINGS[tag], LISTS)
        flush()
        if tag in VOID or tag == "html":
            continue
        names = {
            part.lower()
            for m in NAMES.finditer(found[3])
            for part in NAME_PARTS.findall(m[1] or m[2] or m[3] or "")
        } if found[3] else set()
        nodes.append(Node(tag, open_tags[-1][1], names))
        open_tags.append((tag, len(nodes) - 1))
    flush()
    return nodes, blocks


def label(nodes: list[Node]) -> bool:
    """Sets the states of a page whose markup names its one article; False for others."""
    mains = [i for i, n in enumerate(nodes) if n.tag == "article"] or [
        i for i, n in enumerate(nodes) if n.tag == "main"
    ]
    if len(mains) != 1:
        return False
    for i, node in enumerate(nodes):
        above = nodes[node.parent].state if i else FRAME
        chrome = node.tag in CHROME_TAGS or node.names & CHROME_NAMES
        node.state = (
            CONTENT if i == mains[0] else CHROME if chrome or above == CHROME
            else CONTENT if above == CONTENT else CHROME
        )
    at = nodes[mains[0]].parent
    while at >= 0:
        nodes[at].state = FRAME
        at = nodes[at].parent
    return True


class PageModel:
    """State, transition and feature potentials counted over labelled pages."""

    def __init__(self, pages: list[str]) -> None:
        edges = [[0.05] * 3 for _ in range(3)]
        seen: dict[tuple, list[float]] = {}
        totals = [0.0] * 3
        for page in [*EXAMPLES * max(1, len(pages) // 20), *pages]:
            nodes, _ = read_page(page)
            if not label(nodes):
                continue
            # Counted once as it is and once with the article in a plain box.
            for plain in (False, True):
                for node in nodes:
                    if node.parent >= 0:
                        edges[nodes[node.parent].state][node.state] += 1
                    totals[node.state] += 1
                    for feature in node.features():
                        if plain and feature == ("tag", "main"):
                            feature = ("tag", "box")
                        seen.setdefault(feature, [0.5] * 3)[node.state] += 1
        self.edges = [[x / sum(row) for x in row] for row in edges]
        # Text length and links are hints, which can't outweigh the tree.  An element
        # that says it is chrome isn't part of the article, however long its text.
        floor = {"tag": 1e-4, "name": 1e-4, "size": 0.05, "links": 0.05}
        self.features = {
            f: [max(n / (total + 1), floor[f[0]]) for n, total in zip(row, totals, strict=True)]
            for f, row in seen.items()
        }
        for feature in (("tag", "chrome"), ("name", "chrome")):
            self.features[feature][CONTENT] = 1e-30
        self._own: dict[tuple, list[float]] = {}

    def own(self, node: Node) -> list[float]:
        """How well each state explains what the element looks like by itself."""
        found = node.features()
        if found not in self._own:
            rows = [self.features.get(f, [1.0] * 3) for f in found]
            self._own[found] = [math.prod(row[s] for row in rows) for s in range(3)]
        return self._own[found]

    def marginals(self, nodes: list[Node]) -> list[list[float]]:
        """Probability of each state for each element, by sum-product messages."""
        (aa, ab, ac), (ba, bb, bc), (ca, cb, cc) = self.edges
        up = [list(self.own(n)) for n in nodes]
        sent = [None] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):
            x, y, z = up[i]
            total = x + y + z
            x, y, z = x / total, y / total, z / total
            up[i] = [x, y, z]
            m = (aa * x + ab * y + ac * z, ba * x + bb * y + bc * z, ca * x + cb * y + cc * z)
            sent[i] = m
            above = up[nodes[i].parent]
            above[0] *= m[0]
            above[1] *= m[1]
            above[2] *= m[2]
            if above[0] + above[1] + above[2] < 1e-100:
                above[:] = [v * 1e100 for v in above]
        total = sum(up[0])
        out = [[v / total for v in up[0]]]
        for i in range(1, len(nodes)):
            p, m, own = out[nodes[i].parent], sent[i], up[i]
            x, y, z = p[0] / m[0], p[1] / m[1], p[2] / m[2]
            x, y, z = (
                own[0] * (aa * x + ba * y + ca * z),
                own[1] * (ab * x + bb * y + cb * z),
                own[2] * (ac * x + bc * y + cc * z),
            )
            total = x + y + z
            out.append([x / total, y / total, z / total])
        return out

    def main_text(self, page: str) -> str:
        """Article blocks in page order with an empty line between them."""
        nodes, blocks = read_page(page)
        if not blocks:
            return ""
        likely = self.marginals(nodes)
        return "\n\n".join(text for i, text in blocks if likely[i][CONTENT] > 0.5)


def fit_pages(pages: DataFrame, sample: int = 2000) -> PageModel:
    """Counts over about ``sample`` pages whose markup has exactly one article.

    Pages are chosen by a hash of their html, so every run learns from the same.  Those of
    100,000 characters or more are never learned from, to bound what reaches the driver.
    """
    share = sample / max(1, pages.count())
    place = F.pmod(F.xxhash64("html"), F.lit(1_000_003)) / 1_000_003
    rows = (
        pages.where((place < share) & (F.length("html") < 100_000))
        .where(F.col("html").rlike("(?i)<(article|main)[ >]"))
        .select("html").limit(2 * sample).collect()
    )
    return PageModel(sorted(r["html"] for r in rows))


def extract_text(pages: DataFrame, model: PageModel, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of ``pages`` with ``text``, the main text of ``html``.

    Empty for NULL or empty html and for pages without article text.  One row per
    input row.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)
    inner = {f"k{i}": c for i, c in enumerate(keep)}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = shared.value
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                found = [reader.main_text(page) for page in texts(part["page"])]
                yield part[list(inner)].assign(text=found)

    kinds = "".join(f"{k} {pages.schema[c].dataType.simpleString()}, " for k, c in inner.items())
    return (
        pages.select(*(F.col(c).alias(k) for k, c in inner.items()), F.col("html").alias("page"))
        .mapInPandas(run, f"{kinds}text string")
        .withColumnsRenamed(inner)
    )


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every stored page and its length in characters."""
    pages = read_table(spark, tables_dir, "pages")
    found = extract_text(pages, fit_pages(pages), ["page_id", "url"])
    return found.withColumn("n_chars", F.length("text").cast("long"))
