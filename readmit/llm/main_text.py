"""Main text of web pages: boosted trees over DOM nodes, decoded along the tree."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readmit.llm.boosting import BoostedTrees
from readmit.llm.corpus import prepare, read_table

#: Most pages that the trees are trained on, and the longest such page.
SAMPLE, SAMPLE_CHARS = 300, 50_000
#: Elements whose content is never text, then comments, declarations and tags.
MARKUP = re.compile(
    r"<(script|style|noscript|template|textarea|select|svg|iframe|title)\b[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"|<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)"
    # A quote counts alone only if no partner follows. A tag that never ends goes up to the next > or the end of the page.
    r"|<(/?)([a-z][\w:-]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|\"(?![^\"]*\")|'(?![^']*'))*+(?=>)|[^>]*+)(?:>|\Z)", re.S | re.I)
ATTRIBUTE = re.compile(r"\b(class|id|role|data-truth)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rt rp s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end an open one of the same set.
SIBLINGS = {tag: group for group in (frozenset({"li"}), frozenset({"dt", "dd"}), frozenset({"tr"}), frozenset({"td", "th"}), frozenset({"option"}))
            for tag in group}
TAGS = ("article", "main", "section", "div", "body", "head", "nav", "header", "footer", "aside", "form", "button", "p", "h1", "h2", "h3",
        "h4", "h5", "h6", "ul", "ol", "li", "table", "td", "blockquote", "pre", "figure", "figcaption")
MAIN_WORDS = ("content", "article", "post", "entry", "story", "main", "body", "text")
OTHER_WORDS = ("nav", "menu", "header", "footer", "sidebar", "aside", "ad", "ads", "advert", "advertisement", "promo", "sponsored", "banner",
               "cookie", "notice", "consent", "popup", "comment", "comments", "reply", "share", "social", "related", "form", "search", "login",
               "newsletter", "subscribe", "breadcrumb", "widget", "copyright", "alert", "complementary", "navigation", "contentinfo")
OUT, IN, CUT = range(3)


class Node:
    __slots__ = ("tag", "parent", "depth", "words", "truth", "runs", "text", "links", "nodes", "stops", "own", "place", "children")

    def __init__(self, tag: str, parent: int, depth: int, words: frozenset, truth: str | None) -> None:
        self.tag, self.parent, self.depth, self.words, self.truth = tag, parent, depth, words, truth
        self.runs: list[tuple[int, str]] = []
        self.text = self.links = self.stops = self.own = self.place = self.children = 0
        self.nodes = 1


def parse(html: str) -> list[Node]:
    """Block elements in page order, each with the runs of text directly in it.

    Tags inside a run (links, emphasis, line breaks) don't split it. Missing and stray end tags are
    borne with as browsers do.
    """
    nodes, open_ = [Node("", -1, 0, frozenset(), None)], [0]
    run: list[str] = []
    in_link = order = at = 0

    def end_run() -> None:
        nonlocal order
        text = " ".join(unescape("".join(run)).split())
        run.clear()
        if text:
            node = nodes[open_[-1]]
            node.runs.append((order, text))
            node.own += len(text)
            node.stops += sum(text.count(c) for c in ".,;!?")
            order += 1

    def add(text: str) -> None:
        run.append(text)
        if in_link:
            nodes[open_[-1]].links += len(text)

    for m in MARKUP.finditer(html):
        if m.start() > at:
            add(html[at:m.start()])
        at = m.end()
        tag = m[3] and m[3].lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "a":
                in_link = not m[2]
            elif tag == "br":
                run.append(" ")
            continue
        end_run()
        in_link = 0
        if m[2]:
            for k in range(len(open_) - 1, 0, -1):
                if nodes[open_[k]].tag == tag:
                    del open_[k:]
                    break
            continue
        if nodes[open_[-1]].tag == "p" or nodes[open_[-1]].tag in SIBLINGS.get(tag, ()):
            open_.pop()
        if tag in VOID:
            continue
        values = {a[1].lower(): a[2] or a[3] or a[4] or "" for a in ATTRIBUTE.finditer(m[4])} if m[4] else {}
        words = frozenset(re.findall("[a-z]+", " ".join(v for k, v in values.items() if k != "data-truth").lower()))
        parent = nodes[open_[-1]]
        nodes.append(Node(tag, open_[-1], parent.depth + 1, words, values.get("data-truth")))
        nodes[-1].place = parent.children
        parent.children += 1
        open_.append(len(nodes) - 1)
    add(html[at:])
    end_run()
    for node in nodes:
        node.text = node.own
    for node in reversed(nodes[1:]):
        parent = nodes[node.parent]
        for name in ("text", "links", "nodes", "stops"):
            setattr(parent, name, getattr(parent, name) + getattr(node, name))
    return nodes


def features(nodes: list[Node]) -> list[list[float]]:
    """Per node: density of its subtree, place among its siblings, depth, tag and attribute words, and
    the same words on the way from the root."""
    rows, above = [], []
    for node in nodes:
        parent = nodes[max(node.parent, 0)]
        main = sum(w in node.words for w in MAIN_WORDS) + (node.tag in ("article", "main"))
        other = sum(w in node.words for w in OTHER_WORDS) + (node.tag in ("nav", "header", "footer", "aside", "form", "head", "button"))
        over = above[node.parent] if node.parent >= 0 else (0, 0)
        above.append((over[0] + main, over[1] + other))
        rows.append([node.text, node.own, node.text / node.nodes, node.links / (node.text + 1), node.stops / (node.text + 1), node.nodes,
                     node.depth, node.place, parent.children, node.children, node.text / (parent.text + 1), main, other, *over,
                     *(node.tag == t for t in TAGS)])
    return rows


def decode(nodes: list[Node], inside: np.ndarray) -> list[int]:
    """The likeliest state of every node, given its chance to lie in the main text.

    Outside, a child may begin the main text; inside it, a child may be cut out; what is cut out stays
    out as a whole. So no node can contradict those above or below it.
    """
    inside = np.clip(inside, 1e-4, 1 - 1e-4)
    weight = 1 + np.log1p([n.own / 50 for n in nodes])
    best = np.stack([np.log(1 - inside) * weight, np.log(inside) * weight, np.log(1 - inside) * weight], axis=1).tolist()
    for k in range(len(nodes) - 1, 0, -1):
        out, in_, cut = best[k]
        up = best[nodes[k].parent]
        up[OUT] += max(out, in_)
        up[IN] += max(in_, cut)
        up[CUT] += cut
    states = [OUT if best[0][OUT] >= best[0][IN] else IN]
    for k in range(1, len(nodes)):
        above, (out, in_, cut) = states[nodes[k].parent], best[k]
        states.append(CUT if above == CUT or above == IN and cut > in_ else IN if above == IN or in_ > out else OUT)
    return states


def _teaching_pages(pages: list[str], rng: np.random.Generator) -> Iterator[str]:
    """Pages whose own markup tells the main text, with marks for the truth, and variants of them.

    In the variants plain elements with telling attributes, or with none, replace the semantic ones, and
    boilerplate of other kinds is added around and inside the article.
    """
    texts = [t for p in pages for t in re.findall(r"<p>([^<]{20,400})", p)[:5]] or ["Text of a paragraph, for want of others."]
    pick = lambda options: options[rng.integers(len(options))]

    def extra() -> str:
        body = "".join(pick(("<p>{}</p>", "<div>{}</div>", "<ul><li><a href='#'>{}</a></li></ul>")).format(pick(texts)) for _ in range(rng.integers(1, 4)))
        tag = pick(("div", "div", "section", "aside", "form"))
        return f'<{tag} data-truth="0" class="{pick(OTHER_WORDS)}">{body}</{tag}>'

    for page in pages:
        if not re.search(r"<(article|main)\b", page, re.I):
            continue
        marked = re.sub(r"<(article|main)\b", r'<\1 data-truth="1"', page, flags=re.I)
        marked = re.sub(r"<(nav|header|footer|aside|form)\b", r'<\1 data-truth="0"', marked, flags=re.I)
        yield marked
        for _ in range(2):
            name = pick(('class="{}"', 'id="{}"')).format(pick(MAIN_WORDS) + pick(("", "-wrap", "-inner")))
            changed = re.sub(r"<(article|main)( data-truth=\"1\")", rf"<div\2 {name if rng.random() < 0.7 else ''}", marked, flags=re.I)
            changed = re.sub(r"</(article|main)>", (extra() if rng.random() < 0.4 else "") + "</div>" + (extra() if rng.random() < 0.7 else ""), changed, flags=re.I)
            heading = pick(("h1", "h2", "h3"))
            changed = re.sub(r"<(/?)h1\b", rf"<\1{heading}", changed, flags=re.I)
            for tag in ("nav", "header", "footer", "aside"):
                if rng.random() < 0.5:
                    changed = re.sub(rf"<{tag}( data-truth=\"0\")", rf'<div\1 class="{tag}"', changed).replace(f"</{tag}>", "</div>")
            yield re.sub(r"(<body[^>]*>)", lambda m: m[0] + (extra() if rng.random() < 0.5 else ""), changed)


def fit_extractor(pages: DataFrame, sample: int = SAMPLE) -> BoostedTrees:
    """Train on at most ``sample`` pages that mark their article themselves.

    The pages with the smallest hashes are taken: hashes are ranked first, and only the chosen pages are
    fetched. Without any, a built-in page teaches what markup means.
    """
    fit = (pages.select("html").where(F.col("html").rlike("(?i)<(article|main)\\b") & (F.length("html") <= SAMPLE_CHARS))
           .withColumn("hash", F.xxhash64("html")))
    hashes = [r["hash"] for r in fit.select("hash").distinct().orderBy("hash").limit(sample).collect()]
    fetched = fit.where(F.col("hash").isin(hashes)).dropDuplicates(["hash"]).collect() if hashes else []
    chosen = [r["html"] for r in sorted(fetched, key=lambda r: r["hash"])]
    sentence = "<p>A sentence of the article, long enough to read. Another one follows it.</p>"
    chosen = chosen or [f"<body><nav><ul><li><a>Menu</a></li></ul></nav><article><h1>Title</h1>{sentence * k}</article><footer>Imprint</footer></body>"
                        for k in range(1, 30)]
    rows, truth = [], []
    for page in _teaching_pages(chosen, np.random.default_rng(2)):
        nodes, marks = parse(page), []
        for node in nodes:
            above = marks[node.parent] if node.parent >= 0 else 0
            marks.append(above if node.truth is None else int(node.truth))
        rows += features(nodes)
        truth += marks
    return BoostedTrees().fit(np.array(rows, float), np.array(truth, float))


def extract(pages: list[str], trees: BoostedTrees) -> list[str]:
    """Main text of each page: its blocks in page order with an empty line between them."""
    parsed = [parse(p) for p in pages]
    if not parsed:
        return []
    inside, at, out = trees.predict(np.array([row for nodes in parsed for row in features(nodes)], float)), 0, []
    for nodes in parsed:
        states = decode(nodes, inside[at:at + len(nodes)])
        at += len(nodes)
        out.append("\n\n".join(text for _, text in sorted(run for node, s in zip(nodes, states) if s == IN for run in node.runs)))
    return out


def main_text(pages: DataFrame, trees: BoostedTrees) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page. NULL and empty pages, and pages without main text, give an empty text."""
    shared = pages.sparkSession.sparkContext.broadcast(trees)

    def extracted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.iloc[at:at + 200]
                yield pd.DataFrame({"page_id": part["page_id"], "url": part["url"], "text": extract(part["html"].tolist(), shared.value)})

    return (pages.select(F.col("page_id").cast("string"), "url", F.coalesce("html", F.lit("")).alias("html"))
            .mapInPandas(extracted, "page_id string, url string, text string").withColumn("page_id", F.col("page_id").cast("bigint")))


def extract_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all pages with its length in code points."""
    prepare(spark)
    pages = read_table(spark, folder, "pages")
    return main_text(pages, fit_extractor(pages)).withColumn("n_chars", F.length("text").cast("bigint"))
