"""Main text of web pages, by boosted trees over the features of DOM nodes.

A node is accepted if its subtree holds main text.  Pages are decoded from the
top: nothing under a rejected node is read, so no choice contradicts one above
it.  The trees are fitted when a job starts, on pages laid out from the
vocabulary below, of which it is known which parts are the article.

Null and empty pages give an empty text.  Blocks are joined in page order.  Each
row is read on its own, so repeated rows give repeated results; other columns
are ignored.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time u var wbr".split())
CONTENT = ["article", "main", "section", "div", "div content", "div post", "div post-body", "div entry", "section story", "div text", "div main", "td content"]
OTHER = ["nav", "header", "footer", "aside", "form", "script", "style", "noscript", "template", "svg", "iframe", "dialog", "menu", "button", "select", "textarea",
         *(f"{tag} {name}" for tag in ("div", "section", "ul", "p", "span") for name in (
             "ad", "ads", "advert", "advertisement", "sponsored", "banner", "sidebar", "menu", "nav", "navigation", "breadcrumb", "cookie-notice", "notice",
             "consent", "comments", "comment", "replies", "footer", "header", "newsletter", "subscribe", "related", "share", "social", "promo", "popup", "login"))]
# What may stand between the blocks of an article without being part of it.
INSERTED = [x for x in OTHER if not re.search("nav|menu|header|footer|breadcrumb", x)]
TOKENS = sorted({w for x in CONTENT + OTHER for w in re.split("[ -]", x)}
                | set("a b blockquote body code em figcaption figure h1 h2 h3 head html i li ol page pre site strong table title tr wrapper".split()))


# Tokens that name foreign parts only, and elements that end an open paragraph.
FOREIGN = {w for x in OTHER for w in re.split("[ -]", x)} - {w for x in CONTENT for w in re.split("[ -]", x)} - {"p", "ul", "span"}
BLOCKS = set("address article aside blockquote dl div fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
# Measured features of a node; the others say which tokens it has.
MEASURES = 8
TOGETHER = 500_000


class Node:
    def __init__(self, tag: str, tokens: set[str], parent: Node | None):
        self.tag, self.tokens, self.parent, self.parts = tag, tokens, parent, []
        self.depth = parent.depth + 1 if parent else 0
        self.size = self.linked = self.nodes = self.free = self.free_linked = 0


class Tree(HTMLParser):
    """Nodes of a page, in order; unclosed elements end with their parent, paragraphs and items at the next one."""

    def __init__(self, page: str):
        super().__init__(convert_charrefs=True)
        self.open = [Node("", set(), None)]
        self.nodes = self.open[:]
        self.feed(page)
        self.close()
        for node in reversed(self.nodes):
            own = sum(len(x) for x in node.parts if isinstance(x, str) and not x.isspace())
            node.size, node.free = node.size + own, node.free + own
            if node.tag == "a":
                node.linked, node.free_linked = node.size, node.free
            if node.parent:
                node.parent.size, node.parent.linked = node.parent.size + node.size, node.parent.linked + node.linked
                node.parent.nodes += node.nodes + 1
                if not node.tokens & FOREIGN:
                    node.parent.free, node.parent.free_linked = node.parent.free + node.free, node.parent.free_linked + node.free_linked

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self.handle_endtag("p", BLOCKS | {"td", "li", "body"})
        elif tag in ("li", "tr", "td", "option"):
            self.handle_endtag(tag, {"ul", "ol", "table", "div", "article", "section", "body"})
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        node = Node(tag, {tag, *re.split(r"[^a-z]+", names.lower())}, self.open[-1])
        self.open[-1].parts.append(node)
        self.nodes.append(node)
        if tag not in VOID:
            self.open.append(node)

    def handle_endtag(self, tag, within=frozenset()):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return
            if self.open[i].tag in within:
                return

    def handle_data(self, data):
        self.open[-1].parts.append(data)


def features(nodes: list[Node]) -> np.ndarray:
    rows = []
    for n in nodes:
        up = n.parent or n
        rows.append([min(n.depth, 12), np.log1p(n.size), n.linked / max(n.size, 1), np.log1p(n.size / (n.nodes + 1)),
                     n.size / max(up.size, 1), np.log1p(len(up.parts)), np.log1p(n.free), n.free_linked / max(n.free, 1), *(t in n.tokens for t in TOKENS)])
    return np.array(rows, float)


def grow(low: np.ndarray, cuts: list[tuple[int, float]], sums: np.ndarray, depth: int):
    """One regression tree: (feature, threshold, left, right), or a leaf's value.

    ``low`` tells for each row and cut whether the row lies below it; ``sums`` holds
    slope, curvature and presence of each row, all 0 for rows in other branches.
    """
    total, weight, rows = sums.sum(1, dtype=float)
    if not depth or rows < 2:
        return float(total / (weight + 1))
    g, h, n = (sums @ low).astype(float)
    gain = g * g / (h + 1) + (total - g) ** 2 / (weight - h + 1) - total * total / (weight + 1)
    best = np.where((n > 0) & (n < rows), gain, 0).argmax()
    if not 0 < n[best] < rows:
        return float(total / (weight + 1))
    return *cuts[best], grow(low, cuts, sums * low[:, best], depth - 1), grow(low, cuts, sums * (1 - low[:, best]), depth - 1)


def value(tree, x: np.ndarray) -> np.ndarray:
    if not isinstance(tree, tuple):
        return np.full(len(x), tree)
    f, cut, low, high = tree
    return np.where(x[:, f] <= cut, value(low, x), value(high, x))


def element(kind: str, inner: str) -> str:
    tag, _, name = kind.partition(" ")
    return f'<{tag} class="{name}">{inner}</{tag}>' if name else f"<{tag}>{inner}</{tag}>"


def words(word: str, n: int) -> str:
    return " ".join([word] * n)


def sample_block(rng: random.Random, word: str) -> str:
    """A paragraph, heading, list, table or figure of one repeated word."""
    text = lambda: words(word, rng.choice([1, 2, 5, 20, 80]))
    form = rng.choice(["<p>{}</p>"] * 6 + ["<p>{}", "<h1>{}</h1>", "<h2>{}</h2>", "<h3>{}</h3>", "<ul><li>{}</li><li>{}</li></ul>", "<ol><li>{}</ol>",
                      "<blockquote><p>{}</p></blockquote>", "<pre><code>{}</code></pre>", "<table><tr><td>{}<td>{}</table>", "<div>{}</div>", "<div><p>{}</p></div>",
                      "<figure><img><figcaption>{}</figcaption></figure>", "<p>{} <a>{}</a> {}</p>", "<p><b>{}</b> <i>{}</i></p>",
                      "<p><strong>{}</strong> <em>{}</em><br>{}</p>", "<p><span>{}</span> {}</p>", "<p><a>{}</a></p>"])
    return re.sub("{}", lambda _: text(), form)


def sample_links(rng: random.Random) -> str:
    links = [f"<a>{words('not', rng.choice([1, 1, 2, 6]))}</a>" for _ in range(rng.choice([2, 4, 10]))]
    return rng.choice(["<ul>" + "".join(f"<li>{a}</li>" for a in links) + "</ul>", "".join(links), " | ".join(links)])


def sample_other(rng: random.Random, kinds: list[str]) -> str:
    """A part that does not belong to the article; its class may name the part of the page that it stands in."""
    plain = rng.random() < 0.4
    kind = rng.choice([k for k in kinds if (" " not in k) == plain])
    if " " in kind and rng.random() < 0.3:
        kind = kind.replace(" ", rng.choice([" post-", " article-", " site-", " page-", " main-", " content "]))
    if kind.startswith(("span", "p ", "script", "style", "button", "select", "textarea")):
        return element(kind, words("not", rng.choice([1, 5, 30])))
    return element(kind, "".join(sample_links(rng) if rng.random() < 0.4 else sample_block(rng, "not") for _ in range(rng.choice([1, 2, 6]))))


def sample_page(rng: random.Random) -> str:
    """A page laid out for fitting; the words of its article are ``yes``, all others ``not``.

    Articles of any length stand in named or plain elements or directly in the
    page, with foreign parts between their blocks; menus may have no name at all.
    """
    blocks = [sample_block(rng, "yes") for _ in range(rng.choice([1, 2, 6, 12]))]
    for _ in range(rng.choice([0, 0, 1, 3])):
        blocks.insert(rng.randrange(len(blocks) + 1), sample_other(rng, INSERTED))
    if rng.random() < 0.3:
        blocks[0] = blocks[0].replace("yes</p>", "yes " + element("span " + rng.choice(["ad", "advert", "share", "promo"]), words("not", rng.choice([1, 5, 30]))) + "</p>")
    inside = "".join(blocks)
    if rng.random() < 0.85:
        inside = element(rng.choice(CONTENT), inside)
    sides = [sample_other(rng, OTHER) for _ in range(rng.choice([1, 3, 8]))]
    if rng.random() < 0.3:
        sides.append(element(rng.choice(["div", "div top", "section"]), sample_links(rng)))
    rng.shuffle(sides)
    cut = rng.randrange(len(sides) + 1)
    page = "".join(sides[:cut]) + inside + "".join(sides[cut:])
    for _ in range(rng.choice([0, 0, 1, 2])):
        page = element(rng.choice(["div", "div wrapper", "div page", "div site", "div row"]), page)
    head = "<title>not not</title><style>not</style><script>not</script>"
    named = rng.choice(["body", "body", "body", "body post has-sidebar", "body page with-header"])
    return rng.choice([page, head + page, element(named, page), f"<html><head>{head}</head>{element(named, page)}</html>"])


def fit(pages: int = 1200, rounds: int = 80) -> list:
    rng, nodes, rows = random.Random(11), [], []
    for _ in range(pages):
        own = Tree(sample_page(rng)).nodes
        rows.append(features(own))
        nodes += own
    holds = {}
    for n in reversed(nodes):
        holds[id(n)] = any("yes" in p if isinstance(p, str) else holds[id(p)] for p in n.parts)
    x, y = np.concatenate(rows), np.array([holds[id(n)] for n in nodes], float)
    # As in decoding, only nodes under an accepted parent are judged; those without text say nothing.
    used = np.array([n.size > 0 and (n.parent is None or holds[id(n.parent)]) for n in nodes])
    x, y, score, trees = x[used], y[used], np.zeros(used.sum()), []
    cuts = [(f, float(c)) for f in range(MEASURES) for c in np.unique(np.quantile(x[:, f], np.linspace(0.04, 0.96, 12)))]
    cuts += [(f, 0.5) for f in range(MEASURES, x.shape[1])]
    low = (x[:, [f for f, _ in cuts]] <= [c for _, c in cuts]).astype(np.float32)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-score))
        trees.append(grow(low, cuts, np.stack([y - p, p * (1 - p), np.ones(len(y))]).astype(np.float32), 4))
        score += 0.5 * value(trees[-1], x)
    return trees


def main_texts(pages: list[str], trees: list) -> Iterator[str]:
    """Main text of each page; the nodes of about ``TOGETHER`` characters of pages are judged at once."""
    start = size = 0
    for i, page in enumerate(pages):
        size += len(page)
        if size >= TOGETHER or i == len(pages) - 1:
            found = [Tree(p).nodes for p in pages[start:i + 1]]
            x = np.concatenate([features(nodes) for nodes in found])
            good = sum(value(t, x) for t in trees) > 0
            for nodes, own in zip(found, np.split(good, np.cumsum([len(nodes) for nodes in found])[:-1])):
                yield decoded(nodes, own)
            start, size = i + 1, 0


def main_text(page: str, trees: list) -> str:
    return next(main_texts([page], trees))


def decoded(nodes: list[Node], good: np.ndarray) -> str:
    """Text of the nodes accepted together with all nodes above them."""
    accepted = dict(zip(map(id, nodes), good))
    blocks, todo = [""], [nodes[0]]
    while todo:
        item = todo.pop()
        if isinstance(item, str):
            blocks[-1] += item
        elif item is None:
            blocks.append("")
        elif item.tag == "br":
            blocks[-1] += " "
        elif item.parent is None or item.tag in ("html", "body") or accepted[id(item)]:
            edge = [] if item.tag in INLINE else [None]
            todo += edge + item.parts[::-1] + edge
    return "\n".join(t for t in (" ".join(b.split()) for b in blocks) if t)


def extract(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every page."""
    trees = fit()

    def tasks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            b["text"] = list(main_texts([h or "" for h in b.html], trees))
            b["n_chars"] = [len(t) for t in b.text]
            yield b[["page_id", "url", "text", "n_chars"]]

    return pages.select("page_id", "url", "html").mapInPandas(tasks, "page_id long, url string, text string, n_chars long")
