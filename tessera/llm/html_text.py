"""Main text of web pages, by a graphical model over the tree of page elements.

Each block element is a node that is either main content or not. Its tag, the
words in its class and id, its amount of text and its share of link text speak
for one or the other; a parent and its child tend to agree, with weights of
their own. Sum-product messages, once up and once down the tree, give each
node's exact probability of being content. A block of text is kept if its
element is more likely content than not.

The weights are trained by maximum likelihood on labelled pages, in which the
attribute ``data-main`` marks content. Most pages name the element that holds their
article. Weights trained on pages that don't, where it stands in plain ``div``s or
in the body itself, judge those in which the first ones find next to nothing.
The model is a small table that goes to every task; pages are judged one by one,
without a shuffle.

Rows: a null or empty page, or one without content, has an empty text. Broken
markup is read as browsers do: unclosed elements end with their parent or the
next block. Repeated rows get equal results, and all other columns stay.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import blocks

#: Elements that run on within a block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr "
    "math semantics annotation annotation-xml maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded "
    "mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none".split()
)
#: Elements without text of the page.
SKIPPED = frozenset("script style noscript template svg iframe object select textarea canvas audio video title".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a new one of the same group ends, up to the element that holds the group.
SIBLINGS = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"),
            "td": ("td th", "tr table"), "th": ("td th", "tr table")}

#: Share of a page's text outside links; an article is expected to have more.
NEXT_TO_NOTHING = 0.1

Weights = tuple[dict[str, float], np.ndarray]


class Page(HTMLParser):
    """The block elements of a page: their parents, features and texts."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.depth, self.tag, self.names, self.main = [-1], [0], ["html"], [set()], [False]
        self.size, self.linked = [0], [0]
        self.texts: list[tuple[int, list[str]]] = []
        self.open, self.link, self.fresh = [0], False, True
        self.skipped: list[str] = []  # the element without text that is open, and those open within it
        self.opened = Counter()
        self.feed(html)
        self.close()

    def _end(self, k: int) -> None:
        self.opened.subtract(self.tag[node] for node in self.open[k:])
        del self.open[k:]
        self.link, self.fresh = False, True

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.skipped:
            if tag not in EMPTY:
                self.skipped.append(tag)
            return
        if tag in SKIPPED:
            self.skipped = [tag]
        elif tag == "a":
            self.link = True
        elif tag == "br":
            self.handle_data(" ")
        if tag == "body" and "data-main" in dict(attrs):
            self.main[0] = True
        if tag in INLINE or tag in SKIPPED or tag in ("html", "body"):
            return
        ends, within = SIBLINGS.get(tag, ("", ""))
        for k in range(len(self.open) - 1, 0, -1):
            name = self.tag[self.open[k]]
            if name == "p" or name in ends.split():
                self._end(k)
            elif not ends or name in within.split():
                break
        self.link, self.fresh = False, True
        if tag in EMPTY:
            return
        given = dict(attrs)
        words = re.findall(r"[A-Z]?[a-z]+", f"{given.get('class') or ''} {given.get('id') or ''} {given.get('role') or ''}")
        self.parent.append(self.open[-1])
        self.depth.append(len(self.open))
        self.tag.append(tag)
        self.names.append({w.lower() for w in words})
        self.main.append("data-main" in given or (self.main[self.open[-1]] and "data-rest" not in given))
        self.size.append(0)
        self.linked.append(0)
        self.open.append(len(self.tag) - 1)
        self.opened[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in self.skipped:
            while self.skipped.pop() != tag:
                pass
            return
        if self.skipped and not self.opened[tag]:
            return
        self.skipped = []  # one left open ends with the element that holds it
        if tag == "a":
            self.link = False
        elif self.opened[tag]:
            for k in range(len(self.open) - 1, 0, -1):
                if self.tag[self.open[k]] == tag:
                    self._end(k)
                    break

    def handle_data(self, data: str) -> None:
        if self.skipped:
            return
        node, size = self.open[-1], len(data.strip())
        self.size[node] += size
        self.linked[node] += size * self.link
        if self.fresh:
            self.texts.append((node, []))
            self.fresh = False
        self.texts[-1][1].append(data)

    def features(self) -> Iterator[list[str]]:
        """For each element: its tag, its names, and how much text and link text stands in it."""
        size, linked = list(self.size), list(self.linked)
        for k in range(len(size) - 1, 0, -1):
            size[self.parent[k]] += size[k]
            linked[self.parent[k]] += linked[k]
        for k, tag in enumerate(self.tag):
            share = 0 if not linked[k] else 1 + int(2.99 * linked[k] / size[k])
            yield [f"tag {tag}", f"text {min(len(str(self.size[k])), 4)}", f"links {share}", *(f"name {n}" for n in self.names[k])]


def messages(own: np.ndarray, parent: np.ndarray, depth: np.ndarray, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum-product over a forest: each node's log belief, and the log belief of each node with its parent.

    ``own`` has a node's log potentials for its two labels, ``pair`` those of a
    parent's label (first) with its child's. Roots have depth 0.
    """
    up, sent = own.copy(), np.zeros_like(own)
    levels = [np.flatnonzero(depth == d) for d in range(depth.max(initial=0) + 1)]
    for level in reversed(levels[1:]):
        sent[level] = np.logaddexp(pair[:, 0] + up[level, :1], pair[:, 1] + up[level, 1:])
        np.add.at(up, parent[level], sent[level])
    belief, both = up.copy(), np.zeros((len(own), 2, 2))
    for level in levels[1:]:
        rest = belief[parent[level]] - sent[level]
        both[level] = rest[:, :, None] + pair + up[level][:, None, :]
        belief[level] = np.logaddexp(both[level, 0], both[level, 1])
    return belief, both


def _forest(pages: list[Page]) -> tuple[np.ndarray, np.ndarray]:
    at = np.cumsum([0, *(len(p.tag) for p in pages)])
    parent = np.concatenate([np.array(p.parent) + k for p, k in zip(pages, at)])
    return parent, np.concatenate([p.depth for p in pages])


def train(labelled: list[str], steps: int = 300, rate: float = 0.1, keep: float = 0.0003) -> Weights:
    """Weights of the features and of parent with child that make the labels of ``labelled`` pages likeliest.

    ``keep`` pulls weights towards zero, so that features seen once decide little.
    """
    pages = [Page(html) for html in labelled]
    parent, depth = _forest(pages)
    names: dict[str, int] = {}
    node, feature = [], []
    for k, found in enumerate(f for page in pages for f in page.features()):
        for name in found:
            node.append(k)
            feature.append(names.setdefault(name, len(names)))
    node, feature = np.array(node), np.array(feature)
    label = np.concatenate([p.main for p in pages]).astype(int)
    child = depth > 0
    seen = np.zeros((2, 2))
    np.add.at(seen, (label[parent[child]], label[child]), 1)
    weights, size = np.zeros(len(names) + 4), np.zeros(len(names) + 4)
    for _ in range(steps):  # gradient ascent with steps scaled by past gradients
        own = np.zeros((len(label), 2))
        own[:, 1] = np.bincount(node, weights[feature], len(label))
        belief, both = messages(own, parent, depth, weights[-4:].reshape(2, 2))
        chance = 1 / (1 + np.exp(np.clip(belief[:, 0] - belief[:, 1], -500, 500)))
        joint = np.exp(both[child] - np.logaddexp.reduce(both[child].reshape(-1, 4), 1)[:, None, None])
        slope = np.concatenate((np.bincount(feature, (label - chance)[node], len(names)), (seen - joint.sum(0)).ravel()))
        slope = slope / len(pages) - keep * weights
        size = 0.9 * size + 0.1 * slope**2
        weights += rate * slope / np.sqrt(size + 1e-8)
    return {name: float(weights[k]) for name, k in names.items()}, weights[-4:].reshape(2, 2)


def main_texts(html: list[str | None], *models: Weights) -> list[str]:
    """The main text of each page: its content blocks in order, with an empty line between them.

    Each of ``models`` after the first judges the pages in which those before it found
    less than ``NEXT_TO_NOTHING`` of the text outside links.
    """
    pages = [Page(x or "") for x in html]
    texts, left = [""] * len(pages), list(range(len(pages)))
    for weights in models:
        for k, text in zip(left, _content([pages[k] for k in left], weights) if left else []):
            texts[k] = max(texts[k], text, key=len)
        left = [k for k in left if len(texts[k]) < NEXT_TO_NOTHING * (sum(pages[k].size) - sum(pages[k].linked))]
    return texts


def _content(pages: list[Page], weights: Weights) -> list[str]:
    parent, depth = _forest(pages)
    own = np.zeros((len(parent), 2))
    own[:, 1] = [sum(weights[0].get(n, 0.0) for n in names) for page in pages for names in page.features()]
    belief, _ = messages(own, parent, depth, weights[1])
    content, at, texts = belief[:, 1] > belief[:, 0], 0, []
    for page in pages:
        found = (" ".join("".join(parts).split()) for node, parts in page.texts if content[at + node])
        texts.append("\n\n".join(filter(None, found)))
        at += len(page.tag)
    return texts


#: What surrounds the content of pages, as tag and class, and what holds it.
AROUND = (
    "nav header footer aside form nav.menu div.menu ul.menu div.nav div.navbar div.navigation div.header div.footer div.sidebar "
    "aside.sidebar div.widget div.ad div.ads div.advert div.advertisement div.banner div.sponsored div.promo div.cookie-notice "
    "div.notice div.alert div.popup div.consent div.comments section.comments div.comment ol.comment-list div.discussion "
    "div.replies div.related div.share div.social ul.breadcrumbs div.breadcrumb div.newsletter div.subscribe div.login "
    "div.search form.search div.copyright div.pagination div.tags"
).split()
HOLDERS = (
    "article article.post main div.article div.content div.post div.entry-content div.story section.article-body div.main "
    "div.text td.body div.post-content"
).split()


#: Elements that hold content without saying so; ``body`` stands for none at all.
PLAIN_HOLDERS = "div div div div.container div.row div.wrapper div.col-md-8 div.col-lg-9 div.inner td center body body body".split()


def labelled_pages(n: int = 400, seed: int = 5, plain: bool = False) -> list[str]:
    """Training pages made from common page layouts, with content marked; if ``plain``, no tag or name tells what holds it."""
    rng = random.Random(seed)
    words = lambda low, high: " ".join("x" * rng.randint(2, 9) for _ in range(rng.randint(low, high)))

    def element(name: str, body: str, mark: str = "") -> str:
        tag, _, names = name.partition(".")
        return f"<{tag}{f' class=\"{names}\"' if names else ''}{mark}>{body}</{tag}>"

    def around(mark: str = "") -> str:
        name = rng.choice(AROUND)
        links = "".join(element("li", f'<a href="/">{words(1, 4)}</a>') for _ in range(rng.randint(2, 9)))
        text = "".join(element("p", words(3, 40)) for _ in range(rng.randint(1, 3)))
        kinds = [element("ul", links), links, words(2, 20), text, text, element("div", text)]
        kinds += [element("h3", words(1, 4)) + element("ul", links)] * 2
        return element(name, rng.choice(kinds), mark)

    def block() -> str:
        items = "".join(element("li", words(2, 25)) for _ in range(rng.randint(2, 6)))
        links = "".join(element("li", f'<a href="/">{words(2, 12)}</a>') for _ in range(rng.randint(2, 6)))
        rows = "".join(element("tr", element("td", words(1, 4)) * 3) for _ in range(3))
        kinds = [element("p", words(1, rng.choice((10, 60, 120, 600))))] * 12 + [
            element("h2", words(1, 8)), element("ul", items), element("ol", items), element("blockquote", element("p", words(5, 60))),
            element("pre", words(5, 40)), element("table", rows), element("figure", element("figcaption", words(2, 12))),
            element("div", element("p", words(5, 80))), element("p", f'{words(3, 30)} <a href="/">{words(1, 5)}</a> {words(3, 30)}'),
            element("section", element("h3", words(1, 6)) + element("p", words(5, 80))), *[element("ul", links)] * (not plain),
        ]
        return rng.choice(kinds)

    pages = []
    for _ in range(n):
        title = rng.choice([element("h1", words(2, 12)), element("header", element("h1", words(2, 12))), ""])
        inner = [block() for _ in range(rng.randint(1, 14))]
        for _ in range(rng.choice([0, 0, 1, 2])):
            inner.insert(rng.randint(0, len(inner)), around(" data-rest"))
        if plain:
            holder, rest = rng.choice(PLAIN_HOLDERS), " data-rest"
            head, foot = ("".join(around(rest) for _ in range(rng.randint(1, 4))) for _ in range(2))
            if holder == "body":
                bare = "<br><br>".join(words(20, 200) for _ in range(rng.choice((0, 0, 0, 3))))
                pages.append(f"<html><body data-main>{head}{title}{bare}{''.join(inner)}{foot}</body></html>")
                continue
            held = element(holder, title + "".join(inner), " data-main")
            if rng.random() < 0.6:  # a column beside it
                beside = element(rng.choice(PLAIN_HOLDERS[:-3]), "".join(around() for _ in range(rng.randint(1, 3))))
                held = rng.choice([held + beside, beside + held])
            for _ in range(rng.randint(0, 2)):
                held = element(rng.choice(("div", "div.row", "div.container")), held)
            pages.append(f"<html><body>{head}{held}{foot}</body></html>")
            continue
        parts = [around() for _ in range(rng.randint(1, 4))]
        parts += [element(rng.choice(HOLDERS), title + "".join(inner), " data-main"), *(around() for _ in range(rng.randint(1, 4)))]
        body = "".join(parts)
        pages.append(f"<html><body>{rng.choice([body, body, element('div.wrapper', body), element('div.page', body)])}</body></html>")
    return pages


def _extract(models: tuple[Weights, ...], html: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, html, 2 << 20):
            texts = main_texts(batch[html].to_pylist(), *models)
            kept = batch.drop_columns([html])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                [*kept.schema.names, "text", "n_chars"],
            )

    return run


def extract_text(pages: DataFrame, *models: Weights, html: str = "html") -> DataFrame:
    """``pages`` with ``text`` and ``n_chars`` (its code points) in place of ``html`` and of columns of these names.

    ``models`` are used as in ``main_texts``.
    """
    kept = pages.select(*[F.col(f"`{c}`") for c in pages.columns if c not in {"text", "n_chars"} - {html}])
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != html]
    return kept.mapInArrow(_extract(models, html), ", ".join([*fields, "text string", "n_chars long"]))
