"""The main text of web pages, by a graphical model over the page's tree.

Every element that holds text or such elements is a node, either content or
not. A node's own look (tag, words in its class and id, share of link text,
length, how much of the page's prose stands directly in it) speaks for one of the
two, and so does its parent's state: content mostly lies within content. Messages passed from the leaves to the root and
back (the sum-product algorithm) give each node's probability given the whole
page. The weights are learned from labelled pages.
"""

from __future__ import annotations

import collections
import functools
import math
import random
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements whose text isn't shown.
HIDDEN = {"head", "title", "script", "style", "noscript", "template", "svg", "iframe", "select", "textarea"}
IN_HEAD = {"title", "script", "style", "noscript", "template", "base", "link", "meta"}
VOID = {"area", "base", "br", "col", "embed", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
    "mark", "q", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
}
# An open element of these kinds ends where one of its followers starts.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}

# Elements whose text is prose of the element around them.
PROSE = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "ul", "ol", "dl", "figure"}

# Elements whose tag says that they are something apart from what is around them.
APART = {"address", "article", "aside", "dialog", "footer", "form", "header", "main", "menu", "nav"}

# Words in the class or id of elements, for the pages to learn from.
CONTENT_NAMES = "article body content copy entry main page post prose story text".split()
OTHER_NAMES = """
    ad ads advert advertisement alert aside author banner bottom breadcrumb breadcrumbs comment comments consent cookie cookies
    copyright discussion disqus feedback follow footer form gdpr header legal links login masthead menu modal nav navbar
    navigation newsletter notice notification overlay pager pagination popup privacy promo recommended related replies reply
    respond search share sharing sidebar signup skip social sponsor sponsored subscribe tags toolbar topbar widget
""".split()


@dataclass
class Node:
    tag: str
    parent: int
    names: str = ""
    label: int | None = None
    chars: int = 0
    link_chars: int = 0
    telling: bool = False


class Page(HTMLParser):
    """A page's nodes, parents first, and its blocks of text: (node, text)."""

    def __init__(self, html: str | None) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes, self.blocks = [Node("html", -1, label=0)], []
        self._open, self._text = [0], []
        self._open_tags: collections.Counter[str] = collections.Counter()
        self._hidden, self._depth, self._in_link = "", 0, False
        self.feed(html or "")
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.blocks.append((self._open[-1], text))
        self._text.clear()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._hidden == "head" and tag not in IN_HEAD:
            self._hidden = ""
        if self._hidden:
            self._depth += tag == self._hidden
            return
        if tag in HIDDEN:
            self._hidden, self._depth = tag, 1
            return
        if tag == "br":
            self._text.append(" ")
        if tag in INLINE or tag in VOID:
            self._in_link = self._in_link or tag == "a"
            return
        self._end_block()
        self._in_link = False
        named = dict(attrs)
        names = " ".join(named.get(k) or "" for k in ("class", "id", "role"))
        label = named.get("data-content")
        label = int(label) if label in ("0", "1") else None
        if tag in ("html", "body", "hr"):
            if tag == "body" and label is not None:
                self.nodes[0].label = label
            return
        while (top := self.nodes[self._open[-1]].tag) == "p" or tag in ENDED_BY.get(top, ()):
            self._open_tags[top] -= 1
            self._open.pop()
        self.nodes.append(Node(tag, self._open[-1], names, label))
        self._open.append(len(self.nodes) - 1)
        self._open_tags[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HIDDEN:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self._hidden:
            self._depth -= tag == self._hidden
            if not self._depth:
                self._hidden = ""
            return
        if tag == "a":
            self._in_link = False
        if tag in INLINE or tag in VOID or tag in ("html", "body"):
            return
        self._end_block()
        while self._open_tags[tag]:
            ended = self.nodes[self._open.pop()].tag
            self._open_tags[ended] -= 1
            if ended == tag:
                break

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Declarations such as ``<![if IE]>`` are comments up to the next ">"."""
        return self.rawdata.find(">", i) + 1 or -1

    def handle_data(self, data: str) -> None:
        if not self._hidden:
            self._text.append(data)
            node, size = self.nodes[self._open[-1]], len(data) - data.count(" ")
            node.chars += size
            node.link_chars += size * self._in_link


def _features(page: Page) -> list[list[str]]:
    """What each node looks like; lengths and links count all within it. Marks
    nodes as telling whose tag, names or links say what they are."""
    chars, links = [x.chars for x in page.nodes], [x.link_chars for x in page.nodes]
    prose = [x.chars - x.link_chars for x in page.nodes]
    for k in range(len(page.nodes) - 1, 0, -1):
        parent = page.nodes[k].parent
        chars[parent] += chars[k]
        links[parent] += links[k]
        if page.nodes[k].tag in PROSE:
            prose[parent] += chars[k] - links[k]
    whole = max(1, chars[0] - links[0])
    # Of the page as a whole, only prose that stands in no other element speaks for content.
    looks = [["page", f"page prose {math.ceil(6 * prose[0] / whole)}"]]
    for node, size, linked, direct in zip(page.nodes[1:], chars[1:], links[1:], prose[1:]):
        node.telling = bool(node.names.strip()) or node.tag in APART or 2 * linked > size
        look = ["any", f"tag {node.tag}", f"digits {min(4, len(str(size)))}", f"links {math.ceil(3 * linked / max(1, size))}"]
        look.append(f"{'part' if node.tag in PROSE else 'prose'} {math.ceil(4 * direct / whole)}")
        words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", node.names).lower()) if node.names else ()
        looks.append(look + [f"name {w}" for w in dict.fromkeys(words)])
    return looks


def _held(x: float) -> float:
    return max(-30.0, min(30.0, x))


def _chance(x: float) -> float:
    return 1 / (1 + math.exp(-_held(x)))


@dataclass
class TreeModel:
    """Weights for being content, by feature, and by the parent's state: "within
    content" and "within other", learned apart for telling nodes, which often
    differ from their parent, and all others."""

    weights: dict[str, float] = field(default_factory=dict)

    def edge(self, node: Node) -> tuple[float, float]:
        """The chances of being content within content and within other, looks aside."""
        within = (self.weights.get(f"within {parent} {node.telling}", 0.0) for parent in ("content", "other"))
        return tuple(_chance(w) for w in within)

    def marginals(self, page: Page, looks: list[list[str]]) -> tuple[list[float], list[float]]:
        """For each node the log odds of being content given the whole page,
        and those of its parent given all but the node's own branch.

        All messages are log odds for the receiver's being content.
        """
        parents, get = [x.parent for x in page.nodes], self.weights.get
        edges = [self.edge(x) for x in page.nodes]
        belief = [sum(get(f, 0.0) for f in look) for look in looks]
        upward, above = [0.0] * len(parents), [0.0] * len(parents)
        for k in range(len(parents) - 1, 0, -1):
            (inside, outside), odds = edges[k], math.exp(_held(belief[k]))
            upward[k] = math.log((1 - inside + inside * odds) / (1 - outside + outside * odds))
            belief[parents[k]] += upward[k]
        for k in range(1, len(parents)):
            above[k] = belief[parents[k]] - upward[k]
            (inside, outside), parent = edges[k], _chance(above[k])
            chance = parent * inside + (1 - parent) * outside
            belief[k] += math.log(chance / (1 - chance))
        return belief, above

    def text(self, html: str | None) -> str:
        """The blocks of a page that are more likely content than not, one per line."""
        page = Page(html)
        belief, _ = self.marginals(page, _features(page))
        return "\n".join(text for node, text in page.blocks if belief[node] > 0)


def train(pages: list[str], passes: int = 12, rate: float = 0.3, penalty: float = 0.002) -> TreeModel:
    """Fits a model to pages whose elements say in ``data-content`` whether they
    are content (1) or not (0); others are what their parent is.

    Follows the gradient of the labels' likelihood: what is seen less what the
    model expects.
    """
    model, squares, known = TreeModel(), {}, []
    for html in pages:
        page = Page(html)
        for node in page.nodes[1:]:
            node.label = page.nodes[node.parent].label if node.label is None else node.label
        known.append((page, _features(page)))
    for _ in range(passes):
        for page, looks in known:
            belief, above = model.marginals(page, looks)
            slope: dict[str, float] = {}
            for k, (node, look) in enumerate(zip(page.nodes, looks)):
                chance = _chance(belief[k])
                for f in look:
                    slope[f] = slope.get(f, 0.0) + node.label - chance
                if k:
                    (inside, outside), free = model.edge(node), _chance(above[k])
                    parent, known_parent = _chance(belief[node.parent]), page.nodes[node.parent].label
                    both = chance * free * inside / (free * inside + (1 - free) * outside)
                    seen = known_parent * (node.label - inside) - (both - parent * inside)
                    slope[f"within content {node.telling}"] = slope.get(f"within content {node.telling}", 0.0) + seen
                    seen = (1 - known_parent) * (node.label - outside) - (chance - both - (1 - parent) * outside)
                    slope[f"within other {node.telling}"] = slope.get(f"within other {node.telling}", 0.0) + seen
            for f, s in slope.items():
                s -= penalty * model.weights.get(f, 0.0)
                squares[f] = squares.get(f, 1.0) + s * s
                model.weights[f] = model.weights.get(f, 0.0) + rate * s / math.sqrt(squares[f])
    return model


def labelled_pages(count: int = 500, seed: int = 11) -> list[str]:
    """Pages made up to learn from, in the usual layouts: an article of
    paragraphs, lists and tables among menus, notices, adverts, forms,
    comments and other matter, some of it within the article. In some pages nothing
    but its prose tells the article from the rest."""
    pick = random.Random(seed)

    def words(low: int, high: int) -> str:
        return " ".join("word" for _ in range(pick.randint(low, high)))

    def prose(linked: float) -> str:
        return f"<a>{words(1, 5)}</a>" if pick.random() < linked else words(1, pick.choice((3, 20, 120)))

    def inner(linked: float, least: int) -> str:
        items = "<li>{}</li>" * pick.randint(0, 9)
        kinds = ("<p>{}</p>",) * 5 + ("<h2>{}</h2>", f"<ul><li>{{}}</li>{items}</ul>", "<blockquote>{}</blockquote>", "<div>{}</div>",
                                      "<table><tr><td>{}<td>{}</table>", "<h3>{}</h3>", "<pre>{}</pre>", "<section><p>{}</p></section>", "<figure>{}</figure>", "{}")
        return "".join(pick.choice(kinds).format(*(prose(linked) for _ in range(10))) for _ in range(pick.randint(least, 8)))

    def other() -> str:
        tag = pick.choice(("nav", "header", "footer", "aside", "form", "div", "div", "div", "section", "ul", "p"))
        name = pick.choice(OTHER_NAMES) if tag in ("div", "section", "ul", "p") or pick.random() < 0.4 else ""
        if name and pick.random() < 0.3:
            name = pick.choice(("{}-{}", "{1}-{0}")).format(name, pick.choice(CONTENT_NAMES))
        body = prose(0.5) if tag == "p" else inner(pick.choice((0.0, 0.3, 0.9)), 1)
        return f'<{tag} data-content="0" class="{name}">{body}</{tag}>'

    def links() -> str:
        """A menu that only its links give away."""
        tag = pick.choice(("ul", "div", "p", "td"))
        items = "".join(f"<li><a>{words(1, 3)}</a></li>" if tag == "ul" else f"<a>{words(1, 3)}</a> | " for _ in range(pick.randint(2, 9)))
        found = f'<{tag} data-content="0">{items}</{tag}>'
        return f"<table><tr>{found}</table>" if tag == "td" else found

    def article() -> str:
        tag = pick.choice(("article", "article", "main", "div", "section"))
        name = "" if tag in ("article", "main") and pick.random() < 0.6 else pick.choice(CONTENT_NAMES)
        parts = [f"<h1>{words(2, 12)}</h1>" * (pick.random() < 0.8), inner(0.05, 0)]
        parts += [other() + inner(0.05, 0) for _ in range(pick.choice((0, 0, 1, 2)))]
        found = f'<{tag} data-content="1" class="{name}">{"".join(parts)}</{tag}>'
        return found if pick.random() < 0.6 else f'<div data-content="0" class="{pick.choice(("", "container", "wrapper"))}">{found}{other()}</div>'

    def around() -> str:
        return "".join(other() for _ in range(pick.randint(0, 4)))

    def plain() -> str:
        """A page whose article has no telling name or tag, or stands in the body itself."""
        text = f"<h1>{words(2, 12)}</h1>" * (pick.random() < 0.7)
        gap = pick.choice(("<p>{}</p>", "<p>{}</p>", "<p>{}</p>", "<div>{}</div>", "{}<br><br>"))
        text += "".join(gap.format(words(15, 120)) for _ in range(pick.randint(2, 8)))
        before, after = ("".join(pick.choice((other, links))() for _ in range(pick.randint(0, 2))) for _ in range(2))
        way = pick.choice(("body", "body", "div", "section", "td", "nested"))
        if way == "body":
            return f'<body data-content="1">{before}{text}{after}</body>'
        if way == "td":
            return f'<body>{before}<table><tr><td data-content="1">{text}</td></tr></table>{after}</body>'
        tag = "div" if way == "nested" else way
        found = f'<{tag} data-content="1">{text}</{tag}>'
        return f"<body>{before}<div>{found}{after}</div></body>" if way == "nested" else f"<body>{before}{found}{after}</body>"

    return [plain() if pick.random() < 0.5 else f"<body>{around()}{article()}{around()}</body>" for _ in range(count)]


@functools.cache
def default_model() -> TreeModel:
    """The model of the pages in :func:`labelled_pages`."""
    return train(labelled_pages())


def main_text(html: Column, model: TreeModel | None = None) -> Column:
    """Column of the main text of pages: its blocks in page order, one per line,
    white space within a block as one space. Null, empty and textless pages
    give an empty text."""
    chosen = model or default_model()

    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield pa.array([chosen.text(p.as_py()) for p in pages], pa.string())

    return texts(html)
