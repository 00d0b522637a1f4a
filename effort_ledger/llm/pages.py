"""Main text of web pages by consensus of the pages of a host.

Pages of one host share a template. Each page scores its containers by the text they hold and
votes for the best one's path: tags with their classes, numbers generalised. Spark counts the
votes per host. Then the winning path extracts the text of every page of that host, so a page
with an odd article or a long advert follows its siblings. A page without the winning path uses
its own best container. Headings and leads often stand beside the container with most of the text,
so the text is taken from the whole article around it.

Markup is read as browsers read it: optional end tags may be missing. All sums run once over the tree
of containers, so the time grows with the length of a page, whatever its markup.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effort_ledger.llm.frames import staged, with_results
from effort_ledger.llm.urls import host_of

#: Paths of hosts up to this size are sent to every task.
BROADCAST_CHARACTERS = 1 << 25
DEALS = 64

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<![^>]*>|<\?[^>]*>"
    r"|<svg(?=[\s/])(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+(?<=/)>"  # self-closed, holds nothing
    r"|<(script|style|noscript|template|svg|iframe|textarea|select|title)(?=[\s/>])[^>]*>"
    r".*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<(/?)([a-z][a-z0-9:-]*)[^>]*>",
    re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_CLASS = re.compile(r"\bclass\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
#: Tags that start and end a block of text. Others, such as b, a and br, stay inside one.
_BLOCKS = frozenset(
    "html body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody "
    "tfoot tr td th caption blockquote pre figure figcaption header footer nav aside form "
    "fieldset address details summary hr center head dialog menu".split())
_LEAVES = frozenset("p h1 h2 h3 h4 h5 h6 hr".split())
_FURNITURE = frozenset("nav footer aside head dialog menu button".split())
#: What a page's head may hold; anything else starts the body.
_HEAD_PARTS = frozenset("html head meta link base basefont bgsound title style script noscript "
                        "template".split())
#: Elements whose end tag is optional: per new element, those that it ends, and where that stops.
_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}), "tbody": ({"thead", "tbody", "tfoot"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot"}, {"table"})}
#: Words in a class, id or role that mark what surrounds an article.
_FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments cookie "
    "cookies consent disqus footer masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies respond share sharing sidebar social sponsor "
    "sponsored subscribe toolbar widget".split())
#: Names that tell what a container stands beside (no-sidebar), and page builders' word for any part.
_OTHER_NAMES = re.compile(r"(?<!\S)(?:no|has|with|without)[-_]\S+|(?<=\w)[-_]widget(?![a-z])", re.I)
#: Discussions can be longer than their article.
_DISCUSSION = frozenset("comment comments disqus replies respond".split())


def _is_furniture(tag: str, in_article: bool) -> bool:
    return tag in _FURNITURE or (tag == "header" and not in_article)


def _furniture_names(tag: str, attributes: str) -> frozenset[str]:
    if tag == "form":  # a search box, or what surrounds a whole page
        return frozenset(["form"])
    if tag in ("html", "body", "main") or "=" not in attributes:
        return frozenset()
    names = _OTHER_NAMES.sub("", " ".join("".join(found) for found in _NAMES.findall(attributes)))
    return _FURNITURE_NAMES.intersection(re.split(r"[^a-z]+", re.sub(
        r"(?<=[a-z])(?=[A-Z])", " ", names).lower()))


class Tree:
    """The containers of a page. Those with equal tags and classes in equal places are one node.
    Every node comes after its parent."""

    def __init__(self) -> None:
        self.parents, self.labels = [-1], [""]
        self.nodes: dict[tuple[int, str], int] = {}

    def child(self, parent: int, label: str) -> int:
        node = self.nodes.setdefault((parent, label), len(self.labels))
        if node == len(self.labels):
            self.parents.append(parent)
            self.labels.append(label)
        return node

    def tag(self, node: int) -> str:
        return self.labels[node].partition(".")[0]

    def line(self, node: int) -> list[int]:
        """The node and what encloses it, up to the page itself."""
        found = [node]
        while found[-1]:
            found.append(self.parents[found[-1]])
        return found

    def path(self, node: int) -> str:
        return "/".join(self.labels[at] for at in reversed(self.line(node)))

    def find(self, path: str) -> int | None:
        node: int | None = 0
        for label in path.split("/")[1:]:
            node = self.nodes.get((node, label))
            if node is None:
                return None
        return node


class Block(NamedTuple):
    """A block of text: its container, and how many of its source characters are links."""

    node: int
    text: str
    linked: int


class _Place(NamedTuple):
    """An open element. ``named`` is the innermost container with a furniture name, ``article`` the
    outermost article or main element; -1 if there is none."""

    tag: str
    node: int
    furniture: bool
    named: int
    article: int
    in_article: bool


def _sums_upward(values: list[int], parents: list[int]) -> list[int]:
    for at in range(len(values) - 1, -1, -1):
        if parents[at] >= 0:
            values[parents[at]] += values[at]
    return values


def _in_named_furniture(names: list[frozenset[str]], parents: list[int],
                        found: list[tuple[int, int, int]]) -> list[bool]:
    """Whether each container with a furniture name is furniture or within such. ``found`` has a row
    per block: its size, innermost named container and article.

    A name alone does not make furniture of what holds the article or most of the text.
    """
    def held(article: int | None) -> list[int]:
        sizes = [0] * len(names)
        for size, named, own in found:
            if named >= 0 and article in (None, own):
                sizes[named] += size
        return _sums_upward(sizes, parents)

    total, articles = sum(size for size, _, _ in found), Counter()
    for size, _, article in found:
        if article >= 0:
            articles[article] += size
    # Teasers and comments can be article elements too; they are small, or many.
    main = max(articles, key=articles.__getitem__, default=None)
    if main is not None and (articles[main] < 0.2 * total
                             or 2 * articles[main] <= sum(articles.values())):
        main = None
    around = [main is not None and size == articles[main] for size in held(main)]
    apart = main is not None and not any(around)  # the article is outside all of them
    furniture = [not kept and size <= total * (0.9 if apart or words & _DISCUSSION else 0.5)
                 for kept, size, words in zip(around, held(None), names, strict=True)]
    for at, parent in enumerate(parents):
        furniture[at] = furniture[at] or (parent >= 0 and furniture[parent])
    return furniture


def _tokens(page: str) -> Iterator[tuple[str, re.Match | None]]:
    """Text and the tag behind it. What looks like a tag without an end is text."""
    at, last = 0, page.rfind(">") + 1
    for token in _TOKEN.finditer(page, 0, last):
        yield page[at:token.start()], token
        at = token.end()
    yield page[at:], None


def text_blocks(page: str) -> tuple[Tree, list[Block]]:
    """The containers of a page, and its blocks of text outside the furniture."""
    tree, blocks = Tree(), []
    found: list[tuple[int, int, int]] = []
    names: list[frozenset[str]] = []
    name_parents: list[int] = []
    stack, opened = [_Place("", 0, False, -1, -1, False)], Counter()
    held: list[str] = []
    in_link, linked = False, 0

    def close_block() -> None:
        if held:
            text = " ".join(html.unescape("".join(held)).split())
            held.clear()
            place = stack[-1]
            if text and not place.furniture:
                blocks.append(Block(place.node, text, linked))
                found.append((len(text), place.named, place.article))

    def close(tags: set[str], barriers: set[str] = frozenset()) -> None:
        """End the innermost open element of ``tags``, with all inside it."""
        if any(opened[tag] for tag in tags):
            for at in range(len(stack) - 1, 0, -1):
                if stack[at].tag in tags:
                    opened.subtract(place.tag for place in stack[at:])
                    del stack[at:]
                    return
                if stack[at].tag in barriers:
                    return

    for text, token in _tokens(page):
        if text:
            if stack[-1].tag == "head" and text.strip():
                close({"head"})
            held.append(text)
            if in_link:
                linked += len(text)
        if token is None:
            break
        tag, ends = (token[3] or token[6] or "").lower(), bool(token[2] or token[5])
        if tag == "a":
            in_link = not ends
        if tag == "br":
            held.append(" ")
        if stack[-1].tag == "head" and tag and tag not in _HEAD_PARTS:
            close({"head"})
        if tag not in _BLOCKS and tag != "button":
            continue
        close_block()
        in_link, linked = False, 0
        if stack[-1].tag in _LEAVES and tag in _BLOCKS and not ends:
            opened[stack.pop().tag] -= 1  # a new block ends an open paragraph
        if ends:
            close({tag})
        elif tag != "hr":
            if tag in _ENDS:
                close(*_ENDS[tag])
            attributes, place = token[4] or "", stack[-1]
            named, article = place.named, place.article
            is_article = tag in ("article", "main")
            words = _furniture_names(tag, attributes)
            if is_article and article < 0 and not words:
                article = token.start()
            elif words and not is_article:
                name_parents.append(named)
                named = len(names)
                names.append(words)
            node = place.node
            if tag not in _LEAVES:
                classes = _CLASS.search(attributes)
                node = tree.child(node, ".".join([tag, *sorted(re.sub(
                    r"\d+", "0", "".join(classes.groups(""))).replace("/", "").split())]
                    if classes else [tag]))
            stack.append(_Place(tag, node, place.furniture or _is_furniture(tag, place.in_article),
                                named, article, place.in_article or is_article))
            opened[tag] += 1
    close_block()
    if names:
        furniture = _in_named_furniture(names, name_parents, found)
        blocks = [block for block, (_, named, _) in zip(blocks, found, strict=True)
                  if named < 0 or not furniture[named]]
    return tree, blocks


def best_container(tree: Tree, blocks: list[Block]) -> int | None:
    """The deepest container that still holds most of the text. Such containers enclose each
    other, so the last one is the deepest."""
    sizes = [0] * len(tree.labels)
    for block in blocks:
        sizes[block.node] += len(block.text)
    sizes = _sums_upward(sizes, tree.parents)
    return max((at for at, size in enumerate(sizes) if size >= 0.6 * sizes[0]), default=None
               ) if blocks else None


def _article_blocks(tree: Tree, blocks: list[Block], start: int) -> list[bool]:
    """Which blocks belong to the article around ``start``: the main or article element that
    encloses it, or else its parents as long as they do not add mostly links. Of the page's body
    only the text that is in no other container is added."""
    line = tree.line(start)
    elements = {tree.tag(node): node for node in line}  # the outermost of each tag
    element = elements.get("main", elements.get("article"))
    if element is not None:
        line = line[line.index(element):]
    # Per node, how far up from the start it joins the line.
    joins = dict(zip(line, range(len(line)), strict=True))
    levels = [joins[0]]
    for node in range(1, len(tree.labels)):
        levels.append(joins.get(node, levels[tree.parents[node]]))
    if element is not None:
        return [levels[block.node] == 0 for block in blocks]
    texts, links = [0] * len(line), [0] * len(line)
    outside = {0, *(node for node in line if tree.tag(node) in ("html", "body"))}
    for block in blocks:
        if block.node == line[levels[block.node]] or line[levels[block.node]] not in outside:
            texts[levels[block.node]] += len(block.text)
            links[levels[block.node]] += block.linked
    top = 0
    while texts[0] and line[top] not in outside and 2 * links[top + 1] <= texts[top + 1]:
        top += 1
    return [levels[block.node] == 0 or levels[block.node] <= top and (
        block.node == line[levels[block.node]] or line[levels[block.node]] not in outside)
        for block in blocks]


def main_text(page: str | None, path: str | None) -> str:
    """Text of the article around ``path``, or around the page's own best container."""
    tree, blocks = text_blocks(page or "")
    start = None if path is None else tree.find(path)
    taken = [] if start is None else _article_blocks(tree, blocks, start)
    if blocks and not any(taken):
        taken = _article_blocks(tree, blocks, best_container(tree, blocks))
    return "\n\n".join(block.text for block, own in zip(blocks, taken, strict=False) if own)


def _vote(page: str | None) -> str | None:
    tree, blocks = text_blocks(page or "")
    best = best_container(tree, blocks)
    return None if best is None else tree.path(best)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``pages`` (url, html, any others) with the column text: the article without markup and
    surroundings, white space in a block as one space, blocks two line breaks apart.

    The text is empty for null or empty html. Pages without a host vote together, each repeated row
    has a vote, and of paths with equal votes the last in text order wins. Pages of any length and
    depth are read whole. An empty table gives an empty table; an existing column text is replaced.
    """
    def vote(column: pa.Array) -> pa.Array:
        return pa.array(map(_vote, column.to_pylist()), pa.string())

    def extract(column: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array(map(main_text, column.to_pylist(), paths.to_pylist()), pa.string())

    best = F.arrow_udf(vote, "string").asNondeterministic()
    votes = (pages.select(host_of(F.col("url")).alias("host"), best("html").alias("path"))
             .where("path is not null").groupBy("host", "path").count())
    winners = staged(votes.groupBy("host").agg(
        F.max_by("path", F.struct("count", "path")).alias("path")), "page_paths")
    text = F.arrow_udf(extract, "string").asNondeterministic()
    packed = pages.select(host_of(F.col("url")).alias("host"), F.struct("*").alias("doc"))
    size = winners.agg(F.sum(F.length("host") + F.length("path"))).first()[0] or 0
    if size <= BROADCAST_CHARACTERS:
        found = packed.join(F.broadcast(winners), "host", "left")
    else:  # every host is dealt over several keys, so that no task gets all pages of one
        found = packed.withColumn("deal", F.pmod(F.xxhash64("doc.html"), F.lit(DEALS))).join(
            winners.withColumn("deal", F.explode(F.sequence(F.lit(0).cast("long"),
                                                            F.lit(DEALS - 1).cast("long")))),
            ["host", "deal"], "left")
    return with_results(found.select("doc", text("doc.html", "path").alias("text")), "doc", ["text"])
