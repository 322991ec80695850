"""Take the main text out of web pages by the density of their text.

Every node of a page's tree gets a composite text density: its characters for each tag, weighted
down as links take a larger share of both. A node's density sum adds up the densities of its
children. The article is the subtree with the largest density sum; the smallest density on the path
from there up to the body is the threshold that further parts of the page must reach to belong to
it. Parts that are marked as something else (menus, adverts, comments and so on) are left out first;
forms only once it is known that the article isn't in them, since some pages are one large form.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.llm.words import text_chunks

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup.
RAW = frozenset("script style textarea title noscript iframe noembed noframes xmp template".split())
#: Elements that never belong to an article, but for a form that holds it.
SKIPPED = frozenset("nav header footer aside form button select input dialog menu head svg math object canvas audio video".split()) | RAW
#: Elements that end no head, and elements in which an article is not the page's own.
HEAD = frozenset("base link meta noscript script style template title".split())
ASIDE = frozenset("aside footer nav head".split())
#: Elements that start a block of their own.
BLOCKS = frozenset(
    "address article blockquote body caption center dd details dir div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
    "hgroup hr html li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Blocks of running text, which stay with the text beside them however short they are.
TEXT_BLOCKS = frozenset("blockquote figure h1 h2 h3 h4 h5 h6 p pre".split())
#: Open elements that a start tag ends, and the elements that this never reaches beyond.
ENDED_BY = {
    "li": (frozenset(["li"]), frozenset("ul ol menu dir".split())),
    **{t: (frozenset("dt dd".split()), frozenset(["dl"])) for t in ("dt", "dd")},
    **{t: (frozenset("td th".split()), frozenset(["table"])) for t in ("td", "th")},
    "tr": (frozenset("td th tr".split()), frozenset(["table"])),
    **{t: (frozenset("option".split()), frozenset(["select"])) for t in ("option", "optgroup")},
}
#: Start tags of these end an open paragraph.
ENDS_PARAGRAPH = (BLOCKS | frozenset("aside footer form header menu nav".split())) - frozenset("body caption html tbody td tfoot th thead tr".split())
#: Words in a class, id or role that mark a part as something other than the article.
MARKS = frozenset(
    "ad ads adsense advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments commentlist complementary consent "
    "contentinfo cookie cookies dialog disclaimer disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice "
    "notices pagination popup promo promoted promotion related replies respond search share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget".split()
)
#: First words of names that tell how a page is laid out, such as "has-sidebar".
LAYOUT = frozenset("has with no without is layout site-has category tag".split())
_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>?", re.S)
_MARKS = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
_SPACE = re.compile(r"\s+")


class Node:
    """An element; `parts` holds its texts and child elements in page order."""

    __slots__ = ("tag", "parent", "parts", "skipped", "chars", "tags", "link_chars", "link_tags", "density", "total")

    def __init__(self, tag: str, parent: Node | None, skipped: bool = False):
        self.tag, self.parent, self.skipped = tag, parent, skipped
        self.parts: list[str | Node] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0


def _is_marked(tag: str, attributes: str) -> bool:
    """Whether an element's attributes hide it or mark it as something other than the article."""
    if _HIDDEN.search(attributes):
        return True
    for names in _MARKS.findall(attributes):
        for name in names.strip("\"'").lower().split():
            words = re.split("[-_:]+", name)
            if words[0] not in LAYOUT and not MARKS.isdisjoint(words) and (tag != "article" or "comment" in words):
                return True
    return False


def parse(page: str) -> Node:
    """The tree of a page; unclosed and stray tags are taken as browsers take them, by and large."""
    root = node = Node("html", None)
    at, size = 0, len(page)
    while at < size:
        found = _TOKEN.search(page, at)
        if found is None:
            node.parts.append(page[at:])
            break
        if found.start() > at:
            node.parts.append(page[at : found.start()])
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            node = _close(node, tag)
            continue
        if tag == "html":
            continue
        if tag == "body":
            node = root
        elif node.tag == "head" and tag not in HEAD:
            node = root
        if tag in ENDS_PARAGRAPH:
            node = _end(node, frozenset(["p"]), frozenset(["table", "td", "th", "li", "div", "article", "section", "body", "blockquote"]))
        if tag in ENDED_BY:
            node = _end(node, *ENDED_BY[tag])
        attributes = found[3]
        skipped = tag in SKIPPED and tag != "form" or bool(attributes) and tag not in ("body", "main") and _is_marked(tag, attributes)
        child = Node(tag, node, skipped)
        node.parts.append(child)
        if tag in ("article", "main") and not skipped:
            # What holds the article is no side part, whatever its name says.
            up = node
            while up is not None and up.tag not in ASIDE:
                up.skipped = False
                up = up.parent
        elif tag == "h1" and node.tag == "header" and node.parent is not None and node.parent.tag == "article":
            node.skipped = False
        if tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else size
        elif tag not in VOID:
            node = child
    return root


def _end(node: Node, tags: frozenset[str], bounds: frozenset[str]) -> Node:
    """Where to go on when a start tag ends open elements of these tags."""
    at: Node | None = node
    found = None
    while at is not None and at.tag not in bounds:
        if at.tag in tags:
            found = at
        at = at.parent
    return found.parent if found is not None else node


def _close(node: Node, tag: str) -> Node:
    at: Node | None = node
    while at is not None and at.tag != tag:
        if tag not in BLOCKS and tag not in SKIPPED and at.tag in BLOCKS:
            return node
        at = at.parent
    return at.parent if at is not None and at.parent is not None else node


def _in_order(root: Node) -> list[Node]:
    """All nodes that are not skipped, parents first."""
    found, todo = [], [root]
    while todo:
        node = todo.pop()
        if not node.skipped:
            found.append(node)
            todo.extend(p for p in reversed(node.parts) if isinstance(p, Node))
    return found


def measure(root: Node) -> list[Node]:
    """Set the densities of all nodes, and return the nodes that are not skipped."""
    nodes = _in_order(root)
    for node in nodes:
        node.chars = node.tags = node.link_chars = node.link_tags = 0
        node.density = node.total = 0.0
    for node in reversed(nodes):
        node.chars += sum([len(_SPACE.sub(" ", p)) for p in node.parts if isinstance(p, str) and not p.isspace()])
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.link_tags + 1
        if node.parent is not None:
            up = node.parent
            up.chars, up.tags = up.chars + node.chars, up.tags + node.tags + 1
            up.link_chars, up.link_tags = up.link_chars + node.link_chars, up.link_tags + node.link_tags
    share = root.link_chars / root.chars if root.chars else 0.0
    for node in nodes:
        if node.chars > node.link_chars:
            chars, tags, link_chars, link_tags = node.chars, node.tags or 1, node.link_chars or 1, node.link_tags or 1
            base = math.log(chars / (chars - node.link_chars) * link_chars + share * chars + math.e)
            node.density = max(chars / tags * math.log(chars / link_chars * tags / link_tags) / math.log(base), 0.0)
        if node.parent is not None:
            node.parent.total += node.density
    return nodes


def _path(node: Node) -> list[Node]:
    """A node and all that it is in, up to the root."""
    path = [node]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    return path


def _skip_forms(nodes: list[Node]) -> bool:
    """Skip the forms that don't hold the article; whether there were any.

    The article is in a form that contains the subtree with the largest density sum, or that gives
    this subtree most of its sum. A form beside an <article> or <main> never holds it.
    """
    forms = [n for n in nodes if n.tag == "form"]
    if not forms:
        return False
    best = max(nodes, key=lambda n: n.total)
    holding = set(_path(best)) if best.total else set()
    holding.update(f for f in forms if f.parent is best and f.density > best.total / 2)
    tops = [n for n in nodes if n.tag in ("article", "main") and n.chars > n.link_chars]
    around = {up for n in tops for up in _path(n)}
    for form in forms:
        beside = tops and form not in around and not any(up.tag in ("article", "main") for up in _path(form))
        form.skipped = form not in around and (form not in holding or bool(beside))
    return any(f.skipped for f in forms)


def main_text(page: str) -> str:
    """The blocks of a page's article, joined by line feeds."""
    root = parse(page)
    nodes = measure(root)
    if _skip_forms(nodes):
        nodes = measure(root)
    best = max(nodes, key=lambda n: n.total)
    if not best.total:
        return "\n".join(_blocks(root))
    path = _path(best)
    threshold = min(n.density for n in path if n.tag != "html" or n is best)
    top = next((n for n in path if n.tag in ("article", "main")), None)
    if top is None:
        # The other parts of the page belong to the article where they are as dense as the path to it.
        top = root
        for node in path[1:]:
            for part in node.parts:
                if isinstance(part, Node) and part not in path and part.tag not in TEXT_BLOCKS and part.density < threshold:
                    part.skipped = True
    return "\n".join(_blocks(top))


def _blocks(top: Node) -> Iterator[str]:
    """The texts of all blocks under a node in page order, each with single spaces."""
    held: list[str] = []
    todo: list[str | Node | None] = [top]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            held.append(part)
            continue
        if part is None or part.tag in BLOCKS:
            text = _SPACE.sub(" ", html.unescape("".join(held))).strip()
            if text:
                yield text
            held = []
        if part is None or part.skipped:
            continue
        if part.tag == "br":
            held.append(" ")
        if part.tag in BLOCKS:
            todo.append(None)
        todo.extend(reversed(part.parts))
    text = _SPACE.sub(" ", html.unescape("".join(held))).strip()
    if text:
        yield text


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The article of every page, without menus, headers, footers, side parts, adverts, comments and forms beside it.

    Takes `page_id`, `url` and `html`; other columns are ignored. Returns one row per input row:
    `page_id`, `url` and `text`, whose blocks stand in page order, one a line, with character
    references decoded and white space made single spaces. A null or empty page has an empty text,
    and so has a page of side parts alone; text without any markup is one block.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, "html"):
            texts = [main_text(page) if page else "" for page in chunk.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([chunk.column("page_id"), chunk.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    columns = (F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return pages.select(*columns).mapInArrow(extract, "page_id long, url string, text string")


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Main texts of the `pages` table with their lengths in code points."""
    return extract_main_text(spark.read.parquet(f"{folder}/pages.parquet")).withColumn("n_chars", F.char_length("text").cast("long"))
