"""Main text of web pages, with containers agreed on per host.

Pages of one host share a layout. Each page scores its containers by the text they
hold outside links, and votes for the best one's path: tags and classes
without numbers. Spark adds up the votes per host, and every page is then
extracted anew from the path that won on its host. A page without that path
uses its own best container.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.text import keep, read_table
from cinelake.llm.urls import host_and_path

# Elements whose text is never part of an article.
DROPPED = {"nav", "footer", "aside", "form", "button", "select", "textarea", "iframe", "svg", "dialog", "menu",
           "noscript", "template", "object", "canvas", "audio", "video", "map", "head", "title"}
# Elements that may hold an article or parts of it.
CONTAINERS = {"html", "body", "main", "article", "section", "div", "header", "table", "tbody", "tr", "td", "ul", "ol", "dl",
              "figure", "blockquote", "center"}
# Elements that end the text block before them.
BLOCKS = CONTAINERS | DROPPED | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "pre", "hr", "figcaption",
                                 "caption", "th", "address", "details", "summary", "legend", "fieldset"}
VOID = {"hr", "br", "img", "input", "meta", "link", "wbr", "source", "area", "base", "col", "embed", "track"}
# Words in classes and ids of page parts around an article.
_AROUND = re.compile(
    r"(?i)(?:^|[\s_-])(ads?|advert\w*|sponsor\w*|promo\w*|banner|sidebar|side|comments?|respond|reply|disqus|nav\w*|menu|"
    r"footer|masthead|cookies?|consent|notice|alert|popup|modal|newsletter|subscri\w*|signup|login|share|sharing|"
    r"social|related|recommend\w*|breadcrumbs?|pagination|pager|widget|toolbar|skip)(?:$|[\s_-]|\d)")
# Classes and ids of what readers wrote, which may be longer than the article.
_REPLIES = re.compile(r"(?i)(?:^|\s)(comments?|respond|reply|disqus)(?:$|[\s_-]|\d)")
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*+)>", re.S | re.I)
_ATTRIBUTE = re.compile(r"(?:^|\s)(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
# Hosts whose winning paths travel to every task; beyond them they are joined.
MOST_HOSTS = 200_000
SALTS = 64


class Block(NamedTuple):
    """A text block: its container, text and number of characters in links.

    ``around`` is the innermost element named like a part around an article that the block is in. ``rank``
    is 4 in an article, 3 in a main element, 2 in either of them if an element named like replies is around
    it, 1 elsewhere and 0 in replies.
    """

    container: int
    text: str
    linked: int
    around: int
    rank: int


class Page(NamedTuple):
    """Text blocks and the tree of their containers: a parent and a generalised name for each number.

    Elements of equal names in one container are one container. Number 0 is the page.
    """

    blocks: list[Block]
    parents: list[int]
    names: list[str]

    def path(self, container: int) -> str:
        """Names from the page down to a container."""
        found = []
        while container:
            found.append(self.names[container])
            container = self.parents[container]
        return ">".join(reversed(found))


def _add_up(parents: list[int], values: list[int]) -> list[int]:
    """Values of a tree's nodes with those of all nodes below them; parents come before their children."""
    for node in range(len(parents) - 1, 0, -1):
        values[parents[node]] += values[node]
    return values


def _attributes(text: str) -> tuple[str, bool, bool]:
    """The generalised class, and whether class, id or role say the element is around an article or holds replies."""
    names = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(text)} if "=" in text else {}
    around = any(map(_AROUND.search, names.values())) or names.get("role") in ("navigation", "complementary", "search")
    return re.sub(r"\d+", "", " ".join(sorted(names.get("class", "").lower().split()))), around, (
        around and any(map(_REPLIES.search, names.values())))


def read_page(html: str) -> Page:
    """The page's text blocks in order, without scripts, forms, menus and other parts around an article.

    A class or id such as ``has-sidebar`` may also name the wrapper of the whole
    page. So an element named like a part around the article stays if it holds
    most of the unlinked text: of the articles, else of the main element, else of the page.
    """
    page, around = _placed_blocks(html)
    rank = max((block.rank for block in page.blocks), default=0)
    worth = [0] * len(around)
    for block in page.blocks:
        if block.rank == rank:
            worth[block.around] += max(0, len(block.text) - block.linked)
    # what holds most of the text is itself inside parts that hold as much
    worth = _add_up(around, worth)
    return page._replace(blocks=[b for b in page.blocks if not b.around or 2 * worth[b.around] > worth[0]])


class _Open(NamedTuple):
    """An open element: what it means for the blocks inside."""

    tag: str
    container: int
    dropped: bool
    in_article: bool
    around: int
    rank: int


def _placed_blocks(html: str) -> tuple[Page, list[int]]:
    """Text blocks outside elements that never hold an article, and the tree of parts around articles."""
    page, around = Page([], [0], [""]), [0]
    numbers: dict[tuple[int, str], int] = {}
    stack, opened = [_Open("", 0, False, False, 0, 1)], defaultdict(int)
    parts: list[str] = []
    linked, in_link, at, found = 0, False, 0, None

    def flush() -> None:
        nonlocal linked
        if parts and (text := " ".join("".join(parts).split())):
            page.blocks.append(Block(stack[-1].container, text, linked, stack[-1].around, stack[-1].rank))
        parts.clear()
        linked = 0

    def add(raw: str) -> None:
        nonlocal linked
        if raw and not stack[-1].dropped:
            text = unescape(raw)
            parts.append(text)
            linked += in_link * len(text)

    # no tag ends after the last ">", so none is looked for there
    for found in _TAG.finditer(html, 0, html.rfind(">") + 1):
        add(html[at:found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if tag == "a":
            in_link = not found[2]
        elif tag == "br":
            parts.append(" ")
        if tag not in BLOCKS:
            continue
        flush()
        in_link = False
        if found[2]:
            while opened[tag]:
                closed = stack.pop().tag
                opened[closed] -= 1
                if closed == tag:
                    break
        elif (tag in CONTAINERS or tag in DROPPED) and tag not in VOID and not found[4].endswith("/"):
            name, is_around, replies = _attributes(found[4])
            above, article = stack[-1], tag in ("article", "main")
            name, part, rank = f"{tag}.{name}" if name else tag, above.around, above.rank
            if is_around and not article and tag not in ("html", "body"):
                around.append(part)
                part = len(around) - 1
            if replies:
                rank = 0
            elif article:
                rank = 2 if rank in (0, 2) else max(rank, 4 if tag == "article" else 3)
            if (container := numbers.get((above.container, name))) is None:
                container = numbers[above.container, name] = len(page.names)
                page.parents.append(above.container)
                page.names.append(name)
            dropped = above.dropped or tag in DROPPED or (tag == "header" and not above.in_article)
            stack.append(_Open(tag, container, dropped, above.in_article or article, part, rank))
            opened[tag] += 1
    # a comment or script without an end reaches to the end of the page
    if found is None or at < html.rfind(">") + 1 or not _endless(found):
        add(html[at:])
    flush()
    return page, around


def _endless(found: re.Match) -> bool:
    """Whether a match is a comment or script that nothing ends."""
    return found[0].startswith("<!--") and not found[0].endswith("-->") or bool(
        found[1] and not re.search(r"</[a-z]+\s*>\Z", found[0][-40:], re.I))


def best_container(page: Page) -> int:
    """The container with most unlinked text; an inner one wins only if all else is links.

    An article or main element also wins if it holds nearly all of that text.
    """
    worth = [0] * len(page.parents)
    for block in page.blocks:
        worth[block.container] += len(block.text) - 2 * block.linked
    worth = _add_up(page.parents, worth)
    most = max(worth)
    depth = [0] * len(worth)
    for node in range(1, len(worth)):
        depth[node] = depth[page.parents[node]] + 1
    marked = lambda node: most > 0 and worth[node] >= 0.9 * most and page.names[node].split(".")[0] in ("article", "main")
    return max(range(len(worth)), key=lambda node: (marked(node), 0 if marked(node) else worth[node], depth[node]))


def main_text(html: str, agreed: str | None = None) -> str:
    """The text blocks inside the agreed path, or inside the page's best container, one per line.

    The agreed path counts only where it holds most of the page's unlinked text.
    """
    page = read_page(html)
    if agreed:
        inside, held, total = _inside(page, agreed), 0, 0
        for block in page.blocks:
            size = max(0, len(block.text) - block.linked)
            total += size
            held += size * inside[block.container]
        if held and 2 * held > total:
            return "\n".join(b.text for b in page.blocks if inside[b.container])
    inside = _inside(page, page.path(best_container(page)))
    return "\n".join(b.text for b in page.blocks if inside[b.container])


def _inside(page: Page, path: str) -> list[bool]:
    """For every container, whether it is the one at ``path`` or lies in it."""
    names, reached = path.split(">") if path else [], [0] * len(page.parents)
    for node in range(1, len(reached)):
        # how far a container has followed the path; -1 where it left it
        above = reached[page.parents[node]]
        reached[node] = above if above in (-1, len(names)) else above + 1 if page.names[node] == names[above] else -1
    return [far == len(names) for far in reached]


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Votes per host and path, already added up per batch."""
    for batch in batches:
        votes: dict[tuple[str, str], int] = defaultdict(int)
        for host, html in zip(*(c.to_pylist() for c in batch.columns)):
            page = read_page(html)
            if path := page.path(best_container(page)):
                votes[host, path] += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in votes], pa.string()), pa.array([k[1] for k in votes], pa.string()),
             pa.array(votes.values(), pa.int64())], names=["host", "path", "votes"])


def extract(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row; NULL html counts as empty."""
    host, html = host_and_path(F.col("url"))[0].alias("host"), F.coalesce("html", F.lit("")).alias("html")
    rows = pages.select("page_id", "url", host, html)
    votes = rows.select("host", "html").mapInArrow(_votes, "host string, path string, votes long")
    agreed = keep(votes.groupBy("host", "path").agg(F.sum("votes").alias("votes"))
                  .groupBy("host").agg(F.max_by("path", F.struct("votes", "path")).alias("path")))
    if agreed.count() <= MOST_HOSTS:
        rows = rows.join(F.broadcast(agreed), "host", "left")
    else:  # one host may have a large part of all pages, so its rows are dealt over several tasks
        salts = agreed.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        rows = rows.withColumn("salt", F.pmod(F.xxhash64("page_id", "url"), F.lit(SALTS)).cast("int")).join(
            salts, ["host", "salt"], "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(*row) for row in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return rows.select("page_id", "url", "html", "path").mapInArrow(
        run, f"page_id {kind}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract(read_table(spark, tables_dir, "pages"))
