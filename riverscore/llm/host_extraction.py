"""Main text of web pages, by the container that a host's pages agree on.

Every page scores its containers by the running text they hold. A container is
known by its path of tags and classes, with digits taken out, so that pages of
one template share it; the path is kept as a hash. The scores are summed per host and path. The path that wins is
widened to the container that most of the host's pages need to keep headings and
text beside it, and each page is read again from there. A page without that path
is read from its own best container.
"""

from __future__ import annotations

import html
import re
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from riverscore.llm.batches import text_slices
from riverscore.sources.workspace import shared_dir

_OTHER_MARKUP = r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>|"
_NAME = r"<(/?)([A-Za-z][^\s/>]*)"
_TAG = re.compile(_OTHER_MARKUP + _NAME + r"""(?:((?:[^>"']++|"[^"]*"|'[^']*')*+)>|([^>]*)>)""", re.DOTALL)
#: From a quote on that is never closed, quotes mean nothing.
_UNQUOTED_TAG = re.compile(_OTHER_MARKUP + _NAME + r"()([^>]*)>", re.DOTALL)
_MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"\shidden(?=[\s/]|\Z)|\shidden\s*=\s*[\"']?(?!false)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.IGNORECASE)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements whose content is code or other raw text.
_RAW = {"script", "style", "noscript", "template", "textarea", "iframe", "svg", "title", "select"}
#: Elements that never hold the main text.
_OUTSIDE = _RAW | {"head", "nav", "header", "footer", "aside", "form", "button", "menu", "dialog"}
#: Words in a class, id or role that mark a part as no main text.
_OUTSIDE_MARKS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer form header masthead menu modal nav navbar navigation navigationbar newsletter notice "
    "popup promo promoted promotion related reply replies respond share sharing sidebar signup skip social sponsor "
    "sponsored subscribe subscription toolbar widget".split()
)
#: Those of them that always count, even on an element named for the main text.
_OTHER_ARTICLES = {"ad", "advert", "comment", "comments", "related", "replies", "reply", "sponsored"}
#: The others count on a part with at most this share of the page's running text.
MOST_OUTSIDE = 0.5
_HEADLINES = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements that can hold the main text, and so take part in the vote.
_CONTAINERS = {"body", "main", "article", "section", "div", "td"}
#: Elements named for the main text count for more.
_WEIGHTS = {"article": 4.0, "main": 2.0}
#: Elements of a form in which no running text stands, and those that a visitor fills in or presses.
_LABELS = {"a", "button", "label", "legend"}
_CONTROLS = {"input", "select", "textarea", "button"}
_HIDDEN_INPUT = re.compile(r"""type\s*=\s*["']?hidden""", re.IGNORECASE)
#: A form with less running text than this for each control, and once more, is there to be filled in.
LEAST_BESIDE_CONTROL = 50

#: Running text beside the best container counts from this length on.
LEAST_BESIDE = 60
#: Elements inside a line of text; all others begin a new block.
_INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark output q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())


@dataclass(slots=True)
class _Container:
    #: Depth and hash of the path, so that outer ones sort first.
    path: str
    tag: str
    begin: int
    end: int = -1
    score: float = 0.0
    around: _Container | None = None


class _Tags:
    """The tags of a page, found in one pass forward however broken they are."""

    def __init__(self, source: str):
        self.source, self.end, self.pattern = source, source.rfind(">") + 1, _TAG

    def after(self, at: int) -> tuple[int, int, str, str, str] | None:
        """Start and end of the next tag, its slash, name and attributes; other markup has no name."""
        if not (match := self.pattern.search(self.source, at, self.end)):
            return None
        if match[4] is not None:
            self.pattern = _UNQUOTED_TAG
        end = match.end()
        if end == self.end and match[0].startswith(("<!--", "<![")) and not match[0].endswith(("-->", "]]>")):
            end = len(self.source)
        return match.start(), end, match[1] or "", (match[2] or "").lower(), match[3] or match[4] or ""


@dataclass
class _Page:
    """Blocks of text in page order, and the containers around them."""

    blocks: list[str] = field(default_factory=list)
    containers: list[_Container] = field(default_factory=list)
    #: Places of the blocks that are headings or running text.
    telling: list[int] = field(default_factory=list)

    def widened(self) -> dict[str, str]:
        """For each path, the nearest one that also holds the headings and running text around it.

        Elements named for the main text are taken at their word.
        """
        held: dict[str, int] = {}
        for c in self.containers:  # outer ones come first
            held[c.path] = held.get(c.path, 0) + bisect_left(self.telling, c.end) - bisect_left(self.telling, c.begin)
        found: dict[str, str] = {}
        for c in self.containers:
            outer = c.around.path if c.around else None
            if outer is None or c.tag in _WEIGHTS:
                found[c.path] = c.path
            elif held[outer] > held[c.path] or found[outer] != outer:
                found[c.path] = found[outer]
            else:
                found[c.path] = c.path
        return found

    def text(self, path: str | None) -> str:
        """Text of the containers at ``path``, or of the best one if there is none."""
        found = [c for c in self.containers if c.path == path]
        if not any(any(self.blocks[c.begin : c.end]) for c in found):
            best = max(self.containers, key=lambda c: c.score)
            wide = self.widened()[best.path]
            found = [best] if wide == best.path else [c for c in self.containers if c.path == wide]
        parts, at = [], 0
        for container in found:  # a container inside one already taken adds nothing
            parts += self.blocks[max(at, container.begin) : container.end]
            at = max(at, container.end)
        return " ".join(filter(None, parts))


def _raw_end(source: str, tag: str, at: int) -> int:
    end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(source, at)
    return end.end() if end else len(source)


def _wraps_text(tags: _Tags, at: int) -> bool:
    """Whether the form whose content begins at ``at`` stands around parts of the page."""
    size, controls, label = 0, 0, ""
    while found := tags.after(at):
        start, end, closing, tag, marks = found
        if not label:
            size += len(" ".join(tags.source[at:start].split()))
        at = end
        if tag == "form":
            break
        if closing:
            label = "" if tag == label else label
            continue
        if tag in ("article", "main", "nav", "h1"):
            return True
        controls += tag in _CONTROLS and not _HIDDEN_INPUT.search(marks)
        if tag in _RAW:
            at = _raw_end(tags.source, tag, at)
        elif tag in _LABELS:
            label = tag
    return size >= LEAST_BESIDE_CONTROL * (controls + 1)


@dataclass(slots=True)
class _Open:
    """An element that isn't closed yet."""

    tag: str
    container: _Container
    #: Whether its content can't be main text.
    shut: bool = False
    #: Number of the nearest part whose class says that it is no main text, 0 for none.
    mark: int = 0
    #: Whether its class says so inside a line of text.
    inline: bool = False


@dataclass(slots=True)
class _Block:
    text: str
    worth: int
    heading: bool
    container: _Container
    mark: int


def _judged(page: _Page, blocks: list[_Block], marks: list[int]) -> None:
    """Leave out marked parts that hold little running text; score containers by the rest.

    ``marks`` names the marked part around each marked part.
    """
    held = [0] * len(marks)
    for block in blocks:
        held[block.mark] += block.worth if len(block.text) >= LEAST_BESIDE else 0
    for mark in range(len(marks) - 1, 0, -1):
        held[marks[mark]] += held[mark]
    kept = [True] * len(marks)
    for mark in range(1, len(marks)):
        kept[mark] = kept[marks[mark]] and held[mark] > MOST_OUTSIDE * held[0]
    for place, block in enumerate(blocks):
        page.blocks.append(block.text if kept[block.mark] else "")
        if not kept[block.mark]:
            continue
        if block.worth > 0 and (block.heading or len(block.text) >= LEAST_BESIDE):
            page.telling.append(place)
        # Long blocks that aren't links speak for their container, and less for those around it.
        worth, container = float(block.worth), block.container
        while worth >= 1 and container:
            container.score += worth
            worth, container = worth / 2, container.around


def read_page(source: str) -> _Page:
    """Split a page into blocks, leaving out what can't be main text."""
    page, tags = _Page(), _Tags(source)
    root = _Container("", "", 0)
    page.containers.append(root)
    stack, names = [_Open("", root)], Counter()
    blocks: list[_Block] = []
    marks = [0]
    piece: list[str] = []
    linked = links = at = 0
    # Whether the block has text that no inline mark speaks against.
    plain_text = False

    def close_block(heading: bool = False) -> None:
        nonlocal linked, plain_text
        if piece and plain_text and (text := " ".join(html.unescape("".join(piece)).split())):
            blocks.append(_Block(text, max(0, len(text) - 2 * linked), heading, stack[-1].container, stack[-1].mark))
        piece.clear()
        linked, plain_text = 0, False

    length = len(source)
    while at < length:
        found = tags.after(at)
        inner = stack[-1]
        if not inner.shut and (text := source[at : found[0] if found else length]):
            piece.append(text)
            linked += len(text) if links else 0
            plain_text = plain_text or not inner.inline and not text.isspace()
        if not found:
            break
        _, at, closing, tag, attributes = found
        if not tag:
            continue
        if tag not in _INLINE:
            close_block(heading=bool(closing) and tag in ("h1", "h2"))
        if closing:
            if tag == "a":
                links = max(0, links - 1)
            while names[tag]:
                last = stack.pop()
                names[last.tag] -= 1
                if last.container is not stack[-1].container:
                    last.container.end = len(blocks)
                if last.tag == tag:
                    break
            continue
        if tag == "a":
            links += 1
        if tag in _VOID or attributes.endswith("/") and tag in _RAW:
            continue
        if tag in _RAW:
            at = _raw_end(source, tag, at)
            continue
        inner = stack[-1]
        classes = [a or b or c for a, b, c in _MARKS.findall(attributes)]
        words = {word.lower() for word in _WORDS.findall(" ".join(classes))}
        wraps = tag == "form" and not inner.shut and _wraps_text(tags, at)
        telling = set() if tag == "body" or tag in _HEADLINES else _OTHER_ARTICLES if tag in _WEIGHTS else _OUTSIDE_MARKS
        marked = bool(words & (telling - {"form"} if wraps else telling))
        inline = marked and tag in _INLINE
        hidden = tag != "body" and attributes and _HIDDEN.search(attributes)
        shut = inner.shut or tag in _OUTSIDE and not wraps or bool(hidden) or marked and not inline and bool(words & _OTHER_ARTICLES)
        if wraps and not shut and not marked:
            continue
        opened = _Open(tag, inner.container, shut, inner.mark, inner.inline or inline)
        if marked and not inline and not shut:
            marks.append(inner.mark)
            opened.mark = len(marks) - 1
        if tag in _CONTAINERS and not shut:
            name = ".".join([tag, *sorted({re.sub(r"\d+", "", x) for c in classes for x in c.lower().split()})])
            depth = int(inner.container.path[:8] or 0) + 1
            path = f"{depth:08}{xxhash.xxh3_64_hexdigest(f'{inner.container.path}>{name}')}"
            opened.container = _Container(path, tag, len(blocks), around=inner.container)
            page.containers.append(opened.container)
        elif not shut and tag not in ("ul", "ol", "table", "blockquote", "figure", "html") and not words:
            continue  # paragraphs and inline elements are often left open and matter to no one
        stack.append(opened)
        names[tag] += 1
    close_block()
    _judged(page, blocks, marks)
    for container in page.containers:
        if container.end < 0:
            container.end = len(blocks)
        container.score *= _WEIGHTS.get(container.tag, 1.0)
    return page


def _host(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))


def host_paths(pages: DataFrame, url: str = "url", source: str = "html") -> DataFrame:
    """Vote on the path of the main text: one row with ``host`` and ``path`` per host.

    Ties go to the outermost path.
    """

    kinds = pa.schema([("host", pa.string()), ("path", pa.string()), ("wide", pa.string()), ("score", pa.float64()), ("pages", pa.int64())])

    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "html"):
            sums: dict[tuple[str, str, str], tuple[float, int]] = {}
            for host, page in zip(part.column("host").to_pylist(), part.column("html").to_pylist()):
                best: dict[str, float] = {}
                read = read_page(page or "")
                for container in read.containers:
                    best[container.path] = max(container.score, best.get(container.path, 0.0))
                top = max(best.values()) or 1.0  # every page has the same say, however long it is
                wide = read.widened()
                for path, score in best.items():
                    total, count = sums.get((host, path, wide[path]), (0.0, 0))
                    sums[host, path, wide[path]] = total + score / top, count + 1
            yield pa.RecordBatch.from_pylist(
                [{"host": h, "path": p, "wide": w, "score": score, "pages": count} for (h, p, w), (score, count) in sums.items()], kinds
            )

    rows = pages.select(_host(F.col(f"`{url}`")).alias("host"), F.col(f"`{source}`").cast("string").alias("html"))
    voted = rows.mapInArrow(votes, "host string, path string, wide string, score double, pages long")
    scored = voted.groupBy("host", "path", "wide").agg(F.sum("score").alias("score"), F.sum("pages").alias("pages"))
    # Of two equally common widths, the wider one loses nothing. Its path sorts first.
    widest = F.min_by("wide", F.struct(-F.col("pages"), "wide")).alias("wide")
    scored = scored.groupBy("host", "path").agg(F.sum("score").alias("score"), widest)
    return scored.groupBy("host").agg(F.min_by("wide", F.struct(-F.round("score", 6), "path")).alias("path"))


def extract_main_text(pages: DataFrame, key: str = "page_id", url: str = "url", source: str = "html") -> DataFrame:
    """The main text of each page: ``key``, ``url`` and ``text``.

    A null or empty page, or one that is all menus and scripts, has an empty
    text. Pages without a host vote together. Repeated rows stay repeated.
    """
    rows = pages.select(
        F.col(f"`{key}`"), F.col(f"`{url}`"), F.col(f"`{source}`").cast("string").alias("html"), _host(F.col(f"`{url}`")).alias("host")
    )
    # Once written, the paths have a known size: Spark broadcasts them if they are few, and leaves the pages in place.
    written = f"{shared_dir(pages.sparkSession)}/riverscore/host-paths-{uuid.uuid4().hex}"
    host_paths(pages, url, source).write.parquet(written)
    paths = pages.sparkSession.read.parquet(written)
    chosen = rows.join(paths, "host", "left").select(key, url, "html", "path")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "html"):
            texts = [read_page(page or "").text(path) for page, path in zip(*(part.column(c).to_pylist() for c in ("html", "path")))]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())], names=[key, url, "text"])

    kinds = dict(chosen.dtypes)
    return chosen.mapInArrow(read, f"`{key}` {kinds[key]}, `{url}` {kinds[url]}, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every crawled page, with its length in characters."""
    found = extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
