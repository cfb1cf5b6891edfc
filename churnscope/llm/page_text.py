"""Main text of web pages: what remains when the templates of each site are taken out.

Every block-level subtree outside the article is hashed and counted over the pages of its host. One
that recurs on a good part of them belongs to the site's template and is deleted. Lists of links are
also compared by their build alone, as the words of a menu may differ from page to page. Elements whose tag or
class name says that they are no running text go too, unless they hold an article. The article's own text is never judged by recurrence:
pages may well share paragraphs.

Pages are read in one pass that never goes back, so broken or deeply nested ones take no longer.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.common import broadcast_if_small, stored, text_or_empty

#: A subtree on so many different pages of a host, and on this share of them, is part of its template.
TEMPLATE_PAGES = 5
TEMPLATE_SHARE = 0.25
#: A subtree with several links is a list of links if so much of its text stands in them.
LINK_SHARE = 0.8
# Elements that hold no main text of their own, and whole names in class, id or role that say the same.
DROPPED_TAGS = frozenset("head script style noscript template nav footer aside form button select iframe svg canvas dialog menu".split())
DROPPED_NAMES = re.compile(
    r"(?i)(?<!\S)(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|newsletter|subscribe|"
    r"sidebar|side|menu|nav\w*|breadcrumbs?|footer|comments?|replies|respond|share|social|related|widget)(?!\S)"
)
# In an article, these hold its headline.
HEADER_NAMES = re.compile(r"(?i)(?<!\S)(?:header|masthead)(?!\S)")
ARTICLE_TAGS = frozenset(("article", "main"))
# Elements that start a text block of their own.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 "
    "h5 h6 header hr html legend li main nav ol p pre section summary table tbody td tfoot th thead title tr ul".split()
)
EMPTY_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# A tag or declaration that never ends goes on to the end of the page; a quote that is never closed is a character like others.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|"
    r"<(/?)([A-Za-z][^\s/>]*)((?:[^>\"']+|\"[^\"]*\"|'[^']*'|[\"'])*)(?:>|\Z)", re.S
)
_NAMES = re.compile(r"(?i)\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))")
_RAW_END = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in ("script", "style", "textarea", "title")}


def _digest(parts: list[str]) -> int:
    return xxhash.xxh3_64_intdigest("\0".join(parts).encode("utf-8", "surrogatepass")) - (1 << 63)


@dataclass(slots=True, eq=False)
class Element:
    tag: str
    article: bool
    above: Element | None
    dropped: bool  # by its own tag and names; whether it holds an article is known at the page's end
    content: list[str]  # its start tag, own text and the digests of its children
    build: list[str]  # its tag, names and the builds of its children, equal neighbours once
    holds_article: bool = False
    letters: int = 0
    linked_letters: int = 0
    links: int = 0

    def digests(self) -> list[int]:
        """Tell the element around about this one, and return what identifies it if it may be a template."""
        content, build = _digest(self.content), _digest(self.build)
        if self.tag == "a":
            self.links, self.linked_letters = 1, self.letters
        if above := self.above:
            above.content.append(str(content))
            if above.build[-1] != str(build):
                above.build.append(str(build))
            above.letters += self.letters
            above.linked_letters += self.linked_letters
            above.links += self.links
        if self.tag not in BLOCK_TAGS or self.article or self.holds_article or self.tag in ("html", "body"):
            return []
        return [content, build] if self.links > 1 and self.linked_letters >= LINK_SHARE * self.letters else [content]


def _walk(page: str) -> Iterator[tuple[str, int, int, Element | None]]:
    """Text runs ("text"), line breaks ("space"), element starts ("start") and ends ("end") and block borders ("block") in page order.

    Unclosed elements end with the element around them, an open p with the next block, and an open li with the next one.
    """
    stack: list[Element] = []
    blocks: list[int] = []  # places of the open blocks in the stack
    open_tags: Counter[str] = Counter()
    at, size = 0, len(page)
    while at < size:
        match = _TOKEN.search(page, at)
        start = match.start() if match else size
        if start > at:
            yield "text", at, start, stack[-1] if stack else None
        if match is None:
            break
        at = match.end()
        tag = (match[2] or "").lower()
        if not tag:
            continue
        if tag == "br":
            yield "space", start, at, stack[-1] if stack else None
        if tag in BLOCK_TAGS:
            yield "block", at, at, None
        closes = len(stack)
        if match[1] and open_tags[tag]:
            closes = next(i for i in range(len(stack) - 1, -1, -1) if stack[i].tag == tag)
        elif not match[1] and tag in BLOCK_TAGS and blocks and stack[blocks[-1]].tag in ("p", "li" if tag == "li" else "p"):
            closes = blocks[-1]
        while len(stack) > closes:
            element = stack.pop()
            open_tags[element.tag] -= 1
            if blocks and blocks[-1] == len(stack):
                blocks.pop()
            yield "end", at, at, element
        if match[1] or tag in EMPTY_TAGS:
            continue
        above = stack[-1] if stack else None
        article = tag in ARTICLE_TAGS or bool(above and above.article)
        names = " ".join(filter(None, (x for found in _NAMES.findall(match[3]) for x in found))) if "=" in match[3] else ""
        dropped = tag in DROPPED_TAGS or (tag == "header" and not article)
        if names and not dropped and tag not in ARTICLE_TAGS and tag not in ("html", "body"):
            dropped = bool(DROPPED_NAMES.search(names) or (not article and HEADER_NAMES.search(names)))
        if tag in BLOCK_TAGS:
            blocks.append(len(stack))
        open_tags[tag] += 1
        stack.append(Element(tag, article, above, dropped, [match[0]], [f"{tag} {names}"]))
        yield "start", start, at, stack[-1]
        if tag in ARTICLE_TAGS:
            while above and not above.holds_article:
                above.holds_article, above = True, above.above
        if tag in _RAW_END:
            close = _RAW_END[tag].search(page, at)
            at = close.start() if close else size
    while stack:
        yield "end", size, size, stack.pop()


def subtree_hashes(page: str) -> list[int]:
    """Distinct hashes of the block-level subtrees that lie outside the article and don't hold it.

    A list of links has a second one, of its build without its words.
    """
    found: set[int] = set()
    for kind, start, end, element in _walk(page):
        if kind == "text" and element:
            element.content.append(page[start:end])
            element.letters += len(page[start:end].strip())
        elif kind == "end":
            found.update(element.digests())
    return list(found)


def main_text(page: str, templates: frozenset[int] = frozenset()) -> str:
    """Blocks of the page without dropped elements and template subtrees, one to a line."""
    elements, runs, blocks, block = [], [], [], []
    recurring = set()
    for kind, start, end, element in _walk(page):
        if kind == "start":
            elements.append(element)
        elif kind != "end":
            runs.append((kind, start, end, element))
        if templates and kind == "text" and element:
            element.content.append(page[start:end])
            element.letters += len(page[start:end].strip())
        elif templates and kind == "end" and not templates.isdisjoint(element.digests()):
            recurring.add(element)
    for element in elements:  # those around an element come before it
        own = element in recurring or (element.dropped and not element.holds_article)
        element.dropped = own or bool(element.above and element.above.dropped)
    for kind, start, end, element in [*runs, ("block", len(page), len(page), None)]:
        if kind != "block":
            if not (element and element.dropped):
                block.append(page[start:end] if kind == "text" else " ")
        elif block:
            blocks.append(" ".join(html.unescape("".join(block)).split()))
            block = []
    return "\n".join(filter(None, blocks))


def _host(url: str):
    return F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^(?:[A-Za-z][\w+.-]*:)?//([^/?#]*)", 1))


def extracted_pages(pages: DataFrame, template_pages: int = TEMPLATE_PAGES, template_share: float = TEMPLATE_SHARE) -> DataFrame:
    """page_id, url and the main text of every row of ``pages`` (page_id, url, html).

    Pages without a host are taken as one site. Equal pages count once as evidence for a template.
    Null and empty pages have an empty text. Other columns are ignored.
    """
    rows = pages.select("page_id", "url", _host("url").alias("host"), text_or_empty("html").alias("html"))

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for host, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = xxhash.xxh3_64_intdigest(page.encode("utf-8", "surrogatepass")) - (1 << 63)
                out += [(host, subtree, own) for subtree in (None, *subtree_hashes(page))]  # null stands for the page itself
            columns = list(zip(*out)) or [[], [], []]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64()))], ["host", "subtree", "page"])

    seen = rows.select("host", "html").mapInArrow(outline, "host string, subtree long, page long").distinct()
    recurring = stored(seen.groupBy("host", "subtree").agg(F.count("*").alias("pages")).where(F.col("pages") >= template_pages), "recurring")
    sizes = recurring.where("subtree is null").select("host", F.col("pages").alias("all_pages"))
    # Few subtrees can be on so large a share of a host's pages, however many pages it has.
    common = recurring.where("subtree is not null").join(sizes, "host").where(F.col("pages") >= template_share * F.col("all_pages"))
    templates = stored(common.groupBy("host").agg(F.collect_list("subtree").alias("templates")), "templates")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, frozenset[int]] = {}
        for batch in batches:
            texts = []
            for host, page, own in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), batch.column("templates")):
                if host not in known:
                    known[host] = frozenset(own.as_py() or ())
                texts.append(main_text(page, known[host]))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return rows.join(broadcast_if_small(templates), "host", "left").mapInArrow(extract, "page_id long, url string, text string")
