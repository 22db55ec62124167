"""Main text of web pages by a minimum cut between content and boilerplate.

A page is a sequence of text blocks. What each block costs under either label becomes the
capacity to a terminal; blocks that are neighbours or stand close in the document tree are tied
together. The cheapest cut between the terminals labels all blocks of a page at once.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A comment, the body of an element that holds no text, a declaration, or a tag with its attributes.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|svg|iframe|object|select|textarea|title)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>|"
    r"<(/?)([a-zA-Z][^\s/>]*)((?:[^\"'>]|\"[^\"]*\"|'[^']*')*)>", re.S | re.I)
#: Elements that don't end a block of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold no main text, and those that hold it.
ASIDE = frozenset("nav footer aside form menu dialog button head fieldset".split())
MAIN = frozenset(("article", "main"))
#: Words in class, id or role that name parts around the main text.
AROUND = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo(?:tion)?|banner|cookies?|consent|notice|alert|sidebar|widget|"
    r"comments?|replies|reply|discussion|disqus|share|sharing|social|related|recommended|breadcrumbs?|menu|navbar|nav|navigation|"
    r"footer|masthead|subscribe|subscription|newsletter|signup|login|popup|modal|overlay|pagination|pager|toolbar|search|copyright|"
    r"contentinfo|complementary)(?:$|[\s_-])|(?:^|[\s_-])(?:site|page)-header(?:$|[\s_-])", re.I)
#: Those among them, in class or role, that name what others than the author write.
OTHERS = re.compile(r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo(?:tion)?|comments?|replies|reply|disqus)(?:$|[\s_-])", re.I)
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
NAMES = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)
#: Costs of a label against what the markup says, and against what the text looks like; ties between blocks.
SURE, LIKELY, NEAR, SAME_PARENT = 100, 6, 2, 4


@dataclass
class Element:
    tag: str
    parent: Element | None
    main: bool
    around: bool
    #: The nearest element whose name alone speaks against it, and whether that one holds running text.
    doubt: Element | None = None
    prose: bool = False


def is_prose(text: str, linked: int) -> bool:
    return text.count(" ") >= 11 and 2 * linked <= len(text)


def blocks(html: str) -> list[tuple[str, Element, int]]:
    """(text, element, characters inside links) of each block, in page order."""
    root = Element("", None, False, False)
    here, links = root, 0
    out: list[tuple[str, Element, int]] = []
    text: list[str] = []
    linked = at = 0
    # text inside a marked inline element is left out without ending the block
    muted, muted_in, depth = "", root, 0

    def close() -> None:
        nonlocal linked
        whole = " ".join(unescape("".join(text)).split())
        if whole:
            out.append((whole, here, linked))
        text.clear()
        linked = 0

    for found in MARKUP.finditer(html):
        if found.start() > at:
            part = html[at: found.start()]
            if not muted:
                text.append(part)
                linked += len(part) * (links > 0)
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br":
                text.append(" ")
            elif tag == "a":
                links = 0 if found[2] else 1
            if tag == muted:
                depth += -1 if found[2] else 1
                muted = muted if depth else ""
            elif not muted and not found[2] and tag not in VOID and tag != "a" and found[4] and not found[4].endswith("/") and here.tag != "pre":
                if HIDDEN.search(found[4]) or any(AROUND.search("".join(v)) for _, *v in NAMES.findall(found[4])):
                    muted, muted_in, depth = tag, here, 1
            continue
        if found[2]:
            up, ends = here, False
            while up.parent and up.tag != tag:
                ends |= up is muted_in
                up = up.parent
            close()
            if up.parent:
                if ends or up is muted_in:
                    muted = ""
                here = up.parent
            continue
        names = [(kind.lower(), "".join(v)) for kind, *v in NAMES.findall(found[4])] if found[4] else []
        if here.main and tag in HEADINGS:  # made from the heading's words
            names = [(kind, name) for kind, name in names if kind != "id"]
        named = any(AROUND.search(name) for _, name in names)
        # inside the main text a name may as well be the subject
        doubtful = named and here.main and not any(kind != "id" and OTHERS.search(name) for kind, name in names)
        around = tag in ASIDE or tag == "header" and not here.main or named and not doubtful or bool(found[4] and HIDDEN.search(found[4]))
        close()
        if tag in VOID:
            continue
        if tag in ("p", "li", *HEADINGS) and here.tag == tag:
            muted = "" if here is muted_in else muted
            here = here.parent
        # body and html carry names of the whole page
        around = around and tag not in ("html", "body", "article", "main")
        here = Element(tag, here, here.main or tag in MAIN, here.around or around, here.doubt)
        if doubtful and tag not in MAIN:
            here.doubt = here
    if not muted:
        text.append(html[at:])
    close()
    for whole, element, chars in out:
        if is_prose(whole, chars):
            while element:
                element.prose = True
                element = element.parent
    return out


def costs(text: str, element: Element, linked: int, has_main: bool) -> tuple[int, int]:
    """What it costs to call a block boilerplate, and to call it content."""
    if element.around or element.doubt and not element.doubt.prose:
        return 0, SURE
    if has_main:
        return (SURE, 0) if element.main else (0, SURE)
    words = text.count(" ") + 1
    if 2 * linked > len(text):
        return 0, LIKELY
    return (LIKELY, 0) if words >= 12 else (LIKELY // 2, 0) if element.tag in ("p", "h1", "h2", "h3", "pre", "blockquote") else (1, 2)


def minimum_cut(source: list[int], sink: list[int], ties: list[tuple[int, int, int]]) -> list[bool]:
    """Which nodes stay with the source in the cheapest cut (augmenting paths, shortest first)."""
    rest: list[dict[int, int]] = [{} for _ in source]
    for a, b, c in ties:
        rest[a][b] = rest[a].get(b, 0) + c
        rest[b][a] = rest[b].get(a, 0) + c
    flow = [min(a, b) for a, b in zip(source, sink)]
    source, sink = [a - f for a, f in zip(source, flow)], [b - f for b, f in zip(sink, flow)]
    while True:
        came = {v: -1 for v, c in enumerate(source) if c}
        queue = deque(came)
        end = None
        while queue and end is None:
            v = queue.popleft()
            for w, c in rest[v].items():
                if c and w not in came:
                    came[w] = v
                    if sink[w]:
                        end = w
                        break
                    queue.append(w)
        if end is None:
            return [v in came for v in range(len(source))]
        path = [end]
        while came[path[-1]] >= 0:
            path.append(came[path[-1]])
        least = min(sink[end], source[path[-1]], *(rest[a][b] for b, a in zip(path, path[1:])))
        sink[end] -= least
        source[path[-1]] -= least
        for b, a in zip(path, path[1:]):
            rest[a][b] -= least
            rest[b][a] += least


def main_text(html: str) -> str:
    """The blocks labelled as content, one a line."""
    found = blocks(html)
    has_main = any(e.main and not e.around for _, e, _ in found)
    keep, drop = zip(*(costs(*b, has_main) for b in found)) if found else ((), ())
    ties = [(k, k + 1, SAME_PARENT if a[1].parent is b[1].parent or a[1] is b[1] else NEAR) for k, (a, b) in enumerate(zip(found, found[1:]))]
    last: dict[int, int] = {}
    for k, (_, element, _) in enumerate(found):
        if (before := last.get(id(element.parent), k - 1)) < k - 1:
            ties.append((before, k, NEAR))
        last[id(element.parent)] = k
    content = minimum_cut(list(keep), list(drop), ties)
    return "\n".join(text for (text, _, _), c in zip(found, content) if c)


def _extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text = [main_text(h.as_py() or "") for h in batch.column(2)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(text, pa.string()), pa.array(map(len, text), pa.int64())],
                                         names=["id", "url", "text", "n_chars"])


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page: ``id_col``, ``url_col``, ``text`` and ``n_chars``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments
    are left out. Character references are decoded; white space inside a block becomes one space;
    blocks are joined by line breaks. Null html gives an empty text. Each row is taken by itself.
    """
    kinds = [pages.schema[c].dataType.simpleString() for c in (id_col, url_col)]
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).cast("string").alias("html"))
    return rows.mapInArrow(_extract, f"id {kinds[0]}, url {kinds[1]}, text string, n_chars long") \
        .withColumnsRenamed({"id": id_col, "url": url_col})


def page_texts(spark, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
