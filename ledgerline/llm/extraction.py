"""Main text of web pages: names of elements first, then wrappers inferred from each host's pages.

A page's main part is its <article> elements, else <main>, else the whole page, without what
elements or their names mark as menus, notices, adverts, forms, comments and the like. An
element that holds the page's largest article is never such a thing, whatever its name.

Names do not tell everything. Pages of a host come from templates, so their main parts are
aligned one after the other into a *wrapper*, a regular expression without alternatives:

* text that all pages have is template, text that differs becomes a slot,
* tokens that only some pages have become optional,
* tokens that follow each other again and again become a repeated group.

A page is matched to its host's wrapper, and containers in which all text is template are left
out: a slogan or an advert that every page repeats. Text beside a slot stays, so headings that
many articles share are kept. Hosts with fewer than :data:`MIN_PAGES` different pages tell too
little about their templates and lose nothing, nor do pages without any slot.

Pages are aligned within an Arrow batch, and the batches' wrappers in groups of bounded size, in
as many rounds as the largest host needs. Wrappers are small; pages meet theirs in a join.

The text of a block has its character references decoded and white space made single; blocks
are joined by a line feed in page order. Null or empty html gives an empty text, and so does a
page without text outside boilerplate. A url without a host belongs to the host "", whose pages
share no template. Repeated rows are returned each; columns other than page_id, url and html
are not used.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import stored

MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<[!?][^>]*>"
    r"""|<(/?)([a-zA-Z][^\s/<>]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^<>])*+)>""",
    re.S,
)
NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

# Elements whose content is no text of the page.
HIDDEN = frozenset("script style template noscript svg iframe select button textarea title".split())
# Elements that hold others and shape a page, and those that only end a block of text.
CONTAINERS = frozenset("head body article main section div nav header footer aside form ul ol dl table figure".split())
BLOCKS = CONTAINERS | frozenset(
    "html p h1 h2 h3 h4 h5 h6 hgroup li dt dd tr td th caption thead tbody tfoot blockquote pre hr figcaption "
    "address details summary fieldset legend dialog search center".split()
)
BOILERPLATE = frozenset("nav header footer aside form head".split())

# Words of classes, ids and roles. Those that mark boilerplate wherever a class has them:
ALWAYS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored cookie cookies consent newsletter popup modal "
    "breadcrumb breadcrumbs comment comments disqus replies".split()
)
# Those that mark it if the name has nothing but them and words of layout:
NOTICES = ALWAYS | frozenset(
    "promo promos promotion banner notice notices alert alerts sidebar menu menus nav navbar navigation footer header "
    "share sharing social related subscribe complementary contentinfo".split()
)
LAYOUT = frozenset(
    "site page main top bottom left right primary secondary global list box wrap wrapper container inner outer widget "
    "widgets area bar block section link links button buttons post posts article articles entry item items content body "
    "text panel overlay dialog row col column slot unit fixed sticky mobile desktop thread form icons media".split()
)
COMMENTS = frozenset("comment comments disqus replies".split())
NEGATIONS = frozenset("no non not has with without".split())

MIN_PAGES = 5
# So many wrappers are aligned in one task.
GROUP = 64


def notice_words(attributes: str) -> set[str]:
    """Words in an element's class, id or role that mark it as boilerplate."""
    found: set[str] = set()
    for kind, *values in NAMES.findall(attributes):
        for name in "".join(values).split():
            words = [x.lower() for x in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)]
            marks = NOTICES.intersection(words)
            if not marks or words[0] in NEGATIONS:
                continue
            if all(x in NOTICES or x in LAYOUT for x in words):
                found |= marks
            elif kind.lower() == "class":
                found |= marks & ALWAYS
    return found


@dataclass
class Page:
    """Containers in page order (0 is the page itself), and the page as (kind, container, text) tokens."""

    names: list[str] = field(default_factory=lambda: [""])
    parents: list[int] = field(default_factory=lambda: [0])
    marks: list[set[str]] = field(default_factory=lambda: [set()])
    tokens: list[tuple[str, int, str]] = field(default_factory=list)

    def main_part(self) -> list[tuple[str, int, str]]:
        """The tokens of the page's main part."""
        size = [0] * len(self.names)
        for kind, node, text in self.tokens:
            if kind == "#":
                size[node] += len(text)
        for node in range(len(size) - 1, 0, -1):
            size[self.parents[node]] += size[node]
        commented = [False] * len(size)
        for node in range(1, len(size)):
            commented[node] = commented[self.parents[node]] or bool(COMMENTS & self.marks[node])
        holders = set()
        for name in ("article", "main"):
            found = [k for k, x in enumerate(self.names) if x == name and size[k] and not commented[k]]
            if found:
                node = max(found, key=lambda k: size[k])
                while node:
                    holders.add(node)
                    node = self.parents[node]
                break

        clean, within = [True] * len(size), [""] * len(size)
        for node in range(1, len(size)):
            parent, name = self.parents[node], self.names[node]
            marks = self.marks[node]
            if 2 * size[node] > size[0]:
                # A layout with a sidebar, not the sidebar.
                marks = marks - {"sidebar"}
            # Within an article, a header holds its heading.
            header = name == "header" or marks == {"header"}
            boilerplate = not within[parent] if header else bool(marks) or name in BOILERPLATE
            clean[node] = node in holders or (clean[parent] and not boilerplate)
            within[node] = name if name == "article" or (name == "main" and not within[parent]) else within[parent]
        kept = [x for x in self.tokens if clean[x[1]]]
        for name in ("article", "main"):
            inside = [x for x in kept if within[x[1]] == name]
            if any(kind == "#" for kind, _, _ in inside):
                return inside
        return kept


def read_page(page: str) -> Page:
    """Split html into containers and blocks of text."""
    out = Page()
    open_nodes = [0]
    text: list[str] = []
    unclosed: set[str] = set()
    place = 0

    def flush() -> None:
        words = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if words:
            out.tokens.append(("#", open_nodes[-1], words))

    while m := MARKUP.search(page, place):
        text.append(page[place : m.start()])
        place = m.end()
        name = (m[2] or "").lower()
        if name in HIDDEN and not m[1] and not m[3].endswith("/") and name not in unclosed:
            end = re.compile(rf"</{name}\s*>", re.I).search(page, place)
            if end:
                place = end.end()
            elif name in ("script", "style"):
                place = len(page)
            else:
                # Without its end, only the tag itself goes.
                unclosed.add(name)
        if name == "br":
            text.append(" ")
        if name not in BLOCKS:
            continue
        flush()
        if name not in CONTAINERS:
            continue
        if not m[1]:
            out.names.append(name)
            out.parents.append(open_nodes[-1])
            out.marks.append(set() if name in ("body", "main") else notice_words(m[3]))
            open_nodes.append(len(out.names) - 1)
            out.tokens.append(("<", open_nodes[-1], ""))
        elif any(out.names[x] == name for x in open_nodes):
            while True:
                closed = open_nodes.pop()
                out.tokens.append((">", closed, ""))
                if out.names[closed] == name:
                    break
    text.append(page[place:])
    flush()
    return out


def outline(page: Page) -> list[str]:
    """The main part's containers and texts; a text is its container's name and a digest."""
    return [
        f"#{page.names[node]}={hashlib.md5(text.encode('utf-8', 'replace')).hexdigest()[:16]}"
        if kind == "#"
        else kind + page.names[node]
        for kind, node, text in page.main_part()
    ]


def slot(token: str) -> str:
    """A text token as a slot for any text; other tokens unchanged."""
    name, given, digest = token.partition("=")
    return name + "*" + digest[16:] if given else token


def _marked(token: str, marks: str) -> str:
    return token.rstrip("?+") + "?" * ("?" in marks) + "+" * ("+" in marks)


def _marks(token: str) -> str:
    return token[len(token.rstrip("?+")) :]


def fold(wrapper: list[str]) -> list[str]:
    """Runs of a repeated group of up to eight tokens written once; its tokens get a ``+``."""
    out: list[str] = []
    bare: list[str] = []
    for item in wrapper:
        out.append(item)
        bare.append(item.rstrip("?+"))
        for size in range(1, min(8, len(bare) // 2) + 1):
            if bare[-1] == bare[-1 - size] and bare[-size:] == bare[-2 * size : -size]:
                # What was optional in either copy stays optional.
                both = zip(out[-2 * size : -size], out[-size:], strict=True)
                out[-2 * size :] = [_marked(a, _marks(a) + _marks(b) + "+") for a, b in both]
                del bare[-size:]
                break
    return out


def align(wrapper: list[str], other: list[str]) -> list[str]:
    """One wrapper that fits all pages of both.

    Texts that both have hold the alignment together. Between them, other texts become slots
    and tokens that only one of them has become optional.
    """
    shared = {x.rstrip("?+") for x in wrapper if "=" in x} & {x.rstrip("?+") for x in other if "=" in x}
    places = [[k for k, x in enumerate(side) if x.rstrip("?+") in shared] for side in (wrapper, other)]
    texts = [[side[k].rstrip("?+") for k in at] for side, at in zip((wrapper, other), places, strict=True)]
    out: list[str] = []
    i = k = 0
    for block in SequenceMatcher(None, *texts).get_matching_blocks():
        for step in range(block.size):
            j, m = places[0][block.a + step], places[1][block.b + step]
            out += _between(wrapper[i:j], other[k:m])
            out.append(_marked(wrapper[j], _marks(wrapper[j]) + _marks(other[m])))
            i, k = j + 1, m + 1
    return fold(out + _between(wrapper[i:], other[k:]))


def _between(a: list[str], b: list[str]) -> list[str]:
    a, b = fold([slot(x) for x in a]), fold([slot(x) for x in b])
    if a == b:
        return a
    out: list[str] = []
    steps = SequenceMatcher(None, [x.rstrip("?+") for x in a], [x.rstrip("?+") for x in b]).get_opcodes()
    for step, i, j, k, m in steps:
        if step == "equal":
            out += [_marked(x, _marks(x) + _marks(y)) for x, y in zip(a[i:j], b[k:m], strict=True)]
        else:
            out += [_marked(x, _marks(x) + "?") for x in a[i:j] + b[k:m]]
    return out


def align_all(outlines: list[list[str]]) -> list[str]:
    """One wrapper for many outlines. Texts that some of them lack are slots from the start, which
    leaves few different outlines to align."""
    common = set.intersection(*({x.rstrip("?+") for x in one if "=" in x} for one in outlines))
    opened = dict.fromkeys(
        tuple(fold([x if x.rstrip("?+") in common else slot(x) for x in one])) for one in outlines
    )
    wrapper: list[str] | None = None
    for one in sorted(opened, key=lambda x: (-len(x), x)):
        wrapper = list(one) if wrapper is None else align(wrapper, list(one))
    return wrapper or []


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper, pages) from all pages (host, html)."""
    columns = "host string, wrapper string, pages bigint"

    def outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts: dict[str, set[str]] = {}
            for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
                hosts.setdefault(host, set()).add("\n".join(outline(read_page(page or ""))))
            merged = ["\n".join(align_all([x.split("\n") for x in found])) for found in hosts.values()]
            counts = [len(x) for x in hosts.values()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(hosts), pa.string()), pa.array(merged, pa.string()), pa.array(counts, pa.int64())],
                ["host", "wrapper", "pages"],
            )

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        wrapper = "\n".join(align_all([x.split("\n") for x in group["wrapper"]]))
        return pd.DataFrame({"host": [group["host"].iloc[0]], "wrapper": [wrapper], "pages": [group["pages"].sum()]})

    found = stored(pages.where("host <> ''").select("host", "html").mapInArrow(outlines, columns), "wrappers")
    while True:
        # Equal wrappers are one.
        found = found.groupBy("host", "wrapper").agg(F.sum("pages").alias("pages"))
        sizes = found.groupBy("host").agg(F.count("*").alias("wrappers")).where(f"wrappers > {GROUP}")
        if sizes.isEmpty():
            return found.groupBy("host").applyInPandas(merge, columns)
        shares = F.ceil(2 * F.coalesce("wrappers", F.lit(1)) / GROUP)
        parts = found.join(sizes, "host", "left").withColumn("share", F.pmod(F.xxhash64("wrapper"), shares))
        found = stored(parts.groupBy("host", "share").applyInPandas(merge, columns), "wrappers")


def infer_templates(pages: DataFrame) -> DataFrame:
    """(host, template): texts that every page of a host has, where enough pages tell."""
    every = F.expr("transform(filter(split(wrapper, '\n'), x -> x LIKE '%=%' AND x NOT LIKE '%?%'), x -> rtrim('+', x))")
    wrappers = infer_wrappers(pages).where(F.col("pages") >= MIN_PAGES)
    return wrappers.select("host", every.alias("template")).where("size(template) > 0")


def page_text(html_text: str, template: frozenset[str] = frozenset()) -> str:
    """The main part's text, without containers that hold only texts of the host's template."""
    page = read_page(html_text)
    blocks = [(node, text) for kind, node, text in page.main_part() if kind == "#"]
    if template and blocks:
        tokens = [x for x in outline(page) if x[0] == "#"]
        varied = [False] * len(page.names)
        for (node, _), token in zip(blocks, tokens, strict=True):
            varied[node] |= token not in template
        for node in range(len(varied) - 1, 0, -1):
            varied[page.parents[node]] |= varied[node]
        if varied[0]:
            blocks = [x for x in blocks if varied[x[0]]]
    return "\n".join(text for _, text in blocks)


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every row of ``pages`` (page_id, url, html)."""
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)", 1))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    templates = stored(infer_templates(pages), "templates")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column("html").to_pylist(), batch.column("template").to_pylist(), strict=True)
            texts = [page_text(page or "", frozenset(template or ())) for page, template in rows]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    return (
        pages.join(templates, "host", "left")
        .select("page_id", "url", "html", "template")
        .mapInArrow(run, "page_id bigint, url string, text string, n_chars bigint")
    )
