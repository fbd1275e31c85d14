"""Main text of web pages by wrappers inferred from pages of the same host.

A host's pages come from a few templates. Their tag streams are aligned one
after another: where two differ, the part that only one has becomes optional,
and parts that come back or change places become a repeated group. Text that
stands in its place on every page belongs to the template, other text fills a
slot. What results is a regular expression without alternatives, kept as a tree,
whose slots know how much text and how much link text all pages put there. From
these the slots that can hold main text are chosen once per host, and every page
is read through them.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framelearn.llm.encoding import add_column
from framelearn.llm.tables import stored
from framelearn.llm.url_filter import host_of

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|svg|textarea)\b.*?(?:</\1\s*>|\Z)"
                   r"|<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>|([^<]+|<)", re.S | re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*[\"']?([^\"'>]*)", re.I)
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
VOID = frozenset("area base col embed hr img input link meta param source track".split())
CLOSES_LIKE = frozenset("p li dt dd tr td th option".split())  # a new one ends an open one
APART = frozenset("head nav header footer aside form menu dialog button select fieldset".split())
APART_NAMES = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|footer|header|menu|nav\w*|newsletter"
                         r"|notices?|popup|promo\w*|related|share|sidebar|social|sponsor\w*|subscribe)(?:$|[\s_-])", re.I)
MAIN = frozenset(("article", "main"))
DEPTH = 200  # elements that tell a slot; of deeper ones, those in the middle don't count
PAGES = 3  # different pages that must share a text before it counts as template
MERGED = 256  # partial wrappers of a host merged at once


def _slot(path: list[str]) -> tuple[str, ...]:
    return tuple(path) if len(path) <= DEPTH else (*path[:DEPTH // 2], *path[-DEPTH // 2:])


def blocks(html: str) -> Iterator[tuple[tuple[str, ...], str, int]]:
    """Each block of text with its slot (the open elements around it) and the
    number of its characters inside links."""
    path: list[str] = []
    opened: Counter[str] = Counter()
    text: list[str] = []
    linked = in_link = 0
    for match in TOKEN.finditer(html):
        _, closing, tag, attributes, run = match.groups()
        if run:
            text.append(run)
            linked += len(run) if in_link else 0
            continue
        tag = (tag or "").lower()
        if not tag or tag in INLINE:
            in_link = int(not closing) if tag == "a" else in_link
            continue
        if tag == "br":
            text.append(" ")
            continue
        if body := " ".join(unescape("".join(text)).split()):
            yield _slot(path), body, linked
        text, linked = [], 0
        if closing:
            while opened[tag]:
                last = path.pop().split(" ")[0]
                opened[last] -= 1
                if last == tag:
                    break
        elif tag not in VOID:
            if path and (path[-1].split(" ")[0] == tag and tag in CLOSES_LIKE or path[-1].split(" ")[0] == "p"):
                opened[path.pop().split(" ")[0]] -= 1
            opened[tag] += 1
            path.append(" ".join([tag, *re.sub(r"\d+", "0", " ".join(NAMES.findall(attributes))).split()]))
    if body := " ".join(unescape("".join(text)).split()):
        yield _slot(path), body, linked


def _mark(text: str) -> str:
    return blake2b(text.encode("utf-8", "replace"), digest_size=8).hexdigest()


def _placed(path: tuple[str, ...], body: str) -> str:
    """Tells a text in its slot."""
    return _mark("/".join(path) + "\n" + body)


def _part() -> dict:
    return {"optional": False, "repeated": False, "characters": 0, "linked": 0, "pages": [], "same": [], "inner": {}}


def form(page: list[tuple[tuple[str, ...], str, int]]) -> dict:
    """The wrapper of one page: a tree of parts, with those of one form under the
    same element as one repeated part."""
    root = _part()
    own = _mark("\n".join(body for _, body, _ in page))
    for path, body, linked in page:
        part = root
        for name in path:
            part = part["inner"].setdefault(name, _part())
        part["repeated"] = part["characters"] > 0
        part["characters"] += len(body)
        part["linked"] += linked
        part["pages"] = [own]
        part["same"].append(_placed(path, body))
    return root


def align(one: dict, other: dict) -> dict:
    """The wrapper that fits whatever ``one`` or ``other`` fits, whichever comes first.

    A part that only one has is optional. Where both have the same parts in another
    order, the part around them repeats. Of the texts, those that both have stay.
    """
    a, b = one["inner"], other["inner"]
    inner = {name: align(part, b[name]) if name in b else {**part, "optional": True} for name, part in a.items()}
    inner |= {name: {**part, "optional": True} for name, part in b.items() if name not in a}
    moved = [name for name in a if name in b] != [name for name in b if name in a]
    same = [one["same"], other["same"]]
    return {"optional": one["optional"] or other["optional"], "repeated": one["repeated"] or other["repeated"] or moved,
            "characters": one["characters"] + other["characters"], "linked": one["linked"] + other["linked"],
            "pages": sorted({*one["pages"], *other["pages"]})[:PAGES],
            "same": sorted(set(same[0]) & set(same[1]) if one["pages"] and other["pages"] else set(same[0] + same[1])), "inner": inner}


def main_slots(wrapper: dict) -> tuple[list[str], list[str], list[str]]:
    """Slots of ``wrapper`` that hold main text: those inside an article or main
    element and, for pages with no text in such an element, the others with more
    text than links. Menus, notices and the like never count. Last come the
    template's own texts in these other slots."""
    marked, plain, template = [], [], []

    def walk(name: str, part: dict, path: tuple[str, ...], inside: bool) -> None:
        tag, _, names = name.partition(" ")
        if tag in APART or APART_NAMES.search(names):
            return
        inside = inside or tag in MAIN
        if part["characters"] and inside:
            marked.append("/".join(path))
        elif part["characters"] and 2 * part["linked"] <= part["characters"]:
            plain.append("/".join(path))
            template.extend(part["same"] if len(part["pages"]) == PAGES else [])
        for inner, below in part["inner"].items():
            walk(inner, below, (*path, inner), inside)

    walk("", wrapper, (), False)
    return sorted(marked), sorted(plain), sorted(template)


def wrappers(pages: DataFrame) -> DataFrame:
    """``host, marked, plain, template``: what ``main_slots`` finds in each host's wrapper.

    ``pages`` has ``host`` and ``html``. Each task aligns the pages it reads, so
    a host of any size spreads over all tasks; their results are then aligned in
    bounded groups.
    """
    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, dict] = {}
        for batch in batches:
            for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
                own = form(list(blocks(html)))
                known[host] = align(known[host], own) if host in known else own
        yield pa.RecordBatch.from_arrays([pa.array(list(known), pa.string()), pa.array([TaskContext.get().partitionId()] * len(known), pa.int64()),
                                          pa.array([json.dumps(w) for w in known.values()], pa.string())], ["host", "part", "wrapper"])

    def merged(table: pa.Table) -> dict:
        whole, *rest = map(json.loads, table.column("wrapper").to_pylist())
        for other in rest:
            whole = align(whole, other)
        return whole

    partial = (pages.mapInArrow(infer, "host string, part bigint, wrapper string")
               .groupBy("host", F.floor(F.col("part") / MERGED).alias("few"))
               .applyInArrow(lambda t: pa.table({"host": t.column("host")[:1], "wrapper": [json.dumps(merged(t))]}), "host string, wrapper string"))

    def chosen(table: pa.Table) -> pa.Table:
        marked, plain, template = (pa.array([found], pa.list_(pa.string())) for found in main_slots(merged(table)))
        return pa.table({"host": table.column("host")[:1], "marked": marked, "plain": plain, "template": template})

    return partial.groupBy("host").applyInArrow(chosen, "host string, marked array<string>, plain array<string>, template array<string>")


def extract(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html", text: str = "text") -> DataFrame:
    """One row per page: key, URL and the main text, its blocks joined by line breaks.

    A page with text in an article or main element is read there, any other page
    of the same host through the slots with more text than links, without the text
    that all pages have there, unless nothing else is left. Null and empty
    pages have an empty text. Pages without a host are read as pages of one.
    Repeated rows have the same text.
    """
    body = pages.select(key, url, host_of(F.col(url)).alias("host"), F.coalesce(html, F.lit("")).alias("html"))
    slots = stored(wrappers(body.select("host", "html")), "wrappers")

    def read(batch: pa.RecordBatch) -> pa.Array:
        found = []
        for page, *lists in zip(*(batch.column(c).to_pylist() for c in ("html", "marked", "plain", "template"))):
            marked, plain, template = (set(names or ()) for names in lists)
            placed = [(path, "/".join(path), body) for path, body, _ in blocks(page)]
            main = [body for _, slot, body in placed if slot in marked]
            if not main:
                other = [(path, body) for path, slot, body in placed if slot in plain]
                main = [body for path, body in other if _placed(path, body) not in template] or [body for _, body in other]
            found.append("\n".join(main))
        return pa.array(found, pa.string())

    return add_column(body.join(slots, "host", "left"), text, "string", read).select(key, url, text)
