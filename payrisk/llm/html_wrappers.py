"""Main text of web pages by wrappers inferred for each host.

A wrapper is a union-free regular expression over tags. ``#`` is a text slot; a run of tokens marked
``+`` is a repeated group and one marked ``?`` an optional group, such as ``<ul> <li>+ #+ </li>+ </ul>``.
Pages of a host are aligned one after another with the wrapper so far, and each mismatch becomes a
repeated or optional group.

The main text is all text of the article element. On pages without one it is the text of the element that
holds most of the host's changing text, without the template: slots that have one text on nearly all such
pages. Headings stay, as articles share them. Where most text never changes, the pages are copies of one
article, and nothing counts as template.

Wrappers merge, so every task infers its own for the pages it reads and a second step merges them in a
stream; a host with a third of all pages is never gathered in one place.

Odd rows: a null or empty page gives an empty text; a page without a host has the wrapper of the empty
host; unclosed tags end with the page; repeated pages don't make their text look like a template.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from html import unescape
from typing import NamedTuple
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|svg|title|iframe|select)\b[^>]*(?:>.*?(?:</(?P=raw)\s*>|\Z)|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)"
    r"|</?[a-zA-Z!?][^>]*(?:>|\Z)",
    re.S | re.I,
)
MARKS = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements without content, elements that don't end a block, and elements that never hold main text.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split()
)
ASIDE = frozenset("nav footer header aside form button menu head dialog".split())
#: Parts of class names, ids and roles that mark what isn't the article.
ASIDE_MARK = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|consent|disclaimer|footer|header"
    r"|masthead|menu|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo\w*|related|replies|search|share|sharing|sidebar"
    r"|signup|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.I,
)
#: Labels of the elements that hold an article, and of headings.
ARTICLE = re.compile(r"(?:article|main)\b|\w+\.main\b")
HEADING = re.compile(r"(?:h[1-6]|th|dt|caption|legend)(?:\.|$)")
#: Parts of an article, which don't hold a whole one.
PART = frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre table thead tbody tr th figure figcaption caption details".split())
#: Numbers that tell one page's element from another's: any in an id, long ones in a class.
PAGE_NUMBER = {"id": re.compile(r"\d+"), "class": re.compile(r"\d{3,}"), "role": re.compile(r"\d{3,}")}
REPEAT = re.compile(r"((?:(?:<[^>]*>|#)\+?){1,12}?)\1+")
MAIN_SHARE = 0.7
#: Part of a host's pages that have a slot of the template.
TEMPLATE_SHARE = 0.9


class Slot(NamedTuple):
    """One block of text: the elements around it, and whether one of them is set aside or an article."""

    path: tuple[str, ...]
    aside: bool
    article: bool
    text: str


def read_page(html: str) -> tuple[str, list[Slot]]:
    """Tags and text slots of a page as one string, and its blocks."""
    tags: list[str] = []
    slots: list[Slot] = []
    stack: list[tuple[str, str, bool, bool]] = []
    block: list[str] = []

    def end_block() -> None:
        text = " ".join(unescape("".join(block)).split())
        block.clear()
        if text:
            tags.append("#")
            aside, article = stack[-1][2:] if stack else (False, False)
            slots.append(Slot(tuple(x[1] for x in stack), aside, article, text))

    at = 0
    for token in TOKEN.finditer(html):
        block.append(html[at : token.start()])
        at = token.end()
        name = (token["name"] or "").lower()
        if not name:
            continue
        if name in INLINE and not token["rest"].strip():
            if name == "br":
                block.append(" ")
            continue
        found = MARKS.findall(token["rest"]) if token["rest"] else []
        marks = " ".join("".join(m[1:]) for m in found)
        if name in INLINE and not ASIDE_MARK.search(marks) and not (token["end"] and any(x[0] == name for x in stack)):
            continue
        end_block()
        if token["end"]:
            if any(x[0] == name for x in stack):
                while stack.pop()[0] != name:
                    pass
                tags.append(f"</{name}>")
        else:
            if name in ("p", "li") and stack and stack[-1][0] == name:
                stack.pop()
            label = f"{name}.{' '.join(PAGE_NUMBER[m[0].lower()].sub('', ''.join(m[1:])) for m in found)}" if marks else name
            tags.append(f"<{label.replace('>', '').replace('#', '')}>")
            if name not in VOID:
                inside, article = stack[-1][2:] if stack else (False, False)
                header = name == "header" and any(x[0] == "article" for x in stack)
                aside = (name in ASIDE and not header) or (name not in ("body", "html", "article", "main") and bool(ASIDE_MARK.search(marks)))
                stack.append((name, label, inside or aside, article or bool(ARTICLE.match(label))))
    block.append(html[at:])
    end_block()
    return "".join(tags), slots


def fold(tags: str) -> list[str]:
    """Tokens of a page with adjacent repeats as groups, inner ones first."""
    before = None
    while before != tags:
        before, tags = tags, REPEAT.sub(lambda m: re.sub(r"(>|#)(?!\+)", r"\1+", m[1]), tags)
    return re.findall(r"(?:<[^>]*>|#)\+?", tags)


def align(wrapper: list[str], other: list[str]) -> list[str]:
    """Match two token lists; what only one of them has becomes an optional group."""
    if wrapper == other:
        return wrapper
    plain, others = ([x.rstrip("+?") for x in tokens] for tokens in (wrapper, other))
    out: list[str] = []
    for kind, a, b, c, d in SequenceMatcher(None, plain, others, autojunk=False).get_opcodes():
        if kind == "equal":
            out += [max(x, y, key=len) for x, y in zip(wrapper[a:b], other[c:d], strict=True)]
        else:
            out += [x.rstrip("?") + "?" for x in (*wrapper[a:b], *other[c:d])]
    return out


class Wrapper:
    """What is known of a host: its expression, and the slots of its pages without an article element.

    Each slot has its one text (or none), its length on all pages, and the number of pages that have it.
    """

    def __init__(self) -> None:
        self.tokens: list[str] = []
        self.slots: dict[str, list] = {}
        self.pages = 0

    def add(self, tokens: list[str], slots: dict[str, list], pages: int) -> None:
        self.tokens = align(self.tokens, tokens) if self.tokens else tokens
        self.pages += pages
        for path, (text, size, count) in slots.items():
            mine = self.slots.setdefault(path, [text, 0, 0])
            mine[0] = text if mine[0] == text else None
            mine[1] += size
            mine[2] += count

    def template(self) -> set[str]:
        """Slots with one text on nearly all pages, if most of the pages' text changes."""
        fixed = {path for path, (text, _, count) in self.slots.items() if text is not None and count >= TEMPLATE_SHARE * self.pages}
        same = sum(self.slots[path][1] for path in fixed)
        if 2 * same >= sum(size for _, size, _ in self.slots.values()):
            return set()
        return {path for path in fixed if not any(HEADING.match(label) for label in path.split("\t"))}

    def main_element(self) -> str:
        """The innermost element that holds most of the changing text and isn't itself a part of an article."""
        fixed, sizes = self.template(), {}
        for path, (_, size, _) in self.slots.items():
            if path not in fixed:
                parts = path.split("\t")
                for n, label in enumerate(parts):
                    if label.split(".")[0] in PART:
                        break
                    inner = "\t".join(parts[: n + 1])
                    sizes[inner] = sizes.get(inner, 0) + size
        most = max(sizes.values(), default=0)
        return max((p for p, size in sizes.items() if size >= MAIN_SHARE * most), key=lambda p: p.count("\t"), default="")


def _slot_table(slots: list[Slot]) -> dict[str, list]:
    """Slots by path; none for a page with an article element, which needs no template."""
    table: dict[str, list] = {}
    if any(s.article and not s.aside for s in slots):
        return table
    for path, aside, _, text in slots:
        if not aside:
            mine = table.setdefault("\t".join(path), [0, 0, 1])
            mine[0] = crc32(text.encode("utf-8", "replace"), mine[0])
            mine[1] += len(text)
    return table


def infer_wrappers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One wrapper for each host among the pages of a task."""
    found: dict[str, Wrapper] = {}
    for batch in batches:
        for host, html in zip(batch.host, batch.html, strict=True):
            tags, slots = read_page(html)
            table = _slot_table(slots)
            found.setdefault(host, Wrapper()).add(fold(tags), table, int(bool(table)))
    yield _as_rows(found)


def merge_wrappers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Merge the wrappers of each host as they arrive."""
    found: dict[str, Wrapper] = {}
    for batch in batches:
        for host, tokens, slots, pages in zip(batch.host, batch.tokens, batch.slots, batch.pages, strict=True):
            found.setdefault(host, Wrapper()).add(json.loads(tokens), json.loads(slots), pages)
    yield _as_rows(found)


def _as_rows(found: dict[str, Wrapper]) -> pd.DataFrame:
    return pd.DataFrame(
        {
            "host": list(found),
            "tokens": [json.dumps(w.tokens) for w in found.values()],
            "slots": [json.dumps(w.slots) for w in found.values()],
            "pages": [w.pages for w in found.values()],
            "template": [json.dumps([w.main_element(), *sorted(w.template())]) for w in found.values()],
        },
        dtype=object,
    )


def main_text(html: str, main: str, template: frozenset[str]) -> str:
    """Blocks of the article, or of the host's main element where a page has no article."""
    slots = [s for s in read_page(html)[1] if not s.aside]
    article = [s for s in slots if s.article]
    if not article:
        kept = [s for s in slots if "\t".join(s.path) not in template]
        article = [s for s in kept if f"{'\t'.join(s.path)}\t".startswith(f"{main}\t")] or kept
    return "\n".join(s.text for s in article)


def host_wrappers(pages: DataFrame) -> DataFrame:
    """The wrapper of each host: columns ``host``, ``tokens``, ``slots``, ``pages`` and ``template``."""
    schema = "host string, tokens string, slots string, pages long, template string"
    return pages.mapInPandas(infer_wrappers, schema).repartition("host").mapInPandas(merge_wrappers, schema)


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of each page (columns ``page_id``, ``url`` and ``html`` are read)."""
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), "^[^:]*://([^/?#]*)", 1))
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))
    wrappers = host_wrappers(pages.select("host", "html")).select("host", "template")

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, tuple[str, frozenset[str]]] = {}
        for batch in batches:
            texts = []
            for html, template in zip(batch.html, batch.template, strict=True):
                if template not in known:
                    main, *fixed = json.loads(template)
                    known[template] = (main, frozenset(fixed))
                texts.append(main_text(html, *known[template]))
            yield pd.DataFrame({"page_id": batch.page_id, "url": batch.url, "text": texts})

    texts = pages.join(wrappers, "host").mapInPandas(extract, "page_id long, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))
