"""Main text of web pages, by wrappers inferred from the pages of a host.

A page is a stream of text blocks, each with the path of its elements.  Neighbouring
blocks that repeat fold into a repeated group.  Aligning the streams of a host's pages
one after another gives its wrapper, a regular expression without alternatives: a part
that some pages lack becomes optional, and a text that differs becomes a slot, while
one that all pages share stays as it is.  The parts that carry the article are chosen
per host; the rest is menus, notices and the like.
"""

from __future__ import annotations

import functools
import hashlib
import html as references
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cashflux.llm.texts import bound_batches
from cashflux.session import written

#: Elements whose content is never text of the page.
HIDDEN = frozenset("head script style noscript template title textarea select option button iframe svg canvas object math audio video".split())
#: Elements that end at their first end tag, whatever stands between.
RAW = frozenset("script style noscript template title textarea iframe".split())
#: Elements that run within a line of text.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements and words in class, id or role that mark what is not the article.
ASIDE = frozenset("nav footer header aside form menu dialog".split())
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header login "
    "menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted promotion related reply replies search share "
    "sharing sidebar signup skip social sponsor sponsored subscribe subscription toolbar widget".split()
)
#: Words of ``ASIDE_WORDS`` for parts that readers write, which may outgrow the article.
TALK_WORDS = frozenset("comment comments disqus replies reply".split())
#: What a class says about a layout: has-sidebar and no-comments name neither.
STATE = re.compile(r"(?<![a-z])(?:has|no|with|without)[^a-z\s]\S*")
MAIN = frozenset("article main".split())
MAIN_WORDS = frozenset("article articlebody content entry main post story".split())
#: Elements that end when the next of the same kind begins.
SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())

TAG = re.compile(r"<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>|(!--)|[!?/][^>]*+>)")
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
#: Repeated groups of up to so many blocks are folded.
GROUP = 4
#: Pages of a host without a marked main part from which on a text that they all share counts as template.
SHARED_PAGES = 3
#: Share of words in links from which on a slot counts as a menu.
LINKED = 0.6
#: An element that is named like an aside is the layout if it holds so many times the words that stand free.
LAYOUT_TIMES = 10


@dataclass(slots=True)
class Block:
    """A run of text: its path, and its words within links."""

    path: str
    text: str
    words: int
    linked: int


@dataclass(slots=True)
class _Element:
    name: str
    path: str
    hidden: bool


@functools.lru_cache(maxsize=4096)
def _label(name: str, attributes: str) -> str:
    """Name of an element with the words of its class, id and role."""
    named = " ".join(a or b or c for a, b, c in NAMES.findall(attributes))
    words = set(re.split(r"[^a-z]+", STATE.sub("", re.sub("(?<=[a-z])(?=[A-Z])", "-", named).lower())))
    return name + "".join(f".{x}" for x in sorted(words) if x)


def _opened(name: str, attributes: str, above: _Element) -> _Element:
    return _Element(name, f"{above.path}/{_label(name, attributes if '=' in attributes else '')}", above.hidden or name in HIDDEN)


def _standing(path: str, layout: set[str]) -> tuple[str, bool]:
    """The outermost element that puts a path aside, empty if none does, and whether the path is in a main part.

    Elements in ``layout`` put nothing aside, whatever their names.
    """
    at, aside, main = "", "", False
    for label in path.split("/")[1:]:
        at += f"/{label}"
        name, *words = label.split(".")
        # the heading of an article belongs to it, that of the page does not
        named = name in ASIDE and not (name == "header" and main)
        if not aside and at not in layout and (named or (name not in MAIN | {"html", "body"} and not ASIDE_WORDS.isdisjoint(words))):
            aside = at
        main = main or name in MAIN or not MAIN_WORDS.isdisjoint(words)
    return aside, main


def blocks_of(page: str | None) -> list[Block]:
    """All text blocks of a page in order, with references decoded and white space made single."""
    source = page or ""
    lowered = None
    stack = [_Element("", "", False)]
    out: list[Block] = []
    parts: list[str] = []
    linked: list[str] = []
    in_link = 0

    def close() -> None:
        if not parts:
            return
        words = references.unescape("".join(parts)).split()
        if words:
            top = stack[-1]
            out.append(Block(top.path, " ".join(words), len(words), len("".join(linked).split())))
        parts.clear()
        linked.clear()

    def add(text: str) -> None:
        if text and not stack[-1].hidden:
            parts.append(text)
            if in_link:
                linked.append(text)

    at = 0
    while tag := TAG.search(source, at):
        add(source[at : tag.start()])
        at = tag.end()
        if tag[4]:
            end = source.find("-->", at)
            at = len(source) if end < 0 else end + 3
            continue
        if tag[2] is None:
            continue
        name, ends = tag[2].lower(), bool(tag[1])
        if name in RAW and not ends:
            lowered = lowered if lowered is not None else source.lower() if len(source.lower()) == len(source) else re.sub("[A-Z]+", lambda m: m[0].lower(), source)
            end = lowered.find(f"</{name}", at)
            at = len(source) if end < 0 else end
            continue
        if name in INLINE:
            if name == "a":
                in_link = 0 if ends else 1
            elif name == "br":
                add(" ")
            continue
        close()
        if ends:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].name == name), 0)
            if depth:
                del stack[depth:]
            in_link = 0
        elif name not in VOID:
            while len(stack) > 1 and (stack[-1].name in SELF_CLOSING.get(name, ()) or (stack[-1].name == "p" and name in ENDS_PARAGRAPH)):
                stack.pop()
            stack.append(_opened(name, tag[3] or "", stack[-1]))
    add(source[at:])
    close()
    return out


@dataclass(slots=True)
class Part:
    """A part of a wrapper: one block path, or a group of paths that repeats."""

    paths: tuple[str, ...]
    repeats: bool
    optional: bool = False
    #: The text that all pages share here, or None for a slot.
    text: str | None = None
    pages: int = 1
    words: int = 0
    linked: int = 0


@dataclass
class Wrapper:
    """The regular expression of a host's pages, as a sequence of parts."""

    parts: list[Part] = field(default_factory=list)
    pages: int = 0

    def align(self, other: Wrapper) -> Wrapper:
        """The wrapper that covers the pages of both."""
        if not self.pages or not other.pages:
            return self if self.pages else other
        mine, theirs = [p.paths for p in self.parts], [p.paths for p in other.parts]
        same = [("equal", 0, len(mine), 0, len(theirs))]
        out: list[Part] = []
        for kind, a, b, c, d in same if mine == theirs else SequenceMatcher(None, mine, theirs, autojunk=False).get_opcodes():
            if kind == "equal":
                out += [_joined(x, y) for x, y in zip(self.parts[a:b], other.parts[c:d], strict=True)]
            else:
                for part in self.parts[a:b] + other.parts[c:d]:
                    part.optional = True
                    out.append(part)
        return Wrapper(out, self.pages + other.pages)

    def layout(self) -> set[str]:
        """Elements that are named like an aside, yet hold the page.

        Such an element has a ``main`` element in it, or next to no text stands free
        of asides and it has an ``article`` or most of the words.
        """
        found: set[str] = set()
        texts = [p for p in self.parts if p.linked <= LINKED * p.words]
        while True:
            free, held, inner = 0, Counter(), defaultdict(set)
            for part in texts:
                asides = [_standing(path, found)[0] for path in part.paths]
                if all(asides):
                    held[asides[0]] += part.words
                    inner[asides[0]].update(label.split(".")[0] for label in part.paths[0][len(asides[0]) :].split("/"))
                else:
                    free += part.words
            for path, words in held.most_common():
                name, *marks = path.rpartition("/")[2].split(".")
                if name in ASIDE - {"form"}:
                    continue
                alone = words >= LAYOUT_TIMES * free and TALK_WORDS.isdisjoint(marks)
                if "main" in inner[path] or (alone and ("article" in inner[path] or 2 * words > free + held.total())):
                    found.add(path)
                    break
            else:
                return found

    def article(self) -> tuple[list[str], list[str]]:
        """Paths of the blocks that carry the article, and template texts to leave out.

        The article is in parts that do not stand aside and are not mostly links.  If
        the host marks its main part, all parts in it count; else those under the
        element that holds most of the words, less the texts that different articles share.
        """
        layout = self.layout()
        standing = {path: _standing(path, layout) for p in self.parts for path in p.paths}
        free = {path for path, (aside, _) in standing.items() if not aside}
        open_parts = [p for p in self.parts if not free.isdisjoint(p.paths) and p.linked <= LINKED * p.words]
        marked = [p for p in open_parts if any(path in free and standing[path][1] for path in p.paths)]
        chosen = marked
        if not marked and open_parts:
            weights: dict[str, int] = {}
            for part in open_parts:
                above = part.paths[0].rpartition("/")[0]
                weights[above] = weights.get(above, 0) + part.words
            best = max(weights, key=lambda path: (weights[path], path))
            chosen = [p for p in open_parts if p.paths[0].startswith(best)]
        shared = [p for p in chosen if p.text is not None and not p.optional]
        # a marked main part is all article, and pages that share most of their words are versions of one
        if marked or self.pages < SHARED_PAGES or 2 * sum(p.words for p in shared) >= sum(p.words for p in chosen):
            shared = []
        return sorted({path for p in chosen for path in p.paths if path in free}), sorted({p.text for p in shared})


def _joined(x: Part, y: Part) -> Part:
    return Part(
        x.paths, x.repeats or y.repeats, x.optional or y.optional, x.text if x.text == y.text else None,
        x.pages + y.pages, x.words + y.words, x.linked + y.linked,
    )


def wrapper_of(blocks: list[Block]) -> Wrapper:
    """The wrapper of one page: repeated neighbours folded, every text still part of the template."""
    parts: list[Part] = []
    at = 0
    while at < len(blocks):
        unit, times = 1, 1
        for length in range(1, GROUP + 1):
            group = [b.path for b in blocks[at : at + length]]
            n = 1
            while [b.path for b in blocks[at + n * length : at + (n + 1) * length]] == group:
                n += 1
            if n > 1:
                unit, times = length, n
                break
        run = blocks[at : at + unit * times]
        at += len(run)
        # a line break never stands in a block, so the digest of a group is no text to leave out
        text = run[0].text if len(run) == 1 else "\n" + hashlib.sha1("\n".join(b.text for b in run).encode()).hexdigest()
        words, linked = sum(b.words for b in run), sum(b.linked for b in run)
        paths = tuple(b.path for b in run[:unit])
        parts.append(Part(paths, times > 1, text=text, words=words, linked=linked))
    return Wrapper(parts, 1)


def _pack(wrapper: Wrapper) -> list[tuple]:
    return [(list(p.paths), p.repeats, p.optional, p.text, p.pages, p.words, p.linked) for p in wrapper.parts]


def _unpack(parts: Iterable, pages: int) -> Wrapper:
    return Wrapper([Part(tuple(p["paths"]), *(p[k] for k in ("repeats", "optional", "text", "pages", "words", "linked"))) for p in parts], pages)


PART = "struct<paths:array<string>,repeats:boolean,optional:boolean,text:string,pages:long,words:long,linked:long>"


def host_of(url: str) -> Column:
    """Host of an address in lower case; empty where there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def host_wrappers(pages: DataFrame) -> DataFrame:
    """``(host, paths, template)``: where each host's article is.

    Every task aligns the pages that it reads, so that what is shuffled is one wrapper
    per host and task, whatever the host's number of pages.
    """

    def align_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, Wrapper] = {}
        for batch in batches:
            for host, page in zip(batch["host"], batch["html"], strict=True):
                found[host] = found.get(host, Wrapper()).align(wrapper_of(blocks_of(page)))
        rows = [(host, _pack(w), w.pages) for host, w in found.items()]
        yield pd.DataFrame(rows, columns=["host", "parts", "pages"])

    def align_tasks(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        whole = Wrapper()
        for parts, n in zip(group["parts"], group["pages"], strict=True):
            whole = whole.align(_unpack(parts, n))
        return pd.DataFrame([(key[0], *whole.article())], columns=["host", "paths", "template"])

    partial = pages.select(host_of("url").alias("host"), "html").mapInPandas(align_pages, f"host string, parts array<{PART}>, pages long")
    return partial.groupBy("host").applyInPandas(align_tasks, "host string, paths array<string>, template array<string>")


def extract(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` for every row of ``pages``: the blocks of the article, one per line.

    A page without an article, or with null html, gives an empty text.
    """
    bound_batches(pages.sparkSession)
    found = written(host_wrappers(pages), "wrappers").withColumnRenamed("host", "_host")

    @F.pandas_udf("string")
    def article(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for htmls, paths, templates in batches:
            texts = []
            for page, inside, template in zip(htmls, paths, templates, strict=True):
                inside, template = set(inside), set(template)
                texts.append("\n".join(b.text for b in blocks_of(page) if b.path in inside and b.text not in template))
            yield pd.Series(texts, dtype="object")

    joined = pages.select("page_id", "url", "html").join(found, host_of("url") == F.col("_host"))
    return joined.select("page_id", "url", article("html", "paths", "template").alias("text"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all pages."""
    return extract(spark.read.parquet(f"{data_dir}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
