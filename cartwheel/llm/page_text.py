"""Extract the main text of web pages.

The pages of a host are compared with each other: the token streams of all its
pages form one indexed collection, and strings of tokens that stand on several
different pages are boilerplate. Pages count as one where their rarest block of
text is the same, so an article under several addresses stays, as does a passage
that two of many pages share. The index is spread over the cluster by token strings, so
a host with very many pages is no single task.

Markup then corrects what it can say for certain. Menus, adverts, forms, reader
comments and the like are removed from every page, as is all text outside the
article or main element of a page that has one. Paragraphs, headings, lists and tables inside
it stay, even if other pages quote them. An article element that
holds a reader comment, or lies in a removed part, makes no main text.

Null and empty pages have an empty text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm import hashing as H
from cartwheel.llm.lookup import NO_ID, among, ids, matches, values
from cartwheel.session import work_dir

#: Elements whose text is never part of the main text.
DROPPED = {"head", "script", "style", "noscript", "template", "iframe", "svg", "object", "canvas", "nav", "aside", "footer",
           "form", "button", "select", "textarea", "dialog", "menu"}
#: Names for such parts, in class, id or role.
ADVERTS = set("ad ads advert adverts advertisement advertising sponsor sponsored promo promotion cookie cookies consent".split())
DROPPED_NAMES = ADVERTS | set(
    "banner notice notices sidebar menu nav navigation navbar breadcrumb breadcrumbs footer comment comments disqus share "
    "sharing social related newsletter subscribe popup modal complementary contentinfo search".split())
#: Words that a name may have besides: "site-nav" is a menu, "search-and-rescue" is a subject.
PLAIN_NAMES = set(
    "site page post article main top bottom left right header global primary secondary mobile desktop user reader list item "
    "items box block bar container wrapper wrap inner outer section area content slot unit widget form links link icons "
    "buttons button group panel overlay row column col thread media text".split())
#: Elements of running text, which within a main element only an advert's name drops.
RUNNING = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "li", "dl", "dt", "dd", "table", "tr", "td", "th",
           "figure", "figcaption"}
#: Elements that stand in a line of text; every other element begins and ends a block.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
          "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Tokens that have to repeat in a row, and different pages of a host that must have them.
REPEATED = 8
PAGES = 3
#: Tokens of the shorter strings by which repeated ones are looked up.
ANCHOR = 4
#: What markup says of a block: surely main text, left open, or surely outside of it.
MAIN, OPEN, OUTSIDE = "mox"


def named(attributes: dict[str, str], names: set[str]) -> bool:
    """Whether a whole class, id or role consists of some of the names and words that go with them."""
    for name in " ".join(attributes.values()).split():
        words = set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1-\2", name).lower()))
        if words & names and words <= DROPPED_NAMES | PLAIN_NAMES:
            return True
    return False


class _Blocks(HTMLParser):
    """Collects the blocks of text of a page, and whether each lies in a main element."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.has_main = False
        self.open: list[tuple[str, bool, bool]] = []  # tag, whether it drops its text, whether it is main
        self.dropped = self.main = 0
        self.blocks: list[tuple[str, bool, bool]] = []  # text, whether in a main element, whether running text
        self.line: list[str] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.line).split())
        if text:
            inner = next((tag for tag, _, _ in reversed(self.open) if tag not in INLINE), "")
            self.blocks.append((text, self.main > 0, inner in RUNNING))
        self.line = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
        elif tag == "br":
            self.line.append(" ")
        if tag in VOID:
            return
        about = {k: v or "" for k, v in attrs if k in ("class", "id", "role")}
        main = tag in ("article", "main") or about.get("role") == "main"
        drop = not main and tag != "body" and tag != "html" and (
            tag in DROPPED or tag == "header" and not self.main
            or named(about, ADVERTS if self.main and (tag in RUNNING or tag in INLINE) else DROPPED_NAMES))
        if main and named({"class": about.get("class", "")}, DROPPED_NAMES):  # such as an article element for each comment
            main, drop = False, True
        if main:
            self.end_block()
            self.has_main |= not self.dropped
        self.open.append((tag, drop, main))
        self.dropped += drop
        self.main += main

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        if any(t == tag for t, _, _ in self.open):
            while True:
                last, drop, main = self.open[-1]
                if main:
                    self.end_block()
                self.open.pop()
                self.dropped -= drop
                self.main -= main
                if last == tag:
                    break

    def handle_data(self, data: str) -> None:
        if not self.dropped:
            self.line.append(data)


def marked_blocks(html: str) -> tuple[list[tuple[str, str]], bool]:
    """Blocks of text with what markup says of each, in page order, and whether there is a main element."""
    parser = _Blocks()
    parser.feed(re.sub(r"<(?:[A-Za-z/!?][^<>]*)?\Z", "", html))  # a page may be cut within a tag
    parser.close()
    parser.end_block()
    if not parser.has_main:
        return [(text, OPEN) for text, _, _ in parser.blocks], False
    return [(text, OUTSIDE if not main else MAIN if running else OPEN) for text, main, running in parser.blocks], True


def blocks(html: str) -> tuple[list[str], bool]:
    """Blocks of text that may be main text, in page order, and whether a main element says so."""
    found, has_main = marked_blocks(html)
    return [text for text, mark in found if mark != OUTSIDE], has_main


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [marked_blocks(h or "")[0] for h in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(["\n".join(text for text, _ in b) for b in found], pa.string()),
             pa.array(["".join(mark for _, mark in b) for b in found], pa.string())], ["page_id", "url", "text", "marks"])


def _strings(words: H.Words, hosts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First token, text and hash of every token string, told apart by host."""
    at = H.whole_runs(words.bounds, REPEATED)
    row = words.text[at]
    return at, row, H.mix(H.runs(words.hashes, REPEATED)[at] ^ hosts[row])


def _anchors(words: H.Words, hosts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every token string, where its anchor begins, and the hashes of all possible anchors.

    The anchor is the shorter string in it with the smallest hash. Equal strings
    have equal anchors, and neighbouring ones mostly share theirs.
    """
    short = H.runs(words.hashes, ANCHOR)
    short = H.mix(short ^ hosts[words.text[:len(short)]])
    at = H.whole_runs(words.bounds, REPEATED)
    return (H.least(short, REPEATED - ANCHOR + 1)[at] if len(at) else at), short


def _host_hashes(batch: pa.RecordBatch, piece: H.Texts) -> np.ndarray:
    return batch.column("host").slice(piece.first, len(piece)).to_numpy(zero_copy_only=False).view(np.uint64)


def _unique_runs(pages: DataFrame, hosts_left_open: DataFrame) -> DataFrame:
    """Remove from each page the tokens that other pages of its host have too, where markup leaves them open.

    All pages are indexed. What they share is only compared in full on the hosts
    in ``hosts_left_open``: those with a block that markup leaves open.
    """
    def anchors(batch: pa.RecordBatch):
        pages_ = ids(batch.column("page_id"))
        for piece in H.pieces(batch.column("text")):
            words = H.words(piece)
            at, short = _anchors(words, _host_hashes(batch, piece))
            at = np.unique(at)
            yield short[at], pages_[piece.first + words.text[at]]

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages_ = ids(batch.column("page_id"))
            keys, bounds = values(batch.column("anchors"))
            for piece in H.pieces(batch.column("text")):
                words, hosts = H.words(piece), _host_hashes(batch, piece)
                _, row, have = _strings(words, hosts)
                at, short = _anchors(words, hosts)
                mine = bounds[piece.first:piece.first + len(piece) + 1]
                found = among(row, short[at], keys[mine[0]:mine[-1]], mine - mine[0]) >= 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(pages_[piece.first + row[found]]), pa.array(H.signed(have[found]))], ["page", "key"])

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("keys").fill_null([])
            keys = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            bounds = np.append(0, np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False)))
            marks = batch.column("marks").to_pylist()
            out: list[str] = []
            for piece in H.pieces(batch.column("text")):
                words = H.words(piece)
                at, row, have = _strings(words, _host_hashes(batch, piece))
                mine = bounds[piece.first:piece.first + len(piece) + 1]
                at = at[among(row, have, keys[mine[0]:mine[-1]], mine - mine[0]) >= 0]
                gone = np.zeros(len(words.hashes) + 1, np.int64)
                np.add.at(gone, at, 1)
                np.add.at(gone, at + REPEATED, -1)
                gone = np.cumsum(gone)[:-1] > 0
                data = piece.data.copy()
                for a, b in zip(words.starts[gone].tolist(), words.ends[gone].tolist()):
                    data[a:b] = 32
                for a, b in zip(piece.bounds[:-1].tolist(), piece.bounds[1:].tolist()):
                    whole, rest = (x[a:b].tobytes().decode().split("\n") for x in (piece.data, data))
                    lines = (x if mark == MAIN else " ".join(y.split())
                             for x, y, mark in zip(whole, rest, marks[len(out)]) if mark != OUTSIDE)
                    out.append("\n".join(x for x in lines if x))
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(out, pa.string())], ["page_id", "url", "text"])

    page = F.coalesce("page_id", F.lit(int(NO_ID)))
    # Where markup settles every block of a host, nothing that its pages share can change a text.
    compared = pages.join(hosts_left_open, "host", "left_semi")
    # The rarest block of each page tells what it is about; of equally rare ones the longest does.
    blocks_ = compared.select(page.alias("page"), "host", F.explode(F.split("text", "\n")).alias("block")).select(
        "page", "host", F.length("block").alias("size"), F.xxhash64("block").alias("block"))
    spread = blocks_.groupBy("host", "block").agg(F.count_distinct("page").alias("pages"))
    subjects = (blocks_.join(spread, ["host", "block"]).groupBy("page")
                .agg(F.min(F.struct("pages", -F.col("size"), "block", "host")).alias("rarest")).select("page", "rarest.block", "rarest.host"))
    # A host of two pages can't have more.
    hosts = subjects.groupBy("host").agg(F.least(F.lit(PAGES), F.greatest(F.lit(2), F.count_distinct("block"))).alias("needed"))
    # Few anchors stand on other pages too; only the strings around those are compared one by one.
    shared = matches(pages, anchors, "others").select("match_id", F.col("keys").alias("anchors"))
    found = (compared.join(shared, page == F.col("match_id")).select("page_id", "host", "text", "anchors")
             .mapInArrow(strings, "page long, key long"))
    common = (found.join(subjects.join(hosts, "host"), "page").groupBy("key")
              .agg(F.count_distinct("block").alias("subjects"), F.max("needed").alias("needed"))
              .where("subjects >= needed").select("key"))
    marked = found.join(common, "key").groupBy(F.col("page").alias("match_id")).agg(F.collect_list("key").alias("keys"))
    left_open = F.contains("marks", F.lit(OPEN))
    columns = ["page_id", "url", "host", "text", "marks", "keys"]
    rows = pages.where(left_open).join(marked, page == F.col("match_id"), "left").select(columns).unionByName(
        pages.where(~left_open).withColumn("keys", F.lit(None).cast("array<long>")).select(columns))
    return rows.mapInArrow(keep, "page_id long, url string, text string")


def main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page.

    Needs page_id, url and html. Returns one row per row of ``pages``: page_id,
    url, text (blocks joined by line feeds; white space within a block is one
    blank) and n_chars, its length. Rows that share a page_id count as one page
    in comparisons.
    """
    spark, path = pages.sparkSession, work_dir(pages.sparkSession, "pages")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         F.col("html").cast("string").alias("html"))
    host = F.xxhash64(F.lower(F.regexp_extract("url", r"^(?:[^/:]+:)?//(?:[^/@]*@)?([^/:?#]+)", 1)))
    # Stored, so that pages are parsed only once.
    (pages.mapInArrow(_parsed, "page_id long, url string, text string, marks string").withColumn("host", host)
     .write.option("compression", "zstd").parquet(f"{path}/parsed"))
    parsed = spark.read.parquet(f"{path}/parsed")
    # Stored too: Spark then knows whether they are few enough to spare the pages a shuffle.
    parsed.where(F.contains("marks", F.lit(OPEN))).select("host").distinct().write.parquet(f"{path}/hosts")
    return _unique_runs(parsed, spark.read.parquet(f"{path}/hosts")).withColumn("n_chars", F.length("text").cast("long"))
