"""Remove long byte strings that stand at more than one place of a corpus.

The corpus is indexed by a logarithmic family of suffix arrays. Each new batch
of documents gets a sorted array of its suffixes. The array is merged in order
with the arrays of all earlier levels, which shows the suffixes that begin
alike; then it joins the family, where two levels of similar size become one.
With n batches there are about log2(n) levels, and every suffix is rewritten
about as often.

The arrays are sparse. Every string of ``length`` bytes has an anchor: of the
places in it where ``HEAD`` more bytes follow, the one whose next ``HEAD`` bytes
have the smallest hash. Equal strings have equal anchors at equal places, so it
is enough to index the suffixes that begin at anchors. They are sorted by the
hash of their first ``HEAD`` bytes and then by that of their context: all the
strings whose anchor they are, joined. Of equal entries one is kept with their
number.

If a context stands at two places, all its strings repeat. If only the first
bytes do, the strings of the context are looked up one by one.

Strings are compared by 64-bit hashes and never cross documents. Null counts as
empty text. Rows that share a doc_id are separate places.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import hashing as H
from cartwheel.llm.lookup import NO_ID, among, ids, matches, values
from cartwheel.session import work_dir

HEAD = 100


class Anchored:
    """Anchors of all strings of ``length`` bytes in some texts, in order.

    ``first`` and ``last`` are the first and last beginning of the strings
    that an anchor stands for, ``head`` and ``context`` the hashes by which
    suffixes are sorted, ``text`` the place of the text.
    """

    def __init__(self, piece: H.Texts, length: int):
        head = min(HEAD, length)
        self.length, self.sums = length, H.sums(piece.data)
        places = np.arange(max(len(piece.data) - head + 1, 0))
        heads = H.cut(self.sums, places, places + head)
        begin = H.whole_runs(piece.bounds, length)
        anchor = H.least(heads, length - head + 1)[begin]
        new = np.ones(len(begin), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (begin[1:] != begin[:-1] + 1)
        at = np.flatnonzero(new)
        self.first = begin[at]
        self.last = begin[np.append(at[1:], len(begin))[:len(at)] - 1]
        self.head = heads[anchor[at]]
        # The anchor's place in the context is part of it.
        self.context = H.mix(H.cut(self.sums, self.first, self.last + length) ^ (anchor[at] - self.first).astype(np.uint64))
        self.text = np.searchsorted(piece.bounds, self.first, side="right") - 1

    def strings(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Beginnings and hashes of all strings that the chosen anchors stand for."""
        first, count = self.first[chosen], (self.last - self.first)[chosen] + 1
        begin = np.repeat(first - np.concatenate(([0], np.cumsum(count)[:-1])), count) + np.arange(count.sum())
        return begin, H.cut(self.sums, begin, begin + self.length)


def _suffixes(length: int, by_document: bool = False):
    """Entries of the anchors in a batch, with their number; equal ones (of a document) are one."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = ids(batch.column("doc_id"))
            found = []
            for piece in H.pieces(batch.column("text")):
                a = Anchored(piece, length)
                found.append((a.head, a.context, docs[piece.first + a.text]))
            if found:
                head, context, doc = (np.concatenate(x) for x in zip(*found))
                order = np.lexsort((doc, context, head))
                head, context, doc = head[order], context[order], doc[order]
                new = np.ones(len(head), bool)
                new[1:] = (head[1:] != head[:-1]) | (context[1:] != context[:-1]) | (by_document & (doc[1:] != doc[:-1]))
                first = np.flatnonzero(new)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(H.signed(head[first])), pa.array(H.signed(context[first])), pa.array(doc[first]),
                     pa.array(np.diff(np.append(first, len(head))))], ["head", "context", "doc", "places"])
    return read


ENTRY = "head long, context long, doc long, places long"


class SuffixLevels:
    """A family of sorted suffix arrays below ``path``.

    Each array is a table bucketed by head and sorted by head and context, so
    arrays are merged bucket by bucket without another shuffle.
    """

    def __init__(self, spark: SparkSession, path: str, length: int = 400):
        self.spark, self.path, self.length = spark, path, length
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.name = f"suffixes_{uuid.uuid5(uuid.NAMESPACE_URL, path).hex}"
        #: Number and size of each level, largest first.
        self.levels: list[tuple[int, int]] = []
        self.made = 0

    def _level(self, number: int) -> DataFrame:
        return self.spark.table(f"{self.name}_{number}")

    def _write(self, entries: DataFrame) -> tuple[int, int]:
        """Write a sorted array and return its number and size."""
        self.made += 1
        (entries.groupBy("head", "context").agg(F.sum("places").alias("places"), F.min("doc").alias("doc"))
         .write.format("parquet").bucketBy(self.buckets, "head").sortBy("head", "context")
         .option("path", f"{self.path}/level-{self.made}").saveAsTable(f"{self.name}_{self.made}"))
        return self.made, self._level(self.made).count()

    def _merged(self, numbers: list[int]) -> DataFrame:
        return reduce(DataFrame.unionByName, map(self._level, numbers))

    def add(self, documents: DataFrame) -> None:
        """Index a batch of documents (doc_id, text) and note which suffixes repeat.

        The heads that the batch shares with itself or with earlier levels are
        written as one table per batch.
        """
        entries = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
                   .mapInArrow(_suffixes(self.length), ENTRY).repartition(self.buckets, "head"))
        new = self._write(entries)
        fresh = self._level(new[0]).select("head", "places", F.lit(True).alias("new"))
        merged = reduce(DataFrame.unionByName, (
            self._level(n).select("head", "places", F.lit(False).alias("new")) for n, _ in self.levels), fresh)
        (merged.groupBy("head").agg(F.sum("places").alias("places"), F.max("new").alias("new"))
         .where("new and places > 1").select("head").write.parquet(f"{self.path}/repeats/batch={new[0]}"))
        self.levels.append(new)
        while len(self.levels) > 1 and self.levels[-2][1] < 2 * self.levels[-1][1]:
            one, other = self.levels.pop(), self.levels.pop()
            self.levels.append(self._write(self._merged([one[0], other[0]])))

    def repeats(self) -> DataFrame:
        """Entries whose first bytes repeat, by context.

        ``whole`` says that the context itself stands at two places. ``mixed``
        says that another context begins alike, so that single strings may
        repeat; ``doc`` is the document that lends its strings to the lookup.
        """
        heads = self.spark.read.parquet(f"{self.path}/repeats").select("head").distinct()
        entries = (self._merged([n for n, _ in self.levels]).groupBy("head", "context")
                   .agg(F.sum("places").alias("places"), F.min("doc").alias("doc")))
        contexts = self._merged([n for n, _ in self.levels]).groupBy("head").agg(
            (F.min("context") != F.max("context")).alias("mixed"))
        return (entries.join(contexts, "head").join(heads, "head", "left_semi")
                .select("head", "context", "doc", (F.col("places") > 1).alias("whole"), "mixed"))


def without_repeats(documents: DataFrame, length: int = 400, shares: tuple[int, ...] = (10, 2, 1, 1)) -> DataFrame:
    """Documents without the bytes of strings that also stand elsewhere.

    Needs doc_id and text. The documents are indexed in batches with these
    ``shares``, as a corpus grows: a first load, then smaller additions. Every string of ``length`` bytes that begins at two
    places, in one document or in different ones, is removed at both. Returns
    one row per row of ``documents``: doc_id, n_bytes, n_removed, n_spans
    (unbroken removed runs), kept (the remaining bytes, joined) and kept_sha256.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    family = SuffixLevels(spark, work_dir(spark, "suffixes"), length)
    part, start = F.pmod(F.xxhash64("doc_id"), F.lit(sum(shares))), 0
    for share in shares:
        family.add(texts.where((part >= start) & (part < start + share)))
        start += share
    return _removed(texts, family.repeats(), length)


def _removed(texts: DataFrame, repeats: DataFrame, length: int) -> DataFrame:
    id_ = F.coalesce("doc_id", F.lit(int(NO_ID)))

    # Which suffixes of each document are among the repeated ones. A kind is 1
    # for whole contexts, 2 for strings to look up and 3 for both.
    places = texts.mapInArrow(_suffixes(length, by_document=True), ENTRY).select("context", "doc")
    kind = (F.col("whole").cast("int") + F.when(F.col("mixed") & (~F.col("whole") | (F.col("doc") == F.col("first_doc"))), 2)
            .otherwise(0))
    live = (places.join(repeats.drop("head").withColumnRenamed("doc", "first_doc"), "context").withColumn("kind", kind)
            .where("kind > 0").groupBy("doc").agg(
                F.collect_list(F.struct("context", "kind")).alias("live"))
            .select(F.col("doc").alias("live_id"), F.col("live.context").alias("contexts"), F.col("live.kind").alias("kinds")))

    def chosen(a: Anchored, piece: H.Texts, contexts: pa.Array, kinds: pa.Array) -> np.ndarray:
        """The kind of each anchor's context in its document, or 0."""
        mine, kind = (c.slice(piece.first, len(piece)) for c in (contexts, kinds))
        count = np.array([0 if n is None else n for n in pc.list_value_length(mine).to_pylist()], np.int64)
        found = among(a.text, a.context, mine.flatten().to_numpy(zero_copy_only=False).view(np.uint64),
                      np.concatenate(([0], np.cumsum(count))))
        flat = np.append(kind.flatten().to_numpy(zero_copy_only=False), 0).astype(np.int64)
        return flat[found]

    def strings(batch: pa.RecordBatch):
        docs = ids(batch.column("doc_id"))
        for piece in H.pieces(batch.column("text")):
            a = Anchored(piece, length)
            begin, hashes = a.strings(chosen(a, piece, batch.column("contexts"), batch.column("kinds")) >= 2)
            yield hashes, docs[piece.first + np.searchsorted(piece.bounds, begin, side="right") - 1]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, bounds = values(batch.column("keys"))
            for piece in H.pieces(batch.column("text")):
                a = Anchored(piece, length)
                kinds = chosen(a, piece, batch.column("contexts"), batch.column("kinds"))
                begin, hashes = a.strings(kinds == 2)
                mine = bounds[piece.first:piece.first + len(piece) + 1]
                row = np.searchsorted(piece.bounds, begin, side="right") - 1
                single = begin[among(row, hashes, keys[mine[0]:mine[-1]], mine - mine[0]) >= 0]
                whole = kinds % 2 == 1
                yield _cut(piece, batch.column("doc_id").slice(piece.first, len(piece)),
                           np.concatenate((a.first[whole], single)), np.concatenate((a.last[whole], single)) + length)

    known = texts.join(live, id_ == F.col("live_id"), "left").select("doc_id", "text", "contexts", "kinds")
    found = matches(known.where("contexts is not null"), strings, "elsewhere").select("match_id", "keys")
    return (known.join(found, id_ == F.col("match_id"), "left").select("doc_id", "text", "contexts", "kinds", "keys")
            .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"))


def _cut(piece: H.Texts, doc_ids: pa.Array, starts: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
    """Remove the byte ranges from the texts."""
    depth = np.zeros(len(piece.data) + 1, np.int64)
    np.add.at(depth, starts, 1)
    np.add.at(depth, ends, -1)
    gone = np.cumsum(depth)[:-1] > 0
    before = np.zeros(len(gone), bool)
    before[1:] = gone[:-1]
    edges = piece.bounds[:-1]
    before[edges[edges < len(gone)]] = False
    total, spans = (np.concatenate(([0], np.cumsum(x)))[piece.bounds] for x in (gone, gone & ~before))
    out = piece.data[~gone].tobytes()
    kept = piece.bounds - total
    texts = [out[a:b] for a, b in zip(kept[:-1].tolist(), kept[1:].tolist())]
    return pa.RecordBatch.from_arrays(
        [doc_ids, pa.array(np.diff(piece.bounds)), pa.array(np.diff(total)), pa.array(np.diff(spans)),
         pa.array(texts, pa.binary()), pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string())],
        ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])
