"""Remove passages that an earlier document already has.

Every 13 consecutive words of a document are looked up among all documents with
a smaller doc_id. Neighbouring hits that report the same document, the one with
the smallest doc_id, are joined to a factor; so a factor may end although an
earlier reference goes on. A copy pieced together from several references is
found whole. Words inside factors are removed.

The references are indexed in blocks of hashed windows, spread over the
cluster. A first lookup narrows the work: of each 13 words the 5 consecutive
words with the smallest hash are their anchor, equal windows have equal
anchors, and only windows whose anchor another document shares are looked up
in full.

Windows are compared by 64-bit hashes. Null or short texts have no window and
stay as they are. A null doc_id counts as larger than all others. Rows that
share a doc_id never count as references of each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm import hashing as H
from cartwheel.llm.lookup import NO_ID, among, ids, matches, values

ANCHOR = 5


def _windows(words: H.Words, size: int):
    """First word, text and anchor hash of every window that lies in one text."""
    anchors = H.runs(words.hashes, min(ANCHOR, size))
    at = H.whole_runs(words.bounds, size)
    place = H.least(anchors, size - min(ANCHOR, size) + 1)[at]
    return at, words.text[at], anchors[place]


def _joined(documents: DataFrame, found: DataFrame) -> DataFrame:
    return documents.join(found, F.coalesce("doc_id", F.lit(int(NO_ID))) == found.match_id, "left")


def parsed(documents: DataFrame, window: int = 13) -> DataFrame:
    """Documents with their words that no earlier document has.

    Needs doc_id and text. Returns one row per row of ``documents``: doc_id,
    n_words, n_removed, kept (the remaining words, joined by one blank),
    kept_sha256, and factors: per copied passage its first word (from 0), its
    length in words and a document with a smaller id that has it.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def anchors(batch: pa.RecordBatch):
        docs = ids(batch.column("doc_id"))
        for piece in H.pieces(batch.column("text")):
            words = H.words(piece)
            _, row, anchor = _windows(words, window)
            new = np.ones(len(anchor), bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
            yield anchor[new], docs[piece.first + row[new]]

    def shared(batch: pa.RecordBatch):
        docs = ids(batch.column("doc_id"))
        keys, bounds = values(batch.column("keys"))
        for piece in H.pieces(batch.column("text")):
            words = H.words(piece)
            at, row, anchor = _windows(words, window)
            mine = bounds[piece.first:piece.first + len(piece) + 1]
            live = among(row, anchor, keys[mine[0]:mine[-1]], mine - mine[0]) >= 0
            yield H.runs(words.hashes, window)[at[live]], docs[piece.first + row[live]]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, bounds = values(batch.column("keys"))
            sources, _ = values(batch.column("sources"), np.int64)
            for piece in H.pieces(batch.column("text")):
                mine = bounds[piece.first:piece.first + len(piece) + 1]
                yield _parse(piece, batch.column("doc_id").slice(piece.first, len(piece)),
                             keys[mine[0]:mine[-1]], sources[mine[0]:mine[-1]], mine - mine[0], window)

    by_anchor = matches(texts, anchors, "others").select("match_id", "keys")
    by_window = matches(_joined(texts, by_anchor), shared, "earlier")
    return _joined(texts, by_window).select("doc_id", "text", "keys", "sources").mapInArrow(
        parse, "doc_id long, n_words long, n_removed long, kept string, kept_sha256 string, "
               "factors array<struct<first:int,length:int,source:long>>")


def _parse(piece: H.Texts, doc_ids: pa.Array, keys: np.ndarray, sources: np.ndarray,
           bounds: np.ndarray, window: int) -> pa.RecordBatch:
    words = H.words(piece)
    at = H.whole_runs(words.bounds, window)
    row = words.text[at]
    found = among(row, H.runs(words.hashes, window)[at], keys, bounds)
    at, row, source = at[found >= 0], row[found >= 0], sources[found[found >= 0]]
    # A factor goes on while the next window has the same source.
    new = np.ones(len(at), bool)
    new[1:] = (at[1:] != at[:-1] + 1) | (row[1:] != row[:-1]) | (source[1:] != source[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at)) - 1
    begin, end = at[first], at[last] + window if len(at) else at[first]
    depth = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(depth, begin, 1)
    np.add.at(depth, end, -1)
    keep = np.cumsum(depth)[:-1] == 0
    texts = kept_words(piece, words, keep)
    per_text = np.searchsorted(row[first], np.arange(len(piece) + 1)).astype(np.int32)
    factors = pa.ListArray.from_arrays(per_text, pa.StructArray.from_arrays(
        [pa.array((begin - words.bounds[row[first]]).astype(np.int32)),
         pa.array((end - begin).astype(np.int32)), pa.array(source[first])],
        ["first", "length", "source"]))
    count = np.diff(words.bounds)
    kept = np.diff(np.concatenate(([0], np.cumsum(keep)))[words.bounds])
    return pa.RecordBatch.from_arrays(
        [doc_ids, pa.array(count), pa.array(count - kept), pa.array(texts, pa.binary()).cast(pa.string()),
         pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string()), factors],
        ["doc_id", "n_words", "n_removed", "kept", "kept_sha256", "factors"])


def kept_words(piece: H.Texts, words: H.Words, keep: np.ndarray) -> list[bytes]:
    """Each text's kept words, joined by one blank."""
    data, row = piece.data.copy(), words.text[keep]
    starts, ends = words.starts[keep], words.ends[keep]
    more = np.flatnonzero(row[1:] == row[:-1])  # words that another one follows
    data[ends[more]] = 32
    edge = np.zeros(len(data) + 2, np.int8)
    edge[starts] += 1
    stop = ends.copy()
    stop[more] += 1
    np.subtract.at(edge, stop, 1)
    inside = np.cumsum(edge[:-2]).astype(bool)
    out = data[inside].tobytes()
    cuts = np.concatenate(([0], np.cumsum(inside)))[piece.bounds]
    return [out[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
