"""Find benchmark items that stand in training documents, also edited ones.

1. Every four consecutive words of an item are a seed. Seeds of one item that
   lie in a document about as far apart as in the item mark a passage; a single
   seed does so too, since an edited copy may have no other left.
2. Common phrases mark many passages that are no copies. No alignment can score
   more than the best stretch of the passage does when each word that the item
   has anywhere gains a point and each other word costs one. Passages where even
   that is too little are skipped, so frequent seeds stay cheap and no copy is lost.
3. Smith-Waterman alignment compares the item with the passage, word by word:
   equal words gain a point; a changed, added or missing word costs one. The
   best local score over the item's length is the similarity.

Items are sent to the tasks in blocks of bounded size, and each block is held
against all documents. Words are compared with A-Z lower-cased. Items with
fewer than four words are too short to tell a copy from chance and are left
out, as are null and empty texts. So are copies without four consecutive words
of their item.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm import hashing as H
from cartwheel.llm.rows import small_batches, without

SEED = 4
#: Seeds found, and words of passages, that are looked at together, about.
TOGETHER = 500_000
#: Words of benchmark items that one block holds, about.
BLOCK_WORDS = 1_000_000


class Items:
    """Words and seeds of some benchmark items."""

    def __init__(self, item_ids: list[int], texts: list[str]):
        self.ids, self.words, keys, items, places = item_ids, [], [], [], []
        for piece in H.pieces(pa.array(texts, pa.string())):
            words = H.words(piece, lower=True)
            at = H.whole_runs(words.bounds, SEED)
            row = words.text[at]
            keys.append(H.runs(words.hashes, SEED)[at])
            items.append(piece.first + row)
            places.append(at - words.bounds[row])
            self.words += np.split(words.hashes, words.bounds[1:-1])
        keys, items, places = (np.concatenate(x) for x in (keys, items, places))
        order = np.lexsort((places, items, keys))
        self.items, self.places = items[order], places[order]
        self.distinct, self.first = np.unique(keys[order], return_index=True)
        self.count = np.diff(np.append(self.first, len(keys)))
        self.lengths = np.array([len(w) for w in self.words])
        self.salt = H.mix(np.arange(1, len(self.words) + 1, dtype=np.uint64))
        self.vocabulary = np.unique(np.concatenate(self.words) ^ np.repeat(self.salt, self.lengths))

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are seeds, and the place of each among the distinct seeds."""
        place = np.minimum(np.searchsorted(self.distinct, hashes), len(self.distinct) - 1)
        at = np.flatnonzero(self.distinct[place] == hashes)
        return at, place[at]

    def have(self, items: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Whether each item has the word beside it."""
        wanted = hashes ^ self.salt[items]
        place = np.minimum(np.searchsorted(self.vocabulary, wanted), len(self.vocabulary) - 1)
        return self.vocabulary[place] == wanted


def alignment(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """The best local alignment's score, and the place in the passage after its last word.

    Gaps in the passage run along a row of the table; a running maximum gives
    them for the whole row at once.
    """
    along = np.arange(len(passage) + 1)
    above, best, end = np.zeros(len(passage) + 1, np.int64), 0, 0
    for word in item:
        row = np.zeros_like(above)
        row[1:] = above[:-1] + np.where(passage == word, 1, -1)
        row = np.maximum(np.maximum(row, above - 1), 0)
        row = np.maximum.accumulate(row + along) - along
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top
        above = row
    return best, end


def _groups(sizes: np.ndarray) -> Iterator[slice]:
    """Consecutive places whose sizes add up to about TOGETHER."""
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // TOGETHER)) + 1
    for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(sizes)]):
        yield slice(a, b)


def _bounds(items: Items, item: np.ndarray, hashes: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For each passage, a score that its alignment with the item can't exceed."""
    size = high - low
    first = np.cumsum(size) - size
    passage = np.repeat(np.arange(len(size)), size)
    known = items.have(item[passage], hashes[np.arange(len(passage)) + (low - first)[passage]])
    total = np.concatenate(([0], np.cumsum(np.where(known, 1, -1))))
    # The lowest sum so far starts anew with each passage, as each is moved below all earlier ones.
    down = passage * (2 * len(passage) + 1)
    lowest = np.minimum.accumulate(total[:-1] - down) + down
    return np.maximum.reduceat(total[1:] - lowest, first)


def _candidates(items: Items, words: H.Words) -> Iterator[tuple[np.ndarray, ...]]:
    """Text, item, first and last word of the passages that seeds mark."""
    at = H.whole_runs(words.bounds, SEED)
    row = words.text[at]
    hits, seeds = items.find(H.runs(words.hashes, SEED)[at])
    for some in _groups(items.count[seeds]) if len(hits) else ():
        hit, seed = hits[some], seeds[some]
        count = items.count[seed]
        entry = np.repeat(items.first[seed] - (np.cumsum(count) - count), count) + np.arange(count.sum())
        text, item = np.repeat(row[hit], count), items.items[entry]
        start = np.repeat(at[hit], count) - items.places[entry]  # where the item would begin
        order = np.lexsort((start, item, text))
        text, item, start = text[order], item[order], start[order]
        length = items.lengths[item]
        new = np.ones(len(text), bool)
        new[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (start[1:] - start[:-1] > length[1:] // 2)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(text)) - 1
        text, item, n = text[first], item[first], length[first]
        yield (text, item, np.maximum(words.bounds[text], start[first] - n // 2),
               np.minimum(words.bounds[text + 1], start[last] + n + n // 2))


def _passages(items: Items, words: H.Words, similarity: float) -> Iterator[tuple[int, int, float, int]]:
    """Text, item, similarity and end of the best passage of every pair that is similar enough."""
    best: dict[tuple[int, int], tuple[float, int]] = {}
    for text, item, low, high in _candidates(items, words):
        for some in _groups(high - low):
            bound = _bounds(items, item[some], words.hashes, low[some], high[some])
            for at in (np.flatnonzero(bound >= similarity * items.lengths[item[some]]) + some.start).tolist():
                t, i, a, b = int(text[at]), int(item[at]), int(low[at]), int(high[at])
                n = len(items.words[i])
                score, end = alignment(items.words[i], words.hashes[a:b])
                if score >= similarity * n and score / n > best.get((t, i), (0.0, 0))[0]:
                    best[t, i] = score / n, a + end - int(words.bounds[t])
    for (t, i), (score, end) in best.items():
        yield t, i, score, end


def _against(texts: DataFrame, items: Items, similarity: float) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast(items)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in H.pieces(batch.column("text")):
                found = list(_passages(shared.value, H.words(piece, lower=True), similarity))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array([piece.first + f[0] for f in found], pa.int64())),
                     pa.array([shared.value.ids[f[1]] for f in found], pa.int64()),
                     pa.array([f[2] for f in found], pa.float64()), pa.array([f[3] for f in found], pa.int64())],
                    ["doc_id", "item_id", "similarity", "end_word"])

    return texts.mapInArrow(align, "doc_id long, item_id long, similarity double, end_word long")


def leaks(documents: DataFrame, benchmark: DataFrame, similarity: float = 0.5) -> DataFrame:
    """Pairs of a document and a benchmark item that it has a copy of.

    Needs doc_id and text of ``documents``, item_id and text of ``benchmark``.
    Returns doc_id, item_id, similarity (up to 1) and end_word, the number of
    the document's words up to the end of the passage. A document that holds an
    item several times is listed once, with the best passage.
    """
    small_batches(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = (benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
             .withColumn("words", F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))).where(F.col("words") >= SEED).distinct())
    # As many blocks as the words need; hashing spreads the items evenly.
    blocks = -(-(items.agg(F.sum("words")).first()[0] or 0) // BLOCK_WORDS)
    items = items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(max(blocks, 1))))
    found = []
    for block in range(blocks):
        rows = items.where(F.col("block") == block).collect()  # about BLOCK_WORDS words
        if rows:
            found.append(_against(texts, Items([r.item_id for r in rows], [r.text for r in rows]),
                                  similarity))
    if not found:
        return texts.where("false").selectExpr("doc_id", "0L item_id", "0D similarity", "0L end_word")
    return reduce(DataFrame.unionByName, found)


def clean(documents: DataFrame, benchmark: DataFrame, similarity: float = 0.5) -> DataFrame:
    """The documents without those that hold a benchmark item."""
    return without(documents, leaks(documents, benchmark, similarity))
