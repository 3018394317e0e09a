"""Compress vectors to short codes of their nearest codebook entries.

A vector's components become integers and are cut into equal parts. Each part
position has a codebook of at most 64 entries; a part is stored as the index
of its nearest entry. Codebooks start from the vectors with the smallest ids
and improve in rounds: assign every part, then move each entry to the middle
of its parts.

The nearest entry is found without comparing all entries. Per dimension the
entries' coordinates are sorted, and each place in that order has a 64-bit
mask of the entries before it. The exact distance to a likely entry bounds the
search: nothing nearer differs by more in any coordinate. That radius selects a
range of each sorted list, two masks give the entries in the range, and the
intersection over all dimensions leaves the few candidates to compare.

Only the codebooks pass through the driver: 64 entries of one vector's length
each. Sums of assigned parts are taken inside tasks, so the data moves just for
the totals per label.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.session import checkpoint_root

ENTRIES = 64
SCALE = 256


class Codebook:
    """The entries of one part position, indexed for exact nearest-entry search."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, axis=0).T.copy()
        self.order = order.T
        bits = np.uint64(1) << self.order.astype(np.uint64)
        self.before = np.zeros((len(self.order), len(entries) + 1), np.uint64)
        self.before[:, 1:] = np.bitwise_or.accumulate(bits, axis=1)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of each part's nearest entry (the lowest of equally near ones), and its squared distance."""
        bound = np.full(len(parts), np.iinfo(np.int64).max)
        for axis, (line, order) in enumerate(zip(self.sorted, self.order)):
            near = order[np.minimum(np.searchsorted(line, parts[:, axis]), len(line) - 1)]
            bound = np.minimum(bound, _distance(parts, self.entries[near]))
        radius = np.sqrt(bound.astype(np.float64)).astype(np.int64) + 1
        masks = np.full(len(parts), 2**64 - 1, np.uint64)
        for axis, (line, before) in enumerate(zip(self.sorted, self.before)):
            low = np.searchsorted(line, parts[:, axis] - radius, "left")
            high = np.searchsorted(line, parts[:, axis] + radius, "right")
            masks &= before[high] ^ before[low]
        best, least = np.zeros(len(parts), np.int64), np.full(len(parts), np.iinfo(np.int64).max)
        live = np.arange(len(parts))
        while len(live):
            lowest = masks[live] & (~masks[live] + np.uint64(1))
            entry = np.log2(lowest.astype(np.float64)).astype(np.int64)
            distance = _distance(parts[live], self.entries[entry])
            nearer = distance < least[live]
            best[live[nearer]], least[live[nearer]] = entry[nearer], distance[nearer]
            masks[live] ^= lowest
            live = live[masks[live] != 0]
        return best, least


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(axis=1)


def _integers(column: pa.Array, size: int) -> np.ndarray:
    """The vectors of a batch as rows of integers."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if len(flat) != size * len(column):
        raise ValueError(f"all vectors must have {size} components")
    return np.floor(flat * SCALE).astype(np.int64).reshape(len(column), size)


def usable(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """The rows whose vector is neither null nor empty and has only finite components."""
    def finite(x):
        return x.isNotNull() & (F.abs(x.cast("double")) < F.lit(float("inf")))
    return vectors.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & F.forall(vector, finite))


def codebooks(vectors: DataFrame, vector: str = "embedding", parts: int = 16, rounds: int = 2) -> np.ndarray:
    """Trained codebooks as an array of (part, entry, component); empty without usable vectors.

    Needs vec_id and the vector column. Vectors that share a vec_id start the
    codebooks in order of their components; a null vec_id comes last.
    """
    rows = usable(vectors, vector).select("vec_id", F.col(vector).alias("vector"))
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(ENTRIES).collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    size = len(first[0].vector)
    if size % parts:
        raise ValueError(f"{size} components can't be cut into {parts} equal parts")
    start = np.floor(np.array([r.vector for r in first], np.float64) * SCALE).astype(np.int64)
    books = start.reshape(len(first), parts, size // parts).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        books = _moved(rows, books)
    return books


def _moved(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry at the middle of the parts it is nearest to; entries without parts stay."""
    parts, entries, width = books.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = [Codebook(book) for book in books]
        total, count = np.zeros(books.shape, np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            data = _integers(batch.column("vector"), parts * width)
            for part, book in enumerate(search):
                mine = data[:, part * width:(part + 1) * width]
                entry, _ = book.nearest(mine)
                np.add.at(total[part], entry, mine)
                count[part] += np.bincount(entry, minlength=entries)
        used = np.flatnonzero(np.repeat(count.ravel(), width))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(total.ravel()[used]), pa.array(np.repeat(count.ravel(), width)[used])],
            ["place", "total", "parts"])

    moved = books.ravel().copy()
    sums_per_place = (rows.select("vector").mapInArrow(sums, "place long, total long, parts long")
                      .groupBy("place").agg(F.sum("total").alias("total"), F.sum("parts").alias("parts")))
    for row in sums_per_place.collect():  # at most one row per number in the codebooks
        moved[row.place] = row.total // row.parts
    return moved.reshape(books.shape)


def fingerprint(books: np.ndarray) -> str:
    """SHA-256 of all numbers of the codebooks, by part, entry and component."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def encoded(vectors: DataFrame, books: np.ndarray, vector: str = "embedding") -> DataFrame:
    """Codes of all usable vectors under the codebooks.

    Needs vec_id, label and the vector column; other columns are ignored.
    Returns one row per row with a usable vector: vec_id, label, code (two hex
    digits per part) and error (squared distances to the entries, summed).
    Rows with a null vector, or null or non-finite components, are left out;
    repeated rows all stay. Vectors of another length than the codebooks fail
    the job. Distances are exact as long as components stay below a million.
    """
    parts, entries, width = books.shape
    rows = usable(vectors, vector).select("vec_id", "label", F.col(vector).alias("vector"))
    digits = np.array([f"{i:02x}" for i in range(ENTRIES)], "S2")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = [Codebook(book) for book in books] if entries else []
        for batch in batches:
            data = _integers(batch.column("vector"), parts * width)
            error, code = np.zeros(len(batch), np.int64), np.zeros((len(batch), parts), np.int64)
            for part, book in enumerate(search):
                code[:, part], distance = book.nearest(data[:, part * width:(part + 1) * width])
                error += distance
            text = np.ascontiguousarray(digits[code]).view(f"S{2 * parts}").ravel()
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array(text.astype(str)), pa.array(error)],
                ["vec_id", "label", "code", "error"])

    kinds = dict(rows.dtypes)
    return rows.mapInArrow(encode, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long")


def compressed(vectors: DataFrame, vector: str = "embedding", parts: int = 16, rounds: int = 2) -> DataFrame:
    """Train codebooks on all vectors, encode them, and sum the errors per label.

    Returns vec_id, label, code, error, label_error (null labels count as one)
    and codebooks_sha256.
    """
    checkpoint_root(vectors.sparkSession)
    books = codebooks(vectors, vector, parts, rounds)
    codes = encoded(vectors, books, vector).checkpoint()
    # One row per label: adaptive execution broadcasts it if small, else splits a label with very many rows.
    labels = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return (codes.join(labels, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "label", "code", "error", "label_error", F.lit(fingerprint(books)).alias("codebooks_sha256")))
