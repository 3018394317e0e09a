"""Ask, for very many (key, document) pairs, which keys occur elsewhere.

Hundreds of keys per document are too many for a Spark row each. Tasks pack
their pairs into one row per block of keys, Spark shuffles the blocks, and
each task settles the keys of its blocks with sorted numpy arrays. The answers
return the same way, packed by document.

A key that a large part of all documents share doesn't gather in one task:
every batch settles its own repeats and sends on one pair of each key only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.hashing import U, mix

#: Stands for a null doc_id in comparisons: it is never the smaller one.
NO_ID = np.iinfo(np.int64).max

Pairs = tuple[np.ndarray, np.ndarray]


def ids(column: pa.Array) -> np.ndarray:
    """Document ids as numbers; null becomes NO_ID."""
    return column.cast(pa.int64()).fill_null(int(NO_ID)).to_numpy(zero_copy_only=False)


def binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Slices of the values, as binary cells."""
    values = np.ascontiguousarray(values)
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.BinaryArray.from_buffers(
        pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def values(column: pa.Array, kind=np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all binary cells in a row, and where each cell begins."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)
    return data.copy().view(kind), (at - at[0]) // np.dtype(kind).itemsize


def _packed(part: np.ndarray, known: bool, keys: np.ndarray, docs: np.ndarray, *more: np.ndarray) -> pa.RecordBatch:
    """One row for each part, with its slices of the columns.

    In order of documents, so that their repeated ids compress to almost nothing.
    """
    columns = (keys, docs, *more)
    order = np.lexsort((docs, part))
    part = part[order]
    first = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
    bounds = np.append(first, len(part))
    return pa.RecordBatch.from_arrays(
        [pa.array(part[first].astype(np.int32)), pa.array(np.full(len(first), known)),
         *(binary(c[order], bounds) for c in columns)],
        ["part", "known", "keys", "docs", "sources"][:2 + len(columns)])


def _settle(keys: np.ndarray, docs: np.ndarray, relation: str):
    """Sorted pairs; which of them the relation holds for; the first of each key; its document."""
    order = np.lexsort((docs, keys))
    keys, docs = keys[order], docs[order]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    first = np.flatnonzero(new)
    size = np.diff(np.append(first, len(keys)))
    least = np.repeat(docs[first], size)
    if relation == "earlier":
        holds = docs > least
    elif relation == "elsewhere":
        holds = np.repeat(size > 1, size)
    else:
        holds = np.repeat(docs[first] != docs[first + size - 1], size)
    return keys, docs, holds, new, least


def matches(rows: DataFrame, pairs: Callable[[pa.RecordBatch], Iterator[Pairs]],
            relation: str) -> DataFrame:
    """Per document, the keys that other places have too.

    ``pairs`` yields arrays of keys and doc_ids from a batch of ``rows``.
    ``relation`` says which pairs count: ``others`` if another document has
    the key, ``earlier`` if one with a smaller doc_id has it, ``elsewhere`` if
    the key was given more than once, by the same document or others.

    Returns match_id (doc_id, NO_ID for null), keys and sources: binary arrays
    of 64-bit keys and, for ``earlier``, the smallest doc_id known to have each.
    """
    spark = rows.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = U(tasks)

    def part(x):
        return (mix(x.view(np.uint64)) >> U(8)) % parts

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            got = [p for p in pairs(batch) if len(p[0])]
            if not got:
                continue
            keys, docs, holds, new, least = _settle(
                np.concatenate([k for k, _ in got]), np.concatenate([d for _, d in got]), relation)
            # What is not settled here: one pair of each key, and for "earlier" its repeats.
            ask = new if relation != "earlier" else ~holds
            yield _ask(part, keys[ask], docs[ask])
            if holds.any():
                yield _known(part, keys[holds], docs[holds], least[holds] if relation == "earlier" else None)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked: list[Pairs] = []
        for batch in batches:
            known = batch.column("known").to_numpy(zero_copy_only=False)
            if known.any():
                yield batch.filter(pa.array(known))
            if not known.all():
                rest = batch.filter(pa.array(~known))
                asked.append((values(rest.column("keys"))[0], values(rest.column("docs"), np.int64)[0]))
        if asked:
            keys, docs, holds, _, least = _settle(
                np.concatenate([k for k, _ in asked]), np.concatenate([d for _, d in asked]), relation)
            if holds.any():
                yield _known(part, keys[holds], docs[holds], least[holds] if relation == "earlier" else None)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = [(values(b.column("keys"))[0], values(b.column("docs"), np.int64)[0],
                values(b.column("sources"), np.int64)[0]) for b in batches]
        if not got:
            return
        keys, docs, sources = (np.concatenate(x) for x in zip(*got))
        order = np.argsort(docs, kind="stable")
        docs = docs[order]
        first = np.flatnonzero(np.concatenate(([True], docs[1:] != docs[:-1])))
        bounds = np.append(first, len(docs))
        for at in range(0, len(first), 2000):
            cells = bounds[at:at + 2001]
            chosen = order[cells[0]:cells[-1]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs[cells[:-1]]), binary(keys[chosen], cells - cells[0]),
                 binary(sources[chosen], cells - cells[0]) if len(sources) else pa.nulls(len(cells) - 1, pa.binary())],
                ["match_id", "keys", "sources"])

    shape = "part int, known boolean, keys binary, docs binary, sources binary"
    return (rows.mapInArrow(send, shape).repartitionById(tasks, F.col("part"))
            .mapInArrow(settle, shape).repartitionById(tasks, F.col("part"))
            .mapInArrow(gather, "match_id long, keys binary, sources binary"))


def _ask(part, keys: np.ndarray, docs: np.ndarray) -> pa.RecordBatch:
    """Pairs packed by key; they don't have a source yet."""
    batch = _packed(part(keys), False, keys, docs)
    return batch.append_column("sources", pa.nulls(len(batch), pa.binary()))


def _known(part, keys: np.ndarray, docs: np.ndarray, sources: np.ndarray | None) -> pa.RecordBatch:
    """Settled pairs packed by document."""
    if sources is not None:
        return _packed(part(docs), True, keys, docs, sources)
    batch = _packed(part(docs), True, keys, docs)
    return batch.append_column("sources", pa.nulls(len(batch), pa.binary()))


def among(rows: np.ndarray, hashes: np.ndarray, keys: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each hash of a row, its place among that row's keys, or -1."""
    if not len(keys) or not len(hashes):
        return np.full(len(hashes), -1)
    salt = mix(np.arange(1, len(bounds), dtype=np.uint64))
    have = keys ^ np.repeat(salt, np.diff(bounds))
    order = np.argsort(have)
    want = hashes ^ salt[rows]
    at = np.minimum(np.searchsorted(have[order], want), len(have) - 1)
    return np.where(have[order[at]] == want, order[at], -1)
