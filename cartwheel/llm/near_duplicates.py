"""Near-duplicate documents: MinHash bands, sequential Bayesian pruning, exact checks.

A document's set holds the distinct runs of five consecutive words of its text
(A-Z lower-cased); a shorter text is one run. Two documents are linked if the
sizes of the common part and the union of their sets are in a ratio of at
least 75 %.

1. Documents with equal sets form a class, and its smallest doc_id stands for it.
2. MinHash signatures are cut into bands. Of the documents that agree in a
   band, each is paired with the smallest doc_id, not with all others.
3. Each pair's signatures are compared a batch at a time. After every batch,
   pairs whose similarity is too low, but for a chosen miss probability given
   the matches so far, are dropped. What remains connects neighbourhoods.
4. Within a neighbourhood, all pairs that are not connected yet pass the same
   sequential test at the full similarity, and survivors are compared by their
   whole sets. Large neighbourhoods are split into blocks that meet in pairs,
   one task each.

Two documents at exactly 75 % share at least one of the bands with probability
0.998, more similar ones with more. Texts without words have an empty set and
no links. Rows with a null doc_id have no links either. Rows that share a
doc_id share its links.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm import hashing as H
from cartwheel.llm.components import components
from cartwheel.llm.lookup import ids, matches, values
from cartwheel.llm.rows import small_batches
from cartwheel.session import checkpoint_root

SHINGLE = 5
BANDS, ROWS = 60, 8
#: Signature values compared by the sequential test, and how many at a time.
SKETCH, BATCH = 128, 32
#: A pair is dropped when it is similar enough with less than this probability.
MISS = 1e-4
#: Documents in a block of a neighbourhood.
BLOCK = 512

FACTORS = (np.random.default_rng(7).integers(0, 2**32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1))


def shingles(piece: H.Texts) -> list[np.ndarray]:
    """The set of each text, as sorted hashes."""
    words = H.words(piece, lower=True)
    runs = H.runs(words.hashes, SHINGLE)
    out = []
    for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if b - a >= SHINGLE:
            out.append(np.unique(runs[a:b - SHINGLE + 1]))
        else:
            out.append(H.runs(words.hashes[a:b], b - a) if b > a else words.hashes[:0])
    return out


def signature(shingle_set: np.ndarray, size: int) -> np.ndarray:
    """The smallest value of the set under each of ``size`` random orders."""
    low = (shingle_set >> H.U(32)).astype(np.uint32)
    least = np.full(size, 2**32 - 1, np.uint32)
    for at in range(0, len(low), 1024):
        np.minimum(least, (FACTORS[:size, None] * low[None, at:at + 1024]).min(axis=1), out=least)
    return least


def fewest_matches(similarity: float, miss: float = MISS) -> list[int]:
    """Per batch compared so far, the fewest matches with which a pair goes on.

    With m of n values equal and any similarity equally likely beforehand, the
    similarity has a Beta(m + 1, n - m + 1) distribution. Its upper tail is a
    binomial sum.
    """
    out = []
    for n in range(BATCH, SKETCH + 1, BATCH):
        tail, m = 0.0, -1
        while tail < miss:
            m += 1
            tail += comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
        out.append(m)
    return out


def survivors(one: np.ndarray, others: np.ndarray, fewest: list[int]) -> np.ndarray:
    """Places of the pairs of rows that pass every batch of the sequential test."""
    left, equal = np.arange(len(others)), np.zeros(len(others), np.int64)
    for i, least in enumerate(fewest):
        batch = slice(i * BATCH, (i + 1) * BATCH)
        mine = one[batch] if one.ndim == 1 else one[left, batch]
        equal = equal + (mine == others[left, batch]).sum(axis=1)
        left, equal = left[equal >= least], equal[equal >= least]
    return left


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in H.pieces(batch.column("text")):
            sets = shingles(piece)
            sketch = np.array([signature(s, SKETCH).astype(np.uint8) for s in sets])
            sums = [np.array([f(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
                    for f in (H.mix, lambda s: H.mix(s ^ H.U(H.BASE)))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(piece.first, len(piece)), pa.array([len(s) for s in sets], pa.int64()),
                 *map(pa.array, sums), pa.array([s.tobytes() for s in sketch], pa.binary())],
                ["doc_id", "n_shingles", "set_a", "set_b", "sketch"])


def _bands(batch: pa.RecordBatch):
    docs = ids(batch.column("doc_id"))
    for piece in H.pieces(batch.column("text")):
        sets = [(i, s) for i, s in enumerate(shingles(piece)) if len(s)]
        if sets:
            rows = np.array([signature(s, BANDS * ROWS) for _, s in sets]).astype(np.uint64)
            keys = (rows.reshape(len(sets), BANDS, ROWS) * H.STEPS[:ROWS]).sum(axis=2, dtype=np.uint64)
            keys = H.mix(keys + np.arange(BANDS, dtype=np.uint64) * H.U(H.BASE))
            yield keys.ravel(), np.repeat(docs[piece.first + np.array([i for i, _ in sets])], BANDS)


def _partners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct pairs of a document and the smallest one in its bands."""
    for batch in batches:
        sources, bounds = values(batch.column("sources"), np.int64)
        pairs = np.unique(np.stack([np.repeat(ids(batch.column("match_id")), np.diff(bounds)), sources]), axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])


def _plausible(fewest: list[int]):
    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (values(batch.column(c), np.uint8)[0].reshape(-1, SKETCH) for c in ("one", "other"))
            yield batch.select(["a", "b"]).take(pa.array(survivors(one, other, fewest)))
    return test


def _links(similarity: float):
    fewest = fewest_matches(similarity)

    def compare(keys: list[int], sides: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
        sketch = np.array([signature(s, SKETCH).astype(np.uint8) for s in sets])
        sizes, root, out = np.array([len(s) for s in sets]), np.arange(len(sets)), []
        for i in range(1, len(sets)):
            near = survivors(sketch[i], sketch[:i], fewest)
            near = near[(np.minimum(sizes[near], sizes[i]) >= similarity * np.maximum(sizes[near], sizes[i]))
                        & ((sides[near] != sides[i]) | (sides[i] < 0))]
            for j in near.tolist():
                if root[i] != root[j]:
                    common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    if common >= similarity * (sizes[i] + sizes[j] - common):
                        root[root == root[i]] = root[j]
                        out.append((keys[i], keys[j]))
        return out

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by group; a group may span batches."""
        group, keys, sides, sets = None, [], [], []

        def done():
            got = compare(keys, np.array(sides), sets) if len(sets) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([x[i] for x in got], pa.int64()) for i in (0, 1)], ["a", "b"])

        for batch in batches:
            groups = list(zip(*(batch.column(c).to_pylist() for c in ("area", "low", "high"))))
            docs, side = batch.column("doc_id").to_pylist(), batch.column("side").to_pylist()
            for piece in H.pieces(batch.column("text")):
                for i, s in enumerate(shingles(piece), piece.first):
                    if groups[i] != group:
                        if len(sets) > 1:
                            yield done()
                        group, keys, sides, sets = groups[i], [], [], []
                    keys.append(docs[i])
                    sides.append(side[i])
                    sets.append(s)
        yield done()
    return verify


def near_duplicates(documents: DataFrame, similarity: float = 0.75) -> DataFrame:
    """Groups of documents that are linked directly or through others.

    Needs doc_id and text. Returns one row per row of ``documents``: doc_id,
    n_shingles (size of its set), component_id (the smallest doc_id of its
    group, which may be its own) and kept (whether it is that one).
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    small_batches(spark)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    known = texts.where("doc_id is not null")
    described = texts.mapInArrow(
        _described, "doc_id long, n_shingles long, set_a long, set_b long, sketch binary").checkpoint()
    same = described.where("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("first"))
    classes = (described.where("doc_id is not null").join(same, ["set_a", "set_b", "n_shingles"])
               .select("doc_id", "first", "sketch").checkpoint())

    def side(name: str, sketch: str) -> DataFrame:
        return classes.groupBy(F.col("doc_id").alias(name)).agg(
            F.min("first").alias(f"{name}_first"), F.min_by("sketch", "first").alias(sketch))

    pairs = (matches(known, _bands, "earlier").mapInArrow(_partners, "a long, b long")
             .join(side("a", "one"), "a").join(side("b", "other"), "b").where("a_first != b_first")
             .select(F.col("a_first").alias("a"), F.col("b_first").alias("b"), "one", "other"))
    # Pairs only have to show who may be near whom, so a lower similarity will do.
    areas = components(pairs.mapInArrow(_plausible(fewest_matches(similarity - 0.25)), "a long, b long"))
    sizes = areas.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    members = (areas.join(sizes, "component").withColumn("block", block)
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select(F.col("node").alias("doc_id"), F.col("component").alias("area"),
                       F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                       F.when(F.col("block") == F.col("other"), -1).otherwise(F.col("block")).alias("side")))
    # A block meets itself once, and each pair of blocks has rows of both.
    links = (known.join(members, "doc_id").repartition(tasks, "area", "low", "high")
             .sortWithinPartitions("area", "low", "high", "doc_id")
             .mapInArrow(_links(similarity), "a long, b long"))
    same_id = classes.groupBy("doc_id").agg(F.min("first").alias("a"), F.max("first").alias("b"))
    groups = components(links.unionByName(same_id.where("a != b").select("a", "b")))
    reached = (classes.groupBy("doc_id").agg(F.min("first").alias("first"))
               .join(groups, F.col("first") == F.col("node"), "left")
               .select(F.col("doc_id").alias("_id"), F.coalesce("component", "first").alias("_component")))
    component = F.coalesce("_component", "doc_id")
    return (described.select("doc_id", "n_shingles").join(reached, F.col("doc_id") == F.col("_id"), "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.col("doc_id").eqNullSafe(component).alias("kept")))
