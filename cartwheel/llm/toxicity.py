"""Score texts for toxicity with two Kneser-Ney language models.

One model is trained on toxic texts, one on ordinary texts. Each gives the
probability of a word after the one before it, and backs off to the word alone:
to the number of different words of its class that the word follows. Both
classes back off further to the same counts: the number of different words that
the word follows in the whole corpus. A word that neither class has seen
therefore says nothing, and one that the corpus has everywhere says little. The
discounts of what was seen once, twice and more often come from the counts.

A text's evidence is the difference of its two log-likelihoods per word, and
that of its most toxic short passages, since a long text can hold one insult.
It is taken of words after others, and of words alone. A logistic regression
turns it into a probability.

The class models are trained on a bounded sample of labelled documents: at most
``sample`` per class with together at most ``SAMPLE_BYTES``. To learn the
regression, each of ``FOLDS`` parts of the sample is judged by models of the
other parts. The counts that the classes share, and the scores, cover all
documents.

Null and empty texts have no evidence and get the score that the regression
gives to that.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm import hashing as H
from cartwheel.llm.rows import small_batches
from cartwheel.session import checkpoint_root, return_memory

#: Lengths, in words, of the passages of which the most toxic one counts.
PASSAGES = (1, 3, 12)
EVIDENCE = 2 * (1 + len(PASSAGES))
FOLDS = 3
#: Bound on the sampled texts of a class. Texts over a eighth of it aren't sampled.
SAMPLE_BYTES = 8 << 20
#: Text per task that counts the pairs of words of the corpus.
TASK_BYTES = 32 << 20
#: Comes before the first word of a text.
START = H.U(0)


def _previous(words: H.Words) -> np.ndarray:
    """The hash of the word before each word."""
    before = np.roll(words.hashes, 1)
    before[words.bounds[:-1][np.diff(words.bounds) > 0]] = START
    return before


def _pairs(previous: np.ndarray, word: np.ndarray) -> np.ndarray:
    return H.mix(previous * H.STEPS[0] + word)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each value is among the sorted keys, and where."""
    if not len(keys):
        return np.zeros(len(wanted), bool), np.zeros(len(wanted), np.int64)
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return keys[place] == wanted, place


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word follows another one, by class and fold."""
    for batch in batches:
        part = (batch.column("fold").to_numpy() * 2 + batch.column("toxic").to_numpy()).astype(np.int32)
        for piece in H.pieces(batch.column("text")):
            words = H.words(piece, lower=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(H.signed(_previous(words))), pa.array(H.signed(words.hashes)), pa.array(part[piece.first + words.text])],
                ["previous", "word", "part"])


@dataclass
class Model:
    """Differences of log-likelihood, toxic less ordinary.

    ``alone`` is that of a word by itself and ``unknown`` that of all words not
    listed. ``pair`` is that of a word after another one; for pairs not listed,
    the first word's ``weight`` adds to the second one's ``alone``.
    """

    words: np.ndarray
    alone: np.ndarray
    weight: np.ndarray
    unknown: float
    pairs: np.ndarray
    pair: np.ndarray

    def likelihoods(self, words: H.Words) -> tuple[np.ndarray, np.ndarray]:
        """For each word, the difference after the word before it, and alone."""
        previous = _previous(words)
        known, place = _find(self.words, words.hashes)
        alone = np.where(known, self.alone[place], self.unknown)
        known, place = _find(self.words, previous)
        after = alone + np.where(known, self.weight[place], 0)
        known, place = _find(self.pairs, _pairs(previous, words.hashes))
        if len(self.pairs):
            after = np.where(known, self.pair[place], after)
        return after, alone

    def evidence(self, piece: H.Texts) -> np.ndarray:
        """Per text: the means over all words, and the highest sums of passages."""
        words = H.words(piece, lower=True)
        count, first = np.diff(words.bounds), words.bounds[:-1]
        some = np.flatnonzero(count)
        columns = []
        for value in self.likelihoods(words):
            total = np.concatenate(([0.0], np.cumsum(value, dtype=float)))
            columns.append((total[words.bounds[1:]] - total[first]) / np.maximum(count, 1))
            for n in PASSAGES:
                highest = np.zeros(len(piece))
                if len(some):
                    # A passage ends with its text.
                    end = np.minimum(np.arange(len(value)) + n, np.repeat(words.bounds[1:], count))
                    highest[some] = np.maximum.reduceat(total[end] - total[:-1], first[some])
                columns.append(highest)
        return np.column_stack(columns)


def _packed(pairs: np.ndarray) -> bytes:
    """Sorted numbers below 2**48, byte by byte, so that their equal upper bytes compress well."""
    return pairs.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].T.tobytes()


def _unpacked(cell: bytes) -> np.ndarray:
    columns = np.frombuffer(cell, np.uint8).reshape(6, -1)
    whole = np.zeros((columns.shape[1], 8), np.uint8)
    whole[:, :6] = columns.T
    return whole.view("<u8")[:, 0]


def followed(texts: DataFrame, words: np.ndarray) -> np.ndarray:
    """Number of different words that each of the words follows in the texts.

    ``words`` are sorted hashes, fewer than 2**24, with that of ``START``. All
    other words count as one, which comes last in the result.
    """
    spark = texts.sparkSession
    shared = spark.sparkContext.broadcast(words)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, size // TASK_BYTES + 1)
    other, bits = len(words), 24

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = np.searchsorted(shared.value, START)
        for batch in batches:
            found = [np.zeros(0, np.int64)]
            for piece in H.pieces(batch.column("text")):
                each = H.words(piece, lower=True)
                known, place = _find(shared.value, each.hashes)
                place = np.where(known, place, other)
                before = np.roll(place, 1)
                before[each.bounds[:-1][np.diff(each.bounds) > 0]] = start
                found.append(np.unique(place << bits | before))
            pairs = np.unique(np.concatenate(found))
            task = (H.mix(pairs.astype(np.uint64)) % H.U(tasks)).astype(np.int32)
            order = np.argsort(task, kind="stable")
            full, first = np.unique(task[order], return_index=True)
            cells = [_packed(cell) for cell in np.split(pairs[order], first[1:])] if len(full) else []
            yield pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), pa.array(cells, pa.binary())], ["task", "pairs"])
            del found, pairs, task, order, cells
            return_memory()  # workers live on after their task

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(0, np.uint64)
        for batch in batches:
            pairs = np.unique(np.concatenate([pairs, *(_unpacked(cell.as_py()) for cell in batch.column("pairs"))]))
            return_memory()
        place, times = np.unique(pairs >> H.U(bits), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(place.astype(np.int64)), pa.array(times)], ["place", "times"])

    rows = (texts.select("text").mapInArrow(distinct, "task int, pairs binary").repartitionById(tasks, "task")
            .mapInArrow(count, "place long, times long").groupBy("place").agg(F.sum("times").alias("times")).toArrow())
    shared.destroy()
    out = np.zeros(len(words) + 1)
    out[rows["place"].to_numpy()] = rows["times"].to_numpy()  # as many as there are words
    return out


def _discounts(times: np.ndarray) -> np.ndarray:
    """What to take from each count: more from those that chance explains.

    Estimated from the numbers of things seen once to four times (Chen and Goodman).
    """
    n = [max(int((times == i).sum()), 1) for i in range(1, 5)]
    once = n[0] / (n[0] + 2 * n[1])
    rates = [np.clip(i - (i + 1) * once * n[i] / n[i - 1], 0.1, i - 0.05) for i in (1, 2, 3)]
    return np.array([0.0, *rates])[np.minimum(times, 3)]


@dataclass
class Counts:
    """Pairs of words of the sample, by places in ``words``, and how often each part has them."""

    words: np.ndarray
    previous: np.ndarray
    word: np.ndarray
    times: np.ndarray
    shared: np.ndarray

    def model(self, without: int | None = None) -> Model:
        """Both classes' models, from all folds but one."""
        size = len(self.words)
        alone, weight, unknown, pair = [], [], [], []
        for toxic in (1, 0):
            times = sum(self.times[2 * fold + toxic] for fold in range(FOLDS) if fold != without)
            follows = np.bincount(self.word, times > 0, size).astype(np.int64)
            less = _discounts(follows)
            rest = (less.sum() + 1e-9) / max(follows.sum(), 1)
            single = (follows - less) / max(follows.sum(), 1) + rest * self.shared
            less = _discounts(times)
            begun = np.maximum(np.bincount(self.previous, times, size), 1)
            left = np.bincount(self.previous, less, size) / begun
            left[left == 0] = 1  # nothing was seen after this word
            after = (times - less) / begun[self.previous] + left[self.previous] * single[self.word]
            pair.append(np.log(after).astype(np.float32))
            alone.append(np.log(single))
            weight.append(np.log(left))
            unknown.append(np.log(rest))
        keys = _pairs(self.words[self.previous], self.words[self.word])
        order = np.argsort(keys)
        return Model(self.words, *((x[0] - x[1]).astype(np.float32) for x in (alone, weight)), float(unknown[0] - unknown[1]),
                     keys[order], (pair[0] - pair[1])[order])


def counts(texts: DataFrame, sample: DataFrame) -> Counts:
    """Count the pairs of a bounded sample (text, toxic, fold), and in all texts what its words follow."""
    rows = (sample.mapInArrow(_counted, "previous long, word long, part int")
            .groupBy("previous", "word", "part").agg(F.count("*").cast("int").alias("times")).toArrow())
    previous, word = (rows[c].to_numpy().view(np.uint64) for c in ("previous", "word"))
    words = np.union1d(np.append(previous, START), word)
    both = np.searchsorted(words, previous) * len(words) + np.searchsorted(words, word)
    del previous, word
    both, place = np.unique(both, return_inverse=True)
    times = np.zeros((2 * FOLDS, len(both)), np.int32)
    times[rows["part"].to_numpy(), place] = rows["times"].to_numpy()
    del rows, place
    return_memory()
    shared = followed(texts, words) + 1e-3  # the start of a text follows nothing
    return Counts(words, both // len(words), both % len(words), times, shared[:-1] / shared.sum())


def _regression(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Coefficients of a logistic regression, the intercept last, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    fixed = np.diag([penalty] * (x.shape[1] - 1) + [1e-6])
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weight * (p - y)) + fixed @ beta
        beta -= np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + fixed, slope)
    return beta


def held_out(doc_id: Column | str) -> Column:
    """Whether a document's label may not be learnt from: about one in five."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(doc_id.cast("long").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def _evidence(sample: DataFrame, model: Model) -> list:
    """Label and evidence of each sampled text."""
    shared = sample.sparkSession.sparkContext.broadcast(model)

    def evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in H.pieces(batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("toxic").slice(piece.first, len(piece)),
                     pa.array(shared.value.evidence(piece).tolist(), pa.list_(pa.float64()))], ["toxic", "evidence"])

    rows = sample.mapInArrow(evidence, "toxic int, evidence array<double>").collect()
    shared.destroy()
    return rows


Scorer = Callable[[H.Texts], np.ndarray]


def scorer(documents: DataFrame, labels: DataFrame, sample: int = 5_000) -> Scorer:
    """Fit everything and return the function that scores some texts in a task."""
    spark = documents.sparkSession
    checkpoint_root(spark)
    small_batches(spark, "4m")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    known = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out("doc_id"))
             .groupBy(F.col("doc_id").cast("long").alias("id")).agg(F.max("toxic").cast("int").alias("toxic")))
    sizes = {toxic: n for toxic, n in known.groupBy("toxic").count().collect()}
    order = F.xxhash64("id", F.lit(5))
    chosen = known.where("toxic = 1").orderBy(order, "id").limit(sample).unionByName(
        known.where("toxic = 0").orderBy(order, "id").limit(sample))
    # The sample has at most 2 * sample rows of two numbers.
    so_far = Window.partitionBy("toxic").orderBy(order, "id").rowsBetween(Window.unboundedPreceding, 0)
    learnt = (texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("id"))
              .where(F.octet_length("text") <= SAMPLE_BYTES // 8)
              .withColumn("bytes", F.sum(F.octet_length("text")).over(so_far)).where(F.col("bytes") <= SAMPLE_BYTES)
              .repartition(spark.sparkContext.defaultParallelism, "id")
              .select("text", "toxic", F.pmod(F.xxhash64("id", F.lit(9)), F.lit(FOLDS)).cast("int").alias("fold")).checkpoint())
    seen = counts(texts, learnt)
    rows = []
    for fold in range(FOLDS):
        rows += _evidence(learnt.where(F.col("fold") == fold), seen.model(without=fold))
        return_memory()
    model = spark.sparkContext.broadcast(seen.model())
    del seen
    return_memory()
    y = np.array([r.toxic for r in rows], float)
    share = sizes.get(1, 0) / max(sum(sizes.values()), 1)
    if len(set(y.tolist())) == 2:
        x = np.array([r.evidence for r in rows])
        middle, spread = x.mean(axis=0), x.std(axis=0) + 1e-9
        # The sample has as many toxic texts as others; weights restore their real shares.
        weight = np.where(y == 1, share / y.mean(), (1 - share) / (1 - y.mean()))
        beta = _regression((x - middle) / spread, y, weight)
    else:
        middle, spread = np.zeros(EVIDENCE), np.ones(EVIDENCE)
        beta = np.append(np.zeros(len(middle)), np.log((share + 1e-9) / (1 - share + 1e-9)))

    def score(piece: H.Texts) -> np.ndarray:
        x = (model.value.evidence(piece) - middle) / spread
        return 1 / (1 + np.exp(-np.clip(x @ beta[:-1] + beta[-1], -30, 30)))

    return score


def scored(documents: DataFrame, labels: DataFrame, sample: int = 5_000) -> DataFrame:
    """The probability that each document would be labelled toxic.

    Needs doc_id and text of ``documents``, doc_id and toxic (0 or 1) of
    ``labels``. Only labels outside ``held_out`` are read. Returns one row per
    row of ``documents``: doc_id, held_out, score and predicted (1 from 0.5).
    Without labels of both classes every score is their share of toxic ones.
    """
    score = scorer(documents, labels, sample)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in H.pieces(batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(piece.first, len(piece)), pa.array(score(piece))], ["doc_id", "score"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(rows, "doc_id long, score double").select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def accepted(documents: DataFrame, labels: DataFrame, sample: int = 5_000) -> DataFrame:
    """The documents with a score below 0.5, with all their columns."""
    score = scorer(documents, labels, sample)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [score(piece) for piece in H.pieces(batch.column("text"))]
            if scores:
                yield batch.filter(pa.array(np.concatenate(scores) < 0.5))

    return documents.mapInArrow(keep, documents.schema)
