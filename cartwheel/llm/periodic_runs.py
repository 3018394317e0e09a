"""Find and collapse passages that repeat themselves over and over.

A run is a stretch of words in which words ``q`` apart are equal, at least four
periods and six words long, that can't be extended. Broken pages and looping
generators leave them: the same phrase, line or list item again and again.

The words of some texts at a time are compressed to a grammar by Re-Pair:
frequent neighbouring pairs of symbols become new symbols, round by round,
until no pair repeats; then what remains of each text is paired up to a single
symbol. Every run crosses the middle of some symbol that spans it. So it is
enough to look for runs across the middle of each distinct symbol, once, and to
copy what is found to all places where the symbol stands. Symbols that span a
run only in part give pieces of it, which merge with the whole one.

A round replaces many pairs at once: a pair is taken wherever it is more
frequent than the pairs it overlaps. Stretches of words are compared by 64-bit
hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm import hashing as H
from cartwheel.llm.repeated_passages import kept_words
from cartwheel.llm.rows import small_batches

#: Shortest run: so many periods and so many words.
PERIODS = 4
WORDS = 6

Found = tuple[np.ndarray, np.ndarray, np.ndarray]


def collapsed(documents: DataFrame) -> DataFrame:
    """Each document with its runs, and its text with every run cut to one period.

    Needs doc_id and text; other columns are ignored. Returns one row per row:
    doc_id, n_words, runs (start as word number from 0, length in words and
    smallest period, by start and period) and collapsed (the remaining words,
    joined by one blank). Null, empty and short texts have no runs; a text
    without runs keeps all words. Runs may overlap: a word goes if any run has
    it after its first period.
    """
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in H.pieces(batch.column("text")):
                yield _collapsed(piece, batch.column("doc_id").slice(piece.first, len(piece)))

    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        collapse, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def report(documents: DataFrame) -> DataFrame:
    """Per document, how much it repeats itself: its longest run, and digests of the result.

    Needs doc_id and text. Returns one row per row: doc_id, n_runs; start, length,
    period and exponent_milli (thousandths of periods) of the longest run, of
    equally long ones the first and then that of the smallest period, or nulls;
    runs_sha256 (of a line ``start,length,period`` per run) and collapsed_sha256.
    """
    small_batches(documents.sparkSession)
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    length, period = F.col("longest.length"), -F.col("longest.period")
    return collapsed(documents).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        length.alias("length"), period.alias("period"), F.floor(length * 1000 / period).alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def _collapsed(piece: H.Texts, doc_ids: pa.Array) -> pa.RecordBatch:
    words = H.words(piece)
    first, end, period = runs(words.hashes, words.bounds)
    depth = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(depth, first + period, 1)
    np.add.at(depth, end, -1)
    texts = kept_words(piece, words, np.cumsum(depth)[:-1] == 0)
    per_text = np.searchsorted(first, words.bounds).astype(np.int32)
    row = np.searchsorted(words.bounds, first, "right") - 1
    found = pa.ListArray.from_arrays(per_text, pa.StructArray.from_arrays(
        [pa.array(first - words.bounds[row]), pa.array(end - first), pa.array(period)], ["start", "length", "period"]))
    return pa.RecordBatch.from_arrays(
        [doc_ids, pa.array(np.diff(words.bounds)), found, pa.array(texts, pa.binary()).cast(pa.string())],
        ["doc_id", "n_words", "runs", "collapsed"])


def runs(words: np.ndarray, bounds: np.ndarray) -> Found:
    """First word, end and smallest period of all runs, by first word and period.

    ``words`` holds the hashed words of several texts, ``bounds`` where each
    text begins and the last one ends. No run spans two texts.
    """
    values, ids = np.unique(words, return_inverse=True)
    sums = H.sums(ids, values)
    found = [_placed(_across(ids, sums, *symbols), places) for symbols, places in _grammar(ids, len(values), bounds)]
    return _merged([np.concatenate(x) for x in zip(*found)]) if found else (np.zeros(0, np.int64),) * 3


def _grammar(symbols: np.ndarray, names: int, bounds: np.ndarray):
    """The new symbols of each round, and where they stand.

    Yields (begin, middle, end) of one place of each new symbol, and for every
    place the number of the symbol and how far it is from that one.
    """
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    starts = np.append(np.arange(len(symbols)), len(symbols))
    repeats = True
    while len(symbols) > 1:
        together = text[1:] == text[:-1]
        if not together.any():
            return
        if repeats:
            chosen, pair = _frequent(symbols, names, together)
            repeats = len(chosen) > 0
        if not repeats:
            # Every pair is unique now: join neighbours from each text's first symbol on.
            first = np.flatnonzero(np.append(True, ~together))
            place = np.arange(len(symbols)) - np.repeat(first, np.diff(np.append(first, len(symbols))))
            chosen = np.flatnonzero(together & (place[:-1] % 2 == 0))
            pair = np.arange(len(chosen))
        _, one, rule = np.unique(pair, return_index=True, return_inverse=True)
        at = chosen[one]
        yield ((starts[at], starts[at + 1], starts[at + 2]), (rule, starts[chosen] - starts[at][rule]))
        symbols = symbols.copy()
        symbols[chosen] = names + rule
        names += len(one)
        keep = np.ones(len(symbols), bool)
        keep[chosen + 1] = False
        symbols, text, starts = symbols[keep], text[keep], starts[np.append(keep, True)]


def _frequent(symbols: np.ndarray, names: int, together: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of repeated pairs that no more frequent pair overlaps, and the pair at each."""
    places = np.flatnonzero(together)
    _, pair, count = np.unique(symbols[places] * names + symbols[places + 1], return_inverse=True, return_counts=True)
    rank = np.full(len(symbols) + 1, -1)  # of the pair that begins at each place, shifted by one
    rank[places + 1] = np.where(count[pair] > 1, count[pair] * len(count) + pair, -1)
    # Equal pairs in a row overlap each other: such a stretch stands or falls together, every other one is taken.
    new = np.append(True, rank[1:] != rank[:-1])
    first = np.flatnonzero(new)
    level = rank[first]
    highest = (level >= 0) & (level > np.append(-2, level[:-1])) & (level > np.append(level[1:], -2))
    stretch = np.cumsum(new) - 1
    taken = np.flatnonzero(highest[stretch] & ((np.arange(len(rank)) - first[stretch]) % 2 == 0))
    return taken - 1, rank[taken]


def _across(words: np.ndarray, sums: np.ndarray, begin: np.ndarray, middle: np.ndarray, end: np.ndarray):
    """Runs within each stretch [begin, end) that cross its middle: stretch, first word, end, smallest period."""
    most = (end - begin) // PERIODS
    stretch = np.repeat(np.arange(len(most)), most)
    period = np.arange(len(stretch)) - np.repeat(np.cumsum(most) - most, most) + 1
    middle_of = middle[stretch]
    # Two whole periods lie on one side, and the word beyond the middle goes on.
    left = np.flatnonzero(middle_of - 2 * period >= begin[stretch])
    left = left[(words[middle_of[left]] == words[middle_of[left] - period[left]])
                & (words[middle_of[left] - 1] == words[middle_of[left] - 1 - period[left]])]
    right = np.flatnonzero(middle_of + 2 * period <= end[stretch])
    right = right[(words[middle_of[right] - 1] == words[middle_of[right] - 1 + period[right]])
                  & (words[middle_of[right]] == words[middle_of[right] + period[right]])]
    two = np.concatenate((middle_of[left] - 2 * period[left], middle_of[right]))
    both = np.concatenate((left, right))
    stretch, period = stretch[both], period[both]
    same = H.cut(sums, two, two + period) == H.cut(sums, two + period, two + 2 * period)
    stretch, period, two = stretch[same], period[same], two[same]
    first = two - _common(sums, two, two + period, two - begin[stretch], -1)
    last = two + 2 * period
    last = last + _common(sums, last - period, last, end[stretch] - last, 1)
    long = last - first >= PERIODS * period
    stretch, first, last, period = stretch[long], first[long], last[long], period[long]
    order = np.lexsort((period, last, first, stretch))
    stretch, first, last, period = stretch[order], first[order], last[order], period[order]
    new = np.ones(len(order), bool)
    new[1:] = (stretch[1:] != stretch[:-1]) | (first[1:] != first[:-1]) | (last[1:] != last[:-1])
    return stretch[new], first[new], last[new], period[new]


def _common(sums: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray, way: int) -> np.ndarray:
    """How many words are equal from places a and b on (way 1) or before them (way -1), up to ``most``."""
    length = np.zeros(len(a), np.int64)
    if not len(a):
        return length
    for bit in reversed(range(int(most.max()).bit_length())):
        step = 1 << bit
        live = np.flatnonzero(length + step <= most)
        near, far = length[live], length[live] + step
        low, high = (near, far) if way > 0 else (-far, -near)
        same = H.cut(sums, a[live] + low, a[live] + high) == H.cut(sums, b[live] + low, b[live] + high)
        length[live[same]] += step
    return length


def _placed(found, places: tuple[np.ndarray, np.ndarray]) -> Found:
    """The runs of each symbol at all places where it stands."""
    symbol, first, end, period = found
    rule, shift = places
    order = np.argsort(rule, kind="stable")
    begin = np.searchsorted(rule[order], symbol)
    many = np.searchsorted(rule[order], symbol, "right") - begin
    which = np.repeat(np.arange(len(symbol)), many)
    place = np.arange(len(which)) - np.repeat(np.cumsum(many) - many, many) + begin[which]
    moved = shift[order][place]
    return first[which] + moved, end[which] + moved, period[which]


def _merged(found) -> Found:
    """Whole runs only: of equal period, none within another."""
    first, end, period = found
    order = np.lexsort((-end, first, period))
    first, end, period = first[order], end[order], period[order]
    reach = period * (end.max(initial=0) + 1) + end
    whole = np.ones(len(reach), bool)
    whole[1:] = reach[1:] > np.maximum.accumulate(reach)[:-1]
    whole &= end - first >= WORDS
    first, end, period = first[whole], end[whole], period[whole]
    order = np.lexsort((period, first))
    return first[order], end[order], period[order]
