"""The class models against a plain version that counts in dictionaries."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from math import log

import numpy as np
import pyarrow as pa
import pytest

from cartwheel.llm import hashing as H
from cartwheel.llm import toxicity
from cartwheel.session import return_memory

# Made-up texts; "rude" and "vile" stand in for insults.
SAMPLE = [("you rude vile thing", 1), ("rude rude a thing", 1), ("vile thing and vile thing", 1), ("the rude cat", 1), ("", 1),
          ("the cat and the dog", 0), ("a dog and a cat", 0), ("you see the thing", 0), ("The cat  sat\non a mat", 0), (None, 0)]
OTHERS = ["the mat and the cat", "some vile thing", "new words", "", None, "rude", "cat " * 50]


def pairs(text):
    words = (text or "").lower().split()
    return list(zip(["<start>", *words], words))


def discount(counts):
    n = [max(sum(c == i for c in counts), 1) for i in (1, 2, 3, 4)]
    once = n[0] / (n[0] + 2 * n[1])
    rates = [min(max(i - (i + 1) * once * n[i] / n[i - 1], 0.1), i - 0.05) for i in (1, 2, 3)]
    return lambda c: rates[min(c, 3) - 1] if c else 0.0


def corpus_pairs(corpus, listed):
    """How many different words each word follows; all that aren't listed are one."""
    seen = {tuple(w if w in listed or w == "<start>" else "<other>" for w in p) for t in corpus for p in pairs(t)}
    return Counter(w for _, w in seen)


def plain(texts, corpus, listed):
    """Probabilities of a word after another one, and alone; the corpus has one word for all that aren't listed."""
    times = Counter(p for t in texts for p in pairs(t))
    follows, everywhere = Counter(w for _, w in times), corpus_pairs(corpus, listed)
    begun = defaultdict(list)
    for (v, _), n in times.items():
        begun[v].append(n)
    by_word, by_pair = discount(follows.values()), discount(times.values())
    kinds = sum(follows.values())

    def alone(w):
        shared = everywhere[w if w in listed else "<other>"] / sum(everywhere.values())
        return (follows[w] - by_word(follows[w]) + sum(map(by_word, follows.values())) * shared) / kinds

    def after(v, w):
        if v not in begun:
            return alone(w)
        n = times[v, w]
        return (n - by_pair(n) + sum(map(by_pair, begun[v])) * alone(w)) / sum(begun[v])

    return after, alone


@pytest.mark.parametrize("without", [None, 1])
def test_models_equal_plain_version(spark, without):
    corpus = [t for t, _ in SAMPLE] + OTHERS
    sample = [(t, y, i % toxicity.FOLDS) for i, (t, y) in enumerate(SAMPLE)]
    model = toxicity.counts(spark.createDataFrame([(t,) for t in corpus], "text string").repartition(3),
                            spark.createDataFrame(sample, "text string, toxic int, fold int")).model(without)
    (piece,) = H.pieces(pa.array(corpus))
    got = list(zip(*model.likelihoods(H.words(piece, lower=True))))
    listed = {w for t, _ in SAMPLE for _, w in pairs(t)}
    models = [plain([t for t, y, fold in sample if y == toxic and fold != without], corpus, listed) for toxic in (1, 0)]
    want = [tuple(log(a) - log(b) for a, b in ((models[0][0](v, w), models[1][0](v, w)), (models[0][1](w), models[1][1](w))))
            for t in corpus for v, w in pairs(t)]
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert a == pytest.approx(b, abs=0.01)


def test_words_that_others_follow(spark):
    texts = ["a b a b c", "b c", "c", None, "", "x y z x", "x a y a"]
    name = {int(H.words(next(H.pieces(pa.array([w])))).hashes[0]): w for w in "abc"}
    words = [int(toxicity.START), *sorted(name)]
    got = toxicity.followed(spark.createDataFrame([(t,) for t in texts * 3], "text string").repartition(4), np.array(words, np.uint64))
    want = corpus_pairs(texts, "abc")
    assert list(got) == [0, *(want[name[h]] for h in words[1:]), want["<other>"]]


def test_rare_and_long_texts(spark):
    """Texts too long to learn from are scored; so are those of a sample of empty texts."""
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(["", None, "word " * 300_000, "rude"])], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(4)], "doc_id long, toxic int")
    got = toxicity.scored(docs, labels).collect()
    assert len(got) == 4 and all(0 <= r.score <= 1 for r in got)


def test_freed_memory_goes_back():
    def held() -> int:
        with open("/proc/self/statm") as f:
            return int(f.read().split()[1]) * os.sysconf("SC_PAGE_SIZE")

    blocks = [bytes([1]) * 100_000 for _ in range(2_000)]
    full = held()
    blocks = blocks[::50]  # what is left keeps the heap from shrinking by itself
    return_memory()
    assert full - held() > 150_000_000 and len(blocks) == 40
