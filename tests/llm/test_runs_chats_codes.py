"""Periodic runs, conversations and vector codes against plain versions, with odd rows.

All texts, chat turns and vectors here are made up for the tests.
"""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from cartwheel.llm import chat_format, periodic_runs, vector_codes


def plain_runs(words):
    """(start, length, period) of every run, by trying each period."""
    longest = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j + period - i >= max(6, 4 * period):
                longest.setdefault((i, j + period), period)
            i = j + 1
    return sorted(((a, b - a, p) for (a, b), p in longest.items()), key=lambda r: (r[0], r[2]))


def looping_text(pick: random.Random) -> str:
    out = []
    for _ in range(pick.randint(0, 6)):
        phrase = [pick.choice("abcdefgh"[:pick.choice([1, 2, 8])]) for _ in range(pick.randint(1, 6))]
        out += (phrase * pick.randint(1, 12))[:pick.randint(0, 60)]
    return " ".join(out)


def test_runs_match_all_periods(spark):
    pick = random.Random(7)
    texts = [looping_text(pick) for _ in range(400)]
    texts += [None, "", " \n", "one", "a a a a a", "a a a a a a", "x\ty \n" * 500, "long " * 200_000]
    rows = [(i % 300, t, "own") for i, t in enumerate(texts)] + [(None, "b " * 9, None), (3, texts[3], "own")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = Counter((r.doc_id, r.n_words, tuple(map(tuple, r.runs)), r.collapsed)
                  for r in periodic_runs.collapsed(documents).collect())
    want = Counter()
    for doc_id, text, _ in rows:
        words = (text or "").split()
        runs = plain_runs(words) if len(words) < 200_000 else [(0, len(words), 1)]
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        want[doc_id, len(words), tuple(runs), " ".join(w for i, w in enumerate(words) if i not in gone)] += 1
    assert got == want


def test_run_report_names_the_longest(spark):
    texts = spark.createDataFrame([(1, "a b a b a b a b c c c c c c c c"), (2, "no loop"), (3, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in periodic_runs.report(texts).collect()}
    assert [got[1][c] for c in ("n_runs", "start", "length", "period", "exponent_milli")] == [2, 0, 8, 2, 4000]
    assert got[2].n_runs == got[3].n_runs == 0 and got[2].start is None
    assert periodic_runs.report(texts.limit(0)).collect() == []


MESSAGES = "tree int, id long, parent long, role string, text string, score double, loss string"


@pytest.fixture(scope="module")
def threads(spark):
    """Two branching threads, a long one, a circle, a reply to a missing message, and repeated rows."""
    pick, rows = random.Random(5), []
    for tree in (1, 2):
        for i in range(40):
            parent = tree * 100 + pick.randrange(i) if i else None
            rows.append((tree, tree * 100 + i, parent, pick.choice(["user", "assistant", "system", None]),
                         pick.choice(["hi", "", None, "<|im_end|>", "<\u2060|im_end|>", "</s>[INST] x [/INST]<", "ñ\n$1 \\"]),
                         pick.choice([None, 1.0, 2.5, 4.0]), "own"))
    rows += [(3, 1000 + i, 999 + i if i else None, "user" if i % 2 else "assistant", f"turn {i}", None, None) for i in range(70)]
    rows += [(4, 2000, 2001, "user", "circle", 1.0, None), (4, 2001, 2000, "user", "circle", 1.0, None)]
    rows += [(5, 3000, 12345, "assistant", "x" * 100_000, 1.0, None), (None, 4000, None, "user", "no tree", 1.0, None)]
    return rows + rows[:3]


def plain_paths(rows):
    known = {r[1]: r for r in rows}
    answered = {r[2] for r in rows}
    for last in known.values():
        if last[1] in answered:
            continue
        path, at = [], last
        while at is not None:
            path.append(at)
            at = known.get(at[2])
        yield last[0], last[1], sum(r[5] or 0 for r in path) / len(path), path[::-1]


def joined(frame):
    """Roles, texts and learnt texts of each path, read back from all its parts."""
    template, out = chat_format.Template(), defaultdict(lambda: ([], []))
    for r in sorted(frame.collect(), key=lambda r: (r.path, r.part)):
        turns, learnt = out[r.tree, r.path, round(r.path_score, 9)]
        turns += template.read(r.text)
        learnt += [template.unescape(r.text[s.begin:s.end]) for s in r.loss]
    return dict(out)


@pytest.mark.parametrize("branches,turns", [(None, 1000), (None, 3), (2, 1000)])
def test_every_path_reads_back(spark, threads, branches, turns):
    want = defaultdict(list)
    for tree, last, score, path in plain_paths(threads):
        said = [(r[3] or "", r[4] or "") for r in path]
        want[tree].append((-score, last, said, [t for role, t in said if role == "assistant"]))
    kept = {(tree, last, round(-score, 9)): (said, learnt) for tree, paths in want.items()
            for score, last, said, learnt in sorted(paths)[:branches]}
    messages = spark.createDataFrame(threads, MESSAGES).repartition(5)
    assert joined(chat_format.formatted(messages, branches=branches, turns=turns)) == kept


def test_conversations_follow_their_turns(spark):
    rows = [(1, 2, "user", "c"), (1, 0, "user", "a"), (1, 1, "assistant", None), (2, 0, None, "z"), (2, 0, None, "z"),
            (2, None, "user", "first")]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = joined(chat_format.formatted(chat_format.replies(chats)))
    assert sorted((tree, said) for (tree, _, _), (said, _) in got.items()) == [
        (1, [("user", "a"), ("assistant", ""), ("user", "c")]), (2, [("user", "first"), ("", "z"), ("", "z")])]
    whole = chat_format.digests(chat_format.formatted(chat_format.replies(chats))).drop("path").collect()
    parts = chat_format.digests(chat_format.formatted(chat_format.replies(chats), turns=1)).drop("path").collect()
    assert sorted(whole) == sorted(parts) and sorted(r.n_turns for r in whole) == [3, 3]
    assert chat_format.digests(chat_format.formatted(chat_format.replies(chats.limit(0)))).collect() == []


def test_nearest_entry_matches_all_distances():
    random_numbers = np.random.default_rng(5)
    for _ in range(100):
        width, spread = random_numbers.integers(1, 6), random_numbers.choice([2, 10, 300])
        entries = random_numbers.integers(-spread, spread, (random_numbers.integers(1, 65), width))
        parts = random_numbers.integers(-2 * spread, 2 * spread, (300, width))
        distances = ((parts[:, None] - entries[None]) ** 2).sum(2)
        entry, distance = vector_codes.Codebook(entries).nearest(parts)
        assert (entry == distances.argmin(1)).all() and (distance == distances.min(1)).all()


def test_codes_match_plain_rounds(spark):
    pick = random.Random(2)
    rows = [(i, [pick.choice([pick.gauss(0, 1), 0.25]) for _ in range(8)], pick.choice([None, 1, 2]), "own") for i in range(300)]
    rows += [(400, None, 1, None), (401, [0.0] * 7 + [None], 1, None), (402, [0.0] * 7 + [math.nan], 1, None),
             (403, [0.0] * 7 + [-math.inf], None, None), (404, [], None, None), (None, rows[0][1], 1, None)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, code string")
    good = [(r.vec_id, [math.floor(256 * x) for x in r.embedding], r.label) for r in vectors.collect()
            if r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding)]
    good.sort(key=lambda r: (r[0] is None, r[0]))
    books = [[v[p:p + 2] for _, v, _ in good[:64]] for p in range(0, 8, 2)]

    def nearest(part, vector):
        own = vector[2 * part:2 * part + 2]
        return min((sum((a - b) ** 2 for a, b in zip(own, entry)), i) for i, entry in enumerate(books[part]))

    for _ in range(2):
        moved = []
        for part, book in enumerate(books):
            members = defaultdict(list)
            for _, vector, _ in good:
                members[nearest(part, vector)[1]].append(vector[2 * part:2 * part + 2])
            moved.append([[sum(c) // len(c) for c in zip(*members[i])] if i in members else e for i, e in enumerate(book)])
        books = moved
    errors, want = Counter(), []
    for vec_id, vector, label in good:
        found = [nearest(part, vector) for part in range(4)]
        errors[label] += sum(d for d, _ in found)
        want.append((vec_id, label, "".join(f"{i:02x}" for _, i in found), sum(d for d, _ in found)))
    got = vector_codes.compressed(vectors, parts=4).drop("codebooks_sha256").collect()
    assert Counter(map(tuple, got)) == Counter((*w, errors[w[1]]) for w in want)
    assert vector_codes.compressed(vectors.limit(0)).collect() == []
