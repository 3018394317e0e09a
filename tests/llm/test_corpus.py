"""The corpus operations against brute-force versions, on small tables with odd rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import textwrap
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwheel.llm import (decontamination, exact_duplicates, licenses, mixing, near_duplicates, page_text, pseudonyms,
                           repeated_passages, suffix_levels, toxicity)
from cartwheel.llm.components import components
from cartwheel.session import work_dir

SHAPE = "doc_id long, text string, lang string, source string, n_chars long, keep_id string, epoch string"


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefgh") for _ in range(pick.randint(1, 7))) for _ in range(n))


def edited(text: str, seed: int, every: int) -> str:
    words = text.split(" ")
    for i in range(seed % every, len(words), every):
        words[i] = f"x{seed}"
    return " ".join(words)


def rows():
    """Originals, exact and near copies, shared passages, repeats, and odd rows."""
    passage, long = prose(99, 80), prose(98, 4000)
    texts = [prose(i, 30 + 7 * i) for i in range(12)]
    texts += [texts[3], texts[3].replace(" ", "\n\t", 4), texts[3].upper(), texts[5]]
    texts += [edited(prose(50, 200), i, 40 + 5 * i) for i in range(12)]
    texts += [f"{prose(60 + i, 20)} {passage} {prose(80 + i, 25)}" for i in range(6)]
    texts += [f"{passage} {passage}", long, long + " end", "", " \n", None, "one", "one two three four", "one two three four",
              "ñandú " * 300, "a" * 1500]
    out = [(i * 3 % 101, t, "en", f"s{i % 4}" if i % 5 else None, len(t or ""), "own", None) for i, t in enumerate(texts)]
    return out + [out[4], (None, texts[3], None, None, None, None, None), (None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(rows(), SHAPE).repartition(5)


def empty(spark):
    return spark.createDataFrame([], SHAPE)


def words(text, lower=False):
    data = (text or "").encode()
    return (re.sub(rb"[A-Z]+", lambda m: m[0].lower(), data) if lower else data).split()


def bag(frame, *columns):
    return Counter(tuple(r) for r in frame.select(*columns).collect())


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 200)]
    random.Random(1).shuffle(links)
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}}


def test_near_duplicates_match_all_pairs(spark, documents):
    sets = []
    for doc_id, text, *_ in rows():
        w = words(text, lower=True)
        sets.append((doc_id, {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()))
    group = {i: i for i, _ in sets}
    for _ in range(len(sets)):
        for a, x in sets:
            for b, y in sets:
                if a is not None and b is not None and x and 100 * len(x & y) >= 75 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    want = Counter((i, len(s), group[i], group[i] == i) for i, s in sets)
    got = near_duplicates.near_duplicates(documents)
    assert bag(got, "doc_id", "n_shingles", "component_id", "kept") == want
    assert near_duplicates.near_duplicates(empty(spark)).count() == 0


def test_near_duplicates_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    base = prose(7, 300)
    texts = [(i, edited(base, i, 60)) for i in range(30)] + [(50, prose(8, 300))]
    got = near_duplicates.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in got.collect()} == {**{i: 0 for i in range(30)}, 50: 50}


def test_sequential_test_keeps_similar_pairs():
    fewest = near_duplicates.fewest_matches(0.75)
    draws = np.random.default_rng(3).random((20_000, near_duplicates.SKETCH))
    ones = np.ones(near_duplicates.SKETCH, np.uint8)
    assert len(near_duplicates.survivors(ones, (draws < 0.75).astype(np.uint8), fewest)) >= 19_900
    assert len(near_duplicates.survivors(ones, (draws < 0.4).astype(np.uint8), fewest)) == 0


def test_exact_duplicates_and_restart(spark, documents):
    index = exact_duplicates.DigestIndex(spark, work_dir(spark, "digests"), buckets=4)
    plain = [(i, re.sub(r"[ \t-\r]+", " ", t or "")) for i, t, *_ in rows()]
    size, first = Counter(t for _, t in plain), {}
    for i, t in plain:
        first[t] = min([x for x in (i, first.get(t)) if x is not None], default=None)
    want = Counter((i, first[t], size[t], hashlib.sha256(t.encode()).hexdigest()) for i, t in plain)
    for _ in range(2):  # the second call finds all texts in the index
        got = index.add(documents)
        assert bag(got, "doc_id", "keep_id", "group_size", "text_sha256") == want
        assert got.where("kept").count() == len(size)
    assert index.rows().count() == len(size)
    later = spark.createDataFrame([(-5, plain[0][1]), (900, "new"), (901, "new")], "doc_id long, text string")
    assert bag(index.add(later), "doc_id", "keep_id", "kept") == Counter(
        [(-5, plain[0][0], False), (900, 900, True), (901, 900, False)])
    kept = exact_duplicates.DigestIndex(spark, work_dir(spark, "digests"), buckets=4).new_documents(documents)
    assert kept.columns == documents.columns and kept.count() == len(size)
    assert exact_duplicates.exact_duplicates(spark, empty(spark)).count() == 0


def test_repeated_passages_match_brute_force(spark, documents):
    last, first = 1 << 62, {}
    for i, t, *_ in rows():
        w = words(t)
        for k in range(len(w) - 12):
            key = tuple(w[k:k + 13])
            first[key] = min(first.get(key, last), last if i is None else i)
    want = Counter()
    for i, t, *_ in rows():
        w = words(t)
        keep = [True] * len(w)
        for k in range(len(w) - 12):
            if first[tuple(w[k:k + 13])] < (last if i is None else i):
                keep[k:k + 13] = [False] * 13
        kept = b" ".join(x for x, k in zip(w, keep) if k)
        want[i, len(w), keep.count(False), kept.decode(), hashlib.sha256(kept).hexdigest()] += 1
    got = repeated_passages.parsed(documents)
    assert bag(got, "doc_id", "n_words", "n_removed", "kept", "kept_sha256") == want
    # Factors are long enough, come from smaller ids and add up to what was removed.
    for r in got.where("doc_id is not null").collect():
        covered = {k for f in r.factors for k in range(f.first, f.first + f.length)}
        assert len(covered) == r.n_removed and all(f.length >= 13 and f.source < r.doc_id for f in r.factors)
    assert repeated_passages.parsed(empty(spark)).count() == 0


@pytest.mark.parametrize("shares", [(1,), (1, 1, 1, 1, 1)])
def test_repeated_bytes_match_brute_force(spark, documents, shares):
    length, seen = 120, Counter()
    texts = [(i, (t or "").encode()) for i, t, *_ in rows()]
    for _, t in texts:
        seen.update(t[k:k + length] for k in range(len(t) - length + 1))
    want = Counter()
    for i, t in texts:
        gone = [False] * len(t)
        for k in range(len(t) - length + 1):
            if seen[t[k:k + length]] > 1:
                gone[k:k + length] = [True] * length
        kept = bytes(b for b, g in zip(t, gone) if not g)
        spans = sum(g and (k == 0 or not gone[k - 1]) for k, g in enumerate(gone))
        want[i, len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest()] += 1
    got = suffix_levels.without_repeats(documents, length, shares)
    assert bag(got, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == want


def test_repeated_bytes_of_empty_table(spark):
    assert suffix_levels.without_repeats(empty(spark)).count() == 0


def test_suffix_levels_merge_geometrically(spark, documents):
    family = suffix_levels.SuffixLevels(spark, work_dir(spark, "suffixes"), 120)
    for _ in range(4):
        family.add(documents)
    assert len(family.levels) <= 3
    assert family.repeats().where("not whole").count() == 0  # every text was added four times


def test_mix_meets_budgets(spark, documents):
    rows_ = mixing.mixed(documents, [3, 1, 2]).collect()
    size = Counter()
    for r in rows_:
        assert 0 <= r.taken <= 2 * r.size
        size[r.source] += r.size
    weight = dict(zip(sorted(size, key=lambda s: (s is None, s)), [3, 1, 2, 3, 1]))
    target, free, left = {}, set(size), 1.5 * sum(size.values())
    while free:  # share out by weight; what is above a limit goes to the others
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] >= 2 * size[s]}
        target |= {s: 2 * size[s] if s in full else level * weight[s] for s in full or free}
        left -= sum(2 * size[s] for s in full)
        free = free - full if full else set()
    for s in size:
        mine = [r for r in rows_ if r.source == s]
        assert {r.source_size for r in mine} == {size[s]} and mine[0].target == pytest.approx(target[s])
        assert abs(sum(r.taken for r in mine) - target[s]) <= 0.5
    assert bag(mixing.mixed(documents.repartition(3), [3, 1, 2]), "doc_id", "taken") == Counter(
        (r.doc_id, r.taken) for r in rows_)
    assert mixing.mixed(empty(spark), [3, 1, 2]).count() == 0


def test_mixture_has_the_words_of_the_mix(spark):
    docs = spark.createDataFrame([(i, prose(i, 10 + i), f"s{i % 3}", "x") for i in range(60)],
                                 "doc_id long, text string, source string, _taken string")
    taken = {r.doc_id: r.taken for r in mixing.mixed(docs, [5, 1]).collect()}
    got = Counter()
    for r in mixing.mixture(docs, [5, 1]).collect():
        got[r.doc_id] += len(r.text.split())
    assert got == {i: n for i, n in taken.items() if n}


def test_license_notices(spark, documents):
    texts = ["intro\nLicensed under the Apache License, Version 2.0.\nmore", "© Someone. All rights reserved.",
             "RELEASED UNDER THE MIT LICENSE!!", "the license was under review by the general", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in licenses.notices(docs).collect()}
    assert {i: r.licenses for i, r in got.items()} == {0: ["Apache-2.0"], 1: ["all-rights-reserved"], 2: ["MIT"]}
    assert got[0].notices[0].at == 1 and got[0].similarity == 1
    assert licenses.notices(documents).count() == licenses.notices(empty(spark)).count() == 0


def test_license_markers_lose_no_line():
    """Lines with as many words missing as the coefficient allows still have a marker word."""
    pick, marked = random.Random(4), set(licenses.markers(licenses.TEMPLATES, 0.8))
    for line in (t for texts in licenses.TEMPLATES.values() for t in texts):
        own = re.findall(r"[^\W_]+", line.lower())
        for _ in range(50):
            cut = [w if pick.random() > 0.1 else "zz" for w in own]
            a, b = set(zip(own, own[1:])), set(zip(cut, cut[1:]))
            if 2 * len(a & b) >= 0.8 * (len(a) + len(b)):
                assert marked & set(cut)


def test_page_text(spark):
    page = ('<html><head><title>t</title><script>var a="</p>";</script></head><body><nav><li>Home</li></nav>'
            '<div class="ad">Buy</div><article><h1>Title &amp; more</h1><p>One\n  <b>two</b> &eacute;<p>Three<br>four'
            '<div class="comments">Nice!</div></article><footer>&copy; x</footer></body></html>')
    shared = "<div>read our terms of use and the privacy policy before you go on</div>"
    pages = [(1, "http://a.example/1", page), (2, "http://a.example/2", page[:page.index("four") + 4] + "</"),
             (3, "http://b.example/1", f"<body>{shared}<p>first story</p></body>"),
             (4, "http://b.example/2", f"<body>{shared}<p>second story</p></body>"),
             (5, "http://c.example/1", f"<body>{shared}</body>"), (6, None, None), (7, "", ""), (None, None, "<p>x")]
    got = {r.page_id: r for r in page_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    text = "Title & more\nOne two é\nThree four"
    assert {i: r.text for i, r in got.items()} == {
        1: text, 2: text, 3: "first story", 4: "second story",
        5: "read our terms of use and the privacy policy before you go on", 6: "", 7: "", None: "x"}
    assert all(r.n_chars == len(r.text) for r in got.values())


def test_toxicity_on_held_out_labels(spark):
    pick = random.Random(5)
    data = []
    for i in range(1500):
        w = prose(i, pick.randint(5, 300)).split(" ")
        toxic = i % 6 == 0
        if toxic:
            w[pick.randrange(len(w))] = pick.choice(["rude1", "rude2", "rude3"])  # stand-ins for insults
        data.append((i, " ".join(w), int(toxic)))
    docs = spark.createDataFrame([(i, t) for i, t, _ in data] + [(5000, ""), (5001, None), (None, "rude1")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in data] + [(7, None), (None, 1)], "doc_id long, toxic int")
    got = toxicity.scored(docs, labels).collect()
    assert len(got) == 1503 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)
    truth = {i: y for i, _, y in data}
    held = [r for r in got if r.held_out and r.doc_id in truth]
    assert len(held) > 200 and sum(r.predicted == truth[r.doc_id] for r in held) >= 0.97 * len(held)
    kept = toxicity.accepted(docs, labels)
    assert kept.columns == docs.columns and kept.count() == sum(not r.predicted for r in got)
    assert toxicity.scored(docs, labels.where("toxic = 0")).where("predicted = 1").count() == 0
    assert toxicity.scored(docs.where("false"), labels.where("false")).count() == 0


def test_page_with_comments_in_article_elements():
    story = "<div><p>The story</p></div>"
    for comments in ('<article class="comment">Nice!</article>', '<div class="comments"><article>Nice!</article></div>'):
        assert page_text.blocks(story + comments) == (["The story"], False)
        assert page_text.blocks(f"<p>Menu</p><main>{story}</main>{comments}") == (["The story"], True)


def test_license_texts_across_lines_and_inside_paragraphs(spark):
    mit, bsd = licenses.TEMPLATES["MIT"][-1], licenses.TEMPLATES["BSD"][-1]
    texts = {1: "MIT License\n\nCopyright (c) 2020 Someone\n\n" + textwrap.fill(mit, 80), 2: mit, 3: textwrap.fill(bsd, 72),
             4: f"{prose(1, 60)} {licenses.TEMPLATES['Apache-2.0'][1]} {prose(2, 60)}", 5: "(c) Someone. All rights reserved.",
             6: textwrap.fill(mit[:190], 80), 7: prose(3, 90) + " software permission"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r for r in licenses.notices(docs).collect()}
    assert {i: r.licenses for i, r in got.items()} == {
        1: ["MIT"], 2: ["MIT"], 3: ["BSD"], 4: ["Apache-2.0"], 5: ["all-rights-reserved"], 6: ["MIT"]}
    assert all(got[i].similarity == 1 for i in (1, 2, 3, 4, 5))


def test_benchmark_leaks(spark):
    item, other = prose(1, 40), prose(2, 12)
    w = item.split(" ")
    changed = " ".join(w[:9] + ["new"] + w[10:20] + w[21:32] + ["more", "words"] + w[32:])
    docs = [(1, f"{prose(3, 50)} {item} {prose(4, 50)}"), (2, changed.upper()), (3, prose(5, 3000) + " " + other), (4, prose(6, 500)),
            (5, " ".join(w[:12])), (6, ""), (7, None), (8, f"{item} {item}")]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, other), (3, "too short"), (4, None), (1, item)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.similarity for r in decontamination.leaks(docs, items).collect()}
    assert set(got) == {(1, 1), (2, 1), (3, 2), (8, 1)} and got[1, 1] == 1 and 0.7 < got[2, 1] < 1
    assert sorted(r.doc_id for r in decontamination.clean(docs, items).collect()) == [4, 5, 6, 7]
    assert decontamination.leaks(docs, items.where("false")).count() == 0


def test_benchmark_leaks_with_edits_everywhere(spark):
    short, long = prose(11, 11).split(" "), prose(12, 48).split(" ")
    # Made-up copies: one changed word at each place, and a changed word in every six.
    copies = [" ".join(short[:i] + ["new"] + short[i + 1:]) for i in range(1, 10)]
    copies.append(" ".join("new" if i % 6 == 5 else w for i, w in enumerate(long)))
    docs = [(i, f"{prose(20 + i, 30)} {c} {prose(40 + i, 30)}") for i, c in enumerate(copies)]
    docs += [(100 + i, " ".join(short)) for i in range(3)] + [(200 + i, " ".join(short[:4])) for i in range(20)]
    items = spark.createDataFrame([(1, " ".join(short)), (2, " ".join(long))], "item_id long, text string")
    got = decontamination.leaks(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [*((i, 1) for i in range(9)), (9, 2), *((100 + i, 1) for i in range(3))]


def test_alignment_matches_plain_table():
    pick = random.Random(6)
    for _ in range(40):
        a, b = ([pick.randrange(5) for _ in range(pick.randint(1, 15))] for _ in range(2))
        table, best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)], 0
        for i, x in enumerate(a, 1):
            for j, y in enumerate(b, 1):
                table[i][j] = max(0, table[i - 1][j - 1] + (1 if x == y else -1), table[i - 1][j] - 1, table[i][j - 1] - 1)
                best = max(best, table[i][j])
        assert decontamination.alignment(np.array(a), np.array(b))[0] == best


def test_pseudonyms_round_trip(spark):
    # Card and account numbers are published test numbers; the others are made up.
    texts = ["card 4111 1111 1111 1111 and 4111111111111112", "account GB82WEST12345698765432.", "call +1 (017) 555-7713",
             "number 078-05-1120 not 666-12-1234", "from 97.51.17.173 not 300.1.1.1", "born 1999-12-31 or 31/12/1999, not 2023-02-30",
             "again 4111-1111-1111-1111", "", None, "no digits"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, pseudonyms string")
    new = pseudonyms.pseudonymised(docs, "key")
    got = [r.text for r in new.orderBy("doc_id").collect()]
    assert [re.sub(r"\d", "9", t) if t else t for t in got[:5] + got[6:]] == [
        re.sub(r"\d", "9", t) if t else t for t in texts[:4]] + [re.sub(r"\d", "9", got[4])] + [
        re.sub(r"\d", "9", t) if t else t for t in texts[6:]]
    assert all(a != b for a, b in zip(got[:7], texts[:7]))
    assert "4111111111111112" in got[0] and "666-12-1234" in got[3] and "300.1.1.1" in got[4] and "2023-02-30" in got[5]
    assert got[0].split(" and")[0][5:].replace(" ", "") == got[6][6:].replace("-", "")  # equal values stay linked
    assert [r.text for r in pseudonyms.restored(new, "key").orderBy("doc_id").collect()] == texts
    assert [r.text for r in pseudonyms.pseudonymised(docs, "other").orderBy("doc_id").collect()] != got


def test_pseudonyms_of_values_with_two_readings(spark):
    # The card number is a published test number; the others are made up.
    card = "4111 1111 1111 1111"
    found = [(f"{card} 123", "card", " 123"), (f"{card} 12/27", "card", " 12/27"), (f"{card} 1234", "card", ""), ("12/25/1999", "date", ""),
             ("(017) 555-7713", "phone", ""), ("212-555-7713", "phone", ""), ("030 5557713", "phone", ""), ("01 55 57 71 30", "phone", "")]
    kinds = {t: k for t, k, _ in found}
    texts = [*kinds, *(f"{m}/{d}/19{y}" for m in ("01", "12") for d in (13, 28) for y in range(60, 90)),
             *(f"{card} {i}" for i in range(100, 160)), f"{card} 11/12/1999", f"{card} 212 555 7713"]
    docs = spark.createDataFrame([(i, f"is {t}, so") for i, t in enumerate(texts)], "doc_id long, text string")
    new = pseudonyms.pseudonymised(docs, "key").orderBy("doc_id").cache()
    rows = new.collect()
    for row, (text, kind, rest) in zip(rows, found):
        assert [p.kind for p in row.pseudonyms] == [kind] and text not in row.text and row.text.endswith(f"{rest}, so")
    assert all(len(r.pseudonyms) == 1 for r in rows[:-2])
    assert [[p.kind for p in r.pseudonyms] for r in rows[-2:]] == [["card", "date"], ["card", "phone"]]
    assert [r.text for r in pseudonyms.restored(new, "key").orderBy("doc_id").collect()] == [f"is {t}, so" for t in texts]


def test_pseudonyms_are_one_to_one(spark):
    numbers = spark.range(1000).select(F.col("id").alias("doc_id"), F.concat(
        F.lit("+49 30 1"), F.lpad(F.col("id").cast("string"), 6, "0")).alias("text"))
    assert pseudonyms.pseudonymised(numbers, "key").select("text").distinct().count() == 1000


def test_repeated_bytes_count_bytes_not_words(spark):
    """Of two shared passages of 51 words, only the one of 400 bytes or more goes."""
    short, long = " ".join(f"w{i}" for i in range(51)), " ".join(f"longer{i:03}" for i in range(51))
    assert len(short) < 398 and len(long) > 400
    texts = [f"{prose(i, 40)} {passage} {prose(i + 50, 40)}" for i, passage in enumerate([short, short, long, long])]
    seen = Counter(t.encode()[i:i + 400] for t in texts for i in range(len(t) - 399))
    want = {}
    for doc_id, text in enumerate(texts):
        gone = {j for i in range(len(text) - 399) if seen[text.encode()[i:i + 400]] > 1 for j in range(i, i + 400)}
        want[doc_id] = len(gone)
    got = suffix_levels.without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.n_removed for r in got.collect()} == want
    assert want[0] == want[1] == 0 and want[2] >= len(long)
