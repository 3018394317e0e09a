"""Licence notices by version, pages whose text must stay, reopened digest indexes, and the pseudonyms' secret.

All pages and notices here are made up for the tests or are standard public notices.
"""

from __future__ import annotations

import pytest

from cartwheel.llm import exact_duplicates, licenses, page_text, queries
from cartwheel.session import work_dir

GNU = ("{} is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public License\n"
       "as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version.\n"
       "\nYou should have received a copy of the GNU {}General Public License along with this program.")
CREATIVE = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."


def test_notices_name_their_own_version(spark):
    texts = {"GPL-2.0": GNU.format("This program", "", 2, ""), "GPL-3.0": GNU.format("This program", "", 3, ""),
             "LGPL-2.1": GNU.format("This library", "Lesser ", 2.1, "Lesser "), "CC-BY-4.0": CREATIVE.format(""),
             "CC-BY-ND-4.0": CREATIVE.format("-NoDerivatives"), "CC-BY-NC-4.0": CREATIVE.format("-NonCommercial"),
             "CC-BY-NC-SA-4.0": CREATIVE.format("-NonCommercial-ShareAlike"),
             "CC-BY-NC-ND-4.0": CREATIVE.format("-NonCommercial-NoDerivatives")}
    docs = spark.createDataFrame(list(enumerate(texts.values())), "doc_id long, text string")
    got = {r.doc_id: r.licenses for r in licenses.notices(docs).collect()}
    assert got == {i: [name] for i, name in enumerate(texts)}


def story(n: int, words: int = 30) -> str:
    return " ".join(f"s{n}w{i}" for i in range(words))


def texts_of(spark, pages):
    rows = [(i, f"http://host.example/{i}", html) for i, html in enumerate(pages)]
    return [r.text for r in page_text.main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)).orderBy("page_id").collect()]


def test_mirrored_articles_and_quotes_stay(spark):
    menu = "all of our news sport weather travel food and more"
    quote = story(99, 12)
    pages = [f"<div>{menu}</div><div>{story(0)}</div>", f"<div>{menu}</div><div>{story(0)}</div>",
             f"<div>{menu}</div><div>{story(1)}</div><div>{quote}</div>", f"<div>{menu}</div><div>{quote}</div><div>{story(2)}</div>",
             f"<div>{menu}</div><div>{story(3)}</div>"]
    assert texts_of(spark, pages) == [story(0), story(0), f"{story(1)}\n{quote}", f"{quote}\n{story(2)}", story(3)]
    assert texts_of(spark, pages[:2]) == [f"{menu}\n{story(0)}"] * 2
    assert texts_of(spark, []) == [] and texts_of(spark, [f"<p>{story(5, 200_000)}"]) == [story(5, 200_000)]


def test_names_drop_parts_but_no_paragraphs():
    inside = ('<p class="search-and-rescue">A</p><p class="social">B</p><div class="related-links">x</div><p class="ad">x</p>'
              '<div class="shareholders">C</div><div class="SiteNav">x</div><ul id="comments-list"><li>x</ul><li class="item menu">D')
    assert page_text.blocks(f"<article>{inside}</article>") == (["A", "B", "C", "D"], True)
    assert page_text.blocks('<div class="cookie-banner">x</div><div class="notice-of-meeting">Y</div>') == (["Y"], False)


def test_an_index_keeps_its_number_of_buckets(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(50)], "doc_id long, text string")
    path = work_dir(spark, "digests")
    index = exact_duplicates.DigestIndex(spark, path)
    index.add(docs)
    spark.sql(f"DROP TABLE {index.table}")  # as after the end of a session; the files stay
    again = exact_duplicates.DigestIndex(spark, path, buckets=4)
    assert again.add(docs).where("kept").count() == again.rows().count() == 50 and again.buckets == 64


def test_pseudonyms_need_a_secret(spark, tmp_path):
    spark.createDataFrame([(1, "born 1999-12-25")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    with pytest.raises(ValueError, match="secret"):
        queries.pseudonyms(spark, str(tmp_path))
    spark.conf.set(queries.SECRET, "for this test")
    try:
        assert "1999-12-25" not in queries.pseudonyms(spark, str(tmp_path)).first().text
    finally:
        spark.conf.unset(queries.SECRET)


def test_pages_with_an_article_are_compared_too(spark):
    notice = "get the best of our stories by mail every single morning"
    quote = story(98, 12)
    pages = [f"<div>{notice}</div><article><p>{story(n)}</p><p>{quote}</p><div>{notice}</div><div>{story(n + 10)}</div></article>"
             for n in range(3)]
    expected = [f"{story(n)}\n{quote}\n{story(n + 10)}" for n in range(3)]
    assert texts_of(spark, [*pages, f"<div>{notice}</div><div>{story(3)}</div>"]) == [*expected, story(3)]
