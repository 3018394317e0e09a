"""Find licence notices in texts by comparing them with licence templates.

Texts are normalised (lower case, punctuation as blanks) and compared with each
template by the Dice coefficient of their sets of word bigrams: twice the common
bigrams over the sum of both sizes. Two stretches of the text are tried from every
bigram that the template has: as many words as the template has, across line
breaks, and the rest of the line. Each ends with its last common bigram. So a
notice is found however it is wrapped, and inside a longer paragraph as well.

The coefficient can't reach a bound t unless the text has t / (2 - t) of the
template's bigrams. It therefore contains one of a few marker words, chosen so
that more of the bigrams than may be missing have one. Texts without any marker
word are skipped. The bigrams of the others are matched through an equality join.

Everything is built from column expressions. Null and empty texts have no
notice. Where two licences match equally well, the first by name counts.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def _gnu_header(name: str, version: str, program: str = "This program") -> str:
    """The notice that GNU licences ask for at the top of each file."""
    return (f"{program} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} as "
            f"published by the Free Software Foundation; either version {version} of the License, or (at your option) any "
            "later version.")


BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, '
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
    "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE "
    "OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")
#: Usual notices and full texts, by SPDX licence identifier.
TEMPLATES: dict[str, list[str]] = {
    "AGPL-3.0": [
        "Licensed under the GNU Affero General Public License, version 3.",
        _gnu_header("Affero General Public License", "3"),
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "BSD": [
        "Licensed under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: 1. Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must "
        "reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
        "documentation and/or other materials provided with the distribution. " + BSD_DISCLAIMER,
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: 1. Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must "
        "reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
        "documentation and/or other materials provided with the distribution. 3. Neither the name of the copyright "
        "holder nor the names of its contributors may be used to endorse or promote products derived from this "
        "software without specific prior written permission. " + BSD_DISCLAIMER,
    ],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-NC-ND-4.0": [
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    ],
    "CC-BY-NC-SA-4.0": [
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ],
    "CC-BY-ND-4.0": [
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC0-1.0": [
        "To the extent possible under law, the author has waived all copyright to this work.",
        "Dedicated to the public domain under CC0 1.0.",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        _gnu_header("General Public License", "2"),
        "SPDX-License-Identifier: GPL-2.0-only",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        _gnu_header("General Public License", "3"),
        "SPDX-License-Identifier: GPL-3.0-only",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "LGPL-2.1": [
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        _gnu_header("Lesser General Public License", "2.1", "This library"),
    ],
    "LGPL-3.0": [
        "Licensed under the GNU Lesser General Public License, version 3.",
        _gnu_header("Lesser General Public License", "3", "This library"),
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
        "SPDX-License-Identifier: MIT",
        "MIT License Copyright (c)",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions: The above copyright notice and this permission notice shall be included in all copies "
        'or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, '
        "EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR "
        "PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, "
        "DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN "
        "CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "all-rights-reserved": [
        "All rights reserved.",
    ],
}


#: Places are measured in template lengths, of so many units each.
UNITS = 1_000_000


def normalised(text: Column) -> Column:
    """Lower-case words, and numbers as words, between single blanks."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def bigrams(words: Column) -> Column:
    """The set of pairs of neighbouring words; a single word has none."""
    return F.array_distinct(F.zip_with(F.slice(words, F.lit(1), F.size(words) - 1),
                                       F.slice(words, F.lit(2), F.size(words)),
                                       lambda a, b: F.concat_ws(" ", a, b)))


def markers(templates: dict[str, list[str]], similarity: float) -> list[str]:
    """Words of which every stretch that is similar enough to a template has one."""
    chosen: set[str] = set()
    for line in (t for texts in templates.values() for t in texts):
        words = re.findall(r"[^\W_]+", line.lower())
        pairs = set(zip(words, words[1:]))
        missing = len(pairs) * (1 - similarity / (2 - similarity)) + 1e-9  # rounding must not lose the last one
        for word in sorted(set(words), key=lambda w: (w not in chosen, -len(w), w)):
            if sum(1 for p in pairs if chosen & set(p)) > missing:
                break
            chosen.add(word)
    return sorted(chosen)


def notices(documents: DataFrame, similarity: float = 0.8,
            templates: dict[str, list[str]] = TEMPLATES) -> DataFrame:
    """Licences named in each document.

    Needs doc_id and text. Returns one row per document that has a notice:
    doc_id, licenses (identifiers, sorted), notices (per line where
    one begins, its place in the text from 0, the licence and the coefficient) and similarity
    (the highest coefficient). Rows that share a doc_id are taken together.
    """
    spark = documents.sparkSession
    known = spark.createDataFrame([(name, i, t) for name, texts in templates.items() for i, t in enumerate(texts)],
                                  "license string, template int, line string")
    words = F.split(normalised(F.col("line")), " ")
    known = (known.withColumn("pairs", bigrams(words)).withColumn("length", F.size(words) - 1)
             .select("license", "template", "length", F.size("pairs").alias("template_size"), F.explode("pairs").alias("pair")))
    marked = r"(?<![\p{L}\p{N}])(?:" + "|".join(markers(templates, similarity)) + r")(?![\p{L}\p{N}])"
    text = F.col("text").cast("string")
    # All words of a text, each with the number of its line.
    lines = F.transform(F.split(text, "\r\n|\r|\n"), lambda line, at: F.transform(
        F.filter(F.split(normalised(line), " "), lambda w: w != ""), lambda w: F.struct(w.alias("word"), at.alias("at"))))
    pairs = (documents.where(F.lower(text).rlike(marked))
             .select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text"), F.flatten(lines).alias("words"))
             .select("doc_id", "text", F.posexplode(F.zip_with(
                 F.slice("words", F.lit(1), F.greatest(F.size("words") - 1, F.lit(0))), F.slice("words", F.lit(2), F.size("words")),
                 lambda a, b: F.struct(F.concat_ws(" ", a.word, b.word).alias("pair"), a["at"].alias("at")))
             ).alias("place", "found"))
             .select("doc_id", "text", "place", "found.*"))
    hits = (pairs.join(F.broadcast(known), "pair")  # the templates given above
            .withColumn("along", F.expr(f"place * {UNITS}L div length")))
    each = Window.partitionBy("doc_id", "text", "license", "template")
    score = F.greatest(*(_coefficient(w) for w in (
        each.orderBy("along").rangeBetween(0, UNITS - 1),
        Window.partitionBy("doc_id", "text", "license", "template", "at"))))
    # Of overlapping stretches the best one counts.
    rank = F.struct((-F.col("score")).alias("rank"), "place")
    best = (hits.withColumn("score", score).where(F.col("score") >= similarity)
            .withColumn("best", F.min(rank).over(each.orderBy("along").rangeBetween(1 - UNITS, UNITS - 1)))
            .where(F.col("best.place") == F.col("place"))
            .groupBy("doc_id", "at").agg(F.min(F.struct((-F.col("score")).alias("rank"), "license")).alias("best")))
    return (best.groupBy("doc_id").agg(
        F.array_sort(F.collect_set("best.license")).alias("licenses"),
        F.array_sort(F.collect_list(F.struct("at", "best.license", (-F.col("best.rank")).alias("similarity")))).alias("notices"),
        F.max(-F.col("best.rank")).alias("similarity")))


def _coefficient(stretch: Window) -> Column:
    """Similarity of a template and the stretch of text up to its last common bigram."""
    common = F.size(F.collect_set("pair").over(stretch))
    first, last = F.min("place").over(stretch), F.max("place").over(stretch)
    size = last - first + 1 - F.count("*").over(stretch) + common  # repeated bigrams count once
    return 2 * common / (size + F.col("template_size"))
