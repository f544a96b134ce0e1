"""Licences of files: from their own notices, else from the nearest licence file above them.

Notices are compared with templates by the cosine of sparse TF-IDF vectors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.llm.common import packed, unpacked, written

_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
    "to permit persons to whom the Software is furnished to do so, subject to the following conditions:")
_MIT_REST = (
    " The above copyright notice and this permission notice shall be included in all copies or substantial portions of "
    'the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT '
    "NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT "
    "SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF "
    "CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS "
    "IN THE SOFTWARE.")
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:")
_BSD_2 = _BSD + (
    " 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.")
_BSD_3 = _BSD_2 + (
    " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission.")
_BSD_REST = (
    ' THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, '
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
    "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE "
    "OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")
_GNU = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} as "
        "published by the Free Software Foundation, either version {1} of the License, or (at your option) any later "
        "version.")
_GNU_REST = (
    " This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
    "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} for more details. You should have "
    "received a copy of the GNU {0} along with this program. If not, see <https://www.gnu.org/licenses/>.")
_GNU_LICENSES = [
    ("GPL-2.0", "General Public License", "2"), ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"), ("LGPL-3.0", "Lesser General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"),
]
_APACHE = ('under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the '
           "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0")
#: Says only that nothing is granted; often stands above a licence that does grant something.
RESERVED = "LicenseRef-proprietary"
#: Usual wordings of notices, by SPDX identifier: short ones, and the standard texts by paragraph and in one piece.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed " + _APACHE),
    ("Apache-2.0", "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. "
                   "See the NOTICE file distributed with this work for additional information regarding copyright "
                   "ownership. The ASF licenses this file to You " + _APACHE),
    ("MIT", "Released under the MIT License."),
    ("MIT", _MIT), ("MIT", _MIT + _MIT_REST),
    *[(name, f"This work is licensed under the GNU {title}, version {version}.") for name, title, version in _GNU_LICENSES],
    *[(name, _GNU.format(title, version)) for name, title, version in _GNU_LICENSES],
    *[(name, (_GNU + _GNU_REST).format(title, version)) for name, title, version in _GNU_LICENSES],
    ("BSD-3-Clause", _BSD), ("BSD-3-Clause", _BSD_3), ("BSD-3-Clause", _BSD_3 + _BSD_REST),
    ("BSD-2-Clause", _BSD_2), ("BSD-2-Clause", _BSD_2 + _BSD_REST),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
                "was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    (RESERVED, "All rights reserved."),
]
#: Words of which every notice has one.
HINT = r"(?i)licen[cs]e|copyright|all rights reserved|permission is hereby|redistribution and use"
#: Ends a paragraph: a line without letters and digits (blank, or only comment marks) or the end of a comment.
#: The numbered or listed conditions of a licence stay with the paragraph that announces them.
PARAGRAPH_END = (r"""\n[^\p{L}\p{N}\n]*\n[^\p{L}\p{N}]*+(?!(?i:(?:\d{1,2}|[a-z])[.)]\s|redistributions\s|neither the name\s))"""
                 r"""|\*/|-->|\"{3}""")
#: A line that does not start with a comment mark.
CODE_LINE = r"(?m)^(?![ \t]*(?:[#*;%]|//|/\*|--)).*$"
#: Files that speak for their folder and all folders below it, such as LICENSE, Copying.txt or LICENSE-Apache-2.0.md, but
#: not license_check.js.
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)(-[a-z0-9+]+([.-][0-9]+)*)?(\.(txt|md|rst|[0-9]+))?$"


def _tokens(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _frequencies(texts: DataFrame, key: str, text: Column) -> DataFrame:
    return (texts.select(key, F.explode(_tokens(text)).alias("token"))
            .groupBy(key, "token").agg(F.count("*").alias("times")))


def match_templates(spark: SparkSession, notices: DataFrame, templates: list[tuple[str, str]] | None = None,
                    least: float = 0.8) -> DataFrame:
    """The best template for each ``notice``, a short key of its ``text``: ``license`` and ``score``, the
    cosine of their vectors.

    Words weigh more the fewer templates have them, most of all those in none.  Notices below
    ``least`` are left out.
    """
    templates = templates or TEMPLATES
    known = spark.range(1).select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("template"), F.lit(name).alias("license"), F.lit(text).alias("text"))
        for i, (name, text) in enumerate(templates)])).alias("t")).select("t.*")
    counts = _frequencies(known, "template", F.col("text"))
    rarity = counts.groupBy("token").agg((F.log((1 + len(templates)) / (1 + F.count("*"))) + 1).alias("rarity"))
    unknown = F.log(F.lit(1.0 + len(templates))) + 1

    def weighted(frequencies: DataFrame) -> DataFrame:
        return (frequencies.join(F.broadcast(rarity), "token", "left")
                .withColumn("weight", F.col("times") * F.coalesce("rarity", unknown)))

    vectors = weighted(counts)
    norms = vectors.groupBy("template").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    index = (vectors.join(norms, "template").join(known, "template")
             .groupBy("token").agg(F.collect_list(F.struct("template", "license", (F.col("weight") / F.col("norm"))
                                                           .alias("share"))).alias("templates")))
    own = weighted(_frequencies(notices, "notice", F.col("text"))).join(F.broadcast(index), "token", "left")
    norm = own.groupBy("notice").agg(F.sum(F.col("weight") ** 2).alias("square"))
    dots = (own.select("notice", "weight", F.explode("templates").alias("t"))
            .groupBy("notice", "t.template", "t.license").agg(F.sum(F.col("weight") * F.col("t.share")).alias("dot")))
    return (dots.join(norm, "notice").withColumn("score", F.col("dot") / F.sqrt("square"))
            .where(F.col("score") >= least)
            .groupBy("notice").agg(F.max(F.struct("score", "license")).alias("best"))
            .select("notice", "best.license", "best.score"))


def scan_licenses(df: DataFrame, path: str = "path", text: str = "text", least: float = 0.8) -> DataFrame:
    """Add ``license``, ``license_from`` and ``license_score`` to a table of files, without its texts.

    ``license_from`` is ``notice`` for a file with a notice of its own, the folder of the licence file for
    one that inherits (the nearest folder above it, its own included), and null without a licence.
    Notices are single lines, or paragraphs of the text or of its comments, however they are wrapped; with
    several, the one closest to a template counts, and reserved rights only where nothing else is said.
    Null paths inherit nothing, and null or empty texts have no notice.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    parts = F.concat(F.split(body, r"\r?\n"), F.split(body, PARAGRAPH_END),
                     F.split(F.regexp_replace(body, CODE_LINE, ""), PARAGRAPH_END))
    notices = F.when(F.rlike(body, F.lit(HINT)),
                     F.array_distinct(F.filter(parts, lambda x: F.rlike(x, F.lit(HINT)))))
    files = written(packed(df, folder=F.regexp_replace(F.col(path), r"/?[^/]*$", ""),
                           speaks=F.coalesce(F.rlike(path, F.lit(LICENSE_FILE)), F.lit(False)),
                           notices=notices, number=F.monotonically_increasing_id())
                    .withColumn("row", F.struct(*[F.col("row").getField(c).alias(c) for c in df.columns if c != text])),
                    "files")
    # Words are counted by a digest of their notice, since a copy of a long notice for each word takes much room.
    noticed = (files.select("number", F.explode("notices").alias("text"))
               .select("number", F.md5("text").alias("notice"), "text"))
    matched = match_templates(df.sparkSession, noticed.select("notice", "text").distinct(), least=least)
    grants = (F.col("license") != RESERVED).alias("grants")
    own = (noticed.join(matched, "notice").groupBy("number")
           .agg(F.max(F.struct(grants, "score", "license")).alias("own")))
    files = written(files.join(own, "number", "left").select("row", "folder", "speaks", "own"), "licensed-files")

    spoken = files.where("speaks and own is not null").groupBy("folder").agg(F.max("own").alias("given"))
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda i: F.array_join(F.slice(parts, 1, i), "/"))
    inherited = (files.where("own is null").select("folder").distinct()
                 .select(F.col("folder").alias("below"), F.explode(F.array_distinct(above)).alias("folder"))
                 .join(spoken, "folder").groupBy("below")
                 .agg(F.max(F.struct(F.length("folder"), "folder", "given")).alias("nearest")))
    found = files.join(inherited.withColumnRenamed("below", "folder"), "folder", "left")
    best = F.coalesce("own", "nearest.given")
    return unpacked(found, license=best["license"], license_score=best["score"],
                    license_from=F.when(F.col("own").isNotNull(), "notice").otherwise(F.col("nearest.folder")))
