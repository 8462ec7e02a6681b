"""Licence detection with inheritance along folders.

Notices in a file are compared with licence texts and standard headers by the
cosine of sparse TF-IDF vectors.  A notice is read as a whole first, from its
first telling word to the last, as in a licence file; then by paragraph; then by
line.  The widest reading that matches counts.  An SPDX identifier needs no
comparison.  A file without a notice of its own takes the licence of the nearest
folder above it that has a licence file.

Only words of the templates have weights, by the number of templates that have
them, so the licence of a file does not depend on other files.  Everything is
native Spark.

Defined results: NULL and empty texts have no notice; files without a path
inherit nothing; of several licence files in one folder the best match counts,
ties by name of the licence; an empty table gives an empty table.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.llm.common import stored

#: Full licence texts, by SPDX name.
TEXTS = Path(__file__).with_name("licence_texts")
_GNU = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as "
        "published by the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
_CC = "This work is licensed under the Creative Commons {} 4.0 International License"
#: Standard headers and short notices, by SPDX name.
HEADERS = [
    ("AGPL-3.0", _GNU.format("Affero General Public License", 3)),
    ("GPL-2.0", _GNU.format("General Public License", 2)),
    ("GPL-3.0", _GNU.format("General Public License", 3)),
    ("LGPL-2.1", _GNU.format("Lesser General Public License", 2.1)),
    ("LGPL-3.0", _GNU.format("Lesser General Public License", 3)),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3"),
    ("LGPL-2.1", "Licensed under the GNU Lesser General Public License, version 2.1"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
                "MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("ISC", "ISC License"),
    ("BSL-1.0", "Boost Software License, Version 1.0"),
    ("Zlib", "zlib License"),
    ("CC-BY-4.0", _CC.format("Attribution")),
    ("CC-BY-NC-4.0", _CC.format("Attribution-NonCommercial")),
    ("CC-BY-SA-4.0", _CC.format("Attribution-ShareAlike")),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("BSD-2-Clause", "Redistribution and use permitted under the BSD 2-Clause Simplified License"),
    ("BSD-3-Clause", "Redistribution and use permitted under the BSD 3-Clause New or Revised License"),
    ("CC-BY-4.0", "Licensed under the Creative Commons Attribution 4.0 International License CC BY 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "Licensed under the Creative Commons Attribution ShareAlike 4.0 License CC BY-SA 4.0"),
    ("CC0-1.0", "Dedicated to the public domain under Creative Commons Zero CC0 1.0 Universal"),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("MIT", "Released under the MIT License"),
    ("MPL-2.0", "Subject to the terms of the Mozilla Public License, v. 2.0"),
]
#: Where the Affero licence differs from version 3 of the GPL.
AFFERO = ("GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007. Remote Network Interaction: if you modify the "
          "Program, your modified version must prominently offer all users interacting with it remotely through a computer "
          "network an opportunity to receive the Corresponding Source from a network server at no charge")
NOTICE = r"(?i)licen[sc]|copyright|creative commons|public domain|redistribution|permission is hereby|free software"
#: Words that end the disclaimers of short licences.
LAST = "damage|software|source distribution"
SPDX = r"SPDX-License-Identifier:[ \t]*\(?([A-Za-z0-9.+-]+(?:[ \t]+(?:AND|OR|WITH)[ \t]+[A-Za-z0-9.+-]+)*)"
LICENCE_FILE = r"(?i)(^|/)(un)?(licen[sc]e|copying|notice)[^/]*$"
TERM = r"[a-z0-9]+(?:\.[a-z0-9]+)*"
MIN_COSINE = 0.6


def licence_templates() -> list[tuple[str, set[str]]]:
    """Names and words of all licence texts and headers."""
    texts = [(p.name.removesuffix(".txt"), p.read_text("utf-8")) for p in sorted(TEXTS.glob("*.txt"))]
    texts.append(("AGPL-3.0", dict(texts)["GPL-3.0"] + AFFERO))
    return [(name, set(re.findall(TERM, text.lower()))) for name, text in texts + HEADERS]


def own_licences(files: DataFrame, id_col: str, text_col: str = "text") -> DataFrame:
    """Files with a notice that matches a template: ``id``, ``licence`` and ``cosine`` of the best match."""
    templates = licence_templates()
    found = Counter(term for _, terms in templates for term in terms)
    idf = {term: math.log((len(templates) + 1) / n) for term, n in found.items()}
    norms = [math.sqrt(sum(idf[t] ** 2 for t in terms)) for _, terms in templates]
    weights = files.sparkSession.createDataFrame(
        [(t, w * w, [w * w / norm if t in terms else 0.0 for (_, terms), norm in zip(templates, norms)])
         for t, w in idf.items()], "term string, square double, dots array<double>")

    text = F.col(text_col)
    files = files.where(text.rlike(NOTICE)).select(F.col(id_col).alias("id"), text.alias("text"))
    telling = lambda parts: F.filter(parts, lambda x: x.rlike(NOTICE))
    word = NOTICE.removeprefix("(?i)")
    whole = F.array(F.regexp_extract("text", rf"(?is)[^\n]*(?:{word})(?:.*(?:{word}|{LAST}))?[^\n]*", 0))
    # Lines of comment marks alone part paragraphs too.
    readings = [whole, telling(F.split("text", r"\n[^A-Za-z0-9\n]*(?=\n)")), telling(F.split("text", "\n"))]
    notices = files.select("id", F.explode(F.concat(*(F.transform(r, lambda x, k=k: F.struct(
        F.lit(k).alias("reading"), x.alias("notice"))) for k, r in enumerate(readings)))).alias("x")).select("id", "x.*").distinct()
    terms = F.array_distinct(F.regexp_extract_all(F.lower("notice"), F.lit(TERM), F.lit(0)))
    notices = notices.select("id", "reading", F.xxhash64("notice").alias("notice"), F.explode(terms).alias("term"))
    sums = notices.join(F.broadcast(weights), "term").groupBy("id", "reading", "notice").agg(
        F.sqrt(F.sum("square")).alias("length"), *(F.sum(F.col("dots")[k]).alias(f"dot{k}") for k in range(len(templates))))
    near = F.array_min(F.array(*(F.struct((-F.round(F.least(F.lit(1.0), F.col(f"dot{k}") / F.col("length")), 9)).alias("near"),
                                          F.lit(name).alias("licence")) for k, (name, _) in enumerate(templates))))
    matched = sums.select("id", "reading", near.alias("best")).where(F.col("best.near") <= -MIN_COSINE) \
        .select("id", "reading", "best.*")
    declared = F.regexp_replace(F.regexp_extract("text", SPDX, 1), r"(?<=GPL-[0-9]\.[0-9])(-only|-or-later|\+)", "")
    declared = files.select("id", F.lit(-1).alias("reading"), F.lit(-1.0).alias("near"), declared.alias("licence")) \
        .where("licence <> ''")
    best = F.min(F.struct("reading", "near", "licence"))
    return matched.unionByName(declared).groupBy("id").agg(best.alias("best")) \
        .select("id", F.col("best.licence").alias("licence"), (-F.col("best.near")).alias("cosine"))


def scan_licences(files: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  path_col: str = "path") -> DataFrame:
    """Per file: ``licence``, ``cosine`` of its own notice, and the folder it was ``inherited_from``."""
    own = stored(own_licences(files, id_col, text_col))
    known = stored(files.select(F.col(id_col).alias("id"), F.col(path_col).alias("path")).join(own, "id", "left"))
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    given = known.where(F.col("licence").isNotNull() & F.col("path").rlike(LICENCE_FILE)).groupBy(folder.alias("above")) \
        .agg(F.min(F.struct((-F.col("cosine")).alias("near"), "licence"))["licence"].alias("given"))
    folders = known.where("licence is null and path is not null").select(folder.alias("folder")).distinct()
    parts = F.split("folder", "/")
    above = folders.select("folder", F.explode(F.transform(F.sequence(F.lit(0), F.size(parts)), lambda k: F.struct(
        k.alias("depth"), F.array_join(F.slice(parts, F.lit(1), k), "/").alias("above")))).alias("x")) \
        .select("folder", "x.*")
    nearest = above.join(given, "above").groupBy("folder") \
        .agg(F.max(F.struct("depth", "above", "given")).alias("best")).select("folder", "best.*")
    inherits = F.col("licence").isNull()
    return known.withColumn("folder", F.when(inherits, folder)).join(nearest, "folder", "left").select(
        F.col("id").alias(id_col), "path", F.coalesce("licence", "given").alias("licence"), "cosine",
        F.when(inherits, F.col("above")).alias("inherited_from"))
