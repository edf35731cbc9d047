"""Finds the licence of every file of a source tree with DataFrame functions only."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from functools import cache
from importlib.resources import files as packaged

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.tables import saved

# How files and licence texts name common licences (SPDX identifier, wording).
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "The MIT License (MIT)"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("MPL-2.0", "This file is subject to the terms of the Mozilla Public License, version 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
)

# The notices that the GNU licences ask to put on top of each file.
_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details. You should have received a copy of the
{name} along with this program. If not, see <https://www.gnu.org/licenses/>."""
_GNU = {"GPL": "GNU General Public License", "LGPL": "GNU Lesser General Public License", "AGPL": "GNU Affero General Public License"}
_NOTICES = (
    *((f"{k}-{v}", _GNU_NOTICE.format(name=_GNU[k], version=v.removesuffix(".0"))) for k, v in (
        ("GPL", "2.0"), ("GPL", "3.0"), ("LGPL", "2.1"), ("LGPL", "3.0"), ("AGPL", "3.0"),
    )),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or
agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY
KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
)
# Creative Commons licences share most of their text and differ in their titles.
_CREATIVE_COMMONS = {
    "CC-BY-4.0": "Attribution", "CC-BY-NC-4.0": "Attribution-NonCommercial", "CC-BY-ND-4.0": "Attribution-NoDerivatives",
    "CC-BY-NC-SA-4.0": "Attribution-NonCommercial-ShareAlike", "CC-BY-NC-ND-4.0": "Attribution-NonCommercial-NoDerivatives",
}

_STATEMENT = r"(?i)\blicen[cs]e"
_LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)(\.[a-z]+)?$"
# All comments before the first code.
_HEADER = r"""(?s)\A(?:\s*+(?:/\*.*?\*/|<!--.*?-->|"{3}.*?"{3}|'{3}.*?'{3}|(?:#|//|--|;|%)[^\n]*+))++"""


@cache
def full_texts() -> tuple[tuple[str, str], ...]:
    """Whole licence texts and the notices for file headers, as (SPDX identifier, text)."""
    folder = packaged("starloom.llm") / "licence_texts"
    texts = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in sorted(folder.iterdir(), key=lambda f: f.name)}
    texts["AGPL-3.0"] = re.sub("(?i)GNU General", "GNU Affero General", texts["GPL-3.0"])
    for licence, title in _CREATIVE_COMMONS.items():
        texts[licence] = texts["CC-BY-SA-4.0"].replace("Attribution-ShareAlike", title)
    return (*texts.items(), *_NOTICES)


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[a-z0-9]+(?:\.[0-9]+)*"), F.lit(0))


def find_licences(
    files: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES, at_least: float = 0.7, texts: Sequence[tuple[str, str]] | None = None
) -> DataFrame:
    """Licence of each file of ``files`` (``path``, ``text``), stated by itself or inherited.

    The whole text of a file named like a licence file (``LICENSE``,
    ``COPYING.txt``), and the comments on top of any other file, are compared
    with ``texts`` (identifier, text; ``full_texts()`` by default) by the cosine of
    their counts of word pairs.  Every line that speaks of a licence is compared with the ``templates``
    (identifier, wording) by the cosine of TF-IDF vectors; the document
    frequency of every word is counted over the distinct lines.  A file takes the closest text with a cosine of
    ``at_least``, or else the closest template, ties to the smaller identifier.

    A licence file also sets the licence of its directory.  Files that state
    none inherit from the nearest directory above them that has a licence file.
    If that one's licence is not recognised, theirs is not known either.

    The result has a row per distinct path: ``path``, ``licence``, ``score``,
    ``origin`` (``own``, ``inherited``, ``unrecognised`` or NULL for none) and ``directory`` (whose licence file
    counts if the file states nothing known itself; the root is empty).  Rows that repeat a path count as
    one file with all their lines.  NULL and blank texts state nothing; rows with
    a NULL path are left out.
    """
    files = files.where("path is not null").select("path", "text")
    lines = files.where(F.col("text").rlike(_STATEMENT)).select("path", F.explode(F.split("text", r"\R")).alias("wording"))
    lines = saved(_told_apart(lines.where(F.col("wording").rlike(_STATEMENT))), "licence-lines")
    licence_file = F.col("path").rlike(_LICENCE_FILE)
    whole = files.select("path", F.when(licence_file, F.col("text")).otherwise(F.regexp_extract("text", _HEADER, 0)).alias("wording"))
    whole = saved(_told_apart(whole.where(F.col("wording").rlike(r"\S"))), "licence-texts")

    by_text = _closest(whole, full_texts() if texts is None else texts, at_least, pairs=True).withColumn("rank", F.lit(0))
    by_line = _closest(lines, templates, at_least, pairs=False).withColumn("rank", F.lit(1))
    own = by_text.unionByName(by_line).groupBy("path").agg(F.min_by(F.struct("licence", "score"), "rank").alias("own")).select("path", "own.*")

    paths = files.select("path").distinct().withColumn("directory", _parent(F.col("path")))
    granted = whole.where(licence_file).select("path").distinct().join(own, "path", "left").withColumn("above", _parent(F.col("path")))
    granted = granted.groupBy("above").agg(F.max_by(F.struct("licence", "score"), F.struct("score", "path")).alias("granted"))

    # Each directory looks once for all directories above it.
    parts = F.split("directory", "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    above = paths.select("directory").distinct().withColumn("above", F.explode(F.array_distinct(ancestors)))
    inherited = above.join(granted, "above").groupBy("directory").agg(
        F.max_by(F.struct("granted", "above"), F.length("above")).alias("nearest")
    )
    found = paths.join(own, "path", "left").join(inherited, "directory", "left")
    stated = F.col("licence").isNotNull()
    return found.select(
        "path",
        F.coalesce("licence", "nearest.granted.licence").alias("licence"),
        F.coalesce("score", "nearest.granted.score").alias("score"),
        F.when(stated, "own")
        .when(F.col("nearest.granted.licence").isNotNull(), "inherited")
        .when(F.col("nearest").isNotNull(), "unrecognised")
        .alias("origin"),
        F.when(~stated, F.col("nearest.above")).alias("directory"),
    )


def _parent(path: Column) -> Column:
    return F.regexp_replace(path, r"/?[^/]*$", "")


def _told_apart(wordings: DataFrame) -> DataFrame:
    """Each wording of a path once, with a short key for it."""
    return wordings.distinct().withColumn("id", F.sha2("wording", 256))


def _term_counts(texts: DataFrame, keys: Sequence[str], pairs: bool) -> DataFrame:
    """How often each ``wording`` has each of its words, or of its pairs of neighbouring words."""
    texts = texts.select(*keys, _words(F.col("wording")).alias("terms"))
    if pairs:
        n = F.greatest(F.size("terms") - 1, F.lit(0))
        both = F.zip_with(F.slice("terms", F.lit(1), n), F.slice("terms", F.lit(2), n), lambda a, b: F.concat_ws(" ", a, b))
        texts = texts.select(*keys, both.alias("terms"))
    return texts.select(*keys, F.explode("terms").alias("term")).groupBy(*keys, "term").agg(F.count("*").alias("times"))


def _closest(wordings: DataFrame, templates: Sequence[tuple[str, str]], at_least: float, pairs: bool) -> DataFrame:
    """``(path, licence, score)`` of the template closest to any wording of each file.

    A wording that many files share is compared once.  Words are weighed by
    their rarity.  Pairs of words are not, or the names of copyright holders
    would outweigh the licence texts that most files share.
    """
    spark = wordings.sparkSession
    distinct = wordings.select("id", "wording").distinct()
    terms = _term_counts(distinct, ["id"], pairs)
    models = spark.createDataFrame([(i, *t) for i, t in enumerate(templates)], "template int, licence string, wording string")
    model = _term_counts(models, ["template", "licence"], pairs)
    weight = F.lit(1.0)
    if not pairs:
        # Stored, so that a join can split the rows of a term that most wordings have.
        seen = saved(terms.groupBy("term").agg(F.count("*").alias("seen")), "licence-terms")
        weight = F.lit(math.log(distinct.count() + 1) + 1) - F.log(F.coalesce("seen", F.lit(0)) + 1)
        terms, model = terms.join(seen, "term"), model.join(seen, "term", "left")

    # Templates and their terms are few, so they are broadcast.
    model = model.withColumn("part", F.col("times") * weight)
    length = F.sqrt(F.sum(F.col("part") ** 2).over(Window.partitionBy("template")))
    model = F.broadcast(model.select("template", "licence", "term", (F.col("part") / length).alias("part")))

    terms = terms.select("id", "term", (F.col("times") * weight).alias("value"))
    lengths = terms.groupBy("id").agg(F.sqrt(F.sum(F.col("value") ** 2)).alias("length"))
    scores = terms.join(model, "term").groupBy("id", "template", "licence").agg(F.sum(F.col("value") * F.col("part")).alias("dot"))
    scores = scores.join(lengths, "id").withColumn("score", F.round(F.col("dot") / F.col("length"), 6)).where(F.col("score") >= at_least)
    best = scores.groupBy("id").agg(F.min(F.struct((-F.col("score")).alias("less"), "licence")).alias("best"))
    return wordings.select("path", "id").join(best, "id").groupBy("path").agg(F.min("best").alias("best")).select(
        "path", F.col("best.licence").alias("licence"), (-F.col("best.less")).alias("score")
    )
