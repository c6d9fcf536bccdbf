"""Recognise licence texts by a digest of their canonical form.

A text is brought to one form: lower case, one spelling of each word, no punctuation, no copyright lines. Wherever
one of its lines starts like a known licence, as much text as that licence has is looked up by its digest. It has to
end with a line too, so an entire licence or notice matches, however it is wrapped, and a mere mention of one doesn't.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidymart.llm.texts import documents

_GNU = (
    "This {0} is free software{1} you can redistribute it and/or modify it under the terms of the GNU {2}General Public License as published by "
    "the Free Software Foundation{3} either version {4} of the License, or (at your option) any later version."
)
_APACHE = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
    "You may obtain a copy of the License at {0}://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
    'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or '
    "implied. See the License for the specific language governing permissions and limitations under the License."
)
_MPL = (
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, "
    "You can obtain one at {0}://mozilla.org/MPL/2.0/."
)
#: Notices by licence. Whole licences are in the ``licenses`` folder beside this module.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", _APACHE.format("http")),
    ("Apache-2.0", _APACHE.format("https")),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-or-later", _GNU.format("program", ";", "", ";", "2")),
    ("GPL-3.0-or-later", _GNU.format("program", ":", "", ",", "3")),
    ("LGPL-2.0-or-later", _GNU.format("library", ";", "Library ", ";", "2")),
    ("LGPL-2.1-or-later", _GNU.format("library", ";", "Lesser ", ";", "2.1")),
    ("LGPL-3.0-or-later", _GNU.format("library", ";", "Lesser ", ";", "3")),
    ("LGPL-3.0-or-later", _GNU.format("program", ":", "Lesser ", ",", "3")),
    ("MPL-2.0", _MPL.format("http")),
    ("MPL-2.0", _MPL.format("https")),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
)
#: What ends the terms of some licences. Advice on their use follows, which many copies leave out.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"

#: Spellings that mean the same, as whole words of the canonical form.
SPELLINGS = (
    ("licence", "license"),
    ("licences", "licenses"),
    ("licenced", "licensed"),
    ("sub license", "sublicense"),
    ("non infringement", "noninfringement"),
    ("organisation", "organization"),
    ("favour", "favor"),
    ("per cent", "percent"),
)


#: Canonical lines that only say whose text it is. Others that start with "copyright" can be wrapped sentences.
COPYRIGHT = r"^(?:copyright (?:c |© ?|\d)|copyright .*\b(?:19|20)\d\d\b|c \d{4}|©)"
#: Canonical lines that can stand above a licence: its title, version and address, and the names of its owners.
HEADING = (
    r"^(?:(?!.*\bunder\b)(?:[\p{L}\p{N}]+ ){1,6}license(?: [\p{L}\p{N}]+){0,4}|version \d.{0,30}|https? .*|copyright .*|all rights reserved"
    r"|\d+ .* usa|creative commons legal code|cc0 1 0 universal)$"
)


def _lines(text: Column) -> Column:
    """The lines of a text that have words, without copyright lines: lower-case words of usual spelling, joined by single spaces."""
    form = F.concat(F.lit(" "), F.regexp_replace(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}©\n]+", " "), r" ?\n[ \n]*", " \n "), F.lit(" "))
    form = F.regexp_replace(form, "  +", " ")
    for other, usual in SPELLINGS:
        form = F.replace(form, F.lit(f" {other} "), F.lit(f" {usual} "))
    return F.filter(F.split(F.trim(form), " ?\n ?"), lambda x: (x != "") & ~x.rlike(COPYRIGHT))


def _start(lines: Column, at: Column) -> Column:
    """The first two words from a line on, which may be the only one of its line."""
    return F.substring_index(F.concat_ws(" ", F.get(lines, at), F.get(lines, at + 1)), " ", 2)


def known_licenses(spark: SparkSession) -> DataFrame:
    """(license, text) of the licences and notices that this package knows. One licence can have several wordings."""
    whole = [(f.name.removesuffix(".txt").split("_")[0], f.read_text()) for f in (files("tidymart.llm") / "licenses").iterdir() if f.name.endswith(".txt")]
    terms = [(name, text[: text.index(END_OF_TERMS)]) for name, text in whole if END_OF_TERMS in text]
    return spark.createDataFrame([*NOTICES, *sorted(whole + terms)], "license string, text string")


def find_licenses(docs: DataFrame, licenses: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, license, whole): licences that a document is (whole, apart from headings) or has as lines of its own.

    A licence counts once per document. Null and empty texts, and those of nothing but copyright lines, match nothing.
    """
    # The lines are read from a row each, never computed again for each use of them: no filter is put on what derives from them.
    known = licenses.select("license", F.explode_outer(F.array(_lines(F.col("text")))).alias("lines"))
    heading = F.filter(F.sequence(F.lit(0), F.size("lines")), lambda i: ~F.coalesce(F.get("lines", i), F.lit("")).rlike(HEADING))
    known = known.select("license", "lines", F.explode_outer(F.slice(heading, 1, 1)).alias("heading"))
    body = F.when(F.col("heading") < F.size("lines"), F.slice("lines", F.col("heading") + 1, F.size("lines"))).otherwise(F.col("lines"))
    known = known.select("license", F.explode_outer(F.array(body)).alias("lines"))
    known = known.select("license", _start(F.col("lines"), F.lit(0)).alias("start"), F.array_join("lines", " ").alias("form"))
    size = F.struct(F.length("form").alias("chars"), F.size(F.split("form", " ")).alias("words"))
    table = known.select("license", "start", size.alias("size"), F.sha2("form", 256).alias("digest")).toArrow()
    known = docs.sparkSession.createDataFrame(table).where("start <> ''")
    digests = known.select("license", "digest").distinct()
    sizes = known.groupBy("start").agg(F.collect_set("size").alias("sizes"))
    by_start = sizes.agg(F.map_from_entries(F.collect_list(F.struct("start", "sizes"))).alias("by_start"))
    known_starts = sorted({x for x in table["start"].to_pylist() if x})

    rows = docs.select(F.col(id_col).alias("id"), F.explode_outer(F.array(_lines(F.col(text_col)))).alias("lines"))
    starts = F.filter(F.sequence(F.lit(0), F.size("lines") - 1), lambda i: _start(F.col("lines"), i).isin(known_starts))
    rows = rows.select("id", "lines", starts.alias("starts")).crossJoin(F.broadcast(by_start))

    def piece(at: Column, size: Column) -> Column:
        # A line has a word at least, so one line more than the licence has words shows what follows it.
        text = F.array_join(F.slice("lines", at + 1, size["words"] + 1), "\n")
        after = F.substr(text, size["chars"] + 1, F.lit(1))
        alone = (after == "") & F.forall(F.slice("lines", F.lit(1), at), lambda x: x.rlike(HEADING))
        digest = F.sha2(F.translate(F.substr(text, F.lit(1), size["chars"]), "\n", " "), 256)
        return F.struct(F.when(after.isin("", "\n"), digest).alias("digest"), alone.alias("whole"))

    pieces = F.flatten(F.transform("starts", lambda at: F.transform(F.col("by_start")[_start(F.col("lines"), at)], lambda size: piece(at, size))))
    found = rows.select("id", F.explode_outer(pieces).alias("piece")).select("id", "piece.*")
    return found.join(F.broadcast(digests), "digest").groupBy("id", "license").agg(F.max("whole").alias("whole"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences found in every document."""
    return find_licenses(documents(spark, data_dir), known_licenses(spark)).withColumnRenamed("id", "doc_id")
