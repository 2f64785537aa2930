"""Recognise licence texts by the digest of their canonical form.

Copies of a licence differ in case, punctuation, line ends, British or American
spelling and the names in copyright lines.  With these evened out, equal
licences have equal digests, and a join with the digests of known texts names
them.
"""

from __future__ import annotations

import re
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Short notices by which a text is put under a licence, by SPDX identifier.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Apache License, Version 2.0", "SPDX-License-Identifier: Apache-2.0"],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License.", "SPDX-License-Identifier: BSD-3-Clause"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC0-1.0": ["Licensed under CC0 1.0.", "This work is dedicated to the public domain under CC0 1.0."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.", "SPDX-License-Identifier: GPL-2.0-only"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.", "SPDX-License-Identifier: GPL-3.0-only"],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.", "SPDX-License-Identifier: MIT"],
    "MPL-2.0": ["Licensed under the Mozilla Public License, version 2.0.", "SPDX-License-Identifier: MPL-2.0"],
}

#: Headings that copies of the short licences have or lack.
HEADINGS = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License", "Simplified BSD License", "BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The BSD 3-Clause License", "New BSD License", "BSD License", "The BSD License"],
    "ISC": ["ISC License", "The ISC License", "ISC License (ISC)"],
}
#: Where copies of the long licences end, if not with the advice on how to apply them.
CLOSINGS = r"END OF TERMS AND CONDITIONS|APPENDIX: How to apply|How to Apply These Terms"

#: Lines with the names of owners.  Where lines are wrapped, some of the licence's own begin with "copyright" or "(c)" too.
COPYRIGHT_LINE = (
    r"(?m)^[^\w\n]*(?:(?i:copyright)(?!\p{L}|\W+(?i:notices?|holders?|owner\w*|also|licen\w+|laws?|statements?|interests?|rights?|treat\w+|doctrines?|permission|"
    r"disclaimers?|patents?|status|and|or|on|in|is|to|of|for|as|if|does|resulting)\b)|©|"
    r"\([cC]\)\s*(?:(?i:copyright)|©|\d|\p{Lu}\S*(?:\s+\p{Lu}|\s*$)))[^\n]*$|^[^\w\n]*(?i:all rights reserved)[^\w\n]*$")

#: Spellings that mean the same, and the form that takes their place.
SPELLINGS = {
    "licenc": "licens", "non commercial": "noncommercial", "sub licens": "sublicens", "judgement": "judgment",
    "acknowledgement": "acknowledgment", "programme": "program", "whilst": "while", "wilful": "willful",
    "https": "http", "copyright owner": "copyright holder",
}
#: The same for word endings: -ise and its forms, -our and its forms.
ENDINGS = [(r"\b(\w{3,})is(e|ed|es|ing|ation|ations)\b", "$1iz$2"), (r"\b(\w{3,})our(s|ed|able|ite)?\b", "$1or$2")]


def canonical(text: Column) -> Column:
    """Even out what differs between copies of a licence; line breaks stay.

    Copyright lines go, and runs of anything but letters and digits become one space.
    """
    out = F.regexp_replace(F.lower(F.regexp_replace(text, COPYRIGHT_LINE, "")), r"[^\p{L}\p{N}\n]+", " ")
    for spelling, form in SPELLINGS.items():
        out = F.replace(out, F.lit(spelling), F.lit(form))
    for ending, form in ENDINGS:
        out = F.regexp_replace(out, ending, form)
    return out


def _digest(joined: Column) -> Column:
    """SHA-256 of canonical text whose lines are joined; evens out what line breaks had parted."""
    for spelling, form in SPELLINGS.items():
        if " " in spelling:
            joined = F.replace(joined, F.lit(spelling), F.lit(form))
    names = r"neither the names? of .{1,200}? (?:nor|or) the names of (?:its |any |other )*contributors"
    return F.sha2(F.regexp_replace(joined, names, "neither the names of holders nor contributors"), 256)


def digest(text: Column) -> Column:
    """SHA-256 of the whole canonical text, its lines joined."""
    return _digest(F.trim(F.regexp_replace(canonical(text), r"\s+", " ")))


def licence_texts() -> dict[str, list[str]]:
    """The full texts of common licences by SPDX identifier, in the forms in which they are copied."""
    found = {}
    for file in resources.files(__package__).joinpath("licence_texts").iterdir():
        name, text = file.name.removesuffix(".txt"), file.read_text("utf-8")
        forms = [text, *[text[: m.start()] for m in re.finditer(CLOSINGS, text)]]
        if name in HEADINGS:
            forms.append(re.sub(r"(?m)^\d\. ", "", text))
            forms += [f"{h}\n\n{t}" for h in HEADINGS[name] for t in forms]
        found[name] = forms
    return found


def known_licences(spark: SparkSession, texts: dict[str, list[str]] | None = None) -> DataFrame:
    """Licence texts (default: common licences in full and short notices) as rows ``licence``, ``text``."""
    known = [texts] if texts else [NOTICES, licence_texts()]
    rows = [(k, t) for group in known for k, ts in group.items() for t in ts]
    return spark.createDataFrame(rows, "licence string, text string")


def find_licences(docs: DataFrame, known: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Which ``known`` licence texts (licence, text) each document is or holds as a line.

    Adds ``whole_licence`` (the licence whose text the whole document is, the
    first by name if several are alike), ``licences`` (those found as the whole
    text or as a line, sorted) and ``n_notices`` (lines that are such a text);
    input columns of these names are replaced.  Null and empty texts hold none.
    Rows with the same id share what is found in any of them.
    """
    digests = known.where(F.length(F.trim(canonical("text"))) > 0).select(digest(F.col("text")).alias("digest"), "licence")
    digests = digests.groupBy("digest").agg(F.min("licence").alias("licence"))
    lines = docs.select(F.col(doc_id).alias("doc"), F.split(canonical(F.col(text)), "\n").alias("lines"))
    lines = lines.withColumn("lines", F.filter(F.transform("lines", lambda x: F.trim(x)), lambda x: x != ""))
    whole = F.struct(F.lit(True).alias("whole"), F.array_join("lines", " ").alias("unit"))
    parts = F.transform("lines", lambda x: F.struct(F.lit(False).alias("whole"), x.alias("unit")))
    units = lines.select("doc", F.explode(F.concat(F.array(whole), parts)).alias("u")).select("doc", "u.whole", _digest(F.col("u.unit")).alias("digest"))
    found = units.join(digests, "digest").groupBy("doc").agg(
        F.min(F.when(F.col("whole"), F.col("licence"))).alias("whole_licence"),
        F.sort_array(F.collect_set("licence")).alias("licences"), F.count_if(~F.col("whole")).alias("n_notices"))
    rows = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("doc_of"))
    joined = rows.join(found, F.col("doc_of").eqNullSafe(F.col("doc")), "left")
    results = {"whole_licence": F.col("whole_licence"), "licences": F.coalesce("licences", F.array().cast("array<string>")), "n_notices": F.coalesce("n_notices", F.lit(0))}
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in results]
    return joined.select(*kept, *[c.alias(n) for n, c in results.items()])


def document_licences(spark: SparkSession, tables: str) -> DataFrame:
    """The licences that every document names or consists of."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return find_licences(docs, known_licences(spark)).select("doc_id", "whole_licence", "licences", "n_notices")
