"""Recognise licence texts and notices by a digest of their canonical form.

Case, punctuation, copyright lines and equivalent spellings do not matter to a
licence. Each text is brought to a canonical form without them, and its digest
is hash-joined to those of known licences, each in its usual variants: with and
without title, numbering and appendix, and with other holders' names. The same is done with every line,
since documents often carry a one-line notice. A document with other text
around a whole licence of several lines is not reported as that licence.

Null text is empty text. Rows equal in id and canonical text give one row.
"""

from __future__ import annotations

import re
from importlib.resources import files
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# One-line notices and the licence that each names
NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "This project is licensed under the MIT License.": "MIT",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY 4.0.": "CC-BY-4.0",
    "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "LicenseRef-all-rights-reserved",
}
# What notices call a licence; its identifier and those with "-only" and "-or-later" are known as well
NAMES = {
    "MIT": ("MIT License", "MIT License (MIT)", "Expat License"),
    "ISC": ("ISC License", "ISC License (ISC)"),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", 'BSD 2-Clause "Simplified" License', "FreeBSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License", 'BSD 3-Clause "New" or "Revised" License'),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache Software License 2.0"),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License 2.0"),
    "CC0-1.0": ("CC0 1.0 Universal", "CC0 1.0"),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
} | {
    f"{short}-{version}": tuple(f"{name}{join}{version.removesuffix('.0')}{end}" for name in (f"GNU {full} Public License", short, f"GNU {short}") for join in (" version ", " v", "v", " ") for end in ("", ".0", " or later", ", or (at your option) any later version"))
    for short, full, version in (("GPL", "General", "2.0"), ("GPL", "General", "3.0"), ("LGPL", "Lesser General", "2.1"), ("LGPL", "Lesser General", "3.0"), ("AGPL", "Affero General", "3.0"))
}
SUBJECTS = ("", "This project is ", "This work is ", "This software is ", "This program is ", "This file is ", "This code is ", "This library is ")
VERBS = ("licensed under ", "released under ", "distributed under ", "available under ", "made available under ")
TERMS = ("", "the ", "the terms of the ", "a ")
# Spellings that count as equal, each with the one used
SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "acknowledgement": "acknowledgment",
    "authorised": "authorized",
    "organisation": "organization",
    "non infringement": "noninfringement",
    "merchantibility": "merchantability",
    "https": "http",
}


# A line that names a holder, with a sign, a year or just a capitalised name. Sentences of a licence go on in
# small letters where a line happens to start with "copyright".
COPYRIGHT_LINE = r"(?m)^[\s#*/;-]*(?i:copyright)[ \t]+(?:(?i:\(c\))|©|<|\[|\d|(?!(?:Holder|Notice|Law|Owner|License)s?\b)\p{Lu}\p{Ll}).*$"


def _canonical_lines(texts: DataFrame) -> DataFrame:
    """Replace ``text`` by ``lines``, each in canonical form; lines with nothing left go."""
    plain = F.lower(F.regexp_replace("text", COPYRIGHT_LINE, ""))
    plain = F.regexp_replace(plain, r"[^\p{L}\p{M}\p{N}\n]+", " ")
    one = texts.withColumn("text", plain)
    spelled = F.col("text")
    for other, used in SPELLINGS.items():
        spelled = F.regexp_replace(spelled, rf"\b{other}\b", used)
    has_any = F.col("text").rlike("|".join(SPELLINGS))
    one = one.withColumn("text", F.when(has_any, spelled).otherwise(F.col("text")))
    return one.withColumn("lines", F.filter(F.transform(F.split("text", "\n"), lambda x: F.trim(x)), lambda x: x != "")).drop("text")


def _whole(lines: DataFrame) -> DataFrame:
    """Add ``whole``, the lines as one text, in which the holder that a licence forbids to advertise with has no name."""
    joined = lines.withColumn("whole", F.array_join("lines", " "))
    unnamed = F.regexp_replace("whole", r"neither the names? of .+? nor the names of (?:its|their|any) contributors", "neither the name of the copyright holder nor the names of its contributors")
    return joined.withColumn("whole", F.when(F.contains("whole", F.lit("neither the name")), unnamed).otherwise(F.col("whole")))


def _variants(licence: str, text: str) -> set[str]:
    """The usual forms of a licence text."""
    found = {text}
    for end in (r"\n\s*END OF TERMS AND CONDITIONS", r"(?<=END OF TERMS AND CONDITIONS)", r"\n\s*APPENDIX: How to apply", r"\n\s*How to Apply These Terms"):
        found |= {re.split(end, text, maxsplit=1)[0]}
    if licence.startswith("BSD"):
        text = re.sub(r"(?m)^All rights reserved\.$", "", text)
        found |= {text}
        for holders, holder in (("COPYRIGHT HOLDERS", "COPYRIGHT HOLDER"), ("COPYRIGHT HOLDERS", "COPYRIGHT OWNER"), ("COPYRIGHT HOLDERS", "COPYRIGHT HOLDERS"), ("AUTHOR", "AUTHOR"), ("AUTHORS", "AUTHORS")):
            by = re.sub(r"(PROVIDED BY THE )(REGENTS|COPYRIGHT HOLDERS)", rf"\g<1>{holders}", text)
            found |= {re.sub(r"(EVENT SHALL\s+THE )(REGENTS|COPYRIGHT HOLDER)", rf"\g<1>{holder}", by)}
        found |= {re.sub(r"(?m)^\s*\d\. ", "", x) for x in found}
        found |= {f"All rights reserved.\n{x}" for x in found}
    if licence in ("MIT", "ISC") or licence.startswith("BSD"):
        titles = [*NAMES[licence], *["BSD License"] * licence.startswith("BSD")]
        found |= {f"{the}{title}\n{x}" for the, title, x in product(("", "The "), titles, found)}
    return found


def _notices() -> list[tuple[str, str]]:
    """``licence, line`` for one-line notices and SPDX identifiers."""
    found = [(licence, notice) for notice, licence in NOTICES.items()]
    for licence, names in NAMES.items():
        found += [(licence, f"{subject}{verb}{terms}{name}") for subject, verb, terms, name in product(SUBJECTS, VERBS, TERMS, (*names, licence))]
        found += [(licence, f"SPDX-License-Identifier: {licence}{end}") for end in ("", "-only", "-or-later")]
    return found


def known_licences(spark) -> DataFrame:
    """``digest, licence`` of the licence texts that come with the library and of one-line notices."""
    texts = [(p.name.removesuffix(".txt"), p.read_text("utf-8")) for p in files("slotpulse.llm").joinpath("licences").iterdir()]
    rows = [(licence, x) for licence, text in texts for x in sorted(_variants(licence, text))] + _notices()
    # Arrow tables stay in the plan, so that the digests are made where the query is planned, without tasks.
    table = pa.table({"licence": [x for x, _ in rows], "text": [x for _, x in rows]})
    lines = _whole(_canonical_lines(spark.createDataFrame(table)))
    known = dict(sorted((r.digest, r.licence) for r in lines.select(F.sha2("whole", 256).alias("digest"), "licence").collect()))
    return spark.createDataFrame(pa.table({"digest": list(known), "licence": list(known.values())}))


def scan(docs: DataFrame, known: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column, canonical_sha256, licence, notices`` for each document.

    ``licence`` is the known text that the whole document equals, or null;
    ``notices`` are the licences that single lines equal. ``known`` holds a row
    for each known text and is small.
    """
    lines = _canonical_lines(docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text")))
    whole = _whole(lines).select("id", F.sha2("whole", 256).alias("canonical_sha256"), "lines")
    # The outer form keeps the optimizer from computing the digests twice, to filter empty arrays first.
    parts = whole.select("id", "canonical_sha256", F.explode_outer(F.concat(F.array("canonical_sha256"), F.array_distinct(F.transform("lines", lambda x: F.sha2(x, 256))))).alias("digest"))
    named = parts.join(F.broadcast(known), "digest", "left")
    is_whole = F.col("digest") == F.col("canonical_sha256")
    found = named.groupBy("id", "canonical_sha256").agg(F.max(F.when(is_whole, F.col("licence"))).alias("licence"), F.array_sort(F.collect_set("licence")).alias("notices"))
    return found.withColumnRenamed("id", id_column)
