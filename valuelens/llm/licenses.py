"""Licence notices and licence texts in documents, by digest.

A text and a known licence match if they are the same once case, punctuation, copyright lines and equivalent
spellings are normalised.  Each document is looked up as a whole and line by line.

Full texts are known of the licences in TEXTS and in the folder ``license_texts``; the AGPL and the Creative Commons
family are known by their notices only.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.llm.tables import read

# licence identifiers and the names that notices use for them
NAMES = {
    "MIT": ("MIT license", "Expat license"),
    "Apache-2.0": ("Apache license, version 2.0", "Apache license 2.0", "Apache 2.0 license", "Apache-2.0"),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU GPL v2", "GPL-2.0", "GPLv2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU GPL v3", "GPL-3.0", "GPLv3"),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1", "LGPL-2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "LGPL-3.0"),
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "AGPL-3.0"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "MPL-2.0"),
    "BSD-2-Clause": ("BSD 2-clause license", "simplified BSD license"),
    "BSD-3-Clause": ("BSD 3-clause license", "new BSD license"),
    "ISC": ("ISC license",),
    "Unlicense": ("Unlicense",),
    "CC0-1.0": ("CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero 1.0"),
} | {  # the Creative Commons family: each set of conditions, in two versions
    f"CC-{short}-{version}": (f"CC {short} {version}", f"Creative Commons {long} {version} International license",
                              f"Creative Commons {long} {version} license")
    for version in ("3.0", "4.0")
    for short, long in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                        ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))
}
_WITHOUT_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
# short licences in full, without their copyright lines
TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge,
publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY
CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided
that the above copyright notice and this permission notice appear in all copies.
""" + _WITHOUT_WARRANTY,
    "0BSD": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.
""" + _WITHOUT_WARRANTY,
}
# longer ones, each in a file named by its identifier; their conditions may be numbered or not, their links secure or not
TEXTS |= {path.stem: path.read_text("utf-8") for path in sorted(Path(__file__).with_name("license_texts").glob("*.txt"))}
KNOWN = [(key, f"licensed under {name}") for key, names in NAMES.items() for name in names] + [
    (key, form) for key, text in TEXTS.items() for form in dict.fromkeys(
        re.sub(r"(?m)^\d\. ", "", link) if plain else link for link in (text, text.replace("https:", "http:")) for plain in (False, True))]

# words that follow "copyright" in running text, which may begin a line anywhere, but not in a copyright line
RUNNING_ON = ("and|are|disclaimer|doctrines?|holders?|if|in|interests?|is|laws?|licen[cs]es?|notices?|on|or|owners?|ownership|permission|statements?"
              "|to|treaty|the (?:library|program|software)")

# patterns on lower-case text and what each becomes
SPELLINGS = (
    (rf"(?m)^\s*(?:copyright\b(?!,|\s+(?:{RUNNING_ON})\b)|\(c\)(?=.*\b(?:19|20)\d\d)|©).*$|\ball rights reserved\b", " "),
    (r"licence", "license"),
    (r"[^\p{L}\p{N}]+", " "),
    (r"^ ?(?:the |an? )?(?:(?:mit|isc|0bsd|expat) license (?=permission )"
     r"|(?:bsd \d clause|(?:simplified|new) bsd) license (?=redistribution and use ))", ""),
    (r"^ ?(?:(?:this|the) (?:\p{L}+ )?(?:is|are) )?(?:licensed|released|distributed|published|made available|available)(?= under )", "licensed"),
    (r" under (?:the )?(?:terms (?:and conditions )?of )?(?:the |an? )?", " under "),
    (r"\b(?:version |v)(?=\d)", ""),
    (r"(?<=gpl)v(?=\d)", " "),
    (r"(?<=\d) 0\b", ""),
)


def canonical(text: Column) -> Column:
    """``text`` as it is compared: one form for all equivalent spellings."""
    out = F.lower(text)
    for pattern, form in SPELLINGS:
        out = F.regexp_replace(out, pattern, form)
    return F.trim(out)


def known_digests(spark: SparkSession, known: list[tuple[str, str]]) -> DataFrame:
    """(license_id, digest) of known licences (id, text)."""
    rows = F.array(*(F.struct(F.lit(key).alias("license_id"), F.lit(text).alias("text")) for key, text in known))
    return (spark.range(1).select(F.inline(rows)).select("license_id", F.sha2(canonical(F.col("text")), 256).alias("digest"))
            .dropDuplicates(["digest"]))


def license_scan(documents: DataFrame, known: list[tuple[str, str]] = KNOWN) -> DataFrame:
    """(doc_id, license_id, line) for each licence that a document is or states.

    ``line`` counts from 0 and is null where the whole text is the licence.  Null, empty and unlicensed texts have
    no rows; a repeated document has its rows again.
    """
    lines = F.split("text", "\n")
    texts = documents.where("text is not null").select("doc_id", F.posexplode(F.concat(F.array("text"), F.when(F.size(lines) > 1, lines).otherwise(F.array()))))
    digests = texts.select("doc_id", F.when(F.col("pos") > 0, F.col("pos") - 1).alias("line"), F.sha2(canonical(F.col("col")), 256).alias("digest"))
    # the licences were just listed by the caller: they fit in every task
    return (digests.join(F.broadcast(known_digests(documents.sparkSession, known)), "digest").select("doc_id", "license_id", "line"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences stated in the whole corpus."""
    return license_scan(read(spark, data_dir, "documents"))
