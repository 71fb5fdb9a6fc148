import os
import re
import textwrap

from valuelens.llm.licenses import KNOWN, TEXTS, canonical, document_licenses, license_scan


def test_equivalent_notices(spark):
    texts = ["Licensed under the Apache License, Version 2.0.", "LICENCED UNDER APACHE-2.0", "This work is licensed under the GNU General Public License, version 3.",
             "Released under the MIT License.", "Licensed under CC BY-NC 4.0.", "This file is distributed under the terms of the Apache Licence 2.0",
             "Copyright (c) 2020 A. Body\n\n" + TEXTS["MIT"].replace("\n", " "), "MIT License\n\nCopyright 2021 Some One\n" + TEXTS["MIT"].upper(),
             "The MIT License is short.", "", None, "Some text\n\n  released under the mit licence!"]
    want = ["Apache-2.0", "Apache-2.0", "GPL-3.0", "MIT", "CC-BY-NC-4.0", "Apache-2.0", "MIT", "MIT", None, None, None, "MIT"]
    got = license_scan(spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, line int")).collect()
    whole = {r.doc_id: r.license_id for r in got if r.line is None}
    assert [whole.get(i) for i in range(len(texts) - 1)] == want[:-1]
    assert [(r.license_id, r.line) for r in got if r.doc_id == len(texts) - 1] == [("MIT", 2)]


def test_full_texts_however_their_lines_break(spark):
    # the known texts under an invented copyright line, each paragraph wrapped anew
    wrapped = lambda text, width: "\n\n".join(part if "(C)" in part else textwrap.fill(" ".join(part.split()), width, break_on_hyphens=False)
                                              for part in re.split(r"\n\s*\n", text))
    docs = {(key, width): f"Copyright 2020 A. Body\n\n{wrapped(text, width)}\n" for key, text in TEXTS.items() for width in (50, 71, 10 ** 6)}
    docs["BSD-2-Clause", 0] = "BSD 2-Clause License\n\n" + re.sub(r"(?m)^\d\. ", "* ", TEXTS["BSD-2-Clause"])
    docs["none", 0] = TEXTS["GPL-3.0"] * 9
    rows = spark.createDataFrame([(i, text) for i, text in enumerate(docs.values())] * 2, "doc_id long, text string")
    found = sorted((r.doc_id, r.license_id) for r in license_scan(rows).where("line is null").collect())
    assert found == sorted([(i, key) for i, (key, _) in enumerate(docs) if key != "none"] * 2)
    assert license_scan(rows.limit(0)).collect() == []


def test_known_texts_stay_apart(spark):
    rows = spark.createDataFrame(KNOWN, "id string, text string").select("id", canonical("text").alias("text")).collect()
    assert len({r.text for r in rows}) == len({(r.id, r.text) for r in rows})


def test_corpus_notices(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    notice = re.compile(r"(?:released|licensed) under (?:the )?(?:mit|apache|cc|gnu)", re.I)
    texts = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    want = {(r.doc_id, n) for r in texts for n, line in enumerate(r.text.split("\n")) if "\n" in r.text and notice.search(line)}
    assert {(r.doc_id, r.line) for r in document_licenses(spark, folder).collect() if r.line is not None} == want
