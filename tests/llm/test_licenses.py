"""License notices against a plain search for their words."""

from __future__ import annotations

import re

from basketry.llm.licenses import NOTICES, bands, find_notices, notices_of_documents


def test_documents(spark, sf01):
    want = set()
    for row in spark.read.parquet(f"{sf01}/documents.parquet").collect():
        text = " ".join(re.findall(r"[^\x20\x09-\x0D]+", row.text or "")).lower()
        want |= {(row.doc_id, name) for name, notice in NOTICES.items() if f" {notice.lower()} " in f" {text} "}
    got = {(r.doc_id, r.license) for r in notices_of_documents(spark, sf01).collect()}
    assert len(want) > 20 and got == want


def test_edited_long_notice(spark):
    notice = [f"w{i}" for i in range(64)]
    changed = [*notice[:20], "other", *notice[21:]]
    cut = notice[:40]
    docs = [(i, " ".join(["x"] * i + words + ["y z"] * 9), 0) for i, words in enumerate([notice, changed] * 30 + [cut])]
    got = find_notices(spark.createDataFrame(docs, "doc_id long, text string, license int"), {"long": " ".join(notice), "tiny": "MIT"})
    rows = {r.doc_id: r.containment for r in got.collect()}
    assert rows.keys() == set(range(60)) and rows[0] == 1 and abs(rows[1] - 55 / 60) < 1e-9
    assert bands(60) > bands(3) > bands(1) == 1


def test_odd_rows(spark):
    mit = NOTICES["MIT"]
    docs = [(1, None), (2, ""), (3, "too short"), (4, mit.upper()), (4, mit), (None, f"a\n{mit}\nb {mit}"), (6, "word " * 100_000 + mit)]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    got = find_notices(docs).collect()
    assert sorted((r.doc_id or 0, r.license, r.first_word) for r in got) == [(0, "MIT", 1), (4, "MIT", 0), (6, "MIT", 100_000)]
    assert find_notices(docs.limit(0)).count() == 0


def test_names_headers_and_grants(spark):
    # Texts in the manner of real files, made up for this test.
    gnu = "under the terms of the GNU {} Public License as published by the Free Software Foundation, either version {} of the License, or later"
    bsd = "and/or other materials provided with the distribution.\n{}\nTHIS SOFTWARE IS PROVIDED BY THE AUTHORS"
    clause = "3. Neither the name of Example Ltd nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
    grant = """# Permission is hereby granted, free of charge, to any person obtaining
    # a copy of this software and associated documentation files (the
    # \u201cSoftware\u201d), to deal in the Software without restriction, including
    # without limitation the rights to use, copy, modify, merge, publish,
    # distribute, sublicense, and/or sell copies of the Software, and to"""
    want = [
        ("Released under the MIT License, see LICENSE", "MIT"),
        ("Licensed under CC BY-NC 4.0 by the authors", "CC-BY-NC-4.0"),
        ("Apache License, Version 2.0 (the License)", "Apache-2.0"),
        ("This program is licensed under the GNU General Public License, version 3 or later", "GPL-3.0"),
        (grant, "MIT"),
        (gnu.format("General", "2"), "GPL-2.0"),
        (gnu.format("General", "3"), "GPL-3.0"),
        (gnu.format("Lesser General", "2.1"), "LGPL-2.1"),
        (gnu.format("Affero General", "3"), "AGPL-3.0"),
        (bsd.format(""), "BSD-2-Clause"),
        (bsd.format(clause), "BSD-3-Clause"),
        ("// SPDX-License-Identifier: ISC", "ISC"),
    ]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(want)], "doc_id long, text string")
    got = {(r.doc_id, r.license): r.first_word for r in find_notices(docs).collect()}
    assert got.keys() == {(i, name) for i, (_, name) in enumerate(want)}
    assert got[4, "MIT"] == 1 and got[11, "ISC"] == 1
