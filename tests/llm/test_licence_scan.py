"""Licence texts are found in any layout and spelling, and nothing else is."""

from __future__ import annotations

from inboxlens.llm.licence_scan import scan_licences
from inboxlens.llm.licence_texts import END_OF_TERMS, ISC_DISCLAIMER, ISC_GRANT, MIT_TEXT, long_licences


def test_finds_texts_and_notices(spark):
    respelt = MIT_TEXT.replace("sublicense", "sub-licence").replace("NONINFRINGEMENT", "Non-Infringement").upper()
    rows = [
        (1, "Copyright (c) 2020 Some Name\n\n" + " ".join(respelt.split())),
        (2, "Some words.\nLICENSED under the Apache Licence - version 2.0\nMore words."),
        (3, "Some words about the MIT License and others."),
        (4, None), (5, ""), (6, "..."), (7, "word " * 200_000 + "\nReleased under the MIT License."),
        (8, ISC_GRANT + ISC_DISCLAIMER), (8, ISC_GRANT + ISC_DISCLAIMER), (None, "Licensed under CC BY-NC 4.0."),
        (9, MIT_TEXT + " and more"),
    ]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows],
                                 "doc_id long, text string, licence string, digest string")
    found = {(r.doc_id, r.licence, r.whole_text, r.n_lines) for r in scan_licences(docs).collect()}
    assert found == {
        (1, "MIT", True, 1), (2, "Apache-2.0", False, 1), (7, "MIT", False, 1), (8, "ISC", True, 0),
        (None, "CC-BY-NC-4.0", True, 1)}
    assert scan_licences(docs.limit(0)).count() == 0


def test_finds_whole_long_licences(spark):
    texts = dict(reversed(long_licences()))  # the whole text of each comes first in the list
    names = sorted(texts)
    assert {"Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0", "CC0-1.0"} <= set(names)
    rows = [(i, texts[name]) for i, name in enumerate(names)]
    rows += [(100 + i, texts[name].upper().replace("\n", "\r\n\r\n")) for i, name in enumerate(names)]
    rows += [(200, texts["Apache-2.0"].partition(END_OF_TERMS)[0]), (201, texts["GPL-3.0-only"].replace("freedom", "liberty"))]
    found = scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).filter("whole_text").collect()
    want = {(i + start, name) for start in (0, 100) for i, name in enumerate(names)} | {(200, "Apache-2.0")}
    assert {(r.doc_id, r.licence) for r in found} == want
