"""Licence notices by digest: variants that must match, and texts that must not."""

from __future__ import annotations

import textwrap

from kiln.llm import licenses


def test_finds_variants_of_known_texts(spark):
    mit = next(text for name, text in licenses.KNOWN_TEXTS if len(text) > 500)
    rows = [
        (1, "Some words.\nlicenced under the APACHE Licence -- version 2.0\nMore words."),
        (2, "Copyright (c) 2019 Some One\n" + mit.replace("license", "licence").replace('"', "'")),
        (3, "Some words.\nReleased under the MIT License.\nReleased under the MIT License!\nLicensed under CC BY-NC 4.0."),
        (4, "He said it was released under the MIT License."),
        (5, None), (6, ""), (7, "\n\n"), (8, "Released under the MIT License."), (None, "Licensed under CC BY 4.0."),
    ]
    documents = spark.createDataFrame([(*r, "x") for r in rows], "doc_id BIGINT, text STRING, license STRING")
    got = {r[0]: tuple(r)[1:] for r in licenses.license_notices(documents).collect()}
    assert got == {
        1: (None, ["Apache-2.0"]), 2: ("MIT", ["MIT"]), 3: (None, ["CC-BY-NC-4.0", "MIT"]), 4: (None, []), 5: (None, []),
        6: (None, []), 7: (None, []), 8: ("MIT", ["MIT"]), None: ("CC-BY-4.0", ["CC-BY-4.0"]),
    }
    assert licenses.license_notices(documents.limit(0)).count() == 0


def test_finds_whole_licences_under_any_title(spark):
    texts = {name: text for name, text in licenses.KNOWN_TEXTS if len(text) > 500}
    mit, bsd = texts["MIT"].replace("MIT License\n", ""), texts["BSD-3-Clause"]
    rows = [
        ("MIT", mit), ("MIT", f"The MIT License (MIT)\n\nCopyright (c) 2020 Some One\n\n{mit}"), ("ISC", f"ISC License\n{texts['ISC']}"),
        ("BSD-2-Clause", f"BSD 2-Clause License\n{texts['BSD-2-Clause'].replace('1. ', '* ').replace('2. ', '* ')}"),
        ("BSD-3-Clause", f'The 3-Clause BSD License\n{bsd.replace("the copyright holder nor", "Some Company nor")}'),
        (None, f"{mit} And more."), (None, "The MIT License (MIT)"),
    ]
    documents = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id BIGINT, text STRING")
    got = {r.doc_id: r.whole_text for r in licenses.license_notices(documents).collect()}
    assert got == {i: name for i, (name, _) in enumerate(rows)}
    assert {"Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0"} <= {name for name, _ in licenses.KNOWN_DIGESTS}


def test_wrapping_makes_no_difference(spark):
    texts = {name: " ".join(text.split()) for name, text in licenses.KNOWN_TEXTS if len(text) > 500}
    notice = "Copyright (c) 2001, 2020 The Authors of Some Long Named Project. All rights reserved. "
    rows = [(name, "\n".join(textwrap.wrap(notice * k + text, width))) for name, text in texts.items() for k in (0, 2) for width in (40, 60, 100, 10**6)]
    documents = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id BIGINT, text STRING")
    got = {r.doc_id: r.whole_text for r in licenses.license_notices(documents).collect()}
    assert got == {i: name for i, (name, _) in enumerate(rows)}


def test_runs_without_python(spark, tables):
    plan = licenses.document_licenses(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
