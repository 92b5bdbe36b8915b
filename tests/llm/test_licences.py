"""Tests for licence detection. The notices quote public licence texts; the copyright holders are fictitious."""

from furlong.llm.licence_rules import RULES, SENTENCE_PATTERNS
from furlong.llm.licences import scan_licences
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
)

BSD = """/* Copyright (c) 2001 Nobody. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright
 *    notice in the documentation.
 {}
 * THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY WARRANTIES ARE DISCLAIMED. */"""
NON_ENDORSEMENT_CLAUSE = """* 3. Neither the name of Nobody may be used to endorse or promote products derived
 * from this software without specific prior written permission."""
GPL = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 2 of the License, or
# (at your option) any later version."""
MIT_PERMISSION = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software. "
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies. "

EXPECTED_LICENCES = {
    "kalo mita\nLicensed under the Apache License, Version 2.0.\nsu": (
        ["Apache-2.0"],
        "permissive",
    ),
    "RELEASED UNDER THE\nMIT LICENCE": (["MIT"], "permissive"),
    "Licensed under CC BY-NC 4.0.": (["CC-BY-NC-4.0"], "restricted"),
    "Available under a Creative Commons Attribution-ShareAlike 3.0 License": (
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    "This work is licensed under the GNU General Public License, version 3.": (
        ["GPL-3.0-only"],
        "copyleft",
    ),
    "Distributed under the terms of the LGPLv2.1 or later": (
        ["LGPL-2.1-or-later"],
        "copyleft",
    ),
    "// SPDX-License-Identifier: BSD-3-Clause": (["BSD-3-Clause"], "permissive"),
    "All rights reserved.": (["All-Rights-Reserved"], "restricted"),
    "This text is dedicated to the public domain.": (
        ["Public-Domain"],
        "public_domain",
    ),
    "Licensed under the Frobnitz Community License.": (["Unknown"], "unknown"),
    "Released under the MIT License. Parts are licensed under GPL v2.": (
        ["GPL-2.0-only", "MIT"],
        "copyleft",
    ),
    GPL: (["GPL-2.0-or-later"], "copyleft"),
    BSD.format("*"): (["BSD-2-Clause"], "permissive"),
    BSD.format(NON_ENDORSEMENT_CLAUSE): (["BSD-3-Clause"], "permissive"),
    BSD.format("* 3. Sale needs our permission."): (
        ["All-Rights-Reserved", "Unknown"],
        "restricted",
    ),
    MIT_PERMISSION + MIT_NOTICE: (["MIT"], "permissive"),
    MIT_NOTICE + MIT_PERMISSION: (["Unknown"], "unknown"),
    "This is not licensed under the MIT License.": ([], "none"),
    "They studied at MIT and got a driving licence.": ([], "none"),
    "kalo mita " * 50_000 + "Released under the MIT License": (["MIT"], "permissive"),
}


def test_classifies_notices_and_edge_case_rows(spark):
    rows = [
        (doc_id, text, None, None) for doc_id, text in enumerate(EXPECTED_LICENCES)
    ] + make_edge_case_rows()
    scanned = scan_licences(
        documents(spark, rows).withColumnRenamed("lang", "licences")
    ).collect()
    assert [(row.licences, row.licence_class) for row in scanned] == [
        EXPECTED_LICENCES.get(text, ([], "none")) for _, text, _, _ in rows
    ]
    sentences = {row.text: row.licence_sentences for row in scanned}
    assert (sentences[GPL], sentences[None], sentences[""]) == (
        ["GPL_2_GRANT", "OR_LATER"],
        [],
        [],
    )
    assert_extra_columns_preserved(scanned)


def test_rules_reference_only_defined_sentence_patterns():
    assert {
        name.rstrip("?") for rule in RULES for name in rule.sentences.split()
    } <= set(SENTENCE_PATTERNS)


def test_empty_input(spark):
    assert scan_licences(documents(spark, [])).collect() == []


def test_detects_licence_lists_bare_names_and_urls(spark):
    expected = {
        "SPDX-License-Identifier: MIT AND GPL-3.0-only": (
            ["GPL-3.0-only", "MIT"],
            "copyleft",
        ),
        "// SPDX-License-Identifier: (GPL-2.0-or-later OR Zlib)": (
            ["GPL-2.0-or-later", "Zlib"],
            "copyleft",
        ),
        "Dual licensed under the MIT and GPL licenses.": (["GPL", "MIT"], "copyleft"),
        "Licensed under either of Apache License, Version 2.0 or MIT license.": (
            ["Apache-2.0", "MIT"],
            "permissive",
        ),
        "Licensed under MIT, Apache-2.0, ISC or Unlicense.": (
            ["Apache-2.0", "ISC", "MIT", "Unlicense"],
            "permissive",
        ),
        "Licensed under the MIT license, which is compatible with the GPL.": (
            ["MIT"],
            "permissive",
        ),
        "This is not licensed under MIT or GPL.": ([], "none"),
        "A talk on licences, MIT and GPL among them.": ([], "none"),
        "Released under MIT.": (["MIT"], "permissive"),
        "The prisoner was released under guard.": ([], "none"),
        "Distributed under the Boost Software License, Version 1.0.": (
            ["BSL-1.0"],
            "permissive",
        ),
        "Made available under the terms of the Eclipse Public License v2.0": (
            ["EPL-2.0"],
            "copyleft",
        ),
        "SPDX-License-Identifier: 0BSD": (["0BSD"], "permissive"),
        "See https://creativecommons.org/licenses/by-nc/4.0/": (
            ["CC-BY-NC-4.0"],
            "restricted",
        ),
        "https://creativecommons.org/publicdomain/zero/1.0/": (
            ["CC0-1.0"],
            "public_domain",
        ),
    }
    scanned = scan_licences(
        spark.createDataFrame([(text,) for text in expected], "text string")
    ).collect()
    assert {row.text: (row.licences, row.licence_class) for row in scanned} == expected
