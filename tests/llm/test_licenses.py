"""Tests for license detection and inheritance. All repositories and owners are fictional."""

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import CONFLICTING_COLUMNS, generate_text
from wearcast.llm.license_templates import TEMPLATES
from wearcast.llm.licenses import scan_licenses
from wearcast.session import create_small_dataframe

SCHEMA = "doc_id long, repo string, path string, text string"
MIT = f"Copyright (c) 2021 Quux Works\n\n{TEMPLATES['MIT'][1]}"
APACHE_HEADER = """# Copyright 2020 Quux Works. All rights reserved.
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.

print("hello")
"""
BSD_PARAGRAPHS = [
    "Copyright (c) 2011, Quux Works\nAll rights reserved.",
    "Redistribution and use in source and binary forms, with or without\n"
    "modification, are permitted provided that the following conditions are\nmet:",
    "* Redistributions of source code must retain the above copyright\n"
    "notice, this list of conditions and the following disclaimer.",
    "* Redistributions in binary form must reproduce the above\n"
    "copyright notice, this list of conditions and the following disclaimer\n"
    "in the documentation and/or other materials provided with the\ndistribution.",
    "* Neither the name of Quux Works nor the names of its\n"
    "contributors may be used to endorse or promote products derived from\n"
    "this software without specific prior written permission.",
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS\n"
    '"AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT\n'
    "LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR\nA PARTICULAR PURPOSE ARE DISCLAIMED.",
]

# Input (repo, path, text) followed by expected (license, origin, license_path).
CASES = [
    ("a", "LICENSE", MIT, "MIT", "license_file", "LICENSE"),
    ("a", "src/deep/main.py", "print(1)", "MIT", "inherited", "LICENSE"),
    ("a", "src/deep/main.py", "print(1)", "MIT", "inherited", "LICENSE"),
    ("a", "src/own.py", APACHE_HEADER, "Apache-2.0", "header", "src/own.py"),
    (
        "a",
        "src/tag.c",
        "// SPDX-License-Identifier: GPL-2.0-only\nint x;",
        "GPL-2.0",
        "header",
        "src/tag.c",
    ),
    (
        "a",
        "src/license.py",
        "def renew_driving_license(): pass",
        "MIT",
        "inherited",
        "LICENSE",
    ),
    (
        "a",
        "lib/COPYING.txt",
        TEMPLATES["BSD-3-Clause"][1],
        "BSD-3-Clause",
        "license_file",
        "lib/COPYING.txt",
    ),
    ("a", "./lib//x/y.c", None, "BSD-3-Clause", "inherited", "lib/COPYING.txt"),
    ("a", "library/y.c", "", "MIT", "inherited", "LICENSE"),
    (
        "a",
        "closed/LICENSE.md",
        "Ask our lawyers first.",
        "NOASSERTION",
        "license_file",
        "closed/LICENSE.md",
    ),
    ("a", "closed/z.c", "int z;", "NOASSERTION", "inherited", "closed/LICENSE.md"),
    ("a", None, "no path", None, "none", None),
    ("b", "src/main.py", "print(1)", None, "none", None),
    (
        "b",
        "essay.txt",
        f"{generate_text(1, 30_000)}\nLicensed under CC BY-NC 4.0.",
        "CC-BY-NC-4.0",
        "header",
        "essay.txt",
    ),
    (
        "b",
        "story.txt",
        f"{generate_text(2, 90).replace('.', '')} permission.\nMIT License",
        "MIT",
        "header",
        "story.txt",
    ),
    ("c", "LICENSE-MIT", TEMPLATES["MIT"][0], "MIT", "license_file", "LICENSE-MIT"),
    ("c", "LICENSE-ISC", TEMPLATES["ISC"][0], "ISC", "license_file", "LICENSE-ISC"),
    ("c", "tie.py", "pass", "ISC", "inherited", "LICENSE-ISC"),
    (None, "LICENSE", MIT, "MIT", "license_file", "LICENSE"),
    (None, "orphan.py", "pass", None, "none", None),
]
TEMPLATE_CASES = [(name, text) for name, texts in TEMPLATES.items() for text in texts]


@pytest.fixture(scope="module")
def scanned(spark):
    rows = [(doc_id, *case[:3]) for doc_id, case in enumerate(CASES)]
    rows += [(None, name, "LICENSE", text) for name, text in TEMPLATE_CASES]
    return scan_licenses(
        create_small_dataframe(spark, rows, SCHEMA).withColumns(
            {name: lit("mine") for name in CONFLICTING_COLUMNS}
        )
    )


def test_declared_license_takes_precedence_over_nearest_license_file(scanned):
    actual = sorted(scanned.filter("doc_id IS NOT NULL").collect())
    assert [(row.license, row.origin, row.license_path) for row in actual] == [
        case[3:] for case in CASES
    ]


def test_every_template_matches_itself_exactly(scanned):
    actual = scanned.filter("doc_id IS NULL").collect()
    assert sorted((row.repo, row.license, row.similarity) for row in actual) == sorted(
        (n, n, 1.0) for n, _ in TEMPLATE_CASES
    )


def test_hard_wrapped_headers_are_matched_in_full(spark):
    def make_source_files(paragraphs):
        spaced_header = "\n\n".join(paragraphs)
        compact_header = "\n".join(paragraphs)
        code = generate_text("code", 3000)
        return [
            f'"""\n{spaced_header}\n"""\n\n{code}\n\ncheck_permission()',
            "# "
            + "\n\n\n\n".join(paragraphs).replace("\n", "\r\n# ")
            + f"\r\n\r\n{code}",
            f"{code}\n\n{compact_header}\n\n{code}",
            f"{code}\n{spaced_header}\n{code}",
        ]

    headers = {
        "BSD-3-Clause": BSD_PARAGRAPHS,
        "BSD-2-Clause": [p for p in BSD_PARAGRAPHS if "endorse" not in p],
    }
    rows = [
        (n, name, "join.py", text)
        for name, header in headers.items()
        for n, text in enumerate(make_source_files(header))
    ]
    actual = (
        scan_licenses(create_small_dataframe(spark, rows, SCHEMA))
        .select("doc_id", "repo", "license", "origin")
        .collect()
    )
    assert sorted(map(tuple, actual)) == sorted(
        (n, name, name, "header") for n, name, *_ in rows
    )


def test_falls_back_to_license_after_long_preamble(spark):
    preamble = "\n\n".join(f"Copyright {generate_text(n, 60)}" for n in range(30))
    title = "Mozilla Public License Version 2.0\n===="
    bundled_license = TEMPLATES["MIT"][0]
    cases = [
        ([preamble, title], "MPL-2.0"),
        ([preamble, title, bundled_license], "MPL-2.0"),
        (["All rights reserved.", preamble, title], "MPL-2.0"),
        ([preamble, "Terms", *BSD_PARAGRAPHS], "BSD-3-Clause"),
        (
            ["Apache License\nVersion 2.0, January 2004", preamble, bundled_license],
            "Apache-2.0",
        ),
        (
            [
                preamble,
                "Some icons are licensed under the MIT License by their makers.",
            ],
            "NOASSERTION",
        ),
        ([preamble, "All rights reserved."], "NOASSERTION"),
    ]
    texts = [
        "\n\n".join([*paragraphs, generate_text("terms", 8000)])
        for paragraphs, _ in cases
    ]
    rows = [
        (n, str(n), *file)
        for n, text in enumerate(texts)
        for file in [("LICENSE", text), ("main.py", "pass")]
    ]
    actual = sorted(
        scan_licenses(create_small_dataframe(spark, rows, SCHEMA)).collect()
    )
    assert [row.license for row in actual] == [
        name for _, name in cases for _ in range(2)
    ]


def test_query_plan_has_no_python_udfs(scanned, capsys):
    scanned.explain()
    assert "Python" not in capsys.readouterr().out


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(create_small_dataframe(spark, [], SCHEMA)).collect() == []
