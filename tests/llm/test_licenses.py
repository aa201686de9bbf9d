"""Tests for license detection. All repositories, files and copyright holders are synthetic."""

from __future__ import annotations

import math
import textwrap
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from panelmend.llm.license_templates import ALL_RIGHTS_RESERVED, NOTICES, TEMPLATES
from panelmend.llm.licenses import UNKNOWN_LICENSE, scan_licenses
from tests.llm.corpus import COLLIDING_COLUMN_NAMES, random_prose, count_rows

CODE = "def main():\n    return 1\n"


def make_files_df(spark, rows):
    files = spark.createDataFrame(
        rows, "repository string, path string, text string"
    ).repartition(3)
    return files.withColumns(
        {
            name: lit(name)
            for name in [*COLLIDING_COLUMN_NAMES, "license", "directory", "passage"]
        }
    )


def make_code_with_header(notice: str, marker: str) -> str:
    lines = [
        "Copyright (c) 2031 Example Widgets. All rights reserved.",
        "",
        *textwrap.wrap(notice, 70),
    ]
    return "".join(f"{marker} {line}\n" for line in lines) + CODE


def test_detects_common_license_notice_formats(spark):
    cases = [
        (make_code_with_header(notice, marker), name)
        for name, notice in NOTICES.items()
        for marker in ("#", " *", "//")
    ]
    cases += [
        ("// SPDX-License-Identifier: BSD-3-Clause", "BSD-3-Clause"),
        ("# SPDX-License-Identifier: MIT", "MIT"),
        ("Distributed under the MIT licence.", "MIT"),
        ("License: GPLv2", "GPL-2.0"),
        ("It is licensed under the GNU General Public License, version 3.", "GPL-3.0"),
        ("LICENSED UNDER THE GNU LESSER GENERAL PUBLIC LICENSE V2.1", "LGPL-2.1"),
        ("Licensed under CC BY 4.0", "CC-BY-4.0"),
        ("Licensed under CC BY-NC-SA 4.0", "CC-BY-NC-SA-4.0"),
        ("Licensed under CC BY 2.5", "CC-BY-2.5"),
        (
            "Text is available under the Creative Commons Attribution-ShareAlike License 3.0.",
            "CC-BY-SA-3.0",
        ),
        ("# SPDX-License-Identifier: EPL-1.0", "EPL-1.0"),
        ("Released under the Artistic License 2.0.", "Artistic-2.0"),
        (
            f"{random_prose(1, 90_000)}\nLicensed under the Apache License, Version 2.0.\n{random_prose(2, 9)}",
            "Apache-2.0",
        ),
        ("# a comment\n" * 50_000, None),
        (
            "The pilot had lost a license and asked MIT for permission to apply again.",
            None,
        ),
        (CODE, None),
        ("", None),
        (None, None),
    ]
    files = make_files_df(
        spark, [("r", f"{i}.py", text) for i, (text, _) in enumerate(cases)]
    )
    license_by_path = dict(count_rows(scan_licenses(files), "path", "license").keys())
    assert [license_by_path[f"{i}.py"] for i in range(len(cases))] == [
        name for _, name in cases
    ]


def test_files_inherit_from_nearest_ancestor_license_file(either_spark):
    mit = ("MIT", "inherited", "LICENSE")
    apache = ("Apache-2.0", "inherited", "lib/COPYING.txt")
    cases = [
        (
            "a",
            "LICENSE",
            f"MIT License\n\n(c) 2031 Someone\n\n{NOTICES['MIT']}",
            "MIT",
            "license_file",
            "LICENSE",
        ),
        *[("a", f"src/{i % 25}/{i}.py", CODE, *mit) for i in range(60)],
        *[("a", "src/same.py", None, *mit)] * 30,
        ("a", "library/license.py", CODE, *mit),
        ("a", "src/mine.py", "# All rights reserved.", *mit),
        (
            "a",
            "lib/COPYING.txt",
            NOTICES["Apache-2.0"],
            "Apache-2.0",
            "license_file",
            "lib/COPYING.txt",
        ),
        ("a", "./lib//deep\\er/x.py", CODE, *apache),
        ("a", "lib/own.py", "# License: GPLv3", "GPL-3.0", "header", "lib/own.py"),
        (
            "a",
            "odd/licence.md",
            "Ask us first.",
            UNKNOWN_LICENSE,
            "license_file",
            "odd/licence.md",
        ),
        ("a", "odd/x.py", CODE, UNKNOWN_LICENSE, "inherited", "odd/licence.md"),
        ("a", None, CODE, None, None, None),
        ("a", "", "MIT License", "MIT", "header", ""),
        ("b", "lib/x.py", CODE, None, None, None),
        ("b", "y.py", "All rights reserved.", ALL_RIGHTS_RESERVED, "header", "y.py"),
        ("c", "LICENSE-MIT", "MIT License", "MIT", "license_file", "LICENSE-MIT"),
        ("c", "LICENSE-ISC", "ISC License", "ISC", "license_file", "LICENSE-ISC"),
        ("c", "tie.py", CODE, "ISC", "inherited", "LICENSE-ISC"),
        (None, "LICENSE", None, UNKNOWN_LICENSE, "license_file", "LICENSE"),
        (None, "x.py", CODE, None, None, None),
    ]
    scanned = scan_licenses(make_files_df(either_spark, [case[:3] for case in cases]))
    actual = count_rows(
        scanned, "repository", "path", "license", "origin", "license_path"
    )
    assert actual == Counter(case[:2] + case[3:] for case in cases)


def test_identifies_full_license_by_title_and_exact_version(spark):
    body = f"{random_prose(1, 300)}\nSee the GNU General Public License\nor version 3 of GNU Affero General Public License"
    titles = {"Version 3, 29 June 2007": "GPL-3.0", "Version 2, June 1991": "GPL-2.0"}
    cases = {
        f"  GNU GENERAL PUBLIC LICENSE\n  {title}\n\n{body}": name
        for title, name in titles.items()
    }
    cases[f"GNU LIBRARY GENERAL PUBLIC LICENSE\nVersion 2, June 1991\n\n{body}"] = (
        "LGPL-2.0"
    )
    cases["Mozilla Public License Version 1.1"] = "MPL-1.1"
    cases["Mozilla Public License Version 1.0"] = UNKNOWN_LICENSE
    scanned = scan_licenses(
        make_files_df(spark, [(name, "COPYING", text) for text, name in cases.items()])
    )
    assert count_rows(scanned, "repository", "license") == Counter(
        (name, name) for name in cases.values()
    )


def test_similarity_is_cosine_of_tf_idf_vectors(spark):
    templates = [("Red", "red license"), ("Blue", "blue license")]
    row = scan_licenses(
        make_files_df(spark, [("r", "x", "red red license green")]), templates
    ).first()
    rare_idf = 1 + math.log(3 / 2)
    red_tf = 1 + math.log(2)
    red_weight = red_tf * rare_idf
    license_weight = 1.0
    bigram_weight = rare_idf
    green_weight = rare_idf
    dot_product = red_weight * rare_idf + license_weight + bigram_weight * rare_idf
    assert row.license == "Red"
    assert row.similarity == pytest.approx(
        dot_product
        / math.hypot(red_weight, license_weight, bigram_weight, green_weight)
        / math.hypot(rare_idf, 1, rare_idf),
        abs=1e-6,
    )


def test_detects_notices_containing_only_template_words(spark):
    cases = [
        ("Released under the GNU GPL v3.", "GPL-3.0"),
        ("Available under CC BY-SA 4.0", "CC-BY-SA-4.0"),
        ("Distributed under Apache-2.0", "Apache-2.0"),
        *[
            (" ".join(template.split()), name)
            for name, template in TEMPLATES
            if name != ALL_RIGHTS_RESERVED
        ],
    ]
    rows = [
        ("r", f"{i}.py", f"{notice}\n{CODE}") for i, (notice, _) in enumerate(cases)
    ]
    scanned = scan_licenses(
        make_files_df(spark, [("r", "LICENSE", "MIT License"), *rows])
    ).where("origin = 'header'")
    assert count_rows(scanned, "path", "license") == Counter(
        (row[1], name) for row, (_, name) in zip(rows, cases)
    )


def test_common_words_are_not_mistaken_for_license_names(spark):
    cases = {"Komm mit.": None, "Mit.": None, "import zlib": None, "This is new.": None}
    cases |= {
        "// MIT, Example": "MIT",
        "license: mit": "MIT",
        "Released under zlib.": "Zlib",
    }
    scanned = scan_licenses(make_files_df(spark, [(text, "x", text) for text in cases]))
    assert count_rows(scanned, "repository", "license") == Counter(cases.items())


def test_min_similarity_is_inclusive_for_custom_templates(spark):
    cosine = round((1 + math.log(3)) / math.hypot(1 + math.log(3), 1, 1, 1), 6)
    files = make_files_df(
        spark,
        [
            ("r", "at", "red red red one two three"),
            ("r", "under", "red red one two three"),
        ],
    )
    scanned = scan_licenses(files, [("Red", "red")], min_similarity=cosine)
    assert count_rows(scanned, "path", "license", "similarity") == Counter(
        [("at", "Red", cosine), ("under", None, None)]
    )


def test_detects_wrapped_notices_without_per_line_comment_markers(spark):
    wrapped_filler = textwrap.fill(random_prose(1, 900), 70)
    inline_filler = random_prose(2, 900)
    contexts = [
        ("/*\n", f"\n*/\n{CODE}"),
        ("<!--\n", "\n-->\n<p>Hello</p>"),
        ('"""', f'\n"""\n{CODE}'),
        ("{-\n", f"\n-}}\n{wrapped_filler}"),
        (f"{inline_filler} /* ", f" */ {inline_filler}"),
        (f"{wrapped_filler}\n\n", f"\n\n{wrapped_filler}"),
        (f"{wrapped_filler}\n", f"\n{wrapped_filler}"),
    ]
    cases = [
        (prefix + line_break.join(textwrap.wrap(notice, 60)) + suffix, name)
        for name, notice in NOTICES.items()
        for prefix, suffix in contexts
        for line_break in ("\n", "\r\n\r\n  ")
    ]
    scanned = scan_licenses(
        make_files_df(spark, [("r", str(i), text) for i, (text, _) in enumerate(cases)])
    )
    expected = Counter((str(i), name, 1.0) for i, (_, name) in enumerate(cases))
    assert count_rows(scanned, "path", "license", "similarity") == expected


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_files_df(spark, [])).collect() == []
