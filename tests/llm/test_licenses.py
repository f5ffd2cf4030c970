"""Tests that licenses are detected from their text and inherited from the nearest enclosing directory."""

import math
import re
import textwrap
from collections import Counter

import pytest

from clickloom.llm import licenses
from clickloom.llm.license_texts import TEMPLATES, LICENSE_TEXTS
from tests.llm.corpus import assert_native_plan, collect_by_id, with_conflicting_columns
from tests.support import to_multiset, create_df

FILE_SCHEMA = "path string, text string"
PASSAGE_SCHEMA = "passage int, text string"


def make_source_with_header(license_text):
    """Return a synthetic source file with the license text in its header comment."""
    lines = [
        "Copyright 2001 Nobody.",
        "All rights reserved.",
        *license_text.splitlines(),
    ]
    return "".join(f"# {line.strip()}\n" for line in lines) + "\nprint('hello')\n"


def test_files_use_own_license_or_inherit_nearest(spark, either_plan):
    # Each case is (path, text, expected license, path of the file that declares it).
    cases = [
        (
            "app/LICENSE",
            f"MIT License\n\nCopyright 2001 Nobody\n\n{LICENSE_TEXTS['MIT']}",
            "MIT",
            "app/LICENSE",
        ),
        ("app/main.py", "print('hello')", "MIT", "app/LICENSE"),
        ("app/main.py", "print('hello')", "MIT", "app/LICENSE"),
        (
            "app/license.py",
            "# Checks the user's driving licence.",
            "MIT",
            "app/LICENSE",
        ),
        ("app/a/b/c/null.py", None, "MIT", "app/LICENSE"),
        (
            "app/a/own.py",
            make_source_with_header(LICENSE_TEXTS["BSD-3-Clause"]),
            "BSD-3-Clause",
            "app/a/own.py",
        ),
        ("app/a/empty.py", "", "MIT", "app/LICENSE"),
        (
            "app/lib/COPYING.txt",
            LICENSE_TEXTS["GPL-2.0"],
            "GPL-2.0",
            "app/lib/COPYING.txt",
        ),
        ("app/lib/deep/x.c", "int x;", "GPL-2.0", "app/lib/COPYING.txt"),
        ("app/library/x.c", "int x;", "MIT", "app/LICENSE"),
        (
            "app/closed/LICENSE",
            "Ask our lawyers first.",
            "NOASSERTION",
            "app/closed/LICENSE",
        ),
        ("app/closed/x.c", "int x;", "NOASSERTION", "app/closed/LICENSE"),
        ("application/x.c", "int x;", None, None),
        (
            "long.txt",
            "word\n" * 50_000 + "Licensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "long.txt",
        ),
        (
            "tagged.c",
            "// SPDX-License-Identifier: LGPL-2.1\nint x;",
            "LGPL-2.1",
            "tagged.c",
        ),
        (None, LICENSE_TEXTS["MIT"], None, None),
    ]
    files = with_conflicting_columns(
        create_df(spark, FILE_SCHEMA, [row[:2] for row in cases]),
        "License",
        "match",
        "directory",
    )
    detected_df = licenses.detect_licenses(files)
    expected = [
        (path, name, license_path, license_path and license_path != path, "mine")
        for path, _, name, license_path in cases
    ]
    assert to_multiset(
        detected_df, "path", "license", "license_path", "inherited", "match"
    ) == to_multiset(expected)
    assert_native_plan(detected_df)


def assert_licences(spark, cases):
    """Assert that each (path, text, expected license) case is detected correctly."""
    rows_by_path = collect_by_id(
        licenses.detect_licenses(
            create_df(spark, FILE_SCHEMA, [row[:2] for row in cases])
        ).select("path", "license")
    )
    mismatches = {
        path: rows_by_path[path].license
        for path, _, name in cases
        if rows_by_path[path].license != name
    }
    assert not mismatches, f"{len(mismatches)} of {len(cases)} are wrong: {mismatches}"


def test_matches_full_header_in_any_comment_style(spark):
    # Synthetic source files, as (text before the header, line prefix, text after the header).
    layouts = {
        "plain.c": ("/*\n", "  ", "\n*/\nint x;"),
        "late.c": ("int x;\n" * 500 + "/*\n", " * ", "\n */"),
        "double.py": ('"""', "", '\n"""\nimport os'),
        "single.py": ("import os\n" + "'" * 3, "", "'" * 3),
        "documented.py": (
            '"""' + "".join(f"Step {n}. " for n in range(500)) + "\n\n",
            "",
            '\n"""',
        ),
        "starred.php": ("<?php\n/**\n", " * ", "\n */\necho 1;"),
        "slashed.php": ("<?php\n", "// ", "\necho 1;"),
        "page.html": ("<!DOCTYPE html>\n<!--\n", "", "\n-->\n<p>"),
        "NOTICE": ("About this package\n\n", "", "\n\nThanks."),
    }
    cases = []
    for name in ("GPL-3.0", "MIT", "BSD-3-Clause", "BSD-2-Clause", "ISC"):
        clauses = (
            textwrap.fill(" ".join(clause.split()))
            for clause in re.split(r"(?<=\.)\s+", LICENSE_TEXTS[name])
        )
        header = "\n\n".join(["Copyright 2001 Nobody\nAll rights reserved.", *clauses])
        for filename, (before, line_prefix, after) in layouts.items():
            cases.append(
                (
                    f"{name}/{filename}",
                    before + textwrap.indent(header, line_prefix, bool) + after,
                    name,
                )
            )
    assert_licences(spark, cases)


def test_detects_inline_and_multiline_notices(spark):
    # Synthetic test files.
    filler = "This small tool sorts your holiday pictures by date, place and weather, and then prints an album."
    copyright_line = "// Copyright 2001 Nobody and Friends of the Picture Album Club. All rights reserved.\n"
    cases = [
        ("inline.md", f"{filler} Released under the MIT License. {filler}", "MIT"),
        (
            "wrapped.md",
            f"{filler} Licensed under the Apache\nLicense, Version\n2.0. {filler}",
            "Apache-2.0",
        ),
        (
            "abbreviated.md",
            f"{filler} Licensed under the Mozilla Public License, v. 2.0. {filler}",
            "MPL-2.0",
        ),
        (
            "glob.sh",
            "ls pictures/* x\n" * 20_000
            + make_source_with_header(LICENSE_TEXTS["ISC"]),
            "ISC",
        ),
        ("chatty.py", "x = 1\n" + "# licence plates\n" * 20_000 + "#\n" * 20_000, None),
        ("app/LICENSE", LICENSE_TEXTS["MIT"], "MIT"),
        (
            "app/open.go",
            f"{copyright_line}// See the LICENSE file for the terms.\npackage app",
            "MIT",
        ),
        (
            "app/closed.go",
            f"{copyright_line}package app",
            "LicenseRef-All-Rights-Reserved",
        ),
    ]
    assert_licences(spark, cases)


def test_root_license_applies_to_all_files_and_ties_break_by_name(spark):
    files = create_df(
        spark, FILE_SCHEMA, [("LICENSE", "same words"), ("x", ""), ("a/b/x", "")]
    )
    assert to_multiset(
        licenses.detect_licenses(files, [("B", "same words"), ("A", "same words")]),
        "license",
    ) == {("A",): 3}


def test_each_template_matches_its_own_license(spark):
    passages = create_df(
        spark, PASSAGE_SCHEMA, [(i, text) for i, (_, text) in enumerate(TEMPLATES)]
    )
    matches = collect_by_id(licenses.match_templates(passages, TEMPLATES, 0.6))
    assert [matches[i].match.license for i in range(len(TEMPLATES))] == [
        name for name, _ in TEMPLATES
    ]


def test_similarity_equals_tf_idf_cosine(spark):
    templates = [("A", "free to use, free to share"), ("B", "not free at all")]
    text = "Free to use and free to sell"

    def count_terms(text):
        words = re.findall("[a-z]+", text.lower())
        return Counter([*words, *zip(words, words[1:])])

    def compute_tf_idf(text):
        doc_freq = Counter(
            term for _, template in templates for term in count_terms(template)
        )
        weights = {
            t: (1 + math.log(n)) * (1 + math.log(3 / (1 + max(doc_freq[t], 1))))
            for t, n in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    match = (
        licenses.match_templates(
            create_df(spark, PASSAGE_SCHEMA, [(0, text)]), templates, 0.1
        )
        .first()
        .match
    )
    cosine = sum(
        weight * compute_tf_idf(text).get(term, 0)
        for term, weight in compute_tf_idf(templates[0][1]).items()
    )
    assert (match.license, match.similarity) == ("A", pytest.approx(cosine))


def test_empty_input_returns_no_licenses(spark):
    assert licenses.detect_licenses(create_df(spark, FILE_SCHEMA, [])).collect() == []
