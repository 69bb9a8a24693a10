"""License detection tests. All files, authors and notices are synthetic."""

import math
import re
import textwrap
from collections import Counter

import pytest

from fairrent.llm import licenses
from fairrent.llm.license_templates import LICENSE_NAMES, LICENSE_TEXTS, load_full_texts
from fairrent.runtime import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, prose
from tests.support import recorded_plans, records

TYPES = dict.fromkeys(["path", "text", "license", "notice", "a.b"], "string")


def make_source_with_header(text):
    lines = ["Copyright 2020 Ann Other. All rights reserved.", *text.splitlines()]
    return "".join(f"# {line}\n" for line in lines) + "import os\n"


REPO_FILES = [
    ("LICENSE", f"Copyright (c) 2021 Ann Other\n\n{LICENSE_TEXTS['MIT']}"),
    ("src/deep/down/main.py", "print('the pilot lost their license under way')"),
    ("./src//twice.py", None),
    ("./src//twice.py", None),
    ("vendor/COPYING.txt", LICENSE_TEXTS["GPL-2.0"]),
    ("vendor/lib/a.c", ""),
    ("vendor/lib/b.c", "// SPDX-License-Identifier: Apache-2.0\nint b;"),
    ("vendor2/c.c", "int c;"),
    ("closed/licence.md", "Ask our lawyers."),
    ("closed/inner/d.c", "Released under the Frobnicator License."),
    ("tied/LICENSE", LICENSE_TEXTS["ISC"]),
    ("tied/COPYING", LICENSE_TEXTS["ISC"]),
    ("tied/e.c", "int e;"),
    ("long.txt", f"{prose(1, 50_000)}\nLicenced under CC BY-SA 4.0"),
    (None, "int f;"),
    *((f"odd/{n}", text) for n, text in enumerate(EDGE_CASE_TEXTS)),
    *(
        (f"headers/{name}", make_source_with_header(text))
        for name, text in LICENSE_TEXTS.items()
    ),
    *(
        (f"lines/{name}", f"This page is available under {n[0]}")
        for name, n in LICENSE_NAMES.items()
    ),
]


def make_files_df(spark, files):
    return create_local_df(
        spark, [{"path": p, "text": t, "a.b": "x"} for p, t in files], TYPES
    )


def rewrap_text(text, width):
    paragraphs = re.split(r"\n\s*\n", text)
    wrapped = (
        textwrap.fill(" ".join(p.split()), width, break_long_words=False)
        for p in paragraphs
    )
    return "\n\n".join(wrapped) + "\n"


def find_misclassified_files(spark, files):
    """Return {path: license} where the detected license differs from the top directory's name."""
    rows = records(licenses.scan_licenses(make_files_df(spark, files)))
    assert len(rows) == len(files)
    return {
        r["path"]: r["license"] for r in rows if r["license"] != r["path"].split("/")[0]
    }


@pytest.fixture(scope="module")
def scanned(spark):
    rows = records(
        licenses.scan_licenses(make_files_df(spark, REPO_FILES), keep=list(TYPES))
    )
    assert Counter(row["path"] for row in rows) == Counter(
        path for path, _ in REPO_FILES
    )
    assert {row["a.b"] for row in rows} == {"x"}
    return {
        row["path"]: (row["license"], row["origin"], row["license_path"])
        for row in rows
    }


def test_files_inherit_from_nearest_license_file(scanned):
    for path in (
        "src/deep/down/main.py",
        "./src//twice.py",
        "vendor2/c.c",
        "odd/0",
        "odd/8",
    ):
        assert scanned[path] == ("MIT", "inherited", "LICENSE")
    assert scanned["vendor/lib/a.c"] == ("GPL-2.0", "inherited", "vendor/COPYING.txt")
    assert scanned["tied/e.c"] == ("ISC", "inherited", "tied/COPYING")
    assert scanned[None] == (None, "none", None)


def test_unrecognized_license_file_overrides_parent_license(scanned):
    assert scanned["closed/inner/d.c"] == (
        "NOASSERTION",
        "inherited",
        "closed/licence.md",
    )


def test_in_file_notice_takes_precedence_at_any_position(scanned):
    assert scanned["vendor/lib/b.c"] == ("Apache-2.0", "own", "vendor/lib/b.c")
    assert scanned["long.txt"] == ("CC-BY-SA-4.0", "own", "long.txt")


def test_distinguishes_related_licenses(scanned):
    assert [scanned[f"headers/{name}"][:2] for name in LICENSE_TEXTS] == [
        (name, "own") for name in LICENSE_TEXTS
    ]
    assert [scanned[f"lines/{name}"][:2] for name in LICENSE_NAMES] == [
        (name, "own") for name in LICENSE_NAMES
    ]


def test_detects_license_header_regardless_of_line_wrapping(spark):
    code = prose(2, 600)
    formatters = {
        "hashes": lambda text: make_source_with_header(text) + code,
        "slashes": lambda text: make_source_with_header(text)
        .replace("#", "//")
        .replace("\n", "\r\n")
        + code,
        "delimited": lambda text: f"{code}\n/*\n{text}*/\n{code}",
        "bare": lambda text: f"{code}\n{text}{code}",
    }
    files = [
        (f"{name}/{width}/{style}", formatter(rewrap_text(text, width)))
        for name, text in LICENSE_TEXTS.items()
        for width in (30, 50, 60, 66, 70, 80, 1000)
        for style, formatter in formatters.items()
    ]
    assert find_misclassified_files(spark, files) == {}


def test_detects_version_on_line_without_license_keyword(spark):
    header = (
        "This program is free software; you can redistribute it and/or\n"
        "modify it under the terms of the GNU General Public License\n"
        "as published by the Free Software Foundation; either version 2\n"
        "of the License, or (at your option) any later version.\n"
    )
    notice_prefix = "This work is licensed under the GNU General Public License,"
    files = [
        ("GPL-2.0/header.sh", make_source_with_header(header)),
        (
            "GPL-2.0/short.sh",
            make_source_with_header(
                LICENSE_TEXTS["GPL-2.0"].replace("version 2", "v2")
            ),
        ),
        ("GPL-3.0/page.txt", f"{prose(3)}\n{notice_prefix}\nversion 3.\n{prose(4)}"),
        ("GPL-3.0/block.py", f"# {notice_prefix}\n#\n# version 3\n{prose(5)}"),
        ("MIT/split_cue.py", "# Released\n# under the MIT\n# License.\n"),
        (
            "MIT/long_comment.py",
            "# ka lo\n" * 20_000 + "# Released under the MIT License.\n",
        ),
    ]
    assert find_misclassified_files(spark, files) == {}


def test_full_license_texts_are_detected_and_inherited(spark):
    texts = load_full_texts()
    assert {"GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "CC0-1.0"} <= set(texts)
    files = [
        ("GPL-3.0/quoting/COPYING", f"{texts['GPL-3.0']}\n{LICENSE_TEXTS['AGPL-3.0']}"),
        ("LGPL-3.0/joined/LICENSE", f"{texts['GPL-3.0']}\n{texts['LGPL-3.0']}"),
        ("MIT/wordy/LICENSE", f"{prose(6, 2_000)}\nReleased under the MIT License."),
    ]
    for name, text in texts.items():
        for width in (50, 66, 100):
            content = f"Copyright 2020 Ann Other\n\n{rewrap_text(text, width)}"
            files += [
                (f"{name}/{width}/COPYING", content),
                (f"{name}/{width}/src/a.c", "int a;"),
            ]
    assert find_misclassified_files(spark, files) == {}


def test_lgpl_takes_precedence_over_gpl_in_same_directory(spark):
    texts = load_full_texts()
    files = [
        ("COPYING", texts["GPL-3.0"]),
        ("COPYING.LESSER", texts["LGPL-3.0"]),
        ("a.c", ""),
    ]
    rows = records(licenses.scan_licenses(make_files_df(spark, files)))
    actual = {row["path"]: row["license"] for row in rows}
    assert actual == {
        "COPYING": "GPL-3.0",
        "COPYING.LESSER": "LGPL-3.0",
        "a.c": "LGPL-3.0",
    }


def test_similarity_matches_tf_idf_cosine(spark):
    templates = {"A": "use it use it freely", "B": "use nothing"}
    text = "freely use it today"

    def count_terms(passage):
        words = passage.split()
        return Counter([*words, *map(" ".join, zip(words, words[1:]))])

    def vectorize(passage):
        doc_freqs = Counter(
            term for template in templates.values() for term in count_terms(template)
        )
        idf = {term: 1 + math.log(3 / (1 + count)) for term, count in doc_freqs.items()}
        counts = count_terms(passage).items()
        weights = {
            t: (1 + math.log(n)) * idf.get(t, licenses.UNLISTED_IDF) for t, n in counts
        }
        return Counter(
            {t: weight / math.hypot(*weights.values()) for t, weight in weights.items()}
        )

    templates_df = create_local_df(
        spark, [{"license": k, "text": v} for k, v in templates.items()], TYPES
    )
    [row] = records(
        licenses.scan_licenses(
            make_files_df(spark, [("LICENSE", text)]), templates_df, 0.1
        )
    )
    cosine = sum(
        weight * vectorize(templates["A"])[term]
        for term, weight in vectorize(text).items()
    )
    assert (row["license"], row["similarity"]) == ("A", pytest.approx(cosine))


def test_scans_empty_input_without_python_udfs(spark):
    with recorded_plans(spark) as plans:
        assert licenses.scan_licenses(make_files_df(spark, [])).isEmpty()
    assert plans and not re.search("EvalPython|InPandas|InArrow", "".join(plans))
