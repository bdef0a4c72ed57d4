import random
import textwrap

import pyarrow as pa
import pytest

from tests.llm.support import (
    documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
)
from tests.support.tables import assert_same_rows, records
from waferlens.llm import licenses, queries
from waferlens.llm.license_templates import TEMPLATES
from waferlens.llm.licenses import scan_licenses


def collect_licenses(spark, texts):
    return [
        row.licenses
        for row in scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    ]


def test_identifies_every_template_in_embedded_comment(spark):
    cases = [
        (name, template)
        for name, variants in TEMPLATES.items()
        for template in variants
    ]
    comments = [
        textwrap.indent(textwrap.fill(template.upper(), 60), " * ")
        for _, template in cases
    ]
    results = collect_licenses(
        spark,
        [
            f"{generate_text(n, 300)}\n{comment}\n{generate_text(-n, 300)}"
            for n, comment in enumerate(comments)
        ],
    )
    assert [
        [(match.license, match.similarity) for match in matches] for matches in results
    ] == [[(name, 1.0)] for name, _ in cases]
    assert all(match.saved_bytes > 0 for matches in results for match in matches)


def test_reports_wording_differences_and_rejects_changed_meaning(spark):
    # Deliberately altered license statements.
    reworded, *rejected = collect_licenses(
        spark,
        [
            "This program is licensed under the GNU General Public License, version 3.",
            "This work is not licensed under the GNU General Public License, version 3.",
            "It is not released under the MIT License.",
            "Licensed under the Apache License, Version 1.1.",
            "Released under the Acme License.",
            "Her driving license was under the seat.",
        ],
    )
    assert [(match.license, match.differences) for match in reworded] == [
        ("GPL-3.0-only", ["work -> program"])
    ]
    assert rejected == [[]] * 5


def test_matches_on_full_license_name(spark):
    notice = TEMPLATES["GPL-2.0-or-later"][0].replace("program", "library")
    # The Acme license names are fictional.
    cases = {
        notice.replace("GNU General", "GNU Library General"): ["LGPL-2.0-or-later"],
        notice.replace("GNU General", "GNU Acme General"): [],
        "Released under the Acme MIT License.": [],
        "// SPDX-License-Identifier: MIT": ["MIT"],
        "// SPDX-License-Identifier: MIT-0": [],
        "# SPDX-License-Identifier: GPL-2.0+": ["GPL-2.0-or-later"],
        "# SPDX-License-Identifier: LGPL-2.1-only": ["LGPL-2.1-only"],
        "This is licensed under the Creative Commons Attribution-ShareAlike 3.0 Unported License": [
            "CC-BY-SA-3.0"
        ],
        "GNU LESSER GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007": [
            "LGPL-3.0-only"
        ],
        "Creative Commons Legal Code\n\nCC0 1.0 Universal": ["CC0-1.0"],
    }
    assert [
        [match.license for match in matches]
        for matches in collect_licenses(spark, list(cases))
    ] == list(cases.values())


def test_compression_prefilter_matches_exhaustive_alignment(spark, monkeypatch):
    templates = sorted(
        (name, template) for name in TEMPLATES for template in TEMPLATES[name]
    )
    rng = random.Random(0)
    texts = []
    for n in range(40):
        # Two license statements, with one word deliberately replaced.
        words = f"{rng.choice(templates)[1]} {generate_text(n, rng.choice([0, 20, 200]))} {rng.choice(templates)[1]}".split()
        words[rng.randrange(len(words))] = "changed"
        texts.append(f"{generate_text(-n, 30)} {' '.join(words)}")
    prefiltered_results = [
        [match.asDict() for match in matches]
        for matches in collect_licenses(spark, texts)
    ]
    monkeypatch.setattr(licenses, "_WINNERS", len(templates))
    assert (
        prefiltered_results
        == licenses._LicenseScanner(templates, 0.8)(pa.array(texts)).to_pylist()
    )
    assert sum(map(len, prefiltered_results)) > len(texts)


def test_ignores_negation_in_previous_sentence(spark):
    (matches,) = collect_licenses(spark, ["Believe it or not. All rights reserved."])
    assert [match.license for match in matches] == ["LicenseRef-All-Rights-Reserved"]


def test_finds_each_statement_in_long_text_once_with_offsets(spark):
    statements = [
        (name, TEMPLATES[name][variant_index].strip(".\n"))
        for name, variant_index in (("MIT", 0), ("BSD-3-Clause", 1))
    ]
    expected = [statements[n % 3 == 0] for n in range(30)]
    text = generate_text(0, 50_000, "fr") + "".join(
        f" {statement}. {generate_text(n, 9 * n)}"
        for n, (_, statement) in enumerate(expected)
    )
    (matches,) = collect_licenses(spark, [text])
    assert [
        (match.license, text[match.start : match.end]) for match in matches
    ] == expected


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    scanned_df = scan_licenses(odd_docs)
    assert [row.licenses for row in scanned_df.collect()] == [[]] * len(
        make_edge_case_rows()
    )
    assert (
        scanned_df.columns == odd_docs.columns
        and "Exchange" not in get_physical_plan(scanned_df)
    )
    assert scan_licenses(no_docs).collect() == []


def test_rejects_template_that_cannot_match_any_block(no_docs):
    with pytest.raises(ValueError, match="templates"):
        scan_licenses(no_docs, {"Mine": ["Do as you please."]})


def test_document_licenses_match_substring_search_on_sample_data(spark, sample_dir):
    expected = []
    for doc in records(sample_dir, "documents"):
        names = [
            name
            for name, variants in TEMPLATES.items()
            for template in variants
            for _ in range(doc.text.count(template))
        ]
        expected += [(doc.doc_id, name) for name in names or [None]]
    assert_same_rows(
        queries.document_licenses(spark, sample_dir).select("doc_id", "license"),
        expected,
    )
