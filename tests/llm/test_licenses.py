"""Tests for license detection on notices that are not in the model's training data."""

import re

from skytally.llm.license_model import train
from skytally.llm.license_templates import templates
from skytally.llm.licenses import classify_paragraphs, scan_licenses
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_corpus_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import records, collect_tuples

UNSEEN_LICENSE_TEXTS = {
    "Widgets is open source, and is licenced under the MIT licence.": "mit",
    "# Copyright 2031 Example Ltd\n# Licensed under the Apache\n# License, Version 2.0": "apache",
    "This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General"
    " Public\nLicense as published by the Free Software Foundation; either\nversion 2.1 of the License": "lgpl",
    "Frobnicator is distributed under the GNU General Public License, version 2.": "gpl",
    "The server code is released under the GNU Affero General Public License v3.": "agpl",
    "// SPDX-License-Identifier: BSD-3-Clause-Clear": "bsd",
    "Text is available under the Creative Commons Attribution-ShareAlike License; other terms may apply.": "cc-by-sa",
    "Photos by the author, licensed under CC BY-NC-ND 3.0 Germany.": "cc-by-nc",
    "This article is published under a CC BY 4.0 licence.": "cc-by",
    "© 2031 Example Press. ALL RIGHTS RESERVED": "proprietary",
    "She studied at MIT and has a license to practise law.": "unknown",
    "The general public may use the library; a license is available under the counter.": "unknown",
    "Apache attack helicopters were distributed under the terms of the treaty.": "unknown",
    "Released under the Example Community License.": "unknown",
    "He reserved all the rights and wrongs for a later chapter.": "unknown",
}


def collect_license_families(df):
    return [
        family for _, family in sorted(collect_tuples(df.select("doc_id", "family")))
    ]


def test_classifies_unseen_notices_without_false_positives(spark):
    texts = [
        f"{generate_text(text, 30)}.\n{text}\n\n{generate_text(0, 30)}"
        for text in UNSEEN_LICENSE_TEXTS
    ]
    assert (
        dict(
            zip(
                UNSEEN_LICENSE_TEXTS,
                collect_license_families(scan_licenses(make_corpus_df(spark, texts))),
            )
        )
        == UNSEEN_LICENSE_TEXTS
    )


def test_detects_every_template_embedded_in_a_paragraph(spark):
    expected, texts = zip(
        *((family, text) for family, texts in templates().items() for text in texts)
    )
    actual = collect_license_families(
        scan_licenses(
            make_corpus_df(
                spark,
                (
                    f"{generate_text(1, 50)} {text} {generate_text(2, 50)}"
                    for text in texts
                ),
            )
        )
    )
    assert dict(zip(texts, actual)) == dict(zip(texts, expected))


def test_predicted_family_requires_template_match(spark):
    documents_df = make_corpus_df(
        spark, ["Is the Apache License a good one, and is Apache software?"]
    )
    (paragraph,) = records(classify_paragraphs(documents_df))
    assert (
        paragraph["family"] == "apache"
        and paragraph["probability"] > 0.5 >= paragraph["similarity"]
    )
    assert collect_license_families(scan_licenses(documents_df)) == ["unknown"]


def test_handles_edge_case_texts_multiple_notices_and_duplicate_rows(spark):
    multi_license = "All rights reserved.\nReleased under the MIT License.\n\nReleased under the MIT License."
    texts = [
        *EDGE_CASE_TEXTS,
        f"{LONG_TEXT}\nLicense: GPLv3",
        multi_license,
        multi_license,
        multi_license,
    ]
    doc_ids = [*range(len(EDGE_CASE_TEXTS) + 1), 20, 20, None]
    documents_df = with_conflicting_columns(
        make_corpus_df(spark, texts, doc_id=doc_ids), "family", "paragraph", "gram"
    )
    actual = {row.pop("doc_id"): row for row in records(scan_licenses(documents_df))}
    assert [actual[doc_id]["family"] for doc_id in doc_ids[:-3]] == ["unknown"] * len(
        EDGE_CASE_TEXTS
    ) + ["gpl"]
    assert (actual[20]["family"], actual[20]["paragraph"], actual[20]["families"]) == (
        "mit",
        1,
        ["mit", "proprietary"],
    )
    assert actual[20] == actual[None] and actual[0]["families"] == []


def test_supports_model_with_custom_license_families(spark):
    model = train(
        {
            "house": ["Shared under the Example House Terms"],
            "guest": ["Lent under the Guest Rules"],
        },
        [],
    )
    documents_df = make_corpus_df(
        spark,
        [
            "This page is shared under the Example House Terms.",
            "Released under the MIT License.",
        ],
    )
    assert collect_license_families(scan_licenses(documents_df, model)) == [
        "house",
        "unknown",
    ]


def test_scan_plan_has_no_python_operators(spark, capsys):
    scan_licenses(make_corpus_df(spark, ["any text"])).explain()
    assert not re.search("Python|Pandas|Arrow|RDD", capsys.readouterr().out)


def test_empty_input(spark):
    assert scan_licenses(make_corpus_df(spark, [])).isEmpty()
