"""Tests for license notice detection. All documents and notices are synthetic."""

from __future__ import annotations

import re
import textwrap

import pytest

from areascore.llm import queries
from areascore.llm.license_model import load_builtin_notices, train_license_model
from areascore.llm.license_scan import find_license_paragraphs, scan_licenses
from tests.building import collect_as_dict
from tests.llm.samples import make_documents, make_unique_text, collect_sorted_tuples

HELD_OUT_SAMPLES = {
    "Our code is open source and released under the MIT License, so enjoy it.": "mit",
    "THIS PROJECT IS LICENSED UNDER THE APACHE LICENSE VERSION 2.0": "apache",
    "The library uses the BSD 3-Clause License.": "bsd",
    "It is free software under the GNU General Public License, version 2 or later.": "gpl",
    "The plug-in is distributed under the GNU Lesser General Public License.": "lgpl",
    "The server is licensed under the GNU Affero General Public License.": "agpl",
    "Photo by a reader, licensed under CC BY-SA 4.0.": "cc-by-sa",
    "All figures are licensed under CC BY-NC 4.0": "cc-by-nc",
    "The data set is licensed under CC BY 4.0.": "cc-by",
    "© 2031 Example Press. All Rights Reserved": "proprietary",
    "This work is licensed under the Frobnitz Community License, version 7.": "unknown",
    "Distributed under the terms of the Quux agreement.": "unknown",
    "Mit der Bahn fahren wir morgen nach Hause.": "none",
    "An Apache helicopter landed near the public library.": "none",
    "The table was reserved for all of them.": "none",
}


@pytest.fixture(scope="module")
def model(spark):
    return train_license_model(load_builtin_notices(spark))


def test_classifies_paraphrased_notices_by_family_or_as_unknown(spark, tmp_path):
    docs = make_documents(
        spark,
        [
            (i, f"{make_unique_text(i)}\n{notice}\n{make_unique_text(i + 100)}")
            for i, notice in enumerate(HELD_OUT_SAMPLES)
        ],
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    licenses = collect_as_dict(
        queries.license_scan(spark, str(tmp_path)), "doc_id", "license"
    )

    assert {
        notice: licenses[i] for i, notice in enumerate(HELD_OUT_SAMPLES)
    } == HELD_OUT_SAMPLES


def test_license_family_is_independent_of_line_wrapping(spark, model):
    notices = {
        "The server is licensed under the GNU Affero General Public License.": "agpl",
        "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License.": "lgpl",
        "This is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
        "All figures are licensed under CC BY-NC 4.0": "cc-by-nc",
    }
    cases = [
        (line_end.join(textwrap.wrap(notice, width)), [family])
        for notice, family in notices.items()
        for width in range(20, 80, 4)
        for line_end in ("\n", "\r\n * ")
    ]
    docs = make_documents(
        spark,
        [
            (i, f"{make_unique_text(i)}\n{text}\n{make_unique_text(i + 1)}")
            for i, (text, _) in enumerate(cases)
        ],
    )
    families = collect_as_dict(scan_licenses(docs, model), "doc_id", "families")

    assert {text: families[i] for i, (text, _) in enumerate(cases)} == dict(cases)


def test_notices_on_adjacent_lines_are_not_merged(spark, model):
    docs = make_documents(
        spark, [(1, "All rights reserved\nReleased under the MIT License")]
    )

    assert collect_sorted_tuples(
        find_license_paragraphs(docs, model), "paragraph_no", "family"
    ) == [(0, "proprietary"), (1, "mit")]


def test_prediction_below_template_similarity_threshold_is_unknown(spark, model):
    docs = make_documents(spark, [(1, "The library uses the BSD 3-Clause License.")])

    assert collect_sorted_tuples(
        find_license_paragraphs(docs, model, min_similarity=1), "predicted", "family"
    ) == [("bsd", "unknown")]


def test_handles_edge_case_rows_and_multiple_notices(spark, model):
    notice = "Released under the MIT License."
    rows = [
        (1, None),
        (2, ""),
        (3, f"{make_unique_text(1, 100_000)}\n\n{notice}\n{notice}"),
        (4, notice),
        (4, "Hello"),
    ]
    rows += [(None, f"All rights reserved.\n{notice}")] * 2
    actual = collect_sorted_tuples(
        scan_licenses(make_documents(spark, rows), model),
        "doc_id",
        "families",
        "paragraph_no",
    )

    assert actual[:5] == [
        (1, [], None),
        (2, [], None),
        (3, ["mit"], 2),
        (4, [], None),
        (4, ["mit"], 0),
    ]
    assert [row[:2] for row in actual[5:]] == [(None, ["mit", "proprietary"])] * 2
    assert scan_licenses(make_documents(spark, []), model).isEmpty()


def test_scan_plan_has_no_python_udfs_or_nested_loop_joins(spark, model, capsys):
    find_license_paragraphs(make_documents(spark, [(1, "text")]), model).explain()

    assert not re.search("Python|Pandas|Arrow|RDD|NestedLoop", capsys.readouterr().out)


@pytest.mark.parametrize("chosen", ["family = 'mit'", "false"])
def test_training_requires_unknown_class_examples(spark, chosen):
    with pytest.raises(ValueError, match="unknown"):
        train_license_model(load_builtin_notices(spark).where(chosen))
