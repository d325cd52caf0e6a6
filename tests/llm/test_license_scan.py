import random

import pytest

from casemart.llm import queries
from casemart.llm.examples.licenses import labelled_paragraphs, license_templates
from casemart.llm.license_scan import scan_licenses, train_license_model
from casemart.llm.tables import read_corpus_table
from tests.llm import corpora
from tests.llm.corpora import collect_row_counts, documents, random_prose


@pytest.fixture(scope="module")
def model(spark):
    return train_license_model(labelled_paragraphs(spark), license_templates())


def test_classifies_paraphrased_notices_without_false_positives(spark, model):
    # The notices and copyright holders are synthetic.
    expected = {
        "This project is licensed under the MIT License - see LICENSE.md for details.": "MIT",
        "# Licensed under the Apache\n# License, Version 2.0 (the License)": "Apache",
        "// SPDX-License-Identifier: LGPL-2.1-or-later": "LGPL",
        "Our server is released under the GNU Affero General Public License.": "AGPL",
        "Photos: licensed under CC BY-SA 4.0, unless noted.": "CC-BY-SA",
        "Photos: licensed under CC BY 4.0, unless noted.": "CC-BY",
        "© 2031 Nobody Ltd. ALL RIGHTS RESERVED": "proprietary",
        "Released under the Frobnitz License.": "unknown",
        "He lost his driving license while teaching at MIT.": "unknown",
        "Human rights are for all, and seats are reserved.": "unknown",
    }
    scanned = scan_licenses(documents(spark, list(enumerate(expected))), model)
    assert dict(scanned.select("text", "license").collect()) == expected


def test_probabilities_are_calibrated_on_held_out_examples(spark, model):
    held_out = labelled_paragraphs(spark, seed=1)
    rows = scan_licenses(
        held_out.where("text != ''"), model, min_probability=0
    ).collect()
    assert sum(row.license == (row.family or "unknown") for row in rows) > 0.93 * len(
        rows
    )
    num_correct = sum(row.notices[0].family == row.family for row in rows)
    assert sum(row.notices[0].probability for row in rows) == pytest.approx(
        num_correct, rel=0.03
    )


def test_finds_notice_offsets_in_edge_case_documents(spark, model):
    filler = f"Ünïcode 😀 {random_prose(random.Random(0), 50_000)}.\r\n"
    text = f"{filler}All rights reserved.\n{filler}Released under the MIT License."
    rows = [*corpora.make_edge_case_documents(), (20, text), (20, text)]
    scanned = scan_licenses(
        corpora.with_conflicting_columns(documents(spark, rows)), model
    )
    assert collect_row_counts(scanned, "license") == {
        ("unknown",): len(rows) - 2,
        ("proprietary",): 2,
    }
    notices = scanned.where("doc_id = 20").first().notices
    assert [(n.family, text[n.start : n.end]) for n in notices] == [
        ("proprietary", "All rights reserved.\n"),
        ("MIT", "Released under the MIT License."),
    ]


def test_matches_keyword_search_on_sample_corpus(spark, sample_dir):
    family_by_keyword = {
        "MIT License": "MIT",
        "Apache License": "Apache",
        "General Public License": "GPL",
        "CC BY-NC": "CC-BY-NC",
        "All rights reserved": "proprietary",
    }
    docs = read_corpus_table(spark, sample_dir, "documents")
    rows = queries.document_licenses(spark, sample_dir).join(docs, "doc_id").collect()
    matches = [
        {family for keyword, family in family_by_keyword.items() if keyword in row.text}
        for row in rows
    ]
    assert sum(map(bool, matches)) > 20
    assert [
        r.doc_id
        for r, families in zip(rows, matches)
        if r.license not in (families or {"unknown"})
    ] == []


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert scan_licenses(documents(spark, []), model).count() == 0
    untrained = train_license_model(
        labelled_paragraphs(spark, per_family=0), license_templates()
    )
    docs = documents(spark, [(1, "Licensed under Apache-2.0."), (2, None)])
    assert collect_row_counts(scan_licenses(docs, untrained), "license") == {
        ("unknown",): 2
    }
