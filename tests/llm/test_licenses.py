import re

import pytest

from sparkbi.llm.license_templates import HARD_NEGATIVES, TEMPLATES
from sparkbi.llm.licenses import fit_license_model, scan_licenses
from sparkbi.llm.reports import license_report
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, random_text
from tests.support import get_final_plan, collect_sorted

# Synthetic license notices whose wording differs from every template.
HELD_OUT_EXAMPLES = {
    "This project is available under the MIT licence; see the file COPYING.": "MIT",
    "Code: Apache License 2.0": "Apache",
    "Photos may be shared under CC BY-SA 4.0 if you name us.": "CC-BY-SA",
    "Text under a Creative Commons Attribution-NonCommercial 4.0 licence": "CC-BY-NC",
    "The dataset is published as CC BY 4.0.": "CC-BY",
    "Covered by the GNU General Public License version 2 or later": "GPL",
    "It falls under the GNU Lesser General Public License, version 2.1.": "LGPL",
    "© 2031 Example Ltd. ALL RIGHTS RESERVED": "proprietary",
    f"{random_text('before', 300)} Released under the BSD 3-Clause License. {random_text('after', 300)}": "BSD",
    "My fishing license expires in version 4.0 of my life.": "unknown",
    "Wir fahren mit dem Rad.": "unknown",
    "The general gave a public speech.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_license_model(documents(spark, EDGE_CASE_ROWS))


def predict_license_families(spark, model, texts, **options):
    predictions = collect_sorted(
        scan_licenses(documents(spark, enumerate(texts)), model, **options),
        "doc_id",
        "license",
    )
    return {text: family for text, (_, family) in zip(texts, predictions, strict=True)}


def test_classifies_held_out_examples(spark, model):
    assert (
        predict_license_families(spark, model, HELD_OUT_EXAMPLES) == HELD_OUT_EXAMPLES
    )


def test_classifies_all_templates_and_hard_negatives(spark, model):
    expected = {
        text: family
        for family, texts in [*TEMPLATES.items(), ("unknown", HARD_NEGATIVES)]
        for text in texts
    }
    assert predict_license_families(spark, model, expected) == expected


def test_prediction_requires_template_match(spark, model):
    text = "Intro\nMIT License\n\nGNU Affero\nAll rights reserved."
    (row,) = scan_licenses(
        documents(spark, [(1, text)]), model, min_probability=0.2
    ).collect()
    assert [
        (finding.paragraph, finding.family, finding.overlap == 1)
        for finding in row.findings
    ] == [
        (1, "MIT", True),
        (3, "AGPL", False),
        (4, "proprietary", True),
    ]
    assert row.licenses == ["MIT", "proprietary"] and 0.9 < row.probability <= 1


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_texts_without_license_are_unknown(spark, rows):
    docs = documents(spark, rows)
    expected = sort_rows((doc_id, "unknown", None, [], []) for doc_id, _ in rows)
    assert collect_sorted(scan_licenses(docs, fit_license_model(docs))) == expected


def test_report_detects_corpus_licenses_without_python_udfs_or_shuffle(
    spark, corpus_dir, corpus
):
    markers = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "GNU General Public License",
        "MIT": "MIT License",
        "proprietary": "All rights reserved",
    }
    report = license_report(spark, corpus_dir)
    expected = {
        (doc_id, family)
        for doc_id, row in corpus.items()
        for family in markers
        if markers[family] in row["text"]
    }
    actual = {
        (row.doc_id, family) for row in report.collect() for family in row.licenses
    }
    assert len(expected) > 20 and len(expected ^ actual) <= len(expected) // 20
    assert not re.search("Python|Arrow|Pandas|Exchange", get_final_plan(report))
