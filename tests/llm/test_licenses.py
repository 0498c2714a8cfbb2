"""Tests for license scanning: base phrases against a brute-force search, and notices against hand-labeled cases."""

import random
import re

import pytest

from fleetloom.errors import ConfigError
from fleetloom.llm.license_templates import BASE_PHRASES, TEMPLATES, LicenseTemplate
from fleetloom.llm.licenses import scan_licenses
from tests.llm.support import (
    assert_same_rows,
    documents,
    lower_ascii,
    generate_edge_case_corpus,
    generate_text,
    records,
    with_conflicting_columns,
)


def compute_expected_base_metrics(doc_id, text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    phrases = [(phrase.split(), label) for phrase, label in BASE_PHRASES.items()]
    matches = [
        (start, label)
        for phrase, label in phrases
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_handles_edge_cases_and_conflicting_columns(spark, large_inputs):
    rng = random.Random(0)
    fragments = [
        "CC",
        "cc-",
        "by",
        "BY ",
        "General Public\n",
        "license",
        "all_rights ",
        "RESERVED",
    ]
    fragments += ["é", "😀", " ", ".", "\xa0"]
    rows = generate_edge_case_corpus() + [
        (2000 + n, "".join(rng.choices(fragments, k=rng.randrange(60))))
        for n in range(500)
    ]
    result = scan_licenses(with_conflicting_columns(documents(spark, rows)))
    metrics = records(
        result, "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"
    )
    assert_same_rows(metrics, [compute_expected_base_metrics(*row) for row in rows])
    assert not result.filter("labels != base_labels OR score != 0").count()


def test_each_embedded_template_matches_only_its_own_label(spark):
    rng = random.Random(1)
    rows = [
        (
            n,
            f"{generate_text(rng, 30)}\n{template.text.upper()}\n{generate_text(rng, 30)}",
        )
        for n, template in enumerate(TEMPLATES)
    ]
    for doc_id, notices, score in records(
        scan_licenses(documents(spark, rows)), "doc_id", "notices", "score"
    ):
        assert [notice["label"] for notice in notices] == [TEMPLATES[doc_id].label]
        assert score == 1 and notices[0]["first_word"] >= 30


def test_notice_match_requires_word_alignment_and_key_phrases(spark):
    filler = " so and so" * 10
    cases = {
        "Licensed to you all under the Apache License (Version 2.0)": ["apache-2.0"],
        "Licensed under the Apache License, Version 1.1": [],
        f"Licensed under {filler} the Apache License {filler} Version {filler} 2.0": [],
        "a license, released under the MIT dome": [],
        "Released under the MIT License. Licensed under CC BY-NC 4.0. All rights reserved.": [
            "cc-by",
            "cc-by-nc-4.0",
            "mit",
            "reserved",
        ],
    }
    result = scan_licenses(documents(spark, list(enumerate(cases))))
    assert records(result, "doc_id", "labels") == list(enumerate(cases.values()))


def test_rejects_key_phrase_missing_from_template(spark):
    with pytest.raises(ConfigError):
        scan_licenses(
            documents(spark, []), [LicenseTemplate("own", "free for all", ("no fee",))]
        )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).count() == 0
