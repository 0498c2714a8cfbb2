"""Test count-based rules against brute force, and the likelihood ratio on low-quality text that passes them."""

import random
import re
from collections import Counter

from fleetloom.llm.quality_rules import apply_quality_rules, fit_likelihood_ratios
from tests.llm.support import (
    assert_same_rows,
    documents,
    generate_edge_case_corpus,
    generate_text,
    records,
    with_conflicting_columns,
    split_words,
)
from tests.support import get_physical_plan

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "kept",
)


def compute_expected_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
        not failed,
    )


def run_quality_rules(spark, rows, trusted_ids):
    docs = with_conflicting_columns(documents(spark, rows))
    return apply_quality_rules(
        docs,
        fit_likelihood_ratios(docs, documents(spark, [(n, None) for n in trusted_ids])),
    )


def test_handles_edge_cases_and_conflicting_columns_without_trusted_text(spark):
    rng = random.Random(0)
    distinct_words = " ".join(map(str, range(25)))
    fragments = ["a", "b", "😀", " ", " ", "\n", "\r", "#", "<", "\xa0", "\x85"]
    rows = generate_edge_case_corpus() + [
        (2000 + n, "".join(rng.choices(fragments, k=rng.randrange(300))))
        for n in range(300)
    ]
    rows += [
        (3000, "x " * 25 + distinct_words),
        (3001, "x " * 26 + distinct_words),
        (3002, "x x x"),
        (3003, "x x x x"),
    ]
    assert_same_rows(
        records(run_quality_rules(spark, rows, [None, 99999]), *METRIC_COLUMNS),
        [compute_expected_metrics(*row) for row in rows],
    )


def test_rejects_out_of_distribution_text_and_keeps_unlabelled_prose(spark):
    rng = random.Random(1)
    rows = [(n, generate_text(rng, 120)) for n in range(200)]
    # Synthetic low-quality text: prose with symbols between words.
    rows += [
        (
            200 + n,
            generate_text(rng, 120).replace(" ", rng.choice(["| ", "!! ", "### "])),
        )
        for n in range(30)
    ]
    result_df = run_quality_rules(spark, rows, [*range(60), 0, 0])
    assert not result_df.where("base_failed").count()
    assert {doc_id for (doc_id,) in records(result_df.where("kept"), "doc_id")} == set(
        range(200)
    )


def test_plan_has_no_python_udf_or_shuffle_and_splits_words_once(spark, tmp_path):
    documents(spark, [(1, "some text")]).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    plan = get_physical_plan(
        apply_quality_rules(docs, fit_likelihood_ratios(docs, docs)).where("kept")
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
    assert plan.count("regexp_extract_all") == 3


def test_empty_input_returns_no_rows(spark):
    assert run_quality_rules(spark, [], []).count() == 0
