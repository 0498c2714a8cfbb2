"""Tests for the language model's exact unigram metrics and its improvement over the unigram baseline."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from fleetloom.llm.language_model import (
    MaxEntSettings,
    score_documents,
    train_language_model,
)
from tests.llm.support import (
    documents,
    in_order,
    lower_ascii,
    generate_edge_case_corpus,
    records,
    with_conflicting_columns,
    split_words,
)

END = " "


def tokenize(text):
    return [*split_words(lower_ascii(text)), END]


def generate_markov_text(rng, n_words):
    """Generate words from a Markov chain in which each word has two possible successors."""
    words = [rng.randrange(60)]
    while len(words) < n_words:
        words.append((7 * words[-1] + rng.randrange(2)) % 60)
    return [f"w{word}" for word in words]


@pytest.mark.parametrize("common_tokens", [50, 1 << 18])
def test_handles_edge_cases_and_conflicting_columns(spark, large_inputs, common_tokens):
    rows = generate_edge_case_corpus()
    training_rows = [row for row in rows[::2] if len(row[1] or "") < 5000]
    counts = Counter(token for _, text in training_rows for token in tokenize(text))
    settings = MaxEntSettings(common_tokens=common_tokens)
    model = train_language_model(
        with_conflicting_columns(documents(spark, training_rows)), settings
    )
    scored = score_documents(with_conflicting_columns(documents(spark, rows)), model)

    def compute_expected_metrics(doc_id, tokens):
        base_score = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in tokens
        )
        return doc_id, len(tokens), sum(token in counts for token in tokens), base_score

    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))
    results = records(scored, "doc_id", "n_tokens", "n_known", "base_score", "score")
    for actual, expected in zip(
        results,
        in_order(
            compute_expected_metrics(doc_id, tokenize(text)) for doc_id, text in rows
        ),
        strict=True,
    ):
        assert actual[:3] == expected[:3] and actual[3] == pytest.approx(
            expected[3], rel=1e-9
        )
        assert -math.inf < actual[4] < 0


def test_learns_word_order_and_probabilities_sum_to_one(spark):
    rng = random.Random(0)
    model = train_language_model(
        documents(
            spark, [(n, " ".join(generate_markov_text(rng, 400))) for n in range(900)]
        )
    )
    held_out_words = generate_markov_text(rng, 400)
    rows = [
        (1, " ".join(held_out_words)),
        (2, " ".join(rng.sample(held_out_words, 400))),
    ]
    scored = score_documents(documents(spark, rows), model)
    (_, base_score, ordered_score), (_, _, shuffled_score) = records(
        scored, "doc_id", "base_score", "score"
    )
    assert shuffled_score < base_score < 2 * ordered_score

    leaves = np.arange(len(model.softmax.classes.tokens) + 1)
    positions, _, targets, probabilities = model.softmax.predict(
        leaves, np.full((3, len(leaves)), 12345, np.uint64)
    )
    assert np.exp(
        np.bincount(positions, np.log(probabilities[np.arange(len(targets)), targets]))
    ).sum() == pytest.approx(1)


def test_empty_tables(spark):
    model = train_language_model(documents(spark, []))
    assert score_documents(documents(spark, []), model).count() == 0
    scored = score_documents(documents(spark, [(1, "all unknown")]), model)
    assert records(scored, "n_tokens", "n_known", "base_score", "score") == [
        (3, 0, 0.0, 0.0)
    ]
