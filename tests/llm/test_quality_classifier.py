"""Check classifier gradients against finite differences and evaluate the model on held-out documents."""

import random

import numpy as np
import pytest

from fleetloom.llm.passage_features import N_FEATURES
from fleetloom.llm.quality_classifier import (
    Attention,
    AttentionSettings,
    fit_weights,
    score_quality,
    train_quality_classifier,
)
from tests.llm.support import (
    documents,
    in_order,
    generate_edge_case_corpus,
    generate_text,
    records,
    with_conflicting_columns,
)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    features = rng.random((9, N_FEATURES))
    offsets = np.array([0, 1, 5, 9])
    targets = np.array([1.0, 0.0, 1.0])
    weights = fit_weights(features, offsets, targets, AttentionSettings(steps=20))

    def loss(name, delta):
        scores = Attention(
            weights | {name: weights[name] + delta}, features, offsets
        ).scores
        return -np.log(np.where(targets, scores, 1 - scores)).mean()

    for name, gradient in (
        Attention(weights, features, offsets).gradients(targets).items()
    ):
        delta = 1e-6 * rng.normal(size=gradient.shape)
        assert (gradient * delta).sum() == pytest.approx(
            (loss(name, delta) - loss(name, -delta)) / 2, rel=1e-4
        )


def test_learns_to_locate_bad_passage_from_document_labels(spark):
    rng = random.Random(0)
    rows = []
    bad_index_by_doc = {}
    for doc_id in range(500):
        passages = [generate_text(rng, 64) for _ in range(rng.randint(1, 12))]
        if doc_id % 3 == 0:
            bad_index_by_doc[doc_id] = index = rng.randrange(len(passages))
            # Inject a synthetic low-quality passage.
            passages[index] = rng.choice(
                [
                    passages[index].replace(" ", "$$ "),
                    " ".join([generate_text(rng, 1)] * 64),
                ]
            )
        rows.append((doc_id, " ".join(passages)))
    docs = documents(spark, rows)
    classifier = train_quality_classifier(
        docs, labels(spark, [(n, int(n not in bad_index_by_doc)) for n in range(300)])
    )
    held_out = records(
        score_quality(docs, classifier).filter("doc_id >= 300"),
        "doc_id",
        "score",
        "attention",
    )
    assert (
        np.mean(
            [
                (score < 0.7) == (doc_id in bad_index_by_doc)
                for doc_id, score, _ in held_out
            ]
        )
        >= 0.98
    )
    assert (
        np.mean(
            [
                np.argmax(attention) == bad_index_by_doc[n]
                for n, _, attention in held_out
                if n in bad_index_by_doc
            ]
        )
        >= 0.9
    )


def test_handles_edge_cases_and_conflicting_columns(spark):
    rows = generate_edge_case_corpus()
    docs = with_conflicting_columns(documents(spark, rows))
    edge_case_labels = [(n, n % 2) for n in range(80)] + [
        (1, 0),
        (1000, 1),
        (None, 1),
        (-5, None),
        (99999, 0),
    ]
    settings = AttentionSettings(max_passages=100, steps=50)
    classifier = train_quality_classifier(
        docs, labels(spark, edge_case_labels), settings
    )
    scored = records(score_quality(docs, classifier), "doc_id", "score", "attention")
    assert in_order((row[0],) for row in scored) == in_order((row[0],) for row in rows)
    assert all(
        0 <= score <= 1 and sum(attention) == pytest.approx(1, abs=1e-4)
        for _, score, attention in scored
    )
    assert max(len(attention) for *_, attention in scored) == 120_000 // 64


def test_handles_empty_inputs(spark):
    classifier = train_quality_classifier(documents(spark, []), labels(spark, []))
    assert score_quality(documents(spark, []), classifier).count() == 0
    assert (
        records(
            score_quality(documents(spark, [(1, "text"), (2, None)]), classifier),
            "score",
        )
        == [(0.5,)] * 2
    )
