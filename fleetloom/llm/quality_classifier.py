"""Train a document quality classifier from document-level labels, using attention pooling over passages.

Each document is a bag of passages. One hidden layer encodes each passage, gated attention weights the encodings,
and their weighted sum is scored (Ilse, Tomczak and Welling, "Attention-based deep multiple instance learning").
Passages have no individual labels, but a single low-quality passage can still determine a long document's score.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetloom.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from fleetloom.llm.batches import Columns, map_batches, rebatch_by_size
from fleetloom.llm.documents import id_and_text
from fleetloom.llm.passage_features import N_FEATURES, passage_features
from fleetloom.llm.workspace import Workspace

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class AttentionSettings:
    """Network architecture and training hyperparameters.

    Attributes:
        max_documents: Maximum number of labelled documents to train on, sampled by the hash of their id.
        max_passages: Maximum total number of passages taken from that sample, in whole documents. This limits
            the training data collected to the driver.
    """

    passage_words: int = 64
    hidden_units: int = 16
    attention_units: int = 8
    max_documents: int = 20_000
    max_passages: int = 100_000
    steps: int = 1000
    documents_per_step: int = 128
    learning_rate: float = 0.01
    weight_decay: float = 1e-4


@dataclass(frozen=True)
class QualityClassifier:
    passage_words: int
    weights: Weights


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    settings: AttentionSettings = AttentionSettings(),
) -> QualityClassifier:
    """Train the classifier on ``labels``, a table of ``doc_id`` and ``label`` (0 or 1), using only text features.

    Null labels and null or unknown ids are ignored, duplicate rows count once, and multiple labels for one id are
    averaged. If there are no labelled documents, the model scores every document 0.5.
    """
    sort_keys = F.xxhash64("doc_id"), "doc_id"
    labels = (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    sampled_labels = F.broadcast(
        labels.orderBy(*sort_keys).limit(settings.max_documents)
    )
    labelled_docs = docs.select(*id_and_text()).join(sampled_labels, "doc_id")
    labelled_docs = labelled_docs.groupBy("doc_id", "label").agg(
        F.max("text").alias("text")
    )
    schema = "doc_id long, label double, n_passages long, features array<float>"
    with Workspace(docs.sparkSession, "passages") as workspace:
        bags = workspace.store(
            map_batches(
                labelled_docs, partial(_encode_bags, settings.passage_words), schema
            )
        )
        running_totals = bags.select(
            "doc_id",
            F.sum("n_passages").over(Window.orderBy(*sort_keys)).alias("total"),
        )
        train_bags = bags.join(
            F.broadcast(running_totals.filter(F.col("total") <= settings.max_passages)),
            "doc_id",
        )
        bags = train_bags.toArrow().sort_by("total")
    features = (
        bags["features"].combine_chunks().flatten().to_numpy().reshape(-1, N_FEATURES)
    )
    offsets = lengths_to_offsets(bags["n_passages"].to_numpy())
    return QualityClassifier(
        settings.passage_words,
        fit_weights(features, offsets, bags["label"].to_numpy(), settings),
    )


def score_quality(docs: DataFrame, classifier: QualityClassifier) -> DataFrame:
    """Return ``doc_id``, ``score`` (the probability of label 1) and per-passage ``attention``, without a shuffle.

    Every passage of every text is encoded. A null or empty text is treated as one empty passage. Duplicate rows
    and rows with null ids are scored normally, and other columns are ignored.
    """
    score_fn = partial(
        _score_bags, docs.sparkSession.sparkContext.broadcast(classifier)
    )
    return map_batches(
        docs.select(*id_and_text()),
        score_fn,
        "doc_id long, score double, attention array<float>",
    )


class Attention:
    """A forward pass over a batch of bags that caches the activations needed for backpropagation."""

    def __init__(self, weights: Weights, features: np.ndarray, offsets: np.ndarray):
        self._weights = weights
        self._features = features
        self._bag = parent_indices(offsets)
        bag_starts = offsets[:-1]
        self._encoded = np.tanh(features @ weights["encoder"] + weights["encoder_bias"])
        self._content = np.tanh(self._encoded @ weights["content"])
        self._gate = _sigmoid(self._encoded @ weights["gate"])
        attention_logits = (self._content * self._gate) @ weights["attention"]
        exp_logits = np.exp(
            attention_logits
            - np.maximum.reduceat(attention_logits, bag_starts)[self._bag]
        )
        self.shares = exp_logits / np.add.reduceat(exp_logits, bag_starts)[self._bag]
        self._pooled = np.add.reduceat(self.shares[:, None] * self._encoded, bag_starts)
        self.scores = _sigmoid(
            self._pooled @ weights["output"] + weights["output_bias"]
        )

    def gradients(self, labels: np.ndarray) -> Weights:
        """Return the gradients of the mean cross-entropy loss with respect to the weights."""
        weights = self._weights
        encoded = self._encoded
        content = self._content
        gate = self._gate
        d_logit = (self.scores - labels) / len(labels)
        d_pooled = d_logit[self._bag] * self.shares
        d_attention_logits = d_pooled * (
            (encoded - self._pooled[self._bag]) @ weights["output"]
        )
        d_gated = np.outer(d_attention_logits, weights["attention"])
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_attention_input = (
            d_content @ weights["content"].T + d_gate @ weights["gate"].T
        )
        d_encoded = (np.outer(d_pooled, weights["output"]) + d_attention_input) * (
            1 - encoded**2
        )
        return {
            "encoder": self._features.T @ d_encoded,
            "encoder_bias": d_encoded.sum(axis=0),
            "content": encoded.T @ d_content,
            "gate": encoded.T @ d_gate,
            "attention": (content * gate).T @ d_attention_logits,
            "output": self._pooled.T @ d_logit,
            "output_bias": d_logit.sum(keepdims=True),
        }


def fit_weights(
    features: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    settings: AttentionSettings,
) -> Weights:
    """Fit the weights with Adam on random mini-batches of bags, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(0)
    hidden_dim = settings.hidden_units
    attn_dim = settings.attention_units
    shapes = {
        "encoder": (N_FEATURES, hidden_dim),
        "content": (hidden_dim, attn_dim),
        "gate": (hidden_dim, attn_dim),
    }
    shapes["attention"] = (attn_dim,)
    weights = {
        name: rng.normal(0, shape[0] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights |= {
        "encoder_bias": np.zeros(hidden_dim),
        "output": np.zeros(hidden_dim),
        "output_bias": np.zeros(1),
    }
    first_moments = dict.fromkeys(weights, 0.0)
    second_moments = dict.fromkeys(weights, 0.0)
    for step in range(1, settings.steps + 1 if len(labels) else 0):
        bag_indices = rng.integers(len(labels), size=settings.documents_per_step)
        sizes = offsets[bag_indices + 1] - offsets[bag_indices]
        forward = Attention(
            weights,
            features[concat_ranges(offsets[bag_indices], sizes)],
            lengths_to_offsets(sizes),
        )
        lr = (
            settings.learning_rate
            * (1 - (step - 1) / settings.steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in forward.gradients(labels[bag_indices]).items():
            gradient += settings.weight_decay * weights[name]
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
            second_moments[name] = 0.999 * second_moments[name] + 0.001 * gradient**2
            weights[name] -= (
                lr * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _encode_bags(
    passage_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in rebatch_by_size(batches):
        features, offsets = passage_features(batch["text"], passage_words)
        bags = {
            "n_passages": np.diff(offsets),
            "features": to_list_array(offsets * N_FEATURES, features.ravel()),
        }
        yield bags | {"doc_id": batch["doc_id"], "label": batch["label"]}


def _score_bags(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in rebatch_by_size(batches):
        features, offsets = passage_features(batch["text"], shared.value.passage_words)
        attention = Attention(shared.value.weights, features, offsets)
        yield {
            "doc_id": batch["doc_id"],
            "score": attention.scores,
            "attention": to_list_array(offsets, attention.shares),
        }
