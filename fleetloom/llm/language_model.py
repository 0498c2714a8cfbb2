"""Score documents with a hashed maximum-entropy language model trained on the corpus.

The model uses a hierarchical softmax over word classes, so predicting a token costs a few small softmaxes rather than
one over the vocabulary. A class's logits are the unigram logits plus one weight row per feature, looked up by hashing
the feature with the class. The three features are the previous word, the previous two words, and the word two
positions back (Mikolov et al., "Strategies for training large scale neural network language models").

The most frequent tokens are leaves of the class tree. All other tokens share one class and are distributed within it
by their exact corpus counts, which are joined from a table. The model size therefore depends only on its settings.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetloom.llm.arrays import (
    Texts,
    to_list_array,
    mix64,
    odd_multipliers,
    parent_indices,
    concat_ranges,
)
from fleetloom.llm.batches import Columns, map_batches, rebatch_by_size
from fleetloom.llm.documents import id_and_text
from fleetloom.llm.workspace import Workspace, materialize_result
from fleetloom.operators.joins import lookup

# Sentinel hashes for the end-of-text token and the start-of-text padding.
_END, _START = np.uint64(0), np.uint64(1)
_N_FEATURES = 3
_MAX_LOGIT = 60
_BATCHES_PER_COUNT = 32
_TOKENS_PER_STEP = 1 << 11
_ROWS_PER_SHARD = 1 << 10
_PARTITIONS_PER_SUM = 1 << 10
_SCORES_SCHEMA = "doc_id long, n_tokens long, common_log_counts double, class_score double, rare array<long>"


@dataclass(frozen=True)
class MaxEntSettings:
    """Model size and training hyperparameters.

    Attributes:
        common_tokens: Maximum number of tokens with their own leaf in the class tree.
        branching: Branching factor of the class tree.
        hash_bits: The weight matrix has ``2**hash_bits`` rows of ``branching`` floats.
        prior_visits: Regularisation strength, as a pseudo-count of examples for each row's zero prior.
    """

    common_tokens: int = 1 << 18
    branching: int = 8
    hash_bits: int = 18
    prior_visits: float = 30.0

    def zero_weights(self) -> np.ndarray:
        return np.zeros((1 << self.hash_bits, self.branching), np.float32)


@dataclass(frozen=True)
class WordClasses:
    """A Huffman tree of word classes. Nodes are the common tokens, the rare-token class, and the internal classes."""

    tokens: pd.Index
    log_counts: np.ndarray
    parent: np.ndarray
    branch: np.ndarray
    unigram_logits: np.ndarray

    @classmethod
    def by_frequency(
        cls, tokens: np.ndarray, leaf_counts: list[int], branching: int
    ) -> "WordClasses":
        n_leaves = len(leaf_counts)
        n_classes = max(1, math.ceil((n_leaves - 1) / (branching - 1)))
        parent, branch = np.zeros((2, n_leaves + n_classes), np.int64)
        logits = np.full((n_classes, branching), -np.inf, np.float32)
        heap = sorted(zip(leaf_counts, range(n_leaves), strict=True))
        for class_id in range(n_classes):
            n_children = (
                branching if class_id else n_leaves - (n_classes - 1) * (branching - 1)
            )
            child_counts, children = map(
                list,
                zip(*[heapq.heappop(heap) for _ in range(n_children)], strict=True),
            )
            parent[children], branch[children] = class_id, np.arange(n_children)
            logits[class_id, :n_children] = np.log(child_counts) - math.log(
                sum(child_counts)
            )
            heapq.heappush(heap, (sum(child_counts), n_leaves + class_id))
        return cls(
            pd.Index(tokens), np.log10([*leaf_counts[:-1], 1]), parent, branch, logits
        )

    def leaves(self, tokens: np.ndarray) -> np.ndarray:
        indices = self.tokens.get_indexer(tokens.view(np.int64))
        return np.where(indices < 0, len(self.tokens), indices)

    def paths(self, leaves: np.ndarray) -> list[np.ndarray]:
        """Return the position in ``leaves``, class id and branch index of every edge on the leaf-to-root paths."""
        positions = np.arange(len(leaves))
        nodes = leaves
        levels = []
        while len(nodes):
            class_ids = self.parent[nodes]
            levels.append((positions, class_ids, self.branch[nodes]))
            non_root = np.flatnonzero(class_ids < len(self.unigram_logits) - 1)
            positions = positions[non_root]
            nodes = class_ids[non_root] + len(self.tokens) + 1
        return [np.concatenate(column) for column in zip(*levels, strict=True)]


@dataclass(frozen=True)
class _Softmax:
    classes: WordClasses
    weights: np.ndarray

    def predict(
        self, leaves: np.ndarray, features: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the token position, weight rows, target branch and branch probabilities for each path edge."""
        positions, class_ids, targets = self.classes.paths(leaves)
        hashes = features.take(positions, axis=1) * (2 * class_ids + 1).view(np.uint64)
        weight_rows = (hashes >> np.uint64(65 - len(self.weights).bit_length())).view(
            np.int64
        )
        logits = self.classes.unigram_logits.take(class_ids, axis=0)
        for feature_rows in weight_rows:
            logits += self.weights.take(feature_rows, axis=0)
        probs = np.exp(np.minimum(logits, _MAX_LOGIT, out=logits), out=logits)
        probs /= np.einsum("ij->i", probs)[:, None]
        return positions, weight_rows, targets, probs


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model. ``counts`` holds the training ``count`` of each ``token`` (a 64-bit hash)."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    rare_mass: int
    softmax: _Softmax


def train_language_model(
    docs: DataFrame, settings: MaxEntSettings = MaxEntSettings()
) -> LanguageModel:
    """Count the tokens in ``docs``, then train the weights with one epoch of stochastic gradient descent (SGD).

    Tokens are the ASCII-lowercased words plus one end-of-text token per text; null text yields only that token.
    Duplicate rows are counted each time, and empty input gives an empty vocabulary. Counts are independent of
    partitioning, but weights vary slightly, because each partition runs SGD independently before averaging.
    """
    texts_df = docs.select(*id_and_text()).select("text")
    partial_counts_df = map_batches(texts_df, _count_tokens, "token long, count long")
    counts_df = materialize_result(
        partial_counts_df.groupBy("token").agg(F.sum("count").alias("count")),
        "token-counts",
    )
    n_tokens, n_distinct = counts_df.agg(
        F.zeroifnull(F.sum("count")), F.count("*")
    ).first()
    top_tokens = _most_frequent_tokens(counts_df, settings.common_tokens)
    smoothed_counts = (top_tokens["count"].to_numpy() + 1).tolist()
    rare_mass = n_tokens + n_distinct + 1 - sum(smoothed_counts)
    classes = WordClasses.by_frequency(
        top_tokens["token"].to_numpy(),
        [*smoothed_counts, rare_mass],
        settings.branching,
    )
    softmax = _Softmax(classes, _fit_weights(texts_df, classes, settings))
    return LanguageModel(counts_df, n_tokens, n_distinct, rare_mass, softmax)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and two log10 probabilities per document.

    ``base_score`` comes from a unigram model with add-one smoothing and ``score`` from the full model; both give
    unknown tokens a count of 0. Null or empty text is scored as a single end-of-text token. Duplicate rows and rows
    with a null id are scored normally, and other columns are ignored.
    """
    score_partition = partial(
        _score_classes, docs.sparkSession.sparkContext.broadcast(model.softmax)
    )
    scored_df = map_batches(
        docs.select(*id_and_text()), score_partition, _SCORES_SCHEMA
    )
    scored_df = materialize_result(
        scored_df.withColumn("row_no", F.monotonically_increasing_id()), "class-scores"
    )
    rare_stats_df = (
        lookup(
            scored_df.select("row_no", F.explode("rare").alias("token")),
            model.counts,
            "token",
            "inner",
        )
        .groupBy("row_no")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("count") + 1)).alias("rare_log_counts"),
        )
    )
    n_tokens = F.col("n_tokens")
    n_rare = F.size("rare")
    rare_log_counts = F.zeroifnull("rare_log_counts")
    log_total = math.log10(model.n_tokens + model.n_distinct + 1)
    return (
        scored_df.withColumn("n_rare", n_rare)
        .join(rare_stats_df, "row_no", "left")
        .select(
            "doc_id",
            "n_tokens",
            (n_tokens - F.col("n_rare") + F.zeroifnull("rare_known")).alias("n_known"),
            (F.col("common_log_counts") + rare_log_counts - n_tokens * log_total).alias(
                "base_score"
            ),
            (
                F.col("class_score")
                + rare_log_counts
                - F.col("n_rare") * math.log10(model.rare_mass)
            ).alias("score"),
        )
    )


def _most_frequent_tokens(counts_df: DataFrame, max_tokens: int) -> pa.Table:
    """Return up to ``max_tokens`` of the most frequent tokens, using a count histogram to avoid a global sort."""
    cumulative_tokens, min_count = 0, math.inf
    for count, n_tokens in (
        counts_df.groupBy("count")
        .agg(F.count("*"))
        .orderBy(F.desc("count"))
        .take(max_tokens)
    ):
        cumulative_tokens += n_tokens
        if cumulative_tokens > max_tokens:
            break
        min_count = count
    return counts_df.where(F.col("count") >= min_count).toArrow().sort_by("token")


def _fit_weights(
    texts_df: DataFrame, classes: WordClasses, settings: MaxEntSettings
) -> np.ndarray:
    """Run SGD on each partition, then combine the results for each weight row, weighted by visit count.

    The sums are sharded by row range and aggregated in two stages, so that no task reads from every partition.
    """
    spark = texts_df.sparkSession
    shard_schema = "shard int, sums array<float>"
    classes_bc = spark.sparkContext.broadcast(classes)
    partial_sums_df = map_batches(
        texts_df, partial(_run_sgd, classes_bc, settings), shard_schema
    )
    grouped_df = partial_sums_df.withColumn(
        "group", F.floor(F.spark_partition_id() / _PARTITIONS_PER_SUM)
    )
    subtotals_df = map_batches(
        grouped_df.repartition("shard", "group"), _sum_shards, shard_schema
    )
    with Workspace(spark, "weights") as workspace:
        totals = workspace.store(
            map_batches(subtotals_df.repartition("shard"), _sum_shards, shard_schema)
        ).toArrow()
    classes_bc.destroy()
    weights = settings.zero_weights()
    for shard_start, sums in zip(
        totals["shard"].to_numpy(), totals["sums"].to_numpy(), strict=True
    ):
        visit_counts, weighted_sums = np.hsplit(
            sums.reshape(-1, 1 + settings.branching), [1]
        )
        weights[shard_start : shard_start + _ROWS_PER_SHARD] = weighted_sums / (
            settings.prior_visits + visit_counts
        )
    return weights


def _run_sgd(
    classes_bc: Broadcast, settings: MaxEntSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Run SGD on one partition, decaying each weight row's learning rate with its visit count.

    The visit count approximates the curvature, because the children of a class are about equally likely.
    """
    weights = settings.zero_weights()
    branching = settings.branching
    softmax = _Softmax(classes_bc.value, weights)
    smoothed_visits = np.full(len(weights), float(settings.prior_visits))
    for batch in rebatch_by_size(batches):
        tokens, features, _ = _tokens(batch["text"])
        leaves = softmax.classes.leaves(tokens)
        for minibatch in _minibatch_slices(len(tokens)):
            _, weight_rows, targets, probs = softmax.predict(
                leaves[minibatch], features[:, minibatch]
            )
            gradient = probs.T.copy()
            gradient[targets, np.arange(len(targets))] -= 1
            for feature_rows in weight_rows:
                np.add.at(smoothed_visits, feature_rows, 1.0)
                step_sizes = (
                    -branching / _N_FEATURES / smoothed_visits.take(feature_rows)
                ).astype(np.float32)
                for branch_weights, update in zip(
                    weights.T, step_sizes * gradient, strict=True
                ):
                    np.add.at(branch_weights, feature_rows, update)
    if weights.any():
        sums = np.column_stack(
            [
                smoothed_visits - settings.prior_visits,
                weights * smoothed_visits[:, None],
            ]
        ).astype(np.float32)
        shard_starts = np.arange(0, len(sums), _ROWS_PER_SHARD)
        yield {
            "shard": shard_starts,
            "sums": to_list_array(
                np.append(shard_starts, len(sums)) * sums.shape[1], sums.ravel()
            ),
        }


def _sum_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    totals = {}
    for batch in batches:
        for shard, sums in zip(batch["shard"].to_pylist(), batch["sums"], strict=True):
            totals[shard] = totals.get(shard, np.float64(0)) + sums.values.to_numpy()
    yield {"shard": list(totals), "sums": list(totals.values())}


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    token_batches = (_tokens(batch["text"])[0] for batch in rebatch_by_size(batches))
    while chunks := list(islice(token_batches, _BATCHES_PER_COUNT)):
        tokens, counts = (
            pa.chunked_array([chunk.view(np.int64) for chunk in chunks])
            .value_counts()
            .flatten()
        )
        yield {"token": tokens, "count": counts}


def _score_classes(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    softmax = shared.value
    classes = softmax.classes
    for batch in rebatch_by_size(batches):
        tokens, features, offsets = _tokens(batch["text"])
        leaves = classes.leaves(tokens)
        text_indices = parent_indices(offsets)
        scores = np.zeros(len(batch))
        for minibatch in _minibatch_slices(len(tokens)):
            positions, _, targets, probs = softmax.predict(
                leaves[minibatch], features[:, minibatch]
            )
            scores += np.bincount(
                text_indices[minibatch][positions],
                np.log10(probs[np.arange(len(targets)), targets]),
                len(batch),
            )
        rare_positions = np.flatnonzero(leaves == len(classes.tokens))
        yield {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(offsets),
            "common_log_counts": np.add.reduceat(
                classes.log_counts[leaves], offsets[:-1]
            ),
            "class_score": scores,
            "rare": to_list_array(
                np.searchsorted(rare_positions, offsets),
                tokens[rare_positions].view(np.int64),
            ),
        }


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokenize a text column and return the token hashes, their hashed context features, and per-text offsets."""
    words = Texts.of(column).lower_ascii().words()
    offsets = words.offsets + np.arange(len(column) + 1)
    tokens = np.full(offsets[-1], _END)
    tokens[concat_ranges(offsets[:-1], np.diff(words.offsets))] = words.hashes()
    lag1_tokens = np.roll(tokens, 1)
    lag1_tokens[offsets[:-1]] = _START
    lag2_tokens = np.roll(lag1_tokens, 1)
    lag2_tokens[offsets[:-1]] = _START
    bigram_seed, skipgram_seed = odd_multipliers(2, 2)
    bigram = mix64(lag1_tokens + bigram_seed)
    skipgram = mix64(lag2_tokens + skipgram_seed)
    return tokens, np.stack([bigram, bigram ^ skipgram, skipgram]), offsets


def _minibatch_slices(n_tokens: int) -> Iterator[slice]:
    """Return strided slices, so that each minibatch mixes tokens from across the batch's texts."""
    n_minibatches = math.ceil(n_tokens / _TOKENS_PER_STEP)
    return (slice(start, None, n_minibatches) for start in range(n_minibatches))
