"""Filter documents by heuristic rules and similarity to trusted text, processing text only with Spark SQL functions.

Unigrams and bigrams are hashed into a fixed number of buckets. One multinomial over the buckets models the
trusted documents and another the raw corpus; a document is scored by its mean log-likelihood ratio between the two
(Xie et al., "Data selection for language models via importance resampling").
"""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetloom.functions.logic import evaluate_once
from fleetloom.llm.documents import (
    WORD_PATTERN,
    id_and_text,
    restore_passthrough_columns,
    alias_passthrough_columns,
    text_or_empty,
)
from fleetloom.llm.workspace import Workspace

# For n-gram features, consecutive punctuation characters form a separate token.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|[^\s\p{L}\p{M}\p{N}]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"

# Log ratios are stored as fixed-point integers so that results do not depend on summation order.
_UNITS_PER_NAT = 10_000
_STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds on word count, repetition and mean log ratio (in nats) that a document must meet."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.25


@dataclass(frozen=True)
class LikelihoodRatios:
    """Per-bucket log(trusted probability / raw probability), in ten-thousandths of a nat."""

    by_bucket: tuple[int, ...]

    def mean(self, text: Column) -> Column:
        """Return the length-normalised log ratio of a text in nats, or 0 if it has no tokens."""
        lookup_table = F.from_json(F.lit(json.dumps(self.by_bucket)), "array<int>")

        def compute_mean(buckets: Column) -> Column:
            total = F.aggregate(
                buckets,
                F.lit(0).cast("long"),
                lambda acc, bucket: acc + lookup_table[bucket],
            )
            return total / F.greatest(F.size(buckets), F.lit(1)) / _UNITS_PER_NAT

        return evaluate_once(ngram_buckets(text, len(self.by_bucket)), compute_mean)


def fit_likelihood_ratios(
    docs: DataFrame,
    trusted: DataFrame,
    buckets: int = 10_000,
    smoothing: float = 4.0,
    max_trusted: int = 100_000,
) -> LikelihoodRatios:
    """Estimate the trusted and raw multinomials in one scan of ``docs``, shuffling only bucket counts.

    Args:
        docs: The raw corpus, counted in full without sampling.
        trusted: The ``doc_id`` of documents labelled as high quality. Null, duplicate and unknown ids add no counts.
            Without any trusted text, every log ratio is 0 and only the heuristic rules reject documents.
        smoothing: Pseudocount added to a bucket's trusted count and to the count expected from the raw corpus.
            It shrinks the log ratios of rare buckets towards 0.
        max_trusted: Maximum number of trusted ids to use, sampled by hash. This limits the broadcast size.
    """
    ids = (
        trusted.select("doc_id")
        .dropna()
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_trusted)
    )
    flagged_docs = docs.select(*id_and_text()).join(
        F.broadcast(ids.withColumn("trusted", F.lit(1))), "doc_id", "left"
    )
    features = flagged_docs.select(
        "trusted", F.explode(ngram_buckets(F.col("text"), buckets)).alias("bucket")
    )
    with Workspace(docs.sparkSession, "ngram-counts") as workspace:
        bucket_counts = workspace.store(
            features.groupBy("bucket").agg(
                F.count("*").alias("raw"), F.count("trusted").alias("trusted")
            )
        )
        trusted_fraction = bucket_counts.agg(F.sum("trusted") / F.sum("raw")).scalar()
        log_ratio = F.log(
            (F.col("trusted") + smoothing)
            / (F.col("raw") * trusted_fraction + smoothing)
        )
        log_ratios = dict(
            bucket_counts.select(
                "bucket", F.round(log_ratio * _UNITS_PER_NAT).cast("int")
            ).collect()
        )
    return LikelihoodRatios(
        tuple(log_ratios.get(bucket, 0) for bucket in range(buckets))
    )


def apply_quality_rules(
    docs: DataFrame, ratios: LikelihoodRatios, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the :func:`text_statistics`, ``base_failed``, ``kept`` and ``log_ratio`` to ``docs``, without a shuffle.

    ``base_failed`` flags documents that fail the heuristic rules. A document that passes them is ``kept`` if its log
    ratio is at or above the threshold. A null or empty text has zero for every metric and fails the minimum word
    count. Rows are evaluated independently, so duplicate rows get the same result and ids may be null.
    """
    text = text_or_empty()
    metrics = F.struct(
        text_statistics(text).alias("statistics"), ratios.mean(text).alias("log_ratio")
    )
    # The generator blocks predicate pushdown, so filtering on the result does not compute the metrics twice.
    metrics_df = (
        alias_passthrough_columns(docs)
        .select("*", F.inline(F.array(metrics)))
        .select("*", "statistics.*")
    )
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < rules.min_words) | is_repetitive
    flagged_docs = metrics_df.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (F.col("log_ratio") >= rules.min_log_ratio),
        }
    )
    return restore_passthrough_columns(
        flagged_docs, docs, [*_STATISTIC_COLUMNS, "base_failed", "kept", "log_ratio"]
    )


def ngram_buckets(text: Column, buckets: int) -> Column:
    """Return the hash bucket of each unigram and bigram. The last token forms a bigram with the end of the text."""

    def bucket_ngrams(hashes: Column) -> Column:
        next_hashes = F.slice(hashes, 2, F.size(hashes))
        unigrams = F.transform(hashes, lambda token_hash: F.pmod(token_hash, buckets))
        return F.concat(
            unigrams,
            F.zip_with(hashes, next_hashes, lambda a, b: F.pmod(F.hash(a, b), buckets)),
        )

    tokens = F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)
    return evaluate_once(
        F.transform(tokens, lambda token: F.hash(token)), bucket_ngrams
    )


def text_statistics(text: Column) -> Column:
    """Return a struct of five text statistics.

    The fields are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (lines that
    contain a word and duplicate an earlier line) and ``n_repeat_words`` (words covered by a repeated trigram).
    """
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    n_dup_lines = evaluate_once(
        lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
    )

    def compute_statistics(words: Column) -> Column:
        word_chars = F.length(F.concat_ws("", words))
        n_symbols = F.regexp_count(text, F.lit(SYMBOL_PATTERN))
        values = (
            F.size(words),
            word_chars,
            n_symbols,
            n_dup_lines,
            _count_repeated_words(words),
        )
        return F.struct(
            *[
                value.cast("long").alias(name)
                for name, value in zip(_STATISTIC_COLUMNS, values, strict=True)
            ]
        )

    return evaluate_once(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), compute_statistics
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated trigram.

    Sorting makes equal trigrams adjacent, which keeps the cost near linear for long texts. All trigrams are first
    sorted as longs that pack a hash and a start index. Only those that share a hash are then sorted as text.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(3)]

    def pack_trigram(start: Column) -> Column:
        return F.shiftleft(F.hash(*get_trigram(start)).cast("long"), 32) + start

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(start)).alias("words"), start.alias("start")
        )

    packed_trigrams = F.transform(F.sequence(F.lit(0), F.size(words) - 3), pack_trigram)
    candidates = F.transform(
        _values_with_duplicate_keys(packed_trigrams, lambda x: F.shiftright(x, 32)),
        unpack_trigram,
    )
    duplicates = _values_with_duplicate_keys(
        candidates, lambda trigram: trigram["words"]
    )
    positions = F.flatten(
        F.transform(
            duplicates,
            lambda trigram: F.sequence(trigram["start"], trigram["start"] + 2),
        )
    )
    return F.when(F.size(words) > 3, F.size(F.array_distinct(positions))).otherwise(0)


def _values_with_duplicate_keys(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the values whose key occurs more than once. Values must be distinct and sort by their key first."""

    def find_duplicates(sorted_values: Column) -> Column:
        indices = F.sequence(F.lit(0), F.size(sorted_values))
        ties = F.filter(
            indices,
            lambda i: key(F.get(sorted_values, i)) == key(F.get(sorted_values, i + 1)),
        )
        return F.transform(
            F.array_distinct(F.flatten(F.transform(ties, pair_with_next))),
            lambda i: sorted_values[i],
        )

    def pair_with_next(index: Column) -> Column:
        return F.array(index, index + 1)

    return evaluate_once(F.sort_array(values), find_duplicates)
