"""Remove word sequences that also occur in an earlier document, using relative Lempel-Ziv parsing.

The corpus is its own reference: :mod:`fleetloom.llm.passages` partitions it into independently indexed blocks.
Each passage of a document is factored against the only block that can contain a long match for it. The factors from
all blocks are then merged into spans (based on Kuruppu, Puglisi and Zobel, "Relative Lempel-Ziv compression").
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetloom.functions.logic import evaluate_once
from fleetloom.llm.arrays import (
    first_occurrences,
    ngram_hashes,
    parent_indices,
    concat_ranges,
)
from fleetloom.llm.documents import (
    WORD_PATTERN,
    deduplicate_texts,
    doc_id_sort_key,
    restore_passthrough_columns,
    alias_passthrough_columns,
    text_or_empty,
    join_results_and_text,
)
from fleetloom.llm.passages import (
    BLOCK_BYTES,
    PassageBlock,
    Matches,
    SearchSettings,
    find_repeats,
)
from fleetloom.llm.spans import map_span_gaps, merge_spans, total_length, whole_span
from fleetloom.llm.workspace import (
    Workspace,
    materialize_result,
    materialize_bucketed_result,
)


def remove_repeated_words(
    docs: DataFrame, min_words: int = 13, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every sequence of ``min_words`` consecutive words that also occurs in a document with a smaller id.

    Words are compared exactly, ignoring the whitespace between them. These columns are added to ``docs``:

    - ``n_words`` and ``n_removed``;
    - ``spans``: the maximal removed ranges, as ``start`` and exclusive ``end`` word offsets;
    - ``kept_text``: the remaining words, joined by single spaces.

    A null or empty text has zero words and nothing removed. Rows with the same id, including duplicate rows, are not
    deduplicated against each other. Null ids sort last. ``block_bytes`` limits memory per task and does not affect
    the result. The result reads a materialized copy of the distinct texts, which is kept until the application ends.
    """
    texts = materialize_bucketed_result(deduplicate_texts(docs), "digest", "texts")
    with Workspace(docs.sparkSession, "factors") as workspace:
        spans_df = merge_spans(
            find_repeats(
                workspace, texts, _build_search_settings(min_words, block_bytes)
            )
        )
        matches = (
            texts.select("text_id", "digest", "copies", "rank")
            .join(spans_df, "text_id", "left")
            .drop("text_id")
        )
        matches = materialize_result(
            matches.filter(F.isnotnull("spans") | (F.col("copies") > 1)),
            "repeated-words",
        )

    def build_result(words: Column) -> Column:
        n_words = F.size(words)
        is_later_duplicate = (doc_id_sort_key() > F.col("rank")) & (
            n_words >= min_words
        )
        spans = F.when(is_later_duplicate, whole_span(n_words)).otherwise(
            F.coalesce("found", F.array())
        )
        segments = map_span_gaps(
            spans,
            n_words,
            lambda start, size: F.concat_ws(" ", F.slice(words, start + 1, size)),
        )
        return F.struct(
            n_words.cast("long").alias("n_words"),
            total_length(spans).alias("n_removed"),
            spans.alias("spans"),
            F.concat_ws(" ", F.array_remove(segments, "")).alias("kept_text"),
        )

    words = F.regexp_extract_all(text_or_empty(), F.lit(WORD_PATTERN), 0)
    joined_docs = join_results_and_text(
        alias_passthrough_columns(docs),
        matches.withColumnRenamed("spans", "found"),
        texts,
    )
    deduped_docs = joined_docs.select(
        "*", F.inline(F.array(evaluate_once(words, build_result)))
    )
    return restore_passthrough_columns(
        deduped_docs, docs, ["n_words", "n_removed", "spans", "kept_text"]
    )


def trace_repeated_words(
    docs: DataFrame, min_words: int = 13, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return one row per factor: words ``start`` to ``end`` of ``doc_id`` match ``source_id`` at ``source_start``.

    Factors may overlap, and each references one of possibly many earlier sources. Among documents with identical
    text, only the first is parsed. Null texts and ids are handled as in :func:`remove_repeated_words`.
    """
    with Workspace(docs.sparkSession, "factors") as workspace:
        texts = workspace.store_in_buckets(deduplicate_texts(docs), "digest")
        factors = find_repeats(
            workspace, texts, _build_search_settings(min_words, block_bytes)
        ).join(texts, "text_id")
        source_id = F.col("source_rank").alias("source_id")
        return materialize_result(
            factors.select("doc_id", "start", "end", source_id, "source_start"),
            "factors",
        )


def _build_search_settings(min_words: int, block_bytes: int) -> SearchSettings:
    return SearchSettings(
        min_words,
        by_words=True,
        earlier_only=True,
        matcher=factor_block,
        block_bytes=block_bytes,
    )


def factor_block(block: PassageBlock, min_words: int) -> Matches:
    """Greedily factor each passage against the passages of lower rank, vectorized across the block.

    A factor starts at the first word whose seed n-gram is indexed for an earlier document, and extends while the
    words match. Standard parsing would resume at the factor's end and miss matches that cross that boundary, so
    parsing resumes at the first seed that extends past the end instead.
    """
    words = block.passages.words()
    symbols = (
        block.passages.cut(words.starts, words.ends)
        .to_arrow()
        .dictionary_encode()
        .indices.to_numpy()
    )
    passage_ids = parent_indices(words.offsets)
    passage_ends = words.offsets[1:][passage_ids]

    seeds = concat_ranges(words.offsets[:-1], np.diff(words.offsets) - min_words + 1)
    sources = seeds[first_occurrences(ngram_hashes(words.hashes(), min_words)[seeds])]
    is_earlier = block.ranks[passage_ids[sources]] < block.ranks[passage_ids[seeds]]
    seeds = np.append(seeds[is_earlier], len(symbols))
    sources = sources[is_earlier]

    factors = [np.zeros((3, 0), np.int64)]
    cursors = words.offsets[:-1]
    limits = words.offsets[1:]
    while len(cursors):
        next_seed_idx = np.searchsorted(seeds, cursors)
        next_seed_idx = next_seed_idx[seeds[next_seed_idx] < limits]
        start = seeds[next_seed_idx]
        source = sources[next_seed_idx]
        limits = passage_ends[seeds[next_seed_idx]]
        length = _common_prefix_length(
            symbols,
            start,
            source,
            np.minimum(limits - start, passage_ends[source] - source),
        )
        factors.append(np.stack([start, source, length])[:, length >= min_words])
        cursors = start + np.maximum(length - min_words, 0) + 1
    start, source, length = np.concatenate(factors, axis=1)
    local_offsets = np.arange(len(symbols)) - words.offsets[passage_ids]
    return Matches(
        passage_ids[start],
        local_offsets[start],
        length,
        passage_ids[source],
        local_offsets[source],
    )


def _common_prefix_length(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the common prefix length for each pair of ``left`` and ``right`` positions, capped at ``limits``."""
    pair_ids = np.repeat(np.arange(len(limits)), limits)
    offsets = concat_ranges(np.zeros_like(limits), limits)
    is_mismatch = (
        symbols[left[pair_ids] + offsets] != symbols[right[pair_ids] + offsets]
    )
    lengths = limits.copy()
    np.minimum.at(lengths, pair_ids[is_mismatch], offsets[is_mismatch])
    return lengths
