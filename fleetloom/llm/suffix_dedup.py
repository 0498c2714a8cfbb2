"""Remove every long byte substring that occurs more than once in a corpus, using suffix sorting.

Suffixes are sorted by bucket-pointer refinement (Schürmann and Stoye, "An incomplex algorithm for fast suffix
array construction"). No corpus-wide suffix array is built: :mod:`fleetloom.llm.passages` partitions the suffixes so
that those with a long common prefix are in the same block, and each block is sorted independently.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetloom.functions.logic import evaluate_once
from fleetloom.llm.arrays import (
    Texts,
    differs_from_previous,
    parent_indices,
    concat_ranges,
)
from fleetloom.llm.documents import (
    deduplicate_texts,
    restore_passthrough_columns,
    alias_passthrough_columns,
    text_or_empty,
    join_text_results,
)
from fleetloom.llm.passages import (
    BLOCK_BYTES,
    PassageBlock,
    Matches,
    SearchSettings,
    find_repeats,
)
from fleetloom.llm.spans import map_span_gaps, merge_spans, total_length, whole_span
from fleetloom.llm.workspace import Workspace, materialize_result

_GRAM_BYTES = 8


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 200, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs at another position, even in the same text.

    All occurrences are removed, and matches never cross document boundaries. These columns are added to ``docs``:

    - ``n_bytes`` and ``n_removed``;
    - ``spans``: the maximal removed ranges, as ``start`` and exclusive ``end`` UTF-8 byte offsets;
    - ``kept_bytes``: the remaining bytes, in order;
    - ``kept_text``: the remaining text, excluding partial characters left at span boundaries.

    A null or empty text has zero bytes and nothing removed. Every row counts as an occurrence regardless of its id,
    so duplicate rows match each other. ``block_bytes`` limits memory per task and does not affect the result.
    """
    settings = SearchSettings(
        min_bytes,
        by_words=False,
        earlier_only=False,
        matcher=_find_block_repeats,
        block_bytes=block_bytes,
    )
    with Workspace(docs.sparkSession, "suffixes") as workspace:
        texts = workspace.store_in_buckets(deduplicate_texts(docs), "digest")
        spans_df = merge_spans(find_repeats(workspace, texts, settings))
        matches = (
            texts.select("text_id", "digest", "copies")
            .join(spans_df, "text_id", "left")
            .drop("text_id")
        )
        matches = materialize_result(
            matches.filter(F.isnotnull("spans") | (F.col("copies") > 1)),
            "repeated-bytes",
        )

    content = text_or_empty().cast("binary")
    spans = F.col("spans")
    n_bytes = F.octet_length(text_or_empty())
    is_duplicate = (F.col("copies") > 1) & (n_bytes >= min_bytes)
    docs_with_spans = join_text_results(
        alias_passthrough_columns(docs), matches
    ).withColumn(
        "spans",
        F.when(is_duplicate, whole_span(n_bytes)).otherwise(
            F.coalesce(spans, F.array())
        ),
    )
    output_columns = {
        "n_bytes": n_bytes.cast("long"),
        "n_removed": total_length(spans),
        "spans": spans,
        "kept_bytes": _remove_spans(content, spans),
        "kept_text": _remove_spans(
            content, _align_to_char_boundaries(content, spans)
        ).cast("string"),
    }
    return restore_passthrough_columns(
        docs_with_spans.withColumns(output_columns), docs, list(output_columns)
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    """Remove ``spans`` from binary ``content``.

    Spark cannot concatenate an array of binaries, so the remaining segments are concatenated as Latin-1 text,
    which round-trips any byte sequence.
    """

    def concat_segments(data: Column) -> Column:
        segments = map_span_gaps(
            spans,
            F.length(data),
            lambda start, size: F.substring(data, start + 1, size),
        )
        return F.encode(
            F.concat_ws("", F.transform(segments, lambda x: F.decode(x, "ISO-8859-1"))),
            "ISO-8859-1",
        )

    return F.when(F.size(spans) == 0, content).otherwise(
        evaluate_once(content, concat_segments)
    )


def _align_to_char_boundaries(content: Column, spans: Column) -> Column:
    def expand_spans(data: Column) -> Column:
        def align(position: Column, direction: int) -> Column:
            candidates = [position + direction * offset for offset in range(4)]
            is_continuation = [
                F.substring(data, pos + 1, 1).between(F.lit(b"\x80"), F.lit(b"\xbf"))
                for pos in candidates
            ]
            return F.coalesce(
                *[F.when(~flag, pos) for flag, pos in zip(is_continuation, candidates)],
                position
            )

        return F.transform(
            spans,
            lambda span: F.struct(
                align(span["start"], -1).alias("start"),
                align(span["end"], 1).alias("end"),
            ),
        )

    return evaluate_once(content, expand_spans)


def _find_block_repeats(block: PassageBlock, length: int) -> Matches:
    """Find the ranges in a block that are covered by repeated substrings of ``length`` bytes.

    Identical passages are deduplicated before suffix sorting and weighted by their occurrence count.
    """
    encoded = block.passages.to_arrow().dictionary_encode()
    dictionary = Texts.of(encoded.dictionary)
    codes = encoded.indices.to_numpy()
    n_suffixes = np.diff(dictionary.offsets) - length + 1
    suffixes = concat_ranges(dictionary.offsets[:-1], n_suffixes)
    suffix_codes = np.repeat(np.arange(len(dictionary)), n_suffixes)
    bucket_ids = bucket_pointers(dictionary, length)[suffixes]
    is_repeated = (
        np.bincount(bucket_ids, np.bincount(codes)[suffix_codes])[bucket_ids] > 1
    )
    suffixes = suffixes[is_repeated]
    suffix_codes = suffix_codes[is_repeated]

    run_bounds = np.flatnonzero(
        np.append(
            differs_from_previous(suffix_codes, suffixes - np.arange(len(suffixes))),
            True,
        )
    )
    first_run_by_code = np.searchsorted(
        suffix_codes[run_bounds[:-1]], np.arange(len(dictionary) + 1)
    )
    n_runs = np.diff(first_run_by_code)[codes]
    run_ids = concat_ranges(first_run_by_code[codes], n_runs)
    passage_ids = np.repeat(np.arange(len(codes)), n_runs)
    return Matches(
        passage_ids,
        suffixes[run_bounds[run_ids]] - dictionary.offsets[codes[passage_ids]],
        np.diff(run_bounds)[run_ids] + length - 1,
    )


def bucket_pointers(texts: Texts, depth: int) -> np.ndarray:
    """Return a pointer for each suffix of at least ``depth`` bytes that compares like its first ``depth`` bytes.

    Suffixes are first bucketed by their leading n-gram. A suffix's pointer is the start index of its bucket in the
    suffix array. Sorting a bucket by the pointers of the suffixes at a later offset extends the sorted prefix by
    those suffixes' sorted depth, so reusing the updated pointers doubles the depth on each iteration. A suffix is
    no longer refined once it is in a singleton bucket, or too close to the end of its text for the next iteration.
    """
    remaining_bytes = texts.offsets[1:][parent_indices(texts.offsets)] - np.arange(
        len(texts.data)
    )
    sorted_depth = min(_GRAM_BYTES, depth)
    padded = np.concatenate([texts.data, np.zeros(_GRAM_BYTES, np.uint8)])
    suffixes = np.flatnonzero(remaining_bytes >= sorted_depth)
    keys = np.ndarray(len(texts.data), ">u8", padded, strides=1)[suffixes] >> 8 * (
        _GRAM_BYTES - sorted_depth
    )
    pointers = np.zeros(len(texts.data), np.int64)
    positions = np.arange(len(suffixes))
    order = np.argsort(keys)
    while True:
        suffixes = suffixes[order]
        is_bucket_start = differs_from_previous(keys[order])
        pointers[suffixes] = np.maximum.accumulate(positions * is_bucket_start)
        if sorted_depth == depth:
            return pointers
        offset = min(sorted_depth, depth - sorted_depth)
        sorted_depth += offset
        is_singleton = is_bucket_start & np.roll(is_bucket_start, -1)
        unresolved = np.flatnonzero(
            ~is_singleton & (remaining_bytes[suffixes] >= sorted_depth)
        )
        suffixes = suffixes[unresolved]
        positions = positions[unresolved]
        keys = (pointers[suffixes] << 32) | pointers[suffixes + offset]
        # Use a stable sort, which takes advantage of the buckets already being in order.
        order = np.argsort(keys, kind="stable")
