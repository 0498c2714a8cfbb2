"""Test byte-level and word-level substring deduplication against brute-force implementations."""

import math
import random
from collections import Counter
from itertools import groupby

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter

from fleetloom.llm import passages
from fleetloom.llm.arrays import Texts
from fleetloom.llm.passages import BLOCK_BYTES
from fleetloom.llm.substring_dedup import remove_repeated_words, trace_repeated_words
from fleetloom.llm.suffix_dedup import bucket_pointers, remove_repeated_bytes
from tests.llm.support import (
    assert_same_rows,
    documents,
    generate_edge_case_corpus,
    generate_text,
    records,
    with_conflicting_columns,
    split_words,
)
from tests.support import FIXED_PARTITIONS, get_max_partition_fraction, session_settings
from tests.test_profile_shuffles import find_shuffles


def windows(items, size):
    return [items[start : start + size] for start in range(len(items) - size + 1)]


def positions_to_spans(positions):
    runs = [
        [pos for _, pos in run]
        for _, run in groupby(
            enumerate(sorted(positions)), lambda pair: pair[1] - pair[0]
        )
    ]
    return [{"start": run[0], "end": run[-1] + 1} for run in runs]


def without_repeated_bytes(rows, size):
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        window for _, content in encoded_rows for window in windows(content, size)
    )
    for doc_id, content in encoded_rows:
        starts = [
            start
            for start, window in enumerate(windows(content, size))
            if counts[window] > 1
        ]
        removed = {start + offset for start in starts for offset in range(size)}
        kept_bytes = bytes(
            byte for pos, byte in enumerate(content) if pos not in removed
        )
        masked = bytes(
            0xFF if pos in removed else byte for pos, byte in enumerate(content)
        )
        yield doc_id, len(content), len(removed), positions_to_spans(
            removed
        ), kept_bytes, masked.decode(errors="ignore")


def without_repeated_words(rows, size):
    ranked_rows = [
        (doc_id, math.inf if doc_id is None else doc_id, tuple(split_words(text)))
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for _, rank, words in ranked_rows:
        for window in windows(words, size):
            min_rank_by_window[window] = min(rank, min_rank_by_window.get(window, rank))
    for doc_id, rank, words in ranked_rows:
        starts = [
            start
            for start, window in enumerate(windows(words, size))
            if min_rank_by_window[window] < rank
        ]
        removed = {start + offset for start in starts for offset in range(size)}
        kept_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        yield doc_id, len(words), len(removed), positions_to_spans(removed), kept_text


def check_bytes(docs, rows, size, block_bytes=BLOCK_BYTES):
    result_df = remove_repeated_bytes(docs, size, block_bytes)
    actual = records(
        result_df, "doc_id", "n_bytes", "n_removed", "spans", "kept_bytes", "kept_text"
    )
    assert_same_rows(actual, without_repeated_bytes(rows, size))


def check_words(docs, rows, size, block_bytes=BLOCK_BYTES):
    result_df = remove_repeated_words(docs, size, block_bytes)
    actual = records(result_df, "doc_id", "n_words", "n_removed", "spans", "kept_text")
    assert_same_rows(actual, without_repeated_words(rows, size))


@pytest.mark.parametrize(("check", "size"), [(check_bytes, 200), (check_words, 13)])
def test_handles_edge_cases_and_conflicting_columns(spark, large_inputs, check, size):
    rows = generate_edge_case_corpus()
    check(with_conflicting_columns(documents(spark, rows)), rows, size)


@pytest.mark.parametrize(("check", "size"), [(check_bytes, 200), (check_words, 13)])
def test_empty_input_returns_no_rows(spark, check, size):
    check(documents(spark, []), [], size)


@pytest.mark.parametrize(("check", "size"), [(check_bytes, 200), (check_words, 13)])
def test_dedup_is_exact_when_frequent_passage_overflows_one_block(
    spark, large_inputs, check, size
):
    rng = random.Random(1)
    passage = generate_text(rng, 50)
    rows = [
        (doc_id, f"{generate_text(rng, 20)} {passage} {generate_text(rng, 20)}")
        for doc_id in range(150)
    ]
    rows += [(200, "ab " * 3000), (201, "ab " * 3001)]
    check(documents(spark, rows), rows, size, block_bytes=8000)


@pytest.mark.parametrize(("check", "size"), [(check_bytes, 21), (check_words, 7)])
def test_removes_random_repeats_over_small_alphabet(spark, check, size):
    rng = random.Random(2)
    rows = [
        (doc_id, " ".join(rng.choices("aé漢", k=rng.randrange(80))))
        for doc_id in range(60)
    ]
    check(documents(spark, rows), rows, size)


def test_avoids_reshuffling_stored_text_and_shuffles_anchors_once(
    spark, large_inputs, tmp_path, monkeypatch
):
    rng = random.Random(3)
    passage = generate_text(rng, 20)
    rows = [
        (doc_id, f"{generate_text(rng, 60)} {passage * (doc_id < 5)}")
        for doc_id in range(40)
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/docs")
    original_write = DataFrameWriter.parquet
    shuffles = []

    def record_shuffles_and_write(writer, *args, **kwargs):
        shuffles.extend(find_shuffles(writer._df._jdf.queryExecution().executedPlan()))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_shuffles_and_write)
    with session_settings(spark, FIXED_PARTITIONS):
        remove_repeated_words(spark.read.parquet(f"{tmp_path}/docs")).write.parquet(
            f"{tmp_path}/cut"
        )
    assert not any("text" in shuffle.columns for shuffle in shuffles)
    assert (
        sum(
            "anchor" in shuffle.keys and "content" not in shuffle.columns
            for shuffle in shuffles
        )
        == 1
    )
    actual = records(
        spark.read.parquet(f"{tmp_path}/cut"),
        "doc_id",
        "n_words",
        "n_removed",
        "spans",
        "kept_text",
    )
    assert_same_rows(actual, without_repeated_words(rows, 13))


def test_preserves_original_text_and_avoids_partition_skew_with_many_duplicates(
    spark, large_inputs
):
    rng = random.Random(4)
    common = generate_text(rng, 30)
    rare = generate_text(rng, 30)
    rows = [(doc_id, common) for doc_id in range(300)]
    rows += [
        (300, None),
        (301, ""),
        (None, None),
        (302, rare),
        (302, rare),
        (302, f"{rare} x"),
        (None, f"y {rare}"),
    ]
    with session_settings(spark, FIXED_PARTITIONS):
        deduped_df = remove_repeated_words(documents(spark, rows)).localCheckpoint()
    assert get_max_partition_fraction(deduped_df) < 0.3
    assert_same_rows(records(deduped_df, "doc_id", "text"), rows)
    actual = records(deduped_df, "doc_id", "n_words", "n_removed", "spans", "kept_text")
    assert_same_rows(actual, without_repeated_words(rows, 13))


@pytest.mark.parametrize(("check", "size"), [(check_bytes, 200), (check_words, 13)])
def test_results_are_independent_of_hot_anchor_selection(
    spark, monkeypatch, check, size
):
    def select_every_other_anchor(_work, texts, search):
        return sorted(
            {row.anchor for row in passages._compute_anchors(texts, search).collect()}
        )[::2]

    monkeypatch.setattr(passages, "_hot_anchors", select_every_other_anchor)
    rng = random.Random(5)
    passage = generate_text(rng, 80)
    rows = [
        (doc_id, f"{generate_text(rng, 20)} {passage}") for doc_id in (1, 2, 2, 3, None)
    ]
    check(documents(spark, rows), rows, size)


def test_finds_match_spanning_factor_boundary(spark):
    rows = [(1, "a b c d e"), (2, "d e f g"), (3, "a b c d e f g h")]
    assert records(
        remove_repeated_words(documents(spark, rows), 4), "doc_id", "kept_text"
    )[2] == (3, "h")


def test_factors_reference_matching_words_in_earlier_document(spark):
    rows = [
        (doc_id, text)
        for doc_id, text in generate_edge_case_corpus()
        if doc_id not in (None, 1000)
    ]
    words_by_doc = {doc_id: split_words(text) for doc_id, text in rows}
    factors = trace_repeated_words(documents(spark, rows)).collect()
    assert len(factors) > 100
    for doc_id, start, end, source_id, source_start in factors:
        assert source_id < doc_id and end - start >= 13
        assert (
            words_by_doc[doc_id][start:end]
            == words_by_doc[source_id][source_start : source_start + end - start]
        )


@given(
    st.lists(st.text("ab\x00", max_size=40), min_size=1, max_size=5), st.integers(1, 30)
)
def test_bucket_pointers_order_suffixes_lexicographically(strings, depth):
    texts = Texts.of(pa.array(strings))
    pointers = bucket_pointers(texts, depth)
    data = texts.data.tobytes()
    suffix_starts = [
        pos
        for start, end in zip(texts.offsets, texts.offsets[1:])
        for pos in range(start, end - depth + 1)
    ]
    buckets = sorted(
        {(data[pos : pos + depth], pointers[pos]) for pos in suffix_starts}
    )
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in zip(buckets, buckets[1:]))
