"""Test cached token counts against the reference tokenizer libraries."""

import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fleetloom.llm.queries import COUNTING_TOKENIZER, ENCODING_TOKENIZER, tokenizer_path
from fleetloom.llm.token_counts import TokenCounter, count_tokens
from tests.llm.support import (
    assert_same_rows,
    documents,
    generate_edge_case_corpus,
    records,
    with_conflicting_columns,
)

FRAGMENTS = [
    " ",
    "\n",
    "\x0b",
    "\xa0",
    "\x1c",
    "'",
    "'S",
    "e",
    "́",
    "J̌",
    "İ",
    "ΟΣ",
    "12",
    "!",
    "\x00",
    "😀",
]
FRAGMENTS += ["<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "</s>"]


def load_reference_encoder(name):
    path = str(tokenizer_path(name))
    return (
        SentencePieceProcessor(model_file=path)
        if name.endswith(".model")
        else Tokenizer.from_file(path)
    ).encode


def run_token_count(spark, rows, cache_dir, tokenizer_name=COUNTING_TOKENIZER):
    docs = with_conflicting_columns(documents(spark, rows))
    return count_tokens(
        docs, TokenCounter.from_file(tokenizer_path(tokenizer_name)), str(cache_dir)
    )


@pytest.mark.parametrize(
    "name", [COUNTING_TOKENIZER, ENCODING_TOKENIZER, "piece_bpe_32k.model"]
)
def test_handles_edge_cases_and_conflicting_columns(
    spark, large_inputs, tmp_path, name
):
    rng = random.Random(0)
    encode = load_reference_encoder(name)
    rows = generate_edge_case_corpus() + [
        (2000 + n, "".join(rng.choices(FRAGMENTS, k=rng.randrange(8))))
        for n in range(2000)
    ]
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    ]
    assert_same_rows(
        records(
            run_token_count(spark, rows, tmp_path, name),
            "doc_id",
            "n_bytes",
            "n_tokens",
        ),
        expected,
    )


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    def count_cache_entries():
        return spark.read.parquet(str(tmp_path)).count()

    initial_rows = [
        (1, "red fox"),
        (2, "red fox"),
        (3, " red\n\nfox"),
        (4, "blue whale"),
    ]
    assert (
        records(run_token_count(spark, initial_rows, tmp_path), "was_cached")
        == [(False,)] * 4
    )
    assert count_cache_entries() == 2
    second_run_df = run_token_count(
        spark, [(5, "red\tfox"), (6, "a green frog")], tmp_path
    )
    assert records(second_run_df, "doc_id", "n_tokens", "was_cached") == [
        (5, 2, True),
        (6, 3, False),
    ]
    assert (
        records(
            run_token_count(spark, initial_rows, tmp_path), "n_tokens", "was_cached"
        )
        == [(2, True)] * 4
    )
    assert count_cache_entries() == 3
    assert (
        records(
            run_token_count(spark, initial_rows, tmp_path, ENCODING_TOKENIZER),
            "was_cached",
        )
        == [(False,)] * 4
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert run_token_count(spark, [], tmp_path).count() == 0
