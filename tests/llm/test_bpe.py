"""Tests for the streaming BPE encoder and decoder, using the ``tokenizers`` library as the reference."""

import json
import random
import sys

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetloom.errors import ConfigError
from fleetloom.llm.bpe import (
    StreamingDecoder,
    StreamingEncoder,
    Vocabulary,
    decode_documents,
    encode_documents,
)
from fleetloom.llm.queries import COUNTING_TOKENIZER, ENCODING_TOKENIZER, tokenizer_path
from tests.llm.support import (
    assert_same_rows,
    documents,
    generate_edge_case_corpus,
    records,
    with_conflicting_columns,
)

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x85",
    "\x1c",
    "　",
    "'",
    "'s",
    "'ll",
    "re",
    "S",
    "a",
    "the",
    "12",
    "½",
]
FRAGMENTS += [
    "é",
    "́",
    "漢",
    "😀",
    "!",
    "=" * 40,
    "<|endoftext|>",
    "<|endof",
    "text|>",
    "\x00",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=60).map(
    "".join
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(tokenizer_path(ENCODING_TOKENIZER))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(tokenizer_path(ENCODING_TOKENIZER)))


def encode_streaming(vocabulary, text, buffer_bytes):
    """Return the token ids and the encoder's peak state size between buffers, in bytes."""
    encoder = StreamingEncoder(vocabulary)
    data = np.frombuffer(text.encode(), np.uint8)
    ids = []
    peak_state_bytes = 0
    for offset in range(0, len(data), buffer_bytes):
        ids += encoder.feed(data[offset : offset + buffer_bytes]).tolist()
        peak_state_bytes = max(peak_state_bytes, encoder.state_bytes)
    return ids + encoder.feed(data[:0], final=True).tolist(), peak_state_bytes


@settings(max_examples=150, deadline=None)
@given(text=TEXTS, buffer_bytes=st.integers(1, 80))
def test_token_ids_are_independent_of_buffer_boundaries(
    vocabulary, library, text, buffer_bytes
):
    assert (
        encode_streaming(vocabulary, text, buffer_bytes)[0] == library.encode(text).ids
    )


@pytest.mark.parametrize(
    "alphabet", ["a", "etaoinshr", " ", "0123456789", "=-*'", "漢字é", "\n"]
)
def test_encoder_state_is_bounded_by_lookahead_for_long_words(
    vocabulary, library, alphabet
):
    text = "".join(random.Random(0).choices(alphabet, k=8 * vocabulary.lookahead))
    ids, peak_state_bytes = encode_streaming(vocabulary, text, 997)
    assert np.array_equal(ids, library.encode(text).ids)
    assert peak_state_bytes < vocabulary.lookahead + 300


def test_character_classification_matches_reference(vocabulary, library):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x34000),
        *range(0xE0000, 0xE0200),
        sys.maxunicode,
    ]
    text = "".join(f"{chr(code_point)}'s " for code_point in code_points)
    assert np.array_equal(
        encode_streaming(vocabulary, text, 1 << 20)[0], library.encode(text).ids
    )


@settings(deadline=None)
@given(ids=st.lists(st.integers(90, 260) | st.integers(0, 50300), max_size=30))
def test_incremental_decoding_matches_reference(vocabulary, library, ids):
    decoder = StreamingDecoder(vocabulary)
    id_array = np.array(ids, np.int64)
    text = "".join(
        decoder.feed(id_array[i : i + 1], final=i == len(ids))
        for i in range(len(ids) + 1)
    )
    assert text == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("buffer_bytes", [5003, 1 << 21])
def test_round_trip_with_edge_cases_and_conflicting_columns(
    spark, vocabulary, library, buffer_bytes
):
    rng = random.Random(1)
    rows = generate_edge_case_corpus() + [
        (2000 + n, "".join(rng.choices(FRAGMENTS, k=rng.randrange(5))))
        for n in range(5000)
    ]
    encoded = encode_documents(
        with_conflicting_columns(documents(spark, rows)), vocabulary, True, buffer_bytes
    )
    expected = [
        (doc_id, library.encode(text or "").ids, text or "") for doc_id, text in rows
    ]
    assert_same_rows(records(encoded, "doc_id", "ids", "decoded"), expected)
    assert_same_rows(
        records(decode_documents(encoded, vocabulary), "doc_id", "text"),
        [row[::2] for row in expected],
    )


def test_decoding_skips_null_and_invalid_ids(spark, vocabulary):
    encoded = spark.createDataFrame(
        [(1, None), (2, [None, 64, -1])], "doc_id long, ids array<int>"
    )
    assert records(decode_documents(encoded, vocabulary), "doc_id", "text") == [
        (1, ""),
        (2, "a"),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_input_or_null_text_produces_no_ids(spark, vocabulary, rows):
    assert records(encode_documents(documents(spark, rows), vocabulary), "ids") == [
        ([],)
    ] * len(rows)


def test_rejects_unsupported_tokenizers(tmp_path):
    with pytest.raises(ConfigError, match="byte-level"):
        Vocabulary(tokenizer_path(COUNTING_TOKENIZER))
    tokenizer_config = json.loads(tokenizer_path(ENCODING_TOKENIZER).read_bytes())
    tokenizer_config["model"]["merges"].reverse()
    (tmp_path / "reversed.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ConfigError, match="earlier"):
        Vocabulary(tmp_path / "reversed.json")
