"""Test the built-in corpus queries on realistic data."""

import hashlib
import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pandas as pd
import pytest
from tokenizers import Tokenizer

from fleetloom.llm import queries, sql

EXPECTED_SCHEMAS = {
    queries.language_model_scores: "held_out:boolean,n_tokens:bigint,n_known:bigint,train_tokens:bigint,"
    "base_score:double,score:double",
    queries.token_counts: "n_bytes:bigint,n_tokens:bigint,over_limit:boolean",
    queries.substring_dedup: "n_words:bigint,n_removed:bigint,kept_sha256:string",
    queries.quality_rules: "n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,"
    "n_repeat_words:bigint,base_failed:boolean,kept:boolean,log_ratio:double",
    queries.benchmark_decontamination: "contaminated:boolean,n_items:bigint,items:string,min_edits:int",
    queries.license_scan: "n_words:bigint,n_base:bigint,first_word:bigint,last_word:bigint,base_labels:string,"
    "labels:string,score:double",
    queries.suffix_array_dedup: "n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string",
    queries.minhash_near_dedup: "n_shingles:bigint,component_id:bigint,kept:boolean",
    queries.bpe_round_trip: "n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    queries.quality_classifier: "held_out:boolean,score:double,predicted:int",
}
STATEMENTS = {
    queries.substring_dedup: sql.WITHOUT_REPEATED_WORDS,
    queries.suffix_array_dedup: sql.WITHOUT_REPEATED_BYTES,
    queries.minhash_near_dedup: sql.NEAR_DUPLICATE_GROUPS,
}


@pytest.fixture(scope="module")
def data_dir(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="module")
def results(spark, data_dir):
    """Map each query to a future of its schema and rows. Queries run concurrently, as each uses about one core."""

    def run_query(query):
        result_df = query(spark, str(data_dir))
        return result_df.schema.simpleString(), result_df.toArrow().sort_by("doc_id")

    with ThreadPoolExecutor(6) as pool:
        yield {query: pool.submit(run_query, query) for query in EXPECTED_SCHEMAS}


@pytest.fixture(scope="module")
def beside_inputs(results, data_dir):
    docs = pd.read_parquet(data_dir / "documents.parquet").merge(
        pd.read_parquet(data_dir / "labels.parquet"), "left"
    )
    return (
        lambda query: results[query]
        .result()[1]
        .to_pandas()
        .merge(docs, "outer", validate="one_to_one")
    )


def fold(doc_ids, n_folds):
    return doc_ids.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % n_folds)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def encode_with_reference_tokenizer(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(str(queries.tokenizer_path(tokenizer_name)))
    return [encoding.ids for encoding in tokenizer.encode_batch(list(texts))]


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=lambda query: query.__name__)
def test_one_row_per_document(results, data_dir, query):
    schema, table = results[query].result()
    assert schema == f"struct<doc_id:bigint,{EXPECTED_SCHEMAS[query]}>"
    assert table["doc_id"].to_pylist() == sorted(
        pd.read_parquet(data_dir / "documents.parquet").doc_id
    )


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_deduplication_matches_reference_sql(results, data_dir, query):
    with duckdb.connect() as connection:
        connection.read_parquet(str(data_dir / "documents.parquet")).create_view(
            "documents"
        )
        expected = connection.sql(STATEMENTS[query]).to_arrow_table().sort_by("doc_id")
    for actual_row, expected_row in zip(
        results[query].result()[1].to_pylist(), expected.to_pylist(), strict=True
    ):
        assert actual_row == expected_row


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    beside_inputs,
):
    scored_df = beside_inputs(queries.language_model_scores)
    held_out_df = scored_df[scored_df.held_out]
    assert scored_df.held_out.equals(fold(scored_df.doc_id, 7) == 2)
    assert set(scored_df.train_tokens) == {
        scored_df.n_tokens[~scored_df.held_out].sum()
    }
    assert (held_out_df.score > held_out_df.base_score).mean() > 0.9


def test_token_counts_and_ids_match_reference_tokenizer(beside_inputs):
    counts_df = beside_inputs(queries.token_counts)
    encoded_df = beside_inputs(queries.bpe_round_trip)
    assert (
        counts_df.n_tokens
        == [
            len(ids)
            for ids in encode_with_reference_tokenizer(
                queries.COUNTING_TOKENIZER, counts_df.text
            )
        ]
    ).all()
    assert counts_df.over_limit.equals(counts_df.n_tokens > 2048)
    digests = [
        sha256(",".join(map(str, ids)))
        for ids in encode_with_reference_tokenizer(
            queries.ENCODING_TOKENIZER, encoded_df.text
        )
    ]
    assert (
        encoded_df.ids_sha256 == digests
    ).all() and encoded_df.decoded_sha256.equals(encoded_df.text.map(sha256))


def test_rules_keep_high_quality_and_reject_low_quality_documents(beside_inputs):
    result_df = beside_inputs(queries.quality_rules)
    assert (
        result_df.kept[(result_df.quality == 1) & ~result_df.base_failed].mean() > 0.99
    )
    assert result_df.kept[result_df.quality == 0].mean() < 0.02


def test_classifier_has_high_per_class_recall_on_held_out_documents(beside_inputs):
    scored_df = beside_inputs(queries.quality_classifier)
    held_out_df = scored_df[scored_df.held_out & scored_df.quality.notna()]
    assert scored_df.held_out.equals(fold(scored_df.doc_id, 4) == 2)
    assert (held_out_df.predicted == held_out_df.quality).groupby(
        held_out_df.quality
    ).mean().min() > 0.9


def test_flags_exactly_the_documents_containing_benchmark_items(
    beside_inputs, data_dir
):
    flagged_df = beside_inputs(queries.benchmark_decontamination)
    benchmark_df = pd.read_parquet(data_dir / "benchmark.parquet")
    contains_item = flagged_df.text.str.casefold().map(
        lambda text: any(item in text for item in benchmark_df.text.str.casefold())
    )
    assert contains_item.any() and flagged_df.contaminated.equals(contains_item)
