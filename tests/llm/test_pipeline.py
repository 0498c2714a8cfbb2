"""Test that each pipeline stage takes effect on synthetic documents and edge-case inputs."""

import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from fleetloom.llm.queries import ENCODING_TOKENIZER, tokenizer_path
from tests.llm.support import (
    assert_same_rows,
    documents,
    edited,
    generate_text,
    records,
    with_conflicting_columns,
)

RNG = random.Random(0)
CLEAN = [generate_text(RNG, 150) for _ in range(40)]
PASSAGE = generate_text(RNG, 60)
ITEM = generate_text(RNG, 20)
LONG = " ".join(f"{generate_text(RNG, 1)}{n}" for n in range(60_000))


def with_metadata(docs):
    return docs.withColumns(
        {
            "lang": F.lit(None).cast("string"),
            "source": F.lit("web"),
            "n_chars": F.length("text").cast("long"),
        }
    )


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    # The low-quality documents and the benchmark item are synthetic test data.
    injected_rows = [
        *[(100 + n, generate_text(RNG, 150).replace(" ", "$$$ ")) for n in range(5)],
        (110, "too short"),
        (111, CLEAN[0]),
        (112, edited(RNG, CLEAN[1], 2)),
        (113, f"{generate_text(RNG, 150)} {edited(RNG, ITEM, 2)}"),
        (114, f"{CLEAN[38]}a{PASSAGE}"),
        (115, f"{CLEAN[39]}o{PASSAGE}"),
    ]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    with_metadata(
        documents(spark, [*enumerate(CLEAN[:38]), *injected_rows])
    ).write.parquet(f"{corpus_dir}/documents.parquet")
    spark.range(20).toDF("doc_id").withColumn("quality", F.lit(1)).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    documents(spark, [(1, ITEM)]).toDF("item_id", "text").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_only_clean_text_is_encoded(spark, data_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_path(ENCODING_TOKENIZER)))
    encoded = records(corpus_pipeline.run(spark, data_dir), "doc_id", "ids")
    expected = [*enumerate(CLEAN[:38]), (114, f"{CLEAN[38]}a"), (115, f"{CLEAN[39]}o")]
    assert_same_rows(
        [(doc_id, tokenizer.decode(ids)) for doc_id, ids in encoded], expected
    )


def test_detects_contamination_after_dedup_removes_part_of_benchmark_item(
    spark, tmp_path
):
    rng = random.Random(1)
    # Synthetic benchmark item. Its instructions also appear in another document, so deduplication removes them.
    instructions = generate_text(rng, 60)
    question = generate_text(rng, 20)
    item = f"{instructions} {question}"
    documents(spark, [(1, item)]).toDF("item_id", "text").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    docs = with_metadata(
        documents(spark, [(1, f"{CLEAN[0]} {item}"), (2, f"{CLEAN[1]} {instructions}")])
    )
    deduped_df = corpus_pipeline.cut_repeated_passages(spark, docs, str(tmp_path))
    assert records(
        corpus_pipeline.drop_contaminated(spark, deduped_df, str(tmp_path)), "doc_id"
    ) == [(2,)]


NULL = (50, None)
EMPTY = (51, "")
VERY_LONG = (52, LONG)
REPEATED = (53, CLEAN[0])
NO_ID = (None, CLEAN[1])
EDGE_CASE_ROWS = [NULL, EMPTY, VERY_LONG, REPEATED, REPEATED, NO_ID]
EXPECTED_ROWS_BY_STAGE = {
    corpus_pipeline.keep_good_documents: [VERY_LONG, REPEATED, REPEATED, NO_ID],
    corpus_pipeline.drop_near_duplicates: [NULL, EMPTY, VERY_LONG, REPEATED, NO_ID],
    corpus_pipeline.cut_repeated_passages: [NULL, EMPTY, VERY_LONG, NO_ID],
    corpus_pipeline.drop_contaminated: EDGE_CASE_ROWS,
}


@pytest.mark.parametrize(
    "stage", EXPECTED_ROWS_BY_STAGE, ids=lambda stage: stage.__name__
)
def test_handles_edge_cases_and_conflicting_columns(spark, data_dir, stage):
    docs = with_metadata(documents(spark, EDGE_CASE_ROWS))
    result_df = stage(spark, with_conflicting_columns(docs), data_dir)
    assert result_df.dtypes == docs.dtypes
    expected = [
        (doc_id, text, None, "web", text if text is None else len(text))
        for doc_id, text in EXPECTED_ROWS_BY_STAGE[stage]
    ]
    assert_same_rows(records(result_df, *docs.columns), expected)


def test_encodes_all_edge_case_rows(spark, data_dir):
    encoded_df = corpus_pipeline.encode(
        spark, with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), data_dir
    )
    has_tokens = [
        (doc_id, n_tokens > 0)
        for doc_id, n_tokens in records(encoded_df, "doc_id", "n_tokens")
    ]
    assert_same_rows(
        has_tokens, [(doc_id, bool(text)) for doc_id, text in EDGE_CASE_ROWS]
    )


def test_all_stages_handle_empty_input(spark, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, with_metadata(documents(spark, [])), data_dir).count() == 0
