"""Queries that run each corpus operator on a folder's full ``documents`` table, hashing output texts and token ids.

The folder also contains ``labels`` (``doc_id``, ``quality``) for a subset of the documents, and ``benchmark``
(``item_id``, ``text``).
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.errors import ConfigError
from fleetloom.llm.bpe import Vocabulary, encode_documents
from fleetloom.llm.decontamination import flag_contaminated
from fleetloom.llm.language_model import score_documents, train_language_model
from fleetloom.llm.licenses import scan_licenses
from fleetloom.llm.near_dedup import group_near_duplicates
from fleetloom.llm.quality_classifier import score_quality, train_quality_classifier
from fleetloom.llm.quality_rules import apply_quality_rules, fit_likelihood_ratios
from fleetloom.llm.substring_dedup import remove_repeated_words
from fleetloom.llm.suffix_dedup import remove_repeated_bytes
from fleetloom.llm.token_counts import TokenCounter, count_tokens
from fleetloom.sources.parquet import ParquetFolder
from fleetloom.storage import create_scratch_folder

COUNTING_TOKENIZER = "word_bpe_49k.json"
ENCODING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 2048
MIN_QUALITY_SCORE = 0.7


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a maximum-entropy model trained with 1 of 7 folds held out."""
    docs = _read_documents(spark, data_dir)
    held_out = _is_held_out(folds=7)
    model = train_language_model(docs.filter(~held_out))
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    cache_dir: str | None = None,
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context window. Uses an empty cache by default."""
    counter = TokenCounter.from_file(tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir))
    counts_df = count_tokens(
        _read_documents(spark, data_dir),
        counter,
        cache_dir or create_scratch_folder(spark, "token-cache"),
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word sequences that also occur in an earlier document, and summarise the result per document."""
    deduped_docs = remove_repeated_words(_read_documents(spark, data_dir))
    return deduped_docs.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each document as kept or rejected based on length, repetition and n-gram similarity to trusted documents."""
    docs = _read_documents(spark, data_dir)
    return apply_quality_rules(
        docs, fit_likelihood_ratios(docs, read_trusted_ids(spark, data_dir))
    ).drop("text")


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing a benchmark item or a passage of one (up to 20% edited) and list the matched items."""
    flagged_docs = flag_contaminated(
        _read_documents(spark, data_dir),
        ParquetFolder(data_dir).table(spark, "benchmark"),
    )
    n_items = F.size("item_ids").cast("long")
    items = F.array_join("item_ids", ",")
    return flagged_docs.select(
        "doc_id",
        "contaminated",
        n_items.alias("n_items"),
        items.alias("items"),
        "min_edits",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for licence phrases and notices."""
    licenses_df = scan_licenses(_read_documents(spark, data_dir))
    return licenses_df.withColumns(
        {name: F.array_join(name, ",") for name in ("base_labels", "labels")}
    ).drop("notices")


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 200-byte substrings that occur more than once in the corpus, and summarise the result per document."""
    deduped_docs = remove_repeated_bytes(_read_documents(spark, data_dir))
    n_spans = F.size("spans").cast("long")
    digest = F.sha2("kept_bytes", 256)
    return deduped_docs.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans.alias("n_spans"),
        digest.alias("kept_sha256"),
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the document kept from each group."""
    return group_near_duplicates(_read_documents(spark, data_dir)).drop("text")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's byte-level BPE token ids and of the text decoded from them."""
    vocabulary = Vocabulary(tokenizer_path(ENCODING_TOKENIZER, tokenizer_dir))
    return encode_documents(
        _read_documents(spark, data_dir), vocabulary, with_decoded=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out a quarter of the labels from training."""
    docs = _read_documents(spark, data_dir)
    held_out = _is_held_out(folds=4)
    labels = (
        ParquetFolder(data_dir)
        .table(spark, "labels")
        .select("doc_id", F.col("quality").alias("label"))
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    return score_quality(
        docs, train_quality_classifier(docs, labels.filter(~held_out))
    ).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``doc_id`` of each document labelled as high quality."""
    return (
        ParquetFolder(data_dir)
        .table(spark, "labels")
        .filter(F.col("quality") == 1)
        .select("doc_id")
    )


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    if not (folder := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ConfigError(f"Set TOKENIZER_DIR to the folder that holds {filename}.")
    return Path(folder, filename)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ParquetFolder(data_dir).table(spark, "documents").select("doc_id", "text")


def _is_held_out(folds: int) -> Column:
    return F.equal_null(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(2))
