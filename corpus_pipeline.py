"""Turn raw documents into training tokens: filter, deduplicate, decontaminate and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``labels`` and
``benchmark`` tables. Every stage except the last returns only ``DOCUMENT_COLUMNS``. No stage depends on ``lang``,
``source`` or ``n_chars``, so those may be null. Null text is treated as empty, and empty input yields empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.llm.bpe import Vocabulary, encode_documents
from fleetloom.llm.decontamination import flag_contaminated
from fleetloom.llm.near_dedup import remove_near_duplicates
from fleetloom.llm.quality_rules import apply_quality_rules, fit_likelihood_ratios
from fleetloom.llm.queries import ENCODING_TOKENIZER, tokenizer_path, read_trusted_ids
from fleetloom.llm.suffix_dedup import remove_repeated_bytes
from fleetloom.llm.workspace import Workspace, materialize_result
from fleetloom.session import build_session
from fleetloom.sources.parquet import ParquetFolder

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null or empty text. Duplicate rows get the same outcome."""
    scored_df = apply_quality_rules(
        docs, fit_likelihood_ratios(docs, read_trusted_ids(spark, sf_dir))
    )
    return scored_df.filter("kept").select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest ID per near-duplicate cluster. A document with no words is its own cluster."""
    return remove_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 200-byte substring that occurs more than once, and drop documents left empty as a result.

    Documents with nothing to remove pass through unchanged. Duplicate rows count as repeated text.
    """
    deduped_df = remove_repeated_bytes(docs.select(*DOCUMENT_COLUMNS))
    is_unchanged = F.col("n_removed") == 0
    return (
        deduped_df.filter(is_unchanged | (F.col("n_removed") < F.col("n_bytes")))
        .withColumn(
            "text", F.when(is_unchanged, F.col("text")).otherwise(F.col("kept_text"))
        )
        .withColumn(
            "n_chars",
            F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text")),
        )
        .select(*DOCUMENT_COLUMNS)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item. Null or empty text is kept; duplicate rows get the same outcome."""
    flagged_df = flag_contaminated(
        docs.select(*DOCUMENT_COLUMNS), ParquetFolder(sf_dir).table(spark, "benchmark")
    )
    return flagged_df.filter(~F.col("contaminated")).select(*DOCUMENT_COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens``, ``ids`` and the SHA-256 digest of the decoded text."""
    encoded_df = encode_documents(
        docs, Vocabulary(tokenizer_path(ENCODING_TOKENIZER)), with_decoded=True
    )
    n_tokens = F.size("ids").cast("long")
    digest = F.sha2("decoded", 256)
    return encoded_df.select(
        "doc_id", n_tokens.alias("n_tokens"), "ids", digest.alias("decoded_sha256")
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = ParquetFolder(sf_dir).table(spark, "documents")
    *cleaning_stages, (final_stage_name, final_stage) = STAGES
    with Workspace(spark, "corpus") as workspace:
        for _, stage in cleaning_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
        return materialize_result(final_stage(spark, docs, sf_dir), final_stage_name)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the token ids as Parquet")
    options = parser.parse_args()
    run(build_session("corpus-pipeline"), options.data_dir).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
