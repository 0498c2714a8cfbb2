"""Shared helpers for document DataFrames: text expressions, passthrough columns, deduplication and joins."""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetloom.operators.joins import lookup
from fleetloom.operators.skew import num_salt_buckets, will_be_broadcast

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def id_and_text() -> list[Column]:
    return [F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")]


def doc_id_sort_key() -> Column:
    """Return a sort key that orders by ``doc_id`` with nulls last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def text_digest() -> Column:
    return F.sha2(text_or_empty(), 256)


def alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Alias every column except ``doc_id`` and ``text`` to avoid name collisions with intermediate columns."""
    return docs.toDF(*_passthrough_aliases(docs)).withColumn(
        "text", F.col("text").cast("string")
    )


def restore_passthrough_columns(
    df: DataFrame, docs: DataFrame, added_columns: Sequence[str]
) -> DataFrame:
    """Undo :func:`alias_passthrough_columns`, selecting the columns of ``docs`` followed by ``added_columns``.

    An added column replaces any original column with the same name.
    """
    alias_pairs = zip(_passthrough_aliases(docs), docs.columns, strict=True)
    return df.select(
        *[
            F.col(alias).alias(name)
            for alias, name in alias_pairs
            if name.lower() not in added_columns
        ],
        *added_columns,
    )


def _passthrough_aliases(docs: DataFrame) -> list[str]:
    names = (name.lower() for name in docs.columns)
    return [
        name if name in ("doc_id", "text") else f"column_{i}"
        for i, name in enumerate(names)
    ]


def deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Return one row per distinct ``text``.

    Each row has a ``text_id``, the ``digest``, the number of ``copies``, the minimum ``doc_id`` and its sort key
    ``rank``. Partial aggregation removes duplicates within each task before the shuffle. Materialize the result
    before use so that the text ids are stable.
    """
    return (
        docs.select(text_digest().alias("digest"), *id_and_text())
        .groupBy("digest")
        .agg(
            F.first("text").alias("text"),
            F.count("*").alias("copies"),
            F.min("doc_id").alias("doc_id"),
        )
        .withColumns(
            {"rank": doc_id_sort_key(), "text_id": F.monotonically_increasing_id()}
        )
    )


def join_text_results(docs: DataFrame, results_df: DataFrame) -> DataFrame:
    """Left join per-text results to ``docs``. ``results_df`` must be materialized, with ``digest`` and ``copies``."""
    return join_summaries(
        docs.withColumn("digest", text_digest()), results_df, "digest", "copies"
    )


def join_results_and_text(
    docs: DataFrame, results_df: DataFrame, texts_df: DataFrame
) -> DataFrame:
    """Like :func:`join_text_results`, but keep ``text`` in the output without shuffling it.

    The text is dropped before the shuffle and joined back from ``texts_df``, the output of :func:`deduplicate_texts`
    bucketed by ``digest``. Rows with a hot key keep their own text, since joining them would skew a single bucket.
    """
    joined_df = join_text_results(
        docs.withColumn("has_text", F.isnotnull("text")), results_df
    )
    if will_be_broadcast(results_df):
        return joined_df.drop("has_text")
    is_hot_key = F.col("digest").isin(_find_hot_keys(results_df, "digest", "copies"))
    text_lookup_df = texts_df.select("digest", "text").hint("merge")
    restored_text = F.when(
        F.col("has_text"),
        F.coalesce("text", F.raise_error("The documents changed between two reads")),
    )
    non_hot_df = (
        joined_df.filter(~is_hot_key)
        .drop("text")
        .join(text_lookup_df, "digest", "left")
        .withColumn("text", restored_text)
    )
    return non_hot_df.unionByName(joined_df.filter(is_hot_key)).drop("has_text")


def join_summaries(
    df: DataFrame,
    summaries_df: DataFrame,
    join_key: str,
    count_col: str,
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to a materialized table with one row per ``join_key``, salting hot keys based on ``count_col``.

    Only hot keys are collected to the driver, and there are fewer of them than twice the number of shuffle partitions.
    """
    hot_keys = _find_hot_keys(summaries_df, join_key, count_col)
    # Spark estimates the size of exploded rows as if they were still arrays, so hint the join to avoid broadcasting them.
    summaries_df = summaries_df.hint(
        "broadcast" if will_be_broadcast(summaries_df) else "merge"
    )
    return lookup(df, summaries_df, join_key, how, hot_keys=hot_keys)


def _find_hot_keys(summaries_df: DataFrame, join_key: str, count_col: str) -> list:
    n_buckets = num_salt_buckets(summaries_df.sparkSession)
    threshold = F.greatest(
        summaries_df.agg(F.sum(count_col) / n_buckets).scalar(), F.lit(n_buckets)
    )
    return [
        row[join_key]
        for row in summaries_df.filter(F.col(count_col) > threshold)
        .select(join_key)
        .collect()
    ]
