"""Count tokens with a persistent cache, so each tokenizer encodes a given text only once, within and across runs."""

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fleetloom.errors import ConfigError
from fleetloom.llm.arrays import Texts, lengths_to_offsets
from fleetloom.llm.batches import Columns, map_batches, rebatch_by_size
from fleetloom.llm.documents import text_or_empty, join_summaries
from fleetloom.llm.workspace import Workspace, materialize_result
from fleetloom.storage import Folder, append_parquet

_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}
_CACHE_SCHEMA = "digest string, n_tokens long"
_BATCH_BYTES = 4 << 20
_WORD_CACHE_SIZE = 400_000
_WORDS_PER_CALL = 1024

# Normalizers that never operate across whitespace, and pre-tokenizers that also split on it and discard it.
_WORD_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_PRE_TOKENIZERS = (
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {"type": "BertPreTokenizer"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


@dataclass(frozen=True)
class TokenCounter:
    """Counts tokens using a tokenizer file that is read on the driver and broadcast to the executors."""

    library: str
    content: bytes

    @classmethod
    def from_file(cls, path: str | os.PathLike) -> "TokenCounter":
        path = Path(path)
        if path.suffix not in _LIBRARIES:
            raise ConfigError(
                f"A tokenizer file must end in {' or '.join(_LIBRARIES)}: {path}"
            )
        return cls(_LIBRARIES[path.suffix], path.read_bytes())

    @property
    def version_digest(self) -> str:
        """SHA-256 digest of the tokenizer file and the name and version of the library that loads it."""
        return hashlib.sha256(
            f"{self.library} {version(self.library)}\n".encode() + self.content
        ).hexdigest()

    @cached_property
    def ignores_spacing(self) -> bool:
        """Whether a text's token count is guaranteed to equal the sum of its words' token counts."""
        if self.library != "tokenizers":
            return False
        config = json.loads(self.content)
        normalizer = config["normalizer"] or {"normalizers": []}
        pre_tokenizer = config["pre_tokenizer"] or {}
        first_step, *remaining_steps = pre_tokenizer.get(
            "pretokenizers", [pre_tokenizer]
        )
        return (
            all(
                step in _WORD_NORMALIZERS
                for step in normalizer.get("normalizers", [normalizer])
            )
            and first_step in _WORD_PRE_TOKENIZERS
            and all(step["type"] == "ByteLevel" for step in remaining_steps)
            and all(
                token["content"].split() == [token["content"]]
                for token in config["added_tokens"]
            )
        )

    def normalised(self, text: Column) -> Column:
        """Normalize whitespace to improve the cache hit rate, provided this cannot change the token count."""
        return (
            F.trim(F.regexp_replace(text, r"\s{2,}|[\t-\r]", " "))
            if self.ignores_spacing
            else text
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        if not self.ignores_spacing:
            return np.array([len(self._encode(text.as_py())) for text in texts])
        words = Texts.of(texts).words()
        encoded = (
            words.texts.cut(words.starts, words.ends)
            .to_arrow()
            .cast(pa.large_string())
            .dictionary_encode()
        )
        counts = self._count_words(encoded.dictionary.to_numpy(zero_copy_only=False))[
            encoded.indices.to_numpy()
        ]
        return np.diff(lengths_to_offsets(counts)[words.offsets])

    def _count_words(self, words: np.ndarray) -> np.ndarray:
        counts = np.array([self._word_counts.get(word, -1) for word in words], np.int64)
        miss_indices = np.flatnonzero(counts < 0)
        for start in range(0, len(miss_indices), _WORDS_PER_CALL):
            batch_indices = miss_indices[start : start + _WORDS_PER_CALL]
            word_ids = self._encode(
                words[batch_indices].tolist(), is_pretokenized=True
            ).word_ids
            counts[batch_indices] = np.bincount(
                np.array(word_ids, np.int64), minlength=len(batch_indices)
            )
        indices_to_cache = miss_indices[: _WORD_CACHE_SIZE - len(self._word_counts)]
        self._word_counts.update(
            zip(words[indices_to_cache], counts[indices_to_cache].tolist(), strict=True)
        )
        return counts

    @cached_property
    def _word_counts(self) -> dict[str, int]:
        """Cached token counts for the first words a worker sees, which include nearly all common words."""
        return {}

    @cached_property
    def _encode(self) -> Callable:
        if self.library == "sentencepiece":
            return SentencePieceProcessor(model_proto=self.content).encode
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return partial(tokenizer.encode, add_special_tokens=False)


def count_tokens(docs: DataFrame, counter: TokenCounter, cache_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` (without added special tokens) and ``was_cached`` per document.

    Counts are cached under ``cache_dir``, keyed by the digests of the tokenizer version and the normalized text.
    Only distinct cache misses are encoded, and their counts are appended to the cache before this returns.
    Duplicate entries from concurrent runs are harmless.

    Null or empty text has zero bytes and zero tokens. Duplicate rows and rows with null ids are counted like any
    other row. Extra columns are ignored.
    """
    spark = docs.sparkSession
    cache_path = f"{cache_dir}/tokenizer={counter.version_digest}"
    text = text_or_empty()
    hashed_docs = docs.select(
        "doc_id",
        F.octet_length(text).cast("long").alias("n_bytes"),
        counter.normalised(text).alias("text"),
    ).withColumn("digest", F.sha2("text", 256))
    with Workspace(spark, "token-counts") as workspace:
        doc_keys = workspace.store(hashed_docs.drop("text"))
        cached = (
            _read_cache(spark, cache_path)
            .groupBy("digest")
            .agg(F.min("n_tokens").alias("cached"))
        )
        digests = workspace.store(
            doc_keys.groupBy("digest")
            .agg(F.count("*").alias("copies"))
            .join(cached, "digest", "left")
        )
        misses = workspace.store(digests.filter(F.isnull("cached")).drop("cached"))
        counts = digests.withColumn("n_tokens", F.col("cached"))
        if not misses.isEmpty():
            uncached = join_summaries(
                hashed_docs.select("digest", "text"),
                misses,
                "digest",
                "copies",
                "inner",
            )
            encode_fn = partial(
                _encode_cache_misses, spark.sparkContext.broadcast(counter)
            )
            new_counts = workspace.store(
                map_batches(
                    uncached.dropDuplicates(["digest"]), encode_fn, _CACHE_SCHEMA
                )
            )
            append_parquet(new_counts, cache_path)
            counts = digests.join(new_counts, "digest", "left").withColumn(
                "n_tokens", F.coalesce("cached", "n_tokens")
            )
        doc_counts = join_summaries(
            doc_keys, workspace.store(counts), "digest", "copies"
        )
        was_cached = F.isnotnull("cached").alias("was_cached")
        return materialize_result(
            doc_counts.select("doc_id", "n_bytes", "n_tokens", was_cached),
            "token-counts",
        )


def _read_cache(spark: SparkSession, cache_path: str) -> DataFrame:
    paths = [] if Folder(spark, cache_path).is_empty() else [cache_path]
    return spark.read.schema(_CACHE_SCHEMA).parquet(*paths)


def _encode_cache_misses(
    counter: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in rebatch_by_size(batches, _BATCH_BYTES):
        yield {
            "digest": batch["digest"],
            "n_tokens": counter.value.count(batch["text"]),
        }
