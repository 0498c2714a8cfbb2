"""Detect benchmark contamination by fuzzy matching benchmark items, or passages from them, against documents.

The CGK embedding is a random walk over a sequence: each step emits the current word, then advances by a random bit
that depends on the word and the step. Two walks misaligned by an edit tend to resynchronise, so a small edit
distance becomes a small Hamming distance (Chakraborty, Goldenberg and Koucký). Sampled positions of the embedding
serve as locality-sensitive hashing (LSH) keys (Zhang and Zhang, "EmbedJoin"), and every candidate is verified exactly.

Items are grouped by length. Each group slides a window over every document one word at a time, and embeds only the
windows that share enough bigrams with the benchmark for a match to be possible. Overlapping passages from longer
items are also indexed, because a question may leak without its answer, and deduplication may have removed part of
a leaked copy.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetloom.errors import ConfigError
from fleetloom.llm.arrays import (
    Texts,
    differs_from_previous,
    ngram_hashes,
    odd_multipliers,
    lengths_to_offsets,
    concat_ranges,
)
from fleetloom.llm.batches import Columns, map_batches, rebatch_by_size
from fleetloom.llm.documents import (
    id_and_text,
    restore_passthrough_columns,
    alias_passthrough_columns,
    text_digest,
    text_or_empty,
    join_text_results,
)
from fleetloom.llm.workspace import materialize_result

_MATCHES_SCHEMA = "doc_id long, digest string, item_id long, start int, end int, edits int, whole boolean"
_KEYS_PER_WALK, _SAMPLES_PER_KEY = 4, 3
_MOST_WALKS, _TRIALS = 512, 500
_WINDOW_GROWTH, _LONGEST_WINDOW = 1.25, 64
_EMBEDDING_CHUNK_SIZE = 1 << 20
_SLOTS_PER_HASH, _MOST_SLOT_BITS = 256, 23
_IS_WORD_BYTE = np.array([code > 127 or chr(code).isalnum() for code in range(256)])


@dataclass(frozen=True)
class MatchSettings:
    """Match thresholds and search parameters.

    Attributes:
        max_edit_percent: Maximum word insertions, deletions and substitutions per 100 words of the item, rounded down.
        passage_words: Longer items are also matched in passages of this length. Passages overlap so that any excerpt
            at least this long, minus the allowed edits, matches one of them (13 words by default).
        target_recall: Required recall for matches with the maximum number of random edits. Recall is higher for
            closer matches, and exact matches are always found.
        block_chars: Approximate size of each benchmark block to index and broadcast. Each block requires one scan of
            the documents. With the other defaults, an index uses about 35 bytes per character.
    """

    max_edit_percent: int = 20
    passage_words: int = 16
    target_recall: float = 0.99
    block_chars: int = 4 << 20

    def max_edits(self, n_words: int | np.ndarray) -> int | np.ndarray:
        return n_words * self.max_edit_percent // 100


def find_benchmark_items(
    docs: DataFrame, benchmark_df: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return the closest match for each benchmark item found in each row of ``docs``.

    Output columns are ``doc_id``, the text's ``digest``, ``item_id``, the word offsets ``start`` and ``end``, the edit
    distance ``edits``, and ``whole``, which is false if only a passage of the item matches. Case and punctuation are
    ignored. Documents and items whose text is null, empty or has no words never match. Items are deduplicated.
    """
    spark = docs.sparkSession
    texts_df = docs.select(*id_and_text(), text_digest().alias("digest"))
    items_df = benchmark_df.select(
        F.col("item_id").cast("long"), text_or_empty().alias("text")
    ).distinct()
    n_blocks = max(
        1,
        math.ceil(
            (items_df.agg(F.sum(F.length("text"))).first()[0] or 0)
            / settings.block_chars
        ),
    )
    match_dfs = []
    for block_id in range(n_blocks):
        block_items = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), n_blocks) == block_id
        ).toArrow()
        index_bc = spark.sparkContext.broadcast(_BenchmarkIndex(block_items, settings))
        match_dfs.append(
            materialize_result(
                map_batches(
                    texts_df, partial(_search_partition, index_bc), _MATCHES_SCHEMA
                ),
                "benchmark-matches",
            )
        )
        index_bc.destroy()
    return reduce(DataFrame.unionByName, match_dfs)


def flag_contaminated(
    docs: DataFrame, benchmark_df: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Add ``contaminated``, the sorted ``item_ids`` of full or partial matches, and ``min_edits`` (null if no match).

    The result depends only on the text, so duplicate rows and rows with a null id are flagged normally. Null or
    empty text is never flagged, and an empty benchmark flags nothing.
    """
    contaminated_df = (
        find_benchmark_items(docs, benchmark_df, settings)
        .groupBy("digest")
        .agg(
            F.count("*").alias("copies"),
            F.collect_set("item_id").alias("found"),
            F.min("edits").alias("min_edits"),
        )
    )
    flagged_df = join_text_results(
        alias_passthrough_columns(docs),
        materialize_result(contaminated_df, "contaminated"),
    ).withColumns(
        {
            "contaminated": F.isnotnull("found"),
            "item_ids": F.sort_array(F.coalesce("found", F.array())),
        }
    )
    return restore_passthrough_columns(
        flagged_df, docs, ["contaminated", "item_ids", "min_edits"]
    )


def cgk_embedding(
    words: np.ndarray, starts: np.ndarray, window: int, n_walks: int
) -> np.ndarray:
    """Return CGK embeddings indexed by (step, walk, window). A walk takes two steps per word on average."""
    multipliers = odd_multipliers(3, n_walks, 2 * window, 1)
    pointers = np.tile(starts, (n_walks, 1))
    last_positions = np.minimum(starts + window, len(words)) - 1
    embedding = np.empty((2 * window, n_walks, len(starts)), np.uint64)
    for step, current_words in enumerate(embedding):
        words.take(pointers, out=current_words, mode="clip")
        pointers += (current_words * multipliers[:, step] >> np.uint64(63)).view(
            np.int64
        )
        np.minimum(pointers, last_positions, out=pointers)
    return embedding


def _iter_lsh_keys(
    words: np.ndarray, starts: np.ndarray, window: int, n_walks: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of window starts with a row of LSH keys each. A key samples one position per embedding segment."""
    multipliers = odd_multipliers(4, n_walks, _KEYS_PER_WALK, _SAMPLES_PER_KEY)
    sampled_steps = (
        (np.arange(_SAMPLES_PER_KEY) + multipliers / 2.0**64)
        * 2
        * window
        / _SAMPLES_PER_KEY
    ).astype(int)
    walk_indices = np.arange(n_walks)[:, None, None]
    chunk_size = max(1, _EMBEDDING_CHUNK_SIZE // (n_walks * 2 * window))
    for offset in range(0, len(starts), chunk_size):
        chunk_starts = starts[offset : offset + chunk_size]
        samples = cgk_embedding(words, chunk_starts, window, n_walks)[
            sampled_steps, walk_indices
        ]
        yield chunk_starts, (samples * multipliers[..., None]).sum(axis=2).reshape(
            -1, len(chunk_starts)
        ).T


@cache
def walks_needed(window: int, settings: MatchSettings) -> int:
    """Estimate how many walks reach the target recall, by simulating random sequences with the maximum edits."""
    rng = np.random.default_rng(0)
    length = math.ceil(window * _WINDOW_GROWTH) - 1
    originals = rng.integers(0, 2**64, (_TRIALS, 2 * length), np.uint64)
    mutated = originals.copy()
    for sequence in mutated:
        words = list(sequence)
        for pos in sorted(
            rng.choice(length, settings.max_edits(length), replace=False), reverse=True
        ):
            words[pos : pos + 1] = ([], [~words[pos]], [~words[pos], words[pos]])[
                rng.integers(3)
            ]
        sequence[:length] = words[:length]
    starts, n_walks = np.arange(_TRIALS) * 2 * length, 1
    while n_walks <= _MOST_WALKS:
        batches = zip(
            *[
                _iter_lsh_keys(sequences.ravel(), starts, window, n_walks)
                for sequences in (originals, mutated)
            ],
            strict=True,
        )
        n_matched = sum(
            (original_keys == mutated_keys).any(axis=1).sum()
            for (_, original_keys), (_, mutated_keys) in batches
        )
        if n_matched >= settings.target_recall * _TRIALS:
            return n_walks
        n_walks = math.ceil(1.5 * n_walks)
    raise ConfigError(
        f"{_MOST_WALKS} walks do not reach the target recall of {settings}."
    )


class _HashFilter:
    """A single-hash Bloom filter: one lookup per hash, with possible false positives but no false negatives."""

    def __init__(self, hashes: np.ndarray):
        n_bits = min(
            (_SLOTS_PER_HASH * (len(hashes) + 1)).bit_length(), _MOST_SLOT_BITS
        )
        self._shift = np.uint64(64 - n_bits)
        self._taken = np.zeros(1 << n_bits, bool)
        self._taken[hashes >> self._shift] = True

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        return self._taken.take((hashes >> self._shift).view(np.int64))


class _Patterns:
    """Search patterns, stored as slices of the items' ``words``. Full items come first, followed by their passages."""

    def __init__(self, texts: pa.ChunkedArray, settings: MatchSettings):
        self.words, offsets = _hash_words(texts)
        lengths = np.diff(offsets)
        passage_length = settings.passage_words
        stride = settings.max_edits(passage_length) + 1
        n_passages = np.where(
            lengths > passage_length, 1 - (passage_length - lengths) // stride, 0
        )
        parent_items = np.repeat(np.arange(len(lengths)), n_passages)
        passage_offsets = np.minimum(
            stride * concat_ranges(np.zeros_like(n_passages), n_passages),
            lengths[parent_items] - passage_length,
        )
        self.items = np.concatenate([np.arange(len(lengths)), parent_items])
        self.starts = np.concatenate(
            [offsets[:-1], offsets[parent_items] + passage_offsets]
        )
        self.lengths = np.concatenate(
            [lengths, np.full(len(parent_items), passage_length)]
        )

    def __getitem__(self, number: int) -> np.ndarray:
        return self.words[
            self.starts[number] : self.starts[number] + self.lengths[number]
        ]


class _LengthGroup:
    """LSH index of the patterns that are at least ``window`` words long but shorter than the next group's window."""

    def __init__(
        self,
        window: int,
        pattern_ids: np.ndarray,
        patterns: _Patterns,
        settings: MatchSettings,
    ):
        starts = patterns.starts[pattern_ids]
        lengths = patterns.lengths[pattern_ids]
        self.window = window
        self.n_walks = walks_needed(window, settings)
        # Each edit changes at most two of a pattern's bigrams.
        self.least_pairs = (lengths - 1 - 2 * settings.max_edits(lengths)).min()
        self.longest_match = (lengths + settings.max_edits(lengths)).max()
        keys = np.concatenate(
            [
                keys
                for _, keys in _iter_lsh_keys(
                    patterns.words, starts, window, self.n_walks
                )
            ]
        )
        sort_order = np.argsort(keys, axis=None)
        self.keys = keys.ravel()[sort_order]
        self.members = pattern_ids[sort_order // keys.shape[1]].astype(np.int32)
        self.known_keys = _HashFilter(self.keys)

    def candidates(
        self, words: np.ndarray, cumulative_bigram_hits: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the (pattern, window) pairs that share an LSH key, packed as ``pattern_id * len(words) + start``."""
        hits_at_end = np.pad(cumulative_bigram_hits, (0, self.longest_match), "edge")[
            self.longest_match :
        ]
        starts = np.flatnonzero(
            hits_at_end - cumulative_bigram_hits >= self.least_pairs
        )
        for chunk_starts, keys in _iter_lsh_keys(
            words, starts, self.window, self.n_walks
        ):
            rows, columns = np.nonzero(self.known_keys.may_hold(keys))
            lower, upper = (
                np.searchsorted(self.keys, keys[rows, columns], side)
                for side in ("left", "right")
            )
            pattern_ids = self.members[concat_ranges(lower, upper - lower)].astype(
                np.int64
            )
            yield np.unique(
                pattern_ids * len(words) + np.repeat(chunk_starts[rows], upper - lower)
            )


class _BenchmarkIndex:
    """Search index over one block of benchmark items."""

    def __init__(self, items: pa.Table, settings: MatchSettings):
        self.settings = settings
        self.item_ids = items["item_id"].to_pylist()
        self.patterns = _Patterns(items["text"], settings)
        self.known_pairs = _HashFilter(ngram_hashes(self.patterns.words, 2))
        windows = [1]
        while (
            next_window := math.ceil(windows[-1] * _WINDOW_GROWTH)
        ) <= _LONGEST_WINDOW:
            windows.append(next_window)
        group_ids = np.searchsorted(windows, self.patterns.lengths, "right") - 1
        self.groups = [
            _LengthGroup(
                windows[group_id],
                np.flatnonzero(group_ids == group_id),
                self.patterns,
                settings,
            )
            for group_id in np.unique(group_ids[group_ids >= 0])
        ]

    def matches(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int, int, int, bool]]:
        """Yield ``(text_idx, item_id, start, end, edits, whole)`` for the best verified match per text and item."""
        full_matches, partial_matches = {}, {}
        for pattern_id, text_idx, first_start, last_start in self._candidates(
            words, offsets
        ):
            match_key = (text_idx, self.patterns.items[pattern_id])
            pattern = self.patterns[pattern_id]
            if match_key in full_matches:
                continue
            context_start = max(first_start - 2 * len(pattern), offsets[text_idx])
            context_end = min(last_start + 2 * len(pattern), offsets[text_idx + 1])
            context = words[context_start:context_end]
            max_edits = self.settings.max_edits(len(pattern))
            if len(set(pattern.tolist()).difference(context.tolist())) > max_edits:
                continue
            edits, start, end = find_closest_substring(pattern, context)
            if edits <= max_edits:
                best_matches = (
                    full_matches if pattern_id < len(self.item_ids) else partial_matches
                )
                match = (
                    edits,
                    context_start - offsets[text_idx] + start,
                    context_start - offsets[text_idx] + end,
                )
                best_matches[match_key] = min(match, best_matches.get(match_key, match))
        for (text_idx, item_idx), (edits, start, end) in (
            full_matches | partial_matches
        ).items():
            yield text_idx, self.item_ids[item_idx], start, end, edits, (
                text_idx,
                item_idx,
            ) in full_matches

    def _candidates(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield each (pattern, text) pair sharing an LSH key and its first and last window start, in pattern order."""
        cumulative_bigram_hits = lengths_to_offsets(
            self.known_pairs.may_hold(ngram_hashes(words, 2))
        )[: len(words)]
        candidates = [
            chunk
            for group in self.groups
            if len(words)
            for chunk in group.candidates(words, cumulative_bigram_hits)
        ]
        if not candidates:
            return
        pattern_ids, starts = np.divmod(np.sort(np.concatenate(candidates)), len(words))
        text_indices = np.searchsorted(offsets, starts, "right") - 1
        bounds = np.flatnonzero(
            np.append(differs_from_previous(pattern_ids, text_indices), True)
        )
        first_idx, last_idx = bounds[:-1], bounds[1:] - 1
        yield from zip(
            pattern_ids[first_idx],
            text_indices[first_idx],
            starts[first_idx],
            starts[last_idx],
            strict=True,
        )


def find_closest_substring(
    pattern: np.ndarray, words: np.ndarray
) -> tuple[int, int, int]:
    """Return the edit distance, start and end of the span of ``words`` closest to ``pattern`` (earliest if tied)."""
    # Each cell of the edit distance table is packed as edits * edit_cost + alignment start.
    edit_cost = len(words) + 1
    costs = np.arange(edit_cost)
    insertion_costs = np.arange(edit_cost) * edit_cost
    for word in pattern:
        substitution_costs = costs[:-1] + edit_cost * (words != word)
        costs = costs + edit_cost
        costs[1:] = np.minimum(costs[1:], substitution_costs)
        costs = np.minimum.accumulate(costs - insertion_costs) + insertion_costs
    end = int(costs.argmin())
    return *divmod(int(costs[end]), edit_cost), end


def _search_partition(
    index_bc: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in rebatch_by_size(batches, 2 << 20):
        if matches := list(index_bc.value.matches(*_hash_words(batch["text"]))):
            text_indices, *match_columns = map(list, zip(*matches, strict=True))
            doc_columns = {
                name: batch[name].take(text_indices) for name in ("doc_id", "digest")
            }
            yield doc_columns | dict(
                zip(
                    ("item_id", "start", "end", "edits", "whole"),
                    match_columns,
                    strict=True,
                )
            )


def _hash_words(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all case-folded alphanumeric words, and each text's offset into them."""
    casefolded = pa.array(
        [text.casefold() for text in column.to_pylist()], pa.large_string()
    )
    texts = Texts.of(
        pc.replace_substring_regex(casefolded, r"[^\x00-\x7f\pL\pM\pN]", " ")
    )
    words = texts.words(_IS_WORD_BYTE.take(texts.data))
    return words.hashes(), words.offsets
