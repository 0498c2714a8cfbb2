"""Co-locate potentially duplicate text windows in one task, without shuffling a row per window.

A window's *anchor* is the minimum hash of its n-grams, so identical windows have the same anchor (winnowing;
Schleimer, Wilkerson and Aiken). Consecutive windows with the same anchor form a *passage*. Most anchors occur once,
and their passages are never extracted. The rest are partitioned by anchor and passed, in blocks of bounded size, to
a matcher that compares the actual contents. Hashes are used only for partitioning, so a collision adds work but
cannot cause a false positive.

An anchor with too many passages is salted across several blocks. The first copy of each passage in a block then
goes through another pass, anchored by longer n-grams, which separates distinct passages and reduces duplicates.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetloom.llm.arrays import (
    Texts,
    differs_from_previous,
    first_occurrences,
    odd_multipliers,
    parent_indices,
    concat_ranges,
    slice_by_size,
)
from fleetloom.llm.batches import (
    BATCH_BYTES,
    Columns,
    batch_to_columns,
    map_batches,
    rebatch_by_size,
)
from fleetloom.llm.documents import join_summaries
from fleetloom.llm.workspace import Workspace
from fleetloom.operators.skew import find_hot_key_labels, num_salt_buckets

BLOCK_BYTES = BATCH_BYTES

_LOCATIONS_SCHEMA = "anchor long, text_id long, rank long, start int, first_byte int, n_bytes int, recurs boolean"
_PASSAGES_SCHEMA = (
    "anchor long, text_id long, rank long, start int, salts long, content binary"
)
_MATCH_RESULTS_SCHEMA = (
    "text_id long, start int, end int, source_rank long, source_start int, "
    "anchor long, rank long, n_bytes int, recurs boolean, content binary"
)
_WINDOW_CHUNK_SIZE = 1 << 15
_MAX_PASSAGE_WINDOWS = 40
_SAMPLE_TEXTS_PER_SALT = 50
_POSITION_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class PassageBlock:
    """A block of passages sorted by ascending document rank (``ranks``)."""

    passages: Texts
    ranks: np.ndarray


@dataclass(frozen=True)
class Matches:
    """Repeated spans in a block, identified by passage index and offset, with their source locations if known."""

    passage: np.ndarray
    offset: np.ndarray
    length: np.ndarray
    source_passage: np.ndarray | None = None
    source_offset: np.ndarray | None = None


@dataclass(frozen=True)
class SearchSettings:
    """Match criteria and block-level settings for the repeated span search.

    Attributes:
        window: Minimum match length, in words if ``by_words`` and otherwise in bytes.
        earlier_only: If true, a span is a repeat only when it also occurs in a lower-ranked document. Otherwise
            any other occurrence counts.
        block_bytes: An anchor is salted when its passages total more than this many bytes.
    """

    window: int
    by_words: bool
    earlier_only: bool
    matcher: Callable[[PassageBlock, int], Matches]
    block_bytes: int = BLOCK_BYTES

    def gram(self, pass_no: int) -> int:
        """Return the n-gram size: half a window at first, with the gap to a full window shrinking 8x per pass."""
        return max(1, self.window - (self.window + 1) // 2 // 8**pass_no)


def find_repeats(
    workspace: Workspace, texts: DataFrame, settings: SearchSettings
) -> DataFrame:
    """Find repeated spans in deduplicated texts.

    Returns ``text_id``, ``start``, ``end``, ``source_rank`` and ``source_start``. Spans may overlap, and their union
    covers exactly the repeated windows. ``texts`` is not shuffled if it is stored bucketed by ``digest``.
    """
    passages = _extract_candidate_passages(workspace, texts, settings)
    repeats_by_pass = []
    for pass_no in count():
        salt = F.pmod(F.xxhash64("text_id", "start", F.lit(pass_no)), F.col("salts"))
        partitioned = (
            passages.withColumn("salt", salt)
            .repartition("anchor", "salt")
            .sortWithinPartitions("anchor", "salt")
        )
        results = workspace.store(
            map_batches(
                partitioned,
                partial(_match_blocks, settings, pass_no),
                _MATCH_RESULTS_SCHEMA,
            )
        )
        repeats = results.filter(F.isnotnull("end"))
        repeats_by_pass.append(
            repeats.select("text_id", "start", "end", "source_rank", "source_start")
        )
        unresolved = results.filter(F.isnotnull("anchor")).drop(
            "end", "source_rank", "source_start"
        )
        if unresolved.isEmpty():
            return reduce(DataFrame.unionByName, repeats_by_pass)
        passages = _filter_shared_anchors(workspace, unresolved, settings)


def _extract_candidate_passages(
    workspace: Workspace, texts: DataFrame, settings: SearchSettings
) -> DataFrame:
    with Workspace(texts.sparkSession, "anchors") as anchor_workspace:
        locations = _compute_anchors(texts, settings)
        if hot_anchors := _hot_anchors(anchor_workspace, texts, settings):
            locations, is_hot = anchor_workspace.store(locations), F.col("anchor").isin(
                hot_anchors
            )
            shared = _filter_shared_anchors_unsalted(
                locations.filter(~is_hot), settings
            ).unionByName(
                _filter_shared_anchors(
                    anchor_workspace, locations.filter(is_hot), settings
                ).drop("size")
            )
        else:
            shared = _filter_shared_anchors_unsalted(locations, settings)
        location = F.struct("anchor", "start", "first_byte", "n_bytes", "salts")
        locations_by_text = shared.groupBy("text_id").agg(
            F.collect_list(location).alias("places")
        )
        locations_by_text = workspace.store(
            locations_by_text.join(texts.select("text_id", "digest"), "text_id").drop(
                "text_id"
            )
        )
    candidates = texts.join(locations_by_text, "digest").select(
        "text_id", "rank", "text", "places"
    )
    return map_batches(candidates, _extract_passages, _PASSAGES_SCHEMA)


def _compute_anchors(texts: DataFrame, settings: SearchSettings) -> DataFrame:
    return map_batches(
        texts.select("text_id", "rank", "text"),
        partial(_anchor_texts, settings),
        _LOCATIONS_SCHEMA,
    )


def _hot_anchors(
    workspace: Workspace, texts: DataFrame, settings: SearchSettings
) -> list[int]:
    """Estimate from a sample which anchors are too frequent for one task. This only affects partitioning."""
    fraction = min(
        1.0,
        _SAMPLE_TEXTS_PER_SALT
        * num_salt_buckets(texts.sparkSession)
        / max(texts.count(), 1),
    )
    return find_hot_key_labels(
        workspace.store(
            _compute_anchors(texts.sample(fraction, seed=0), settings).select("anchor")
        ),
        ["anchor"],
    )


def _filter_shared_anchors_unsalted(
    locations: DataFrame, settings: SearchSettings
) -> DataFrame:
    """Like :func:`_filter_shared_anchors`, but in one shuffle instead of two, by sending each anchor to one task.

    Ranks are excluded from the shuffle, so texts of equal rank count as sharing an anchor until the matcher
    compares them.
    """
    anchor_window = Window.partitionBy("anchor")
    n_passages = F.count("*").over(anchor_window)
    if settings.earlier_only:
        is_shared = F.min("text_id").over(anchor_window) < F.max("text_id").over(
            anchor_window
        )
    else:
        is_shared = (n_passages > 1) | F.bool_or("recurs").over(anchor_window)
    n_salts = _salt_count(F.sum("n_bytes").over(anchor_window), n_passages, settings)
    return (
        locations.withColumns({"salts": n_salts, "shared": is_shared})
        .filter("shared")
        .drop("shared")
    )


def _filter_shared_anchors(
    workspace: Workspace, locations: DataFrame, settings: SearchSettings
) -> DataFrame:
    """Keep the locations whose anchor could yield a repeat, adding its number of salt buckets as ``salts``."""
    if settings.earlier_only:
        is_shared = F.min("rank") < F.max("rank")
    else:
        is_shared = (F.count("*") > 1) | F.bool_or("recurs")
    n_salts = _salt_count(F.sum("n_bytes"), F.count("*"), settings)
    anchor_stats = locations.groupBy("anchor").agg(
        F.count("*").alias("size"), n_salts.alias("salts"), is_shared.alias("shared")
    )
    return join_summaries(
        locations,
        workspace.store(anchor_stats.filter("shared").drop("shared")),
        "anchor",
        "size",
        "inner",
    )


def _salt_count(
    n_bytes: Column, n_passages: Column, settings: SearchSettings
) -> Column:
    # Target at least four passages per salt bucket so deduplication makes progress even with very small blocks.
    return F.ceil(F.least(n_bytes / settings.block_bytes, n_passages / 4))


def _anchor_texts(
    settings: SearchSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in rebatch_by_size(batches):
        text_idx, locations = _locate_passages(
            Texts.of(batch["text"]), settings, pass_no=0
        )
        yield locations | {
            name: batch[name].take(text_idx) for name in ("text_id", "rank")
        }


def _extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in rebatch_by_size(batches):
        texts = Texts.of(batch["text"])
        all_locations = pa.RecordBatch.from_struct_array(batch["places"].flatten())
        all_text_idx = pc.list_parent_indices(batch["places"]).to_numpy()
        for chunk in slice_by_size(all_locations["n_bytes"].to_numpy(), BATCH_BYTES):
            text_idx = all_text_idx[chunk]
            locations = {
                name: column.to_numpy()
                for name, column in batch_to_columns(all_locations[chunk]).items()
            }
            text_metadata = {
                name: batch[name].take(text_idx) for name in ("text_id", "rank")
            }
            yield locations | text_metadata | {
                "content": _slice_contents(texts, text_idx, locations)
            }


def _match_blocks(
    settings: SearchSettings, pass_no: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield the repeated spans, and the passages of salted anchors that still need comparing across salt buckets."""
    for block in _iter_blocks(batches):
        block = block.sort_by([("rank", "ascending"), ("start", "ascending")])
        ranks = block["rank"].to_numpy()
        starts = block["start"].to_numpy()
        matches = settings.matcher(
            PassageBlock(Texts.of(block["content"]), ranks), settings.window
        )
        start = starts[matches.passage] + matches.offset
        repeats = {
            "text_id": block["text_id"].take(matches.passage),
            "start": start,
            "end": start + matches.length,
        }
        if matches.source_passage is not None:
            repeats["source_rank"] = ranks[matches.source_passage]
            repeats["source_start"] = (
                starts[matches.source_passage] + matches.source_offset
            )
        yield repeats
        unresolved = _deduplicate_passages(
            block.filter(pc.greater(block["salts"], 1)), settings, pass_no
        )
        for salted_batch in rebatch_by_size([unresolved], BATCH_BYTES // 4, "content"):
            yield batch_to_columns(
                _deduplicate_passages(
                    _reanchor_passages(salted_batch, settings, pass_no + 1),
                    settings,
                    pass_no + 1,
                )
            )


def _reanchor_passages(
    batch: pa.RecordBatch, settings: SearchSettings, pass_no: int
) -> pa.RecordBatch:
    contents = Texts.of(batch["content"])
    passage_idx, locations = _locate_passages(contents, settings, pass_no)
    locations["start"] += batch["start"].to_numpy()[passage_idx]
    text_metadata = {
        name: batch[name].take(passage_idx) for name in ("text_id", "rank")
    }
    return pa.record_batch(
        locations
        | text_metadata
        | {"content": _slice_contents(contents, passage_idx, locations)}
    )


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted passages into small blocks without splitting an (anchor, salt) group."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        group_starts = np.flatnonzero(
            differs_from_previous(
                combined["anchor"].to_numpy(), combined["salt"].to_numpy()
            )
        )
        group_bytes = np.add.reduceat(
            pc.binary_length(combined["content"]).to_numpy(), group_starts
        )
        bounds = np.append(group_starts, len(combined))
        blocks = [
            combined[bounds[groups.start] : bounds[groups.stop]]
            for groups in slice_by_size(group_bytes, BATCH_BYTES)
        ]
        yield from blocks[:-1]
        pending = blocks[-1:]
    yield from pending


def _deduplicate_passages(
    batch: pa.RecordBatch, settings: SearchSettings, pass_no: int
) -> pa.RecordBatch:
    """Drop passages fully matched by an identical passage, which represents them in later passes.

    Once the n-gram spans the whole window, passages with the same anchor differ only in how many times they contain
    that window, so the anchor is used as the deduplication key.
    """
    dedup_keys = batch[
        "anchor" if settings.gram(pass_no) == settings.window else "content"
    ]
    order = batch["rank"].to_numpy() if settings.earlier_only else np.arange(len(batch))
    return batch.filter(order == order[first_occurrences(dedup_keys)])


def _slice_contents(texts: Texts, text: np.ndarray, locations: Columns) -> pa.Array:
    byte_starts = texts.offsets[text] + locations["first_byte"]
    return texts.cut(byte_starts, byte_starts + locations["n_bytes"]).to_arrow()


def _locate_passages(
    texts: Texts, settings: SearchSettings, pass_no: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Split texts into passages and return each passage's text index, anchor and location within that text."""
    words = texts.words() if settings.by_words else None
    symbols, offsets = (
        (words.hashes(), words.offsets) if words else (texts.data, texts.offsets)
    )
    text_idx, first, last, anchor, may_recur = _find_anchor_runs(
        symbols, offsets, settings.window, settings.gram(pass_no), pass_no
    )
    first_byte, end_byte = (
        (words.starts[first], words.ends[last]) if words else (first, last + 1)
    )
    return text_idx, {
        "anchor": anchor.view(np.int64),
        "start": first - offsets[text_idx],
        "first_byte": first_byte - texts.offsets[text_idx],
        "n_bytes": end_byte - first_byte,
        "recurs": may_recur,
    }


def _find_anchor_runs(
    symbols: np.ndarray,
    offsets: np.ndarray,
    window_size: int,
    ngram_size: int,
    seed: int,
) -> tuple[np.ndarray, ...]:
    """Return each passage's text index, first and last symbol index, anchor, and whether the anchor may recur in it."""
    n_windows = np.maximum(np.diff(offsets) - window_size + 1, 0)
    max_run_length = _MAX_PASSAGE_WINDOWS * window_size
    n_chunks = -(-n_windows // max_run_length)
    chunk_starts = np.repeat(offsets[:-1], n_chunks) + max_run_length * concat_ranges(
        np.zeros_like(n_chunks), n_chunks
    )
    ends = offsets[:-1] + n_windows
    change_points, minimizers = _find_minimizer_changes(
        symbols, window_size, ngram_size, seed
    )

    split_points = np.sort(
        np.concatenate([change_points, chunk_starts, ends]), kind="stable"
    )
    split_points = split_points[differs_from_previous(split_points)]
    text_idx = parent_indices(np.searchsorted(split_points[:-1], offsets))
    valid_idx = np.flatnonzero(split_points[:-1] < ends[text_idx])
    starts = split_points[valid_idx]
    stops = split_points[valid_idx + 1]
    text_idx = text_idx[valid_idx]
    anchors = minimizers[np.searchsorted(change_points, starts, "right") - 1]

    bounds = np.flatnonzero(
        np.append(
            differs_from_previous(
                anchors, text_idx, (starts - offsets[text_idx]) // max_run_length
            ),
            True,
        )
    )
    run_first, run_last = bounds[:-1], bounds[1:] - 1
    return (
        text_idx[run_first],
        starts[run_first],
        stops[run_last] + window_size - 2,
        anchors[run_first],
        run_last > run_first,
    )


def _find_minimizer_changes(
    symbols: np.ndarray, window_size: int, ngram_size: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window indices where the minimizer (lowest-hash n-gram) changes position, and its hash at each."""
    base = int(odd_multipliers(seed, 1)[0])
    chunk_size = min(len(symbols), _WINDOW_CHUNK_SIZE + window_size - 1)
    powers, inverses = (
        np.cumprod(np.full(chunk_size, factor, np.uint64))
        for factor in (base, pow(base, -1, 2**64))
    )
    inverses *= np.uint64(base)
    positions = np.arange(chunk_size, dtype=np.uint64)
    prefix_sums = np.zeros(chunk_size + 1, np.uint64)
    change_points = [np.zeros(0, np.int64)]
    minimizers = [np.zeros(0, np.uint64)]
    for chunk_start in range(0, len(symbols) - window_size + 1, _WINDOW_CHUNK_SIZE):
        chunk = symbols[chunk_start : chunk_start + chunk_size]
        ngram_count = len(chunk) - ngram_size + 1
        np.cumsum(chunk * powers[: len(chunk)], out=prefix_sums[1 : len(chunk) + 1])
        hashes = (
            prefix_sums[ngram_size : ngram_size + ngram_count]
            - prefix_sums[:ngram_count]
        ) * inverses[:ngram_count]
        minima = _sliding_minimum(
            (hashes & ~_POSITION_MASK) | positions[:ngram_count],
            window_size - ngram_size + 1,
        )
        changed_idx = np.flatnonzero(differs_from_previous(minima))
        change_points.append(chunk_start + changed_idx)
        minimizers.append(hashes[minima[changed_idx] & _POSITION_MASK])
    return np.concatenate(change_points), np.concatenate(minimizers)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
