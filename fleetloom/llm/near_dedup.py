"""Group near-duplicate documents by word shingle similarity, using MinHash LSH with tensored banding.

Each text gets a small set of half-keys, each built from a few minhashes. Every pair of half-keys forms the key of
one hash table, so the tables need only about the square root of the minhashes that independent bands would (Andoni
and Indyk; Christiani, "Fast locality-sensitive hashing frameworks").

Buckets are never expanded into all pairs. Each member is verified against the bucket's most central text (its hub).
If a bucket still spans several groups, its texts go through an exact similarity join with prefix filtering on their
rarest shingles (Xiao et al., "Efficient similarity joins for near duplicate detection"). Any two similar texts that
share a bucket therefore end up in the same connected component.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetloom.llm.arrays import (
    Texts,
    differs_from_previous,
    ngram_hashes,
    to_list_array,
    mix64,
    odd_multipliers,
    lengths_to_offsets,
    concat_ranges,
)
from fleetloom.llm.batches import Columns, map_batches, rebatch_by_size
from fleetloom.llm.documents import (
    deduplicate_texts,
    restore_passthrough_columns,
    alias_passthrough_columns,
    join_text_results,
    join_summaries,
)
from fleetloom.llm.workspace import Workspace, materialize_result
from fleetloom.operators.graphs import connected_components
from fleetloom.operators.joins import enrich, lookup
from fleetloom.operators.skew import find_hot_key_labels

_PAIR_COLUMNS = ("a", "group_a", "b", "group_b")


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Attributes:
        percent: Minimum Jaccard similarity of two shingle sets, as a percentage.
        half_key_hashes: Number of minhashes per half-key.
        miss_chance: Maximum probability that a pair exactly at the threshold shares no bucket.
    """

    shingle_words: int = 5
    percent: int = 75
    half_key_hashes: int = 3
    miss_chance: float = 1e-5

    @property
    def half_keys(self) -> int:
        """Minimum number of half-keys that satisfies ``miss_chance``. A pair is missed if fewer than two match."""
        match_prob = (self.percent / 100) ** self.half_key_hashes
        return next(
            n
            for n in count(2)
            if (1 - match_prob) ** (n - 1) * (1 - match_prob + n * match_prob)
            <= self.miss_chance
        )


def group_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the minimum id reachable over verified edges) and ``kept`` to ``docs``.

    ASCII letters are lowercased. A text shorter than the shingle size counts as one shingle. A null, empty or blank
    text has no shingles and forms its own component. A row is kept if its id equals its component id, so duplicate
    rows of that document are all kept. Null ids are linked like any other; a component with only null ids has a
    null id.
    """
    return restore_passthrough_columns(
        _assign_components(docs, settings), docs, ["n_shingles", "component_id", "kept"]
    )


def remove_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return the documents that :func:`group_near_duplicates` marks as kept, deduplicated by id and text."""
    return restore_passthrough_columns(
        _assign_components(docs, settings)
        .filter("kept")
        .dropDuplicates(["digest", "doc_id"]),
        docs,
        [],
    )


def _assign_components(docs: DataFrame, settings: SimilaritySettings) -> DataFrame:
    with Workspace(docs.sparkSession, "near-duplicates") as workspace:
        texts = workspace.store(deduplicate_texts(docs))
        sketch_fn = partial(_compute_minhash_sketches, settings)
        schema = "text_id long, n_shingles long, half_keys array<long>"
        sketches = workspace.store(
            map_batches(texts.select("text_id", "text"), sketch_fn, schema)
        )
        grouped = workspace.store(
            texts.select("text_id", "digest", "copies", "doc_id")
            .join(sketches.drop("half_keys"), "text_id")
            .join(
                _find_components(workspace, texts, sketches, settings),
                "text_id",
                "left",
            )
            .withColumn("component", F.coalesce("component", "text_id"))
        )
        component_stats = grouped.groupBy("component").agg(
            F.min("doc_id").alias("component_id"), F.count("*").alias("size")
        )
        labeled = join_summaries(
            grouped, workspace.store(component_stats), "component", "size"
        )
        text_results = materialize_result(
            labeled.select("digest", "copies", "n_shingles", "component_id"),
            "components",
        )
    return (
        join_text_results(alias_passthrough_columns(docs), text_results)
        .withColumn(
            "component_id",
            F.nvl2(
                F.col("n_shingles"), F.col("component_id"), F.col("doc_id").cast("long")
            ),
        )
        .withColumns(
            {
                "n_shingles": F.zeroifnull("n_shingles"),
                "kept": F.equal_null("doc_id", "component_id"),
            }
        )
    )


def _find_components(
    workspace: Workspace,
    texts: DataFrame,
    sketches: DataFrame,
    settings: SimilaritySettings,
) -> DataFrame:
    """Return ``text_id`` and ``component`` (the id of an arbitrary member) for the texts that share a bucket."""
    buckets = workspace.store(_find_shared_buckets(workspace, sketches))
    candidates = texts.select("text_id", "text").join(
        buckets.select("text_id").distinct(), "text_id"
    )
    shingle_sets = workspace.store(
        map_batches(
            candidates,
            partial(_compute_shingle_sets, settings),
            "text_id long, shingles array<long>",
        )
    )

    hub_pairs = workspace.store(
        buckets.select("text_id", "hub").toDF("a", "b").filter("a != b").distinct()
    )
    groups = connected_components(
        _verify_pairs(hub_pairs, shingle_sets, settings)
    ).toDF("text_id", "group")
    groups = shingle_sets.select("text_id").join(groups, "text_id", "left")
    groups = workspace.store(groups.withColumn("group", F.coalesce("group", "text_id")))

    members = (
        buckets.filter(F.col("size") > 2)
        .select("key", "text_id")
        .join(groups, "text_id")
    )
    unresolved = (
        _filter_by_key_aggregate(workspace, members, F.min("group") < F.max("group"))
        .select("text_id", "group")
        .distinct()
    )
    group_edges = _find_cross_group_edges(
        workspace,
        _build_prefix_index(
            workspace, shingle_sets.join(unresolved, "text_id"), settings
        ),
        shingle_sets,
        settings,
    )
    merged = lookup(
        groups, connected_components(group_edges).toDF("group", "component"), "group"
    )
    return merged.select("text_id", F.coalesce("component", "group").alias("component"))


def _find_shared_buckets(workspace: Workspace, sketches: DataFrame) -> DataFrame:
    """Return ``key``, ``text_id``, ``size`` and ``hub`` for the members of every bucket with at least two texts.

    A half-key unique to one text cannot be part of a shared key, so only shared half-keys are paired. A text's
    ``reach`` is the sum of their frequencies. The hub is the member with the highest reach, which among edited
    copies is the original.
    """
    half_keys = sketches.select("text_id", F.explode("half_keys").alias("key"))
    shared_half_keys = (
        _filter_by_key_aggregate(workspace, half_keys, F.count("*") > 1)
        .groupBy("text_id")
        .agg(
            F.sort_array(F.collect_list("key")).alias("halves"),
            F.sum("size").alias("reach"),
        )
    )
    members = (
        workspace.store(shared_half_keys.filter(F.size("halves") > 1))
        .select("*", F.posexplode("halves").alias("place", "first"))
        .select(
            "text_id",
            "reach",
            "first",
            F.explode(F.slice("halves", 1, F.col("place"))).alias("second"),
        )
        .select("text_id", "reach", F.xxhash64("first", "second").alias("key"))
    )
    # Pack reach and id into one decimal so Spark can use hash aggregation; a struct would force sort aggregation.
    scale = F.lit(10**18).cast("decimal(19)") * 10
    packed_max = F.max(F.col("reach").cast("decimal(15)") * scale + F.col("text_id"))
    return _filter_by_key_aggregate(
        workspace,
        members,
        F.count("*") > 1,
        (packed_max % scale).cast("long").alias("hub"),
    ).drop("reach")


def _filter_by_key_aggregate(
    workspace: Workspace, df: DataFrame, condition: Column, *aggregates: Column
) -> DataFrame:
    """Keep the rows whose ``key`` meets an aggregate condition, adding that key's ``size`` and ``aggregates``."""
    key_stats = df.groupBy("key").agg(
        F.count("*").alias("size"), *aggregates, condition.alias("wanted")
    )
    return join_summaries(
        df,
        workspace.store(key_stats.filter("wanted").drop("wanted")),
        "key",
        "size",
        "inner",
    )


def _build_prefix_index(
    workspace: Workspace, shingle_sets: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Index each text by every shingle (``key``) that could be its first match with a similar text in another group.

    With shingles ordered from rare to common, the overlap of two texts is bounded by the number of shingles either
    has from their first common one onward. This gives ``largest_partner``, the maximum size of a shingle set that
    can match at that position. Each row also has the key's ``leader`` (its most frequent group) and ``likeliest``
    (its text with the highest ``largest_partner``).
    """
    percent = settings.percent
    n_shingles = F.col("n_shingles")
    shingles = shingle_sets.select(
        "text_id",
        "group",
        F.size("shingles").cast("long").alias("n_shingles"),
        "shingles",
    )
    shingles = (
        workspace.store(shingles)
        .withColumn("key", F.explode("shingles"))
        .drop("shingles")
    )
    n_remaining = (
        F.row_number()
        .over(Window.partitionBy("text_id").orderBy(F.desc("size"), "key"))
        .cast("long")
    )
    prefixes = workspace.store(
        _filter_by_key_aggregate(workspace, shingles, F.min("group") < F.max("group"))
        .withColumn(
            "largest_partner",
            F.floor(n_remaining * (100 + percent) / percent) - n_shingles,
        )
        .filter(100 * F.col("largest_partner") >= percent * n_shingles)
        .drop("size")
    )
    min_size = F.min(n_shingles)
    max_partner_size = F.max("largest_partner")
    best_candidate = F.max(F.struct("largest_partner", "text_id", "group")).alias(
        "likeliest"
    )
    aggregates = (
        F.mode("group", True).alias("leader"),
        best_candidate,
        min_size.alias("smallest"),
        max_partner_size.alias("largest"),
    )
    return workspace.store(
        _filter_by_key_aggregate(
            workspace,
            prefixes,
            (F.min("group") < F.max("group")) & (min_size <= max_partner_size),
            *aggregates
        )
        .filter(
            (F.col("largest_partner") >= F.col("smallest"))
            & (n_shingles <= F.col("largest"))
        )
        .drop("size", "smallest", "largest")
    )


def _find_cross_group_edges(
    workspace: Workspace,
    prefixes: DataFrame,
    shingle_sets: DataFrame,
    settings: SimilaritySettings,
) -> DataFrame:
    """Return enough edges from group ``a`` to group ``b`` to connect all groups that contain similar texts.

    Members of a key's leader group never probe the index, so a large group of duplicates generates no internal
    pairs. Every other text is first compared with the key's ``likeliest`` text, and is joined with the remaining
    texts only if that does not match.
    """
    is_non_leader = F.col("group") != F.col("leader")
    leader_pairs = prefixes.filter(
        is_non_leader & (F.col("likeliest.group") == F.col("leader"))
    )
    leader_pairs = (
        leader_pairs.select("text_id", "group", "likeliest.text_id", "leader")
        .toDF(*_PAIR_COLUMNS)
        .distinct()
    )
    leader_matches = workspace.store(
        _verify_pairs(workspace.store(leader_pairs), shingle_sets, settings)
    )
    new_groups = leader_matches.groupBy(F.col("a").alias("text_id")).agg(
        F.min("group_b").alias("new_group")
    )
    regrouped = prefixes.join(new_groups, "text_id", "left").withColumn(
        "group", F.coalesce("new_group", "group")
    )

    skew_options = {
        "hot_keys": (),
        "right_hot_keys": find_hot_key_labels(prefixes, ["key"]),
    }
    endpoints = F.array("text_id", "group"), F.array("text_id_other", "group_other")
    pairs = (
        enrich(
            regrouped.filter(is_non_leader),
            regrouped,
            "key",
            "key",
            "inner",
            "_other",
            null_keys_match=False,
            **skew_options
        )
        .filter(
            "group != group_other AND n_shingles <= largest_partner_other AND n_shingles_other <= largest_partner"
        )
        .select(
            *[
                endpoint[i]
                for endpoint in (F.least(*endpoints), F.greatest(*endpoints))
                for i in range(2)
            ]
        )
    )
    other_matches = _verify_pairs(
        workspace.store(pairs.toDF(*_PAIR_COLUMNS).distinct()), shingle_sets, settings
    )
    return (
        leader_matches.unionByName(other_matches)
        .select("group_a", "group_b")
        .toDF("a", "b")
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Filter materialized candidate pairs to those whose exact Jaccard similarity meets the threshold."""
    with_sets = lookup(pairs, shingle_sets.toDF("a", "ours"), "a", "inner")
    with_sets = lookup(
        with_sets, shingle_sets.toDF("b", "theirs"), "b", "inner", keys_from=pairs
    )
    overlap = F.size(F.array_intersect("ours", "theirs")).cast("long")
    total_size = F.size("ours") + F.size("theirs")
    is_similar = (
        100 + settings.percent
    ) * overlap >= settings.percent * total_size.cast("long")
    return with_sets.filter(is_similar).select(*pairs.columns)


def _compute_shingle_sets(
    settings: SimilaritySettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for text_ids, shingles, offsets in _iter_shingles(batches, settings.shingle_words):
        yield {
            "text_id": text_ids,
            "shingles": to_list_array(offsets, shingles.view(np.int64)),
        }


def _compute_minhash_sketches(
    settings: SimilaritySettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    multipliers = odd_multipliers(1, settings.half_keys, settings.half_key_hashes)
    factors = multipliers.astype(np.uint32).ravel()
    for text_ids, shingles, offsets in _iter_shingles(batches, settings.shingle_words):
        # Multiplying by an odd number permutes the odd integers, which suffices as the shingles are already hashed.
        odd_hashes = shingles.astype(np.uint32) | np.uint32(1)
        minhashes = [
            np.minimum.reduceat(odd_hashes * factor, offsets[:-1]) for factor in factors
        ]
        salted_hashes = (
            np.transpose(minhashes).reshape(-1, *multipliers.shape) + multipliers
        )
        half_keys = mix64(salted_hashes).sum(axis=2).view(np.int64)
        row_offsets = np.arange(len(text_ids) + 1) * settings.half_keys
        yield {
            "text_id": text_ids,
            "n_shingles": np.diff(offsets),
            "half_keys": to_list_array(row_offsets, half_keys.ravel()),
        }


def _iter_shingles(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield text ids, distinct 64-bit shingle hashes per text, and offsets into them. Skip texts with no words."""
    for batch in rebatch_by_size(batches):
        words = Texts.of(batch["text"]).lower_ascii().words()
        n_words = np.diff(words.offsets)
        if not n_words.any():
            continue
        # Zero-pad short texts to the length of one shingle.
        padded_offsets = lengths_to_offsets(np.maximum(n_words, shingle_words))
        padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
        padded_hashes[concat_ranges(padded_offsets[:-1], n_words)] = words.hashes()
        shingles = ngram_hashes(padded_hashes, shingle_words)
        shingle_sets = [
            _unique_values(
                shingles[padded_offsets[i] : padded_offsets[i + 1] - shingle_words + 1]
            )
            for i in np.flatnonzero(n_words)
        ]
        yield batch["text_id"].filter(n_words > 0), np.concatenate(
            shingle_sets
        ), lengths_to_offsets([len(hashes) for hashes in shingle_sets])


def _unique_values(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[differs_from_previous(values)]
