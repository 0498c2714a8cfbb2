"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

from fleetloom.llm.near_dedup import SimilaritySettings, group_near_duplicates
from tests.llm.support import (
    assert_same_rows,
    documents,
    edited,
    lower_ascii,
    generate_edge_case_corpus,
    generate_text,
    records,
    with_conflicting_columns,
    split_words,
)


def get_shingles(text):
    words = tuple(split_words(lower_ascii(text)))
    return (
        {words[start : start + 5] for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def cluster_by_brute_force(rows):
    shingle_sets = [get_shingles(text) for _, text in rows]
    clusters = [{index} for index in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if (
            overlap
            and clusters[a] is not clusters[b]
            and 100 * overlap
            >= 75 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
        ):
            merged = clusters[a] | clusters[b]
            for index in merged:
                clusters[index] = merged
    for (doc_id, _), shingles, cluster in zip(
        rows, shingle_sets, clusters, strict=True
    ):
        min_doc_id = min(
            (rows[index][0] for index in cluster if rows[index][0] is not None),
            default=None,
        )
        yield doc_id, len(shingles), min_doc_id, doc_id == min_doc_id


def check(docs, rows):
    actual = records(
        group_near_duplicates(docs), "doc_id", "n_shingles", "component_id", "kept"
    )
    assert_same_rows(actual, cluster_by_brute_force(rows))


def test_handles_edge_cases_and_conflicting_columns(spark):
    numbers = [str(number) for number in range(300)]
    at_threshold = [(2000, " ".join(numbers[:79])), (2001, " ".join(numbers[:104]))]
    below_threshold = [
        (2002, " ".join(numbers[150:228])),
        (2003, " ".join(numbers[150:254])),
    ]
    rows = generate_edge_case_corpus() + at_threshold + below_threshold
    check(with_conflicting_columns(documents(spark, rows)), rows)


def test_finds_all_matches_in_hot_buckets_and_transitive_chains(spark, large_inputs):
    rng = random.Random(3)
    original = generate_text(rng, 120)
    passage = generate_text(rng, 60)
    chain = [generate_text(rng, 100)]
    while len(chain) < 60:
        chain.append(edited(rng, chain[-1], 2))
    near_duplicates = [edited(rng, original, rng.randint(1, 6)) for _ in range(250)]
    near_duplicates += [edited(rng, text, 2) for text in near_duplicates[:80]]
    overlapping_texts = [
        f"{generate_text(rng, rng.randint(4, 40))} {passage}" for _ in range(250)
    ]
    texts = near_duplicates + overlapping_texts + chain + [original] * 200
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    check(documents(spark, rows), rows)


def test_empty_input_returns_no_rows(spark):
    check(documents(spark, []), [])


def test_default_settings_derive_many_lsh_tables_from_few_minhashes():
    settings = SimilaritySettings()
    n_tables = settings.half_keys * (settings.half_keys - 1) // 2
    assert (settings.half_keys * settings.half_key_hashes, n_tables) == (81, 351)
