"""Tests for benchmark contamination detection, using a brute-force search as the reference."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fleetloom.llm.decontamination import (
    MatchSettings,
    find_closest_substring,
    find_benchmark_items,
    flag_contaminated,
)
from tests.llm.support import (
    assert_same_rows,
    documents,
    edited,
    generate_edge_case_corpus,
    generate_text,
    records,
    with_conflicting_columns,
)


def benchmark(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def distance(pattern, words, anywhere=False):
    row = [0] * (len(words) + 1) if anywhere else list(range(len(words) + 1))
    for pattern_word in pattern:
        previous_row, row = row, [row[0] + 1]
        for i, word in enumerate(words):
            row.append(
                min(
                    previous_row[i] + (pattern_word != word),
                    previous_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=8),
    st.lists(st.integers(0, 2), max_size=20),
)
def test_closest_substring_has_minimum_edit_distance(pattern, words):
    edits, start, end = find_closest_substring(np.array(pattern), np.array(words))
    assert (
        edits
        == distance(pattern, words, anywhere=True)
        == distance(pattern, words[start:end])
    )


def test_recall_meets_target_at_max_edit_distance(spark):
    rng = random.Random(0)
    items = [generate_text(rng, length) for length in [*range(8, 70), 100, 250]]
    cases = [(n % len(items), rng.choice([0, 0, 0, 3])) for n in range(1000)]
    rows, expected = [], set()
    for doc_id, (item_id, extra_edits) in enumerate(cases):
        words = items[item_id].split()
        text = f"{generate_text(rng, rng.randrange(9))} {edited(rng, items[item_id], len(words) // 5 + extra_edits)} {generate_text(rng, 5)}"
        rows.append((doc_id, text))
        if (edits := distance(words, text.split(), anywhere=True)) <= len(words) // 5:
            expected.add((doc_id, item_id, edits))
    matches = find_benchmark_items(
        documents(spark, rows), benchmark(spark, list(enumerate(items)))
    )
    actual = set(records(matches.filter("whole"), "doc_id", "item_id", "edits"))
    assert actual <= expected
    assert len(actual) >= MatchSettings().target_recall * len(expected) > 700


def test_passage_matches_agree_with_brute_force_search(spark):
    rng = random.Random(2)
    items = [generate_text(rng, length).split() for length in [*range(17, 70), 250]]
    rows, expected, long_overlap_ids = [], {}, set()
    for doc_id in range(800):
        item_id = doc_id % len(items)
        n_words = rng.choice([8, 12, 13, 13, 16, 19, 30])
        item = items[item_id]
        start = rng.randrange(max(len(item) - n_words, 0) + 1)
        text = " ".join(
            [
                generate_text(rng, rng.randrange(9)),
                *item[start : start + n_words],
                generate_text(rng, rng.randrange(9)),
            ]
        )
        rows.append((doc_id, text))
        passages = [
            item[offset : offset + 16]
            for offset in [*range(0, len(item) - 16, 4), len(item) - 16]
        ]
        is_full_match = distance(item, text.split(), anywhere=True) <= len(item) // 5
        if is_full_match or any(
            distance(passage, text.split(), anywhere=True) <= 3 for passage in passages
        ):
            expected[doc_id] = doc_id, item_id, is_full_match
        assert doc_id in expected or n_words < 13
        if n_words >= 19:
            long_overlap_ids.add(doc_id)
    matches = find_benchmark_items(
        documents(spark, rows), benchmark(spark, list(enumerate(map(" ".join, items))))
    )
    actual = records(matches, "doc_id", "item_id", "whole")
    assert len(actual) == len({match[0] for match in actual})
    assert {match[:2] for match in actual} <= {match[:2] for match in expected.values()}
    assert long_overlap_ids <= {match[0] for match in actual}
    assert (
        len(set(actual) & set(expected.values()))
        >= MatchSettings().target_recall * len(expected)
        > 500
    )


@pytest.mark.parametrize("block_chars", [150, 1 << 20])
def test_handles_edge_cases_and_conflicting_columns(spark, large_inputs, block_chars):
    # Synthetic benchmark questions.
    first = "Which straße leads from the old harbour to the northern gate of the town?"
    second = (
        "Name the three moons that circle the planet in the story, in order of size."
    )
    items = [
        (1, first),
        (1, first),
        (2, second),
        (3, None),
        (4, "?!"),
        (None, "An item without any id at all."),
    ]
    contaminated = {
        (2000, first.upper().replace(" ", " —\n")): ([1], 0),
        (2001, f"{generate_text(random.Random(1), 200_000)} “{second}”"): ([2], 0),
        (None, f"{second.replace('three', 'four')} {first.replace('old ', '')}"): (
            [1, 2],
            1,
        ),
        (2002, "an item without any id at all"): ([], 0),
    }
    clean = generate_edge_case_corpus() + [(2003, first[:35]), (2004, first[35:])]
    docs = with_conflicting_columns(documents(spark, clean + 2 * list(contaminated)))
    flagged = flag_contaminated(
        docs, benchmark(spark, items), MatchSettings(block_chars=block_chars)
    )
    expected = [(doc_id, False, [], None) for doc_id, _ in clean]
    expected += 2 * [
        (doc_id, True, *match) for (doc_id, _), match in contaminated.items()
    ]
    assert_same_rows(
        records(flagged, "doc_id", "contaminated", "item_ids", "min_edits"), expected
    )


def test_empty_tables(spark):
    rows = [(1, "some text")]
    assert flag_contaminated(documents(spark, []), benchmark(spark, rows)).count() == 0
    assert records(
        flag_contaminated(documents(spark, rows), benchmark(spark, [])), "contaminated"
    ) == [(False,)]
