"""Test that the text similarity search returns the same pairs as a brute-force comparison."""

import random

import duckdb
import pyarrow as pa
import pytest

from fleetloom.operators.similarity import find_similar_texts
from tests.support import collect_sorted_rows


def inject_typo(text: str, rng: random.Random) -> str:
    index = rng.randrange(len(text) + 1)
    return text[:index] + rng.choice(["", "a", "b"]) + text[index + rng.randrange(2) :]


def short_texts(rng: random.Random) -> set[str]:
    return {"".join(rng.choices("ab", k=rng.randrange(11))) for _ in range(500)}


def shared_ending(rng: random.Random) -> set[str]:
    names = [
        "".join(rng.choices("abcdefgh", k=5)) + " road transport company"
        for _ in range(700)
    ]
    return {*names, *(inject_typo(inject_typo(name, rng), rng) for name in names[:200])}


def long_texts(rng: random.Random) -> set[str]:
    text = "".join(rng.choices("ab", k=1500))
    return {
        text,
        *(inject_typo(text, rng) for _ in range(5)),
        *(inject_typo(inject_typo(text, rng), rng) for _ in range(5)),
    }


@pytest.mark.parametrize("max_edits", [1, 2])
@pytest.mark.parametrize("make_texts", [short_texts, shared_ending, long_texts])
def test_matches_brute_force_comparison(spark, make_texts, max_edits):
    rng = random.Random(6)
    names = sorted(make_texts(rng))
    texts = pa.table(
        {"area": ["busy"] * len(names) + ["quiet"] * 5, "name": names + names[:5]}
    )
    expected = duckdb.sql(f"""
        SELECT area, a.name, b.name, levenshtein(a.name, b.name) AS distance FROM texts a JOIN texts b USING (area)
        WHERE a.name < b.name AND distance <= {max_edits} ORDER BY ALL
    """).fetchall()
    assert expected
    assert (
        collect_sorted_rows(
            find_similar_texts(
                spark.createDataFrame(texts), ["area"], "name", max_edits
            )
        )
        == expected
    )
