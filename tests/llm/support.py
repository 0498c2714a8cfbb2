"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Rows = list[tuple[int | None, str | None]]

_SYLLABLES = ["ka", "lo", "mi", "ne", "su", "ta", "vé", "ßo", "ri", "do", "漢", "pe"]

# Output and intermediate column names that must also be allowed in an input DataFrame.
CONFLICTING_COLUMN_NAMES = (
    "digest copies rank text_id spans found kept Kept_Text n_words n_tokens score labels statistics log_ratio "
    "size key held_out ids column_0 _left_salt contaminated a.b"
).split()


def generate_text(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def edited(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text after ``n_edits`` random word substitutions, insertions or deletions."""
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[], [generate_text(rng, 1)], [words[index], generate_text(rng, 1)]]
        )
    return " ".join(words)


def generate_edge_case_corpus(seed: int = 0) -> Rows:
    """Generate a corpus with duplicate texts, rows and ids, shared passages, periodic and very long texts, nulls and blanks."""
    rng = random.Random(seed)
    passage = generate_text(rng, 70)
    original = generate_text(rng, 150)
    repeated_passage = generate_text(rng, 60)
    texts = [
        None,
        "",
        " \t\n",
        "",
        "one",
        "ONE",
        "two  words",
        "a\x00b\xa0c d\x0be\x1cf",
        "a" * 900,
        "ab " * 400,
    ]
    texts += [
        original,
        original,
        original.replace(" ", "\n "),
        "ab " * 90,
        f"{repeated_passage} x {repeated_passage}",
        generate_text(rng, 120_000),
    ]
    texts += [edited(rng, original, n_edits) for n_edits in range(1, 12)]
    texts += [
        f"{generate_text(rng, rng.randrange(40))} {passage} {generate_text(rng, rng.randrange(40))}"
        for _ in range(25)
    ]
    texts += [generate_text(rng, rng.randrange(200)) for _ in range(20)] + [
        texts[15][-900:]
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    duplicate_row = (1000, generate_text(rng, 80))
    rows += [duplicate_row, duplicate_row, (1000, f"{duplicate_row[1]} more")]
    return rows + [(None, f"{repeated_passage} y"), (None, None), (-5, original)]


def documents(spark: SparkSession, rows: Rows, partitions: int = 3) -> DataFrame:
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(partitions)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *[F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def records(df: DataFrame, *columns: str) -> list[tuple]:
    table = df.select(*columns).toArrow()
    return in_order(zip(*[column.to_pylist() for column in table.columns], strict=True))


def in_order(rows) -> list[tuple]:
    return sorted(rows, key=repr)


def assert_same_rows(actual: list[tuple], expected) -> None:
    """Assert that the rows match, reporting only the first mismatch because a full diff of long texts takes minutes."""
    for actual_row, expected_row in zip_longest(actual, in_order(expected)):
        if actual_row != expected_row:
            raise AssertionError(f"{actual_row!r:.500} != {expected_row!r:.500}")


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()
