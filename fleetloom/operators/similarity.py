"""Find every pair of texts within a few edits of each other without comparing all pairs.

Cut a text into pieces: k edits can touch at most k of them, so a similar text agrees with it once the
right k pieces are cut out of both. Only texts that share such a remainder are compared. Coarse pieces give
few remainders but short ones, which many texts may share, such as "transport". Those texts alone are cut
again twice as finely, until comparing the texts that share a remainder is cheaper than cutting once more.
The idea is that of Li, Deng, Wang and Feng, "Pass-Join: a partition-based method for similarity joins".
"""

from collections.abc import Sequence
from itertools import product
from math import comb

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetloom.operators.columns import union_all
from fleetloom.operators.joins import lookup
from fleetloom.operators.skew import num_salt_buckets
from fleetloom.storage import materialize


def find_similar_texts(
    texts: DataFrame, block: Sequence[str], column: str, max_edits: int
) -> DataFrame:
    """Pairs of different texts of one block that are at most ``max_edits`` edits apart.

    ``texts`` holds each non-null block and text once. Returns the block, ``text_a`` < ``text_b`` and their
    ``distance``.
    """
    texts = texts.select(*block, F.col(column).alias("text"))
    pieces, found = max_edits + 1, []
    while not found or not texts.isEmpty():
        # Partitions are counted out here because each text is about to become many rows.
        spread = texts.repartition(
            num_salt_buckets(texts.sparkSession), *block, "text"
        ).distinct()
        remainders = _remainder_signatures(spread, block, pieces, max_edits)
        sharing = (
            remainders.groupBy("signature")
            .agg(F.count("*").alias("sharers"), F.bool_or("is_own").alias("has_owner"))
            .filter((F.col("sharers") > 1) & F.col("has_owner"))
        )
        shared = materialize(
            lookup(remainders, sharing, "signature", "inner"), "remainders"
        )
        finer_cost = comb(2 * pieces, max_edits) * len(_length_deltas(max_edits))
        crowded = (F.col("sharers") > finer_cost) & (F.col("length") > pieces)
        found.append(_verify_pairs(shared.filter(~crowded), block, max_edits))
        texts = shared.filter(crowded).select(*block, "text")
        pieces = 2 * pieces
    return union_all(found).distinct()


def _length_deltas(max_edits: int) -> list[list[int]]:
    """By how much each edited piece of the shorter text of a pair can be longer in the other text."""
    options = product(range(-max_edits, max_edits + 1), repeat=max_edits)
    return [
        list(growth)
        for growth in options
        if sum(growth) >= 0 and sum(map(abs, growth)) <= max_edits
    ]


def _remainder_signatures(
    texts: DataFrame, block: Sequence[str], pieces: int, max_edits: int
) -> DataFrame:
    """The ``signature`` of each of a text's own remainders, and of those that a similar, no longer text has."""
    growth = [F.col("growth")[n] for n in range(max_edits)]
    rows = texts.withColumn("growth", F.explode(F.lit(_length_deltas(max_edits))))
    rows = rows.withColumn("length", F.length("text") - sum(growth))
    remainder = F.col("text")
    removed = F.lit(0)
    last_cut = F.lit(-1)
    cuts = []
    for n in range(max_edits):
        cut = F.col(f"cut_{n}")
        rows = rows.withColumn(
            f"cut_{n}",
            F.explode(F.sequence(last_cut + 1, F.lit(pieces - max_edits + n))),
        )
        start, stop = (
            F.floor(F.col("length").cast("long") * edge / pieces).cast("int")
            for edge in (cut, cut + 1)
        )
        remainder = F.overlay(
            remainder, F.lit(""), start - removed + 1, stop - start + growth[n]
        )
        removed, last_cut = removed + stop - start, cut
        cuts.append(cut)
    return rows.select(
        *block,
        "text",
        "length",
        F.xxhash64(*block, "length", *cuts, remainder).alias("signature"),
        (F.col("length") == F.length("text")).alias("is_own"),
    ).distinct()


def _verify_pairs(shared: DataFrame, block: Sequence[str], max_edits: int) -> DataFrame:
    keys = ["signature", *block]
    return (
        shared.filter("is_own")
        .join(shared.select(*keys, F.col("text").alias("other")), keys)
        .filter(F.col("text") != F.col("other"))
        .select(
            *block,
            F.least("text", "other").alias("text_a"),
            F.greatest("text", "other").alias("text_b"),
            F.levenshtein("text", "other", max_edits).alias("distance"),
        )
        .filter(F.col("distance") > 0)
    )
