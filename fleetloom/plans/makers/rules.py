"""Apply the maker rules and audit how well they fit the data.

Descriptions are heavily duplicated, so the audits aggregate by description first and clean each distinct value once.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetloom.config import MANUFACTURER_ALIAS_RULES, NOISE_WORDS
from fleetloom.functions.codes import flag_membership
from fleetloom.functions.names import (
    AliasRule,
    drop_noise_words,
    match_aliases,
    normalize_text,
)
from fleetloom.operators.cleaning import clean_names
from fleetloom.operators.graphs import connected_components
from fleetloom.operators.joins import lookup
from fleetloom.operators.similarity import find_similar_texts
from fleetloom.storage import materialize

# Shorter names are one edit away from too many unrelated ones.
MIN_SPELLING_LENGTH = 5


def with_maker(
    df: DataFrame,
    noise_words: Collection[str] = NOISE_WORDS,
    rules: Sequence[AliasRule] = MANUFACTURER_ALIAS_RULES,
) -> DataFrame:
    """Add the ``cleaned`` text of ``maker_description`` and the canonical ``maker``."""
    cleaned = clean_names(df, "maker_description", noise_words, into="cleaned")
    return cleaned.withColumn("maker", match_aliases("cleaned", rules))


def compute_token_frequencies(
    vehicles: DataFrame, noise_words: Collection[str] = NOISE_WORDS
) -> DataFrame:
    """Count each token's occurrences, the vehicles that have it, and those where it is the first non-noise token."""
    names = (
        _count_by_description(vehicles)
        .select(
            F.col("vehicles").alias("weight"),
            normalize_text("maker_description").alias("name"),
        )
        .withColumn(
            "lead", F.substring_index(drop_noise_words("name", noise_words), " ", 1)
        )
        .withColumn("tokens", F.split("name", " "))
    )
    is_first_use = F.array_position("tokens", F.col("token")) == F.col("position") + 1
    return (
        names.select("*", F.posexplode_outer("tokens").alias("position", "token"))
        .filter(F.isnotnull("token"))
        .groupBy("token")
        .agg(
            F.sum("weight").alias("occurrences"),
            F.sum(F.when(is_first_use, F.col("weight"))).alias("vehicles"),
            flag_membership("token", noise_words).alias("is_noise"),
            F.sum(
                F.when(
                    F.col("token") == F.col("lead"),
                    F.when(is_first_use, F.col("weight")),
                )
            ).alias("leads"),
        )
        .fillna({"leads": 0})
    )


def audit_rules(
    vehicles: DataFrame,
    noise_words: Collection[str] = NOISE_WORDS,
    rules: Sequence[AliasRule] = MANUFACTURER_ALIAS_RULES,
) -> DataFrame:
    """Count vehicles per rule: matched, matched first, shadowed, and matched first on only part of a word."""
    cleaned = F.col("cleaned")
    weight = F.col("vehicles")
    spellings = (
        clean_names(
            _count_by_description(vehicles),
            "maker_description",
            noise_words,
            into="cleaned",
        )
        .groupBy("cleaned")
        .agg(F.sum("vehicles").alias("vehicles"))
        .withColumn(
            "winner",
            F.coalesce(
                *[F.when(rule.matches(cleaned), n) for n, rule in enumerate(rules, 1)]
            ),
        )
    )

    def build_rule_stats(rule_no: int, rule: AliasRule):
        is_first_match = F.col("winner") == rule_no
        conditions = {
            "matched": rule.matches(cleaned),
            "won": is_first_match,
            "shadowed": rule.matches(cleaned) & ~is_first_match,
            "fragment_only": is_first_match & ~rule.matches_whole_words(cleaned),
        }
        return F.struct(
            F.lit(rule_no).alias("rule_no"),
            F.lit(rule.name).alias("maker"),
            *[
                F.zeroifnull(F.sum(F.when(condition, weight))).alias(name)
                for name, condition in conditions.items()
            ],
            F.count_if(is_first_match).alias("spellings"),
        )

    rule_stats = F.array(
        *[build_rule_stats(rule_no, rule) for rule_no, rule in enumerate(rules, 1)]
    )
    return spellings.agg(rule_stats.alias("rules")).select(F.inline("rules"))


def cluster_spellings(vehicles: DataFrame) -> DataFrame:
    """Cluster makers transitively at edit distance 1, and suggest the most frequent spelling in each cluster."""
    makers = (
        with_maker(_count_by_description(vehicles))
        .groupBy("maker")
        .agg(F.sum("vehicles").alias("vehicles"))
    )
    makers = materialize(makers, "makers").filter(F.isnotnull("maker"))
    typo_pairs = find_similar_texts(
        makers.filter(F.length("maker") >= MIN_SPELLING_LENGTH),
        [],
        "maker",
        max_edits=1,
    )
    components = connected_components(
        typo_pairs.select(F.col("text_a").alias("a"), F.col("text_b").alias("b"))
    )
    members = makers.join(
        components.withColumnRenamed("node", "maker"), "maker", "left"
    ).withColumn("component", F.coalesce("component", "maker"))
    members = materialize(members, "members")
    clusters = members.groupBy("component").agg(
        F.min_by("maker", F.struct(-F.col("vehicles"), "maker")).alias(
            "suggested_maker"
        ),
        F.count("*").alias("spellings"),
        F.sum("vehicles").alias("cluster_vehicles"),
    )
    return lookup(members, clusters, "component", "inner").drop("component")


def _count_by_description(vehicles: DataFrame) -> DataFrame:
    return vehicles.groupBy("maker_description").agg(F.count("*").alias("vehicles"))
