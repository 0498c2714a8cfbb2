"""Learn noise words and alias rules from the vehicle data, without a manually maintained list as input.

A vehicle's make is entered independently of its free-text maker description, so it can serve as the label.
A word is noise if it occurs with many makes and is a weak predictor of the make. The phrase that remains after
removing noise words from a description is an alias of a make if it nearly always occurs with that make.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetloom.config import MANUFACTURER_ALIAS_RULES, NOISE_WORDS
from fleetloom.errors import ConfigError
from fleetloom.functions.names import (
    AliasRule,
    drop_noise_words,
    match_aliases,
    normalize_text,
)
from fleetloom.functions.nulls import nullify_null_tokens
from fleetloom.operators.joins import lookup
from fleetloom.storage import materialize

NOISE, ALIAS = "noise", "alias"


@dataclass(frozen=True)
class EvidenceThresholds:
    """Thresholds that a proposed noise word or alias must meet.

    Attributes:
        min_vehicles: Minimum number of vehicles supporting a proposal.
        min_confidence: Minimum share of vehicles that must agree on the make, to accept an alias or impute by model.
        min_alias_length: Minimum alias length. Rules match substrings, so short aliases cause false positives.
        min_noise_makes: Minimum number of distinct makes that a noise word must occur with.
        max_noise_bias: Maximum share of a noise word's vehicles that may belong to a single make.
    """

    min_vehicles: int = 3
    min_confidence: float = 0.8
    min_alias_length: int = 4
    min_noise_makes: int = 3
    max_noise_bias: float = 0.6


def learn_maker_rules(
    vehicles: DataFrame, thresholds: EvidenceThresholds = EvidenceThresholds()
) -> DataFrame:
    """Propose noise words and aliases based on the vehicle data.

    Returns ``kind``, ``phrase``, the ``maker`` that an alias maps to, the number of supporting ``vehicles``,
    the ``confidence``, and ``current_maker``: the result of applying the manually maintained lists to the phrase.
    """
    labelled = materialize(
        _count_labelled_descriptions(vehicles, thresholds), "descriptions"
    )
    noise_words = materialize(_find_noise_words(labelled, thresholds), "noise")
    aliases = _get_top_make(
        _remove_noise_words(labelled, noise_words), "phrase"
    ).filter(
        (F.col("vehicles") >= thresholds.min_vehicles)
        & (F.col("share") >= thresholds.min_confidence)
        & (F.length("phrase") >= thresholds.min_alias_length)
    )
    share = F.col("share")
    aliases = aliases.withColumns(
        {"kind": F.lit(ALIAS), "maker": F.col("make"), "confidence": share}
    )
    noise_words = noise_words.withColumns(
        {"kind": F.lit(NOISE), "maker": F.lit(None), "confidence": 1 - share}
    )
    proposals = aliases.unionByName(noise_words).select(
        "kind", "phrase", "maker", "vehicles", "confidence"
    )
    cleaned = proposals.withColumn(
        "current_maker", drop_noise_words("phrase", NOISE_WORDS)
    )
    return cleaned.withColumn(
        "current_maker", match_aliases("current_maker", MANUFACTURER_ALIAS_RULES)
    )


def collect_rule_lists(
    proposals: DataFrame, max_entries: int = 2000
) -> tuple[tuple[str, ...], tuple[AliasRule, ...]]:
    """Collect all proposed noise words and aliases in the format that ``ProfileConfig`` expects.

    Longer phrases come first, so that a rule never shadows a more specific one that contains it.

    Raises:
        ConfigError: There are over ``max_entries`` proposals. Each becomes part of the refresh's query plan.
    """
    entries = proposals.orderBy(
        F.desc(F.length("phrase")), F.desc("vehicles"), "phrase"
    ).take(max_entries + 1)
    if len(entries) > max_entries:
        raise ConfigError(
            f"Over {max_entries} noise words and aliases were proposed; choose among them first."
        )
    rules = [
        AliasRule(row.maker, (row.phrase,)) for row in entries if row.kind == ALIAS
    ]
    return tuple(sorted(row.phrase for row in entries if row.kind == NOISE)), tuple(
        rules
    )


def _remove_noise_words(labelled: DataFrame, noise_words: DataFrame) -> DataFrame:
    """Add ``phrase``: each description without its noise words. Descriptions with only noise words are dropped."""
    words = labelled.select(
        "*", F.posexplode(F.split("description", " ")).alias("place", "word")
    )
    flagged = lookup(
        words,
        noise_words.select(
            F.col("phrase").alias("word"), F.lit(True).alias("is_noise")
        ),
        "word",
    )
    phrase = F.array_join(
        F.sort_array(F.collect_list(F.struct("place", "word")))["word"], " "
    )
    return (
        flagged.filter(F.isnull("is_noise"))
        .groupBy(*labelled.columns)
        .agg(phrase.alias("phrase"))
    )


def _count_labelled_descriptions(
    vehicles: DataFrame, thresholds: EvidenceThresholds
) -> DataFrame:
    """Count vehicles by normalized description and make, imputing a missing make if the model has a dominant one."""
    columns = {
        "description": "maker_description",
        "make": "vehicle_make",
        "model": "vehicle_model",
    }
    counts = vehicles.groupBy(
        *[
            normalize_text(nullify_null_tokens(raw)).alias(name)
            for name, raw in columns.items()
        ]
    )
    counts = materialize(counts.agg(F.count("*").alias("vehicles")), "makes")
    make_by_model = _get_top_make(counts, "model").filter(
        F.col("share") >= thresholds.min_confidence
    )
    imputed = lookup(
        counts,
        make_by_model.select("model", F.col("make").alias("usual_make")),
        "model",
    ).select("description", F.coalesce("make", "usual_make").alias("make"), "vehicles")
    return (
        lookup(
            imputed.dropna(),
            _get_canonical_make_spellings(counts),
            "make",
            "inner",
            keys_from=counts,
        )
        .groupBy("description", F.col("spelling").alias("make"))
        .agg(F.sum("vehicles").alias("vehicles"))
    )


def _get_canonical_make_spellings(counts: DataFrame) -> DataFrame:
    """Map each make to the most frequent ``spelling`` among variants that differ only in spacing or word order."""
    makes = counts.groupBy(F.col("make").alias("written")).agg(
        F.sum("vehicles").alias("vehicles")
    )
    makes = makes.withColumn("make", F.col("written"))
    for match_key in (
        F.replace("make", F.lit(" ")),
        F.array_join(F.sort_array(F.split("make", " ")), " "),
    ):
        makes = materialize(makes.withColumn("same", match_key), "spellings")
        top_spellings = _get_top_make(makes, "same").select("same", "make")
        makes = lookup(makes.drop("make"), top_spellings, "same", "inner")
    return makes.select(F.col("written").alias("make"), F.col("make").alias("spelling"))


def _find_noise_words(labelled: DataFrame, thresholds: EvidenceThresholds) -> DataFrame:
    words = labelled.withColumn(
        "phrase", F.explode(F.array_distinct(F.split("description", " ")))
    )
    # A word that appears in the names of several makes, like "benz", is ambiguous rather than noise.
    is_in_make_name = F.array_contains(F.split("make", " "), F.col("phrase"))
    words = words.withColumn(
        "make", F.when(is_in_make_name, F.col("phrase")).otherwise(F.col("make"))
    )
    return _get_top_make(words, "phrase").filter(_is_noise(thresholds))


def _is_noise(thresholds: EvidenceThresholds) -> Column:
    return (
        (F.col("vehicles") >= thresholds.min_vehicles)
        & (F.col("makes") >= thresholds.min_noise_makes)
        & (F.col("share") <= thresholds.max_noise_bias)
    )


def _get_top_make(df: DataFrame, key: str) -> DataFrame:
    """Return the most frequent ``make`` per ``key``, its ``share``, and the counts of ``makes`` and ``vehicles``."""
    return (
        df.dropna(subset=[key, "make"])
        .groupBy(key, "make")
        .agg(F.sum("vehicles").alias("together"))
        .groupBy(key)
        .agg(
            F.min_by("make", F.struct(-F.col("together"), "make")).alias("make"),
            (F.max("together") / F.sum("together")).alias("share"),
            F.count("*").alias("makes"),
            F.sum("together").alias("vehicles"),
        )
    )
