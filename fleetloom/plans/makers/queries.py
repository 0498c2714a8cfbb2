"""Entry points that run the maker name jobs on a directory of extracts."""

from pyspark.sql import DataFrame, SparkSession

from fleetloom.plans.makers import rules
from fleetloom.plans.makers.learning import learn_maker_rules
from fleetloom.sources.catalog import read_extract


def maker_canonical_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's cleaned maker description and canonical maker."""
    return rules.with_maker(read_extract(spark, data_dir, "entities")).select(
        "entity_id", "cleaned", "maker"
    )


def maker_token_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each token in the maker descriptions."""
    return rules.compute_token_frequencies(read_extract(spark, data_dir, "entities"))


def maker_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return match counts and match quality for each alias rule."""
    return rules.audit_rules(read_extract(spark, data_dir, "entities"))


def maker_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each maker with a suggested spelling that corrects likely typos."""
    return rules.cluster_spellings(read_extract(spark, data_dir, "entities"))


def maker_alias_learning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return noise words and alias rules learned from the vehicles, with the current lists' output for comparison."""
    return learn_maker_rules(read_extract(spark, data_dir, "entities"))
