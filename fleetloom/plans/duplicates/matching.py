"""Entity resolution: find records that describe the same vehicle or client."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetloom.config import NOISE_WORDS
from fleetloom.functions.names import normalize_identifier
from fleetloom.functions.nulls import is_null_like, nullify_null_tokens
from fleetloom.functions.times import valid_epoch
from fleetloom.operators.cleaning import clean_names
from fleetloom.operators.graphs import connected_components
from fleetloom.operators.joins import enrich, lookup
from fleetloom.operators.similarity import find_similar_texts
from fleetloom.storage import materialize

IDENTIFIER_COLUMNS = ("vehicle_number", "engine_number", "chassis_number")

# Shorter client names are within a small edit distance of too many unrelated names.
MIN_NAME_LENGTH = 6


def merge_duplicate_plates(vehicles: DataFrame) -> DataFrame:
    """Build one golden record per duplicated plate, taking the latest non-null value of each field."""
    recency = F.struct(valid_epoch("updated_at"), "entity_id")

    def latest_non_null(value: Column) -> Column:
        return F.max_by(value, F.when(value.isNotNull(), recency))

    return (
        vehicles.withColumn("plate", normalize_identifier("vehicle_number"))
        .groupBy("plate")
        .agg(
            F.count("plate").alias("records"),
            latest_non_null(F.col("entity_id")).alias("survivor_id"),
            latest_non_null(nullify_null_tokens("engine_number")).alias(
                "engine_number"
            ),
            latest_non_null(nullify_null_tokens("chassis_number")).alias(
                "chassis_number"
            ),
            latest_non_null(F.col("client_login_id")).alias("client_login_id"),
            F.count_distinct("client_login_id").alias("client_count"),
        )
        .filter(F.col("records") > 1)
    )


def cluster_by_identifiers(
    vehicles: DataFrame, identifier_columns: Sequence[str] = IDENTIFIER_COLUMNS
) -> DataFrame:
    """Cluster vehicles transitively linked by shared identifiers, using the minimum ``entity_id`` as cluster ID."""
    identifiers = vehicles.select(
        "entity_id",
        F.posexplode(F.array(*map(normalize_identifier, identifier_columns))).alias(
            "kind", "mark"
        ),
    )
    identifiers = materialize(identifiers.dropna(), "identifiers")
    # Link each vehicle only to the minimum entity_id per identifier. This gives the same components as all pairs.
    shared_identifiers = (
        identifiers.groupBy("kind", "mark")
        .agg(F.min("entity_id").alias("b"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    edges = lookup(identifiers, shared_identifiers, ["kind", "mark"], "inner").select(
        F.col("entity_id").alias("a"), "b"
    )
    members = materialize(
        connected_components(edges).withColumnRenamed("node", "entity_id"), "members"
    )
    clusters = members.groupBy("component").agg(
        F.min("entity_id").alias("least"), F.count("*").alias("size")
    )
    return (
        vehicles.select("entity_id")
        .join(lookup(members, clusters, "component", "inner"), "entity_id", "left")
        .select(
            "entity_id",
            F.coalesce("least", "entity_id").alias("cluster_id"),
            F.coalesce("size", F.lit(1)).alias("cluster_size"),
        )
    )


def find_similar_clients(
    clients: DataFrame, noise_words: Collection[str] = NOISE_WORDS, max_edits: int = 2
) -> DataFrame:
    """Return client pairs with the same pincode whose cleaned names are within edit distance ``max_edits``."""
    cleaned_clients = clean_names(
        clients.filter(~is_null_like("pincode")),
        "client_name",
        noise_words,
        into="name",
    )
    cleaned_clients = materialize(
        cleaned_clients.select("pincode", "name", "id", "login_id"), "clients"
    )
    cleaned_clients = cleaned_clients.filter(F.length("name") >= MIN_NAME_LENGTH)
    name_counts = materialize(
        cleaned_clients.groupBy("pincode", "name").count(), "names"
    )
    exact_matches = name_counts.filter(F.col("count") > 1).select(
        "pincode",
        F.col("name").alias("text_a"),
        F.col("name").alias("text_b"),
        F.lit(0).alias("distance"),
    )
    # Match each distinct name once, however many accounts share it, then join only the matches back to accounts.
    pairs = materialize(
        find_similar_texts(name_counts, ["pincode"], "name", max_edits).unionByName(
            exact_matches
        ),
        "matches",
    )
    for side in "ab":
        join_keys = ["pincode", f"text_{side}"]
        pairs = enrich(
            pairs,
            cleaned_clients.toDF(*join_keys, f"id_{side}", f"login_{side}"),
            join_keys,
            join_keys,
            "inner",
            null_keys_match=False,
        )
    return pairs.filter(
        (F.col("distance") > 0) | (F.col("id_a") < F.col("id_b"))
    ).select(
        F.least("id_a", "id_b").alias("client_id_a"),
        F.greatest("id_a", "id_b").alias("client_id_b"),
        "pincode",
        "distance",
        F.coalesce(F.col("login_a") == F.col("login_b"), F.lit(False)).alias(
            "same_login"
        ),
    )
