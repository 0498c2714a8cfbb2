"""Reports on current fleet composition, idle SIMs and expiring documents."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetloom.config import ACTIVATED, ON_TRIAL
from fleetloom.functions.nulls import is_null_like, nullify_null_tokens
from fleetloom.functions.numbers import finite_or_null
from fleetloom.operators.joins import lookup
from fleetloom.operators.ranking import top_per_key
from fleetloom.plans.makers.rules import with_maker
from fleetloom.plans.profiles import links
from fleetloom.plans.profiles.build import get_latest_clients, get_latest_devices
from fleetloom.plans.vehicles import is_activated, get_status_conditions
from fleetloom.sources.catalog import Tables
from fleetloom.storage import materialize

SIM_IN_USE = 1
DOCUMENT_EXPIRY_COLUMNS = (
    "insurance_upto",
    "fitment_upto",
    "pucc_upto",
    "permit_valid_upto",
)


def build_composition_cube(vehicles: DataFrame, clients: DataFrame) -> DataFrame:
    """Build a cube of vehicle metrics by zone, maker and type; ``rolled_up`` is the grouping ID bitmask."""
    weight = finite_or_null("gross_vehicle_weight")
    # Pre-aggregate per client to reduce the input to both the join and the cube's eightfold row expansion.
    client_totals = (
        with_maker(vehicles)
        .groupBy(F.col("client_login_id").alias("login_id"), "maker", "vehicle_type")
        .agg(
            F.count("*").alias("vehicles"),
            F.count_if(is_activated()).alias("activated"),
            F.sum(weight).alias("weight"),
            F.count(weight).alias("weighed"),
        )
    )
    login_ids = vehicles.select(F.col("client_login_id").alias("login_id"))
    dimensions = ("zone", "maker", "vehicle_type")
    return (
        lookup(
            client_totals,
            get_latest_clients(clients).select("login_id", "zone"),
            "login_id",
            keys_from=login_ids,
        )
        .withColumns({name: nullify_null_tokens(name) for name in dimensions})
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("vehicles").alias("vehicles"),
            F.sum("activated").alias("activated"),
            F.count_distinct("login_id").alias("client_count"),
            F.try_divide(F.sum("weight"), F.sum("weighed")).alias("mean_weight"),
        )
        .select(
            "rolled_up",
            *dimensions,
            "vehicles",
            "activated",
            "client_count",
            "mean_weight"
        )
    )


def get_top_models(vehicles: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each maker's ``top_n`` most common models and their share of its vehicles with a known model."""
    model_counts = (
        with_maker(vehicles.filter(~is_null_like("vehicle_model")))
        .groupBy("maker", F.lower(F.trim("vehicle_model")).alias("model"))
        .agg(F.count("*").alias("vehicles"))
    )
    model_counts = materialize(model_counts, "models").filter(~is_null_like("maker"))
    maker_totals = model_counts.groupBy("maker").agg(F.sum("vehicles").alias("total"))
    return (
        top_per_key(
            model_counts, ["maker"], [F.desc("vehicles"), F.asc("model")], top_n
        )
        .join(maker_totals, "maker")
        .select(
            "maker",
            "rank_no",
            "model",
            "vehicles",
            (F.col("vehicles") / F.col("total")).alias("share"),
        )
    )


def count_statuses_by_network_and_device(tables: Tables) -> DataFrame:
    """Count vehicles in each status by mobile network and device type, counting each vehicle once."""
    vehicles = tables["entities"].select("sim_id", links.DEVICE_KEY, "status")
    devices = get_latest_devices(tables["device_details"]).withColumnRenamed(
        "unique_device_id", links.DEVICE_KEY
    )
    status_conditions = get_status_conditions()
    status_counts = (
        lookup(
            links.join_sim(vehicles, tables["sim_details"]),
            devices,
            links.DEVICE_KEY,
            keys_from=vehicles,
        )
        .groupBy("service_provider_id", "device_model_id")
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in status_conditions.items()
            ]
        )
    )
    counts_with_provider = links.join_service_provider(
        status_counts, tables["service_providers"]
    )
    return (
        links.join_device_model(counts_with_provider, tables["device_models"])
        .groupBy(
            *[
                nullify_null_tokens(name).alias(name)
                for name in ("service_provider_name", "devicetype")
            ]
        )
        .agg(*[F.sum(name).alias(name) for name in status_conditions])
    )


def idle_sims(sims: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Return the monthly cost of billed SIMs not installed in an active or trial vehicle, by owner and network."""
    installed_sims = (
        vehicles.select(F.explode(F.array("sim_id", "sim_id2")).alias("id"), "status")
        .groupBy("id")
        .agg(
            F.count_if(F.col("status").isin(ACTIVATED, ON_TRIAL)).alias("live_vehicles")
        )
    )
    return (
        sims.filter(F.col("status") == SIM_IN_USE)
        .join(installed_sims, "id", "left")
        .filter(F.zeroifnull("live_vehicles") == 0)
        .groupBy("owner_login_id", "service_provider_id")
        .agg(
            F.count("*").alias("idle_sims"),
            F.count_if(F.isnull("live_vehicles")).alias("unfitted"),
            F.count_if(F.isnull("monthly_charges")).alias("unpriced"),
            F.zeroifnull(F.sum("monthly_charges"))
            .cast("decimal(20, 2)")
            .alias("monthly_cost"),
        )
    )


def count_expiring_documents(
    vehicles: DataFrame, as_of: date, lookahead: timedelta = timedelta(days=30)
) -> DataFrame:
    """Count active vehicles' expired documents and those expiring within ``lookahead``, by client and document type."""
    expiry_date = F.col("last_day")
    return (
        vehicles.filter(is_activated())
        .unpivot(
            "client_login_id", list(DOCUMENT_EXPIRY_COLUMNS), "document", "last_day"
        )
        .groupBy("client_login_id", "document")
        .agg(
            F.count_if(expiry_date < as_of).alias("expired"),
            F.count_if(expiry_date.between(as_of, as_of + lookahead)).alias("due_soon"),
            F.count_if(expiry_date.isNull()).alias("unknown_date"),
            F.min(F.when(expiry_date >= as_of, expiry_date)).alias("next_expiry"),
        )
        .filter(F.col("expired") + F.col("due_soon") > 0)
    )
