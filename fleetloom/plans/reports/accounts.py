"""Fleet reports by client, manager and reseller. Vehicles are pre-aggregated by login before the client join."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetloom.functions.nulls import nullify_null_tokens
from fleetloom.operators.graphs import roll_up_forest
from fleetloom.operators.joins import lookup
from fleetloom.plans.profiles.build import get_latest_clients
from fleetloom.plans.vehicles import is_activated
from fleetloom.storage import materialize

MANAGER_ROLES = {"zonal": "zonal_manager", "key_account": "key_account_manager"}


def build_client_scorecard(
    clients: DataFrame, vehicles: DataFrame, calibrations: DataFrame
) -> DataFrame:
    """Compute fleet penetration (activated / potential vehicles) and uncalibrated fuel sensor counts per login."""
    calibrated = calibrations.select(
        F.col("vehicle_id").alias("entity_id"), F.lit(True).alias("has_curve")
    ).distinct()
    needs_calibration = (
        is_activated() & (F.col("is_fuel_sensor") == 1) & F.isnull("has_curve")
    )
    accounts = _with_fleet_counts(
        get_latest_clients(clients).select(
            "login_id", "partner_login_id", "total_potential_vehicles"
        ),
        vehicles.join(calibrated, "entity_id", "left"),
        vehicles=F.count("*"),
        activated=F.count_if(is_activated()),
        calibrated=F.count("has_curve"),
        sensors_uncalibrated=F.count_if(needs_calibration),
    )
    potential_vehicles = F.col("total_potential_vehicles")
    return accounts.withColumn(
        "penetration",
        F.when(potential_vehicles > 0, F.col("activated") / potential_vehicles),
    )


def rank_managers(
    clients: DataFrame, users: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Rank managers within each role by their clients' activated vehicles. Unmanaged clients form one row per role."""
    role_columns = [F.col(column).alias(role) for role, column in MANAGER_ROLES.items()]
    portfolios = (
        _with_fleet_counts(
            get_latest_clients(clients), vehicles, activated=F.count_if(is_activated())
        )
        .unpivot("activated", role_columns, "manager_role", "manager_id")
        .groupBy("manager_role", "manager_id")
        .agg(F.count("*").alias("client_count"), F.sum("activated").alias("activated"))
    )
    portfolios = materialize(portfolios, "portfolios")
    # Rank distinct totals to keep the window small: N vehicles yield at most sqrt(2N) + 1 distinct totals.
    role_window = Window.partitionBy("manager_role")
    higher_ranked_count = F.sum("count").over(
        role_window.orderBy(F.desc("activated"))
    ) - F.col("count")
    ranks = (
        portfolios.groupBy("manager_role", "activated")
        .count()
        .select(
            "manager_role",
            "activated",
            F.try_divide(
                "activated",
                F.sum(F.col("activated") * F.col("count")).over(role_window),
            ).alias("share"),
            (higher_ranked_count + 1).cast("int").alias("rank_no"),
        )
    )
    usernames = users.select(
        F.col("id").alias("manager_id"),
        nullify_null_tokens("username").alias("username"),
    )
    return (
        lookup(portfolios, ranks, ["manager_role", "activated"], "inner")
        .join(usernames, "manager_id", "left")
        .select(
            "manager_role",
            "manager_id",
            "username",
            "client_count",
            "activated",
            "share",
            "rank_no",
        )
    )


def build_reseller_rollup(clients: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Return each login's root reseller, hierarchy depth, and vehicle counts with and without its descendants."""
    accounts = _with_fleet_counts(
        get_latest_clients(clients), vehicles, weight=F.count("*")
    )
    hierarchy = accounts.select(
        F.col("login_id").alias("node"),
        F.col("reseller_login_id").alias("parent"),
        "weight",
    )
    return roll_up_forest(hierarchy).select(
        F.col("node").alias("login_id"),
        F.col("root").alias("root_login_id"),
        F.col("depth").cast("int").alias("depth"),
        F.isnull("root").alias("looped"),
        F.col("weight").alias("own_vehicles"),
        F.col("total").alias("total_vehicles"),
    )


def _with_fleet_counts(
    accounts: DataFrame, fleet: DataFrame, /, **count_exprs: Column
) -> DataFrame:
    """Add vehicle counts to each account, defaulting to 0 for accounts with no vehicles."""
    grouped = fleet.groupBy(F.col("client_login_id").alias("login_id"))
    counts_by_login = grouped.agg(
        *[expr.alias(name) for name, expr in count_exprs.items()]
    )
    return accounts.join(counts_by_login, "login_id", "left").fillna(
        0, list(count_exprs)
    )
