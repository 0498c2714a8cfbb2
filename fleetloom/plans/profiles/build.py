"""Build the vehicle profile from its sources. Hot keys are detected once per large source."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from fleetloom.concurrency import run_concurrently, together
from fleetloom.config import STATUS_LABELS, ProfileConfig
from fleetloom.functions.codes import decode_codes, flag_membership
from fleetloom.functions.logic import matching_condition_names
from fleetloom.functions.times import valid_epoch
from fleetloom.operators.cleaning import (
    canonicalize_names,
    cast_int64_strict,
    epochs_to_timestamps,
    is_lossy_int64_cast,
    normalize_nulls,
    timestamps_to_local_time,
)
from fleetloom.operators.columns import (
    rename_columns,
    select_contract,
    add_audit_columns,
)
from fleetloom.operators.joins import (
    lookup,
    with_row_number,
    semi_join,
    with_shared_salt,
)
from fleetloom.operators.ranges import KeyRanges, cluster_by_key
from fleetloom.operators.ranking import latest_per_key
from fleetloom.operators.skew import (
    is_hot_key,
    find_hot_key_labels_by_column,
    num_salt_buckets,
    will_be_broadcast,
)
from fleetloom.plans.profiles import layout, links
from fleetloom.plans.settings.thresholds import UNREADABLE, get_current_thresholds
from fleetloom.sources.catalog import Tables
from fleetloom.storage import write_bucketed_copy, materialize, create_scratch_folder

_VEHICLE_JOIN_KEYS = ("client_login_id", "sim_id", links.DEVICE_KEY)

# Each dimension's join key and the corresponding foreign key in the vehicle table.
_DIMENSION_KEYS = {
    "clients": ("login_id", "client_login_id"),
    "sims": ("id", "sim_id"),
    "devices": ("unique_device_id", links.DEVICE_KEY),
    "calibrations": ("vehicle_id", "entity_id"),
    "thresholds": ("uniqueid", links.DEVICE_KEY),
}


@dataclass(frozen=True)
class Dimensions:
    """The dimension tables that vehicles are joined to, prepared once and reused across batches of vehicles."""

    logins: DataFrame
    clients: DataFrame
    sims: DataFrame
    devices: DataFrame
    calibrations: DataFrame
    thresholds: DataFrame
    hot: links.HotKeys

    @classmethod
    def of(cls, sources: Tables, config: ProfileConfig) -> "Dimensions":
        def project(name: str) -> DataFrame:
            return select_contract(sources[name], layout.get_required_columns(name))

        clients = links.filter_partner(project("client_details"), config.partner_id)
        devices = project("device_details")
        calibrations = project("fuel_calibration_detail")
        client_hot_keys, device_hot_keys, calibration_hot_keys = together(
            clients.sparkSession,
            lambda: find_hot_key_labels_by_column(
                clients, ["login_id", "zonal_manager", "key_account_manager"]
            ),
            lambda: find_hot_key_labels_by_column(
                devices, ["unique_device_id", "device_model_id"]
            ),
            lambda: find_hot_key_labels_by_column(calibrations, ["vehicle_id"]),
        )
        hot = client_hot_keys | device_hot_keys | calibration_hot_keys
        # Enrich and clean clients once, before the vehicle join fans them out. Nulls are normalized this early
        # only in tables with numeric keys, because the string "null" is a valid join key for a device.
        enriched = rename_columns(
            links.resolve_managers(clients, project("staff_users"), hot),
            layout.CLIENT_RENAMES,
        )
        providers, models = (
            normalize_nulls(project(name), config.null_tokens)
            for name in ("service_providers", "device_models")
        )
        return cls(
            logins=clients.select("login_id"),
            clients=normalize_nulls(enriched, config.null_tokens),
            sims=links.join_service_provider(project("sim_details"), providers),
            devices=links.join_device_model(devices, models, hot),
            calibrations=normalize_nulls(calibrations, config.null_tokens),
            thresholds=get_current_thresholds(project("vehicle_algo_details")),
            hot=hot,
        )

    def stored(self) -> "Dimensions":
        """Materialize every dimension, clustered by its join key, for reuse across batches."""

        def materialize_dimension(name: str) -> DataFrame:
            return materialize(
                cluster_by_key(getattr(self, name), _DIMENSION_KEYS[name][0]), name
            )

        return self._with_tables(
            run_concurrently(
                self.clients.sparkSession, _DIMENSION_KEYS, materialize_dimension
            )
        )

    def near(self, vehicles: DataFrame) -> "Dimensions":
        """Prune the materialized dimensions to the key ranges referenced by ``vehicles``."""
        ranges = {
            foreign_key: KeyRanges(vehicles, foreign_key)
            for _, foreign_key in _DIMENSION_KEYS.values()
        }

        def prune_dimension(name: str) -> DataFrame:
            key, foreign_key = _DIMENSION_KEYS[name]
            return ranges[foreign_key].narrow(getattr(self, name), key)

        return self._with_tables(
            run_concurrently(vehicles.sparkSession, _DIMENSION_KEYS, prune_dimension)
        )

    def with_stored_thresholds(self) -> "Dimensions":
        """Materialize the thresholds so that the settings history, the largest source, is ranked only once."""
        return replace(self, thresholds=materialize(self.thresholds, "thresholds"))

    def _with_tables(self, tables: Tables) -> "Dimensions":
        return replace(self, logins=tables["clients"].select("login_id"), **tables)


@dataclass(frozen=True)
class Fleet:
    """Partner-independent intermediate results, computed once and shared by loads from the same sources.

    The two wide tables, vehicles and calibrations, are bucketed by vehicle id to avoid shuffling them in each load.
    """

    keys: DataFrame
    vehicles: DataFrame
    dimensions: Dimensions
    hot: links.HotKeys
    config: ProfileConfig

    @classmethod
    def of(cls, sources: Tables, config: ProfileConfig) -> "Fleet":
        vehicles = select_contract(
            sources["entities"], layout.get_required_columns("entities")
        )
        spark = vehicles.sparkSession
        all_partners_config = replace(config, partner_id=None)
        dimensions, hot = together(
            spark,
            lambda: Dimensions.of(
                sources, all_partners_config
            ).with_stored_thresholds(),
            lambda: find_hot_join_keys(vehicles),
        )
        dimensions = replace(
            dimensions, clients=materialize(dimensions.clients, "clients")
        )
        # Bucketing does not help a join that has to salt hot vehicle ids.
        if not _find_high_fanout_vehicles(vehicles, dimensions):
            vehicles = write_bucketed_copy(
                vehicles, "entity_id", create_scratch_folder(spark, "vehicles")
            )
            if not dimensions.hot["vehicle_id"]:
                calibrations = write_bucketed_copy(
                    dimensions.calibrations,
                    "vehicle_id",
                    create_scratch_folder(spark, "fuel"),
                )
                dimensions = replace(dimensions, calibrations=calibrations)
        return cls(
            sources["entities"].select("entity_id", *_VEHICLE_JOIN_KEYS),
            vehicles,
            dimensions,
            hot,
            config,
        )

    @cached_property
    def equipment(self) -> DataFrame:
        """Each vehicle's SIM, threshold and device. Materialized lazily so that preflight checks can run first."""
        df = _join_equipment(
            self.keys,
            self.keys,
            self.dimensions,
            self.config,
            {**self.dimensions.hot, **self.hot},
        )
        return materialize(
            df.select(*[name for name in layout.PROFILE_COLUMNS if name in df.columns]),
            "equipment",
        )

    def dimensions_of(self, partner_id: int | None) -> Dimensions:
        """Return the dimensions with clients filtered to one partner, or unfiltered if ``partner_id`` is None."""
        clients = links.filter_partner(self.dimensions.clients, partner_id)
        return replace(
            self.dimensions, logins=clients.select("login_id"), clients=clients
        )


def build_profile(
    sources: Tables,
    config: ProfileConfig,
    now: datetime | None = None,
    local_times: bool = False,
) -> DataFrame:
    """Build the full profile, with one row per vehicle and combination of its client, device and calibration rows.

    Timestamps are instants, or wall-clock times in the configured time zone if ``local_times`` is set.
    """
    profile = profile_rows(
        sources["entities"], Dimensions.of(sources, config), config, now
    )
    return (
        timestamps_to_local_time(profile, layout.TIMESTAMP_COLUMNS, config.local_zone)
        if local_times
        else profile
    )


def build_unique_profile(
    sources: Tables, config: ProfileConfig, now: datetime | None = None
) -> DataFrame:
    """Build a profile that is safe to count and join on: one row per vehicle, with no matches on null join keys.

    Deduplication keeps the latest client row, the most recently updated calibration and the device
    row with the newest model. ``sources`` must include the id and timestamp columns used for this ordering.
    """
    latest_first = [F.desc_nulls_last(valid_epoch("updated_at")), F.desc("id")]
    deduplicated_sources = {
        **sources,
        "client_details": get_latest_clients(
            links.filter_partner(sources["client_details"], config.partner_id)
        ),
        "fuel_calibration_detail": latest_per_key(
            sources["fuel_calibration_detail"], ["vehicle_id"], latest_first
        ),
        "device_details": get_latest_devices(sources["device_details"]),
    }
    return build_profile(
        deduplicated_sources, replace(config, null_keys_match=False), now
    )


def get_latest_clients(clients: DataFrame) -> DataFrame:
    """Return the most recently inserted client row for each login."""
    return latest_per_key(
        clients.filter(F.isnotnull("login_id")), ["login_id"], [F.desc("id")]
    )


def get_latest_devices(devices: DataFrame) -> DataFrame:
    """Return one row per device, with its newest model."""
    return devices.groupBy("unique_device_id").agg(
        F.max("device_model_id").alias("device_model_id")
    )


def find_hot_join_keys(vehicles: DataFrame) -> links.HotKeys:
    """Find the client, SIM and device keys referenced by a large share of the vehicles."""
    return find_hot_key_labels_by_column(vehicles, _VEHICLE_JOIN_KEYS)


def find_invalid_vehicles(
    vehicles: DataFrame,
    dimensions: Dimensions,
    config: ProfileConfig,
    hot: links.HotKeys,
) -> DataFrame:
    """Return each ``entity_id`` that would make :func:`profile_rows` fail, with its invalid columns in ``faults``."""
    invalid_thresholds = dimensions.thresholds.filter(
        F.col("outcome") == UNREADABLE
    ).withColumnRenamed("uniqueid", links.DEVICE_KEY)
    normalized = normalize_nulls(
        vehicles, config.null_tokens, only=layout.INTEGER_COLUMNS
    )
    integer_fields = [
        field for field in vehicles.schema if field.name in layout.INTEGER_COLUMNS
    ]
    error_conditions = {
        field.name: is_lossy_int64_cast(field.name, field.dataType)
        for field in integer_fields
    }
    error_conditions["overall_threshold"] = F.isnotnull("outcome")
    invalid_vehicles = (
        lookup(
            normalized,
            invalid_thresholds,
            links.DEVICE_KEY,
            "left",
            config.null_keys_match,
            hot_keys=hot[links.DEVICE_KEY],
        )
        .select(
            "entity_id",
            F.col("client_login_id").alias("login_id"),
            matching_condition_names(error_conditions).alias("faults"),
        )
        .filter(
            (F.col("faults") != "")
            & (F.isnotnull("login_id") | F.lit(config.null_keys_match))
        )
    )
    return semi_join(
        invalid_vehicles, dimensions.clients, ["login_id"], hot["client_login_id"]
    ).drop("login_id")


def profile_rows(
    vehicles: DataFrame,
    dimensions: Dimensions,
    config: ProfileConfig,
    now: datetime | None = None,
    hot: links.HotKeys | None = None,
    equipment: DataFrame | None = None,
) -> DataFrame:
    """Build the profile for the given vehicles, whose ids must be unique.

    ``hot`` and ``equipment`` are optional precomputed :func:`find_hot_join_keys` and :attr:`Fleet.equipment` results.
    Each join key needs its own shuffle, so only keys and a few small columns go through those joins. The remaining
    vehicle columns and the client columns are shuffled once, by vehicle id, to join each other and the calibrations.
    """
    vehicles = select_contract(vehicles, layout.get_required_columns("entities"))
    high_fanout_vehicles = _find_high_fanout_vehicles(vehicles, dimensions)
    hot_ids = [vehicle.entity_id for vehicle in high_fanout_vehicles]
    hot = {
        **dimensions.hot,
        **(hot or find_hot_join_keys(vehicles)),
        "entity_id": hot_ids,
    }
    hot["client_login_id"] = [
        *hot["client_login_id"],
        *(vehicle.client_login_id for vehicle in high_fanout_vehicles),
    ]
    joined = _join_dimensions(
        vehicles.select("entity_id", *_VEHICLE_JOIN_KEYS),
        dimensions,
        config,
        hot,
        equipment,
    )
    preserve_bucketing = equipment is not None and not hot_ids
    wide_vehicles = (
        vehicles
        if preserve_bucketing
        else _prefilter_by_partner(vehicles, dimensions, config, hot)
    )
    details = rename_columns(
        wide_vehicles.drop("client_login_id", "sim_id"), layout.VEHICLE_RENAMES
    )
    joined = with_row_number(joined) if hot_ids else joined
    df = lookup(
        joined, details, "entity_id", "inner", keys_from=vehicles, hot_keys=hot_ids
    )
    # Clean the details after the join, so that other partners' vehicles are not processed and cannot fail the job.
    df = canonicalize_names(
        df, "maker_description", config.noise_words, config.maker_rules
    )
    df = label_vehicles(df, config.bowser_devices, config.status_labels)
    # A maker such as "None Ltd" only matches a null token once it has been canonicalized.
    df = normalize_nulls(df, config.null_tokens, only=set(details.columns) - {"status"})
    df = cast_int64_strict(
        epochs_to_timestamps(df, layout.EPOCH_COLUMNS), layout.INTEGER_COLUMNS
    )
    df = links.join_fuel_calibration(df, dimensions.calibrations, vehicles, hot)
    return select_contract(add_audit_columns(df, now), layout.PROFILE_COLUMNS)


def label_vehicles(
    vehicles: DataFrame,
    bowser_devices: Collection[str],
    status_labels: Mapping[int, str] = STATUS_LABELS,
) -> DataFrame:
    """Map ``status`` codes to labels and add ``is_bowser_vehicle``."""
    return vehicles.withColumns(
        {
            "status": decode_codes("status", status_labels),
            "is_bowser_vehicle": flag_membership(links.DEVICE_KEY, bowser_devices),
        }
    )


def _find_high_fanout_vehicles(
    vehicles: DataFrame, dimensions: Dimensions
) -> list[Row]:
    """Find vehicles whose client and device joins fan out enough to make the vehicle id a hot key."""
    if not (dimensions.hot["login_id"] or dimensions.hot["unique_device_id"]):
        return []
    fanout = vehicles.select("entity_id", *_VEHICLE_JOIN_KEYS, F.lit(1).alias("rows"))
    for name in ("clients", "devices"):
        dimension, (key, foreign_key) = getattr(dimensions, name), _DIMENSION_KEYS[name]
        hot_key_counts = (
            dimension.filter(is_hot_key(dimension, [key], dimensions.hot[key]))
            .groupBy(key)
            .count()
        )
        # Safe to broadcast: there is one row per hot key, so the size is bounded.
        fanout = fanout.join(
            F.broadcast(hot_key_counts), F.equal_null(foreign_key, key), "left"
        )
        fanout = fanout.withColumn(
            "rows", F.col("rows") * F.coalesce("count", F.lit(1))
        ).drop("count")
    num_buckets = num_salt_buckets(vehicles.sparkSession)
    skew_threshold = F.greatest(
        fanout.agg(F.sum("rows") / num_buckets).scalar(), F.lit(num_buckets)
    )
    return (
        fanout.filter(F.col("rows") > skew_threshold)
        .select("entity_id", "client_login_id")
        .collect()
    )


def _filter_partner_vehicles(
    vehicles: DataFrame,
    dimensions: Dimensions,
    config: ProfileConfig,
    hot: links.HotKeys,
) -> DataFrame:
    logins = dimensions.logins if config.null_keys_match else dimensions.logins.dropna()
    return semi_join(
        vehicles,
        logins.toDF("client_login_id"),
        ["client_login_id"],
        hot["client_login_id"],
    )


def _prefilter_by_partner(
    df: DataFrame, dimensions: Dimensions, config: ProfileConfig, hot: links.HotKeys
) -> DataFrame:
    """Filter out other partners' vehicles, unless the filter itself would require a shuffle."""
    return (
        _filter_partner_vehicles(df, dimensions, config, hot)
        if will_be_broadcast(dimensions.logins)
        else df
    )


def _join_dimensions(
    vehicles: DataFrame,
    dimensions: Dimensions,
    config: ProfileConfig,
    hot: links.HotKeys,
    equipment: DataFrame | None,
) -> DataFrame:
    """Join vehicles to their equipment and clients. Clients add the most columns, so they are joined last."""
    if equipment is None:
        equipment = _join_equipment(
            _filter_partner_vehicles(vehicles, dimensions, config, hot),
            vehicles,
            dimensions,
            config,
            hot,
        )
    else:
        equipment = _prefilter_by_partner(equipment, dimensions, config, hot)
    return links.join_client(
        equipment, dimensions.clients, config.null_keys_match, hot, vehicles
    )


def _join_equipment(
    vehicles: DataFrame,
    keys_from: DataFrame,
    dimensions: Dimensions,
    config: ProfileConfig,
    hot: links.HotKeys,
) -> DataFrame:
    match_nulls = config.null_keys_match
    default_threshold = config.default_threshold
    df = links.join_sim(vehicles, dimensions.sims, keys_from, hot)
    df = with_shared_salt(df, [links.DEVICE_KEY], hot[links.DEVICE_KEY])
    df = links.join_latest_threshold(
        df, dimensions.thresholds, default_threshold, match_nulls, keys_from, hot
    )
    return links.join_device(df, dimensions.devices, match_nulls, keys_from, hot).drop(
        "sim_id", links.DEVICE_KEY
    )
