"""Load a deployment's sources, targets and profile settings from a TOML file."""

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from pathlib import Path
from string import Template

from pyspark.sql import SparkSession

from fleetloom.config import ProfileConfig
from fleetloom.errors import ConfigError
from fleetloom.functions.names import AliasRule
from fleetloom.plans.profiles.layout import build_profile_catalog
from fleetloom.sinks.database import DatabaseTable
from fleetloom.sinks.loads import CheckpointLog, Log, Target
from fleetloom.sinks.published import PublishedTable
from fleetloom.sources.catalog import Catalog, Source
from fleetloom.sources.database import Database
from fleetloom.sources.parquet import ParquetFolder

_DATA_STORE_NAMES = ("back_office", "platform", "warehouse")


@dataclass(frozen=True)
class Deployment:
    """Parsed deployment configuration. See the README for an example.

    Attributes:
        platform: Optional second source, used when users and settings are not stored with the back-office tables.
        transactional, side_table_ddl, swap_statement: Load options for a database warehouse; see ``DatabaseTable``.
        stored_names: Physical column name overrides per source or target table, for columns whose names differ
            from the logical names by more than naming convention.
    """

    profile: ProfileConfig
    back_office: Source
    warehouse: Source
    platform: Source | None = None
    profile_table: str = "profile"
    checkpoint_table: str = "etl_checkpoints"
    transactional: bool = True
    side_table_ddl: str | None = None
    swap_statement: str | None = None
    stored_names: Mapping[str, Mapping[str, str]] = field(default_factory=dict)

    @classmethod
    def load(cls, path: str | Path) -> "Deployment":
        try:
            settings = tomllib.loads(Path(path).read_text())
            data_stores = {
                name: _build_source(**settings[name])
                for name in _DATA_STORE_NAMES
                if name in settings
            }
            return cls(
                **settings
                | data_stores
                | {"profile": _build_profile_config(**settings["profile"])}
            )
        except KeyError as error:
            raise ConfigError(f"{path}: {error} is not set") from error
        except (OSError, TypeError, ValueError) as error:
            raise ConfigError(f"{path}: {error}") from error

    def catalog(self) -> Catalog:
        catalog = build_profile_catalog(
            self.back_office, self.platform, self.profile.partner_id
        )
        return {
            name: replace(table, stored_names=self._names_in(table.name))
            for name, table in catalog.items()
        }

    def target(self, spark: SparkSession) -> Target:
        if isinstance(self.warehouse, ParquetFolder):
            return PublishedTable(spark, f"{self.warehouse.path}/{self.profile_table}")
        return self._database_table(spark, self.profile_table)

    def checkpoints(self, spark: SparkSession) -> Log:
        if isinstance(self.warehouse, ParquetFolder):
            return CheckpointLog(
                spark, f"{self.warehouse.path}/{self.checkpoint_table}"
            )
        return self._database_table(spark, self.checkpoint_table)

    def _database_table(self, spark: SparkSession, name: str) -> DatabaseTable:
        load_options = self.transactional, self.side_table_ddl, self.swap_statement
        return DatabaseTable(
            spark,
            self.warehouse,
            name,
            *load_options,
            stored_names=self._names_in(name),
        )

    def _names_in(self, table_name: str) -> Mapping[str, str]:
        return self.stored_names.get(table_name, {})


def _build_source(
    path: str | None = None,
    options: Mapping[str, str] | None = None,
    **connection_kwargs,
) -> Source:
    if path is not None:
        return ParquetFolder(path)
    # Expand ${NAME} environment variables in options so passwords stay out of the config file.
    resolved_options = {
        name: Template(str(value)).substitute(os.environ)
        for name, value in (options or {}).items()
    }
    return Database(options=resolved_options, **connection_kwargs)


def _build_profile_config(**settings) -> ProfileConfig:
    if "maker_rules" in settings:
        settings["maker_rules"] = [
            AliasRule(**_lists_to_tuples(rule)) for rule in settings["maker_rules"]
        ]
    if "status_labels" in settings:
        settings["status_labels"] = {
            int(code): label for code, label in settings["status_labels"].items()
        }
    if settings.get("partner_id") == "all":
        settings["partner_id"] = None
    return ProfileConfig(**_lists_to_tuples(settings))


def _lists_to_tuples(settings: Mapping) -> dict:
    return {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in settings.items()
    }
