"""Default parameters for the predefined queries. The underlying functions take each of these as an argument."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import SparkSession

from fleetloom.config import ProfileConfig
from fleetloom.sinks.loads import CheckpointLog
from fleetloom.sinks.published import PublishedTable
from fleetloom.sources.catalog import read_extract
from fleetloom.storage import create_scratch_folder

PARTNER_ID = 7001
BOWSER_DEVICES = tuple(f"dv_{number:015}" for number in range(1, 11))
PROFILE_CONFIG = ProfileConfig(PARTNER_ID, BOWSER_DEVICES)

# Extraction time, refresh interval, and the time at which the change feed is complete.
RUN_TIME = datetime(2026, 7, 1, tzinfo=UTC)
RUN_INTERVAL = timedelta(hours=12)
UPSERT_TIME = datetime(2026, 8, 1, tzinfo=UTC)

# Reporting period, and the cutoff for archiving superseded settings.
FIRST_MONTH = date(2022, 1, 1)
LAST_MONTH = date(2026, 6, 1)
ARCHIVE_BEFORE = datetime(2026, 5, 1, tzinfo=UTC)


def create_scratch_table(spark: SparkSession, name: str) -> PublishedTable:
    """Create a table in the cluster's shared folder, so that a predefined query never modifies its input."""
    return PublishedTable(spark, create_scratch_folder(spark, name))


def create_empty_checkpoint_log(spark: SparkSession) -> CheckpointLog:
    return CheckpointLog(spark, create_scratch_folder(spark, "checkpoints"))


def copy_checkpoint_log(spark: SparkSession, data_dir: str) -> CheckpointLog:
    """Return a working copy of the extracted checkpoint log."""
    log = create_empty_checkpoint_log(spark)
    log.append(read_extract(spark, data_dir, "etl_checkpoints"))
    return log
