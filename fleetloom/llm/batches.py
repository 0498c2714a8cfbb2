"""Run numpy code over the Arrow batches of a table."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from importlib.resources import files
from threading import Lock

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetloom.llm.arrays import slice_by_size
from fleetloom.storage import Folder, create_scratch_folder

Columns = Mapping[str, object]
PartitionFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]]

# Work on this much text at a time; the arrays made from it are some tens of times larger.
BATCH_BYTES = 1 << 19

_ROW_OVERHEAD = 64
_ARCHIVE_NAME = "fleetloom-library.zip"
_DISTRIBUTION_LOCK = Lock()


def map_batches(rows: DataFrame, task: PartitionFunction, schema: str) -> DataFrame:
    """Apply ``task`` to each partition. It yields the arrays of ``schema`` by name; one that it leaves out is null."""
    with _DISTRIBUTION_LOCK:
        _distribute_package(rows.sparkSession)
    result = StructType.fromDDL(schema)
    large_types = (
        rows.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes")
        == "true"
    )
    layout = to_arrow_schema(result, prefers_large_types=large_types)

    def typed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in task(batches):
            nulls = pa.nulls(len(next(iter(columns.values()))))
            yield pa.record_batch(
                {name: columns.get(name, nulls) for name in layout.names}
            ).cast(layout)

    # Query plans show this name.
    typed.__name__ = getattr(task, "func", task).__name__
    return rows.mapInArrow(typed, result)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], limit: int = BATCH_BYTES, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of text. A longer text is a batch of its own."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy() + _ROW_OVERHEAD
        for rows in slice_by_size(sizes, limit):
            yield batch[rows]


def batch_to_columns(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    return dict(zip(batch.schema.names, batch.columns, strict=True))


def _distribute_package(spark: SparkSession) -> None:
    """Send this package to the executors once, so that it need only be installed where the job is submitted."""
    context = spark.sparkContext
    if any(name.endswith(_ARCHIVE_NAME) for name in context.listFiles):
        return
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        folders = [("fleetloom", files("fleetloom"))]
        for path, folder in folders:
            for entry in folder.iterdir():
                if entry.is_dir():
                    folders.append((f"{path}/{entry.name}", entry))
                elif entry.name.endswith(".py"):
                    archive.writestr(f"{path}/{entry.name}", entry.read_bytes())
    target = Folder(spark, create_scratch_folder(spark, "library"))
    target.create_file(_ARCHIVE_NAME, content.getvalue())
    context.addPyFile(f"{target.uri}/{_ARCHIVE_NAME}")
