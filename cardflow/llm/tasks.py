"""Helpers for running vectorized Python over Spark partitions in size-bounded Arrow batches."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardflow.llm.arrays import runs
from cardflow.sources.scratch import ScratchFolder

Columns = Mapping[str, np.ndarray | pa.Array | list]

BATCH_BYTES = 1 << 19
_ROW_BYTES = 256

_distribution_lock = threading.Lock()
_initialized_contexts: WeakSet[SparkContext] = WeakSet()


def distribute_library(spark: SparkSession) -> None:
    """Make the library importable on the executors, whether or not it is installed there."""
    with _distribution_lock:
        if spark.sparkContext in _initialized_contexts:
            return
        package_dir = Path(__file__).parents[1]
        if package_dir.is_dir():
            buffer = io.BytesIO()
            with zipfile.ZipFile(buffer, "w") as archive:
                for module_path in package_dir.rglob("*.py"):
                    archive.writestr(
                        str(module_path.relative_to(package_dir.parent)),
                        module_path.read_bytes(),
                    )
            zip_path = (
                ScratchFolder(spark, "library", lasting=True) / "cardflow-tasks.zip"
            )
            zip_path.write_bytes(buffer.getvalue())
            spark.sparkContext.addPyFile(zip_path.uri)
        _initialized_contexts.add(spark.sparkContext)


def _to_arrow_array(
    values: np.ndarray | pa.Array | list, data_type: pa.DataType
) -> pa.Array:
    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
        values = values.view(np.int64)
    return (
        values.cast(data_type, safe=False)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [_to_arrow_array(columns[f.name], f.type) for f in schema], schema=schema
    )


def _to_struct_type(schema: str | StructType) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about `BATCH_BYTES` of `text`. A single text is never split."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + _ROW_BYTES
        for start, count in zip(*runs(np.cumsum(sizes, dtype=np.int64) // BATCH_BYTES)):
            yield batch.slice(start, count)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Run `mapInArrow` with a `func` that yields named columns. uint64 values become signed longs."""
    distribute_library(df.sparkSession)
    schema = _to_struct_type(schema)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield _to_record_batch(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_text_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str | StructType
) -> DataFrame:
    """Apply `func` to size-bounded batches of a DataFrame with a `text` column."""
    return map_partitions(df, lambda batches: map(func, split_batches(batches)), schema)


def compute_text_columns(
    df: DataFrame, func: Callable[[pa.Array], Columns], schema: str, keep: Sequence[str]
) -> DataFrame:
    """Return the `keep` columns and those `func` computes from `text`, one row per input row.

    A computed column replaces a `keep` column of the same name.
    """
    computed_schema = _to_struct_type(schema)
    keep = [name for name in keep if name.lower() not in computed_schema.names]
    input_df = df.select(*(f"`{name}`" for name in dict.fromkeys([*keep, "text"])))

    def process_batch(batch: pa.RecordBatch) -> Columns:
        return {name: batch[name] for name in keep} | func(batch["text"])

    return map_text_batches(
        input_df,
        process_batch,
        StructType([*(input_df.schema[name] for name in keep), *computed_schema]),
    )


def carried(
    batch: pa.RecordBatch, column_names: Sequence[str], row_indices: np.ndarray
) -> dict[str, pa.Array]:
    """Select the named columns of `batch` at the given row indices."""
    return {name: batch[name].take(row_indices) for name in column_names}


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `key` so that no group spans multiple batches."""
    buffered = []
    for batch in batches:
        last_group_start = runs(batch[key].to_numpy())[0][-1]
        if last_group_start or (buffered and buffered[0][key][0] != batch[key][0]):
            yield pa.concat_batches([*buffered, batch.slice(0, last_group_start)])
            buffered = []
        buffered.append(batch.slice(last_group_start))
    if buffered:
        yield pa.concat_batches(buffered)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    tasks: int | None = None,
) -> DataFrame:
    """Group by the integer column `key` and apply `func` to each group.

    The caller must bound the group sizes. `tasks` sets the number of partitions; if it is omitted,
    Spark sizes them by data volume.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in align_batches_to_groups(batches, key):
            for start, count in zip(*runs(batch[key].to_numpy())):
                yield func(batch.slice(start, count))

    partitioned_df = df.repartition(tasks, key) if tasks else df.repartition(key)
    return map_partitions(
        partitioned_df.sortWithinPartitions(key), process_partition, schema
    )
