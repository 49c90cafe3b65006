"""Helpers for running NumPy code on executors, over text slices small enough to fit in worker memory."""

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping
from functools import lru_cache
from importlib.resources import files
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    spark_partition_id,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyproof.operators.frames import unique_column_name
from tallyproof.sources import filesystem
from tallyproof.sources.scratch import scratch_folder

SLICE_BYTES = 1024**2

_ROW_OVERHEAD_BYTES = 256
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * SLICE_BYTES
_CELLS_PER_CHUNK = 2**15
_TASKS_PER_SUBTOTAL = 256


def sanitize_text(column: str) -> Column:
    """Cast a column to a valid UTF-8 string, replacing nulls with the empty string."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def add_columns(
    df: DataFrame, compute: Callable[..., Mapping], schema_ddl: str, *inputs: Column
) -> DataFrame:
    """Add the columns declared in ``schema_ddl`` using an Arrow UDF, overwriting any with the same names.

    ``compute`` receives a slice of each input as an Arrow array and returns a mapping of field names to values. Only
    the input columns are serialized to the Python workers.
    """
    _prepare_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_batch(*columns: pa.Array) -> pa.Array:
        results = (compute(*slices) for slices in _slice_batch(*columns))
        return pa.concat_arrays(
            [
                pa.RecordBatch.from_pydict(result, arrow_schema).to_struct_array()
                for result in results
            ]
        )

    # Spark would re-evaluate a deterministic UDF for every filter on its result.
    compute_udf = arrow_udf(compute_batch, spark_schema).asNondeterministic()
    temp_column = unique_column_name(df, "_computed")
    computed_df = df.withColumn(temp_column, compute_udf(*inputs))
    return computed_df.withColumns(
        {name: col(temp_column)[name] for name in arrow_schema.names}
    ).drop(temp_column)


def map_batches(
    df: DataFrame, func: Callable[[Iterator], Iterator], schema_ddl: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, making this package available on the executors first."""
    _prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema_ddl)


def sum_over_texts(
    df: DataFrame,
    accumulate: Callable[..., None],
    shape: tuple[int, ...],
    dtype: type,
    *inputs: Column,
) -> np.ndarray:
    """Aggregate all rows into a fixed-shape array. ``accumulate(total, *slices)`` must update ``total`` in place.

    Each task computes a partial sum. These are merged chunk by chunk on the executors, so only one array is collected.
    """
    schema_ddl = "chunk INT, team INT, cells BINARY"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, dtype)
        for batch in batches:
            for slices in _slice_batch(*batch.columns):
                accumulate(total, *slices)
        for chunk_id, cells in enumerate(_split_array(total)):
            if cells.any():
                yield pa.record_batch(
                    [[chunk_id], [0], [cells.tobytes()]], schema=arrow_schema
                )

    def merge_partials(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        cells = sum(
            np.frombuffer(partial.as_py(), dtype)
            for batch in batches
            for partial in batch["cells"]
        )
        yield pa.record_batch(
            [[key[0].as_py()], [0], [cells.tobytes()]], schema=arrow_schema
        )

    partials_df = df.select(
        *(column.alias(f"input_{index}") for index, column in enumerate(inputs))
    )
    partition_group = (spark_partition_id() / _TASKS_PER_SUBTOTAL).cast("int")
    partials_df = map_batches(partials_df, sum_partition, schema_ddl).withColumn(
        "team", partition_group
    )
    partials_df = partials_df.groupBy("chunk", "team").applyInArrow(
        merge_partials, schema_ddl
    )
    result = np.zeros(shape, dtype)
    chunks = _split_array(result)
    for row in (
        partials_df.groupBy("chunk").applyInArrow(merge_partials, schema_ddl).collect()
    ):
        chunks[row.chunk][:] = np.frombuffer(row.cells, dtype)
    return result


def _split_array(array: np.ndarray) -> list[np.ndarray]:
    return np.split(
        array.reshape(-1), range(_CELLS_PER_CHUNK, array.size, _CELLS_PER_CHUNK)
    )


def _slice_batch(*columns: pa.Array) -> Iterator[list[pa.Array]]:
    """Split a batch at row boundaries, sizing the slices by its first column (strings or lists)."""
    length_func = (
        pc.list_value_length if pa.types.is_list(columns[0].type) else pc.binary_length
    )
    sizes = (
        length_func(columns[0]).fill_null(0).to_numpy().astype(np.int64)
        + _ROW_OVERHEAD_BYTES
    )
    boundaries = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // SLICE_BYTES)) + 1
    for start, end in pairwise([0, *boundaries, len(sizes)]):
        yield [column[start:end] for column in columns]


@lru_cache(maxsize=8)
def _prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors, and cap the Arrow batch size unless the session already sets a limit."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        stack = [("tallyproof", files("tallyproof"))]
        while stack:
            name, entry = stack.pop()
            if entry.is_dir():
                stack.extend(
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                )
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    path = f"{scratch_folder(spark)}.zip"
    filesystem.write_bytes(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)
