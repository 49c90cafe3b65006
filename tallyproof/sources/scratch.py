"""Store intermediate results in the cluster's shared checkpoint folder so that they survive executor loss."""

import atexit
import json
import shutil
import tempfile
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)
_BYTES_PER_FIELD = 16


def checkpoint_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Where the setting is absent, a local session gets a temporary folder. A cluster session is refused,
    because its executors could not share one.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(
            spark.conf.get(CHECKPOINT_SETTING, None) or _local_folder(context.master)
        )
    return context.getCheckpointDir()


def _local_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    folder = tempfile.mkdtemp(prefix="tallyproof-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique folder path in the shared scratch space."""
    return f"{checkpoint_root(spark)}/work-{uuid.uuid4().hex}"


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, truncating its lineage."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def staged(rows: DataFrame) -> DataFrame:
    """Like :func:`checkpoint_dataframe`, but materialize to Parquet so the optimizer has accurate size statistics."""
    folder = scratch_folder(rows.sparkSession)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@dataclass(frozen=True)
class Snapshot:
    """A checkpointed DataFrame and the metrics observed while writing it."""

    rows: DataFrame
    row_count: int
    byte_size: int
    figures: Mapping[str, Any]

    def select(self, *expressions: str) -> "Snapshot":
        """Select or rename columns. The original ``byte_size`` is kept as an upper bound."""
        return Snapshot(
            self.rows.selectExpr(*expressions),
            self.row_count,
            self.byte_size,
            self.figures,
        )


def snapshot(rows: DataFrame, **metrics: Column) -> Snapshot:
    """Checkpoint a DataFrame, collecting its row count, estimated size and any extra metrics in the same pass."""
    length_exprs = [
        f"coalesce(octet_length(cast(`{field.name}` AS STRING)), 0)"
        for field in rows.schema
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES)
    ]
    row_bytes = " + ".join([f"{_BYTES_PER_FIELD * len(rows.columns)}L", *length_exprs])
    observed_df = rows.observe(
        "snapshot",
        expr("count(*) AS _row_count"),
        expr(f"coalesce(sum({row_bytes}), 0) AS _byte_size"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    checkpointed_df = checkpoint_dataframe(observed_df)
    # An Observation object would be simpler, but in Spark 4.1 it leaves the session unable to apply ML models.
    metric_values = json.loads(
        observed_df._jdf.queryExecution().observedMetrics().apply("snapshot").json()
    )
    return Snapshot(
        checkpointed_df,
        metric_values.pop("_row_count"),
        metric_values.pop("_byte_size"),
        metric_values,
    )
