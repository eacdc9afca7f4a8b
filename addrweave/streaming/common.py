"""Shared pieces of the streaming jobs: file sources, idempotent per-batch sinks, latest-state reads.

Sinks written from ``foreachBatch`` put every micro-batch in its own folder
``batch=<id>`` with overwrite, so a batch that is replayed after a failure or a
restart replaces its own earlier attempt instead of adding a second copy.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import POS, stored

FILE = "_file"
ROW = "_row"


def stream_path(path: str) -> str:
    """A file stream source lists a folder or a glob; a single local file becomes a one-file glob.

    Table folders (the usual case on a cluster) are passed through unchanged.
    """
    if os.path.isfile(path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """Parquet file stream with explicit schema plus each row's file and in-file index."""
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    df = r.parquet(stream_path(path))
    return df.select(*[F.col(f.name) for f in schema.fields],
                     F.col("_metadata.file_path").alias(FILE), F.col("_metadata.row_index").alias(ROW))


def batch_order(df: DataFrame) -> DataFrame:
    """Order key inside a micro-batch: (file, row in file) packed as a sortable struct in ``POS``."""
    return df.withColumn(POS, F.struct(F.col(FILE), F.col(ROW)))


def write_batch(df: DataFrame, sink: str, batch_id: int) -> None:
    """Write one micro-batch to its own folder; a replay of the batch overwrites it."""
    df.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")


def read_sink(spark: SparkSession, sink: str, schema: T.StructType,
              exclude_batch: int | None = None) -> DataFrame:
    """Read a per-batch sink; an empty frame of ``schema`` (plus ``batch``) when nothing was written yet."""
    df = stored(spark, sink)
    if df is None:
        return spark.createDataFrame([], T.StructType(list(schema.fields) + [T.StructField("batch", T.IntegerType())]))
    if exclude_batch is not None:
        df = df.where(F.col("batch") != F.lit(exclude_batch))
    return df


def run_available(query_builder, checkpoint: str):
    """Start a stream with ``Trigger.AvailableNow`` and wait for it to finish."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q
