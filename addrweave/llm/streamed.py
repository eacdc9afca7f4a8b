"""Python code over a table's rows, read and written as streams of tuples in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ..functions._ship import by_value

by_value(__name__)

#: Rows that are Python objects at a time, and characters or bytes in a batch that is written.
SLICE_ROWS, BATCH_SIZE = 500, 1 << 22


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            yield from zip(*(c.to_pylist() for c in batch.slice(start, SLICE_ROWS).columns))


def map_rows(table: DataFrame, each: Callable[[Iterator[tuple]], Iterator[tuple]], schema: T.StructType) -> DataFrame:
    """Rows that ``each`` makes of the rows of one partition; only a batch of them is in memory at a time."""
    arrow = to_arrow_schema(schema)

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), arrow.types)], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part: list[tuple] = []
        held = 0
        for row in each(_rows(batches)):
            part.append(row)
            held += 64 + sum(len(v) for v in row if isinstance(v, (str, bytes)))
            if held >= BATCH_SIZE:
                yield batch(part)
                part, held = [], 0
        if part:
            yield batch(part)

    return table.mapInArrow(run, schema)


def schema_of(table: DataFrame, key: str, **columns: str) -> T.StructType:
    """Schema of a column of ``table`` and further columns of the types named."""
    schema = T.StructType([T.StructField(key, table.schema[key].dataType)])
    for name, kind in columns.items():
        schema = schema.add(name, kind)
    return schema
