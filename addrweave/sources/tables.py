"""Readers for the Parquet tables and CSV files the jobs consume.

Every reader takes an explicit schema and aligns columns by name: a column the
schema names but the source lacks comes back as null, a column the source has
but the schema lacks is dropped, and the order is the schema's.

``POS`` is the 0-based position of a row in input order (file name order, then
row order inside the file). It is computed without moving data through one
task: each row's in-file index comes from the Parquet reader's ``_metadata``
column and each file's offset from a per-file count, a table with one row per file.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

POS = "_pos"
FILE = "_file"
# Start of the name of the first file of a dataset.
HEADER_FILE = "part-00000"


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside a folder of ``NAME.parquet`` tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def align(df: DataFrame, schema: T.StructType, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project ``df`` onto ``schema`` by name: add missing columns as typed nulls, drop extras."""
    have = set(df.columns)
    cols = [
        (F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ]
    return df.select(*cols, *[c for c in keep if c in have])


def read_parquet(spark: SparkSession, path: str, schema: T.StructType, ordered: bool = False) -> DataFrame:
    """Read a Parquet table with ``schema`` (no inference); add ``POS`` when ``ordered``."""
    raw = spark.read.schema(schema).parquet(path)
    if not ordered:
        return raw
    return with_input_order(raw, schema)


def with_input_order(raw: DataFrame, schema: T.StructType) -> DataFrame:
    """Add ``POS``: the global 0-based input position, from file name and in-file row index."""
    base = raw.select(*[F.col(f.name) for f in schema.fields],
                      F.col("_metadata.file_path").alias(FILE),
                      F.col("_metadata.row_index").alias("_row"))
    # One row per input file: its starting offset in the concatenated input.
    per_file = base.groupBy(FILE).agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_file.select(
        FILE,
        (F.sum("_n").over(Window.orderBy(FILE).rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    # The offsets table has one row per file, so broadcasting it is bounded by the file count.
    out = base.join(F.broadcast(offsets), FILE, "left")
    return out.select(*[F.col(f.name) for f in schema.fields], (F.col("_off") + F.col("_row")).alias(POS))


def csv_reader(spark: SparkSession, header: bool = True, line_breaks: bool = True):
    """CSV reader matching ``write_csv``: quoted ``""`` is an empty string, an empty field is null,
    white space is kept. With ``line_breaks`` cells may hold some, but each file is read by one task."""
    return (spark.read.option("header", header).option("multiLine", line_breaks).option("escape", '"')
            .option("nullValue", "\u0000").option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).option("inferSchema", False))


def read_csv(spark: SparkSession, path: str, schema: T.StructType, line_breaks: bool = False, ordered: bool = False) -> DataFrame:
    """Read CSV files that each start with a header: columns are matched by header name.

    ``line_breaks``: whether cells may hold line breaks; without them large files are split over tasks.
    ``ordered``: add ``POS``, a value that grows in input order; only whole files keep that order, so it
    reads them like those with line breaks.
    """
    rows = csv_reader(spark, True, line_breaks or ordered).csv(path)
    if ordered:
        rows = rows.select("*", F.struct(F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("row")).alias(POS))
    return align(rows, schema, keep=(POS,))


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV dataset written by ``write_csv`` back with its schema."""
    return csv_reader(spark, header=False).schema(schema).csv(path).where(~F.col("_metadata.file_name").startswith(HEADER_FILE))


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as CSV; overwrites ``path``. The first part file holds the header only, the others the rows,
    so the files put together in name order are one CSV file.

    Text is written as it is: no white space is trimmed (Spark trims by default), empty
    strings are quoted and nulls left empty, so ``read_csv_typed`` gets the same values back.
    """
    header = df.sparkSession.range(0, 1, 1, 1).select(*[F.lit(c).alias(c) for c in df.columns])
    rows = df.select(*[F.col(c).cast("string") for c in df.columns])
    (header.union(rows).write.mode("overwrite").option("header", False).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return path


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write ``df`` as a Parquet table at ``path``."""
    df.write.mode(mode).parquet(path)
    return path


def shuffle_partitions(spark: SparkSession) -> int:
    """Partitions that the session deals shuffled rows into: the setting that grows with the data, not the cores of the moment."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame, *cols: str) -> DataFrame:
    """Hash-spread rows over as many partitions as the session shuffles into.

    Used right before a compute-heavy per-row step (regular expressions, array
    functions, Arrow-batched Python) on a table that is small in bytes: adaptive
    execution sizes partitions by bytes and would otherwise merge tens of thousands
    of short texts into one partition, leaving all that work to a single task.
    """
    n = max(shuffle_partitions(df.sparkSession), 1)
    return df.repartition(n, *[F.col(c) for c in cols]) if cols else df.repartition(n)


def stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        # Any other fault, such as an unreadable table, must not look like a missing one.
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


# Folders that ``materialize`` has written inside the innermost ``temporary_tables`` block.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Removes the tables that ``materialize`` writes inside this block when it ends.

    For jobs and micro-batches that have written their results by then.
    """
    made: list[str] = []
    outer = _made.set(made)
    try:
        yield
    finally:
        _made.reset(outer)
        for path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared folder and return the table read back.

    Used where a costly result is read by several later steps: it is computed once, the
    lineage is cut (a lost executor re-reads the table instead of recomputing it), and the
    optimizer can no longer copy the costly expressions into filters pushed down from above.
    """
    from ..session import run_dir
    spark = df.sparkSession
    path = run_dir(spark, name)
    if (made := _made.get()) is not None:
        made.append(path)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
