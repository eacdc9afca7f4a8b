"""Order-aware operators that stay distributed.

``first_per_key`` keeps the earliest row per key: a partial aggregate of the smallest
order per key (reduced on the map side before the shuffle), then a semi join that
keeps only the columns later steps read.
``position_within`` numbers rows inside a group (1-based, in a given order) by
splitting the global order into fixed-width buckets: a row's rank is the count
of earlier rows of its group in earlier buckets (a small per-bucket table) plus
its rank inside its own bucket, so no task ever holds more than one bucket.
``running_max_before`` applies the same split to a running maximum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per bucket of the global order; one bucket is the most a single task ranks.
BUCKET_ROWS = 1 << 20


def first_per_key(df: DataFrame, key: str | list[str], order: Column | str) -> DataFrame:
    """One row per non-null ``key``: the row with the smallest ``order`` (first wins; ``order`` unique per row).

    The smallest order per key is a partial aggregate over (key, order) only, combined on
    the map side; the winning rows are then kept by a left semi join on (key, order). Each
    side carries only the columns its consumers read, so a caller that needs three columns
    of a wide table never scans or shuffles the others, and as the order is unique per row
    a key holding a third of all rows does not skew the join.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order_col = F.col(order) if isinstance(order, str) else order
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    rows = df.where(not_null).withColumn("_first_order", order_col)
    firsts = rows.groupBy(*keys).agg(F.min("_first_order").alias("_first_order"))
    return rows.join(firsts, [*keys, "_first_order"], "left_semi").drop("_first_order")


def position_within(df: DataFrame, group: list[str], pos: str, out: str = "position",
                    bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Add ``out``: the 1-based rank of each row within ``group`` by the unique long ``pos``."""
    b = df.withColumn("_bucket", F.floor(F.col(pos) / F.lit(bucket_rows)))
    counts = b.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    # Rows of the same group in earlier buckets; the table has one row per (group, bucket).
    before = counts.select(
        *group, "_bucket",
        F.coalesce(F.sum("_cnt").over(Window.partitionBy(*group).orderBy("_bucket")
                                      .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
    )
    ranked = b.withColumn("_in", F.row_number().over(Window.partitionBy(*group, "_bucket").orderBy(pos)))
    return (ranked.join(before, [*group, "_bucket"], "left")
            .withColumn(out, (F.col("_before") + F.col("_in")).cast("bigint"))
            .drop("_bucket", "_in", "_before"))


def running_max_before(df: DataFrame, value: str, pos: str, out: str,
                       bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Add ``out``: the largest ``value`` over all rows with a smaller ``pos`` (null for the first)."""
    b = df.withColumn("_bucket", F.floor(F.col(pos) / F.lit(bucket_rows)))
    per_bucket = b.groupBy("_bucket").agg(F.max(value).alias("_bmax"))
    # One row per bucket: the maximum over all earlier buckets.
    prior = per_bucket.select(
        "_bucket",
        F.max("_bmax").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)).alias("_prior"),
    )
    inner = F.max(value).over(Window.partitionBy("_bucket").orderBy(pos).rowsBetween(Window.unboundedPreceding, -1))
    return (b.withColumn("_inner", inner)
            .join(F.broadcast(prior), "_bucket", "left")
            .withColumn(out, F.greatest(F.col("_prior"), F.col("_inner")))
            .drop("_bucket", "_inner", "_prior"))
