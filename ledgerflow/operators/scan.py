"""Ordered running totals that stay parallel when one key is very hot.

A running sum per key ordered by event time is a sequential scan. Here it is
split in two levels: rows are summed within (key, day) partitions, the day
totals of each key get their own (small) running sum, and the two are added.
A key that holds a third of all rows is then spread over its days instead of
landing in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FAR_DAY = "9999-12-31"


def day_bucket(ts: Column) -> Column:
    """The UTC day of ``ts``; null times go to a last bucket so they sort after all others."""
    return F.coalesce(F.to_date(ts), F.lit(FAR_DAY).cast("date"))


def running_sum(df: DataFrame, keys: list[str], ts_col: str, tie_col: str, value_col: str,
                out_col: str, inclusive: bool = True) -> DataFrame:
    """Add ``out_col``: the sum of ``value_col`` over rows of the same keys ordered before
    (and, when ``inclusive``, at) each row by ``(ts_col nulls last, tie_col)``.

    ``(ts_col, tie_col)`` must be unique within a key.
    """
    b = "__bucket"
    df = df.withColumn(b, day_bucket(F.col(ts_col)))
    order = [F.col(ts_col).asc_nulls_last(), F.col(tie_col).asc()]
    w_local = Window.partitionBy(*keys, b).orderBy(*order)
    frame = w_local.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    df = df.withColumn("__local", F.coalesce(F.sum(value_col).over(frame), F.lit(0)))
    totals = df.groupBy(*keys, b).agg(F.sum(value_col).alias("__total"))
    w_days = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, b, F.coalesce(F.sum("__total").over(w_days), F.lit(0)).alias("__offset"))
    return (df.join(offsets, [*keys, b])
              .withColumn(out_col, F.col("__offset") + F.col("__local"))
              .drop(b, "__local", "__offset"))
