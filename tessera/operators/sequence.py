"""Order-dependent operators over keyed series (previous value, running counts, runs).

A plain ``Window.partitionBy(key)`` puts a key's whole history in one task, which
fails when a single series holds a large share of all rows. These operators split
each series into time buckets (a month by default): the window runs per
``(key, bucket)``, and a one-row-per-bucket summary carries what crosses bucket
boundaries (the last row of the previous bucket, the count of earlier rows). The
summary is orders of magnitude smaller than the data, so its own per-key window is
cheap, and it joins back on the same ``(key, bucket)`` partitioning. The input feeds
both the window and the summary, so it is written once (narrow: key, order and value
columns) rather than recomputed for each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import stage


def month_bucket(order_col: str) -> Column:
    """Default bucket: months since 1970 of a date or timestamp column."""
    d = F.to_date(F.col(order_col))
    return F.year(d) * 12 + F.month(d)


def previous_values(df: DataFrame, key: str, order_col: str, values: list[str],
                    defaults: dict | None = None, bucket: Column | None = None,
                    prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<v>``: the value of ``v`` on the previous row of the same ``key``.

    Rows are ordered by ``order_col``, which must be unique within a key. The first
    row of a key gets ``defaults[v]`` (NULL when not given); a NULL on the previous
    row stays NULL, as with ``lag(v, 1, default)``.
    """
    defaults = defaults or {}
    bucket = month_bucket(order_col) if bucket is None else bucket
    b = stage(df.select(key, order_col, *values).withColumn("_bucket", bucket))
    w = Window.partitionBy(key, "_bucket").orderBy(order_col)
    prev_struct = F.struct(*[F.col(v) for v in values])
    within = b.withColumn("_prev_in", F.lag(prev_struct, 1).over(w))

    last = (b.groupBy(key, "_bucket")
             .agg(F.max_by(prev_struct, F.col(order_col)).alias("_last")))
    wb = Window.partitionBy(key).orderBy("_bucket")
    carry = last.select(key, "_bucket", F.lag("_last", 1).over(wb).alias("_prev_bucket"))

    joined = within.join(carry, [key, "_bucket"], "left")
    prev = F.coalesce(F.col("_prev_in"), F.col("_prev_bucket"))
    out = joined
    for v in values:
        default = defaults.get(v)
        expr = F.when(prev.isNull(), F.lit(default)).otherwise(prev[v])
        out = out.withColumn(prefix + v, expr)
    return out.drop("_bucket", "_prev_in", "_prev_bucket")


def running_count(df: DataFrame, key: str, order_col: str, flag: Column, out: str,
                  bucket: Column | None = None) -> DataFrame:
    """Add ``out``: how many rows of the same key, up to and including this one, have ``flag``."""
    bucket = month_bucket(order_col) if bucket is None else bucket
    b = stage(df.withColumn("_bucket", bucket).withColumn("_flag", F.when(flag, 1).otherwise(0)))
    w = (Window.partitionBy(key, "_bucket").orderBy(order_col)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    within = b.withColumn("_run_in", F.sum("_flag").over(w))
    per_bucket = b.groupBy(key, "_bucket").agg(F.sum("_flag").alias("_n"))
    wb = (Window.partitionBy(key).orderBy("_bucket")
          .rowsBetween(Window.unboundedPreceding, -1))
    carry = per_bucket.select(key, "_bucket",
                              F.coalesce(F.sum("_n").over(wb), F.lit(0)).alias("_before"))
    joined = within.join(carry, [key, "_bucket"], "left")
    return (joined.withColumn(out, (F.col("_before") + F.col("_run_in")).cast("long"))
                  .drop("_bucket", "_flag", "_run_in", "_before"))


def longest_runs(df: DataFrame, key: str, order_col: str, in_run: Column,
                 length_col: str = "run_length", end_col: str = "run_end",
                 bucket: Column | None = None) -> DataFrame:
    """Per key, the longest run of consecutive rows satisfying ``in_run`` and where it ends.

    Gaps and islands: the running count of rows *outside* runs is constant along a
    run, so it identifies the run. Runs are then sized with a partially aggregated
    ``groupBy``; among equally long runs the earliest wins. Keys without any
    qualifying row are absent.
    """
    marked = running_count(df, key, order_col, ~in_run, "_island", bucket)
    runs = (marked.where(in_run)
                  .groupBy(key, "_island")
                  .agg(F.count(F.lit(1)).alias("_len"), F.max(order_col).alias("_end")))
    best = runs.groupBy(key).agg(
        F.min_by(F.struct("_len", "_end"), F.struct(-F.col("_len"), F.col("_end"))).alias("_b"))
    return best.select(key, F.col("_b._len").alias(length_col), F.col("_b._end").alias(end_col))
