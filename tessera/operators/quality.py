"""Data-quality checks that return the violating keys or counts instead of failing.

Parquet tables carry no constraints, so each check reports what breaks a rule and the
caller chooses to fail or to set rows aside (:func:`enforce`). All checks are single
aggregation passes or an aggregate followed by an anti join; none collects rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import key_text


def null_counts(df: DataFrame, table_name: str, cols: list[str]) -> DataFrame:
    """One row per column: how many rows hold NULL there, beside the table's row count."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(c) for c in cols]
    counted = df.agg(*aggs)
    long = counted.unpivot("_rows", cols, "column_name", "null_count")
    return long.select(F.lit(table_name).alias("table_name"), "column_name",
                       F.col("null_count").cast("long").alias("null_count"),
                       F.col("_rows").cast("long").alias("row_count"))


def duplicate_keys(df: DataFrame, table_name: str, keys: list[str]) -> DataFrame:
    """Key values occurring more than once; rows with a NULL key part are skipped."""
    types = {f.name: f.dataType.typeName() for f in df.schema.fields}
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    counts = (df.where(present).groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
                .where(F.col("occurrences") > 1))
    return counts.select(F.lit(table_name).alias("table_name"),
                         key_text(keys, types).alias("key_text"),
                         F.col("occurrences").cast("long"))


def orphans(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str,
            fk_name: str) -> DataFrame:
    """Child values with no parent row, with how many child rows carry each.

    Child rows are counted per value first (partial aggregation absorbs hot values),
    so the anti join sees one row per distinct value. A NULL reference passes.
    """
    values = (child.where(F.col(child_col).isNotNull())
                   .groupBy(F.col(child_col).alias("_v"))
                   .agg(F.count(F.lit(1)).alias("orphan_rows")))
    keys = parent.select(F.col(parent_col).alias("_v")).distinct()
    missing = values.join(keys, "_v", "left_anti")
    return missing.select(F.lit(fk_name).alias("fk_name"),
                          F.col("_v").cast("long").alias("child_value"),
                          F.col("orphan_rows").cast("long"))


def rule_violations(df: DataFrame, table_name: str, rules: dict[str, Column]) -> DataFrame:
    """One row per rule with the number of rows breaking it; a rule that is NULL passes."""
    names = list(rules)
    counted = df.agg(*[F.count_if(~F.coalesce(rules[n], F.lit(True))).alias(n) for n in names])
    long = counted.unpivot([], names, "rule", "violations")
    return long.select("rule", F.lit(table_name).alias("table_name"),
                       F.col("violations").cast("long"))


def failing_rows(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """The rows breaking at least one rule, tagged with the names of the broken rules."""
    broken = F.array_compact(F.array(*[
        F.when(~F.coalesce(rules[n], F.lit(True)), F.lit(n)) for n in rules]))
    return df.withColumn("_broken", broken).where(F.size("_broken") > 0)


def null_keys(df: DataFrame, cols: list[str], keys: list[str]) -> DataFrame:
    """Per column and key, how many rows hold NULL in the column; NULL key parts read ``NULL``."""
    broken = failing_rows(df, {f"not_null:{c}": F.col(c).isNotNull() for c in cols})
    parts = [F.coalesce(F.col(k).cast("string"), F.lit("NULL")) for k in keys]
    return (broken.select(F.explode("_broken").alias("test"), F.concat_ws("|", *parts).alias("key_text"))
            .groupBy("test", "key_text").agg(F.count(F.lit(1)).alias("failures")))


def enforce(report: DataFrame, what: str) -> None:
    """Raise when a check report has any row, with their number and the first few of them."""
    found = report.count()
    if found:
        raise ValueError(f"{what} failed {found} times, such as {report.limit(5).collect()}")
