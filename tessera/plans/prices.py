"""Tables that price charts are drawn from: weekly bars, and daily returns, averages and volatility."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.catalog import Tables
from tessera.operators.sequence import running_count
from tessera.plans.market import current_bars
from tessera.session import fresh_root
from tessera.sources.store import table_in

SHORT, LONG = 20, 200


def weekly_bars(cur: DataFrame) -> DataFrame:
    """One bar per symbol and week from Monday to Sunday, from current daily bars.

    NULL and NaN prices are no values: the open is the first one of the week that has a value, the
    close the last. A week without any value for a column has NULL there.
    """
    def valued(name: str) -> Column:
        return F.when(~F.isnan(name), F.col(name))

    def at(pick, name: str) -> Column:
        return pick(name, F.when(valued(name).isNotNull(), F.col("trade_date"))).alias(name)

    week = F.date_trunc("week", "trade_date").cast("date").alias("week_start")
    return cur.groupBy("symbol", week).agg(
        at(F.min_by, "open"), F.max(valued("high")).alias("high"), F.min(valued("low")).alias("low"),
        at(F.max_by, "close"), at(F.max_by, "adj_close"), F.sum("volume").alias("volume"),
        F.count("*").alias("trading_days"))


def price_indicators(cur: DataFrame) -> DataFrame:
    """Per bar with a positive price: return since the previous one, averages over 20 and 200 bars, volatility.

    The volatility is the sample deviation of the latest 20 returns. A figure is NULL until its span is
    full. A symbol's bars are numbered and cut into stretches as long as the longest span; each stretch
    is worked out together with the one before it, so no task needs the whole history of a symbol.
    """
    price = F.col("adj_close")
    bars = cur.where((price > 0) & (price < float("inf"))).select("symbol", "trade_date", "adj_close")
    numbered = running_count(bars, "symbol", "trade_date", F.lit(True), "bar")
    own = F.floor((F.col("bar") - 1) / LONG)
    both = numbered.select("*", own.alias("own"), F.explode(F.array(own, own + 1)).alias("stretch"))
    order = Window.partitionBy("symbol", "stretch").orderBy("trade_date")

    def over(measure: Column, bars: int, from_bar: int) -> Column:
        return F.when(F.col("bar") >= from_bar, measure.over(order.rowsBetween(1 - bars, 0)))

    moved = both.withColumn("daily_return", price / F.lag(price).over(order) - 1)
    return moved.select(
        "symbol", "trade_date", "adj_close", "daily_return", over(F.avg(price), SHORT, SHORT).alias("average_20"),
        over(F.avg(price), LONG, LONG).alias("average_200"),
        over(F.stddev_samp("daily_return"), SHORT, SHORT + 1).alias("volatility_20"),
        "own", "stretch").where("own = stretch").drop("own", "stretch")


def run_weekly_bars_build(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store the weekly price table, replacing an earlier one, and read it."""
    table = table_in(spark, root or fresh_root(spark, "weekly_bars_build"), "weekly_bars")
    table.write(weekly_bars(current_bars(Tables(spark, data_dir).daily_bars)))
    return table.read()


def run_price_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily return, averages and volatility per symbol and trading day."""
    return price_indicators(current_bars(Tables(spark, data_dir).daily_bars))
