"""Market workload: daily bars, the security directory and the code dictionary.

Raw bar rows arrive once per symbol file, late, restated or repeated. Every analysis
runs on *current bars*: one row per (symbol, trade_date), the most recently loaded
version. The analyses are the market job's eight reports (code distributions, monthly
volatility, trading streaks, largest moves, the ETF price grid and correlations, monthly
percentiles) plus coverage and validation reports over the same inputs.

Each analysis is a function of DataFrames; ``run_<name>(spark, data_dir)`` reads the
named tables of a data set folder and applies it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.catalog import Tables
from tessera.functions.columns import month_end, nulls_smallest, symbol_from_path
from tessera.operators.correlation import best_correlated, pairwise_correlation
from tessera.operators.latest import latest_per_key
from tessera.operators.sequence import longest_runs, month_bucket, previous_values
from tessera.operators.serial import assign_serial
from tessera.session import fresh_root, stage
from tessera.sources.store import PartitionedTable, VersionedTable, table_in

BAR_COLUMNS = ["open", "high", "low", "close", "adj_close", "volume"]
UNSPECIFIED = "Unspecified"
#: ETFs side by side in one wide price table.
TABLE_WIDTH = 500
STORED_BARS = ("symbol string, trade_date date, open double, high double, low double, close double, "
               "adj_close double, volume bigint, loaded_at timestamp_ntz, month int")

# Which of several rows for one symbol and day is current: latest load, then larger
# volume, then larger adjusted close (NULL smallest); the remaining prices only make
# the choice deterministic between rows that agree on all of these.
def current_order() -> list:
    return [F.col("loaded_at"), *nulls_smallest("volume"), *nulls_smallest("adj_close"),
            *nulls_smallest("open"), *nulls_smallest("high"), *nulls_smallest("low"),
            *nulls_smallest("close")]

# ---------------------------------------------------------------- bars


def raw_bars(daily_bars: DataFrame) -> DataFrame:
    """Raw bar rows with their symbol taken from the file name."""
    return daily_bars.withColumn("symbol", symbol_from_path("source_file"))


def current_bars(daily_bars: DataFrame) -> DataFrame:
    """One current bar per (symbol, trade_date) from raw bar rows.

    Of the rows for a symbol and day, the one loaded last wins; ties on load time go
    to the larger volume, then the larger adjusted close (NULL smallest). Rows without
    a trade date are not bars.
    """
    return current_from_processed(raw_bars(daily_bars))


def current_from_processed(bars: DataFrame) -> DataFrame:
    """Current bars from rows that already carry their symbol (such as the processed table)."""
    rows = (bars.where(F.col("trade_date").isNotNull())
                .select("symbol", "trade_date", *BAR_COLUMNS, "loaded_at"))
    return latest_per_key(rows, ["symbol", "trade_date"], current_order()).select(
        "symbol", "trade_date", *BAR_COLUMNS, "loaded_at")


def stored_bars(spark: SparkSession, root: str) -> PartitionedTable:
    """The stored current bars under ``root``, partitioned by the month of the trade date."""
    return PartitionedTable(spark, f"{root}/current_bars", ["month"], STORED_BARS)


def dated_bars(bars: DataFrame) -> DataFrame:
    """The bar rows that have a trade date, with the month under which they are stored."""
    return bars.where(F.col("trade_date").isNotNull()).select("*", month_bucket("trade_date").alias("month"))


def upsert_bars(table: PartitionedTable, bars: DataFrame, tag: str | None = None) -> None:
    """Merge dated bar rows (already carrying their symbol) into the stored current bars.

    An incoming row replaces the stored one by the same rule that defines current bars,
    so merging batches in any grouping ends in the current bars of all rows seen.
    """
    table.upsert(dated_bars(bars), lambda both: dated_bars(current_from_processed(both)), tag)


def bar_symbols(daily_bars: DataFrame) -> DataFrame:
    """Distinct symbols that have at least one bar with a trade date."""
    return (raw_bars(daily_bars).where(F.col("trade_date").isNotNull())
            .select("symbol").distinct())


def filled(cur: DataFrame) -> DataFrame:
    """Current bars with missing volume counted as 0 and missing adjusted close as 0.0."""
    return cur.select("symbol", "trade_date",
                      F.coalesce("volume", F.lit(0)).alias("volume"),
                      F.coalesce("adj_close", F.lit(0.0)).alias("adj_close"))


# ---------------------------------------------------------------- listings


def valid_listings(listings: DataFrame, daily_bars: DataFrame) -> DataFrame:
    """Non-test listings whose file symbol has at least one dated bar."""
    syms = bar_symbols(daily_bars).withColumnRenamed("symbol", "nasdaq_symbol")
    return listings.where(F.col("test_issue") == "N").join(syms, "nasdaq_symbol", "left_semi")


def valid_symbols(listings: DataFrame, daily_bars: DataFrame, offset: int = 0,
                  limit: int = 3000) -> DataFrame:
    """The configured slice of non-test listings (by ``nasdaq_symbol``), keeping those with bars.

    ``limit`` 0 means no limit. The slice is taken before the bar check, so a listing
    without bars is dropped without the slice being refilled. Positions come from dense
    serial numbers over (nasdaq_symbol, symbol), so the slice is a distributed filter
    rather than a single-partition offset.
    """
    cols = listings.columns
    numbered = assign_serial(listings.where(F.col("test_issue") == "N"),
                             ["nasdaq_symbol", "symbol"], out="_pos", start=0)
    in_slice = F.col("_pos") >= offset
    if limit:
        in_slice = in_slice & (F.col("_pos") < offset + limit)
    syms = bar_symbols(daily_bars).withColumnRenamed("symbol", "nasdaq_symbol")
    return numbered.where(in_slice).join(syms, "nasdaq_symbol", "left_semi").select(*cols)


def flatten_definitions(dictionary: DataFrame, body_col: str = "body") -> DataFrame:
    """Nested JSON dictionary ``{definition: {code: label}}`` to (definition, code, label) rows."""
    parsed = dictionary.select(
        F.from_json(F.col(body_col), "map<string, map<string, string>>").alias("_d"))
    outer = parsed.select(F.explode("_d").alias("definition", "_codes"))
    return outer.select("definition", F.explode("_codes").alias("code", "label"))


def code_distribution(valid: DataFrame, defs: DataFrame, column: str, definition: str) -> DataFrame:
    """Count listings per (etf, code) with the code's label; missing code or label is 'Unspecified'.

    Counting happens before the label lookup, so the join sees one row per group.
    """
    counts = valid.groupBy("etf", column).agg(F.count(F.lit(1)).alias("count"))
    labels = (defs.where(F.col("definition") == definition)
                  .select(F.col("code").alias(column), F.col("label").alias("_label")))
    out_col = f"{column}_definition"
    j = counts.join(labels, column, "left")
    return (j.select("etf",
                     F.coalesce(F.col(column), F.lit(UNSPECIFIED)).alias(column),
                     "count",
                     F.when(F.col(column).isNull(), F.lit(UNSPECIFIED))
                      .otherwise(F.coalesce("_label", F.lit(UNSPECIFIED))).alias(out_col))
             .orderBy(F.desc("count"), "etf", column))


# ---------------------------------------------------------------- monthly statistics


def monthly_stats(cur: DataFrame, listings: DataFrame) -> DataFrame:
    """Per symbol and month: mean and sample deviation of volume, adjusted close, turnover.

    Aggregates first, then joins the (much smaller) monthly rows to the listings.
    """
    f = filled(cur).withColumn("turnover", F.col("volume") * F.col("adj_close"))
    stats = f.groupBy("symbol", month_end("trade_date").alias("month_end")).agg(
        F.avg("volume").alias("volume_average"),
        F.avg("adj_close").alias("close_price_average"),
        F.avg("turnover").alias("turnover_average"),
        F.stddev_samp("volume").alias("volume_volatility"),
        F.stddev_samp("adj_close").alias("close_price_volatility"),
        F.stddev_samp("turnover").alias("turnover_volatility"))
    lst = (listings.where(F.col("test_issue") == "N")
                   .select(F.col("nasdaq_symbol").alias("symbol"), "etf", "security_name"))
    return stats.join(lst, "symbol").orderBy(F.desc("volume_average"), "symbol", "month_end")


def monthly_stats_top20(stats: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` symbol-months with the highest average volume (a top-k report)."""
    return (stats.orderBy(F.desc("volume_average"), "symbol", "month_end").limit(k)
                 .select("symbol", "month_end", "volume_average", "close_price_average",
                         "turnover_average", "volume_volatility", "close_price_volatility",
                         "turnover_volatility"))


def monthly_p95(cur: DataFrame, z: float = 2.0) -> DataFrame:
    """Exact 95th percentile per symbol and month beside the normal estimate mean + z * std.

    A month of daily bars has at most 31 rows, so the exact percentile's buffer is small.
    """
    f = filled(cur)
    g = f.groupBy("symbol", month_end("trade_date").alias("month_end")).agg(
        F.percentile("adj_close", F.lit(0.95)).alias("actual_percentile_95"),
        F.avg("adj_close").alias("mean"),
        F.stddev_samp("adj_close").alias("std"))
    return g.withColumn("normal_distribution_percentile_95",
                        F.col("mean") + F.lit(z) * F.col("std"))


def monthly_p95_approx(cur: DataFrame, sketch_size: int = 2000, grid: int = 400) -> DataFrame:
    """Monthly 95th percentile with bounded rank error, in one mergeable aggregation.

    Each group keeps a KLL sketch, which Spark combines map-side like any partial
    aggregate, so a huge group is pre-reduced in every task and its memory stays bounded.
    The sketch is read at ``grid`` evenly spaced ranks. Both order statistics around the
    wanted position are taken from the nearest of these and interpolated, which is exact
    up to ``grid`` rows and off by at most half a grid step of the group's rows beyond,
    besides the sketch's own error. Mean and deviation are exact.
    """
    f = filled(cur).withColumn("month_end", month_end("trade_date"))
    g = f.groupBy("symbol", "month_end").agg(
        F.kll_sketch_agg_double("adj_close", F.lit(sketch_size)).alias("_sk"),
        F.count(F.lit(1)).alias("_n"),
        F.avg("adj_close").alias("mean"),
        F.stddev_samp("adj_close").alias("std"))
    ranks = F.array(*[F.lit((i + 0.5) / grid) for i in range(grid)])
    read = g.withColumn("_q", F.kll_sketch_get_quantile_double("_sk", ranks))
    position = 0.95 * (F.col("_n") - 1)

    def item(index: Column) -> Column:
        """The index-th smallest value, counted from 0."""
        return F.get("_q", F.floor((index + 0.5) / F.col("_n") * grid).cast("int"))

    low, high = item(F.floor(position)), item(F.ceil(position))
    return read.select("symbol", "month_end",
                       (low + (position - F.floor(position)) * (high - low)).alias("approx_percentile_95"),
                       "mean", "std")


# ---------------------------------------------------------------- streaks and moves


def active_day_counter(cur: DataFrame) -> DataFrame:
    """The streak report as the market job computes it.

    A row counts when it and the previous row of its symbol both traded (the first
    row's previous volume is 0). Result: count + 1 and the last counted date, for
    symbols with at least one counted row.
    """
    f = filled(cur).select("symbol", "trade_date", "volume")
    p = previous_values(f, "symbol", "trade_date", ["volume"], defaults={"volume": 0})
    flagged = (F.col("volume") != 0) & (F.col("prev_volume") != 0)
    g = p.groupBy("symbol").agg(
        F.count_if(flagged).alias("_n"),
        F.max(F.when(flagged, F.col("trade_date"))).alias("longest_empty_streak_date"))
    return (g.where(F.col("_n") > 0)
             .select("symbol", (F.col("_n") + 1).cast("long").alias("longest_empty_streak"),
                     "longest_empty_streak_date")
             .orderBy("longest_empty_streak", "symbol"))


def longest_idle_streak(cur: DataFrame) -> DataFrame:
    """Per symbol, the longest run of consecutive bars without volume and its last date."""
    f = filled(cur).select("symbol", "trade_date", "volume")
    return longest_runs(f, "symbol", "trade_date", F.col("volume") == 0,
                        length_col="longest_idle_streak", end_col="streak_end_date")


def largest_price_moves(cur: DataFrame, skip_first_row: bool = False) -> DataFrame:
    """Per symbol, the largest one-day fall and rise of the adjusted close with their dates.

    The first bar of a symbol is compared with 0.0, and only bars on the earliest date
    of all bars are dropped afterwards, so a later listing's first change is its whole
    price; ``skip_first_row`` drops every symbol's first bar instead.
    """
    c = cur.select("symbol", "trade_date", "adj_close")
    p = previous_values(c, "symbol", "trade_date", ["adj_close"], defaults={"adj_close": 0.0})
    changes = p.withColumn("price_change", F.col("adj_close") - F.col("prev_adj_close"))
    if skip_first_row:
        firsts = c.groupBy("symbol").agg(F.min("trade_date").alias("_d0"))
        changes = changes.join(firsts, "symbol").where(F.col("trade_date") != F.col("_d0"))
    else:
        first_day = cur.select(F.min("trade_date")).scalar()
        changes = changes.where(F.col("trade_date") != first_day)
    ch = F.col("price_change")
    known = ch.isNotNull()
    g = changes.groupBy("symbol").agg(
        F.min_by(F.struct(ch.alias("c"), F.col("trade_date").alias("d")),
                 F.when(known, F.struct(ch, F.col("trade_date")))).alias("_dn"),
        F.max_by(F.struct(ch.alias("c"), F.col("trade_date").alias("d")),
                 F.when(known, F.struct(ch, -F.unix_date("trade_date")))).alias("_up"))
    return g.select("symbol",
                    F.col("_dn.c").alias("largest_price_decrease"),
                    F.col("_dn.d").alias("largest_price_decrease_date"),
                    F.col("_up.c").alias("largest_price_increase"),
                    F.col("_up.d").alias("largest_price_increase_date"))


def largest_drawdown(cur: DataFrame) -> DataFrame:
    """Per symbol, the deepest fall of the adjusted close from an earlier peak, with both dates.

    Only finite prices above 0 count. Ties go to the earliest trough, then the earliest peak; a
    price that never falls gives 0 on the symbol's first date. The running peak is taken within
    each month, and the peak of all earlier months joins it, so a long history is not one task.
    """
    price = F.col("adj_close")
    bars = stage(cur.where((price > 0) & (price < float("inf"))).select(
        "symbol", "trade_date", "adj_close", month_bucket("trade_date").alias("month")))
    top = F.max(F.struct(price.alias("price"), (-F.unix_date("trade_date")).alias("day")))
    earlier = Window.partitionBy("symbol").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = (bars.groupBy("symbol", "month").agg(top.alias("top"))
                  .select("symbol", "month", F.max("top").over(earlier).alias("carried")))
    so_far = Window.partitionBy("symbol", "month").orderBy("trade_date")
    peaks = (bars.withColumn("peak", top.over(so_far)).join(months, ["symbol", "month"])
                 .withColumn("peak", F.greatest("peak", "carried")))
    fall = F.struct((price / F.col("peak.price") - 1).alias("drawdown"), "trade_date",
                    F.date_from_unix_date(-F.col("peak.day")).alias("peak_date"))
    return peaks.groupBy("symbol").agg(F.min(fall).alias("worst")).select(
        "symbol", "worst.drawdown", "worst.peak_date", F.col("worst.trade_date").alias("trough_date"))


# ---------------------------------------------------------------- ETF grid and correlation



def etf_bars(listings: DataFrame, cur: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(ETF symbols, their current bars). The small ETF listing filters the bars with a
    semi join; the ETF list is then taken from those bars, so every ETF has a bar. The
    ETF bars feed several branches (grid, means, pairs), so they are written once."""
    listed = (listings.where((F.col("test_issue") == "N") & (F.col("etf") == "Y"))
                      .select(F.col("nasdaq_symbol").alias("symbol")))
    obs = stage(cur.join(listed, "symbol", "left_semi").select("symbol", "trade_date", "adj_close"))
    return obs.select("symbol").distinct(), obs


def etf_price_matrix(listings: DataFrame, cur: DataFrame) -> DataFrame:
    """Long-form date x ETF grid; gaps hold the ETF's mean adjusted close.

    Each ETF explodes the calendar days between the first and last ETF bar date (two
    scalar subqueries), and an equi-join keeps the days on which some ETF has a bar;
    no cross join is planned and the grid's date side is bounded by the calendar.
    Observed prices then join on (date, symbol).
    """
    return filled_grid(*etf_bars(listings, cur))


def filled_grid(etfs: DataFrame, obs: DataFrame) -> DataFrame:
    """The grid of :func:`etf_price_matrix` from stored ETF bars."""
    dates = obs.select("trade_date").distinct()
    first = obs.select(F.min("trade_date")).scalar()
    last = obs.select(F.max("trade_date")).scalar()
    means = obs.groupBy("symbol").agg(F.avg("adj_close").alias("_mean"))
    grid = (etfs.select("symbol", F.explode(F.sequence(first, last)).alias("trade_date"))
                .join(dates, "trade_date"))
    j = (grid.join(obs, ["symbol", "trade_date"], "left")
             .join(means, "symbol", "left"))
    return j.select("trade_date", "symbol",
                    F.coalesce(F.col("adj_close"), F.col("_mean")).alias("price"))


def etf_price_tables(listings: DataFrame, cur: DataFrame, root: str, width: int = TABLE_WIDTH) -> list[VersionedTable]:
    """Store the mean-filled ETF grid as wide tables: one row per date, one column per ETF.

    Each table under ``root`` holds the next ``width`` ETFs in symbol order, so rows stay short however
    many ETFs there are. The long grid is stored once, ordered by symbol; a table's pivot then reads
    only the files with its symbols. Of the data, only the symbols are fetched, as column names.
    """
    spark = cur.sparkSession
    etfs, obs = etf_bars(listings, cur)
    names = [r["symbol"] for r in etfs.orderBy("symbol").collect()]
    grid = stage(filled_grid(etfs, obs).repartitionByRange("symbol", "trade_date").sortWithinPartitions("symbol"))
    tables = []
    for first in range(0, len(names), width):
        columns = names[first:first + width]
        part = grid.where(F.col("symbol").between(columns[0], columns[-1]))
        wide = part.groupBy("trade_date").pivot("symbol", columns).agg(F.first("price"))
        tables.append(table_in(spark, root, f"etf_prices_{first // width:04d}"))
        tables[-1].write(wide)
    return tables


def price_table_cells(spark: SparkSession, tables: list[VersionedTable]) -> DataFrame:
    """What wide price tables hold, one row per cell: table_name, trade_date, symbol, price."""
    cells = spark.createDataFrame([], "table_name string, trade_date date, symbol string, price double")
    for stored in tables:
        wide = stored.read()
        prices = [F.col(f"`{c}`") for c in wide.columns if c != "trade_date"]
        cells = cells.unionByName(wide.unpivot("trade_date", prices, "symbol", "price")
                                  .withColumn("table_name", F.lit(stored.root.rsplit("/", 1)[-1])))
    return cells


def etf_correlation_matrix(listings: DataFrame, cur: DataFrame) -> DataFrame:
    """Pearson correlation of every ordered pair of distinct ETFs over the mean-filled grid."""
    etfs, obs = etf_bars(listings, cur)
    return pairwise_correlation(obs, etfs, "symbol", "trade_date", "adj_close")


def etf_best_correlation(listings: DataFrame, cur: DataFrame) -> DataFrame:
    """For each ETF, the other ETF with the highest correlation (ties to the smaller symbol)."""
    etfs, obs = etf_bars(listings, cur)
    return best_correlated(obs, etfs, "symbol", "trade_date", "adj_close")


# ---------------------------------------------------------------- coverage and validation


def listing_bar_coverage(listings: DataFrame, cur: DataFrame) -> DataFrame:
    """Per listing: first and last bar date, bar count and days without volume."""
    per = cur.groupBy(F.col("symbol").alias("nasdaq_symbol")).agg(
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.count(F.lit(1)).alias("bar_count"),
        F.count_if(F.coalesce(F.col("volume"), F.lit(0)) == 0).alias("zero_volume_days"))
    j = listings.select("symbol", "nasdaq_symbol", "etf", "test_issue").join(per, "nasdaq_symbol", "left")
    return j.select("symbol", "nasdaq_symbol", "etf", "test_issue", "first_date", "last_date",
                    F.coalesce("bar_count", F.lit(0)).cast("long").alias("bar_count"),
                    F.coalesce("zero_volume_days", F.lit(0)).cast("long").alias("zero_volume_days"))


def bar_validation(daily_bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Raw bar rows that break a load rule, one row per row and failed rule."""
    r = raw_bars(daily_bars).select("source_file", "symbol", "trade_date", "loaded_at")
    known = listings.select(F.col("nasdaq_symbol").alias("symbol")).distinct()
    no_date = r.where(F.col("trade_date").isNull()).select(F.lit("null_trade_date").alias("rule"), "*")
    unknown = r.join(known, "symbol", "left_anti").select(
        F.lit("unknown_symbol").alias("rule"), "source_file", "symbol", "trade_date", "loaded_at")
    return no_date.select("rule", "source_file", "symbol", "trade_date", "loaded_at").unionByName(unknown)


# ---------------------------------------------------------------- entry points


def _cur(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_bars(Tables(spark, data_dir).daily_bars)


def run_current_bars(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Upsert the raw bar rows into the stored current bars table and read it back."""
    table = stored_bars(spark, root or fresh_root(spark, "current_bars"))
    upsert_bars(table, raw_bars(Tables(spark, data_dir).daily_bars))
    return table.read().drop("month")


def run_monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and month: mean and sample deviation of volume, adjusted close, turnover."""
    return monthly_stats(_cur(spark, data_dir), Tables(spark, data_dir).listings)


def run_monthly_stats_top20(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``k`` symbol-months with the highest average volume (a top-k report)."""
    return monthly_stats_top20(run_monthly_stats(spark, data_dir))


def run_active_day_counter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streak report as the market job computes it."""
    return active_day_counter(_cur(spark, data_dir))


def run_longest_idle_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, the longest run of consecutive bars without volume and its last date."""
    return longest_idle_streak(_cur(spark, data_dir))


def run_largest_price_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, the largest one-day fall and rise of the adjusted close with their dates."""
    return largest_price_moves(_cur(spark, data_dir))


def run_largest_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, the deepest fall of the adjusted close from an earlier peak, with both dates."""
    return largest_drawdown(_cur(spark, data_dir))


def run_monthly_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 95th percentile per symbol and month beside the normal estimate mean + z * std."""
    return monthly_p95(_cur(spark, data_dir))


def run_monthly_p95_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly 95th percentile with bounded rank error, in one mergeable aggregation."""
    return monthly_p95_approx(_cur(spark, data_dir))


def run_etf_price_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form date x ETF grid; gaps hold the ETF's mean adjusted close."""
    return etf_price_matrix(Tables(spark, data_dir).listings, _cur(spark, data_dir))


def run_etf_price_table(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store the ETF grid as wide tables of 500 ETFs each and read back every cell."""
    tables = etf_price_tables(Tables(spark, data_dir).listings, _cur(spark, data_dir),
                              root or fresh_root(spark, "etf_price_table"))
    return price_table_cells(spark, tables)


def run_etf_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of distinct ETFs over the mean-filled grid."""
    return etf_correlation_matrix(Tables(spark, data_dir).listings, _cur(spark, data_dir))


def run_etf_best_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each ETF, the other ETF with the highest correlation (ties to the smaller symbol)."""
    return etf_best_correlation(Tables(spark, data_dir).listings, _cur(spark, data_dir))


def run_listing_bar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing: first and last bar date, bar count and days without volume."""
    return listing_bar_coverage(Tables(spark, data_dir).listings, _cur(spark, data_dir))


def run_bar_validation(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Quarantine the failing raw rows in their own table, apart from processed bars."""
    t = Tables(spark, data_dir)
    quarantine = table_in(spark, root or fresh_root(spark, "bar_validation"), "quarantined_bars")
    quarantine.write(bar_validation(t.daily_bars, t.listings))
    return quarantine.read()


def run_flatten_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested JSON dictionary ``{definition: {code: label}}`` to (definition, code, label) rows."""
    return flatten_definitions(Tables(spark, data_dir).code_dictionary)


def run_valid_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """The configured slice of non-test listings (by ``nasdaq_symbol``), keeping those with bars."""
    t = Tables(spark, data_dir)
    return valid_symbols(t.listings, t.daily_bars)


def _distribution(spark: SparkSession, data_dir: str, column: str, definition: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return code_distribution(valid_listings(t.listings, t.daily_bars),
                             flatten_definitions(t.code_dictionary), column, definition)


def run_financial_status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid listings per ETF flag and financial status, with the status label."""
    return _distribution(spark, data_dir, "financial_status", "Financial_Status")


def run_market_category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid listings per ETF flag and market category, with the category label."""
    return _distribution(spark, data_dir, "market_category", "Market_Category")


def run_listing_exchange_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid listings per ETF flag and listing exchange, with the exchange label."""
    return _distribution(spark, data_dir, "listing_exchange", "Listing_Exchange")
