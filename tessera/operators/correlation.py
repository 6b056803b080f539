"""Pearson correlation of every pair of series over a mean-filled date grid.

On a grid where each gap holds the series' own mean, a filled cell is exactly 0 after
centring, so the grid never has to be built: with ``u = (x - mean) / norm`` on observed
rows, ``corr(a, b) = sum(u_a * u_b)`` over the dates both series observed.

The sums are the product of a dates x series matrix with itself. It is cut into tiles: the
series are dealt out to groups of about ``TILE_SERIES`` by hash, the dates to calendar blocks.
A task multiplies two groups over one block, and the products are added up per pair of
groups. So no task holds all series or all dates, and no date self-join emits every pair of
series on every date. A search for the best partner keeps one candidate per series and tile;
the list of all pairs is then never built.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.shipping import ship

ship(__name__)

#: Series in a tile, on average.
TILE_SERIES = 512
#: Calendar days in a tile.
BLOCK_DAYS = 365

PAIRS = "symbol_a string, symbol_b string, correlation double"


def _products(part: pd.DataFrame) -> pd.DataFrame:
    """The sums over one block of dates for every series of one tile with every one of another."""
    rows, dates = pd.factorize(part["d"])
    sides = []
    for tile in ("low", "high"):
        own = (part["tile"] == part[tile]).to_numpy()
        place, names = pd.factorize(part["k"][own], sort=True)
        values = np.zeros((len(dates), len(names)))
        values[rows[own], place] = part["u"].to_numpy()[own]
        sides.append((list(names), values))
    (low, a), (high, b) = sides
    if not low or not high:
        return pd.DataFrame(columns=["low", "high", "low_names", "high_names", "sums"])
    return pd.DataFrame({"low": part["low"].iloc[:1], "high": part["high"].iloc[:1],
                         "low_names": [low], "high_names": [high], "sums": [(a.T @ b).tobytes()]})


def _tile_correlations(names: pd.DataFrame, parts: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The series of both tiles and their correlations; NaN where a series doesn't vary."""
    low, high = ([(m["k"], m["varies"]) for m in names[side].iloc[0]] for side in ("low_members", "high_members"))
    total = np.zeros((len(low), len(high)))
    places = [{k: i for i, (k, _) in enumerate(side)} for side in (low, high)]
    for part in parts.itertuples():
        a, b = ([at[k] for k in own] for at, own in zip(places, (part.low_names, part.high_names)))
        total[np.ix_(a, b)] += np.frombuffer(part.sums).reshape(len(a), len(b))
    total = total.clip(-1.0, 1.0)
    total[[not varies for _, varies in low]] = np.nan
    total[:, [not varies for _, varies in high]] = np.nan
    return *(np.array([k for k, _ in side], dtype=object) for side in (low, high)), total


def _pair_rows(a: np.ndarray, b: np.ndarray, correlation: np.ndarray) -> pd.DataFrame:
    known = pd.Series(correlation).astype(object).where(~np.isnan(correlation), None)
    return pd.DataFrame({"symbol_a": a, "symbol_b": b, "correlation": known})


def _all_pairs(names: pd.DataFrame, parts: pd.DataFrame) -> pd.DataFrame:
    """Both orders of every pair of distinct series of two tiles."""
    low, high, total = _tile_correlations(names, parts)
    within = names["low"].iloc[0] == names["high"].iloc[0]
    i, j = np.triu_indices(len(low), 1) if within else np.indices(total.shape).reshape(2, -1)
    return _pair_rows(np.append(low[i], high[j]), np.append(high[j], low[i]), np.tile(total[i, j], 2))


def _best_pairs(names: pd.DataFrame, parts: pd.DataFrame) -> pd.DataFrame:
    """For every series of two tiles its best partner in the other tile."""
    low, high, total = _tile_correlations(names, parts)
    if names["low"].iloc[0] == names["high"].iloc[0]:
        total = np.triu(total, 1) + np.triu(total, 1).T
        np.fill_diagonal(total, np.nan)
        sides = [(low, high, total)]
    else:
        sides = [(low, high, total), (high, low, total.T)]
    found = []
    for own, other, values in sides:
        # Members are in byte order, so the first of equal ones is the smallest.
        ranked = np.where(np.isnan(values), -np.inf, values.round(12))
        best = ranked.argmax(1)
        has = ranked.max(1) > -np.inf
        found.append(_pair_rows(own[has], other[best[has]], values[has, best[has]]))
    return pd.concat(found)


def _tiled(obs: DataFrame, series: DataFrame, key: str, date: str, value: str, block_days: int, solve) -> DataFrame:
    """``solve`` applied to every two tiles of series, with the sums over all blocks of dates."""
    value = F.col(value)
    keys = series.select(F.col(key).alias("k")).where(F.col("k").isNotNull()).distinct()
    tiles = keys.select(F.ceil(F.count("*") / TILE_SERIES)).scalar()
    tile = F.pmod(F.xxhash64("k"), F.greatest(tiles, F.lit(1))).cast("int")
    stats = obs.groupBy(F.col(key).alias("k")).agg(
        F.avg(value).alias("mean"), F.sqrt(F.var_pop(value) * F.count(value)).alias("norm"),
        (F.min(value) < F.max(value)).alias("varies"))
    varying = stats.where("varies and norm > 0").join(keys, "k", "left_semi")
    scaled = (obs.where(value.isNotNull()).select(F.col(key).alias("k"), F.col(date).alias("d"), value.alias("x"))
              .join(varying, "k").select("k", "d", tile.alias("tile"), ((F.col("x") - F.col("mean")) / F.col("norm")).alias("u")))
    other = F.explode(F.sequence(F.lit(0), F.greatest(tiles, F.lit(1)).cast("int") - 1))
    products = (scaled.withColumn("other", other)
                .select("k", "d", "u", "tile", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"),
                        F.floor(F.unix_date("d") / block_days).alias("block"))
                .groupBy("low", "high", "block")
                .applyInPandas(_products, "low int, high int, low_names array<string>, high_names array<string>, sums binary"))
    members = (keys.join(varying.select("k", "varies"), "k", "left").withColumn("tile", tile).groupBy("tile")
               .agg(F.sort_array(F.collect_list(F.struct("k", F.coalesce("varies", F.lit(False)).alias("varies")))).alias("members")))
    high = members.select(F.col("tile").alias("high"), F.col("members").alias("high_members"))
    names = (members.select(F.col("tile").alias("low"), F.col("members").alias("low_members"), other.alias("high"))
             .where("high >= low").join(high, "high"))
    return names.groupBy("low", "high").cogroup(products.groupBy("low", "high")).applyInPandas(solve, PAIRS)


def pairwise_correlation(obs: DataFrame, series: DataFrame, key: str, date: str, value: str,
                         block_days: int = BLOCK_DAYS) -> DataFrame:
    """Correlation of every ordered pair of distinct ``series`` keys over the mean-filled grid.

    ``obs`` holds ``(key, date, value)`` with one row per key and date and is read several
    times, so pass a stored table; ``series`` lists the keys (a key without observations still
    takes part). NULL for series whose observed values are all equal or all missing, 0 for
    varying ones that share no date.
    """
    return _tiled(obs, series, key, date, value, block_days, _all_pairs)


def best_correlated(obs: DataFrame, series: DataFrame, key: str, date: str, value: str,
                    block_days: int = BLOCK_DAYS) -> DataFrame:
    """Per ``series`` key, its best partner as :func:`best_partner` finds it in all correlations.

    Every tile passes on one candidate per series, so the rows don't grow with the pairs.
    """
    return best_partner(_tiled(obs, series, key, date, value, block_days, _best_pairs), series, key)


def best_partner(corr: DataFrame, series: DataFrame, key: str) -> DataFrame:
    """Per key, the partner with the highest non-NULL correlation (ties to the smaller key).

    Correlations that agree to 12 decimals tie: what differs beyond is rounding of the sums.
    """
    ranked = (corr.where(F.col("correlation").isNotNull())
                  .groupBy("symbol_a")
                  .agg(F.min_by(F.struct("symbol_b", "correlation"),
                                F.struct(-F.round("correlation", 12), F.col("symbol_b"))).alias("_best")))
    base = series.select(F.col(key).alias("symbol_a")).distinct()
    return (base.join(ranked, "symbol_a", "left")
                .select(F.col("symbol_a").alias("symbol"),
                        F.col("_best.symbol_b").alias("best_partner"),
                        F.col("_best.correlation").alias("correlation")))
