"""Models over the star: area clusters by fuel mix, next-month price
forecasts and estimates for withheld generation values.

All are DataFrame jobs. k-means holds only its centres on the driver (k
numbers per fuel); an area's cluster follows from them, so no round depends on
what an earlier one wrote. Forecasts and estimates are window functions over one
series at a time (bounded by the number of months).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions import (GENERATION_TYPE, PRICE_TYPE, date_id_to_month_index, exact_mean, month_index_to_period,
                                typed_measure, valid_period, period_to_month_index)
from wattline.operators.analyses import _gen_with
from wattline.operators.trends import _prices_with
from wattline.session import stage


# ---------------------------------------------------------------------------
# k-means of areas by fuel shares

def fuel_share_vectors(star, fuels=None) -> DataFrame:
    """``state_short`` and ``shares``, each fuel's share of the area's total, in the order of the fuel codes.

    ``fuels`` lists the fuel codes of the vector; by default every fuel code
    except the ALL roll-up. Areas whose total is zero or NULL are left out.
    """
    rows = _gen_with(star).where(F.col("fuel_short").isNotNull())
    rows = rows.where(F.col("fuel_short") != "ALL" if fuels is None else F.col("fuel_short").isin(*list(fuels)))
    sums = stage(rows.groupBy("state_short", "fuel_short").agg(F.coalesce(F.sum("generation"), F.lit(0)).alias("g")), "fuel-sums")
    # There are no more codes than the fuel dimension has members.
    codes = F.lit(sorted(row[0] for row in sums.select("fuel_short").distinct().collect()) or [""])
    own = sums.groupBy("state_short").agg(F.sum("g").cast("double").alias("total"),
                                          F.map_from_entries(F.collect_list(F.struct("fuel_short", F.col("g").cast("double")))).alias("of"))
    share = F.transform(codes, lambda code: F.coalesce(F.try_element_at("of", code), F.lit(0.0)) / F.col("total"))
    return own.where("total <> 0").select("state_short", share.alias("shares"))


def _nearest(centres: list[list[float]]) -> Column:
    """Squared distance and number of the nearest centre.

    Differences are summed in the order of the fuels, so equal distances are equal and the lower number wins.
    """
    def distance(centre: list[float]) -> Column:
        squares = F.zip_with("shares", F.lit(centre), lambda x, c: (x - c) * (x - c))
        return F.aggregate(squares, F.lit(0.0), lambda total, square: total + square)
    return F.array_min(F.array(*[F.named_struct(F.lit("d2"), distance(c), F.lit("cluster"), F.lit(n)) for n, c in enumerate(centres)]))


def kmeans_fuel_mix(star, k: int = 5, fuels=None, max_rounds: int = 100) -> DataFrame:
    """Lloyd's k-means of areas by fuel shares, seeded with the first k areas by code.

    Returns state_short, cluster (0..k-1, numbered by seed area) and the
    Euclidean distance to the cluster's final centre. A cluster that loses all
    its members keeps its centre.
    """
    vectors = stage(fuel_share_vectors(star, fuels), "fuel-shares")
    centres = [row["shares"] for row in vectors.orderBy("state_short").limit(k).collect()]
    if not centres:
        return vectors.select("state_short", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance"))
    for _ in range(max_rounds - 1):
        members = vectors.select(_nearest(centres)["cluster"].alias("cluster"), F.posexplode("shares").alias("fuel", "share"))
        # Decimal sums are the same in any order. One number for each cluster and fuel reaches the driver.
        means = members.groupBy("cluster", "fuel").agg((F.sum(F.col("share").cast("decimal(28,20)")).cast("double") / F.count("*")).alias("mean"))
        moved = [list(c) for c in centres]
        for row in means.collect():
            moved[row["cluster"]][row["fuel"]] = row["mean"]
        stayed = _nearest(moved)["cluster"] == _nearest(centres)["cluster"]
        changed, centres = not vectors.where(~stayed).isEmpty(), moved
        if not changed:
            break
    nearest = _nearest(centres)
    return vectors.select("state_short", nearest["cluster"].alias("cluster"), F.sqrt(nearest["d2"]).alias("distance"))


# ---------------------------------------------------------------------------
# next-month price forecast

def monthly_price_series(star) -> DataFrame:
    """(state_short, sector_name, date_id, t, y): monthly mean price of each series."""
    rows = _prices_with(star, non_null=True)
    return (rows.groupBy("state_short", "sector_name", "date_id")
            .agg(exact_mean("price_per_kwh").cast("double").alias("y"))
            .withColumn("t", date_id_to_month_index("date_id")))


def price_forecast_next_month(series: DataFrame, window: int = 12) -> DataFrame:
    """Forecast the month after each series' last month.

    The forecast is the mean of the series over its last ``window`` calendar
    months (the months present among them); a series with no month in that
    span repeats its last value. Among the simple forecasts tried on held-out
    months of the price tables (last value, same month a year earlier with or
    without drift, exponential smoothing, means over 2 to 36 months, with and
    without a fitted trend), the twelve-month mean had the smallest absolute
    error; ``price_forecast_backtest`` reports it per series.
    """
    key = ["state_short", "sector_name"]
    last_t = F.max("t").over(Window.partitionBy(*key))
    s = series.withColumn("_age", last_t - F.col("t"))
    recent = F.col("_age") < window
    per = s.groupBy(*key).agg(
        F.max("t").alias("last_t"),
        F.max_by("y", "t").alias("last_y"),
        F.avg(F.when(recent, F.col("y"))).alias("mean_recent"),
        F.count(F.when(recent, F.lit(1))).alias("recent_months"),
        F.count(F.lit(1)).alias("history_months"))
    forecast = F.coalesce(F.col("mean_recent"), F.col("last_y"))
    method = F.when(F.col("mean_recent").isNotNull(), F.lit(f"mean_{window}m")).otherwise(F.lit("last_value"))
    target = F.col("last_t") + 1
    return per.select(*key,
                      (F.floor(F.col("last_t") / 12) * 100 + F.col("last_t") % 12 + 1).cast("int")
                      .alias("last_date_id"),
                      (F.floor(target / 12) * 100 + target % 12 + 1).cast("int").alias("forecast_date_id"),
                      F.round(forecast, 4).cast("decimal(10,4)").alias("forecast_price"),
                      method.alias("method"), F.col("history_months").cast("int"))


# ---------------------------------------------------------------------------
# withheld generation values

SERIES = ["location", "sectorid", "fueltypeid"]
# Rows that are sorted together; they fit in a task's memory.
TASK_ROWS = 1 << 19


def generation_series(gen: DataFrame) -> DataFrame:
    """One value ``g`` per area, sector, fuel and month ``t``; of repeated rows the largest counts.

    Beside it stand the nearest reported months of its series, ``_prev`` and
    ``_next``, and what the fuels of its area, sector and month add up to.
    Rows cross the network once: all fuels and months of an area's sector
    come together, and everything here is found among them.
    """
    # Packed rows are small, so tasks are cut by their number and not by their size, which would let sorts spill.
    tasks = max(gen.sparkSession.sparkContext.defaultParallelism, -(-gen.count() // TASK_ROWS))
    rows = (gen.where(valid_period("period"))
            .select(*SERIES, period_to_month_index("period").alias("t"), typed_measure("generation", GENERATION_TYPE).alias("g"))
            .repartition(tasks, "location", "sectorid").groupBy(*SERIES, "t").agg(F.max("g").alias("g")))
    month = Window.partitionBy("location", "sectorid", "t")
    is_all = F.col("fueltypeid") == "ALL"
    in_month = {"_all_value": F.sum(F.when(is_all, F.col("g"))), "_all_rows": F.count_if(is_all),
                "_all_missing": F.count_if(is_all & F.col("g").isNull()),
                "_fuel_sum": F.sum(F.when(~is_all, F.col("g"))), "_fuel_missing": F.count_if(~is_all & F.col("g").isNull()),
                "_missing": F.count_if(F.col("g").isNull())}
    # Without an area or a sector there is no roll-up to compare with.
    placed = F.col("location").isNotNull() & F.col("sectorid").isNotNull()
    rows = rows.select("*", *[F.when(placed, value.over(month)).alias(name) for name, value in in_month.items()])
    known = F.when(F.col("g").isNotNull(), F.struct("t", "g"))
    before = Window.partitionBy(*SERIES).orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    # The next reported month is the last one before it in reversed time, which needs no look at all later rows.
    after = Window.partitionBy(*SERIES).orderBy(F.col("t").desc()).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("_prev", F.last(known, ignorenulls=True).over(before))
            .withColumn("_next", F.last(known, ignorenulls=True).over(after)))


def _interpolated() -> Column:
    """The value at ``t`` on the line between the nearest reported months."""
    span = (F.col("_next.t") - F.col("_prev.t")).cast("double")
    return (F.col("_prev.g").cast("double")
            + (F.col("_next.g") - F.col("_prev.g")).cast("double") * (F.col("t") - F.col("_prev.t")) / span)


def gen_withheld_imputation(gen: DataFrame) -> DataFrame:
    """Estimates for generation values the feed withholds (NULL or missing tokens).

    In order of preference:

    * ``rollup_residual``: the only withheld fuel of an (area, sector, month)
      whose ALL roll-up is reported gets the roll-up minus the other fuels;
    * ``rollup_sum``: a withheld ALL roll-up whose fuels are all reported gets
      their sum;
    * ``interpolated``: linear in time between the nearest reported months of
      the same series;
    * ``carried``: the nearest reported month of the series when only one
      side exists.

    Rows with no estimate (a series never reported) are returned with NULL.
    """
    is_all = F.col("fueltypeid") == "ALL"
    withheld = generation_series(gen).where(F.col("g").isNull())
    residual = F.when((~is_all) & (F.col("_all_rows") == 1) & (F.col("_all_missing") == 0)
                      & (F.col("_fuel_missing") == 1),
                      F.col("_all_value") - F.coalesce(F.col("_fuel_sum"), F.lit(0)))
    rollup = F.when(is_all & (F.col("_fuel_missing") == 0) & (F.col("_all_missing") == 1), F.col("_fuel_sum"))
    interp = _interpolated()
    carried = F.coalesce(F.col("_prev.g"), F.col("_next.g")).cast("double")
    estimate = F.coalesce(residual.cast("double"), rollup.cast("double"), interp, carried)
    method = (F.when(residual.isNotNull(), F.lit("rollup_residual"))
              .when(rollup.isNotNull(), F.lit("rollup_sum"))
              .when(interp.isNotNull(), F.lit("interpolated"))
              .when(carried.isNotNull(), F.lit("carried")))
    return withheld.select(*SERIES, month_index_to_period("t").alias("period"), F.round(estimate, 2).cast("decimal(12,2)").alias("estimate"),
                           method.alias("method"))


# ---------------------------------------------------------------------------
# held-out accuracy

def price_forecast_backtest(series: DataFrame) -> DataFrame:
    """Hold out each series' last month, forecast it from the rest, and compare.

    One row per series whose held-out month is the month after its remaining
    history: the actual and forecast price, the absolute error, and the error
    of repeating the last remaining value, for comparison.
    """
    key = ["state_short", "sector_name"]
    last = F.max("t").over(Window.partitionBy(*key))
    marked = series.withColumn("_last", last)
    history = marked.where(F.col("t") < F.col("_last")).drop("_last")
    held = marked.where(F.col("t") == F.col("_last")).select(*key, F.col("date_id").alias("held_date_id"),
                                                             F.col("y").alias("actual"))
    naive = history.groupBy(*key).agg(F.max_by("y", "t").alias("naive"))
    fc = price_forecast_next_month(history)
    out = (fc.join(held, key).where(F.col("forecast_date_id") == F.col("held_date_id")).join(naive, key))
    actual = F.round(F.col("actual"), 4)
    return out.select(*key, F.col("held_date_id").alias("date_id"),
                      actual.cast("decimal(10,4)").alias("actual"), "forecast_price", "method",
                      F.abs(F.col("forecast_price").cast("double") - F.col("actual")).alias("abs_error"),
                      F.abs(F.col("naive") - F.col("actual")).alias("naive_abs_error"))


def gen_imputation_backtest(gen: DataFrame) -> DataFrame:
    """Leave-one-out check of the withheld-value estimates on every reported value.

    Per fuel code: how many reported values have reported neighbours on both
    sides, the mean absolute error of interpolating each from them and of
    carrying the previous value; and how many values the all-fuels roll-up
    determines (all other fuels and the roll-up reported) with the mean
    absolute error of rebuilding them from it.
    """
    rows = generation_series(gen).where(F.col("g").isNotNull())
    between = F.col("_prev").isNotNull() & F.col("_next").isNotNull()
    determined = (F.col("fueltypeid") != "ALL") & (F.col("_all_rows") == 1) & (F.col("_missing") == 0)
    rebuilt = F.col("_all_value") - (F.col("_fuel_sum") - F.col("g"))
    return (rows.where(between | determined).groupBy("fueltypeid").agg(
        F.count_if(between).alias("values_tested"),
        F.avg(F.when(between, F.abs(_interpolated() - F.col("g").cast("double")))).alias("interp_mae"),
        F.avg(F.when(between, F.abs(F.col("_prev.g") - F.col("g")).cast("double"))).alias("carry_mae"),
        F.count_if(determined).alias("rollup_checked"),
        F.avg(F.when(determined, F.abs(rebuilt - F.col("g")).cast("double"))).alias("rollup_mae")))


# ---------------------------------------------------------------------------
# areas whose prices move alike

# Areas that are compared with as many others at a time.
BLOCK_AREAS = 512
FEWEST_MONTHS = 12


def _correlations(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Correlation of every row of ``x`` with every row of ``y`` over the months both know, and the number of those.

    A month without a value is NaN. Without enough months, or where a series is constant over them, the correlation is NaN.
    """
    known_x, known_y = (~np.isnan(m) * 1.0 for m in (x, y))
    x, y = np.nan_to_num(x), np.nan_to_num(y)
    n, sum_x, sum_y = known_x @ known_y.T, x @ known_y.T, known_x @ y.T
    # Prices are whole numbers of their smallest unit here, so these sums are exact and a constant series has a spread of zero.
    spread_x, spread_y = n * (x * x @ known_y.T) - sum_x ** 2, n * (known_x @ (y * y).T) - sum_y ** 2
    valid = (n >= FEWEST_MONTHS) & (spread_x > 0) & (spread_y > 0)
    root = np.sqrt(np.where(valid, spread_x, 1)) * np.sqrt(np.where(valid, spread_y, 1))
    return np.where(valid, (n * (x @ y.T) - sum_x * sum_y) / root, np.nan), n.astype(int)


def similar_price_areas(star, sector: str = "residential", k: int = 3) -> DataFrame:
    """For each area, the ``k`` areas whose monthly prices in one customer sector correlate best with its own.

    Areas are compared in blocks, and each pair of blocks hands on only the best
    ``k`` partners of every area, so the pairs themselves are never written.
    Equal correlations are ordered by the partner's code.
    """
    monthly = (_prices_with(star, non_null=True).where(F.col("sector_name") == sector).groupBy("state_short", "date_id")
               .agg((F.avg("price_per_kwh") * 10 ** PRICE_TYPE.scale).cast("double").alias("price")))
    series = stage(monthly.groupBy("state_short").agg(F.collect_list(F.struct("date_id", "price")).alias("months")), "series")
    blocks = -(-series.count() // BLOCK_AREAS) or 1
    own, other = F.pmod(F.xxhash64("state_short"), F.lit(blocks)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other")
    dealt = series.select("state_short", "months", own.alias("own"), other).withColumns(
        {"pair": F.least("own", "other") * blocks + F.greatest("own", "other"), "alone": F.col("own") == F.col("other")})

    def best_partners(group: pd.DataFrame) -> pd.DataFrame:
        dates = {d: k for k, d in enumerate(sorted({m["date_id"] for months in group["months"] for m in months}))}
        values = np.full((len(group), len(dates)), np.nan)
        for row, months in enumerate(group["months"]):
            values[row, [dates[m["date_id"]] for m in months]] = [m["price"] for m in months]
        names, first = group["state_short"].to_numpy(), group["own"].to_numpy() == group["own"].min()
        sides = [(first, first)] if group["alone"].all() else [(first, ~first), (~first, first)]
        found = []
        for a, b in sides:
            sims, months = _correlations(values[a], values[b])
            order = np.argsort(names[b])
            for name, sim, n in zip(names[a], sims[:, order], months[:, order], strict=True):
                sim = np.where(names[b][order] == name, np.nan, sim)
                best = [j for j in np.argsort(-sim, kind="stable")[:k] if not np.isnan(sim[j])]
                found += [(name, names[b][order][j], float(sim[j]), int(n[j])) for j in best]
        return pd.DataFrame(found, columns=["state_short", "other_state", "sim", "months"])

    # Of two different blocks, each area meets only those of the other; inside one block all meet.
    partners = dealt.groupBy("pair").applyInPandas(best_partners, "state_short string, other_state string, sim double, months int")
    rank = F.row_number().over(Window.partitionBy("state_short").orderBy(F.col("sim").desc(), "other_state"))
    return partners.withColumn("rank", rank).where(F.col("rank") <= k).select("state_short", "rank", "other_state", "sim", "months")
