"""Further analyses of the star: changes over time, shares, spreads, gaps,
freshness, seasonality, anomalies, correlation, trend and a subtotal cube.

The same pattern as the core analyses holds: broadcast the small
dimensions, aggregate the fact to the grain the report needs (map-side
partial aggregation first), and only then run windows, which are
partitioned by area or series and see aggregated rows, never fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions import (date_id_to_month_index, exact_mean, measure_text, not_in_keep_null,
                                percent_of, period_to_month_index, round_to, rounded_mean,
                                valid_period)
from wattline.operators.analyses import _gen_with
from wattline.operators.keys import dim_join, is_small, rank_within
from wattline.session import stage


def _prices_with(star, sector=True, date=False, non_null=False) -> DataFrame:
    rows = star.fact_prices
    if non_null:
        rows = rows.where(F.col("price_per_kwh").isNotNull())
    rows = dim_join(rows, star.dim_state.select("state_id", "state_short"), "state_id",
                    star.is_small("dim_state"))
    if sector:
        rows = dim_join(rows, star.dim_pricesector.select("sector_id", "sector_name"), "sector_id",
                        star.is_small("dim_pricesector"))
    if date:
        rows = dim_join(rows, star.dim_date.select("date_id", "year", "month"), "date_id",
                        star.is_small("dim_date"))
    return rows


def gen_yoy_by_state_fuel(star, exclude_fuels=("ALL",)) -> DataFrame:
    """Yearly generation per area and fuel, with its change from the previous calendar year."""
    rows = _gen_with(star, date=True).where(not_in_keep_null("fuel_short", exclude_fuels))
    yearly = rows.groupBy("state_short", "fuel_short", "year").agg(F.sum("generation").alias("total_gen"))
    w = Window.partitionBy("state_short", "fuel_short").orderBy("year")
    prev_year = F.lag("year", 1).over(w)
    prev = F.when(prev_year == F.col("year") - 1, F.lag("total_gen", 1).over(w))
    out = yearly.withColumn("prev_gen", prev)
    change = F.col("total_gen") - F.col("prev_gen")
    return out.select("state_short", "fuel_short", "year",
                      F.col("total_gen").cast("decimal(22,2)").alias("total_gen"),
                      F.col("prev_gen").cast("decimal(22,2)").alias("prev_gen"),
                      change.cast("decimal(23,2)").alias("change"),
                      percent_of(change, "prev_gen").alias("change_pct"))


def price_rolling_12m(star) -> DataFrame:
    """Trailing twelve-calendar-month mean price per area, customer sector and month."""
    monthly = (_prices_with(star).groupBy("state_short", "sector_name", "date_id")
               .agg(F.sum("price_per_kwh").alias("s"), F.count("price_per_kwh").alias("c")))
    w = (Window.partitionBy("state_short", "sector_name").orderBy(date_id_to_month_index("date_id"))
         .rangeBetween(-11, 0))
    return monthly.select(
        "state_short", "sector_name", "date_id",
        round_to(F.try_divide(F.sum("s").over(w), F.sum("c").over(w)), 4, 14).alias("avg_12m"),
        F.sum(F.when(F.col("c") > 0, 1).otherwise(0)).over(w).cast("int").alias("months_used"))


def gen_share_by_year(star, exclude_fuels=("ALL",), exclude_sectors=()) -> DataFrame:
    """Each fuel's share of its area's yearly generation, roll-ups removed."""
    rows = (_gen_with(star, sector=True, date=True)
            .where(not_in_keep_null("fuel_short", exclude_fuels))
            .where(not_in_keep_null("sector_name", exclude_sectors)))
    per_fuel = rows.groupBy("state_short", "year", "fuel_short").agg(F.sum("generation").alias("fuel_gen"))
    year_gen = F.sum("fuel_gen").over(Window.partitionBy("state_short", "year"))
    return per_fuel.select("state_short", "year", "fuel_short",
                           F.col("fuel_gen").cast("decimal(22,2)").alias("fuel_gen"),
                           year_gen.cast("decimal(22,2)").alias("year_gen"),
                           percent_of("fuel_gen", year_gen).alias("share_pct"))


def price_sector_spread(star, high: str = "residential", low: str = "industrial") -> DataFrame:
    """Monthly gap and ratio between two customer sectors' prices in each area."""
    rows = _prices_with(star).where(F.col("sector_name").isin(high, low))
    pivoted = rows.groupBy("state_short", "date_id").agg(
        round_to(exact_mean(F.when(F.col("sector_name") == high, F.col("price_per_kwh"))), 4, 14)
        .alias("high_price"),
        round_to(exact_mean(F.when(F.col("sector_name") == low, F.col("price_per_kwh"))), 4, 14)
        .alias("low_price"))
    both = pivoted.where(F.col("high_price").isNotNull() & F.col("low_price").isNotNull())
    return both.select("state_short", "date_id", "high_price", "low_price",
                       (F.col("high_price") - F.col("low_price")).cast("decimal(15,4)").alias("spread"),
                       round_to(F.try_divide(F.col("high_price"), F.col("low_price")), 4, 18).alias("ratio"))


def gen_month_gaps(gen: DataFrame) -> DataFrame:
    """For every generation series, the months missing between its first and last month."""
    rows = gen.where(valid_period("period"))
    per = rows.groupBy("location", "sectorid", "fueltypeid").agg(
        F.min("period").alias("first_period"), F.max("period").alias("last_period"),
        F.count_distinct("period").alias("present"))
    expected = period_to_month_index("last_period") - period_to_month_index("first_period") + 1
    return per.select("location", "sectorid", "fueltypeid", "first_period", "last_period",
                      expected.cast("int").alias("expected"), F.col("present").cast("int"),
                      (expected - F.col("present")).cast("int").alias("missing"))


def feed_freshness(coded_rows: DataFrame) -> DataFrame:
    """Per feed and area code: the latest month with a reported value and the lag behind the feed.

    ``coded_rows`` has feed, area, period and the measure text (see ``quality.feed_area_codes``).
    """
    ok_period = valid_period("period")
    counted = ok_period & measure_text("measure").isNotNull()
    per_area = coded_rows.groupBy("feed", "area").agg(
        F.max(F.when(counted, F.col("period"))).alias("latest_period"))
    per_feed = coded_rows.where(ok_period).groupBy("feed").agg(F.max("period").alias("_feed_latest"))
    out = per_area.join(F.broadcast(per_feed), "feed", "left")
    behind = period_to_month_index("_feed_latest") - period_to_month_index("latest_period")
    return out.select("feed", "area", "latest_period", behind.cast("int").alias("months_behind"))


def gen_seasonal_profile(star, exclude_fuels=("ALL",)) -> DataFrame:
    """Typical generation by calendar month per area and fuel, averaged over the years."""
    rows = _gen_with(star, date=True).where(not_in_keep_null("fuel_short", exclude_fuels))
    monthly = (rows.groupBy("state_short", "fuel_short", "date_id", "month")
               .agg(F.sum("generation").alias("month_total")))
    return (monthly.groupBy("state_short", "fuel_short", "month")
            .agg(rounded_mean("month_total", 2, 22).alias("avg_gen"),
                 F.count("month_total").cast("int").alias("years")))


def price_anomaly_months(star, k: float = 3) -> DataFrame:
    """Price rows more than ``k`` population standard deviations from their area-sector mean."""
    rows = _prices_with(star, non_null=True)
    p = F.col("price_per_kwh").cast("double")
    stats = (rows.groupBy("state_short", "sector_name")
             .agg(F.avg(p).alias("_mean"), F.stddev_pop(p).alias("_sd"), F.count(F.lit(1)).alias("_n"))
             .where((F.col("_n") > 1) & (F.col("_sd") > 0)))
    stats = stage(stats, "series")
    joined = rows.join(F.broadcast(stats) if is_small(stats) else stats, ["state_short", "sector_name"])
    z = (p - F.col("_mean")) / F.col("_sd")
    return (joined.select("state_short", "sector_name", "date_id", "price_per_kwh", z.alias("z"))
            .where(F.abs("z") > k)
            .select("state_short", "sector_name", "date_id", F.col("price_per_kwh").alias("price"), "z"))


def gas_electric_correlation(star) -> DataFrame:
    """Per area, Pearson correlation of monthly retail price and monthly gas price."""
    e = (_prices_with(star, sector=False).groupBy("state_short", "date_id")
         .agg(exact_mean("price_per_kwh").cast("double").alias("e")))
    g = (dim_join(star.fact_fuel_prices, star.dim_state.select("state_id", "state_short"), "state_id",
                  star.is_small("dim_state"))
         .groupBy("state_short", "date_id").agg(exact_mean("price_per_mmbtu").cast("double").alias("g")))
    both = e.join(g, ["state_short", "date_id"]).where(F.col("e").isNotNull() & F.col("g").isNotNull())
    per = both.groupBy("state_short").agg(
        F.count(F.lit(1)).alias("months"), F.covar_pop("e", "g").alias("_cov"),
        F.stddev_pop("e").alias("_se"), F.stddev_pop("g").alias("_sg"))
    ok = (F.col("months") >= 3) & (F.col("_se") > 0) & (F.col("_sg") > 0)
    return per.select("state_short", F.col("months").cast("int"),
                      # A constant series has no correlation.
                      F.when(ok, F.try_divide("_cov", F.col("_se") * F.col("_sg"))).alias("corr"))


def price_trend_slope(star) -> DataFrame:
    """Least-squares trend of price per area and customer sector, in cents per year."""
    rows = _prices_with(star, date=True, non_null=True)
    t = (F.col("year") + (F.col("month") - 1) / 12.0).cast("double")
    p = F.col("price_per_kwh").cast("double")
    fit = rows.groupBy("state_short", "sector_name").agg(
        F.count(F.lit(1)).alias("points"), F.count_distinct(t).alias("_ts"),
        F.regr_slope(p, t).alias("_b"), F.regr_intercept(p, t).alias("_a"))
    enough = F.col("_ts") >= 2
    return fit.select("state_short", "sector_name", F.col("points").cast("long"),
                      F.when(enough, F.col("_b")).alias("slope_per_year"),
                      F.when(enough, F.col("_a") + 2001 * F.col("_b")).alias("intercept_2001"))


def gen_cube_state_sector_fuel(star, exclude_fuels=("ALL",)) -> DataFrame:
    """Generation totals for every subset of (area, producer sector, fuel), grand total included.

    The fact is first reduced to one row per (area, sector, fuel); the cube then
    expands only those rows.
    """
    rows = _gen_with(star, sector=True).where(not_in_keep_null("fuel_short", exclude_fuels))
    fine = rows.groupBy("state_short", "sector_name", "fuel_short").agg(
        F.sum("generation").alias("g"), F.count(F.lit(1)).alias("n"))
    cube = fine.cube("state_short", "sector_name", "fuel_short").agg(
        F.sum("g").alias("total_gen"), F.sum("n").alias("rows"),
        F.grouping("state_short").alias("_gs"), F.grouping("sector_name").alias("_gc"),
        F.grouping("fuel_short").alias("_gf"))
    return cube.select("state_short", "sector_name", "fuel_short",
                       (F.col("_gs") == 0).alias("by_state"), (F.col("_gc") == 0).alias("by_sector"),
                       (F.col("_gf") == 0).alias("by_fuel"),
                       F.col("total_gen").cast("decimal(22,2)").alias("total_gen"),
                       F.col("rows").cast("long").alias("rows"))


# Words that mark a fuel description as renewable.
RENEWABLE_WORDS = ("wind", "solar", "hydro", "geothermal", "wood", "biomass")


def renewable_fuels(star) -> DataFrame:
    """Fuel codes whose description names a renewable source."""
    hit = None
    for word in RENEWABLE_WORDS:
        c = F.lower(F.col("fuel_long")).contains(word)
        hit = c if hit is None else hit | c
    return star.dim_fuel.where(hit & F.col("fuel_short").isNotNull()).select("fuel_short").distinct()


def renewable_share_rank(star, fuels, exclude_fuels=("ALL",)) -> DataFrame:
    """Areas ranked each year by the share of their generation from ``fuels``.

    ``fuels`` is a list of fuel codes or a one-column DataFrame of them.
    """
    rows = _gen_with(star, date=True).where(not_in_keep_null("fuel_short", exclude_fuels))
    if isinstance(fuels, DataFrame):
        chosen_set = fuels.select(F.col("fuel_short").alias("_chosen_fuel")).distinct()
        rows = rows.join(F.broadcast(chosen_set), F.col("fuel_short") == F.col("_chosen_fuel"), "left")
        chosen = F.col("_chosen_fuel").isNotNull()
    else:
        chosen = F.coalesce(F.col("fuel_short").isin(*list(fuels)), F.lit(False))
    per = rows.groupBy("year", "state_short").agg(
        F.sum(F.when(chosen, F.col("generation"))).alias("chosen_gen"),
        F.sum("generation").alias("total_gen"))
    share = percent_of("chosen_gen", "total_gen")
    ranked = per.withColumn("share_pct", share)
    ranked = rank_within(ranked, ["year"], "share_pct", descending=True, nulls_first=False, rank_col="share_rank")
    return ranked.select("year", "state_short",
                         F.col("chosen_gen").cast("decimal(22,2)").alias("chosen_gen"),
                         F.col("total_gen").cast("decimal(22,2)").alias("total_gen"),
                         "share_pct", F.col("share_rank").cast("int").alias("share_rank"))



# Reference SQL (DuckDB, over the raw feed views) stating what the analyses return.

def _reference_sql():
    from wattline.operators import sql_text as S
    gen_rows = """
gr AS (SELECT s.state_short, d.fuel_short, c.sector_name, t.year, t.month, f.date_id, f.generation
       FROM fact_gen f JOIN dim_state s USING (state_id) JOIN dim_fuel d USING (fuel_id)
       JOIN dim_gensector c USING (sector_id) JOIN dim_date t USING (date_id))"""
    gen_rows_no_sector = """
gr AS (SELECT s.state_short, d.fuel_short, t.year, t.month, f.date_id, f.generation
       FROM fact_gen f JOIN dim_state s USING (state_id) JOIN dim_fuel d USING (fuel_id)
       JOIN dim_date t USING (date_id))"""
    not_all = S.not_listed("fuel_short", ["ALL"])
    yoy = S.star_sql(f""",{gen_rows_no_sector},
y AS (SELECT state_short, fuel_short, year, sum(generation) AS total_gen FROM gr WHERE {not_all}
      GROUP BY state_short, fuel_short, year)
SELECT a.state_short, a.fuel_short, a.year, a.total_gen::DECIMAL(22,2) AS total_gen,
       b.total_gen::DECIMAL(22,2) AS prev_gen, (a.total_gen - b.total_gen)::DECIMAL(23,2) AS change,
       {S.percent('(a.total_gen - b.total_gen)', 'b.total_gen')} AS change_pct
FROM y a LEFT JOIN y b ON a.state_short = b.state_short AND a.fuel_short = b.fuel_short AND b.year = a.year - 1
""")
    rolling = S.star_sql(f""",
m AS (SELECT s.state_short, c.sector_name, f.date_id, (f.date_id // 100) * 12 + f.date_id % 100 - 1 AS t,
             sum(f.price_per_kwh) AS s, count(f.price_per_kwh) AS c
      FROM fact_prices f JOIN dim_state s USING (state_id) JOIN dim_pricesector c USING (sector_id)
      GROUP BY s.state_short, c.sector_name, f.date_id)
SELECT state_short, sector_name, date_id,
       {S.round_div(S.units('sum(s) OVER w', 4), 'sum(c) OVER w * 10000', 4, 14)} AS avg_12m,
       (sum(CASE WHEN c > 0 THEN 1 ELSE 0 END) OVER w)::INT AS months_used
FROM m
WINDOW w AS (PARTITION BY state_short, sector_name ORDER BY t RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)
""")
    share = S.star_sql(f""",{gen_rows},
p AS (SELECT state_short, year, fuel_short, sum(generation) AS fuel_gen FROM gr WHERE {not_all}
      GROUP BY state_short, year, fuel_short)
SELECT state_short, year, fuel_short, fuel_gen::DECIMAL(22,2) AS fuel_gen,
       (sum(fuel_gen) OVER (PARTITION BY state_short, year))::DECIMAL(22,2) AS year_gen,
       {S.percent('fuel_gen', 'sum(fuel_gen) OVER (PARTITION BY state_short, year)')} AS share_pct
FROM p
""")
    hi = S.round_div(S.units("sum(CASE WHEN c.sector_name = 'residential' THEN f.price_per_kwh END)", 4),
                     "count(CASE WHEN c.sector_name = 'residential' THEN f.price_per_kwh END) * 10000", 4, 14)
    lo = S.round_div(S.units("sum(CASE WHEN c.sector_name = 'industrial' THEN f.price_per_kwh END)", 4),
                     "count(CASE WHEN c.sector_name = 'industrial' THEN f.price_per_kwh END) * 10000", 4, 14)
    spread = S.star_sql(f""",
m AS (SELECT s.state_short, f.date_id, {hi} AS high_price, {lo} AS low_price
      FROM fact_prices f JOIN dim_state s USING (state_id) JOIN dim_pricesector c USING (sector_id)
      WHERE c.sector_name IN ('residential', 'industrial')
      GROUP BY s.state_short, f.date_id)
SELECT state_short, date_id, high_price, low_price, (high_price - low_price)::DECIMAL(15,4) AS spread,
       {S.round_div(S.units('high_price', 4), S.units('low_price', 4), 4, 18)} AS ratio
FROM m WHERE high_price IS NOT NULL AND low_price IS NOT NULL
""")
    gaps = """
SELECT location, sectorid, fueltypeid, min(period) AS first_period, max(period) AS last_period,
       ((substr(max(period), 1, 4)::INT * 12 + substr(max(period), 6, 2)::INT)
        - (substr(min(period), 1, 4)::INT * 12 + substr(min(period), 6, 2)::INT) + 1)::INT AS expected,
       count(DISTINCT period)::INT AS present,
       ((substr(max(period), 1, 4)::INT * 12 + substr(max(period), 6, 2)::INT)
        - (substr(min(period), 1, 4)::INT * 12 + substr(min(period), 6, 2)::INT) + 1
        - count(DISTINCT period))::INT AS missing
FROM gen_feed WHERE regexp_full_match(period, '[0-9]{4}-(0[1-9]|1[0-2])')
GROUP BY location, sectorid, fueltypeid
"""
    seasonal = S.star_sql(f""",{gen_rows_no_sector},
m AS (SELECT state_short, fuel_short, date_id, month, sum(generation) AS month_total FROM gr WHERE {not_all}
      GROUP BY state_short, fuel_short, date_id, month)
SELECT state_short, fuel_short, month, {S.mean('month_total', 2, 2, 22)} AS avg_gen,
       count(month_total)::INT AS years
FROM m GROUP BY state_short, fuel_short, month
""")
    cube = S.star_sql(f""",{gen_rows},
fine AS (SELECT state_short, sector_name, fuel_short, sum(generation) AS g, count(*) AS n FROM gr
         WHERE {not_all} GROUP BY state_short, sector_name, fuel_short)
SELECT state_short, sector_name, fuel_short,
       grouping(state_short) = 0 AS by_state, grouping(sector_name) = 0 AS by_sector,
       grouping(fuel_short) = 0 AS by_fuel, sum(g)::DECIMAL(22,2) AS total_gen, sum(n)::BIGINT AS rows
FROM fine GROUP BY CUBE (state_short, sector_name, fuel_short)
""")
    words = " OR ".join(f"lower(fuel_long) LIKE '%{w}%'" for w in RENEWABLE_WORDS)
    renewable = S.star_sql(f""",{gen_rows_no_sector},
chosen AS (SELECT DISTINCT fuel_short FROM dim_fuel WHERE fuel_short IS NOT NULL AND ({words})),
p AS (SELECT year, state_short,
             sum(CASE WHEN fuel_short IN (SELECT fuel_short FROM chosen) THEN generation END) AS chosen_gen,
             sum(generation) AS total_gen
      FROM gr WHERE {not_all} GROUP BY year, state_short),
q AS (SELECT *, {S.percent('chosen_gen', 'total_gen')} AS share_pct FROM p)
SELECT year, state_short, chosen_gen::DECIMAL(22,2) AS chosen_gen, total_gen::DECIMAL(22,2) AS total_gen,
       share_pct, (rank() OVER (PARTITION BY year ORDER BY share_pct DESC NULLS LAST))::INT AS share_rank
FROM q
""")
    return yoy, rolling, share, spread, gaps, seasonal, cube, renewable


(GEN_YOY_SQL, PRICE_ROLLING_12M_SQL, GEN_SHARE_BY_YEAR_SQL, PRICE_SECTOR_SPREAD_SQL, GEN_MONTH_GAPS_SQL,
 GEN_SEASONAL_PROFILE_SQL, GEN_CUBE_SQL, RENEWABLE_SHARE_RANK_SQL) = _reference_sql()


FEED_FRESHNESS_SQL = """
WITH x AS (SELECT state_description AS k, min(stateid) AS code FROM price_feed
           WHERE state_description IS NOT NULL GROUP BY state_description),
r AS (
  SELECT 'price' AS feed, stateid AS area, period, price AS m FROM price_feed
  UNION ALL SELECT 'generation', coalesce(x.code, g.location), g.period, g.generation FROM gen_feed g
            LEFT JOIN x ON g.state_description = x.k
  UNION ALL SELECT 'gas', substr(duoarea, 2), period, value FROM gas_feed
),
v AS (SELECT *, regexp_full_match(coalesce(period, ''), '[0-9]{4}-(0[1-9]|1[0-2])') AS ok,
             NOT (m IS NULL OR lower(trim(m)) IN ('', 'na', 'n/a', 'nan', 'null')) AS has_value FROM r),
per_area AS (SELECT feed, area, max(CASE WHEN ok AND has_value THEN period END) AS latest_period
             FROM v GROUP BY feed, area),
per_feed AS (SELECT feed, max(period) AS feed_latest FROM v WHERE ok GROUP BY feed)
SELECT a.feed, a.area, a.latest_period,
       ((substr(f.feed_latest, 1, 4)::INT * 12 + substr(f.feed_latest, 6, 2)::INT)
        - (substr(a.latest_period, 1, 4)::INT * 12 + substr(a.latest_period, 6, 2)::INT))::INT AS months_behind
FROM per_area a LEFT JOIN per_feed f USING (feed)
"""


def lead_fuel_spells(star, exclude_fuels=("ALL",)) -> DataFrame:
    """Per area, the runs of consecutive years in which the same fuel generated most, and the leader before each run.

    On a tie the smaller fuel code leads. A year without any generation has no leader and ends a run.
    """
    rows = _gen_with(star, date=True).where(F.col("fuel_short").isNotNull() & not_in_keep_null("fuel_short", exclude_fuels))
    yearly = rows.groupBy("state_short", "year", "fuel_short").agg(F.sum("generation").alias("gen")).where("gen is not null")
    leaders = (yearly.groupBy("state_short", "year").agg(F.min(F.struct((-F.col("gen")).alias("less"), "fuel_short")).alias("top"))
               .select("state_short", "year", "top.fuel_short", (-F.col("top.less")).alias("gen")))
    in_time = Window.partitionBy("state_short").orderBy("year")
    before = F.when(F.lag("year").over(in_time) == F.col("year") - 1, F.lag("fuel_short").over(in_time))
    marked = leaders.withColumn("before", before)
    run = F.sum(F.when(F.col("before").eqNullSafe(F.col("fuel_short")), 0).otherwise(1)).over(in_time)
    return (marked.withColumn("run", run).groupBy("state_short", "run", "fuel_short")
            .agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"),
                 F.sum("gen").cast("decimal(22,2)").alias("total_gen"), F.min_by("before", "year").alias("previous_fuel"))
            .select("state_short", "first_year", "last_year", "fuel_short", "total_gen", "previous_fuel"))


def gas_switching_response(star, fuel: str = "NG") -> DataFrame:
    """How an area's share of gas-fired generation moves with the gas price, both against the same month a year before.

    ``slope`` is in points of share per percent of price, ``corr`` their
    correlation, over the ``months`` for which both changes are known. Fewer than
    three months, or a constant change, give no slope and no correlation.
    """
    def change(rows: DataFrame, value: str, compare) -> DataFrame:
        # One row per area and month; the row of the same month a year before is twelve months back.
        back = Window.partitionBy("state_short").orderBy(date_id_to_month_index("date_id")).rangeBetween(-12, -12)
        return rows.select("state_short", "date_id", compare(F.col(value), F.max(value).over(back)).alias(value)).where(F.col(value).isNotNull())

    own = F.sum(F.when(F.col("fuel_short") == fuel, F.col("generation")))
    shares = (_gen_with(star).where(not_in_keep_null("fuel_short", ["ALL"])).groupBy("state_short", "date_id")
              .agg(F.try_divide(own * 100, F.sum("generation")).alias("share")))
    gas = dim_join(star.fact_fuel_prices, star.dim_state.select("state_id", "state_short"), "state_id", star.is_small("dim_state"))
    gas = dim_join(gas, star.dim_fuel.where(F.col("fuel_short") == fuel).select("fuel_id"), "fuel_id", star.is_small("dim_fuel"))
    prices = gas.groupBy("state_short", "date_id").agg(round_to(exact_mean("price_per_mmbtu"), 10, 18).alias("price"))
    both = change(shares, "share", lambda now, then: (now - then).cast("double")).join(
        change(prices, "price", lambda now, then: (F.try_divide(now, then) * 100 - 100).cast("double")), ["state_short", "date_id"])
    varied = (F.count("*") >= 3) & (F.min("price") != F.max("price"))
    return both.groupBy("state_short").agg(
        F.count("*").cast("int").alias("months"), F.when(varied, F.regr_slope("share", "price")).alias("slope"),
        F.when(varied & (F.min("share") != F.max("share")), F.try_divide(
            F.covar_pop("share", "price"), F.stddev_pop("share") * F.stddev_pop("price"))).alias("corr"))
