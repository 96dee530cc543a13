"""The fourteen star-schema analyses.

Each function takes a ``Star`` and returns a lazy DataFrame. Dimensions are
small and proven so by counting, so they are broadcast and the fact side is
scanned, joined and partially aggregated in one pipelined stage; only one row
per group and task is shuffled. Windows run over aggregated rows (areas or
months), never over fact rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions import exact_mean, not_in_keep_null, percent_of, round_to, rounded_mean
from wattline.operators import sql_text as S
from wattline.operators.keys import dim_join, rank_within


def _prices_by_state(star) -> DataFrame:
    return dim_join(star.fact_prices, star.dim_state.select("state_id", "state_short"), "state_id",
                    star.is_small("dim_state"))


def _gen_with(star, state=True, fuel=True, sector=False, date=False, fuel_how="inner") -> DataFrame:
    rows = star.fact_gen
    if state:
        rows = dim_join(rows, star.dim_state.select("state_id", "state_short"), "state_id",
                        star.is_small("dim_state"))
    if fuel:
        fuels = star.dim_fuel.select("fuel_id", "fuel_short", "fuel_long", F.lit(True).alias("_fuel_matched"))
        rows = dim_join(rows, fuels, "fuel_id", star.is_small("dim_fuel"), fuel_how)
    if sector:
        rows = dim_join(rows, star.dim_gensector.select("sector_id", "sector_name"), "sector_id",
                        star.is_small("dim_gensector"))
    if date:
        rows = dim_join(rows, star.dim_date.select("date_id", "year", "month"), "date_id",
                        star.is_small("dim_date"))
    return rows


def state_price_means(star) -> DataFrame:
    """Per area: the exact mean price (many places) and its cent rounding."""
    return (_prices_by_state(star).groupBy("state_short")
            .agg(exact_mean("price_per_kwh").alias("mean_price")))


def avg_price_by_state(star) -> DataFrame:
    """Unweighted mean price per area, rounded to cents, highest first (NULL first)."""
    return (state_price_means(star)
            .select("state_short", round_to("mean_price", 2, 14).alias("avg_price"))
            .orderBy(F.col("avg_price").desc_nulls_first(), "state_short"))


def generation_by_fuel(star, exclude_fuels=()) -> DataFrame:
    """Total generation per fuel description; the roll-up fuel is a row unless excluded."""
    rows = _gen_with(star, state=False).where(not_in_keep_null("fuel_short", exclude_fuels))
    return (rows.groupBy("fuel_long").agg(F.sum("generation").cast("decimal(22,2)").alias("total_gen"))
            .orderBy(F.col("total_gen").desc_nulls_first(), "fuel_long"))


def price_by_state_sector(star) -> DataFrame:
    """Mean price per area and customer sector over non-NULL prices."""
    rows = _prices_by_state(star).where(F.col("price_per_kwh").isNotNull())
    rows = dim_join(rows, star.dim_pricesector.select("sector_id", "sector_name"), "sector_id",
                    star.is_small("dim_pricesector"))
    return (rows.groupBy("state_short", "sector_name")
            .agg(rounded_mean("price_per_kwh").alias("avg_price"))
            .orderBy(F.col("avg_price").desc_nulls_first(), "state_short", "sector_name"))


def top_fuel_price_states(star, fuel: str = "NG", n: int = 5) -> DataFrame:
    """The n areas with the highest mean gas price for one fuel, with their position."""
    rows = dim_join(star.fact_fuel_prices, star.dim_state.select("state_id", "state_short"), "state_id",
                    star.is_small("dim_state"))
    fuels = star.dim_fuel.where(F.col("fuel_short") == fuel).select("fuel_id")
    rows = dim_join(rows, fuels, "fuel_id", star.is_small("dim_fuel"))
    order = [F.col("avgng_price").desc_nulls_last(), F.col("state_short").asc()]
    top = (rows.groupBy("state_short").agg(rounded_mean("price_per_mmbtu").alias("avgng_price"))
           .orderBy(*order).limit(n))
    # At most n rows remain, so this window is tiny.
    return top.select("state_short", "avgng_price",
                      F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"))


def high_price_states(star, threshold=15) -> DataFrame:
    """Areas whose unrounded mean price exceeds ``threshold`` cents."""
    return (state_price_means(star).where(F.col("mean_price") > F.lit(threshold))
            .select("state_short", round_to("mean_price", 2, 14).alias("avg_price"))
            .orderBy(F.col("avg_price").desc_nulls_first(), "state_short"))


def _mix(star, exclude_fuels, state=None, unmatched_in_total=True) -> DataFrame:
    """Per (area, fuel): generation sum and the area's total.

    With ``unmatched_in_total`` the total also counts rows whose fuel has no
    dimension member; otherwise it covers only the fuels listed.
    """
    rows = _gen_with(star, fuel_how="left" if unmatched_in_total else "inner")
    if state is not None:
        rows = rows.where(F.col("state_short") == state)
    rows = rows.where(not_in_keep_null("fuel_short", exclude_fuels))
    parts = (rows.groupBy("state_short", "fuel_long", "_fuel_matched")
             .agg(F.sum("generation").alias("fuel_gen")))
    per_state = Window.partitionBy("state_short")
    return (parts.withColumn("state_gen", F.sum("fuel_gen").over(per_state))
            .where(F.col("_fuel_matched").isNotNull()))


def default_area(star, rows: DataFrame) -> Column:
    """CA, or where no area has that code the smallest area code with generation among ``rows``."""
    if not star.dim_state.where(F.col("state_short") == "CA").isEmpty():
        return F.lit("CA")
    return rows.where(F.col("generation").isNotNull()).agg(F.min("state_short")).scalar()


def state_generation_mix(star, state: str | None = None, exclude_fuels=()) -> DataFrame:
    """One area's generation per fuel and each fuel's percent of the area total; see ``default_area``."""
    if state is None:
        state = default_area(star, _gen_with(star).where(not_in_keep_null("fuel_short", exclude_fuels)))
    mix = _mix(star, exclude_fuels, state, unmatched_in_total=False)
    return mix.select("state_short", "fuel_long",
                      F.col("fuel_gen").cast("decimal(22,2)").alias("total_gen"),
                      percent_of("fuel_gen", "state_gen").alias("percent_gen"))


def above_national_avg(star) -> DataFrame:
    """Areas whose cent-rounded mean price is above the unrounded mean of all price rows."""
    national = star.fact_prices.agg(exact_mean("price_per_kwh")).scalar()
    return (state_price_means(star)
            .select("state_short", round_to("mean_price", 2, 14).alias("avg_price"))
            .where(F.col("avg_price") > national)
            .orderBy(F.col("avg_price").desc_nulls_first(), "state_short"))


def generation_mix(star, exclude_fuels=()) -> DataFrame:
    """For every area: generation per fuel, the area total and each fuel's share."""
    mix = _mix(star, exclude_fuels)
    return (mix.select("state_short", "fuel_long",
                       F.col("fuel_gen").cast("decimal(22,2)").alias("fuel_gen"),
                       F.col("state_gen").cast("decimal(22,2)").alias("state_gen"),
                       percent_of("fuel_gen", "state_gen").alias("percentage_gen"))
            .orderBy("state_short", "fuel_long"))


def peak_price_month(star) -> DataFrame:
    """Per area, the month(s) whose cent-rounded mean price is the area's highest."""
    monthly = (_prices_by_state(star).groupBy("state_short", "date_id")
               .agg(rounded_mean("price_per_kwh").alias("month_price")))
    best = F.max("month_price").over(Window.partitionBy("state_short"))
    return (monthly.withColumn("max_price", best)
            .where(F.col("month_price") == F.col("max_price"))
            .select(F.col("state_short").alias("state"), F.col("date_id").alias("date"), "max_price")
            .orderBy("state", "date"))


def gas_vs_electricity(star) -> DataFrame:
    """Per area, mean retail price beside mean gas price, for areas in both facts."""
    elec = avg_price_by_state(star).select(F.col("state_short").alias("state"), "avg_price")
    gas = (dim_join(star.fact_fuel_prices, star.dim_state.select("state_id", "state_short"), "state_id",
                    star.is_small("dim_state"))
           .groupBy(F.col("state_short").alias("state"))
           .agg(rounded_mean("price_per_mmbtu").alias("avg_fuel_price")))
    return elec.join(gas, "state", "inner")


def state_price_rank(star) -> DataFrame:
    """All areas ranked by mean price (8 places), highest first, NULL first, gaps after ties."""
    means = state_price_means(star).select(F.col("state_short").alias("state"),
                                           round_to("mean_price", 8, 14).alias("average"))
    ranked = rank_within(means, [], "average", descending=True, nulls_first=True, rank_col="price_rank")
    return ranked.select("state", "average", F.col("price_rank").cast("long"))


def price_yoy(star, lag_default=0) -> DataFrame:
    """Per area and year: cent-rounded mean price and its change from the previous reported year."""
    rows = dim_join(_prices_by_state(star), star.dim_date.select("date_id", "year"), "date_id",
                    star.is_small("dim_date"))
    yearly = (rows.groupBy(F.col("state_short").alias("state"), F.col("year").alias("date_year"))
              .agg(rounded_mean("price_per_kwh").alias("average")))
    w = Window.partitionBy("state").orderBy("date_year")
    default = F.lit(lag_default).cast("decimal(14,2)")
    prev = F.when(F.row_number().over(w) == 1, default).otherwise(F.lag("average", 1).over(w))
    return (yearly.select("state", "date_year", "average",
                          (F.col("average") - prev).cast("decimal(15,2)").alias("yoy"))
            .orderBy("state", "date_year"))


def running_generation(star, state: str | None = None, fuel: str = "NG") -> DataFrame:
    """Monthly generation of one fuel in one area with its running total; see ``default_area``."""
    rows = _gen_with(star).where(F.col("fuel_short") == fuel)
    rows = rows.where(F.col("state_short") == (default_area(star, rows) if state is None else F.lit(state)))
    monthly = rows.groupBy("date_id").agg(F.sum("generation").cast("decimal(22,2)").alias("total_gen"))
    # One row per month of a single series.
    w = Window.orderBy("date_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (monthly.select("date_id", "total_gen",
                           F.sum("total_gen").over(w).cast("decimal(32,2)").alias("running_gen"))
            .orderBy("date_id"))


def dominant_fuel(star, exclude_fuels=("ALL",)) -> DataFrame:
    """Per area, the fuel(s) with the largest total generation (NULL ranks first)."""
    rows = (_gen_with(star).where(F.col("fuel_short").isNotNull())
            .where(not_in_keep_null("fuel_short", exclude_fuels)))
    totals = rows.groupBy("state_short", "fuel_short").agg(F.sum("generation").alias("total_gen"))
    w = Window.partitionBy("state_short").orderBy(F.col("total_gen").desc_nulls_first())
    return (totals.withColumn("ranked", F.rank().over(w)).where(F.col("ranked") == 1)
            .select("state_short", "fuel_short", F.col("total_gen").cast("decimal(22,2)").alias("total_gen"),
                    F.col("ranked").cast("int").alias("ranked")))


# Reference SQL (DuckDB, over the raw feed views) stating what each analysis returns.

AVG_PRICE_BY_STATE_SQL = S.star_sql(f"""
SELECT s.state_short, {S.mean('f.price_per_kwh', 4, 2)} AS avg_price
FROM fact_prices f JOIN dim_state s USING (state_id)
GROUP BY s.state_short
""")

GENERATION_BY_FUEL_SQL = S.star_sql("""
SELECT d.fuel_long, sum(f.generation)::DECIMAL(22,2) AS total_gen
FROM fact_gen f JOIN dim_fuel d USING (fuel_id)
GROUP BY d.fuel_long
""")

PRICE_BY_STATE_SECTOR_SQL = S.star_sql(f"""
SELECT s.state_short, c.sector_name, {S.mean('f.price_per_kwh', 4, 2)} AS avg_price
FROM fact_prices f JOIN dim_state s USING (state_id) JOIN dim_pricesector c USING (sector_id)
WHERE f.price_per_kwh IS NOT NULL
GROUP BY s.state_short, c.sector_name
""")

TOP_FUEL_PRICE_STATES_SQL = S.star_sql(f"""
SELECT state_short, avgng_price,
       (row_number() OVER (ORDER BY avgng_price DESC NULLS LAST, state_short ASC))::INT AS rank
FROM (SELECT s.state_short, {S.mean('f.price_per_mmbtu', 4, 2)} AS avgng_price
      FROM fact_fuel_prices f JOIN dim_state s USING (state_id) JOIN dim_fuel d USING (fuel_id)
      WHERE d.fuel_short = 'NG'
      GROUP BY s.state_short)
QUALIFY rank <= 5
""")

HIGH_PRICE_STATES_SQL = S.star_sql(f"""
SELECT s.state_short, {S.mean('f.price_per_kwh', 4, 2)} AS avg_price
FROM fact_prices f JOIN dim_state s USING (state_id)
GROUP BY s.state_short
HAVING {S.units('sum(f.price_per_kwh)', 4)} > 15 * 10000 * count(f.price_per_kwh)
""")

_MIX_SQL = """
parts AS (
  SELECT s.state_short, d.fuel_long, d.fuel_id IS NOT NULL AS matched, sum(f.generation) AS fuel_gen
  FROM fact_gen f JOIN dim_state s USING (state_id) {fuel_join} dim_fuel d USING (fuel_id)
  WHERE {state_filter}
  GROUP BY s.state_short, d.fuel_long, d.fuel_id IS NOT NULL
),
mix AS (
  SELECT *, sum(fuel_gen) OVER (PARTITION BY state_short) AS state_gen FROM parts
)
"""

_DEFAULT_AREA_SQL = """(SELECT coalesce((SELECT min(state_short) FROM dim_state WHERE state_short = 'CA'),
  (SELECT min(s2.state_short) FROM fact_gen f2 JOIN dim_state s2 USING (state_id) JOIN dim_fuel d2 USING (fuel_id)
   WHERE f2.generation IS NOT NULL{fuel})))"""

STATE_GENERATION_MIX_SQL = S.star_sql(", " + _MIX_SQL.format(
    state_filter=f"s.state_short = {_DEFAULT_AREA_SQL.format(fuel='')}", fuel_join="JOIN") + f"""
SELECT state_short, fuel_long, fuel_gen::DECIMAL(22,2) AS total_gen,
       {S.percent('fuel_gen', 'state_gen')} AS percent_gen
FROM mix WHERE matched
""")

ABOVE_NATIONAL_AVG_SQL = S.star_sql(f""",
nat AS (SELECT {S.units('sum(price_per_kwh)', 4)} AS s_all, count(price_per_kwh) AS n_all FROM fact_prices),
per_state AS (
  SELECT s.state_short, {S.mean('f.price_per_kwh', 4, 2)} AS avg_price
  FROM fact_prices f JOIN dim_state s USING (state_id) GROUP BY s.state_short
)
SELECT state_short, avg_price FROM per_state, nat
WHERE {S.units('avg_price', 2)} * n_all * 100 > s_all
""")

GENERATION_MIX_SQL = S.star_sql(", " + _MIX_SQL.format(state_filter="TRUE", fuel_join="LEFT JOIN") + f"""
SELECT state_short, fuel_long, fuel_gen::DECIMAL(22,2) AS fuel_gen, state_gen::DECIMAL(22,2) AS state_gen,
       {S.percent('fuel_gen', 'state_gen')} AS percentage_gen
FROM mix WHERE matched
""")

PEAK_PRICE_MONTH_SQL = S.star_sql(f""",
monthly AS (
  SELECT s.state_short, f.date_id, {S.mean('f.price_per_kwh', 4, 2)} AS month_price
  FROM fact_prices f JOIN dim_state s USING (state_id) GROUP BY s.state_short, f.date_id
)
SELECT state_short AS state, date_id AS date, month_price AS max_price
FROM monthly
QUALIFY month_price = max(month_price) OVER (PARTITION BY state_short)
""")

GAS_VS_ELECTRICITY_SQL = S.star_sql(f""",
e AS (SELECT s.state_short AS state, {S.mean('f.price_per_kwh', 4, 2)} AS avg_price
      FROM fact_prices f JOIN dim_state s USING (state_id) GROUP BY s.state_short),
g AS (SELECT s.state_short AS state, {S.mean('f.price_per_mmbtu', 4, 2)} AS avg_fuel_price
      FROM fact_fuel_prices f JOIN dim_state s USING (state_id) GROUP BY s.state_short)
SELECT e.state, e.avg_price, g.avg_fuel_price FROM e JOIN g USING (state)
""")

STATE_PRICE_RANK_SQL = S.star_sql(f""",
m AS (SELECT s.state_short AS state, {S.mean('f.price_per_kwh', 4, 8)} AS average
      FROM fact_prices f JOIN dim_state s USING (state_id) GROUP BY s.state_short)
SELECT state, average, (rank() OVER (ORDER BY average DESC NULLS FIRST))::BIGINT AS price_rank FROM m
""")

PRICE_YOY_SQL = S.star_sql(f""",
y AS (SELECT s.state_short AS state, d.year AS date_year, {S.mean('f.price_per_kwh', 4, 2)} AS average
      FROM fact_prices f JOIN dim_state s USING (state_id) JOIN dim_date d USING (date_id)
      GROUP BY s.state_short, d.year)
SELECT state, date_year, average,
       (average - lag(average, 1, 0) OVER (PARTITION BY state ORDER BY date_year))::DECIMAL(15,2) AS yoy
FROM y
""")

RUNNING_GENERATION_SQL = S.star_sql(f""",
m AS (SELECT f.date_id, sum(f.generation)::DECIMAL(22,2) AS total_gen
      FROM fact_gen f JOIN dim_state s USING (state_id) JOIN dim_fuel d USING (fuel_id)
      WHERE s.state_short = {_DEFAULT_AREA_SQL.format(fuel=" AND d2.fuel_short = 'NG'")} AND d.fuel_short = 'NG'
      GROUP BY f.date_id)
SELECT date_id, total_gen,
       (sum(total_gen) OVER (ORDER BY date_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DECIMAL(32,2)
         AS running_gen
FROM m
""")

DOMINANT_FUEL_SQL = S.star_sql(""",
t AS (SELECT s.state_short, d.fuel_short, sum(f.generation) AS total_gen
      FROM fact_gen f JOIN dim_state s USING (state_id) JOIN dim_fuel d USING (fuel_id)
      WHERE d.fuel_short IS NOT NULL AND d.fuel_short <> 'ALL'
      GROUP BY s.state_short, d.fuel_short)
SELECT state_short, fuel_short, total_gen::DECIMAL(22,2) AS total_gen, 1 AS ranked
FROM t
QUALIFY rank() OVER (PARTITION BY state_short ORDER BY total_gen DESC NULLS FIRST) = 1
""")
