"""Results computed from one published refresh and stored together, for readers who do not run Spark jobs themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions import rounded_mean
from wattline.operators import analyses as A
from wattline.operators.keys import dim_join
from wattline.plans.star import STAR_TABLES, Star
from wattline.plans.warehouse import Warehouse

# The stored name of each analysis.
ANALYSES = {
    "q01_avg_price_by_state": A.avg_price_by_state,
    "q02_generation_by_fuel": A.generation_by_fuel,
    "q03_price_by_state_sector": A.price_by_state_sector,
    "q04_top_fuel_price_states": A.top_fuel_price_states,
    "q05_high_price_states": A.high_price_states,
    "q06_state_generation_mix": A.state_generation_mix,
    "q07_above_national_avg": A.above_national_avg,
    "q08_generation_mix": A.generation_mix,
    "q09_peak_price_month": A.peak_price_month,
    "q10_gas_vs_electricity": A.gas_vs_electricity,
    "q11_state_price_rank": A.state_price_rank,
    "q12_price_yoy": A.price_yoy,
    "q13_running_generation": A.running_generation,
    "q14_dominant_fuel": A.dominant_fuel,
}


def analysis_report(warehouse: Warehouse, reports: Warehouse) -> DataFrame:
    """Store the results of all analyses of the newest refresh, and return how many rows each has.

    They become visible together, in place of the earlier report. The table
    ``source`` beside them names the refresh that they were computed from.
    """
    refresh = warehouse.latest_version(*STAR_TABLES)
    star = Star.from_warehouse(warehouse, refresh)
    spark = reports.spark
    results = {name: analysis(star) for name, analysis in ANALYSES.items()}
    version = reports.write_version({**results, "source": spark.createDataFrame([(refresh,)], "refresh string").coalesce(1)})
    return spark.createDataFrame([(name, reports.read(name, version).count()) for name in ANALYSES], "analysis string, row_count bigint")


def area_year_mart(star: Star) -> DataFrame:
    """Per area and year, side by side: mean retail price, mean gas price, total generation and its leading fuel.

    Each fact is reduced to one row per area and year before they meet, so no
    row counts twice. An area that one fact lacks keeps its row.
    """
    key = ["state_short", "year"]

    def per_year(fact: DataFrame) -> DataFrame:
        rows = dim_join(fact, star.dim_state.select("state_id", "state_short"), "state_id", star.is_small("dim_state"))
        return dim_join(rows, star.dim_date.select("date_id", "year"), "date_id", star.is_small("dim_date"))

    prices = per_year(star.fact_prices).groupBy(*key).agg(rounded_mean("price_per_kwh").alias("avg_price"))
    gas = per_year(star.fact_fuel_prices).groupBy(*key).agg(rounded_mean("price_per_mmbtu").alias("avg_gas_price"))
    fuels = star.dim_fuel.select("fuel_id", "fuel_short")
    per_fuel = (dim_join(per_year(star.fact_gen), fuels, "fuel_id", star.is_small("dim_fuel"), "left")
                .groupBy(*key, "fuel_short").agg(F.sum("generation").alias("generation")))
    single = ~F.col("fuel_short").eqNullSafe("ALL")
    ranked = F.when(single & F.col("generation").isNotNull() & F.col("fuel_short").isNotNull(),
                    F.struct((-F.col("generation")).alias("less"), "fuel_short"))
    gen = per_fuel.groupBy(*key).agg(F.sum(F.when(single, F.col("generation"))).cast("decimal(22,2)").alias("total_gen"),
                                     F.min(ranked)["fuel_short"].alias("top_fuel"))
    return (prices.join(gas, key, "full_outer").join(gen, key, "full_outer")
            .select(*key, "avg_price", "avg_gas_price", "total_gen", "top_fuel"))
