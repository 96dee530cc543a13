"""Dimension builders and crosswalks.

Each builder reduces a raw feed with one aggregate (partial aggregation on
the map side, so only one row per member and task crosses the network) and
then numbers the members in their natural-key order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions import period_to_date_id
from wattline.operators import sql_text as S
from wattline.operators.keys import number_rows


def _first_code(df: DataFrame, name_col: str, code_col: str, name_out: str, code_out: str) -> DataFrame:
    """One row per name with the smallest code seen for it.

    Distinct (name, code) pairs are found first with a hash aggregate (string
    keys, partial aggregation on the map side); the minimum is then taken over
    those few pairs instead of sorting every input row.
    """
    pairs = df.select(F.col(name_col).alias(name_out), F.col(code_col).alias(code_out)).distinct()
    return pairs.groupBy(name_out).agg(F.min(code_out).alias(code_out))


def dim_state(price: DataFrame) -> DataFrame:
    """One member per area name of the price feed, with the smallest code seen for it."""
    members = _first_code(price, "state_description", "stateid", "state_long", "state_short")
    return number_rows(members.select("state_short", "state_long"),
                       [F.col("state_short").asc_nulls_last(), F.col("state_long").asc_nulls_last()],
                       "state_id", "int")


def dim_pricesector(price: DataFrame) -> DataFrame:
    """One member per customer-sector name of the price feed."""
    members = price.select(F.col("sector_name")).distinct()
    return number_rows(members, [F.col("sector_name").asc_nulls_last()], "sector_id", "int")


def dim_gensector(gen: DataFrame) -> DataFrame:
    """One member per producer-sector description of the generation feed."""
    members = gen.select(F.col("sector_description").alias("sector_name")).distinct()
    return number_rows(members, [F.col("sector_name").asc_nulls_last()], "sector_id", "int")


def dim_fuel(gen: DataFrame) -> DataFrame:
    """One member per fuel description, with the smallest fuel code seen for it.

    Built from every generation row, so a fuel that the fact transform later
    drops is still a member.
    """
    members = _first_code(gen, "fuel_type_description", "fueltypeid", "fuel_long", "fuel_short")
    return number_rows(members.select("fuel_short", "fuel_long"),
                       [F.col("fuel_short").asc_nulls_last(), F.col("fuel_long").asc_nulls_last()],
                       "fuel_id", "int")


def dim_date(price: DataFrame) -> DataFrame:
    """Calendar attributes of every month present in the price feed.

    A period that is not YYYY-MM with month 01..12 fails the build.
    """
    periods = price.select("period").where(F.col("period").isNotNull()).distinct()
    first_day = F.to_date(F.col("period"), "yyyy-MM")
    return (periods
            .select(period_to_date_id("period").alias("date_id"), first_day.alias("_d"))
            .select("date_id",
                    F.year("_d").alias("year"),
                    F.month("_d").alias("month"),
                    F.date_format("_d", "MMMM").alias("month_name"),
                    F.quarter("_d").alias("quarter")))


def xwalk_name_to_code(price: DataFrame) -> DataFrame:
    """Area name to area code (the smallest code seen for the name)."""
    return _first_code(price.where(F.col("state_description").isNotNull()), "state_description", "stateid",
                       "state_long", "state_short")


def xwalk_code_to_name(price: DataFrame) -> DataFrame:
    """Area code to one area name (the smallest non-NULL name seen for the code)."""
    return _first_code(price.where(F.col("stateid").isNotNull()), "stateid", "state_description",
                       "state_short", "state_long")


def key_maps(state: DataFrame, fuel: DataFrame, price_sector: DataFrame,
             gen_sector: DataFrame) -> DataFrame:
    """The four natural-key-to-id maps as one long table."""
    def part(df, name, key, id_col):
        return df.select(F.lit(name).alias("map_name"), F.col(key).alias("natural_key"),
                         F.col(id_col).cast("int").alias("id"))
    return (part(state, "state", "state_short", "state_id")
            .unionByName(part(fuel, "fuel", "fuel_short", "fuel_id"))
            .unionByName(part(price_sector, "price_sector", "sector_name", "sector_id"))
            .unionByName(part(gen_sector, "gen_sector", "sector_name", "sector_id")))


# Reference SQL (DuckDB, over the raw feed views) stating what each builder returns.

DIM_STATE_SQL = S.star_sql("SELECT state_id, state_short, state_long FROM dim_state")
DIM_PRICESECTOR_SQL = S.star_sql("SELECT sector_id, sector_name FROM dim_pricesector")
DIM_GENSECTOR_SQL = S.star_sql("SELECT sector_id, sector_name FROM dim_gensector")
DIM_FUEL_SQL = S.star_sql("SELECT fuel_id, fuel_short, fuel_long FROM dim_fuel")
DIM_DATE_SQL = S.star_sql("SELECT date_id, year, month, month_name, quarter FROM dim_date")
KEY_MAPS_SQL = S.star_sql("""
SELECT 'state' AS map_name, state_short AS natural_key, state_id AS id FROM dim_state
UNION ALL SELECT 'fuel', fuel_short, fuel_id FROM dim_fuel
UNION ALL SELECT 'price_sector', sector_name, sector_id FROM dim_pricesector
UNION ALL SELECT 'gen_sector', sector_name, sector_id FROM dim_gensector
""")
XWALK_NAME_TO_CODE_SQL = """
SELECT state_description AS state_long, min(stateid) AS state_short
FROM price_feed WHERE state_description IS NOT NULL GROUP BY state_description
"""
XWALK_CODE_TO_NAME_SQL = """
SELECT stateid AS state_short, min(state_description) AS state_long
FROM price_feed WHERE stateid IS NOT NULL GROUP BY stateid
"""
