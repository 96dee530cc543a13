"""Fact transforms: keyed rows for the warehouse and labelled rows for files.

Every transform keeps one output row per input row (lookups are left joins
against one-id-per-key maps), derives ``date_id`` from ``period`` and types
the measure from its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions import (GENERATION_TYPE, PRICE_TYPE, measure_text, not_in_keep_null,
                                period_to_date_id, typed_measure)
from wattline.operators import sql_text as S
from wattline.operators.keys import KeyMap, lookup, number_rows
from wattline.operators.rules import EXCLUDED_GEN_AREAS, EXCLUDED_GEN_FUELS, GAS_PRODUCT_CODES
from wattline.session import stage


GEN_GRAIN = ["date_id", "state_id", "sector_id", "fuel_id"]
PRICE_GRAIN = ["date_id", "state_id", "sector_id"]
GAS_GRAIN = ["date_id", "state_id", "fuel_id"]


def gen_exclusions(gen: DataFrame) -> DataFrame:
    """Drop excluded areas and fuels; NULL descriptions stay."""
    return gen.where(not_in_keep_null("state_description", EXCLUDED_GEN_AREAS)
                     & not_in_keep_null("fuel_type_description", EXCLUDED_GEN_FUELS))


def gas_state_code(c="duoarea"):
    """The gas area field without its first character, whatever it is."""
    return F.substr(F.col(c), F.lit(2))


def gas_fuel_code(c="product_name"):
    expr = None
    for name, code in GAS_PRODUCT_CODES.items():
        expr = (F.when(F.col(c) == name, F.lit(code)) if expr is None
                else expr.when(F.col(c) == name, F.lit(code)))
    return expr


def fact_gen(gen: DataFrame, states: KeyMap, fuels: KeyMap, sectors: KeyMap) -> DataFrame:
    """Keyed generation rows (without the surrogate id)."""
    rows = gen_exclusions(gen)
    rows = lookup(rows, F.col("state_description"), states, "state_id")
    rows = lookup(rows, F.col("fueltypeid"), fuels, "fuel_id")
    rows = lookup(rows, F.col("sector_description"), sectors, "sector_id")
    return rows.select(period_to_date_id("period").alias("date_id"),
                       F.col("state_id").cast("int"), F.col("sector_id").cast("int"),
                       F.col("fuel_id").cast("int"),
                       typed_measure("generation", GENERATION_TYPE).alias("generation"))


def fact_prices(price: DataFrame, states: KeyMap, sectors: KeyMap) -> DataFrame:
    """Keyed retail price rows (without the surrogate id); no row is filtered."""
    rows = lookup(price, F.col("stateid"), states, "state_id")
    rows = lookup(rows, F.col("sector_name"), sectors, "sector_id")
    return rows.select(period_to_date_id("period").alias("date_id"),
                       F.col("state_id").cast("int"), F.col("sector_id").cast("int"),
                       typed_measure("price", PRICE_TYPE).alias("price_per_kwh"))


def fact_fuel_prices(gas: DataFrame, states: KeyMap, fuels: KeyMap) -> DataFrame:
    """Keyed gas price rows (without the surrogate id), in the feed's own unit."""
    rows = lookup(gas, gas_state_code(), states, "state_id")
    rows = lookup(rows, gas_fuel_code(), fuels, "fuel_id")
    return rows.select(period_to_date_id("period").alias("date_id"),
                       F.col("state_id").cast("int"), F.col("fuel_id").cast("int"),
                       typed_measure("value", PRICE_TYPE).alias("price_per_mmbtu"))


def grain_order(fact: DataFrame, grain: list[str]) -> list[Column]:
    """What orders rows by the whole numbers of their grain, NULL last.

    This is one number made of all of them, which is cheaper to compare than
    the columns are, or the columns themselves where a long has no room for it.
    """
    bounds = fact.agg(*[f(c) for c in grain for f in (F.min, F.max)]).first()
    key, room = F.lit(0).cast("long"), 1
    for c, low, high in zip(grain, bounds[::2], bounds[1::2], strict=True):
        if low is not None:
            # The number after the largest one stands for NULL.
            size = high - low + 2
            key, room = key * size + F.coalesce(F.col(c).cast("long") - low, F.lit(size - 1)), room * size
    return [key] if room < 1 << 63 else [F.col(c).asc_nulls_last() for c in grain]


def with_surrogate_id(fact: DataFrame, grain: list[str], id_col: str) -> DataFrame:
    """Dense ids 1..n in grain order, NULL last.

    Rows equal on the grain are further ordered by their remaining columns, so a
    rerun on the same input gives every row the same id.
    """
    rest = [F.col(c).asc_nulls_last() for c in fact.columns if c not in grain]
    # Identical rows are ordered by their position in the input, so that even
    # a grain holding a large share of all rows can be split across tasks.
    # Sorting reads its input twice, first to find the ranges; the typed rows are stored so that they are made once.
    typed = stage(fact, "typed").withColumn("_wl_tie", F.monotonically_increasing_id())
    return number_rows(typed, [*grain_order(typed, grain), *rest, F.col("_wl_tie")], id_col, "long", keep=fact.columns)


def clean_gen(gen: DataFrame, name_to_code: DataFrame, small: bool = True) -> DataFrame:
    """Labelled generation rows for files, with the area code added."""
    rows = gen_exclusions(gen)
    xw = name_to_code.select(F.col("state_long").alias("_wl_name"), F.col("state_short").alias("stateShort"))
    rows = rows.join(F.broadcast(xw) if small else xw,
                     F.col("state_description") == F.col("_wl_name"), "left")
    return rows.select("period", period_to_date_id("period").alias("date_id"), "stateShort",
                       F.col("state_description").alias("stateLong"), "sector_description",
                       F.col("fueltypeid").alias("fuelShort"),
                       F.col("fuel_type_description").alias("fuelLong"),
                       measure_text("generation").alias("generation"))


def clean_prices(price: DataFrame) -> DataFrame:
    """Labelled price rows for files: unit column dropped, codes and names renamed.

    Columns other than the feed's own pass through unchanged after them.
    """
    renamed = {"stateid": "stateShort", "state_description": "stateLong",
               "sectorid": "sectorShort", "sector_name": "sectorLong"}
    core = ["period", "stateShort", "stateLong", "sectorShort", "sectorLong", "price_per_kwh", "date_id"]
    known = {"period", "price", "price_units", *renamed}
    extra = [c for c in price.columns if c not in known]
    return price.select(
        "period", *[F.col(src).alias(dst) for src, dst in renamed.items()],
        measure_text("price").alias("price_per_kwh"),
        period_to_date_id("period").alias("date_id"), *extra).select(*core, *extra)


def clean_fuel_prices(gas: DataFrame, code_to_name: DataFrame, small: bool = True) -> DataFrame:
    """Labelled gas price rows for files, with area code, area name and fuel code."""
    xw = code_to_name.select(F.col("state_short").alias("_wl_code"), F.col("state_long").alias("stateLong"))
    rows = gas.withColumn("stateShort", gas_state_code())
    rows = rows.join(F.broadcast(xw) if small else xw, F.col("stateShort") == F.col("_wl_code"), "left")
    return rows.select("period", period_to_date_id("period").alias("date_id"), "stateShort", "stateLong",
                       gas_fuel_code().alias("fuelShort"), F.col("product_name").alias("fuel_long"),
                       measure_text("value").alias("price"))


# Reference SQL (DuckDB, over the raw feed views) for the labelled rows.

def _clean_sql():
    excl = (f"{S.not_listed('g.state_description', EXCLUDED_GEN_AREAS)} AND "
            f"{S.not_listed('g.fuel_type_description', EXCLUDED_GEN_FUELS)}")
    gen = f"""
SELECT g.period, replace(g.period, '-', '')::INT AS date_id, x.state_short AS stateShort,
       g.state_description AS stateLong, g.sector_description, g.fueltypeid AS fuelShort,
       g.fuel_type_description AS fuelLong, {S.text_or_null('g.generation')} AS generation
FROM gen_feed g
LEFT JOIN (SELECT state_description AS k, min(stateid) AS state_short FROM price_feed
           WHERE state_description IS NOT NULL GROUP BY state_description) x ON g.state_description = x.k
WHERE {excl}
"""
    prices = f"""
SELECT period, stateid AS stateShort, state_description AS stateLong, sectorid AS sectorShort,
       sector_name AS sectorLong, {S.text_or_null('price')} AS price_per_kwh,
       replace(period, '-', '')::INT AS date_id
FROM price_feed
"""
    gas = f"""
SELECT g.period, replace(g.period, '-', '')::INT AS date_id, substr(g.duoarea, 2) AS stateShort,
       x.state_long AS stateLong, CASE WHEN g.product_name = 'Natural Gas' THEN 'NG' END AS fuelShort,
       g.product_name AS fuel_long, {S.text_or_null('g.value')} AS price
FROM gas_feed g
LEFT JOIN (SELECT stateid AS k, min(state_description) AS state_long FROM price_feed
           WHERE stateid IS NOT NULL GROUP BY stateid) x ON substr(g.duoarea, 2) = x.k
"""
    return gen, prices, gas


CLEAN_GEN_SQL, CLEAN_PRICES_SQL, CLEAN_FUEL_PRICES_SQL = _clean_sql()
