"""Reference SQL (DuckDB dialect) for checking the DataFrame jobs.

``STAR_CTES`` rebuilds the five dimensions and three facts from the raw feed
tables, registered as views under their own names (gen_feed, price_feed,
gas_feed). Each analysis module appends its own final SELECT to it. Means
and shares are computed with exact integer arithmetic so that rounding half
away from zero is decided on the exact value, as the DataFrame jobs do.
"""

from __future__ import annotations

from wattline.operators.rules import EXCLUDED_GEN_AREAS, EXCLUDED_GEN_FUELS


def missing(x: str) -> str:
    """SQL: the text is NULL or a missing-value token."""
    return f"({x} IS NULL OR lower(trim({x})) IN ('', 'na', 'n/a', 'nan', 'null'))"


def typed(x: str, precision: int, scale: int) -> str:
    return f"(CASE WHEN {missing(x)} THEN NULL ELSE trim({x})::DECIMAL({precision},{scale}) END)"


def text_or_null(x: str) -> str:
    return f"(CASE WHEN {missing(x)} THEN NULL ELSE {x} END)"


def round_div(num: str, den: str, places: int, precision: int) -> str:
    """SQL: integer num / integer den, rounded half away from zero to ``places``."""
    scale = 10 ** places
    unit = "0." + "0" * (places - 1) + "1" if places else "1"
    q = (f"(CASE WHEN ({den}) = 0 THEN NULL ELSE "
         f"(CASE WHEN (({num}) < 0) <> (({den}) < 0) THEN -1 ELSE 1 END) * "
         f"((2 * abs({num}) * {scale} + abs({den})) // (2 * abs({den}))) END)")
    return f"(({q})::DECIMAL(38,0) * {unit}::DECIMAL({places + 1},{places}))::DECIMAL({precision},{places})"


def units(x: str, scale: int) -> str:
    """SQL: a decimal value as an integer count of its smallest unit."""
    return f"(({x}) * {10 ** scale})::HUGEINT"


def mean(x: str, scale: int, places: int, precision: int = 14) -> str:
    """SQL aggregate: exact mean of a decimal column rounded to ``places``."""
    return round_div(units(f"sum({x})", scale), f"count({x}) * {10 ** scale}", places, precision)


def percent(part: str, whole: str, places: int = 2, precision: int = 24) -> str:
    """SQL: part * 100 / whole for 2-place decimals, rounded; NULL for a zero whole."""
    return round_div(f"{units(part, 2)} * 100", units(whole, 2), places, precision)


def not_listed(x: str, values) -> str:
    values = list(values)
    if not values:
        return "TRUE"
    listed = ", ".join("'" + v.replace("'", "''") + "'" for v in values)
    return f"({x} IS NULL OR {x} NOT IN ({listed}))"


STAR_CTES = f"""
WITH
dim_state AS (
  SELECT (row_number() OVER (ORDER BY state_short ASC NULLS LAST, state_long ASC NULLS LAST))::INT AS state_id,
         state_short, state_long
  FROM (SELECT state_description AS state_long, min(stateid) AS state_short FROM price_feed GROUP BY state_description)
),
dim_pricesector AS (
  SELECT (row_number() OVER (ORDER BY sector_name ASC NULLS LAST))::INT AS sector_id, sector_name
  FROM (SELECT DISTINCT sector_name FROM price_feed)
),
dim_gensector AS (
  SELECT (row_number() OVER (ORDER BY sector_name ASC NULLS LAST))::INT AS sector_id, sector_name
  FROM (SELECT DISTINCT sector_description AS sector_name FROM gen_feed)
),
dim_fuel AS (
  SELECT (row_number() OVER (ORDER BY fuel_short ASC NULLS LAST, fuel_long ASC NULLS LAST))::INT AS fuel_id,
         fuel_short, fuel_long
  FROM (SELECT fuel_type_description AS fuel_long, min(fueltypeid) AS fuel_short FROM gen_feed
        GROUP BY fuel_type_description)
),
dim_date AS (
  SELECT replace(period, '-', '')::INT AS date_id,
         substr(period, 1, 4)::INT AS year,
         substr(period, 6, 2)::INT AS month,
         strftime(strptime(period || '-01', '%Y-%m-%d'), '%B') AS month_name,
         ((substr(period, 6, 2)::INT - 1) // 3 + 1)::INT AS quarter
  FROM (SELECT DISTINCT period FROM price_feed WHERE period IS NOT NULL)
),
state_by_code AS (SELECT state_short AS k, min(state_id) AS id FROM dim_state
                  WHERE state_short IS NOT NULL GROUP BY state_short),
state_by_name AS (SELECT state_long AS k, min(state_id) AS id FROM dim_state
                  WHERE state_long IS NOT NULL GROUP BY state_long),
fuel_by_code AS (SELECT fuel_short AS k, min(fuel_id) AS id FROM dim_fuel
                 WHERE fuel_short IS NOT NULL GROUP BY fuel_short),
psec_by_name AS (SELECT sector_name AS k, min(sector_id) AS id FROM dim_pricesector
                 WHERE sector_name IS NOT NULL GROUP BY sector_name),
gsec_by_name AS (SELECT sector_name AS k, min(sector_id) AS id FROM dim_gensector
                 WHERE sector_name IS NOT NULL GROUP BY sector_name),
fact_prices AS (
  SELECT replace(p.period, '-', '')::INT AS date_id, s.id AS state_id, c.id AS sector_id,
         {typed('p.price', 10, 4)} AS price_per_kwh
  FROM price_feed p
  LEFT JOIN state_by_code s ON p.stateid = s.k
  LEFT JOIN psec_by_name c ON p.sector_name = c.k
),
fact_gen AS (
  SELECT replace(g.period, '-', '')::INT AS date_id, s.id AS state_id, c.id AS sector_id, f.id AS fuel_id,
         {typed('g.generation', 12, 2)} AS generation
  FROM gen_feed g
  LEFT JOIN state_by_name s ON g.state_description = s.k
  LEFT JOIN fuel_by_code f ON g.fueltypeid = f.k
  LEFT JOIN gsec_by_name c ON g.sector_description = c.k
  WHERE {not_listed('g.state_description', EXCLUDED_GEN_AREAS)}
    AND {not_listed('g.fuel_type_description', EXCLUDED_GEN_FUELS)}
),
fact_fuel_prices AS (
  SELECT replace(g.period, '-', '')::INT AS date_id, s.id AS state_id, f.id AS fuel_id,
         {typed('g.value', 10, 4)} AS price_per_mmbtu
  FROM gas_feed g
  LEFT JOIN state_by_code s ON substr(g.duoarea, 2) = s.k
  LEFT JOIN fuel_by_code f ON (CASE WHEN g.product_name = 'Natural Gas' THEN 'NG' END) = f.k
)
"""


def star_sql(select: str) -> str:
    """The star CTEs followed by one final query."""
    return STAR_CTES + select
