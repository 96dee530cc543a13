"""Data-quality checks that return their violations as DataFrames.

Parquet tables accept no key, reference or domain constraints, so each
constraint of the star schema is a job: an empty result means the check
passes. Every check is one aggregation (with map-side partial aggregation),
so a hot key costs no more than any other. Rows without a fault are dropped
before anything is grouped by value, where few groups or the row alone tell.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions import (GENERATION_TYPE, PRICE_TYPE, measure_problem, valid_period)
from wattline.operators.facts import gen_exclusions, gas_state_code, gas_fuel_code
from wattline.operators.keys import dim_join, lookup
from wattline.session import stage, with_size_check


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


# text length limits of the star schema, per raw table and column
LENGTH_LIMITS = {
    "price_feed": {"stateid": 5, "state_description": 50, "sector_name": 50},
    "gen_feed": {"fueltypeid": 50, "fuel_type_description": 50, "sector_description": 50},
}
# raw measure columns and the decimal domain each must fit
MEASURE_DOMAINS = {
    "gen_feed": ("generation", GENERATION_TYPE),
    "price_feed": ("price", PRICE_TYPE),
    "gas_feed": ("value", PRICE_TYPE),
}


def missing_ids(star) -> DataFrame:
    """Seven lookup checks: how many fact rows failed to resolve each id."""
    def counts(fact, prefix, cols):
        aggs = [F.count_if(F.col(c).isNull()).alias(f"{prefix}_{c}") for c in cols]
        row = fact.agg(*aggs)
        names = [f"{prefix}_{c}" for c in cols]
        return row.select(F.explode(F.array(*[
            F.struct(F.lit(n).alias("check_name"), F.col(n).cast("long").alias("null_rows")) for n in names
        ])).alias("c")).select("c.*")
    out = _union([
        counts(star.fact_gen, "gen", ["state_id", "fuel_id", "sector_id"]),
        counts(star.fact_prices, "price", ["state_id", "sector_id"]),
        counts(star.fact_fuel_prices, "gas", ["state_id", "fuel_id"]),
    ])
    return out.withColumn("failed", F.col("null_rows") > 0)


def unmapped_counts(clean_gen: DataFrame, clean_prices: DataFrame, clean_fuel: DataFrame) -> DataFrame:
    """Six counts of labelled rows whose code label could not be filled."""
    def counts(df, prefix, cols):
        row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        return row.select(F.explode(F.array(*[
            F.struct(F.lit(f"{prefix}_{c}").alias("check_name"), F.col(c).cast("long").alias("unmapped"))
            for c in cols])).alias("c")).select("c.*")
    return _union([counts(clean_gen, "gen", ["stateShort", "fuelShort"]),
                   counts(clean_prices, "price", ["stateShort", "sectorShort"]),
                   counts(clean_fuel, "fuel", ["stateShort", "fuelShort"])])


def unmapped_values(star) -> DataFrame:
    """Which source values failed a dimension lookup, and on how many rows."""
    gen = gen_exclusions(star.gen.select("state_description", "fueltypeid", "sector_description",
                                         "fuel_type_description"))
    gen = lookup(gen, F.col("state_description"), star.state_by_name, "state_id")
    gen = lookup(gen, F.col("fueltypeid"), star.fuel_by_code, "fuel_id")
    gen = lookup(gen, F.col("sector_description"), star.gen_sector_by_name, "sector_id")
    price = star.price.select("stateid", "sector_name")
    price = lookup(price, F.col("stateid"), star.state_by_code, "state_id")
    price = lookup(price, F.col("sector_name"), star.price_sector_by_name, "sector_id")
    gas = star.gas.select(gas_state_code().alias("area_code"), "product_name")
    gas = lookup(gas, F.col("area_code"), star.state_by_code, "state_id")
    gas = lookup(gas, gas_fuel_code(), star.fuel_by_code, "fuel_id")

    def misses(df, checks):
        any_miss = reduce(lambda a, b: a | b, [F.col(i).isNull() for _, _, i in checks])
        pairs = F.array(*[F.when(F.col(i).isNull(), F.struct(F.lit(name).alias("lookup"),
                                                             F.col(src).cast("string").alias("source_value")))
                          for name, src, i in checks])
        return (df.where(any_miss).select(F.explode(pairs).alias("m"))
                .where(F.col("m").isNotNull()).select("m.*"))
    found = _union([
        misses(gen, [("gen_state", "state_description", "state_id"), ("gen_fuel", "fueltypeid", "fuel_id"),
                     ("gen_sector", "sector_description", "sector_id")]),
        misses(price, [("price_state", "stateid", "state_id"), ("price_sector", "sector_name", "sector_id")]),
        misses(gas, [("gas_state", "area_code", "state_id"), ("gas_fuel", "product_name", "fuel_id")]),
    ])
    return found.groupBy("lookup", "source_value").agg(F.count(F.lit(1)).alias("rows"))


def duplicate_gen_rows(fact_gen: DataFrame) -> DataFrame:
    """Generation rows repeated on (date, area, fuel, amount), sector ignored."""
    keys = ["date_id", "state_id", "fuel_id", "generation"]
    return (fact_gen.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
            .select(*keys, (F.col("n") - 1).cast("long").alias("extra_rows")))


def _unique_checks(star):
    return [
        ("dim_date", star.dim_date, ["date_id"]),
        ("dim_state", star.dim_state, ["state_id"]),
        ("dim_state", star.dim_state, ["state_short"]),
        ("dim_fuel", star.dim_fuel, ["fuel_id"]),
        ("dim_fuel", star.dim_fuel, ["fuel_short"]),
        ("dim_pricesector", star.dim_pricesector, ["sector_id"]),
        ("dim_gensector", star.dim_gensector, ["sector_id"]),
        ("fact_gen", star.fact_gen, ["date_id", "state_id", "fuel_id", "sector_id"]),
        ("fact_prices", star.fact_prices, ["date_id", "state_id", "sector_id"]),
        ("fact_fuel_prices", star.fact_fuel_prices, ["date_id", "state_id", "fuel_id"]),
    ]


def with_repeats(fact: DataFrame, cols: list[str]) -> DataFrame:
    """The rows of ``fact`` whose key may occur more than once; those dropped have a key of their own.

    Rows that differ in the last of the whole numbers ``cols`` alone share one
    group, in which each number sets its own bit. With as many bits as rows no key
    repeats. So there are far fewer groups than keys, and normally no row is left.
    """
    *others, last = cols
    number = F.col(last).cast("long")
    block, bit = F.floor(number / 64).alias("_wl_block"), F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(number, F.lit(64)).cast("int"))
    groups = (fact.groupBy(*others, block).agg(F.bit_count(F.bit_or(bit)).alias("keys"), F.count(F.lit(1)).alias("n"))
              .where(F.col("keys") < F.col("n")).select(*others).distinct())
    return fact.join(with_size_check(stage(groups, "repeats")), others, "left_semi")


def unique_keys(star) -> DataFrame:
    """Every repeated primary key, unique code or fact grain (groups with a NULL key skipped)."""
    parts = []
    for table, df, cols in _unique_checks(star):
        filled = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
        rows = df.where(filled).select(*cols)
        if len(cols) > 1:
            rows = with_repeats(rows, cols)
        dup = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences")).where("occurrences > 1")
        parts.append(dup.select(F.lit(table).alias("table_name"), F.lit(",".join(cols)).alias("key_columns"),
                                F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])
                                .alias("key_value"),
                                F.col("occurrences").cast("long")))
    return _union(parts)


def foreign_keys(star) -> DataFrame:
    """Fact ids that point to no member of their dimension, with their row counts."""
    refs = [
        ("fact_gen", star.fact_gen, {"date_id": "dim_date", "state_id": "dim_state", "sector_id": "dim_gensector", "fuel_id": "dim_fuel"}),
        ("fact_prices", star.fact_prices, {"date_id": "dim_date", "state_id": "dim_state", "sector_id": "dim_pricesector"}),
        ("fact_fuel_prices", star.fact_fuel_prices, {"date_id": "dim_date", "state_id": "dim_state", "fuel_id": "dim_fuel"}),
    ]
    parts = []
    for table, fact, cols in refs:
        # One pass over the fact looks all ids up; only rows with an unknown one are taken apart and counted.
        rows = fact.select(*cols)
        for c, dim in cols.items():
            members = getattr(star, dim).select(c).distinct().withColumn(f"_wl_{c}", F.lit(True))
            rows = dim_join(rows, members, c, star.is_small(dim), "left")
        unknown = {c: F.col(c).isNotNull() & F.col(f"_wl_{c}").isNull() for c in cols}
        pairs = F.array(*[F.when(u, F.struct(F.lit(c).alias("column_name"), F.col(c).cast("int").alias("value")))
                          for c, u in unknown.items()])
        parts.append(rows.where(reduce(lambda a, b: a | b, unknown.values()))
                     .select(F.explode(pairs).alias("p")).where(F.col("p").isNotNull()).select("p.*")
                     .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(table).alias("table_name"), "column_name", "value", "rows"))
    return _union(parts)


NOT_NULL_COLUMNS = {
    "dim_date": ["date_id", "year", "month", "month_name", "quarter"],
    "dim_state": ["state_id", "state_short", "state_long"],
    "dim_pricesector": ["sector_id", "sector_name"],
    "dim_gensector": ["sector_id", "sector_name"],
    "dim_fuel": ["fuel_id", "fuel_short"],
    "fact_gen": ["date_id", "state_id", "sector_id", "fuel_id"],
    "fact_prices": ["date_id", "state_id", "sector_id"],
    "fact_fuel_prices": ["date_id", "state_id", "fuel_id"],
}


def not_null(star) -> DataFrame:
    """NULL counts of every column declared NOT NULL, listing only columns with NULLs.

    Surrogate ids are numbered 1..n and so are never NULL; they are not scanned.
    """
    parts = []
    for table, cols in NOT_NULL_COLUMNS.items():
        df = getattr(star, table)
        row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        parts.append(row.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(c).cast("long").alias("null_rows")) for c in cols])).alias("x")).select("x.*"))
    return _union(parts).where(F.col("null_rows") > 0)


def domain_problems(table: str, df: DataFrame, period_col: str = "period") -> DataFrame:
    """(column_name, reason, text) for every raw value that breaks a domain."""
    # Per column: whether its text breaks the domain (false or NULL if not), and how. A text has no more letters than bytes.
    checks = [(c, (F.octet_length(c) > limit) & (F.length(c) > limit), F.lit("too_long"))
              for c, limit in LENGTH_LIMITS.get(table, {}).items()]
    checks.append((period_col, ~valid_period(period_col), F.lit("bad_period")))
    if table in MEASURE_DOMAINS:
        m, dtype = MEASURE_DOMAINS[table]
        checks.append((m, measure_problem(m, dtype).isNotNull(), measure_problem(m, dtype)))
    found = F.array(*[F.when(broken, F.struct(F.lit(c).alias("column_name"), reason.alias("reason"), F.col(c).alias("text")))
                      for c, broken, reason in checks])
    # Nearly all rows are sound, and only the others are taken apart.
    return (df.where(reduce(lambda a, b: a | b, [broken for _, broken, _ in checks]))
            .select(F.explode(found).alias("p")).where(F.col("p").isNotNull()).select("p.*"))


def domains(gen: DataFrame, price: DataFrame, gas: DataFrame) -> DataFrame:
    """Raw values that break the star's text lengths, month format or decimal domains."""
    parts = [domain_problems(t, df).withColumn("table_name", F.lit(t))
             for t, df in (("gen_feed", gen), ("price_feed", price), ("gas_feed", gas))]
    return (_union(parts).groupBy("table_name", "column_name", "reason")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("text").alias("example")))


def quarantine_reason(feed: str, rows: DataFrame, star) -> DataFrame:
    """Adds ``reason``: the first check a delivered update row fails, NULL if none."""
    if feed == "generation":
        keys = ["period", "state_description", "sector_description", "fueltypeid"]
        limits, (m, dtype) = LENGTH_LIMITS["gen_feed"], MEASURE_DOMAINS["gen_feed"]
        lookups = [("unknown_area", "state_description", star.state_by_name),
                   ("unknown_sector", "sector_description", star.gen_sector_by_name),
                   ("unknown_fuel", "fueltypeid", star.fuel_by_code)]
    else:
        keys = ["period", "stateid", "sector_name"]
        limits, (m, dtype) = LENGTH_LIMITS["price_feed"], MEASURE_DOMAINS["price_feed"]
        lookups = [("unknown_area", "stateid", star.state_by_code),
                   ("unknown_sector", "sector_name", star.price_sector_by_name)]
    for i, (_, src, kmap) in enumerate(lookups):
        rows = lookup(rows, F.col(src), kmap, f"_wl_hit{i}")
    too_long = reduce(lambda a, b: a | b, [F.coalesce(F.length(c) > n, F.lit(False)) for c, n in limits.items()])
    reason = (F.when(reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys]), F.lit("null_key"))
              .when(~valid_period("period"), F.lit("bad_period"))
              .when(too_long, F.lit("too_long"))
              .when(measure_problem(m, dtype).isNotNull(), F.lit("bad_measure")))
    for i, (name, _, _) in enumerate(lookups):
        reason = reason.when(F.col(f"_wl_hit{i}").isNull(), F.lit(name))
    return rows.withColumn("reason", reason).drop(*[f"_wl_hit{i}" for i in range(len(lookups))])


def quarantine_updates(gen_updates: DataFrame, price_updates: DataFrame, star) -> DataFrame:
    """Every delivered update row that cannot be merged, with the first reason it fails."""
    g = quarantine_reason("generation", gen_updates, star).where(F.col("reason").isNotNull())
    p = quarantine_reason("price", price_updates, star).where(F.col("reason").isNotNull())
    return (g.select(F.lit("generation").alias("feed"), "batch_id", "delivered_at", "period",
                     F.col("state_description").alias("area"), "reason")
            .unionByName(p.select(F.lit("price").alias("feed"), "batch_id", "delivered_at", "period",
                                  F.col("stateid").alias("area"), "reason")))


def rollup_consistency(gen: DataFrame) -> DataFrame:
    """All-fuels roll-up against the sum of the single fuels per area, sector and month."""
    from wattline.functions import typed_measure
    g = typed_measure("generation", GENERATION_TYPE)
    is_all = F.col("fueltypeid").eqNullSafe("ALL")
    sums = (gen.groupBy("location", "sectorid", "period")
            .agg(F.sum(F.when(is_all, g)).alias("all_fuels"),
                 F.sum(F.when(~is_all, g)).alias("sum_fuels"),
                 F.max(is_all).alias("_has_all")))
    return (sums.where(F.col("_has_all"))
            .select("location", "sectorid", "period",
                    F.col("all_fuels").cast("decimal(22,2)").alias("all_fuels"),
                    F.col("sum_fuels").cast("decimal(22,2)").alias("sum_fuels"),
                    (F.col("all_fuels") - F.col("sum_fuels")).cast("decimal(23,2)").alias("diff")))


def feed_area_codes(star, name_to_code: DataFrame, small: bool = True):
    """(feed, area, period, measure text) rows of all three feeds, area as a code."""
    xw = name_to_code.select(F.col("state_long").alias("_wl_name"), F.col("state_short").alias("_wl_code"))
    gen = star.gen.join(F.broadcast(xw) if small else xw, F.col("state_description") == F.col("_wl_name"), "left")
    return _union([
        gen.select(F.lit("generation").alias("feed"), F.coalesce("_wl_code", "location").alias("area"),
                   "period", F.col("generation").alias("measure")),
        star.price.select(F.lit("price").alias("feed"), F.col("stateid").alias("area"), "period",
                          F.col("price").alias("measure")),
        star.gas.select(F.lit("gas").alias("feed"), gas_state_code().alias("area"), "period",
                        F.col("value").alias("measure")),
    ])


def feed_coverage(star, name_to_code: DataFrame, small: bool = True) -> DataFrame:
    """Per area code: distinct months reported in each of the three feeds."""
    rows = feed_area_codes(star, name_to_code, small).select("feed", "area", "period").distinct()
    counts = rows.groupBy("area").agg(
        *[F.count_if((F.col("feed") == f) & F.col("period").isNotNull()).cast("long").alias(f"{n}_months")
          for f, n in (("price", "price"), ("generation", "gen"), ("gas", "gas"))])
    return counts.select("area", "price_months", "gen_months", "gas_months")


# Reference SQL (DuckDB, over the raw feed views) stating what the checks return.

def _reference_sql():
    from wattline.operators import sql_text as S
    from wattline.operators.facts import CLEAN_FUEL_PRICES_SQL, CLEAN_GEN_SQL, CLEAN_PRICES_SQL
    from wattline.operators.rules import EXCLUDED_GEN_AREAS, EXCLUDED_GEN_FUELS
    missing = S.star_sql("""
SELECT 'gen_state_id' AS check_name, count_if(state_id IS NULL) AS null_rows FROM fact_gen
UNION ALL SELECT 'gen_fuel_id', count_if(fuel_id IS NULL) FROM fact_gen
UNION ALL SELECT 'gen_sector_id', count_if(sector_id IS NULL) FROM fact_gen
UNION ALL SELECT 'price_state_id', count_if(state_id IS NULL) FROM fact_prices
UNION ALL SELECT 'price_sector_id', count_if(sector_id IS NULL) FROM fact_prices
UNION ALL SELECT 'gas_state_id', count_if(state_id IS NULL) FROM fact_fuel_prices
UNION ALL SELECT 'gas_fuel_id', count_if(fuel_id IS NULL) FROM fact_fuel_prices
""").strip()
    missing = f"SELECT check_name, null_rows, null_rows > 0 AS failed FROM ({missing})"
    counts = f"""
SELECT 'gen_stateShort' AS check_name, count_if(stateShort IS NULL) AS unmapped FROM ({CLEAN_GEN_SQL})
UNION ALL SELECT 'gen_fuelShort', count_if(fuelShort IS NULL) FROM ({CLEAN_GEN_SQL})
UNION ALL SELECT 'price_stateShort', count_if(stateShort IS NULL) FROM ({CLEAN_PRICES_SQL})
UNION ALL SELECT 'price_sectorShort', count_if(sectorShort IS NULL) FROM ({CLEAN_PRICES_SQL})
UNION ALL SELECT 'fuel_stateShort', count_if(stateShort IS NULL) FROM ({CLEAN_FUEL_PRICES_SQL})
UNION ALL SELECT 'fuel_fuelShort', count_if(fuelShort IS NULL) FROM ({CLEAN_FUEL_PRICES_SQL})
"""
    duplicates = S.star_sql("""
SELECT date_id, state_id, fuel_id, generation, count(*) - 1 AS extra_rows
FROM fact_gen GROUP BY date_id, state_id, fuel_id, generation HAVING count(*) > 1
""")
    checks = [("dim_date", ["date_id"]), ("dim_state", ["state_id"]), ("dim_state", ["state_short"]),
              ("dim_fuel", ["fuel_id"]), ("dim_fuel", ["fuel_short"]), ("dim_pricesector", ["sector_id"]),
              ("dim_gensector", ["sector_id"]), ("fact_gen", ["date_id", "state_id", "fuel_id", "sector_id"]),
              ("fact_prices", ["date_id", "state_id", "sector_id"]),
              ("fact_fuel_prices", ["date_id", "state_id", "fuel_id"])]
    parts = []
    for table, cols in checks:
        filled = " AND ".join(f"{c} IS NOT NULL" for c in cols)
        value = " || '|' || ".join(f"CAST({c} AS VARCHAR)" for c in cols)
        parts.append(f"SELECT '{table}' AS table_name, '{','.join(cols)}' AS key_columns, {value} AS key_value, "
                     f"count(*) AS occurrences FROM {table} WHERE {filled} GROUP BY {', '.join(cols)} "
                     f"HAVING count(*) > 1")
    unique = S.star_sql("\nUNION ALL\n".join(parts))
    refs = [("fact_gen", "date_id", "dim_date"), ("fact_gen", "state_id", "dim_state"),
            ("fact_gen", "sector_id", "dim_gensector"), ("fact_gen", "fuel_id", "dim_fuel"),
            ("fact_prices", "date_id", "dim_date"), ("fact_prices", "state_id", "dim_state"),
            ("fact_prices", "sector_id", "dim_pricesector"), ("fact_fuel_prices", "date_id", "dim_date"),
            ("fact_fuel_prices", "state_id", "dim_state"), ("fact_fuel_prices", "fuel_id", "dim_fuel")]
    fk = S.star_sql("\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, f.{c} AS value, count(*) AS rows FROM {t} f "
        f"WHERE f.{c} IS NOT NULL AND f.{c} NOT IN (SELECT {c} FROM {d} WHERE {c} IS NOT NULL) GROUP BY f.{c}"
        for t, c, d in refs))
    nn_parts = []
    for table, cols in NOT_NULL_COLUMNS.items():
        for c in cols:
            nn_parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, count_if({c} IS NULL) AS "
                            f"null_rows FROM {table}")
    not_null = S.star_sql("SELECT * FROM (" + "\nUNION ALL\n".join(nn_parts) + ") WHERE null_rows > 0")
    unmapped = S.star_sql(f""",
g AS (
  SELECT x.state_description, x.fueltypeid, x.sector_description, s.id AS state_id, f.id AS fuel_id, c.id AS sector_id
  FROM gen_feed x
  LEFT JOIN state_by_name s ON x.state_description = s.k
  LEFT JOIN fuel_by_code f ON x.fueltypeid = f.k
  LEFT JOIN gsec_by_name c ON x.sector_description = c.k
  WHERE {S.not_listed('x.state_description', EXCLUDED_GEN_AREAS)}
    AND {S.not_listed('x.fuel_type_description', EXCLUDED_GEN_FUELS)}
),
p AS (
  SELECT x.stateid, x.sector_name, s.id AS state_id, c.id AS sector_id FROM price_feed x
  LEFT JOIN state_by_code s ON x.stateid = s.k LEFT JOIN psec_by_name c ON x.sector_name = c.k
),
a AS (
  SELECT substr(x.duoarea, 2) AS area_code, x.product_name, s.id AS state_id, f.id AS fuel_id FROM gas_feed x
  LEFT JOIN state_by_code s ON substr(x.duoarea, 2) = s.k
  LEFT JOIN fuel_by_code f ON (CASE WHEN x.product_name = 'Natural Gas' THEN 'NG' END) = f.k
),
m AS (
  SELECT 'gen_state' AS lookup, state_description AS source_value FROM g WHERE state_id IS NULL
  UNION ALL SELECT 'gen_fuel', fueltypeid FROM g WHERE fuel_id IS NULL
  UNION ALL SELECT 'gen_sector', sector_description FROM g WHERE sector_id IS NULL
  UNION ALL SELECT 'price_state', stateid FROM p WHERE state_id IS NULL
  UNION ALL SELECT 'price_sector', sector_name FROM p WHERE sector_id IS NULL
  UNION ALL SELECT 'gas_state', area_code FROM a WHERE state_id IS NULL
  UNION ALL SELECT 'gas_fuel', product_name FROM a WHERE fuel_id IS NULL
)
SELECT lookup, source_value, count(*) AS rows FROM m GROUP BY lookup, source_value
""")
    rollup = f"""
SELECT location, sectorid, period,
       sum(CASE WHEN fueltypeid = 'ALL' THEN g END)::DECIMAL(22,2) AS all_fuels,
       sum(CASE WHEN fueltypeid IS DISTINCT FROM 'ALL' THEN g END)::DECIMAL(22,2) AS sum_fuels,
       (sum(CASE WHEN fueltypeid = 'ALL' THEN g END) - sum(CASE WHEN fueltypeid IS DISTINCT FROM 'ALL' THEN g END))::DECIMAL(23,2)
         AS diff
FROM (SELECT location, sectorid, period, fueltypeid, {S.typed('generation', 12, 2)} AS g FROM gen_feed)
GROUP BY location, sectorid, period
HAVING count_if(fueltypeid = 'ALL') > 0
"""
    coverage = """
WITH x AS (SELECT state_description AS k, min(stateid) AS code FROM price_feed
           WHERE state_description IS NOT NULL GROUP BY state_description),
r AS (
  SELECT 'price' AS feed, stateid AS area, period FROM price_feed
  UNION ALL SELECT 'generation', coalesce(x.code, g.location), g.period FROM gen_feed g
            LEFT JOIN x ON g.state_description = x.k
  UNION ALL SELECT 'gas', substr(duoarea, 2), period FROM gas_feed
)
SELECT area,
       count(DISTINCT CASE WHEN feed = 'price' THEN period END) AS price_months,
       count(DISTINCT CASE WHEN feed = 'generation' THEN period END) AS gen_months,
       count(DISTINCT CASE WHEN feed = 'gas' THEN period END) AS gas_months
FROM r GROUP BY area
"""
    return missing, counts, duplicates, unique, fk, not_null, unmapped, rollup, coverage


(MISSING_IDS_SQL, UNMAPPED_COUNTS_SQL, DUPLICATE_GEN_ROWS_SQL, UNIQUE_KEYS_SQL, FOREIGN_KEYS_SQL,
 NOT_NULL_SQL, UNMAPPED_VALUES_SQL, ROLLUP_CONSISTENCY_SQL, FEED_COVERAGE_SQL) = _reference_sql()
