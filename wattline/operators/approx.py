"""Approximate statistics for very large feeds.

Quantiles use Spark's ``percentile_approx`` (a mergeable Greenwald-Khanna
sketch per group, combined map-side), so a group of any size costs a sketch
of bounded size rather than a sort of all its values. Distinct counts use
HyperLogLog++ (``approx_count_distinct``) over a 64-bit hash of the key.
Exact row counts are reported beside each estimate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions import measure_text
from wattline.operators.analyses import _gen_with
from wattline.operators.trends import _prices_with

# percentile_approx accuracy: the rank error is at most n / ACCURACY.
ACCURACY = 10_000
# Relative standard deviation asked of the distinct-count sketch.
DISTINCT_RSD = 0.01
DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def approx_price_median(star) -> DataFrame:
    """Approximate median price per area and customer sector, with the exact count."""
    rows = _prices_with(star, non_null=True)
    return rows.groupBy("state_short", "sector_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("price_per_kwh", 0.5, ACCURACY).cast("decimal(10,4)").alias("median_price"))


def approx_gen_quantiles(star) -> DataFrame:
    """Approximate deciles of monthly generation per fuel, with the exact count."""
    rows = _gen_with(star, state=False).where(F.col("generation").isNotNull())
    per = rows.groupBy("fuel_short").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("generation", DECILES, ACCURACY).alias("vals"))
    qs = F.array(*[F.lit(q) for q in DECILES])
    return (per.select("fuel_short", "n", F.arrays_zip(qs.alias("q"), F.col("vals").alias("value")).alias("z"))
            .select("fuel_short", "n", F.explode("z").alias("p"))
            .select("fuel_short", F.col("p.q").cast("double").alias("q"), "n",
                    F.col("p.value").cast("decimal(12,2)").alias("value")))


def approx_distinct_series(gen: DataFrame) -> DataFrame:
    """Approximate number of distinct (area, sector) series reporting each fuel."""
    rows = gen.where(measure_text("generation").isNotNull())
    return rows.groupBy("fueltypeid").agg(
        F.approx_count_distinct(F.xxhash64("location", "sectorid"), DISTINCT_RSD).cast("long").alias("series_est"),
        F.count(F.lit(1)).alias("rows"))
