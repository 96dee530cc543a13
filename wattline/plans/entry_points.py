"""Runnable jobs: each takes a session and the folder holding the raw tables.

These are the functions a scheduler (or ``spark-submit`` wrapper) calls. Each
reads the raw feed tables from ``folder`` and returns a lazy DataFrame; jobs
that publish or land files write under the session's shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators import analyses as A
from wattline.operators import approx as X
from wattline.operators import dimensions as D
from wattline.operators import facts as T
from wattline.operators import merge as M
from wattline.operators import models as MD
from wattline.operators import quality as Q
from wattline.operators import trends as R
from wattline.operators.keys import is_small
from wattline.plans import jobs as J
from wattline.plans import reports
from wattline.plans import warehouse as W
from wattline.plans.merged_fact import MergedFact
from wattline.plans.monthly import monthly_update
from wattline.plans.star import Star
from wattline.session import new_work_folder, stage
from wattline.sources import pages as P
from wattline.sources.feeds import RawFeeds, table_path
from wattline.streaming import deliveries as S


def _star(spark: SparkSession, folder: str) -> Star:
    return Star.from_folder(spark, folder)


# analyses ---------------------------------------------------------------

def avg_price_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return A.avg_price_by_state(_star(spark, folder))


def generation_by_fuel(spark: SparkSession, folder: str) -> DataFrame:
    return A.generation_by_fuel(_star(spark, folder))


def price_by_state_sector(spark: SparkSession, folder: str) -> DataFrame:
    return A.price_by_state_sector(_star(spark, folder))


def top_fuel_price_states(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_fuel_price_states(_star(spark, folder))


def high_price_states(spark: SparkSession, folder: str) -> DataFrame:
    return A.high_price_states(_star(spark, folder))


def state_generation_mix(spark: SparkSession, folder: str) -> DataFrame:
    return A.state_generation_mix(_star(spark, folder))


def above_national_avg(spark: SparkSession, folder: str) -> DataFrame:
    return A.above_national_avg(_star(spark, folder))


def generation_mix(spark: SparkSession, folder: str) -> DataFrame:
    return A.generation_mix(_star(spark, folder))


def peak_price_month(spark: SparkSession, folder: str) -> DataFrame:
    return A.peak_price_month(_star(spark, folder))


def gas_vs_electricity(spark: SparkSession, folder: str) -> DataFrame:
    return A.gas_vs_electricity(_star(spark, folder))


def state_price_rank(spark: SparkSession, folder: str) -> DataFrame:
    return A.state_price_rank(_star(spark, folder))


def price_yoy(spark: SparkSession, folder: str) -> DataFrame:
    return A.price_yoy(_star(spark, folder))


def running_generation(spark: SparkSession, folder: str) -> DataFrame:
    return A.running_generation(_star(spark, folder))


def dominant_fuel(spark: SparkSession, folder: str) -> DataFrame:
    return A.dominant_fuel(_star(spark, folder))


# dimensions, maps and facts ------------------------------------------------

def dim_state(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).dim_state


def dim_pricesector(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).dim_pricesector


def dim_gensector(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).dim_gensector


def dim_fuel(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).dim_fuel


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).dim_date


def dim_key_maps(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return D.key_maps(s.dim_state, s.dim_fuel, s.dim_pricesector, s.dim_gensector)


def xwalk_name_to_code(spark: SparkSession, folder: str) -> DataFrame:
    return D.xwalk_name_to_code(_star(spark, folder).price).select("state_long", "state_short")


def xwalk_code_to_name(spark: SparkSession, folder: str) -> DataFrame:
    return D.xwalk_code_to_name(_star(spark, folder).price).select("state_short", "state_long")


def fact_gen(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).fact_gen_keyed()


def fact_prices(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).fact_prices_keyed()


def fact_fuel_prices(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).fact_fuel_prices_keyed()


def fact_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The generation fact numbered in grain order (the same job as ``fact_gen``)."""
    return _star(spark, folder).fact_gen_keyed()


def clean_gen(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    xw = stage(D.xwalk_name_to_code(s.price), "names")
    return T.clean_gen(s.gen, xw, is_small(xw))


def clean_prices(spark: SparkSession, folder: str) -> DataFrame:
    return T.clean_prices(_star(spark, folder).price)


def clean_fuel_prices(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    xw = stage(D.xwalk_code_to_name(s.price), "names")
    return T.clean_fuel_prices(s.gas, xw, is_small(xw))


# data-quality checks --------------------------------------------------------

def dq_missing_ids(spark: SparkSession, folder: str) -> DataFrame:
    return Q.missing_ids(_star(spark, folder))


def dq_unmapped_counts(spark: SparkSession, folder: str) -> DataFrame:
    return Q.unmapped_counts(clean_gen(spark, folder), clean_prices(spark, folder),
                             clean_fuel_prices(spark, folder))


def dq_unmapped_values(spark: SparkSession, folder: str) -> DataFrame:
    return Q.unmapped_values(_star(spark, folder))


def dq_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return Q.duplicate_gen_rows(_star(spark, folder).fact_gen)


def dq_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    return Q.unique_keys(_star(spark, folder))


def dq_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return Q.foreign_keys(_star(spark, folder))


def dq_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return Q.not_null(_star(spark, folder))


def dq_domains(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return Q.domains(s.gen, s.price, s.gas)


def dq_rollup_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return Q.rollup_consistency(_star(spark, folder).gen)


def dq_feed_coverage(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    xw = stage(D.xwalk_name_to_code(s.price), "names")
    return Q.feed_coverage(s, xw, is_small(xw))


# the paged fetch log ---------------------------------------------------------

def src_json_envelope(spark: SparkSession, folder: str) -> DataFrame:
    return P.json_envelope(RawFeeds(spark, folder).pages)


def src_page_audit(spark: SparkSession, folder: str) -> DataFrame:
    return P.page_audit(RawFeeds(spark, folder).pages)


def src_paged_scan(spark: SparkSession, folder: str) -> DataFrame:
    return P.paged_scan(RawFeeds(spark, folder).pages)


def src_paged_scan_retry(spark: SparkSession, folder: str) -> DataFrame:
    return P.retry_outcomes(RawFeeds(spark, folder).pages)


def job_resume_landing(spark: SparkSession, folder: str) -> DataFrame:
    return P.resume_points(RawFeeds(spark, folder).pages)


# end-to-end jobs and storage ---------------------------------------------------

def job_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a refresh into a fresh warehouse folder under the shared work root."""
    root = new_work_folder(spark, "warehouse")
    return J.full_refresh(_star(spark, folder), W.Warehouse(spark, root), report_root=root + "/_gate_reports")


def _published(spark: SparkSession, folder: str) -> W.Warehouse:
    """A fresh warehouse that holds the star of the given feeds; a failed gate raises."""
    warehouse = W.Warehouse(spark, new_work_folder(spark, "warehouse"))
    J.full_refresh(_star(spark, folder), warehouse)
    return warehouse


def job_monthly_update(spark: SparkSession, folder: str) -> DataFrame:
    raw = RawFeeds(spark, folder)
    return monthly_update(_star(spark, folder), raw.gen_updates, raw.price_updates, W.Warehouse(spark, new_work_folder(spark, "warehouse")))


def job_refresh_from_pages(spark: SparkSession, folder: str) -> DataFrame:
    raw, root = RawFeeds(spark, folder), new_work_folder(spark, "fetched")
    return J.refresh_from_pages(raw.pages, raw.price_pages, W.Warehouse(spark, root + "/files"), W.Warehouse(spark, root + "/warehouse"))


def job_analysis_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.analysis_report(_published(spark, folder), W.Warehouse(spark, new_work_folder(spark, "reports")))


def job_area_year_mart(spark: SparkSession, folder: str) -> DataFrame:
    marts = W.Warehouse(spark, new_work_folder(spark, "marts"))
    marts.replace("area_year", reports.area_year_mart(Star.from_warehouse(_published(spark, folder))))
    return marts.read("area_year")


def job_load_dims(spark: SparkSession, folder: str) -> DataFrame:
    return J.load_dims(_star(spark, folder), W.Warehouse(spark, new_work_folder(spark, "dims")))


def job_clean_csv(spark: SparkSession, folder: str) -> DataFrame:
    return J.clean_csv(_star(spark, folder), W.Warehouse(spark, new_work_folder(spark, "clean")))


def job_land_raw(spark: SparkSession, folder: str) -> DataFrame:
    return J.land_raw(spark, RawFeeds(spark, folder).pages, new_work_folder(spark, "landed") + "/generation")


def io_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    price = RawFeeds(spark, folder).price
    path = new_work_folder(spark, "csv") + "/price_feed"
    W.write_csv(price, path)
    return W.read_csv_text(spark, path, price.columns)


def io_replace_table(spark: SparkSession, folder: str) -> DataFrame:
    fact = _star(spark, folder).fact_prices_keyed()
    wh = W.Warehouse(spark, new_work_folder(spark, "replace"))
    wh.replace("fact_prices", fact)
    wh.replace("fact_prices", fact)
    return wh.read("fact_prices")


def io_append_table(spark: SparkSession, folder: str) -> DataFrame:
    raw = RawFeeds(spark, folder)
    path = new_work_folder(spark, "append") + "/price_feed"
    raw.price.write.parquet(path)
    W.append_table(raw.price_updates.select(*raw.price.columns), path)
    return spark.read.parquet(path)


# A sample of ad hoc SQL over the star: yearly mean retail price per area and sector.
SAMPLE_STAR_SQL = """
SELECT s.state_short, c.sector_name, d.year, avg(f.price_per_kwh) AS avg_price, count(*) AS rows
FROM fact_prices f
JOIN dim_state s ON f.state_id = s.state_id
JOIN dim_pricesector c ON f.sector_id = c.sector_id
JOIN dim_date d ON f.date_id = d.date_id
GROUP BY s.state_short, c.sector_name, d.year
"""


def io_sql_over_star(spark: SparkSession, folder: str, query: str = SAMPLE_STAR_SQL) -> DataFrame:
    return W.sql_over_star(spark, _star(spark, folder).tables(keyed=False), query)


def io_table_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Create the eight star tables, load the dimensions, empty one table and recreate another."""
    s = _star(spark, folder)
    location = new_work_folder(spark, "lifecycle")
    prefix = "wl_" + location.rsplit("-", 1)[-1] + "_"
    names = W.create_star_tables(spark, location, prefix)
    for name in ("dim_date", "dim_state", "dim_fuel", "dim_pricesector", "dim_gensector"):
        getattr(s, name).write.insertInto(prefix + name)
    W.truncate_table(spark, prefix + "dim_date")
    W.recreate_table(spark, location, "dim_gensector", prefix)
    rows = [(n[len(prefix):], len(spark.table(n).columns), spark.table(n).count()) for n in names]
    return spark.createDataFrame(rows, "table_name string, columns int, row_count bigint")


# deliveries -----------------------------------------------------------------

def _upsert_job(spark: SparkSession, folder: str, spec, deliveries: DataFrame) -> DataFrame:
    """Store the fact, merge the deliveries into it and return it; what was not merged is in its quarantine."""
    fact = MergedFact(spark, spec, _star(spark, folder), new_work_folder(spark, f"upsert-{spec.feed}"))
    fact.prepare()
    fact.apply(deliveries, 0)
    return fact.result()


def job_upsert_generation(spark: SparkSession, folder: str) -> DataFrame:
    return _upsert_job(spark, folder, M.GEN, RawFeeds(spark, folder).gen_updates)


def job_upsert_prices(spark: SparkSession, folder: str) -> DataFrame:
    return _upsert_job(spark, folder, M.PRICE, RawFeeds(spark, folder).price_updates)


def dq_quarantine_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected delivery rows, written to a side table and read back."""
    raw = RawFeeds(spark, folder)
    rejected = Q.quarantine_updates(raw.gen_updates, raw.price_updates, _star(spark, folder))
    path = new_work_folder(spark, "quarantine") + "/updates"
    rejected.write.parquet(path)
    return spark.read.parquet(path)


def gen_value_history(spark: SparkSession, folder: str) -> DataFrame:
    return M.value_history(_star(spark, folder), RawFeeds(spark, folder).gen_updates)


def revision_report(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    accepted = M.accepted_updates(M.GEN, RawFeeds(spark, folder).gen_updates, star)
    merged = M.merge(M.GEN, star.fact_gen, M.winners(M.GEN, accepted))
    return M.revisions(M.GEN, star.fact_gen, merged, star)


# streaming ------------------------------------------------------------------

def stream_gen_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the generation deliveries into a merged fact and return the stored result."""
    job = S.run_merge_stream(spark, M.GEN, _star(spark, folder), table_path(folder, "gen_updates"),
                             new_work_folder(spark, "stream-gen"))
    return job.result()


def stream_price_month_avg(spark: SparkSession, folder: str) -> DataFrame:
    return S.run_price_month_avg(spark, _star(spark, folder), table_path(folder, "price_updates"),
                                 new_work_folder(spark, "stream-price"))


def stream_slice_progress(spark: SparkSession, folder: str) -> DataFrame:
    return S.run_slice_progress(spark, table_path(folder, "feed_pages"), new_work_folder(spark, "stream-pages"))


# further analyses -------------------------------------------------------------

def gen_yoy_by_state_fuel(spark: SparkSession, folder: str) -> DataFrame:
    return R.gen_yoy_by_state_fuel(_star(spark, folder))


def price_rolling_12m(spark: SparkSession, folder: str) -> DataFrame:
    return R.price_rolling_12m(_star(spark, folder))


def gen_share_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return R.gen_share_by_year(_star(spark, folder))


def price_sector_spread(spark: SparkSession, folder: str) -> DataFrame:
    return R.price_sector_spread(_star(spark, folder))


def gen_month_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return R.gen_month_gaps(RawFeeds(spark, folder).gen)


def feed_freshness(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    xw = stage(D.xwalk_name_to_code(s.price), "names")
    return R.feed_freshness(Q.feed_area_codes(s, xw, is_small(xw)))


def gen_seasonal_profile(spark: SparkSession, folder: str) -> DataFrame:
    return R.gen_seasonal_profile(_star(spark, folder))


def price_anomaly_months(spark: SparkSession, folder: str) -> DataFrame:
    return R.price_anomaly_months(_star(spark, folder))


def gas_electric_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return R.gas_electric_correlation(_star(spark, folder))


def price_trend_slope(spark: SparkSession, folder: str) -> DataFrame:
    return R.price_trend_slope(_star(spark, folder))


def gen_cube_state_sector_fuel(spark: SparkSession, folder: str) -> DataFrame:
    return R.gen_cube_state_sector_fuel(_star(spark, folder))


def renewable_share_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Share of renewable fuels (by description) in each area's yearly generation."""
    s = _star(spark, folder)
    return R.renewable_share_rank(s, R.renewable_fuels(s))


def lead_fuel_spells(spark: SparkSession, folder: str) -> DataFrame:
    return R.lead_fuel_spells(_star(spark, folder))


def gas_switching_response(spark: SparkSession, folder: str) -> DataFrame:
    return R.gas_switching_response(_star(spark, folder))


def approx_price_median(spark: SparkSession, folder: str) -> DataFrame:
    return X.approx_price_median(_star(spark, folder))


def approx_gen_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return X.approx_gen_quantiles(_star(spark, folder))


def approx_distinct_series(spark: SparkSession, folder: str) -> DataFrame:
    return X.approx_distinct_series(RawFeeds(spark, folder).gen)


# models ------------------------------------------------------------------------

def kmeans_fuel_mix(spark: SparkSession, folder: str) -> DataFrame:
    return MD.kmeans_fuel_mix(_star(spark, folder))


def similar_price_areas(spark: SparkSession, folder: str) -> DataFrame:
    return MD.similar_price_areas(_star(spark, folder))


def price_forecast_next_month(spark: SparkSession, folder: str) -> DataFrame:
    return MD.price_forecast_next_month(MD.monthly_price_series(_star(spark, folder)))


def gen_withheld_imputation(spark: SparkSession, folder: str) -> DataFrame:
    return MD.gen_withheld_imputation(RawFeeds(spark, folder).gen)


def price_forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    return MD.price_forecast_backtest(MD.monthly_price_series(_star(spark, folder)))


def gen_imputation_backtest(spark: SparkSession, folder: str) -> DataFrame:
    return MD.gen_imputation_backtest(RawFeeds(spark, folder).gen)
