"""End-to-end jobs: full refresh, dimension load, clean files and raw landing.

Each job validates before it writes and returns a small report DataFrame.
Gates compute their violation reports with Spark; only the number of
violations and a few example rows ever reach the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators import dimensions as D
from wattline.operators import facts as T
from wattline.operators import quality as Q
from wattline.operators.keys import is_small
from wattline.plans.star import DIM_TABLES, FACT_TABLES, STAR_TABLES, Star
from wattline.plans.warehouse import Warehouse, read_csv_text, write_csv, write_packed_csv
from wattline.session import stage
from wattline.sources import pages as P
from wattline.sources.feeds import GAS_COLUMNS, GEN_COLUMNS, PRICE_COLUMNS


class GateFailed(RuntimeError):
    """Data-quality gates found violations; nothing was published.

    ``gate`` and ``violations`` are those of the first gate that failed;
    ``reports`` holds all violation rows of every gate that failed.
    """

    def __init__(self, counts: dict[str, int], reports: dict[str, DataFrame]):
        self.gate, self.violations = next(iter(counts.items()))
        self.reports = reports
        super().__init__("violations found: " + ", ".join(f"{gate} {n}" for gate, n in counts.items()))


def refresh_gates(star: Star) -> dict[str, DataFrame]:
    """The gates a refresh must pass, each as a DataFrame of violations."""
    return {
        "dq_missing_ids": Q.missing_ids(star).where(F.col("failed")),
        "dq_unique_keys": Q.unique_keys(star),
        "dq_foreign_keys": Q.foreign_keys(star),
        "dq_not_null": Q.not_null(star),
    }


def run_gates(gates: dict[str, DataFrame], report_root: str | None = None) -> None:
    """Check all gates and raise ``GateFailed`` with the full reports of those that have violations."""
    counts, reports = {}, {}
    for name, report in gates.items():
        report = stage(report, name)
        if n := report.count():
            counts[name], reports[name] = n, report
            if report_root:
                report.write.mode("overwrite").parquet(f"{report_root.rstrip('/')}/{name}")
    if counts:
        raise GateFailed(counts, reports)


def full_refresh(star: Star, warehouse: Warehouse, report_root: str | None = None) -> DataFrame:
    """Build, gate and publish the eight star tables as one refresh.

    The raw text is checked first. Dimensions are built next (the facts look their ids up), all gates run
    before any write, and the refresh becomes visible only when its commit
    row is written. A failed gate raises and publishes nothing.
    """
    # Text that no fact can hold must be found before facts are typed.
    run_gates({"dq_domains": Q.domains(star.gen, star.price, star.gas)}, report_root)
    star.freeze()
    run_gates(refresh_gates(star), report_root)
    version = warehouse.write_version(star.tables(keyed=True), by_year=FACT_TABLES)
    spark = warehouse.spark
    counts = [(name, warehouse.read(name, version).count()) for name in STAR_TABLES]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def load_dims(star: Star, warehouse: Warehouse) -> DataFrame:
    """Replace the five dimension tables and report each one's size."""
    version = warehouse.write_version({name: getattr(star, name) for name in DIM_TABLES})
    counts = [(name, warehouse.read(name, version).count()) for name in DIM_TABLES]
    return warehouse.spark.createDataFrame(counts, "table_name string, members bigint")


def clean_outputs(star: Star) -> dict[str, DataFrame]:
    name_to_code = stage(D.xwalk_name_to_code(star.price), "names")
    code_to_name = stage(D.xwalk_code_to_name(star.price), "names")
    return {
        "gen_data": T.clean_gen(star.gen, name_to_code, is_small(name_to_code)),
        "price_data": T.clean_prices(star.price),
        "fuel_data": T.clean_fuel_prices(star.gas, code_to_name, is_small(code_to_name)),
    }


def clean_csv(star: Star, files: Warehouse) -> DataFrame:
    """Write the three labelled folders of gzipped CSV as one version, only if all six unmapped counts are zero.

    Readers open ``files.folder(name)`` and see the three of one run, or the earlier ones.
    """
    outputs = {k: stage(v, k) for k, v in clean_outputs(star).items()}
    counts = Q.unmapped_counts(outputs["gen_data"], outputs["price_data"], outputs["fuel_data"])
    blocked = counts.where(F.col("unmapped") > 0).count() > 0
    if not blocked:
        files.write_version(outputs, write=write_packed_csv)
    report = [(name, df.count(), not blocked) for name, df in outputs.items()]
    return files.spark.createDataFrame(report, "output_name string, rows bigint, written boolean")


def land_raw(spark: SparkSession, pages: DataFrame, out_path: str) -> DataFrame:
    """Land the records of complete slices as one headed CSV folder of text columns."""
    records = P.paged_scan(pages)
    write_csv(records.select(*GEN_COLUMNS), out_path)
    return P.landing_summary(records)


# What is landed: file name, feed in the fetch log, its record fields, the columns of its file.
LANDED = {
    "gen_data": ("generation", P.RECORD_FIELDS, GEN_COLUMNS),
    "price_data": ("price", P.PRICE_FIELDS, PRICE_COLUMNS),
    "fuel_data": ("fuel", P.GAS_FIELDS, GAS_COLUMNS),
}
MEASURES = {"fact_gen": "generation", "fact_prices": "price_per_kwh", "fact_fuel_prices": "price_per_mmbtu"}


def land_feeds(gen_pages: DataFrame, price_pages: DataFrame, files: Warehouse) -> str:
    """Land the raw records of all three feeds as headed CSV folders of text; returns their version.

    Slices that end short of their declared total are left out and listed in
    ``incomplete_slices`` beside the files. The folders replace those of the
    last landing together.
    """
    logs = gen_pages.unionByName(price_pages)
    # Bodies are long to parse, so their records are counted once for all feeds.
    summaries = stage(P.summarize_pages(logs), "page-summaries")
    landed = {name: P.paged_scan(logs.where(F.col("feed") == feed), fields, summaries.where(F.col("feed") == feed)).select(*columns)
              for name, (feed, fields, columns) in LANDED.items()}
    return files.write_version({**landed, "incomplete_slices": P.resume_points(logs, summaries)}, write=write_csv)


def refresh_from_pages(gen_pages: DataFrame, price_pages: DataFrame, files: Warehouse, warehouse: Warehouse,
                       report_root: str | None = None) -> DataFrame:
    """Land all fetched pages as files, then build, gate and publish the star from those files alone.

    Returns each star table's row count and, for facts, a control total: the
    exact sum of the measure. A failed gate raises and leaves the earlier star
    as it was; the files stay, so that the violations can be looked into.
    """
    landing = land_feeds(gen_pages, price_pages, files)
    feeds = [read_csv_text(files.spark, files.path(landing, name), columns) for name, (_, _, columns) in LANDED.items()]
    counts = full_refresh(Star(**dict(zip(("gen", "price", "gas"), feeds))), warehouse, report_root)
    star = Star.from_warehouse(warehouse)
    totals = {name: F.sum(measure).cast("decimal(38,4)") for name, measure in MEASURES.items()}
    sums = [star.tables()[name].agg(total.alias("control_total")).withColumn("table_name", F.lit(name)) for name, total in totals.items()]
    return counts.join(F.broadcast(reduce(DataFrame.unionByName, sums)), "table_name", "left")


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    return read_csv_text(spark, path, GEN_COLUMNS)
