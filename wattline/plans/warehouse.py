"""Storing star tables: atomic refreshes, versioned replaces, appends, CSV and SQL.

Files are written by Spark's parallel writers. A refresh or a replace is made
visible by appending one commit row to a small commit log next to the data,
after every file of it has been written; readers open the newest committed
version, so they never see a half-written table or tables of two refreshes.
Facts are kept in one folder per year, and a new version may take over folders
of the one before, so that a small change rewrites only the years it touches.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattline.session import table_exists

COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("tables", T.ArrayType(T.StringType())),
    T.StructField("folders", T.MapType(T.StringType(), T.ArrayType(T.StringType()))),
])


def year_of(date_id: str) -> Column:
    return F.floor(F.col(date_id) / 100).cast("int")


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").parquet(path)


class Warehouse:
    """A folder of versioned tables with a commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._folders: dict[str, dict[str, list[str]]] = {}

    @property
    def log_path(self) -> str:
        return _join(self.root, "_commits")

    def latest_version(self, *tables: str) -> str | None:
        """The newest committed version, or the newest that holds all of ``tables``."""
        if not table_exists(self.spark, self.log_path):
            return None
        log = self.spark.read.schema(COMMIT_SCHEMA).parquet(self.log_path)
        for table in tables:
            log = log.where(F.array_contains("tables", table))
        commit = log.agg(F.max_by(F.struct("version", "folders"), F.struct("committed_at", "version"))).first()[0]
        if commit is None:
            return None
        self._folders[commit["version"]] = commit["folders"] or {}
        return commit["version"]

    def folders(self, version: str) -> dict[str, list[str]]:
        """The folders under the root that make up each table of a version."""
        if version not in self._folders:
            log = self.spark.read.schema(COMMIT_SCHEMA).parquet(self.log_path)
            self._folders[version] = log.where(F.col("version") == version).first()["folders"] or {}
        return self._folders[version]

    def path(self, version: str, table: str) -> str:
        return _join(self.root, version, table)

    def folder(self, table: str) -> str:
        """Where the newest committed version of a table is."""
        version = self.latest_version(table)
        if version is None:
            raise FileNotFoundError(f"no committed version of {table} under {self.root}")
        return self.path(version, table)

    def write_version(self, tables: dict[str, DataFrame], write: Callable[[DataFrame, str], None] = write_parquet,
                      by_year: Collection[str] = (), taken_over: dict[str, list[str]] | None = None) -> str:
        """Write the given tables into a new version folder and commit it last; other tables keep theirs.

        Tables in ``by_year`` are cut into years by their ``date_id``; they arrive sorted by month, so month
        filters also skip files by their statistics. ``taken_over`` names folders of earlier versions that
        belong to this one too, alone or beside newly written ones.
        """
        version = "v-" + dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
        folders = {name: list(own) for name, own in (taken_over or {}).items()}

        def save(name: str) -> None:
            path, df = self.path(version, name), tables[name]
            years = [r[0] for r in df.select(year_of("date_id")).distinct().collect()] if name in by_year else []
            if years:
                df.withColumn("year", year_of("date_id")).write.partitionBy("year").parquet(path)
            else:
                write(df, path)
            folders.setdefault(name, []).extend([f"{version}/{name}/year={y}" for y in sorted(years)] or [f"{version}/{name}"])

        # Small tables leave most of a cluster idle, so a few are written at a time.
        with ThreadPoolExecutor(4) as pool:
            list(pool.map(save, tables))
        commit = self.spark.createDataFrame(
            [(version, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), sorted(folders), folders)], COMMIT_SCHEMA)
        commit.coalesce(1).write.mode("append").parquet(self.log_path)
        self._folders[version] = folders
        return version

    def read(self, table: str, version: str | None = None) -> DataFrame:
        """A table of the given version, or of the newest that holds it."""
        version = version or self.latest_version(table)
        if version is None:
            raise FileNotFoundError(f"no committed version of {table} under {self.root}")
        return self.spark.read.parquet(*[_join(self.root, f) for f in self.folders(version).get(table, [f"{version}/{table}"])])

    def replace(self, table: str, df: DataFrame) -> str:
        """Replace one table's contents, keeping its columns and types; readers switch when the write is committed."""
        if self.latest_version(table) is not None:
            declared = self.read(table).dtypes
            if df.dtypes != declared:
                raise ValueError(f"{table} is stored as {declared}, not as {df.dtypes}")
        return self.write_version({table: df})


def append_table(df: DataFrame, path: str) -> None:
    """Add rows to a stored table; earlier files are left untouched."""
    df.write.mode("append").parquet(path)


# CSV with every value as text: quoting keeps commas, quotes, line breaks and
# surrounding blanks; the reader infers nothing, so tokens such as NA stay text.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write a headed CSV folder, replacing an earlier one."""
    df.write.mode("overwrite").options(**CSV_OPTIONS, compression=compression).csv(path)


def write_packed_csv(df: DataFrame, path: str) -> None:
    """Write a headed CSV folder of gzip files, which Spark and most other readers open like plain ones."""
    write_csv(df, path, "gzip")


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a headed CSV folder with every column as text."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)


def register_star_views(tables: dict[str, DataFrame]) -> None:
    """Make the star tables queryable by name from ``spark.sql``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def sql_over_star(spark: SparkSession, tables: dict[str, DataFrame], query: str, args=None) -> DataFrame:
    """Run a caller's SQL text over the registered star tables."""
    register_star_views(tables)
    return spark.sql(query, args=args)


STAR_DDL = {
    "dim_date": "date_id INT NOT NULL, year INT NOT NULL, month INT NOT NULL, month_name STRING NOT NULL, "
                "quarter INT NOT NULL",
    "dim_state": "state_id INT NOT NULL, state_short STRING NOT NULL, state_long STRING NOT NULL",
    "dim_fuel": "fuel_id INT NOT NULL, fuel_short STRING NOT NULL, fuel_long STRING",
    "dim_pricesector": "sector_id INT NOT NULL, sector_name STRING NOT NULL",
    "dim_gensector": "sector_id INT NOT NULL, sector_name STRING NOT NULL",
    "fact_gen": "gen_id BIGINT NOT NULL, date_id INT NOT NULL, state_id INT NOT NULL, sector_id INT NOT NULL, "
                "fuel_id INT NOT NULL, generation DECIMAL(12,2)",
    "fact_prices": "price_id BIGINT NOT NULL, date_id INT NOT NULL, state_id INT NOT NULL, "
                   "sector_id INT NOT NULL, price_per_kwh DECIMAL(10,4)",
    "fact_fuel_prices": "fuel_price_id BIGINT NOT NULL, date_id INT NOT NULL, state_id INT NOT NULL, "
                        "fuel_id INT NOT NULL, price_per_mmbtu DECIMAL(10,4)",
}


def create_star_tables(spark: SparkSession, location: str, prefix: str = "") -> list[str]:
    """CREATE TABLE for the eight star tables, stored as Parquet under ``location``."""
    names = []
    for name, cols in STAR_DDL.items():
        full = f"{prefix}{name}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {full} ({cols}) USING parquet "
                  f"LOCATION '{_join(location, name)}'")
        names.append(full)
    return names


def truncate_table(spark: SparkSession, name: str) -> None:
    """Remove every row and keep the definition (an overwrite with no rows,
    since tables stored at an explicit location refuse TRUNCATE)."""
    empty = spark.createDataFrame([], spark.table(name).schema)
    empty.write.insertInto(name, overwrite=True)


def recreate_table(spark: SparkSession, location: str, name: str, prefix: str = "") -> None:
    """DROP TABLE IF EXISTS, then create it again with its declared schema."""
    full = f"{prefix}{name}"
    spark.sql(f"DROP TABLE IF EXISTS {full}")
    spark.sql(f"CREATE TABLE {full} ({STAR_DDL[name]}) USING parquet LOCATION '{_join(location, name + '-recreated')}'")
