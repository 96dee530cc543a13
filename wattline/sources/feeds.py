"""Raw feed tables: their schemas and how to read them.

Every feed column is text exactly as the service returned it. Reading with
an explicit schema keeps Spark from sampling the files, and selecting by name
lets the Parquet scan prune every column a job does not use.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

GEN_COLUMNS = ["period", "location", "state_description", "sectorid", "sector_description",
               "fueltypeid", "fuel_type_description", "generation", "generation_units"]
PRICE_COLUMNS = ["period", "stateid", "state_description", "sectorid", "sector_name",
                 "price", "price_units"]
GAS_COLUMNS = ["period", "duoarea", "area_name", "product", "product_name", "process",
               "process_name", "series", "value", "units"]
DELIVERY_COLUMNS = ["batch_id", "delivered_at"]


def _text_schema(names) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


def _delivery_schema(names) -> T.StructType:
    return T.StructType(list(_text_schema(names).fields) + [
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("delivered_at", T.TimestampNTZType(), True),
    ])


FEED_PAGES_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType(), True),
    T.StructField("feed", T.StringType(), True),
    T.StructField("slice", T.StringType(), True),
    T.StructField("page_offset", T.IntegerType(), True),
    T.StructField("page_length", T.IntegerType(), True),
    T.StructField("attempt", T.IntegerType(), True),
    T.StructField("http_status", T.IntegerType(), True),
    T.StructField("fetched_at", T.TimestampNTZType(), True),
    T.StructField("body", T.StringType(), True),
])

SCHEMAS = {
    "gen_feed": _text_schema(GEN_COLUMNS),
    "price_feed": _text_schema(PRICE_COLUMNS),
    "gas_feed": _text_schema(GAS_COLUMNS),
    "gen_updates": _delivery_schema(GEN_COLUMNS),
    "price_updates": _delivery_schema(PRICE_COLUMNS),
    "feed_pages": FEED_PAGES_SCHEMA,
    "price_pages": FEED_PAGES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet") if "://" not in folder else f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table stored as ``<folder>/<name>.parquet``."""
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(folder, name))


class RawFeeds:
    """The raw tables of one data set, read lazily on first use."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _read(self, name):
        return read_table(self.spark, self.folder, name)

    @property
    def gen(self) -> DataFrame:
        return self._read("gen_feed")

    @property
    def price(self) -> DataFrame:
        return self._read("price_feed")

    @property
    def gas(self) -> DataFrame:
        return self._read("gas_feed")

    @property
    def gen_updates(self) -> DataFrame:
        return self._read("gen_updates")

    @property
    def price_updates(self) -> DataFrame:
        return self._read("price_updates")

    @property
    def pages(self) -> DataFrame:
        return self._read("feed_pages")

    @property
    def price_pages(self) -> DataFrame:
        return self._read("price_pages")
