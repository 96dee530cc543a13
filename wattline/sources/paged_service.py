"""A Spark data source for the paged monthly-feed web service.

``spark.read.format("paged_feed").options(...).load()`` reads one feed
(generation, price or gas) for chosen years, and for generation chosen areas
and producer sectors. Each slice (one area and year, or one year) is read
by one executor task that pages through it: requests of ``page_length``
rows at increasing offsets until the declared total has arrived. Slices are
packed into at most ``max_concurrency`` partitions so the service is not
flooded.

Each page request is retried on HTTP 500, 502, 503 and 504 and on
connection errors, up to three attempts with waits of 1, 2 and 4 seconds
(scaled by ``retry_wait``); 403, 429 and other statuses fail at once. The
offset advances by the rows received, and a slice whose pages run out
before the declared total fails the read. Rows are passed on page by page, so a
task holds one page at a time; Spark discards the output of a task that fails.

A landing run that stopped goes on where it was: the option ``slices`` takes
names with an offset, such as ``CA:2020@10000``, and only later rows are fetched.

The service is at ``base_url``; its API key is read on the executor from the
environment variable named by ``api_key_env`` and never appears in options
or errors.
"""

from __future__ import annotations

import json
import os
import time
import urllib.error
import urllib.parse
import urllib.request

from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from wattline.sources.feeds import GAS_COLUMNS, GEN_COLUMNS, PRICE_COLUMNS

# Service routes, measures and record keys of the three feeds (key: feed column it fills).
FEEDS = {
    "generation": {
        "route": "electricity/electric-power-operational-data",
        "measure": "generation",
        "columns": GEN_COLUMNS,
        "keys": {"period": "period", "location": "location", "stateDescription": "state_description",
                 "sectorid": "sectorid", "sectorDescription": "sector_description",
                 "fueltypeid": "fueltypeid", "fuelTypeDescription": "fuel_type_description",
                 "generation": "generation", "generation-units": "generation_units"},
    },
    "price": {
        "route": "electricity/retail-sales",
        "measure": "price",
        "columns": PRICE_COLUMNS,
        "keys": {"period": "period", "stateid": "stateid", "stateDescription": "state_description",
                 "sectorid": "sectorid", "sectorName": "sector_name", "price": "price",
                 "price-units": "price_units"},
    },
    "gas": {
        "route": "natural-gas/pri/sum",
        "measure": "value",
        "columns": GAS_COLUMNS,
        "keys": {"period": "period", "duoarea": "duoarea", "area-name": "area_name", "product": "product",
                 "product-name": "product_name", "process": "process", "process-name": "process_name",
                 "series": "series", "value": "value", "units": "units"},
        "facets": {"process": ["PEU"]},
    },
}

RETRYABLE = (500, 502, 503, 504)
# The largest page the service returns.
DEFAULT_PAGE_LENGTH = 5000
MAX_ATTEMPTS = 3


class ServiceError(RuntimeError):
    pass


class Slice(InputPartition):
    def __init__(self, slices):
        self.slices = slices  # list of (slice name, area or None, year, first offset)


def _to_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


class HttpTransport:
    """GET requests to the live service."""

    def __init__(self, base_url: str, route: str, api_key_env: str, timeout: float):
        self.base_url = base_url.rstrip("/")
        self.route = route
        self.api_key_env = api_key_env
        self.timeout = timeout

    def get(self, slice_name: str, offset: int, length: int, params: dict):
        query = dict(params)
        query.update({"offset": offset, "length": length, "api_key": os.environ.get(self.api_key_env, "")})
        url = f"{self.base_url}/{self.route}/data/?" + urllib.parse.urlencode(query, doseq=True)
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as e:
            return e.code, None


def fetch_page(transport, slice_name, offset, length, params, wait: float):
    """One page with retries; returns the parsed envelope."""
    last = None
    for attempt in range(1, MAX_ATTEMPTS + 1):
        try:
            status, body = transport.get(slice_name, offset, length, params)
        except (urllib.error.URLError, OSError, TimeoutError) as e:
            status, body, last = None, None, e
        if status == 200:
            return json.loads(body, parse_float=str, parse_int=str)
        if status is not None and status not in RETRYABLE:
            raise ServiceError(f"slice {slice_name} offset {offset}: HTTP {status}")
        last = status if status is not None else last
        if attempt < MAX_ATTEMPTS and wait > 0:
            time.sleep(wait * 2 ** (attempt - 1))
    raise ServiceError(f"slice {slice_name} offset {offset}: gave up after {MAX_ATTEMPTS} attempts ({last})")


class PagedFeedReader(DataSourceReader):
    def __init__(self, options: dict, schema: T.StructType):
        self.options = options
        self.schema = schema
        self.feed = options.get("feed", "generation")
        self.spec = FEEDS[self.feed]

    def _slices(self):
        named = [x.strip() for x in self.options.get("slices", "").split(",") if x.strip()]
        if named:
            # Explicit slice names: AREA:YEAR for generation, YEAR otherwise, with @OFFSET to go on from there.
            out = []
            for n in named:
                n, _, offset = n.partition("@")
                area, _, year = n.rpartition(":")
                out.append((n, area or None, int(year), int(offset or 0)))
            return out
        years = [int(y) for y in self.options.get("years", "").split(",") if y.strip()]
        if not years:
            start, end = int(self.options.get("start_year", 2020)), int(self.options.get("end_year", 2024))
            years = list(range(start, end + 1))
        if self.feed == "generation":
            areas = [a.strip() for a in self.options.get("areas", "").split(",") if a.strip()]
            if not areas:
                raise ValueError("the generation feed is read by area: name them in the option areas")
            return [(f"{a}:{y}", a, y, 0) for a in areas for y in years]
        return [(str(y), None, y, 0) for y in years]

    def partitions(self):
        slices = self._slices()
        n = max(1, min(int(self.options.get("max_concurrency", 8)), len(slices)))
        return [Slice(slices[i::n]) for i in range(n)]

    def _transport(self):
        return HttpTransport(self.options["base_url"], self.spec["route"],
                             self.options.get("api_key_env", "FEED_API_KEY"),
                             float(self.options.get("timeout", 60)))

    def _params(self, area, year):
        params = {"frequency": "monthly", "data[0]": self.spec["measure"],
                  "start": f"{year}-01", "end": f"{year}-12",
                  "sort[0][column]": "period", "sort[0][direction]": "desc"}
        for facet, values in self.spec.get("facets", {}).items():
            params[f"facets[{facet}][]"] = values
        if area is not None:
            params["facets[location][]"] = [area]
            sectors = [s.strip() for s in self.options.get("sectors", "").split(",") if s.strip()]
            if sectors:
                params["facets[sectorid][]"] = sectors
        return params

    def read(self, partition: Slice):
        transport = self._transport()
        length = int(self.options.get("page_length", 5000))
        wait = float(self.options.get("retry_wait", 1.0))
        pause = float(self.options.get("pause", 0.0))
        for name, area, year, offset in partition.slices:
            yield from self._read_slice(transport, name, area, year, offset, length, wait, pause)

    def _read_slice(self, transport, name, area, year, offset, length, wait, pause):
        """The rows of one slice from ``offset`` on; a ServiceError follows if it cannot be read completely."""
        keys, order = self.spec["keys"], self.spec["columns"]
        while True:
            env = fetch_page(transport, name, offset, length, self._params(area, year), wait)
            response = env.get("response") or {}
            total = int(response.get("total", 0) or 0)
            data = response.get("data") or []
            for rec in data:
                by_col = {col: _to_text(rec.get(key)) for key, col in keys.items()}
                yield tuple(by_col.get(c) for c in order)
            offset += len(data)
            if offset >= total or not data:
                break
            if pause:
                time.sleep(pause)
        if offset != total:
            raise ServiceError(f"slice {name} ended at {offset} of {total} rows")


class PagedFeedSource(DataSource):
    """``format("paged_feed")``: options feed, years or start_year/end_year, areas,
    sectors (or explicit slices), page_length, max_concurrency,
    base_url, api_key_env, timeout, retry_wait and pause."""

    @classmethod
    def name(cls):
        return "paged_feed"

    def schema(self):
        cols = FEEDS[self.options.get("feed", "generation")]["columns"]
        return T.StructType([T.StructField(c, T.StringType()) for c in cols])

    def reader(self, schema):
        return PagedFeedReader(dict(self.options), schema)


_SHIPPED = set()


def ship_package(spark) -> None:
    """Make this package importable by the Python workers of every executor."""
    import tempfile
    import zipfile
    key = spark.sparkContext.applicationId
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    archive = os.path.join(tempfile.mkdtemp(prefix="wattline-pkg-"), "wattline.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(key)


def register(spark) -> None:
    ship_package(spark)
    spark.dataSource.register(PagedFeedSource)


def read_feed(spark, feed: str, **options) -> DataFrame:
    """Read one feed from the paged service (see the module notes for options)."""
    register(spark)
    opts = {k: (",".join(str(x) for x in v) if isinstance(v, (list, tuple)) else str(v))
            for k, v in options.items()}
    return spark.read.format("paged_feed").option("feed", feed).options(**opts).load()
