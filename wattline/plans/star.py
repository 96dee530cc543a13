"""The star schema, built from the three raw feeds or read as a refresh published it.

``Star`` builds each dimension once per instance (staged in the shared work
folder, with its size counted so joins can broadcast it safely) and derives facts lazily from
them. Facts carry their surrogate ids only when asked for, because the
analyses never read them and numbering needs a global order.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from wattline.operators import dimensions as D
from wattline.operators import facts as T
from wattline.operators.keys import KeyMap, is_small
from wattline.plans.warehouse import Warehouse
from wattline.session import stage
from wattline.sources.feeds import RawFeeds

STAR_TABLES = ["dim_date", "dim_state", "dim_fuel", "dim_pricesector", "dim_gensector",
               "fact_gen", "fact_prices", "fact_fuel_prices"]
DIM_TABLES, FACT_TABLES = STAR_TABLES[:5], STAR_TABLES[5:]


class Star:
    """Dimensions, key maps and facts of one set of raw feeds."""

    labels_of = {"dim_state": "price_labels", "dim_pricesector": "price_labels", "dim_gensector": "gen_labels",
                 "dim_fuel": "gen_labels"}

    def __init__(self, raw: RawFeeds | None = None, *, gen: DataFrame | None = None,
                 price: DataFrame | None = None, gas: DataFrame | None = None):
        self.raw = raw
        self._gen, self._price, self._gas = gen, price, gas

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Star":
        return cls(RawFeeds(spark, folder))

    @classmethod
    def from_warehouse(cls, warehouse: Warehouse, version: str | None = None) -> Star:
        """The star of one published refresh, by default the newest: analyses read its stored tables and no raw feed.

        All eight tables come from one version, also while others are published
        and after a later load of dimensions alone.
        """
        version = version or warehouse.latest_version(*STAR_TABLES)
        if version is None:
            raise FileNotFoundError(f"no star is published under {warehouse.root}")
        star = cls()
        for name in DIM_TABLES:
            setattr(star, name, warehouse.read(name, version))
        star.labels_of = {}
        star._keyed = {name: warehouse.read(name, version) for name in FACT_TABLES}
        return star

    # raw feeds -----------------------------------------------------------
    @property
    def gen(self) -> DataFrame:
        return self._gen if self._gen is not None else self.raw.gen

    @property
    def price(self) -> DataFrame:
        return self._price if self._price is not None else self.raw.price

    @property
    def gas(self) -> DataFrame:
        return self._gas if self._gas is not None else self.raw.gas

    # dimensions ----------------------------------------------------------
    @cached_property
    def price_labels(self) -> DataFrame:
        """Distinct (area name, area code, sector name) of the price feed: one scan serves both of its dimensions."""
        return stage(self.price.select("state_description", "stateid", "sector_name").distinct(), "labels")

    @cached_property
    def dim_state(self) -> DataFrame:
        return D.dim_state(self.price_labels)

    @cached_property
    def dim_pricesector(self) -> DataFrame:
        return D.dim_pricesector(self.price_labels)

    @cached_property
    def gen_labels(self) -> DataFrame:
        """Distinct (sector, fuel description, fuel code) of the generation feed: one
        scan of the largest table serves both of its dimensions."""
        return stage(self.gen.select("sector_description", "fuel_type_description", "fueltypeid").distinct(), "labels")

    @cached_property
    def dim_gensector(self) -> DataFrame:
        return D.dim_gensector(self.gen_labels)

    @cached_property
    def dim_fuel(self) -> DataFrame:
        return D.dim_fuel(self.gen_labels)

    @cached_property
    def dim_date(self) -> DataFrame:
        return D.dim_date(stage(self.price.select("period").distinct(), "periods"))

    @cached_property
    def small(self) -> dict:
        """Which dimensions were counted and may be broadcast."""
        return {}

    def is_small(self, name: str) -> bool:
        if name not in self.small:
            # A dimension has no more members than the distinct labels it was built from, whose count is in their files.
            labels = self.labels_of.get(name)
            self.small[name] = is_small(getattr(self, labels or name))
        return self.small[name]

    # key maps used by the fact transforms -------------------------------
    @cached_property
    def state_by_code(self) -> KeyMap:
        return KeyMap(self.dim_state, "state_short", "state_id", self.is_small("dim_state"))

    @cached_property
    def state_by_name(self) -> KeyMap:
        return KeyMap(self.dim_state, "state_long", "state_id", self.is_small("dim_state"))

    @cached_property
    def fuel_by_code(self) -> KeyMap:
        return KeyMap(self.dim_fuel, "fuel_short", "fuel_id", self.is_small("dim_fuel"))

    @cached_property
    def price_sector_by_name(self) -> KeyMap:
        return KeyMap(self.dim_pricesector, "sector_name", "sector_id", self.is_small("dim_pricesector"))

    @cached_property
    def gen_sector_by_name(self) -> KeyMap:
        return KeyMap(self.dim_gensector, "sector_name", "sector_id", self.is_small("dim_gensector"))

    # facts without surrogate ids ---------------------------------------
    @property
    def fact_gen(self) -> DataFrame:
        if self._keyed is not None:
            return self._keyed["fact_gen"].drop("gen_id")
        return T.fact_gen(self.gen, self.state_by_name, self.fuel_by_code, self.gen_sector_by_name)

    @property
    def fact_prices(self) -> DataFrame:
        if self._keyed is not None:
            return self._keyed["fact_prices"].drop("price_id")
        return T.fact_prices(self.price, self.state_by_code, self.price_sector_by_name)

    @property
    def fact_fuel_prices(self) -> DataFrame:
        if self._keyed is not None:
            return self._keyed["fact_fuel_prices"].drop("fuel_price_id")
        return T.fact_fuel_prices(self.gas, self.state_by_code, self.fuel_by_code)

    # facts with surrogate ids ------------------------------------------
    _keyed = None

    def fact_gen_keyed(self) -> DataFrame:
        if self._keyed is not None:
            return self._keyed["fact_gen"]
        return T.with_surrogate_id(self.fact_gen, T.GEN_GRAIN, "gen_id")

    def fact_prices_keyed(self) -> DataFrame:
        if self._keyed is not None:
            return self._keyed["fact_prices"]
        return T.with_surrogate_id(self.fact_prices, T.PRICE_GRAIN, "price_id")

    def fact_fuel_prices_keyed(self) -> DataFrame:
        if self._keyed is not None:
            return self._keyed["fact_fuel_prices"]
        return T.with_surrogate_id(self.fact_fuel_prices, T.GAS_GRAIN, "fuel_price_id")

    def freeze(self) -> "Star":
        """Number the three facts once (their sorted rows are checkpointed), so that
        gates and writes read the same rows instead of recomputing them."""
        self._keyed = {"fact_gen": self.fact_gen_keyed(), "fact_prices": self.fact_prices_keyed(),
                       "fact_fuel_prices": self.fact_fuel_prices_keyed()}
        return self

    def tables(self, keyed: bool = True) -> dict[str, DataFrame]:
        """All eight star tables by name."""
        facts = ({"fact_gen": self.fact_gen_keyed(), "fact_prices": self.fact_prices_keyed(),
                  "fact_fuel_prices": self.fact_fuel_prices_keyed()} if keyed else
                 {"fact_gen": self.fact_gen, "fact_prices": self.fact_prices,
                  "fact_fuel_prices": self.fact_fuel_prices})
        dims = {name: getattr(self, name) for name in DIM_TABLES}
        return {**dims, **facts}
