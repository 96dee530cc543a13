"""Monthly deliveries published one by one, on made-up rows with known results."""

import datetime as dt
from decimal import Decimal

import pytest

from test_golden import make_star
from wattline.plans import jobs as J
from wattline.plans.monthly import LOG, QUARANTINE, monthly_update
from wattline.plans.star import STAR_TABLES, Star
from wattline.plans.warehouse import Warehouse
from wattline.sources.feeds import SCHEMAS

PRICE = ["2019-12,CA,California,RES,residential,10,cents", "2020-01,CA,California,RES,residential,11,cents",
         "2020-01,TX,Texas,RES,residential,,cents"]
GEN = ["2019-12,CA,California,1,utility,NG,natural gas,5,MWh", "2020-01,CA,California,1,utility,NG,natural gas,,MWh",
       "2020-01,TX,Texas,1,utility,NG,natural gas,7,MWh"]
GAS = ["2020-01,SCA,Natural Gas,PEU,3"]

# (batch, hours after the first, period, area name, fuel, generation)
GEN_DELIVERIES = [
    (1, 5, "2020-01", "California", "NG", "6"), (1, 5, "2020-01", "California", "NG", "6"),   # a repeat counts once
    (1, 5, "2020-02", "California", "NG", "8"), (1, 5, "2020-02", "Nowhere", "NG", "8"),
    (1, 5, "2020-01", "Texas", "NG", "1"), (1, 5, "2020-01", "Texas", "NG", "2"),             # winners that disagree
    (2, 1, "2020-02", "California", "NG", "9"),                                               # replaces batch 1 though it came earlier
    (2, 1, "2019-12", "California", "NG", "5.00"), (2, 1, "2021-03", "Texas", "NG", None),
    (None, 1, "2020-01", "Texas", "NG", "99"),
]
PRICE_DELIVERIES = [(1, 5, "2020-01", "TX", "12.5"), (3, 9, "2020-01", "TX", "12.5"), (3, 9, "2020-1", "TX", "1")]
T0 = dt.datetime(2020, 3, 1)


@pytest.fixture
def deliveries(spark):
    gen = [(p, None, a, "1", "utility", f, "natural gas", g, "MWh", b, T0 + dt.timedelta(hours=h)) for b, h, p, a, f, g in GEN_DELIVERIES]
    price = [(p, a, None, "RES", "residential", v, "cents", b, T0 + dt.timedelta(hours=h)) for b, h, p, a, v in PRICE_DELIVERIES]
    return spark.createDataFrame(gen, SCHEMAS["gen_updates"]), spark.createDataFrame(price, SCHEMAS["price_updates"])


def tables(warehouse, version=None):
    version = version or warehouse.latest_version(*STAR_TABLES)
    return {t: sorted(map(str, warehouse.read(t, version).collect())) for t in [*STAR_TABLES, LOG, QUARANTINE]}


EXPECTED_LOG = [
    (1, "fact_gen", 6, 1, 1, 1, 4), (1, "fact_prices", 1, 0, 0, 1, 3),
    (2, "fact_gen", 3, 0, 1, 1, 5), (2, "fact_prices", 0, 0, 0, 0, 3),
    (3, "fact_gen", 0, 0, 0, 0, 5), (3, "fact_prices", 2, 1, 0, 0, 3)]


def test_one_refresh_per_delivery_also_after_a_stop(spark, deliveries, tmp_path):
    star = make_star(spark, PRICE, GEN, GAS)
    whole = Warehouse(spark, str(tmp_path / "whole"))
    assert sorted(map(tuple, monthly_update(star, *deliveries, whole).collect())) == EXPECTED_LOG
    published = Star.from_warehouse(whole)
    labelled = {(r.date_id, r.state_id): r.generation for r in published.fact_gen.collect()}
    ids = {r.state_short: r.state_id for r in published.dim_state.collect()}
    assert labelled == {(201912, ids["CA"]): Decimal("5.00"), (202001, ids["CA"]): Decimal("6.00"), (202002, ids["CA"]): Decimal("9.00"),
                        (202001, ids["TX"]): Decimal("7.00"), (202103, ids["TX"]): None}
    assert sorted(r.gen_id for r in whole.read("fact_gen").collect()) == [1, 2, 3, 4, 5]
    assert sorted(r.date_id for r in published.dim_date.collect()) == [201912, 202001, 202002, 202103]
    aside = {(r.batch_id, r.feed, r.area, r.measure, r.reason) for r in whole.read(QUARANTINE).collect()}
    assert aside == {(1, "generation", "Nowhere", "8", "unknown_area"), (1, "generation", "Texas", "1", "conflicting_winners"),
                     (1, "generation", "Texas", "2", "conflicting_winners"), (3, "price", "TX", "1", "bad_period")}
    # The year 2019 was never touched, so it is still where the first refresh wrote it.
    final = whole.folders(whole.latest_version(*STAR_TABLES))
    assert [f.split("/", 1)[1] for f in sorted(final["fact_prices"])] == ["fact_prices/year=2019", "fact_prices/year=2020"]
    # A run that stopped after the first delivery goes on with the second.
    halted = Warehouse(spark, str(tmp_path / "halted"))
    monthly_update(star, *[d.where("batch_id = 1") for d in deliveries], halted)
    first = halted.latest_version(*STAR_TABLES)
    monthly_update(star, *deliveries, halted)
    assert tables(halted) == tables(whole)
    monthly_update(star, *deliveries, halted)
    assert tables(halted) == tables(whole) and "202103" not in str(halted.read("fact_gen", first).collect())


def test_failed_gate_publishes_nothing(spark, deliveries, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    with pytest.raises(J.GateFailed):
        monthly_update(make_star(spark, PRICE, [*GEN, GEN[0]], GAS), *deliveries, warehouse)
    assert warehouse.latest_version() is None
