"""The fourteen analyses on a small hand-made star with known answers.

The rows are invented for the test: a few areas, sectors and fuels chosen
to hit ties, NULL groups, half-cent rounding, gaps between years, negative
values and the all-fuels roll-up.
"""

from decimal import Decimal

import pytest

from conftest import GAS_COLS, GEN_COLS, PRICE_COLS, gas_rows, text_frame
from wattline.operators import analyses as A
from wattline.plans.star import Star

PRICE = """2021-01,CA,California,RES,residential,22.00,cents
2021-01,CA,California,COM,commercial,18.01,cents
2020-02,CA,California,RES,residential,20.01,cents
2020-01,CA,California,RES,residential,18.00,cents
2020-01,CA,California,OTH,other,,cents
2021-01,TX,Texas,RES,residential,12.00,cents
2020-01,TX,Texas,RES,residential,10.00,cents
2020-01,NV,Nevada,RES,residential,11.00,cents
2022-01,HI,Hawaii,RES,residential,34.00,cents
2020-01,HI,Hawaii,RES,residential,30.00,cents
2020-01,OR,Oregon,RES,residential,15.004,cents
2020-01,US,U.S. Total,ALL,all sectors,13.00,cents
2020-01,WY,Wyoming,RES,residential,,cents""".splitlines()

GEN = """2020-01,CA,California,1,Electric Utility,NG,natural gas,100.005
2020-01,CA,California,2,IPP Non-CHP,NG,natural gas,49.99
2020-02,CA,California,1,Electric Utility,NG,natural gas,
2021-01,CA,California,1,Electric Utility,NG,natural gas,50
2020-01,CA,California,1,Electric Utility,SUN,solar,100
2020-01,CA,California,1,Electric Utility,ALL,all fuels,300
2020-01,TX,Texas,1,Electric Utility,NG,natural gas,40
2020-01,TX,Texas,2,IPP Non-CHP,NG,natural gas,40
2020-01,TX,Texas,1,Electric Utility,SUN,solar,80
2020-01,TX,Texas,1,Electric Utility,HPS,pumped storage,-10
2020-01,NV,Nevada,1,Electric Utility,NG,natural gas,5
2020-01,NV,Nevada,1,Electric Utility,SUN,solar,
2020-01,CA,California,1,Electric Utility,BIO,biomass,7
2020-01,CA,California,1,Electric Utility,BIS,biomass,8
2020-01,PR,Puerto Rico,1,Electric Utility,NG,natural gas,9
2020-01,90,Pacific,1,Electric Utility,NG,natural gas,11""".splitlines()

GAS = """2020-01,SCA,Natural Gas,PEU,4.00
2021-01,SCA,Natural Gas,PEU,5.01
2020-01,STX,Natural Gas,PEU,2.50
2020-01,SNV,Natural Gas,PEU,3.00
2020-01,SOR,Natural Gas,PEU,3.50
2020-01,SWY,Natural Gas,PEU,
2020-01,NUS,Natural Gas,PEU,3.25""".splitlines()


def make_star(spark, price=PRICE, gen=GEN, gas=GAS):
    return Star(gen=text_frame(spark, GEN_COLS, gen), price=text_frame(spark, PRICE_COLS, price),
                gas=text_frame(spark, GAS_COLS, gas_rows(gas)))


@pytest.fixture(scope="module", params=["broadcast", "shuffled"])
def star(spark, request):
    s = make_star(spark)
    if request.param == "shuffled":
        # Treat every dimension as too large to broadcast: shuffle joins and
        # partitioned ranking must give the same answers.
        for name in ("price_labels", "gen_labels"):
            getattr(s, name)
        for name in ("dim_state", "dim_fuel", "dim_pricesector", "dim_gensector", "dim_date"):
            getattr(s, name)
            s.small[name] = False
    return s


def D(x):
    return None if x is None else Decimal(x)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_row_counts(star):
    assert star.dim_date.count() == 4
    assert star.dim_state.count() == 7
    assert star.dim_fuel.count() == 5
    assert star.dim_pricesector.count() == 4
    assert star.dim_gensector.count() == 2
    assert star.fact_prices.count() == 13
    assert star.fact_gen.count() == 12
    assert star.fact_fuel_prices.count() == 7
    fuels = {r.fuel_short for r in star.dim_fuel.collect()}
    assert "BIO" in fuels and "BIS" not in fuels


def test_avg_price_by_state(star):
    assert rows(A.avg_price_by_state(star)) == [
        ("WY", None), ("HI", D("32.00")), ("CA", D("19.51")), ("OR", D("15.00")),
        ("US", D("13.00")), ("NV", D("11.00")), ("TX", D("11.00"))]


def test_generation_by_fuel(star):
    assert rows(A.generation_by_fuel(star)) == [
        ("all fuels", D("300.00")), ("natural gas", D("285.00")), ("solar", D("180.00")),
        ("pumped storage", D("-10.00"))]


def test_price_by_state_sector(star):
    got = rows(A.price_by_state_sector(star))
    assert got == [("HI", "residential", D("32.00")), ("CA", "residential", D("20.00")),
                   ("CA", "commercial", D("18.01")), ("OR", "residential", D("15.00")),
                   ("US", "all sectors", D("13.00")), ("NV", "residential", D("11.00")),
                   ("TX", "residential", D("11.00"))]


def test_top_fuel_price_states(star):
    assert rows(A.top_fuel_price_states(star)) == [
        ("CA", D("4.51"), 1), ("OR", D("3.50"), 2), ("US", D("3.25"), 3), ("NV", D("3.00"), 4),
        ("TX", D("2.50"), 5)]


def test_high_price_states(star):
    assert rows(A.high_price_states(star)) == [("HI", D("32.00")), ("CA", D("19.51")), ("OR", D("15.00"))]


def test_state_generation_mix(star):
    got = set(rows(A.state_generation_mix(star, "CA")))
    assert got == {("CA", "all fuels", D("300.00"), D("50.00")), ("CA", "natural gas", D("200.00"), D("33.33")),
                   ("CA", "solar", D("100.00"), D("16.67"))}


def test_above_national_avg(star):
    assert rows(A.above_national_avg(star)) == [("HI", D("32.00")), ("CA", D("19.51"))]


def test_generation_mix(star):
    assert rows(A.generation_mix(star)) == [
        ("CA", "all fuels", D("300.00"), D("600.00"), D("50.00")),
        ("CA", "natural gas", D("200.00"), D("600.00"), D("33.33")),
        ("CA", "solar", D("100.00"), D("600.00"), D("16.67")),
        ("NV", "natural gas", D("5.00"), D("5.00"), D("100.00")),
        ("NV", "solar", None, D("5.00"), None),
        ("TX", "natural gas", D("80.00"), D("150.00"), D("53.33")),
        ("TX", "pumped storage", D("-10.00"), D("150.00"), D("-6.67")),
        ("TX", "solar", D("80.00"), D("150.00"), D("53.33"))]


def test_peak_price_month(star):
    assert rows(A.peak_price_month(star)) == [
        ("CA", 202002, D("20.01")), ("CA", 202101, D("20.01")), ("HI", 202201, D("34.00")),
        ("NV", 202001, D("11.00")), ("OR", 202001, D("15.00")), ("TX", 202101, D("12.00")),
        ("US", 202001, D("13.00"))]


def test_gas_vs_electricity(star):
    assert set(rows(A.gas_vs_electricity(star))) == {
        ("CA", D("19.51"), D("4.51")), ("NV", D("11.00"), D("3.00")), ("OR", D("15.00"), D("3.50")),
        ("TX", D("11.00"), D("2.50")), ("US", D("13.00"), D("3.25")), ("WY", None, None)}


def test_state_price_rank(star):
    got = {r[0]: (r[1], r[2]) for r in rows(A.state_price_rank(star))}
    assert got == {"WY": (None, 1), "HI": (D("32"), 2), "CA": (D("19.505"), 3), "OR": (D("15.004"), 4),
                   "US": (D("13"), 5), "NV": (D("11"), 6), "TX": (D("11"), 6)}


def test_price_yoy(star):
    assert rows(A.price_yoy(star)) == [
        ("CA", 2020, D("19.01"), D("19.01")), ("CA", 2021, D("20.01"), D("1.00")),
        ("HI", 2020, D("30.00"), D("30.00")), ("HI", 2022, D("34.00"), D("4.00")),
        ("NV", 2020, D("11.00"), D("11.00")), ("OR", 2020, D("15.00"), D("15.00")),
        ("TX", 2020, D("10.00"), D("10.00")), ("TX", 2021, D("12.00"), D("2.00")),
        ("US", 2020, D("13.00"), D("13.00")), ("WY", 2020, None, None)]


def test_price_yoy_without_default(star):
    got = {(r[0], r[1]): r[3] for r in rows(A.price_yoy(star, lag_default=None))}
    assert got[("CA", 2020)] is None and got[("CA", 2021)] == D("1.00")


def test_running_generation(star):
    assert rows(A.running_generation(star, "CA", "NG")) == [
        (202001, D("150.00"), D("150.00")), (202002, None, D("150.00")), (202101, D("50.00"), D("200.00"))]


def test_dominant_fuel(star):
    assert set(rows(A.dominant_fuel(star))) == {
        ("CA", "NG", D("200.00"), 1), ("NV", "SUN", None, 1), ("TX", "NG", D("80.00"), 1),
        ("TX", "SUN", D("80.00"), 1)}


def test_excluding_the_rollup(star):
    got = rows(A.generation_by_fuel(star, exclude_fuels=["ALL"]))
    assert [r[0] for r in got] == ["natural gas", "solar", "pumped storage"]


def test_zero_area_total_gives_null_share(spark):
    gen = [line.replace("HPS,pumped storage,-10", "HPS,pumped storage,-160") for line in GEN]
    s = make_star(spark, gen=gen)
    tx = [r for r in rows(A.generation_mix(s)) if r[0] == "TX"]
    assert all(r[3] == D("0.00") and r[4] is None for r in tx)


def test_mix_totals_with_an_unknown_fuel(spark):
    # one generation row whose fuel code has no dimension member (a second code for "solar")
    s = make_star(spark, gen=GEN + ["2020-01,CA,California,1,Electric Utility,SUX,solar,100"])
    one = {r[1]: r[3] for r in rows(A.state_generation_mix(s, "CA"))}
    assert one["natural gas"] == D("33.33")          # the area total leaves the unmatched row out
    every = {(r[0], r[1]): r[3] for r in rows(A.generation_mix(s))}
    assert every[("CA", "natural gas")] == D("700.00")  # the area total counts it
