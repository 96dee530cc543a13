"""Reports and loading jobs on invented rows with known answers."""

import datetime as dt
import os

import pytest

from conftest import text_frame
from test_golden import make_star
from wattline.operators import trends as R
from wattline.plans import jobs as J
from wattline.plans.warehouse import Warehouse
from wattline.sources.feeds import read_table

MONTHS = [f"{y}-{m:02d}" for y in (2020, 2021) for m in range(1, 13)]


def price(month, area, value):
    return f"{month},{area},{area} area,RES,residential,{value},cents"


def test_price_outliers_and_trends(spark):
    steady = [price(m, "AA", 10) for m in MONTHS[:-1]] + [price(MONTHS[-1], "AA", 100)]
    constant = [price(m, "BB", 7) for m in MONTHS]
    rising = [price(m, "CC", k + 1) for k, m in enumerate(MONTHS)]
    star = make_star(spark, [*steady, *constant, *rising, price(MONTHS[0], "DD", 5), price(MONTHS[1], "DD", "")])
    outlier, = R.price_anomaly_months(star).collect()
    assert (outlier.state_short, outlier.date_id, outlier.price) == ("AA", 202112, 100)
    # One value apart from n equal ones is sqrt(n) deviations from the mean.
    assert outlier.z == pytest.approx(23 ** 0.5)
    slopes = {r.state_short: r for r in R.price_trend_slope(star).collect()}
    assert slopes["BB"].slope_per_year == pytest.approx(0, abs=1e-9)
    assert slopes["CC"].slope_per_year == pytest.approx(12)
    assert slopes["CC"].intercept_2001 == pytest.approx(1 - 19 * 12)
    assert (slopes["DD"].points, slopes["DD"].slope_per_year) == (1, None)


def test_correlation_of_gas_and_electricity(spark):
    prices = [price(m, a, v) for a, values in {"AA": (1, 2, 3), "BB": (3, 2, 1), "CC": (5, 5, 5), "DD": (1, 2)}.items()
              for m, v in zip(MONTHS, values)]
    gas = [f"{m},S{a},Natural Gas,PEU,{v}" for a in ("AA", "BB", "CC", "DD") for m, v in zip(MONTHS, (2, 4, 6))]
    found = {r.state_short: (r.months, r.corr) for r in R.gas_electric_correlation(make_star(spark, prices, gas=gas)).collect()}
    assert found == {"AA": (3, pytest.approx(1)), "BB": (3, pytest.approx(-1)), "CC": (3, None), "DD": (2, None)}


def test_loading_dimensions_leaves_facts_alone(spark, scratch):
    star, warehouse = make_star(spark), Warehouse(spark, scratch)
    warehouse.write_version(star.tables())
    before = warehouse.folder("fact_gen")
    members = {r.table_name: r.members for r in J.load_dims(star, warehouse).collect()}
    assert members == {"dim_date": 4, "dim_state": 7, "dim_fuel": 5, "dim_pricesector": 4, "dim_gensector": 2}
    assert warehouse.folder("fact_gen") == before and warehouse.folder("dim_state") != before
