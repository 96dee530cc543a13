"""Jobs on a published star, and the analyses built for them, on made-up rows with results worked out by hand or in plain Python."""

import datetime as dt
import json
import random
from decimal import Decimal
from statistics import correlation, linear_regression

import pytest

from test_golden import make_star
from wattline.operators import analyses as A
from wattline.operators import models as MD
from wattline.operators import quality as Q
from wattline.operators import trends as R
from wattline.plans import jobs as J
from wattline.plans.reports import ANALYSES, analysis_report, area_year_mart
from wattline.plans.star import STAR_TABLES, Star
from wattline.plans.warehouse import Warehouse, read_csv_text
from wattline.sources.feeds import FEED_PAGES_SCHEMA, PRICE_COLUMNS


def price(period, area, value, sector="residential"):
    return f"{period},{area},Land of {area},RES,{sector},{value},cents"


def gen(period, area, fuel, value, sector="utility"):
    return f"{period},{area},Land of {area},1,{sector},{fuel},fuel {fuel},{value},MWh"


def log(spark, rows):
    """(feed, slice, offset, total, records) as successful fetches of pages of two records."""
    body = lambda total, records: json.dumps({"response": {"total": str(total), "data": records}})
    return spark.createDataFrame([(n, feed, part, offset, 2, 1, 200, dt.datetime(2025, 1, 1, 0, n), body(total, records))
                                  for n, (feed, part, offset, total, records) in enumerate(rows)], FEED_PAGES_SCHEMA)


def fetched(spark, extra_gen=()):
    g = lambda month, value, fuel="NG": {"period": month, "location": "AA", "stateDescription": "Åland, A", "sectorid": "1", "sectorDescription": "utility",
                                         "fueltypeid": fuel, "fuelTypeDescription": f"fuel {fuel}", "generation": value, "generation-units": "MWh"}
    p = lambda month, value: {"period": month, "stateid": "AA", "stateDescription": "Åland, A", "sectorid": "RES", "sectorName": "residential",
                              "price": value, "price-units": "cents"}
    f = {"period": "2020-01", "duoarea": "SAA", "area-name": "ÅLAND, A", "product": "EPG0", "product-name": "Natural Gas", "process": "PEU",
         "process-name": "x", "series": "s", "value": 3.25, "units": "$"}
    first = log(spark, [("generation", "AA:2020", 0, 3, [g("2020-01", 1.5), g("2020-02", None)]), ("generation", "AA:2020", 2, 3, [g("2020-01", 2, "SUN")]),
                        ("generation", "AA:2021", 0, 5, [g("2020-01", 9), g("2020-01", 9)]), *extra_gen])
    second = log(spark, [("price", "AA:2020", 0, 2, [p("2020-01", 10.1234), p("2020-02", 11)]), ("fuel", "AA:2020", 0, 1, [f])])
    return first, second, g


def test_star_from_fetched_pages(spark, tmp_path):
    first, second, g = fetched(spark)
    files, warehouse = Warehouse(spark, str(tmp_path / "files")), Warehouse(spark, str(tmp_path / "star"))
    found = {r.table_name: (r.row_count, r.control_total) for r in J.refresh_from_pages(first, second, files, warehouse).collect()}
    assert found == {"dim_date": (2, None), "dim_state": (1, None), "dim_fuel": (2, None), "dim_pricesector": (1, None), "dim_gensector": (1, None),
                     "fact_gen": (3, Decimal("3.5")), "fact_prices": (2, Decimal("21.1234")), "fact_fuel_prices": (1, Decimal("3.25"))}
    assert read_csv_text(spark, files.folder("price_data"), PRICE_COLUMNS).where("price = '10.1234' and state_description = 'Åland, A'").count() == 1
    left_out = read_csv_text(spark, files.folder("incomplete_slices"), ["feed", "slice", "next_offset", "rows_landed", "total"]).collect()
    assert [tuple(r) for r in left_out] == [("generation", "AA:2021", "2", "2", "5")]
    # A record fetched under two slices repeats a grain: nothing is published, and the star stays as it was.
    before = warehouse.latest_version()
    twice, _, _ = fetched(spark, [("generation", "AB:2020", 0, 1, [g("2020-01", 7)])])
    with pytest.raises(J.GateFailed):
        J.refresh_from_pages(twice, second, files, warehouse)
    assert warehouse.latest_version() == before


def test_report_is_of_one_refresh(spark, tmp_path):
    star = make_star(spark)
    warehouse, reports = Warehouse(spark, str(tmp_path / "star")), Warehouse(spark, str(tmp_path / "reports"))
    refresh = warehouse.write_version(star.tables())
    # Dimensions loaded later, with other ids, must not meet the facts of the refresh.
    warehouse.write_version({"dim_state": star.dim_state.selectExpr("state_id + 1 as state_id", "state_short", "state_long")})
    counts = {r.analysis: r.row_count for r in analysis_report(warehouse, reports).collect()}
    assert reports.read("source").collect()[0][0] == refresh and list(counts) == list(ANALYSES)
    for name in ("q01_avg_price_by_state", "q06_state_generation_mix", "q11_state_price_rank", "q12_price_yoy"):
        stored = sorted(map(str, reports.read(name).collect()))
        assert stored == sorted(map(str, ANALYSES[name](star).collect())) and len(stored) == counts[name]


def test_default_area(spark):
    rows = [gen("2020-01", "AA", "NG", ""), gen("2020-01", "BB", "SUN", "4"), gen("2020-01", "CC", "NG", "6")]
    prices = [price("2020-01", a, 1) for a in ("AA", "BB", "CC")]
    star = make_star(spark, prices, rows, [])
    assert [r.state_short for r in A.state_generation_mix(star).collect()] == ["BB"]
    assert [r.total_gen for r in A.running_generation(star).collect()] == [Decimal(6)]
    star = make_star(spark, [*prices, price("2020-01", "CA", 1)], rows, [])
    assert A.state_generation_mix(star).collect() == [] and A.running_generation(star).collect() == []


def test_roll_up_counts_fuels_without_a_code(spark):
    star = make_star(spark, [], [gen("2020-01", "AA", "ALL", 10), gen("2020-01", "AA", "NG", 6), gen("2020-01", "AA", "", 4)], [])
    (row,) = Q.rollup_consistency(star.gen).collect()
    assert (row.all_fuels, row.sum_fuels, row["diff"]) == (10, 10, 0)


def test_landing_counts_the_records_of_all_pages_once(spark, scratch, monkeypatch):
    counted = []
    summarize = J.P.summarize_pages
    monkeypatch.setattr(J.P, "summarize_pages", lambda pages: counted.append(pages) or summarize(pages))
    no_pages = spark.createDataFrame([], FEED_PAGES_SCHEMA)
    J.land_feeds(no_pages, no_pages, Warehouse(spark, scratch + "/files"))
    assert len(counted) == 1


def test_area_year_mart(spark):
    star = make_star(spark, [price("2020-01", "AA", 10), price("2020-02", "AA", "10.01"), price("2021-01", "BB", ""), price("2021-01", "CC", 1)],
                     [gen("2020-01", "AA", "SUN", 5), gen("2020-01", "AA", "NG", 5), gen("2020-01", "AA", "ALL", 99), gen("2020-02", "CC", "ALL", 3)],
                     ["2020-01,SAA,Natural Gas,PEU,3", "2020-02,SBB,Natural Gas,PEU,4"])
    found = {tuple(None if v is None else str(v) for v in r) for r in area_year_mart(star).collect()}
    assert found == {("AA", "2020", "10.01", "3.00", "10.00", "NG"), ("BB", "2021", None, None, None, None), ("BB", "2020", None, "4.00", None, None),
                     ("CC", "2021", "1.00", None, None, None), ("CC", "2020", None, None, None, None)}


def test_lead_fuel_spells(spark):
    # 2015 has no generation at all, so the run of gas ends there.
    best = {2010: "COL", 2011: "COL", 2012: "NG", 2013: "NG", 2014: "NG", 2016: "NG", 2017: "SUN"}
    rows = [gen(f"{y}-0{m}", "AA", fuel, 5 if fuel == best[y] else 4) for y in best for m in (1, 2) for fuel in ("COL", "NG", "SUN")]
    rows += [gen("2015-01", "AA", "NG", ""), gen("2010-01", "AA", "ALL", 99), gen("2010-01", "BB", "SUN", 1), gen("2010-01", "BB", "NG", 1)]
    months = {r[:7] for r in rows}
    star = make_star(spark, [price(m, a, 1) for m in months for a in ("AA", "BB")], rows, [])
    assert {tuple(r) for r in R.lead_fuel_spells(star).collect()} == {
        ("AA", 2010, 2011, "COL", 20, None), ("AA", 2012, 2014, "NG", 30, "COL"), ("AA", 2016, 2016, "NG", 10, None), ("AA", 2017, 2017, "SUN", 10, "NG"),
        ("BB", 2010, 2010, "NG", 1, None)}


def test_gas_switching_response(spark):
    dice = random.Random(1)
    months = [f"{y}-{m:02}" for y in (2020, 2021) for m in range(1, 13)]
    amount = {(m, fuel): dice.randint(1, 99) for m in months for fuel in ("NG", "SUN")}
    cost = {m: dice.randint(100, 900) / 100 for m in months if m not in ("2020-03", "2021-05")}
    rows = [gen(m, "AA", fuel, v) for (m, fuel), v in amount.items()] + [gen(m, "BB", "NG", 1) for m in months]
    star = make_star(spark, [price(m, a, 1) for m in months for a in ("AA", "BB")], rows,
                     [f"{m},SAA,Natural Gas,PEU,{v}" for m, v in cost.items()] + [f"{m},SBB,Natural Gas,PEU,{2 + (m > '2021')}" for m in months])
    share = {m: 100 * amount[m, "NG"] / (amount[m, "NG"] + amount[m, "SUN"]) for m in months}
    pairs = [(100 * (cost[m] / cost[then] - 1), share[m] - share[then]) for m in months[12:]
             for then in [f"2020{m[4:]}"] if m in cost and then in cost]
    found = {r.state_short: r for r in R.gas_switching_response(star).collect()}
    x, y = zip(*pairs)
    assert found["AA"].months == len(pairs) == 10
    assert (found["AA"]["slope"], found["AA"]["corr"]) == pytest.approx((linear_regression(x, y).slope, correlation(x, y)))
    assert tuple(found["BB"]) == ("BB", 12, None, None)


@pytest.mark.parametrize("block", [4, 512])
def test_similar_price_areas(spark, monkeypatch, block):
    monkeypatch.setattr(MD, "BLOCK_AREAS", block)
    dice = random.Random(2)
    months = [f"{y}-{m:02}" for y in (2020, 2021) for m in range(1, 13)]
    series = {f"A{k:02}": {m: dice.randint(500, 550) / 100 for m in months if dice.random() < 0.8} for k in range(14)}
    series |= {"FLAT": dict.fromkeys(months, 5.01), "SHORT": dict.fromkeys(months[:11], 7), "TWIN": series["A03"], "TWIX": series["A03"]}
    star = make_star(spark, [price(m, a, v) for a, own in series.items() for m, v in own.items()], [], [])
    expected = []
    for a, own in series.items():
        sims = []
        for b, other in series.items():
            shared = [m for m in own if m in other]
            x, y = [own[m] for m in shared], [other[m] for m in shared]
            if a != b and len(shared) >= 12 and len(set(x)) > 1 and len(set(y)) > 1:
                sims.append((-round(correlation(x, y), 9), b, len(shared)))
        expected += [(a, n, b, -sim, m) for n, (sim, b, m) in enumerate(sorted(sims)[:3], 1)]
    found = [(r.state_short, r["rank"], r.other_state, round(r.sim, 9), r.months) for r in MD.similar_price_areas(star).collect()]
    assert sorted(found) == sorted(expected)
