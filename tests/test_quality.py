"""Every gate fires on the fault it exists for, and passes clean input.

Each case changes one thing in the hand-made star of test_golden (rows made
up for the test) and checks which gates report it.
"""

import pytest

from test_golden import GAS, GEN, PRICE, make_star
from wattline.operators import dimensions as D
from wattline.operators import facts as T
from wattline.operators import quality as Q
from wattline.plans.jobs import GateFailed, full_refresh, refresh_gates, run_gates
from wattline.plans.warehouse import Warehouse


def failed(star):
    return {r.check_name: r.null_rows for r in Q.missing_ids(star).collect() if r.failed}


def unmapped(star):
    xw, cw = D.xwalk_name_to_code(star.price), D.xwalk_code_to_name(star.price)
    counts = Q.unmapped_counts(T.clean_gen(star.gen, xw), T.clean_prices(star.price),
                               T.clean_fuel_prices(star.gas, cw))
    return {r.check_name: r.unmapped for r in counts.collect() if r.unmapped}


def test_clean_input_passes_every_gate(spark):
    star = make_star(spark)
    assert failed(star) == {} and unmapped(star) == {}
    for name, report in refresh_gates(star).items():
        assert report.count() == 0, name
    assert Q.unmapped_values(star).count() == 0
    dups = [tuple(r) for r in Q.duplicate_gen_rows(star.fact_gen).collect()]
    assert len(dups) == 1 and dups[0][-1] == 1   # the two Texas gas rows of 40, not a grain repeat


def test_unknown_area(spark):
    star = make_star(spark, gen=GEN + ["2020-01,AT,Atlantis,1,Electric Utility,NG,natural gas,5"])
    assert failed(star) == {"gen_state_id": 1}
    assert unmapped(star) == {"gen_stateShort": 1}
    assert {(r.lookup, r.source_value, r.rows) for r in Q.unmapped_values(star).collect()} == {
        ("gen_state", "Atlantis", 1)}


def test_null_area_name_survives_exclusions(spark):
    star = make_star(spark, gen=GEN + ["2020-01,ZZ,,1,Electric Utility,NG,natural gas,5"])
    assert star.fact_gen.count() == 13
    assert failed(star) == {"gen_state_id": 1}


def test_second_code_for_a_fuel_description(spark):
    star = make_star(spark, gen=GEN + ["2020-01,CA,California,1,Electric Utility,SUX,solar,5"])
    assert failed(star) == {"gen_fuel_id": 1}


def test_unknown_gas_product_and_area(spark):
    star = make_star(spark, gas=GAS + ["2020-01,SCA,Propane,PEU,1.00"])
    assert failed(star) == {"gas_fuel_id": 1}
    assert unmapped(star) == {"fuel_fuelShort": 1}
    star = make_star(spark, gas=GAS + ["2020-01,SZZ,Natural Gas,PEU,1.00"])
    assert failed(star) == {"gas_state_id": 1}
    assert unmapped(star) == {}   # the gas area name is not checked


def test_repeated_price_row_breaks_the_grain(spark):
    star = make_star(spark, price=PRICE + [PRICE[0]])
    keys = {(r.table_name, r.key_columns, r.key_value, r.occurrences) for r in Q.unique_keys(star).collect()}
    assert keys == {("fact_prices", "date_id,state_id,sector_id", "202101|1|4", 2)}


def test_only_rows_near_a_repeated_key_are_counted_by_key(spark):
    # The last column's numbers share bits from 64 on: 1 and 65 differ, the second -3 repeats.
    rows = [(1, 1, 1), (1, 1, 65), (1, 1, 2), (1, 2, -3), (1, 2, 61), (1, 2, -3), (2, 2, 5)]
    fact = spark.createDataFrame(rows, "date_id int, state_id int, fuel_id int")
    found = sorted(tuple(r) for r in Q.with_repeats(fact, fact.columns).collect())
    assert found == [(1, 2, -3), (1, 2, -3), (1, 2, 61)]


def test_code_with_two_names(spark):
    star = make_star(spark, price=PRICE + ["2020-01,CA,Calif.,RES,residential,20.00,cents"])
    keys = {(r.table_name, r.key_columns, r.key_value) for r in Q.unique_keys(star).collect()}
    assert ("dim_state", "state_short", "CA") in keys
    assert star.fact_prices.count() == 14   # the lookup still keeps one row per input row


def test_month_missing_from_dates(spark):
    star = make_star(spark, gen=GEN + ["2019-12,CA,California,1,Electric Utility,NG,natural gas,5"])
    assert failed(star) == {}
    fk = {(r.table_name, r.column_name, r.value, r.rows) for r in Q.foreign_keys(star).collect()}
    assert fk == {("fact_gen", "date_id", 201912, 1)}


def test_null_sector_name(spark):
    star = make_star(spark, price=PRICE + ["2020-01,CA,California,RES,,20.00,cents"])
    nn = {(r.table_name, r.column_name, r.null_rows) for r in Q.not_null(star).collect()}
    assert ("dim_pricesector", "sector_name", 1) in nn
    assert ("fact_prices", "sector_id", 1) in nn


@pytest.mark.parametrize("report", [
    lambda star: Q.domain_problems("gen_feed", star.gen), lambda star: Q.foreign_keys(star)])
def test_sound_rows_are_dropped_before_rows_are_taken_apart(spark, report):
    plan = report(make_star(spark))._jdf.queryExecution().optimizedPlan().toString()
    below = plan[plan.index("Generate explode"):].split("\n")[1:3]
    assert any("Filter" in line for line in below), plan


@pytest.mark.parametrize("price_line, gen_line, expected", [
    ("2020-01,TOOLONG,Nowhere,RES,residential,1.00,cents", None, ("price_feed", "stateid", "too_long")),
    ("2020-01,CA,California,RES,residential,abc,cents", None, ("price_feed", "price", "not_a_number")),
    (None, "2020-01,CA,California,1,Electric Utility,NG,natural gas,1e11", ("gen_feed", "generation",
                                                                             "out_of_range")),
    ("2020-13,CA,California,RES,residential,1.00,cents", None, ("price_feed", "period", "bad_period")),
])
def test_domains(spark, price_line, gen_line, expected):
    star = make_star(spark, price=PRICE + ([price_line] if price_line else []),
                     gen=GEN + ([gen_line] if gen_line else []))
    got = {(r.table_name, r.column_name, r.reason) for r in Q.domains(star.gen, star.price, star.gas).collect()}
    assert got == {expected}


def test_failed_gate_publishes_nothing(spark, scratch):
    wh = Warehouse(spark, scratch)
    out = full_refresh(make_star(spark), wh)
    first = wh.latest_version()
    assert {r.table_name: r.row_count for r in out.collect()}["fact_gen"] == 12
    bad = make_star(spark, gen=GEN + ["2020-01,AT,Atlantis,1,Electric Utility,NG,natural gas,5"])
    with pytest.raises(GateFailed) as err:
        full_refresh(bad, wh)
    assert err.value.gate == "dq_missing_ids"
    assert wh.latest_version() == first
    assert wh.read("fact_gen").count() == 12


def test_rerun_publishes_identical_tables(spark, scratch):
    wh = Warehouse(spark, scratch)
    full_refresh(make_star(spark), wh)
    v1 = wh.latest_version()
    full_refresh(make_star(spark), wh)
    v2 = wh.latest_version()
    assert v1 != v2
    for name in ("dim_state", "dim_fuel", "fact_gen", "fact_prices", "fact_fuel_prices"):
        a = sorted(map(tuple, wh.read(name, v1).collect()), key=str)
        b = sorted(map(tuple, wh.read(name, v2).collect()), key=str)
        assert a == b, name


def test_run_gates_raises_on_the_first_failing_gate(spark):
    star = make_star(spark, price=PRICE + [PRICE[0]])
    with pytest.raises(GateFailed) as err:
        run_gates(refresh_gates(star))
    assert err.value.gate == "dq_unique_keys" and err.value.violations == 1


def test_rollup_consistency(spark):
    star = make_star(spark)
    rows = {(r.location, r.sectorid, r.period): (r.all_fuels, r.sum_fuels, r.diff)
            for r in Q.rollup_consistency(star.gen).collect()}
    from decimal import Decimal
    # CA sector 1, 2020-01: ALL 300 against NG 100.01 + SUN 100 + BIO 7 + BIS 8
    assert rows[("CA", "1", "2020-01")] == (Decimal("300.00"), Decimal("215.01"), Decimal("84.99"))
    assert len(rows) == 1


@pytest.mark.parametrize("line", ["2020-01,CA,California,RES,residential,abc", "2020-13,CA,California,RES,residential,1"])
def test_unreadable_text_is_reported_and_the_earlier_refresh_stays(spark, scratch, line):
    wh = Warehouse(spark, scratch)
    full_refresh(make_star(spark), wh)
    with pytest.raises(GateFailed) as err:
        full_refresh(make_star(spark, price=PRICE + [line]), wh)
    assert err.value.gate == "dq_domains" and err.value.reports["dq_domains"].count() == 1
    assert wh.read("fact_prices").count() == 13
