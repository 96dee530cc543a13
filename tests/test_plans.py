"""Physical-plan checks: small dimensions are broadcast, scans read only the
columns a job needs, and no Python code runs in the analyses."""

import io
from contextlib import redirect_stdout

import pytest

from wattline.operators import analyses as A
from wattline.operators import quality as Q
from wattline.operators import trends as R
from wattline.plans.star import Star


def plan_text(df):
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def star(spark, small_dir):
    return Star.from_folder(spark, small_dir)


@pytest.mark.parametrize("build", [
    A.avg_price_by_state, A.generation_by_fuel, A.generation_mix, A.peak_price_month, A.price_yoy,
    A.dominant_fuel, R.price_rolling_12m, R.gen_cube_state_sector_fuel, Q.missing_ids,
])
def test_analysis_plans(star, build):
    text = plan_text(build(star))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in text


def test_scan_reads_only_needed_columns(star):
    text = plan_text(A.avg_price_by_state(star))
    schemas = [line for line in text.splitlines() if line.strip().startswith("ReadSchema")]
    assert schemas and all("price_units" not in line for line in schemas)
    gen_text = plan_text(A.generation_by_fuel(star))
    gen_schemas = [line for line in gen_text.splitlines() if "ReadSchema" in line and "generation" in line]
    assert gen_schemas and all("generation_units" not in line and "location" not in line for line in gen_schemas)


def test_fact_rows_never_reach_a_single_partition_window(star):
    # Windows in the analyses run after an aggregate: the window's input is an aggregate's output.
    text = plan_text(A.generation_mix(star))
    lines = text.splitlines()
    window_ids = [i for i, line in enumerate(lines) if line.strip().startswith("Window (") or " Window (" in line]
    assert window_ids
    assert "Exchange SinglePartition" not in text


def test_grain_order_puts_null_last_in_one_number(spark):
    from wattline.operators.facts import grain_order
    rows = [(202001, 2, 1), (202001, None, 1), (202001, 2, None), (None, 1, 1), (201912, 9, 9), (202001, 1, 9), (None, None, None)]
    fact = spark.createDataFrame(rows, "date_id int, state_id int, fuel_id int")
    key = grain_order(fact, fact.columns)
    assert len(key) == 1
    last = float("inf")
    assert [tuple(r) for r in fact.orderBy(*key).collect()] == sorted(rows, key=lambda r: [last if v is None else v for v in r])
    # Three such ranges have no room in one number.
    wide = fact.unionByName(spark.createDataFrame([(2**31 - 1,) * 3, (-2**31,) * 3], fact.schema))
    assert len(grain_order(wide, wide.columns)) == 3
