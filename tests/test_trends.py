"""Further analyses against pandas computations over the same star rows."""

import math
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
import pytest

from wattline.operators import approx as X
from wattline.operators import models as MD
from wattline.operators import trends as R
from wattline.plans.star import Star


def q(x, places):
    return None if x is None else Decimal(x).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


@pytest.fixture(scope="module")
def star(spark, small_dir):
    return Star.from_folder(spark, small_dir)


@pytest.fixture(scope="module")
def gen_rows(star):
    rows = R._gen_with(star, sector=True, date=True).select(
        "state_short", "sector_name", "fuel_short", "date_id", "year", "month", "generation").collect()
    return pd.DataFrame([r.asDict() for r in rows])


@pytest.fixture(scope="module")
def price_rows(star):
    rows = R._prices_with(star).select("state_short", "sector_name", "date_id", "price_per_kwh").collect()
    return pd.DataFrame([r.asDict() for r in rows])


def dsum(values):
    vals = [v for v in values if v is not None and not (isinstance(v, float) and math.isnan(v))]
    return sum(vals, Decimal(0)) if vals else None


def test_gen_yoy(star, gen_rows):
    g = gen_rows[gen_rows.fuel_short != "ALL"]
    tot = {k: dsum(v.generation) for k, v in g.groupby(["state_short", "fuel_short", "year"])}
    got = {(r.state_short, r.fuel_short, r.year): (r.total_gen, r.prev_gen, r.change, r.change_pct)
           for r in R.gen_yoy_by_state_fuel(star).collect()}
    assert set(got) == set(tot)
    for (s, f, y), t in tot.items():
        prev = tot.get((s, f, y - 1))
        change = None if t is None or prev is None else t - prev
        pct = None if change is None or prev == 0 else q(change * 100 / prev, 2)
        assert got[(s, f, y)] == (q(t, 2), q(prev, 2), change, pct)


def test_rolling_12m(star, price_rows):
    p = price_rows.copy()
    p["t"] = (p.date_id // 100) * 12 + p.date_id % 100 - 1
    got = {(r.state_short, r.sector_name, r.date_id): (r.avg_12m, r.months_used)
           for r in R.price_rolling_12m(star).collect()}
    for (s, c), grp in p.groupby(["state_short", "sector_name"]):
        for t in sorted(set(grp.t)):
            win = grp[(grp.t >= t - 11) & (grp.t <= t)]
            vals = [v for v in win.price_per_kwh if v is not None and not pd.isna(v)]
            avg = q(sum(vals, Decimal(0)) / len(vals), 4) if vals else None
            used = len({tt for tt, v in zip(win.t, win.price_per_kwh) if v is not None and not pd.isna(v)})
            did = (t // 12) * 100 + t % 12 + 1
            assert got[(s, c, did)] == (avg, used)


def test_sector_spread(star, price_rows):
    got = {(r.state_short, r.date_id): (r.high_price, r.low_price, r.spread, r.ratio)
           for r in R.price_sector_spread(star).collect()}
    want = {}
    for (s, d), grp in price_rows.groupby(["state_short", "date_id"]):
        def mean(name):
            vals = [v for v in grp[grp.sector_name == name].price_per_kwh if v is not None and not pd.isna(v)]
            return q(sum(vals, Decimal(0)) / len(vals), 4) if vals else None
        hi, lo = mean("residential"), mean("industrial")
        if hi is not None and lo is not None:
            want[(s, d)] = (hi, lo, hi - lo, None if lo == 0 else q(hi / lo, 4))
    assert got == want


def test_month_gaps(star):
    raw = pd.DataFrame([r.asDict() for r in star.gen.collect()])
    got = {(r.location, r.sectorid, r.fueltypeid): (r.first_period, r.last_period, r.expected, r.present, r.missing)
           for r in R.gen_month_gaps(star.gen).collect()}
    for key, grp in raw.groupby(["location", "sectorid", "fueltypeid"], dropna=False):
        periods = sorted(set(grp.period))
        idx = [int(p[:4]) * 12 + int(p[5:]) for p in periods]
        exp = idx[-1] - idx[0] + 1
        assert got[key] == (periods[0], periods[-1], exp, len(periods), exp - len(periods))


def test_cube(star, gen_rows):
    g = gen_rows[gen_rows.fuel_short != "ALL"]
    got = {(r.by_state, r.by_sector, r.by_fuel, r.state_short, r.sector_name, r.fuel_short): (r.total_gen, r.rows)
           for r in R.gen_cube_state_sector_fuel(star).collect()}
    cols = ["state_short", "sector_name", "fuel_short"]
    want = {}
    for mask in range(8):
        chosen = [c for i, c in enumerate(cols) if mask & (1 << i)]
        groups = g.groupby(chosen) if chosen else [((), g)]
        for key, grp in groups:
            key = key if isinstance(key, tuple) else (key,)
            vals = dict(zip(chosen, key))
            k = tuple(c in chosen for c in cols) + tuple(vals.get(c) for c in cols)
            want[k] = (q(dsum(grp.generation), 2), len(grp))
    assert got == want


def test_renewable_rank(star, gen_rows):
    chosen = ["WN1", "PV1"]
    got = {(r.year, r.state_short): (r.share_pct, r.share_rank) for r in R.renewable_share_rank(star, chosen).collect()}
    g = gen_rows[gen_rows.fuel_short != "ALL"]
    for year, grp in g.groupby("year"):
        shares = {}
        for s, sg in grp.groupby("state_short"):
            c, t = dsum(sg[sg.fuel_short.isin(chosen)].generation), dsum(sg.generation)
            shares[s] = None if c is None or t is None or t == 0 else q(c * 100 / t, 2)
        for s, v in shares.items():
            rank = 1 + sum(1 for o in shares.values() if o is not None and (v is None or o > v))
            assert got[(year, s)] == (v, rank)


def test_approx_quantiles_within_rank_band(star, gen_rows):
    for r in X.approx_gen_quantiles(star).collect():
        vals = sorted(v for v in gen_rows[gen_rows.fuel_short == r.fuel_short].generation if v is not None)
        assert r.n == len(vals) and r.value in vals
        band = max(1, int(0.01 * r.n))
        target = math.ceil(r.q * r.n)
        lo = vals.index(r.value) + 1
        hi = len(vals) - vals[::-1].index(r.value)
        assert lo - band <= target <= hi + band


def test_approx_median_and_distinct(star, price_rows):
    for r in X.approx_price_median(star).collect():
        vals = sorted(v for v in price_rows[(price_rows.state_short == r.state_short)
                                            & (price_rows.sector_name == r.sector_name)].price_per_kwh
                      if v is not None and not pd.isna(v))
        assert r.n == len(vals) and r.median_price in vals
        lo = vals.index(r.median_price) + 1
        hi = len(vals) - vals[::-1].index(r.median_price)
        band = max(1, int(0.01 * r.n))
        assert lo - band <= math.ceil(r.n / 2) <= hi + band
    raw = pd.DataFrame([x.asDict() for x in star.gen.collect()])
    raw = raw[~raw.generation.fillna("").str.strip().str.lower().isin(["", "na", "n/a", "nan", "null"])]
    for r in X.approx_distinct_series(star.gen).collect():
        sub = raw[raw.fueltypeid == r.fueltypeid]
        exact = len(set(zip(sub.location, sub.sectorid)))
        assert abs(r.series_est - exact) <= 0.05 * exact and r.rows == len(sub)


def test_kmeans_matches_numpy(star):
    vectors = sorted((r.state_short, r.shares) for r in MD.fuel_share_vectors(star).collect())
    areas, x = [a for a, _ in vectors], np.array([v for _, v in vectors])
    sums = {}
    for r in R._gen_with(star).where("fuel_short <> 'ALL'").collect():
        sums[r.state_short, r.fuel_short] = sums.get((r.state_short, r.fuel_short), 0) + float(r.generation or 0)
    fuels = sorted({f for _, f in sums})
    own = np.array([[sums.get((a, f), 0) for f in fuels] for a in areas])
    assert np.allclose(x, own / own.sum(axis=1, keepdims=True))
    k = min(3, len(x))
    centres = x[:k].copy()
    assign = None
    for _ in range(100):
        d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        new = d.argmin(axis=1)
        if assign is not None and (new == assign).all():
            break
        assign = new
        for c in range(k):
            if (assign == c).any():
                centres[c] = x[assign == c].mean(axis=0)
    dist = np.sqrt(((x - centres[assign]) ** 2).sum(axis=1))
    got = {r.state_short: (r.cluster, r.distance) for r in MD.kmeans_fuel_mix(star, k=k).collect()}
    for i, s in enumerate(areas):
        assert got[s][0] == assign[i]
        assert abs(got[s][1] - dist[i]) < 1e-9


def test_forecast_is_the_trailing_year_mean(spark):
    # made-up series: 30 months, and a second series with a single month
    rows = []
    for t in range(2019 * 12, 2019 * 12 + 30):
        rows.append(("AA", "residential", (t // 12) * 100 + t % 12 + 1, t, float(t % 7)))
    rows.append(("BB", "industrial", 202001, 2020 * 12, 5.5))
    series = spark.createDataFrame(rows, "state_short string, sector_name string, date_id int, t int, y double")
    out = {r.state_short: r for r in MD.price_forecast_next_month(series).collect()}
    expect = sum(t % 7 for t in range(2019 * 12 + 18, 2019 * 12 + 30)) / 12
    assert out["AA"].forecast_date_id == 202107 and out["AA"].method == "mean_12m"
    assert abs(float(out["AA"].forecast_price) - expect) < 1e-4
    assert out["BB"].forecast_date_id == 202002 and float(out["BB"].forecast_price) == 5.5


def test_forecast_beats_repeating_the_last_value_on_held_out_months(star):
    rows = MD.price_forecast_backtest(MD.monthly_price_series(star)).collect()
    assert rows
    model = sum(r.abs_error for r in rows) / len(rows)
    naive = sum(r.naive_abs_error for r in rows) / len(rows)
    assert model <= naive


def test_imputation_backtest(star):
    rows = {r.fueltypeid: r for r in MD.gen_imputation_backtest(star.gen).collect()}
    tested = [r for r in rows.values() if r.values_tested > 0]
    assert tested and all(r.interp_mae is not None for r in tested)
    checked = [r for r in rows.values() if r.rollup_checked > 0]
    assert "ALL" not in {r.fueltypeid for r in checked}
    assert all(r.rollup_mae is not None and r.rollup_mae >= 0 for r in checked)


def test_imputation_backtest_of_repeated_rows(spark):
    from conftest import GEN_COLS, text_frame
    months = [f"2020-0{m},AA,Area,1,S,NG,gas,{g}" for m, g in ((1, 10), (2, 26), (3, 30))]
    row, = MD.gen_imputation_backtest(text_frame(spark, GEN_COLS, months * 2)).collect()
    assert (row.fueltypeid, row.values_tested, row.interp_mae, row.carry_mae) == ("NG", 1, 6.0, 16.0)


def test_withheld_estimates(spark):
    from conftest import GEN_COLS, text_frame
    # made-up generation rows: one withheld fuel under a reported roll-up, one gap inside a series
    gen = text_frame(spark, GEN_COLS, [
        "2020-01,AA,Area,1,S,ALL,all fuels,100", "2020-01,AA,Area,1,S,NG,gas,60", "2020-01,AA,Area,1,S,SUN,sun,",
        "2020-02,AA,Area,1,S,ALL,all fuels,", "2020-02,AA,Area,1,S,NG,gas,70", "2020-02,AA,Area,1,S,SUN,sun,30",
        "2020-01,BB,Area,1,S,NG,gas,10", "2020-02,BB,Area,1,S,NG,gas,NA", "2020-03,BB,Area,1,S,NG,gas,",
        "2020-04,BB,Area,1,S,NG,gas,40", "2020-05,BB,Area,1,S,NG,gas,"])
    got = {(r.location, r.fueltypeid, r.period): (r.estimate, r.method)
           for r in MD.gen_withheld_imputation(gen).collect()}
    assert got[("AA", "SUN", "2020-01")] == (Decimal("40.00"), "rollup_residual")
    assert got[("AA", "ALL", "2020-02")] == (Decimal("100.00"), "rollup_sum")
    assert got[("BB", "NG", "2020-02")] == (Decimal("20.00"), "interpolated")
    assert got[("BB", "NG", "2020-03")] == (Decimal("30.00"), "interpolated")
    assert got[("BB", "NG", "2020-05")] == (Decimal("40.00"), "carried")


def _shuffles(df):
    """How often the rows of a plan cross the network."""
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_imputation_backtest_moves_rows_once(star):
    # The second shuffle holds one row per fuel and task.
    assert _shuffles(MD.gen_imputation_backtest(star.gen)) == 2


def test_withheld_estimates_move_rows_once(star):
    assert _shuffles(MD.gen_withheld_imputation(star.gen)) == 1


def test_withheld_estimates_are_cut_into_tasks_by_rows(spark, monkeypatch):
    """Made-up series of many areas: small packed rows must not meet in one task, and the estimates stay the same."""
    from conftest import GEN_COLS, text_frame
    from wattline.operators import models
    rows = [f"2020-{month:02d},A{area},Area {area},1,Utility,COL,coal,{'' if month == 2 else month * 10},MWh" for area in range(40) for month in (1, 2, 3)]
    gen = text_frame(spark, GEN_COLS, rows)
    whole = models.gen_withheld_imputation(gen)
    monkeypatch.setattr(models, "TASK_ROWS", 10)
    cut = models.gen_withheld_imputation(gen)
    assert cut.rdd.getNumPartitions() == 12
    assert sorted(cut.collect()) == sorted(whole.collect())
    assert {float(r["estimate"]) for r in cut.collect()} == {20.0}
