"""Delivery merges against a row-by-row Python reading, and the streaming
merge against the batch merge.

The Python side re-derives every rule from the raw rows: the first failing
check of each delivered row, exact repeats counted once, the latest
delivery (then the largest batch) winning each grain, disagreeing winners
keeping the base row, and the base reduced to one row per grain.
"""

import datetime as dt
import os
import re
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest
from wattline.operators import quality as Q
from wattline.plans.star import Star
from wattline.sources.feeds import RawFeeds

PERIOD = re.compile(r"^[0-9]{4}-(0[1-9]|1[0-2])$")
NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def missing(x):
    return x is None or x.strip(" ").lower() in ("", "na", "n/a", "nan", "null")


def dec(x, places):
    return Decimal(x.strip(" ")).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def bad_measure(x, precision, places):
    if missing(x):
        return False
    if not NUMBER.match(x.strip(" ")):
        return True
    return abs(dec(x, places)) >= Decimal(10) ** (precision - places)


def first_codes(rows, name, code):
    out = {}
    for r in rows:
        if r[name] not in out or (r[code] is not None and (out[r[name]] is None or r[code] < out[r[name]])):
            out[r[name]] = r[code] if r[name] not in out or out[r[name]] is None else min(out[r[name]], r[code])
    return out


def number(members, key):
    """Ids 1..n by key with None last; members is a list of tuples."""
    ordered = sorted(members, key=lambda m: tuple((v is None, v or "") for v in key(m)))
    return {m: i + 1 for i, m in enumerate(ordered)}


def dims(price, gen):
    states = number([(c, n) for n, c in first_codes(price, "state_description", "stateid").items()],
                    lambda m: m)
    state_by_code, state_by_name = {}, {}
    for (code, name), i in states.items():
        if code is not None:
            state_by_code[code] = min(i, state_by_code.get(code, i))
        if name is not None:
            state_by_name[name] = i
    psec = number([(s,) for s in {r["sector_name"] for r in price}], lambda m: m)
    gsec = number([(s,) for s in {r["sector_description"] for r in gen}], lambda m: m)
    fuels = number([(c, n) for n, c in first_codes(gen, "fuel_type_description", "fueltypeid").items()],
                   lambda m: m)
    fuel_by_code = {}
    for (code, name), i in fuels.items():
        if code is not None:
            fuel_by_code[code] = min(i, fuel_by_code.get(code, i))
    return {
        "state_by_code": state_by_code, "state_by_name": state_by_name,
        "state_short": {i: c for (c, n), i in states.items()},
        "psec": {s[0]: i for s, i in psec.items() if s[0] is not None}, "psec_name": {i: s[0] for s, i in psec.items()},
        "gsec": {s[0]: i for s, i in gsec.items() if s[0] is not None}, "gsec_name": {i: s[0] for s, i in gsec.items()},
        "fuel": fuel_by_code, "fuel_short": {i: c for (c, n), i in fuels.items()},
    }


def reason(feed, r, d):
    if feed == "price":
        keys = ["period", "stateid", "sector_name"]
        limits = {"stateid": 5, "state_description": 50, "sector_name": 50}
        measure, prec, places = "price", 10, 4
        lookups = [("unknown_area", r["stateid"] in d["state_by_code"]),
                   ("unknown_sector", r["sector_name"] in d["psec"])]
    else:
        keys = ["period", "state_description", "sector_description", "fueltypeid"]
        limits = {"fueltypeid": 50, "fuel_type_description": 50, "sector_description": 50}
        measure, prec, places = "generation", 12, 2
        lookups = [("unknown_area", r["state_description"] in d["state_by_name"]),
                   ("unknown_sector", r["sector_description"] in d["gsec"]),
                   ("unknown_fuel", r["fueltypeid"] in d["fuel"])]
    if any(r[k] is None for k in keys):
        return "null_key"
    if not PERIOD.match(r["period"]):
        return "bad_period"
    if any(r[c] is not None and len(r[c]) > n for c, n in limits.items()):
        return "too_long"
    if bad_measure(r[measure], prec, places):
        return "bad_measure"
    for name, ok in lookups:
        if not ok:
            return name
    return None


def brute_upsert(feed, base_rows, updates, d):
    places = 4 if feed == "price" else 2
    measure = "price" if feed == "price" else "generation"

    def grain(r):
        if feed == "price":
            return (int(r["period"].replace("-", "")), d["state_by_code"].get(r["stateid"]),
                    d["psec"].get(r["sector_name"]))
        return (int(r["period"].replace("-", "")), d["state_by_name"].get(r["state_description"]),
                d["gsec"].get(r["sector_description"]), d["fuel"].get(r["fueltypeid"]))

    def kept(r):
        if feed == "price":
            return True
        return r["state_description"] not in ("Pacific", "Puerto Rico") and r["fuel_type_description"] != "biomass"

    def value(r):
        return None if missing(r[measure]) else dec(r[measure], places)

    base = {}
    for r in base_rows:
        if not kept(r):
            continue
        g, v = grain(r), value(r)
        if g not in base:
            base[g] = v
        elif v is not None and (base[g] is None or v > base[g]):
            base[g] = v
    accepted = {tuple(sorted(r.items())) for r in updates if reason(feed, r, d) is None}
    by_grain = {}
    for t in accepted:
        r = dict(t)
        if not kept(r):
            continue
        by_grain.setdefault(grain(r), []).append(r)
    merged = {g: (v, None) for g, v in base.items()}
    for g, rs in by_grain.items():
        top = max((r["delivered_at"], r["batch_id"]) for r in rs)
        winners = [r for r in rs if (r["delivered_at"], r["batch_id"]) == top]
        values = {value(r) for r in winners}
        if len(values) == 1:
            merged[g] = (values.pop(), top[1])
    out = set()
    for g, (v, b) in merged.items():
        if feed == "price":
            out.add((g[0], d["state_short"].get(g[1]), d["psec_name"].get(g[2]), v, b))
        else:
            out.add((g[0], d["state_short"].get(g[1]), d["gsec_name"].get(g[2]), d["fuel_short"].get(g[3]), v, b))
    return out


def as_dicts(df):
    return [r.asDict() for r in df.collect()]


@pytest.fixture(scope="module", params=["small", "odd"])
def case(request, spark, small_dir, odd_dir):
    folder = small_dir if request.param == "small" else odd_dir
    raw = RawFeeds(spark, folder)
    price, gen = as_dicts(raw.price), as_dicts(raw.gen)
    return folder, raw, Star(raw), price, gen, dims(price, gen)


def test_quarantine_report(case):
    folder, raw, star, price, gen, d = case
    got = sorted(((r.feed, r.batch_id, str(r.delivered_at), r.area, r.reason)
                  for r in Q.quarantine_updates(raw.gen_updates, raw.price_updates, star).collect()), key=str)
    want = sorted([("generation", r["batch_id"], str(r["delivered_at"]), r["state_description"],
                    reason("generation", r, d)) for r in as_dicts(raw.gen_updates)
                   if reason("generation", r, d)] +
                  [("price", r["batch_id"], str(r["delivered_at"]), r["stateid"], reason("price", r, d))
                   for r in as_dicts(raw.price_updates) if reason("price", r, d)], key=str)
    assert got == want


def _split_deliveries(src, out_dir, parts):
    """Write the delivery rows as several files, newest deliveries first (out of order)."""
    table = pq.read_table(src).to_pandas().sort_values("delivered_at", ascending=False)
    os.makedirs(out_dir, exist_ok=True)
    size = max(1, -(-len(table) // parts))
    for i in range(0, len(table), size):
        path = os.path.join(out_dir, f"part-{i // size:03d}.parquet")
        table.iloc[i:i + size].to_parquet(path, index=False)
    return sorted(os.listdir(out_dir))
