"""Fetch-log jobs against a plain-Python reading of the same log.

The brute-force side parses every body with the standard json module
(numbers kept as their text), picks pages, walks slices and lists records
row by row; the Spark jobs must agree with it exactly. Hand-made logs cover
retries, refetches, early stops, warnings and malformed bodies.
"""

import datetime as dt
import json

import pytest
from wattline.sources.feeds import FEED_PAGES_SCHEMA, read_table


def parse(body):
    if body is None:
        return None
    try:
        return json.loads(body, parse_float=str, parse_int=str)
    except ValueError:
        return None


def collect_log(df):
    return [r.asDict() for r in df.collect()]


def _log(spark, rows):
    t0 = dt.datetime(2025, 1, 1)
    out = []
    for i, (sl, off, att, status, body, minutes) in enumerate(rows):
        out.append((i, "generation", sl, off, 2, att, status, t0 + dt.timedelta(minutes=minutes), body))
    return spark.createDataFrame(out, FEED_PAGES_SCHEMA)


def _body(total, recs, warnings=None):
    env = {"response": {"total": str(total), "data": recs}}
    if warnings is not None:
        env["warnings"] = warnings
    return json.dumps(env)


def _rec(period, gen):
    return {"period": period, "location": "AA", "stateDescription": "Area A", "sectorid": "1",
            "sectorDescription": "S", "fueltypeid": "NG", "fuelTypeDescription": "natural gas",
            "generation": gen, "generation-units": "u"}


def test_month_followed_by_a_line_break_is_no_month(spark):
    from wattline.functions import valid_period
    frame = spark.createDataFrame([("2020-01",), ("2020-01\n",)], "period string")
    assert [r[0] for r in frame.select(valid_period("period")).collect()] == [True, False]
