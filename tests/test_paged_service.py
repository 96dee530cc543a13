"""Reading a slice of the paged service page by page, with a stand-in for the service."""

import json

import pytest

from wattline.sources import paged_service as PS


class StandIn:
    """Made-up service pages by offset; each offset answers its list of statuses first."""

    def __init__(self, pages, statuses=None):
        self.pages, self.statuses = pages, statuses or {}

    def get(self, slice_name, offset, length, params):
        waiting = self.statuses.get(offset)
        if waiting:
            return waiting.pop(0), None
        return 200, json.dumps({"response": {"total": "5", "data": self.pages[offset]}})


def _rec(i):
    return {"period": f"2020-{i:02d}", "location": "AA", "stateDescription": "Área A", "sectorid": "1",
            "fueltypeid": "NG", "generation": 1.25 * i}


def read(service, **options):
    reader = PS.PagedFeedReader(options or {"areas": "AA", "years": "2020"}, None)
    (name, area, year, offset), = reader._slices()
    return list(reader._read_slice(service, name, area, year, offset, 2, 0, 0))


PAGES = {0: [_rec(1), _rec(2)], 2: [_rec(3), _rec(4)], 4: [_rec(5)]}


def test_pages_until_total_with_retries():
    rows = read(StandIn(PAGES, {2: [503, 500]}))
    assert [r[0] for r in rows] == [f"2020-{i:02d}" for i in range(1, 6)]
    assert rows[0][2] == "Área A" and rows[0][7] == "1.25"


def test_short_slice_fails():
    with pytest.raises(PS.ServiceError, match="ended at 2 of 5"):
        read(StandIn({**PAGES, 2: []}))


def test_client_error_and_exhausted_retries_fail():
    with pytest.raises(PS.ServiceError, match="HTTP 403"):
        read(StandIn(PAGES, {0: [403]}))
    with pytest.raises(PS.ServiceError, match="gave up after 3 attempts"):
        read(StandIn(PAGES, {2: [502, 502, 502]}))


def test_generation_needs_areas():
    with pytest.raises(ValueError, match="areas"):
        PS.PagedFeedReader({"years": "2020"}, None)._slices()


def test_stopped_slice_goes_on_at_its_offset():
    rows = read(StandIn({k: v for k, v in PAGES.items() if k >= 2}), slices="AA:2020@2")
    assert [r[0] for r in rows] == ["2020-03", "2020-04", "2020-05"]
