"""What reaches the table scan, and clauses that depend on exact bounds or whole texts."""

from __future__ import annotations

import datetime as dt

import pytest

from pharmaspend.operators import graph, sourcing
from pharmaspend.plans import jobs
from pharmaspend.sources.tables import purchase_lines
from tests.builders import lines_frame


@pytest.mark.parametrize(("job", "column"), [
    (jobs.po_lookup, "po_number"), (jobs.spend_for_vendor, "vendor_name"), (jobs.avg_price_for_type, "material_type")])
def test_filters_reach_the_scan(spark, sf001, job, column):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert f"PushedFilters: [IsNotNull({column})" in plan or f"EqualTo({column}" in plan
    assert "SortAggregate" not in plan


def test_price_window_keeps_its_time_of_day(spark):
    day = dt.datetime(2025, 1, 1)
    rows = [{"material_name": "m", "price_ts": day.replace(hour=h), "unit_price": float(h)} for h in (11, 12, 13)]
    out = sourcing.price_increases(purchase_lines(lines_frame(spark, rows)), dt.datetime(2025, 7, 1, 12), 6).first()
    assert (out["first_price"], out["last_price"], out["line_count"]) == (12.0, 13.0, 2)


def test_a_hub_takes_in_its_neighbours(spark):
    edges = [(f"v{i}", "hub" if i < 40 else "other", 3) for i in range(80)] + [("v0", "other", 3)]
    frame = spark.createDataFrame(edges, "vendor_name string, material_name string, weight bigint")
    out = graph.communities(frame).collect()
    members = spark.createDataFrame([(m, r["community"]) for r in out for m in r["members"]], "node string, community int")
    assert members.count() == 82 and graph.modularity(frame, members) > 0.45
