"""Vendor consolidation, split orders and negotiation savings on small tables, against brute force."""

from __future__ import annotations

import datetime as dt
import json
import math
import random

from pharmaspend.operators.negotiations import negotiation_savings
from pharmaspend.operators.split_orders import split_orders
from pharmaspend.operators.vendor_base import kept_vendors, surplus_vendors, vendor_base_plan, vendor_sales
from pharmaspend.plans import jobs
from pharmaspend.session import stored
from tests.builders import lines_frame


def _greedy_size(sold: dict[str, set[str]], sources: int) -> int:
    need = {material: min(sources, len(vendors)) for material, vendors in sold.items()}
    left, taken = set().union(*sold.values()), 0
    while any(need.values()):
        best = max(left, key=lambda v: sum(need[m] > 0 for m in sold if v in sold[m]))
        left.remove(best)
        taken += 1
        for material in sold:
            if best in sold[material] and need[material]:
                need[material] -= 1
    return taken


def _check_plan(rows, sold, sources):
    kept = {vendor for row in rows for vendor in row["kept_vendors"]}
    assert {row["material_name"] for row in rows} == set(sold)
    short = lambda keep: any(len(keep & vendors) < min(sources, len(vendors)) for vendors in sold.values())
    assert not short(kept) and all(short(kept - {vendor}) for vendor in kept)
    assert len(kept) <= math.ceil(1.1 * _greedy_size(sold, sources))
    for row in rows:
        assert row["kept_vendors"] == sorted(kept & sold[row["material_name"]])
        assert row["vendors_before"] == len(sold[row["material_name"]])
    return kept


def test_vendor_plan_keeps_two_sources_and_no_vendor_in_vain(spark):
    draw = random.Random(5)
    pairs = [(f"v{draw.randrange(25)}", f"m{draw.randrange(30)}") for _ in range(160)] + [("only", "rare"), (None, "m1"), ("v1", None)]
    sales = stored(vendor_sales(lines_frame(spark, [{"vendor_name": v, "material_name": m} for v, m in pairs])))
    sold: dict[str, set[str]] = {}
    for vendor, material in pairs:
        if vendor and material:
            sold.setdefault(material, set()).add(vendor)
    kept = stored(kept_vendors(sales))
    rows = vendor_base_plan(sales, kept).collect()
    names = _check_plan(rows, sold, 2)
    for row in rows:
        assert row["moved_lines"] == sum(m == row["material_name"] and v is not None and v not in names for v, m in pairs)
    assert {row["vendor_name"] for row in surplus_vendors(sales, kept).collect()} == set().union(*sold.values()) - names
    none = stored(sales.limit(0))
    assert vendor_base_plan(none, kept_vendors(none)).count() == 0


def test_vendor_plan_of_the_whole_table(spark, sf001, scratch):
    sold = {row[0]: set(row[1]) for row in spark.sql(
        f"SELECT material_name, collect_set(vendor_name) FROM parquet.`{sf001}/price_records.parquet` "
        "WHERE material_name IS NOT NULL AND vendor_name IS NOT NULL GROUP BY 1").collect()}
    _check_plan(jobs.vendor_base_plan(spark, sf001, out_dir=scratch).collect(), sold, 2)


def test_split_orders_match_brute_force(spark):
    draw, start = random.Random(3), dt.datetime(2024, 5, 1)
    rows = [{"po_number": draw.randrange(12), "created_by": draw.choice(["ann", " Ann ", "bob"]), "quantity_ordered": draw.choice([None, 90, 400, 1000, 1001]),
             "vendor_name": draw.choice("VW"), "created_ts": start + dt.timedelta(hours=draw.randrange(60) * 12, microseconds=draw.randrange(2))}
            for _ in range(300)]
    rows += [dict(rows[0], record_id=1), {"po_number": None, "created_by": "ann", "created_ts": start}]
    got = {row["record_id"]: row for row in split_orders(lines_frame(spark, rows)).collect()}
    small = {i: dict(row, quantity=row["quantity_ordered"] or 0, buyer=row["created_by"].strip().lower())
             for i, row in enumerate(rows[:300], 1) if (row["quantity_ordered"] or 0) <= 1000}
    want = {}
    for i, own in small.items():
        inside = [row for row in small.values() if (row["buyer"], row["vendor_name"]) == (own["buyer"], own["vendor_name"])
                  and own["created_ts"] - dt.timedelta(7) <= row["created_ts"] <= own["created_ts"]]
        orders, total = {row["po_number"] for row in inside}, sum(row["quantity"] for row in inside)
        if total > 1000 and len(orders) > 1:
            want[i] = (total, len(inside), len(orders), min(row["created_ts"] for row in inside))
    assert {i: tuple(row)[-4:] for i, row in got.items()} == want and want


def test_savings_come_from_the_latest_reply_with_a_price(spark):
    # Replies made up for the test.
    body = lambda *offers: json.dumps({"likely_outcomes": [{"probability": p, "price": price} for p, price in offers]})
    day = lambda n: dt.datetime(2025, 1, n)
    replies = spark.createDataFrame([
        (1, "V", "M", day(1), body(("50%", "$1"))),
        (2, "V", "M", day(2), body(("60%", "$8.00"), ("20 %", "1,2"), ("0", "1"), ("high", "2"), ("10%", "3 per kg"), ("10%", None))),
        (3, "V", "M", day(3), body(("likely", "9"))), (4, "V", "M", day(4), "no json"),
        (5, "X", "M", day(1), body(("1", ".5"))), (6, "Y", "M", day(1), body())],
        "reply_id bigint, vendor_name string, material_name string, received_ts timestamp_ntz, body string")
    lines = lines_frame(spark, [{"unit_price": 10.0, "quantity_ordered": 3}, {"unit_price": 20.0, "quantity_ordered": 1}])
    got = {row["vendor_name"]: tuple(row)[2:] for row in negotiation_savings(replies, lines).collect()}
    assert set(got) == {"V", "X"} and got["X"] == (5, 0.5, 0.5, None, None, None)
    assert got["V"][0] == 2 and all(math.isclose(a, b) for a, b in zip(got["V"][1:], (9.0, 8.0, 15.0, 4, 24.0), strict=True))
