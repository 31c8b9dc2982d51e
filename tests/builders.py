"""Small purchase-line tables built in the tests, with every column of the lines table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pharmaspend.sources.tables import LINE_COLUMNS

TYPES = {
    "record_id": "bigint", "po_number": "bigint", "created_by": "string", "created_ts": "timestamp_ntz",
    "material_name": "string", "material_type": "string", "vendor_name": "string",
    "gmp_compliance": "string", "specification": "string", "form": "string", "material_grade": "string",
    "unit_price": "double", "benchmark_price": "double", "price_deviation_pct": "double",
    "price_tier": "string", "quantity_ordered": "bigint", "po_amount": "double", "currency": "string",
    "portal_name": "string", "portal_price": "double", "portal_currency": "string",
    "price_ts": "timestamp_ntz", "portal_deviation_pct": "double", "portal_validation_status": "string",
    "portal_link": "string", "inventory_price": "double", "contract_price": "double",
    "inventory_deviation_pct": "double", "contract_deviation_pct": "double",
    "inventory_ts": "timestamp_ntz", "contract_ts": "timestamp_ntz", "loaded_at": "timestamp_ntz",
}
SCHEMA = ", ".join(f"{c} {TYPES[c]}" for c in LINE_COLUMNS)
DEFAULTS = {
    "currency": "USD", "benchmark_price": 10.0, "unit_price": 10.0, "price_deviation_pct": 0.0,
    "quantity_ordered": 1, "po_amount": 10.0, "loaded_at": dt.datetime(2025, 1, 1),
    "price_ts": dt.datetime(2025, 1, 1), "material_name": "M", "vendor_name": "V",
    "material_type": "Solvent", "gmp_compliance": "Yes",
}


def lines_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """A purchase-lines table from partial rows; ``record_id`` defaults to the row's position."""
    full = []
    for i, row in enumerate(rows, start=1):
        values = {**DEFAULTS, "record_id": i, **row}
        full.append(tuple(values.get(c) for c in LINE_COLUMNS))
    return spark.createDataFrame(full, SCHEMA)
