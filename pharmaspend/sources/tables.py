"""Reading the warehouse tables and the canonical view of purchase lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pharmaspend.functions.columns import zero_if_missing

# The numeric columns whose null or NaN values the feed treats as 0.
ZERO_FILLED = {
    "unit_price": "double",
    "benchmark_price": "double",
    "price_deviation_pct": "double",
    "quantity_ordered": "bigint",
    "po_amount": "double",
}

# Column order of the purchase-lines table.
LINE_COLUMNS = [
    "record_id", "po_number", "created_by", "created_ts", "material_name",
    "material_type", "vendor_name", "gmp_compliance", "specification", "form",
    "material_grade", "unit_price", "benchmark_price", "price_deviation_pct",
    "price_tier", "quantity_ordered", "po_amount", "currency", "portal_name",
    "portal_price", "portal_currency", "price_ts", "portal_deviation_pct",
    "portal_validation_status", "portal_link", "inventory_price", "contract_price",
    "inventory_deviation_pct", "contract_deviation_pct", "inventory_ts",
    "contract_ts", "loaded_at",
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def unique_lines(records: DataFrame, *columns: str) -> DataFrame:
    """Each ``record_id`` once. Copies of a line are identical, so any copy will do.

    With ``columns`` the result holds only those and ``record_id``. Filters on
    them then reach the Parquet scan, because they mean the same before and after
    the copies go. One shuffle; a key has at most a handful of copies, so there
    is no skew here.
    """
    if columns:
        return records.select(*dict.fromkeys(["record_id", *columns])).distinct()
    return records.dropDuplicates(["record_id"])


def purchase_lines(records: DataFrame, *columns: str) -> DataFrame:
    """Unique lines with null or NaN prices, quantities, amounts and deviations as 0.

    This is the input most analyses start from: the dashboard and the SQL
    assistant both see these numbers, so averages and sums agree everywhere.
    """
    unique = unique_lines(records, *columns)
    filled = {c: zero_if_missing(c).cast(t) for c, t in ZERO_FILLED.items() if c in unique.columns}
    return unique.withColumns(filled)


def load_lines(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """:func:`purchase_lines` of the ``price_records`` table; name the columns that a query uses."""
    return purchase_lines(read_table(spark, data_dir, "price_records"), *columns)


# DuckDB: the same canonical lines, as a CTE that reference queries start from.
LINES_CTE_SQL = """
WITH lines AS (
  SELECT * REPLACE (
    coalesce(CASE WHEN isnan(unit_price) THEN 0 ELSE unit_price END, 0)::DOUBLE AS unit_price,
    coalesce(CASE WHEN isnan(benchmark_price) THEN 0 ELSE benchmark_price END, 0)::DOUBLE AS benchmark_price,
    coalesce(CASE WHEN isnan(price_deviation_pct) THEN 0 ELSE price_deviation_pct END, 0)::DOUBLE AS price_deviation_pct,
    coalesce(quantity_ordered, 0)::BIGINT AS quantity_ordered,
    coalesce(CASE WHEN isnan(po_amount) THEN 0 ELSE po_amount END, 0)::DOUBLE AS po_amount
  )
  FROM (SELECT DISTINCT ON (record_id) * FROM price_records)
)
"""
