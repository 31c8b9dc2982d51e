"""Orders that stay below the review limit one by one but exceed it together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pharmaspend.sources.tables import unique_lines

DAY = 86_400_000_000  # microseconds


def split_orders(records: DataFrame, max_quantity: int = 1000, days: int = 7) -> DataFrame:
    """Lines that, with the same buyer's earlier ones for the vendor and material, exceed ``max_quantity``.

    The sum covers the ``days`` up to each line and at least two orders. Lines above
    the limit on their own are left to the large-order rule. Time is cut into spans
    of ``days``, and each line goes to its own span and the next, so a window never
    needs more than two spans of one buyer, however busy.
    """
    names = ["buyer", "vendor_name", "material_name"]
    span = days * DAY
    lines = (unique_lines(records, "po_number", "created_by", "created_ts", "vendor_name", "material_name", "quantity_ordered")
             .withColumn("quantity_ordered", F.coalesce("quantity_ordered", F.lit(0)))
             .withColumn("buyer", F.trim(F.lower("created_by"))).drop("created_by")
             .dropna(subset=["po_number", "created_ts", *names]).where(F.col("quantity_ordered") <= max_quantity)
             .withColumn("at", F.unix_micros(F.col("created_ts").cast("timestamp")))
             .withColumn("own_span", F.floor(F.col("at") / span)))
    spread = lines.withColumn("span", F.explode(F.array("own_span", F.col("own_span") + 1)))

    # An order counts from each of its lines until the line leaves the window or the order's next line takes over.
    # Those stretches don't overlap, so orders in a window are the stretches begun less the stretches ended.
    following = F.lead("at").over(Window.partitionBy("span", *names, "po_number").orderBy("at", "record_id"))
    ended = F.least(F.col("at") + span + 1, following)
    begun = spread.withColumn("events", F.array(F.struct(F.col("at").alias("time"), F.lit(1).alias("step")),
                                                F.struct(ended.alias("time"), F.lit(-1).alias("step"))))
    events = begun.select("*", F.inline("events")).drop("events")
    by_time = Window.partitionBy("span", *names).orderBy("time")
    recent = by_time.rangeBetween(-span, Window.currentRow)
    real = F.col("step") == 1
    return (events.withColumns({
        "window_quantity": F.sum(F.when(real, F.col("quantity_ordered"))).over(recent),
        "window_lines": F.count(F.when(real, 1)).over(recent),
        "window_start": F.min(F.when(real, F.col("created_ts"))).over(recent),
        "window_orders": F.sum("step").over(by_time.rangeBetween(Window.unboundedPreceding, Window.currentRow))})
        .where(real & (F.col("span") == F.col("own_span")) & (F.col("window_quantity") > max_quantity) & (F.col("window_orders") > 1))
        .select("record_id", "po_number", *names, "created_ts", "quantity_ordered", "window_quantity", "window_lines",
                "window_orders", "window_start"))


SPLIT_ORDERS_SQL = """
WITH l AS (SELECT record_id, po_number, trim(lower(created_by), ' ') AS buyer, vendor_name, material_name, created_ts,
                  coalesce(quantity_ordered, 0) AS quantity_ordered
           FROM (SELECT DISTINCT ON (record_id) * FROM price_records)
           WHERE po_number IS NOT NULL AND created_by IS NOT NULL AND created_ts IS NOT NULL AND vendor_name IS NOT NULL
             AND material_name IS NOT NULL AND coalesce(quantity_ordered, 0) <= 1000)
SELECT *, sum(quantity_ordered) OVER w::BIGINT AS window_quantity, count(*) OVER w AS window_lines,
       count(DISTINCT po_number) OVER w AS window_orders, min(created_ts) OVER w AS window_start
FROM l
WINDOW w AS (PARTITION BY buyer, vendor_name, material_name ORDER BY created_ts RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND CURRENT ROW)
QUALIFY window_quantity > 1000 AND window_orders > 1
"""
