"""What vendors' negotiation replies are worth against the prices paid so far."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pharmaspend.operators.reports import flatten_negotiations

PLAIN_NUMBER = r"^([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def _number(text: Column) -> Column:
    """The number in a text such as ``$1,250.50`` or ``40 %``; null if anything else is in it."""
    bare = F.translate(text, "$%, ", "")
    return F.when(bare.rlike(PLAIN_NUMBER), bare.try_cast("double"))


def negotiation_savings(replies: DataFrame, lines: DataFrame) -> DataFrame:
    """The price that each vendor's latest usable reply lets us expect, and what it would save.

    A reply is usable if one of its outcomes has a price and a probability above 0.
    The expected price weighs outcomes by probability. ``lines`` are purchase lines;
    a vendor and material without any has no paid price and no saving.
    """
    offers = F.filter(
        F.transform("likely_outcomes", lambda o: F.struct(_number(o["price"]).alias("price"), _number(o["probability"]).alias("weight"))),
        lambda o: o["price"].isNotNull() & (o["weight"] > 0))
    total = lambda value: F.aggregate("offers", F.lit(0.0), lambda acc, o: acc + value(o))
    valued = (flatten_negotiations(replies, "received_ts").withColumn("offers", offers).where(F.size("offers") > 0)
              .select("reply_id", "vendor_name", "material_name", "received_ts",
                      (total(lambda o: o["price"] * o["weight"]) / total(lambda o: o["weight"])).alias("expected_price"),
                      F.array_min("offers.price").alias("lowest_price")))
    latest = (valued.groupBy("vendor_name", "material_name")
              .agg(F.max(F.struct("received_ts", "reply_id", "expected_price", "lowest_price")).alias("reply")))
    paid = lines.groupBy("vendor_name", "material_name").agg(
        F.avg("unit_price").alias("paid_price"), F.sum("quantity_ordered").alias("quantity"))
    return (latest.join(paid, ["vendor_name", "material_name"], "left")
            .select("vendor_name", "material_name", "reply.reply_id", "reply.expected_price", "reply.lowest_price", "paid_price", "quantity")
            .withColumn("saving", (F.col("paid_price") - F.col("expected_price")) * F.col("quantity")))
