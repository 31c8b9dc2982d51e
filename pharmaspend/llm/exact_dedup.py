"""Exact deduplication of texts by a distributed content sort.

Texts are equal when they match after each run of ASCII white space becomes one
space. Sampled splitters range-partition the normalised texts, the external sort
brings equal texts together, and the window over the sorted rows compares whole
neighbouring texts and keeps the smallest identifier.

Splitters see only the first characters of a text and its digest, so the sample
that the driver holds stays small however long the texts are. A text that makes
up more than ``heavy_share`` of all rows would overload one task. There are fewer
than ``1 / heavy_share`` such texts; their totals come from a map-side aggregate
of digests, and their copies are dealt to as many pieces as their size needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pharmaspend.llm.text import BLANKS, whole_text

SPLITTER_CHARS = 32


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one space."""
    return F.regexp_replace(text, BLANKS, " ")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     carry: tuple[str, ...] = (), heavy_share: float = 0.001) -> DataFrame:
    """One row per input row: which row stays for its text, and how many share the text.

    Returns ``row`` (a struct of the identifier and the ``carry`` columns, so no
    input name can clash), ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``. A null text counts as empty. The smallest identifier stays
    and nulls come last; of rows repeated under one identifier, exactly one
    stays. An empty table gives an empty result.
    """
    rows = docs.select(
        F.struct(*dict.fromkeys([id_col, *carry])).alias("row"), F.col(id_col).alias("id"),
        normalised(whole_text(text_col)).alias("content"))
    rows = rows.withColumn("text_sha256", F.sha2(F.col("content").cast("binary"), 256))
    heavy_rows = max(1.0, heavy_share * docs.count())
    heavy = (rows.groupBy("text_sha256")
             .agg(F.min("id").alias("heavy_id"), F.count(F.lit(1)).alias("heavy_size"))
             .where(F.col("heavy_size") > heavy_rows))
    pieces = F.ceil(F.col("heavy_size") / heavy_rows)
    dealt = (rows.join(F.broadcast(heavy), "text_sha256", "left")
             .withColumn("piece", F.coalesce(F.pmod(F.xxhash64("id"), pieces), F.lit(0)))
             .withColumn("opening", F.substring("content", 1, SPLITTER_CHARS))
             .repartitionByRange("opening", "text_sha256", "piece"))
    same = Window.partitionBy("opening", "text_sha256", "piece", "content")
    in_order = same.orderBy(F.col("id").asc_nulls_last())
    keep = F.when(F.col("heavy_size").isNull(), F.first("id").over(in_order)).otherwise(F.col("heavy_id"))
    return (dealt
            .withColumn("place", F.row_number().over(in_order))
            .withColumn("keep_id", keep)
            .withColumn("group_size", F.coalesce("heavy_size", F.count(F.lit(1)).over(same)))
            .select("row", "keep_id", "group_size",
                    (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("place") == 1)).alias("kept"),
                    "text_sha256"))


# DuckDB: the same decisions by grouping whole normalised texts.
EXACT_DUPLICATES_SQL = r"""
WITH d AS (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents)
SELECT doc_id, min(doc_id) OVER (PARTITION BY content) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       doc_id = min(doc_id) OVER (PARTITION BY content) AS kept,
       sha256(content) AS text_sha256
FROM d
"""
