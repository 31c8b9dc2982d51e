"""Structured Streaming jobs over arriving files.

Each job reads a folder of Parquet files as they arrive and keeps its progress
in a checkpoint location, so a stopped job resumes where it stopped. Sinks are
written from ``foreachBatch`` in a way that makes a replayed micro-batch
harmless: appends skip keys already stored, and replacements rewrite the same
keys with the same values. Together that gives each output row exactly once
across stops, restarts and retries.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pharmaspend.functions.columns import zero_if_missing
from pharmaspend.session import stored
from pharmaspend.sources import feed
from pharmaspend.sources.feed import append_new_keys
from pharmaspend.sources.fixes import merge_fixes, unique_fixes
from pharmaspend.sources.tables import LINE_COLUMNS, unique_lines


def _reader(spark: SparkSession, source_dir: str, schema: StructType, files_per_batch: int | None):
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _start(stream: DataFrame, checkpoint: str, handler, output_mode: str = "append",
           available_now: bool = True, name: str | None = None) -> StreamingQuery:
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return None


# Price alerts.

ALERT_COLUMNS = ["record_id", "vendor_name", "material_name", "price_deviation_pct",
                 "quantity_ordered", "po_amount", "alert_reason", "loaded_at"]


def alert_rows(lines: DataFrame, max_deviation: float = 15.0, max_quantity: int = 1000) -> DataFrame:
    """Lines with an extreme deviation or quantity (nulls as 0) and the reasons, joined by '; '."""
    dev = zero_if_missing("price_deviation_pct")
    qty = F.coalesce(F.col("quantity_ordered"), F.lit(0))
    reason = F.concat_ws("; ", F.when(F.abs(dev) > max_deviation, F.lit("High price deviation")),
                         F.when(qty > max_quantity, F.lit("Large quantity order")))
    return (lines.where((F.abs(dev) > max_deviation) | (qty > max_quantity))
            .select("record_id", "vendor_name", "material_name", dev.alias("price_deviation_pct"),
                    qty.cast("bigint").alias("quantity_ordered"), "po_amount",
                    reason.alias("alert_reason"), "loaded_at"))


def start_price_alerts(spark: SparkSession, source_dir: str, schema: StructType, alerts_path: str,
                       checkpoint: str, files_per_batch: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Append one alert per arriving line that breaks a limit; copies alert once.

    Each micro-batch drops copies within itself and appends only record ids the
    alert table lacks, so copies in later batches and replayed batches add
    nothing. The stream keeps no state beyond its source progress.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        append_new_keys(alert_rows(batch).dropDuplicates(["record_id"]), alerts_path, ["record_id"])

    return _start(_reader(spark, source_dir, schema, files_per_batch), checkpoint, handle,
                  available_now=available_now)


# Monthly vendor spend.

def start_monthly_vendor_spend(spark: SparkSession, source_dir: str, schema: StructType,
                               totals_path: str, checkpoint: str, copy_delay: str = "1 day",
                               files_per_batch: int | None = None,
                               available_now: bool = True) -> StreamingQuery:
    """Keep spend and line counts per vendor and calendar month of ``price_ts`` as lines arrive.

    Copies of a line share ``loaded_at``, so de-duplication keeps state only
    within ``copy_delay`` of the arrival-time watermark. Files must arrive in
    ``loaded_at`` order to within ``copy_delay``: a line older than the
    watermark is treated as late and dropped, as Structured Streaming does for
    any watermarked state. The aggregate's state
    holds one row per (vendor, month), so a line arriving months late updates
    its old month. In update mode each micro-batch emits the new totals of the
    keys it touched, which replace those keys in the stored table.
    """
    # Watermarks need a zoned timestamp; arrival time read in the session zone serves.
    stream = (_reader(spark, source_dir, schema, files_per_batch)
              .withColumn("_arrived", F.col("loaded_at").cast("timestamp"))
              .withWatermark("_arrived", copy_delay)
              .dropDuplicatesWithinWatermark(["record_id"])
              .where(F.col("price_ts").isNotNull() & F.col("vendor_name").isNotNull())
              .groupBy("vendor_name", F.trunc(F.to_date("price_ts"), "month").alias("month_start"))
              .agg(F.sum(zero_if_missing("po_amount")).alias("spend"),
                   F.count(F.lit(1)).alias("line_count")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        replace_keys(batch, totals_path, ["vendor_name", "month_start"])

    return _start(stream, checkpoint, handle, output_mode="update", available_now=available_now)


def replace_keys(rows: DataFrame, path: str, keys: list[str]) -> None:
    """Replace the rows of the keyed Parquet table at ``path`` that ``rows`` has keys for.

    The new version is checkpointed before it overwrites the table, so the write
    does not read the files it replaces. Meant for tables with one row per
    business key and a bounded key space, such as vendor-by-month totals.
    """
    spark = rows.sparkSession
    stored = _read_or_none(spark, path)
    merged = rows if stored is None else stored.join(rows.select(*keys), keys, "left_anti").unionByName(rows)
    merged = merged.checkpoint(eager=True)
    merged.write.mode("overwrite").parquet(path)


# Record fixes.

def prepare_fix_tables(records: DataFrame, root: str) -> None:
    """Store the base lines, each once. Fixed lines are kept beside them."""
    unique_lines(records).select(*LINE_COLUMNS).write.mode("overwrite").parquet(f"{root}/base")


def start_apply_fixes(spark: SparkSession, source_dir: str, schema: StructType, root: str,
                      checkpoint: str, files_per_batch: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Apply arriving fixes to the lines under ``root`` (see :func:`prepare_fix_tables`).

    Each micro-batch logs its fixes once per ``fix_id``, quarantines fixes for
    unknown lines, and merges the lines it touched from the base lines and every
    logged fix of theirs. Order among fixes is ``(fixed_at, fix_id)``, so the result
    never depends on arrival order. Only merged lines are written, as new versions
    that hold the number of fixes behind them. The log only grows, so of a line's
    versions the one with the most fixes is current, and a replayed batch adds equal ones.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        fixes = unique_fixes(batch)
        append_new_keys(fixes, f"{root}/fixes", ["fix_id"])
        # Stored, so that Spark sees how few they are and sends them to the lines.
        touched = stored(fixes.select("record_id").where(F.col("record_id").isNotNull()).distinct())
        base = stored(spark.read.parquet(f"{root}/base").join(touched, "record_id", "left_semi"))
        unknown = (fixes.join(base.select("record_id"), "record_id", "left_anti")
                   .withColumn("quarantine_reason", F.lit("no purchase line with this record_id")))
        append_new_keys(unknown, f"{root}/quarantine", ["fix_id"])
        if touched.isEmpty():
            return
        logged = spark.read.parquet(f"{root}/fixes").join(touched, "record_id", "left_semi")
        merged = merge_fixes(base, logged).join(logged.groupBy("record_id").agg(F.count("*").alias("n_fixes")), "record_id")
        merged.write.mode("append").parquet(f"{root}/fixed")

    return _start(_reader(spark, source_dir, schema, files_per_batch), checkpoint, handle,
                  available_now=available_now)


def current_lines(spark: SparkSession, root: str) -> DataFrame:
    """The lines table kept by :func:`start_apply_fixes`: the latest version of fixed lines, and all others."""
    base, fixed = spark.read.parquet(f"{root}/base"), _read_or_none(spark, f"{root}/fixed")
    if fixed is None:
        return base
    latest = (fixed.groupBy("record_id").agg(F.max_by(F.struct(*LINE_COLUMNS, "deleted"), "n_fixes").alias("line"))
              .select("line.*").where(~F.col("deleted")).select(*LINE_COLUMNS))
    return base.join(fixed.select("record_id"), "record_id", "left_anti").select(*LINE_COLUMNS).unionByName(latest)


# Feed ingest.

def start_feed_ingest(spark: SparkSession, source_dir: str, schema: StructType, root: str,
                      checkpoint: str, files_per_batch: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Parse export lines as they arrive into a typed table and a quarantine under ``root``.

    Raw lines are logged once per (file, line). Each micro-batch re-parses the
    export files it touched from that log, so a header arriving after its data
    lines still applies; typed and quarantined lines are appended once per key.
    Lines of a file whose header has not arrived yet wait in the log.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        append_new_keys(batch.select("file_name", "line_no", "line"), f"{root}/raw",
                        ["file_name", "line_no"])
        files = batch.select("file_name").distinct()
        raw = spark.read.parquet(f"{root}/raw").join(files, "file_name", "left_semi")
        append_new_keys(feed.parse_feed_lines(raw), f"{root}/lines", ["file_name", "line_no"])
        append_new_keys(feed.feed_quarantine(raw, require_header=False), f"{root}/quarantine",
                        ["file_name", "line_no"])

    return _start(_reader(spark, source_dir, schema, files_per_batch), checkpoint, handle,
                  available_now=available_now)
