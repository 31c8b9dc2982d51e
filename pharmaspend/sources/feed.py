"""Parsing raw CSV exports into typed purchase lines.

Exports arrive in three nested layouts of 14, 21 and 27 columns; a file's header
line names its layout. The rows of the ``feed_lines`` table are the text lines of
those files. Parsing is column expressions only (regex split, casts), so it runs
inside whole-stage code generation with no Python workers.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pharmaspend.functions.columns import zero_if_missing
from pharmaspend.sources.results import publish

# Value columns in the order of the widest export layout.
FEED_COLUMNS = [
    "material_name", "material_type", "vendor_name", "gmp_compliance", "specification", "form",
    "material_grade", "unit_price", "benchmark_price", "price_deviation_pct", "price_tier",
    "quantity_ordered", "po_amount", "currency", "portal_name", "portal_price", "portal_currency",
    "price_ts", "portal_deviation_pct", "portal_validation_status", "portal_link",
    "inventory_price", "contract_price", "inventory_deviation_pct", "contract_deviation_pct",
    "inventory_ts", "contract_ts",
]
NUMBER_COLUMNS = {
    "unit_price", "benchmark_price", "price_deviation_pct", "po_amount", "portal_price",
    "portal_deviation_pct", "inventory_price", "contract_price", "inventory_deviation_pct",
    "contract_deviation_pct",
}
WHOLE_COLUMNS = {"quantity_ordered"}
DATE_COLUMNS = {"price_ts", "inventory_ts", "contract_ts"}
LAYOUTS = (14, 21, 27)

# Commas that are followed by an even number of double quotes lie outside quoted fields.
FIELD_SPLIT = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def _strip_cr(line: Column) -> Column:
    return F.regexp_replace(line, "\r$", "")


def split_fields(text: Column) -> Column:
    """CSV fields of one line, honouring double-quoted fields that hold commas."""
    return F.split(text, FIELD_SPLIT, -1)


def unquote(field: Column) -> Column:
    """Remove the quotes around a quoted field and undouble its inner quotes."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(field)


def to_number(field: Column) -> Column:
    """A double; blank, NaN or unparseable text becomes 0."""
    return F.coalesce(F.nanvl(field.try_cast("double"), F.lit(0.0)), F.lit(0.0))


def to_whole(field: Column) -> Column:
    """A whole number; blank or unparseable text becomes 0 (a decimal is truncated)."""
    as_double = F.nanvl(field.try_cast("double"), F.lit(0.0))
    return F.coalesce(field.try_cast("bigint"), as_double.try_cast("bigint"), F.lit(0)).cast("bigint")


def to_midnight(field: Column) -> Column:
    """``yyyy-MM-dd`` as a timestamp at midnight; any other text, or an invalid date, is null."""
    day = F.when(field.rlike(r"^\d{4}-\d{2}-\d{2}$"), field.try_cast("date"))
    return day.cast("timestamp_ntz")


def typed_value(name: str, field: Column) -> Column:
    if name in NUMBER_COLUMNS:
        return to_number(field)
    if name in WHOLE_COLUMNS:
        return to_whole(field)
    if name in DATE_COLUMNS:
        return to_midnight(field)
    return field


def _feed_fields(feed_lines: DataFrame) -> DataFrame:
    """Each (file, line) once, with its text (carriage return dropped) and raw fields."""
    unique = feed_lines.dropDuplicates(["file_name", "line_no"])
    text = _strip_cr(F.col("line"))
    return unique.select("file_name", "line_no", "line", text.alias("_text"),
                         split_fields(text).alias("_fields"))


def _headers(fields: DataFrame) -> DataFrame:
    # One row per file: the layout is the header's column count.
    return fields.where(F.col("line_no") == 1).select(
        "file_name", F.size("_fields").cast("int").alias("layout"))


def _data_lines(feed_lines: DataFrame) -> DataFrame:
    fields = _feed_fields(feed_lines)
    body = fields.where((F.col("line_no") > 1) & (F.col("_text") != ""))
    return body.join(_headers(fields), "file_name", "left")


def parse_feed_lines(feed_lines: DataFrame) -> DataFrame:
    """Typed purchase lines from raw export lines, keyed by (file_name, line_no).

    A data line is kept when its field count equals its header's. The i-th field
    fills the i-th column of the widest layout; columns beyond the file's layout
    are null. Text is kept as is; numbers that are blank, NaN or unparseable
    become 0; dates other than ``yyyy-MM-dd`` become null. Repeated lines stay
    separate rows.
    """
    data = _data_lines(feed_lines)
    valid = data.where(F.col("layout").isin(*LAYOUTS) & (F.size("_fields") == F.col("layout")))
    values = []
    for i, name in enumerate(FEED_COLUMNS):
        raw = unquote(F.col("_fields")[i])
        values.append(F.when(F.lit(i) < F.col("layout"), typed_value(name, raw)).alias(name))
    typed = valid.select("file_name", "line_no", *values, "layout")
    return typed.select(
        "*",
        F.year("price_ts").cast("int").alias("price_year"),
        F.month("price_ts").cast("int").alias("price_month"),
        F.dayofmonth("price_ts").cast("int").alias("price_day"))


def feed_quarantine(feed_lines: DataFrame, require_header: bool = True) -> DataFrame:
    """Data lines that cannot be parsed, with file, line number, text and reason.

    With ``require_header=False`` lines of files whose header is absent are left
    out rather than quarantined, for inputs where the header may come later.
    """
    data = _data_lines(feed_lines)
    if not require_header:
        data = data.where(F.col("layout").isNotNull())
    reason = (F.when(F.col("layout").isNull(), F.lit("file has no header line"))
              .when(~F.col("layout").isin(*LAYOUTS),
                    F.format_string("unknown layout of %d columns", F.col("layout")))
              .when(F.size("_fields") != F.col("layout"),
                    F.format_string("expected %d fields, found %d", F.col("layout"), F.size("_fields"))))
    return (data.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "line", "reason"))


def append_new_keys(new_rows: DataFrame, path: str, keys: list[str]) -> int:
    """Append rows whose keys the Parquet table at ``path`` lacks; returns rows written.

    Rerunning with rows already stored adds nothing, which makes a retried batch
    harmless. The anti join reads only the key columns of the stored table.
    """
    spark = new_rows.sparkSession
    try:
        stored = spark.read.parquet(path).select(*keys)
        fresh = new_rows.join(stored, keys, "left_anti")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        fresh = new_rows
    fresh = fresh.checkpoint(eager=True)
    count = fresh.count()
    if count:
        fresh.write.mode("append").parquet(path)
    return count


def write_feed_table(feed_lines: DataFrame, table_path: str, quarantine_path: str) -> tuple[int, int]:
    """Parse raw lines and append new typed lines and new quarantined lines to two tables."""
    lines = append_new_keys(parse_feed_lines(feed_lines), table_path, ["file_name", "line_no"])
    bad = append_new_keys(feed_quarantine(feed_lines), quarantine_path, ["file_name", "line_no"])
    return lines, bad


# Export header names, in the order of the widest layout. The narrower layouts
# say Unit_Price where the widest says Unit_Price_Latest.
EXPORT_HEADERS = [
    "Material_Name", "Material_Type", "Vendor_Name", "GMP_Compliance", "Specification", "Form",
    "Material_Grade", "Unit_Price_Latest", "Benchmark_Price", "Price_Deviation (%)", "Price_Tier",
    "Quantity_Ordered", "PO_Amount", "Currency", "Supplier_Portal_Name", "Portal_Price",
    "Portal_Currency", "Price_Source_Timestamp", "Portal_vs_Unit_Deviation (%)",
    "Portal_Validation_Status", "Portal_Link", "Internal_Inventory_Price",
    "Internal_Contract_Price", "Inventory_vs_Latest (%)", "Contract_vs_Latest (%)",
    "Internal_Inventory_Date", "Internal_Contract_Date",
]
HEADER_TO_COLUMN = {**dict(zip(EXPORT_HEADERS, FEED_COLUMNS)), "Unit_Price": "unit_price"}


# Quotes are doubled, blanks and line breaks inside fields kept; a file is read as a whole because of the latter.
CSV_FORMAT = {"header": True, "encoding": "UTF-8", "quote": '"', "escape": '"', "lineSep": "\n", "emptyValue": "", "nullValue": "",
              "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
FILE_ROWS = 1_000_000
TIME = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d{1,6})?)?$"


def write_export_csv(lines: DataFrame, folder: str) -> str:
    """Write purchase lines as CSV exports of the widest layout, as the current version of ``folder``.

    Missing numbers are written as 0, times to the microsecond. Files are limited in
    rows, so that many tasks can read them back.
    """
    def written(name: str) -> Column:
        if name in NUMBER_COLUMNS:
            return zero_if_missing(name)
        if name in WHOLE_COLUMNS:
            return F.coalesce(name, F.lit(0))
        return F.col(name).cast("string")

    columns = [written(name).alias(header) for header, name in zip(EXPORT_HEADERS, FEED_COLUMNS, strict=True)]
    return publish(lines.select(*columns), folder, "csv", quoteAll=True, maxRecordsPerFile=FILE_ROWS, **CSV_FORMAT)


def read_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed lines from headered CSV export files of one layout, read by Spark's CSV source.

    Columns are renamed from the export headers; columns the layout lacks stay absent.
    Text is kept as it is, with line breaks inside quotes, but empty text is null.
    Numbers that are blank, NaN or unparseable become 0. Dates may carry a time;
    other text, or an invalid date, is null. Missing files raise instead of giving an
    empty table.
    """
    raw = spark.read.options(multiLine=True, inferSchema=False, **CSV_FORMAT).csv(path)
    cols = []
    for header in raw.columns:
        name = HEADER_TO_COLUMN.get(header.strip())
        if name is None:
            continue
        field = F.col(f"`{header}`")
        if header == raw.columns[-1]:
            field = _strip_cr(field)  # files with CRLF line ends
        if name in DATE_COLUMNS:
            value = F.when(field.rlike(TIME), field.try_cast("timestamp_ntz"))
        elif name in NUMBER_COLUMNS or name in WHOLE_COLUMNS:
            value = typed_value(name, F.coalesce(field, F.lit("")))
        else:
            value = F.nullif(field, F.lit(""))
        cols.append(value.alias(name))
    return raw.select(*cols)
