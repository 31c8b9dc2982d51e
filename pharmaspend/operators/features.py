"""Numeric features of purchase lines: category codes, z-scores, principal components and text.

Codes are computed from one row per distinct category value and joined back to the
lines. Lists of codes that are short enough go to every task, so lines are never
dealt out by a field with a handful of values. Standardisation and the principal components need one pass of sums:
the 13 x 13 covariance matrix is the only thing the driver sees, and the
projection is plain column arithmetic with its coefficients as literals.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from pharmaspend.functions.ranking import with_positions
from pharmaspend.session import stored

# Categorical inputs and the names of their code columns.
CATEGORY_CODES = [
    ("material_type", "material_type_idx"),
    ("vendor_name", "vendor_idx"),
    ("gmp_compliance", "gmp_idx"),
    ("specification", "specification_idx"),
    ("form", "form_idx"),
    ("material_grade", "grade_idx"),
]
NUMERIC_FEATURES = ["unit_price", "benchmark_price", "price_deviation_pct", "quantity_ordered",
                    "po_amount"]
FEATURE_COLUMNS = ([code for _, code in CATEGORY_CODES] + NUMERIC_FEATURES
                   + ["price_year", "price_month"])
MISSING_CATEGORY = "nan"
BROADCAST_CODES = 200_000  # a field with at most this many values has its codes sent to every task


def category_codes(lines: DataFrame) -> DataFrame:
    """``(field, value, code)``: each field's distinct values numbered 0..k-1 in code-point order.

    A missing value is the text ``nan`` and is numbered with the rest. Spark
    compares strings by their UTF-8 bytes, which is code-point order.
    """
    fields = [f for f, _ in CATEGORY_CODES]
    values = (lines.select(*[F.coalesce(F.col(f), F.lit(MISSING_CATEGORY)).alias(f) for f in fields])
              .unpivot([], fields, "field", "value").distinct())
    numbered = with_positions(values, [F.asc("field"), F.asc("value")], "_pos")
    first = numbered.groupBy("field").agg(F.min("_pos").alias("_first"))
    return (numbered.join(F.broadcast(first), "field")
            .select("field", "value", (F.col("_pos") - F.col("_first")).cast("int").alias("code")))


def feature_table(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per dated line: six category codes, five amounts and the year and month, as doubles.

    Here and below, ``keep`` names columns to pass on, so that later steps need no join for them.
    """
    codes = stored(category_codes(lines))
    sizes = {row["field"]: row["count"] for row in codes.groupBy("field").count().collect()}
    dated = lines.where(F.col("price_ts").isNotNull())
    out = dated
    for field, code in CATEGORY_CODES:
        table = codes.where(F.col("field") == field).select(
            F.col("value").alias(f"_{field}_v"), F.col("code").alias(code))
        if sizes.get(field, 0) <= BROADCAST_CODES:
            table = F.broadcast(table)
        out = out.join(table, F.coalesce(F.col(field), F.lit(MISSING_CATEGORY)) == F.col(f"_{field}_v"),
                       "left")
    return out.select(
        "record_id", *keep, *[code for _, code in CATEGORY_CODES],
        *[F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES],
        F.year("price_ts").cast("double").alias("price_year"),
        F.month("price_ts").cast("double").alias("price_month"))


def standardize(features: DataFrame, columns: list[str] = FEATURE_COLUMNS, keep: Sequence[str] = ()) -> DataFrame:
    """Z-scores with the population standard deviation; a constant column gives 0."""
    stats = features.agg(*[F.avg(c).alias(f"_m_{c}") for c in columns],
                         *[F.stddev_pop(c).alias(f"_s_{c}") for c in columns])
    joined = features.crossJoin(F.broadcast(stats))
    z = [F.when(F.col(f"_s_{c}") > 0, (F.col(c) - F.col(f"_m_{c}")) / F.col(f"_s_{c}"))
         .otherwise(F.lit(0.0)).alias(f"z_{c}") for c in columns]
    return joined.select("record_id", *keep, *z)


def principal_axes(scaled: DataFrame, k: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and unit eigenvectors (columns) of the z-columns' covariance, largest first.

    Each vector is signed so its entry of largest magnitude is positive. The
    covariance comes from one distributed aggregate of cross-products.
    """
    zcols = [c for c in scaled.columns if c.startswith("z_")]
    d = len(zcols)
    sums = [F.sum(F.col(a) * F.col(b)).alias(f"p_{i}_{j}")
            for i, a in enumerate(zcols) for j, b in enumerate(zcols) if j >= i]
    row = scaled.agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(f"s_{i}") for i, c in enumerate(zcols)],
                     *sums).first()
    n = max(int(row["n"]), 1)
    mean = np.array([(row[f"s_{i}"] or 0.0) / n for i in range(d)])
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            v = (row[f"p_{i}_{j}"] or 0.0) / n - mean[i] * mean[j]
            cov[i, j] = cov[j, i] = v
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(-vals, kind="stable")
    vals, vecs = vals[order], vecs[:, order]
    for j in range(vecs.shape[1]):
        if vecs[np.argmax(np.abs(vecs[:, j])), j] < 0:
            vecs[:, j] = -vecs[:, j]
    return vals[:k], vecs[:, :k]


def pca_projection(scaled: DataFrame, k: int = 8, keep: Sequence[str] = ()) -> DataFrame:
    """``pc1..pck``: dot products of each z-row with the first k principal axes."""
    zcols = [c for c in scaled.columns if c.startswith("z_")]
    _, vecs = principal_axes(scaled, k)
    pcs = []
    for j in range(vecs.shape[1]):
        terms = [F.col(c) * F.lit(float(vecs[i, j])) for i, c in enumerate(zcols)]
        expr = terms[0]
        for t in terms[1:]:
            expr = expr + t
        pcs.append(expr.alias(f"pc{j + 1}"))
    return scaled.select("record_id", *keep, *pcs)


@pandas_udf(StringType())
def _repr_joined(values: pd.DataFrame) -> pd.Series:
    names = list(values.columns)
    cols = [values[c].astype("float64").map(repr) for c in names]
    out = cols[0].radd(f"{names[0]}_")
    for name, col in zip(names[1:], cols[1:]):
        out = out + f" {name}_" + col
    return out


def feature_text(features: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Each feature row as ``name_value`` tokens, values written as Python writes floats.

    That is the shortest text that reads back to the same double (``2.0``,
    ``17.48``, ``1e-05``). Spark's own double-to-text differs in exponent form,
    so this step runs as an Arrow-batched pandas function.
    """
    packed = F.struct(*[F.col(c).alias(c) for c in FEATURE_COLUMNS])
    return features.select("record_id", *keep, _repr_joined(packed).alias("text"))
