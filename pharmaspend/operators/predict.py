"""Unit-price prediction with gradient-boosted trees, saved and reloaded for scoring.

Features are the fields of a price-quote request: material type, vendor, GMP
flag, specification, form, grade, quantity, year and month. Categories are
indexed with an extra bucket for unseen or missing values, so a request naming
a new vendor still scores.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.feature import StringIndexer, StringIndexerModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from pharmaspend.operators.boosting import BoostedTrees, fit_boosted_trees, load_trees, save_trees
from pharmaspend.session import stored

CATEGORICAL = ["material_type", "vendor_name", "specification", "form", "material_grade"]
NUMERIC = ["gmp_flag", "quantity_ordered", "price_year", "price_month"]
INDEXED = [f"{c}_idx" for c in CATEGORICAL]
FEATURE_NAMES = INDEXED + NUMERIC
FEATURE_COLUMNS = INDEXED + ["gmp_flag", "quantity_ordered_d", "price_year_d", "price_month_d"]


def _prepared(df: DataFrame) -> DataFrame:
    """Model inputs: categories as text (missing kept as null), GMP Yes as 1, numbers as doubles."""
    return df.select(
        *[c for c in df.columns if c not in NUMERIC],
        F.when(F.col("gmp_compliance") == "Yes", 1.0).otherwise(0.0).alias("gmp_flag"),
        F.coalesce(F.col("quantity_ordered").cast("double"), F.lit(0.0)).alias("quantity_ordered_d"),
        F.coalesce(F.col("price_year").cast("double"), F.lit(0.0)).alias("price_year_d"),
        F.coalesce(F.col("price_month").cast("double"), F.lit(0.0)).alias("price_month_d"))


def model_lines(lines: DataFrame) -> DataFrame:
    """The fields that the model and its comparisons use, stored so that they are prepared once."""
    return stored(lines.select(*CATEGORICAL, "gmp_compliance", "quantity_ordered", "unit_price", "price_ts"))


def training_rows(lines: DataFrame) -> DataFrame:
    """Dated lines with their year and month and the target ``unit_price`` (missing as 0)."""
    dated = lines.where(F.col("price_ts").isNotNull())
    return dated.select(*CATEGORICAL, "gmp_compliance", "quantity_ordered", "unit_price", "price_ts",
                        F.year("price_ts").alias("price_year"), F.month("price_ts").alias("price_month"))


@dataclass
class PriceModel:
    """Category codes and the trees over them."""

    indexer: StringIndexerModel
    trees: BoostedTrees

    def transform(self, prepared: DataFrame) -> DataFrame:
        """The rows with their ``prediction``."""
        trees = self.trees

        @pandas_udf("double")
        def predicted(features: pd.DataFrame) -> pd.Series:
            return pd.Series(trees.predict([features[c].to_numpy() for c in features]))

        return (self.indexer.transform(prepared).withColumn("prediction", predicted(F.struct(*FEATURE_COLUMNS)))
                .drop(*INDEXED))


def fit_price_model(lines: DataFrame, max_iter: int = 30, max_depth: int = 5) -> PriceModel:
    """Fit the model on dated lines.

    Numeric features get as many bins as the largest category count (plus the unseen
    bucket); it is bounded by the number of distinct vendors, not by the number of lines.
    """
    # The rows feed the indexer, the bins and the trees: keep one copy.
    rows = _prepared(training_rows(lines)).persist(StorageLevel.MEMORY_AND_DISK)
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=INDEXED, handleInvalid="keep",
                            stringOrderType="alphabetAsc").fit(rows)
    codes = {c: len(labels) + 1 for c, labels in zip(INDEXED, indexer.labelsArray, strict=True)}
    trees = fit_boosted_trees(indexer.transform(rows), FEATURE_COLUMNS, "unit_price", codes,
                              max(32, max(codes.values()) + 1), max_iter, max_depth)
    rows.unpersist()
    return PriceModel(indexer, trees)


def save_model(model: PriceModel, path: str) -> None:
    model.indexer.write().overwrite().save(f"{path}/categories")
    save_trees(model.trees, SparkSession.active(), path)


def load_model(path: str) -> PriceModel:
    return PriceModel(StringIndexerModel.load(f"{path}/categories"), load_trees(SparkSession.active(), path))


def predict_prices(model: PriceModel, requests: DataFrame) -> DataFrame:
    """``request_id, predicted_price`` for every request."""
    return model.transform(_prepared(requests)).select("request_id", F.col("prediction").alias("predicted_price"))


def holdout_errors(lines: DataFrame, split_ts: str = "2025-07-01", max_iter: int = 30) -> DataFrame:
    """Mean absolute error of a model fitted before ``split_ts`` on the lines after it,
    beside the error of predicting the training mean for every held-out line."""
    rows = training_rows(lines)
    cut = F.lit(split_ts).cast("timestamp_ntz")
    train, test = rows.where(F.col("price_ts") < cut), rows.where(F.col("price_ts") >= cut)
    model = fit_price_model(train, max_iter=max_iter)
    mean = train.agg(F.avg("unit_price").alias("_mean"))
    scored = model.transform(_prepared(test)).crossJoin(F.broadcast(mean))
    return scored.agg(
        F.avg(F.abs(F.col("prediction") - F.col("unit_price"))).alias("model_mae"),
        F.avg(F.abs(F.col("_mean") - F.col("unit_price"))).alias("baseline_mae"),
        F.count(F.lit(1)).alias("held_out_lines"))


def feature_importance(model: PriceModel, spark, k: int = 10) -> DataFrame:
    """Features ranked by how many tree splits use them (a count, not a gain)."""
    counts = Counter(FEATURE_NAMES[i] for tree in model.trees.trees for i in tree.feature[tree.feature >= 0])
    rows = sorted(counts.items(), key=lambda r: (-r[1], r[0]))[:k]
    df = spark.createDataFrame(rows, "feature string, split_count long")
    # At most one row per model feature: a window over the whole frame is bounded.
    return df.withColumn("importance_rank", F.row_number().over(
        Window.orderBy(F.desc("split_count"), "feature")))


def prediction_vs_history(predicted: DataFrame, requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Each request's predicted price beside the historical mean price of its type and vendor."""
    history = (lines.groupBy("material_type", "vendor_name")
               .agg(F.avg("unit_price").alias("history_avg")))
    joined = (requests.select("request_id", "material_type", "vendor_name")
              .join(predicted, "request_id")
              .join(history, ["material_type", "vendor_name"], "left"))
    diff = F.col("predicted_price") - F.col("history_avg")
    pct = F.when(F.col("history_avg") == 0, F.lit(0.0)).otherwise(diff / F.col("history_avg") * 100.0)
    direction = F.when(diff > 0, "higher").when(diff < 0, "lower").when(diff == 0, "equal")
    return joined.select("request_id", "predicted_price", "history_avg", diff.alias("difference"),
                         pct.alias("difference_pct"), direction.alias("direction"),
                         (F.abs(pct) > 10).alias("highlighted"))
