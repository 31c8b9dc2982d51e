"""Monthly spend forecasts whose intervals come from the errors that earlier forecasts would have made.

Every series, however short, gets the same model: a mean and a slope over its last two
years. The slope only counts as far as it stands out from the noise. The yearly season
is learned from the spend of all series together, since a single one rarely repeats often
enough. Running sums give the model as of every past month at once. Comparing those
forecasts with what followed shows how far off they are one, two or more months ahead,
and their spread is the interval. All of it is window functions over one row per series
and month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pharmaspend.operators.spend import monthly_spend
from pharmaspend.session import stored

MEMORY = 24  # months that a forecast looks back
YEAR = 12
EQUAL_MONTHS = 2  # months of average deviation that a series' own deviations are mixed with
SLOPE_TEST = 4.0  # squared t-value from which a slope begins to count


def _month_number(day: Column) -> Column:
    return F.year(day) * YEAR + F.month(day) - 1


def _month_end(number: Column) -> Column:
    return F.last_day(F.make_date(F.floor(number / YEAR).cast("int"), (number % YEAR + 1).cast("int"), F.lit(1)))


def _histories(lines: DataFrame, by: str | None, until: dt.date | None) -> DataFrame:
    """``series_key, month, spend`` from a series' first month to the last month of all lines, 0 without lines."""
    spend = monthly_spend(lines, by).select(
        F.coalesce("series_key", F.lit("all")).alias("series_key"), _month_number(F.col("month_end")).alias("month"), "spend")
    last = spend.agg(F.greatest(F.max("month"), _month_number(F.lit(until).cast("date"))).alias("last"))
    months = (spend.groupBy("series_key").agg(F.min("month").alias("first")).crossJoin(F.broadcast(last))
              .select("series_key", F.explode(F.sequence("first", "last")).alias("month")))
    return months.join(spend, ["series_key", "month"], "left").fillna(0.0, ["spend"])


def season_factors(histories: DataFrame) -> DataFrame:
    """``calendar, factor``: how far each calendar month's total lies above or below the trend of the totals.

    Factors are drawn towards 1 as far as the same months of different years disagree.
    With less than a year of totals all are 1.
    """
    totals = histories.groupBy("month").agg(F.sum("spend").alias("total"))
    trend = totals.agg(F.regr_slope("total", "month").alias("slope"), F.regr_intercept("total", "month").alias("start"),
                       F.count(F.lit(1)).alias("months"))
    ratio = F.try_divide(F.col("total"), F.col("start") + F.col("slope") * F.col("month"))
    by_month = (totals.crossJoin(F.broadcast(trend)).withColumn("ratio", ratio).where(F.col("ratio") >= 0)
                .groupBy((F.col("month") % YEAR).alias("calendar"))
                .agg(F.avg("ratio").alias("mean"), (F.var_samp("ratio") / F.count("ratio")).alias("noise"), F.max("months").alias("months")))
    overall = by_month.agg(F.var_samp("mean").alias("spread"), F.avg("noise").alias("noise"))
    trust = F.coalesce(F.greatest(1 - F.try_divide(F.col("o.noise"), F.col("o.spread")), F.lit(0.0)), F.lit(0.5))
    return (by_month.alias("m").crossJoin(F.broadcast(overall.alias("o")))
            .select("calendar", F.when(F.col("months") >= YEAR, F.greatest(1 + trust * (F.col("mean") - 1), F.lit(0.05)))
                    .otherwise(1.0).alias("factor")))


def _as_of_each_month(histories: DataFrame, factors: DataFrame) -> DataFrame:
    """The model as of every month of every series: ``level`` at that month, ``slope`` and typical ``deviation``."""
    back = Window.partitionBy("series_key").orderBy("month").rowsBetween(1 - MEMORY, 0)
    total = lambda value: F.sum(value).over(back)
    smooth = (histories.withColumn("calendar", F.col("month") % YEAR).join(F.broadcast(factors), "calendar", "left")
              .withColumn("factor", F.coalesce("factor", F.lit(1.0))).withColumn("y", F.col("spend") / F.col("factor")))
    # Months count from the series' first one, which keeps the sums of squares exact.
    placed = smooth.withColumn("t", (F.col("month") - F.min("month").over(Window.partitionBy("series_key"))).cast("double"))
    sums = placed.withColumns({"n": total(F.lit(1)), "mt": total("t") / total(F.lit(1)), "my": total("y") / total(F.lit(1)),
                               "tt": total(F.col("t") * F.col("t")), "ty": total(F.col("t") * F.col("y")),
                               "yy": total(F.col("y") * F.col("y")), "busy": total((F.col("spend") > 0).cast("int"))})
    spread = sums.withColumns({"sxx": F.col("tt") - F.col("n") * F.col("mt") * F.col("mt"),
                               "sxy": F.col("ty") - F.col("n") * F.col("mt") * F.col("my"),
                               "syy": F.greatest(F.col("yy") - F.col("n") * F.col("my") * F.col("my"), F.lit(0.0))})
    raw = F.coalesce(F.try_divide(F.col("sxy"), F.col("sxx")), F.lit(0.0))
    noise = F.greatest(F.col("syy") - F.col("raw") * F.col("sxy"), F.lit(0.0)) / (F.col("n") - 2)
    kept = F.greatest(1 - SLOPE_TEST * F.coalesce(F.try_divide(noise, F.col("raw") * F.col("sxy")), F.lit(1.0)), F.lit(0.0))
    rest = F.greatest(F.col("syy") - 2 * F.col("slope") * F.col("sxy") + F.col("slope") * F.col("slope") * F.col("sxx"), F.lit(0.0))
    return (spread.withColumn("raw", raw).withColumn("slope", F.when(F.col("n") > 2, F.col("raw") * kept).otherwise(0.0))
            .select("series_key", "month", "spend", "factor", "slope",
                    (F.col("my") + F.col("slope") * (F.col("t") - F.col("mt"))).alias("level"),
                    F.sqrt((rest + EQUAL_MONTHS * F.col("my") * F.col("my")) / (F.col("n") + EQUAL_MONTHS)).alias("deviation"),
                    F.struct((F.col("busy") == F.col("n")).alias("steady"), (F.col("n") < YEAR / 2).alias("young")).alias("kind")))


def forecast_spend(lines: DataFrame, by: str | None = "vendor", horizon: int = 6, coverage: float = 0.8,
                   until: dt.date | None = None) -> DataFrame:
    """``series_key, ds, yhat, yhat_lower, yhat_upper, is_forecast`` for past and ``horizon`` future months.

    All series end with the last month of all lines (or the month of ``until``, if
    later); months without lines count as no spend. ``coverage`` is the share of months
    meant to lie within the bounds. Spend is never below 0, nor are forecasts.
    """
    # Both are read several times, and hold one row per series and month.
    histories = stored(_histories(lines, by, until))
    factors = season_factors(histories)
    models = stored(_as_of_each_month(histories, factors))
    ahead = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("ahead")

    def expected(level: str, slope: str, steps: Column, factor: str) -> Column:
        return F.greatest((F.col(level) + F.col(slope) * steps) * F.coalesce(F.col(factor), F.lit(1.0)), F.lit(0.0))

    order = Window.partitionBy("series_key").orderBy("month")
    followed = models.withColumn("later", F.array(*[
        F.struct(F.lead("spend", h).over(order).alias("spend"), F.lead("factor", h).over(order).alias("factor")) for h in range(1, horizon + 1)]))
    missed = (followed.select("kind", "level", "slope", "deviation", F.posexplode("later").alias("at", "real")).where("real.spend is not null")
              .select("kind", (F.col("at") + 1).alias("ahead"), F.try_divide(
                  F.col("real.spend") - expected("level", "slope", F.col("at") + 1, "real.factor"), F.col("deviation")).alias("miss")))
    tails = F.percentile_approx("miss", [(1 - coverage) / 2, (1 + coverage) / 2], 10_000)
    # Misses of like series, or of all where none was like it.
    alike = missed.groupBy("kind", "ahead").agg(tails.alias("alike"))
    any_kind = missed.groupBy("ahead").agg(tails.alias("any"))

    # A series' last month carries its present model.
    last = models.groupBy("series_key").agg(F.max_by(F.struct("month", "level", "slope", "deviation", "kind"), "month").alias("now"))
    future = (last.select("series_key", "now.*", ahead).withColumn("month", F.col("month") + F.col("ahead"))
              .withColumn("calendar", F.col("month") % YEAR).join(F.broadcast(factors), "calendar", "left")
              .withColumn("steps", F.col("ahead")).withColumn("is_forecast", F.lit(True)))
    past = (models.select("series_key", "month", "factor").join(last, "series_key")
            .select("series_key", "month", "factor", "now.level", "now.slope", "now.deviation", "now.kind",
                    (F.col("month") - F.col("now.month")).alias("steps"), F.lit(1).alias("ahead"), F.lit(False).alias("is_forecast")))
    both = past.unionByName(future.select(past.columns)).join(alike, ["kind", "ahead"], "left").join(any_kind, "ahead", "left")
    normal = F.array(F.lit(-1.2816), F.lit(1.2816))
    bound = lambda side: F.col("yhat") + F.coalesce("alike", "any", normal)[side] * F.col("deviation")
    return both.withColumn("yhat", expected("level", "slope", F.col("steps"), "factor")).select(
        "series_key", _month_end(F.col("month")).alias("ds"), "yhat",
        F.greatest(F.least(bound(0), F.col("yhat")), F.lit(0.0)).alias("yhat_lower"),
        F.greatest(bound(1), F.col("yhat")).alias("yhat_upper"), "is_forecast")


def forecast_tail(forecast: DataFrame) -> DataFrame:
    """The last fitted month and the future months of each series."""
    last_fit = (forecast.where(~F.col("is_forecast")).groupBy("series_key")
                .agg(F.max("ds").alias("_last")))
    return (forecast.join(last_fit, "series_key")
            .where(F.col("is_forecast") | (F.col("ds") == F.col("_last"))).drop("_last"))


def forecast_backtest(lines: DataFrame, by: str | None = "vendor", cutoffs: list[dt.date] | None = None) -> DataFrame:
    """Forecasts made at earlier month ends beside the spend that followed.

    ``series_key, cutoff, ds, yhat, yhat_lower, yhat_upper, actual, inside``: one row
    per series, cutoff and forecast month up to the latest month of all lines. A
    cutoff sees only lines priced up to the end of its day. By default the cutoffs lie
    12 and 6 months before the latest month's end.
    """
    latest = lines.agg(F.last_day(F.to_date(F.max("price_ts"))).alias("day")).first()["day"]
    if cutoffs is None:
        first_day = latest.replace(day=1) if latest else dt.date(1970, 1, 1)
        months = [first_day.year * YEAR + first_day.month - back for back in (YEAR, YEAR // 2)]  # the month after each cutoff
        cutoffs = [dt.date(month // YEAR, month % YEAR + 1, 1) - dt.timedelta(days=1) for month in months]
    made = None
    for cutoff in cutoffs:
        known = lines.where(F.col("price_ts") < F.lit(dt.datetime.combine(cutoff + dt.timedelta(days=1), dt.time())).cast("timestamp_ntz"))
        one = forecast_spend(known, by, until=cutoff).where("is_forecast").withColumn("cutoff", F.lit(cutoff))
        made = one if made is None else made.unionByName(one)
    actual = monthly_spend(lines, by).select(F.coalesce("series_key", F.lit("all")).alias("series_key"),
                                             F.col("month_end").alias("ds"), F.col("spend").alias("actual"))
    return (made.where(F.col("ds") <= F.lit(latest)).join(actual, ["series_key", "ds"], "left").fillna(0.0, ["actual"])
            .select("series_key", "cutoff", "ds", "yhat", "yhat_lower", "yhat_upper", "actual",
                    F.col("actual").between(F.col("yhat_lower"), F.col("yhat_upper")).alias("inside")))


def backtest_summary(backtest: DataFrame) -> DataFrame:
    """``months_ahead, forecasts, mean_absolute_error, pct_inside`` of :func:`forecast_backtest`."""
    ahead = F.months_between("ds", "cutoff").cast("int").alias("months_ahead")
    return backtest.groupBy(ahead).agg(
        F.count(F.lit(1)).alias("forecasts"), F.avg(F.abs(F.col("actual") - F.col("yhat"))).alias("mean_absolute_error"),
        (F.avg(F.col("inside").cast("int")) * 100).alias("pct_inside"))
