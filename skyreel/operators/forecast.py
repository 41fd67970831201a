"""Forecasting each station's mean temperature of the next day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyreel.operators.weather import station_day_temperature
from skyreel.sources.tables import stored

# Spans of days, up to today, from whose means today's value is measured.
TRAILING_DAYS = (3, 7, 28)


def with_recent_days(days: DataFrame) -> DataFrame:
    """Station-days with today's difference from each trailing mean, and the next day's value.

    ``change`` is the next day's value minus today's; both are null if the next day has no value.
    """
    by_day = Window.partitionBy("station").orderBy(F.unix_date("date"))
    next_day = F.max("value_c").over(by_day.rangeBetween(1, 1))
    trailing = {
        f"above_{n}_days": F.col("value_c") - F.avg("value_c").over(by_day.rangeBetween(1 - n, 0)) for n in TRAILING_DAYS
    }
    return days.withColumns({**trailing, "actual": next_day, "change": next_day - F.col("value_c")})


def next_day_temperature_forecast(observations: DataFrame, cut_off: dt.date, model_path: str) -> DataFrame:
    """Forecasts for the day after every station-day from ``cut_off`` on: station, date, prediction, actual.

    A linear model, fitted on days up to the cut-off and saved at ``model_path``, says how far a
    value returns towards the station's recent means by the next day. It has no constant, so a season's
    warming isn't carried into the next. Without days to learn from, nothing is saved and today's
    value is the forecast.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    days = stored(with_recent_days(station_day_temperature(observations)), "recent-days")
    features = VectorAssembler(inputCols=[f"above_{n}_days" for n in TRAILING_DAYS], outputCol="features")
    past = days.where(F.col("change").isNotNull() & (F.date_add("date", 1) <= F.lit(cut_off)))
    current = days.where(F.col("date") >= F.lit(cut_off))
    if past.isEmpty():
        forecast = current.withColumn("returned", F.lit(0.0))
    else:
        regression = LinearRegression(labelCol="change", predictionCol="returned", fitIntercept=False, solver="normal")
        model = regression.fit(features.transform(past))
        model.save(model_path)
        forecast = model.transform(features.transform(current))
    return forecast.select(
        "station", F.date_add("date", 1).alias("date"), (F.col("value_c") + F.col("returned")).alias("prediction"), "actual"
    )
