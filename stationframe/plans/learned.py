"""A temperature model learned once from the history: later forecasts need only the saved model."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationframe.functions.columns import obs_hour
from stationframe.operators.registry import clean_registry
from stationframe.plans.quality import plausible_readings

YEAR, DAY = f"{2 * math.pi / 365.25} * dayofyear(obs_date)", f"{2 * math.pi / 24} * hour"
# The mean and its place, season and time-of-day patterns; season and hour patterns change with each other and with the place.
PLACE = ["lat", "lon", "lat * lat", "lat * lon", "lon * lon", "height", "height_unknown"]
SEASON = [f"{wave}({k} * {YEAR})" for k in (1, 2, 3) for wave in ("sin", "cos")]
HOUR = [f"{wave}({k} * {DAY})" for k in (1, 2, 3) for wave in ("sin", "cos")]
TERMS = [*PLACE, *SEASON, *HOUR, *(f"{s} * {h}" for s in SEASON[:2] for h in HOUR[:4]),
         *(f"{s} * {p}" for s in SEASON[:2] for p in ("lat", "lon", "height")), *(f"{h} * lat" for h in HOUR[:2])]


def known_readings(temp: DataFrame, stations: DataFrame) -> DataFrame:
    """Plausible readings of registered stations with what the model may know: position, elevation, date and hour."""
    place = clean_registry(stations).select("station", "lat", "lon", "elevation")
    return (plausible_readings(temp, "temperature").join(place, "station")
            .select("station", "obs_date", "obs_time", "value", obs_hour().alias("hour"), ((F.col("lat") - 60) / 10).alias("lat"), ((F.col("lon") - 15) / 10).alias("lon"),
                    (F.coalesce("elevation", F.lit(0.0)) / 1000).alias("height"), F.col("elevation").isNull().cast("double").alias("height_unknown")))


def learn_temperature(readings: DataFrame) -> PipelineModel:
    """Least squares over all readings. Every task sums its own normal equations, so one pass without a shuffle is enough."""
    terms = ", ".join(f"double({t}) AS term_{k}" for k, t in enumerate(TERMS))
    return Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {terms} FROM __THIS__"),
        VectorAssembler(inputCols=[f"term_{k}" for k in range(len(TERMS))], outputCol="terms"),
        LinearRegression(featuresCol="terms", labelCol="value", predictionCol="prediction", solver="normal", regParam=1e-4),
    ]).fit(readings)


def predict_temperature(spark: SparkSession, model_path: str, readings: DataFrame) -> DataFrame:
    """Predictions of a saved model, which reads no history, for rows of :func:`known_readings`."""
    return PipelineModel.read().session(spark).load(model_path).transform(readings).select("station", "obs_date", "obs_time", "value", "prediction")


def learned_temperature_model(temp: DataFrame, stations: DataFrame, model_path: str, cut: dt.date = dt.date(2013, 1, 24)) -> DataFrame:
    """Learns from the readings before ``cut``, saves the model under ``model_path`` and predicts all readings since.

    Without earlier readings there is nothing to learn, no model is saved and there are no rows.
    """
    readings = known_readings(temp, stations)
    earlier, later = readings.where(F.col("obs_date") < F.lit(cut)), readings.where(F.col("obs_date") >= F.lit(cut))
    if earlier.isEmpty():
        return later.limit(0).select("station", "obs_date", "obs_time", "value", F.col("value").alias("prediction"))
    learn_temperature(earlier).save(model_path)
    return predict_temperature(temp.sparkSession, model_path, later)
