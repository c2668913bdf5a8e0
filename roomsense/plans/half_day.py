"""Half-day forecasts: every device's temperature over twelve hours, from what is known before them.

One linear model serves all devices and horizons.  It learns how far the
temperature will move from the last known one, given what it did a day before,
its mean over the last week and the outdoor temperature, with weights of its
own for each horizon.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Interaction, MinMaxScaler, OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomsense.operators import cleaning
from roomsense.plans.history import SERIES, device_history_parse
from roomsense.session import scratch_path
from roomsense.sources.sinks import stage

#: Hours to forecast: the latest stored ones of each series.
HORIZONS = 12
#: Earlier hours with a temperature that a series needs.
LEAST_HOURS = 10
INPUTS = ["day_change", "day_before", "week_mean", "outdoor", "outdoor_day_change"]


def hours_back(parsed: DataFrame) -> DataFrame:
    """Stored hours of each series, the first row of each, and how many hours ``back`` from the latest one they lie."""
    stored = parsed.where("hour_start is not null and device_number is not null")
    first = cleaning.keep_first(stored, [*SERIES, "hour_start"], "row_id", ["device_temperature", "climate_temperature"])
    latest = first.groupBy(*SERIES).agg(F.max("hour_start").alias("latest"))
    return first.join(latest, SERIES).withColumn("back", (F.unix_micros("latest") - F.unix_micros("hour_start")) / 3_600_000_000)


def half_day_samples(hours: DataFrame) -> DataFrame:
    """One row per series, hour ``back`` and ``horizon``: ``INPUTS`` as known ``horizon`` hours earlier, and the ``change`` since.

    The last ``HORIZONS`` hours have no ``change``, and only the horizon that
    starts before all of them.  Nothing stored in them is read.
    """
    known = hours.where(F.col("back") > HORIZONS - 1).groupBy(*SERIES, "latest", F.ceil("back").cast("int").alias("back")).agg(
        F.avg("device_temperature").alias("temperature"), F.avg("climate_temperature").alias("outdoor"), F.count("device_temperature").alias("n"))
    series = known.groupBy(*SERIES, "latest").agg(F.max("back").alias("first"), F.sum("n").alias("n_known"))
    every_hour = series.withColumn("back", F.explode(F.sequence(F.lit(0), "first"))).drop("first")
    order = Window.partitionBy(*SERIES).orderBy(F.desc("back"))
    rows = every_hour.join(known.drop("latest", "n"), [*SERIES, "back"], "left").withColumn("state", F.struct(
        F.last("temperature", ignorenulls=True).over(order).alias("temperature"), F.last("outdoor", ignorenulls=True).over(order).alias("outdoor"),
        F.avg("temperature").over(order.rowsBetween(-167, 0)).alias("week_mean")))
    starts = F.array(*(F.struct(F.lit(h).alias("horizon"), F.lag("state", h).over(order).alias("now"), F.lag("state", 24 + h).over(order).alias("before"))
                       for h in range(1, HORIZONS + 1)))
    rows = rows.withColumns({"day": F.lag("state", 24).over(order), "starts": starts})
    rows = rows.select(*SERIES, "latest", "n_known", "back", "temperature", "day", F.inline("starts"))
    last = F.col("now.temperature")
    inputs = {"day_change": F.col("day.temperature") - F.col("before.temperature"), "day_before": F.col("before.temperature") - last,
              "week_mean": F.col("now.week_mean") - last, "outdoor": F.col("now.outdoor") - last,
              "outdoor_day_change": F.col("day.outdoor") - F.col("before.outdoor")}
    usable = last.isNotNull() & F.when(F.col("back") < HORIZONS, F.col("horizon") == HORIZONS - F.col("back")).otherwise(F.col("temperature").isNotNull())
    return rows.where(usable).select(*SERIES, "latest", "n_known", "back", "horizon", last.alias("last"), (F.col("temperature") - last).alias("change"),
                                     *(F.coalesce(value, F.lit(0.0)).alias(name) for name, value in inputs.items()))


def fit_half_day(samples: DataFrame) -> PipelineModel:
    """The fitted model, together with the order and limits of its inputs."""
    steps = [VectorAssembler(inputCols=INPUTS, outputCol="inputs"), OneHotEncoder(inputCol="horizon", outputCol="which", dropLast=False, handleInvalid="keep"),
             Interaction(inputCols=["which", "inputs"], outputCol="by_horizon"), VectorAssembler(inputCols=["which", "by_horizon"], outputCol="features"),
             MinMaxScaler(inputCol="features", outputCol="scaled"),
             LinearRegression(featuresCol="scaled", labelCol="change", predictionCol="moved", regParam=1e-4, solver="normal")]
    return Pipeline(stages=steps).fit(samples.where("change is not null"))


def forecast_half_day(hours: DataFrame, model_path: str) -> DataFrame:
    """Train on the known ``hours``, save the model in ``model_path``, and forecast the last ``HORIZONS`` hours of each series."""
    samples = stage(half_day_samples(hours), "half-day-samples")
    wanted = samples.where((F.col("back") < HORIZONS) & (F.col("n_known") >= LEAST_HOURS))
    if wanted.isEmpty():
        found = wanted.withColumn("prediction", F.lit(None).cast("double"))
    else:
        fit_half_day(samples).write().save(model_path)
        found = PipelineModel.load(model_path).transform(wanted).withColumn("prediction", F.col("last") + F.col("moved"))
    hour = F.timestamp_micros(F.unix_micros("latest") - F.col("back").cast("long") * 3_600_000_000)
    measured = hours.select(*SERIES, "hour_start", F.col("device_temperature").alias("actual"))
    return found.withColumn("hour_start", hour).join(measured, [*SERIES, "hour_start"], "left").select(*SERIES, "hour_start", "horizon", "actual", "prediction")


def half_day_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast and measured temperature of every device's latest twelve hours."""
    return forecast_half_day(hours_back(device_history_parse(spark, base_dir)), scratch_path(spark, "half-day-model"))


def errors_by_horizon(forecasts: DataFrame) -> DataFrame:
    """Mean absolute error of the forecasts 1 to ``HORIZONS`` hours ahead."""
    return forecasts.groupBy("horizon").agg(F.count("actual").alias("n"), F.avg(F.abs(F.col("actual") - F.col("prediction"))).alias("mae"))


def write_half_day_forecast(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Store the trained model in ``<out_dir>/model``, its forecasts in ``forecasts`` and their errors per horizon in ``errors``."""
    forecast_half_day(hours_back(device_history_parse(spark, base_dir)), f"{out_dir}/model").write.parquet(f"{out_dir}/forecasts")
    errors_by_horizon(spark.read.parquet(f"{out_dir}/forecasts")).write.parquet(f"{out_dir}/errors")
