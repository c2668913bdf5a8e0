"""Regression jobs on hourly history: humidity imputation and temperature forecasting."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.functions.time import local_wall_clock
from roomsense.models.artifacts import history_table, load_limits, load_network, save_network
from roomsense.models.distributed import fit_network, predict
from roomsense.models.recurrent import Network, fit_folds, with_output
from roomsense.operators import scaling, series, splits
from roomsense.plans import history
from roomsense.sources.history import MEASURES
from roomsense.session import scratch_path
from roomsense.sources.sinks import stage, write_table
from roomsense.sources.sites import with_site_offset
from roomsense.sources.tables import read_table

ROW_KEY = history.ROW_KEY
SEED = 42

# Dense regressor for device humidity: 64 and 32 relu units, one linear output.
HUMIDITY_NET = [("dense", 64, "relu"), ("dense", 32, "relu"), ("dense", 1, "linear")]
HUMIDITY_INPUTS = ["device_temperature", "climate_temperature", "temp_difference", "climate_humidity"]


def humidity_model(spark: SparkSession, base_dir: str):
    """Fit the humidity network on the complete rows; returns (cleaned rows, net, stats)."""
    cleaned = history.device_history_clean(spark, base_dir).withColumn(
        "temp_difference", F.col("climate_temperature") - F.col("device_temperature"))
    train = history.complete(cleaned).persist()
    stats = scaling.fit_standard(train, HUMIDITY_INPUTS + ["device_humidity"])
    scaled = scaling.apply_standard(train, stats, HUMIDITY_INPUTS + ["device_humidity"])
    rows = scaled.select(*ROW_KEY, F.array(*HUMIDITY_INPUTS).alias("x"), F.col("device_humidity").alias("y"))
    net = fit_network(spark, rows, "x", "y", HUMIDITY_NET, "mse", epochs=10, lr=0.003,
                      batch=32, seed=SEED, key_cols=ROW_KEY, local_epochs=5)
    train.unpersist()
    return cleaned, net, stats


def humidity_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Device humidity as a fraction: known values / 100, missing ones predicted from the other measures."""
    cleaned, net, stats = humidity_model(spark, base_dir)
    st = scaling.stats_dict(stats)
    inputs_ok = (F.col("device_temperature").isNotNull() & F.col("climate_temperature").isNotNull()
                 & F.col("climate_humidity").isNotNull())
    rows = cleaned.where(inputs_ok)
    z = scaling.apply_standard(rows, stats, HUMIDITY_INPUTS).select(
        *ROW_KEY, "device_humidity", F.array(*HUMIDITY_INPUTS).alias("x"))
    pred = predict(spark, z, "x", net.spec, net.params, "p")
    sd = st["device_humidity"]["std"] or 1.0
    percent = F.col("p")[0] * F.lit(sd) + F.lit(st["device_humidity"]["mean"])
    return pred.select(*ROW_KEY,
                       F.when(F.col("device_humidity").isNull(), F.round(percent / 100.0, 2))
                       .otherwise(F.col("device_humidity") / 100.0).alias("filled_humidity"),
                       F.col("device_humidity").isNull().alias("is_filled"))


def write_humidity_fill(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    write_table(humidity_fill(spark, base_dir), out_dir)


FEATURE_SETS = {
    "all": list(MEASURES),
    "no_climate": ["device_temperature", "device_humidity"],
    "no_past_temperature": ["device_humidity", "climate_temperature", "climate_humidity"],
}


def forecast_samples(spark: SparkSession, base_dir: str, length: int = 10):
    """Min-max scaled complete rows -> windows of the previous ``length`` rows, split per series."""
    rows = history.complete_rows(spark, base_dir)
    stats = scaling.fit_minmax(rows, MEASURES)
    scaled = scaling.apply_minmax(rows, stats, MEASURES)
    st = scaling.stats_dict(stats)
    w = series.sequence_windows(scaled, MEASURES, "device_temperature", length, history.SERIES, history.SERIES_ORDER)
    w = splits.chronological_split(w, history.SERIES, history.SERIES_ORDER)
    return w.persist(), st


def _flatten(features_col: str, positions: list[int], length: int):
    return F.array(*[F.col(features_col)[t][p] for t in range(length) for p in positions])


def fit_forecaster(samples: DataFrame, positions: list[int], length: int = 10):
    """Autoregressive forecaster: least squares on the flattened window of the chosen measures."""
    data = samples.withColumn("v", array_to_vector(_flatten("features", positions, length)))
    model = LinearRegression(featuresCol="v", labelCol="target", regParam=1e-6, elasticNetParam=0.0,
                             solver="normal").fit(data.where(F.col("split") != "test"))
    return model, data.where(F.col("split") == "test")


def _unscale(col, st):
    lo, hi = st["device_temperature"]["min"], st["device_temperature"]["max"]
    rng = 1.0 if hi == lo else hi - lo
    return col * F.lit(rng) + F.lit(lo)


def temperature_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next-hour device temperature of each test sample, in degrees."""
    samples, st = forecast_samples(spark, base_dir)
    model, test = fit_forecaster(samples, [0, 1, 2, 3])
    out = model.transform(test)
    return out.select(*ROW_KEY, _unscale(F.col("target"), st).alias("target"),
                      _unscale(F.col("prediction"), st).alias("prediction"))


def error_metrics(df: DataFrame, keys: list[str]) -> DataFrame:
    err = F.col("target") - F.col("prediction")
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"),
                                F.avg(err * err).alias("mse"), F.var_pop("target").alias("_v"))
    return agg.select(*keys, "n", "mae", "mse", F.sqrt("mse").alias("rmse"),
                      F.when(F.col("_v") > 0, 1 - F.col("mse") / F.col("_v")).alias("r2"))


def forecast_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return error_metrics(temperature_forecast(spark, base_dir).withColumn("g", F.lit(1)), ["g"]).drop("g")


def forecast_feature_ablation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test errors of the forecaster refitted without climate or without past temperature."""
    samples, st = forecast_samples(spark, base_dir)
    out = None
    for name, cols in FEATURE_SETS.items():
        positions = [list(MEASURES).index(c) for c in cols]
        model, test = fit_forecaster(samples, positions)
        pred = model.transform(test).select(F.lit(name).alias("feature_set"),
                                            _unscale(F.col("target"), st).alias("target"),
                                            _unscale(F.col("prediction"), st).alias("prediction"))
        m = error_metrics(pred, ["feature_set"])
        out = m if out is None else out.unionByName(m)
    return out


# ---------------------------------------------------------------- recurrent forecaster

#: What the recurrent forecaster reads of each past hour, in this order.
FORECAST_INPUTS = ["climate_temperature", "climate_humidity", "hour", "day", "month", "device_temperature"]
FORECASTER = [("lstm", 128, "tanh"), ("dropout", 0.3), ("lstm", 64, "tanh"), ("last",), ("dropout", 0.3), ("dense", 32, "relu"), ("dense", 1, "linear")]


def calendar_windows(spark: SparkSession, base_dir: str, length: int = 10) -> DataFrame:
    """Windows of the previous ``length`` rows with outdoor climate, local calendar and device temperature, split per series."""
    rows = with_site_offset(history.complete_rows(spark, base_dir), read_table(spark, base_dir, "sites"), "offset")
    local = local_wall_clock("hour_start", "offset")
    rows = rows.withColumns({"hour": F.hour(local), "day": F.dayofmonth(local), "month": F.month(local)})
    windows = series.sequence_windows(rows, FORECAST_INPUTS, "device_temperature", length, history.SERIES, history.SERIES_ORDER)
    return splits.chronological_split(windows, history.SERIES, history.SERIES_ORDER).select(*ROW_KEY, "features", "target", "split")


def _input(position: int):
    """One input's values over a window."""
    return F.transform("features", lambda row: row[position])


def window_limits(train: DataFrame) -> DataFrame:
    """Least and greatest value of each input, and of the target (last), over the given windows."""
    columns = [(name, _input(i)) for i, name in enumerate(FORECAST_INPUTS)] + [("target", F.array("target"))]
    limits = train.agg(*(of(within(values)).alias(f"{side}_{i}") for i, (_, values) in enumerate(columns)
                         for side, of, within in (("min", F.min, F.array_min), ("max", F.max, F.array_max))))
    rows = ", ".join(f"{i}, '{name}', min_{i}, max_{i}" for i, (name, _) in enumerate(columns))
    return limits.selectExpr(f"stack({len(columns)}, {rows}) as (position, feature, min, max)")


def _scaled_windows(windows: DataFrame, low, divisor) -> DataFrame:
    """``x``, all steps' scaled inputs in one array, and ``y``, by how much of its range the target lies above the last device temperature."""
    x = F.flatten(F.transform("features", lambda row: F.array(*((row[i] - float(low[i])) / float(divisor[i]) for i in range(len(FORECAST_INPUTS))))))
    last = F.element_at("features", -1)[len(FORECAST_INPUTS) - 1]
    return windows.withColumns({"x": x, "last": last, "y": F.array((F.col("target") - last) / float(divisor[-1]))})


def train_forecaster(windows: DataFrame, path: str, epochs: int = 25) -> None:
    """Fit the recurrent forecaster on the 'train' windows and save it with its limits and the errors per epoch.

    It learns the change from the last hour, which is small, rather than the
    temperature itself.  The weights of the epoch with the lowest error on the
    'validation' windows are kept.
    """
    limits = window_limits(windows.where(F.col("split") == "train"))
    rows = limits.orderBy("position").collect()
    divisor = [1.0 if r["min"] == r["max"] else r["max"] - r["min"] for r in rows]
    samples = _scaled_windows(windows.where(F.col("split") != "test"), [r["min"] for r in rows], divisor)
    samples = samples.withColumn("fold", (F.col("split") == "train").cast("int"))
    fitted = fit_folds(samples, Network(FORECASTER, len(FORECAST_INPUTS)), [0], ROW_KEY, epochs, 0.001, 32, 5, SEED)
    save_network(windows.sparkSession, path, fitted[0], limits, history_table(windows.sparkSession, fitted))


def forecast(windows: DataFrame, path: str) -> DataFrame:
    """Target and prediction, in degrees, of every window by the saved forecaster."""
    low, divisor = load_limits(windows.sparkSession, path)
    scored = with_output(_scaled_windows(windows, low, divisor).select(*ROW_KEY, "target", "last", "x"), "x", load_network(windows.sparkSession, path), "change")
    return scored.select(*ROW_KEY, "target", (F.col("last") + F.col("change")[0] * float(divisor[-1])).alias("prediction"))


def recurrent_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecasts of every test hour by the recurrent network that this job trains and saves."""
    path = scratch_path(spark, "forecaster")
    windows = stage(calendar_windows(spark, base_dir), "forecast-windows")
    if windows.where(F.col("split") == "train").isEmpty():
        return windows.select(*ROW_KEY, "target", F.lit(None).cast("double").alias("prediction")).where("false")
    train_forecaster(windows, path)
    return forecast(windows.where(F.col("split") == "test"), path)


def write_recurrent_forecast(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Store the trained forecaster in ``<out_dir>/model``, its forecasts in ``forecasts`` and their mean errors in ``errors``."""
    windows = stage(calendar_windows(spark, base_dir), "forecast-windows")
    train_forecaster(windows, f"{out_dir}/model")
    forecast(windows.where(F.col("split") == "test"), f"{out_dir}/model").write.parquet(f"{out_dir}/forecasts")
    error_metrics(spark.read.parquet(f"{out_dir}/forecasts"), []).write.parquet(f"{out_dir}/errors")
