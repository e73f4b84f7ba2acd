"""Learned predictions over the observations, trained and scored with Spark ML.

Every model is fit by Spark ML's distributed optimisers (tree-aggregated gradients), features are
built with DataFrame expressions and the skew-safe sequence operators, and the split is by local
day: earlier days train, the last week is predicted. Each job returns the predictions next to the
truth, so their quality can be measured on held-out days.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.operators import sequences as Q
from stratus.operators import summaries as S
from stratus.plans.topic import observations

# Train on these local days and predict the days after, up to the end of the span.
TRAIN_FROM, TRAIN_TO = "2026-03-01", "2026-03-24"
PREDICT_FROM, PREDICT_TO = "2026-03-25", "2026-03-31"


def _fit_predict(train: DataFrame, test: DataFrame, features: list[str], label: str, model) -> DataFrame:
    assemble = VectorAssembler(inputCols=features, outputCol="_raw", handleInvalid="keep")
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True)
    tr = assemble.transform(train)
    scale = scaler.fit(tr)
    fitted = model.setFeaturesCol("features").setLabelCol(label).fit(scale.transform(tr))
    return fitted.transform(scale.transform(assemble.transform(test)))


def feels_like_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Felt temperature from temperature, humidity and wind, by linear regression on physical terms.

    Besides the three inputs the model sees their products and the water vapour pressure at the
    air temperature (a Magnus-type formula), which is how apparent-temperature formulas combine them.
    """
    obs = observations(spark, tables_dir).where(
        F.col("temperature_celsius").between(-60, 60) & F.col("feels_like_celsius").between(-60, 60)
        & F.col("humidity_percent").isNotNull() & F.col("wind_speed_mps").isNotNull()
    )
    t, h, w = F.col("temperature_celsius"), F.col("humidity_percent").cast("double"), F.col("wind_speed_mps")
    vapour = h / 100.0 * 6.105 * F.exp(17.27 * t / (237.7 + t))
    feats = {"t": t, "h": h, "w": w, "e": vapour, "tw": t * w, "th": t * h, "hw": h * w, "t2": t * t, "w2": w * w,
             "h2": h * h, "sw": F.sqrt(w)}
    data = obs.select("city_id", "timestamp", "date", "feels_like_celsius", *[v.alias(k) for k, v in feats.items()])
    train = data.where(F.col("date").between(TRAIN_FROM, TRAIN_TO))
    test = data.where(F.col("date").between(PREDICT_FROM, PREDICT_TO))
    pred = _fit_predict(train, test, list(feats), "feels_like_celsius", LinearRegression(maxIter=100, regParam=0.0))
    return pred.select("city_id", "timestamp", "feels_like_celsius", "prediction")


RAIN_CONDITIONS = ["Rain", "Drizzle", "Thunderstorm"]


def next_rain_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance that a city's next observation within three hours reports rain (logistic regression).

    Features come from the row itself and the city's previous row only; the label from the next.
    """
    obs = observations(spark, tables_dir).select(
        "city_id", "timestamp", "date", "rain_1h_mm", "humidity_percent", "cloud_coverage_percent", "pressure_hpa",
        "weather_condition", "temperature_celsius", "wind_speed_mps",
    )
    pairs = Q.with_previous(obs, ["rain_1h_mm", "pressure_hpa", "weather_condition", "humidity_percent"])
    gap = F.unix_seconds("timestamp") - F.unix_seconds("prev_timestamp")
    labels = pairs.where(gap <= 3 * 3600).select(
        "city_id", F.col("prev_timestamp").alias("timestamp"), (F.col("rain_1h_mm") > 0).alias("label")
    )
    raining = F.col("weather_condition").isin(*RAIN_CONDITIONS).cast("double")
    feats = {
        "rain": F.col("rain_1h_mm"), "raining": raining, "wet": (F.col("rain_1h_mm") > 0).cast("double"),
        "hum": F.col("humidity_percent").cast("double"), "cloud": F.col("cloud_coverage_percent").cast("double"),
        "pres": F.coalesce(F.col("pressure_hpa").cast("double"), F.lit(1010.0)),
        "temp": F.col("temperature_celsius"), "wind": F.col("wind_speed_mps"),
        "prev_rain": F.coalesce(F.col("prev_rain_1h_mm"), F.lit(0.0)),
        "prev_raining": F.coalesce(F.col("prev_weather_condition").isin(*RAIN_CONDITIONS).cast("double"), F.lit(0.0)),
        "dpres": F.coalesce(F.col("pressure_hpa") - F.col("prev_pressure_hpa"), F.lit(0)).cast("double"),
        "prev_hum": F.coalesce(F.col("prev_humidity_percent").cast("double"), F.col("humidity_percent").cast("double")),
    }
    data = pairs.select("city_id", "timestamp", "date", *[v.alias(k) for k, v in feats.items()]).join(
        labels, ["city_id", "timestamp"]
    ).withColumn("y", F.col("label").cast("double"))
    train = data.where(F.col("date").between(TRAIN_FROM, TRAIN_TO))
    test = data.where(F.col("date").between(PREDICT_FROM, PREDICT_TO))
    pred = _fit_predict(train, test, list(feats), "y", LogisticRegression(maxIter=100, regParam=0.001))
    return pred.select("city_id", "timestamp", "label", vector_to_array("probability")[1].alias("score"))


def _clip(c, lo: float = -60.0, hi: float = 60.0):
    return F.least(F.greatest(c, F.lit(lo)), F.lit(hi))


def next_day_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-day mean temperature per city from its history up to day d (linear regression).

    Glitch readings (thousands of degrees) would dominate a fit, so features use robust daily
    levels (the median and the mean clipped to -60..60 degrees) and training keeps only days whose
    mean and target lie in that range; every target day is still predicted.
    """
    obs = observations(spark, tables_dir)
    summary = S.daily_summary(obs)
    daily = obs.groupBy("city_id", F.to_date("date").alias("aggregate_date")).agg(
        F.max_by("temperature_celsius", "timestamp").alias("last_temp"),
        F.percentile_approx("temperature_celsius", 0.5, 10000).alias("median_temp"),
    )
    days = summary.join(daily, ["city_id", "aggregate_date"])
    w = Window.partitionBy("city_id").orderBy("aggregate_date")
    hist = days.select(
        "city_id", "aggregate_date", "avg_temperature",
        _clip(F.col("avg_temperature")).alias("avg_c"),
        _clip(F.col("median_temp")).alias("med"),
        _clip(F.col("last_temp")).alias("last_c"),
        _clip(F.col("max_temperature")).alias("max_c"),
        _clip(F.col("min_temperature")).alias("min_c"),
        F.coalesce(F.lag(_clip(F.col("median_temp"))).over(w), _clip(F.col("median_temp"))).alias("prev_med"),
        F.avg(_clip(F.col("median_temp"))).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("mean_so_far"),
    )
    target = summary.select(
        "city_id", F.date_sub("aggregate_date", 1).alias("aggregate_date"),
        F.col("aggregate_date").alias("target_date"), F.col("avg_temperature").alias("actual"),
    )
    data = hist.join(target, ["city_id", "aggregate_date"]).where(
        F.col("actual").isNotNull() & F.col("avg_temperature").isNotNull()
    )
    feats = ["avg_c", "med", "last_c", "max_c", "min_c", "prev_med", "mean_so_far"]
    sane = F.col("actual").between(-60, 60) & F.col("avg_temperature").between(-60, 60)
    train = data.where(F.col("target_date").between(F.lit("2026-03-02").cast("date"), F.lit(TRAIN_TO).cast("date")) & sane)
    test = data.where(F.col("target_date").between(F.lit(PREDICT_FROM).cast("date"), F.lit(PREDICT_TO).cast("date")))
    pred = _fit_predict(train, test, feats, "actual", LinearRegression(maxIter=100, regParam=0.1, elasticNetParam=0.0))
    return pred.select("city_id", F.col("target_date").alias("aggregate_date"), "actual", "prediction")
