"""Learned models on the registry: category classifier, site clusters, volume forecast.

All models are Spark ML estimators or plain aggregations, so training and
scoring are distributed; nothing is collected except fitted coefficients.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, RegexTokenizer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regatlas.functions.labels import registrant_origin
from regatlas.functions.numbers import usable

TEXT_COLUMNS = ["tenthuoc", "hoatchat", "dangbaoche", "dongoi", "tencongtysanxuat", "nuocsanxuat"]
TRAIN_CUTOFF = dt.datetime(2024, 1, 1)
KNOWN_CODES = (1, 7)


def product_text(df: DataFrame) -> DataFrame:
    """One lower-cased text per record from the product fields, each tagged with its field name.

    Tagging keeps, say, a country name in the manufacturer field apart from
    the same word in the product name.
    """
    def tagged(column: str):
        words = F.split(F.lower(F.coalesce(F.col(column), F.lit(""))), r"[\s,;|()/+]+")
        return F.concat_ws(" ", F.transform(words, lambda w: F.concat(F.lit(f"{column[:3]}_"), w)))

    return df.withColumn("_text", F.concat_ws(" ", *[tagged(c) for c in TEXT_COLUMNS]))


def category_pipeline(features: int = 1 << 18, smoothing: float = 0.01) -> Pipeline:
    """Tokens of the product text, hashed term counts, multinomial naive Bayes.

    Naive Bayes trains in a single aggregation pass (per-class term sums), so
    its cost stays one scan of the training records however large they grow,
    where an iterative optimiser would rescan them every iteration.
    """
    return Pipeline(stages=[
        RegexTokenizer(inputCol="_text", outputCol="_tokens", pattern=" +"),
        HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=features),
        NaiveBayes(featuresCol="_tf", labelCol="_label", predictionCol="_prediction",
                   probabilityCol="_probability", rawPredictionCol="_raw",
                   modelType="multinomial", smoothing=smoothing),
    ])


def train_category_model(raw: DataFrame, cutoff: dt.datetime = TRAIN_CUTOFF) -> PipelineModel:
    """Fit on records loaded before ``cutoff`` whose category code is a known one (1-7)."""
    bound = F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
    lo, hi = KNOWN_CODES
    train = (product_text(raw.where((F.col("loaded_at") < bound) & F.col("phanloaithuocenum").between(lo, hi)))
             .withColumn("_label", (F.col("phanloaithuocenum") - lo).cast("double"))
             .select("_text", "_label"))
    return category_pipeline().fit(train)


def predict_categories(model: PipelineModel, raw: DataFrame, cutoff: dt.datetime = TRAIN_CUTOFF) -> DataFrame:
    """Predicted category code (always 1-7) for every record loaded at or after ``cutoff``."""
    bound = F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
    recent = product_text(raw.where(F.col("loaded_at") >= bound))
    return (model.transform(recent)
            .select("sodangky", "loaded_at", "phanloaithuocenum",
                    (F.col("_prediction").cast("int") + KNOWN_CODES[0]).alias("predicted_code")))


def site_clusters(geocodes: DataFrame, k: int = 12, seed: int = 7) -> DataFrame:
    """Group usable geocoded sites into ``k`` regional clusters for map aggregation.

    Points are embedded as unit vectors on the sphere, so distances are chord
    lengths and the antimeridian needs no special care; cluster centres are
    mapped back to latitude and longitude.
    """
    pts = geocodes.where(usable(F.col("latitude"), F.col("longitude"))).select(
        "address_id", "latitude", "longitude")
    lat, lon = F.radians("latitude"), F.radians("longitude")
    xyz = pts.select("address_id", "latitude", "longitude",
                     (F.cos(lat) * F.cos(lon)).alias("_x"), (F.cos(lat) * F.sin(lon)).alias("_y"),
                     F.sin(lat).alias("_z"))
    vectors = VectorAssembler(inputCols=["_x", "_y", "_z"], outputCol="_v").transform(xyz)
    model = KMeans(k=k, seed=seed, featuresCol="_v", predictionCol="cluster", maxIter=30).fit(vectors)
    centres = [(i, float(c[0]), float(c[1]), float(c[2])) for i, c in enumerate(model.clusterCenters())]
    centre_df = geocodes.sparkSession.createDataFrame(centres, "cluster int, cx double, cy double, cz double")
    centre_df = centre_df.select(
        "cluster",
        F.degrees(F.atan2("cz", F.sqrt(F.col("cx") ** 2 + F.col("cy") ** 2))).alias("center_latitude"),
        F.degrees(F.atan2("cy", "cx")).alias("center_longitude"))
    assigned = model.transform(vectors).select("address_id", "latitude", "longitude", F.col("cluster").cast("int"))
    # k rows of centres, bounded by the cluster count.
    return assigned.join(F.broadcast(centre_df), "cluster").select(
        "address_id", "latitude", "longitude", "cluster", "center_latitude", "center_longitude")


def monthly_issue_counts(reg: DataFrame) -> DataFrame:
    """Registrations per issue month and registrant origin, months without records filled with 0."""
    counts = (reg.where(F.col("issued_at").isNotNull())
              .groupBy(registrant_origin(F.col("registrant_country")).alias("registrant_origin"),
                       F.trunc(F.to_date("issued_at"), "month").alias("month"))
              .agg(F.count(F.lit(1)).alias("registrations")))
    span = counts.groupBy("registrant_origin").agg(F.min("month").alias("_first"), F.max("month").alias("_last"))
    months = span.select("registrant_origin", F.explode(
        F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return (months.join(counts, ["registrant_origin", "month"], "left")
            .select("registrant_origin", "month",
                    F.coalesce("registrations", F.lit(0)).cast("double").alias("registrations")))


def volume_forecast(monthly: DataFrame, horizon: int = 12, half_life: float = 12.0) -> DataFrame:
    """Forecast monthly registrations per origin for ``horizon`` months after the last observed one.

    Model: a least-squares linear trend times a month-of-year seasonal index
    (mean ratio of actual to trend), fitted on the whole history with
    aggregates over the monthly series only.  A month counts half as much as
    one ``half_life`` months later, so old years fade instead of being cut off.
    """
    last = Window.partitionBy("registrant_origin")
    series = (monthly.withColumn("_end", F.max("month").over(last))
              .withColumn("t", F.months_between("month", "_end").cast("int"))
              .withColumn("w", F.pow(F.lit(2.0), F.col("t") / half_life)))
    fit = series.groupBy("registrant_origin").agg(
        F.sum("w").alias("n"), F.sum(F.col("w") * F.col("t")).alias("st"),
        F.sum(F.col("w") * F.col("registrations")).alias("sy"), F.sum(F.col("w") * F.col("t") * F.col("t")).alias("stt"),
        F.sum(F.col("w") * F.col("t") * F.col("registrations")).alias("sty"),
        F.max("_end").alias("_end"))
    denominator = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denominator != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denominator) \
        .otherwise(F.lit(0.0))
    fit = fit.withColumn("slope", slope).withColumn(
        "intercept", (F.col("sy") - F.col("slope") * F.col("st")) / F.col("n"))
    trend = F.greatest(F.lit(1e-9), F.col("intercept") + F.col("slope") * F.col("t"))
    season = (series.join(fit.select("registrant_origin", "slope", "intercept"), "registrant_origin")
              .groupBy("registrant_origin", F.month("month").alias("moy"))
              .agg((F.sum(F.col("w") * F.col("registrations")) / F.sum(F.col("w") * trend)).alias("seasonal")))
    future = fit.select("registrant_origin", "slope", "intercept", "_end",
                        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("t"))
    future = future.withColumn("forecast_month", F.add_months("_end", F.col("t")))
    return (future.join(season, (future.registrant_origin == season.registrant_origin)
                        & (F.month(future.forecast_month) == season.moy), "left")
            .select(future.registrant_origin, "forecast_month",
                    F.greatest(F.lit(0.0), (F.col("intercept") + F.col("slope") * F.col("t"))
                               * F.coalesce("seasonal", F.lit(1.0))).alias("forecast")))
