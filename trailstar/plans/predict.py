"""Predicting a find's search duration from treasure type, hunter level, rain and time of day.

Features come from the loaded star (type attributes, the user version's level, the rain key
and the log's hour and weekday).  Rows are split into training and held-out sets by a hash of
the log id, so the split does not depend on partitioning.  The model is a Spark ML
gradient-boosted tree regressor; training and scoring are distributed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUMERIC = ["difficulty", "terrain", "size", "visibility", "hour_of_day", "day_of_week"]
CATEGORICAL = ["experience_level", "rain_category"]
#: About as many finds are held by one task while the model is trained.
TASK_ROWS = 250_000


def training_rows(star) -> DataFrame:
    f = star.resolved.filter(F.col("dim_user_sk").isNotNull()
                             & F.col("dim_treasure_type_sk").isNotNull()
                             & F.col("dim_day_sk").isNotNull())
    t = F.broadcast(star.dim_treasure_type.withColumnRenamed("treasure_type_sk",
                                                             "dim_treasure_type_sk"))
    u = star.dim_user.select(F.col("user_sk").alias("dim_user_sk"), "experience_level")
    r = F.broadcast(star.dim_rain)
    return (f.join(t, "dim_treasure_type_sk").join(u, "dim_user_sk").join(r, "rain_id")
            .select("log_id", "duration", *NUMERIC[:4],
                    F.hour("session_start").alias("hour_of_day"),
                    F.weekday("session_start").alias("day_of_week"), *CATEGORICAL))


def split(rows: DataFrame, holdout_percent: int = 20) -> tuple[DataFrame, DataFrame]:
    bucket = F.abs(F.xxhash64("log_id")) % 100
    return rows.filter(bucket >= holdout_percent), rows.filter(bucket < holdout_percent)


def in_even_parts(rows: DataFrame) -> DataFrame:
    """The same rows in partitions of about TASK_ROWS; files may hold any number of them."""
    parts = max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // TASK_ROWS))
    return rows.repartition(parts, "log_id").sortWithinPartitions("log_id")


def fit(train: DataFrame, max_iter: int = 15, seed: int = 7):
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in CATEGORICAL]
    stages += [OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL],
                             outputCols=[f"{c}_v" for c in CATEGORICAL])]
    stages += [VectorAssembler(inputCols=NUMERIC + [f"{c}_v" for c in CATEGORICAL],
                               outputCol="features"),
               GBTRegressor(featuresCol="features", labelCol="label", maxIter=max_iter,
                            maxDepth=3, seed=seed)]
    return Pipeline(stages=stages).fit(in_even_parts(train).withColumn(
        "label", F.col("duration").cast("double")))


def predict_find_duration(star, holdout_percent: int = 20) -> DataFrame:
    """Held-out finds with their actual and predicted duration (seconds)."""
    train, test = split(training_rows(star), holdout_percent)
    model = fit(train)
    scored = model.transform(test.withColumn("label", F.col("duration").cast("double")))
    return scored.select("log_id", "duration", F.col("prediction").alias("predicted_duration"))


def evaluate(scored: DataFrame, train_mean: float | None = None) -> dict:
    """RMSE and MAE of the predictions, and of a constant predictor for comparison."""
    ev = RegressionEvaluator(labelCol="duration", predictionCol="predicted_duration")
    out = {"rmse": ev.evaluate(scored, {ev.metricName: "rmse"}),
           "mae": ev.evaluate(scored, {ev.metricName: "mae"})}
    if train_mean is not None:
        base = scored.withColumn("predicted_duration", F.lit(float(train_mean)))
        out["baseline_rmse"] = ev.evaluate(base, {ev.metricName: "rmse"})
        out["baseline_mae"] = ev.evaluate(base, {ev.metricName: "mae"})
    return out
