"""Trip-duration regression trained on one year of cleaned trips and tested on the next.

Spark ML's gradient-boosted trees train distributed over the cleaned
DataFrame; the baseline always predicts the training median.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ("trip_distance_km", "PULocationID", "DOLocationID", "pickup_hour", "pickup_weekday",
            "passenger_count", "RatecodeID")


def features(cleaned: DataFrame, pickup: str) -> DataFrame:
    """Allowed features only; missing passenger count or rate code become -1."""
    return cleaned.select(
        F.col("duration_minute").alias("label"), "year",
        F.col("trip_distance_km").cast("double").alias("trip_distance_km"),
        F.col("PULocationID").cast("double").alias("PULocationID"),
        F.col("DOLocationID").cast("double").alias("DOLocationID"),
        F.hour(pickup).cast("double").alias("pickup_hour"),
        F.dayofweek(pickup).cast("double").alias("pickup_weekday"),
        F.coalesce(F.col("passenger_count").cast("double"), F.lit(-1.0)).alias("passenger_count"),
        F.coalesce(F.col("RatecodeID").cast("double"), F.lit(-1.0)).alias("RatecodeID"))


def train_and_evaluate(cleaned: DataFrame, pickup: str, model_path: str,
                       train_year: int = 2021, test_year: int = 2022, seed: int = 7) -> DataFrame:
    """Fit on ``train_year``, save the model, and score ``test_year`` against the median baseline."""
    data = features(cleaned, pickup)
    train = data.filter(F.col("year") == train_year)
    test = data.filter(F.col("year") == test_year)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="label", maxIter=40, maxDepth=6,
                     stepSize=0.2, maxBins=64, seed=seed, lossType="absolute"),
    ])
    fitted = pipeline.fit(train)
    fitted.write().overwrite().save(model_path)
    median = train.agg(F.median("label").alias("_median"))
    scored = fitted.transform(test).crossJoin(F.broadcast(median))
    test_stats = scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg(F.abs(F.col("label") - F.col("_median"))).alias("mae_baseline"),
        F.avg(F.abs(F.col("label") - F.col("prediction"))).alias("mae_model"))
    n_train = train.agg(F.count(F.lit(1)).alias("n_train"))
    return n_train.crossJoin(test_stats).select(
        F.col("n_train").cast("bigint"), F.col("n_test").cast("bigint"),
        F.col("mae_baseline").cast("double"), F.col("mae_model").cast("double"))
